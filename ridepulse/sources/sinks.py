"""Report sinks: a Parquet table per report and a CSV copy for chart tools."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(df: DataFrame, table_path: str, csv_path: str | None = None) -> None:
    """Write ``df`` as a Parquet table and, if asked, as CSV with a header.

    Both outputs are replaced, never appended, so a rerun or a restart after
    a failed run leaves exactly one clean copy. The report is persisted for
    the two writes so that it is computed once.
    """
    df = df.persist()
    try:
        df.write.mode("overwrite").parquet(table_path)
        if csv_path:
            # Without these options the CSV writer trims spaces at both ends of a value.
            (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False).csv(csv_path))
    finally:
        df.unpersist()
