"""Training samples of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, max_rows: int, seed: int = 0, text_col: str | None = None,
                   max_bytes: int = 0) -> DataFrame:
    """About ``max_rows`` of the rows, chosen by a hash of ``key``; all of them if there are fewer.

    With ``text_col``, fewer rows are chosen where their texts would hold more than about ``max_bytes``.
    The choice depends on the key alone, so a task that runs again picks the same rows.
    """
    size = F.lit(0) if text_col is None else F.sum(F.octet_length(text_col))
    total = rows.agg(F.count(F.lit(1)).alias("rows"), size.alias("bytes")).first()
    share = min(max_rows / max(total["rows"], 1), max_bytes / total["bytes"] if total["bytes"] else 1)
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 32)) < int(share * 2**32))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``text`` and ``label`` of at most about ``max_rows`` labelled documents.

    The sampled labels are broadcast, which their bound allows, so only the chosen texts leave the scan.
    """
    chosen = bounded_sample(labels.where(F.col(label).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label).cast("double").alias("label")), "_id", max_rows)
    return (docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("text", "label"))
