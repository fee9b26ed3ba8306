"""Small tables that are replaced again and again while others read them.

Each replacement is written to a new folder below the table's, and readers take
the newest one that is complete. A reader therefore never finds the table
missing or half written, not even after a crash.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Versions that a writer leaves in place for readers that still use them.
KEPT_VERSIONS = 10


def _store(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def version_writer(table_path: str, kept: int = KEPT_VERSIONS) -> Callable[[DataFrame, int], None]:
    """A function that writes a DataFrame as version ``number`` of the table; the highest number is current.

    It removes the oldest versions that it wrote itself, all but ``kept``.
    """
    written: list[str] = []

    def write(df: DataFrame, number: int) -> None:
        path = f"{table_path}/{number:012d}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        written.append(path)
        while len(written) > kept:
            store, old = _store(df.sparkSession, written.pop(0))
            store.delete(old, True)

    return write


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of the table; FileNotFoundError if there is none yet."""
    store, folder = _store(spark, table_path)
    names = sorted((s.getPath().getName() for s in store.listStatus(folder)), reverse=True) if store.exists(folder) else []
    for name in names:
        if store.exists(_store(spark, f"{table_path}/{name}/_SUCCESS")[1]):
            return spark.read.parquet(f"{table_path}/{name}")
    raise FileNotFoundError(f"no complete version of {table_path}")
