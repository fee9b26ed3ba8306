"""Validated table reads and the bundle of seven ride tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridepulse.session import job_folder
from ridepulse.sources.schemas import SCHEMAS, TARGET_TABLES

FOOTERS_AT_ONCE = 32

#: The version of each table and schema that has passed its check.
_checked: dict[tuple[str, str], tuple] = {}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def sample_files(spark: SparkSession, files: list[str]) -> list[str]:
    """One file for each schema that is stored in the footers of ``files``, read through Spark's own file systems."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def stored_schema(file: str) -> str:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return list(dict(zip(pool.map(stored_schema, files), files)).values())


def partition_columns(file: str) -> list[str]:
    """Columns whose values are in the folder names above ``file``, as in ``month=2025-01-01/part-0.parquet``."""
    return [folder.partition("=")[0] for folder in unquote(file).split("/")[:-1] if "=" in folder]


def table_version(spark: SparkSession, path: str, files: list[str]) -> tuple:
    """Changes when the table at ``path`` gets or loses files, or is a single file that is replaced."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = root.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(root)
    return len(files), hash(frozenset(files)), status.getModificationTime(), status.getLen()


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with a declared schema and no inference, partitioned or not.

    A declared schema alone would turn a missing column into NULLs and convert some types. So every Parquet file's
    own schema is checked first, from its footer, once for each version of a table that this process reads.
    """
    table = spark.read.schema(schema).format(fmt).load(path).select(*schema.names)
    if fmt == "parquet":
        files = table.inputFiles()
        version = table_version(spark, path, files)
        if _checked.get((path, schema.simpleString())) != version:
            for file in sample_files(spark, files):
                in_folders = partition_columns(file)
                check_schema(spark.read.parquet(file).schema, StructType([f for f in schema if f.name not in in_folders]), file)
            _checked[path, schema.simpleString()] = version
    return table


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``, in any store that Spark reads: ``name.parquet`` if present, else ``name``."""
    file_path = os.path.join(folder, f"{name}.parquet")
    found = spark._jvm.org.apache.hadoop.fs.Path(file_path)
    if found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found):
        return file_path
    return os.path.join(folder, name)


@dataclass(frozen=True)
class RideTables:
    """The seven ride tables, read with their declared schemas.

    ``main_dir`` holds trips, cities, the passenger summary and the repeat
    distribution; ``targets_dir`` holds the three target tables (it may be the
    same folder). With ``catalog``, both are names of catalog databases instead.
    """

    spark: SparkSession
    main_dir: str
    targets_dir: str
    catalog: bool = False

    def _read(self, name: str) -> DataFrame:
        folder = self.targets_dir if name in TARGET_TABLES else self.main_dir
        if self.catalog:
            stored = self.spark.table(f"{folder}.{name}")
            check_schema(stored.schema, SCHEMAS[name], f"{folder}.{name}")
            return stored.select(*SCHEMAS[name].names)
        return read_table(self.spark, table_path(self.spark, folder, name), SCHEMAS[name])

    @cached_property
    def trips(self) -> DataFrame:
        return self._read("fact_trips")

    @cached_property
    def cities(self) -> DataFrame:
        return self._read("dim_city")

    @cached_property
    def summary(self) -> DataFrame:
        return self._read("fact_passenger_summary")

    @cached_property
    def distribution(self) -> DataFrame:
        return self._read("dim_repeat_trip_distribution")

    @cached_property
    def trip_targets(self) -> DataFrame:
        return self._read("monthly_target_trips")

    @cached_property
    def new_passenger_targets(self) -> DataFrame:
        return self._read("monthly_target_new_passengers")

    @cached_property
    def rating_targets(self) -> DataFrame:
        return self._read("city_target_passenger_rating")


def load_tables(spark: SparkSession, main_dir: str, targets_dir: str | None = None) -> RideTables:
    """Bundle the ride tables of ``main_dir`` (and ``targets_dir`` for targets)."""
    return RideTables(spark, main_dir, targets_dir or main_dir)


def load_catalog_tables(spark: SparkSession, main_db: str = "default", targets_db: str = "targets_db") -> RideTables:
    """Bundle the ride tables of two catalog databases; the reports take them like tables in folders."""
    return RideTables(spark, main_db, targets_db, catalog=True)


def register_catalog_tables(spark: SparkSession, folder: str, main_db: str, targets_db: str) -> None:
    """Name the ride tables of ``folder`` in two catalog databases; the files stay where they are.

    Databases and tables that exist already are left as they are.
    """
    for db in (main_db, targets_db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{job_folder(spark, 'catalog', db)}'")
    for name in SCHEMAS:
        table = f"{targets_db if name in TARGET_TABLES else main_db}.{name}"
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(table, path=table_path(spark, folder, name), source="parquet")
