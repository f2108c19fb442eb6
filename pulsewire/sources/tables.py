"""Readers for the landed and stored tables, always with their fixed schema.

A table may be a single Parquet file or a folder (a partitioned store written by
``pulsewire.sources.store``).  A path that does not exist yet reads as an empty
table, so a first run behaves like a run over empty storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsewire import schemas


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop knows (local, object store...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_table(spark: SparkSession, path: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` (a key of ``schemas.TABLES``) from ``path`` with its schema.

    Extra partition columns of a store are dropped; ``columns`` selects a subset so
    the scan reads only those.
    """
    schema = schemas.TABLES[name]
    if not _exists(spark, path):
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its schema."""
    return read_table(spark, table_path(folder, name), name, columns)


def wire_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "wire_messages")


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let a JSON object repeat a key (the last value counts), so one such event does not void its page."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    allow_repeated_keys(spark)
    return read_named(spark, folder, "feed_pages")


def type_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "type_minutes")


def repo_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "repo_minutes")


def actor_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "actor_minutes")


def repo_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "repo_registry")
