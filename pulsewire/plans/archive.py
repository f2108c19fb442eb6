"""The event archive: one row per event that any feed ever showed, partitioned by event type.

Runs add only what is missing, so overlapping pages can be archived again at any time, and
an interrupted run is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.operators import archive as ops
from pulsewire.sources import store
from pulsewire.sources.tables import _exists

ARCHIVE = T.StructType([
    T.StructField("id_num", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("first_fetched_at", T.TimestampType()),
    T.StructField("raw", T.StringType()),
])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived events; an archive not written yet reads as empty."""
    if not _exists(spark, path):
        return spark.createDataFrame([], ARCHIVE)
    return spark.read.schema(ARCHIVE).parquet(path).select(*ARCHIVE.fieldNames())


def archive_events(spark: SparkSession, pages: DataFrame, path: str, staging_root: str) -> int:
    """Archive the events of ``pages`` that the archive at ``path`` lacks; return how many.

    Rows already archived never change.  Ids roughly follow time, so the archive's files
    are read only where their ids overlap with those of the pages.
    """
    stage = store.scratch_path(staging_root, "archive")
    try:
        found = store.materialize(ops.events_to_archive(pages), store.join_path(stage, "found"))
        low, high = found.agg(F.min("id_num"), F.max("id_num")).first()
        if low is None:
            return 0
        known = read_archive(spark, path).where(F.col("id_num").between(low, high)).select("id_num")
        new = store.materialize(found.join(known, "id_num", "left_anti"), store.join_path(stage, "new"))
        added = new.count()
        if added:
            # The type stays a column of its own: a folder's name cannot hold every text.
            store.balanced(new.withColumn("kind", F.col("type")), "kind").write.mode("append").partitionBy("kind").parquet(path)
        return added
    finally:
        store.remove_own(spark, stage)
