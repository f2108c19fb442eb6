"""Continuous feed ingestion: feed pages as they land, to wire messages.

Each micro-batch of pages is one ingestion run (:mod:`pulsewire.plans.ingest`)
named by its batch id.  The id mark is persisted per poll after every batch and
reloaded from the polls before the batch, so it carries across micro-batches
and restarts, and a replayed batch is filtered by the mark from before it,
emitting its own events again into the same (overwritten) run folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsewire import schemas
from pulsewire.plans import ingest
from pulsewire.sources import tables

log = logging.getLogger(__name__)


def read_page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed pages as a stream, taking new files in modification-time order."""
    tables.allow_repeated_keys(spark)
    reader = spark.readStream.schema(schemas.FEED_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def start_feed_ingest(
    spark: SparkSession,
    pages: DataFrame,
    *,
    out_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    kafka: dict | None = None,
) -> StreamingQuery:
    """Start ingesting a page stream into ``out_root`` (messages, quarantine, marks)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = ingest.ingest_run(spark, batch, out_root=out_root, run_id=f"{batch_id:012d}", kafka=kafka)
        log.info("feed batch %d: %s", batch_id, counts)

    writer = pages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()
