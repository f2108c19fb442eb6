"""The streaming rollup job: message stream to stored per-minute counts.

Three independent queries read the message stream, decode it, and count per
1-minute event-time window by event type, repository and actor under a 2-minute
watermark.  Each runs in update mode: every trigger emits the running total of
every window it touched, and ``foreachBatch`` appends those rows beside the stored
table, whose readers take the newest total of each key.  A micro-batch replayed after
a restart adds the same totals again, so nothing counts twice, and no trigger reads
or rewrites what is stored.  Now and then the recent totals are folded into the table.  Offsets and aggregation state live in one checkpoint per
query; the repository query also registers repositories it has not seen yet,
stamped with the batch's write time.

Late data: a row is dropped when its window ends at or before the watermark, the
largest event time of earlier micro-batches minus the delay, so drops depend
on batch boundaries.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsewire import config, schemas
from pulsewire.functions.times import utc_literal
from pulsewire.operators import rollups, wire
from pulsewire.sources import store

log = logging.getLogger(__name__)

#: Micro-batches between two folds: an hour of 30-second triggers.
FOLD_EVERY = 120

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def kafka_source_options(bootstrap_servers: str, topic: str = config.TOPIC, starting: str = "earliest") -> dict[str, str]:
    """Options to read the event topic with Spark's Kafka source."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": starting}


def read_message_stream(
    spark: SparkSession,
    source: str | None = None,
    *,
    kafka: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The message source as a stream with the fixed wire-message columns.

    With ``kafka`` options it subscribes to the topic; otherwise it watches a
    folder of Parquet files holding landed messages, subfolders included, taking new
    files in modification-time order.  A micro-batch can be bounded by files or by
    bytes, not by both; bytes suit folders whose files differ in number and size.
    """
    if kafka is not None:
        df = spark.readStream.format("kafka").options(**kafka).load()
        return df.select(*schemas.WIRE_MESSAGES.fieldNames())
    # Folders that ingestion writes again after a crash may replace files between listing and reading.
    reader = spark.readStream.schema(schemas.WIRE_MESSAGES).options(recursiveFileLookup="true", ignoreMissingFiles="true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(source)


def rollup_stream(messages: DataFrame, name: str, *, window=config.WINDOW, watermark=config.WATERMARK) -> DataFrame:
    """The windowed, watermarked aggregation for one stored rollup."""
    parsed = wire.parse_messages(messages, keep=())
    if name == "type_minutes":
        return rollups.rollup_by_event_type(parsed, window=window, watermark=watermark)
    if name == "repo_minutes":
        return rollups.rollup_by_repo(parsed, window=window, watermark=watermark)
    if name == "actor_minutes":
        return rollups.rollup_by_actor(parsed, window=window, watermark=watermark)
    raise ValueError(f"unknown rollup {name!r}")


def _utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def _has_offsets(spark: SparkSession, checkpoint: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(store.join_path(checkpoint, "offsets"))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and len(fs.listStatus(hpath)) > 0


def start_rollup_query(
    spark: SparkSession,
    messages: DataFrame,
    name: str,
    *,
    store_path: str,
    checkpoint: str,
    staging_root: str,
    registry_path: str | None = None,
    clock: Callable[[], _dt.datetime] = _utc_now,
    trigger: dict | None = None,
    window=config.WINDOW,
    watermark=config.WATERMARK,
    resume: bool = False,
    state_store: str | None = None,
    state_partitions: int | None = None,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Start one rollup query that adds every micro-batch's totals to the rollup at ``store_path``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: every 30
    seconds; ``{"availableNow": True}`` drains what is there and stops).  With
    ``resume`` the checkpoint must already hold offsets: a lost checkpoint
    raises instead of silently recounting from zero.  ``state_store="rocksdb"``
    keeps aggregation state in RocksDB for large key counts.  ``state_partitions``
    sets the number of state partitions on a first start; a checkpoint keeps it
    from then on.  Recent totals are folded into the stored table after every
    ``fold_every`` micro-batches.
    """
    if resume and not _has_offsets(spark, checkpoint):
        raise FileNotFoundError(f"no streaming checkpoint to resume at {checkpoint}")
    settings = {}
    if state_store == "rocksdb":
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    store.finish_changes(spark, store_path.rstrip("/").rsplit("/", 1)[0])
    aggregated = rollup_stream(messages, name, window=window, watermark=watermark)
    _, key = schemas.ROLLUPS[name]

    own: list[str] = []  # folders that this query has written and that are not folded yet

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            written, added = batch.count(), 0
            if written:
                own.append(store.append_totals(store_path, name, batch))
            if registry_path is not None:
                stamp = utc_literal(clock())
                added = store.register_into(spark, registry_path, batch.select(F.col(key).alias("repo_name")), stamp, staging_root, recent=True)
            log.info("%s batch %d: written %d, new repositories %d", name, batch_id, written, added)
        finally:
            batch.unpersist()
        if (batch_id + 1) % fold_every == 0:
            store.fold_totals(spark, store_path, name)
            while own:
                store.remove_own(spark, own.pop())
            if registry_path is not None:
                store.fold_registry(spark, registry_path)

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{name}_{os.path.basename(checkpoint.rstrip('/'))}")
    )
    writer = writer.trigger(**(trigger or {"processingTime": config.TRIGGER}))
    previous = {setting: spark.conf.get(setting, None) for setting in settings}
    try:
        for setting, value in settings.items():
            spark.conf.set(setting, value)
        return writer.start()
    finally:
        # A started query keeps its own copy of the session settings.
        for setting, value in previous.items():
            spark.conf.unset(setting) if value is None else spark.conf.set(setting, value)


def start_activity_rollups(
    spark: SparkSession,
    messages: DataFrame,
    *,
    store_root: str,
    checkpoint_root: str,
    staging_root: str,
    clock: Callable[[], _dt.datetime] = _utc_now,
    trigger: dict | None = None,
    resume: bool = False,
    state_store: str | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the three rollup queries over one message stream; the repository query registers names."""
    queries = []
    for name in ("type_minutes", "repo_minutes", "actor_minutes"):
        queries.append(start_rollup_query(
            spark,
            messages,
            name,
            store_path=store.join_path(store_root, name),
            checkpoint=store.join_path(checkpoint_root, name),
            staging_root=staging_root,
            registry_path=store.join_path(store_root, "repo_registry") if name == "repo_minutes" else None,
            clock=clock,
            trigger=trigger,
            resume=resume,
            state_store=state_store,
            state_partitions=state_partitions,
        ))
    return queries


def run_until_any_stops(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block until one of ``queries`` stops, then stop the others; the first failure is raised.

    Other queries of the session, running or ended, play no part.
    """
    try:
        while queries and all(q.isActive for q in queries):
            queries[0].awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
