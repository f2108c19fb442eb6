"""Feed ingestion job: landed feed pages to wire messages, restartable.

One *run* ingests a set of polls (each feed's polls in ``poll_seq`` order, later
than the polls of earlier runs).  It

1. reloads the id mark of each feed from the mark store: the mark after the
   latest stored poll *before* the run's first poll, so a repeated run is
   filtered by earlier polls only, never by its own;
2. computes marks, rejects and messages for the run's pages in one plan;
3. writes the messages (keyed by event type) to the message folder or a topic,
   rejected events and unreadable pages to quarantine, and then the mark after
   each poll.

Every output of a run lives under ``run=<run_id>`` and is overwritten when the
run repeats, so a crashed run can simply be run again.  Readers keep one copy
per ``(feed, poll_seq, emit_seq)``, which makes the union of any sequence of
runs equal to a single uninterrupted run.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire import config
from pulsewire.operators import feed as feed_ops
from pulsewire.sources.store import join_path
from pulsewire.sources.tables import _exists

log = logging.getLogger(__name__)

MARK_COLUMNS = ["feed", "poll_seq", "mark_after"]


def kafka_options(bootstrap_servers: str, topic: str = config.TOPIC) -> dict[str, str]:
    """Producer options for publishing messages to a Kafka topic from Spark.

    Every message must be acknowledged by all replicas, sends are retried, and
    records are batched for up to 50 ms.  A failed send fails the task, and
    Spark retries it, instead of losing the event.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.linger.ms": "50",
    }


def publish(messages: DataFrame, *, folder: str | None = None, run_id: str = "0", kafka: dict | None = None) -> None:
    """Write messages to a Kafka topic (``kafka`` options) or to ``folder/run=<run_id>``."""
    if kafka is not None:
        messages.select("key", "value").write.format("kafka").options(**kafka).save()
        return
    messages.withColumn("topic", F.lit(config.TOPIC)).write.mode("overwrite").parquet(join_path(folder, f"run={run_id}"))


def load_seed(spark: SparkSession, mark_store: str, pages: DataFrame, run_id: str) -> DataFrame | None:
    """Per feed: the stored mark after the latest poll before the run's first poll.

    The run's own folder is left out: a repeated run overwrites it while this is still read.
    """
    if not _exists(spark, mark_store):
        return None
    found = spark.read.parquet(mark_store).select(*MARK_COLUMNS).schema
    # ``run`` is read as text; inferred as a number it would lose leading zeros.
    stored = spark.read.schema(found.add("run", "string")).parquet(mark_store).where(F.col("run") != run_id).select(*MARK_COLUMNS)
    firsts = pages.groupBy("feed").agg(F.min("poll_seq").alias("__first"))
    earlier = stored.join(firsts, "feed").where(F.col("poll_seq") < F.col("__first"))
    return earlier.groupBy("feed").agg(F.max("mark_after").alias("seed_mark"))


def ingest_run(
    spark: SparkSession,
    pages: DataFrame,
    *,
    out_root: str,
    run_id: str,
    kafka: dict | None = None,
    block_polls: int = 1024,
) -> dict:
    """Ingest one run of feed pages; return counts of messages, rejects and unreadable pages.

    Layout under ``out_root``: ``messages/``, ``quarantine_events/``,
    ``quarantine_pages/`` and ``marks/``, each with one ``run=<run_id>`` folder
    per run.
    """
    mark_store = join_path(out_root, "marks")
    seed = load_seed(spark, mark_store, pages, run_id)
    # Bodies are by far the largest part of the input: they are parsed once, for every output.
    read = feed_ops.read_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    elements = read.where(F.col("pos").isNotNull())
    marks = feed_ops.page_marks(pages, elements, seed, block_polls).select(*MARK_COLUMNS, "mark_before").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        marks.count()  # from here on the size of this short table is known, and joins can use it
        annotated = feed_ops.judge(elements, marks)
        messages = feed_ops.ingest_messages(annotated)
        publish(messages, folder=join_path(out_root, "messages"), run_id=run_id, kafka=kafka)
        feed_ops.rejected_events(annotated).write.mode("overwrite").parquet(
            join_path(out_root, "quarantine_events", f"run={run_id}")
        )
        unreadable = read.where(F.col("unreadable").isNotNull()).select("feed", "poll_seq", "fetched_at", "status", F.col("unreadable").alias("reason"))
        unreadable.write.mode("overwrite").parquet(join_path(out_root, "quarantine_pages", f"run={run_id}"))
        # Marks last: a stored mark never covers a poll whose messages are missing.
        marks.select(*MARK_COLUMNS).write.mode("overwrite").parquet(join_path(mark_store, f"run={run_id}"))
        counts = annotated.agg(
            F.count_if("accepted").alias("messages"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        ).first().asDict()
    finally:
        marks.unpersist()
        read.unpersist()
    log.info("feed ingest run %s: %s", run_id, counts)
    return counts


def read_messages(spark: SparkSession, out_root: str, dedupe: bool = True) -> DataFrame:
    """All messages written by the runs under ``out_root``.

    With ``dedupe`` (needed when runs may have repeated polls), one copy per
    ``(feed, poll_seq, emit_seq)`` is kept.
    """
    path = join_path(out_root, "messages")
    if not _exists(spark, path):
        return spark.createDataFrame([], "feed string, poll_seq bigint, emit_seq int, id string, type string, "
                                         "actor_login string, repo_name string, created_at string, key binary, value binary")
    df = spark.read.parquet(path).select(*feed_ops.MESSAGE_COLUMNS)
    return df.dropDuplicates(["feed", "poll_seq", "emit_seq"]) if dedupe else df


def as_wire_messages(messages: DataFrame) -> DataFrame:
    """Ingested messages in the wire-message shape the rollups read.

    ``(feed, poll_seq, emit_seq)`` becomes the message position; offline there is
    no broker, so the arrival time is unknown and left null.
    """
    return messages.select(
        "key",
        "value",
        F.lit(config.TOPIC).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )

