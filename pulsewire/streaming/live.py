"""The whole live job: feed pages in, stored rollups and registry kept up to date.

Four streaming queries run side by side.  One ingests landed feed pages into messages; the
other three count those messages per minute by type, repository and actor, and the repository
query registers new names.  Each takes up new messages at its own trigger, open windows
included.

A stream must forget old windows at some point, so events later than its watermark are not
counted, and a message folder written again after a crash can be counted twice.
:func:`recount` repairs both: it compares the stored counts with those of all messages and
appends only the totals that differ.  After it, batches, restarts and lateness have left no trace.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire import config, schemas
from pulsewire.functions.times import seconds_of, utc_literal
from pulsewire.operators import rollups, wire
from pulsewire.plans import ingest
from pulsewire.sources import store
from pulsewire.streaming import feed as feed_stream
from pulsewire.streaming import rollups as rollup_stream

log = logging.getLogger(__name__)

#: Seconds between two recounts of a job that keeps running.
RECOUNT_SECONDS = 3600
#: Bytes of message files that a micro-batch of the rollups takes at most, roughly.
MESSAGE_BYTES = 256 << 20


def _utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def _differing(exact: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``exact`` whose key is not stored exactly once with the same end and count."""
    held = stored.groupBy(F.col("window_start").alias("__s"), F.col(key).alias("__k")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("window_end").alias("__e"), F.min("event_count").alias("__c"))
    same = (
        (exact["window_start"] == held["__s"]) & exact[key].eqNullSafe(held["__k"]) & (held["__n"] == 1)
        & (exact["window_end"] == held["__e"]) & (exact["event_count"] == held["__c"]))
    return exact.join(held, same, "left_anti")


def recount(
    spark: SparkSession,
    messages: DataFrame,
    *,
    store_root: str,
    staging_root: str,
    since=None,
    until=None,
    clock: Callable[[], _dt.datetime] = _utc_now,
) -> dict[str, int]:
    """Correct the stored rollups where they differ from a count of all ``messages``.

    Only windows that start in ``[since, until)`` are compared; by default all.  Leave out
    windows that a running stream still counts.  Names seen only in late messages are
    registered.  Returns the corrected rows per table and the number of new repositories.
    """
    columns = ("event_time", "type", "repo_name", "actor_login")
    parsed = wire.parse_messages(messages, keep=()).where(F.col("event_time").isNotNull()).select(*columns)
    bounds = F.lit(True)
    if since is not None:
        bounds = bounds & (F.col("window_start") >= utc_literal(since))
    if until is not None:
        bounds = bounds & (F.col("window_start") < utc_literal(until))
    counted = {"type_minutes": rollups.rollup_by_event_type, "repo_minutes": rollups.rollup_by_repo, "actor_minutes": rollups.rollup_by_actor}

    def correct(name: str) -> int:
        path, (_, key) = store.join_path(store_root, name), schemas.ROLLUPS[name]
        aside = store.scratch_path(staging_root, f"{name}-recount")
        stored = store.read_rollup(spark, path, name).where(bounds)
        wrong = store.materialize(_differing(counted[name](parsed).where(bounds), stored, key), aside)
        differing = wrong.count()
        if differing:
            store.append_totals(path, name, wrong)
        store.remove_own(spark, aside)
        return differing

    # The messages are read and decoded once for all four tables, which are corrected side by side.
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.count()
        with ThreadPoolExecutor(max_workers=len(counted) + 1) as pool:
            corrected = {name: pool.submit(correct, name) for name in counted}
            corrected["repo_registry"] = pool.submit(
                store.register_into, spark, store.join_path(store_root, "repo_registry"), parsed.select("repo_name"),
                utc_literal(clock()), staging_root, recent=True)
            out = {name: done.result() for name, done in corrected.items()}
    finally:
        parsed.unpersist()
    log.info("recount: %s", out)
    return out


def closed_until(spark: SparkSession, messages: DataFrame, watermark=config.WATERMARK) -> _dt.datetime | None:
    """The time before which a running stream has closed its windows, judged by the latest event."""
    latest = wire.parse_messages(messages, keep=()).agg(F.max(F.unix_micros("event_time"))).first()[0]
    if latest is None:
        return None
    seconds = latest / 1e6 - 2 * seconds_of(watermark) - config.WINDOW_SECONDS
    return _dt.datetime.fromtimestamp(seconds, _dt.timezone.utc)


def run_live(
    spark: SparkSession,
    pages: str,
    *,
    store_root: str,
    once: bool = False,
    max_files_per_trigger: int | None = None,
    max_message_bytes: int = MESSAGE_BYTES,
    recount_seconds: float = RECOUNT_SECONDS,
    clock: Callable[[], _dt.datetime] = _utc_now,
    **settings,
) -> None:
    """Ingest feed pages as they land in the folder ``pages`` and keep the store up to date.

    Runs until one of its queries stops, then stops the others.  With ``once`` it takes in
    what has landed, recounts all windows and returns.  Everything that a restart needs lies
    under ``store_root``; start again with the same folders to go on.
    ``max_files_per_trigger`` bounds the page files of an ingestion run.  A run writes any
    number of message files, so the rollups take messages by ``max_message_bytes``; parts
    of one run counted apart would also make each other late.  ``settings`` go to
    :func:`pulsewire.streaming.rollups.start_rollup_query`.
    """
    feed_root, staging = store.join_path(store_root, "_feed"), store.join_path(store_root, "_staging")
    checkpoints = store.join_path(store_root, "_checkpoints")
    trigger = {"availableNow": True} if once else None
    landed = feed_stream.read_page_stream(spark, pages, max_files_per_trigger)
    ingesting = feed_stream.start_feed_ingest(spark, landed, out_root=feed_root, checkpoint=store.join_path(checkpoints, "feed"), trigger=trigger)
    if once:
        rollup_stream.drain([ingesting])
    folder = store.join_path(feed_root, "messages")
    store.make_folder(spark, folder)
    messages = rollup_stream.read_message_stream(spark, folder, max_bytes_per_trigger=max_message_bytes)
    queries = rollup_stream.start_activity_rollups(
        spark, messages, store_root=store_root, checkpoint_root=checkpoints, staging_root=staging, clock=clock, trigger=trigger, **settings)

    def all_messages() -> DataFrame:
        return ingest.as_wire_messages(ingest.read_messages(spark, feed_root))

    if once:
        rollup_stream.drain(queries)
        recount(spark, all_messages(), store_root=store_root, staging_root=staging, clock=clock)
        return
    queries.append(ingesting)
    due = time.monotonic() + recount_seconds
    while all(query.isActive for query in queries):
        queries[0].awaitTermination(1)
        if time.monotonic() >= due:
            until = closed_until(spark, all_messages())
            if until is not None:
                recount(spark, all_messages(), store_root=store_root, staging_root=staging, until=until, clock=clock)
            due = time.monotonic() + recount_seconds
    rollup_stream.run_until_any_stops(spark, queries)

