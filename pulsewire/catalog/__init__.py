"""Ready-to-run batch jobs over a folder of tables, one per question.

Each job takes a Spark session and a folder holding ``<table>.parquet`` exports
(``wire_messages``, ``feed_pages``, ``type_minutes``, ``repo_minutes``,
``actor_minutes``, ``repo_registry``), reads what it needs with fixed schemas,
and returns a DataFrame.  Jobs that write (rollups, merges, quarantine, message
folders) put their output in a fresh folder under ``work=``, by default under
the session's checkpoint directory (``spark.checkpoint.dir``), which on a
cluster is shared storage.

Trailing-window reports default to a whole-history view: ``as_of`` is the end of
the data (the latest stored window end, stamp or event time) and the lookback
reaches back to the earliest row.  Pass ``as_of`` and ``lookback_minutes`` to
answer the live dashboard question instead; a lookback of ``None`` or ``0``
means 30 minutes there.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire import config
from pulsewire.functions.times import floor_time, to_utc_datetime, utc_date, utc_literal
from pulsewire.operators import archive as archive_ops
from pulsewire.operators import dashboard, feed, insights, merge, rollups, wire
from pulsewire.plans import archive, compact, ingest
from pulsewire.plans import backfill as backfill_plan
from pulsewire.sources import store, tables

ALL = "all"


# ---------------------------------------------------------------- helpers


def work_dir(spark: SparkSession, label: str, root: str | None = None) -> str:
    """A fresh folder for one job's output under ``root`` or the session's checkpoint directory."""
    if root is None:
        root = spark.sparkContext.getCheckpointDir()
        if not root:
            raise ValueError("no work_dir given and spark.checkpoint.dir is not set")
    return store.scratch_path(root, label)


def _span(df: DataFrame, start: str, end: str) -> tuple[_dt.datetime | None, _dt.datetime | None]:
    """Earliest ``start`` and latest ``end`` of a table, as UTC datetimes (one small aggregate)."""
    row = df.agg(F.min(F.unix_micros(start)).alias("lo"), F.max(F.unix_micros(end)).alias("hi")).first()
    conv = (lambda us: None if us is None else _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=us))
    return conv(row["lo"]), conv(row["hi"])


def _window(df: DataFrame, as_of, lookback_minutes, start: str, end: str):
    """Resolve ``as_of`` and the lookback; ``ALL`` spans the table's whole history."""
    if as_of is not None and lookback_minutes != ALL:
        return as_of, lookback_minutes
    lo, hi = _span(df, start, end)
    if as_of is None:
        as_of = hi or _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    if lookback_minutes == ALL:
        if lo is None:
            return as_of, config.LOOKBACK_MINUTES
        micros = (to_utc_datetime(as_of) - lo) // _dt.timedelta(microseconds=1)
        lookback_minutes = max(1, -(-micros // 60_000_000))
    return as_of, lookback_minutes


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return wire.parse_messages(tables.wire_messages(spark, folder))


# ------------------------------------------------ stored-rollup dashboard


def trending_repos(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL, k: int = config.TOP_K) -> DataFrame:
    """Repositories with the sharpest rise in activity: recent half of the lookback against the earlier half."""
    rm = tables.repo_minutes(spark, folder)
    as_of, lookback = _window(rm, as_of, lookback_minutes, "window_start", "window_end")
    return dashboard.trending_repos(rm, as_of, lookback, k)


def top_active_repos(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL, k: int = config.TOP_K) -> DataFrame:
    """Most active repositories in the lookback by total stored events."""
    rm = tables.repo_minutes(spark, folder)
    as_of, lookback = _window(rm, as_of, lookback_minutes, "window_start", "window_end")
    return dashboard.top_active_repos(rm, as_of, lookback, k)


def top_contributors(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL, k: int = config.TOP_K) -> DataFrame:
    """Most active actors in the lookback; bots and ``unknown`` are not filtered."""
    am = tables.actor_minutes(spark, folder)
    as_of, lookback = _window(am, as_of, lookback_minutes, "window_start", "window_end")
    return dashboard.top_contributors(am, as_of, lookback, k)


def top_event_types(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL, k: int = config.TOP_K) -> DataFrame:
    """Total events per event type in the lookback, most active first."""
    tm = tables.type_minutes(spark, folder)
    as_of, lookback = _window(tm, as_of, lookback_minutes, "window_start", "window_end")
    return dashboard.top_event_types(tm, as_of, lookback, k)


def total_event_count(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL) -> DataFrame:
    """Total events in the lookback, a liveness figure."""
    tm = tables.type_minutes(spark, folder)
    as_of, lookback = _window(tm, as_of, lookback_minutes, "window_start", "window_end")
    return dashboard.total_event_count(tm, as_of, lookback)


def activity_by_category(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL) -> DataFrame:
    """Events in the lookback grouped into activity categories, largest first."""
    tm = tables.type_minutes(spark, folder)
    as_of, lookback = _window(tm, as_of, lookback_minutes, "window_start", "window_end")
    return dashboard.activity_by_category(tm, as_of, lookback)


def category_counts_over_time(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL) -> DataFrame:
    """Per stored window: event counts by activity category."""
    tm = tables.type_minutes(spark, folder)
    as_of, lookback = _window(tm, as_of, lookback_minutes, "window_start", "window_end")
    return dashboard.category_counts_over_time(tm, as_of, lookback)


def event_counts_over_time(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL) -> DataFrame:
    """Stored per-minute counts by type, oldest first, numbered."""
    tm = tables.type_minutes(spark, folder)
    as_of, lookback = _window(tm, as_of, lookback_minutes, "window_start", "window_end")
    return dashboard.event_counts_over_time(tm, as_of, lookback)


def event_volume_pivot(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL) -> DataFrame:
    """The per-type series in wide form for the volume chart: a map from type to count per window."""
    tm = tables.type_minutes(spark, folder)
    as_of, lookback = _window(tm, as_of, lookback_minutes, "window_start", "window_end")
    return dashboard.event_volume_pivot(tm, as_of, lookback)


def event_type_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Every event type in the per-type rollup with its activity category."""
    return dashboard.event_type_categories(tables.type_minutes(spark, folder))


def new_repos(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL, k: int = config.TOP_K) -> DataFrame:
    """Repositories whose registry stamp falls in the lookback, newest first."""
    reg = tables.repo_registry(spark, folder)
    as_of, lookback = _window(reg, as_of, lookback_minutes, "first_seen_at", "first_seen_at")
    return dashboard.new_repos(reg, as_of, lookback, k)


def trending_repos_by_lookback(spark: SparkSession, folder: str, as_of=None, k: int = config.TOP_K) -> DataFrame:
    """Trending repositories for every lookback the dashboard offers (5 to 120 minutes)."""
    rm = tables.repo_minutes(spark, folder)
    if as_of is None:
        as_of = _span(rm, "window_start", "window_end")[1] or _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return dashboard.trending_repos_by_lookback(rm, as_of, config.DASHBOARD_LOOKBACKS, k)


def hourly_trending_repos(
    spark: SparkSession, folder: str, first_hour=None, last_hour=None, lookback_minutes=None, k: int = config.TOP_K
) -> DataFrame:
    """Trending repositories at every hour boundary of a range, never seeing the future.

    The range defaults to every hour boundary from the first stored window's
    hour to the hour after the last stored window.
    """
    rm = tables.repo_minutes(spark, folder)
    if first_hour is None or last_hour is None:
        lo, hi = _span(rm, "window_start", "window_start")
        if lo is None:
            lo = hi = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        first_hour = first_hour or lo.replace(minute=0, second=0, microsecond=0)
        last_hour = last_hour or hi.replace(minute=0, second=0, microsecond=0) + _dt.timedelta(hours=1)
    return dashboard.hourly_trending_repos(rm, first_hour, last_hour, lookback_minutes, k)


# ------------------------------------------------------- from messages


def _messages_window(parsed: DataFrame, as_of, lookback_minutes):
    return _window(parsed.where(F.col("event_time").isNotNull()), as_of, lookback_minutes, "event_time", "event_time")


def _rollup_window(parsed: DataFrame, as_of, lookback_minutes):
    """``_window`` of the 1-minute rollup of ``parsed``, read off the event times.

    The rollup's first window starts at the minute of the earliest event and its
    last ends a minute after the minute of the latest, so the span needs only a
    min/max over one decoded field, not the rollup itself.
    """
    if as_of is not None and lookback_minutes != ALL:
        return as_of, lookback_minutes
    timed = parsed.where(F.col("event_time").isNotNull()).select(
        floor_time(F.col("event_time"), config.WINDOW_SECONDS).alias("ws")
    ).select("ws", (F.col("ws") + F.expr(f"INTERVAL {config.WINDOW_SECONDS} SECONDS")).alias("we"))
    return _window(timed, as_of, lookback_minutes, "ws", "we")


def trending_repos_from_messages(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL, k: int = config.TOP_K) -> DataFrame:
    """Trending repositories straight from landed messages, via a fresh per-minute repository rollup."""
    parsed = _parsed(spark, folder)
    as_of, lookback = _rollup_window(parsed, as_of, lookback_minutes)
    return dashboard.trending_repos(rollups.rollup_by_repo(parsed), as_of, lookback, k)


def top_contributors_from_messages(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL, k: int = config.TOP_K) -> DataFrame:
    """Top actors straight from landed messages, via a fresh per-minute actor rollup."""
    parsed = _parsed(spark, folder)
    as_of, lookback = _rollup_window(parsed, as_of, lookback_minutes)
    return dashboard.top_contributors(rollups.rollup_by_actor(parsed), as_of, lookback, k)


def activity_by_category_from_messages(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL) -> DataFrame:
    """Category breakdown straight from landed messages, via a fresh per-minute type rollup."""
    parsed = _parsed(spark, folder)
    as_of, lookback = _rollup_window(parsed, as_of, lookback_minutes)
    counts = rollups.rollup_by_event_type(parsed, with_distinct=False)
    return dashboard.activity_by_category(counts, as_of, lookback)


def new_repos_event_time(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL, k: int = config.TOP_K) -> DataFrame:
    """Repositories whose earliest event time falls in the lookback, newest first."""
    first_seen = rollups.repo_first_seen_backfill(_parsed(spark, folder))
    as_of, lookback = _window(first_seen, as_of, lookback_minutes, "first_seen_at", "first_seen_at")
    return dashboard.new_repos(first_seen, as_of, lookback, k)


def parse_wire_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded against the wire schema, with its event time."""
    return _parsed(spark, folder)


def quarantine_wire_messages(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Messages that join no time window, written to their own table with the reason."""
    path = work_dir(spark, "quarantine", work)
    wire.quarantine_messages(tables.wire_messages(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message values delivered more than once."""
    return wire.duplicate_messages(tables.wire_messages(spark, folder))


def event_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per message: lateness against the watermark implied by arrival order."""
    return wire.event_lateness(tables.wire_messages(spark, folder))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Message count, bytes and time range per topic partition and key."""
    return wire.partition_load(tables.wire_messages(spark, folder))


def ingest_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per event-time hour: delay percentiles from event time to broker arrival."""
    return wire.ingest_delay_percentiles(tables.wire_messages(spark, folder))


def rollup_by_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and event type: event count and approximate distinct repositories."""
    return rollups.rollup_by_event_type(_parsed(spark, folder))


def exact_distinct_repos_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and event type: event count and exact distinct repositories."""
    return rollups.exact_distinct_repos_by_type(_parsed(spark, folder))


def rollup_by_repo(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per minute and repository: event count, written partitioned by date."""
    path = work_dir(spark, "repo_minutes", work)
    store.write_rollup(rollups.rollup_by_repo(_parsed(spark, folder)), path)
    return store.read_rollup(spark, path, "repo_minutes")


def rollup_by_actor(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per minute and actor: event count, written partitioned by date."""
    path = work_dir(spark, "actor_minutes", work)
    store.write_rollup(rollups.rollup_by_actor(_parsed(spark, folder)), path)
    return store.read_rollup(spark, path, "actor_minutes")


def repo_rollup_custom_window(spark: SparkSession, folder: str, window_minutes: float = 60) -> DataFrame:
    """Repository counts over tumbling windows of a chosen length (hourly by default)."""
    return rollups.rollup_by_repo(_parsed(spark, folder), window=window_minutes * 60)


def repo_first_seen_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository with the earliest event time at which it occurs."""
    return rollups.repo_first_seen_backfill(_parsed(spark, folder))


def daily_distinct_repos_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and event type: approximate distinct active repositories."""
    return rollups.daily_distinct_repos_approx(_parsed(spark, folder))


def distinct_repos_over_lookback(spark: SparkSession, folder: str, as_of=None, lookback_minutes=ALL) -> DataFrame:
    """Per event type: distinct active repositories over the lookback, from mergeable per-minute sketches."""
    parsed = _parsed(spark, folder)
    as_of, lookback = _rollup_window(parsed, as_of, lookback_minutes)
    return dashboard.distinct_repos_over_lookback(rollups.rollup_type_sketches(parsed), as_of, lookback)


def type_minutes_sketches(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per minute and per day: events by type with a mergeable sketch of their repositories.

    The minute rows are stored first, and the day rows come from those, not from messages.
    """
    root = work_dir(spark, "type_sketches", work)
    minutes, days = store.join_path(root, "minute"), store.join_path(root, "day")
    store.write_rollup(rollups.rollup_type_sketches(_parsed(spark, folder)), minutes)
    store.write_rollup(rollups.daily_sketches(spark.read.parquet(minutes).drop(*store.PARTITIONS)), days)
    stored = spark.read.parquet(minutes).withColumn("grain", F.lit("minute")).unionByName(spark.read.parquet(days).withColumn("grain", F.lit("day")))
    return stored.select("grain", "window_start", "window_end", "event_type", "event_count",
                         F.hll_sketch_estimate("repo_sketch").alias("distinct_repo_count"), "repo_sketch")


def clean_event_table(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Each event of the landed messages once, written by date; invalid messages go to quarantine."""
    root = work_dir(spark, "clean_events", work)
    messages = tables.wire_messages(spark, folder)
    wire.invalid_events(messages).write.parquet(store.join_path(root, "quarantine"))
    events = wire.clean_events(messages)
    dated = events.withColumn("dt", utc_date(F.col("event_time")))
    store.balanced(dated, "dt").write.partitionBy("dt").parquet(store.join_path(root, "events"))
    return spark.read.schema(events.schema).parquet(store.join_path(root, "events")).select(*events.columns)


def contributor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Actors grouped by the day they first appear, and how many of them are active on each later day."""
    return rollups.contributor_retention(_parsed(spark, folder))


def repo_bus_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository, how few people made half of its code activity."""
    return insights.repo_bus_factor(wire.clean_events(tables.wire_messages(spark, folder)))


def activity_anomalies(spark: SparkSession, folder: str, hours: int = 24, deviations: int = 3, least: int = 10) -> DataFrame:
    """Hours in which an event type, repository or actor is far busier or quieter than in the day before."""
    return insights.activity_anomalies(wire.clean_events(tables.wire_messages(spark, folder)), hours, deviations, least)


# ------------------------------------------------------------------ feed


def raw_event_archive(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every event that any feed showed, once, with its full payload, archived by event type."""
    root = work_dir(spark, "archive", work)
    path = store.join_path(root, "events")
    archive.archive_events(spark, tables.feed_pages(spark, folder), path, store.join_path(root, "_staging"))
    return archive.read_archive(spark, path)


def repo_daily_report(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per repository and day, from archived payloads: contributors, commits, pull requests, issues, stars, forks and releases."""
    return archive_ops.repo_daily_report(raw_event_archive(spark, folder, work))


def commit_log(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The table of all pushed commits, each once, written from archived payloads."""
    commits = archive_ops.commit_log(raw_event_archive(spark, folder, work))
    return store.materialize(commits, store.join_path(work_dir(spark, "commits", work), "commits"))


def ticket_timelines(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Issues and pull requests from opening to first answer and closing, from archived payloads."""
    return archive_ops.ticket_timelines(raw_event_archive(spark, folder, work))


def explode_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every readable feed page."""
    return feed.explode_feed_pages(tables.feed_pages(spark, folder))


def new_events_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Feed elements above the id mark of earlier polls."""
    return feed.new_events_by_id(tables.feed_pages(spark, folder))


def validate_raw_events(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Unseen feed events, accepted or rejected with a reason; rejects are written to quarantine."""
    pages = tables.feed_pages(spark, folder)
    path = work_dir(spark, "rejected_events", work)
    feed.rejected_events(feed.annotate(pages)).write.mode("overwrite").parquet(path)
    return feed.validate_raw_events(pages)


def flatten_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted feed events with actor and repository lifted to columns."""
    return feed.flatten_raw_events(tables.feed_pages(spark, folder))


def replay_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each poll's emitted events numbered in publishing order."""
    return feed.replay_order(tables.feed_pages(spark, folder))


def encode_wire_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted feed events encoded as message key and JSON value."""
    return feed.encode_wire_messages(tables.feed_pages(spark, folder))


def feed_poll_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: outcome, page size, overlap and event counts."""
    return feed.poll_stats(tables.feed_pages(spark, folder))


def feed_lost_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events that reached the feed but were never ingested."""
    return feed.lost_events(tables.feed_pages(spark, folder))


def feed_poll_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per readable poll: the delay from the newest event on the page to the fetch."""
    return feed.poll_lag(tables.feed_pages(spark, folder))


def feed_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Ingest all landed feed pages into wire messages; returns the written messages."""
    out = work_dir(spark, "feed_ingest", work)
    ingest.ingest_run(spark, tables.feed_pages(spark, folder), out_root=out, run_id="0")
    return ingest.read_messages(spark, out, dedupe=False)


# ---------------------------------------------------------------- merges


def _import_store(spark: SparkSession, folder: str, names: tuple[str, ...], work: str | None) -> tuple[str, str]:
    root = work_dir(spark, "store", work)
    backfill_plan.import_tables(spark, {n: tables.read_named(spark, folder, n) for n in names}, root)
    return root, store.join_path(root, "_staging")


def _upsert(spark: SparkSession, folder: str, name: str, work: str | None) -> DataFrame:
    """The table ``name`` after a merge with what the messages add up to.

    Only stored hours that the updates touch are copied and merged; the rest of the
    table is read where it lies.
    """
    root = work_dir(spark, "store", work)
    path = store.join_path(root, name)
    parsed = _parsed(spark, folder).where(F.col("event_time").isNotNull())
    updates = store.materialize(backfill_plan.compute_updates(parsed)[name], store.join_path(root, "_updates"))
    stored = store.with_partitions(tables.read_named(spark, folder, name))
    hours = store.with_partitions(updates).select(*store.PARTITIONS).distinct()
    touched = stored.join(hours, list(store.PARTITIONS), "left_semi").drop(*store.PARTITIONS)
    if not touched.isEmpty():
        store.write_rollup(touched, path)
    store.merge_into_rollup(spark, path, name, updates, store.join_path(root, "_staging"), stage=False)
    untouched = stored.join(hours, list(store.PARTITIONS), "left_anti").drop(*store.PARTITIONS)
    return store.read_rollup(spark, path, name).unionByName(untouched)


def upsert_repo_rollup(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Merge repository counts recomputed from messages into ``repo_minutes``."""
    return _upsert(spark, folder, "repo_minutes", work)


def upsert_actor_rollup(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Merge actor counts recomputed from messages into ``actor_minutes``."""
    return _upsert(spark, folder, "actor_minutes", work)


def upsert_type_rollup(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Merge event-type counts and distinct estimates recomputed from messages into ``type_minutes``."""
    return _upsert(spark, folder, "type_minutes", work)


def _default_seen_at(messages: DataFrame):
    """Latest arrival time, read as epoch microseconds so no local time zone is involved."""
    return _span(messages, "timestamp", "timestamp")[1] or _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def register_new_repos(spark: SparkSession, folder: str, seen_at=None, work: str | None = None) -> DataFrame:
    """Insert repositories seen in messages but not yet registered, stamped ``seen_at``.

    ``seen_at`` defaults to the latest message arrival, the write time of a batch
    holding all of them.  Returns the registry with ``is_new`` on added rows.
    """
    messages = tables.wire_messages(spark, folder)
    seen_at = seen_at or _default_seen_at(messages)
    root, staging = _import_store(spark, folder, ("repo_registry",), work)
    path = store.join_path(root, "repo_registry")
    before = store.read_registry(spark, path)
    snapshot = store.materialize(before, store.join_path(root, "_registry_before"))
    candidates = wire.parse_messages(messages).where(F.col("event_time").isNotNull()).select("repo_name")
    store.register_into(spark, path, candidates, utc_literal(seen_at), staging)
    after = store.read_registry(spark, path)
    old = snapshot.select(F.col("repo_name").alias("__old"))
    added = after.join(old, after["repo_name"].eqNullSafe(old["__old"]), "left_anti")
    return merge.register_result(snapshot, added)


def upsert_write_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted, changed and unchanged per table for one merge, measured before writing.

    The messages are decoded and aggregated once for all four tables, and one
    join against the union of the stored tables measures them all.
    """
    parsed = _parsed(spark, folder)
    updates = rollups.tagged_counts_and_names(parsed)
    epoch = F.timestamp_seconds(F.lit(0))
    targets = [
        tables.read_named(spark, folder, name).select(
            F.lit(name).alias("table_name"), "window_start", "window_end", F.col(key).alias("name"), "event_count"
        )
        for name, key in (("type_minutes", "event_type"), ("repo_minutes", "repo_name"), ("actor_minutes", "actor_login"))
    ]
    targets.append(tables.repo_registry(spark, folder).select(
        F.lit("repo_registry").alias("table_name"), epoch.alias("window_start"), epoch.alias("window_end"),
        F.col("repo_name").alias("name"), F.lit(0).cast("long").alias("event_count"),
    ))
    stored = targets[0]
    for t in targets[1:]:
        stored = stored.unionByName(t)
    return merge.merge_metrics_tagged(stored, updates, ("type_minutes", "repo_minutes", "actor_minutes", "repo_registry"))


def backfill_activity_rollups(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Backfill all landed messages into the stored rollups and registry; returns the final rollups."""
    names = ("type_minutes", "repo_minutes", "actor_minutes", "repo_registry")
    root, staging = _import_store(spark, folder, names, work)
    backfill_plan.backfill(
        spark,
        tables.wire_messages(spark, folder),
        store_root=root,
        staging_root=staging,
        quarantine_path=store.join_path(root, "quarantine"),
    )
    return backfill_plan.read_rollups_long(spark, root)


def compact_stored_rollups(spark: SparkSession, folder: str, as_of=None, keep_minutes: float = max(config.DASHBOARD_LOOKBACKS),
                           work: str | None = None) -> DataFrame:
    """Move stored per-minute rows older than any dashboard lookback into hourly tables; returns all six tables."""
    root, _ = _import_store(spark, folder, backfill_plan.ROLLUP_NAMES, work)
    compact.compact(spark, root, as_of, keep_minutes)
    return compact.read_all(spark, root)


# ------------------------------------------------------- reference SQL


def reference_sql() -> dict[str, str]:
    """DuckDB statements stating what some jobs return, keyed by job name.

    Each ``<job>.sql`` file beside this module computes the job's default
    answer over the tables registered as views under their names.  Tests run
    them against the Spark jobs.
    """
    from importlib import resources

    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
