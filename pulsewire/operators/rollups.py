"""Event-time rollups of parsed messages.

Each rollup groups messages by an epoch-aligned tumbling window of their event
time and one key (event type, repository or actor).  Null event times join no
window; a null key is its own group; names are compared as exact text.

The same functions serve batch backfills and streams: pass ``watermark`` for a
streaming input and the aggregation keeps bounded state, evicting windows the
watermark has passed.  Counting is a partial-then-final aggregate, so a hot key
(one repository with a large share of all events) is pre-summed in every task
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewire import config
from pulsewire.functions.times import floor_time, seconds_of, utc_date


def _window_spec(window) -> str:
    return f"{int(round(seconds_of(window)))} seconds"


def windowed_counts(
    parsed: DataFrame,
    key: str,
    *,
    out: str | None = None,
    window=config.WINDOW,
    watermark: str | None = None,
    approx_distinct_of: str | None = None,
    exact_distinct_of: str | None = None,
) -> DataFrame:
    """``(window_start, window_end, <out>, event_count[, distinct ...])`` per window and key."""
    out = out or key
    events = parsed
    if watermark is not None:
        events = events.withWatermark("event_time", watermark)
    aggs = [F.count(F.lit(1)).alias("event_count")]
    if approx_distinct_of:
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(approx_distinct_of, F.lit(12))).alias("distinct_repo_count"))
    if exact_distinct_of:
        aggs.append(F.count_distinct(exact_distinct_of).alias("distinct_repos"))
    grouped = events.groupBy(F.window("event_time", _window_spec(window)).alias("__w"), F.col(key).alias(out))
    extra = (["distinct_repo_count"] if approx_distinct_of else []) + (["distinct_repos"] if exact_distinct_of else [])
    return grouped.agg(*aggs).select(
        F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
        out,
        "event_count",
        *extra,
    )


def rollup_by_event_type(parsed: DataFrame, *, window=config.WINDOW, watermark=None, with_distinct: bool = True) -> DataFrame:
    """Per window and event type: event count and approximate distinct repositories.

    ``distinct_repo_count`` is a HyperLogLog estimate, exact or nearly so for small
    groups and within about 2% for large ones; its state is a few kilobytes per group whatever the
    number of repositories, which is what makes it usable on a stream.
    """
    return windowed_counts(
        parsed, "type", out="event_type", window=window, watermark=watermark,
        approx_distinct_of="repo_name" if with_distinct else None,
    )


def exact_distinct_repos_by_type(parsed: DataFrame, *, window=config.WINDOW) -> DataFrame:
    """Per window and event type: event count and the exact number of distinct repositories."""
    return windowed_counts(parsed, "type", out="event_type", window=window, exact_distinct_of="repo_name")


def rollup_by_repo(parsed: DataFrame, *, window=config.WINDOW, watermark=None) -> DataFrame:
    """Per window and repository: event count."""
    return windowed_counts(parsed, "repo_name", window=window, watermark=watermark)


def rollup_by_actor(parsed: DataFrame, *, window=config.WINDOW, watermark=None) -> DataFrame:
    """Per window and actor: event count."""
    return windowed_counts(parsed, "actor_login", window=window, watermark=watermark)


def daily_distinct_repos_approx(parsed: DataFrame, *, rsd: float = config.DISTINCT_RSD) -> DataFrame:
    """Per UTC day and event type: exact event count and approximate distinct repositories."""
    timed = parsed.where(F.col("event_time").isNotNull())
    return timed.groupBy(utc_date(F.col("event_time")).alias("day"), F.col("type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.approx_count_distinct("repo_name", rsd).alias("distinct_repo_count"),
    )


def repo_first_seen_backfill(parsed: DataFrame) -> DataFrame:
    """Each repository stamped with the earliest event time at which it occurs.

    A backfill has no meaningful processing time, so event time stands in for
    the write time a live stream would use.
    """
    timed = parsed.where(F.col("event_time").isNotNull())
    return timed.groupBy("repo_name").agg(F.min("event_time").alias("first_seen_at"))


def rollup_type_sketches(parsed: DataFrame, *, window=config.WINDOW, lg_k: int = 12) -> DataFrame:
    """Per window and event type: event count and a mergeable HLL sketch of repository names.

    Unlike ``distinct_repo_count``, sketches can be unioned across windows, so the
    distinct repositories of any range of windows can be estimated later without
    rescanning messages.  ``lg_k`` 12 gives about 1.6% relative error.
    """
    timed = parsed.where(F.col("event_time").isNotNull())
    grouped = timed.groupBy(F.window("event_time", _window_spec(window)).alias("__w"), F.col("type").alias("event_type"))
    return grouped.agg(
        F.count(F.lit(1)).alias("event_count"),
        F.hll_sketch_agg("repo_name", lg_k).alias("repo_sketch"),
    ).select(F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), "event_type", "event_count", "repo_sketch")


def daily_sketches(minutes: DataFrame) -> DataFrame:
    """Per UTC day and event type, the counts and merged sketches of stored per-minute rows."""
    start = floor_time(F.col("window_start"), 86_400)
    days = minutes.groupBy(start.alias("window_start"), "event_type").agg(
        F.sum("event_count").alias("event_count"), F.hll_union_agg("repo_sketch").alias("repo_sketch"))
    return days.select("window_start", (F.col("window_start") + F.make_dt_interval(days=F.lit(1))).alias("window_end"), "event_type", "event_count", "repo_sketch")


def contributor_retention(parsed: DataFrame) -> DataFrame:
    """Of the actors first active on one UTC day, how many are active on each later day.

    Each actor's days are gathered as a set, at most one entry per day of history, so the
    events themselves are shuffled only once and already reduced.
    """
    named = parsed.where("event_time is not null and actor_login is not null")
    per_actor = named.groupBy("actor_login").agg(F.collect_set(utc_date(F.col("event_time"))).alias("days"))
    active = per_actor.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort_day", "day").agg(F.count(F.lit(1)).alias("active_actors"))
    # One row per pair of days.  All actors of a cohort are active on its first day.
    size = F.max(F.when(F.col("day") == F.col("cohort_day"), F.col("active_actors"))).over(Window.partitionBy("cohort_day"))
    sized = counts.withColumn("cohort_size", size)
    return sized.select(
        "cohort_day", "day", F.date_diff("day", "cohort_day").alias("day_number"), "cohort_size", "active_actors",
        (F.col("active_actors") / F.col("cohort_size")).alias("retention"))


def tagged_counts_and_names(parsed: DataFrame, *, window=config.WINDOW) -> DataFrame:
    """Per-window counts by type, repository and actor, plus the distinct repository names,
    from one grouping-sets aggregation, as ``table_name, window_start, window_end, name,
    event_count`` rows.

    The messages are read and decoded once and shuffled once for all four
    outputs; each task pre-sums its rows for every key before the shuffle.
    Registry rows (``repo_registry``) carry the epoch as both window bounds and
    a count of 0, so they line up with stored registry rows tagged the same way.
    """
    length = seconds_of(window)
    timed = parsed.where(F.col("event_time").isNotNull()).select(
        floor_time(F.col("event_time"), length).alias("window_start"), "type", "repo_name", "actor_login"
    )
    keys = ["window_start", "type", "repo_name", "actor_login"]
    agg = timed.groupingSets(
        [["window_start", "type"], ["window_start", "repo_name"], ["window_start", "actor_login"], ["repo_name"]],
        *keys,
    ).agg(
        F.count(F.lit(1)).cast("long").alias("event_count"),
        F.grouping("window_start").alias("__gw"),
        F.grouping("type").alias("__gt"),
        F.grouping("repo_name").alias("__gr"),
    )
    registry = F.col("__gw") == 1
    table = (
        F.when(registry, F.lit("repo_registry"))
        .when(F.col("__gt") == 0, F.lit("type_minutes"))
        .when(F.col("__gr") == 0, F.lit("repo_minutes"))
        .otherwise(F.lit("actor_minutes"))
    )
    name = (
        F.when(registry | (F.col("__gr") == 0), F.col("repo_name"))
        .when(F.col("__gt") == 0, F.col("type"))
        .otherwise(F.col("actor_login"))
    )
    epoch = F.timestamp_seconds(F.lit(0))
    start = F.when(registry, epoch).otherwise(F.col("window_start"))
    end = F.when(registry, epoch).otherwise(F.col("window_start") + F.make_dt_interval(secs=F.lit(length)))
    return agg.select(
        table.alias("table_name"),
        start.alias("window_start"),
        end.alias("window_end"),
        name.alias("name"),
        F.when(registry, F.lit(0).cast("long")).otherwise(F.col("event_count")).alias("event_count"),
    )
