"""Trailing-window questions over the stored rollups and the first-seen registry.

Every query keeps stored rows whose ``window_start`` is at or after
``as_of - lookback``, with no upper bound, counting them as they are (duplicate
keys included).  A window that straddles the cutoff is left out whole.
``as_of`` is an explicit parameter: one clock for a whole dashboard refresh.

Ties in every ranking are broken by the name ascending with nulls first, so the
answers are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewire import config
from pulsewire.functions.categories import categorize
from pulsewire.functions.change import percent_change
from pulsewire.functions.ranking import top_k, top_k_per_group, with_sequence
from pulsewire.functions.times import cutoff_of, effective_lookback, minutes_interval, utc_date, utc_literal


def in_lookback(df: DataFrame, as_of, lookback_minutes=None, time_col: str = "window_start") -> DataFrame:
    """Rows with ``time_col >= as_of - lookback``.

    On a date-partitioned store (a ``dt`` column), the same bound is also stated
    on ``dt`` so whole partitions before the cutoff are never listed or read.
    """
    cutoff = cutoff_of(as_of, lookback_minutes)
    cond = F.col(time_col) >= cutoff
    if "dt" in df.columns:
        cond = cond & (F.col("dt") >= utc_date(cutoff))
    return df.where(cond)


def _totals(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.sum("event_count").cast("long").alias("total_events"))


def _ranked_totals(rows: DataFrame, key: str, k: int) -> DataFrame:
    totals = _totals(rows, key)
    ranked = top_k(totals, [F.col("total_events").desc(), F.col(key).asc_nulls_first()], k)
    return ranked.select(F.col("rank").cast("int"), key, "total_events")


def event_counts_over_time(type_minutes: DataFrame, as_of, lookback_minutes=None) -> DataFrame:
    """Stored per-minute counts by type in the lookback, oldest first, numbered by ``seq``.

    Rows are not aggregated and no rows are added for empty minutes.  Numbering
    sorts with a range shuffle and assigns numbers per partition (see
    :func:`pulsewire.functions.ranking.with_sequence`), so no task holds all rows.
    """
    rows = in_lookback(type_minutes, as_of, lookback_minutes).select("window_start", "event_type", "event_count")
    # Duplicate keys may come in any order; ordering them by count makes the numbering repeatable.
    order = [F.col("window_start").asc(), F.col("event_type").asc_nulls_first(), F.col("event_count").asc()]
    numbered = with_sequence(rows, order)
    return numbered.select("seq", "window_start", "event_type", "event_count")


def top_event_types(type_minutes: DataFrame, as_of, lookback_minutes=None, k: int = config.TOP_K) -> DataFrame:
    """Total events per event type in the lookback, most active first, top ``k``."""
    return _ranked_totals(in_lookback(type_minutes, as_of, lookback_minutes), "event_type", k)


def top_active_repos(repo_minutes: DataFrame, as_of, lookback_minutes=None, k: int = config.TOP_K) -> DataFrame:
    """Total events per repository in the lookback, most active first, top ``k``."""
    return _ranked_totals(in_lookback(repo_minutes, as_of, lookback_minutes), "repo_name", k)


def top_contributors(actor_minutes: DataFrame, as_of, lookback_minutes=None, k: int = config.TOP_K) -> DataFrame:
    """Total events per actor in the lookback, most active first; bots and ``unknown`` included."""
    return _ranked_totals(in_lookback(actor_minutes, as_of, lookback_minutes), "actor_login", k)


def total_event_count(type_minutes: DataFrame, as_of, lookback_minutes=None) -> DataFrame:
    """One row: total events in the lookback, 0 when there are none."""
    rows = in_lookback(type_minutes, as_of, lookback_minutes)
    return rows.agg(F.coalesce(F.sum("event_count"), F.lit(0)).cast("long").alias("total"))


def activity_by_category(type_minutes: DataFrame, as_of, lookback_minutes=None) -> DataFrame:
    """Events in the lookback grouped into activity categories, largest first.

    Categories without events are absent.  The totals sum to
    :func:`total_event_count` for the same lookback.
    """
    rows = in_lookback(type_minutes, as_of, lookback_minutes)
    totals = rows.groupBy(categorize(F.col("event_type")).alias("category")).agg(
        F.sum("event_count").cast("long").alias("total_events")
    )
    # The window runs over one row per category.
    rank = F.row_number().over(Window.orderBy(F.col("total_events").desc(), F.col("category").asc()))
    return totals.select(rank.alias("rank"), "category", "total_events")


def category_counts_over_time(type_minutes: DataFrame, as_of, lookback_minutes=None) -> DataFrame:
    """Per stored window in the lookback: event counts by activity category."""
    rows = in_lookback(type_minutes, as_of, lookback_minutes)
    return rows.groupBy("window_start", categorize(F.col("event_type")).alias("category")).agg(
        F.sum("event_count").cast("long").alias("event_count")
    )


def event_type_categories(type_minutes: DataFrame) -> DataFrame:
    """Every event type present in the per-type rollup with its activity category."""
    types = type_minutes.select("event_type").distinct()
    return types.select("event_type", categorize(F.col("event_type")).alias("category"))


def event_volume_pivot(type_minutes: DataFrame, as_of, lookback_minutes=None, types: list[str] | None = None) -> DataFrame:
    """The per-type series in wide form: one row per window.

    With ``types`` each of them gets a column, gaps 0.  Otherwise ``counts`` maps every type
    that occurs in the window to its count, so any number of types and any name will do.
    Null types are left out.
    """
    rows = in_lookback(type_minutes, as_of, lookback_minutes).where(F.col("event_type").isNotNull())
    if types is not None:
        sums = [F.sum(F.when(F.col("event_type") == t, F.col("event_count")).otherwise(0)).alias(t) for t in types]
        return rows.groupBy("window_start").agg(*sums) if sums else rows.select("window_start").distinct()
    per_type = rows.groupBy("window_start", "event_type").agg(F.sum("event_count").alias("event_count"))
    return per_type.groupBy("window_start").agg(F.map_from_entries(F.collect_list(F.struct("event_type", "event_count"))).alias("counts"))


def trending_rows(
    rows: DataFrame,
    as_of,
    lookback_minutes=None,
    key: str = "repo_name",
) -> DataFrame:
    """Recent-half and prior-half totals per key, before ranking.

    The midpoint ``as_of - lookback/2`` belongs to the recent half.  Keys with no
    recent events are dropped; flat and declining keys stay.
    """
    lookback = effective_lookback(lookback_minutes)
    midpoint = utc_literal(as_of) - minutes_interval(lookback / 2.0)
    filtered = in_lookback(rows, as_of, lookback)
    recent = F.col("window_start") >= midpoint
    agg = filtered.groupBy(key).agg(
        F.sum(F.when(recent, F.col("event_count")).otherwise(F.lit(0))).cast("long").alias("recent_events"),
        F.sum(F.when(~recent, F.col("event_count")).otherwise(F.lit(0))).cast("long").alias("prior_events"),
    )
    return agg.where(F.col("recent_events") > 0)


def trending_order(key: str = "repo_name") -> list[Column]:
    """New keys first, then by absolute growth, then by name (nulls first)."""
    return [
        (F.col("prior_events") > 0).asc(),
        (F.col("recent_events") - F.col("prior_events")).desc(),
        F.col(key).asc_nulls_first(),
    ]


def trending_repos(repo_minutes: DataFrame, as_of, lookback_minutes=None, k: int = config.TOP_K) -> DataFrame:
    """Repositories with the sharpest increase: recent half of the lookback against the earlier half."""
    totals = trending_rows(repo_minutes, as_of, lookback_minutes)
    ranked = top_k(totals, trending_order(), k)
    return ranked.select(
        F.col("rank").cast("int"),
        "repo_name",
        "recent_events",
        "prior_events",
        percent_change(F.col("recent_events"), F.col("prior_events")).alias("change"),
    )


def trending_repos_by_lookback(
    repo_minutes: DataFrame,
    as_of,
    lookbacks=config.DASHBOARD_LOOKBACKS,
    k: int = config.TOP_K,
) -> DataFrame:
    """Trending repositories for every lookback the dashboard offers, in one pass.

    Each stored row is tagged with the lookbacks whose range holds it (at most
    one tag per lookback), so all lookbacks aggregate in a single shuffle and the
    top ``k`` per lookback is kept by a group limit before the final sort.
    """
    lookbacks = [int(x) for x in lookbacks]
    as_of_col = utc_literal(as_of)
    widest = in_lookback(repo_minutes, as_of, max(lookbacks))
    age_s = F.unix_micros(as_of_col) - F.unix_micros(F.col("window_start"))
    tags = F.filter(F.array(*[F.lit(x) for x in lookbacks]), lambda m: age_s <= m.cast("long") * F.lit(60_000_000))
    tagged = widest.select("repo_name", "window_start", "event_count", F.explode(tags).alias("lookback_minutes"))
    recent = age_s <= F.col("lookback_minutes").cast("long") * F.lit(30_000_000)
    totals = tagged.groupBy("lookback_minutes", "repo_name").agg(
        F.sum(F.when(recent, F.col("event_count")).otherwise(F.lit(0))).cast("long").alias("recent_events"),
        F.sum(F.when(~recent, F.col("event_count")).otherwise(F.lit(0))).cast("long").alias("prior_events"),
    ).where(F.col("recent_events") > 0)
    ranked = top_k_per_group(totals, ["lookback_minutes"], trending_order(), k)
    return ranked.select(
        F.col("lookback_minutes").cast("int"),
        F.col("rank").cast("int"),
        "repo_name",
        "recent_events",
        "prior_events",
        percent_change(F.col("recent_events"), F.col("prior_events")).alias("change"),
    )


def hourly_trending_repos(
    repo_minutes: DataFrame,
    first_hour,
    last_hour,
    lookback_minutes=None,
    k: int = config.TOP_K,
) -> DataFrame:
    """Trending repositories as a dashboard would have shown them at every hour boundary.

    For each ``as_of`` on the hour from ``first_hour`` to ``last_hour``, stored rows
    with ``as_of - lookback <= window_start < as_of`` count: a backtest never
    sees rows from its own future.  Each stored row is expanded to the hours that
    see it (at most ``lookback / 60 + 1`` of them), so all hours aggregate in one
    shuffle.
    """
    lookback = effective_lookback(lookback_minutes)
    lb_us = int(round(lookback * 60_000_000))
    hour_us = 3_600_000_000
    t0 = F.unix_micros(utc_literal(first_hour))
    t1 = F.unix_micros(utc_literal(last_hour))
    ws = F.unix_micros(F.col("window_start"))
    # Hours A with ws < A <= ws + lookback, clipped to [t0, t1].
    lo = F.greatest(t0, (F.floor(ws / F.lit(hour_us)) + 1) * F.lit(hour_us))
    hi = F.least(t1, F.floor((ws + F.lit(lb_us)) / F.lit(hour_us)) * F.lit(hour_us))
    hours = F.when(lo <= hi, F.sequence(lo, hi, F.lit(hour_us))).otherwise(F.array().cast("array<bigint>"))
    bounded = repo_minutes.where(
        (F.col("window_start") >= utc_literal(first_hour) - minutes_interval(lookback))
        & (F.col("window_start") < utc_literal(last_hour))
    )
    tagged = bounded.select("repo_name", "event_count", ws.alias("__ws"), F.explode(hours).alias("__asof"))
    # ws >= as_of - lookback/2, kept in integers by doubling both sides.
    recent = F.col("__ws") * F.lit(2) >= F.col("__asof") * F.lit(2) - F.lit(lb_us)
    totals = tagged.groupBy("__asof", "repo_name").agg(
        F.sum(F.when(recent, F.col("event_count")).otherwise(F.lit(0))).cast("long").alias("recent_events"),
        F.sum(F.when(~recent, F.col("event_count")).otherwise(F.lit(0))).cast("long").alias("prior_events"),
    ).where(F.col("recent_events") > 0)
    ranked = top_k_per_group(totals, ["__asof"], trending_order(), k)
    return ranked.select(
        F.timestamp_micros(F.col("__asof").cast("long")).alias("as_of"),
        F.col("rank").cast("int"),
        "repo_name",
        "recent_events",
        "prior_events",
        percent_change(F.col("recent_events"), F.col("prior_events")).alias("change"),
    )


def new_repos(registry: DataFrame, as_of, lookback_minutes=None, k: int = config.TOP_K) -> DataFrame:
    """Repositories whose first-seen stamp falls in the lookback, newest first."""
    rows = in_lookback(registry, as_of, lookback_minutes, time_col="first_seen_at")
    ranked = top_k(rows, [F.col("first_seen_at").desc(), F.col("repo_name").asc_nulls_first()], k)
    return ranked.select(F.col("rank").cast("int"), "repo_name", "first_seen_at")



def distinct_repos_over_lookback(type_sketches: DataFrame, as_of, lookback_minutes=None) -> DataFrame:
    """Per event type: events and approximate distinct repositories over the whole lookback.

    Per-window distinct counts cannot be added up (a repository active in two
    windows would count twice); the per-window sketches are unioned instead.
    Each task merges its sketches before the shuffle, so a busy type never
    gathers its rows in one task.
    """
    rows = in_lookback(type_sketches, as_of, lookback_minutes)
    return rows.groupBy("event_type").agg(
        F.sum("event_count").cast("long").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("repo_sketch")).alias("distinct_repos"),
    )
