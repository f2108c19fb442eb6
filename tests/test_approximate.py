"""Approximate answers stay within their stated error bounds against exact computations."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pulsewire import catalog
from pulsewire.operators import rollups, wire
from pulsewire.sources import tables


def _within(approx: int, exact: int) -> bool:
    if exact < 10:
        return abs(approx - exact) <= 1
    return abs(approx - exact) <= 0.15 * exact


def test_distinct_repo_estimates_within_bounds(spark, small_dir):
    parsed = wire.parse_messages(tables.wire_messages(spark, small_dir))
    approx = rollups.rollup_by_event_type(parsed, window=86400)
    exact = rollups.exact_distinct_repos_by_type(parsed, window=86400)
    joined = approx.join(
        exact, [approx.window_start == exact.window_start, approx.event_type.eqNullSafe(exact.event_type)]
    ).select(approx.distinct_repo_count, exact.distinct_repos, approx.event_count.alias("a"), exact.event_count.alias("b"))
    rows = joined.collect()
    assert rows and all(r["a"] == r["b"] for r in rows)
    assert all(_within(r["distinct_repo_count"], r["distinct_repos"]) for r in rows)
    daily = rollups.daily_distinct_repos_approx(parsed).collect()
    assert sum(r["event_count"] for r in daily) == parsed.where(F.col("event_time").isNotNull()).count()


def test_delay_percentiles_rank_error(spark, small_dir):
    messages = tables.wire_messages(spark, small_dir)
    got = {r["hour"]: r for r in wire.ingest_delay_percentiles(messages).collect()}
    parsed = wire.parse_messages(messages).where(F.col("event_time").isNotNull())
    delays = parsed.select(
        F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600).alias("hour"),
        ((F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1e6).alias("d"),
    ).collect()
    per_hour: dict = {}
    for r in delays:
        per_hour.setdefault(r["hour"], []).append(r["d"])
    assert set(per_hour) == set(got)
    for hour, values in per_hour.items():
        values.sort()
        n = len(values)
        row = got[hour]
        assert row["messages"] == n and math.isclose(row["max_s"], values[-1])
        for q, name in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            v = row[name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (hour, name)


def test_distinct_repos_over_lookback_within_bounds(spark, small_dir):
    got = {r["event_type"]: (r["events"], r["distinct_repos"]) for r in catalog.distinct_repos_over_lookback(spark, small_dir).collect()}
    parsed = wire.parse_messages(tables.wire_messages(spark, small_dir)).where(F.col("event_time").isNotNull())
    exact = {
        r["type"]: (r["n"], r["d"])
        for r in parsed.groupBy("type").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("repo_name").alias("d")).collect()
    }
    assert set(got) == set(exact)
    for t, (n, d) in exact.items():
        assert got[t][0] == n
        assert _within(got[t][1], d)
