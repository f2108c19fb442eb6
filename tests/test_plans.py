"""Physical plans: filters reach the scan, columns are pruned, top-k avoids a full sort, no Python runs."""

from __future__ import annotations

import os

from pulsewire import catalog
from pulsewire.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_filter_and_projection_reach_the_scan(spark, small_dir):
    df = catalog.top_active_repos(spark, small_dir, as_of="2026-03-03T00:00:00Z", lookback_minutes=30)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan
    assert "ReadSchema: struct<window_start:timestamp,repo_name:string,event_count:bigint>" in plan
    assert "TakeOrderedAndProject" in plan


def test_message_rollups_read_only_the_value_column(spark, small_dir):
    df = catalog.rollup_by_event_type(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<value:binary>" in plan
    assert "HashAggregate" in plan and "partial_count" in plan


def test_per_lookback_ranking_uses_a_group_limit(spark, small_dir):
    df = catalog.trending_repos_by_lookback(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_tables_read_with_fixed_schema(spark, small_dir, scratch):
    missing = tables.read_named(spark, os.path.join(scratch, "nowhere"), "repo_minutes")
    assert missing.count() == 0
    assert [f.name for f in missing.schema.fields] == ["window_start", "window_end", "repo_name", "event_count"]
