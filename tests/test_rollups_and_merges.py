"""Rollups, dashboard answers, merges and the registry on a small golden day of events."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pulsewire import schemas
from pulsewire.functions.times import utc_literal
from pulsewire.operators import dashboard, merge, rollups, wire
from pulsewire.sources import store

# Twelve events on one day; as_of 12:30 with a 30-minute lookback puts the cutoff
# at 12:00 and the midpoint at 12:15.
GOLDEN = [
    (1, "PushEvent", "ann", "a/old", "11:59:59"),
    (2, "PushEvent", "ann", "a/up", "12:00:00"),
    (3, "WatchEvent", "bob", "a/down", "12:00:30"),
    (4, "PushEvent", "bob", "a/down", "12:00:59"),
    (5, "IssuesEvent", "cy", "a/down", "12:05:00"),
    (6, "ForkEvent", "cy", "a/gone", "12:14:59"),
    (7, "PushEvent", "ann", "a/up", "12:15:00"),
    (8, "PushEvent", "ann", "a/up", "12:15:20"),
    (9, "PullRequestEvent", "bob", "a/up", "12:20:00"),
    (10, "ReleaseEvent", "ann", "a/down", "12:21:00"),
    (11, "IssueCommentEvent", "unknown", "a/fresh", "12:25:00"),
    (12, "PushEvent", "ann", "a/old", "12:29:59"),
]
AS_OF = "2024-01-01T12:30:00Z"


def messages(spark, events=GOLDEN, extra_values=()):
    rows = []
    for i, (eid, typ, actor, repo, hhmmss) in enumerate(events):
        value = json.dumps({"id": str(eid), "type": typ, "actor_login": actor, "repo_name": repo,
                            "created_at": f"2024-01-01T{hhmmss}Z"})
        rows.append((typ.encode(), value.encode(), "t", 0, i, dt.datetime(2024, 1, 1, 13), 0))
    for j, value in enumerate(extra_values):
        rows.append((None, None if value is None else value.encode(), "t", 1, j, dt.datetime(2024, 1, 1, 13), 0))
    return spark.createDataFrame(rows, schemas.WIRE_MESSAGES)


def test_golden_dashboard_answers(spark):
    parsed = wire.parse_messages(messages(spark))
    tm = rollups.rollup_by_event_type(parsed)
    rm = rollups.rollup_by_repo(parsed)
    am = rollups.rollup_by_actor(parsed)
    assert tm.count() == rm.count() == am.count() == 10
    assert dashboard.total_event_count(tm, AS_OF, 30).first()["total"] == 11
    assert dashboard.total_event_count(tm, "2024-01-01T12:30:10Z", 30).first()["total"] == 8
    cats = {r["category"]: r["total_events"] for r in dashboard.activity_by_category(tm, AS_OF, 30).collect()}
    assert cats == {"Code Activity": 6, "Discussion": 2, "Social / Attention": 2, "Other": 1}
    types = [(r["event_type"], r["total_events"]) for r in dashboard.top_event_types(tm, AS_OF, 30).orderBy("rank").collect()]
    assert types[0] == ("PushEvent", 5) and len(types) == 7
    repos = [(r["repo_name"], r["total_events"]) for r in dashboard.top_active_repos(rm, AS_OF, 30).orderBy("rank").collect()]
    assert repos == [("a/down", 4), ("a/up", 4), ("a/fresh", 1), ("a/gone", 1), ("a/old", 1)]
    actors = [(r["actor_login"], r["total_events"]) for r in dashboard.top_contributors(am, AS_OF, 30).orderBy("rank").collect()]
    assert actors == [("ann", 5), ("bob", 3), ("cy", 2), ("unknown", 1)]
    trend = [tuple(r)[1:] for r in dashboard.trending_repos(rm, AS_OF, 30).orderBy("rank").collect()]
    assert trend == [("a/fresh", 1, 0, "new"), ("a/old", 1, 0, "new"), ("a/up", 3, 1, "+200.0%"), ("a/down", 1, 3, "-66.7%")]
    series = dashboard.event_counts_over_time(tm, AS_OF, 30)
    assert series.count() == 9
    assert [r["seq"] for r in series.orderBy("seq").collect()] == list(range(1, 10))
    pivot = dashboard.event_volume_pivot(tm, AS_OF, 30)
    assert pivot.count() == 8 and len({t for r in pivot.collect() for t in r["counts"]}) == 7
    first_seen = rollups.repo_first_seen_backfill(parsed)
    newest = [r["repo_name"] for r in dashboard.new_repos(first_seen, AS_OF, 30).orderBy("rank").collect()]
    assert newest == ["a/fresh", "a/gone", "a/down", "a/up"]


def test_empty_input_answers(spark):
    parsed = wire.parse_messages(messages(spark, events=[]))
    tm = rollups.rollup_by_event_type(parsed)
    assert dashboard.total_event_count(tm, AS_OF, 30).first()["total"] == 0
    assert dashboard.top_event_types(tm, AS_OF, 30).count() == 0


def test_null_keys_are_their_own_group_and_bad_values_join_no_window(spark):
    # Made-up message values covering each way a value can fail to decode.
    extras = [None, "{bad", '{"id": 7, "x": 1}', '{"id": "8", "type": "PushEvent", "created_at": "junk"}',
              '{"id": "9", "type": null, "repo_name": null, "actor_login": null, "created_at": "2024-01-01T12:10:00+02:00"}']
    msgs = messages(spark, extra_values=extras)
    parsed = wire.parse_messages(msgs)
    by_repo = {(r["window_start"].replace(tzinfo=None), r["repo_name"]): r["event_count"]
               for r in rollups.rollup_by_repo(parsed).collect()}
    assert by_repo[(dt.datetime(2024, 1, 1, 10, 10), None)] == 1
    assert sum(by_repo.values()) == 13
    reasons = {r["offset"]: r["reason"] for r in wire.quarantine_messages(msgs).where("partition = 1").collect()}
    assert reasons == {0: "null_value", 1: "bad_json", 2: "no_time", 3: "bad_time"}
    seven = parsed.where("partition = 1 and offset = 2").first()
    assert seven["id"] == "7" and seven["type"] is None


def test_merge_replaces_and_is_idempotent(spark, scratch):
    t0 = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    t1 = t0 + dt.timedelta(minutes=1)
    schema = schemas.REPO_MINUTES

    def rows(pairs):
        return spark.createDataFrame([(t0, t1, name, n) for name, n in pairs], schema)

    path, staging = f"{scratch}/repo_minutes", f"{scratch}/staging"
    reg_path = f"{scratch}/registry"

    def batch(pairs, seen):
        updates = rows(pairs)
        metrics = store.merge_into_rollup(spark, path, "repo_minutes", updates, staging)
        added = store.register_into(spark, reg_path, updates.select("repo_name"), utc_literal(seen), staging)
        table = {r["repo_name"]: r["event_count"] for r in store.read_rollup(spark, path, "repo_minutes").collect()}
        return metrics["written"], added, table

    assert batch([("x", 2), (None, 1)], "2024-01-02T00:00:00Z") == (2, 2, {"x": 2, None: 1})
    assert batch([("x", 3), ("y", 1), (None, 2)], "2024-01-03T00:00:00Z") == (3, 1, {"x": 3, "y": 1, None: 2})
    assert batch([("x", 3), ("y", 1), (None, 2)], "2024-01-04T00:00:00Z") == (0, 0, {"x": 3, "y": 1, None: 2})
    assert batch([], "2024-01-05T00:00:00Z") == (0, 0, {"x": 3, "y": 1, None: 2})
    stamps = {r["repo_name"]: r["first_seen_at"].day for r in store.read_registry(spark, reg_path).collect()}
    assert stamps == {"x": 2, None: 2, "y": 3}


def test_merge_keeps_unmatched_duplicates_and_metrics(spark):
    t0 = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    t1 = t0 + dt.timedelta(minutes=1)
    target = spark.createDataFrame([(t0, t1, "a", 1), (t0, t1, "a", 2), (t0, t1, "b", 5), (t0, t1, None, 4)], schemas.REPO_MINUTES)
    updates = spark.createDataFrame([(t0, t1, "b", 5), (t0, t1, None, 7), (t0, t1, "c", 1)], schemas.REPO_MINUTES)
    merged = sorted((r["repo_name"] or "", r["event_count"]) for r in merge.merge_rollup(target, updates, "repo_name").collect())
    assert merged == [("", 7), ("a", 1), ("a", 2), ("b", 5), ("c", 1)]
    m = merge.merge_metrics(target, updates, "repo_name", "repo_minutes").first()
    assert (m["inserted"], m["changed"], m["unchanged"], m["written"]) == (1, 1, 1, 2)
    again = merge.merge_rollup(merge.merge_rollup(target, updates, "repo_name"), updates, "repo_name")
    assert again.count() == 5


def test_lateness_with_a_burst_of_equal_arrival_times_matches_brute_force(spark):
    import random

    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    burst = base + dt.timedelta(minutes=30)
    rows = []
    for i in range(900):
        arrival = burst if i % 3 == 0 else base + dt.timedelta(seconds=rng.randint(0, 3600))
        event = arrival - dt.timedelta(seconds=rng.choice([5, 30, 200, 900]))
        created = event.strftime("%Y-%m-%dT%H:%M:%SZ") if i % 17 else "junk"
        value = json.dumps({"id": str(i), "type": "PushEvent", "actor_login": "a", "repo_name": "r", "created_at": created})
        rows.append((b"PushEvent", value.encode(), "t", i % 2, i, arrival, 0))
    msgs = spark.createDataFrame(rows, schemas.WIRE_MESSAGES)
    got = {(r["partition"], r["offset"]): (r["lag_seconds"], r["late"]) for r in wire.event_lateness(msgs, blocks=5).collect()}

    def parse(text):
        return None if text == "junk" else dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)

    ordered = sorted(rows, key=lambda r: (r[5], r[3], r[4]))
    best = None
    want = {}
    for r in ordered:
        et = parse(json.loads(r[1])["created_at"])
        if et is not None:
            start = et.replace(second=0)
            late = best is not None and start + dt.timedelta(minutes=1) <= best - dt.timedelta(minutes=2)
            lag = 0.0 if best is None else max(0.0, (best - et).total_seconds())
            want[(r[3], r[4])] = (lag, late)
            best = et if best is None else max(best, et)
    assert got == want


def test_tagged_metrics_agree_with_single_table_metrics(spark):
    parsed = wire.parse_messages(messages(spark))
    updates = rollups.tagged_counts_and_names(parsed)
    t0 = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    stored_repo = spark.createDataFrame(
        [(t0, t0 + dt.timedelta(minutes=1), "a/up", 1), (t0, t0 + dt.timedelta(minutes=1), "a/up", 9)], schemas.REPO_MINUTES
    )
    registry = spark.createDataFrame([("a/up", t0), (None, t0)], schemas.REPO_REGISTRY)
    epoch = F.timestamp_seconds(F.lit(0))
    targets = stored_repo.select(F.lit("repo_minutes").alias("table_name"), "window_start", "window_end",
                                 F.col("repo_name").alias("name"), "event_count").unionByName(
        registry.select(F.lit("repo_registry").alias("table_name"), epoch.alias("window_start"), epoch.alias("window_end"),
                        F.col("repo_name").alias("name"), F.lit(0).cast("long").alias("event_count")))
    tagged = {r["table_name"]: tuple(r)[1:] for r in merge.merge_metrics_tagged(targets, updates).collect()}
    single = merge.merge_metrics(stored_repo, rollups.rollup_by_repo(parsed), "repo_name", "repo_minutes").first()
    assert tagged["repo_minutes"] == tuple(single)[1:]
    reg = merge.registry_metrics(parsed.where(F.col("event_time").isNotNull()).select("repo_name"), registry).first()
    assert tagged["repo_registry"] == tuple(reg)[1:]
    assert tagged["type_minutes"][0] == rollups.rollup_by_event_type(parsed).count()


def test_pivot_with_a_fixed_type_list_fills_gaps_with_zero(spark):
    parsed = wire.parse_messages(messages(spark))
    tm = rollups.rollup_by_event_type(parsed)
    wide = dashboard.event_volume_pivot(tm, AS_OF, 30, types=["PushEvent", "WatchEvent", "GollumEvent"])
    assert wide.columns == ["window_start", "PushEvent", "WatchEvent", "GollumEvent"]
    rows = wide.collect()
    assert sum(r["PushEvent"] for r in rows) == 5 and sum(r["WatchEvent"] for r in rows) == 1
    assert all(r["GollumEvent"] == 0 for r in rows)


def _type_rows(spark, types):
    minute = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(minute, minute + dt.timedelta(minutes=1), t, 2, 1) for t in types]
    return spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, event_type string, event_count long, distinct_repo_count long")


def test_pivot_takes_any_number_of_types_and_any_name(spark):
    names = ["PushEvent", "pushevent", "a.b", *(f"type-{i}" for i in range(10_500))]
    (row,) = dashboard.event_volume_pivot(_type_rows(spark, [*names, None]), "2026-03-02T12:10:00Z", 30).collect()
    assert row["counts"] == dict.fromkeys(names, 2)
    wide = dashboard.event_volume_pivot(_type_rows(spark, names[:3]), "2026-03-02T12:10:00Z", 30, types=names[:3]).collect()
    assert [tuple(r)[1:] for r in wide] == [(2, 2, 2)]


def test_distinct_estimates_stay_close_for_small_groups(spark):
    rows = [(g, f"owner/{g}-{i}") for g in range(3000) for i in range(g % 12 + 1)]
    parsed = spark.createDataFrame(rows, "type string, repo_name string").withColumn("event_time", F.timestamp_seconds(F.lit(60)))
    both = rollups.rollup_by_event_type(parsed).collect()
    assert all(abs(r["distinct_repo_count"] - (int(r["event_type"]) % 12 + 1)) <= 1 for r in both)


def test_metrics_have_a_row_for_every_table_without_updates(spark):
    none = spark.createDataFrame([], "table_name string, window_start timestamp, window_end timestamp, name string, event_count long")
    rows = merge.merge_metrics_tagged(none, none, ("repo_minutes", "type_minutes")).collect()
    assert sorted(tuple(r) for r in rows) == [("repo_minutes", 0, 0, 0, 0), ("type_minutes", 0, 0, 0, 0)]
