"""Archive, compaction, sketches and the live job: repeated, interrupted and late runs change nothing in the end."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from pulsewire import catalog, schemas
from pulsewire.operators import rollups, wire
from pulsewire.plans import archive, compact, ingest
from pulsewire.sources import store, tables
from pulsewire.streaming import live

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)
MINUTE = dt.timedelta(minutes=1)


def event(number, minute=0, **fields):
    # An invented feed event.
    created = (START + minute * MINUTE).strftime("%Y-%m-%dT%H:%M:%SZ")
    return {"id": str(number), "type": "PushEvent", "actor": {"login": "ann"}, "repo": {"name": "r"}, "created_at": created, "payload": {"size": 2, "text": "ü \n"}} | fields


def pages_of(spark, polls, first=1):
    rows = [("f", first + i, START + (first + i) * MINUTE, 200, json.dumps(poll)) for i, poll in enumerate(polls)]
    return spark.createDataFrame(rows, schemas.FEED_PAGES)


def test_archive_keeps_the_first_copy_and_adds_nothing_twice(spark, scratch):
    tables.allow_repeated_keys(spark)
    early = pages_of(spark, [[event(5), event(3, repo=None)], [event(4, type="odd/type="), event(5, actor={"login": "later"}), {"id": "x"}, 7]])
    late = pages_of(spark, [[event(5, actor={"login": "latest"}), event(9, created_at=None), event(8, type="")]], first=3)
    path = f"{scratch}/archive"
    assert archive.archive_events(spark, early, path, f"{scratch}/staging") == 3
    assert archive.archive_events(spark, early, path, f"{scratch}/staging") == 0
    assert archive.archive_events(spark, early.unionByName(late), path, f"{scratch}/staging") == 2
    rows = {r["id_num"]: r for r in archive.read_archive(spark, path).collect()}
    assert {n: (r["type"], r["actor_login"], r["repo_name"]) for n, r in rows.items()} == {
        3: ("PushEvent", "ann", "unknown"), 4: ("odd/type=", "ann", "r"), 5: ("PushEvent", "ann", "r"), 8: ("", "ann", "r"), 9: ("PushEvent", "ann", "r")}
    assert json.loads(rows[5]["raw"]) == event(5) and rows[9]["event_time"] is None
    assert archive.archive_events(spark, early.limit(0), path, f"{scratch}/staging") == 0


def minute_rows(spark, name, rows):
    extra = (1,) if name == "type_minutes" else ()
    return spark.createDataFrame([(START + m * MINUTE, START + (m + 1) * MINUTE, key, n, *extra) for m, key, n in rows], schemas.TABLES[name])


def test_interrupted_compaction_neither_loses_nor_doubles_events(spark, scratch, monkeypatch):
    rows = [(0, "a", 1), (0, "a", 1), (59, "a", 5), (60, None, 2), (61, None, 3), (200, "b", 4), (299, "a", 9)]
    for name in schemas.ROLLUPS:
        store.write_rollup(minute_rows(spark, name, rows), f"{scratch}/{name}")

    def content():
        return sorted(((r["table_name"], (r["window_start"].replace(tzinfo=UTC) - START) // MINUTE, r["name"], r["event_count"]) for r in compact.read_all(spark, scratch).collect()), key=str)

    carry_out = store._carry_out

    def stop_halfway(spark, root, aside):
        if not os.path.isdir(f"{aside}/repo_hours"):
            return carry_out(spark, root, aside)
        # The hourly rows are in place, the minutes not yet emptied.
        spark.read.parquet(f"{aside}/repo_hours").write.partitionBy("dt").parquet(f"{root}/repo_hours")
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store, "_carry_out", stop_halfway)
        with pytest.raises(OSError):
            compact.compact(spark, scratch, keep_minutes=120)
    want = []
    for kind in ("type", "repo", "actor"):
        want += [(f"{kind}_hours", 0, "a", 7), (f"{kind}_hours", 60, None, 5), (f"{kind}_minutes", 200, "b", 4), (f"{kind}_minutes", 299, "a", 9)]
    for _ in range(2):
        compact.compact(spark, scratch, keep_minutes=120)
        assert content() == sorted(want, key=str)
    # Rows that come late for an hour that has moved add to it.
    store.merge_into_rollup(spark, f"{scratch}/repo_minutes", "repo_minutes", minute_rows(spark, "repo_minutes", [(3, "a", 1)]), f"{scratch}/_staging")
    compact.compact(spark, scratch, keep_minutes=120)
    assert ("repo_hours", 0, "a", 8) in content() and ("repo_hours", 60, None, 5) in content()


def test_merged_sketches_stay_within_their_bound(spark, small_dir):
    stored = catalog.type_minutes_sketches(spark, small_dir).cache()
    parsed = wire.parse_messages(tables.wire_messages(spark, small_dir)).where("event_time is not null")

    def close(estimate, exact):
        return abs(estimate - exact) <= (1 if exact < 10 else 0.15 * exact)

    by_day = {(r["day"], r["type"]): (r["n"], r["names"]) for r in parsed.groupBy(F.to_date("event_time").alias("day"), "type").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("repo_name").alias("names")).collect()}
    days = stored.where("grain = 'day'").collect()
    assert len(days) == len(by_day)
    for row in days:
        n, names = by_day[row["window_start"].date(), row["event_type"]]
        assert row["event_count"] == n and close(row["distinct_repo_count"], names)
    whole = stored.groupBy("grain").agg(F.hll_sketch_estimate(F.hll_union_agg("repo_sketch")).alias("n")).collect()
    exact = parsed.agg(F.count_distinct("repo_name")).first()[0]
    assert len(whole) == 2 and all(close(r["n"], exact) for r in whole)
    assert stored.where("repo_sketch is null").count() == 0


def test_live_job_equals_a_batch_count_after_restarts_and_late_events(spark, scratch):
    watched, root = f"{scratch}/pages", f"{scratch}/store"
    store.write_registry(spark.createDataFrame([("old", START)], schemas.REPO_REGISTRY), f"{root}/repo_registry")
    old = minute_rows(spark, "repo_minutes", [(0, "r", 50), (0, "elsewhere", 7), (0, "elsewhere", 7)])
    store.write_rollup(old, f"{root}/repo_minutes")
    polls = [
        [event(2, 0, repo={"name": "old"}), event(1, 0)],
        [event(4, 40), event(3, 20)],
        # Far behind the watermark by now, and the only event of its repository.
        [event(6, 1, repo={"name": "late"}), event(5, 0)],
        [event(8, 60), event(7, 59, created_at="junk")],
    ]
    for i, poll in enumerate(polls):
        pages_of(spark, [poll], first=i + 1).coalesce(1).write.mode("append").parquet(watched)
        if i in (1, 3):
            live.run_live(spark, watched, store_root=root, once=True, max_files_per_trigger=1, state_partitions=2)
    messages = ingest.as_wire_messages(ingest.read_messages(spark, f"{root}/_feed"))
    exact = rollups.rollup_by_repo(wire.parse_messages(messages, keep=()))
    want = [(r["window_start"], r["repo_name"], r["event_count"]) for r in exact.collect()]
    assert sum(n for *_, n in want) == 7
    kept = [(r["window_start"], r["repo_name"], r["event_count"]) for r in old.where("repo_name = 'elsewhere'").collect()]
    found = store.read_rollup(spark, f"{root}/repo_minutes", "repo_minutes").collect()
    assert sorted((r["window_start"], r["repo_name"], r["event_count"]) for r in found) == sorted(want + kept)
    registry = {r["repo_name"]: r["first_seen_at"] for r in store.read_registry(spark, f"{root}/repo_registry").collect()}
    assert set(registry) == {"old", "r", "late"} and registry["old"] < registry["late"]
    again = live.recount(spark, messages, store_root=root, staging_root=f"{root}/_staging")
    assert set(again.values()) == {0}


def test_live_job_counts_the_files_of_one_ingestion_run_together(spark, scratch):
    watched, root = f"{scratch}/pages", f"{scratch}/store"
    polls = [[event(2 * i + 1, i, repo={"name": f"r{i}"}), event(2 * i, i)] for i in range(1, 13)]
    pages_of(spark, polls).coalesce(1).write.parquet(watched)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the files of a run apart, as a large run does
    try:
        live.run_live(spark, watched, store_root=root, once=True, max_files_per_trigger=1, state_partitions=2)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    files = glob.glob(f"{root}/_feed/messages/run=*/part-*")
    assert len(files) > 3
    for name in ("type_minutes", "repo_minutes", "actor_minutes"):
        # One micro-batch of messages, and at most one that only closes windows.
        assert len(glob.glob(f"{root}/_checkpoints/{name}/commits/[0-9]*")) <= 2
