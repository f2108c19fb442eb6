"""The partitioned store: merges rewrite only the date-hour partitions they touch."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pulsewire import catalog, schemas
from pulsewire.functions.times import utc_literal
from pulsewire.sources import store


def _files(root):
    out = {}
    for folder, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(folder, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_merge_rewrites_only_touched_hours(spark, scratch):
    utc = dt.timezone.utc
    hours = [dt.datetime(2024, 1, 1, h, 5, tzinfo=utc) for h in (10, 11, 23)]
    rows = [(t, t + dt.timedelta(minutes=1), f"r{i}", 1) for i, t in enumerate(hours)]
    path = os.path.join(scratch, "repo_minutes")
    store.write_rollup(spark.createDataFrame(rows, schemas.REPO_MINUTES), path)
    before = _files(path)
    assert sorted(os.listdir(os.path.join(path, "dt=2024-01-01"))) == ["hr=10", "hr=11", "hr=23"]

    t = hours[1]
    update = spark.createDataFrame([(t, t + dt.timedelta(minutes=1), "r1", 5), (t, t + dt.timedelta(minutes=1), "new", 2)],
                                   schemas.REPO_MINUTES)
    metrics = store.merge_into_rollup(spark, path, "repo_minutes", update, os.path.join(scratch, "staging"))
    assert (metrics["inserted"], metrics["changed"], metrics["unchanged"]) == (1, 1, 0)
    after = _files(path)
    untouched = [p for p in before if "hr=11" not in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    assert not any(p in after for p in before if "hr=11" in p)
    table = {(r["repo_name"], r["event_count"]) for r in store.read_rollup(spark, path, "repo_minutes").collect()}
    assert table == {("r0", 1), ("r1", 5), ("new", 2), ("r2", 1)}
    assert not os.path.exists(os.path.join(scratch, "staging")) or not os.listdir(os.path.join(scratch, "staging"))


def test_lookback_reads_on_the_store_prune_dates(spark, scratch):
    from pulsewire.operators import dashboard

    utc = dt.timezone.utc
    days = [dt.datetime(2024, 1, d, 12, tzinfo=utc) for d in (1, 2, 3)]
    rows = [(t, t + dt.timedelta(minutes=1), "r", 1) for t in days]
    path = os.path.join(scratch, "repo_minutes")
    store.write_rollup(spark.createDataFrame(rows, schemas.REPO_MINUTES), path)
    stored = store.read_rollup(spark, path, "repo_minutes", keep_partitions=True)
    df = dashboard.top_active_repos(stored, "2024-01-03T13:00:00Z", 120)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "dt#" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert [tuple(r) for r in df.collect()] == [(1, "r", 1)]


def test_upsert_copies_only_the_hours_that_messages_touch(spark, scratch):
    hours = [dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) for hour in range(3)]
    stored = [(h, h + dt.timedelta(minutes=1), "a/b", 5) for h in hours]
    spark.createDataFrame(stored, schemas.TABLES["repo_minutes"]).write.parquet(f"{scratch}/repo_minutes.parquet")
    value = b'{"id": "1", "type": "PushEvent", "repo_name": "a/b", "created_at": "2024-01-01T01:00:30Z"}'
    messages = spark.createDataFrame([(None, value, "events", 0, 0, hours[2], 0)], schemas.WIRE_MESSAGES)
    messages.write.parquet(f"{scratch}/wire_messages.parquet")

    merged = catalog.upsert_repo_rollup(spark, scratch, work=f"{scratch}/work")

    assert sorted(r["event_count"] for r in merged.collect()) == [1, 5, 5]
    copied = glob.glob(f"{scratch}/work/*/repo_minutes/dt=*/hr=*")
    assert [os.path.basename(path) for path in copied] == ["hr=1"]


MINUTE = dt.timedelta(minutes=1)


def _totals(spark, *rows):
    return spark.createDataFrame([(t, t + MINUTE, name, n) for t, name, n in rows], schemas.REPO_MINUTES)


def _stored(spark, path):
    return sorted(((r["window_start"].hour, r["repo_name"], r["event_count"]) for r in store.read_rollup(spark, path, "repo_minutes").collect()), key=str)


def test_a_trigger_writes_only_its_own_rows_and_a_replay_changes_nothing(spark, scratch):
    hours = [dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) for hour in (1, 2)]
    path = f"{scratch}/repo_minutes"
    store.write_rollup(_totals(spark, (hours[0], "a", 1), (hours[0], None, 7), (hours[0], "twice", 1), (hours[0], "twice", 1), (hours[1], "b", 1)), path)
    before = _files(path)
    for totals in ([(hours[0], "a", 2), (hours[0], None, 8)], [(hours[0], "a", 3)], [(hours[0], "a", 3)]):
        folder = store.append_totals(path, "repo_minutes", _totals(spark, *totals))
        assert spark.read.parquet(folder).count() == len(totals)
    assert _files(path) == before
    want = [(1, "a", 3), (1, "twice", 1), (1, "twice", 1), (1, None, 8), (2, "b", 1)]
    assert _stored(spark, path) == want
    store.fold_totals(spark, path, "repo_minutes")
    assert _stored(spark, path) == want
    after = _files(path)
    assert all(after.get(p) == before[p] for p in before if "hr=2" in p) and not any(p in after for p in before if "hr=1" in p)
    # A later batch merge starts from the folded table.
    store.append_totals(path, "repo_minutes", _totals(spark, (hours[1], "b", 5)))
    store.merge_into_rollup(spark, path, "repo_minutes", _totals(spark, (hours[1], "b", 9)), f"{scratch}/staging")
    assert _stored(spark, path)[-1] == (2, "b", 9)


def test_recent_totals_are_scanned_once_per_read(spark, scratch):
    hour = dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc)
    path = f"{scratch}/repo_minutes"
    store.write_rollup(_totals(spark, (hour, "a", 1), (hour, "b", 1), (hour, "b", 1)), path)
    store.append_totals(path, "repo_minutes", _totals(spark, (hour, "a", 4)))
    found = store.read_rollup(spark, path, "repo_minutes")
    # One scan of the table and one of the recent totals.
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 2
    assert _stored(spark, path) == [(5, "a", 4), (5, "b", 1), (5, "b", 1)]


def test_an_interrupted_replacement_is_completed_later(spark, scratch, monkeypatch):
    hour = dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc)
    path = f"{scratch}/repo_minutes"
    store.write_rollup(_totals(spark, (hour, "a", 1), (hour, "b", 1)), path)
    store.append_totals(path, "repo_minutes", _totals(spark, (hour, "a", 4)))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store, "_carry_out", stop)
        try:
            store.fold_totals(spark, path, "repo_minutes")
        except OSError:
            pass
    assert _stored(spark, path) == [(5, "a", 4), (5, "b", 1)]
    store.finish_changes(spark, scratch)
    assert sorted(r["event_count"] for r in spark.read.parquet(path).collect()) == [1, 4]
    store.fold_totals(spark, path, "repo_minutes")
    assert _stored(spark, path) == [(5, "a", 4), (5, "b", 1)]


def test_registering_reads_only_the_parts_that_may_hold_the_names(spark, scratch, monkeypatch):
    stamp = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    path = f"{scratch}/repo_registry"
    store.write_registry(spark.createDataFrame([(f"r{i}", stamp) for i in range(500)] + [(None, stamp)], schemas.REPO_REGISTRY), path)
    read, seen = store.read_registry, []

    def watched(spark, path, parts=None):
        found = read(spark, path, parts)
        seen.append(found.inputFiles() if parts is None else found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(store, "read_registry", watched)
    names = spark.createDataFrame([("r1",), ("new",), ("new",), (None,)], "repo_name string")
    later = utc_literal(stamp + MINUTE)
    assert store.register_into(spark, path, names, later, f"{scratch}/staging", recent=True) == 1
    assert store.register_into(spark, path, names, later, f"{scratch}/staging", recent=True) == 0
    assert "PartitionFilters: [(part#" in seen[0] and " IN (" in seen[0]
    for _ in range(2):
        rows = {r["repo_name"]: r["first_seen_at"] for r in read(spark, path).collect()}
        assert len(rows) == 502 and rows["new"] > rows["r1"] and read(spark, path).count() == 502
        store.fold_registry(spark, path)
