"""Jobs without exact reference SQL, checked against plain-Python computations or round trips."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsewire import catalog, schemas
from pulsewire.operators import feed, rollups, wire
from pulsewire.sources import tables


def _id_parts(element):
    if not isinstance(element, dict) or "id" not in element:
        return None, None
    v = element["id"]
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None, None
    if isinstance(v, str):
        num = int(v) if v.isdigit() and int(v) < 2**63 else None
        return v, num
    if isinstance(v, int):
        return str(v), v if -(2**63) <= v < 2**63 else None
    return None, None


def test_explode_feed_pages_matches_python_json(spark, small_dir):
    pages = duckdb.sql(f"SELECT feed, poll_seq, status, body FROM '{small_dir}/feed_pages.parquet'").fetchall()
    want = {}
    for feed_name, poll_seq, status, body in pages:
        if status != 200 or body is None:
            continue
        try:
            arr = json.loads(body)
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for pos, element in enumerate(arr):
            want[(feed_name, poll_seq, pos)] = (*_id_parts(element), element)
    got = catalog.explode_feed_pages(spark, small_dir).collect()
    assert len(got) == len(want)
    for r in got:
        id_text, id_num, element = want[(r["feed"], r["poll_seq"], r["pos"])]
        assert (r["id_text"], r["id_num"]) == (id_text, id_num)
        assert json.loads(r["raw"]) == element


def test_daily_distinct_estimates_within_bounds(spark, small_dir):
    parsed = wire.parse_messages(tables.wire_messages(spark, small_dir))
    approx = {(r["day"], r["event_type"]): (r["event_count"], r["distinct_repo_count"])
              for r in rollups.daily_distinct_repos_approx(parsed).collect()}
    timed = parsed.where(F.col("event_time").isNotNull()).select(
        F.to_date(F.col("event_time")).alias("day"), "type", "repo_name"
    ).collect()
    exact: dict = {}
    for r in timed:
        counts = exact.setdefault((r["day"], r["type"]), [0, set()])
        counts[0] += 1
        if r["repo_name"] is not None:
            counts[1].add(r["repo_name"])
    assert set(approx) == set(exact)
    for key, (n, names) in exact.items():
        got_n, got_d = approx[key]
        assert got_n == n
        assert abs(got_d - len(names)) <= (1 if len(names) < 10 else 0.15 * len(names))


def _parsed_sql() -> str:
    """The decoding reference SQL as a subquery (its leading comment dropped)."""
    text = catalog.reference_sql()["parse_wire_messages"]
    return text[text.index("WITH raw AS"):]


names = st.one_of(st.none(), st.text(min_size=0, max_size=40))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(names, names, names), min_size=1, max_size=8))
def test_encoding_then_decoding_gives_back_the_fields(spark, rows):
    # Arbitrary, made-up names: quotes, backslashes, control characters and non-ASCII text.
    events = []
    for i, (typ, actor, repo) in enumerate(rows):
        events.append({"id": str(i + 1), "type": typ if typ is not None else "T", "actor": {"login": actor},
                       "repo": {"name": repo}, "created_at": "2024-01-01T00:00:00Z"})
    pages = spark.createDataFrame(
        [("f", 1, None, 200, json.dumps(events))], "feed string, poll_seq long, fetched_at timestamp, status int, body string"
    )
    flat = feed.flatten(feed.annotate(pages))
    decoded = wire.parse_messages(feed.encode(flat).select("key", "value"), keep=())
    cols = list(schemas.WIRE_FIELDS)
    assert sorted(tuple(r) for r in decoded.select(*cols).collect()) == sorted(tuple(r) for r in flat.select(*cols).collect())
    assert flat.count() == len(rows)


def test_dates_of_windows_do_not_depend_on_session_zone(spark, scratch):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        value = json.dumps({"id": "1", "type": "PushEvent", "actor_login": "a", "repo_name": "r",
                            "created_at": "2024-01-01T23:30:00Z"}).encode()
        msgs = spark.createDataFrame([(b"PushEvent", value, "t", 0, 0, dt.datetime(2024, 1, 2), 0)], schemas.WIRE_MESSAGES)
        path = os.path.join(scratch, "repo_minutes")
        from pulsewire.sources import store

        store.write_rollup(rollups.rollup_by_repo(wire.parse_messages(msgs)), path)
        parts = sorted(os.listdir(path))
        assert "dt=2024-01-01" in parts
        day = rollups.daily_distinct_repos_approx(wire.parse_messages(msgs)).first()["day"]
        assert day == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
