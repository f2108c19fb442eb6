"""Feed ingestion on hand-made pages: marks, validation, flattening, order and encoding."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from pulsewire import schemas
from pulsewire.operators import feed, wire
from pulsewire.plans import ingest
from pulsewire.sources import tables

BASE = {"type": "PushEvent", "actor": {"login": "ann"}, "repo": {"name": "a/up"}, "created_at": "2024-01-01T12:00:00Z"}


def ev(i, **change):
    e = dict(BASE, id=str(i))
    for k, v in change.items():
        if v is ...:
            e.pop(k, None)
        else:
            e[k] = v
    return e


def pages_df(spark, polls, feed_name="f"):
    rows = []
    for seq, (status, body) in enumerate(polls, start=1):
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append((feed_name, seq, None, status, text))
    return spark.createDataFrame(rows, "feed string, poll_seq long, fetched_at timestamp, status int, body string")


def overlapping_polls(spark):
    """Five polls: numeric ids, overlap, a malformed event that still moves the mark, repeats."""
    return pages_df(spark, [
        (200, [ev(99)]),
        (200, [ev(103), ev(102), ev(101)]),
        (200, [ev(105), ev(104), ev(103), ev(100)]),
        (200, [ev(110, type=...), ev(106), ev(106)]),
        (200, [ev(111), ev(109)]),
    ])


def test_mark_drops_seen_ids_and_keeps_in_page_repeats(spark):
    ingest_rows = feed.ingest_messages(feed.annotate(overlapping_polls(spark)))
    rows = sorted((r["poll_seq"], r["emit_seq"], r["id"]) for r in ingest_rows.collect())
    assert rows == [
        (1, 1, "99"),
        (2, 1, "101"), (2, 2, "102"), (2, 3, "103"),
        (3, 1, "104"), (3, 2, "105"),
        (4, 1, "106"), (4, 2, "106"),
        (5, 1, "111"),
    ]


def test_marks_and_lost_events(spark):
    pages = overlapping_polls(spark)
    marks = {r["poll_seq"]: (r["mark_before"], r["mark_after"]) for r in feed.page_marks(pages).collect()}
    assert marks == {1: (None, 99), 2: (99, 103), 3: (103, 105), 4: (105, 110), 5: (110, 111)}
    lost = {(r["id_num"], r["first_poll"], r["mark_then"]) for r in feed.lost_events(pages).collect()}
    assert lost == {(100, 3, 103), (109, 5, 110)}


def test_validation_reasons_and_flattening(spark):
    page = [
        ev(1),
        ev(2, actor=...),
        ev(3, actor={}),
        ev(4, actor={"login": None}),
        ev(5, actor=None, repo=None),
        ev(6, type=...),
        ev(7, type=None),
        ev(8, created_at=...),
        ev(9, created_at=None),
        ev(10, id=...),
        ev(11, id="abc"),
        {"id": 12, "type": "WatchEvent", "created_at": "2024-01-01T12:00:00Z", "repo": {"name": "b/ü"}},
        "not an object",
    ]
    pages = pages_df(spark, [(304, None), (200, page)])
    checked = {r["pos"]: (r["accepted"], r["reason"]) for r in feed.validate_raw_events(pages).collect()}
    assert checked[0] == (True, None)
    assert checked[5] == (False, "missing_type")
    assert checked[6] == (False, "null_type")
    assert checked[7] == (False, "missing_created_at")
    assert checked[8] == (True, None)
    assert checked[9] == (False, "missing_id")
    assert checked[10] == (False, "bad_id")
    assert checked[12] == (False, "not_object")
    flat = {r["pos"]: r for r in feed.flatten_raw_events(pages).collect()}
    assert flat[1]["actor_login"] == "unknown"
    assert flat[2]["actor_login"] == "unknown"
    assert flat[3]["actor_login"] is None
    assert (flat[4]["actor_login"], flat[4]["repo_name"]) == ("unknown", "unknown")
    assert flat[8]["created_at"] is None
    assert (flat[11]["id"], flat[11]["repo_name"], flat[11]["actor_login"]) == ("12", "b/ü", "unknown")


def test_encoding_round_trips_through_parsing(spark):
    page = [ev(1), ev(2, actor={"login": None}), ev(3, repo={"name": "naïve/ünïcode ✨"}), ev(4, created_at=None)]
    pages = pages_df(spark, [(200, page)])
    flat = feed.flatten(feed.annotate(pages))
    encoded = feed.encode(flat)
    decoded = wire.parse_messages(encoded.select("key", "value"), keep=())
    want = sorted(tuple(r) for r in flat.select("id", "type", "actor_login", "repo_name", "created_at").collect())
    got = sorted(tuple(r) for r in decoded.select("id", "type", "actor_login", "repo_name", "created_at").collect())
    assert got == want
    keys = {bytes(r["key"]).decode() for r in encoded.collect()}
    assert keys == {"PushEvent"}
    value = json.loads(bytes(encoded.where(F.col("id") == "4").first()["value"]).decode())
    assert set(value) == {"id", "type", "actor_login", "repo_name", "created_at"} and value["created_at"] is None


def test_unreadable_pages_give_no_rows(spark):
    pages = pages_df(spark, [(304, None), (500, '{"message": "x"}'), (200, '[{"id": "1"'), (200, "[]"), (200, '{"a": 1}')])
    assert feed.explode_feed_pages(pages).count() == 0
    reasons = sorted(r["reason"] for r in feed.unreadable_pages(pages).collect())
    assert reasons == ["not_json_array", "not_json_array", "status_304", "status_500"]


def test_restarted_runs_equal_one_run(spark, scratch):
    pages = overlapping_polls(spark)
    whole = feed.ingest_messages(feed.annotate(pages))
    out = f"{scratch}/runs"
    ingest.ingest_run(spark, pages.where("poll_seq <= 2"), out_root=out, run_id="a")
    ingest.ingest_run(spark, pages.where("poll_seq between 3 and 4"), out_root=out, run_id="b")
    ingest.ingest_run(spark, pages.where("poll_seq between 3 and 4"), out_root=out, run_id="b")
    ingest.ingest_run(spark, pages.where("poll_seq = 5"), out_root=out, run_id="c")
    got = ingest.read_messages(spark, out)
    cols = ["feed", "poll_seq", "emit_seq", "id", "value"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in whole.select(*cols).collect())


def test_repeating_a_run_gives_the_same_messages_with_and_without_adaptive_execution(spark, small_dir, scratch):
    pages = tables.feed_pages(spark, small_dir)
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            root, counts = f"{scratch}/{adaptive}", []
            for _ in range(2):
                ingest.ingest_run(spark, pages, out_root=root, run_id="000000000012")
                counts.append(ingest.read_messages(spark, root, dedupe=False).count())
            assert counts[0] == counts[1] > 0
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_an_event_with_a_repeated_key_does_not_void_its_page(spark):
    tables.allow_repeated_keys(spark)
    body = '[{"id": "5", "id": "6", "type": "PushEvent"}, {"id": "7\\n"}, {"id": "8"}]'
    pages = spark.createDataFrame([("f", 1, 200, body)], "feed string, poll_seq long, status int, body string")
    assert [r["id_num"] for r in feed.explode_pages(pages).orderBy("pos").collect()] == [6, None, 8]


def test_a_page_is_one_whole_array_and_numbers_keep_their_text(spark):
    bodies = ['[{"id":"1"}] junk', '[{"id":"1"}]]', '[{"id":"1"}', '{"id":"1"}', "null", "[]", '[{"id":7.0},{"id":"2","created_at":1.50e2,"type":3,"repo":{"name":4.10}}]']
    pages = spark.createDataFrame([("f", i, None, 200, body) for i, body in enumerate(bodies)], schemas.FEED_PAGES)
    assert sorted((r["poll_seq"], r["id_text"], r["id_num"]) for r in feed.explode_feed_pages(pages).collect()) == [(6, "2", 2), (6, "7.0", None)]
    assert [tuple(r)[3:] for r in feed.flatten_raw_events(pages).collect()] == [("2", "3", "unknown", "4.10", "1.50e2")]
    assert [r["id"] for r in feed.ingest_messages(feed.annotate(pages)).collect()] == ["2"]
    assert feed.unreadable_pages(pages).count() == 5


def test_an_ingestion_run_reads_each_body_once(spark, scratch):
    pages = overlapping_polls(spark)
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        reads.add(1)
        return body

    ingest.ingest_run(spark, pages.withColumn("body", counted("body")), out_root=scratch, run_id="a")
    assert reads.value == pages.count()
    assert ingest.read_messages(spark, scratch).count() == feed.ingest_messages(feed.annotate(pages)).count() > 0
