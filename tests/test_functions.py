"""Column functions: change text, categories, event-time parsing, running maxima, numbering."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pulsewire.functions.categories import categorize
from pulsewire.functions.change import percent_change
from pulsewire.functions.ranking import with_sequence
from pulsewire.functions.scan import max_before
from pulsewire.functions.times import floor_time, parse_event_time, utc_date, utc_hour


def test_percent_change_matches_exact_binary_rounding(spark):
    cases = [
        (4, 0, "new"),
        (5, 5, "+0.0%"),
        (3, 16, "-81.2%"),
        (17, 16, "+6.2%"),
        (2001, 2000, "+0.1%"),
        (9999, 10000, "-0.0%"),
        (3, 1, "+200.0%"),
        (1, 3, "-66.7%"),
    ]
    df = spark.createDataFrame([(r, p) for r, p, _ in cases], "recent long, prior long")
    got = [row[0] for row in df.select(percent_change(F.col("recent"), F.col("prior"))).collect()]
    assert got == [c for _, _, c in cases]


def test_percent_change_agrees_with_python_formatting(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(0, 400), rng.randint(1, 400)) for _ in range(3000)]
    pairs += [(rng.randint(0, 50_000), rng.randint(1, 50_000)) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "recent long, prior long")
    got = [row[0] for row in df.select(percent_change(F.col("recent"), F.col("prior"))).collect()]
    want = ["%+.1f%%" % ((r - p) / p * 100) for r, p in pairs]
    assert got == want


def test_categories_are_exact_and_case_sensitive(spark):
    df = spark.createDataFrame(
        [("PushEvent",), ("pushevent",), ("WatchEvent",), ("IssuesEvent",), ("GollumEvent",), (None,), (" PushEvent",)],
        "t string",
    )
    got = [r[0] for r in df.select(categorize(F.col("t"))).collect()]
    assert got == ["Code Activity", "Other", "Social / Attention", "Discussion", "Other", "Other", "Other"]


def test_event_time_parsing_never_fails(spark):
    texts = [
        "2026-03-02T05:03:33Z",
        "2026-03-02T05:03:33+02:00",
        "2026-03-02T05:03:33.250Z",
        "2026-03-02T05:03:33-05:30",
        "junk",
        "2026-03-02",
        "2026-03-02 05:03:33Z",
        "2026-03-02T05:03Z",
        "2026-13-02T05:03:33Z",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    utc = dt.timezone.utc
    expected_utc = [
        dt.datetime(2026, 3, 2, 5, 3, 33, tzinfo=utc),
        dt.datetime(2026, 3, 2, 3, 3, 33, tzinfo=utc),
        dt.datetime(2026, 3, 2, 5, 3, 33, 250000, tzinfo=utc),
        dt.datetime(2026, 3, 2, 10, 33, 33, tzinfo=utc),
    ]
    as_utc = [None if v is None else v.replace(tzinfo=utc) for v in got]
    assert as_utc[:4] == expected_utc
    assert as_utc[4:] == [None] * 6


def test_epoch_aligned_helpers(spark):
    df = spark.createDataFrame([("2026-03-02T23:59:59.5Z",)], "t string").select(
        parse_event_time(F.col("t")).alias("ts")
    )
    row = df.select(
        floor_time(F.col("ts"), 60).alias("m"),
        floor_time(F.col("ts"), 3600).alias("h"),
        utc_date(F.col("ts")).alias("d"),
        utc_hour(F.col("ts")).alias("hr"),
    ).first()
    assert row["m"].replace(tzinfo=None) == dt.datetime(2026, 3, 2, 23, 59)
    assert row["h"].replace(tzinfo=None) == dt.datetime(2026, 3, 2, 23, 0)
    assert row["d"] == dt.date(2026, 3, 2)
    assert row["hr"] == 23


def test_blockwise_running_max_equals_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for g in ("a", "b", "c"):
        for i in range(400):
            rows.append((g, i, None if rng.random() < 0.2 else rng.randint(0, 10_000)))
    df = spark.createDataFrame(rows, "g string, i long, v long")
    got = {
        (r["g"], r["i"]): r["max_before"]
        for r in max_before(df, value="v", order=["i"], block=F.floor(F.col("i") / 37), group=["g"]).collect()
    }
    for g in ("a", "b", "c"):
        best = None
        for (gg, i, v) in [r for r in rows if r[0] == g]:
            assert got[(gg, i)] == best, (gg, i)
            if v is not None:
                best = v if best is None else max(best, v)


def test_global_sequence_is_dense_and_ordered(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 50), rng.choice(["x", "y", None])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(7)
    out = with_sequence(df, [F.col("k").asc(), F.col("s").asc_nulls_first()]).collect()
    seqs = sorted(r["seq"] for r in out)
    assert seqs == list(range(1, len(rows) + 1))
    by_seq = sorted(out, key=lambda r: r["seq"])
    keys = [(r["k"], (r["s"] is not None, r["s"] or "")) for r in by_seq]
    assert keys == sorted(keys)
