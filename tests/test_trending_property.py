"""Trending and top-k answers against a plain-Python computation on random stored rows."""

from __future__ import annotations

import datetime as dt
import random

from pulsewire import schemas
from pulsewire.operators import dashboard

BASE = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def random_rows(rng):
    names = [None, "a/x", "a/y", "b/x", "unknown", "B/x", "b/x "]
    rows = []
    for _ in range(rng.randint(0, 120)):
        start = BASE + dt.timedelta(minutes=rng.randint(-90, 10))
        # Duplicate keys on purpose: the store does not enforce one row per key.
        rows.append((start, start + dt.timedelta(minutes=1), rng.choice(names), rng.randint(1, 30)))
    return rows


def brute_trending(rows, as_of, lookback, k):
    cutoff = as_of - dt.timedelta(minutes=lookback)
    mid = as_of - dt.timedelta(minutes=lookback / 2)
    recent, prior = {}, {}
    for ws, _, name, n in rows:
        if ws >= cutoff:
            (recent if ws >= mid else prior)[name] = (recent if ws >= mid else prior).get(name, 0) + n
    out = []
    for name in set(recent) | set(prior):
        r, p = recent.get(name, 0), prior.get(name, 0)
        if r > 0:
            change = "new" if p == 0 else "%+.1f%%" % ((r - p) / p * 100)
            out.append((name, r, p, change))
    out.sort(key=lambda t: (t[2] > 0, -(t[1] - t[2]), t[0] is not None, t[0] or ""))
    return [(i + 1, *t) for i, t in enumerate(out[:k])]


def brute_top(rows, as_of, lookback, k):
    cutoff = as_of - dt.timedelta(minutes=lookback)
    totals = {}
    for ws, _, name, n in rows:
        if ws >= cutoff:
            totals[name] = totals.get(name, 0) + n
    ordered = sorted(totals.items(), key=lambda t: (-t[1], t[0] is not None, t[0] or ""))
    return [(i + 1, name, n) for i, (name, n) in enumerate(ordered[:k])]


def test_trending_and_top_match_brute_force(spark):
    rng = random.Random(2024)
    for _ in range(12):
        rows = random_rows(rng)
        df = spark.createDataFrame(rows, schemas.REPO_MINUTES)
        lookback = rng.choice([5, 7.5, 30, 45, 60, 2.5])
        k = rng.choice([1, 3, 10])
        as_of = BASE + dt.timedelta(seconds=rng.randint(-600, 600))
        got = [tuple(r) for r in dashboard.trending_repos(df, as_of, lookback, k).orderBy("rank").collect()]
        assert got == brute_trending(rows, as_of, lookback, k)
        got_top = [tuple(r) for r in dashboard.top_active_repos(df, as_of, lookback, k).orderBy("rank").collect()]
        assert got_top == brute_top(rows, as_of, lookback, k)
