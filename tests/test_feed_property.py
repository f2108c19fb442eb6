"""Feed ingestion against a plain-Python implementation on random polls."""

from __future__ import annotations

import json
import random

from pulsewire.operators import feed

UNKNOWN = "unknown"


def random_event(rng, next_id):
    kind = rng.random()
    e = {"id": str(next_id), "type": rng.choice(["PushEvent", "WatchEvent"]), "actor": {"login": "ann"},
         "repo": {"name": "a/b"}, "created_at": "2024-01-01T00:00:00Z"}
    if kind < 0.05:
        e.pop("type")
    elif kind < 0.08:
        e["type"] = None
    elif kind < 0.11:
        e.pop("created_at")
    elif kind < 0.14:
        e["id"] = "x" + e["id"]
    elif kind < 0.16:
        e.pop("id")
    elif kind < 0.18:
        e["id"] = next_id
    elif kind < 0.20:
        e["actor"] = None
    elif kind < 0.22:
        e.pop("repo")
    elif kind < 0.24:
        return "not an object"
    return e


def id_num(e):
    if not isinstance(e, dict) or "id" not in e:
        return None
    v = e["id"]
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.isdigit():
        return int(v)
    return None


def brute_ingest(polls):
    """Expected (poll_seq, emit_seq, id) rows and (poll_seq, pos, reason) rejects."""
    mark = None
    emitted, rejects = [], []
    for seq, (status, page) in enumerate(polls, start=1):
        if status != 200 or page is None:
            continue
        out = []
        for pos, e in enumerate(page):
            n = id_num(e)
            seen = n is not None and mark is not None and n <= mark
            if not seen:
                if not isinstance(e, dict):
                    reason = "not_object"
                elif "id" not in e or e["id"] is None:
                    reason = "missing_id"
                elif n is None:
                    reason = "bad_id"
                elif "type" not in e:
                    reason = "missing_type"
                elif e["type"] is None:
                    reason = "null_type"
                elif "created_at" not in e:
                    reason = "missing_created_at"
                else:
                    reason = None
                if reason:
                    rejects.append((seq, pos, reason))
                else:
                    out.append((pos, e))
        for i, (pos, e) in enumerate(sorted(out, key=lambda t: -t[0]), start=1):
            emitted.append((seq, i, str(e["id"])))
        ids = [id_num(e) for e in page if id_num(e) is not None]
        if ids:
            mark = max(ids) if mark is None else max(mark, max(ids))
    return sorted(emitted), sorted(rejects)


def test_ingestion_matches_brute_force_on_random_polls(spark):
    rng = random.Random(99)
    for _ in range(6):
        polls, next_id = [], 1000
        for _ in range(rng.randint(3, 9)):
            if rng.random() < 0.15:
                polls.append((rng.choice([304, 500, 403]), None))
                continue
            page = []
            for _ in range(rng.randint(0, 12)):
                next_id += rng.randint(1, 3)
                page.append(random_event(rng, next_id))
            if page and rng.random() < 0.5:
                page.append(json.loads(json.dumps(page[rng.randrange(len(page))])))
            rng.shuffle(page)
            # Old events reappear in later pages, as consecutive pages overlap.
            if polls and polls[-1][1]:
                page += polls[-1][1][: rng.randint(0, 3)]
            page.sort(key=lambda e: -(id_num(e) or 0) + rng.randint(-2, 2))
            polls.append((200, page))
        rows = [("f", i, None, status, None if page is None else json.dumps(page)) for i, (status, page) in enumerate(polls, 1)]
        pages = spark.createDataFrame(rows, "feed string, poll_seq long, fetched_at timestamp, status int, body string")
        annotated = feed.annotate(pages, block_polls=2)
        got = sorted((r["poll_seq"], r["emit_seq"], r["id"]) for r in feed.ingest_messages(annotated).collect())
        got_rejects = sorted((r["poll_seq"], r["pos"], r["reason"]) for r in feed.rejected_events(annotated).collect())
        want, want_rejects = brute_ingest(polls)
        assert got == want
        assert got_rejects == want_rejects
