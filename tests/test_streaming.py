"""Streaming rollups on file streams: late data, stream equals batch, restart without double counting."""

from __future__ import annotations

import datetime as dt
import json
import os
import threading

from pyspark.sql import functions as F

from pulsewire import schemas
from pulsewire.operators import rollups, wire
from pulsewire.sources import store
from pulsewire.streaming import rollups as rollup_stream

DRAIN = {"availableNow": True}


def write_batches(spark, folder, batches, start_offset=0):
    """One Parquet file per batch, with increasing modification times, so each is one micro-batch."""
    os.makedirs(folder, exist_ok=True)
    offset = start_offset
    base = 1_700_000_000
    for b, events in enumerate(batches):
        rows = []
        for eid, when in events:
            value = json.dumps({"id": str(eid), "type": "PushEvent", "actor_login": "ann", "repo_name": "k",
                                "created_at": f"2024-01-01T{when}Z"})
            rows.append((b"PushEvent", value.encode(), "t", 0, offset, dt.datetime(2024, 1, 1, 13), 0))
            offset += 1
        tmp = f"{folder}/_tmp_{offset}"
        spark.createDataFrame(rows, schemas.WIRE_MESSAGES).coalesce(1).write.parquet(tmp)
        [part] = [p for p in os.listdir(tmp) if p.endswith(".parquet")]
        target = f"{folder}/batch-{offset:06d}.parquet"
        os.replace(f"{tmp}/{part}", target)
        os.utime(target, (base + offset, base + offset))
    return offset


def run_stream(spark, source, work, name="repo_minutes", resume=False):
    messages = rollup_stream.read_message_stream(spark, source, max_files_per_trigger=1)
    q = rollup_stream.start_rollup_query(
        spark, messages, name, store_path=f"{work}/store/{name}", checkpoint=f"{work}/ckpt/{name}",
        staging_root=f"{work}/staging", trigger=DRAIN, resume=resume, state_partitions=4,
    )
    rollup_stream.drain([q])
    return {r["window_start"].strftime("%H:%M"): r["event_count"]
            for r in store.read_rollup(spark, f"{work}/store/{name}", name).collect()}


def test_late_rows_follow_the_watermark_one_batch_behind(spark, scratch):
    source = f"{scratch}/in"
    write_batches(spark, source, [
        [(1, "12:00:10"), (2, "12:00:50")],
        [(3, "12:05:30")],
        [(4, "12:00:20")],
        [(5, "12:00:30"), (6, "12:03:10"), (3, "12:05:30")],
    ])
    assert run_stream(spark, source, scratch) == {"12:00": 3, "12:03": 1, "12:05": 2}


def test_stream_equals_batch_and_survives_restart(spark, scratch):
    times = [f"12:{m:02d}:{s:02d}" for m in range(0, 20, 2) for s in (5, 35)]
    events = list(enumerate(times))
    source = f"{scratch}/in"
    offset = write_batches(spark, source, [events[:7], events[7:13]])
    first = run_stream(spark, source, scratch)
    assert sum(first.values()) == 13
    # Forget the last commit: the batch replays on restart and must not double count.
    commits = f"{scratch}/ckpt/repo_minutes/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    write_batches(spark, source, [events[13:]], start_offset=offset)
    streamed = run_stream(spark, source, scratch, resume=True)
    batch_df = rollups.rollup_by_repo(wire.parse_messages(spark.read.schema(schemas.WIRE_MESSAGES).parquet(source)))
    batch = {r["window_start"].strftime("%H:%M"): r["event_count"] for r in batch_df.collect()}
    assert streamed == batch and sum(batch.values()) == len(events)


def test_resume_without_checkpoint_fails(spark, scratch):
    source = f"{scratch}/in"
    write_batches(spark, source, [[(1, "12:00:10")]])
    messages = rollup_stream.read_message_stream(spark, source)
    try:
        rollup_stream.start_rollup_query(
            spark, messages, "repo_minutes", store_path=f"{scratch}/s", checkpoint=f"{scratch}/missing",
            staging_root=f"{scratch}/st", trigger=DRAIN, resume=True,
        )
    except FileNotFoundError:
        return
    raise AssertionError("a missing checkpoint must not start from scratch")


def test_streamed_type_rollup_keeps_distinct_estimates(spark, scratch):
    source = f"{scratch}/in"
    write_batches(spark, source, [[(1, "12:00:10"), (2, "12:00:20")], [(3, "12:01:10")]])
    run_stream(spark, source, scratch, name="type_minutes")
    rows = store.read_rollup(spark, f"{scratch}/store/type_minutes", "type_minutes").orderBy("window_start").collect()
    assert [(r["event_count"], r["distinct_repo_count"]) for r in rows] == [(2, 1), (1, 1)]
    assert store.read_rollup(spark, f"{scratch}/store/type_minutes", "type_minutes").where(F.col("event_type").isNull()).count() == 0


def test_an_earlier_finished_query_does_not_stop_the_others(spark, scratch):
    rows = spark.readStream.format("rate").load()

    def start(name, **trigger):
        return rows.writeStream.format("noop").option("checkpointLocation", f"{scratch}/{name}").trigger(**trigger).start()

    start("ended", availableNow=True).awaitTermination()
    first, second = start("first", processingTime="1 second"), start("second", processingTime="1 second")
    waiting = threading.Thread(target=rollup_stream.run_until_any_stops, args=(spark, [first, second]))
    waiting.start()
    waiting.join(4)
    assert waiting.is_alive() and first.isActive and second.isActive
    second.stop()
    waiting.join(30)
    assert not waiting.is_alive() and not first.isActive
