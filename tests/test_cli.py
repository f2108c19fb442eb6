"""The command-line runner lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os

from pulsewire.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in ("trending_repos", "feed_ingest", "backfill_activity_rollups"))
    assert "work_dir" not in jobs() and "reference_sql" not in jobs()


def test_runs_a_job_into_a_folder(spark, small_dir, scratch):
    out = os.path.join(scratch, "answer")
    assert main(["top_event_types", small_dir, "--k", "3", "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]


def test_kafka_options_ask_for_durable_sends_and_earliest_offsets():
    from pulsewire.plans.ingest import kafka_options
    from pulsewire.streaming.rollups import kafka_source_options

    sink = kafka_options("broker:9092")
    assert sink["topic"] == "activity-events"
    assert (sink["kafka.acks"], sink["kafka.retries"], sink["kafka.linger.ms"]) == ("all", "5", "50")
    source = kafka_source_options("broker:9092")
    assert source == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "activity-events", "startingOffsets": "earliest"}
