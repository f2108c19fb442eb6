"""Run one catalog job from the command line.

    python -m pulsewire trending_repos s3://bucket/exports/ --as-of 2026-03-04T00:00:00Z \
        --lookback 30 --out s3://bucket/answers/trending

Without ``--out`` the first rows are printed.  ``--list`` shows every job.

The streaming job takes a folder of landed message files, or a broker, and keeps the stored
tables under ``--store`` up to date until one of its queries stops:

    python -m pulsewire stream s3://bucket/messages --store s3://bucket/store
    python -m pulsewire stream --brokers broker:9092 --store s3://bucket/store

The live job does the same from landed feed pages, ingestion and recounts of late events
included; with ``--once`` it takes in what has landed and ends:

    python -m pulsewire live s3://bucket/pages --store s3://bucket/store

Both go on where they stopped when started again with the same ``--store``.  ``--resume``
makes that a condition, so that lost checkpoints don't start the counts from zero.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pulsewire import catalog

SKIP = {"work_dir", "reference_sql"}


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if not name.startswith("_") and name not in SKIP and fn.__module__ == catalog.__name__
    }


def run_stream(spark, folder: str | None, brokers: str | None, store_root: str, trigger: dict | None = None, **settings) -> None:
    """Start the streaming rollups over a folder or a broker and wait until one of them stops.

    ``settings`` are ``resume``, ``state_store`` and ``state_partitions``.
    """
    from pulsewire.sources.store import join_path
    from pulsewire.streaming import rollups

    kafka = rollups.kafka_source_options(brokers) if brokers else None
    messages = rollups.read_message_stream(spark, folder, kafka=kafka)
    queries = rollups.start_activity_rollups(
        spark, messages, store_root=store_root, checkpoint_root=join_path(store_root, "_checkpoints"),
        staging_root=join_path(store_root, "_staging"), trigger=trigger, **settings)
    rollups.run_until_any_stops(spark, queries)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pulsewire", description=__doc__.split("\n")[1])
    parser.add_argument("job", nargs="?", help="catalog job name")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet exports")
    parser.add_argument("--as-of", help="as_of instant, ISO-8601 (default: end of the data)")
    parser.add_argument("--lookback", type=float, help="lookback in minutes (default: whole history)")
    parser.add_argument("--k", type=int, help="rows kept by ranked jobs")
    parser.add_argument("--out", help="write the answer here as Parquet")
    parser.add_argument("--checkpoint-dir", help="checkpoint directory, when the session has none")
    parser.add_argument("--brokers", help="stream: Kafka bootstrap servers, instead of a folder")
    parser.add_argument("--store", help="stream, live: where the stored tables and checkpoints are kept")
    parser.add_argument("--resume", action="store_true", help="stream, live: fail unless there are checkpoints to go on from")
    parser.add_argument("--state-store", choices=["rocksdb"], help="stream, live: keep counting state in RocksDB")
    parser.add_argument("--state-partitions", type=int, help="stream, live: partitions of the counting state, fixed at the first start")
    parser.add_argument("--once", action="store_true", help="live: take in what has landed, then end")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:38s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job in ("stream", "live"):
        if not args.store or bool(args.folder) == bool(args.brokers) or (args.job == "live" and args.brokers):
            parser.error("stream needs --store and either a folder or --brokers; live needs --store and a folder")
        from pyspark.sql import SparkSession

        from pulsewire.streaming.live import run_live

        spark = SparkSession.builder.appName(f"pulsewire-{args.job}").getOrCreate()
        settings = {"resume": args.resume, "state_store": args.state_store, "state_partitions": args.state_partitions}
        if args.job == "live":
            run_live(spark, args.folder, store_root=args.store, once=args.once, **settings)
        else:
            run_stream(spark, args.folder, args.brokers, args.store, **settings)
        return 0
    if args.job not in available or not args.folder:
        parser.error("give a job from --list and a folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pulsewire-{args.job}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    fn = available[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of is not None and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.lookback is not None and "lookback_minutes" in params:
        kwargs["lookback_minutes"] = args.lookback
    if args.k is not None and "k" in params:
        kwargs["k"] = args.k
    answer = fn(spark, args.folder, **kwargs)
    if args.out:
        answer.write.mode("overwrite").parquet(args.out)
    else:
        answer.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
