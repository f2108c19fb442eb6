"""Batch backfill: landed messages into the stored rollups and the registry.

The backfill parses the messages once (persisted, spilling to disk), computes the
three rollups from that one parse, merges each into its stored table (rewriting
only touched date-hour partitions), registers unseen repositories with their
earliest event time, and quarantines messages that join no window.  Merges
replace counts, so running the same backfill twice changes nothing.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire import config, schemas
from pulsewire.operators import rollups, wire
from pulsewire.sources import store

log = logging.getLogger(__name__)

ROLLUP_NAMES = ("type_minutes", "repo_minutes", "actor_minutes")


def store_paths(store_root: str) -> dict[str, str]:
    """Folders of the stored tables under one root."""
    names = (*ROLLUP_NAMES, "repo_registry")
    return {name: store.join_path(store_root, name) for name in names}


def import_tables(spark: SparkSession, tables: dict[str, DataFrame], store_root: str) -> None:
    """Load snapshots of the stored tables into the store layout under ``store_root``.

    Rollups are written partitioned by date and hour of ``window_start``, the
    registry by a hash of the name.  Used to start a store from an existing export.
    """
    paths = store_paths(store_root)

    def load(name: str, df: DataFrame) -> None:
        if name == "repo_registry":
            store.write_registry(df, paths[name])
        else:
            store.write_rollup(df.select(*schemas.TABLES[name].fieldNames()), paths[name])

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        for loaded in [pool.submit(load, name, df) for name, df in tables.items()]:
            loaded.result()


def compute_updates(parsed: DataFrame, window=config.WINDOW) -> dict[str, DataFrame]:
    """The three rollups and the first-seen rows from one parsed input."""
    timed = parsed.where(F.col("event_time").isNotNull())
    by_repo = rollups.windowed_counts(timed, "repo_name", window=window)
    return {
        "type_minutes": rollups.rollup_by_event_type(timed, window=window),
        "repo_minutes": by_repo,
        "actor_minutes": rollups.rollup_by_actor(timed, window=window),
        "first_seen": rollups.repo_first_seen_backfill(timed),
    }


def backfill(
    spark: SparkSession,
    messages: DataFrame,
    *,
    store_root: str,
    staging_root: str,
    quarantine_path: str | None = None,
    window=config.WINDOW,
) -> list[dict]:
    """Backfill ``messages`` into the store; return per-table merge metrics."""
    paths = store_paths(store_root)
    parsed = wire.parse_with_reason(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path is not None:
            parsed.where(F.col("reason").isNotNull()).select(
                "partition", "offset", "timestamp", "reason", "value_text"
            ).write.mode("overwrite").parquet(quarantine_path)
        updates = compute_updates(parsed, window)
        # The four writes touch different tables, so they run as concurrent Spark
        # jobs and share the cluster instead of queueing one after another.
        with ThreadPoolExecutor(max_workers=len(ROLLUP_NAMES) + 1) as pool:
            merges = [
                pool.submit(store.merge_into_rollup, spark, paths[name], name, updates[name], staging_root)
                for name in ROLLUP_NAMES
            ]
            registered = pool.submit(
                store.register_into, spark, paths["repo_registry"], updates["first_seen"], None, staging_root
            )
            metrics = [m.result() for m in merges]
            metrics.append({"table_name": "repo_registry", "inserted": registered.result(), "changed": 0})
    finally:
        parsed.unpersist()
    log.info("backfill metrics: %s", metrics)
    return metrics


def rollups_as_one(spark: SparkSession, store_root: str, names: tuple[str, ...]) -> DataFrame:
    """Stored rollups in one long table: ``table_name, window_start, window_end, name, event_count``."""
    out = None
    for name in names:
        # The third column of every rollup is its key.
        key = schemas.TABLES[name].fieldNames()[2]
        df = store.read_rollup(spark, store.join_path(store_root, name), name)
        part = df.select(F.lit(name).alias("table_name"), "window_start", "window_end", F.col(key).alias("name"), "event_count")
        out = part if out is None else out.unionByName(part)
    return out


def read_rollups_long(spark: SparkSession, store_root: str) -> DataFrame:
    """The three per-minute rollups in one long table."""
    return rollups_as_one(spark, store_root, ROLLUP_NAMES)
