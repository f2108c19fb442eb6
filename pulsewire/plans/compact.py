"""Keeping the stored rollups from growing without end.

Per-minute rows older than any lookback that dashboards offer move into hourly tables.  The
cutoff is a full hour, so whole date-hour partitions move, and newer ones are not even read.
Hourly tables are partitioned by date only.
Each table's two changes, hours gained and minutes emptied, are one resumable replacement:
an interrupted run neither loses nor doubles events.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire import config, schemas
from pulsewire.functions.times import floor_time, to_utc_datetime
from pulsewire.plans.backfill import ROLLUP_NAMES, rollups_as_one
from pulsewire.sources import store

HOUR = 3600


def _cutoff(spark: SparkSession, store_root: str, as_of, keep_minutes: float) -> _dt.datetime | None:
    """The full hour before which rows move; None for an empty store without ``as_of``."""
    if as_of is None:
        latest = store.read_rollup(spark, store.join_path(store_root, ROLLUP_NAMES[0]), ROLLUP_NAMES[0]).select("window_end")
        for name in ROLLUP_NAMES[1:]:
            latest = latest.unionByName(store.read_rollup(spark, store.join_path(store_root, name), name).select("window_end"))
        seconds = latest.agg(F.max(F.unix_micros("window_end"))).first()[0]
        if seconds is None:
            return None
        as_of = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=seconds)
    oldest = to_utc_datetime(as_of) - _dt.timedelta(minutes=keep_minutes)
    return oldest.replace(minute=0, second=0, microsecond=0)


def hourly(rows: DataFrame, key: str) -> DataFrame:
    """Counts of rollup rows added up per UTC hour and name, repeated rows included."""
    start = floor_time(F.col("window_start"), HOUR)
    sums = rows.groupBy("dt", start.alias("window_start"), key).agg(F.sum("event_count").alias("event_count"))
    return sums.withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(HOUR)))


def compact(spark: SparkSession, store_root: str, as_of=None, keep_minutes: float = max(config.DASHBOARD_LOOKBACKS)) -> None:
    """Move rows of the stored rollups that start before the cutoff into the hourly tables.

    The cutoff is ``as_of`` (default: the end of the stored windows) minus ``keep_minutes``,
    rounded down to a full hour.  Running it again with the same parameters changes nothing.
    """
    store.finish_changes(spark, store_root)
    cutoff = _cutoff(spark, store_root, as_of, keep_minutes)
    if cutoff is None:
        return
    # The tables are independent, so they share the cluster instead of queueing.
    with ThreadPoolExecutor(len(ROLLUP_NAMES)) as pool:
        for done in [pool.submit(_move, spark, store_root, name, cutoff) for name in ROLLUP_NAMES]:
            done.result()


def _move(spark: SparkSession, store_root: str, name: str, cutoff: _dt.datetime) -> None:
    """Move one table's rows before ``cutoff`` into its hourly table."""
    path, hours = store.join_path(store_root, name), schemas.HOURLY[name]
    store.fold_totals(spark, path, name)
    before = (F.col("dt") < F.lit(cutoff.date())) | ((F.col("dt") == F.lit(cutoff.date())) & (F.col("hr") < cutoff.hour))
    old = store.read_rollup(spark, path, name, keep_partitions=True).where(before)
    emptied = old.select(*store.PARTITIONS).distinct()
    if emptied.isEmpty():
        return
    columns = [*schemas.TABLES[hours].fieldNames(), "dt"]
    # Other hours of the same days stay, and late rows add to hours that have moved before.
    held = store.read_rollup(spark, store.join_path(store_root, hours), hours, keep_partitions=True)
    held = held.join(emptied.select("dt").distinct(), "dt", "left_semi")
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TABLES[name]]
    store.replace_partitions(spark, store_root, {
        hours: hourly(old.select(*columns).unionByName(held.select(*columns)), schemas.ROLLUPS[name][1]).select(*columns),
        name: emptied.select(*nothing, *store.PARTITIONS),
    })


def read_all(spark: SparkSession, store_root: str) -> DataFrame:
    """The per-minute and the hourly tables in one: ``table_name, window_start, window_end, name, event_count``."""
    return rollups_as_one(spark, store_root, (*ROLLUP_NAMES, *schemas.HOURLY.values()))
