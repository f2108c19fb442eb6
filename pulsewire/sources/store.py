"""The stored rollups and registry as Parquet folders, merged in place.

Rollup tables are partitioned by the UTC date of ``window_start`` (``dt``) and,
inside a date, by its hour (``hr``).  A batch merge rewrites only the partitions its
updates touch, using dynamic partition overwrite.

A stream writes far more often, so it only *appends*: each trigger adds its running
totals as new files beside the table (``<table>_recent``).  Readers take the newest
total of each key, which makes a replayed trigger harmless.  From time to time the
recent totals are folded into the table.

Commit model: one writer per table.  Batch updates are first written to a staging
folder (which also cuts their lineage), then metrics are measured, then touched
partitions are replaced; rerunning a merge is safe because merges replace, never add.
Changes that must not stop halfway, such as moving rows between two tables, go through
:func:`replace_partitions`: all new contents are written first, and an interrupted
replacement is carried out by whoever works on the store next.
Where the catalog offers a transactional table format, ``MERGE INTO`` gives the
same result atomically.

The registry is insert-once and partitioned by a hash of the name (``part``), so that
looking up a few names reads only their parts.
"""

from __future__ import annotations

import logging
import os
import threading
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire import schemas
from pulsewire.functions.times import utc_date, utc_hour
from pulsewire.operators import merge as merge_ops
from pulsewire.sources.tables import _exists

log = logging.getLogger(__name__)

PARTITIONS = ("dt", "hr")
#: Parts of the registry, by a hash of the name.
REGISTRY_PARTS = 64
#: Folder of a store that holds replacements until they are complete.
CHANGES = "_changes"

_WRITTEN_AT = T.StructField("written_at", T.LongType())
_finishing = threading.Lock()
#: Replacements that this process is carrying out.
_under_way: set[str] = set()


def join_path(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def scratch_path(root: str, label: str) -> str:
    """A fresh, unique folder name under ``root`` for one run's intermediate data."""
    return join_path(root, f"{label}-{uuid.uuid4().hex[:12]}")


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as Hadoop sees it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, sorted; none if it does not exist."""
    fs, hpath = _located(spark, path)
    return sorted(found.getPath().getName() for found in fs.listStatus(hpath)) if fs.exists(hpath) else []


def _mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hpath = _located(spark, path)
    fs.create(hpath, True).close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that a stream is to watch, if it is not there yet."""
    fs, hpath = _located(spark, path)
    fs.mkdirs(hpath)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created; never call it on caller-given paths."""
    fs, hpath = _located(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def with_partitions(df: DataFrame, time_col: str = "window_start") -> DataFrame:
    """Add the ``dt`` and ``hr`` partition columns of ``time_col``."""
    return df.withColumn("dt", utc_date(F.col(time_col))).withColumn("hr", utc_hour(F.col(time_col)))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a reliable lineage cut."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def balanced(df: DataFrame, *by: str) -> DataFrame:
    """Group rows by partition before a partitioned write, letting AQE size the files.

    A rebalance on the partition columns gives each date-hour roughly one
    output file instead of one per task; adaptive execution splits a skewed
    hour into several tasks and merges small ones.
    """
    return df.hint("rebalance", *(by or PARTITIONS))


def write_rollup(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a rollup partitioned by date and hour of ``window_start``."""
    balanced(with_partitions(df)).write.mode(mode).partitionBy(*PARTITIONS).parquet(path)


def _read_folded(spark: SparkSession, path: str, name: str, keep_partitions: bool = False) -> DataFrame:
    """The rows of a stored rollup without recent totals; absent reads as empty."""
    schema = schemas.TABLES[name]
    if not _exists(spark, path):
        df = spark.createDataFrame([], schema)
        return with_partitions(df) if keep_partitions else df
    df = spark.read.parquet(path)
    cols = [F.col(f.name).cast(f.dataType) for f in schema.fields]
    if keep_partitions:
        cols += [F.col(c) for c in PARTITIONS if c in df.columns]
    # An hour whose rows have moved elsewhere keeps one row of nulls.
    return df.select(*cols).where(F.col("window_start").isNotNull())


def read_rollup(spark: SparkSession, path: str, name: str, keep_partitions: bool = False) -> DataFrame:
    """Read a stored rollup with its schema, recent totals included; absent reads as empty."""
    stored = _read_folded(spark, path, name, keep_partitions)
    if name not in schemas.ROLLUPS or not _exists(spark, _recent(path)):
        return stored
    schema, key = schemas.ROLLUPS[name]
    recent = _recent_rows(spark, path, schema)
    return merge_ops.newest_totals(stored, with_partitions(recent) if keep_partitions else recent, key)


# ------------------------------------------------------- recent rows of a stream


def _recent(path: str) -> str:
    return f"{path.rstrip('/')}_recent"


def _append_recent(path: str, rows: DataFrame) -> str:
    """Write ``rows`` to a new folder beside the table at ``path``; return the folder."""
    now = time.time_ns() // 1000
    folder = scratch_path(_recent(path), f"at-{now}")
    rows.withColumn("written_at", F.lit(now)).hint("rebalance").write.parquet(folder)
    return folder


def _recent_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows appended beside the table and not folded into it yet, with ``written_at``."""
    folder = _recent(path)
    whole = T.StructType([*schema.fields, _WRITTEN_AT])
    if not _exists(spark, folder):
        return spark.createDataFrame([], whole)
    folded = max(map(int, _names(spark, join_path(folder, "_folded"))), default=0)
    return spark.read.schema(whole).option("recursiveFileLookup", "true").parquet(folder).where(F.col("written_at") > folded)


def append_totals(path: str, name: str, totals: DataFrame) -> str:
    """Add running totals to the rollup at ``path`` without reading it; return the new folder.

    They replace earlier totals of the same keys for every reader.
    """
    schema, _ = schemas.ROLLUPS[name]
    return _append_recent(path, totals.select(*schema.fieldNames()))


def _last_written(rows: DataFrame) -> int | None:
    return rows.agg(F.max("written_at")).first()[0]


def fold_totals(spark: SparkSession, path: str, name: str) -> None:
    """Merge the recent totals into the stored rollup at ``path``; only hours they touch are rewritten.

    An interrupted run can be repeated: totals replace, so folding them twice changes nothing.
    """
    root, folder = path.rstrip("/").rsplit("/", 1)
    finish_changes(spark, root)
    schema, key = schemas.ROLLUPS[name]
    recent = with_partitions(_recent_rows(spark, path, schema))
    last = _last_written(recent)
    if last is None:
        return
    # One entry per touched hour: bounded by the time span of the recent totals.
    touched = [(r["dt"], r["hr"]) for r in recent.select(*PARTITIONS).distinct().collect()]
    stored = _read_folded(spark, path, name, keep_partitions=True).where(_touched_filter(touched))
    replace_partitions(spark, root, {folder: merge_ops.newest_totals(stored, recent, key)})
    _mark(spark, join_path(_recent(path), "_folded", str(last)))


# ------------------------------------------------- replacements that can be resumed


def _layout(df: DataFrame) -> tuple[str, ...]:
    return tuple(c for c in (*PARTITIONS, "part") if c in df.columns)


def replace_partitions(spark: SparkSession, root: str, changes: dict[str, DataFrame]) -> None:
    """Replace partitions of several tables under ``root`` together.

    Each frame carries its partition columns and holds all rows that the table shall have
    in the partitions it names.  Everything is written aside before the first table changes.
    After an interruption, :func:`finish_changes` completes what had been written, and
    otherwise nothing has happened.
    """
    name = f"at-{time.time_ns() // 1000}-{uuid.uuid4().hex[:12]}"
    aside = join_path(root, CHANGES, name)
    _under_way.add(name)
    try:
        for table, rows in changes.items():
            by = _layout(rows)
            balanced(rows, *by).write.partitionBy(*by).parquet(join_path(aside, table))
        _mark(spark, join_path(aside, "_ready"))
        _carry_out(spark, root, aside)
        remove_own(spark, aside)
    finally:
        _under_way.discard(name)


def _carry_out(spark: SparkSession, root: str, aside: str) -> None:
    for table in _names(spark, aside):
        # A table without any row has no files to read.
        if not table.startswith("_") and any("=" in part for part in _names(spark, join_path(aside, table))):
            rows = spark.read.parquet(join_path(aside, table))
            by = _layout(rows)
            balanced(rows, *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(join_path(root, table))
    _mark(spark, join_path(aside, "_done"))


def finish_changes(spark: SparkSession, root: str) -> None:
    """Carry out replacements under ``root`` that an earlier process wrote but did not complete."""
    with _finishing:
        for name in sorted(set(_names(spark, join_path(root, CHANGES))) - _under_way):
            state = _names(spark, join_path(root, CHANGES, name))
            if "_ready" in state and "_done" not in state:
                log.info("completing the interrupted change %s", name)
                _carry_out(spark, root, join_path(root, CHANGES, name))


# ------------------------------------------------------------------ batch merges


def _touched_filter(touched: list[tuple]) -> Column:
    by_day: dict = {}
    for dt, hr in touched:
        by_day.setdefault(dt, []).append(hr)
    cond = F.lit(False)
    for dt, hours in by_day.items():
        cond = cond | ((F.col("dt") == F.lit(dt)) & F.col("hr").isin(*sorted(hours)))
    return cond


def merge_into_rollup(
    spark: SparkSession,
    path: str,
    name: str,
    updates: DataFrame,
    staging_root: str,
    stage: bool = True,
) -> dict:
    """Merge ``updates`` into the stored rollup at ``path``; return the merge metrics.

    Rewrites only the date-hour partitions the updates touch.  The metrics count
    update rows inserted, changed and unchanged, measured before writing.
    Updates are staged to storage first unless ``stage`` is false, which suits
    updates that are already persisted and cheap to read twice (a micro-batch).
    """
    schema, key = schemas.ROLLUPS[name]
    rows = updates.select(*schema.fieldNames())
    if _exists(spark, _recent(path)):
        fold_totals(spark, path, name)
    else:
        finish_changes(spark, path.rstrip("/").rsplit("/", 1)[0])
    if not stage:
        return _merge_staged(spark, path, name, key, with_partitions(rows))
    folder = scratch_path(staging_root, f"{name}-updates")
    try:
        return _merge_staged(spark, path, name, key, materialize(with_partitions(rows), folder))
    finally:
        remove_own(spark, folder)


def _merge_staged(spark: SparkSession, path: str, name: str, key: str, staged: DataFrame) -> dict:
    # One entry per touched hour: bounded by the time span of the updates.
    touched = [(r["dt"], r["hr"]) for r in staged.select(*PARTITIONS).distinct().collect()]
    if not touched:
        return {"table_name": name, "inserted": 0, "changed": 0, "unchanged": 0, "written": 0}
    target = _read_folded(spark, path, name, keep_partitions=True).where(_touched_filter(touched))
    compare = ("window_end", "event_count")
    metrics = merge_ops.merge_metrics(target.drop(*PARTITIONS), staged.drop(*PARTITIONS), key, name, compare).first().asDict()
    merged = merge_ops.merge_rollup(target.drop(*PARTITIONS), staged.drop(*PARTITIONS), key)
    (
        balanced(with_partitions(merged))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )
    log.info("merged %s: %s", name, metrics)
    return metrics


# ---------------------------------------------------------------------- registry


def _with_part(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.pmod(F.xxhash64("repo_name"), F.lit(REGISTRY_PARTS)).cast("int"))


def write_registry(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write registry rows partitioned by a hash of the name."""
    balanced(_with_part(df.select(*schemas.REPO_REGISTRY.fieldNames())), "part").write.mode(mode).partitionBy("part").parquet(path)


def read_registry(spark: SparkSession, path: str, parts: list[int] | None = None) -> DataFrame:
    """Read the registry, or only the ``parts`` that may hold the names of interest; absent reads as empty."""
    columns = schemas.REPO_REGISTRY.fieldNames()
    recent = _recent_rows(spark, path, schemas.REPO_REGISTRY).select(*columns)
    if not _exists(spark, path):
        return recent
    schema = T.StructType([*schemas.REPO_REGISTRY.fields, T.StructField("part", T.IntegerType())])
    stored = spark.read.schema(schema).parquet(path)
    if parts is not None:
        # Files written without parts may hold any name.
        stored = stored.where(F.col("part").isin(parts) | F.col("part").isNull())
    stored = stored.select(*columns)
    return stored.unionByName(recent) if _exists(spark, _recent(path)) else stored


def register_into(
    spark: SparkSession,
    path: str,
    candidates: DataFrame,
    seen_at: Column | None,
    staging_root: str,
    recent: bool = False,
) -> int:
    """Add unregistered candidate names; return how many were added.

    Names are stamped ``seen_at``, or with the candidates' own ``first_seen_at``
    when ``seen_at`` is None.  Only the registry's parts that may hold the candidates are
    read.  With ``recent``, as suits a stream, the new rows go into one small file beside
    the registry until :func:`fold_registry` sorts them in.

    Existing rows never change, so running it again adds nothing.
    """
    stage = scratch_path(staging_root, "registry-new")
    try:
        asked = candidates.select("repo_name").distinct() if seen_at is not None else candidates.select("repo_name", "first_seen_at")
        names = materialize(_with_part(asked), join_path(stage, "names"))
        parts = [r["part"] for r in names.select("part").distinct().collect()]  # at most REGISTRY_PARTS numbers
        registry = read_registry(spark, path, parts)
        new_rows = materialize(merge_ops.new_registrations(names.drop("part"), registry, seen_at), join_path(stage, "rows"))
        added = new_rows.count()
        if added and recent:
            _append_recent(path, new_rows)
        elif added:
            write_registry(new_rows, path, "append")
    finally:
        remove_own(spark, stage)
    log.info("registered %d new repositories", added)
    return added


def fold_registry(spark: SparkSession, path: str) -> None:
    """Sort names that a stream registered lately into the registry's parts."""
    root, folder = path.rstrip("/").rsplit("/", 1)
    finish_changes(spark, root)
    recent = _recent_rows(spark, path, schemas.REPO_REGISTRY)
    last = _last_written(recent)
    if last is None:
        return
    parts = [r["part"] for r in _with_part(recent).select("part").distinct().collect()]
    merged = merge_ops.distinct_registry(read_registry(spark, path, parts))
    replace_partitions(spark, root, {folder: _with_part(merged)})
    _mark(spark, join_path(_recent(path), "_folded", str(last)))
