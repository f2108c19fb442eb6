"""Keyed merges into the stored rollups and the first-seen registry.

Rollups are merged with *replace* semantics: an update row replaces every stored
row with the same ``(window_start, name)``; other stored rows stay as they are.
Replaying the same updates therefore leaves the table unchanged, which is what
makes a streaming job that emits running totals safe to restart.

The registry is insert-once: unseen names are added with a stamp, existing rows
never change.

Names match as exact text and a null name matches a null name (null-safe
equality), so null keys behave as their own group in every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_match(left: DataFrame, right: DataFrame, key: str) -> Column:
    return (left["window_start"] == right["window_start"]) & left[key].eqNullSafe(right[key])


def merge_rollup(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Every update row, plus every target row whose key matches no update row.

    Target rows that share a key among themselves and meet no update are kept
    as they are.  Empty updates give the target unchanged.
    """
    cols = target.columns
    t = target.alias("t")
    u = updates.select("window_start", key).alias("u")
    kept = t.join(u, _key_match(t, u, key), "left_anti")
    return updates.select(*cols).unionByName(kept.select(*cols))


def newest_totals(target: DataFrame, recent: DataFrame, key: str) -> DataFrame:
    """:func:`merge_rollup` with the newest of the ``recent`` totals of each key, by ``written_at``.

    All rows are shuffled and sorted once, however many totals a key has.
    """
    cols = target.columns
    rows = recent.select(*cols, "written_at").unionByName(target.withColumn("written_at", F.lit(None).cast("long")))
    # Partition columns follow from the time; named here, filters on them reach the files.
    same_key = Window.partitionBy("window_start", key, *[c for c in cols if c in ("dt", "hr")])
    newest_first = same_key.orderBy(F.desc_nulls_last("written_at"))
    ranked = rows.select("*", F.row_number().over(newest_first).alias("__n"), F.first("written_at").over(newest_first).alias("__newest"))
    # Target rows that meet no recent total all stay, even if they share a key.
    return ranked.where((F.col("__n") == 1) | F.col("__newest").isNull()).select(*cols)


def _measured(updates: DataFrame, stored: DataFrame, keys: tuple[str, ...], compare: tuple[str, ...]) -> DataFrame:
    """Per update row whether its key is stored, and whether the merge leaves it as it is.

    A key with several stored rows never stays as it is, since the merge makes one of them.
    """
    held = stored.groupBy(*[F.col(c).alias(f"__{c}") for c in keys]).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.min(c).alias(f"__t_{c}") for c in compare]
    )
    cond = F.lit(True)
    for c in keys:
        cond = cond & (updates[c].eqNullSafe(held[f"__{c}"]) if c == keys[-1] else updates[c] == held[f"__{c}"])
    same = F.col("__rows") == 1
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"__t_{c}"))
    return updates.join(held, cond, "left").select(
        *keys, F.col("__rows").isNotNull().alias("__present"), F.coalesce(same, F.lit(False)).alias("__same")
    )


def _counts() -> list[Column]:
    return [
        F.count_if(~F.col("__present")).cast("long").alias("inserted"),
        F.count_if(F.col("__present") & ~F.col("__same")).cast("long").alias("changed"),
        F.count_if("__same").cast("long").alias("unchanged"),
    ]


def merge_metrics(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    table_name: str,
    compare: tuple[str, ...] = ("window_end", "event_count"),
) -> DataFrame:
    """Rows inserted, changed and unchanged if ``updates`` were merged into ``target``.

    ``inserted``: update keys absent from the target.  ``unchanged``: update rows whose key
    has exactly one stored row, equal in ``compare``.  ``changed``: the rest.
    ``written = inserted + changed``.  Measure before writing.
    """
    counts = _measured(updates, target, ("window_start", key), compare).agg(*_counts())
    return counts.select(F.lit(table_name).alias("table_name"), "*", (F.col("inserted") + F.col("changed")).alias("written"))


def distinct_registry(registry: DataFrame) -> DataFrame:
    """One row per name; copies of a row (same name) collapse to one."""
    return registry.groupBy("repo_name").agg(F.min("first_seen_at").alias("first_seen_at"))


def unregistered(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """Candidate rows whose name is not yet in the registry (null matches null).

    The candidates (one micro-batch's names) are usually far fewer than the
    registry.  They first pick out the registry names they meet, in a semi-join
    whose small side adaptive execution can broadcast, so the registry is only
    scanned, never shuffled; the anti-join then runs between two small sets.
    """
    names = candidates.select(F.col("repo_name").alias("__cand")).distinct()
    known = (
        registry.select(F.col("repo_name").alias("__known"))
        .join(names, F.col("__known").eqNullSafe(F.col("__cand")), "left_semi")
        .distinct()
    )
    return candidates.join(known, candidates["repo_name"].eqNullSafe(known["__known"]), "left_anti")


def new_registrations(candidates: DataFrame, registry: DataFrame, seen_at: Column | None = None) -> DataFrame:
    """Rows to append to the registry for unregistered candidates.

    With ``seen_at`` every distinct candidate name gets that stamp (a stream's
    batch write time); without it, ``candidates`` must already hold one
    ``first_seen_at`` per name (a backfill's earliest event time).
    """
    if seen_at is None:
        cands = candidates.select("repo_name", F.col("first_seen_at").cast("timestamp"))
    else:
        cands = candidates.select("repo_name").distinct().withColumn("first_seen_at", seen_at.cast("timestamp"))
    return unregistered(cands, registry)


def register_result(registry: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The registry after an insert-once merge, with ``is_new`` marking added rows."""
    old = distinct_registry(registry).withColumn("is_new", F.lit(False))
    return old.unionByName(new_rows.withColumn("is_new", F.lit(True)))


def registry_metrics(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """Insert-once metrics for the registry: new names inserted, known names unchanged."""
    names = candidates.select("repo_name").distinct()
    known = registry.select(F.col("repo_name").alias("__known")).distinct().withColumn("__hit", F.lit(1))
    # The marker column tells "no match" apart from "matched a null name".
    marked = names.join(known, names["repo_name"].eqNullSafe(known["__known"]), "left")
    out = marked.agg(
        F.count_if(F.col("__hit").isNull()).cast("long").alias("inserted"),
        F.count_if(F.col("__hit").isNotNull()).cast("long").alias("unchanged"),
    )
    return out.select(
        F.lit("repo_registry").alias("table_name"),
        "inserted",
        F.lit(0).cast("long").alias("changed"),
        "unchanged",
        F.col("inserted").alias("written"),
    )


def merge_metrics_tagged(targets: DataFrame, updates: DataFrame, tables: tuple[str, ...] = ()) -> DataFrame:
    """:func:`merge_metrics` for several tables at once.

    Both inputs hold ``table_name, window_start, window_end, name, event_count``
    rows; keys are ``(table_name, window_start, name)`` with null names matching.
    One join and one aggregation measure every table, so the updates are
    computed once however many tables they feed.  A table named in ``tables`` gets
    a row of zeros when nothing updates it.
    """
    marked = _measured(updates, targets, ("table_name", "window_start", "name"), ("window_end", "event_count"))
    counts = marked.groupBy("table_name").agg(*_counts())
    if tables:
        named = updates.sparkSession.createDataFrame([(t,) for t in tables], "table_name string")
        counts = named.join(counts, "table_name", "left").na.fill(0)
    return counts.withColumn("written", F.col("inserted") + F.col("changed"))
