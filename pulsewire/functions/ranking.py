"""Ordering helpers: top-k with rank numbers, per-group top-k, and global numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1, 2, ... in ``rank``.

    Sort and limit plan as one ``TakeOrderedAndProject``: each task keeps only
    its own best ``k`` rows, so no full sort or single-task pass over the input
    happens.  The rank window then runs over at most ``k`` rows.
    """
    limited = df.orderBy(*order).limit(int(k))
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered per group.

    A rank filter over a partitioned window is planned with a group limit ahead of
    the shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= int(k))


def with_sequence(
    df: DataFrame, order: Sequence[Column], name: str = "seq", rows_per_partition: int = 2_000_000
) -> DataFrame:
    """Number every row 1, 2, ... in ``order`` without moving all rows to one task.

    The rows are range-partitioned into slices of about ``rows_per_partition``
    rows, sorted inside each slice and checkpointed (the session's checkpoint
    directory must be set), which fixes each partition's rows and their order.
    Partition sizes are then counted, turned into starting offsets over one row
    per partition, and each row's number is its partition's offset plus its
    position inside the partition.  Ties in ``order`` are numbered in an
    arbitrary but fixed order.
    """
    floor_n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(floor_n, -(-df.count() // rows_per_partition))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    positioned = ordered.select(
        "*",
        F.spark_partition_id().alias("__pid"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("__pos"),
    )
    sizes = positioned.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row per partition of the checkpointed data: a proven, small size.
    numbered = positioned.join(F.broadcast(offsets), "__pid").withColumn(
        name, (F.col("__offset") + F.col("__pos") + F.lit(1)).cast("long")
    )
    return numbered.drop("__pid", "__pos", "__offset")
