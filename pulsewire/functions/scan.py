"""Distributed "largest value before this row" scans.

Both the feed id mark and event-time lateness need, for every row, the maximum of
a column over all rows that come earlier in some order.  A single window over the
whole order would put every row in one task.  Instead the order is cut into
blocks: each block's maximum is computed with a partial aggregate (one small row
per block), a window over those small rows gives the maximum of all earlier
blocks, and a window partitioned by block gives the running maximum inside it.
The answer is the larger of the two.

Work per task is bounded by the block size, the only single-partition step runs
over one row per block, and every step is a built-in aggregate or window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_before(
    df: DataFrame,
    *,
    value: str,
    order: Sequence[str],
    block: Column,
    group: Sequence[str] = (),
    out: str = "max_before",
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows ordered before each row.

    ``order`` must be a total order within ``group`` and ``block`` a column that
    never decreases along it (for example ``poll_seq div 1024`` or a time
    bucket), so that every row of an earlier block comes before every row of a
    later one.  Nulls in ``value`` are ignored; the result is null when no
    earlier row has a value.
    """
    group = list(group)
    blk = "__block"
    with_block = df.withColumn(blk, block)

    block_max = with_block.groupBy(*group, blk).agg(F.max(value).alias("__block_max"))
    earlier_blocks = Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(
        *group, blk, F.max("__block_max").over(earlier_blocks).alias("__prefix_max")
    )

    inside = Window.partitionBy(*group, blk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = with_block.withColumn("__inside_max", F.max(value).over(inside))

    joined = running.join(prefix, on=[*group, blk], how="left")
    return joined.withColumn(out, F.greatest("__prefix_max", "__inside_max")).drop(
        blk, "__prefix_max", "__inside_max"
    )
