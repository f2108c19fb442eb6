"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.catalog import work_dir
from pulsewire.functions.ranking import top_k_per_group

#: Rows of a few machine words each that may be sent to every executor (about 100 MB).
BROADCAST_ROWS = 4_000_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh folder on shared storage and read back from there.

    Later steps start from the files, so a lost executor costs no recomputation of
    what came before.
    """
    path = work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(small: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``limit`` rows; else Spark chooses the join.

    ``small`` is counted, so it should be cheap to read (written or checkpointed).
    """
    return F.broadcast(small) if small.count() <= limit else small


def sample_per_group(df: DataFrame, group: str, counts: DataFrame, k: int, order: str = "order") -> DataFrame:
    """At most ``k`` rows of each group, those of the smallest hash ``order``.

    ``counts`` holds each group's ``n``.  Other bits of the hash first thin every group to
    about ``4 * k`` rows, so that even a group with most of the table is small when ranked.
    """
    share = F.pmod(order, F.lit(1 << 20)) * F.col("n") < 4.0 * k * (1 << 20)
    thinned = df.join(sized(counts.select(group, "n").checkpoint()), group).where(share).drop("n")
    return top_k_per_group(thinned, [group], [F.col(order)], k)
