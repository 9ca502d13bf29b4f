"""Join and ranking helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.session import checkpoint_root

# Dimension tables below this many rows are shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, stored: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    ``df`` is computed once, into a checkpoint that both the count and the join
    read. Say ``stored`` if it already is a checkpoint or a written table. Above
    the bound the frame stays unmarked and Spark plans a shuffle join.
    """
    if not stored:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def dense_index(df: DataFrame, order: list, index_col: str = "index") -> DataFrame:
    """Number rows 0, 1, 2, ... in the given global order without gaps.

    A global window (no partitioning) would put every row in one task. Instead
    the rows are range-partitioned and sorted, each partition's row count is
    taken (one small row per partition), the counts are turned into offsets,
    and each row's index is its partition offset plus its position in the
    partition. The sorted frame is checkpointed so both passes see the same
    partitioning.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
    ordered = ordered.withColumn("_mono", F.monotonically_increasing_id()).checkpoint(eager=True)
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, F.col("_offset") + local)
        .drop("_pid", "_mono", "_offset")
    )
