"""Join-size checks and global numbering that never gather a frame into one task.

Business units, closure edges and genres are small in practice, but no rule bounds
their size.  ``broadcast_if_small`` therefore checks a frame's row count before it
forces a broadcast; a larger frame is left to Spark's own join selection (size
estimate, adaptive re-planning, skew splitting), which picks a shuffle join.

``numbered`` gives rows consecutive numbers in a global order without a window that
has no partition, which would move every row into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Broadcast a dimension only up to this many rows; above it, Spark picks the join.
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so checking a large frame costs a
    bounded scan rather than a full one.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, otherwise ``df``."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order.

    The frame is range-partitioned by a global sort, and each row records its
    partition and its position in that partition.  The sorted rows are checkpointed
    to the shared folder, so that a recomputation after a lost executor cannot
    re-sample the range bounds and move rows between partitions.  A row's number
    is the count of rows in earlier partitions plus its position.  Only the
    per-partition counts, one row per partition, are gathered and broadcast.
    """
    placed = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_part", "_first", "_offset")
    )
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int"))
        .drop("_part", "_pos", "_first", "_offset")
    )
