"""Total and secondary orderings, with positions computed in parallel.

A global position is never computed with an unpartitioned window (that runs in
one task).  Instead the rows are range-partitioned, sorted and numbered inside
each partition in one pass, written to the checkpoint folder, and shifted by the
sizes of the partitions before them.  Only one row per partition meets on the driver
side of the plan, and that table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weft.functions.text import utf16_length, utf16_sort_key
from weft.session import materialize


def total_sort(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition on ``order`` and sort each partition.

    Partition ``i`` holds only keys that sort before those of partition ``i+1``,
    so part files written from it continue the global order in name order.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order)


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based, gap-free position following ``order`` across all rows."""
    pid = F.spark_partition_id()
    numbered = total_sort(df, order, partitions).select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_idx"),
    )
    # Written once, so the sampled range bounds and the numbering are fixed.
    numbered = materialize(numbered, "sorted")
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window and the broadcast are bounded by the
    # partition count, not by the data.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = numbered.join(F.broadcast(offsets), "_pid")
    return positioned.withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("long")).drop(
        "_pid", "_idx", "_offset"
    )


def by_position(df: DataFrame, partitions: int | None = None, name: str = "position") -> DataFrame:
    """Range-partition and sort positioned rows, for part files in global order."""
    return total_sort(df, [F.asc(name)], partitions)


def length_first_order(key: str) -> list[Column]:
    """Shorter keys first (UTF-16 units), then UTF-16 code-unit order."""
    return [utf16_length(key), utf16_sort_key(key)]


def with_group_position(df: DataFrame, group: str, order: list[Column], name: str = "position",
                        partitions: int | None = None) -> DataFrame:
    """Add a 1-based position within each ``group``, following ``order``.

    The rows are numbered globally in ``(group, *order)`` order; a group's
    position is the global one minus the group's first global position.  A hot
    group is spread over several range partitions instead of landing in a
    single task, as a window partitioned by the group would.  The groups' first
    positions are written before the join, which lets adaptive execution split
    a hot group there too.
    """
    numbered = with_position(df, [F.col(group), *order], "_global", partitions)
    starts = materialize(numbered.groupBy(group).agg(F.min("_global").alias("_start")), "starts")
    return (
        numbered.join(starts, group)
        .withColumn(name, (F.col("_global") - F.col("_start") + 1).cast("long"))
        .drop("_global", "_start")
    )
