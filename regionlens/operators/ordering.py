"""Distributed row numbering in a total order.

A window without a partition key (or partitioned by a key that holds most
rows) sends every row to one task. Here rows are range-partitioned by a
distributed sort, numbered inside each partition with the partition-local
monotonically increasing id, and offset by the row counts of the earlier
partitions, which form a table of one row per (partition, group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import use_shared_checkpoints

PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def positions(df: DataFrame, group: str, order: list, name: str = "position") -> DataFrame:
    """Add `name`: 1, 2, ... within each `group` value in `order`.

    `order` must make a total order inside each group, and `group` should
    have few values: the per-(partition, group) offset table that is
    broadcast has at most partitions + groups rows, because the range sort
    gives each partition a contiguous run of groups.

    The sorted rows are checkpointed before they are counted: two runs of the
    sort may cut the partitions differently.
    """
    use_shared_checkpoints(df.sparkSession)
    s = df.orderBy(F.col(group), *order).withColumn("_id", F.monotonically_increasing_id())
    s = s.withColumn("_pid", F.shiftright(F.col("_id"), PARTITION_SHIFT)).checkpoint()
    seg = s.groupBy("_pid", group).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = s.join(F.broadcast(seg.select("_pid", group, "_first", "_offset")), ["_pid", group])
    return out.withColumn(name, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("long")) \
        .drop("_id", "_pid", "_first", "_offset")
