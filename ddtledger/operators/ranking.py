"""Positions in a total order, computed without putting a whole group in one task.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task.  A group may
hold a large share of all rows (one vehicle, one year, or the whole table when there is
no group), so positions are computed the way a distributed sort does it instead:

1. range-partition on (group, order) - the sampler splits a large group over many tasks;
2. sort within each partition and take each row's local index;
3. count rows per (partition, group), and prefix-sum those small counts over partitions;
4. position = local index - group's first local index in the partition + carried count.

The partition id and local index depend on the range bounds sampled at run time, so the
keyed rows are checkpointed once; the counts and the positions then read the same values.

Only the per-(partition, group) counts are aggregated and joined back; how is left to the
planner, which sees their size at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ddtledger.session import cut_lineage


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def positions(df: DataFrame, group_cols: list[str], order_cols: list,
              name: str = "n", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ascending
    ``order_cols``.  ``order_cols`` must make rows unique within a group; the result then
    equals ``row_number()`` and does not depend on partitioning."""
    order = _cols(order_cols)
    ranged = (df.repartitionByRange(num_partitions, *group_cols, *order) if num_partitions
              else df.repartitionByRange(*group_cols, *order))
    keyed = cut_lineage(ranged
                        .sortWithinPartitions(*group_cols, *order)
                        .withColumn("_pid", F.spark_partition_id())
                        .withColumn("_local", F.monotonically_increasing_id()))
    counts = (keyed.groupBy("_pid", *group_cols)
              .agg(F.count(F.lit(1)).alias("_rows"), F.min("_local").alias("_first")))
    carried = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_carried", F.coalesce(F.sum("_rows").over(carried), F.lit(0)))
    keys = ["_pid", *group_cols]
    joined = keyed.join(counts.drop("_rows"), [keyed[k].eqNullSafe(counts[k]) for k in keys])
    for k in keys:
        joined = joined.drop(counts[k])
    pos = (F.col("_local") - F.col("_first") + F.col("_carried") + 1).cast("long")
    return joined.withColumn(name, pos).drop("_pid", "_local", "_first", "_carried")
