"""Positions within groups that stay balanced when one group holds a large share of rows.

A window partitioned by the group sends a whole group to one task. Instead, rows are
range-partitioned on (group, order) by sampled bounds, so a large group spreads over
many tasks; each task numbers its rows in sorted order, and a small table of per-task
group counts turns local numbers into positions within the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.sources.storage import written


def ordered_position(df: DataFrame, group_cols: list[str], order_cols: list[Column], name: str = "rank") -> DataFrame:
    """Adds a 1-based position within each group, in `order_cols` order (which must be total).

    The order must end in a unique key so that recomputing a lost partition numbers
    its rows the same way. Sorting runs at once, not when the result is used.
    """
    keys = [F.col(c) for c in group_cols] + list(order_cols)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    local = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    # Both branches below must see the same tasks and rows. A plan that sorts twice may cut its
    # ranges differently each time, so the numbered rows are written once.
    local = written(local, "ranked")
    # Per (task, group): first local row number and row count. One row per group piece.
    pieces = local.groupBy("_part", *group_cols).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    offsets = pieces.select(
        F.col("_part").alias("_p"), *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)], "_first", "_offset"
    )
    # NULL-safe on the group columns, so rows of a NULL group keep their positions.
    cond = F.col("_part") == F.col("_p")
    for i, c in enumerate(group_cols):
        cond = cond & local[c].eqNullSafe(F.col(f"_g{i}"))
    joined = local.join(offsets, cond)
    pos = (F.col("_row") - F.col("_first") + F.col("_offset") + 1).cast("int")
    return joined.withColumn(name, pos).drop("_part", "_row", "_first", "_offset", "_p",
                                             *[f"_g{i}" for i in range(len(group_cols))])


def top_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], limit: int, name: str = "rank") -> DataFrame:
    """First `limit` rows per group with their 1-based position.

    A row_number filter lets Spark cut each group to `limit` rows inside every map
    task before the shuffle, so a large group sends at most `limit` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= limit).withColumn(
        name, F.col(name).cast("int")
    )
