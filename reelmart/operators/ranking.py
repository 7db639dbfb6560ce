"""Row numbering within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.runtime.scratch import materialize


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    A window would sort each group in one task. Range partitioning instead splits even a single
    group across partitions, and only the per-partition row counts go through a window.
    """
    ordered = df.orderBy(*group_by, *order_by).withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    ordered = materialize(ordered, "numbered").withColumn(
        "_group", F.struct(F.lit(0), *group_by)
    )
    partition_stats = ordered.groupBy("_group", "_slice").agg(
        F.min("_place").alias("first_place"), F.count("*").alias("size")
    )
    group_window = Window.partitionBy("_group")
    rows_before = F.sum("size").over(group_window.orderBy("_slice")) - F.col("size")
    offsets = partition_stats.select(
        "_group",
        "_slice",
        (rows_before - F.col("first_place") + 1).alias("_offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    position = (F.col("_place") + F.col("_offset")).alias("position")
    return ordered.join(offsets, ["_group", "_slice"]).select(
        *df.columns, position, "group_size"
    )


def exact_median(column: str) -> Column:
    """Return a median aggregate for rows that ``number_rows`` has ordered by ``column``."""
    is_middle_row = F.abs(2 * F.col("position") - F.col("group_size") - 1) <= 1
    return F.avg(F.when(is_middle_row, F.col(column)))
