"""Row numbering and exact quantiles within groups of any size.

A window function sorts each group in a single task. This module range-partitions the table instead, so a large group
spans many tasks and the cumulative sum needs only one row count per group and partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from vadose.operators.balancing import lookup_table
from vadose.storage import materialize


def with_group_position(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group sorted by ``order``, and ``group_size``.

    The sorted rows are materialized, so the result can be reused without recomputing ``df``.
    """
    # Break ties by source partition ID so that duplicate rows can also span range partitions.
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*group_keys, *order, "_origin")
        .sortWithinPartitions(*group_keys, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    ).withColumn("_group", struct(*group_keys))
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_rows = F.sum("_rows").over(group_window) - col("_rows")
    total_rows = F.sum("_rows").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            "_group",
            "_range",
            (preceding_rows - col("_first")).alias("_shift"),
            total_rows.alias("group_size"),
        )
    )
    position = (col("_serial") + col("_shift")).alias("position")
    return partitioned.join(lookup_table(offsets), ["_group", "_range"]).select(
        *df.columns, position, "group_size"
    )


def ranked_quantile(column: str, quantile: float) -> Column:
    """Aggregate rows ranked on ``column`` by ``with_group_position`` to an exact, linearly interpolated quantile."""
    value, position = col(column), col("position")
    target_position = quantile * (col("group_size") - 1)
    lower = F.max(when(position == floor(target_position), value))
    upper = F.max(when(position == ceil(target_position), value))
    return lower + (upper - lower) * F.max(
        when(value.isNotNull(), target_position - floor(target_position))
    )
