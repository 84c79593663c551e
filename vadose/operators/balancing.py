"""Partitioning and skew helpers: repartition small inputs, salt hot keys, and broadcast based on measured size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from vadose.storage import materialize, materialize_with_metrics

# Session config key for the maximum in-memory size, in bytes, of a table that the library broadcasts.
BROADCAST_LIMIT_KEY = "spark.vadose.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
# Session config key for the target number of rows per sort or aggregation task.
ROWS_PER_TASK_KEY = "spark.vadose.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
# One salt per bit of a long, so that a single bitmask aggregate can record which salts occur for a key.
_NUM_SALTS = 64


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. A large scan isn't shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < 2 * cores else df


def balanced_distinct(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, partitioning by all columns.

    After a join, a plain ``distinct`` would reuse the join's partitioning and leave a hot key in a single task.
    """
    return rows.select(struct("*").alias("row")).distinct().select("row.*")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that adaptive execution must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count large enough to meet the ``ROWS_PER_TASK_KEY`` target and use all cores.

    Spark sizes tasks by compressed bytes, which would give a single task tens of millions of readings to sort.
    """
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def _total_bytes(rows: DataFrame) -> Column:
    row_bytes = lit(8 * (len(rows.columns) + 1))
    for field in rows.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return F.sum(row_bytes)


def _broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits the ``BROADCAST_LIMIT_KEY`` limit. Always False if broadcasts are disabled."""
    limit = _broadcast_limit(rows.sparkSession)
    return limit >= 0 and (rows.agg(_total_bytes(rows)).first()[0] or 0) <= limit


def materialize_and_check_broadcast(
    rows: DataFrame, copies: int = 1
) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and check, in the same job, whether ``copies`` times its size fits the broadcast limit."""
    stored, metrics = materialize_with_metrics(rows, bytes=_total_bytes(rows))
    return stored, copies * (metrics["bytes"] or 0) <= _broadcast_limit(
        rows.sparkSession
    )


def prefilter_by_keys(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Filter ``rows`` at the scan with a broadcast semi join, if ``filter_keys`` is small enough to broadcast.

    Otherwise return all rows, since the shuffle would cost more than it saves. A downstream join must still filter.
    """
    keys, can_broadcast = materialize_and_check_broadcast(filter_keys)
    return (
        rows.join(broadcast(keys), filter_keys.columns, "left_semi")
        if can_broadcast
        else rows
    )


def large_table(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark estimates a derived table's size from its compressed source files, and readings compress about 50x.
    """
    return rows.hint("merge")


def sized_for_join(stored: DataFrame) -> DataFrame:
    """Broadcast the smaller, already materialized side of a join if it fits the broadcast limit.

    This avoids shuffling the larger side. Above the limit, fall back to a sort-merge join between two plain
    shuffles, which is the only plan shape in which adaptive execution can split a hot key.
    """
    return broadcast(stored) if fits_broadcast(stored) else large_table(stored)


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and choose the join strategy from its measured size."""
    stored, can_broadcast = materialize_and_check_broadcast(rows)
    return broadcast(stored) if can_broadcast else large_table(stored)


def lookup_table_or_none(rows: DataFrame) -> DataFrame | None:
    """Like ``lookup_table``, but return None for empty input so that the caller can skip the join."""
    stored, metrics = materialize_with_metrics(rows, bytes=_total_bytes(rows))
    if metrics["bytes"] is None:
        return None
    return (
        broadcast(stored)
        if metrics["bytes"] <= _broadcast_limit(rows.sparkSession)
        else large_table(stored)
    )


def split_hot_keys(
    rows: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into (regular rows, hot-key rows). The latter is None in the usual case of no ``hot_keys``."""
    if hot_keys.isEmpty():
        return rows, None
    rows = materialize(rows)
    hot_lookup = lookup_table(hot_keys)
    return rows.join(hot_lookup, hot_keys.columns, "left_anti"), rows.join(
        hot_lookup, hot_keys.columns, "left_semi"
    )


def salt(*columns: Column | str) -> Column:
    """Hash ``columns`` to a salt that spreads a key's rows across tasks. The columns should vary within a key."""
    return pmod(xxhash64(*columns), lit(_NUM_SALTS)).cast("int")


def collect_salts() -> Column:
    """Aggregate a group's ``salt`` values into the bitmask ``salts``."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each row per ``salt`` in its ``salts`` bitmask: once for a rare key, up to 64 times for a hot key."""
    used_salts = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda bit: getbit("salts", bit) == 1
    )
    return groups.withColumn("salt", explode(used_salts)).drop("salts")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without moving a whole group into one task.

    Drops rows with a null key or whose group fails ``having``. ``rows`` is evaluated twice. The join is salted and
    reads from two plain shuffles, so adaptive execution can split a heavily skewed key further.
    """
    salted = rows.withColumn("salt", salt(*salt_columns))
    groups = salted.groupBy(*keys).agg(*aggregates, collect_salts())
    if having is not None:
        groups = groups.where(having)
    return salted.join(large_table(explode_salts(groups)), [*keys, "salt"]).drop("salt")
