"""Sigma clipping: iteratively remove each sensor's outliers until none remain.

Each iteration needs only the count of each distinct value, and readings have low cardinality however long a sensor
runs. The readings are therefore counted once and clipping runs on each sensor's histogram. Sensors with too many
distinct values for one task fall back to the same algorithm implemented as Spark aggregations.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from vadose.functions.statistics import statistic
from vadose.functions.values import MOISTURE_RANGE
from vadose.operators.balancing import lookup_table, sized_for_join
from vadose.storage import materialize

# Added to the clipping threshold so that floating-point error can't remove values from a constant series.
TOLERANCE = 1e-9
HISTOGRAM_LIMIT = 50_000

_STATISTICS = ("mean", "std", "min", "max")
_OUTPUT_COLUMNS = (
    "rounds",
    "kept_count",
    "removed_count",
    *(f"sm_{name}" for name in _STATISTICS),
)
_CLIPPED_SCHEMA = "rounds int, kept_count long, removed_count long, sm_mean double, sm_std double, sm_min double, sm_max double"


def sigma_clipped_statistics(
    readings: DataFrame, num_sigmas: float = 3.0, histogram_limit: int = HISTOGRAM_LIMIT
) -> DataFrame:
    """Compute sigma-clipped statistics of each sensor's in-range readings, with iteration and outlier counts."""
    values = readings.where(col("value").between(*MOISTURE_RANGE)).select(
        "sensor_key", "value"
    )
    histograms = materialize(values.groupBy("sensor_key", "value").count())
    histogram_sizes = histograms.groupBy("sensor_key").count()
    oversized = histogram_sizes.where(col("count") > histogram_limit).select(
        "sensor_key"
    )
    if oversized.isEmpty():
        return _clip_histograms(histograms, num_sigmas)
    oversized = lookup_table(oversized)
    clipped = _clip_histograms(
        histograms.join(oversized, "sensor_key", "left_anti"), num_sigmas
    )
    return clipped.unionByName(
        _clip_by_aggregation(
            values.join(oversized, "sensor_key", "left_semi"), num_sigmas
        )
    )


def _clip_histograms(histograms: DataFrame, num_sigmas: float) -> DataFrame:
    @pandas_udf(_CLIPPED_SCHEMA)
    def clip(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_clip(*histogram, num_sigmas) for histogram in zip(values, counts)],
            columns=_OUTPUT_COLUMNS,
        )

    bins = sort_array(collect_list(struct("value", "count")))
    packed = histograms.groupBy("sensor_key").agg(bins.alias("bins"))
    return packed.select(
        "sensor_key", clip("bins.value", "bins.count").alias("kept")
    ).select("sensor_key", "kept.*")


def _clip(values: np.ndarray, counts: np.ndarray, num_sigmas: float) -> tuple:
    total_count, iterations = counts.sum(), 0
    while True:
        kept_count = counts.sum()
        mean = values @ counts / kept_count
        std = np.sqrt((values - mean) ** 2 @ counts / kept_count)
        is_inlier = np.abs(values - mean) <= num_sigmas * std + TOLERANCE
        if is_inlier.all():
            return (
                iterations,
                kept_count,
                total_count - kept_count,
                mean,
                std,
                values[0],
                values[-1],
            )
        values = values[is_inlier]
        counts = counts[is_inlier]
        iterations = iterations + 1


def _clip_by_aggregation(values: DataFrame, num_sigmas: float) -> DataFrame:
    """Run sigma clipping as iterative Spark aggregations.

    A sensor's inliers are always the values between ``sm_min`` and ``sm_max``, so its summary is the only state needed.
    """
    values = materialize(values)
    value = col("value")
    aggregates = [statistic(name, value).alias(f"sm_{name}") for name in _STATISTICS]
    kept_count = count("*")
    removed_count = F.max("kept_count") - count("*")
    state = materialize(
        values.groupBy("sensor_key").agg(
            lit(0).alias("rounds"),
            kept_count.alias("kept_count"),
            lit(0).cast("long").alias("removed_count"),
            *aggregates,
        )
    )
    is_inlier = value.between(col("sm_min"), col("sm_max")) & (
        F.abs(value - col("sm_mean")) <= num_sigmas * col("sm_std") + TOLERANCE
    )
    iterations = 0
    while not state.where(col("rounds") == iterations).isEmpty():
        iterations += 1
        state = materialize(
            values.join(sized_for_join(state), "sensor_key")
            .where(is_inlier)
            .groupBy("sensor_key")
            .agg(
                when(removed_count > 0, iterations)
                .otherwise(F.max("rounds"))
                .alias("rounds"),
                kept_count.alias("kept_count"),
                (F.max("removed_count") + removed_count).alias("removed_count"),
                *aggregates,
            )
        )
    return state
