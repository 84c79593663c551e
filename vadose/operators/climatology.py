"""Aggregate valid daily means by week, month, rolling window and land cover class."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    dayofmonth,
    last_day,
    lit,
    stddev_samp,
    trunc,
    unix_date,
    when,
)

from vadose.functions.statistics import statistic
from vadose.functions.values import explode_literals, finite_or_null
from vadose.operators.ranking import ranked_quantile, with_group_position
from vadose.schemas import UNKNOWN

# Minimum depth, in metres, at which a sensor is classified as subsoil.
SUBSOIL_DEPTH = 0.3
# A baseline standard deviation below this indicates a stuck sensor and can't be used to compute a z-score.
SMALLEST_BASELINE_STD = 1e-6


def period_statistics(valid_days: DataFrame) -> DataFrame:
    """Compute each sensor's statistics and coverage per week (Monday to Sunday) and per calendar month."""
    is_week = col("period") == "week"
    period_start = when(is_week, trunc("date", "week")).otherwise(
        trunc("date", "month")
    )
    period_days = when(is_week, 7).otherwise(dayofmonth(last_day("period_start")))
    # A sensor's rows span partitions, so repartition by sensor before exploding each row into two and aggregating.
    periods = valid_days.repartition("sensor_key").withColumn(
        "period", explode_literals(["week", "month"])
    )
    return (
        periods.withColumn("period_start", period_start)
        .groupBy("sensor_key", "period", "period_start")
        .agg(
            count("*").alias("valid_days"),
            (100.0 * count("*") / period_days).alias("coverage_pct"),
            *(
                statistic(name, "sm_mean").alias(f"sm_{name}")
                for name in ("mean", "min", "max", "median", "std")
            ),
        )
    )


def rolling_anomalies(
    valid_days: DataFrame, baseline_days: int = 30, min_days: int = 10
) -> DataFrame:
    """Compute each sensor-day's z-score against the valid days in the preceding ``baseline_days`` calendar days."""
    baseline_window = (
        Window.partitionBy("sensor_key").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    has_valid_baseline = (col("baseline_days") >= min_days) & (
        col("baseline_std") >= SMALLEST_BASELINE_STD
    )
    z_score = (col("sm_mean") - col("baseline_mean")) / col("baseline_std")
    return (
        valid_days.withColumn("day", unix_date("date"))
        .select(
            *valid_days.columns,
            count("sm_mean").over(baseline_window).alias("baseline_days"),
            avg("sm_mean").over(baseline_window).alias("baseline_mean"),
            stddev_samp("sm_mean").over(baseline_window).alias("baseline_std"),
        )
        .withColumn("z_score", when(has_valid_baseline, z_score))
    )


def moisture_by_land_cover(sensors: DataFrame, valid_days: DataFrame) -> DataFrame:
    """Compute the monthly mean and exact median per climate class, land cover and soil layer, across all networks."""
    depth = finite_or_null("depth_from")
    layer = (
        when(depth < SUBSOIL_DEPTH, "topsoil")
        .when(depth >= SUBSOIL_DEPTH, "subsoil")
        .otherwise(UNKNOWN)
    )
    sensor_classes = sensors.select(
        "sensor_key",
        coalesce("climate_kg", lit(UNKNOWN)).alias("climate"),
        coalesce("lc_2010", lit(UNKNOWN)).alias("land_cover"),
        layer.alias("layer"),
    )
    group_keys = ["climate", "land_cover", "layer", "month_start"]
    daily = valid_days.join(sensor_classes, "sensor_key").withColumn(
        "month_start", trunc("date", "month")
    )
    return (
        with_group_position(daily, group_keys, ["sm_mean", "sensor_key"])
        .groupBy(*group_keys)
        .agg(
            count_distinct("sensor_key").alias("sensor_count"),
            count("*").alias("sensor_days"),
            avg("sm_mean").alias("sm_mean"),
            ranked_quantile("sm_mean", 0.5).alias("sm_median"),
        )
    )
