"""Data quality metrics: per-sensor statistics and coverage, and per-network reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from vadose.functions.statistics import statistic, value_range
from vadose.functions.values import finite_or_null
from vadose.operators.balancing import lookup_table
from vadose.operators.calendars import calendar_days, with_calendar
from vadose.operators.daily import daily_means, valid_daily_means
from vadose.operators.ranking import ranked_quantile, with_group_position
from vadose.operators.sensors import readings_for_sensors
from vadose.schemas import NETWORK

PROFILE_STATISTICS = ("sm_mean", "sm_std", "sm_min", "sm_max", "sm_median")
# Profile column aliases for legacy GIS formats, which limit names to ten characters.
SHORT_NAMES = {
    "sensor_name": "sensor_nm",
    "latitude": "lat",
    "longitude": "lon",
    "clay_fraction": "clay_frac",
    "sand_fraction": "sand_frac",
    "silt_fraction": "silt_frac",
    "organic_carbon": "org_carbon",
    "data_coverage": "data_cov",
    "invalid_count": "invalid_ct",
    "original_range_min": "orig_min",
    "original_range_max": "orig_max",
}
# Interquartile range (IQR) multiplier for the box-plot outlier fences.
FENCE_WIDTH = 1.5


def _valid_mean_statistics(*columns: str) -> list[Column]:
    return [
        statistic(name.removeprefix("sm_"), "sm_mean", is_bounded=True).alias(name)
        for name in columns
    ]


def sensor_profiles(sensors: DataFrame, observations: DataFrame) -> DataFrame:
    """Add statistics of each sensor's valid daily means, its coverage, and the range of its unmasked means.

    Coverage is measured against the network's calendar, so days before a sensor was installed also count as invalid.
    """
    sensor_stats = with_calendar(
        sensors,
        daily_means(readings_for_sensors(sensors, observations)),
        *_valid_mean_statistics(*PROFILE_STATISTICS),
        count("sm_mean").alias("data_count"),
        *value_range("raw_mean", "original_range"),
    )
    valid_days = coalesce("data_count", lit(0))
    total_days = calendar_days()
    return sensor_stats.select(
        *sensors.columns,
        *PROFILE_STATISTICS,
        valid_days.alias("data_count"),
        coalesce(try_divide(100.0 * valid_days, total_days), lit(0.0)).alias(
            "data_coverage"
        ),
        (total_days - valid_days).alias("invalid_count"),
        "original_range_min",
        "original_range_max",
    )


def quality_report(sensors: DataFrame, observations: DataFrame) -> DataFrame:
    """Report each network's invalid days, coverage, and range of daily means before and after masking."""
    return (
        sensor_profiles(sensors.select("sensor_key", *NETWORK), observations)
        .groupBy(*NETWORK)
        .agg(
            count("*").alias("sensor_count"),
            F.max(col("data_count") + col("invalid_count")).alias("calendar_days"),
            F.sum("invalid_count").alias("invalid_days"),
            avg("data_coverage").alias("mean_coverage"),
            count_if(col("data_coverage") > 50).alias("sensors_above_half"),
            F.min("original_range_min").alias("raw_min"),
            F.max("original_range_max").alias("raw_max"),
            F.min("sm_min").alias("clean_min"),
            F.max("sm_max").alias("clean_max"),
        )
    )


def sensor_levels(observations: DataFrame) -> DataFrame:
    """Compute ``sm_mean``, ``sm_std`` and ``valid_days`` over the valid daily means of each sensor that has any."""
    by_sensor = valid_daily_means(observations).groupBy("sensor_key")
    return by_sensor.agg(
        *_valid_mean_statistics("sm_mean", "sm_std"), count("*").alias("valid_days")
    )


def network_summary(sensors: DataFrame, observations: DataFrame) -> DataFrame:
    """Summarise each network's size, extent, and ranges of elevation, depth and per-sensor mean soil moisture."""
    sensor_stats = sensor_levels(readings_for_sensors(sensors, observations))
    return (
        sensors.join(sensor_stats, "sensor_key", "left")
        .groupBy(*NETWORK)
        .agg(
            count("*").alias("sensor_count"),
            count_distinct("station").alias("station_count"),
            *value_range(finite_or_null("latitude"), "lat"),
            *value_range(finite_or_null("longitude"), "lon"),
            *value_range(finite_or_null("elevation"), "elevation"),
            F.min(finite_or_null("depth_from")).alias("depth_min"),
            F.max(finite_or_null("depth_to")).alias("depth_max"),
            *value_range("sm_mean", "sm_mean"),
        )
    )


def level_box_plots(sensors: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of sensor means and standard deviations, per network."""
    group_keys = [*NETWORK, "metric"]
    value = col("value")
    metrics = sensors.join(
        sensor_levels(readings_for_sensors(sensors, observations)), "sensor_key"
    ).unpivot([*NETWORK, "sensor_key"], ["sm_mean", "sm_std"], "metric", "value")
    ranked = with_group_position(metrics, group_keys, ["value", "sensor_key"])
    quartiles = ranked.groupBy(*group_keys).agg(
        *(ranked_quantile("value", n / 4).alias(f"q{n}") for n in (1, 2, 3))
    )
    q1, q3 = col("q1"), col("q3")
    is_inlier = value.between(
        q1 - FENCE_WIDTH * (q3 - q1), q3 + FENCE_WIDTH * (q3 - q1)
    )
    return (
        ranked.join(lookup_table(quartiles), group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("sensor_count"),
            *(F.max(quartile).alias(quartile) for quartile in ("q1", "q2", "q3")),
            F.min(least(q1, when(is_inlier, value))).alias("whisker_low"),
            F.max(greatest(q3, when(is_inlier, value))).alias("whisker_high"),
            count_if(~is_inlier).alias("outlier_count"),
        )
    )
