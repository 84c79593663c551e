"""Detect faults that a simple range check misses: spikes, frozen soil, stuck sensors and wetting without rain."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from vadose.functions.values import MOISTURE_RANGE, finite_or_null, is_measured
from vadose.operators.balancing import lookup_table
from vadose.operators.daily import reading_date, station_daily_values, valid_daily_means
from vadose.operators.sensors import (
    filter_surface_sensors,
    current_readings,
    readings_for_sensors,
    soil_moisture,
)
from vadose.schemas import NETWORK, PRECIPITATION, STATION

# Readings are sorted in blocks of this many days, with a one-day overlap, so no task handles a sensor's full series.
_BLOCK_DAYS = 16


def classify_readings(
    sensors: DataFrame, observations: DataFrame, spike_threshold: float = 0.1
) -> DataFrame:
    """Label each current soil moisture reading with its network and the first matching ``verdict``.

    In order of precedence: ``missing``, ``out_of_range``, ``above_saturation``, ``frozen`` (a soil temperature sensor
    at the station read below 0 degrees Celsius that day), ``spike`` (more than ``spike_threshold`` above or below both
    adjacent in-range readings, each within one day) and ``good``.
    """
    moisture_sensors = soil_moisture(sensors)
    value = col("value")
    readings = current_readings(
        readings_for_sensors(moisture_sensors, observations)
    ).select("sensor_key", "ts", "value", reading_date())
    frozen_days = _frost_days(sensors, observations).join(
        moisture_sensors, list(STATION)
    )
    verdict = (
        when(value.isNull() | ~is_measured(value), "missing")
        .when(~value.between(*MOISTURE_RANGE), "out_of_range")
        .when(value > finite_or_null("saturation"), "above_saturation")
        .when(col("is_frozen"), "frozen")
        .when(col("is_spike"), "spike")
        .otherwise("good")
    )
    return (
        _with_spikes(readings, spike_threshold)
        .join(
            lookup_table(frozen_days.select("sensor_key", "date", "is_frozen")),
            ["sensor_key", "date"],
            "left",
        )
        .join(
            lookup_table(moisture_sensors.select("sensor_key", *NETWORK, "saturation")),
            "sensor_key",
        )
        .select("sensor_key", "ts", "value", verdict.alias("verdict"), *NETWORK)
    )


def _frost_days(sensors: DataFrame, observations: DataFrame) -> DataFrame:
    temperature_sensors = sensors.where(col("variable") == "soil_temperature")
    readings = current_readings(readings_for_sensors(temperature_sensors, observations))
    subzero_days = (
        readings.where(is_measured("value") & (col("value") < 0))
        .select("sensor_key", reading_date())
        .distinct()
    )
    return (
        subzero_days.join(temperature_sensors, "sensor_key")
        .select(*STATION, "date", lit(True).alias("is_frozen"))
        .distinct()
    )


def _with_spikes(readings: DataFrame, threshold: float) -> DataFrame:
    day, value = unix_date("date"), col("value")
    block_window = Window.partitionBy("sensor_key", "block").orderBy("ts")
    prev_valid, next_valid = (
        expr(f"{func}(plausible) IGNORE NULLS").over(block_window)
        for func in ("lag", "lead")
    )
    has_neighbours = (col("ts") - prev_valid["ts"] <= timedelta(days=1)) & (
        next_valid["ts"] - col("ts") <= timedelta(days=1)
    )
    neighbours = (prev_valid["value"], next_valid["value"])
    exceeds_threshold = (value - greatest(*neighbours) > threshold) | (
        least(*neighbours) - value > threshold
    )
    blocks = sequence(floor((day - 1) / _BLOCK_DAYS), floor((day + 1) / _BLOCK_DAYS))
    return (
        readings.withColumn("block", explode(blocks))
        .withColumn(
            "plausible", when(value.between(*MOISTURE_RANGE), struct("ts", "value"))
        )
        .withColumn("is_spike", has_neighbours & exceeds_threshold)
        .where(col("block") == floor(day / _BLOCK_DAYS))
        .drop("block", "plausible")
    )


def find_stuck_runs(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days on which all of a sensor's in-range readings have the same value."""
    daily_stats = (
        readings.where(col("value").between(*MOISTURE_RANGE))
        .groupBy("sensor_key", reading_date())
        .agg(
            F.min("value").alias("stuck_value"),
            F.max("value").alias("highest"),
            count_distinct("ts").alias("readings"),
        )
    )
    # Gaps and islands: the date minus the row number for that value is constant within a run.
    run_id = unix_date("date") - row_number().over(
        Window.partitionBy("sensor_key", "stuck_value").orderBy("date")
    )
    return (
        daily_stats.where(col("stuck_value") == col("highest"))
        .withColumn("run", run_id)
        .groupBy("sensor_key", "stuck_value", "run")
        .agg(
            F.min("date").alias("run_start"),
            F.max("date").alias("run_end"),
            count("*").alias("run_days"),
            F.sum("readings").alias("reading_count"),
        )
        .where(col("run_days") >= min_days)
        .select(
            "sensor_key",
            "run_start",
            "run_end",
            "run_days",
            "stuck_value",
            "reading_count",
        )
    )


def wetting_without_rain(
    sensors: DataFrame, observations: DataFrame, min_rise: float = 0.05
) -> DataFrame:
    """Find days when a surface sensor's mean rose sharply with no rain at its station that day or the day before.

    Missing precipitation data is not treated as zero rainfall.
    """
    surface_sensors = filter_surface_sensors(soil_moisture(sensors))
    rain_gauges = sensors.where(col("variable") == PRECIPITATION)
    dry_days = station_daily_values(
        rain_gauges, readings_for_sensors(rain_gauges, observations)
    ).where(col(PRECIPITATION) == 0)
    valid_days = valid_daily_means(readings_for_sensors(surface_sensors, observations))
    sensor_window = Window.partitionBy("sensor_key").orderBy("date")
    is_consecutive = datediff("date", lag("date").over(sensor_window)) == 1
    return (
        valid_days.join(surface_sensors.select("sensor_key", *STATION), "sensor_key")
        .join(dry_days, [*STATION, "date"], "left_semi")
        .withColumn(
            "previous_mean", when(is_consecutive, lag("sm_mean").over(sensor_window))
        )
        .withColumn("rise", col("sm_mean") - col("previous_mean"))
        .where(F.round("rise", 9) >= min_rise)
        .select("sensor_key", "date", *STATION, "previous_mean", "sm_mean", "rise")
    )
