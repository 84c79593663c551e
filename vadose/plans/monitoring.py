"""Monitoring queries: drought classes, moisture maps, drydown rates, level shifts and representative sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vadose.jobs.monitoring import (
    write_drought_classes,
    write_homogenised_history,
    write_moisture_maps,
)
from vadose.operators import dynamics
from vadose.operators.daily import station_daily_values, valid_daily_means
from vadose.operators.drought import valid_history
from vadose.operators.matchups import surface_moisture
from vadose.operators.sensors import readings_for_sensors, soil_moisture
from vadose.schemas import PRECIPITATION
from vadose.sources.tables import Tables
from vadose.storage import new_work_folder


def drought_monitor_job(
    spark: SparkSession, folder: str, window_days: int = 15
) -> DataFrame:
    """Write and return each sensor-day's percentile and drought class relative to the same season in prior years."""
    tables = Tables(spark, folder)
    output_folder = new_work_folder(spark, "drought")
    return write_drought_classes(
        tables.observations, tables.daily_history, output_folder, window_days
    )


def gridded_moisture_job(
    spark: SparkSession, folder: str, cell_deg: float = 0.25, reach_km: float = 50.0
) -> DataFrame:
    """Write and return daily gridded surface moisture for comparison with satellite and model products."""
    tables = Tables(spark, folder)
    output_folder = new_work_folder(spark, "maps")
    return write_moisture_maps(
        tables.sensors, tables.observations, output_folder, cell_deg, reach_km
    )


def drydown_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each soil-moisture sensor's drydown time constant, to characterise soils and detect failing sensors."""
    tables = Tables(spark, folder)
    sensors = soil_moisture(tables.sensors)
    gauges = tables.sensors.where(col("variable") == PRECIPITATION)
    rain = station_daily_values(
        gauges, readings_for_sensors(gauges, tables.observations)
    )
    return dynamics.drydown_rates(
        sensors,
        valid_daily_means(readings_for_sensors(sensors, tables.observations)),
        rain,
    )


def sensor_level_shifts(
    spark: SparkSession, folder: str, least_shift: float = 0.05
) -> DataFrame:
    """Detect level shifts in each soil-moisture sensor's history relative to the other sensors at its station."""
    tables = Tables(spark, folder)
    sensors = soil_moisture(tables.sensors)
    history = tables.daily_history
    return dynamics.level_shifts(
        sensors, valid_history(history), least_shift, day_count=history.count()
    )


def homogenised_history_job(
    spark: SparkSession, folder: str, least_shift: float = 0.05
) -> DataFrame:
    """Write and return the daily history corrected for each sensor's level shifts."""
    tables = Tables(spark, folder)
    output_folder = new_work_folder(spark, "history")
    return write_homogenised_history(
        tables.sensors, tables.daily_history, output_folder, least_shift
    )


def representative_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each network's sites by temporal stability relative to the network's mean surface moisture."""
    tables = Tables(spark, folder)
    return dynamics.representative_sites(
        surface_moisture(soil_moisture(tables.sensors), tables.observations)
    )
