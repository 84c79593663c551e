"""Export sensor data as point layers and flat files for GIS tools and spreadsheets."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vadose.functions.names import is_variable
from vadose.operators.balancing import lookup_table
from vadose.operators.daily import daily_means, daily_statistics
from vadose.operators.quality import SHORT_NAMES, sensor_profiles
from vadose.operators.sensors import (
    readings_for_sensors,
    soil_moisture,
    static_attributes,
)
from vadose.schemas import (
    LAND_CLASSES,
    NETWORK,
    SITE,
    SOIL_MOISTURE,
    SOIL_PROPERTIES,
    UNKNOWN,
)
from vadose.sinks.exports import export_point_layer
from vadose.sources.exported import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from vadose.storage import materialize

log = logging.getLogger(__name__)

LONG_CSV_SCHEMA = (
    "continent string, network string, sensor_id long, date date, station string, soil_moisture double, "
    "latitude double, longitude double"
)


def write_sensor_profiles(
    sensors: DataFrame,
    observations: DataFrame,
    folder: str,
    format_name: str = "parquet",
    overwrite: bool = False,
) -> DataFrame:
    """Write the ``sensor_profiles`` layer with the attributes, statistics and coverage of each soil-moisture sensor."""
    profiles = sensor_profiles(
        static_attributes(soil_moisture(sensors)), observations
    ).withColumnsRenamed(SHORT_NAMES)
    coordinate_columns = (SHORT_NAMES["longitude"], SHORT_NAMES["latitude"])
    export_point_layer(
        profiles,
        folder,
        "sensor_profiles",
        format_name,
        coordinate_columns,
        overwrite=overwrite,
    )
    return profiles


def write_daily_points(
    sensors: DataFrame,
    observations: DataFrame,
    folder: str,
    format_name: str = "parquet",
    overwrite: bool = False,
) -> DataFrame:
    """Write the ``daily_points`` layer with unmasked statistics and attributes for each observed sensor-day."""
    statistics = ["mean", "max", "min", "std"]
    attributes = sensors.where(is_variable("variable", SOIL_MOISTURE)).select(
        "sensor_key",
        "network",
        "station",
        "latitude",
        "longitude",
        "elevation",
        *SOIL_PROPERTIES,
        "instrument",
        "variable",
        *LAND_CLASSES,
        "timerange_from",
        "timerange_to",
    )
    readings = readings_for_sensors(attributes, observations)
    daily_stats = daily_statistics(
        readings, statistics, valid_range=None, sample=True
    ).drop("reading_count")
    points = materialize(daily_stats).join(
        attributes.fillna(UNKNOWN, ["instrument", *LAND_CLASSES]), "sensor_key"
    )
    if points.isEmpty():
        log.warning(
            "There is no soil-moisture data, so no layer was written to %s.", folder
        )
    else:
        export_point_layer(
            points, folder, "daily_points", format_name, overwrite=overwrite
        )
    return points


def write_long_csv(sensors: DataFrame, observations: DataFrame, path: str) -> DataFrame:
    """Write the unmasked daily means of each soil-moisture sensor to a new CSV folder and read them back."""
    means = daily_means(
        readings_for_sensors(soil_moisture(sensors), observations)
    ).where(col("reading_count") > 0)
    attributes = static_attributes(
        soil_moisture(sensors).select("sensor_key", *SITE, "station")
    )
    output_rows = means.join(lookup_table(attributes), "sensor_key").select(
        *NETWORK,
        "sensor_id",
        "date",
        "station",
        col("raw_mean").alias("soil_moisture"),
        "latitude",
        "longitude",
    )
    output_rows.write.options(**CSV_WRITE_OPTIONS).csv(path)
    return (
        sensors.sparkSession.read.schema(LONG_CSV_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .csv(path)
    )
