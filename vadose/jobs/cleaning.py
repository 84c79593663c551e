"""Write analysis-ready time series: quality-controlled readings and gap-filled daily means."""

import logging

from pyspark.sql import DataFrame

from vadose.operators.calendars import daily_calendar
from vadose.operators.calibration import depth_neighbour_fits, fill_from_partners
from vadose.operators.faults import classify_readings
from vadose.operators.sensors import soil_moisture
from vadose.schemas import NETWORK
from vadose.storage import materialize

log = logging.getLogger(__name__)


def run_quality_control(
    sensors: DataFrame, observations: DataFrame, folder: str
) -> DataFrame:
    """Classify all soil-moisture readings, write them to a new folder, and return them with their ``verdict``.

    Valid readings are written to ``readings/kind=good`` and the rest to ``readings/kind=quarantine``.
    ``counts.parquet`` contains row counts by network and verdict.
    """
    classified_readings = classify_readings(sensors, observations)
    output_rows = classified_readings.selectExpr(
        "*", "if(verdict = 'good', 'good', 'quarantine') AS kind"
    )
    output_rows.write.partitionBy("kind").parquet(f"{folder}/readings")
    stored_readings = (
        sensors.sparkSession.read.schema(output_rows.schema)
        .parquet(f"{folder}/readings")
        .drop("kind")
    )
    counts = materialize(stored_readings.groupBy(*NETWORK, "verdict").count())
    counts.write.parquet(f"{folder}/counts.parquet")
    totals = dict(counts.groupBy("verdict").sum("count").collect())
    log.info(
        "Checked readings: %s. The counts of each network are in %s/counts.parquet.",
        totals,
        folder,
    )
    return stored_readings


def write_filled_series(
    sensors: DataFrame, observations: DataFrame, path: str
) -> DataFrame:
    """Write each sensor's daily means to a new Parquet folder, imputing gaps from sensors at neighbouring depths."""
    moisture_sensors = soil_moisture(sensors)
    daily_means = materialize(
        daily_calendar(moisture_sensors, observations).select(
            "sensor_key", "date", "sm_mean"
        )
    )
    filled_series = fill_from_partners(
        daily_means, depth_neighbour_fits(moisture_sensors, daily_means.dropna())
    )
    filled_series.write.parquet(path)
    return sensors.sparkSession.read.schema(filled_series.schema).parquet(path)
