"""Daily monitoring products: homogenised history, drought classes and gridded maps."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vadose.operators.balancing import lookup_table
from vadose.operators.daily import valid_daily_means
from vadose.operators.drought import class_shares, drought_classes, valid_history
from vadose.operators.dynamics import level_shifts
from vadose.operators.gridding import gridded_moisture
from vadose.operators.homogenisation import (
    homogenise_daily_means,
    flag_neighbour_induced_shifts,
)
from vadose.operators.matchups import surface_moisture
from vadose.operators.sensors import soil_moisture
from vadose.schemas import NETWORK
from vadose.sinks.tables import export_partitioned, export_table
from vadose.storage import materialize

log = logging.getLogger(__name__)

_MAPS_SCHEMA = "px long, py long, site_count long, nearest_km double, soil_moisture double, date date"


def write_homogenised_history(
    sensors: DataFrame,
    history: DataFrame,
    folder: str,
    min_shift: float = 0.05,
    overwrite: bool = False,
) -> DataFrame:
    """Write and return ``daily_history.parquet``: valid daily means, adjusted to each sensor's latest level.

    Use the result in place of ``history`` so that a probe replacement doesn't bias the drought baseline. Detected
    shifts are written to ``level_shifts.parquet``. Those induced by a neighbour's shift are flagged but not corrected.
    """
    valid_days = materialize(valid_history(history))
    shifts = materialize(
        flag_neighbour_induced_shifts(
            level_shifts(soil_moisture(sensors), valid_days, min_shift), sensors
        )
    )
    adjusted = homogenise_daily_means(valid_days, shifts.where(~col("is_echo")))
    export_table(adjusted, folder, "daily_history", overwrite=overwrite)
    export_table(shifts, folder, "level_shifts", overwrite=overwrite)
    return history.sparkSession.read.schema(adjusted.schema).parquet(
        f"{folder}/daily_history.parquet"
    )


def write_drought_classes(
    observations: DataFrame,
    history: DataFrame,
    folder: str,
    window_days: int = 15,
    overwrite: bool = False,
) -> DataFrame:
    """Write and return ``drought_days.parquet``, and report each network's classes in ``drought_shares.parquet``."""
    readings = soil_moisture(observations)
    classified = drought_classes(valid_daily_means(readings), history, window_days)
    export_table(classified, folder, "drought_days", overwrite=overwrite)
    drought_days = observations.sparkSession.read.schema(classified.schema).parquet(
        f"{folder}/drought_days.parquet"
    )
    sensor_networks = lookup_table(readings.select("sensor_key", *NETWORK).distinct())
    export_table(
        class_shares(drought_days, sensor_networks),
        folder,
        "drought_shares",
        overwrite=overwrite,
    )
    log.info(
        "Each network's daily share of sensors in every class is in %s/drought_shares.parquet.",
        folder,
    )
    return drought_days


def write_moisture_maps(
    sensors: DataFrame,
    observations: DataFrame,
    root: str,
    cell_deg: float = 0.25,
    radius_km: float = 50.0,
    overwrite: bool = False,
) -> DataFrame:
    """Write and return gridded surface moisture, partitioned by date. Set ``overwrite`` to replace existing dates."""
    maps = materialize(
        gridded_moisture(
            surface_moisture(soil_moisture(sensors), observations), cell_deg, radius_km
        )
    )
    output_rows = maps.withColumn("date", col("date").cast("string"))
    export_partitioned(
        output_rows, root, ["date"], ["py", "px"], "parquet", overwrite=overwrite
    )
    return maps


def read_moisture_maps(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored moisture maps. Filtering on ``date`` enables partition pruning."""
    return spark.read.schema(_MAPS_SCHEMA).parquet(root)
