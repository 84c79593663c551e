"""Sensor registry operators: filter sensors, assign sensor IDs and select their readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct

from vadose.functions.names import is_variable
from vadose.functions.values import finite_or_null, is_finite
from vadose.operators.balancing import lookup_table, prefilter_by_keys
from vadose.operators.ranking import with_group_position
from vadose.schemas import (
    NETWORK,
    PLACEMENT,
    SOIL_MOISTURE,
    SOIL_TEXTURE,
    STATIC_ATTRIBUTES,
    UNKNOWN,
)
from vadose.sources.tables import SchemaError

# Approximate radar sensing depth in the topsoil, in metres.
SURFACE_DEPTH = 0.1


def soil_moisture(df: DataFrame) -> DataFrame:
    """Filter sensors or observations to the soil moisture variable."""
    return df.where(col("variable") == SOIL_MOISTURE)


def filter_surface_sensors(sensors: DataFrame) -> DataFrame:
    """Return sensors whose entire depth range is between 0 and ``SURFACE_DEPTH``."""
    return sensors.where(
        (finite_or_null("depth_from") >= 0)
        & (finite_or_null("depth_to") <= SURFACE_DEPTH)
    )


def readings_for_sensors(sensors: DataFrame, observations: DataFrame) -> DataFrame:
    """Prefilter observations to the given sensors at the scan, before aggregation.

    ``prefilter_by_keys`` is best-effort, so rows for other sensors may remain.
    """
    return prefilter_by_keys(observations, sensors.select("sensor_key"))


def current_readings(observations: DataFrame) -> DataFrame:
    """Deduplicate readings by sensor and timestamp, keeping the latest delivery.

    Ties are broken by the highest value, then the highest quality flag. Missing values sort lowest.
    """
    latest = F.max(
        struct("delivered_at", finite_or_null("value").alias("value"), "quality_flag")
    ).alias("latest")
    return (
        observations.groupBy("sensor_key", "ts")
        .agg(latest)
        .select("sensor_key", "ts", "latest.*")
    )


def static_attributes(
    sensors: DataFrame,
    default_network: str = UNKNOWN,
    order: Sequence[str] = ("sensor_key",),
) -> DataFrame:
    """Return ``sensor_key``, ``continent`` and the 13 attribute columns that every daily table starts with.

    ``sensor_id`` is the zero-based row number within a network, sorted by ``order``. Columns missing from the input
    schema get a default, while nulls in existing columns are preserved. The coordinate columns are required.
    """
    input_columns = {name.lower() for name in sensors.columns}
    missing_columns = [
        name
        for name in ("sensor_key", "latitude", "longitude")
        if name not in input_columns
    ]
    if missing_columns:
        raise SchemaError(
            f"The sensors lack the required column {' and '.join(missing_columns)}."
        )

    def with_defaults(df: DataFrame, defaults: dict) -> DataFrame:
        return df.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in input_columns
            }
        )

    with_network = with_defaults(
        sensors, {"continent": lit(UNKNOWN), "network": lit(default_network)}
    )
    keep_columns = {
        "sensor_key",
        "continent",
        "instrument",
        *STATIC_ATTRIBUTES,
        *order,
    } - {"sensor_id", "sensor_name"}
    with_network = with_network.select(
        *(name for name in with_network.columns if name.lower() in keep_columns)
    )
    with_ids = with_group_position(with_network, NETWORK, order).withColumnRenamed(
        "position", "sensor_id"
    )
    defaults = {
        "station": concat(lit("Station_"), "sensor_id"),
        "instrument": concat(lit("Sensor_"), "sensor_id"),
        **dict.fromkeys((*PLACEMENT, *SOIL_TEXTURE), lit(None).cast("double")),
    }
    attributes = with_defaults(with_ids, defaults).withColumnRenamed(
        "instrument", "sensor_name"
    )
    return attributes.select("sensor_key", "continent", *STATIC_ATTRIBUTES)


def select_series(
    sensors: DataFrame,
    observations: DataFrame,
    network: str,
    variable: str,
    station: str | None = None,
) -> DataFrame:
    """Return a network's finite readings for one variable, numbered from 1 in timestamp order within each sensor."""
    selected_sensors = sensors.where(
        (col("network") == network) & is_variable("variable", variable)
    )
    if station is not None:
        selected_sensors = selected_sensors.where(col("station") == station)
    readings = observations.where(is_finite("value")).select(
        "sensor_key", "ts", "value"
    )
    readings = readings.join(
        lookup_table(selected_sensors.select("sensor_key", "station", "depth_from")),
        "sensor_key",
    )
    return with_group_position(readings, ["sensor_key"], ["ts", "value"]).select(
        "sensor_key",
        (col("position") + 1).alias("seq"),
        "station",
        "depth_from",
        "ts",
        "value",
    )
