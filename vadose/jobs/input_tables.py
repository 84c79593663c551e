"""Build the ``sensors`` and ``observations`` tables from zip archives, so all queries can run on downloaded data."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from vadose.functions.values import utc_time
from vadose.jobs.ingest import build_register
from vadose.operators.balancing import repartition_if_small
from vadose.schemas import TABLES
from vadose.sources.archives import archive_continent, network_folder, read_members
from vadose.sources.sensor_files import (
    MEMBER_KEY,
    SENSOR_FILE_PATTERN,
    parse_lines,
    parse_service_period,
    lookup_variable_name,
)
from vadose.sources.tables import Tables


def build_input_tables(
    archives: DataFrame, folder: str, delivered_at: datetime.datetime | None = None
) -> Tables:
    """Write both tables and the underlying ``register`` to a new folder. ``delivered_at`` defaults to now.

    Each valid sensor file maps to one sensor, keyed by a hash of its archive and path. The key is stable across builds
    and can be added to readings without a join. Malformed lines are dropped; use a ``ReadingStore`` to inspect them.
    """
    sensors = build_register(archives, f"{folder}/register").withColumns(
        {**_identity_columns(), **parse_service_period()}
    )
    if not sensors.groupBy("sensor_key").count().where(col("count") > 1).isEmpty():
        raise ValueError(
            "Two sensor files hash to the same key; rename one of the archives."
        )
    sensors.to(TABLES["sensors"]).write.parquet(f"{folder}/sensors.parquet")

    lines = parse_lines(
        repartition_if_small(read_members(archives, SENSOR_FILE_PATTERN)), headers=False
    )
    readings = lines.where(col("problem").isNull())
    readings = readings.withColumns(
        {**_identity_columns(), "delivered_at": utc_time(delivered_at)}
    )
    readings.to(TABLES["observations"]).write.parquet(f"{folder}/observations.parquet")
    return Tables(archives.sparkSession, folder)


def _identity_columns() -> dict[str, Column]:
    """Return the columns shared by a sensor and its readings. Unknown variables fall back to their code as the name."""
    return {
        "sensor_key": xxhash64(*MEMBER_KEY),
        "continent": archive_continent(col("archive")),
        "network": network_folder(),
        "variable": coalesce(lookup_variable_name(), "variable_code", lit("")),
    }
