"""Export daily tables: one row per sensor with static attributes, a column per network calendar day, and geometry."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from vadose.functions.geometry import point
from vadose.functions.names import output_path
from vadose.functions.statistics import TABLE_STATISTICS, check_statistics
from vadose.functions.values import select_by_name, explode_literals
from vadose.operators.calendars import calendar_series
from vadose.operators.daily import daily_statistics
from vadose.operators.sensors import readings_for_sensors, static_attributes
from vadose.schemas import NETWORK, STATIC_ATTRIBUTES
from vadose.sinks.exports import export_wide_tables
from vadose.sinks.files import Receipts, existing_outputs, filter_pending_outputs
from vadose.sinks.formats import get_file_format
from vadose.sinks.tables import export_partitioned
from vadose.sources.exported import read_exports
from vadose.sources.wide_csv import DAILY_TABLES
from vadose.storage import materialize

_LONG_TABLE_SCHEMA = "statistic string, continent string, network string, sensor_key long, date date, value double"
_LONG_TABLE_KEYS = ("statistic", *NETWORK)


def with_table_outputs(df: DataFrame, statistics: Iterable[str]) -> DataFrame:
    """Explode each row by ``statistic`` and add the ``output`` path of its network's daily table."""
    return df.withColumn("statistic", explode_literals(statistics)).withColumn(
        "output", output_path(*DAILY_TABLES.segments())
    )


def write_daily_tables(
    series: DataFrame,
    statistics: Sequence[str],
    root: str,
    format_name: str,
    completed_outputs: DataFrame | None,
) -> Receipts:
    """Write tables not in ``completed_outputs``, from sensor rows with static attributes and a ``calendar_series``."""
    index_cols = (
        [col("sensor_id").alias("")]
        if get_file_format(format_name).extension == "csv"
        else []
    )
    cells = select_by_name(
        "statistic", {name: col(f"series.sm_{name}") for name in statistics}
    )
    pending_rows = filter_pending_outputs(
        with_table_outputs(series, statistics), completed_outputs
    ).select(
        "output",
        col("sensor_id").alias("position"),
        col("network_size").alias("group_size"),
        struct(*index_cols, *STATIC_ATTRIBUTES).alias("attributes"),
        col("dates").alias("labels"),
        cells.alias("cells"),
        point().alias("geometry"),
    )
    return export_wide_tables(pending_rows, root, format_name)


def export_daily_tables(
    sensors: DataFrame,
    observations: DataFrame,
    root: str,
    statistics: Iterable[str] = TABLE_STATISTICS,
    format_name: str = "csv",
    overwrite: bool = False,
) -> Receipts:
    """Export loaded readings as wide-format daily tables, skipping networks without observations."""
    statistics, file_format = check_statistics(statistics), get_file_format(format_name)
    outputs = with_table_outputs(sensors.select(*NETWORK).distinct(), statistics)
    completed_outputs = (
        None if overwrite else existing_outputs(outputs, root, file_format)
    )
    daily_stats = daily_statistics(
        readings_for_sensors(sensors, observations), statistics
    )
    series = calendar_series(
        static_attributes(sensors), daily_stats, *(f"sm_{name}" for name in statistics)
    )
    observed_series = series.where(col("calendar_start").isNotNull())
    return write_daily_tables(
        observed_series, statistics, root, format_name, completed_outputs
    ).checked()


def export_long_daily_tables(
    observations: DataFrame,
    root: str,
    statistics: Iterable[str] = TABLE_STATISTICS,
    format_name: str = "parquet",
    overwrite: Iterable[str] = (),
) -> None:
    """Write one row per sensor and day, partitioned by statistic, continent and network.

    Existing outputs are replaced only for the statistics listed in ``overwrite``.
    """
    statistics, format_name = (
        check_statistics(statistics),
        get_file_format(format_name).extension,
    )
    daily_stats = materialize(
        daily_statistics(observations, statistics, keys=[*NETWORK, "sensor_key"])
    )
    value_cols = [col(f"sm_{name}").alias(name) for name in statistics]
    sort_cols = ["sensor_key", "date"]
    long_table = daily_stats.unpivot(
        [*NETWORK, *sort_cols], value_cols, "statistic", "value"
    ).select(*_LONG_TABLE_KEYS, *sort_cols, "value")
    export_partitioned(
        long_table,
        root,
        _LONG_TABLE_KEYS,
        sort_cols,
        format_name,
        overwrite=col("statistic").isin(*overwrite),
    )


def read_long_daily_tables(
    spark: SparkSession, root: str, format_name: str = "parquet"
) -> DataFrame:
    """Read all tables written under ``root`` by ``export_long_daily_tables``."""
    return read_exports(spark, root, format_name, _LONG_TABLE_SCHEMA, _LONG_TABLE_KEYS)
