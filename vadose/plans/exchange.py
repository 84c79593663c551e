"""File import and export queries: round-trip exports and reads of wide CSV tables from earlier runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    count,
    element_at,
    lit,
    map_filter,
    map_values,
    size,
    substring_index,
    transform,
    when,
)

from vadose.functions.names import from_path_segment
from vadose.functions.spectral import OPTICAL_VARIABLES
from vadose.functions.values import MOISTURE_RANGE, finite_or_null
from vadose.jobs.daily_tables import (
    export_daily_tables,
    export_long_daily_tables,
    read_long_daily_tables,
)
from vadose.jobs.extraction import read_archive_daily_stats
from vadose.jobs.features import extract_features, read_station_lists
from vadose.jobs.layers import write_daily_points, write_long_csv, write_sensor_profiles
from vadose.jobs.refresh import split_deliveries
from vadose.jobs.rollup import roll_up_daily_tables
from vadose.operators import series
from vadose.operators.daily import daily_statistics
from vadose.operators.sensors import readings_for_sensors, soil_moisture
from vadose.operators.sites import site_attributes
from vadose.schemas import NETWORK, SITE, STATIC_ATTRIBUTES
from vadose.sinks.exports import export_point_layer
from vadose.sources import wide_csv
from vadose.sources.archives import archives_in_table
from vadose.sources.exported import read_exports, read_features
from vadose.sources.tables import Tables
from vadose.sources.wide_csv import DAILY_TABLES, FEATURE_TABLES
from vadose.storage import new_work_folder


def _read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return wide_csv.below_root(Tables(spark, folder).csv_files)


def _export_daily_means(spark: SparkSession, folder: str, format_name: str) -> str:
    tables = Tables(spark, folder)
    root = new_work_folder(spark, "daily-tables")
    export_daily_tables(
        soil_moisture(tables.sensors), tables.observations, root, ["mean"], format_name
    )
    return root


def _continent_from_path() -> Column:
    return from_path_segment(substring_index("path", "/", 1)).alias("continent")


def wide_csv_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot all wide daily tables into one typed long table, taking dates from each file's own header."""
    return wide_csv.daily_values(
        wide_csv.records_in_table(_read_csv_files(spark, folder), DAILY_TABLES)
    )


def site_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up all wide daily tables into site tables and return the five aggregates per location and date."""
    return roll_up_daily_tables(
        _read_csv_files(spark, folder), new_work_folder(spark, "site-tables")
    ).site_days


def station_list_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Run the roll-up and read the station list for satellite extraction from its site tables."""
    root = new_work_folder(spark, "site-tables")
    roll_up_daily_tables(_read_csv_files(spark, folder), root)
    return read_station_lists(spark, root)


def rollup_features_resume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resume a partially completed roll-up and satellite extraction, and report each table as written or skipped."""
    tables = Tables(spark, folder)
    files = _read_csv_files(spark, folder)
    root = new_work_folder(spark, "resumed")
    stations = site_attributes(soil_moisture(tables.sensors))
    roll_up_daily_tables(
        files.select("*", *DAILY_TABLES.key_columns()).where(
            col("statistic") == "mean"
        ),
        root,
    )
    extract_features(stations, tables, root, OPTICAL_VARIABLES)

    def build_report(stage: str, manifest: DataFrame, table_name: Column) -> DataFrame:
        report_columns = ("status", "site_count", "value_count")
        return manifest.select(
            lit(stage).alias("stage"),
            *NETWORK,
            table_name.alias("table_name"),
            *report_columns,
        )

    rollup_manifest = (
        roll_up_daily_tables(files, root).manifest().where(col("date_count") > 0)
    )
    feature_report = build_report(
        "features", extract_features(stations, tables, root).manifest(), col("variable")
    )
    return build_report(
        "rollup", rollup_manifest, concat_ws("/", "statistic", "roll_up")
    ).union(feature_report)


def union_series(spark: SparkSession, folder: str) -> DataFrame:
    """Union the unmasked daily means from loaded readings, new downloads and earlier exports, with a validity flag."""
    tables = Tables(spark, folder)
    columns = [*SITE, "station", "date", "sm_mean"]
    sensors = soil_moisture(tables.sensors)
    loaded = daily_statistics(
        readings_for_sensors(sensors, tables.observations), ["mean"], valid_range=None
    )
    downloaded = read_archive_daily_stats(
        archives_in_table(tables.archives), ["mean"], valid_range=None
    ).located()
    exported = (
        wide_csv_to_long(spark, folder)
        .where("statistic = 'mean'")
        .withColumn("sm_mean", finite_or_null("value"))
    )
    combined = series.union_series(
        loaded.join(sensors, "sensor_key").select(
            lit("loaded").alias("source"), *columns, "sensor_key"
        ),
        downloaded.select(
            lit("downloaded").alias("source"), *columns, "archive", "file_path"
        ),
        exported.select(lit("exported").alias("source"), *columns, "row_no"),
    )
    return combined.dropna(subset=["date", "sm_mean"]).withColumn(
        "is_valid", col("sm_mean").between(*MOISTURE_RANGE)
    )


def feature_gap_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the stored satellite feature tables and interpolate gaps in each site's series."""
    values = wide_csv.feature_values(
        wide_csv.records_in_table(_read_csv_files(spark, folder), FEATURE_TABLES)
    )
    series_keys = [*FEATURE_TABLES.keys, "row_no"]
    return series.fill_gaps(values, series_keys).select(
        *series_keys, "date", "station", "value", "filled"
    )


def export_wide_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write each network's daily means as a wide CSV table and read the rows back."""
    root = _export_daily_means(spark, folder, "csv")
    dated_cells = DAILY_TABLES.dated_cells()
    return wide_csv.records_in_folder(spark, root, DAILY_TABLES, multiline=True).select(
        _continent_from_path(),
        DAILY_TABLES.cell("network").alias("network"),
        DAILY_TABLES.cell("sensor_id").cast("long").alias("sensor_id"),
        DAILY_TABLES.cell("station").alias("station"),
        element_at(dated_cells["date"], 1).alias("first_date"),
        element_at(dated_cells["date"], -1).alias("last_date"),
        size("labels").cast("long").alias("column_count"),
        transform(
            dated_cells["cell"], lambda cell: when(cell != "", cell.cast("double"))
        ).alias("cells"),
    )


def export_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Write each network's sensors and daily means as GeoJSON, then read back and summarise each feature."""
    properties = col("properties")
    day_means = map_filter(
        properties,
        lambda name, value: value.isNotNull() & ~name.isin(*STATIC_ATTRIBUTES),
    )
    value_sum = aggregate("means", lit(0.0), lambda total, mean: total + mean)
    features = read_features(spark, _export_daily_means(spark, folder, "geojson"))
    return features.withColumn(
        "means", map_values(day_means).cast("array<double>")
    ).select(
        _continent_from_path(),
        properties["network"].alias("network"),
        properties["sensor_id"].cast("long").alias("sensor_id"),
        properties["station"].alias("station"),
        "x",
        "y",
        size(properties).cast("long").alias("property_count"),
        size("means").cast("long").alias("valid_days"),
        when(size("means") > 0, value_sum).alias("value_sum"),
    )


def export_geoparquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sensor register as a GeoParquet point layer and read it back."""
    root = new_work_folder(spark, "register")
    export_point_layer(Tables(spark, folder).sensors, root, "sensors")
    schema = (
        "sensor_key long, continent string, network string, station string, variable string, "
        "latitude double, longitude double, geometry binary"
    )
    return (
        read_exports(spark, root, "parquet", schema)
        .withColumn("geometry_hex", F.hex("geometry"))
        .drop("geometry")
    )


def export_partitioned(
    spark: SparkSession,
    folder: str,
    format_name: str = "parquet",
    cutoff: str = "2025-02-01",
) -> DataFrame:
    """Export daily means and maxima as of ``cutoff``, overwrite only the mean partitions, and summarise the result."""
    readings = soil_moisture(Tables(spark, folder).observations)
    root = new_work_folder(spark, "daily-tables")
    initial_readings, _ = split_deliveries(readings, cutoff)
    export_long_daily_tables(initial_readings, root, ["mean", "max"], format_name)
    export_long_daily_tables(
        readings, root, ["mean", "max"], format_name, overwrite=["mean"]
    )
    return (
        read_long_daily_tables(spark, root, format_name)
        .groupBy("statistic", *NETWORK)
        .agg(
            count("*").alias("row_count"),
            count("value").alias("value_count"),
            F.sum("value").alias("value_sum"),
            F.max("date").alias("last_date"),
        )
    )


def daily_long_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write unmasked daily means as a long-format CSV table and read it back."""
    tables = Tables(spark, folder)
    return write_long_csv(
        tables.sensors,
        tables.observations,
        f"{new_work_folder(spark, 'long-csv')}/daily_means",
    )


def sensor_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a point layer with each soil-moisture sensor's attributes, statistics and coverage."""
    tables = Tables(spark, folder)
    return write_sensor_profiles(
        tables.sensors, tables.observations, new_work_folder(spark, "profiles")
    )


def daily_point_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one point layer of unmasked daily statistics with soil, climate and land cover."""
    tables = Tables(spark, folder)
    return write_daily_points(
        tables.sensors, tables.observations, new_work_folder(spark, "daily-points")
    )
