"""Queries that extract identifiers and coordinates from mixed-format sensor files and audit the results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from vadose.functions import coordinates
from vadose.jobs.catalog import run_catalog
from vadose.operators import catalog, catalog_reports
from vadose.operators.balancing import repartition_if_small
from vadose.sources.tables import Tables
from vadose.storage import new_work_folder


def _read_members(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(Tables(spark, folder).members)


def _locate_members(
    spark: SparkSession, folder: str, method: str = catalog.CASCADE
) -> DataFrame:
    return catalog.located(catalog.search(_read_members(spark, folder), method))


def _extract_coordinates(members: DataFrame, rule: Column) -> DataFrame:
    return catalog.extract_coordinates(members, rule).drop(
        *(name for name in members.columns if name != "member_id")
    )


def catalog_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse network, station and sensor IDs from the paths of candidate sensor files."""
    return catalog.identify_sensor_files(Tables(spark, folder).members).select(
        "member_id", "network_id", "station_id", "sensor_id"
    )


def coords_from_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Extract coordinates from labelled latitude and longitude lines."""
    return _extract_coordinates(
        _read_members(spark, folder), coordinates.from_labels(col("lines"))
    )


def coords_from_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Extract coordinates from the first plausible number pair on a station, location or high-precision line."""
    return _extract_coordinates(
        _read_members(spark, folder), coordinates.from_metadata(col("lines"))
    )


def coords_from_data_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract coordinates from data rows that begin with latitude and longitude."""
    return _extract_coordinates(
        _read_members(spark, folder), coordinates.from_data_rows(col("lines"))
    )


def coords_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Extract coordinates from two underscore-separated numbers in the file name."""
    return _extract_coordinates(
        Tables(spark, folder).members, coordinates.from_filename(col("file_path"))
    )


def coords_from_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Extract coordinates from station or location comments."""
    return _extract_coordinates(
        _read_members(spark, folder), coordinates.from_comments(col("lines"))
    )


def coords_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Extract coordinates using the legacy rule, which takes the first in-range numbers."""
    return _extract_coordinates(
        _read_members(spark, folder), coordinates.by_first_numbers(col("lines"))
    )


def coords_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate file's coordinates and the matching rule, or its first lines if no rule matched."""
    results = catalog.search(_read_members(spark, folder))
    return results.select(
        "member_id",
        "latitude",
        "longitude",
        "coordinate_source",
        "issue",
        "first_lines",
    )


def sensor_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the geolocated, filtered and deduplicated sensor catalog and its rejects, and return the catalog."""
    return run_catalog(spark, folder, new_work_folder(spark, "catalog")).sensors


def simple_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the sensor catalog using the legacy rule, without quality filtering."""
    return run_catalog(
        spark, folder, new_work_folder(spark, "catalog"), catalog.SIMPLE
    ).sensors


def export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Run the catalog job and read back the list of files it rejected for missing coordinates."""
    output_folder = new_work_folder(spark, "catalog")
    run_catalog(spark, folder, output_folder)
    return spark.read.parquet(f"{output_folder}/rejects.parquet")


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the counts and ranges of both catalog methods, before and after cleaning."""
    return catalog_reports.compare_methods(_read_members(spark, folder))


def catalog_position_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance between extracted and header coordinates for files with a standard header."""
    return catalog_reports.audit_positions(_read_members(spark, folder))


def coordinate_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number and location of the files matched by each rule in the cascade."""
    return catalog_reports.source_counts(_locate_members(spark, folder))


def repeated_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five positions shared by more than ten geolocated files."""
    return catalog_reports.repeated_locations(_locate_members(spark, folder))


def longitude_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent longitudes shared by more than twenty geolocated files."""
    return catalog_reports.longitude_artifacts(_locate_members(spark, folder))


def longitude_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count the final catalog's longitudes in 100 equal-width bins to reveal parsing artifacts."""
    return catalog_reports.longitude_histogram(
        catalog.final_catalog(_locate_members(spark, folder))
    )


def top_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five networks with the most files geolocated by the legacy rule."""
    return catalog_reports.top_networks(_locate_members(spark, folder, catalog.SIMPLE))
