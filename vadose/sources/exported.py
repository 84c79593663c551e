"""Readers for exported tables and point layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, ifnull, lit, rtrim
from pyspark.sql.types import StructType

from vadose.sinks.formats import get_file_format
from vadose.sources.folders import create_recursive_reader, relative_path
from vadose.storage import require_folder

# Spark CSV options for RFC 4180: strings round-trip unchanged, and empty strings stay distinct from null.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": "\0",
}


def read_features(
    spark: SparkSession, folder: str, properties_type: str = "map<string, string>"
) -> DataFrame:
    """Read exported GeoJSON, which has one feature per line, as ``path``, ``x``, ``y`` and ``properties``."""
    root = require_folder(spark, folder)
    lines = (
        create_recursive_reader(spark, "geojson")
        .text(root)
        .where(col("value").startswith('{"type":"Feature",'))
    )
    feature = from_json(
        rtrim("value", lit(",")),
        f"geometry struct<coordinates: array<double>>, properties {properties_type}",
        {"mode": "FAILFAST"},
    )
    coordinates = col("feature.geometry.coordinates")
    return lines.select(
        relative_path(root).alias("path"), feature.alias("feature")
    ).select(
        "path",
        coordinates[0].alias("x"),
        coordinates[1].alias("y"),
        "feature.properties",
    )


def read_exports(
    spark: SparkSession,
    folder: str,
    format_name: str,
    schema: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Read all exported tables under a folder using a shared ``schema``, given as a DDL string.

    For a partitioned export, pass its partition columns as ``keys``. For CSV and Parquet, their values come from the
    folder names, so filtering on them prunes partitions.
    """
    extension = get_file_format(format_name).extension
    if extension == "geojson":
        return read_features(spark, folder, f"struct<{schema}>").select("properties.*")
    reader = (
        create_recursive_reader(spark, extension)
        .option("recursiveFileLookup", not keys)
        .schema(schema)
        .format(extension)
    )
    df = reader.load(
        require_folder(spark, folder),
        **(CSV_READ_OPTIONS if extension == "csv" else {}),
    )
    return df.select(*StructType.fromDDL(schema).names).withColumns(
        {key: ifnull(key, lit("")) for key in keys}
    )
