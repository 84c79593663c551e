"""Sensor catalog summaries and data quality checks for the extracted coordinates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    floor,
    get,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    rint,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from vadose.functions import coordinates
from vadose.functions.geometry import great_circle_km
from vadose.functions.statistics import value_range
from vadose.functions.values import SPACE, explode_literals, parse_decimal
from vadose.operators.catalog import (
    CASCADE,
    IDENTIFIERS,
    IDENTITY_COLUMNS,
    METHODS,
    SIMPLE,
    identify_sensor_files,
    extract_coordinates,
    located,
    method_rule,
    passes_quality_filter,
)
from vadose.storage import materialize

STAGES = ("located", "final")


def _coordinate_ranges() -> list[Column]:
    """Return the ``lat_min``, ``lat_max``, ``lon_min`` and ``lon_max`` aggregates."""
    return [*value_range("latitude", "lat"), *value_range("longitude", "lon")]


def _name_counts() -> list[Column]:
    """Return the ``station_count`` and ``network_count`` aggregates. A station name in two networks counts once."""
    return [
        count_distinct(f"{name}_id").alias(f"{name}_count")
        for name in ("station", "network")
    ]


def totals(sensors: DataFrame) -> DataFrame:
    """Return one row with the sensor, station and network counts and the coordinate ranges."""
    return sensors.agg(
        count("*").alias("sensor_count"), *_name_counts(), *_coordinate_ranges()
    )


def compare_methods(members: DataFrame) -> DataFrame:
    """Compute counts and coordinate ranges per method and stage (``located``, ``final``) in one pass over the files."""
    method_results = [
        struct(
            lit(method).alias("method"),
            transform(
                array(method_rule(method)),
                lambda loc: struct(loc.latitude, loc.longitude),
            )[0].alias("at"),
        )
        for method in METHODS
    ]
    is_final = col("stage") == "final"
    sensor_count = F.sum(when(is_final, 1).otherwise(col("count"))).alias(
        "sensor_count"
    )
    summaries = (
        identify_sensor_files(members)
        .select(*IDENTIFIERS, inline(array(*method_results)))
        .select("method", *IDENTIFIERS, "at.*")
        .transform(located)
        .groupBy("method", *IDENTITY_COLUMNS)
        .count()
        .withColumn("stage", explode_literals(STAGES))
        .where(~is_final | (col("method") == SIMPLE) | passes_quality_filter())
        .groupBy("method", "stage")
        .agg(sensor_count, *_name_counts(), *_coordinate_ranges())
    )
    count_cols = ["sensor_count", "station_count", "network_count"]
    methods = members.sparkSession.range(1, numPartitions=1).select(
        explode_literals(METHODS).alias("method")
    )
    removed = F.max("sensor_count").over(Window.partitionBy("method")) - col(
        "sensor_count"
    )
    return (
        methods.withColumn("stage", explode_literals(STAGES))
        .join(summaries, ["method", "stage"], "left")
        .fillna(0, count_cols)
        .select(
            "method",
            "stage",
            *count_cols,
            removed.alias("removed_count"),
            "lat_min",
            "lat_max",
            "lon_min",
            "lon_max",
        )
    )


def _sensor_counts(sensors: DataFrame, *keys: Column | str) -> DataFrame:
    return sensors.groupBy(*keys).agg(count("*").alias("sensor_count"))


def source_counts(sensors: DataFrame) -> DataFrame:
    """Return the sensor count and coordinate ranges for each ``coordinate_source``."""
    return sensors.groupBy("coordinate_source").agg(
        count("*").alias("sensor_count"), *_coordinate_ranges()
    )


def repeated_locations(
    sensors: DataFrame, threshold: int = 10, limit: int = 5
) -> DataFrame:
    """Return up to ``limit`` suspicious locations shared by more than ``threshold`` sensors, from south to north."""
    duplicates = _sensor_counts(sensors, "latitude", "longitude").where(
        col("sensor_count") > threshold
    )
    return duplicates.orderBy("latitude", "longitude").limit(limit)


def longitude_artifacts(
    sensors: DataFrame, threshold: int = 20, limit: int = 5
) -> DataFrame:
    """Return the most frequent longitudes, to three decimals. A misparsed field shows as a vertical line on a map."""
    counts = _sensor_counts(
        sensors, (rint(col("longitude") * 1000) / 1000).alias("longitude")
    )
    return (
        counts.where(col("sensor_count") > threshold)
        .orderBy(desc("sensor_count"), "longitude")
        .limit(limit)
    )


def top_networks(sensors: DataFrame, limit: int = 5) -> DataFrame:
    """Return the networks with the most sensors, with their 1-based rank in ``place``."""
    largest = (
        _sensor_counts(sensors, "network_id")
        .orderBy(desc("sensor_count"), "network_id")
        .limit(limit)
    )
    ranking = sort_array(
        collect_list(struct(-col("sensor_count"), "network_id", "sensor_count"))
    )
    ranked = largest.agg(ranking.alias("ranking")).select(
        posexplode("ranking").alias("index", "entry")
    )
    return ranked.select(
        "entry.network_id", "entry.sensor_count", (col("index") + 1).alias("place")
    )


def longitude_histogram(sensors: DataFrame, bins: int = 100) -> DataFrame:
    """Count sensors in equal-width bins from min to max longitude, including empty bins. The last bin is closed."""
    counts = materialize(_sensor_counts(sensors, "longitude"))
    low, high = counts.agg(F.min("longitude"), F.max("longitude")).first()
    if low is None:
        low, high, bins = 0.0, 1.0, 0
    elif low == high:
        low, high = low - 0.5, high + 0.5
    bin_index = least(
        floor((col("longitude") - low) / (high - low) * bins), lit(bins - 1)
    )
    bin_counts = counts.groupBy(bin_index.alias("id")).agg(
        F.sum("sensor_count").alias("sensor_count")
    )
    return (
        sensors.sparkSession.range(bins, numPartitions=1)
        .join(bin_counts, "id", "left")
        .select(
            col("id").cast("int").alias("bin"),
            (low + col("id") * (high - low) / bins).alias("bin_start"),
            (low + (col("id") + 1) * (high - low) / bins).alias("bin_end"),
            coalesce("sensor_count", lit(0)).alias("sensor_count"),
        )
    )


def audit_positions(members: DataFrame) -> DataFrame:
    """Compute the distance between the cascade's coordinates and the header's, for files with a standard header."""
    fields = regexp_extract_all(get("lines", 0), lit(f"[^{SPACE}]+"), 0)
    parsed = (
        identify_sensor_files(members)
        .withColumn("fields", fields)
        .withColumns(
            {
                "header_latitude": parse_decimal(get("fields", 3)),
                "header_longitude": parse_decimal(get("fields", 4)),
            }
        )
    )
    header_coords = [col("header_latitude"), col("header_longitude")]
    standard_files = parsed.where(
        (size("fields") >= 9) & coordinates.is_in_range(*header_coords)
    )
    return extract_coordinates(standard_files, method_rule(CASCADE)).select(
        "member_id",
        "latitude",
        "longitude",
        "coordinate_source",
        *header_coords,
        great_circle_km("latitude", "longitude", *header_coords).alias("error_km"),
        (
            (col("latitude") != header_coords[0])
            | (col("longitude") != header_coords[1])
        ).alias("is_misplaced"),
    )
