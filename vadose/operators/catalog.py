"""Build the sensor catalog from mixed-format files, parsing IDs from paths and extracting coordinates heuristically."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    size,
    struct,
    try_element_at,
    when,
)

from vadose.functions import coordinates
from vadose.functions.names import CANDIDATE_FILE, clean_name, file_stem, path_segments
from vadose.functions.statistics import check_names

CASCADE, SIMPLE = METHODS = ("cascade", "simple")
IDENTIFIERS = ("sensor_id", "station_id", "network_id")
# Deduplication key: members that match on all of these columns are repeated downloads of the same sensor.
IDENTITY_COLUMNS = (*IDENTIFIERS, "latitude", "longitude")
NOT_LOCATED = "no_coordinates_found"
# Number of lines kept for manual review when no coordinates are found in a file.
EXCERPT_LINES = 10


def identify_sensor_files(members: DataFrame) -> DataFrame:
    """Filter to readable candidate sensor files and parse their network, station and sensor IDs from the path."""
    path = col("file_path")
    segments = col("segments")
    return (
        members.where(col("lines").isNotNull() & path.rlike(CANDIDATE_FILE))
        .withColumn("segments", path_segments(path))
        .where(size(segments) >= 2)
        .select(
            *members.columns,
            clean_name(get(segments, 0)).alias("network_id"),
            clean_name(get(segments, 1)).alias("station_id"),
            file_stem(try_element_at(segments, lit(-1))).alias("sensor_id"),
        )
    )


def extract_coordinates(
    members: DataFrame, rule: Column, keep_unlocated: bool = False
) -> DataFrame:
    """Add the fields of a ``vadose.functions.coordinates`` rule, dropping unmatched members unless ``keep_unlocated``.

    The rule is unpacked with a generator, because filter pushdown would otherwise evaluate it again for each file.
    """
    searched = members.select("*", inline(array(rule)))
    return searched if keep_unlocated else located(searched)


def located(searched: DataFrame) -> DataFrame:
    """Filter to members whose coordinates were found."""
    return searched.where(col("latitude").isNotNull())


def method_rule(method: str) -> Column:
    """Return the coordinate extraction rule for one of the catalog ``METHODS``."""
    check_names([method], METHODS, "catalog method")
    lines, path = col("lines"), col("file_path")
    return (
        coordinates.by_cascade(lines, path)
        if method == CASCADE
        else coordinates.by_first_numbers(lines)
    )


def search(members: DataFrame, method: str = CASCADE) -> DataFrame:
    """Identify candidate files and extract their coordinates, setting ``issue`` and ``first_lines`` on failure."""
    is_unlocated = col("latitude").isNull()
    return (
        extract_coordinates(
            identify_sensor_files(members), method_rule(method), keep_unlocated=True
        )
        .withColumns(
            {
                "issue": when(is_unlocated, NOT_LOCATED),
                "first_lines": when(is_unlocated, F.slice("lines", 1, EXCERPT_LINES)),
            }
        )
        .drop("lines")
    )


def passes_quality_filter() -> Column:
    """Check that latitude and longitude are non-zero and differ. Zero or equal values indicate a parsing error."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (latitude != 0) & (longitude != 0) & (latitude != longitude)


def final_catalog(searched: DataFrame, method: str = CASCADE) -> DataFrame:
    """Deduplicate located sensors, keeping the lowest ``member_id``. ``CASCADE`` also applies the quality filter."""
    valid, detail_cols = located(searched), ["file_path"]
    if method == CASCADE:
        valid, detail_cols = valid.where(passes_quality_filter()), [
            *detail_cols,
            "coordinate_source",
        ]
    deduplicated = valid.groupBy(*IDENTITY_COLUMNS).agg(
        F.min(struct("member_id", *detail_cols)).alias("first")
    )
    return deduplicated.select(
        "first.member_id", *IDENTITY_COLUMNS, *(f"first.{name}" for name in detail_cols)
    )
