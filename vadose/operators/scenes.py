"""Filter satellite scenes by metadata and location."""

import datetime
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from vadose.functions.geometry import (
    METRES_PER_DEGREE,
    local_distance_m,
    equivalent_longitude_span,
)
from vadose.functions.spectral import is_clear
from vadose.functions.values import is_finite, utc_time
from vadose.operators.balancing import balanced_distinct
from vadose.operators.sites import network_boxes
from vadose.operators.spatial import aggregate_overlaps, points_in_boxes
from vadose.schemas import BOX, OPTICAL_BANDS, PIXEL

OPTICAL, RADAR = "optical", "radar"
# Optical scenes with cloud cover at or above this percentage are excluded.
CLOUD_LIMIT = 20.0
# The radar mode used over land: interferometric wide swath.
WIDE_SWATH = "IW"
SITE_BUFFER_M = 250.0


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime.date
    end: datetime.date

    def __post_init__(self):
        if self.start >= self.end:
            raise ValueError(
                f"The period must start before it ends, but runs from {self.start} to {self.end}."
            )

    def holds(self, time_column: str) -> Column:
        """Return a range predicate for ``time_column`` in this period that can be pushed down to the Parquet scan."""
        return (col(time_column) >= utc_time(self.start)) & (
            col(time_column) < utc_time(self.end)
        )


STUDY_PERIOD = Period(datetime.date(2016, 6, 1), datetime.date(2025, 6, 14))


def acquisition_date() -> Column:
    """Return a scene's UTC acquisition date as the column ``date``."""
    return col("acquired_at").cast("date").alias("date")


def filter_by_period(scenes: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return the scenes acquired within ``period``."""
    return scenes.where(period.holds("acquired_at"))


def clear_optical_scenes(
    scenes: DataFrame, cloud_limit: float = CLOUD_LIMIT
) -> DataFrame:
    """Return optical scenes whose cloud cover is non-null and below ``cloud_limit``."""
    return scenes.where(
        (col("collection") == OPTICAL) & (col("cloud_pct") < cloud_limit)
    )


def all_radar_scenes(scenes: DataFrame) -> DataFrame:
    """Return all radar scenes."""
    return scenes.where(col("collection") == RADAR)


def wide_swath_radar(scenes: DataFrame) -> DataFrame:
    """Return radar scenes in interferometric wide swath (IW) mode, which is used over land."""
    return all_radar_scenes(scenes).where(col("instrument_mode") == WIDE_SWATH)


def dual_polarised_radar(scenes: DataFrame) -> DataFrame:
    """Return wide-swath scenes with both VV and VH polarisations."""
    is_dual_polarised = array_contains("polarisations", "VV") & array_contains(
        "polarisations", "VH"
    )
    return wide_swath_radar(scenes).where(is_dual_polarised)


def radar_for_orbit_pass(
    scenes: DataFrame, orbit_pass: str = "DESCENDING", resolution_m: int = 10
) -> DataFrame:
    """Return wide-swath scenes with the given orbit direction and resolution, which share a viewing geometry."""
    return wide_swath_radar(scenes).where(
        (col("orbit_pass") == orbit_pass) & (col("resolution_m") == resolution_m)
    )


def pixels_for_scenes(scenes: DataFrame, pixels: DataFrame) -> DataFrame:
    """Join pixels to scenes and deduplicate. All columns of both inputs are kept, so prune unneeded ones first."""
    return balanced_distinct(pixels.join(scenes, "scene_id"))


def scenes_near(
    sites: DataFrame, scenes: DataFrame, buffer_m: float = SITE_BUFFER_M
) -> DataFrame:
    """Join each site to every scene whose footprint is within ``buffer_m`` of it, adding ``distance_m``."""
    west, south, east, north = map(col, BOX)
    # Pad the search box slightly so rounding can't drop a match; the exact distance filter removes false positives.
    lat_buffer = 1.001 * buffer_m / METRES_PER_DEGREE
    lon_buffer = equivalent_longitude_span(
        lat_buffer, greatest(F.abs(south), F.abs(north)) + lat_buffer
    )
    bounds = (
        west - lon_buffer,
        south - lat_buffer,
        east + lon_buffer,
        north + lat_buffer,
    )
    search_box = struct(*(bound.alias(name) for bound, name in zip(bounds, BOX)))
    longitude = col("longitude")
    latitude = col("latitude")
    zero = lit(0.0)
    delta_lon = greatest(west - longitude, zero, longitude - east)
    delta_lat = greatest(south - latitude, zero, latitude - north)
    distance = local_distance_m(delta_lon, delta_lat, latitude)
    return (
        points_in_boxes(sites, scenes, search_box)
        .select(
            *sites.columns,
            "scene_id",
            "collection",
            "acquired_at",
            distance.alias("distance_m"),
        )
        .where(col("distance_m") <= buffer_m)
    )


def scenes_per_network(sites: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return each network's bounding box, the number of scenes that intersect it, and the earliest such scene."""
    boxes = network_boxes(sites)
    footprints = scenes.select(
        *BOX,
        lit(1).alias("scene_count"),
        struct("acquired_at", "scene_id").alias("first"),
    )
    overlap_stats = aggregate_overlaps(
        boxes, footprints, {"scene_count": F.sum, "first": F.min}
    )
    return boxes.join(overlap_stats, boxes.columns, "left").select(
        *boxes.columns,
        coalesce("scene_count", lit(0)).alias("scene_count"),
        col("first.scene_id").alias("first_scene_id"),
        col("first.acquired_at").cast("date").alias("first_date"),
    )


def audit_scenes(
    scenes: DataFrame,
    grids: DataFrame,
    optical_pixels: DataFrame,
    radar_pixels: DataFrame,
) -> DataFrame:
    """Count each scene's pixel rows, distinct cells and usable cells, and report its first failed check, if any."""

    def all_finite(*bands: str) -> Column:
        return reduce(and_, map(is_finite, bands))

    def flag_pixels(pixels: DataFrame, collection: str, is_usable: Column) -> DataFrame:
        return pixels.select(
            lit(collection).alias("collection"), *PIXEL, is_usable.alias("is_usable")
        )

    counts = (
        flag_pixels(optical_pixels, OPTICAL, is_clear() & all_finite(*OPTICAL_BANDS))
        .unionByName(flag_pixels(radar_pixels, RADAR, all_finite("vv", "vh", "angle")))
        .groupBy("collection", *PIXEL, "is_usable")
        .count()
        .groupBy("scene_id", "collection")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("cell_count"),
            count_if("is_usable").alias("usable_count"),
        )
    )
    status = (
        when(col("cell_deg").isNull(), "no_grid")
        .when(col("row_count") == 0, "no_pixels")
        .when(col("usable_count") == 0, "unusable")
        .when(col("row_count") > col("cell_count"), "repeats")
        .otherwise("ok")
    )
    return (
        scenes.join(grids, "grid_id", "left")
        .join(counts, ["scene_id", "collection"], "left")
        .fillna(0, ["row_count", "cell_count", "usable_count"])
        .select(
            "scene_id",
            "collection",
            "row_count",
            "cell_count",
            "usable_count",
            status.alias("status"),
        )
    )
