"""Interpolate site values onto a global grid using inverse distance weighting (IDW) with power 2."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from vadose.functions.geometry import EARTH_RADIUS_KM, clamp, great_circle_km
from vadose.operators.balancing import get_shuffle_partitions
from vadose.operators.series import packed_series


def gridded_moisture(
    site_days: DataFrame, cell_deg: float = 0.25, radius_km: float = 50.0
) -> DataFrame:
    """Interpolate ``soil_moisture`` per cell and date with a site in range, adding ``site_count`` and ``nearest_km``.

    Cell (0, 0) is at 180 degrees west, 90 degrees north. A site contributes to every cell whose centre is within
    ``radius_km``, including across the antimeridian and the poles. Its weight is 1 / km^2, capped at 1. Sites at (0, 0)
    or with out-of-range coordinates are excluded. Each location's cells are computed once for its whole series,
    arithmetically and without a join.
    """
    grid_rows = round(180 / cell_deg) if cell_deg > 0 else 0
    if not math.isclose(grid_rows * cell_deg, 180) or radius_km <= 0:
        raise ValueError(
            "The cell size must divide 180 degrees, and the reach must be positive."
        )
    latitude = col("latitude")
    longitude = col("longitude")
    distance = col("distance")
    has_valid_coordinates = (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
    location_series = (
        site_days.where(has_valid_coordinates)
        .groupBy(latitude, longitude, "date")
        .agg(count("*").alias("sites"), F.sum("soil_moisture").alias("total"))
        .repartition(
            get_shuffle_partitions(site_days.sparkSession), latitude, longitude
        )
        .groupBy(latitude, longitude)
        .agg(packed_series("sites", "total").alias("series"))
    )

    lat_delta = math.degrees(radius_km / EARTH_RADIUS_KM)
    nonpolar_lon_delta = degrees(
        asin(
            least(math.sin(math.radians(lat_delta)) / cos(radians(latitude)), lit(1.0))
        )
    )
    lon_delta = when(F.abs(latitude) + lat_delta < 90, nonpolar_lon_delta).otherwise(
        180.0
    )
    min_row, max_row = (
        clamp(floor((90 - latitude + sign * lat_delta) / cell_deg), 0, grid_rows - 1)
        for sign in (-1, 1)
    )
    min_col, max_col = (
        floor((longitude + 180 + sign * lon_delta) / cell_deg) for sign in (-1, 1)
    )
    cell_centre = 90 - (col("py") + 0.5) * cell_deg, -180 + (col("px") + 0.5) * cell_deg
    weight = 1 / greatest(distance, lit(1.0)) ** 2
    return (
        location_series.withColumn("py", explode(sequence(min_row, max_row)))
        .withColumn(
            "px",
            explode(sequence(min_col, least(max_col, min_col + 2 * grid_rows - 1))),
        )
        .withColumn("px", pmod("px", lit(2 * grid_rows)))
        .withColumn("distance", great_circle_km(latitude, longitude, *cell_centre))
        .where(distance <= radius_km)
        .select("px", "py", distance, inline("series"))
        .groupBy("px", "py", "date")
        .agg(
            F.sum("sites").alias("site_count"),
            F.min(distance).alias("nearest_km"),
            (F.sum(weight * col("total")) / F.sum(weight * col("sites"))).alias(
                "soil_moisture"
            ),
        )
    )
