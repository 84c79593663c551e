"""Exact k-nearest-neighbour search on the sphere, without comparing all pairs in dense areas.

Sites that are adjacent on a Z-order curve are usually close together. A small window around each position gives
an upper bound on the distance to its true nearest neighbours, and only that radius is searched. The radius ranges
from metres in dense areas to the maximum search distance in sparse ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    atan2,
    col,
    collect_list,
    conv,
    cos,
    degrees,
    explode,
    floor,
    get,
    hypot,
    least,
    lit,
    pmod,
    posexplode,
    radians,
    row_number,
    signum,
    sin,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from vadose.functions.geometry import EARTH_RADIUS_KM, great_circle_km, unit_vector
from vadose.operators.balancing import large_table, lookup_table
from vadose.operators.spatial import points_in_boxes
from vadose.schemas import BOX, NETWORK, SITE
from vadose.storage import materialize

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_MILLIMETRES_PER_KM = 1e6
# Grid cells of about 10 cm, for the densest areas.
_FINEST_LEVEL = -10


def nearest_sites(
    sites: DataFrame, count: int = 3, within_km: float = 50.0
) -> DataFrame:
    """Return each site's ``count`` nearest neighbours in range, ranked by distance in whole millimetres, then key."""
    if count < 1 or not 0 <= within_km < EARTH_RADIUS_KM:
        raise ValueError(
            "Ask for at least one neighbour, within less than the Earth's radius."
        )
    # Co-located sites share one ranking. It needs an extra entry because each site excludes itself.
    max_rank = count + 1
    rank_at_position = row_number().over(
        Window.partitionBy(*_COORDINATE_COLUMNS).orderBy(*NETWORK)
    )
    candidates = materialize(
        sites.select(*SITE, rank_at_position.alias("place")).where(
            col("place") <= max_rank
        )
    )

    query_point = col("seeker")
    neighbour = col("neighbour")
    distance = col("distance_km")
    points = candidates.select(
        struct(*SITE).alias("neighbour"), *_normalised_coordinates()
    )
    boxes = large_table(
        materialize(_search_boxes(_search_radii(candidates, count, within_km)))
    )
    rank_window = Window.partitionBy("seeker").orderBy(
        floor(distance * _MILLIMETRES_PER_KM + 0.5), neighbour
    )
    rankings = (
        points_in_boxes(points, boxes, finest_level=_FINEST_LEVEL)
        .withColumn(
            "distance_km",
            great_circle_km(
                *(
                    point[name]
                    for point in (query_point, neighbour)
                    for name in _COORDINATE_COLUMNS
                )
            ),
        )
        .where(distance <= least("radius_km", lit(within_km)))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= max_rank)
        .groupBy("seeker")
        .agg(
            sort_array(collect_list(struct("place", neighbour, distance))).alias(
                "ranking"
            )
        )
        .select("seeker.*", "ranking")
    )
    nearest_neighbours = F.slice(
        F.filter("ranking", lambda entry: entry["neighbour"] != struct(*SITE)), 1, count
    )
    return (
        sites.join(lookup_table(rankings), _COORDINATE_COLUMNS)
        .select(*SITE, posexplode(nearest_neighbours).alias("index", "entry"))
        .select(
            *SITE,
            (col("index") + 1).alias("place"),
            *(
                col(f"entry.neighbour.{name}").alias(f"neighbour_{name}")
                for name in SITE
            ),
            "entry.distance_km",
        )
    )


def _normalised_coordinates() -> list[Column]:
    """Return equivalent coordinates with ``latitude`` in [-90, 90] and ``longitude`` in [-180, 180]."""
    x, y, z = unit_vector().values()
    return [
        degrees(atan2(z, hypot(x, y))).alias("latitude"),
        degrees(atan2(y, x)).alias("longitude"),
    ]


def _z_order() -> Column:
    """Interleave the coordinate bits into a Z-order key. Parsing binary digits as base 4 spaces the bits apart."""
    x, y = (
        floor(pmod(col(name) + 180, lit(360.0)) / 360 * (2**31 - 1))
        for name in _COORDINATE_COLUMNS
    )
    return 2 * conv(F.bin(x), 4, 10).cast("long") + conv(F.bin(y), 4, 10).cast("long")


def _search_radii(candidates: DataFrame, count: int, within_km: float) -> DataFrame:
    """Compute a ``radius_km`` per position that covers ``count + 1`` sites, falling back to ``within_km``."""
    z_order_window = (
        Window.partitionBy("stretch").orderBy("z").rowsBetween(-count, count)
    )
    distances = transform(
        "beside",
        lambda other: great_circle_km(
            *_COORDINATE_COLUMNS, other["latitude"], other["longitude"]
        ),
    )
    # Add a 2 mm tolerance to include sites that tie with the furthest neighbour after rounding.
    radius = (
        least(get(sort_array(distances), count), lit(within_km))
        + 2 / _MILLIMETRES_PER_KM
    )
    return (
        candidates.withColumn("z", _z_order())
        .repartitionByRange("z")
        .withColumn("stretch", spark_partition_id())
        .withColumn(
            "beside", collect_list(struct(*_COORDINATE_COLUMNS)).over(z_order_window)
        )
        .where(col("place") == 1)
        .select(*_COORDINATE_COLUMNS, radius.alias("radius_km"))
    )


def _search_boxes(radii: DataFrame) -> DataFrame:
    """Build each search circle's bounding box, plus a copy offset by 360 degrees if it crosses the antimeridian."""
    latitude = col("latitude")
    longitude = col("longitude")
    half_width = col("wide")
    offset = col("turn")
    angular_radius = col("radius_km") / EARTH_RADIUS_KM
    half_height = degrees(angular_radius)
    contains_pole = sin(angular_radius) >= cos(radians(latitude))
    centred = radii.select(
        struct(*_COORDINATE_COLUMNS).alias("seeker"),
        "radius_km",
        *_normalised_coordinates(),
    ).withColumns(
        {
            "longitude": when(contains_pole, 0.0).otherwise(longitude),
            "wide": when(contains_pole, 180.0).otherwise(
                degrees(asin(sin(angular_radius) / cos(radians(latitude))))
            ),
        }
    )
    crosses_antimeridian = F.abs(longitude) + half_width > 180
    offsets = when(
        crosses_antimeridian, array(lit(0.0), -360 * signum(longitude))
    ).otherwise(lit([0.0]))
    bounds = (
        longitude + offset - half_width,
        latitude - half_height,
        longitude + offset + half_width,
        latitude + half_height,
    )
    return centred.withColumn("turn", explode(offsets)).select(
        "seeker", "radius_km", *(bound.alias(name) for bound, name in zip(bounds, BOX))
    )
