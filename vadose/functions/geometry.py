"""Column expressions for points, distances and raster cells in geographic coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    concat,
    cos,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from vadose.functions.values import as_column, is_finite

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = 111320.0


def has_position() -> Column:
    """Check whether ``latitude`` and ``longitude`` are both finite."""
    return is_finite("latitude") & is_finite("longitude")


def point(
    longitude: Column | str = "longitude", latitude: Column | str = "latitude"
) -> Column:
    """Build an EPSG:4326 point as an (x, y) struct, or null if either coordinate is missing."""
    coordinates = struct(
        as_column(longitude).alias("x"), as_column(latitude).alias("y")
    )
    return when(is_finite(longitude) & is_finite(latitude), coordinates)


def point_wkt(position: Column) -> Column:
    """Format a point as well-known text (WKT)."""
    return concat(lit("POINT ("), position["x"], lit(" "), position["y"], lit(")"))


def great_circle_km(
    lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Compute the haversine distance, which is accurate for nearby points and exactly 0 for identical ones."""
    sin_half_dlat = sin(radians(as_column(lat_b) - as_column(lat_a)) / 2)
    sin_half_dlon = sin(radians(as_column(lon_b) - as_column(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamp(haversine, 0.0, 1.0)))


def unit_vector() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to unit-sphere x, y and z, avoiding antimeridian and pole edge cases."""
    lat = radians("latitude")
    lon = radians("longitude")
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def local_distance_m(
    degrees_east: Column, degrees_north: Column, latitude: Column | str
) -> Column:
    """Compute the length in metres of a small offset at ``latitude``, using the equirectangular approximation."""
    scaled_east = degrees_east * cos(radians(latitude))
    return METRES_PER_DEGREE * sqrt(
        scaled_east * scaled_east + degrees_north * degrees_north
    )


def equivalent_longitude_span(degrees: float, latitude: Column | str) -> Column:
    """Return the longitude span covering the same distance as ``degrees`` of latitude, capped at 360 at the poles."""
    return least(degrees / cos(radians(least(F.abs(latitude), lit(90.0)))), lit(360.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to [low, high]."""
    return least(greatest(value, lit(low)), lit(high))


def point_to_cell(
    longitude: Column | str = "longitude", latitude: Column | str = "latitude"
) -> dict[str, Column]:
    """Return ``px`` and ``py`` of the half-open cell containing a point, on the row's (west, north, cell_deg) grid."""
    cell_size = col("cell_deg")
    return {
        "px": floor((as_column(longitude) - col("west")) / cell_size),
        "py": floor((col("north") - as_column(latitude)) / cell_size),
    }


def cell_longitude() -> Column:
    """Return the centre longitude of raster column ``px``."""
    return col("west") + (col("px") + 0.5) * col("cell_deg")


def cell_latitude() -> Column:
    """Return the centre latitude of raster row ``py``."""
    return col("north") - (col("py") + 0.5) * col("cell_deg")


def terrain_aspect(east_gradient: Column, north_gradient: Column) -> Column:
    """Compute the aspect in degrees clockwise from north, in [0, 360). Flat terrain returns 0."""
    bearing = pmod(F.degrees(atan2(-east_gradient, -north_gradient)), lit(360.0))
    return when((east_gradient == 0) & (north_gradient == 0), 0.0).otherwise(bearing)
