"""Slope and aspect from a digital elevation model (DEM), using central differences over a cell's four neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan,
    bool_or,
    col,
    cos,
    degrees,
    inline,
    lit,
    min_by,
    radians,
    sqrt,
    struct,
    when,
)

from vadose.functions.geometry import (
    METRES_PER_DEGREE,
    cell_latitude,
    point_to_cell,
    terrain_aspect,
)
from vadose.functions.statistics import value_range
from vadose.functions.values import finite_or_null
from vadose.operators.sampling import CellPicker
from vadose.operators.spatial import points_in_boxes
from vadose.operators.tiles import TILE_SIZE, with_central_differences
from vadose.schemas import GRID_CELL, SITE
from vadose.storage import materialize

# The (px, py) offsets of a cell and its four neighbours.
_STENCIL = {
    "centre": (0, 0),
    "east": (1, 0),
    "west": (-1, 0),
    "north": (0, -1),
    "south": (0, 1),
}


def _slope_and_aspect() -> list[Column]:
    """Compute slope and aspect in degrees from a row's grid and central differences; null if a difference is null."""
    cell_height = col("cell_deg") * METRES_PER_DEGREE
    cell_width = cell_height * cos(radians(cell_latitude()))
    dz_dx = col("east_minus_west") / (2 * cell_width)
    dz_dy = col("north_minus_south") / (2 * cell_height)
    return [
        degrees(atan(sqrt(dz_dx * dz_dx + dz_dy * dz_dy))).alias("slope"),
        terrain_aspect(dz_dx, dz_dy).alias("aspect"),
    ]


def slope_and_aspect(
    dem: DataFrame, grids: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute ``slope`` and ``aspect`` for every cell; null for edge cells, voids and cells adjacent to voids."""
    cells = dem.select(*GRID_CELL, finite_or_null("elevation").alias("elevation"))
    differences = with_central_differences(cells, ["grid_id"], "elevation", tile_size)
    return differences.join(grids, "grid_id").select(*GRID_CELL, *_slope_and_aspect())


def slope_and_aspect_at(
    cells: DataFrame, dem: DataFrame, grids: DataFrame
) -> DataFrame:
    """Add ``slope`` and ``aspect`` to distinct rows that reference a grid cell, looking up five elevations per row.

    Rows whose cell isn't in the DEM are dropped.
    """
    px, py = col("px"), col("py")
    stencil = [
        struct(
            lit(side).alias("side"),
            "grid_id",
            (px + dx).alias("px"),
            (py + dy).alias("py"),
        )
        for side, (dx, dy) in _STENCIL.items()
    ]
    lookup_cells = cells.select(struct("*").alias("row"), inline(array(*stencil)))
    elevation = {
        side: F.max(when(col("side") == side, finite_or_null("elevation")))
        for side in _STENCIL
    }
    differences = (
        CellPicker(lookup_cells, GRID_CELL)
        .pick(dem)
        .groupBy("row")
        .agg(
            bool_or(col("side") == "centre").alias("is_stored"),
            when(
                elevation["centre"].isNotNull(), elevation["east"] - elevation["west"]
            ).alias("east_minus_west"),
            (elevation["north"] - elevation["south"]).alias("north_minus_south"),
        )
    )
    matched = differences.where("is_stored").select(
        "row.*", "east_minus_west", "north_minus_south"
    )
    return matched.join(grids, "grid_id").select(*cells.columns, *_slope_and_aspect())


def sample_terrain_at_sites(
    sites: DataFrame, dem: DataFrame, grids: DataFrame
) -> DataFrame:
    """Return the cell containing each site, with ``slope`` and ``aspect``, for every grid that stores that cell."""
    cells = points_in_boxes(
        sites.select(*SITE), materialize(_stored_extents(dem, grids))
    ).withColumns(point_to_cell())
    return slope_and_aspect_at(cells.select(*SITE, *GRID_CELL), dem, grids)


def with_terrain(sites: DataFrame, terrain: DataFrame) -> DataFrame:
    """Add each site's lowest ``grid_id`` and its ``slope`` and ``aspect`` from ``sample_terrain_at_sites`` output."""
    first_grid_aggs = [
        min_by(name, "grid_id").alias(name) for name in ("grid_id", "slope", "aspect")
    ]
    return sites.join(terrain.groupBy(*SITE).agg(*first_grid_aggs), list(SITE), "left")


def terrain_features(sites: DataFrame, dem: DataFrame, grids: DataFrame) -> DataFrame:
    """Sample the DEM at each site and add the terrain columns using ``with_terrain``."""
    return with_terrain(sites, sample_terrain_at_sites(sites, dem, grids))


def _stored_extents(dem: DataFrame, grids: DataFrame) -> DataFrame:
    """Add the bounding box of each grid's stored cells, padded by one cell so rounding errors can't drop a site."""
    west = col("west")
    north = col("north")
    cell_size = col("cell_deg")
    extents = dem.groupBy("grid_id").agg(
        *value_range("px", "px"), *value_range("py", "py")
    )
    return extents.join(grids, "grid_id").select(
        *grids.columns,
        (west + (col("px_min") - 1) * cell_size).alias("min_lon"),
        (north - (col("py_max") + 2) * cell_size).alias("min_lat"),
        (west + (col("px_max") + 2) * cell_size).alias("max_lon"),
        (north - (col("py_min") - 1) * cell_size).alias("max_lat"),
    )
