"""Neighbourhood operations on rasters stored as one row per cell (``px`` increases eastward, ``py`` southward).

A raster is partitioned into square tiles that overlap by a halo. A task processes one tile at a time regardless of
raster size, and only halo cells are duplicated in the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, floor, lag, lead, sequence, when

TILE = ("tile_x", "tile_y")
TILE_SIZE = 256


def tile_key_columns(tile_size: int | Column = TILE_SIZE) -> dict[str, Column]:
    """Return the key columns of the tile that owns a cell."""
    return {
        "tile_x": floor(col("px") / tile_size),
        "tile_y": floor(col("py") / tile_size),
    }


def assign_tiles(cells: DataFrame, halo: int, tile_size: int = TILE_SIZE) -> DataFrame:
    """Assign each cell to its own tile and replicate it to every other tile within ``halo`` cells."""
    for tile_col, axis in zip(TILE, ("px", "py")):
        tile_indices = sequence(
            floor((col(axis) - halo) / tile_size), floor((col(axis) + halo) / tile_size)
        )
        cells = cells.withColumn(tile_col, explode(tile_indices))
    return cells


def with_central_differences(
    cells: DataFrame,
    raster_keys: Sequence[str],
    value_col: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add the central differences ``east_minus_west`` and ``north_minus_south`` of ``value_col``.

    A difference is null if the cell or either of its two neighbours is missing or null. Cells must be distinct.
    """

    def central_difference(axis: str, cross_axis: str) -> Column:
        window = Window.partitionBy(*raster_keys, *TILE, cross_axis).orderBy(axis)
        is_valid = col(value_col).isNotNull() & (
            lead(axis).over(window) - lag(axis).over(window) == 2
        )
        return when(
            is_valid, lead(value_col).over(window) - lag(value_col).over(window)
        )

    owner_tile = tile_key_columns(tile_size)
    return (
        assign_tiles(cells, 1, tile_size)
        .repartition(*raster_keys, *TILE)
        .withColumn("east_minus_west", central_difference("px", "py"))
        .withColumn("north_minus_south", -central_difference("py", "px"))
        .where(
            (col("tile_x") == owner_tile["tile_x"])
            & (col("tile_y") == owner_tile["tile_y"])
        )
        .drop(*TILE)
    )
