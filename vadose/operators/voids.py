"""Iteratively fill voids in a digital elevation model from their boundaries inward.

Filled values propagate one cell per round, so a tile with a halo of n cells can run n rounds independently and
still be exact. Tiles exchange results only every n rounds, and later passes process only the unfilled voids and
the frontier (the cells filled in the last round).
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vadose.functions.values import finite_or_null
from vadose.operators.balancing import lookup_table
from vadose.operators.tiles import TILE, TILE_SIZE, assign_tiles, tile_key_columns
from vadose.schemas import GRID_CELL
from vadose.storage import materialize

ROUNDS_PER_PASS = 32
_FILLED_SCHEMA = "grid_id long, px long, py long, elevation double, fill_round int"


def fill_voids(
    dem: DataFrame, tile_size: int = TILE_SIZE, rounds_per_pass: int = ROUNDS_PER_PASS
) -> DataFrame:
    """Return each void cell with its ``elevation`` and ``fill_round``; both null if unreachable from a valid cell.

    Each round fills voids with the mean of their valid neighbours. Cells missing from the input are neither used
    nor filled.
    """
    is_unfilled = col("elevation").isNull()
    cells = dem.select(*GRID_CELL, finite_or_null("elevation").alias("elevation"))
    filled_dfs, rounds_done = [], 0
    while True:
        void_tiles = (
            cells.where(is_unfilled)
            .withColumns(tile_key_columns(tile_size))
            .select("grid_id", *TILE)
            .distinct()
        )
        tiles = assign_tiles(cells, rounds_per_pass, tile_size).join(
            lookup_table(void_tiles), ["grid_id", *TILE]
        )
        rounds = range(rounds_done + 1, rounds_done + rounds_per_pass + 1)
        voids = materialize(_fill_tiles(tiles, tile_size, rounds))
        rounds_done = rounds[-1]
        is_frontier = col("fill_round") == rounds_done
        if voids.where(is_frontier).isEmpty():
            return reduce(DataFrame.unionByName, filled_dfs, voids)
        filled_dfs.append(voids.where(~is_unfilled))
        cells = voids.where(is_unfilled | is_frontier).drop("fill_round")


def _fill_tiles(tiles: DataFrame, tile_size: int, rounds: range) -> DataFrame:
    return tiles.groupBy("grid_id", *TILE).applyInArrow(
        lambda tile: _fill_tile(tile, tile_size, rounds), _FILLED_SCHEMA
    )


def _fill_tile(tile: pa.Table, tile_size: int, rounds: range) -> pa.Table:
    """Run the fill rounds on one tile and its halo, and return the void cells that the tile owns."""
    px = tile["px"].to_numpy()
    py = tile["py"].to_numpy()
    elevation = tile["elevation"].to_numpy(zero_copy_only=False)
    width = np.ptp(px) + 3
    flat_index = (py - py.min() + 1) * width + (px - px.min() + 1)
    surface = np.full((np.ptp(py) + 3) * width, np.nan)
    surface[flat_index] = elevation

    fill_round = np.zeros(len(flat_index), np.int32)
    pending = np.flatnonzero(np.isnan(elevation))
    for round_number in rounds:
        neighbours = surface[
            flat_index[pending, None] + np.array([-1, 1, -width, width])
        ]
        is_fillable = ~np.isnan(neighbours).all(axis=1)
        if not is_fillable.any():
            break
        surface[flat_index[pending[is_fillable]]] = np.nanmean(
            neighbours[is_fillable], axis=1
        )
        fill_round[pending[is_fillable]] = round_number
        pending = pending[~is_fillable]

    is_owned = (px // tile_size == tile["tile_x"][0].as_py()) & (
        py // tile_size == tile["tile_y"][0].as_py()
    )
    filled = (
        tile.select(GRID_CELL)
        .append_column("elevation", pa.array(surface[flat_index], mask=fill_round == 0))
        .append_column("fill_round", pa.array(fill_round, mask=fill_round == 0))
    )
    return filled.filter(is_owned & np.isnan(elevation))
