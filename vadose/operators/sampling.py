"""Sample rasters at sites.

Sites are first mapped to their target cells. The pixel table, by far the largest input, is then scanned once and
joined to those cells, so formulas are evaluated only on matching rows.
"""

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when

from vadose.functions.geometry import point_to_cell
from vadose.operators.balancing import (
    balanced_distinct,
    large_table,
    lookup_table,
    materialize_and_check_broadcast,
)
from vadose.operators.scenes import acquisition_date
from vadose.operators.spatial import points_in_boxes
from vadose.schemas import BOX, PIXEL, SITE, SITE_SORT_KEYS


def covering_scenes(sites: DataFrame, scenes: DataFrame, grids: DataFrame) -> DataFrame:
    """Join each site to every scene whose footprint contains it, adding the scene's grid and the site's cell."""
    scenes_with_grid = scenes.select(
        "scene_id", "collection", "grid_id", "acquired_at", *BOX
    ).join(grids, "grid_id")
    return (
        points_in_boxes(sites.select(*SITE), scenes_with_grid)
        .withColumns(point_to_cell())
        .drop(*BOX)
    )


class CellPicker:
    """Join target cells to a raster table or its batches, materializing and sizing the cells only once.

    ``keys`` are the join keys: the raster ID and the two coordinates. The cells are broadcast if small enough.
    Otherwise their distinct coordinates, which don't grow with the scene count, prefilter the raster before the shuffle.
    """

    def __init__(self, target_cells: DataFrame, keys: Sequence[str] = PIXEL):
        self.wanted, self._fits = materialize_and_check_broadcast(target_cells)
        self._keys = list(keys)
        self._coordinates = None
        if not self._fits:
            coordinates, can_broadcast = materialize_and_check_broadcast(
                self.wanted.select(*keys[1:]).distinct()
            )
            self._coordinates = broadcast(coordinates) if can_broadcast else None

    def where(self, condition: Column) -> "CellPicker":
        """Return a picker for the cells matching ``condition``, without materializing or sizing them again."""
        filtered = copy.copy(self)
        filtered.wanted = self.wanted.where(condition)
        return filtered

    def lookup(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if the target cells can be broadcast, otherwise fall back to ``lookup_table``.

        ``df`` must be no larger than the target cells.
        """
        return broadcast(df) if self._fits else lookup_table(df)

    def pick(self, raster: DataFrame) -> DataFrame:
        """Join an already deduplicated raster to the target cells."""
        return self._thinned(raster).join(self._hinted, self._keys)

    def pick_distinct(self, raster: DataFrame) -> DataFrame:
        """Like ``pick``, but deduplicate the matching raster rows first so the join doesn't multiply duplicates."""
        matched = self._thinned(raster).join(self._hinted, self._keys, "left_semi")
        return balanced_distinct(matched).join(self._hinted, self._keys)

    @property
    def _hinted(self) -> DataFrame:
        return broadcast(self.wanted) if self._fits else large_table(self.wanted)

    def _thinned(self, raster: DataFrame) -> DataFrame:
        return (
            raster
            if self._coordinates is None
            else raster.join(self._coordinates, self._keys[1:], "left_semi")
        )


def site_cell_picker(
    sites: DataFrame, scenes: DataFrame, grids: DataFrame
) -> CellPicker:
    """Build a picker for the pixel at each site in every scene that covers it."""
    site_scenes = covering_scenes(sites, scenes, grids)
    return CellPicker(
        site_scenes.select(*SITE, *PIXEL, "collection", "grid_id", "acquired_at")
    )


def latest_per_day(samples: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Unpivot the ``variables`` columns to the latest non-null ``value`` per site, ``variable`` and ``date``.

    Scenes are never averaged. Ties are broken by the highest ``scene_id``.
    """

    def latest_non_null(name: str) -> Column:
        sample = struct("acquired_at", "scene_id", col(name).alias("value"))
        return F.max(when(col(name).isNotNull(), sample)).alias(name)

    return (
        samples.groupBy(*SITE_SORT_KEYS, acquisition_date())
        .agg(*map(latest_non_null, variables))
        .unpivot([*SITE, "date"], list(variables), "variable", "latest")
        .where(col("latest").isNotNull())
        .select(*SITE, "variable", "date", "latest.value", "latest.scene_id")
    )
