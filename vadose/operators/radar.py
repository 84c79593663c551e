"""Radar operators: look direction, terrain correction, backscatter sampling at sites and temporal averaging.

Functions process all the ``scenes`` passed in; filter them with ``vadose.operators.scenes`` first.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    avg,
    col,
    collect_list,
    cos,
    count,
    degrees,
    floor,
    greatest,
    inline,
    lag,
    lit,
    nth_value,
    radians,
    struct,
    try_divide,
    when,
)

from vadose.functions import backscatter
from vadose.functions.backscatter import REFERENCE_ANGLE, to_decibels, to_linear
from vadose.functions.geometry import METRES_PER_DEGREE, cell_latitude, terrain_aspect
from vadose.functions.statistics import check_names
from vadose.functions.values import finite_or_null, is_finite
from vadose.operators.balancing import large_table, lookup_table, prefilter_by_keys
from vadose.operators.sampling import CellPicker, site_cell_picker, latest_per_day
from vadose.operators.scenes import pixels_for_scenes
from vadose.operators.terrain import slope_and_aspect, slope_and_aspect_at
from vadose.operators.tiles import TILE, tile_key_columns, with_central_differences
from vadose.schemas import GRID_CELL, PIXEL, SITE
from vadose.storage import materialize

POLARISATIONS = ("VV", "VH")
# Variable names for sampling the raw bands as stored.
PLAIN_VARIABLES = (*POLARISATIONS, "angle")
UNCORRECTED_VARIABLES = ("VV_sigma0", "VH_sigma0", "VV_sigma0_dB", "VH_sigma0_dB")
TERRAIN_CORRECTED_VARIABLES = (
    "local_incidence_angle",
    "VV_gamma0",
    "VH_gamma0",
    "VV_gamma0_norm",
    "VH_gamma0_norm",
    "VH_VV_ratio_norm_dB",
)
RADAR_VARIABLES = (*UNCORRECTED_VARIABLES, *TERRAIN_CORRECTED_VARIABLES)
# Downsampling scale: the incidence angle varies too little between adjacent pixels to give a usable gradient.
LOOK_DIRECTION_SCALE_M = 1000.0

_BANDS = ("vv", "vh", "angle")
# A *block* is a tile of one scene, roughly LOOK_DIRECTION_SCALE_M wide.
_BLOCK_KEYS = ["scene_id", *TILE]
# Side length, in cells, of the patches used to partition full-scene correction. Small enough to spread one grid across
# many tasks, and large enough that partial aggregation yields far fewer rows per block than it has pixels.
_PATCH_SIZE = 8


def _select_bands(pixels: DataFrame, *bands: str) -> DataFrame:
    """Select the pixel key and the given bands, replacing non-finite values with null."""
    return pixels.select(*PIXEL, *(finite_or_null(band).alias(band) for band in bands))


def _distinct_pixels(scenes: DataFrame, pixels: DataFrame, *bands: str) -> DataFrame:
    return pixels_for_scenes(scenes, _select_bands(pixels, *bands))


def look_directions(
    scenes: DataFrame,
    grids: DataFrame,
    pixels: DataFrame,
    scale_m: float = LOOK_DIRECTION_SCALE_M,
) -> DataFrame:
    """Compute each scene's ``look_direction`` as the arithmetic mean aspect of its downsampled incidence-angle band."""
    geometry = lookup_table(
        _block_geometry(scenes, grids, scale_m).where(col("cell_deg").isNotNull())
    )
    return _look_directions(
        _block_means(_deduplicate_by_block(geometry, pixels, "angle")), geometry
    )


def _block_geometry(
    scenes: DataFrame, grids: DataFrame, scale_m: float = LOOK_DIRECTION_SCALE_M
) -> DataFrame:
    """Left-join scenes to their grids and add ``factor``, the block side length in cells."""
    factor = greatest(
        floor(scale_m / (col("cell_deg") * METRES_PER_DEGREE) + 0.5), lit(1)
    ).alias("factor")
    return scenes.join(grids, "grid_id", "left").select(
        "scene_id", "grid_id", "north", "cell_deg", factor
    )


def _deduplicate_by_block(
    geometry: DataFrame, pixels: DataFrame, *bands: str
) -> DataFrame:
    """Deduplicate the scenes' pixels and partition them by block in a single shuffle."""
    tiled = (
        _select_bands(pixels, *bands)
        .join(geometry, "scene_id")
        .withColumns(tile_key_columns(col("factor")))
    )
    return (
        tiled.select(*_BLOCK_KEYS, "px", "py", *bands)
        .repartition(*_BLOCK_KEYS)
        .distinct()
    )


def _block_means(deduplicated: DataFrame, *extra_aggs: Column) -> DataFrame:
    return deduplicated.groupBy(*_BLOCK_KEYS).agg(
        avg("angle").alias("angle"), *extra_aggs
    )


def _look_directions(means: DataFrame, geometry: DataFrame) -> DataFrame:
    """Compute look directions from ``_block_means`` output, treating each block as a cell of a coarser grid."""
    cells = means.select(
        "scene_id",
        *(col(name).alias(axis) for name, axis in zip(TILE, ("px", "py"))),
        "angle",
    )
    gradients = with_central_differences(cells, ["scene_id"], "angle").join(
        geometry, "scene_id"
    )
    east_gradient = col("east_minus_west") / cos(radians(cell_latitude()))
    aspect = terrain_aspect(east_gradient, col("north_minus_south"))
    return (
        gradients.withColumn("cell_deg", col("factor") * col("cell_deg"))
        .groupBy("scene_id")
        .agg(count(aspect).alias("block_count"), avg(aspect).alias("look_direction"))
    )


def _with_incidence(pixels: DataFrame) -> DataFrame:
    cosine = backscatter.local_incidence_cosine(
        *map(col, ("angle", "look_direction", "slope", "aspect"))
    )
    return pixels.withColumn("incidence_cosine", cosine)


def _formulas(reference_angle: float) -> dict[str, Column]:
    """Map each radar variable to an expression over the bands and, if terrain-corrected, ``incidence_cosine``."""
    cosine = col("incidence_cosine")
    normalisation = backscatter.angle_normalisation(cosine, reference_angle)
    formulas = {"angle": col("angle"), "local_incidence_angle": degrees(acos(cosine))}
    for name in POLARISATIONS:
        decibels = col(name.lower())
        formulas[name] = formulas[f"{name}_sigma0_dB"] = decibels
        formulas[f"{name}_sigma0"] = to_linear(decibels)
        formulas[f"{name}_gamma0"] = try_divide(formulas[f"{name}_sigma0"], cosine)
        formulas[f"{name}_gamma0_norm"] = formulas[f"{name}_gamma0"] * normalisation
    ratio = try_divide(normalisation * formulas["VH_sigma0"], formulas["VV_sigma0"])
    return {**formulas, "VH_VV_ratio_norm_dB": to_decibels(ratio)}


def terrain_correction(
    scenes: DataFrame,
    grids: DataFrame,
    pixels: DataFrame,
    dem: DataFrame,
    reference_angle: float = REFERENCE_ANGLE,
) -> DataFrame:
    """Compute all ``RADAR_VARIABLES`` as lower-case columns for every distinct pixel.

    A variable is null only if its own inputs are missing. Pixels are scanned and shuffled once. Sorting by cell and
    scene puts the terrain row first and makes duplicates adjacent, so one window both attaches terrain and
    deduplicates. The materialized result is reused for the look directions and the formulas.
    """
    geometry = lookup_table(_block_geometry(scenes, grids))
    scene_pixels = (
        _select_bands(pixels, *_BANDS)
        .join(geometry, "scene_id")
        .select(*PIXEL, *_BANDS, "grid_id", "factor")
    )
    terrain = slope_and_aspect(
        prefilter_by_keys(dem, scenes.select("grid_id").distinct()), grids
    )
    cell_window = Window.partitionBy("px", "py", "grid_id", *TILE).orderBy("scene_id")
    scene_id = col("scene_id")
    deduplicated = materialize(
        scene_pixels.unionByName(terrain, allowMissingColumns=True)
        .withColumns(tile_key_columns(_PATCH_SIZE))
        .repartition("grid_id", *TILE)
        .select(
            *PIXEL,
            *_BANDS,
            "factor",
            *(
                nth_value(name, 1).over(cell_window).alias(name)
                for name in ("slope", "aspect")
            ),
            lag(scene_id).over(cell_window).alias("previous"),
        )
        .where(~scene_id.eqNullSafe(col("previous")))
        .drop("previous")
    )
    directions = _look_directions(
        _block_means(deduplicated.withColumns(tile_key_columns(col("factor")))),
        geometry,
    )
    corrected = _with_incidence(deduplicated.join(lookup_table(directions), "scene_id"))
    formulas = _formulas(reference_angle)
    return corrected.select(
        *PIXEL, *(formulas[name].alias(name.lower()) for name in RADAR_VARIABLES)
    )


def radar_features(
    sites: DataFrame,
    scenes: DataFrame,
    grids: DataFrame,
    pixels: DataFrame,
    dem: DataFrame | None,
    variables: Iterable[str] = RADAR_VARIABLES,
    reference_angle: float = REFERENCE_ANGLE,
) -> DataFrame:
    """Sample radar variables or raw bands at each site, returning one value per site, variable and date.

    Terrain is computed only for the sampled cells and look directions only for the sampled scenes. Both are skipped,
    and ``dem`` may be ``None``, unless a terrain-corrected variable is requested.
    """
    variables = check_names(
        variables, (*PLAIN_VARIABLES, *RADAR_VARIABLES), "radar variable"
    )
    if _needs_terrain(variables) and dem is None:
        raise ValueError("Terrain-corrected radar variables need an elevation model.")
    return sample_radar(
        site_cell_picker(sites, scenes, grids),
        grids,
        pixels,
        dem,
        variables,
        reference_angle,
    )


def _needs_terrain(variables: Iterable[str]) -> bool:
    return not set(variables).isdisjoint(TERRAIN_CORRECTED_VARIABLES)


def sample_radar(
    cells: CellPicker,
    grids: DataFrame,
    pixels: DataFrame,
    dem: DataFrame | None,
    variables: Sequence[str],
    reference_angle: float = REFERENCE_ANGLE,
    terrain: DataFrame | None = None,
) -> DataFrame:
    """Compute ``radar_features`` for the cells from ``site_cell_picker``.

    Pass the output of ``sample_terrain_at_sites`` as ``terrain``, if available, to avoid recomputing it.
    """
    if _needs_terrain(variables):
        if terrain is None:
            terrain = slope_and_aspect_at(
                cells.wanted.select(*GRID_CELL).distinct(), dem, grids
            )
        slopes = terrain.select(*GRID_CELL, "slope", "aspect").distinct()
        samples = _with_incidence(
            _sample_with_look_direction(cells, grids, pixels).join(
                slopes, [*GRID_CELL], "left"
            )
        )
    else:
        samples = cells.pick_distinct(_select_bands(pixels, *_BANDS))
    formulas = _formulas(reference_angle)
    value_columns = (formulas[name].alias(name) for name in variables)
    return latest_per_day(
        samples.select(*SITE, "scene_id", "acquired_at", *value_columns), variables
    )


def _sample_with_look_direction(
    cells: CellPicker, grids: DataFrame, pixels: DataFrame
) -> DataFrame:
    """Return the target pixels with their scene's look direction. Block means and samples share one aggregation."""
    # Each lookup has at most as many rows as there are target cells.
    geometry = cells.lookup(
        _block_geometry(cells.wanted.select("scene_id", "grid_id").distinct(), grids)
    )
    flags = cells.lookup(
        cells.wanted.select(*PIXEL, lit(True).alias("is_wanted")).distinct()
    )
    samples_agg = collect_list(
        when(col("is_wanted"), struct("px", "py", *_BANDS))
    ).alias("picks")
    blocks = materialize(
        _block_means(
            _deduplicate_by_block(geometry, pixels, *_BANDS).join(
                flags, list(PIXEL), "left"
            ),
            samples_agg,
        )
    )
    sampled = cells.pick(blocks.select("scene_id", inline("picks")))
    return sampled.join(cells.lookup(_look_directions(blocks, geometry)), "scene_id")


class ChunkedRadarSampler:
    """Sample radar variables at the cells from ``site_cell_picker``, for scenes whose pixels arrive in chunks.

    A look direction depends on all pixels of its scene, so each chunk can change previously sampled values. Chunks
    are therefore reduced to per-block partial aggregates (*summaries*) that merge into those of the full scene. A
    summary keeps band values only for sampled pixels, plus the angle sum and the cells already counted.
    """

    SUMMARY = (
        "scene_id long, tile_x long, tile_y long, acquired_at timestamp_ntz, pixel_count long, angle_count long, "
        "angle_sum double, cells array<struct<px: long, py: long>>, "
        "picks array<struct<px: long, py: long, vv: double, vh: double, angle: double>>"
    )

    def __init__(
        self,
        cells: CellPicker,
        grids: DataFrame,
        dem: DataFrame,
        reference_angle: float = REFERENCE_ANGLE,
    ):
        self._cells = cells
        self._formulas = _formulas(reference_angle)
        self._geometry = lookup_table(
            _block_geometry(
                cells.wanted.select("scene_id", "grid_id").distinct(), grids
            )
        )
        self._times = cells.lookup(
            cells.wanted.select("scene_id", "acquired_at").distinct()
        )
        self._flags = cells.lookup(
            cells.wanted.select(*PIXEL, lit(True).alias("is_wanted")).distinct()
        )
        self._slopes = lookup_table(
            slope_and_aspect_at(cells.wanted.select(*GRID_CELL).distinct(), dem, grids)
        )

    def piece(self, pixels: DataFrame) -> DataFrame:
        """Materialize the deduplicated pixels of the sampled scenes, with their block keys and ``acquired_at``."""
        return materialize(
            _deduplicate_by_block(self._geometry, pixels, *_BANDS).join(
                self._times, "scene_id"
            )
        )

    def summarise(self, chunk: DataFrame, prior_summaries: DataFrame) -> DataFrame:
        """Aggregate ``chunk`` into block summaries, excluding pixels already counted in ``prior_summaries``."""
        affected = prior_summaries.join(
            lookup_table(chunk.select(*_BLOCK_KEYS).distinct()),
            _BLOCK_KEYS,
            "left_semi",
        )
        new_pixels = chunk.join(
            large_table(affected.select("scene_id", inline("cells"))),
            list(PIXEL),
            "left_anti",
        )
        return (
            new_pixels.join(self._flags, list(PIXEL), "left")
            .groupBy(*_BLOCK_KEYS, "acquired_at")
            .agg(
                count("*").alias("pixel_count"),
                count("angle").alias("angle_count"),
                F.sum("angle").alias("angle_sum"),
                collect_list(struct("px", "py")).alias("cells"),
                collect_list(when(col("is_wanted"), struct("px", "py", *_BANDS))).alias(
                    "picks"
                ),
            )
        )

    def samples(self, summaries: DataFrame) -> DataFrame:
        """Compute ``RADAR_VARIABLES`` per site and scene, with the scene ``pixel_count`` they are based on."""
        means = summaries.groupBy(*_BLOCK_KEYS).agg(
            try_divide(F.sum("angle_sum"), F.sum("angle_count")).alias("angle")
        )
        pixel_counts = summaries.groupBy("scene_id").agg(
            F.sum("pixel_count").alias("pixel_count")
        )
        scene_stats = self._cells.lookup(
            _look_directions(means, self._geometry).join(pixel_counts, "scene_id")
        )
        sampled = self._cells.pick(summaries.select("scene_id", inline("picks"))).join(
            scene_stats, "scene_id"
        )
        value_columns = (self._formulas[name].alias(name) for name in RADAR_VARIABLES)
        with_terrain = _with_incidence(
            sampled.join(self._slopes, list(GRID_CELL), "left")
        )
        return with_terrain.select(
            *SITE, "scene_id", "acquired_at", "pixel_count", *value_columns
        )


def layover_and_shadow(
    scenes: DataFrame, grids: DataFrame, pixels: DataFrame, dem: DataFrame
) -> DataFrame:
    """Flag layover and shadow for every distinct pixel using the legacy terrain mask.

    All flags are null if the angle or terrain is missing. The mask discards all but the steepest terrain, so no other
    operator applies it.
    """
    angle = col("angle")
    slope = col("slope")
    aspect = col("aspect")
    layover = backscatter.is_layover(angle, slope, aspect)
    shadow = backscatter.is_shadow(angle, slope)
    return (
        _distinct_pixels(scenes.select("scene_id", "grid_id"), pixels, "angle")
        .join(slope_and_aspect(dem, grids), list(GRID_CELL), "left")
        .select(
            *PIXEL,
            layover.alias("is_layover"),
            shadow.alias("is_shadow"),
            (~layover & ~shadow).alias("is_kept"),
        )
    )


def temporal_means(scenes: DataFrame, pixels: DataFrame) -> DataFrame:
    """Average backscatter over time per cell and orbit direction in linear power, then convert to decibels."""
    scene_passes = scenes.where(col("orbit_pass").isNotNull()).select(
        "scene_id", "grid_id", "orbit_pass"
    )
    samples = _distinct_pixels(
        scene_passes, pixels.where(is_finite("vv") | is_finite("vh")), "vv", "vh"
    )
    return samples.groupBy(*GRID_CELL, "orbit_pass").agg(
        *(count(band).alias(f"{band}_count") for band in ("vv", "vh")),
        *(
            to_decibels(avg(to_linear(col(band)))).alias(f"{band}_mean_db")
            for band in ("vv", "vh")
        ),
    )
