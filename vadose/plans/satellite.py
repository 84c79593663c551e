"""Queries that process optical, radar and elevation rasters and sample them at the soil-moisture sites."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from vadose.functions.spectral import OPTICAL_VARIABLES
from vadose.functions.values import explode_literals
from vadose.jobs import retrieval
from vadose.jobs.features import (
    export_samples,
    export_terrain,
    extract_features,
    sample_variables,
)
from vadose.operators import matchups, optical, radar, scenes, series, terrain, voids
from vadose.operators.sensors import soil_moisture
from vadose.operators.sites import distinct_sites, site_attributes
from vadose.schemas import NETWORK, SITE
from vadose.sources.tables import Tables
from vadose.storage import new_work_folder

# Matchups on or after this date are held out as the retrieval model's test set.
FIRST_TEST_DATE = datetime.date(2025, 3, 1)


def _get_moisture_sites(tables: Tables) -> DataFrame:
    return distinct_sites(soil_moisture(tables.sensors))


def _stations(tables: Tables) -> DataFrame:
    return site_attributes(soil_moisture(tables.sensors))


def _get_clear_scenes(tables: Tables) -> DataFrame:
    return scenes.clear_optical_scenes(scenes.filter_by_period(tables.scenes))


def raster_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raster schemas and count each scene's pixels, duplicates and usable cells before extraction."""
    tables = Tables(spark, folder)
    tables.check("scenes", "grids", "optical_pixels", "radar_pixels")
    return scenes.audit_scenes(
        tables.scenes, tables.grids, tables.optical_pixels, tables.radar_pixels
    )


def network_scene_search(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clear optical scenes that intersect each network's bounding box and identify the earliest."""
    tables = Tables(spark, folder)
    return scenes.scenes_per_network(
        soil_moisture(tables.sensors), _get_clear_scenes(tables)
    )


def scenes_near_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Join each site to all scenes whose footprint is within 250 m of it."""
    tables = Tables(spark, folder)
    return scenes.scenes_near(
        _get_moisture_sites(tables), scenes.filter_by_period(tables.scenes)
    )


def spectral_index_rasters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-pixel cloud mask and vegetation, water, burn and moisture-stress indices for clear scenes."""
    tables = Tables(spark, folder)
    return optical.index_rasters(_get_clear_scenes(tables), tables.optical_pixels)


def ndvi_monthly_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cloud-free monthly NDVI composite for each grid cell."""
    tables = Tables(spark, folder)
    return optical.monthly_ndvi_composites(
        _get_clear_scenes(tables), tables.optical_pixels
    )


def ndvi_buffer_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean NDVI in a 250 m buffer per site and scene, to assess how representative a single pixel is."""
    tables = Tables(spark, folder)
    return optical.ndvi_around_sites(
        _get_moisture_sites(tables),
        _get_clear_scenes(tables),
        tables.grids,
        tables.optical_pixels,
    )


def ndvi_daily_interpolation(
    spark: SparkSession, folder: str, longest_gap_days: int = 60
) -> DataFrame:
    """Interpolate each site's NDVI to daily values across gaps of up to ``longest_gap_days``."""
    tables = Tables(spark, folder)
    samples = sample_variables(_get_moisture_sites(tables), tables, ["NDVI"])
    return series.interpolate_daily(samples, SITE, longest_gap_days).withColumnRenamed(
        "value", "ndvi"
    )


def terrain_slope_aspect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute slope and aspect for each DEM cell."""
    tables = Tables(spark, folder)
    return terrain.slope_and_aspect(tables.dem, tables.grids)


def dem_void_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return elevations for DEM voids, filled from their boundaries inward."""
    return voids.fill_voids(Tables(spark, folder).dem)


def scene_look_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the look direction of each radar scene."""
    tables = Tables(spark, folder)
    return radar.look_directions(
        scenes.all_radar_scenes(tables.scenes), tables.grids, tables.radar_pixels
    )


def radar_terrain_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-pixel linear, terrain-flattened and angle-normalised backscatter for dual-polarised scenes."""
    tables = Tables(spark, folder)
    dual_polarised_scenes = scenes.dual_polarised_radar(tables.scenes)
    return radar.terrain_correction(
        dual_polarised_scenes, tables.grids, tables.radar_pixels, tables.dem
    )


def layover_shadow_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Flag layover and shadow in the descending 10 m radar scenes using the legacy terrain rule."""
    tables = Tables(spark, folder)
    descending_scenes = scenes.radar_for_orbit_pass(
        scenes.filter_by_period(tables.scenes)
    )
    return radar.layover_and_shadow(
        descending_scenes, tables.grids, tables.radar_pixels, tables.dem
    )


def radar_mean_decibels(spark: SparkSession, folder: str) -> DataFrame:
    """Average each cell's backscatter over time to reduce speckle."""
    tables = Tables(spark, folder)
    return radar.temporal_means(
        scenes.wide_swath_radar(scenes.filter_by_period(tables.scenes)),
        tables.radar_pixels,
    )


def feature_date_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each network's dates with a valid NDVI, VV or VH sample, which become its feature table columns."""
    tables = Tables(spark, folder)
    samples = sample_variables(
        _get_moisture_sites(tables), tables, ["NDVI", *radar.POLARISATIONS]
    )
    return series.date_axes(samples, [*NETWORK, "variable"])


def site_series_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's VV and VH backscatter as aligned arrays of dates and values."""
    tables = Tables(spark, folder)
    samples = sample_variables(_get_moisture_sites(tables), tables, radar.POLARISATIONS)
    site_variables = _get_moisture_sites(tables).withColumn(
        "variable", explode_literals(radar.POLARISATIONS)
    )
    return series.series_arrays(site_variables, samples, [*SITE, "variable"])


def optical_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return nine cloud-free bands and four indices for every site and date."""
    tables = Tables(spark, folder)
    return export_samples(
        _get_moisture_sites(tables),
        tables,
        new_work_folder(spark, "optical"),
        OPTICAL_VARIABLES,
    )


def radar_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return ten radar variables for every site and date."""
    tables = Tables(spark, folder)
    return export_samples(
        _get_moisture_sites(tables),
        tables,
        new_work_folder(spark, "radar"),
        radar.RADAR_VARIABLES,
    )


def terrain_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return slope and aspect at every site."""
    tables = Tables(spark, folder)
    return export_terrain(_stations(tables), tables, new_work_folder(spark, "terrain"))


def ndvi_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each network's NDVI table and return it in long format, with one row per site and sampled date."""
    tables = Tables(spark, folder)
    feature_tables = extract_features(
        _stations(tables), tables, new_work_folder(spark, "ndvi"), ["NDVI"]
    )
    return feature_tables.padded("NDVI").withColumnRenamed("value", "ndvi")


def satellite_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature tables for all 25 optical, radar and terrain variables and return their manifest."""
    tables = Tables(spark, folder)
    return (
        extract_features(_stations(tables), tables, new_work_folder(spark, "features"))
        .manifest()
        .drop("status")
    )


def ground_satellite_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Join each site's daily surface soil moisture to same-day backscatter and the most recent NDVI."""
    tables = Tables(spark, folder)
    return retrieval.with_recent_ndvi(retrieval.radar_matchups(tables), tables)


def radar_moisture_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between backscatter and surface soil moisture at each site."""
    return matchups.backscatter_correlations(
        retrieval.radar_matchups(Tables(spark, folder))
    )


def moisture_retrieval_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a retrieval model on matchups before ``FIRST_TEST_DATE`` and return its test set predictions."""
    examples = retrieval.training_examples(Tables(spark, folder))
    return retrieval.train_and_test(
        examples, FIRST_TEST_DATE, new_work_folder(spark, "retrieval")
    )


def moisture_map_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model on all station matchups, then predict a soil-moisture map for each radar scene."""
    tables = Tables(spark, folder)
    return retrieval.predict_moisture_maps(
        retrieval.train_model(tables, new_work_folder(spark, "retrieval")), tables
    )
