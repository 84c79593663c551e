"""Match in-situ and satellite time series, train a retrieval model and predict soil-moisture maps."""

import datetime
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from vadose.functions.geometry import cell_latitude, cell_longitude
from vadose.functions.values import finite_or_null
from vadose.jobs.features import sample_variables
from vadose.models.retrieval import RetrievalModel, prediction_errors
from vadose.operators.balancing import balanced_distinct, lookup_table
from vadose.operators.matchups import surface_moisture, with_same_day_samples
from vadose.operators.optical import ndvi_pixels
from vadose.operators.radar import PLAIN_VARIABLES, POLARISATIONS
from vadose.operators.scenes import acquisition_date, clear_optical_scenes
from vadose.operators.sensors import soil_moisture
from vadose.operators.series import join_most_recent
from vadose.operators.sites import distinct_sites
from vadose.operators.terrain import slope_and_aspect
from vadose.schemas import GRID_CELL, PIXEL, SITE
from vadose.sources.tables import Tables
from vadose.storage import materialize, qualify_path, write_text

log = logging.getLogger(__name__)

# Maximum NDVI age in days. Older values no longer represent the current vegetation.
NDVI_AGE_DAYS = 10
# Slope in degrees above which backscatter depends more on the terrain than on the soil.
STEEP_SLOPE = 15.0


def radar_matchups(
    tables: Tables, variables: Sequence[str] = POLARISATIONS
) -> DataFrame:
    """Join each site's daily surface ``soil_moisture`` to same-day radar variables, where available."""
    sensors = soil_moisture(tables.sensors)
    in_situ = surface_moisture(sensors, tables.observations)
    return with_same_day_samples(
        in_situ, sample_variables(distinct_sites(sensors), tables, variables), variables
    )


def with_recent_ndvi(site_days: DataFrame, tables: Tables) -> DataFrame:
    """Add each site's latest ``ndvi`` and ``ndvi_date`` with an as-of join, so future imagery is never used."""
    ndvi_samples = sample_variables(
        distinct_sites(soil_moisture(tables.sensors)), tables, ["NDVI"]
    )
    return join_most_recent(site_days, ndvi_samples, SITE, "ndvi", NDVI_AGE_DAYS)


def training_examples(tables: Tables) -> DataFrame:
    """Return the matchups that have both polarisations, with all columns required by the model."""
    matchups = radar_matchups(tables, PLAIN_VARIABLES).where(
        col("vv").isNotNull() & col("vh").isNotNull()
    )
    return with_recent_ndvi(matchups, tables)


def train_and_test(
    examples: DataFrame, first_test_date: datetime.date, folder: str
) -> DataFrame:
    """Train on examples before ``first_test_date`` and return ``observed`` and ``predicted`` for the test set.

    Writes ``model.json`` and ``test_errors.json`` to ``folder``. Returns no rows if the training set is empty.
    """
    spark = examples.sparkSession
    is_test = col("date") >= first_test_date
    examples = materialize(examples)
    observed_columns = [*SITE, "date", col("soil_moisture").alias("observed")]
    model = RetrievalModel.fit(examples.where(~is_test))
    if model is None:
        log.warning("There is no matchup before %s to train on.", first_test_date)
        return examples.select(
            *observed_columns, lit(None).cast("double").alias("predicted")
        ).where(lit(False))
    model.save(spark, f"{folder}/model.json")
    predictions = examples.where(is_test).select(
        *observed_columns, model.prediction().alias("predicted")
    )
    error_metrics = prediction_errors(predictions).first().asDict()
    write_text(
        f"{qualify_path(spark, folder)}/test_errors.json", json.dumps(error_metrics)
    )
    log.info(
        "Saved the retrieval model in %s. Its test errors: %s", folder, error_metrics
    )
    return predictions


def train_model(tables: Tables, folder: str) -> str | None:
    """Fit a model to all matchups, save it in ``folder`` and return its path, or None if there are no matchups."""
    model = RetrievalModel.fit(training_examples(tables))
    model_path = f"{folder}/model.json"
    if model is None:
        log.warning("There is no matchup to train on.")
        return None
    model.save(tables.spark, model_path)
    return model_path


def predict_moisture_maps(model_path: str | None, imagery: Tables) -> DataFrame:
    """Predict geolocated ``soil_moisture`` for every distinct pixel of every radar scene using a saved model.

    ``basis`` gives the bands used (``vv_and_vh`` or ``vv_only``) or the reason for a null prediction (``no_vv`` or
    ``no_model``). Each pixel uses the most recent NDVI of its grid cell. ``terrain`` is ``gentle``, ``steep`` (the
    prediction is unreliable) or ``unknown``. ``instrument_mode`` is included because models are trained only on IW.
    """
    model = RetrievalModel.load(imagery.spark, model_path) if model_path else None
    scene_columns = ["scene_id", "grid_id", "acquired_at", acquisition_date()]
    daily_ndvi = (
        ndvi_pixels(imagery.optical_pixels)
        .join(clear_optical_scenes(imagery.scenes).select(*scene_columns), "scene_id")
        .groupBy(*GRID_CELL, "date")
        .agg(F.max(struct("acquired_at", "scene_id", "ndvi"))["ndvi"].alias("value"))
    )
    bands = imagery.radar_pixels.withColumns(
        {band: finite_or_null(band) for band in ("vv", "vh", "angle")}
    )
    scene_metadata = lookup_table(
        imagery.scenes.select(*scene_columns, "instrument_mode")
    )
    pixels = balanced_distinct(bands).join(scene_metadata, "scene_id", "left")
    basis = (
        when(col("vv").isNull(), "no_vv")
        .when(col("vh").isNull(), "vv_only")
        .otherwise("vv_and_vh")
    )
    slope = col("slope")
    terrain = (
        when(slope > STEEP_SLOPE, "steep")
        .when(slope.isNotNull(), "gentle")
        .otherwise("unknown")
    )
    return (
        join_most_recent(pixels, daily_ndvi, GRID_CELL, "ndvi", NDVI_AGE_DAYS)
        .join(slope_and_aspect(imagery.dem, imagery.grids), list(GRID_CELL), "left")
        .join(imagery.grids, "grid_id", "left")
        .select(
            *PIXEL,
            "date",
            cell_latitude().alias("latitude"),
            cell_longitude().alias("longitude"),
            "instrument_mode",
            "ndvi",
            terrain.alias("terrain"),
            (basis if model else lit("no_model")).alias("basis"),
            (model.prediction() if model else lit(None).cast("double")).alias(
                "soil_moisture"
            ),
        )
    )
