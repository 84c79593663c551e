"""Incrementally update each site's optical and radar time series from pixel streams."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trunc
from pyspark.sql.streaming import StreamingQuery

from vadose.functions.backscatter import REFERENCE_ANGLE
from vadose.functions.spectral import OPTICAL_VARIABLES, optical_variable
from vadose.functions.statistics import check_names
from vadose.operators.balancing import lookup_table_or_none
from vadose.operators.radar import RADAR_VARIABLES, ChunkedRadarSampler
from vadose.operators.sampling import (
    CellPicker,
    site_cell_picker,
    covering_scenes,
    latest_per_day,
)
from vadose.operators.scenes import acquisition_date
from vadose.schemas import PIXEL, SITE
from vadose.sinks.stored import StoredTable
from vadose.streaming.runner import start_stream

_SAMPLE_KEY = [*SITE, "variable", "date"]


class SiteSamples:
    """One value per site, optical variable and date, from the day's latest scene, regardless of pixel arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        variables: Iterable[str] = OPTICAL_VARIABLES,
    ):
        self.variables = list(
            check_names(variables, OPTICAL_VARIABLES, "optical variable")
        )
        schema = (
            "continent string, network string, latitude double, longitude double, variable string, date date, "
            "value double, scene_id long, acquired_at timestamp_ntz"
        )
        self.table = StoredTable(spark, root, schema, _get_latest_samples)

    def follow(
        self,
        pixels: DataFrame,
        sites: DataFrame,
        scenes: DataFrame,
        grids: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Upsert samples from a pixel stream. Target cells are computed once from the static sites and scenes."""
        site_scenes = covering_scenes(sites, scenes, grids)
        cell_picker = CellPicker(
            site_scenes.select(*SITE, *PIXEL, "acquired_at", acquisition_date())
        )

        def upsert_samples(batch: DataFrame, load_id: str) -> None:
            id_cols = [*SITE, "date", "scene_id", "acquired_at"]
            samples = cell_picker.pick_distinct(batch).unpivot(
                id_cols, self.variables, "variable", "value"
            )
            self.table.append(
                _get_latest_samples(samples.where(col("value").isNotNull())), load_id
            )

        pixel_values = pixels.select(
            *PIXEL, *(optical_variable(name).alias(name) for name in self.variables)
        )
        return start_stream(pixel_values, upsert_samples, self.table.root, interval)

    def read(self) -> DataFrame:
        """Return the stored optical time series."""
        return self.table.read().drop("acquired_at")


def _get_latest_samples(samples: DataFrame) -> DataFrame:
    latest = samples.groupBy(*_SAMPLE_KEY).agg(
        F.max(struct("acquired_at", "scene_id", "value")).alias("latest")
    )
    return latest.select(*_SAMPLE_KEY, "latest.*")


class RadarSamples:
    """One value per site, radar variable and date, always matching a batch run over the pixels received so far.

    ``blocks`` stores per-batch summaries and ``samples`` stores the values per site and scene. Each micro-batch
    recomputes the scenes with new pixels, reading only the summaries for their quarters. Duplicate pixels are ignored,
    both within and across batches. Sites, scenes and terrain must not change for a given ``root``.
    """

    def __init__(
        self, spark: SparkSession, root: str, reference_angle: float = REFERENCE_ANGLE
    ):
        schema = (
            "continent string, network string, latitude double, longitude double, scene_id long, "
            f"acquired_at timestamp_ntz, pixel_count long, {', '.join(f'{name} double' for name in RADAR_VARIABLES)}"
        )
        self.blocks = StoredTable(
            spark,
            f"{root}/blocks",
            ChunkedRadarSampler.SUMMARY,
            period=_acquisition_quarter(),
        )
        self.samples = StoredTable(
            spark, f"{root}/samples", schema, _get_samples_with_most_pixels
        )
        self._reference_angle = reference_angle

    def follow(
        self,
        pixels: DataFrame,
        sites: DataFrame,
        scenes: DataFrame,
        grids: DataFrame,
        dem: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Upsert samples from a pixel stream. Target cells and their terrain are computed once."""
        sampler = ChunkedRadarSampler(
            site_cell_picker(sites, scenes, grids), grids, dem, self._reference_angle
        )

        def upsert_samples(batch: DataFrame, load_id: str) -> None:
            chunk = sampler.piece(batch)
            period_filter = col("period").isin(
                [
                    row[0]
                    for row in chunk.select(_acquisition_quarter()).distinct().collect()
                ]
            )
            self.blocks.append(
                sampler.summarise(
                    chunk, self.blocks.read_uncombined().where(period_filter)
                ),
                load_id,
            )
            # Read changed scenes from the stored load, so a batch that failed between the two writes can resume.
            changed_ids = lookup_table_or_none(
                self.blocks.read_load(load_id).select("scene_id").distinct()
            )
            if changed_ids is not None:
                summaries = (
                    self.blocks.read_uncombined()
                    .where(period_filter)
                    .join(changed_ids, "scene_id", "left_semi")
                )
                self.samples.append(sampler.samples(summaries), load_id)

        return start_stream(pixels, upsert_samples, self.samples.root, interval)

    def read(self, variables: Iterable[str] = RADAR_VARIABLES) -> DataFrame:
        """Return the stored radar time series, using each day's latest scene with a non-null value."""
        return latest_per_day(
            self.samples.read(),
            check_names(variables, RADAR_VARIABLES, "radar variable"),
        )


def _acquisition_quarter() -> Column:
    return trunc(col("acquired_at").cast("date"), "quarter").cast("string")


def _get_samples_with_most_pixels(samples: DataFrame) -> DataFrame:
    """Return the sample with the highest pixel count for each site and scene."""
    keys = [*SITE, "scene_id", "acquired_at"]
    best_sample = F.max(struct("pixel_count", *RADAR_VARIABLES)).alias("best")
    return samples.groupBy(*keys).agg(best_sample).select(*keys, "best.*")
