"""Queries that incrementally update stored tables from batch deliveries or a stream and return the final table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vadose.functions.spectral import OPTICAL_VARIABLES
from vadose.functions.statistics import STATISTICS
from vadose.jobs.ingest import ReadingStore
from vadose.jobs.refresh import (
    CurrentReadings,
    RunningDailyStatistics,
    RunningDailyValues,
    split_deliveries,
)
from vadose.operators.scenes import (
    filter_by_period,
    clear_optical_scenes,
    dual_polarised_radar,
)
from vadose.operators.sensors import soil_moisture
from vadose.operators.sites import distinct_sites
from vadose.sources.archives import archives_in_table
from vadose.sources.tables import Tables
from vadose.storage import new_work_folder
from vadose.streaming.archives import ingest_archives
from vadose.streaming.pixels import RadarSamples, SiteSamples
from vadose.streaming.readings import (
    LatestReadings,
    ReportingSessions,
    ScreenedReadings,
    follow_daily_statistics,
)


def observation_upsert(
    spark: SparkSession, folder: str, cutoff: str = "2025-02-01"
) -> DataFrame:
    """Load deliveries before ``cutoff``, upsert the later ones, and return one reading per sensor and timestamp."""
    initial_batch, incremental_batch = split_deliveries(
        Tables(spark, folder).observations, cutoff
    )
    store = CurrentReadings(spark, new_work_folder(spark, "current-readings"))
    store.merge(initial_batch, f"before {cutoff}")
    store.merge(incremental_batch, f"from {cutoff}")
    return store.read()


def daily_incremental_refresh(
    spark: SparkSession, folder: str, cutoff: str = "2025-03-01"
) -> DataFrame:
    """Store daily means as of ``cutoff``, refresh them with later deliveries, and flag the days that changed."""
    store = RunningDailyStatistics(spark, new_work_folder(spark, "daily"))
    initial_batch, incremental_batch = split_deliveries(
        soil_moisture(Tables(spark, folder).observations), cutoff
    )
    store.add(initial_batch, "first")
    store.add(incremental_batch, "later")
    return store.read_changes("later").select(
        "sensor_key", "date", "reading_count", "sm_mean", "refresh_action"
    )


def stream_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archives as a stream and return the ingest ledger."""
    store = ReadingStore(spark, new_work_folder(spark, "readings"))
    ingest_archives(
        archives_in_table(Tables(spark, folder).stream("archives")), store
    ).awaitTermination()
    return store.ledger()


def stream_daily_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily soil-moisture statistics per sensor from the stream, accepting arbitrarily late readings."""
    store = RunningDailyStatistics(spark, new_work_folder(spark, "daily"))
    follow_daily_statistics(
        Tables(spark, folder).stream("observations"), store
    ).awaitTermination()
    return store.read().drop("sm_sum")


def stream_daily_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain all six daily statistics from the stream, including the exact median. Results match a full rebuild."""
    store = RunningDailyValues(spark, new_work_folder(spark, "daily"))
    follow_daily_statistics(
        Tables(spark, folder).stream("observations"), store
    ).awaitTermination()
    return store.read().select(
        "sensor_key", "date", "reading_count", *(f"sm_{name}" for name in STATISTICS)
    )


def stream_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest valid soil-moisture reading per sensor from the stream."""
    tables = Tables(spark, folder)
    store = LatestReadings(spark, new_work_folder(spark, "latest"))
    store.follow(tables.stream("observations"), tables.sensors).awaitTermination()
    return store.read()


def stream_reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each sensor's readings, treating gaps longer than 36 hours as outages between sessions."""
    store = ReportingSessions(spark, new_work_folder(spark, "sessions"))
    store.follow(Tables(spark, folder).stream("observations")).awaitTermination()
    return store.read()


def stream_late_and_repeated(spark: SparkSession, folder: str) -> DataFrame:
    """Drop duplicates and rows more than a week late from the stream, and count them per network and day."""
    store = ScreenedReadings(spark, new_work_folder(spark, "screened"))
    store.follow(Tables(spark, folder).stream("observations")).awaitTermination()
    return store.counts()


def stream_ndvi_at_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each site's NDVI time series from a stream of optical pixels."""
    return (
        stream_optical_features(spark, folder, ["NDVI"])
        .drop("variable")
        .withColumnRenamed("value", "ndvi")
    )


def stream_optical_features(
    spark: SparkSession, folder: str, variables: Iterable[str] = OPTICAL_VARIABLES
) -> DataFrame:
    """Maintain band values and spectral indices per site and date from a stream of optical pixels."""
    tables = Tables(spark, folder)
    store = SiteSamples(spark, new_work_folder(spark, "optical"), variables)
    sites = distinct_sites(soil_moisture(tables.sensors))
    scenes = clear_optical_scenes(filter_by_period(tables.scenes))
    store.follow(
        tables.stream("optical_pixels"), sites, scenes, tables.grids
    ).awaitTermination()
    return store.read()


def stream_radar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the ten radar variables per site and date, updating them as each scene's pixels arrive."""
    tables = Tables(spark, folder)
    store = RadarSamples(spark, new_work_folder(spark, "radar"))
    sites = distinct_sites(soil_moisture(tables.sensors))
    scenes = dual_polarised_radar(filter_by_period(tables.scenes))
    store.follow(
        tables.stream("radar_pixels"), sites, scenes, tables.grids, tables.dem
    ).awaitTermination()
    return store.read()
