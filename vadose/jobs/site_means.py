"""Incrementally compute daily mean soil moisture per site from zip archives."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    try_divide,
    when,
)

from vadose.jobs.extraction import read_archive_daily_stats
from vadose.operators.balancing import lookup_table
from vadose.operators.sites import site_daily_means
from vadose.schemas import NETWORK, SITE
from vadose.sinks.stored import StoredTable
from vadose.sources.archives import archives_in_folder
from vadose.sources.sensor_files import MEMBER_KEY
from vadose.storage import materialize

log = logging.getLogger(__name__)

_SITE_SCHEMA = "continent string, network string, latitude double, longitude double"
_STATIONS_SCHEMA = f"{_SITE_SCHEMA}, station string, archive string, file_path string"
_DAILY_SCHEMA = f"{_STATIONS_SCHEMA}, date date, sm_mean double, sm_max double, sm_min double, sm_std double, sm_median double"
_SITE_DAYS_SCHEMA = (
    f"{_SITE_SCHEMA}, date date, sensor_count long, soil_moisture double"
)
_REBUILD_PREFIX = "rebuild"


def run_site_means(
    spark: SparkSession, data_root: str, output_folder: str, overwrite: bool = False
) -> DataFrame:
    """Update the ``SiteMeans`` tables in ``output_folder`` from the archives under ``data_root``."""
    return SiteMeans(spark, output_folder).run(
        archives_in_folder(spark, data_root), overwrite
    )


class SiteMeans:
    """Store for the ``daily`` (per sensor) and ``sites`` (per location) tables and the station list.

    Each run commits one load to each table in turn. After an interruption, the next run completes that load first.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.daily = StoredTable(spark, f"{root}/daily", _DAILY_SCHEMA)
        self.sites = StoredTable(
            spark, f"{root}/sites", _SITE_DAYS_SCHEMA, _merge_site_means
        )
        self._stations = StoredTable(
            spark, f"{root}/stations", _STATIONS_SCHEMA, _first_station_per_site
        )

    def station_list(self) -> DataFrame:
        """Return each site with the name of its first station, for use in satellite extraction."""
        return self._stations.read().drop(*MEMBER_KEY)

    def run(self, archives: DataFrame, overwrite: bool = False) -> DataFrame:
        """Ingest archives that have no stored rows yet, or rebuild from all archives if ``overwrite`` is set.

        Returns the ``status`` (created, updated, skipped or overwritten) and summary statistics of each stored network.
        """
        existing_networks = (
            self._stations.read()
            .select(*NETWORK, lit(True).alias("is_known"))
            .distinct()
        )
        resumed_networks = self._pass_on_load()
        if not (overwrite or self.daily.is_new()):
            ingested_archives = self.daily.read().select("archive").distinct()
            archives = archives.join(
                lookup_table(ingested_archives), "archive", "left_anti"
            )
        daily_stats = read_archive_daily_stats(archives).located()
        _commit_load(
            self.daily,
            daily_stats,
            f"{_REBUILD_PREFIX if overwrite else 'update'}-{uuid.uuid4().hex}",
        )
        changed_networks = (
            resumed_networks.union(self._pass_on_load())
            .distinct()
            .withColumn("is_changed", lit(True))
        )

        status = (
            when(col("is_known").isNull(), "created")
            .when(col("is_changed"), "updated")
            .otherwise("skipped")
        )
        network_stats = (
            self.sites.read()
            .groupBy(*NETWORK)
            .agg(
                count("*").alias("row_count"),
                count_distinct("latitude", "longitude").alias("site_count"),
                F.sum("sensor_count").alias("sensor_days"),
                F.sum("soil_moisture").alias("value_sum"),
            )
        )
        flagged = network_stats.join(existing_networks, list(NETWORK), "left").join(
            changed_networks, list(NETWORK), "left"
        )
        status = (lit("overwritten") if overwrite else status).alias("status")
        report = materialize(
            flagged.select(*NETWORK, status, *network_stats.drop(*NETWORK).columns)
        )
        for row in report.toLocalIterator():
            log.info(
                "Site means of %s/%s: %s, %d rows.",
                row.continent,
                row.network,
                row.status,
                row.row_count,
            )
        return report

    def compact(self) -> None:
        """Compact the site table and the station list to avoid merging on read."""
        self.sites.compact()
        self._stations.compact()

    def _pass_on_load(self) -> DataFrame:
        """Propagate the pending daily load, if any, to the downstream tables and return the affected networks."""
        load_id = next(
            (
                load_id
                for load_id in self.daily.loads()
                if not self._stations.has(load_id)
            ),
            None,
        )
        if load_id is None:
            return self.daily.read().select(*NETWORK).limit(0)
        daily_stats = self.daily.read_load(load_id)
        _commit_load(self.sites, site_daily_means(daily_stats), load_id)
        _commit_load(
            self._stations,
            _first_station_per_site(
                daily_stats.select(*SITE, *MEMBER_KEY, "station").distinct()
            ),
            load_id,
        )
        return daily_stats.select(*NETWORK)


def _commit_load(table: StoredTable, df: DataFrame, load_id: str) -> None:
    if load_id.startswith(_REBUILD_PREFIX) and not table.has(load_id):
        table.rewrite(df, load_id)
    else:
        table.append(df, load_id)


def _merge_site_means(site_days: DataFrame) -> DataFrame:
    sensor_count = col("sensor_count")
    weighted_mean = try_divide(
        F.sum(sensor_count * col("soil_moisture")), F.sum(sensor_count)
    )
    return site_days.groupBy(*SITE, "date").agg(
        F.sum(sensor_count).alias("sensor_count"), weighted_mean.alias("soil_moisture")
    )


def _first_station_per_site(sensors: DataFrame) -> DataFrame:
    return (
        sensors.groupBy(*SITE)
        .agg(F.min(struct(*MEMBER_KEY, "station")).alias("first"))
        .select(*SITE, "first.*")
    )
