"""Queries over downloaded zip archives and the extraction run log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vadose.functions.values import utc_time
from vadose.jobs.catalog import report_unreadable
from vadose.jobs.extraction import RUN_LOG, extract_daily_tables
from vadose.jobs.ingest import ReadingStore, build_register
from vadose.jobs.input_tables import build_input_tables
from vadose.jobs.onboarding import OnboardingStore
from vadose.jobs.site_means import SiteMeans
from vadose.operators import ledger
from vadose.operators.quality import quality_report
from vadose.operators.sensors import soil_moisture
from vadose.sources.archives import archives_in_table, build_inventory, scan_members
from vadose.sources.tables import Tables
from vadose.storage import new_work_folder


def _read_archives(spark: SparkSession, folder: str) -> DataFrame:
    return archives_in_table(Tables(spark, folder).archives)


def _load_reading_store(spark: SparkSession, folder: str) -> ReadingStore:
    store = ReadingStore(spark, new_work_folder(spark, "readings"))
    store.load(_read_archives(spark, folder))
    return store


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each archive is readable and summarise its contents."""
    return build_inventory(_read_archives(spark, folder))


def archive_member_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 lines of each candidate sensor file, used as input to the catalog."""
    members = report_unreadable(scan_members(_read_archives(spark, folder)))
    return members.select(
        "archive",
        "file_path",
        "member_index",
        col("error").isNull().alias("is_readable"),
        "lines",
    )


def archive_readings_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, store and return all readings in the archives, quarantining invalid lines, members and archives."""
    return _load_reading_store(spark, folder).readings()


def archive_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantine records with reasons: malformed lines and headers, and corrupt members and archives."""
    return _load_reading_store(spark, folder).quarantine()


def archive_sensor_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sensor register from the archives' file headers and station soil, climate and land cover data."""
    return build_register(
        _read_archives(spark, folder), new_work_folder(spark, "register")
    )


def archive_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage and value ranges per network to assess the downloads before loading them."""
    input_tables = build_input_tables(
        _read_archives(spark, folder), new_work_folder(spark, "tables")
    )
    return quality_report(
        soil_moisture(input_tables.sensors), input_tables.observations
    )


def daily_extraction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write wide daily tables for all archives and return the five statistics per sensor file and day."""
    return extract_daily_tables(
        _read_archives(spark, folder), new_work_folder(spark, "extraction")
    ).days.located()


def daily_extraction_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the extraction from a copy of the run log, and return the status of each network and statistic."""
    root = new_work_folder(spark, "extraction")
    Tables(spark, folder).run_log.write.parquet(f"{root}/{RUN_LOG}")
    return extract_daily_tables(
        _read_archives(spark, folder), root, finished_by="log"
    ).statuses.drop("message")


def archives_to_site_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily mean soil moisture per location directly from the archives."""
    site_means = SiteMeans(spark, new_work_folder(spark, "site-means"))
    site_means.run(_read_archives(spark, folder))
    return site_means.sites.read()


def site_means_refresh_job(
    spark: SparkSession, folder: str, cutoff: str = "2025-05-15"
) -> DataFrame:
    """Run and report three loads of the site means: initial (archives before ``cutoff``), incremental and overwrite."""
    files = Tables(spark, folder).archives
    site_means = SiteMeans(spark, new_work_folder(spark, "site-means"))
    runs = [
        (files.where(col("modified_at") < utc_time(cutoff)), False),
        (files, False),
        (files, True),
    ]
    reports = [
        site_means.run(archives_in_table(run_files), overwrite).select(
            lit(run_no).alias("run_no"), "*"
        )
        for run_no, (run_files, overwrite) in enumerate(runs, 1)
    ]
    return reduce(DataFrame.union, reports)


def download_onboarding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the downloads into copies of the register and readings, and summarise each affected sensor."""
    tables = Tables(spark, folder)
    store = OnboardingStore(spark, new_work_folder(spark, "holdings"))
    store.start_from(tables.sensors, tables.observations)
    store.onboard(_read_archives(spark, folder))
    return store.summary()


def pending_work(
    spark: SparkSession, folder: str, overwrite: bool = False
) -> DataFrame:
    """List the daily tables that have not yet been produced for the registered networks."""
    tables = Tables(spark, folder)
    return ledger.pending_work(
        ledger.work_items(tables.sensors), tables.run_log, overwrite
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's successful, skipped and failed outputs, per archive and in total."""
    return ledger.run_summary(Tables(spark, folder).run_log)
