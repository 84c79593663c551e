"""Extract downloaded zip archives into one wide daily table per continent, statistic and network.

The first run computes all statistics in a single pass over the archives. Later runs skip unpacking completed
networks. All network-level metadata, including calendar bounds and run log entries, comes from one small table.
"""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    floor,
    inline,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vadose.functions.statistics import TABLE_STATISTICS, check_names, check_statistics
from vadose.functions.values import MOISTURE_RANGE, utc_time
from vadose.jobs.daily_tables import with_table_outputs, write_daily_tables
from vadose.operators.balancing import (
    large_table,
    lookup_table,
    lookup_table_or_none,
    repartition_if_small,
    materialize_and_check_broadcast,
)
from vadose.operators.calendars import pad_to_calendar
from vadose.operators.daily import daily_statistics
from vadose.operators.ledger import (
    FAILED,
    SKIPPED,
    STATUSES,
    SUCCESS,
    WORK_ITEM,
    finished_items,
)
from vadose.schemas import NETWORK, TABLES
from vadose.session import run_concurrently
from vadose.sinks.files import (
    Receipts,
    existing_outputs,
    filter_pending_outputs,
    with_exists_flag,
)
from vadose.sinks.formats import FileFormat, get_file_format
from vadose.sources.archives import (
    archives_in_folder,
    list_members,
    network_folder,
    read_members,
)
from vadose.sources.sensor_files import (
    ATTRIBUTE_FILE_PATTERN,
    MEMBER_KEY,
    MOISTURE_FILE_PATTERN,
    NOT_PARSED,
    SENSOR_FILE_PATTERN,
    parse_headers,
    parse_lines,
    parse_station_attributes,
    with_station_attributes,
)
from vadose.storage import (
    exists,
    list_names,
    materialize,
    qualify_path,
    read_parquet,
    write_text,
)

log = logging.getLogger(__name__)

RUN_LOG = "run_log.parquet"
# Ways to detect a completed output: its file exists, or the run log records a success.
COMPLETION_SOURCES = ("files", "log")

# Chunk size. A chunk (the ``stretch`` column) holds one network's files within this many consecutive archive members.
_STRETCH_MEMBERS = 512
_MEMBER_CHUNK_KEYS = [*NETWORK, "archive", "stretch"]


@dataclass(frozen=True)
class ArchiveDailyStats:
    """Materialized archive contents, with one row per sensor file, attribute file block or unreadable archive.

    Valid soil-moisture files have a null ``problem``, the header in ``line``, and daily statistics in ``series``.
    """

    members: DataFrame

    @property
    def sensors(self) -> DataFrame:
        """Valid soil-moisture files with their parsed header fields and ``series``."""
        valid_members = self.members.where(col("problem").isNull())
        return parse_headers(
            valid_members.drop("problem", "line_no").withColumnRenamed("line", "header")
        )

    @property
    def attribute_blocks(self) -> DataFrame:
        """Raw text blocks from the station attribute files."""
        text = when(col("problem") == NOT_PARSED, col("line")).alias("text")
        attribute_rows = self.members.where(~col("file_path").endswith(".stm"))
        return attribute_rows.select(
            *MEMBER_KEY, col("line_no").alias("first_line"), text
        )

    def located(self) -> DataFrame:
        """Return daily statistics with each sensor's archive, file, station and coordinates."""
        location_cols = [*NETWORK, "station", "latitude", "longitude"]
        daily_stats = self.sensors.select(*MEMBER_KEY, *location_cols, inline("series"))
        return daily_stats.select(
            *MEMBER_KEY,
            "date",
            *location_cols,
            *(name for name in daily_stats.columns if name.startswith("sm_")),
        )


@dataclass(frozen=True)
class Extraction:
    """Result of an extraction run: daily statistics, status per network and statistic, and counts by status."""

    days: ArchiveDailyStats
    statuses: DataFrame
    totals: dict[str, int]


def read_archive_daily_stats(
    archives: DataFrame,
    statistics: Iterable[str] = TABLE_STATISTICS,
    valid_range: tuple[float, float] | None = MOISTURE_RANGE,
) -> ArchiveDailyStats:
    """Aggregate valid soil-moisture files to daily statistics and collect member metadata in a single pass."""
    lines = parse_lines(
        repartition_if_small(
            read_members(
                archives,
                f"{MOISTURE_FILE_PATTERN}|{ATTRIBUTE_FILE_PATTERN}",
                listed=SENSOR_FILE_PATTERN,
            )
        )
    )
    # Metadata rows (headers, attribute files and other member names) pass through the aggregation as separate
    # groups, so readings only need a single numeric grouping key.
    is_metadata = coalesce(col("problem") != "bad_line", col("line_no") == 1)
    keyed_lines = lines.select(
        xxhash64("archive", "member_index").alias("member"),
        when(
            is_metadata,
            struct(
                *MEMBER_KEY, "member_index", "continent", "problem", "line_no", "line"
            ),
        ).alias("note"),
        when(col("value").isNotNull(), col("ts")).alias("ts"),
        "value",
    )
    daily_stats = daily_statistics(
        keyed_lines, statistics, keys=["member", "note"], valid_range=valid_range
    )
    daily_struct = when(
        col("date").isNotNull(),
        struct(*daily_stats.drop("member", "note", "reading_count").columns),
    )
    members = daily_stats.groupBy("member", coalesce("note.line_no", lit(1))).agg(
        any_value("note", True).alias("note"),
        sort_array(collect_list(daily_struct)).alias("series"),
    )
    return ArchiveDailyStats(materialize(members.select("note.*", "series")))


def run_extraction(
    spark: SparkSession,
    data_root: str,
    format_name: str = "csv",
    overwrite: bool = False,
    statistics: Iterable[str] = TABLE_STATISTICS,
    finished_by: str = "files",
) -> Extraction:
    """Extract all archives under ``data_root`` to ``<data_root>/<continent>/extracted_data/<statistic>/<network>``."""
    archives = archives_in_folder(spark, data_root)
    return extract_daily_tables(
        archives, data_root, format_name, overwrite, statistics, finished_by
    )


def extract_daily_tables(
    archives: DataFrame,
    output_root: str,
    format_name: str = "csv",
    overwrite: bool = False,
    statistics: Iterable[str] = TABLE_STATISTICS,
    finished_by: str = "files",
) -> Extraction:
    """Write pending daily tables, or all tables if ``overwrite`` is set, and log the status of each.

    A network is a top-level folder of sensor files. A network that spans several archives of one continent is merged
    into one table. Unreadable archives, networks without soil-moisture data and write errors are logged as failures
    without aborting the run. The log is written last, so a logged success guarantees a complete output.
    """
    statistics, file_format = check_statistics(statistics), get_file_format(format_name)
    check_names([finished_by], COMPLETION_SOURCES, "evidence of finished outputs")
    root = qualify_path(archives.sparkSession, output_root)

    # List archive contents up front only when that could avoid unpacking completed networks.
    archive_listing = completed_outputs = None
    if not overwrite and _has_completion_records(root, finished_by):
        archive_listing = materialize(
            list_members(archives)
            .select("archive", "continent", _network(), "error")
            .distinct()
        )
        completed_outputs = _find_completed_outputs(
            archive_listing, statistics, root, file_format, finished_by
        )
        archives = _filter_archives_by_network(
            archives,
            filter_pending_outputs(
                with_table_outputs(_drop_null_networks(archive_listing), statistics),
                completed_outputs,
            ),
        )
    daily_stats = read_archive_daily_stats(archives, statistics)

    (chunks, can_broadcast), attributes = run_concurrently(
        archives.sparkSession,
        lambda: materialize_and_check_broadcast(
            _stretches(daily_stats, archive_listing)
        ),
        lambda: parse_station_attributes(daily_stats.attribute_blocks),
    )
    sensors = (
        with_station_attributes(daily_stats.sensors, attributes)
        .withColumns(
            {
                "network": network_folder(),
                "stretch": _member_chunk_id(),
                "sensor_name": col("instrument"),
            }
        )
        .join(
            broadcast(chunks) if can_broadcast else large_table(chunks),
            _MEMBER_CHUNK_KEYS,
        )
        .withColumn(
            "sensor_id",
            col("sensors_before") + array_position("usable", col("member_index")) - 1,
        )
    )
    series = pad_to_calendar(sensors, *(f"sm_{name}" for name in statistics))
    write_results = write_daily_tables(
        series, statistics, root, format_name, completed_outputs
    )

    statuses = _with_status(
        with_table_outputs(_drop_null_networks(chunks), statistics),
        completed_outputs,
        write_results,
    )
    totals = _record_run(
        root, statuses.where("opens_archive"), chunks.where(col("error").isNotNull())
    )
    network_statuses = statuses.where("opens_network").select(
        *WORK_ITEM, "status", "sensor_count", "message"
    )
    return Extraction(daily_stats, network_statuses, totals)


def read_run_log(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the run log under ``output_root``, returning an empty DataFrame if there are no runs yet."""
    log_path = f"{qualify_path(spark, output_root)}/{RUN_LOG}"
    return read_parquet(spark, TABLES["run_log"], filter(list_names, [log_path]))


def _network() -> Column:
    return when(col("file_path").endswith(".stm"), network_folder()).alias("network")


def _drop_null_networks(df: DataFrame) -> DataFrame:
    return df.where(col("network").isNotNull())


def _member_chunk_id() -> Column:
    return floor(col("member_index") / _STRETCH_MEMBERS).alias("stretch")


def _has_completion_records(root: str, completion_source: str) -> bool:
    """Check whether a previous run left a run log or output folders, depending on ``completion_source``."""
    if completion_source == "log":
        return exists(f"{root}/{RUN_LOG}")
    return any(
        exists(f"{root}/{name}/extracted_data")
        for name in list_names(root)
        if not name.endswith(".zip")
    )


def _find_completed_outputs(
    archive_listing: DataFrame,
    statistics: Sequence[str],
    root: str,
    file_format: FileFormat,
    completion_source: str,
) -> DataFrame | None:
    """Return the outputs already completed before this run starts writing, or ``None`` if there are none."""
    outputs = with_table_outputs(
        _drop_null_networks(archive_listing).select(*NETWORK).distinct(), statistics
    )
    if completion_source == "files":
        return existing_outputs(outputs, root, file_format)
    completed_items = finished_items(read_run_log(archive_listing.sparkSession, root))
    return lookup_table_or_none(
        outputs.join(completed_items, list(WORK_ITEM), "left_semi").select("output")
    )


def _filter_archives_by_network(
    archives: DataFrame, requested_networks: DataFrame
) -> DataFrame:
    """Filter to archives containing a requested ``network`` and add the list of ``networks`` to unpack from each."""
    networks = requested_networks.groupBy("archive").agg(
        collect_set("network").alias("networks")
    )
    return archives.join(lookup_table(networks), "archive")


def _stretches(
    daily_stats: ArchiveDailyStats, archive_listing: DataFrame | None
) -> DataFrame:
    """Return one row per chunk with its ``usable`` members, sensor ID offset, network size and calendar bounds.

    The offsets allow sensor IDs to be assigned without moving all of a network's sensors into one task. Unreadable
    archives and networks that appear only in ``archive_listing`` get an empty chunk.
    """
    files = daily_stats.members.select(
        "archive",
        "continent",
        _network(),
        when(col("file_path").isNull(), col("line")).alias("error"),
        _member_chunk_id(),
        when(col("problem").isNull(), col("member_index")).alias("usable"),
        array_min("series.date").alias("first"),
        array_max("series.date").alias("last"),
    )
    if archive_listing is not None:
        files = files.unionByName(archive_listing, allowMissingColumns=True)
    running_window = Window.partitionBy(*NETWORK).orderBy("archive", "stretch")
    sensor_count = size("usable")
    network_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        files.where(coalesce("network", "error").isNotNull())
        .groupBy(*_MEMBER_CHUNK_KEYS, "error")
        .agg(
            collect_list("usable").alias("usable"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .select(
            *_MEMBER_CHUNK_KEYS,
            "error",
            sort_array("usable").alias("usable"),
            (F.sum(sensor_count).over(running_window) - sensor_count).alias(
                "sensors_before"
            ),
            F.sum(sensor_count).over(network_window).alias("network_size"),
            F.min("first").over(network_window).alias("calendar_start"),
            F.max("last").over(network_window).alias("calendar_end"),
            (row_number().over(running_window) == 1).alias("opens_network"),
            (~lag("archive").over(running_window).eqNullSafe(col("archive"))).alias(
                "opens_archive"
            ),
        )
    )


def _with_status(
    outputs: DataFrame, completed_outputs: DataFrame | None, write_results: Receipts
) -> DataFrame:
    """Add ``status``, ``sensor_count`` and ``message``. Write results are joined only if a write failed."""
    if write_results.failed:
        outputs = outputs.drop("error").join(
            write_results.rows.select("output", "error"), "output", "left"
        )
    is_completed = col("exists")
    error = col("error")
    sensor_count = col("network_size")
    succeeded = ~is_completed & (sensor_count > 0) & error.isNull()
    message = (
        when(is_completed, "already finished")
        .when(succeeded, concat(lit("wrote "), "output"))
        .otherwise(coalesce(error, lit("no usable soil-moisture file")))
    )
    status = when(is_completed, SKIPPED).when(succeeded, SUCCESS).otherwise(FAILED)
    return with_exists_flag(outputs, completed_outputs).withColumns(
        {
            "status": status,
            "sensor_count": when(succeeded, sensor_count),
            "message": message,
        }
    )


def _record_run(
    root: str, statuses: DataFrame, unreadable_archives: DataFrame
) -> dict[str, int]:
    """Append this run to the run log, then write and return the status counts observed during the append.

    The log has one entry per output and source archive, but the totals count each output and unreadable archive once.
    """
    run_id = 1
    if list_names(f"{root}/{RUN_LOG}"):
        run_id += (
            read_run_log(statuses.sparkSession, root).agg(F.max("run_id")).first()[0]
            or 0
        )
    failures = unreadable_archives.withColumns(
        {"status": lit(FAILED), "message": col("error")}
    )
    entries = statuses.unionByName(failures, allowMissingColumns=True)
    counted_status = when(col("opens_network") | col("network").isNull(), col("status"))
    metrics = Observation()
    entries = entries.observe(
        metrics, *(count_if(counted_status == name).alias(name) for name in STATUSES)
    )
    entries = entries.withColumns({"run_id": lit(run_id), "logged_at": utc_time()})
    entries.to(TABLES["run_log"]).write.mode("append").parquet(f"{root}/{RUN_LOG}")

    totals = {name: metrics.get[name] for name in STATUSES}
    write_text(f"{root}/run_totals/{run_id}.json", json.dumps(totals))
    log.info("Extraction run %d: %s", run_id, totals)
    return totals
