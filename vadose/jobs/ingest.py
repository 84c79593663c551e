"""Ingest zip archives into a readings table covering all variables and a sensor register."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from vadose.operators.balancing import (
    lookup_table,
    sized_for_join,
    partition_count_for_rows,
)
from vadose.sinks.stored import StoredTable
from vadose.sources.archives import (
    read_headers,
    read_members,
    estimate_uncompressed_size,
)
from vadose.sources.sensor_files import (
    ATTRIBUTE_FILE_PATTERN,
    MEMBER_KEY,
    SENSOR_FILE_PATTERN,
    MIN_READING_LENGTH,
    member_skip_reason,
    parse_headers,
    parse_lines,
    parse_station_attributes,
    with_station_attributes,
)
from vadose.storage import materialize, qualify_path, read_parquet

log = logging.getLogger(__name__)

_SCHEMAS = {
    "readings": (
        "archive string, file_path string, line_no long, variable_code string, ts timestamp_ntz, value double, "
        "quality_flag string, provider_flag string"
    ),
    "quarantine": "archive string, file_path string, line_no long, problem string, text string",
}
_LEDGER_SCHEMA = (
    "archive string, status string, sensor_file_count long, reading_count long, first_ts timestamp_ntz, "
    "last_ts timestamp_ntz, batch string"
)


class ReadingStore:
    """Incremental store of readings and quarantined records, tracked by a ledger with one row per archive.

    Each load writes one ``batch`` partition and commits it by appending to the ledger last. Interrupted loads are
    therefore invisible to readers, and archives already in the ledger are never reloaded.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self._ledger = StoredTable(spark, f"{self.root}/ledger", _LEDGER_SCHEMA)

    def load(self, archives: DataFrame) -> None:
        """Unpack and parse archives that are not yet in the ledger, in a single pass."""
        if not self._ledger.is_new():
            new_archives = materialize(
                archives.select("archive").join(
                    self._ledger.read(), "archive", "left_anti"
                )
            )
            if new_archives.isEmpty():
                return
            archives = archives.join(sized_for_join(new_archives), "archive")
        batch_id = uuid.uuid4().hex
        is_invalid = col("problem").isNotNull()
        # The writer sorts each task's rows by kind, so the partition count must scale with the uncompressed size.
        num_partitions = partition_count_for_rows(
            self.spark,
            estimate_uncompressed_size(archives, SENSOR_FILE_PATTERN)
            // MIN_READING_LENGTH,
        )
        blocks = read_members(archives, SENSOR_FILE_PATTERN).repartition(
            num_partitions, *MEMBER_KEY, "first_line"
        )
        records = parse_lines(blocks, headers=False).select(
            *MEMBER_KEY,
            "line_no",
            "variable_code",
            "ts",
            "value",
            "quality_flag",
            "provider_flag",
            "problem",
            when(is_invalid, col("line")).alias("text"),
            when(is_invalid, "quarantine").otherwise("readings").alias("kind"),
        )
        records.write.partitionBy("kind").parquet(f"{self.root}/lines/batch={batch_id}")
        self._ledger.append(self._entries(archives, batch_id), batch_id)

    def readings(self) -> DataFrame:
        """Return all committed readings."""
        return self._in_ledger("readings")

    def quarantine(self) -> DataFrame:
        """Return malformed lines and skipped members or archives, with their ``problem`` and raw ``text`` or error."""
        return self._in_ledger("quarantine")

    def ledger(self) -> DataFrame:
        """Return each archive's status (``loaded`` or ``failed``), file and reading counts, and time range."""
        return self._ledger.read().drop("batch")

    def compact(self) -> None:
        """Compact the ledger into a single partition, since every load reads it."""
        self._ledger.compact()

    def _in_ledger(self, kind: str) -> DataFrame:
        lines = self._read(
            kind, [] if self._ledger.is_new() else [f"{self.root}/lines"]
        )
        committed_batches = lookup_table(self._ledger.read().select("batch").distinct())
        return lines.join(committed_batches, "batch", "left_semi").drop("batch")

    def _read(self, kind: str, folders: list[str]) -> DataFrame:
        lines = read_parquet(
            self.spark, f"{_SCHEMAS[kind]}, batch string, kind string", folders
        )
        return lines.where(col("kind") == kind).drop("kind")

    def _entries(self, archives: DataFrame, batch_id: str) -> DataFrame:
        batch_path = f"{self.root}/lines/batch={batch_id}"
        file_stats = (
            self._read("readings", [batch_path])
            .groupBy(*MEMBER_KEY)
            .agg(
                count("*").alias("readings"),
                F.min("ts").alias("first"),
                F.max("ts").alias("last"),
            )
        )
        archive_stats = file_stats.groupBy("archive").agg(
            count("*").alias("sensor_file_count"),
            F.sum("readings").alias("reading_count"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
        failed_archives = self._read("quarantine", [batch_path]).where(
            col("file_path").isNull()
        )
        return (
            archives.select("archive", lit(batch_id).alias("batch"))
            .join(archive_stats, "archive", "left")
            .join(
                failed_archives.select("archive", lit("failed").alias("status")),
                "archive",
                "left",
            )
            .fillna({"status": "loaded", "sensor_file_count": 0, "reading_count": 0})
        )


def build_register(archives: DataFrame, folder: str) -> DataFrame:
    """Write ``sensors.parquet`` from headers and attribute files, and ``skipped.parquet``, to a new folder."""
    members = materialize(
        read_headers(archives, SENSOR_FILE_PATTERN).withColumn(
            "problem", member_skip_reason()
        )
    )
    is_valid = col("problem").isNull()
    sensors = parse_headers(members.where(is_valid).select(*MEMBER_KEY, "header"))
    register = with_station_attributes(
        sensors,
        parse_station_attributes(read_members(archives, ATTRIBUTE_FILE_PATTERN)),
    )
    register.write.parquet(f"{folder}/sensors.parquet")
    skipped = members.where(~is_valid).select(
        *MEMBER_KEY, "problem", coalesce("error", "header").alias("text")
    )
    skipped.write.parquet(f"{folder}/skipped.parquet")
    if counts := dict(skipped.groupBy("problem").count().collect()):
        log.warning(
            "Left out of the sensor register: %s. They are listed in %s/skipped.parquet.",
            counts,
            folder,
        )
    return archives.sparkSession.read.schema(register.schema).parquet(
        f"{folder}/sensors.parquet"
    )
