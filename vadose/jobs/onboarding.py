"""Ingest possibly overlapping downloads into a single sensor register and a deduplicated readings table."""

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from vadose.functions.values import finite_or_null
from vadose.operators.balancing import lookup_table, partition_count_for_rows
from vadose.operators.ranking import with_group_position
from vadose.schemas import STATION, TABLES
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
    parse_service_period,
    parse_station_attributes,
    lookup_variable_name,
    with_station_attributes,
)
from vadose.storage import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# These columns uniquely identify a sensor, using null-safe equality.
SENSOR_NATURAL_KEY = (*STATION, "variable", "depth_from", "depth_to", "instrument")

_DOWNLOAD_KEYS = ["archive", "modified_at"]
_READINGS_SCHEMA = (
    "sensor_key long, ts timestamp_ntz, value double, quality_flag string, delivered_at timestamp_ntz, "
    "archive string, file_path string, line_no long"
)
_MEMBERS_SCHEMA = "archive string, modified_at timestamp_ntz, file_path string, sensor_key long, problem string"


class OnboardingStore:
    """Store for the sensor ``register``, its current ``readings`` and the ingestion status of archive ``members``.

    Each run appends to the three tables in that order. After an interruption, the next run reuses the registered
    sensor keys and appends the same readings, which are deduplicated. Retries therefore never lose or duplicate data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        register_schema = StructType(
            [*TABLES["sensors"], StructField("is_new", BooleanType())]
        )
        self.register = StoredTable(spark, f"{root}/register", register_schema)
        self.readings = StoredTable(
            spark, f"{root}/readings", _READINGS_SCHEMA, _deduplicate_readings
        )
        self.members = StoredTable(spark, f"{root}/members", _MEMBERS_SCHEMA)

    def start_from(self, sensors: DataFrame, observations: DataFrame) -> None:
        """Seed the store with an existing register and its readings. Idempotent; call before ingesting downloads."""
        if not (self.register.is_new() or self.register.has("earlier")):
            raise ValueError(
                "Downloads have been given keys already, which an earlier register might use too."
            )
        self.register.append(sensors.withColumn("is_new", lit(False)), "earlier")
        self.readings.append(
            _deduplicate_readings(observations.to(self.readings.schema)), "earlier"
        )

    def onboard(self, archives: DataFrame) -> None:
        """Ingest new or modified archives, recording the skip reason for each unusable file in ``members``."""
        downloads = archives.select(*_DOWNLOAD_KEYS).join(
            self.members.read(), _DOWNLOAD_KEYS, "left_anti"
        )
        downloads, metrics = materialize_with_metrics(downloads, archives=count("*"))
        if not metrics["archives"]:
            return
        modified_times = lookup_table(downloads)
        load_id = uuid.uuid4().hex
        archives = archives.join(modified_times, "archive", "left_semi")
        headers = materialize(
            read_headers(archives, SENSOR_FILE_PATTERN).withColumn(
                "problem", member_skip_reason()
            )
        )
        valid_members = parse_headers(
            headers.where(col("problem").isNull())
        ).withColumn("variable", lookup_variable_name())
        valid_members = valid_members.dropna(subset="variable").join(
            modified_times, "archive"
        )
        self._register_new(valid_members, archives, load_id)

        keyed_members = (
            valid_members.select(*MEMBER_KEY, "modified_at", _natural_key_struct())
            .join(self._keys(), "identity")
            .drop("identity")
        )
        keyed_members = lookup_table(
            keyed_members.withColumnRenamed("modified_at", "delivered_at")
        )
        self.readings.append(
            _read_downloaded_readings(archives, keyed_members), load_id
        )

        skip_reason = coalesce(
            "problem", when(col("sensor_key").isNull(), "unknown_variable")
        )
        member_statuses = headers.join(
            keyed_members, list(MEMBER_KEY), "left"
        ).withColumn("problem", skip_reason)
        self.members.append(downloads.join(member_statuses, "archive", "left"), load_id)
        skip_counts = (
            self.members.read_load(load_id)
            .dropna(subset="problem")
            .groupBy("problem")
            .count()
        )
        log.info(
            "Took in %d archives, and skipped: %s.",
            metrics["archives"],
            dict(skip_counts.collect()) or "nothing",
        )

    def summary(self) -> DataFrame:
        """Return the file count and the count and sum of all readings for each sensor with downloaded files."""
        file_counts = (
            self.members.read().dropna(subset="sensor_key").groupBy("sensor_key")
        )
        file_counts = lookup_table(
            file_counts.agg(count_distinct(*MEMBER_KEY).alias("file_count"))
        )
        matched_readings = self.readings.read_uncombined().join(
            file_counts, "sensor_key", "left_semi"
        )
        readings_by_sensor = _deduplicate_readings(matched_readings).groupBy(
            "sensor_key"
        )
        totals = readings_by_sensor.agg(
            count("*").alias("reading_count"), F.sum("value").alias("value_sum")
        )
        sensor_stats = (
            self.register.read()
            .join(file_counts, "sensor_key")
            .join(totals, "sensor_key", "left")
        )
        metric_columns = ("file_count", "reading_count", "value_sum")
        return sensor_stats.fillna({"reading_count": 0}).select(
            *SENSOR_NATURAL_KEY, "sensor_key", "is_new", *metric_columns
        )

    def _keys(self) -> DataFrame:
        return (
            self.register.read()
            .groupBy(_natural_key_struct())
            .agg(F.min("sensor_key").alias("sensor_key"))
        )

    def _register_new(
        self, members: DataFrame, archives: DataFrame, load_id: str
    ) -> None:
        """Register a sensor for each new natural key, using the metadata from its latest file."""
        unregistered = members.select("*", _natural_key_struct()).join(
            self._keys(), "identity", "left_anti"
        )
        latest_file = max_by(struct("*"), struct("modified_at", *MEMBER_KEY)).alias(
            "file"
        )
        new_sensors, metrics = materialize_with_metrics(
            unregistered.groupBy("identity").agg(latest_file).select("file.*"),
            sensors=count("*"),
        )
        if metrics["sensors"]:
            keyed_sensors = with_group_position(new_sensors, [], ["identity"]).join(
                self._unused_keys(metrics["sensors"]), "position"
            )
            enriched = with_station_attributes(
                keyed_sensors,
                parse_station_attributes(
                    read_members(archives, ATTRIBUTE_FILE_PATTERN)
                ),
            )
            self.register.append(
                enriched.withColumns({**parse_service_period(), "is_new": lit(True)}),
                load_id,
            )

    def _unused_keys(self, min_count: int) -> DataFrame:
        """Return ``min_count`` or more keys unused by any sensor or orphaned reading, numbered by ``position``."""
        key_dfs = (
            df.select("sensor_key")
            for df in (self.register.read(), self.readings.read_uncombined())
        )
        used_keys, metrics = materialize_with_metrics(
            DataFrame.union(*key_dfs).distinct(),
            top=F.max("sensor_key"),
            count=count("*"),
        )
        # Allocate after the current maximum. Fill gaps only if that would overflow a long, as it can with hashed keys.
        start_key = (metrics["top"] or 0) + 1
        start_key = start_key if start_key + metrics["count"] + min_count < 2**63 else 1
        candidates = self.spark.range(
            start_key, start_key + metrics["count"] + min_count
        ).toDF("sensor_key")
        return with_group_position(
            candidates.join(used_keys, "sensor_key", "left_anti"), [], ["sensor_key"]
        ).drop("group_size")


def _natural_key_struct() -> Column:
    return struct(*SENSOR_NATURAL_KEY).alias("identity")


def _read_downloaded_readings(
    archives: DataFrame, keyed_members: DataFrame
) -> DataFrame:
    """Parse and deduplicate the readings of ``keyed_members``. Keys are joined per text block rather than per line."""
    num_partitions = partition_count_for_rows(
        archives.sparkSession,
        estimate_uncompressed_size(archives, SENSOR_FILE_PATTERN) // MIN_READING_LENGTH,
    )
    blocks = (
        read_members(archives, SENSOR_FILE_PATTERN)
        .join(keyed_members, list(MEMBER_KEY))
        .repartition(num_partitions, *MEMBER_KEY, "first_line")
    )
    lines = parse_lines(blocks, headers=False, carried=["sensor_key", "delivered_at"])
    return _deduplicate_readings(lines.where(col("problem").isNull()), num_partitions)


def _deduplicate_readings(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Keep one reading per sensor and timestamp, preferring downloaded readings and then the latest delivery.

    The aggregation is sort-based, so the input is first repartitioned into ``tasks`` partitions, derived from the row
    count by default. Partitioning by sensor and month improves compression.
    """
    tasks = tasks or partition_count_for_rows(readings.sparkSession, readings.count())
    partitioned = readings.withColumn("month", trunc(col("ts").cast("date"), "month"))
    partitioned = partitioned.repartition(tasks, "sensor_key", "month")
    is_downloaded = col("archive").isNotNull().alias("is_downloaded")
    value = finite_or_null("value").alias("value")
    latest = F.max(
        struct(
            is_downloaded, "delivered_at", *MEMBER_KEY, "line_no", value, "quality_flag"
        )
    ).alias("latest")
    return (
        partitioned.groupBy("sensor_key", "ts", "month")
        .agg(latest)
        .select("sensor_key", "ts", "latest.*")
    )
