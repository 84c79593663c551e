"""Tables maintained from the readings stream. Results are independent of arrival order and micro-batch boundaries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    floor,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from vadose.functions.values import (
    MOISTURE_RANGE,
    finite_or_null,
    is_measured,
    utc_time,
)
from vadose.jobs.refresh import RunningDailyStatistics, RunningDailyValues
from vadose.operators.balancing import large_table, partition_count_for_rows
from vadose.operators.daily import reading_date
from vadose.operators.sensors import soil_moisture
from vadose.schemas import NETWORK, TABLES
from vadose.sinks.stored import StoredTable, week_start
from vadose.storage import materialize, qualify_path, materialize_with_metrics
from vadose.streaming.runner import start_stream


def follow_daily_statistics(
    stream: DataFrame,
    daily_store: RunningDailyStatistics | RunningDailyValues,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert daily soil-moisture aggregates for the sensor-days affected by each micro-batch."""
    readings = soil_moisture(stream).select("sensor_key", "ts", "value")
    return start_stream(readings, daily_store.add, daily_store.table.root, interval)


class LatestReadings:
    """The latest in-range reading and the coordinates of each soil-moisture sensor, for a live map.

    Spark's state store holds one reading per sensor, and each micro-batch writes a full snapshot as the next table
    version. Readers therefore scan one small folder, no matter how long the stream has been running.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            "sensor_key long, network string, station string, latitude double, longitude double, "
            "ts timestamp_ntz, value double"
        )
        self.table = StoredTable(spark, root, schema)

    def follow(
        self, stream: DataFrame, sensors: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Upsert from a stream of observations. A late-arriving reading never overwrites a newer one."""

        def write_snapshot(batch: DataFrame, load_id: str) -> None:
            # Materialize first: state is only committed when fully read, which a join alone doesn't guarantee.
            readings = materialize(batch.select("sensor_key", "reading.*"))
            self.table.rewrite(
                readings.join(soil_moisture(sensors), "sensor_key"), load_id
            )

        in_range = stream.where(col("value").between(*MOISTURE_RANGE))
        latest = in_range.groupBy("sensor_key").agg(
            F.max(struct("ts", "delivered_at", "value")).alias("reading")
        )
        return start_stream(
            latest, write_snapshot, self.table.root, interval, "complete"
        )

    def read(self) -> DataFrame:
        """Return one row per sensor that has reported."""
        return self.table.read()


class ReportingSessions:
    """Sessions of continuous reporting per sensor. Late-arriving data can merge two sessions."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        longest_pause: timedelta = timedelta(hours=36),
    ):
        schema = "sensor_key long, session_start timestamp_ntz, session_end timestamp_ntz, reading_count long"
        self.table = StoredTable(spark, root, schema, self._joined)
        self.longest_pause = longest_pause

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Extend and merge the stored sessions using the measured readings in a stream of observations."""
        timestamps = stream.where(is_measured("value")).select("sensor_key", "ts")
        return start_stream(timestamps, self._add, self.table.root, interval)

    def read(self) -> DataFrame:
        """Return all sessions, including each sensor's latest, which may still be open."""
        return self.table.read()

    def _add(self, batch: DataFrame, load_id: str) -> None:
        # Readings in a time bucket of width longest_pause always share a session, so only buckets need sorting.
        epoch_seconds = (col("ts") - utc_time("1970-01-01")).cast("decimal(18, 6)")
        time_bucket = floor(
            epoch_seconds.cast("double") / self.longest_pause.total_seconds()
        )
        partial_sessions = batch.groupBy("sensor_key", time_bucket).agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("*").alias("reading_count"),
        )
        self.table.append(self._joined(partial_sessions), load_id)

    def _joined(self, sessions: DataFrame) -> DataFrame:
        """Merge each sensor's sessions that overlap or are separated by at most ``longest_pause``."""
        sensor_window = Window.partitionBy("sensor_key").orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            sensor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "is_break",
                col("session_start") > max_previous_end + lit(self.longest_pause),
            )
            .withColumn("session", count_if("is_break").over(sensor_window))
            .groupBy("sensor_key", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("reading_count").alias("reading_count"),
            )
            .drop("session")
        )


class ScreenedReadings:
    """Split a stream into deduplicated ``accepted`` readings and ``late`` rows, with counts per network and day."""

    _COUNTS = ("accepted_count", "repeat_count", "late_count")
    # Deduplication key. It includes the value, so a corrected value counts as a new reading.
    _READING = ("sensor_key", "ts", "value", *NETWORK)
    _DETAILS = ("delivered_at", "variable", "quality_flag", "provider_flag")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowed_delay: timedelta = timedelta(days=7),
    ):
        self.root = qualify_path(spark, root)
        self.allowed_delay = allowed_delay
        self.accepted = StoredTable(
            spark,
            f"{self.root}/accepted",
            TABLES["observations"],
            period=week_start("ts"),
        )
        self.late = StoredTable(spark, f"{self.root}/late", TABLES["observations"])
        schema = "continent string, network string, date date, accepted_count long, repeat_count long, late_count long"
        self._tallies = StoredTable(spark, f"{self.root}/counts", schema, self._summed)

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Route a stream of observations to the accepted and late tables and update the counts."""
        return start_stream(stream, self._screen, self.root, interval)

    def counts(self) -> DataFrame:
        """Return the accepted, duplicate and late row counts per network and reading date."""
        return self._tallies.read()

    def compact(self) -> None:
        """Compact each of the three tables into a single load. Call only while the stream is stopped."""
        for table in (self.accepted, self.late, self._tallies):
            table.compact()

    def _screen(self, batch: DataFrame, load_id: str) -> None:
        is_late = col("delivered_at") > col("ts") + lit(self.allowed_delay)
        daily_groups = batch.groupBy(*NETWORK, reading_date())
        arrival_counts, metrics = materialize_with_metrics(
            daily_groups.agg(
                count_if(~is_late).alias("on_time"),
                count_if(is_late).alias("late_count"),
            ),
            rows=F.sum("on_time"),
            weeks=collect_set(when(col("on_time") > 0, week_start("date"))),
        )
        self.accepted.append(
            self._unseen(
                batch.where(~is_late), metrics["rows"] or 0, list(metrics["weeks"])
            ),
            load_id,
        )
        self.late.append(batch.where(is_late), load_id)
        self._tallies.append(
            self._tally(arrival_counts, self.accepted.read_load(load_id)), load_id
        )

    def _unseen(
        self, readings: DataFrame, row_count: int, weeks: list[str]
    ) -> DataFrame:
        """Deduplicate readings, keeping the earliest delivery, and drop those that are already stored.

        Both the aggregation and the writer sort, so rows are first range-partitioned to fit in memory. Each partition
        spans few weeks, which limits the number of output files.
        """
        df = readings.withColumns(
            {
                "value": finite_or_null("value"),
                "week": trunc(col("ts").cast("date"), "week"),
            }
        )
        df = df.repartitionByRange(
            partition_count_for_rows(readings.sparkSession, row_count),
            "week",
            "sensor_key",
            "ts",
        )
        grouped = df.groupBy(*self._READING, "week")
        deduped = grouped.agg(F.min(struct(*self._DETAILS)).alias("first")).select(
            *self._READING, "first.*"
        )
        if self.accepted.is_new():
            return deduped
        existing = large_table(
            self.accepted.read_uncombined().where(col("period").isin(weeks))
        )
        return deduped.join(
            existing,
            [deduped[name].eqNullSafe(existing[name]) for name in self._READING],
            "left_anti",
        )

    def _summed(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*NETWORK, "date").agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )

    @staticmethod
    def _tally(arrival_counts: DataFrame, new_readings: DataFrame) -> DataFrame:
        accepted_counts = new_readings.groupBy(*NETWORK, reading_date()).agg(
            count("*").alias("accepted_count")
        )
        counts = arrival_counts.join(
            accepted_counts, [*NETWORK, "date"], "left"
        ).fillna({"accepted_count": 0})
        return counts.withColumn("repeat_count", col("on_time") - col("accepted_count"))
