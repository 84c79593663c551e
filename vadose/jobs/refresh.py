"""Incrementally refresh stored tables with new, late-arriving, corrected and retracted readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile, sqrt, try_divide, var_pop, when

from vadose.functions.values import finite_or_null, utc_time, mask_out_of_range
from vadose.operators.daily import reading_date
from vadose.operators.sensors import current_readings
from vadose.sinks.stored import StoredTable, week_start

_SENSOR_DAY_KEYS = ["sensor_key", "date"]


def split_deliveries(
    observations: DataFrame, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split observations into those delivered before the ISO date ``cutoff`` and those delivered on or after it."""
    is_before_cutoff = col("delivered_at") < utc_time(cutoff)
    return observations.where(is_before_cutoff), observations.where(~is_before_cutoff)


class CurrentReadings:
    """Table of the latest reading per sensor and timestamp. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, root: str):
        schema = "sensor_key long, ts timestamp_ntz, value double, quality_flag string, delivered_at timestamp_ntz"
        self.table = StoredTable(
            spark, root, schema, current_readings, week_start("ts")
        )

    def merge(self, observations: DataFrame, delivery_id: str) -> None:
        """Upsert observations. The latest delivery takes precedence, even if it retracts the value."""
        self.table.append(current_readings(observations), delivery_id)

    def read(self) -> DataFrame:
        """Return the current readings from the stored table."""
        return self.table.read()


class RunningDailyStatistics:
    """Daily statistics per sensor, updated incrementally with each load.

    The table stores mergeable partial aggregates: the unmasked count, sum, min, max and sum of squared deviations.
    A refresh therefore never rescans earlier readings, and a late-arriving reading can still make a masked day valid.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            "sensor_key long, date date, reading_count long, total double, squared_deviations double, "
            "lowest double, highest double"
        )
        self.table = StoredTable(spark, root, schema, _merge_daily_aggregates)

    def add(self, readings: DataFrame, load_id: str | int) -> None:
        """Upsert the sensor-days affected by ``readings``. A load with a previously used ID is ignored."""
        value = finite_or_null("value")
        partial_aggregates = readings.groupBy("sensor_key", reading_date()).agg(
            F.count(value).alias("reading_count"),
            F.sum(value).alias("total"),
            (var_pop(value) * F.count(value)).alias("squared_deviations"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
        self.table.append(partial_aggregates, str(load_id))

    def read(self) -> DataFrame:
        """Return ``reading_count`` and the masked mean, min, max, standard deviation and sum per sensor-day."""
        return _finalise_daily_statistics(self.table.read())

    def read_changes(self, load_id: str | int) -> DataFrame:
        """Return daily statistics marked ``inserted``, ``updated`` or ``unchanged`` by this load versus all others."""
        if str(load_id) not in self.table.loads():
            raise ValueError(
                f"The load {load_id} is unknown, or has been compacted with the others."
            )
        affected_keys = self.table.read_load(str(load_id)).select(
            *_SENSOR_DAY_KEYS, lit(True).alias("is_touched")
        )
        partial_aggregates = self.table.read_uncombined().unionByName(
            affected_keys, allowMissingColumns=True
        )
        action = when(F.count("is_touched") == 0, "unchanged").when(
            F.count("reading_count") > 1, "updated"
        )
        return _finalise_daily_statistics(
            _merge_daily_aggregates(
                partial_aggregates, action.otherwise("inserted").alias("refresh_action")
            ),
            "refresh_action",
        )


class RunningDailyValues:
    """Variant of ``RunningDailyStatistics`` that stores value counts to also compute the exact median."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(
            spark,
            root,
            "sensor_key long, date date, value double, count long",
            self._added_up,
        )

    def add(self, readings: DataFrame, load_id: str | int) -> None:
        """Append value counts per sensor-day. A load with a previously used ID is ignored."""
        value_counts = readings.groupBy(
            "sensor_key", reading_date(), finite_or_null("value").alias("value")
        ).count()
        self.table.append(value_counts, str(load_id))

    def read(self) -> DataFrame:
        """Return ``reading_count`` and all six masked statistics, including the median, per sensor-day."""
        value, count = col("value"), col("count")
        partial_aggregates = self.table.read_uncombined().withColumns(
            {
                "reading_count": when(value.isNotNull(), count).otherwise(0),
                "total": value * count,
                "squared_deviations": lit(0.0),
                "lowest": value,
                "highest": value,
            }
        )
        return _finalise_daily_statistics(
            _merge_daily_aggregates(
                partial_aggregates,
                mask_out_of_range(percentile(value, 0.5, count)).alias("sm_median"),
            ),
            "sm_median",
        )

    @staticmethod
    def _added_up(value_counts: DataFrame) -> DataFrame:
        return value_counts.groupBy(*_SENSOR_DAY_KEYS, "value").agg(
            F.sum("count").alias("count")
        )


def _merge_daily_aggregates(days: DataFrame, *further: Column) -> DataFrame:
    """Merge partial aggregates per sensor-day, adding the within-group and between-group sums of squares."""
    count = col("reading_count")
    day_window = Window.partitionBy(*_SENSOR_DAY_KEYS)
    mean_delta = try_divide("total", count) - try_divide(
        F.sum("total").over(day_window), F.sum(count).over(day_window)
    )
    return (
        days.withColumn("between", count * mean_delta**2)
        .groupBy(*_SENSOR_DAY_KEYS)
        .agg(
            F.sum(count).alias("reading_count"),
            F.sum("total").alias("total"),
            (F.sum("squared_deviations") + F.sum("between")).alias(
                "squared_deviations"
            ),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            *further,
        )
    )


def _finalise_daily_statistics(days: DataFrame, *further: str) -> DataFrame:
    count = col("reading_count")
    return days.select(
        *_SENSOR_DAY_KEYS,
        count,
        mask_out_of_range(try_divide("total", count)).alias("sm_mean"),
        mask_out_of_range("lowest").alias("sm_min"),
        mask_out_of_range("highest").alias("sm_max"),
        mask_out_of_range(sqrt(try_divide("squared_deviations", count))).alias(
            "sm_std"
        ),
        mask_out_of_range("total").alias("sm_sum"),
        *further,
    )
