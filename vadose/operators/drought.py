"""Classify drought by comparing each sensor-day with the sensor's seasonal baseline from earlier years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    datediff,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from vadose.functions.statistics import median_of_sorted
from vadose.functions.values import MOISTURE_RANGE, TOLERANCE
from vadose.operators.balancing import large_table, partition_count_for_rows
from vadose.operators.series import packed_series, padded_series
from vadose.schemas import NETWORK

# Inclusive upper percentile bound of each drought class.
CLASS_LIMITS = {"exceptional": 2, "extreme": 5, "severe": 10, "moderate": 20}
CLASSES = (*CLASS_LIMITS, "none", "unknown")


def valid_history(history: DataFrame) -> DataFrame:
    """Return deduplicated, in-range historical daily means, partitioned by sensor to avoid a downstream shuffle."""
    in_range = history.where(col("sm_mean").between(*MOISTURE_RANGE))
    by_sensor = in_range.repartition(
        partition_count_for_rows(history.sparkSession, history.count()), "sensor_key"
    )
    return by_sensor.dropDuplicates(["sensor_key", "date"])


def drought_classes(
    valid_days: DataFrame,
    history: DataFrame,
    window_days: int = 15,
    fewest_days: int = 20,
) -> DataFrame:
    """Rank each valid daily mean against its *baseline*: history within ``window_days`` of its date in earlier years.

    Returns the baseline's size and median (``normal``) and the day's ``anomaly``, ``percentile`` and ``drought_class``.
    The class is unknown if the baseline has fewer than ``fewest_days`` values. Both inputs are aggregated to one row
    per sensor and baselines are extracted from that row, which avoids joining each day to hundreds of historical rows.
    """
    if not 0 <= window_days <= 182:
        raise ValueError(
            "The window must be from 0 to 182 days, so that those of two years don't overlap."
        )
    first_date = col("first")
    values = col("values")

    def with_baseline(day: Column) -> Column:
        def get_seasonal_values(years_back: Column) -> Column:
            centre = datediff(add_months(day["date"], -12 * years_back), first_date)
            return transform(
                sequence(centre - window_days, centre + window_days),
                lambda index: get(values, index),
            )

        year_offsets = sequence(
            lit(1), greatest(year(day["date"]) - year(first_date) + 1, lit(1))
        )
        baseline = sort_array(
            array_compact(flatten(transform(year_offsets, get_seasonal_values)))
        )
        return day.withField("baseline", coalesce(baseline, array()))

    def rank_in_baseline(day: Column) -> Column:
        baseline = day["baseline"]
        baseline_days = size(day["baseline"])
        lt_count = size(
            F.filter(baseline, lambda value: day["sm_mean"] - value >= TOLERANCE)
        )
        le_count = size(
            F.filter(baseline, lambda value: value - day["sm_mean"] < TOLERANCE)
        )
        stats = {
            "baseline_days": baseline_days.cast("long"),
            "median": median_of_sorted(baseline),
            "halves": lt_count + le_count,
        }
        day_fields = (day[name].alias(name) for name in ("date", "sm_mean"))
        return struct(
            *day_fields, *(value.alias(name) for name, value in stats.items())
        )

    series = col("series")
    dates = col("series.date")
    history_series = (
        valid_history(history)
        .groupBy("sensor_key")
        .agg(packed_series("sm_mean").alias("series"))
        .select(
            "sensor_key",
            dates[0].alias("first"),
            padded_series(series, sequence(dates[0], element_at(dates, -1)), "sm_mean")[
                "sm_mean"
            ].alias("values"),
        )
    )
    current_series = valid_days.groupBy("sensor_key").agg(
        packed_series("sm_mean").alias("series")
    )
    rankings = transform(
        series, lambda day: transform(array(with_baseline(day)), rank_in_baseline)[0]
    )
    baseline_days = col("baseline_days")
    doubled_rank = col("halves")
    has_baseline = baseline_days >= max(fewest_days, 1)
    class_exprs = (
        when(50 * doubled_rank <= limit * baseline_days, name)
        for name, limit in CLASS_LIMITS.items()
    )
    return (
        current_series.join(large_table(history_series), "sensor_key", "left")
        .select("sensor_key", inline(rankings))
        .select(
            "sensor_key",
            "date",
            "sm_mean",
            baseline_days,
            when(has_baseline, col("median")).alias("normal"),
            when(has_baseline, col("sm_mean") - col("median")).alias("anomaly"),
            when(has_baseline, 50 * doubled_rank / baseline_days).alias("percentile"),
            coalesce(when(~has_baseline, "unknown"), *class_exprs, lit("none")).alias(
                "drought_class"
            ),
        )
    )


def class_shares(classified_days: DataFrame, networks: DataFrame) -> DataFrame:
    """Compute ``sensor_count`` and the fraction of sensors in each of the ``CLASSES``, per network and date."""
    shares = (
        avg((col("drought_class") == name).cast("int")).alias(name) for name in CLASSES
    )
    grouped = classified_days.join(networks, "sensor_key").groupBy(*NETWORK, "date")
    return grouped.agg(count("*").alias("sensor_count"), *shares)
