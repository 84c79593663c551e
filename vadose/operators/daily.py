"""Aggregate readings to one row per sensor and day.

Every operator aggregates before joining, so only one partial aggregate per sensor-day is shuffled. Exact medians and
percentiles keep a count per distinct value in the day, so duplicate rows use no extra memory.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by, when

from vadose.functions.statistics import STATISTICS, check_statistics, statistic
from vadose.functions.values import (
    MOISTURE_RANGE,
    finite_or_null,
    is_finite,
    is_measured,
    mask_out_of_range,
)
from vadose.schemas import GROUND_VARIABLES, NETWORK, PRECIPITATION, SOIL_MOISTURE

GOOD_FLAG = "G"


def reading_date() -> Column:
    """Return a reading's UTC date as the column ``date``."""
    return col("ts").cast("date").alias("date")


def daily_statistics(
    readings: DataFrame,
    statistics: Iterable[str] = STATISTICS,
    *,
    keys: Sequence[str] = ("sensor_key",),
    valid_range: tuple[float, float] | None = MOISTURE_RANGE,
    screen_readings: bool = False,
    sample: bool = False,
) -> DataFrame:
    """Compute ``reading_count`` and the ``sm_<statistic>`` columns for each sensor-day with at least one row.

    Results outside ``valid_range`` are masked after aggregation, so a single fill value nulls the day's mean but not
    its maximum. Set ``screen_readings`` to exclude out-of-range readings before aggregating. Set ``sample`` to use the
    sample standard deviation (dividing by n - 1).
    """
    statistics = check_statistics(statistics)
    value = mask_out_of_range(
        finite_or_null("value"), valid_range if screen_readings else None
    )
    agg_exprs = [
        mask_out_of_range(statistic(name, "value", sample=sample), valid_range).alias(
            f"sm_{name}"
        )
        for name in statistics
    ]
    grouped = readings.select(*keys, reading_date(), value.alias("value")).groupBy(
        *keys, "date"
    )
    return grouped.agg(count("value").alias("reading_count"), *agg_exprs)


def daily_means(readings: DataFrame) -> DataFrame:
    """Compute each sensor-day's ``reading_count``, unmasked ``raw_mean`` and ``sm_mean`` (null if out of range)."""
    unmasked = daily_statistics(readings, ["mean"], valid_range=None).withColumnRenamed(
        "sm_mean", "raw_mean"
    )
    return unmasked.withColumn("sm_mean", mask_out_of_range("raw_mean"))


def valid_daily_means(readings: DataFrame) -> DataFrame:
    """Return the sensor-days whose ``sm_mean`` is within the valid range."""
    return (
        daily_means(readings)
        .where(col("sm_mean").isNotNull())
        .select("sensor_key", "date", "sm_mean")
    )


def daily_percentiles(
    readings: DataFrame, percentiles: Sequence[float] = (10, 25, 75, 90)
) -> DataFrame:
    """Compute exact percentiles per sensor-day, masking out-of-range results. Percentile 2.5 is named ``p2_5``."""
    if not percentiles or not all(0 <= percentile <= 100 for percentile in percentiles):
        raise ValueError(
            f"Give one or more percentiles from 0 to 100, not {list(percentiles)}."
        )
    quantiles = F.percentile("value", [percentile / 100 for percentile in percentiles])
    agg_exprs = [
        mask_out_of_range(quantiles[index]).alias(f"p{percentile:g}".replace(".", "_"))
        for index, percentile in enumerate(percentiles)
    ]
    grouped = readings.where(is_finite("value")).groupBy("sensor_key", reading_date())
    return grouped.agg(count("*").alias("reading_count"), *agg_exprs)


def screened_daily_means(readings: DataFrame) -> DataFrame:
    """Compute three daily means: masked after aggregation, in-range readings only, and in-range and flagged good."""
    in_range_value = mask_out_of_range("value")
    good_value = when(col("quality_flag") == GOOD_FLAG, in_range_value)
    return readings.groupBy("sensor_key", reading_date()).agg(
        mask_out_of_range(avg(finite_or_null("value"))).alias("default_mean"),
        count(in_range_value).alias("in_range_count"),
        avg(in_range_value).alias("in_range_mean"),
        count(good_value).alias("good_count"),
        avg(good_value).alias("good_mean"),
    )


def station_daily_values(sensors: DataFrame, observations: DataFrame) -> DataFrame:
    """Average the sensors' daily values per station and day, with one column per ground variable.

    Precipitation is summed over the day and other variables are averaged. Readings are deduplicated to their latest
    valid delivery so that rain is not double-counted.
    """
    # The validity rule depends on the sensor's variable. Evaluating all three rules lets the sensors be joined to
    # sensor-days instead of to raw readings.
    variable = col("variable")
    value = col("value")
    rules = {
        "moisture": value.between(*MOISTURE_RANGE),
        "rain": value >= 0,
        "other": lit(True),
    }
    latest_values = [
        max_by(rule, when(col(rule).isNotNull(), col("delivered_at"))).alias(rule)
        for rule in rules
    ]
    sensor_days = (
        observations.where(is_measured(value))
        .groupBy("sensor_key", reading_date(), "ts", "delivered_at")
        .agg(
            *(
                F.max(when(is_valid, value)).alias(rule)
                for rule, is_valid in rules.items()
            )
        )
        .repartition("sensor_key", "date")
        .groupBy("sensor_key", "date", "ts")
        .agg(*latest_values)
        .groupBy("sensor_key", "date")
        .agg(
            avg("moisture").alias("moisture"),
            F.sum("rain").alias("rain"),
            avg("other").alias("other"),
        )
    )
    rule_by_variable = dict.fromkeys(GROUND_VARIABLES, "other") | {
        SOIL_MOISTURE: "moisture",
        PRECIPITATION: "rain",
    }
    return (
        sensor_days.join(sensors, "sensor_key")
        .groupBy(*NETWORK, "station", "date")
        .agg(
            *(
                avg(when(variable == name, col(rule))).alias(name)
                for name, rule in rule_by_variable.items()
            )
        )
        .dropna(how="all", subset=GROUND_VARIABLES)
    )
