"""Profile the loaded data: row counts, time ranges, quality codes and networks without usable data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    size,
    split,
    struct,
    transform,
    trim,
    trunc,
    when,
    xxhash64,
)

from vadose.functions.values import MOISTURE_RANGE, finite_or_null, is_finite
from vadose.schemas import GROUND_VARIABLES, NETWORK

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8 percent.
SKETCH_BITS = 14
# Maximum relative rank error of an approximate quantile.
RANK_ERROR = 0.001


def _month_start() -> Column:
    return trunc(col("ts").cast("date"), "month").alias("month_start")


def overview(observations: DataFrame) -> DataFrame:
    """Compute exact row, sensor and timestamp counts and the time range for each network and variable."""
    return observations.groupBy(*NETWORK, "variable").agg(
        count("*").alias("row_count"),
        count_if(finite_or_null("value").isNull()).alias("missing_count"),
        count_distinct("sensor_key").alias("sensor_count"),
        count_distinct("ts").alias("time_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def estimated_overview(observations: DataFrame) -> DataFrame:
    """Estimate distinct sensors, sensor-days and readings per continent and in total, shuffling only HLL sketches."""
    distinct_keys = {
        "sensor_estimate": col("sensor_key"),
        "sensor_day_estimate": xxhash64("sensor_key", col("ts").cast("date")),
        "reading_estimate": xxhash64("sensor_key", "ts"),
    }
    sketches = observations.groupBy("continent").agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(key, SKETCH_BITS).alias(name)
            for name, key in distinct_keys.items()
        ),
    )

    def estimate_distinct(name: str) -> Column:
        # Merging a sketch with itself selects the estimator that doesn't depend on row order.
        merged = hll_union_agg(name)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(name)

    agg_exprs = coalesce(F.sum("row_count"), lit(0)).alias("row_count"), *map(
        estimate_distinct, distinct_keys
    )
    by_continent = (
        sketches.groupBy("continent")
        .agg(*agg_exprs)
        .select(lit("continent").alias("scope"), "*")
    )
    return by_continent.union(sketches.agg(lit("total"), lit("*"), *agg_exprs))


def estimated_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate monthly quantiles of in-range raw readings per network, using bounded-size sketches."""
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], round(1 / RANK_ERROR)
    )
    return (
        readings.where(col("value").between(*MOISTURE_RANGE))
        .groupBy(*NETWORK, _month_start())
        .agg(
            count("*").alias("reading_count"),
            *(
                quantiles[index].alias(f"p{percentile:02}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def flag_summary(observations: DataFrame) -> DataFrame:
    """Count the rows and sensors with each quality code, per network, variable and month."""
    group_keys = [*NETWORK, "variable", "month_start"]
    # Count first so that flags are split once per sensor and month instead of once per reading.
    flag_counts = observations.groupBy(
        *NETWORK, "variable", _month_start(), "sensor_key", "quality_flag"
    ).count()
    tokens = transform(split("quality_flag", ","), lambda token: trim(token))
    codes = array_distinct(array_remove(tokens, ""))
    codes = when(size(codes) > 0, codes).otherwise(lit(["none"]))
    code_counts = (
        flag_counts.select("*", posexplode(codes).alias("place", "code"))
        .groupBy(*group_keys, "code")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("sensor_key").alias("sensor_count"),
            F.sum(when(col("place") == 0, col("count"))).alias("rows_led"),
        )
    )
    total_rows = F.sum("rows_led").over(Window.partitionBy(*group_keys))
    return code_counts.withColumn(
        "share_pct", 100.0 * col("row_count") / total_rows
    ).drop("rows_led")


def networks_without_data(
    sensors: DataFrame,
    observations: DataFrame,
    variables: Sequence[str] = GROUND_VARIABLES,
) -> DataFrame:
    """Find network-variable pairs with no finite readings, giving ``no_sensor`` or ``no_readings`` as the reason."""
    reporting_sensors = (
        observations.where(is_finite("value")).select("sensor_key").distinct()
    )

    def count_sensors(variable: str) -> Column:
        matches_variable = col("variable") == variable
        return struct(
            lit(variable).alias("variable"),
            count_if(matches_variable).alias("sensor_count"),
            count_if(matches_variable & col("reports")).alias("reporting_count"),
        )

    return (
        sensors.join(
            reporting_sensors.withColumn("reports", lit(True)), "sensor_key", "left"
        )
        .groupBy(*NETWORK)
        .agg(array(*map(count_sensors, variables)).alias("tallies"))
        .select(*NETWORK, inline("tallies"))
        .where(col("reporting_count") == 0)
        .withColumn(
            "reason",
            when(col("sensor_count") == 0, "no_sensor").otherwise("no_readings"),
        )
        .drop("reporting_count")
    )
