"""Site-level aggregations. A site groups a network's sensors by exact position, ignoring station name and depth."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    get,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from vadose.functions.geometry import has_position
from vadose.functions.statistics import (
    TABLE_STATISTICS,
    check_statistics,
    first_non_null,
    median_of_sorted,
    statistic,
)
from vadose.functions.values import finite_or_null
from vadose.operators.balancing import split_hot_keys
from vadose.operators.daily import daily_statistics
from vadose.operators.ranking import ranked_quantile, with_group_position
from vadose.operators.sensors import readings_for_sensors
from vadose.schemas import NETWORK, PLACEMENT, SITE, SITE_SORT_KEYS, SOIL_TEXTURE

ROLLUP_COLUMNS = ("agg_mean", "agg_min", "agg_max", "agg_median", "agg_std")
# Maximum sensors per site for which the median of a site-day can be computed in a single task.
MEDIAN_GROUP_LIMIT = 10_000


def distinct_sites(sensors: DataFrame) -> DataFrame:
    """Return the distinct site keys, excluding sensors without a position."""
    return sensors.where(has_position()).select(*SITE).distinct()


def site_attributes(sensors: DataFrame) -> DataFrame:
    """Build the station list: one row per site with each attribute's first non-null value in sensor key order."""
    string_aggs = [
        first_non_null(name, "sensor_key").alias(name)
        for name in ("station", "instrument")
    ]
    numeric_aggs = [
        first_non_null(finite_or_null(name), "sensor_key").alias(name)
        for name in (*PLACEMENT, *SOIL_TEXTURE)
    ]
    return (
        sensors.where(has_position())
        .groupBy(*SITE)
        .agg(F.count("*").alias("sensor_count"), *string_aggs, *numeric_aggs)
    )


def network_boxes(sites: DataFrame) -> DataFrame:
    """Compute the bounding box of each network's sites."""
    return (
        sites.where(has_position())
        .groupBy(*NETWORK)
        .agg(
            F.min("longitude").alias("min_lon"),
            F.min("latitude").alias("min_lat"),
            F.max("longitude").alias("max_lon"),
            F.max("latitude").alias("max_lat"),
        )
    )


def oversized_sites(sites: DataFrame, limit: int = MEDIAN_GROUP_LIMIT) -> DataFrame:
    """Return sites whose ``sensor_count`` exceeds ``limit``, which can happen with placeholder coordinates."""
    return sites.where(col("sensor_count") > limit)


def rollup_aggregates(value_col: str, median: Column | None = None) -> list[Column]:
    """Build the ``sensor_count`` and ``ROLLUP_COLUMNS`` aggregates for a column, using sample standard deviation."""
    aggs = {
        name: statistic(
            name.removeprefix("agg_"), value_col, sample=True, is_bounded=True
        )
        for name in ROLLUP_COLUMNS
    }
    if median is not None:
        aggs["agg_median"] = median
    return [
        F.count(value_col).alias("sensor_count"),
        *(expr.alias(name) for name, expr in aggs.items()),
    ]


def rolled_up_series(dates: Column, value_arrays: Column) -> Column:
    """Compute a packed series of ``ROLLUP_COLUMNS`` across arrays that each hold one value or null per date."""

    def collect_non_null_values(date: Column, index: Column) -> Column:
        values = sort_array(
            array_compact(transform(value_arrays, lambda arr: get(arr, index)))
        )
        return struct(date.alias("date"), values.alias("values"))

    def aggregate_day(day: Column) -> Column:
        values = day["values"]
        count = size(day["values"])

        def finalize_stats(total: Column) -> Column:
            mean = try_divide(total, count)
            sum_of_squares = aggregate(
                values, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
            )
            stddev = when(count > 1, sqrt(sum_of_squares / (count - 1)))
            stats = (
                mean,
                get(values, 0),
                get(values, count - 1),
                median_of_sorted(values),
                stddev,
            )
            return struct(
                day["date"].alias("date"),
                *(expr.alias(name) for expr, name in zip(stats, ROLLUP_COLUMNS)),
            )

        return aggregate(values, lit(0.0), lambda acc, x: acc + x, finalize_stats)

    return sort_array(
        transform(transform(dates, collect_non_null_values), aggregate_day)
    )


def roll_up_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``rollup_aggregates`` to ``value`` in groups too large for one task. The median uses a distributed sort."""
    flagged = df.select(*keys, "value", col("value").isNull().alias("is_missing"))
    ranked = with_group_position(flagged, [*keys, "is_missing"], ["value"])
    return ranked.groupBy(*keys).agg(
        *rollup_aggregates("value", ranked_quantile("value", 0.5))
    )


def site_daily_statistics(
    sensors: DataFrame,
    observations: DataFrame,
    statistics: Iterable[str] = TABLE_STATISTICS,
    median_group_limit: int = MEDIAN_GROUP_LIMIT,
) -> DataFrame:
    """Aggregate each daily sensor statistic into the five ``ROLLUP_COLUMNS`` per site and date."""
    statistics = check_statistics(statistics)
    located = sensors.where(has_position()).select("sensor_key", *SITE)
    daily = daily_statistics(
        readings_for_sensors(located, observations), statistics
    ).join(located, "sensor_key")
    daily = daily.select(
        *SITE, "date", *(col(f"sm_{name}").alias(name) for name in statistics)
    )
    daily, skewed_daily = split_hot_keys(
        daily,
        oversized_sites(site_attributes(sensors), median_group_limit).select(*SITE),
    )

    # A site-day's few sensors are in different partitions, so partial aggregation before the shuffle only adds work.
    site_day_keys = [*SITE_SORT_KEYS, "date"]
    keys = [*SITE, "statistic", "date"]
    rollups = array(
        *(
            struct(lit(name).alias("statistic"), *rollup_aggregates(name))
            for name in statistics
        )
    )
    regular_stats = (
        daily.repartition(*site_day_keys)
        .groupBy(*site_day_keys)
        .agg(rollups.alias("rolled"))
        .select(*site_day_keys, inline("rolled"))
        .select(*keys, "sensor_count", *ROLLUP_COLUMNS)
    )
    if skewed_daily is None:
        return regular_stats
    skewed_values = skewed_daily.unpivot(
        site_day_keys, list(statistics), "statistic", "value"
    )
    return regular_stats.unionByName(roll_up_large_groups(skewed_values, keys))


def site_daily_means(sensor_days: DataFrame) -> DataFrame:
    """Compute ``soil_moisture``, the unweighted mean of ``sm_mean``, and ``sensor_count`` per site and date."""
    return sensor_days.groupBy(*SITE, "date").agg(
        F.count("sm_mean").alias("sensor_count"), avg("sm_mean").alias("soil_moisture")
    )
