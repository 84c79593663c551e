"""Time series dynamics: drydown rates, level shifts and temporal stability relative to the network.

Window functions are partitioned by sensor, so their size is bounded by the date range. Comparisons within a large
station or a network use a range-partitioned sort or an aggregation, so they scale to any group size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    get,
    greatest,
    hypot,
    lit,
    log,
    median,
    min_by,
    monotonically_increasing_id,
    regr_slope,
    row_number,
    shiftright,
    size,
    stddev_samp,
    unix_date,
    when,
)

from vadose.functions.values import TOLERANCE
from vadose.operators.balancing import (
    large_table,
    lookup_table,
    split_hot_keys,
    partition_count_for_rows,
)
from vadose.operators.ranking import with_group_position
from vadose.schemas import NETWORK, PRECIPITATION, SITE, STATION
from vadose.storage import materialize

# Wet-day thresholds: rainfall in mm or, if rainfall is unknown, the rise in soil moisture in m^3/m^3.
WET_RAIN, WET_RISE = 1.0, 0.01
# Residual moisture is assumed to be this far below the sensor's minimum daily mean.
RESIDUAL_MARGIN = 0.01
# Maximum number of sensors per station to compare within a single task.
STATION_SENSOR_LIMIT = 128
_LEAST_DECAY = 1e-6
_STATION_DAY = ["station_id", "day"]


def drydown_rates(
    sensors: DataFrame, valid_days: DataFrame, rain: DataFrame, min_days: int = 5
) -> DataFrame:
    """Compute each sensor's ``tau_days``: the median e-folding time of its moisture above the ``residual``.

    A *drydown* is a run of at least ``min_days`` consecutive dry days immediately after a wet day. ``rain`` holds the
    ``precipitation`` per station and date. Only drydowns with decreasing moisture have a time constant.
    """
    day = unix_date("date")
    value = col("sm_mean")
    is_wet = col("is_wet")
    rain_flags = rain.select(
        *STATION, "date", (F.round(PRECIPITATION, 9) >= WET_RAIN).alias("is_rainy")
    )
    lagged_rain_flags = (
        rain_flags.withColumn("lag", explode(lit([0, 1])))
        .groupBy(*STATION, date_add("date", col("lag")).alias("date"))
        .agg(
            *(
                F.max(when(col("lag") == lag, col("is_rainy"))).alias(
                    f"rainy_{lag}_ago"
                )
                for lag in (0, 1)
            )
        )
    )
    sensor_window = Window.partitionBy("sensor_key").orderBy("date")
    is_consecutive = datediff("date", F.lag("date").over(sensor_window)) == 1
    has_risen = is_consecutive & (
        F.round(value - F.lag(value).over(sensor_window), 9) >= WET_RISE
    )
    runs = (
        valid_days.join(sensors.select("sensor_key", *STATION), "sensor_key")
        .join(lookup_table(lagged_rain_flags), [*STATION, "date"], "left")
        .withColumn("is_wet", coalesce("rainy_0_ago", has_risen, lit(False)))
        .withColumns(
            {
                "residual": F.min(value).over(Window.partitionBy("sensor_key"))
                - RESIDUAL_MARGIN,
                "follows_wet": when(
                    is_consecutive, F.lag(is_wet).over(sensor_window)
                ).otherwise(col("rainy_1_ago")),
                # Gaps and islands: the date minus the running count of dry days is constant within a run.
                "run": when(~is_wet, day - count_if(~is_wet).over(sensor_window)),
            }
        )
        .groupBy("sensor_key", "residual", "run")
        .agg(
            ((count("run") >= min_days) & min_by("follows_wet", "date")).alias(
                "is_drydown"
            ),
            regr_slope(log(value - col("residual")), day).alias("slope"),
        )
    )
    tau = when(col("is_drydown") & (col("slope") < -_LEAST_DECAY), -1 / col("slope"))
    rates = runs.groupBy("sensor_key").agg(
        count_if("is_drydown").alias("drydown_count"),
        count(tau).alias("falling_count"),
        F.max("residual").alias("residual"),
        median(tau).alias("tau_days"),
    )
    return (
        sensors.select("sensor_key")
        .join(rates, "sensor_key", "left")
        .fillna(0, ["drydown_count", "falling_count"])
    )


def level_shifts(
    sensors: DataFrame,
    valid_days: DataFrame,
    min_shift: float = 0.05,
    window_days: int = 30,
    min_days: int = 20,
    *,
    day_count: int | None = None,
    station_limit: int = STATION_SENSOR_LIMIT,
) -> DataFrame:
    """Detect when a sensor's level shifts relative to others at its station, e.g. after replacement or recalibration.

    ``step`` is the sensor's mean over the ``window_days`` starting on a date minus its mean over the preceding window.
    Each window needs at least ``min_days`` values. ``shift`` is the step minus the neighbours' median step, which
    removes the weather signal. Only the largest shift within ``window_days`` on either side is reported, with ties
    going to the earliest.

    ``day_count`` is the approximate row count of ``valid_days`` and avoids evaluating it just to size the partitions.
    Stations with more than ``station_limit`` sensors are spread across partitions. Neither option affects the result.
    """
    sensor_window = Window.partitionBy("sensor_key").orderBy("day")

    def rolling_mean(start_offset: int) -> Column:
        frame = sensor_window.rangeBetween(start_offset, start_offset + window_days - 1)
        return when(count("*").over(frame) >= min_days, avg("sm_mean").over(frame))

    num_partitions = partition_count_for_rows(
        valid_days.sparkSession, valid_days.count() if day_count is None else day_count
    )
    by_sensor = valid_days.repartition(num_partitions, "sensor_key").withColumn(
        "day", unix_date("date")
    )
    steps = by_sensor.select(
        "sensor_key",
        "day",
        (rolling_mean(0) - rolling_mean(-window_days)).alias("step"),
    ).dropna()

    # Use a surrogate key for the station, as its three string columns would otherwise dominate the shuffle size.
    stations = sensors.groupBy(*STATION).count().where(col("count") > 1)
    stations = materialize(
        stations.withColumn("station_id", monotonically_increasing_id())
    )
    station_ids = (
        sensors.select("sensor_key", *STATION)
        .join(stations, list(STATION))
        .select("sensor_key", "station_id")
    )
    station_steps = steps.join(lookup_table(station_ids), "sensor_key")
    station_steps, hot_steps = split_hot_keys(
        station_steps, stations.where(col("count") > station_limit).select("station_id")
    )
    ranked = _rank_within_partitions(
        station_steps.repartition(num_partitions, "station_id")
    )
    if hot_steps is not None:
        ranked = ranked.unionByName(_rank_across_partitions(hot_steps))

    neighbour_count = col("group_size") - 1
    magnitude = F.abs("shift")
    offset = col("position") - _median_window_start()
    lower, upper = (
        get("middle", (n + (n >= offset).cast("int")).cast("int"))
        for n in (lit(0), 1 - neighbour_count % 2)
    )
    max_before, max_after = (
        F.max(magnitude).over(sensor_window.rangeBetween(*bounds))
        for bounds in ((-window_days, -1), (1, window_days))
    )
    is_suppressed = coalesce(
        (magnitude - max_before < TOLERANCE) | (max_after - magnitude >= TOLERANCE),
        lit(False),
    )
    return (
        ranked.where(neighbour_count > 0)
        .withColumn("shift", col("step") - (lower + upper) / 2)
        .where(min_shift - magnitude < 2 * TOLERANCE)
        .withColumn("is_outdone", is_suppressed)
        .where((min_shift - magnitude < TOLERANCE) & ~col("is_outdone"))
        .withColumns(
            {"date": date_from_unix_date("day"), "neighbour_count": neighbour_count}
        )
        .select("sensor_key", "date", "step", "neighbour_count", "shift")
    )


def _median_window_start() -> Column:
    """Return the start index of the three sorted steps needed to compute any leave-one-out median."""
    return shiftright(greatest(col("group_size") - 2, lit(0)), 1)


def _rank_within_partitions(steps: DataFrame) -> DataFrame:
    """Rank steps within each station-day, adding ``position``, ``group_size`` and the three ``middle`` steps."""
    step_window = Window.partitionBy(*_STATION_DAY).orderBy("step")
    sorted_steps = collect_list("step").over(
        step_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        steps.withColumns(
            {
                "position": (row_number().over(step_window) - 1).cast("long"),
                "steps": sorted_steps,
            }
        )
        .withColumn("group_size", size("steps").cast("long"))
        .withColumn(
            "middle", F.slice("steps", (_median_window_start() + 1).cast("int"), 3)
        )
        .drop("steps")
    )


def _rank_across_partitions(steps: DataFrame) -> DataFrame:
    """Rank steps like ``_rank_within_partitions``, but for stations of any size, at the cost of several shuffles."""
    ranked = with_group_position(steps, _STATION_DAY, ["step"])
    offset = col("position") - _median_window_start()
    middle_steps = ranked.where(offset.between(0, 2)).groupBy(*_STATION_DAY)
    middle_steps = middle_steps.agg(
        array(*(F.max(when(offset == n, col("step"))) for n in range(3))).alias(
            "middle"
        )
    )
    return ranked.join(large_table(middle_steps), _STATION_DAY)


def representative_sites(
    site_days: DataFrame, min_sites: int = 3, min_days: int = 10
) -> DataFrame:
    """Rank each network's sites by how consistently their ``soil_moisture`` tracks the network mean.

    Uses the temporal stability method of Vachaud et al. (1985): ``score`` combines the mean and standard deviation of
    a site's relative differences from the network mean. The site with ``place`` 1 is the most representative.
    """
    days = materialize(site_days)
    value = col("soil_moisture")
    network_mean = col("network_mean")
    network_means = days.groupBy(*NETWORK, "date").agg(
        when(count("*") >= min_sites, avg(value)).alias("network_mean")
    )
    relative_difference = (value - network_mean) / network_mean
    scores = (
        days.join(
            lookup_table(network_means.where(network_mean > 0)), [*NETWORK, "date"]
        )
        .groupBy(*SITE)
        .agg(
            count("*").alias("day_count"),
            avg(relative_difference).alias("mean_difference"),
            stddev_samp(relative_difference).alias("std_difference"),
        )
        .where(col("day_count") >= min_days)
        .withColumn("score", hypot("mean_difference", "std_difference"))
    )
    ranked = with_group_position(
        scores.withColumn("rounded", F.round("score", 9)),
        NETWORK,
        ["rounded", *SITE[2:]],
    )
    return ranked.select(*scores.columns, (col("position") + 1).alias("place"))
