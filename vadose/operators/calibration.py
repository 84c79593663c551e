"""Pairwise linear regressions between a station's sensors, for drift detection and gap filling.

``depth_neighbour_fits`` pairs only sensors at adjacent depths, so it scales to stations of any size.
``sensor_pair_fits`` covers all pairs, so it is quadratic in a station's sensor count; it splits large stations into
blocks to distribute the work. Both join whole series rather than daily rows, and fit each pair in the task that
joins it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from vadose.functions.geometry import clamp
from vadose.functions.statistics import linear_fit
from vadose.functions.values import MOISTURE_RANGE, finite_or_null
from vadose.operators.balancing import large_table, lookup_table, get_shuffle_partitions
from vadose.operators.ranking import with_group_position
from vadose.operators.series import interpolate_daily, packed_series, padded_series
from vadose.schemas import STATION
from vadose.storage import materialize

SENSORS_PER_BLOCK = 64


def sensor_pair_fits(
    sensors: DataFrame,
    valid_days: DataFrame,
    min_days: int = 10,
    block_size: int = SENSORS_PER_BLOCK,
) -> DataFrame:
    """Regress each sensor's daily mean on every other sensor at its station with at least ``min_days`` in common."""
    series = _daily_series(valid_days, min_days).join(
        sensors.select("sensor_key", *STATION), "sensor_key"
    )
    return _fits(_pair_series(materialize(series), block_size), min_days)


def depth_neighbour_fits(
    sensors: DataFrame, valid_days: DataFrame, min_days: int = 10
) -> DataFrame:
    """Like ``sensor_pair_fits``, but only for sensors at adjacent depths.

    Sensors are ordered by mid-depth (nulls first), then by key. Those with fewer than ``min_days`` valid days are
    excluded before ranking, so the sensors on either side of them are paired with each other.
    """
    depths = sensors.select(
        "sensor_key",
        *STATION,
        finite_or_null(col("depth_from") + col("depth_to")).alias("depth"),
    )
    series = _daily_series(valid_days, min_days).join(depths, "sensor_key")
    ranked = with_group_position(series, STATION, ["depth", "sensor_key"])
    series_struct = struct("sensor_key", "first", "last", "means")
    upper = ranked.select(*STATION, "position", series_struct.alias("a"))
    lower = ranked.select(
        *STATION, (col("position") - 1).alias("position"), series_struct.alias("b")
    )
    return _fits(upper.join(large_table(lower), [*STATION, "position"]), min_days)


def fill_from_partners(
    daily: DataFrame, fits: DataFrame, min_r_squared: float = 0.7, max_gap_days: int = 4
) -> DataFrame:
    """Impute missing ``sm_mean`` values, returning ``soil_moisture`` and its ``origin`` for every sensor-day.

    In order of precedence, a day is ``observed``; predicted from the best-fitting ``partner`` observed that day;
    ``interpolated`` across a short enough gap; or ``unfilled``. Imputed values are never used to impute others.
    """
    join_keys = ["sensor_key", "date"]
    observed = daily.dropna()
    r_squared = F.round("r_squared", 6)
    estimate = clamp(col("intercept") + col("slope") * col("sm_mean"), *MOISTURE_RANGE)
    candidates = fits.where(r_squared >= min_r_squared).join(
        observed.toDF("partner_key", "date", "sm_mean"), "partner_key"
    )
    best_candidate = F.max(
        struct(
            r_squared,
            bitwise_not("partner_key"),
            "partner_key",
            estimate.alias("estimate"),
        )
    )
    interpolated = interpolate_daily(
        observed.withColumnRenamed("sm_mean", "value"), ["sensor_key"], max_gap_days
    )
    sources = {
        "observed": col("sm_mean"),
        "partner": col("best.estimate"),
        "interpolated": col("value"),
    }
    origin = coalesce(
        *(when(value.isNotNull(), name) for name, value in sources.items()),
        lit("unfilled"),
    )
    return (
        daily.join(
            large_table(
                candidates.groupBy(*join_keys).agg(best_candidate.alias("best"))
            ),
            join_keys,
            "left",
        )
        .join(large_table(interpolated.where("is_interpolated")), join_keys, "left")
        .select(
            *join_keys,
            coalesce(*sources.values()).alias("soil_moisture"),
            origin.alias("origin"),
            when(origin == "partner", col("best.partner_key")).alias("partner_key"),
        )
    )


def _fits(pairs: DataFrame, min_days: int) -> DataFrame:
    """Fit a linear regression in both directions for each pair of series ``a`` and ``b``."""
    fits = (
        _shared_days(pairs, min_days)
        .groupBy("key_a", "key_b")
        .agg(
            count("*").alias("shared_days"),
            linear_fit("mean_a", "mean_b").alias("fit_a"),
            linear_fit("mean_b", "mean_a").alias("fit_b"),
        )
        .where(col("shared_days") >= min_days)
    )
    stacked_fits = stack(lit(2), "key_a", "key_b", "fit_a", "key_b", "key_a", "fit_b")
    r_squared = (col("fit.correlation") ** 2).alias("r_squared")
    return fits.select(
        stacked_fits.alias("sensor_key", "partner_key", "fit"), "shared_days"
    ).select(
        "sensor_key",
        "partner_key",
        "shared_days",
        "fit.slope",
        "fit.intercept",
        r_squared,
    )


def _daily_series(valid_days: DataFrame, min_days: int) -> DataFrame:
    """Build a ``means`` array per sensor, with one entry per day from its ``first`` to its ``last`` valid date."""
    means = padded_series(col("days"), sequence("first", "last"), "sm_mean")["sm_mean"]
    return (
        valid_days.groupBy("sensor_key")
        .agg(
            F.min("date").alias("first"),
            F.max("date").alias("last"),
            packed_series("sm_mean").alias("days"),
        )
        .where(size("days") >= min_days)
        .select("sensor_key", "first", "last", means.alias("means"))
    )


def _pair_series(series: DataFrame, block_size: int) -> DataFrame:
    """Return each unordered pair of a station's series as ``a`` and ``b``, using a blocked self-join."""
    station_sizes = series.groupBy(*STATION).count().where(col("count") > 1)
    block_count = ceil(col("count") / block_size)
    replicated = series.join(lookup_table(station_sizes), list(STATION)).select(
        *STATION,
        struct("sensor_key", "first", "last", "means").alias("series"),
        pmod(xxhash64("sensor_key"), block_count).alias("own_block"),
        explode(sequence(lit(0), block_count - 1)).alias("other_block"),
    )
    left = replicated.withColumnsRenamed(
        {"series": "a", "own_block": "block_a", "other_block": "block_b"}
    )
    right = replicated.withColumnsRenamed(
        {"series": "b", "own_block": "block_b", "other_block": "block_a"}
    )
    join_keys = [*STATION, "block_a", "block_b"]
    # Use a fixed partition count: adaptive execution would coalesce by input size, which greatly understates the work.
    num_partitions = get_shuffle_partitions(series.sparkSession)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .where(col("a.sensor_key") < col("b.sensor_key"))
    )


def _shared_days(pairs: DataFrame, min_days: int) -> DataFrame:
    """Return ``mean_a`` and ``mean_b`` for each day on which both series in a pair have a value."""
    start = greatest("a.first", "b.first")
    length = datediff(least("a.last", "b.last"), start) + 1
    keys = [col(f"{side}.sensor_key").alias(f"key_{side}") for side in "ab"]
    overlaps = [
        F.slice(f"{side}.means", datediff(start, f"{side}.first") + 1, length).alias(
            f"mean_{side}"
        )
        for side in "ab"
    ]
    return (
        pairs.where(length >= min_days)
        .select(*keys, inline(arrays_zip(*overlaps)))
        .dropna()
    )
