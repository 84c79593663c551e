"""Remove level shifts caused by sensor replacement or recalibration from long daily series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from vadose.functions.values import MOISTURE_RANGE
from vadose.operators.balancing import lookup_table
from vadose.schemas import STATION

# Minimum number of neighbours for their median to be robust to a level shift in one of them.
MIN_ROBUST_NEIGHBOURS = 3


def flag_neighbour_induced_shifts(
    shifts: DataFrame, sensors: DataFrame, window_days: int = 30
) -> DataFrame:
    """Add ``is_echo`` to the output of ``level_shifts``, flagging shifts that are artefacts of a neighbour's shift.

    With fewer than ``MIN_ROBUST_NEIGHBOURS`` neighbours, a shift in one sensor makes the others appear to shift the
    other way. Among opposing shifts at a station within ``window_days``, only the largest is treated as real. With only
    two sensors the shifts are equal and opposite, so the larger absolute ``step`` breaks the tie. If the steps also
    tie, both shifts are flagged as artefacts.
    """
    is_ambiguous = col("neighbour_count") < MIN_ROBUST_NEIGHBOURS
    is_upward = col("shift") > 0
    # A station has at most three ambiguous shifts per day, so the window size is bounded by the date range.
    station_window = (
        Window.partitionBy(*STATION)
        .orderBy(unix_date("date"))
        .rangeBetween(-window_days, window_days)
    )
    magnitude = array(*(F.round(F.abs(name), 9) for name in ("shift", "step")))
    max_rise, max_fall = (
        F.max(when(direction, magnitude)).over(station_window)
        for direction in (is_upward, ~is_upward)
    )
    is_induced = coalesce(
        when(is_upward, max_fall).otherwise(max_rise) >= magnitude, lit(False)
    ).alias("is_echo")
    ambiguous_shifts = shifts.where(is_ambiguous).join(
        sensors.select("sensor_key", *STATION), "sensor_key"
    )
    return ambiguous_shifts.select(*shifts.columns, is_induced).union(
        shifts.where(~is_ambiguous).select("*", lit(False))
    )


def homogenise_daily_means(valid_days: DataFrame, shifts: DataFrame) -> DataFrame:
    """Adjust each day's ``sm_mean`` to its sensor's latest level, so that it is comparable with future readings.

    ``adjustment`` is the sum of all later shifts and is added to the ``measured`` mean. The result is clamped to the
    valid range so that the driest and wettest days are not dropped from baselines. Sensors without shifts are unchanged.
    """

    def add_if_later(acc: Column, shift: Column) -> Column:
        return acc + when(shift["date"] > col("date"), shift["shift"]).otherwise(0.0)

    sensor_shifts = shifts.groupBy("sensor_key").agg(
        sort_array(collect_list(struct("date", "shift"))).alias("jumps")
    )
    adjustment = coalesce(aggregate("jumps", lit(0.0), add_if_later), lit(0.0))
    lower_bound, upper_bound = (lit(float(limit)) for limit in MOISTURE_RANGE)
    return valid_days.join(lookup_table(sensor_shifts), "sensor_key", "left").select(
        "sensor_key",
        "date",
        least(greatest(col("sm_mean") + adjustment, lower_bound), upper_bound).alias(
            "sm_mean"
        ),
        col("sm_mean").alias("measured"),
        adjustment.alias("adjustment"),
    )
