"""Network calendars: the date range from a network's first observation to its last, shared by all its sensors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    when,
)

from vadose.functions.values import MOISTURE_RANGE, mask_out_of_range
from vadose.operators.balancing import large_table, lookup_table
from vadose.operators.daily import daily_means, daily_statistics
from vadose.operators.sensors import readings_for_sensors
from vadose.operators.series import date_axes, packed_series, padded_series
from vadose.schemas import NETWORK
from vadose.storage import materialize


def with_calendar(
    sensors: DataFrame, daily: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add per-sensor ``aggregates`` of ``daily``, plus ``calendar_start``, ``calendar_end`` and ``network_size``.

    Sensors without data are kept with null aggregates. The calendar is null if the whole network has no data.
    """
    date_bounds = [F.min("date").alias("_first"), F.max("date").alias("_last")]
    per_sensor = daily.groupBy("sensor_key").agg(*date_bounds, *aggregates)
    sensor_summaries = materialize(
        sensors.join(large_table(per_sensor), "sensor_key", "left")
    )
    calendars = sensor_summaries.groupBy(*NETWORK).agg(
        F.min("_first").alias("calendar_start"),
        F.max("_last").alias("calendar_end"),
        count("*").alias("network_size"),
    )
    return sensor_summaries.join(lookup_table(calendars), list(NETWORK)).drop(
        "_first", "_last"
    )


def calendar_days() -> Column:
    """Return the number of days in a row's calendar, or 0 if the calendar is null."""
    return coalesce(datediff("calendar_end", "calendar_start") + 1, lit(0)).cast("long")


def calendar_series(
    sensors: DataFrame, daily: DataFrame, *value_cols: str
) -> DataFrame:
    """Add to each sensor its network's ``dates`` and a ``series`` with one (date, values...) entry per date."""
    return pad_to_calendar(
        with_calendar(sensors, daily, packed_series(*value_cols).alias("series")),
        *value_cols
    )


def pad_to_calendar(sensors: DataFrame, *value_cols: str) -> DataFrame:
    """Like ``calendar_series``, for sensors that already have calendar bounds and a packed ``series``."""
    with_dates = sensors.withColumn(
        "dates", coalesce(sequence("calendar_start", "calendar_end"), array())
    )
    return with_dates.withColumn(
        "series", padded_series(col("series"), col("dates"), *value_cols)
    )


def daily_calendar(sensors: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per sensor and network calendar day, with the valid mean or the reason it is null."""
    sensors = sensors.select("sensor_key", *NETWORK)
    padded = calendar_series(
        sensors,
        daily_means(readings_for_sensors(sensors, observations)),
        "reading_count",
        "raw_mean",
    )
    day_state = (
        when(col("reading_count").isNull(), "silent")
        .when(col("reading_count") == 0, "missing")
        .when(col("raw_mean").between(*MOISTURE_RANGE), "valid")
        .otherwise("out_of_range")
    )
    return padded.select("sensor_key", *NETWORK, inline("series")).select(
        "sensor_key",
        "date",
        *NETWORK,
        mask_out_of_range("raw_mean").alias("sm_mean"),
        day_state.alias("day_state")
    )


def daily_sums(
    sensors: DataFrame, observations: DataFrame, empty_sum_zero: bool = False
) -> DataFrame:
    """Return each sensor's masked ``sm_sum`` for every date on which any sensor in its network has a row.

    Days without values are null, because 0 would be mistaken for dry soil. With ``empty_sum_zero`` they are 0,
    matching array libraries that store a network's readings on a shared time axis.
    """
    daily = daily_statistics(readings_for_sensors(sensors, observations), ["sum"])
    value_cols = ("reading_count", "sm_sum")
    series = with_calendar(
        sensors.select("sensor_key", *NETWORK),
        daily,
        packed_series(*value_cols).alias("series"),
    )
    network_dates = date_axes(
        series.select(*NETWORK, explode("series.date").alias("date")), NETWORK
    )
    daily_sum = when(col("reading_count") > 0, col("sm_sum")).otherwise(
        0.0 if empty_sum_zero else None
    )
    return (
        series.join(lookup_table(network_dates), list(NETWORK))
        .select(
            "sensor_key",
            inline(padded_series(col("series"), col("dates"), *value_cols)),
        )
        .select("sensor_key", "date", daily_sum.alias("sm_sum"))
    )


def data_gaps(sensors: DataFrame, observations: DataFrame) -> DataFrame:
    """Find each maximal run of calendar days with no valid mean by comparing adjacent valid dates, without padding."""
    valid_dates_agg = sort_array(
        collect_list(when(col("sm_mean").isNotNull(), col("date")))
    ).alias("valid")
    means = daily_means(readings_for_sensors(sensors, observations))
    sensor_summaries = with_calendar(
        sensors.select("sensor_key", *NETWORK), means, valid_dates_agg
    )
    valid_dates = coalesce("valid", array())
    first_date = col("calendar_start")
    last_date = col("calendar_end")
    gap_bounds = arrays_zip(
        concat(array(date_sub(first_date, 1)), valid_dates).alias("before"),
        concat(valid_dates, array(date_add(last_date, 1))).alias("after"),
    )
    gap_start = date_add("before", 1)
    gap_end = date_sub("after", 1)
    gap_kind = (
        when((gap_start == first_date) & (gap_end == last_date), "whole")
        .when(gap_start == first_date, "leading")
        .when(gap_end == last_date, "trailing")
        .otherwise("inner")
    )
    return (
        sensor_summaries.select("sensor_key", first_date, last_date, inline(gap_bounds))
        .where(gap_start <= gap_end)
        .select(
            "sensor_key",
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            (datediff(gap_end, gap_start) + 1).cast("long").alias("gap_days"),
            gap_kind.alias("gap_kind"),
        )
    )
