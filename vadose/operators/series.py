"""Dated series: packing, padding, pivoting, interpolating and joining by time.

A series has at most one entry per date, so its length is bounded by the calendar however many readings or scenes
lie behind it. That is what makes it safe to hold one series in an array or a window.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    date_add,
    datediff,
    explode,
    explode_outer,
    expr,
    floor,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from vadose.functions.values import parse_decimal, parse_iso_date
from vadose.storage import materialize_with_metrics

# Ten years. Planning time grows with the columns, and spreadsheets and GIS tools take few more.
MAX_DATE_COLUMNS = 3653


@dataclass(frozen=True)
class DateAxis:
    """The date columns of a wide table: every day from ``first`` to ``last``, at most ``MAX_DATE_COLUMNS``."""

    first: datetime.date
    last: datetime.date

    def __post_init__(self):
        if not 0 <= (self.last - self.first).days < MAX_DATE_COLUMNS:
            raise ValueError(
                f"An axis has 1 to {MAX_DATE_COLUMNS} days, unlike {self.first} to {self.last}."
            )

    @property
    def labels(self) -> list[str]:
        """Each day as ``yyyy-MM-dd``, ascending."""
        return [
            str(self.first + datetime.timedelta(day))
            for day in range((self.last - self.first).days + 1)
        ]


def packed_series(*values: str) -> Column:
    """Aggregate one row per date into an array of structs (date, values...) in date order."""
    return sort_array(collect_list(struct("date", *values)))


def padded_series(series: Column, axis: Column, *values: str) -> Column:
    """A packed series, possibly null, with an entry of nulls for each date of ``axis`` that it lacks."""
    series = coalesce(
        series,
        array().cast(f"array<struct<date: date, {': void, '.join(values)}: void>>"),
    )
    blanks = transform(
        array_except(axis, series["date"]),
        lambda date: struct(
            date.alias("date"), *(lit(None).alias(name) for name in values)
        ),
    )
    return sort_array(concat(series, blanks))


def date_axes(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``dates``: the ascending distinct dates of each group."""
    return samples.groupBy(*keys).agg(sort_array(collect_set("date")).alias("dates"))


def series_arrays(
    owners: DataFrame, samples: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Each owner's samples as the aligned lists ``sample_dates`` and ``sample_values``; empty without samples."""
    packed = samples.groupBy(*keys).agg(packed_series("value").alias("series"))
    return owners.join(packed, list(keys), "left").select(
        *owners.columns,
        coalesce("series.date", array()).alias("sample_dates"),
        coalesce("series.value", array()).alias("sample_values"),
    )


def union_series(*tables: DataFrame) -> DataFrame:
    """Stack tables from several sources by column name. Repeats stay, and absent columns are null."""
    return reduce(
        lambda stacked, table: stacked.unionByName(table, allowMissingColumns=True),
        tables,
    )


def pivot_dates(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    axis: DateAxis,
    others: str | None = None,
) -> DataFrame:
    """A row per key and a column per day of the axis, null without a value. Of a repeated date the greatest counts.

    The columns are known without looking at the rows, so this runs no job, and a stream's batches all get the same.
    Values off the axis are left out, unless ``others`` names a column for them as a packed series.
    """
    date = col("date")
    is_on_axis = date.between(axis.first, axis.last)
    days = (
        rows.where(date.isNotNull() if others else is_on_axis)
        .groupBy(*keys, date)
        .agg(F.max(value).alias(value))
    )
    series = days.groupBy(*keys).agg(packed_series(value).alias("_series"))
    on_axis = F.filter(
        "_series", lambda entry: entry["date"].between(axis.first, axis.last)
    )
    cells = padded_series(
        col("_on_axis"), sequence(lit(axis.first), lit(axis.last)), value
    )[value]
    # Unpacked by a generator, the cells are computed once and not for every column.
    packed = series.withColumn("_on_axis", on_axis).withColumn(
        "_cells", explode_outer(array(cells))
    )
    rest = [array_except("_series", "_on_axis").alias(others)] if others else []
    return packed.select(
        *keys,
        *rest,
        *(expr(f"_cells[{n}] AS `{day}`") for n, day in enumerate(axis.labels)),
    )


def pivot_calendar(
    rows: DataFrame, keys: Sequence[str], value: str, most_days: int = MAX_DATE_COLUMNS
) -> DataFrame:
    """``pivot_dates`` from the first date of the rows to their last. Without rows there are only the keys.

    Of a longer span than ``most_days``, the latest days get columns, and all before them stay in the packed series
    ``earlier``. So one reading that is dated 1900 neither adds 45,000 columns nor is lost.
    """
    rows, span = materialize_with_metrics(
        rows.select(*keys, "date", value), first=F.min("date"), last=F.max("date")
    )
    if span["last"] is None:
        return rows.select(*keys).limit(0)
    if (span["last"] - span["first"]).days < most_days:
        return pivot_dates(rows, keys, value, DateAxis(**span))
    latest = DateAxis(span["last"] - datetime.timedelta(most_days - 1), span["last"])
    return pivot_dates(rows, keys, value, latest, others="earlier")


def unpivot_dates(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All other columns as rows of ``label``, ``date`` (null if the label is none) and a numeric ``value``."""
    labels = [name for name in wide.columns if name not in keys]
    as_text = wide.select(
        *keys, *(col(f"`{label}`").cast("string") for label in labels)
    )
    return as_text.unpivot(list(keys), None, "label", "cell").select(
        *keys,
        "label",
        parse_iso_date(col("label")).alias("date"),
        parse_decimal(col("cell")).alias("value"),
    )


def fill_gaps(
    rows: DataFrame, keys: Sequence[str], *, by_days: bool = False
) -> DataFrame:
    """Add ``filled``: ``value`` with inner gaps bridged by a straight line and the last value carried forward.

    Entries count as equally spaced, unless the line is drawn ``by_days``. Leading gaps stay null.
    """
    timeline = Window.partitionBy(*keys).orderBy("date")
    value = col("value")
    step = col("_step")
    before = col("_before")
    after = col("_after")
    share = try_divide(step - before["_step"], after["_step"] - before["_step"])
    on_line = before["value"] + (after["value"] - before["value"]) * share
    return (
        rows.withColumn(
            "_step", unix_date("date") if by_days else row_number().over(timeline)
        )
        .withColumn("_known", when(value.isNotNull(), struct(step, value)))
        .select(
            "*",
            expr("lag(_known) IGNORE NULLS").over(timeline).alias("_before"),
            expr("lead(_known) IGNORE NULLS").over(timeline).alias("_after"),
        )
        .select(
            *rows.columns, coalesce(value, on_line, before["value"]).alias("filled")
        )
    )


def interpolate_daily(
    samples: DataFrame, keys: Sequence[str], longest_gap_days: int
) -> DataFrame:
    """The samples, plus a row on the straight line for every day between two that are close enough."""
    timeline = Window.partitionBy(*keys).orderBy("date")
    value = col("value")
    gap = col("gap")
    elapsed = col("elapsed")
    segments = samples.select(
        *keys,
        "date",
        "value",
        datediff(lead("date").over(timeline), "date").alias("gap"),
        (lead("value").over(timeline) - value).alias("change"),
    )
    days = sequence(lit(0), when(gap <= longest_gap_days, gap - 1).otherwise(0))
    return segments.withColumn("elapsed", explode(days)).select(
        *keys,
        date_add("date", elapsed).alias("date"),
        when(elapsed > 0, value + col("change") * elapsed / gap)
        .otherwise(value)
        .alias("value"),
        (elapsed > 0).alias("is_interpolated"),
    )


def join_most_recent(
    rows: DataFrame, samples: DataFrame, keys: Sequence[str], name: str, days: int
) -> DataFrame:
    """Add ``<name>`` and ``<name>_date`` from the key's latest sample up to ``days`` before each row's date.

    Each sample is valid until the next one or until it is too old. That span touches at most two blocks of
    ``days + 1`` days, so the match is an equi-join on key and block, and ``rows`` may repeat a key and date freely.
    """
    day = unix_date("date")
    next_day = lead(day).over(Window.partitionBy(*keys).orderBy("date"))
    spans = samples.select(
        *keys,
        col("value").alias(name),
        col("date").alias(f"{name}_date"),
        day.alias("_from"),
        least(day + days, next_day - 1).alias("_to"),
    )
    blocks = sequence(floor(col("_from") / (days + 1)), floor(col("_to") / (days + 1)))
    spans = spans.withColumn("_block", explode(blocks)).withColumnsRenamed(
        {key: f"_{key}" for key in keys}
    )
    matches = [col(key) == col(f"_{key}") for key in keys]
    matches += [
        floor(day / (days + 1)) == col("_block"),
        day.between(col("_from"), col("_to")),
    ]
    return rows.join(spans, matches, "left").select(*rows.columns, name, f"{name}_date")
