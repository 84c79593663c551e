"""Tests for reshaping, interpolating and joining time series."""

import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, day, create_df, sorted_tuples
from vadose.operators import series

SERIES_SCHEMA = "key int, date date, value double"
START_DATE = day("2023-12-25")

series_strategy = st.lists(
    st.dictionaries(st.integers(0, 60), st.none() | st.integers(-9, 9).map(float)),
    min_size=5,
    max_size=12,
)
fast_settings = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def on(offset: int) -> datetime.date:
    return START_DATE + datetime.timedelta(offset)


def as_rows(all_series: list[dict]) -> list[tuple]:
    return [
        (key, on(offset), value)
        for key, entries in enumerate(all_series)
        for offset, value in entries.items()
    ]


def test_fill_gaps_interpolates_by_position_and_forward_fills_trailing_nulls(spark):
    rows = as_rows(
        [dict(zip((0, 1, 2, 30, 31, 50), (None, 1.0, None, None, 4.0, None)))]
    )
    filled = series.fill_gaps(create_df(spark, SERIES_SCHEMA, rows), ["key"])
    assert [row[-1] for row in sorted_tuples(filled)] == [None, 1.0, 2.0, 3.0, 4.0, 4.0]


@fast_settings
@given(series_strategy)
def test_fill_gaps_by_days_matches_numpy_interp(spark, all_series):
    expected = []
    for key, entries in enumerate(all_series):
        known = sorted(
            (offset, value) for offset, value in entries.items() if value is not None
        )
        for offset, value in entries.items():
            filled = (
                float(np.interp(offset, *zip(*known)))
                if known and offset >= known[0][0]
                else None
            )
            expected.append((key, on(offset), value, filled))
    assert_same_rows(
        series.fill_gaps(
            create_df(spark, SERIES_SCHEMA, as_rows(all_series)), ["key"], by_days=True
        ),
        expected,
    )


@fast_settings
@given(series_strategy)
def test_pivot_and_unpivot_round_trip(spark, all_series):
    rows = as_rows([*all_series, {0: 1.0}])
    wide_df = series.pivot_calendar(
        create_df(spark, SERIES_SCHEMA, rows), ["key"], "value"
    )
    assert wide_df.columns[1:] == sorted(wide_df.columns[1:])
    assert sorted_tuples(
        series.unpivot_dates(wide_df, ["key"]).drop("label").dropna()
    ) == sorted_tuples([row for row in rows if None not in row])


@fast_settings
@given(series_strategy)
def test_as_of_join_excludes_future_and_stale_samples(spark, all_series):
    left_rows = [
        (key, on(offset))
        for key in range(len(all_series))
        for offset in (*range(75), 20)
    ]
    joined = series.join_most_recent(
        create_df(spark, "key int, date date", left_rows),
        create_df(spark, SERIES_SCHEMA, as_rows(all_series)),
        ["key"],
        "v",
        10,
    )

    def get_latest_sample(key: int, date: datetime.date) -> tuple:
        offset = max(
            (
                offset
                for offset in all_series[key]
                if 0 <= (date - on(offset)).days <= 10
            ),
            default=None,
        )
        return (None, None) if offset is None else (all_series[key][offset], on(offset))

    assert_same_rows(joined, [(*row, *get_latest_sample(*row)) for row in left_rows])


def test_pivot_with_explicit_axis_is_lazy_and_includes_every_date(spark, spark_jobs):
    df = create_df(
        spark,
        SERIES_SCHEMA,
        [
            (1, on(0), 0.25),
            (1, on(0), 0.5),
            (1, on(3), 1.0),
            (1, None, 2.0),
            (2, on(-1), 3.0),
        ],
    )
    wide_df = series.pivot_dates(df, ["key"], "value", series.DateAxis(on(0), on(2)))
    assert (
        wide_df.columns == ["key", *(str(on(offset)) for offset in range(3))]
        and not spark_jobs()
    )
    assert sorted_tuples(wide_df) == [(1, 0.5, None, None)]
    with pytest.raises(ValueError, match="1 to 3653 days"):
        series.DateAxis(on(0), on(series.MAX_DATE_COLUMNS))


def test_pivot_caps_date_columns_and_collects_earlier_dates_into_array(spark):
    df = create_df(
        spark,
        SERIES_SCHEMA,
        [(1, day("1900-01-01"), 0.125), (1, on(0), 0.5), (2, on(-3652), 0.25)],
    )
    wide_df = series.pivot_calendar(df, ["key"], "value")
    assert (
        wide_df.columns[:3] == ["key", "earlier", str(on(-3652))]
        and len(wide_df.columns) == 2 + series.MAX_DATE_COLUMNS
    )
    assert [
        {name: value for name, value in row.asDict(True).items() if value}
        for row in sorted(wide_df.collect())
    ] == [
        {
            "key": 1,
            "earlier": [{"date": day("1900-01-01"), "value": 0.125}],
            str(on(0)): 0.5,
        },
        {"key": 2, str(on(-3652)): 0.25},
    ]
    assert series.pivot_calendar(df.where("key > 2"), ["key"], "value").columns == [
        "key"
    ]


def test_unpivot_returns_null_for_unparseable_labels_and_values(spark):
    wide_df = create_df(
        spark,
        "key int, `2024-01-01` string, `2024-02-30` string, note string",
        [(1, "1d", " 0.5 ", "NaN")],
    )
    assert sorted_tuples(series.unpivot_dates(wide_df, ["key"])) == [
        (1, "2024-01-01", day("2024-01-01"), None),
        (1, "2024-02-30", None, 0.5),
        (1, "note", None, None),
    ]


def test_only_short_gaps_are_interpolated_daily(spark):
    samples = create_df(spark, SERIES_SCHEMA, as_rows([{0: 0.0, 2: 1.0, 5: 4.0}]))
    assert sorted_tuples(
        series.interpolate_daily(samples, ["key"], longest_gap_days=2).drop("key")
    ) == [
        (on(0), 0.0, False),
        (on(1), 0.5, True),
        (on(2), 1.0, False),
        (on(5), 4.0, False),
    ]


def test_union_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    first = create_df(spark, "key int, a double", [(1, 0.5)])
    second = create_df(spark, "b double, key int", [(2.0, 1)])
    assert sorted_tuples(series.union_series(first, first, second)) == [
        (1, None, 2.0),
        (1, 0.5, None),
        (1, 0.5, None),
    ]
