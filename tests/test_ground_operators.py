"""Tests for the daily, site and quality operators against hand-computed results."""

import pytest

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    day,
    create_df,
    reading,
    table,
    sorted_tuples,
)
from vadose.operators import calendars, daily, quality, sites
from vadose.operators.sensors import select_series, static_attributes
from vadose.sources.tables import SchemaError

# Each case pairs one day's readings with the expected mean, median, min, max, sum and stddev after masking.
DAILY_STATS_CASES = [
    ([0.125, 0.375], (0.25, 0.25, 0.125, 0.375, 0.5, 0.125)),
    ([0.25], (0.25, 0.25, 0.25, 0.25, 0.25, 0.0)),
    ([0.25, 0.5, -9999.0], (None, 0.25, None, 0.5, None, None)),
    ([0.25, 1.25], (0.75, 0.75, 0.25, None, None, 0.5)),
    ([0.0, 1.0], (0.5, 0.5, 0.0, 1.0, 1.0, 0.5)),
    ([-999.0, -999.0], (None, None, None, None, None, 0.0)),
    ([None, NAN, INF, 0.5], (0.5, 0.5, 0.5, 0.5, 0.5, 0.0)),
    ([None, NAN], (None,) * 6),
]


def single_day_observations(spark, series: list[list]):
    rows = [
        reading("2024-01-01 23:59", value, sensor_key=key)
        for key, values in enumerate(series)
        for value in values
    ]
    return table(spark, "observations", rows)


def test_range_mask_is_applied_after_aggregation(spark):
    result = daily.daily_statistics(
        single_day_observations(spark, [values for values, _ in DAILY_STATS_CASES])
    ).drop("reading_count")
    assert_same_rows(
        result,
        [
            (key, day("2024-01-01"), *expected)
            for key, (_, expected) in enumerate(DAILY_STATS_CASES)
        ],
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"screen_readings": True}, (2, 0.5, 0.25)),
        ({"valid_range": None, "sample": True}, (3, 2.0, 6.8125**0.5)),
        ({"valid_range": (0, 2)}, (3, 2.0, None)),
    ],
)
def test_masking_options(spark, options, expected):
    result = daily.daily_statistics(
        single_day_observations(spark, [[0.25, 0.75, 5.0]]), ["mean", "std"], **options
    )
    assert_same_rows(result.drop("sensor_key", "date"), [expected])


def test_invalid_statistics_and_percentiles_are_rejected():
    with pytest.raises(ValueError, match="Unknown statistic 'mode'"):
        daily.daily_statistics(None, ["mean", "mode"])
    with pytest.raises(ValueError, match="from 0 to 100"):
        daily.daily_percentiles(None, [50, 101])


def test_percentiles_are_configurable(spark):
    result = daily.daily_percentiles(
        single_day_observations(spark, [[0.0, 1.0, None]]), [2.5, 100]
    )
    assert_same_rows(result.select("reading_count", "p2_5", "p100"), [(2, 0.025, 1.0)])


def test_missing_columns_get_defaults_but_coordinates_are_required(spark):
    minimal_df = create_df(
        spark,
        "sensor_key long, latitude double, longitude double",
        [(9, 1.0, 2.0), (4, None, None)],
    )
    assert_same_rows(
        static_attributes(minimal_df, "HOME").select(
            "sensor_key", "sensor_id", "network", "station", "sensor_name", "depth_to"
        ),
        [
            (4, 0, "HOME", "Station_0", "Sensor_0", None),
            (9, 1, "HOME", "Station_1", "Sensor_1", None),
        ],
    )
    with pytest.raises(SchemaError, match="longitude"):
        static_attributes(minimal_df.drop("longitude"))


def test_select_series_filters_by_station(spark):
    sensors = table(
        spark, "sensors", [{"sensor_key": 0}, {"sensor_key": 1, "station": "Vale"}]
    )
    series = select_series(
        sensors,
        single_day_observations(spark, [[0.1], [0.5, NAN, 0.25, 0.5]]),
        "NET",
        "Soil Moisture",
        "Vale",
    )
    assert sorted_tuples(series.select("seq", "value")) == [
        (1, 0.25),
        (2, 0.5),
        (3, 0.5),
    ]


def test_site_attributes_use_first_non_missing_sensor_value(spark):
    rows = [
        {"sensor_key": 2, "depth_from": 0.4, "clay_fraction": 12.0, "station": "Other"},
        {"sensor_key": 1, "depth_from": 0.05, "clay_fraction": NAN},
        {"sensor_key": 0, "latitude": None},
    ]
    site = sites.site_attributes(table(spark, "sensors", rows)).select(
        "sensor_count", "station", "depth_from", "clay_fraction"
    )
    assert sorted_tuples(site) == [(2, "Hill", 0.05, 12.0)]


@pytest.mark.parametrize("crowded", [False, True])
def test_rollups_use_sample_standard_deviation(spark, crowded, like_a_cluster):
    groups = {
        "pair": [0.25, 0.5, None],
        "lone": [0.5],
        "empty": [None, None],
        "odd": [None, None, 1.0, 0.0, 0.5],
    }
    df = create_df(
        spark,
        "site string, value double",
        [(site, value) for site, group in groups.items() for value in group],
    )
    assert_same_rows(
        (
            sites.roll_up_large_groups(df, ["site"])
            if crowded
            else df.groupBy("site").agg(*sites.rollup_aggregates("value"))
        ),
        [
            ("pair", 2, 0.375, 0.25, 0.5, 0.375, 0.125 * 2**0.5),
            ("lone", 1, 0.5, 0.5, 0.5, 0.5, None),
            ("empty", 0, None, None, None, None, None),
            ("odd", 3, 0.5, 0.0, 1.0, 0.5, 0.5),
        ],
    )


def test_site_statistics_are_unchanged_above_median_group_limit(spark):
    sensors = table(
        spark,
        "sensors",
        [
            {"sensor_key": key, "latitude": float(key < 2)}
            for key in range(len(DAILY_STATS_CASES))
        ],
    )
    observations = single_day_observations(
        spark, [values for values, _ in DAILY_STATS_CASES]
    )
    baseline_df, large_group_df = (
        sites.site_daily_statistics(sensors, observations, median_group_limit=limit)
        for limit in (99, 2)
    )
    assert baseline_df.columns == large_group_df.columns
    assert_same_rows(large_group_df, baseline_df)


@pytest.fixture
def four_days(spark):
    """Return sensors and observations spanning four days.

    Sensor 1 has daily means of 0.25, missing, -5 and 0.75. Sensor 2 (same network) and sensor 3 (alone in
    another network) have no readings.
    """
    sensors = [
        {"sensor_key": 1},
        {"sensor_key": 2},
        {"sensor_key": 3, "network": "QUIET"},
    ]
    readings = [
        reading("2024-01-01", 0.25),
        reading("2024-01-03", -5.0),
        reading("2024-01-04", 0.75),
    ]
    return table(spark, "sensors", sensors).select(
        "sensor_key", "continent", "network"
    ), table(spark, "observations", readings)


def test_coverage_counts_days_in_network_calendar(four_days):
    assert_same_rows(
        quality.sensor_profiles(*four_days).drop("continent", "network"),
        [
            (1, 0.5, 0.25, 0.25, 0.75, 0.5, 2, 50.0, 2, -5.0, 0.75),
            (2, *[None] * 5, 0, 0.0, 4, None, None),
            (3, *[None] * 5, 0, 0.0, 0, None, None),
        ],
    )


def test_gaps_cover_all_days_without_a_valid_mean(four_days):
    assert sorted_tuples(calendars.data_gaps(*four_days)) == [
        (1, day("2024-01-02"), day("2024-01-03"), 2, "inner"),
        (2, day("2024-01-01"), day("2024-01-04"), 4, "whole"),
    ]
