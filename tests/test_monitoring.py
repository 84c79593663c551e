"""Tests for drought classes, maps, drydowns, level shifts and representative sites against hand-computed results."""

import datetime
import math
import re

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    day,
    create_df,
    reading,
    table,
    sorted_tuples,
)
from vadose.jobs.monitoring import (
    read_moisture_maps,
    write_drought_classes,
    write_moisture_maps,
)
from vadose.operators import dynamics
from vadose.operators.drought import drought_classes, valid_history
from vadose.operators.gridding import gridded_moisture

DAILY_SCHEMA = "sensor_key long, date date, sm_mean double"
SITE_DAYS_SCHEMA = "continent string, network string, latitude double, longitude double, date date, soil_moisture double"


def on(offset: int) -> datetime.date:
    return day("2024-01-01") + datetime.timedelta(offset)


def test_baseline_wraps_year_boundary_and_maps_leap_day_to_feb_28(spark):
    dates = [
        "2022-12-30",
        "2022-12-31",
        "2023-01-02",
        "2023-01-03",
        "2023-02-27",
        "2023-03-02",
        "2023-12-31",
    ]
    history = create_df(
        spark,
        DAILY_SCHEMA,
        [(1, day(date), 0.25) for date in dates * 2]
        + [(1, day("2023-01-01"), -9999.0)],
    )
    daily_df = create_df(
        spark,
        DAILY_SCHEMA,
        [(1, on(0), 0.25), (1, day("2024-02-29"), 0.125), (2, on(0), 0.5)],
    )
    assert_same_rows(
        drought_classes(daily_df, history, window_days=1, fewest_days=1),
        [
            (1, on(0), 0.25, 2, 0.25, 0.0, 50.0, "none"),
            (1, day("2024-02-29"), 0.125, 1, 0.25, -0.125, 0.0, "exceptional"),
            (2, on(0), 0.5, 0, None, None, None, "unknown"),
        ],
    )


def test_drought_thresholds_are_inclusive_and_class_shares_are_written(spark, tmp_path):
    history = create_df(
        spark,
        DAILY_SCHEMA,
        [(key, on(n), (n + 1) / 32) for key in (1, 2) for n in range(20)],
    )
    readings = [
        reading("2025-01-10", value, sensor_key=key)
        for key, value in ((1, 1.5 / 32), (2, 2 / 32), (3, 0.5))
    ]
    result = write_drought_classes(
        table(spark, "observations", readings), history, str(tmp_path)
    )
    assert sorted_tuples(result.select("percentile", "drought_class")) == [
        (None, "unknown"),
        (5, "extreme"),
        (7.5, "severe"),
    ]
    shares = pq.read_table(tmp_path / "drought_shares.parquet")
    assert_same_rows(
        shares, [("africa", "NET", day("2025-01-10"), 3, 0, 1 / 3, 1 / 3, 0, 0, 1 / 3)]
    )


def test_gridding_wraps_across_antimeridian_and_pole(spark):
    def get_cells(latitude: float, longitude: float) -> list[tuple]:
        sites = create_df(
            spark,
            SITE_DAYS_SCHEMA,
            [("asia", network, latitude, longitude, on(0), 0.25) for network in "AB"],
        )
        return sorted_tuples(
            gridded_moisture(sites, 1.0, 80.0).select("px", "py", "site_count")
        )

    assert get_cells(10.0, 180.0) == [(px, py, 2) for px in (0, 359) for py in (79, 80)]
    assert get_cells(-89.9, 7.0) == [(px, 179, 2) for px in range(360)]
    assert get_cells(0.0, 0.0) == get_cells(91.0, 7.0) == []
    with pytest.raises(ValueError, match="divide 180"):
        gridded_moisture(create_df(spark, SITE_DAYS_SCHEMA, []), 0.7)


def test_maps_are_partitioned_by_date_and_reruns_append_only_new_dates(spark, tmp_path):
    sensor = {
        "sensor_key": 1,
        "latitude": 0.5,
        "longitude": 0.5,
        "depth_from": 0.0,
        "depth_to": 0.05,
    }
    sensors = table(spark, "sensors", [sensor])
    root = str(tmp_path)
    for readings in (
        [reading("2024-01-01", 0.25)],
        [reading("2024-01-01", 0.5), reading("2024-01-02", 0.5)],
    ):
        write_moisture_maps(
            sensors, table(spark, "observations", readings), root, cell_deg=1.0
        )
    assert sorted(path.name for path in tmp_path.glob("date=*")) == [
        "date=2024-01-01",
        "date=2024-01-02",
    ]
    assert sorted_tuples(read_moisture_maps(spark, root)) == [
        (180, 89, 1, 0, 0.25, on(0)),
        (180, 89, 1, 0, 0.5, on(1)),
    ]


def test_drydown_starts_after_rain_without_reading_or_falls_back_to_moisture_rise(
    spark,
):
    sensors = table(
        spark,
        "sensors",
        [{"sensor_key": 1}, {"sensor_key": 2, "station": "Vale"}, {"sensor_key": 3}],
    )
    decay = [0.1 + 0.01 * math.exp((5 - n) / 4) for n in range(6)]
    rows = [(key, on(n), value) for key in (1, 2) for n, value in enumerate(decay)] + [
        (2, on(-1), 0.12)
    ]
    rain = create_df(
        spark,
        "continent string, network string, station string, date date, precipitation double",
        [("africa", "NET", "Hill", on(-1), 1.0), ("africa", "NET", "Hill", on(2), 0.5)],
    )
    assert_same_rows(
        dynamics.drydown_rates(sensors, create_df(spark, DAILY_SCHEMA, rows), rain),
        [(1, 1, 1, 0.1, 4.0), (2, 1, 1, 0.1, 4.0), (3, 0, 0, None, None)],
    )


@pytest.mark.parametrize("count", [2, 5, 40])
def test_detects_single_sensor_level_shift_and_ignores_station_wide_shift(
    spark, like_a_cluster, count
):
    def get_level(key: int, n: int) -> float:
        return 0.125 + 0.25 * (n >= 40) + 0.125 * (key == 0 and n >= 100)

    sensors = table(spark, "sensors", [{"sensor_key": key} for key in range(count)])
    daily_df = create_df(
        spark,
        DAILY_SCHEMA,
        [(key, on(n), get_level(key, n)) for key in range(count) for n in range(140)],
    ).coalesce(3)
    mirrored_shifts = [(1, on(100), 0.0, 1, -0.125)] if count == 2 else []
    assert_same_rows(
        dynamics.level_shifts(sensors, daily_df),
        [(0, on(100), 0.125, count - 1, 0.125), *mirrored_shifts],
    )


def test_small_station_level_shifts_skip_materialisation_and_match_large_station_path(
    spark, capsys
):
    stations = ["Hill"] * 5 + ["Vale"] * 4 + ["Dale"] * 2 + ["Lone"]
    sensors = table(
        spark,
        "sensors",
        [{"sensor_key": key, "station": name} for key, name in enumerate(stations)],
    )
    rows = [
        (key, on(n), key**2 / 128 * (n >= 40))
        for key in range(len(stations))
        for n in range(key, 80)
    ]
    daily_df = valid_history(create_df(spark, DAILY_SCHEMA, rows + rows[::7]))
    shifts = dynamics.level_shifts(sensors, daily_df, day_count=len(rows))
    shifts.explain()
    plan = capsys.readouterr().out
    shuffle_keys = re.findall(r"Exchange \w+partitioning\((\w+)", plan)
    assert "sm_mean" in plan and shuffle_keys == [
        "sensor_key",
        "station_id",
        "sensor_key",
    ]
    shift_rows = sorted_tuples(shifts)
    assert (4, on(40), 16 / 128, 4, 13.5 / 128) in shift_rows and (
        5,
        on(40),
        25 / 128,
        3,
        -24 / 128,
    ) in shift_rows
    assert_same_rows(
        dynamics.level_shifts(sensors, daily_df, station_limit=2), shift_rows
    )


def test_site_at_network_mean_ranks_first(spark):
    rows = [
        ("asia", "N", site, 1.0, on(n), site * (n + 1) / 64)
        for site in (1.0, 2.0, 3.0)
        for n in range(10)
    ]
    ranked = dynamics.representative_sites(
        create_df(
            spark, SITE_DAYS_SCHEMA, [*rows, ("asia", "N", 1.0, 1.0, on(10), 0.5)]
        )
    )
    assert_same_rows(
        ranked.select("latitude", "day_count", "mean_difference", "place"),
        [(1.0, 10, -0.5, 2), (2.0, 10, 0.0, 1), (3.0, 10, 0.5, 3)],
    )
