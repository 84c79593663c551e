"""Tests for quality control, fault detection and soil water against hand-computed results."""

import datetime
import math

import pyarrow.parquet as pq

from tests.support import (
    NAN,
    assert_same_rows,
    day,
    create_df,
    reading,
    table,
    sorted_tuples,
)
from vadose.jobs.cleaning import run_quality_control, write_filled_series
from vadose.operators.faults import find_stuck_runs, wetting_without_rain
from vadose.operators.soil_water import profile_storage, soil_water_index


def test_quality_control_assigns_verdicts_and_quarantines_bad_readings(spark, tmp_path):
    sensors = [
        {"sensor_key": 1, "saturation": 0.6},
        {"sensor_key": 2, "variable": "soil_temperature"},
    ]
    # The spike is on a date bucket boundary, with a fill value between it and the previous valid reading.
    cases = {
        "2024-01-05 00:00": (0.2, "good"),
        "2024-01-05 23:00": (-9999.0, "missing"),
        "2024-01-06 00:00": (0.5, "spike"),
        "2024-01-06 01:00": (0.25, "good"),
        "2024-01-07 02:00": (0.5, "good"),
        "2024-01-07 03:00": (1.5, "out_of_range"),
        "2024-01-09 00:00": (0.7, "above_saturation"),
        "2024-01-09 01:00": (0.3, "frozen"),
        "2024-01-09 02:00": (NAN, "missing"),
    }
    rows = [reading(ts, value) for ts, (value, _) in cases.items()] * 2
    rows += [
        reading("2024-01-09 20:00", -0.5, sensor_key=2),
        reading("2024-01-05", -999.0, sensor_key=2),
    ]
    rows += [
        reading("2024-01-07", -3.0, sensor_key=2),
        reading("2024-01-07", 3.0, "2024-01-08", sensor_key=2),
    ]
    qc_df = run_quality_control(
        table(spark, "sensors", sensors),
        table(spark, "observations", rows),
        str(tmp_path),
    )
    assert [row[1] for row in sorted_tuples(qc_df.select("ts", "verdict"))] == [
        verdict for _, verdict in cases.values()
    ]
    assert (
        pq.read_table(tmp_path / "readings/kind=good")["verdict"].to_pylist()
        == ["good"] * 3
    )
    assert pq.read_table(tmp_path / "readings/kind=quarantine").num_rows == 6
    assert ("africa", "NET", "missing", 2) in sorted_tuples(
        pq.read_table(tmp_path / "counts.parquet")
    )


def test_stuck_run_ignores_fill_values_and_ends_at_gap_or_value_change(spark):
    rows = [reading(f"2024-01-{n:02}", 0.25) for n in (1, 2, 2, 3, 5, 6, 7, 8, 9)]
    rows += [
        reading("2024-01-02 06:00", -9999.0),
        reading("2024-01-03 06:00", 0.25),
        reading("2024-01-07", 0.5),
    ]
    stuck_runs = find_stuck_runs(table(spark, "observations", rows))
    assert sorted_tuples(stuck_runs) == [
        (1, day("2024-01-01"), day("2024-01-03"), 3, 0.25, 4)
    ]


def test_missing_precipitation_is_not_treated_as_zero(spark):
    sensors = [
        {"sensor_key": 1, "depth_from": 0.0, "depth_to": 0.1},
        {"sensor_key": 2, "variable": "precipitation"},
    ]
    rows = [reading(f"2024-01-0{n}", 0.05 + 0.05 * n) for n in range(1, 7)]
    rows += [
        reading(f"2024-01-0{n}", rain, sensor_key=2)
        for n, rain in enumerate([0, 0, None, 0, 2, 0], 1)
    ]
    wetting_events = wetting_without_rain(
        table(spark, "sensors", sensors), table(spark, "observations", rows)
    )
    assert_same_rows(
        wetting_events.select("date", "previous_mean", "rise"),
        [(day("2024-01-02"), 0.1, 0.05)],
    )


def test_exponential_filter_does_not_overflow_or_reset_over_a_century(spark):
    day_offsets = [*range(0, 400, 3), 36_000, 36_001]
    rows = [
        ("c", "n", 1.0, 2.0, day("1950-01-01") + datetime.timedelta(n), n % 7 / 10)
        for n in day_offsets
    ]
    schema = "continent string, network string, latitude double, longitude double, date date, soil_moisture double"
    expected = []
    for current_offset, row in zip(day_offsets, rows):
        weights = {
            n: math.exp((n - current_offset) / 2)
            for n in day_offsets
            if n <= current_offset
        }
        expected.append(
            (
                *row,
                sum(n % 7 / 10 * weight for n, weight in weights.items())
                / sum(weights.values()),
            )
        )
    assert_same_rows(soil_water_index(create_df(spark, schema, rows), 2), expected)


def test_profile_storage_weights_each_depth_by_layer_thickness(spark):
    depths = [(0.05, 0.15), (0.5, 0.5), (0.4, 0.6), (1.0, 1.2), (-0.1, 0.3), (NAN, 0.3)]
    sensors = [
        {"sensor_key": key, "depth_from": top, "depth_to": bottom}
        for key, (top, bottom) in enumerate(depths)
    ]
    means = [
        (key, day("2024-01-01"), mean)
        for key, mean in enumerate([0.2, 0.25, 0.35, 0.9, 0.9, 0.9])
    ]
    valid_days = create_df(
        spark,
        "sensor_key long, date date, sm_mean double",
        [*means, (1, day("2024-01-02"), 0.25)],
    )
    storage = profile_storage(table(spark, "sensors", sensors), valid_days)
    assert_same_rows(
        storage.select("depth_count", "deepest_mm", "storage_mm"),
        [(2, 500, 270.0), (1, 500, 250.0)],
    )


def test_gap_filling_prefers_partner_sensor_over_interpolation(spark, tmp_path):
    sensors = table(spark, "sensors", [{"sensor_key": 1}, {"sensor_key": 2}])
    days = [*range(1, 13), 14, 20]
    rows = [reading(f"2024-01-{n:02}", n * n / 1000, sensor_key=2) for n in days]
    rows += [reading(f"2024-01-{n:02}", n * n / 500) for n in days if n != 5]
    write_filled_series(
        sensors, table(spark, "observations", rows), str(tmp_path / "filled")
    )
    filled_by_day = {
        row[1].day: row[2:]
        for row in sorted_tuples(pq.read_table(tmp_path / "filled"))
        if row[0] == 1
    }
    assert_same_rows(
        [filled_by_day[n] for n in (4, 5, 13, 15)],
        [
            (0.032, "observed", None),
            (0.05, "partner", 2),
            (0.34, "interpolated", None),
            (None, "unfilled", None),
        ],
    )
