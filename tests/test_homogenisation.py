"""Tests that homogenisation corrects injected level shifts in the affected sensor only."""

import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import arrow_table, assert_same_rows, day, create_df, reading, table
from vadose.cli import main
from vadose.jobs.monitoring import write_homogenised_history
from vadose.operators.homogenisation import (
    homogenise_daily_means,
    flag_neighbour_induced_shifts,
)

DAILY_SCHEMA = "sensor_key long, date date, sm_mean double"
SHIFTS_SCHEMA = (
    "sensor_key long, date date, step double, neighbour_count long, shift double"
)


def on(offset: int) -> datetime.date:
    return day("2022-01-01") + datetime.timedelta(offset)


def true_moisture(offset: int) -> float:
    return 0.25 + offset % 10 / 128


def history(sensor_count: int) -> list[tuple]:
    """Generate daily means where sensor 0 is biased high until day 100, then low until day 200."""
    biases = [0.125] * 100 + [-0.125] * 100 + [0.0] * 100
    return [
        (key, on(n), true_moisture(n) + biases[n] * (key == 0))
        for key in range(sensor_count)
        for n in range(300)
    ]


@pytest.mark.parametrize(("sensor_count", "echoes"), [(2, 2), (3, 4), (4, 0)])
def test_corrects_level_shifts_from_two_probe_replacements(
    spark, tmp_path, sensor_count, echoes
):
    sensors = table(
        spark, "sensors", [{"sensor_key": key} for key in range(sensor_count)]
    )
    rows = history(sensor_count)
    edge_cases = [
        rows[0],
        (0, on(300), -9999.0),
        (0, on(301), None),
        (99, on(0), true_moisture(0)),
    ]
    homogenised_df = write_homogenised_history(
        sensors, create_df(spark, DAILY_SCHEMA, rows + edge_cases), str(tmp_path)
    )
    expected = [
        (key, date, true_moisture((date - on(0)).days), measured)
        for key, date, measured in rows + edge_cases[3:]
    ]
    assert_same_rows(homogenised_df.drop("adjustment"), expected)
    detected_shifts = spark.read.parquet(str(tmp_path / "level_shifts.parquet"))
    true_shifts = detected_shifts.where("NOT is_echo").select(
        "sensor_key", "date", "shift"
    )
    assert_same_rows(true_shifts, [(0, on(100), -0.25), (0, on(200), 0.125)])
    assert detected_shifts.where("is_echo").count() == echoes


def test_equal_and_opposite_shifts_are_attributed_to_neither_sensor(spark):
    sensors = table(spark, "sensors", [{"sensor_key": key} for key in range(2)])
    rows = [
        (0, on(0), 0.05, 1, 0.1),
        (1, on(0), -0.05, 1, -0.1),
        (1, on(31), 0.0, 1, -0.06),
    ]
    flagged_df = flag_neighbour_induced_shifts(
        create_df(spark, SHIFTS_SCHEMA, rows), sensors
    )
    assert_same_rows(
        flagged_df,
        [(*row, is_induced) for row, is_induced in zip(rows, (True, True, False))],
    )


def test_adjusted_mean_is_clamped_to_valid_range(spark, like_a_cluster):
    daily_means = [(0, on(0), 0.125), (0, on(1), 0.125)]
    shifts = [(0, on(1), -0.25, 3, -0.25)]
    adjusted_df = homogenise_daily_means(
        create_df(spark, DAILY_SCHEMA, daily_means),
        create_df(spark, SHIFTS_SCHEMA, shifts),
    )
    assert_same_rows(
        adjusted_df, [(0, on(0), 0.0, 0.125, -0.25), (0, on(1), 0.125, 0.125, 0.0)]
    )


def test_homogenisation_prevents_false_drought_after_probe_replacement(spark, tmp_path):
    inputs = {
        "sensors": [{"sensor_key": key} for key in range(2)],
        "observations": [
            {**reading("2023-02-15 12:00", true_moisture(5)), "sensor_key": 0}
        ],
        "daily_history": [
            dict(zip(("sensor_key", "date", "sm_mean"), row)) for row in history(2)
        ],
    }
    for name, rows in inputs.items():
        pq.write_table(arrow_table(name, rows), tmp_path / f"{name}.parquet")
    assert main(["homogenise", str(tmp_path), str(tmp_path / "level")]) == 0
    for expected_class, options in (
        ("exceptional", []),
        ("none", ["--history", str(tmp_path / "level")]),
    ):
        assert (
            main(["drought", str(tmp_path), str(tmp_path / expected_class), *options])
            == 0
        )
        assert pq.read_table(tmp_path / expected_class / "drought_days.parquet")[
            "drought_class"
        ].to_pylist() == [expected_class]
