"""Tests for merging downloads into the sensor registry and readings: stable keys, overlaps and interrupted runs."""

import os

import pyarrow.parquet as pq

from tests.sample_archives import sensor_path, sensor_text
from tests.support import (
    arrow_table,
    assert_same_rows,
    connect_duckdb,
    reading,
    table,
    sorted_tuples,
    write_tree,
    zip_bytes,
)
from vadose.cli import main
from vadose.jobs.onboarding import SENSOR_NATURAL_KEY, OnboardingStore
from vadose.plans import downloads, downloads_sql
from vadose.sources.archives import archives_in_folder


def make_archive(**stations: str) -> bytes:
    return zip_bytes(
        {
            sensor_path("NET", name): sensor_text("NET", name, line)
            for name, line in stations.items()
        }
    )


def test_preserves_sensor_keys_and_upserts_latest_download_after_interruptions(
    spark, tmp_path, stop_at_commit
):
    hill_sensor = {"depth_from": 0.05, "depth_to": 0.1, "instrument": "Probe mk 2"}
    sensors = table(
        spark, "sensors", [{"sensor_key": key, **hill_sensor} for key in (2**63 - 1, 3)]
    )
    existing_readings = [
        reading("2024-01-01", 0.125, "2099-01-01", sensor_key=key) for key in (3, 1)
    ]
    store = OnboardingStore(spark, str(tmp_path / "out"))
    store.start_from(sensors, table(spark, "observations", existing_readings))
    first_archive = make_archive(
        Hill="2024/01/01 00:00 0.25", Vale="2024/01/01 00:00 0.5"
    )
    root = write_tree(
        tmp_path / "data",
        {"africa/z.zip": first_archive, "africa/cut.zip": first_archive[:50]},
    )
    os.utime(f"{root}/africa/z.zip", (0, 1_700_000_000))
    for table_name in ("readings", "members"):
        with stop_at_commit(table_name):
            store.onboard(archives_in_folder(spark, root))

    write_tree(
        tmp_path / "data",
        {
            "africa/a.zip": make_archive(
                Dale="2024/01/01 00:00 0.75", Vale="2024/01/01 00:00 NaN"
            )
        },
    )
    for _ in range(2):
        assert main(["onboard", root, str(tmp_path / "out")]) == 0
    assert len(store.members.loads()) == 1 and store.register.read().count() == 4
    assert sorted_tuples(
        store.summary().select(
            "station", "sensor_key", "is_new", "file_count", "value_sum"
        )
    ) == [
        ("Dale", 4, True, 1, 0.75),
        ("Hill", 3, False, 1, 0.25),
        ("Vale", 2, True, 2, None),
    ]
    assert sorted_tuples(store.readings.read().select("sensor_key")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert sorted_tuples(
        store.members.read().dropna(subset="problem").select("archive", "problem")
    ) == [("data/africa/cut.zip", "unreadable_archive")]


def test_onboarding_query_matches_reference_sql_on_parsed_archives(
    spark, awkward_folder, tmp_path
):
    files = downloads.archive_sensor_metadata(spark, awkward_folder).toArrow()
    sensors = pq.read_table(f"{awkward_folder}/sensors.parquet").to_pylist()
    # The downloads contain only new stations, so copy some of their natural keys to registered sensors to get matches.
    for sensor, file in zip(sensors, files.to_pylist()[::5]):
        sensor.update(
            {name: file[name] for name in SENSOR_NATURAL_KEY if name in file},
            continent=file["archive"].split("/")[1],
        )
    pq.write_table(arrow_table("sensors", sensors), tmp_path / "sensors.parquet")
    for name in ("archives.parquet", "observations.parquet"):
        (tmp_path / name).symlink_to(f"{awkward_folder}/{name}")

    connection = connect_duckdb(str(tmp_path))
    connection.register("sensor_files", files)
    connection.register(
        "file_readings",
        downloads.archive_readings_load(spark, awkward_folder).toArrow(),
    )
    rows = downloads.download_onboarding_job(spark, str(tmp_path)).toArrow().to_pylist()
    assert {row["is_new"] for row in rows} == {True, False} and len(
        {row["sensor_key"] for row in rows}
    ) == len(rows)
    without_new_keys = [
        tuple((row | {"sensor_key": None} if row["is_new"] else row).values())
        for row in rows
    ]
    assert_same_rows(
        without_new_keys,
        connection.sql(downloads_sql.ONBOARDED_SENSORS).to_arrow_table(),
    )


def test_merge_task_count_scales_with_reading_count(spark, tmp_path, set_option):
    set_option("spark.vadose.rowsPerTask", "12")
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    store = OnboardingStore(spark, str(tmp_path / "out"))
    dates = [
        f"{1900 + year}-{month:02}-01"
        for year in range(num_tasks)
        for month in range(1, 13)
    ]
    hill_sensor = {
        "sensor_key": 1,
        "depth_from": 0.05,
        "depth_to": 0.1,
        "instrument": "Probe mk 2",
    }
    existing_readings = [reading(date, 0.125, sensor_key=1) for date in dates]
    store.start_from(
        table(spark, "sensors", [hill_sensor]),
        table(spark, "observations", existing_readings),
    )
    lines = "\n".join(f"{date.replace('-', '/')} 00:00 0.5" for date in dates[1:])
    store.onboard(
        archives_in_folder(
            spark,
            write_tree(tmp_path / "data", {"africa/a.zip": make_archive(Hill=lines)}),
        )
    )
    assert all(
        len(store.readings.read_load(load).inputFiles()) > num_tasks / 2
        for load in store.readings.loads()
    )
    assert store.readings.read().rdd.getNumPartitions() == 2 * num_tasks
    assert sorted_tuples(store.summary().select("reading_count", "value_sum")) == [
        (len(dates), len(dates) / 2 - 0.375)
    ]
