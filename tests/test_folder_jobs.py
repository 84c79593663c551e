"""Integration tests on a real directory tree for the extraction, site roll-up, satellite feature and catalog jobs."""

import csv
import json
from pathlib import Path
from unittest.mock import patch

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.sample_archives import DOWNLOADS, sensor_path, sensor_text
from tests.support import (
    arrow_table,
    assert_same_rows,
    day,
    table,
    parse_timestamp,
    sorted_tuples,
    write_tree,
    zip_bytes,
)
from vadose.cli import main
from vadose.jobs.catalog import EmptyCatalogError, build_catalog, run_catalog
from vadose.jobs.daily_tables import read_long_daily_tables
from vadose.jobs.extraction import read_run_log, run_extraction
from vadose.jobs.layers import LONG_CSV_SCHEMA
from vadose.jobs.rollup import roll_up_daily_tables, run_site_rollup
from vadose.jobs.site_means import SiteMeans, run_site_means
from vadose.sources.exported import read_exports
from vadose.sources.folders import expand_rows
from vadose.sources.tables import Tables

HEADER = (
    ",sensor_id,network,station,sensor_name,latitude,longitude,elevation,depth_from,depth_to,"
    "clay_fraction,sand_fraction,silt_fraction,organic_carbon,2024-01-01,2024-01-02,2024-01-03,geometry\n"
)
MEAN_TABLE = HEADER + (
    "0,0,NET,Hill,Probe mk 2,13.5,2.5,250.0,0.05,0.1,12.0,,,,0.25,,,POINT (2.5 13.5)\n"
    "1,1,NET,Hill,Probe mk 2,13.5,2.5,250.0,0.3,0.5,20.0,,,,0.5,,,POINT (2.5 13.5)\n"
    "2,2,NET,Vale,Probe mk 2,-1.25,3.0,250.0,0.05,0.1,,,,,,,,POINT (3.0 -1.25)\n"
)
SITE_TABLE = HEADER + (
    "0,0,NET,Hill,Probe mk 2,13.5,2.5,250.0,0.05,0.1,12.0,,,,0.375,,,POINT (2.5 13.5)\n"
    "2,2,NET,Vale,Probe mk 2,-1.25,3.0,250.0,0.05,0.1,,,,,,,,POINT (3.0 -1.25)\n"
)


@pytest.fixture
def root(tmp_path) -> Path:
    return Path(write_tree(tmp_path / "my data", DOWNLOADS))


def test_extraction_writes_tables_and_run_log_and_skips_existing_outputs(spark, root):
    with patch(
        "vadose.sources.archives.expand_rows", wraps=expand_rows
    ) as archive_scan_spy:
        assert main(["extract", str(root)]) == 0
    assert archive_scan_spy.call_count == 1
    mean_path, max_path = (
        root / f"africa/extracted_data/{name}/NET.csv" for name in ("mean", "max")
    )
    assert mean_path.read_text() == MEAN_TABLE
    assert len(list(root.glob("*/extracted_data/*/*"))) == 10
    assert json.loads((root / "run_totals/1.json").read_text()) == {
        "success": 10,
        "skipped": 0,
        "failed": 7,
    }
    failures = (
        read_run_log(spark, str(root))
        .where(col("status") == "failed")
        .select("archive", "network")
        .distinct()
    )
    assert_same_rows(
        failures,
        [
            ("my data/africa/first.zip", "AIR"),
            ("my data/asia/cut.zip", None),
            ("my data/asia/empty.zip", None),
        ],
    )

    max_path.write_text("kept")
    assert run_extraction(spark, str(root)).totals == {
        "success": 0,
        "skipped": 10,
        "failed": 7,
    }
    assert max_path.read_text() == "kept"
    assert (
        run_extraction(spark, str(root), overwrite=True, statistics=["max"]).totals[
            "success"
        ]
        == 2
    )
    assert ",0.375,,,POINT" in max_path.read_text()


def test_write_failure_is_isolated_and_retried_from_run_log(spark, root):
    blocked_path = root / "africa/extracted_data/mean/NET.csv"
    blocked_path.mkdir(parents=True)
    initial_statuses = run_extraction(
        spark, str(root), statistics=["mean"], finished_by="log"
    ).statuses
    assert_same_rows(
        initial_statuses.select("continent", "network", "status", "sensor_count"),
        [
            ("africa", "AIR", "failed", None),
            ("africa", "NET", "failed", None),
            ("asia", "NET", "success", 1),
        ],
    )
    blocked_path.rmdir()
    retry_result = run_extraction(
        spark, str(root), statistics=["mean"], finished_by="log"
    )
    assert_same_rows(
        retry_result.statuses.select("continent", "network", "status", "sensor_count"),
        [
            ("africa", "AIR", "failed", None),
            ("africa", "NET", "success", 3),
            ("asia", "NET", "skipped", None),
        ],
    )
    assert blocked_path.read_text() == MEAN_TABLE
    assert sorted_tuples(retry_result.days.sensors.select("continent").distinct()) == [
        ("africa",)
    ]


def test_sensor_ids_are_sequential_across_splits_and_archives(
    spark, tmp_path, like_a_cluster, monkeypatch
):
    def build_archive(stations: range) -> bytes:
        station_keys = [
            (network, f"S{number}")
            for number in stations
            for network in ("NET", "OTHER")
        ]
        return zip_bytes(
            {
                sensor_path(*key): sensor_text(*key, "2024/01/01 00:00 0.5")
                for key in station_keys
            }
        )

    monkeypatch.setattr("vadose.jobs.extraction._STRETCH_MEMBERS", 3)
    write_tree(
        tmp_path,
        {
            "asia/a.zip": build_archive(range(8)),
            "asia/b.zip": build_archive(range(8, 12)),
        },
    )
    assert run_extraction(spark, str(tmp_path), statistics=["mean"]).totals == {
        "success": 2,
        "skipped": 0,
        "failed": 0,
    }
    with (tmp_path / "asia/extracted_data/mean/NET.csv").open() as file:
        id_station_pairs = [
            (row["sensor_id"], row["station"]) for row in csv.DictReader(file)
        ]
    assert id_station_pairs == [(str(number), f"S{number}") for number in range(12)]
    assert read_run_log(spark, str(tmp_path)).count() == 4


def test_empty_directory_produces_empty_results(spark, tmp_path):
    for _ in range(2):
        assert set(
            run_extraction(spark, str(tmp_path), finished_by="log").totals.values()
        ) == {0}
    assert run_site_rollup(spark, str(tmp_path)).manifest().isEmpty()


@pytest.mark.parametrize(
    "options",
    [{"format_name": "shp"}, {"statistics": ["mean", "mode"]}, {"statistics": []}],
)
def test_extraction_rejects_invalid_options_before_writing(spark, root, options):
    with pytest.raises(ValueError, match="choose from"):
        run_extraction(spark, str(root), **options)
    assert not list(root.glob("*/extracted_data"))


def test_rollup_writes_site_tables_and_reports_invalid_files(spark, tmp_path, caplog):
    caplog.set_level("INFO", "vadose")
    folder = "africa/extracted_data/mean"
    files = {
        "NET.csv": MEAN_TABLE,
        "EMPTY.csv": "",
        "JUNK.csv": b"\x00\xff\n\x01",
        "old/NET.csv": MEAN_TABLE,
    }
    write_tree(tmp_path / folder, {**files, "agg_max/NET.csv": "kept"})
    result = run_site_rollup(spark, str(tmp_path))
    assert (tmp_path / folder / "agg_mean/NET.csv").read_text() == SITE_TABLE
    assert (tmp_path / folder / "agg_max/NET.csv").read_text() == "kept"
    assert len(list(tmp_path.glob(f"{folder}/agg_*/*"))) == 5
    assert sorted_tuples(result.unusable) == [
        (f"{folder}/EMPTY.csv",),
        (f"{folder}/JUNK.csv",),
    ]
    assert_same_rows(
        result.site_days.dropna().drop("continent", "statistic", "network"),
        [
            (
                13.5,
                2.5,
                day("2024-01-01"),
                "Hill",
                0.375,
                0.25,
                0.5,
                0.375,
                0.125 * 2**0.5,
            )
        ],
    )
    assert (
        f"Skipped {folder}/agg_max/NET," in caplog.text
        and f"Wrote {folder}/agg_min/NET." in caplog.text
    )

    rerun_result = run_site_rollup(spark, str(tmp_path))
    assert rerun_result.site_days.isEmpty()
    assert sorted_tuples(
        rerun_result.manifest().select(
            "roll_up", "status", "site_count", "date_count", "value_count"
        )
    ) == [
        (name, "skipped", 2, 3, 1)
        for name in ("agg_mean", "agg_median", "agg_min", "agg_std")
    ]


def test_rollup_output_is_unchanged_above_median_group_limit(spark, tmp_path):
    # A value that overflows a double is treated as missing, like an empty cell.
    content = MEAN_TABLE.replace("0.25,,", "0.25,1e999,")
    files = table(
        spark,
        "csv_files",
        [{"path": "africa/extracted_data/mean/NET.csv", "content": content}],
    )
    roll_up_daily_tables(files, str(tmp_path), median_group_limit=1)
    assert (
        tmp_path / "africa/extracted_data/mean/agg_median/NET.csv"
    ).read_text() == SITE_TABLE


@pytest.fixture
def imagery(tmp_path) -> str:
    """Write imagery tables for one grid covering station Hill, with a planar DEM rising northward at 1 m per metre."""
    bbox = {
        "grid_id": 1,
        "min_lon": 2.0,
        "min_lat": 13.0,
        "max_lon": 3.0,
        "max_lat": 14.0,
    }
    scenes = [
        ("2024-05-02 09:00", 1000.0),
        ("2024-01-07 09:00", 3000.0),
        ("2024-01-07 10:00", 0.0),
        ("2024-06-01 00:00", 0.0),
    ]
    tables = {
        "grids": [{"grid_id": 1, "west": 2.5, "north": 13.5, "cell_deg": 1 / 111320}],
        "dem": [
            {"grid_id": 1, "px": px, "py": py, "elevation": -py}
            for px in (-1, 0, 1)
            for py in (-1, 0, 1)
        ],
        "scenes": [
            {
                **bbox,
                "scene_id": n,
                "collection": "optical",
                "acquired_at": parse_timestamp(ts),
                "cloud_pct": 1.0,
            }
            for n, (ts, _) in enumerate(scenes)
        ],
        "optical_pixels": [
            {"scene_id": n, "px": 0, "py": 0, "qa60": 0, "b8": 3000.0, "b4": red}
            for n, (_, red) in enumerate(scenes)
        ],
    }
    radar = {
        "collection": "radar",
        "instrument_mode": "IW",
        "polarisations": ["VV", "VH"],
    }
    tables["scenes"].append(
        {
            **bbox,
            **radar,
            "scene_id": 9,
            "acquired_at": parse_timestamp("2024-02-03 06:00"),
        }
    )
    tables["radar_pixels"] = [
        {"scene_id": 9, "px": 0, "py": 0, "vv": -10.0, "vh": -20.0}
    ]
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.fixture
def sites(spark):
    return table(
        spark,
        "sensors",
        [{"latitude": 13.5, "longitude": 2.5}, {"station": "Vale", "longitude": 9.0}],
    )


def test_site_means_resume_ingest_new_archives_and_survive_interrupted_overwrite(
    spark, root, tmp_path, stop_at_commit
):
    def run_job(overwrite: bool = False) -> list[tuple]:
        report = run_site_means(spark, str(root), str(tmp_path / "out"), overwrite)
        return sorted_tuples(report.select("continent", "status", "sensor_days"))

    def read_site_rows() -> list[tuple]:
        return sorted_tuples(
            store.sites.read().select(
                "continent", "date", "sensor_count", "soil_moisture"
            )
        )

    store = SiteMeans(spark, str(tmp_path / "out"))
    with stop_at_commit("sites"):
        run_job()
    # Processed archives are not read again, so deliberately corrupting this one has no effect.
    (root / "africa/first.zip").write_bytes(b"?")
    assert run_job() == [("africa", "created", 2), ("asia", "created", 1)]
    africa_rows = [
        ("africa", day("2024-01-01"), 2, 0.375),
        ("africa", day("2024-01-03"), 0, None),
    ]
    assert read_site_rows() == [*africa_rows, ("asia", day("2024-03-10"), 1, 0.25)]
    assert sorted_tuples(store.station_list()) == [
        ("africa", "NET", 13.5, 2.5, "Hill"),
        ("asia", "NET", 13.5, 2.5, "East"),
    ]

    member = {
        sensor_path("NET", "Dale"): sensor_text("NET", "Dale", "2024/03/10 00:00 0.75")
    }
    write_tree(root, {"asia/new.zip": zip_bytes(member)})
    assert run_job() == [("africa", "skipped", 2), ("asia", "updated", 2)]
    assert sorted_tuples(store.station_list().select("station")) == [
        ("Dale",),
        ("Hill",),
    ]
    with stop_at_commit("sites"):
        run_job(overwrite=True)
    assert read_site_rows() == [*africa_rows, ("asia", day("2024-03-10"), 2, 0.5)]
    assert run_job(overwrite=True) == [("asia", "overwritten", 2)]
    assert read_site_rows() == [("asia", day("2024-03-10"), 2, 0.5)]


def test_features_can_read_stations_from_stored_site_means(
    spark, root, tmp_path, imagery, capsys
):
    features_args = ["features", str(root), imagery, "--variables", "aspect"]
    assert main(features_args) == 1
    assert "no station list" in capsys.readouterr().err
    assert main(["site-means", str(root), str(tmp_path / "means")]) == 0
    assert main([*features_args, "--site-means", str(tmp_path / "means")]) == 0
    _, *rows = (root / "satellite_data/asia/aspect/NET.csv").read_text().splitlines()
    assert rows == ["NET,East,13.5,2.5,45.0,180.0"]


def test_layers_are_exported_from_tables_built_from_archives(spark, root, tmp_path):
    tables_dir = str(tmp_path / "tables")
    layers_dir = tmp_path / "layers"
    assert main(["tables", str(root), tables_dir]) == 0
    tables = Tables(spark, tables_dir)
    tables.check("sensors", "observations")
    air_readings = tables.observations.join(
        tables.sensors, ["sensor_key", "continent", "network", "variable"]
    ).where("value > 1")
    assert sorted_tuples(
        air_readings.select("continent", "network", "variable", "timerange_to")
    ) == [("africa", "AIR", "air_temperature", parse_timestamp("2024-01-03"))]

    assert main(["profile", tables_dir, str(layers_dir), "--format", "geojson"]) == 0
    profiles = read_exports(
        spark,
        str(layers_dir),
        "geojson",
        "station string, sm_mean double, invalid_ct long",
    )
    assert sorted_tuples(profiles) == [
        ("East", 0.25, 0),
        ("Hill", 0.25, 2),
        ("Hill", 0.5, 2),
        ("Vale", None, 3),
    ]
    assert (
        main(["daily-points", tables_dir, str(layers_dir)])
        == main(["long-csv", tables_dir, str(layers_dir / "long")])
        == 0
    )
    means = [(-9999.0,), (0.25,), (0.25,), (0.5,)]
    assert (
        sorted_tuples(read_exports(spark, str(layers_dir), "parquet", "sm_mean double"))
        == means
    )
    assert (
        sorted_tuples(
            read_exports(spark, str(layers_dir), "csv", LONG_CSV_SCHEMA).select(
                "soil_moisture"
            )
        )
        == means
    )


def test_cli_long_tables_maps_and_drought_commands(spark, tables_folder, tmp_path):
    export_args = [
        "long-tables",
        tables_folder,
        str(tmp_path / "long"),
        "--format",
        "CSV",
        "--statistics",
    ]
    assert (
        main([*export_args, "mean", "max"])
        == main([*export_args, "max", "sum", "--overwrite"])
        == 0
    )
    counts = dict(
        sorted_tuples(
            read_long_daily_tables(spark, str(tmp_path / "long"), "csv")
            .groupBy("statistic")
            .count()
        )
    )
    assert counts["mean"] == counts["max"] == counts["sum"] and len(counts) == 3
    assert main(["drought", tables_folder, str(tmp_path)]) == 0
    assert main(["drought", tables_folder, str(tmp_path)]) == 1
    assert (
        main(["maps", tables_folder, str(tmp_path / "maps"), "--cell-size", "0.7"]) == 1
    )


def test_catalog_from_archives(spark, tmp_path):
    members = {
        "NET_A/Hill/a.stm": "latitude: 13.5\nlongitude: 2.5",
        "NET_A/Hill/zero.stm": "latitude: 0\nlongitude: 0",
        "NET_A/Vale/none.csv": "no position\n",
    }
    write_tree(
        tmp_path / "in",
        {
            "africa/a.zip": zip_bytes(members),
            "africa/again.zip": zip_bytes(members),
            "bad.zip": b"?",
        },
    )
    assert main(["catalog", str(tmp_path / "in"), str(tmp_path / "out")]) == 0
    assert next(tmp_path.glob("out/catalog.csv/*.csv")).read_text() == (
        "member_id,sensor_id,station_id,network_id,latitude,longitude,file_path,coordinate_source\n"
        "0,a,Hill,NET A,13.5,2.5,NET_A/Hill/a.stm,header\n"
    )
    assert b"geo" in pq.read_table(tmp_path / "out/catalog.parquet").schema.metadata
    rejects = pq.read_table(tmp_path / "out/rejects.parquet").drop_columns("archive")
    assert (
        sorted_tuples(rejects)
        == [("NET_A/Vale/none.csv", "no_coordinates_found", ["no position", ""])] * 2
    )
    report = json.loads((tmp_path / "out/report.json").read_text())
    assert (
        report
        | {
            "sensor_count": 1,
            "filtered_count": 3,
            "rejected_count": 2,
            "largest_networks": {"NET A": 4},
        }
        == report
    )


def test_each_multi_part_catalog_output_is_readable_from_single_path(
    spark, tables_folder, tmp_path, set_option
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    catalog = build_catalog(
        Tables(spark, tables_folder).members.repartition(3), str(tmp_path)
    )
    outputs = {
        "catalog.csv": catalog.sensors,
        "catalog.parquet": catalog.sensors,
        "rejects.parquet": catalog.rejects,
    }
    for name, expected_df in outputs.items():
        dataset = ds.dataset(tmp_path / name, format=name.partition(".")[2])
        assert len(dataset.files) > 1
        assert sorted_tuples(dataset.to_table(["file_path"])) == sorted_tuples(
            expected_df.select("file_path")
        )


def test_catalog_reports_error_for_missing_input_or_coordinates(
    spark, tmp_path, capsys
):
    assert main(["catalog", str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 1
    assert "does not exist" in capsys.readouterr().err
    input_dir = write_tree(
        tmp_path / "in", {"a.zip": zip_bytes({"N/S/a.stm": "nothing"})}
    )
    with pytest.raises(EmptyCatalogError, match="None of the 1 candidate"):
        run_catalog(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_runs_named_query(spark, tables_folder, tmp_path):
    assert (
        main(
            ["query", "top_networks", tables_folder, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out")["place"].to_pylist() == [1, 2, 3, 4, 5]
