"""Tests that read exported files with independent readers and read back wide CSV tables."""

import csv
import json
import struct
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, sequence

from tests.support import (
    INF,
    NAN,
    day,
    create_df,
    reading,
    table,
    sorted_tuples,
    write_tree,
)
from vadose.functions.geometry import point
from vadose.functions.names import from_path_segment, to_path_segment
from vadose.jobs.daily_tables import export_daily_tables
from vadose.jobs.layers import write_daily_points, write_sensor_profiles
from vadose.sinks import files
from vadose.sinks.exports import export_point_layer, export_wide_tables
from vadose.sinks.tables import export_partitioned, export_table, list_partition_keys
from vadose.sources.exported import read_exports
from vadose.storage import materialize, rename

# Synthetic names covering the characters that need quoting, escaping or encoding.
NAMES = ["plain", 'a,"b"', "two\nlines", " Süd 谷 ", "", None, "back\\slash"]
LONG_SCHEMA = "network string, id long, name string, value double"


@pytest.fixture
def wide_rows(spark):
    rows = [
        (n, name, None if n == 1 else 1e-4 * n, [0.5 * n, None])
        for n, name in enumerate(NAMES)
    ]
    return create_df(
        spark, "position long, name string, longitude double, cells array<double>", rows
    ).select(
        lit("deep/er/table").alias("output"),
        "position",
        lit(len(NAMES)).alias("group_size"),
        F.struct("name").alias("attributes"),
        lit([day("2024-01-01"), day("2024-01-05")]).alias("labels"),
        "cells",
        point(latitude=lit(-7.25)).alias("geometry"),
    )


def test_csv_is_readable_by_standard_reader(wide_rows, tmp_path):
    export_wide_tables(wide_rows.repartition(3), str(tmp_path), "CSV")
    with (tmp_path / "deep/er/table.csv").open(newline="", encoding="utf-8") as file:
        header, *rows = csv.reader(file)
    assert header == ["name", "2024-01-01", "2024-01-05", "geometry"]
    assert [row[0] for row in rows] == [name or "" for name in NAMES]
    assert [row[1:] for row in rows[:2]] == [
        ["0.0", "", "POINT (0.0 -7.25)"],
        ["0.5", "", ""],
    ]


def test_geojson_is_single_valid_feature_collection(wide_rows, tmp_path):
    nan_df = wide_rows.withColumn(
        "attributes", col("attributes").withField("depth", lit(NAN))
    )
    export_wide_tables(nan_df, str(tmp_path), "GeoJSON")
    collection = json.loads((tmp_path / "deep/er/table.geojson").read_bytes())
    assert collection["type"] == "FeatureCollection"
    assert [
        feature["properties"]["name"] for feature in collection["features"]
    ] == NAMES
    assert collection["features"][1]["geometry"] is None
    assert collection["features"][2] == {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [2e-4, -7.25]},
        "properties": {
            "name": "two\nlines",
            "depth": None,
            "2024-01-01": 1.0,
            "2024-01-05": None,
        },
    }


def test_geoparquet_has_date_columns_points_and_metadata(wide_rows, tmp_path):
    export_wide_tables(wide_rows, str(tmp_path), "parquet")
    output_table = pq.read_table(tmp_path / "deep/er/table.parquet")
    assert output_table.to_pylist()[1:3] == [
        {"name": NAMES[1], "2024-01-01": 0.5, "2024-01-05": None, "geometry": None},
        {
            "name": NAMES[2],
            "2024-01-01": 1.0,
            "2024-01-05": None,
            "geometry": struct.pack("<BIdd", 1, 1, 2e-4, -7.25),
        },
    ]
    geo = json.loads(output_table.schema.metadata[b"geo"])
    assert geo["columns"][geo["primary_column"]] == {
        "encoding": "WKB",
        "geometry_types": ["Point"],
    }


@pytest.mark.parametrize("format_name", ["csv", "geojson", "parquet"])
def test_multi_task_export_matches_single_task_file(
    wide_rows, tmp_path, format_name, like_a_cluster
):
    export_wide_tables(wide_rows, str(tmp_path / "one"), format_name)
    export_wide_tables(wide_rows, str(tmp_path / "many"), format_name, cells_per_task=9)
    multi_task_path, single_task_path = sorted(
        path for path in tmp_path.rglob("*") if path.is_file()
    )
    assert multi_task_path == tmp_path / f"many/deep/er/table.{format_name}"
    if format_name == "parquet":
        assert pq.read_metadata(multi_task_path).num_row_groups == 3
        assert pq.read_table(multi_task_path).equals(
            pq.read_table(single_task_path), check_metadata=True
        )
    else:
        assert multi_task_path.read_bytes() == single_task_path.read_bytes()


def test_network_with_ten_million_cells_exports_to_single_csv(spark, tmp_path):
    df = spark.range(3100).select(
        lit("N").alias("output"),
        col("id").alias("position"),
        lit(3100).alias("group_size"),
        F.struct("id").alias("attributes"),
        sequence(lit(day("2016-06-14")), lit(day("2025-06-14"))).alias("labels"),
        array_repeat(lit(0.5), 3288).alias("cells"),
    )
    export_wide_tables(df, str(tmp_path))
    [output_path] = tmp_path.iterdir()
    with output_path.open(newline="") as file:
        assert [(row[0], len(row)) for row in csv.reader(file)] == [
            (str(n), 3289) for n in ["id", *range(3100)]
        ]


def test_long_table_is_sorted_across_part_files(spark, tmp_path, like_a_cluster):
    df = create_df(
        spark, LONG_SCHEMA, [("A", 7 * n % 200, "x", 0.5) for n in range(200)]
    )
    export_partitioned(df, str(tmp_path), ["network"], ["id"])
    dataset = ds.dataset(tmp_path, format="csv", partitioning="hive")
    assert len(dataset.files) > 1
    assert dataset.to_table(["network", "id"]).to_pylist() == [
        {"network": "A", "id": n} for n in range(200)
    ]


@pytest.mark.parametrize("format_name", ["csv", "GEOJSON", "Parquet"])
def test_long_tables_round_trip_and_overwrite_only_selected_partitions(
    spark, tmp_path, format_name, like_a_cluster
):
    def export(rows: list[tuple], **options) -> None:
        export_partitioned(
            create_df(spark, LONG_SCHEMA, rows),
            str(tmp_path),
            ["network"],
            ["id"],
            format_name,
            **options,
        )

    large_partition = [
        ("../A", n, NAMES[n % len(NAMES)], n / 3 if n % 2 else None) for n in range(40)
    ]
    preserved_rows = [
        (network, 0, "old", 1.0) for network in ("B", "", "007", 'Ü %2F+=, "q":')
    ]
    export([])
    export(
        [*large_partition, *preserved_rows, ("C", 0, "old", 1.0), ("E", 0, "old", 1.0)]
    )
    ignored_rows = [(network, 0, "ignored", 2.0) for network, *_ in preserved_rows]
    export(
        [*ignored_rows, ("D", 0, "new", 2.0), ("E", 1, "chosen", 2.0)],
        overwrite=col("network") == "E",
    )
    export([("C", 1, "replaced", 3.0)], overwrite=True)
    expected = [
        *large_partition,
        *preserved_rows,
        ("C", 1, "replaced", 3.0),
        ("D", 0, "new", 2.0),
        ("E", 1, "chosen", 2.0),
    ]
    assert sorted_tuples(
        read_exports(spark, str(tmp_path), format_name, LONG_SCHEMA, ["network"])
    ) == sorted_tuples(expected)
    assert set(
        sorted_tuples(list_partition_keys(spark, str(tmp_path), ["network"]))
    ) == {row[:1] for row in expected}
    assert len(list(tmp_path.glob(".network=[CE].replaced-*"))) == 2


@pytest.mark.parametrize(
    ("format_name", "is_overwrite"),
    [("parquet", False), ("csv", True), ("geojson", True)],
)
def test_partitioned_export_preserves_all_rows_on_stage_retry(
    spark, tmp_path, executor_lost_while_writing, format_name, is_overwrite
):
    df = spark.range(6000, numPartitions=3).withColumn(
        "network", (col("id") % 3).cast("string")
    )
    if is_overwrite:
        write_tree(tmp_path, {f"network=1/part-0.{format_name}": "id\n-1\n"})
    with executor_lost_while_writing(tmp_path):
        export_partitioned(
            df, str(tmp_path), ["network"], ["id"], format_name, overwrite=is_overwrite
        )
    exported_df = read_exports(
        spark, str(tmp_path), format_name, "id long, network string", ["network"]
    )
    assert sorted_tuples(exported_df) == sorted_tuples(df)


@pytest.mark.parametrize("export", [export_table, export_point_layer])
def test_directory_export_preserves_all_parts_on_stage_retry(
    spark, tmp_path, executor_lost_while_writing, export
):
    df = spark.range(6000, numPartitions=3).withColumns(
        {"longitude": lit(1.0), "latitude": lit(2.0)}
    )
    with executor_lost_while_writing(tmp_path):
        export(df.repartition("id"), str(tmp_path), "ids")
    assert sorted(pq.read_table(tmp_path / "ids.parquet")["id"].to_pylist()) == list(
        range(6000)
    )


def three_partition_df(spark, start: int = 0):
    return spark.range(start, start + 6, numPartitions=3).withColumns(
        {"longitude": lit(1.0), "latitude": lit(2.0)}
    )


def read_layer_ids(layer_path: Path) -> list[int]:
    return pq.read_table(layer_path)["id"].to_pylist()


def test_staging_and_assembling_parts_is_idempotent(spark, tmp_path, monkeypatch):
    def stage_twice(parts_df):
        materialized_df = materialize(parts_df)
        parts_df.collect()
        return materialized_df

    def assemble_twice(*args):
        original_assemble(*args).collect()
        return original_assemble(*args)

    original_assemble = files._put_together
    monkeypatch.setattr(files, "materialize", stage_twice)
    monkeypatch.setattr(files, "_put_together", assemble_twice)
    export_point_layer(three_partition_df(spark), str(tmp_path), "layer")
    assert sorted(path.name for path in tmp_path.glob("*/*")) == [
        f"part-0000{n}.parquet" for n in range(3)
    ]
    assert read_layer_ids(tmp_path / "layer.parquet") == list(range(6))


@pytest.mark.parametrize(
    "damage", [Path.unlink, lambda part: part.write_bytes(part.read_bytes()[:-1])]
)
def test_layer_with_missing_or_truncated_part_is_not_published(
    spark, tmp_path, monkeypatch, damage
):
    def materialize_and_corrupt(parts_df):
        materialized_df = materialize(parts_df)
        damage(Path(materialized_df.where("part = 1").first().staged))
        return materialized_df

    export_point_layer(three_partition_df(spark), str(tmp_path), "layer")
    monkeypatch.setattr(files, "materialize", materialize_and_corrupt)
    with pytest.raises(
        files.ExportError, match="such as layer.parquet: part 1 should have"
    ):
        export_point_layer(
            three_partition_df(spark, 10), str(tmp_path), "layer", overwrite=True
        )
    assert [path.name for path in tmp_path.iterdir()] == ["layer.parquet"]
    assert read_layer_ids(tmp_path / "layer.parquet") == list(range(6))


@pytest.mark.parametrize("failing_source", ["out/layer.parquet", ".staging"])
def test_overwrite_preserves_existing_output_when_either_rename_fails(
    spark, tmp_path, monkeypatch, failing_source
):
    def rename_or_fail(session, source: str, target: str) -> None:
        if failing_source in source:
            raise OSError("failed for the test")
        rename(session, source, target)

    export_table(three_partition_df(spark), str(tmp_path / "out"), "layer")
    monkeypatch.setattr("vadose.sinks.staging.rename", rename_or_fail)
    with pytest.raises(OSError, match="failed for the test"):
        export_table(
            three_partition_df(spark, 10),
            str(tmp_path / "out"),
            "layer",
            overwrite=True,
        )
    assert read_layer_ids(tmp_path / "out/layer.parquet") == list(range(6))


@pytest.mark.parametrize("cells_per_task", [9, 1000])
def test_failed_output_is_reported_and_other_outputs_are_complete(
    wide_rows, tmp_path, cells_per_task
):
    (tmp_path / "deep").write_text("a file where a folder is needed")
    df = wide_rows.union(wide_rows.withColumn("output", lit("other")))
    result = export_wide_tables(df, str(tmp_path), "parquet", cells_per_task)
    with pytest.raises(
        files.ExportError, match="1 outputs could not be written, such as deep/er/table"
    ):
        result.checked()
    assert (
        result.written == 1
        and pq.read_table(tmp_path / "other.parquet")["name"].to_pylist() == NAMES
    )


def test_csv_serializes_nested_and_missing_values(spark, tmp_path):
    df = create_df(
        spark,
        "lines array<string>, longitude double, latitude double",
        [(["a"], NAN, 1.0), ([], 2.0, 1.0)],
    )
    export_point_layer(df.coalesce(1), str(tmp_path), "layer", "csv")
    [part] = tmp_path.glob("layer.csv/*.csv")
    assert (
        part.read_text()
        == 'lines,longitude,latitude,geometry\n"[""a""]",,1.0,\n[],2.0,1.0,POINT (2.0 1.0)\n'
    )


def test_every_layer_part_file_is_geoparquet(spark, tmp_path):
    coordinates = [(0.0, 0.0), (-0.0, 1 / 3), (INF, 1.0), (1.0, None)] * 3
    export_point_layer(
        create_df(spark, "longitude double, latitude double", coordinates).repartition(
            2
        ),
        str(tmp_path),
        "layer",
    )
    layer_path = tmp_path / "layer.parquet"
    assert [
        b"geo" in pq.read_schema(path).metadata for path in layer_path.iterdir()
    ] == [True, True]
    wkb_points = {struct.pack("<BIdd", 1, 1, *lon_lat) for lon_lat in coordinates[:2]}
    assert set(pq.read_table(layer_path)["geometry"].to_pylist()) == {*wkb_points, None}


@pytest.mark.parametrize("format_name", ["csv", "geojson", "parquet"])
def test_replacing_layer_requires_overwrite_and_accepts_empty_input(
    spark, tmp_path, format_name
):
    def export(count: int, **options) -> None:
        df = spark.range(count, numPartitions=3).withColumns(
            {"longitude": lit(1.0), "latitude": lit(2.0)}
        )
        export_point_layer(df, str(tmp_path), "layer", format_name, **options)

    def read_exported_ids() -> list[int]:
        layer_path = tmp_path / f"layer.{format_name}"
        if format_name != "geojson":
            return (
                ds.dataset(layer_path, format=format_name).to_table()["id"].to_pylist()
            )
        collections = (
            json.loads(part.read_bytes()) for part in sorted(layer_path.iterdir())
        )
        return [
            feature["properties"]["id"]
            for collection in collections
            for feature in collection["features"]
        ]

    export(6)
    with pytest.raises(FileExistsError):
        export(1)
    assert read_exported_ids() == list(range(6))
    for count in (1, 0):
        export(count, overwrite=True)
        assert read_exported_ids() == list(range(count))
    assert read_exports(spark, str(tmp_path), format_name, "id long").isEmpty()


@pytest.mark.parametrize("format_name", ["csv", "geojson"])
def test_task_failure_mid_write_does_not_lose_or_duplicate_rows(
    spark, tmp_path, like_a_cluster, format_name
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    df = spark.range(9000, numPartitions=3).mapInArrow(fail_on_first_attempt, "id long")
    export_table(df, str(tmp_path), "ids", format_name)
    assert sorted_tuples(
        read_exports(spark, str(tmp_path), format_name, "id long")
    ) == [(n,) for n in range(9000)]


def test_daily_table_export_leaves_missing_values_empty_and_skips_existing_outputs(
    spark, tmp_path
):
    sensors = table(
        spark,
        "sensors",
        [{"sensor_key": 1, "elevation": NAN}, {"sensor_key": 2, "latitude": INF}],
    )
    observations = table(
        spark, "observations", [reading("2024-01-01", 0.25), reading("2024-01-03", 7.0)]
    )
    assert (
        export_daily_tables(sensors, observations, str(tmp_path), ["mean"]).written == 1
    )
    assert (tmp_path / "africa/extracted_data/mean/NET.csv").read_text().splitlines()[
        1:
    ] == [
        "0,0,NET,Hill,,10.0,2.0,,,,,,,,0.25,,,POINT (2.0 10.0)",
        "1,1,NET,Hill,,,2.0,,,,,,,,,,,",
    ]
    assert (
        export_daily_tables(sensors, observations, str(tmp_path), ["mean"]).written == 0
    )


def test_profile_column_names_are_at_most_ten_characters(spark, tmp_path):
    observations = table(spark, "observations", [reading("2024-01-01", 0.25)])
    write_sensor_profiles(
        table(spark, "sensors", [{"sensor_key": 1}]), observations, str(tmp_path)
    )
    assert (
        max(map(len, pq.read_table(tmp_path / "sensor_profiles.parquet").column_names))
        == 10
    )


def test_layer_is_not_written_without_soil_moisture_data(spark, tmp_path, caplog):
    sensors = table(spark, "sensors", [{"sensor_key": 1, "variable": "precipitation"}])
    write_daily_points(
        sensors,
        table(spark, "observations", [reading("2024-01-01", 0.25)]),
        str(tmp_path / "layer"),
    )
    assert "no soil-moisture data" in caplog.text
    assert not (tmp_path / "layer").exists()


def test_names_round_trip_through_single_non_hidden_path_segment(spark):
    names = [
        "NET-1 Süd",
        "..",
        "_x",
        "",
        "a/b\\c:d",
        "%2F",
        "%-",
        "%-.",
        "n.part-00001",
        "l\r\n",
    ]
    segments = create_df(spark, "name string", [(name,) for name in names]).withColumn(
        "segment", to_path_segment("name")
    )
    for name, segment, decoded in sorted_tuples(
        segments.withColumn("decoded", from_path_segment(col("segment")))
    ):
        assert decoded == name
        assert segment[0] not in "._" and not set(segment) & set("/\\:\r\n")
        assert segment == name or name != names[0]
