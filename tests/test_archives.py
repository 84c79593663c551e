"""Tests for archive discovery, extraction and parsing, using synthetic files, some deliberately corrupted."""

import zipfile

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.sample_archives import (
    DEEP,
    DOWNLOADS,
    HILL,
    VALE,
    sensor_path,
    sensor_text,
    zip_with_corrupt_member,
)
from tests.support import (
    assert_same_rows,
    table,
    parse_timestamp,
    sorted_tuples,
    write_tree,
    zip_bytes,
)
from vadose.jobs.ingest import ReadingStore, build_register
from vadose.sources.archives import (
    archives_in_folder,
    archives_in_table,
    build_inventory,
    read_members,
    scan_members,
    estimate_uncompressed_size,
)
from vadose.sources.sensor_files import SENSOR_FILE_PATTERN, parse_lines


@pytest.fixture
def downloads(spark, tmp_path):
    return archives_in_folder(spark, write_tree(tmp_path / "data", DOWNLOADS))


def single_archive_df(spark, content: bytes):
    return archives_in_table(
        table(spark, "archives", [{"path": "data/africa/a.zip", "content": content}])
    )


def test_folder_and_table_sources_produce_same_inventory(spark, downloads):
    rows = [
        {"path": f"data/{path}", "content": content}
        for path, content in DOWNLOADS.items()
    ]
    inventory = build_inventory(downloads)
    assert_same_rows(
        inventory, build_inventory(archives_in_table(table(spark, "archives", rows)))
    )
    assert_same_rows(
        inventory.select(
            "archive",
            "continent",
            "is_readable",
            "member_count",
            "sensor_file_count",
            "network_count",
        ),
        [
            ("data/africa/first.zip", "africa", True, 5, 3, 2),
            ("data/africa/older/second.zip", "africa", True, 3, 3, 1),
            ("data/asia/third.zip", "asia", True, 1, 1, 1),
            ("data/asia/cut.zip", "asia", False, None, None, None),
            ("data/asia/empty.zip", "asia", False, None, None, None),
        ],
    )


def test_archive_without_members_has_zero_counts(spark):
    assert sorted_tuples(build_inventory(single_archive_df(spark, zip_bytes({}))))[0][
        3:
    ] == (True, 0, 0, 0, 0)


def test_missing_data_root_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        archives_in_folder(spark, str(tmp_path / "nowhere"))


def test_chunked_read_does_not_drop_or_duplicate_lines(spark, tmp_path):
    lines = [
        f"2024/01/{1 + hour // 24:02} {hour % 24:02}:00 0.{hour:03} G M"
        for hour in range(200)
    ]
    members = {
        sensor_path("NET", f"S{n}"): sensor_text("NET", f"S{n}", *lines).replace(
            "\n", "\r\n"
        )
        for n in range(6)
    }
    archives = archives_in_folder(
        spark, write_tree(tmp_path, {"africa/a.zip": zip_bytes(members)})
    )
    blocks = read_members(
        archives, SENSOR_FILE_PATTERN, slice_bytes=700, block_characters=500
    )
    assert blocks.select(spark_partition_id()).distinct().count() > 1
    readings = parse_lines(blocks, headers=False).select(
        "file_path", "line_no", "value"
    )
    assert_same_rows(
        readings,
        [(path, hour + 2, hour / 1000) for path in members for hour in range(200)],
    )


def test_corruption_at_end_of_large_member_discards_entire_member(spark):
    text = sensor_text(
        "NET",
        "Hill",
        *["2024/01/01 00:00 0.25 G M"] * 3000,
        "2024/01/01 00:00 0.25 DAMAGE",
    )
    archives = single_archive_df(
        spark, zip_with_corrupt_member({HILL: text}, b"DAMAGE")
    )
    lines = parse_lines(
        read_members(archives, SENSOR_FILE_PATTERN, block_characters=100)
    )
    assert sorted_tuples(lines.select("problem")) == [("unreadable_member",)]
    assert sorted_tuples(
        scan_members(archives).select("lines", col("error").isNotNull())
    ) == [(None, True)]


def test_corruption_at_any_offset_never_raises_or_returns_wrong_text(spark, tmp_path):
    text = sensor_text("NET", "Hill", "2024/01/01 00:00 0.25 G M")
    files = {}
    for compression in (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2):
        valid_zip = zip_bytes({"N/a.stm": text}, compression)
        for offset, byte in enumerate(valid_zip):
            files[f"x/{compression}-{offset}-cut.zip"] = valid_zip[:offset]
            for mask in (1, 255):
                files[f"x/{compression}-{offset}-{mask}.zip"] = (
                    valid_zip[:offset] + bytes([byte ^ mask]) + valid_zip[offset + 1 :]
                )
    archives_df = table(
        spark,
        "archives",
        [{"path": f"data/{path}", "content": data} for path, data in files.items()],
    )
    sources = (
        archives_in_table(archives_df),
        archives_in_folder(spark, write_tree(tmp_path / "data", files)),
    )
    table_rows, folder_rows = (
        sorted_tuples(read_members(source, "").select("archive", "text"))
        for source in sources
    )
    assert table_rows == folder_rows
    assert {member_text for _, member_text in table_rows} == {None, text.rstrip()}


def test_parses_valid_lines_and_flags_malformed_lines(spark):
    content = (
        b" EXP NET Hill 1e1 .5 x 0 0 P\xffrobe\r"
        b"2024/03/10 02:30 2.5e-1\r\xfe\n"
        b" \t\n"
        b"\t2024/01/01\t23:59  NaN  M OK extra\n"
        b"2024/01/01 24:00 0.1\n2023/02/29 00:00 0.1\n2024/1/01 00:00 0.1\n2024/01/01 00:00 1d\n"
        b"2024/01/01 00:00 0,25\n2024/01/01 00:00"
    )
    lines = parse_lines(
        read_members(
            single_archive_df(spark, zip_bytes({HILL: content})), SENSOR_FILE_PATTERN
        ),
        headers=False,
    )
    assert_same_rows(
        lines.where(col("problem").isNull()).select(
            "line_no", "ts", "value", "quality_flag", "provider_flag"
        ),
        [
            (2, parse_timestamp("2024-03-10 02:30"), 0.25, None, None),
            (4, parse_timestamp("2024-01-01 23:59"), None, "M", "OK"),
        ],
    )
    assert sorted_tuples(
        lines.where(col("problem") == "bad_line").select("line_no")
    ) == [(n,) for n in range(5, 11)]


def test_scan_preserves_carriage_returns_and_trailing_empty_line(spark):
    members = {
        "a.stm": "x\r\ny\n",
        "b.csv": "",
        "N/SM_notes.txt": "z\n" * 150,
        "sm_folder/": "",
        "c.STM": "no",
    }
    scanned = scan_members(single_archive_df(spark, zip_bytes(members))).select(
        "member_index", "lines"
    )
    assert_same_rows(scanned, [(0, ["x\r", "y", ""]), (1, [""]), (2, ["z"] * 100)])


def test_build_register_matches_attributes_by_depth_and_records_skipped_files(
    spark, downloads, tmp_path
):
    sensors = build_register(downloads, str(tmp_path / "out")).where(
        col("file_path").isin(HILL, DEEP, VALE)
    )
    assert_same_rows(
        sensors.select("file_path", "instrument", "clay_fraction", "lc_2010"),
        [
            (HILL, "Probe mk 2", 12.0, "grass"),
            (DEEP, "Probe mk 2", 20.0, "grass"),
            (VALE, "Probe mk 2", None, "Unknown"),
        ],
    )
    skipped = (
        spark.read.parquet(str(tmp_path / "out/skipped.parquet"))
        .groupBy("problem")
        .count()
    )
    assert dict(sorted_tuples(skipped)) == {
        "bad_header": 1,
        "unreadable_archive": 2,
        "unreadable_member": 1,
    }


def test_incremental_load_adds_only_new_archives(spark, downloads, tmp_path):
    store = ReadingStore(spark, str(tmp_path / "store"))
    store.load(downloads.where(col("continent") == "africa"))
    assert store.readings().count() == 5
    for _ in range(2):
        store.load(downloads)
        assert store.readings().count() == 6
    assert dict(sorted_tuples(store.ledger().groupBy("status").count())) == {
        "failed": 2,
        "loaded": 3,
    }
    bad_lines = store.quarantine().where(col("problem") == "bad_line").drop("problem")
    assert sorted_tuples(bad_lines) == [
        ("data/africa/first.zip", DEEP, 3, "2024/02/30 00:00 0.5")
    ]
    assert store.quarantine().count() == 5


def test_load_interrupted_before_ledger_commit_exposes_no_rows(
    spark, downloads, tmp_path, stop_at_commit
):
    store = ReadingStore(spark, str(tmp_path / "store"))
    with stop_at_commit("ledger"):
        store.load(downloads)
    assert store.readings().isEmpty()
    store.load(downloads)
    assert store.readings().count() == 6


def test_sort_parallelism_scales_with_archive_size(spark, tmp_path, set_option):
    set_option("spark.vadose.rowsPerTask", "100")
    parallelism = spark.sparkContext.defaultParallelism
    store = ReadingStore(spark, str(tmp_path))
    lines = [f"2024/01/01 {hour}:00 1" for hour in range(15, 25)]
    members = {
        sensor_path("NET", f"S{n}"): sensor_text("NET", f"S{n}", *lines)
        for n in range(20 * parallelism)
    }
    store.load(single_archive_df(spark, zip_bytes(members)))
    for kind in ("readings", "quarantine"):
        assert (
            len(list(tmp_path.glob(f"lines/*/kind={kind}/*.parquet")))
            >= 2 * parallelism
        )
    assert (store.readings().count(), store.quarantine().count()) == (
        9 * len(members),
        len(members),
    )


def test_size_estimate_is_capped_for_corrupt_central_directory(spark):
    content = zip_bytes({HILL: "x" * 5000, "notes.txt": "y" * 700})
    assert (
        estimate_uncompressed_size(
            single_archive_df(spark, content), SENSOR_FILE_PATTERN
        )
        == 5000
    )
    size_offset = content.index(b"PK\x01\x02") + 24
    corrupted = content[:size_offset] + b"\xff\xff\xff\x7f" + content[size_offset + 4 :]
    assert estimate_uncompressed_size(
        single_archive_df(spark, corrupted), SENSOR_FILE_PATTERN
    ) == 1032 * len(content)
