"""Tests that the zip archive queries match a pure-Python reference implementation."""

import itertools
import posixpath
import statistics
import zipfile
from collections import Counter, defaultdict
from io import BytesIO

import pyarrow.parquet as pq
import pytest

from tests.sample_archives import number, sensor_files, text_lines, unpack
from tests.support import assert_same_rows, connect_duckdb, parse_timestamp
from vadose.plans import downloads, exchange, updates
from vadose.plans.exchange_sql import WIDE_CSV_TO_LONG
from vadose.plans.shared_sql import GROUND_VIEWS
from vadose.schemas import LAND_CLASSES, SOIL_PROPERTIES


@pytest.fixture(scope="module")
def archives(tables_folder) -> dict[str, bytes]:
    rows = pq.read_table(f"{tables_folder}/archives.parquet").to_pylist()
    return {row["path"]: row["content"] for row in rows if row["path"].endswith(".zip")}


@pytest.fixture(scope="module")
def files(archives):
    return list(sensor_files(archives))


@pytest.fixture(scope="module")
def daily_rows(unmasked_rows) -> list[tuple]:
    return [
        (*row[:8], *(value if 0 <= value <= 1 else None for value in row[8:]))
        for row in unmasked_rows
    ]


@pytest.fixture(scope="module")
def unmasked_rows(files) -> list[tuple]:
    rows = []
    for file in (file for file in files if file.code == "sm"):
        values_by_date = defaultdict(list)
        for _, ts, value, *_ in file.readings:
            if value is not None:
                values_by_date[ts.date()].append(value)
        location = (
            file.archive.split("/")[1],
            *file.header[1:3],
            *map(float, file.header[3:5]),
        )
        for date, values in values_by_date.items():
            stats = (
                agg(values)
                for agg in (
                    statistics.fmean,
                    max,
                    min,
                    statistics.pstdev,
                    statistics.median,
                )
            )
            rows.append((file.archive, file.path, date, *location, *stats))
    return rows


def test_inventory(spark, tables_folder, archives):
    expected = []
    for path, content in archives.items():
        stats = (False, None, None, None, None)
        if unpack(content) is not None:
            members = [
                member
                for member in zipfile.ZipFile(BytesIO(content)).infolist()
                if not member.is_dir()
            ]
            networks = [
                member.filename.split("/")[0]
                for member in members
                if member.filename.endswith(".stm")
            ]
            stats = (
                True,
                len(members),
                sum(member.file_size for member in members),
                len(networks),
                len(set(networks)),
            )
        expected.append((path, path.split("/")[1], len(content), *stats))
    assert_same_rows(downloads.archive_inventory(spark, tables_folder), expected)


def test_member_scan(spark, tables_folder, archives):
    expected = [
        (
            path,
            name,
            index,
            member is not None,
            (
                None
                if member is None
                else member.decode(errors="ignore").split("\n")[:100]
            ),
        )
        for path, content in archives.items()
        for index, (name, member) in enumerate((unpack(content) or {}).items())
        if not name.endswith("/")
        and (name.endswith((".stm", ".csv")) or "sm_" in name.lower())
    ]
    assert_same_rows(downloads.archive_member_scan(spark, tables_folder), expected)


def test_readings_load(spark, tables_folder, files):
    expected = [
        (file.archive, file.path, line_no, file.code, *rest)
        for file in files
        for line_no, *rest in file.readings
    ]
    assert_same_rows(downloads.archive_readings_load(spark, tables_folder), expected)


def test_malformed_lines_are_quarantined(spark, tables_folder, files):
    quarantine = downloads.archive_quarantine(spark, tables_folder)
    bad_lines = quarantine.where(quarantine.problem == "bad_line").select(
        "archive", "file_path", "line_no"
    )
    assert_same_rows(
        bad_lines,
        [
            (file.archive, file.path, line_no)
            for file in files
            for line_no in file.bad_lines
        ],
    )


def test_union_series_includes_unmasked_daily_means_from_all_sources(
    spark, tables_folder, unmasked_rows
):
    connection = connect_duckdb(tables_folder)
    loaded_sql = (
        f"WITH {GROUND_VIEWS} SELECT 'loaded', network, date, raw_mean FROM sensor_days"
    )
    exported_sql = f"SELECT 'exported', network, date, value FROM ({WIDE_CSV_TO_LONG}) WHERE statistic = 'mean'"
    expected = [("downloaded", row[4], row[2], row[8]) for row in unmasked_rows]
    expected += (
        connection.sql(loaded_sql).fetchall() + connection.sql(exported_sql).fetchall()
    )
    actual = exchange.union_series(spark, tables_folder).select(
        "source", "network", "date", "sm_mean", "is_valid"
    )
    assert_same_rows(
        actual, [(*row, 0 <= row[3] <= 1) for row in expected if None not in row]
    )


def test_sensor_metadata(spark, tables_folder, archives, files):
    def read_attributes(file) -> dict[str, str]:
        members = unpack(archives[file.archive])
        folder = posixpath.dirname(file.path)
        depth = number(file.header[6])
        csv_paths = [
            name
            for name in members
            if posixpath.dirname(name) == folder
            and name.endswith("_static_variables.csv")
        ]
        attributes = {}
        for line in text_lines((members[min(csv_paths)] if csv_paths else None) or b"")[
            1:
        ]:
            if line.count(";") >= 4:
                key, _, depth_from, depth_to, value = line.split(";", 4)
                depths = (number(depth_from), depth, number(depth_to))
                if depth_from == depth_to == "" or (
                    None not in depths and depths[0] <= depth < depths[2]
                ):
                    attributes.setdefault(key, value)
        return attributes

    expected = [
        (
            file.archive,
            file.path,
            file.code,
            *file.header[1:3],
            *map(number, file.header[3:8]),
            " ".join(file.header[8:]),
            *(number(attributes.get(key, "")) for key in SOIL_PROPERTIES),
            *(attributes.get(key) or "Unknown" for key in LAND_CLASSES),
        )
        for file, attributes in zip(files, map(read_attributes, files))
    ]
    assert_same_rows(downloads.archive_sensor_metadata(spark, tables_folder), expected)


def test_daily_extraction(spark, tables_folder, daily_rows):
    assert_same_rows(downloads.daily_extraction_job(spark, tables_folder), daily_rows)


def test_quality_report(spark, tables_folder, files, daily_rows):
    sensor_counts = Counter(
        (file.archive.split("/")[1], file.header[1])
        for file in files
        if file.code == "sm"
    )
    valid_days = Counter(row[3:5] for row in daily_rows if row[8] is not None)
    report = downloads.archive_quality_report(spark, tables_folder)
    assert_same_rows(
        report.selectExpr(
            "continent",
            "network",
            "sensor_count",
            "sensor_count * calendar_days - invalid_days",
        ),
        [
            (*network, count, valid_days[network])
            for network, count in sensor_counts.items()
        ],
    )


def site_means(daily_rows: list[tuple]) -> list[tuple]:
    means_by_site_day = defaultdict(list)
    for _, _, date, continent, network, _, latitude, longitude, mean, *_ in daily_rows:
        means_by_site_day[continent, network, latitude, longitude, date] += (
            [] if mean is None else [mean]
        )
    return [
        (*key, len(means), statistics.fmean(means) if means else None)
        for key, means in means_by_site_day.items()
    ]


def test_site_means(spark, tables_folder, daily_rows):
    assert_same_rows(
        downloads.archives_to_site_means(spark, tables_folder), site_means(daily_rows)
    )


def test_site_means_initial_incremental_and_overwrite_runs(
    spark, tables_folder, daily_rows
):
    archive_rows = pq.read_table(
        f"{tables_folder}/archives.parquet", columns=["path", "modified_at"]
    ).to_pylist()
    initial_paths = {
        row["path"]
        for row in archive_rows
        if row["modified_at"] < parse_timestamp("2025-05-15")
    }
    initial_rows = [row for row in daily_rows if row[0] in initial_paths]
    incremental_status = {row[3:5]: "skipped" for row in initial_rows}
    incremental_status |= {
        row[3:5]: "updated" if row[3:5] in incremental_status else "created"
        for row in daily_rows
        if row[0] not in initial_paths
    }
    expected = []
    for run, rows in enumerate([initial_rows, daily_rows, daily_rows], 1):
        for network, site_days in itertools.groupby(
            sorted(site_means(rows)), lambda site_day: site_day[:2]
        ):
            *_, latitudes, longitudes, _, counts, means = zip(*site_days)
            total = sum(filter(None, means), 0.0) if any(counts) else None
            summary = (
                len(counts),
                len(set(zip(latitudes, longitudes))),
                sum(counts),
                total,
            )
            expected.append(
                (
                    run,
                    *network,
                    ("created", incremental_status[network], "overwritten")[run - 1],
                    *summary,
                )
            )
    assert_same_rows(downloads.site_means_refresh_job(spark, tables_folder), expected)


def test_extraction_restart(spark, tables_folder, archives, files):
    run_log = pq.read_table(f"{tables_folder}/run_log.parquet").to_pylist()
    completed = {
        (row["continent"], row["network"], row["statistic"])
        for row in run_log
        if row["status"] == "success"
    }
    file_counts = Counter(
        (file.archive.split("/")[1], file.path.split("/")[0])
        for file in files
        if file.code == "sm"
    )
    networks = {
        (path.split("/")[1], name.split("/")[0])
        for path, content in archives.items()
        for name in unpack(content) or {}
        if name.endswith(".stm")
    }

    def get_expected_outcome(network: tuple[str, str], statistic: str) -> tuple:
        if (*network, statistic) in completed:
            return "skipped", None
        return (
            ("success", file_counts[network])
            if file_counts[network]
            else ("failed", None)
        )

    work_items = itertools.product(networks, ("mean", "max", "min", "std", "median"))
    expected = [
        (*network, statistic, *get_expected_outcome(network, statistic))
        for network, statistic in work_items
    ]
    assert_same_rows(downloads.daily_extraction_restart(spark, tables_folder), expected)


def test_streaming_ingest_ledger(spark, tables_folder, archives, files):
    expected = []
    for path, content in archives.items():
        loaded_files = [
            file for file in files if file.archive == path and file.readings
        ]
        timestamps = [ts for file in loaded_files for _, ts, *_ in file.readings]
        status = "failed" if unpack(content) is None else "loaded"
        expected.append(
            (
                path,
                status,
                len(loaded_files),
                len(timestamps),
                min(timestamps, default=None),
                max(timestamps, default=None),
            )
        )
    assert_same_rows(updates.stream_archive_ingest(spark, tables_folder), expected)
