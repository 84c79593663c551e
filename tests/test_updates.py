"""Tests for batch and streaming table updates with duplicate, out-of-order and interrupted loads."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from tests.sample_archives import DOWNLOADS
from tests.support import (
    NAN,
    arrow_table,
    assert_same_rows,
    day,
    connect_duckdb,
    reading,
    table,
    parse_timestamp,
    sorted_tuples,
    write_tree,
)
from vadose.functions.statistics import STATISTICS
from vadose.jobs.ingest import ReadingStore
from vadose.jobs.refresh import (
    CurrentReadings,
    RunningDailyStatistics,
    RunningDailyValues,
)
from vadose.operators.daily import daily_statistics
from vadose.operators.sites import distinct_sites
from vadose.plans import updates_sql
from vadose.sources.tables import Tables
from vadose.streaming.archives import read_archive_stream, ingest_archives
from vadose.streaming.pixels import SiteSamples
from vadose.streaming.readings import (
    LatestReadings,
    ReportingSessions,
    ScreenedReadings,
    follow_daily_statistics,
)

DELIVERIES = [
    [
        reading("2024-01-01 00:00", 0.25),
        reading("2024-01-01 01:00", 0.5, quality_flag="A"),
        reading("2024-03-01 00:00", 0.125),
    ],
    [
        reading("2024-01-01 00:00", NAN, "2024-01-05"),
        reading("2024-01-01 01:00", 0.5, quality_flag="B"),
        reading("2024-01-01 01:00", None, quality_flag="C"),
        reading("2024-01-02 00:00", -9999.0),
    ],
]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_merge_is_independent_of_delivery_order(spark, tmp_path, order):
    current = CurrentReadings(spark, str(tmp_path))
    for load_number, delivery_index in enumerate(order):
        current.merge(
            table(spark, "observations", DELIVERIES[delivery_index]),
            f"delivery {load_number}",
        )
    assert_same_rows(
        current.read().select("ts", "value", "quality_flag"),
        [
            (parse_timestamp("2024-01-01 00:00"), None, None),
            (parse_timestamp("2024-01-01 01:00"), 0.5, "B"),
            (parse_timestamp("2024-01-02 00:00"), -9999.0, None),
            (parse_timestamp("2024-03-01 00:00"), 0.125, None),
        ],
    )


def test_interrupted_merge_or_compaction_leaves_table_unchanged(
    spark, tmp_path, stop_at_commit
):
    current = CurrentReadings(spark, str(tmp_path / "current"))
    first_df, second_df = (table(spark, "observations", rows) for rows in DELIVERIES)
    current.merge(first_df, "first")
    rows, files = sorted_tuples(current.read()), set(current.read().inputFiles())
    with stop_at_commit("current"):
        current.merge(second_df, "second")
    assert sorted_tuples(current.read()) == rows
    current.merge(second_df, "second")
    rows = sorted_tuples(current.read())
    assert len(rows) == 4 and files < set(current.read().inputFiles())
    with stop_at_commit("current"):
        current.table.compact()
    assert current.table.loads() == ["first", "second"]
    current.table.compact()
    assert sorted_tuples(current.read()) == rows and current.table.loads() == [
        "compacted"
    ]


def test_table_is_plain_parquet_partitioned_by_load(spark, tmp_path):
    current = CurrentReadings(spark, str(tmp_path))
    for load_id, rows in zip(("1", "late/2: 100%", "nothing"), [*DELIVERIES, []]):
        current.merge(table(spark, "observations", rows), load_id)
    assert current.table.loads() == ["1", "late/2: 100%", "nothing"]
    assert sorted_tuples(spark.read.parquet(str(tmp_path)).groupBy("load").count()) == [
        ("1", 3),
        ("late/2: 100%", 3),
    ]
    assert {
        path.suffix or path.name for path in tmp_path.rglob("*") if path.is_file()
    } <= {".parquet", ".crc", "_SUCCESS"}


def test_duplicate_load_is_skipped_after_compaction_and_file_cleanup(spark, tmp_path):
    daily = RunningDailyStatistics(spark, str(tmp_path))
    readings_df = table(spark, "observations", DELIVERIES[0])
    for load_id in (1, 2):
        daily.add(readings_df, load_id)
    daily.table.compact()
    for file in tmp_path.glob("version=*1/*/*"):
        file.unlink()
    for load_id in (2, 3):
        daily.add(readings_df, load_id)
    assert sorted_tuples(daily.read().select("reading_count")) == [(3,), (6,)]
    with pytest.raises(ValueError, match="has been compacted"):
        daily.read_changes(2)


def test_late_reading_unmasks_day_and_refresh_is_idempotent(spark, tmp_path):
    daily = RunningDailyStatistics(spark, str(tmp_path))
    daily.add(
        table(
            spark,
            "observations",
            [reading("2024-01-01", 1.25), reading("2024-01-02", None)],
        ),
        1,
    )
    for _ in range(2):
        daily.add(
            table(
                spark,
                "observations",
                [reading("2024-01-01", 0.25), reading("2024-01-03", 0.5)],
            ),
            2,
        )
    assert_same_rows(
        daily.read_changes(2).drop("sensor_key"),
        [
            (day("2024-01-01"), 2, 0.75, 0.25, None, 0.5, None, "updated"),
            (day("2024-01-02"), 0, None, None, None, None, None, "unchanged"),
            (day("2024-01-03"), 1, 0.5, 0.5, 0.5, 0.0, 0.5, "inserted"),
        ],
    )


def test_small_merges_do_not_rewrite_existing_rows(spark, tmp_path):
    def count_stored_rows() -> int:
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    current = CurrentReadings(spark, str(tmp_path))
    base_df = table(spark, "observations", [reading("2024-01-01", 0.5)])
    backfill_df = base_df.withColumn(
        "sensor_key", explode(sequence(lit(1), lit(30_000)))
    )
    current.merge(backfill_df, "back-fill")
    for n in range(1, 21):
        correction = reading("2024-01-01", n / 100, f"2024-02-{n:02}", sensor_key=n % 3)
        current.merge(table(spark, "observations", [correction]), f"delivery {n}")
    current.merge(backfill_df, "back-fill")
    assert count_stored_rows() == 30_020
    expected = [(0, 0.18), (1, 0.19), (2, 0.2)]
    assert (
        sorted_tuples(current.read().where("value < 0.5").select("sensor_key", "value"))
        == expected
    )
    current.table.compact()
    assert len(current.read().inputFiles()) < 16 and current.read().count() == 30_001
    assert (
        sorted_tuples(current.read().where("value < 0.5").select("sensor_key", "value"))
        == expected
    )


def test_stream_after_backfills_matches_full_rebuild(spark, tmp_path):
    rows = shuffled_readings()
    daily = RunningDailyStatistics(spark, str(tmp_path / "out"))
    for part, name in enumerate(["0", "1", "observations"]):
        pq.write_table(
            arrow_table("observations", rows[part::3]), tmp_path / f"{name}.parquet"
        )
    for load_id in (0, 1):
        daily.add(spark.read.parquet(f"{tmp_path}/{load_id}.parquet"), load_id)
    follow_daily_statistics(
        Tables(spark, str(tmp_path)).stream("observations"), daily
    ).awaitTermination()
    rebuilt_df = daily_statistics(
        spark.read.parquet(f"{tmp_path}/*.parquet"),
        ["mean", "min", "max", "std", "sum"],
    )
    assert_same_rows(daily.read(), rebuilt_df)


def shuffled_readings() -> list[dict]:
    """Generate sparse, out-of-order readings with duplicates, corrections and delays near the thresholds."""
    rng = random.Random(7)
    rows = []
    for _ in range(240):
        day_of_month = rng.choice([1, 2, 3, 6, 7, 9, 10, 11, 14, 17, 18, 20])
        hour = rng.choice([2, 14])
        delay_days = rng.choice([0, 1, 7, 8])
        rows.append(
            reading(
                f"2024-03-{day_of_month:02} {hour:02}:30",
                rng.choice([0.25, 0.25, 0.5, 1.5, -999.0, None, NAN]),
                f"2024-03-{day_of_month + delay_days:02} {hour:02}:30",
                sensor_key=rng.randrange(5),
            )
        )
    return rows


def _start_daily_stream(spark, root, tables):
    daily = RunningDailyStatistics(spark, root)
    return follow_daily_statistics(
        tables.stream("observations"), daily
    ), lambda: daily.read().drop("sm_sum")


def _start_medians_stream(spark, root, tables):
    daily = RunningDailyValues(spark, root)
    columns = [
        "sensor_key",
        "date",
        "reading_count",
        *(f"sm_{name}" for name in STATISTICS),
    ]

    def compact_and_read():
        daily.table.compact()
        return daily.read().select(*columns)

    return (
        follow_daily_statistics(tables.stream("observations"), daily),
        compact_and_read,
    )


def _start_latest_stream(spark, root, tables):
    latest = LatestReadings(spark, root)
    return latest.follow(tables.stream("observations"), tables.sensors), latest.read


def _start_sessions_stream(spark, root, tables):
    sessions = ReportingSessions(spark, root)
    return sessions.follow(tables.stream("observations")), sessions.read


def _start_screening_stream(spark, root, tables):
    screened = ScreenedReadings(spark, root)

    def compact_and_verify_counts():
        screened.compact()
        totals = (
            screened.counts().agg(F.sum("accepted_count"), F.sum("late_count")).first()
        )
        assert (
            screened.accepted.read().count(),
            screened.late.read().count(),
        ) == totals
        return screened.counts()

    return screened.follow(tables.stream("observations")), compact_and_verify_counts


@pytest.mark.parametrize(
    ("start", "last_table", "statement"),
    [
        pytest.param(
            _start_daily_stream, "out", updates_sql.STREAM_DAILY_STATISTICS, id="daily"
        ),
        pytest.param(
            _start_medians_stream, "out", updates_sql.STREAM_DAILY_MEDIANS, id="medians"
        ),
        pytest.param(
            _start_latest_stream, "out", updates_sql.STREAM_LATEST_READING, id="latest"
        ),
        pytest.param(
            _start_sessions_stream,
            "out",
            updates_sql.STREAM_REPORTING_SESSIONS,
            id="sessions",
        ),
        pytest.param(
            _start_screening_stream,
            "accepted",
            updates_sql.STREAM_LATE_AND_REPEATED,
            id="screened",
        ),
    ],
)
def test_stream_matches_batch_result_after_interruption_and_replay(
    spark, tmp_path, stop_at_commit, start, last_table, statement
):
    rows = shuffled_readings()
    input_dir = tmp_path / "in"
    (input_dir / "observations.parquet").mkdir(parents=True)
    pq.write_table(
        arrow_table("sensors", [{"sensor_key": key} for key in range(4)]),
        input_dir / "sensors.parquet",
    )

    def write_and_process_batch(part: int):
        pq.write_table(
            arrow_table("observations", rows[part::3]),
            input_dir / f"observations.parquet/{part}.parquet",
        )
        query, read_result = start(
            spark, str(tmp_path / "out"), Tables(spark, str(input_dir))
        )
        query.awaitTermination()
        return read_result

    write_and_process_batch(0)
    # Clear Spark's commit log to replay the first batch, simulating a crash right after the table commit.
    for commit_file in (tmp_path / "out/progress/commits").iterdir():
        commit_file.unlink()
    with stop_at_commit(last_table):
        write_and_process_batch(1)
    read_result = write_and_process_batch(2)
    assert_same_rows(
        read_result(), connect_duckdb(str(input_dir)).sql(statement).to_arrow_table()
    )


def test_late_arriving_older_scene_does_not_overwrite_daily_ndvi(spark, tmp_path):
    box = {
        "grid_id": 1,
        "min_lon": 0.0,
        "min_lat": 0.0,
        "max_lon": 20.0,
        "max_lat": 20.0,
    }
    times = [
        "2024-01-01 09:00",
        "2024-01-01 10:00",
        "2024-01-01 11:00",
        "2023-01-01 09:00",
    ]
    scenes = table(
        spark,
        "scenes",
        [
            {**box, "scene_id": n, "acquired_at": parse_timestamp(ts)}
            for n, ts in enumerate(times)
        ],
    )
    grids = table(
        spark, "grids", [{"grid_id": 1, "west": 2.0, "north": 10.0, "cell_deg": 0.1}]
    )
    sites = distinct_sites(table(spark, "sensors", [{"sensor_key": 1}]))
    samples = SiteSamples(spark, str(tmp_path / "out"), ["NDVI"])
    (tmp_path / "optical_pixels.parquet").mkdir()
    for part, scene_ids in enumerate([[1], [0, 1, 2, 3]]):
        pixels = [
            {
                "scene_id": n,
                "px": 0,
                "py": 0,
                "qa60": 1024 * (n == 2),
                "b8": 3.0,
                "b4": float(n),
            }
            for n in scene_ids
        ]
        pq.write_table(
            arrow_table("optical_pixels", pixels),
            tmp_path / f"optical_pixels.parquet/{part}.parquet",
        )
        samples.follow(
            Tables(spark, str(tmp_path)).stream("optical_pixels"), sites, scenes, grids
        ).awaitTermination()
    assert_same_rows(
        samples.read().select("date", "value", "scene_id"),
        [(day("2024-01-01"), 0.5, 1), (day("2023-01-01"), 0.0, 3)],
    )


def test_archive_stream_ingests_each_archive_once(spark, tmp_path):
    store = ReadingStore(spark, str(tmp_path / "store"))
    for continent, reading_count in (("africa", 5), ("asia", 6)):
        root = write_tree(
            tmp_path / "data",
            {
                path: data
                for path, data in DOWNLOADS.items()
                if path.startswith(continent)
            },
        )
        ingest_archives(read_archive_stream(spark, root), store).awaitTermination()
        assert store.readings().count() == reading_count
    assert_same_rows(
        store.ledger().select("archive", "status", "reading_count"),
        [
            ("data/africa/first.zip", "loaded", 5),
            ("data/africa/older/second.zip", "loaded", 0),
            ("data/asia/third.zip", "loaded", 1),
            ("data/asia/cut.zip", "failed", 0),
        ],
    )


def test_running_stream_ingests_download_only_when_complete(spark, tmp_path):
    root = write_tree(
        tmp_path / "data", {"asia/new.zip.tmp": DOWNLOADS["asia/third.zip"]}
    )
    store = ReadingStore(spark, str(tmp_path / "store"))
    query = ingest_archives(read_archive_stream(spark, root), store, "200 milliseconds")
    try:
        query.processAllAvailable()
        assert store.ledger().isEmpty()
        (tmp_path / "data/asia/new.zip.tmp").rename(tmp_path / "data/asia/new.zip")
        # Wait twice: the first call may return after a directory listing that started before the rename.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert store.readings().count() == 1
