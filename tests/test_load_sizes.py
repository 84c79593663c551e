"""Archive loads scale their task count with input size. The sensor files in these tests are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.sample_archives import sensor_path, sensor_text
from tests.support import arrow_table, parse_timestamp, sorted_tuples, zip_bytes
from vadose.jobs.ingest import ReadingStore
from vadose.plans import downloads
from vadose.sources.archives import archives_in_table
from vadose.sources.tables import Tables
from vadose.streaming.archives import ingest_archives


@pytest.fixture
def cores(spark, tmp_path, set_option) -> int:
    """Write an archive with 200 readings per core, exceeding the per-task row target, and return the core count."""
    set_option("spark.vadose.rowsPerTask", "100")
    cores = spark.sparkContext.defaultParallelism
    lines = [f"2024/01/01 {hour}:00 1" for hour in range(10, 20)]
    members = {
        sensor_path("NET", f"S{n}"): sensor_text("NET", f"S{n}", *lines)
        for n in range(20 * cores)
    }
    archive = {
        "path": "data/asia/a.zip",
        "modified_at": parse_timestamp("2024-02-01"),
        "content": zip_bytes(members),
    }
    pq.write_table(arrow_table("archives", [archive]), tmp_path / "archives.parquet")
    return cores


def test_batch_load_writes_with_more_tasks_than_cores(spark, tmp_path, cores):
    readings = downloads.archive_readings_load(spark, str(tmp_path))
    assert len(readings.inputFiles()) >= 2 * cores
    assert sorted_tuples(readings.select("value")) == [(1.0,)] * 200 * cores


def test_streaming_micro_batch_writes_with_more_tasks_than_cores(
    spark, tmp_path, cores
):
    store = ReadingStore(spark, str(tmp_path / "store"))
    ingest_archives(
        archives_in_table(Tables(spark, str(tmp_path)).stream("archives")), store
    ).awaitTermination()
    assert (
        len(list(tmp_path.glob("store/lines/*/kind=readings/*.parquet"))) >= 2 * cores
    )
    assert sorted_tuples(
        store.ledger().select("sensor_file_count", "reading_count")
    ) == [(20 * cores, 200 * cores)]
