"""Tests for task and output file sizes when screening a micro-batch of readings."""

import pyarrow.parquet as pq

from tests.support import arrow_table, day, reading, sorted_tuples
from vadose.sources.tables import Tables
from vadose.streaming.readings import ScreenedReadings


def test_micro_batch_uses_small_range_partitions_and_keeps_first_arrivals(
    spark, tmp_path, set_option
):
    set_option("spark.vadose.rowsPerTask", "50")
    dates = ["2024-01-01", "2024-01-08", "2024-01-15"]
    keys = range(100)
    rows = [
        reading(date, 0.25, f"{date} {arrival_time}", sensor_key=key, quality_flag=flag)
        for arrival_time, flag in (("02:00", "A"), ("01:00", "B"))
        for key in keys
        for date in dates
    ]
    late_reading = reading(dates[0], 0.25, "2024-02-01")
    pq.write_table(
        arrow_table("observations", [*rows, late_reading]),
        tmp_path / "observations.parquet",
    )
    store = ScreenedReadings(spark, str(tmp_path / "out"))
    store.follow(Tables(spark, str(tmp_path)).stream("observations")).awaitTermination()

    row_counts = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "out/accepted").rglob("*.parquet")
    ]
    assert max(row_counts) <= 50 and len(row_counts) < max(
        12, spark.sparkContext.defaultParallelism
    ) + len(dates)
    assert sorted_tuples(store.accepted.read().select("quality_flag")) == [("B",)] * 300
    counts = store.counts().select(
        "date", "accepted_count", "repeat_count", "late_count"
    )
    assert sorted_tuples(counts) == [
        (day(date), 100, 100, int(date == dates[0])) for date in dates
    ]
