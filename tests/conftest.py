"""Shared test fixtures, including the Spark session and input tables."""

import contextlib
import os
import threading
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from vadose.session import build_session
from vadose.storage import rename


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that tests can inject one failure.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_option(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(set_option) -> None:
    """Make small inputs behave like large ones: many tasks, small Arrow batches, and no automatic broadcast joins."""
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


@pytest.fixture(scope="session")
def tables_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tables_folder, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(tables_folder, output_dir)
    return output_dir


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that fails a job just before it commits to a table path ending in ``table_name``."""

    @contextlib.contextmanager
    def fail_before_commit(table_name: str) -> Iterator[None]:
        def rename_or_fail(spark: SparkSession, source: str, target: str) -> None:
            if f"{table_name}/version=" in target:
                raise RuntimeError("stopped for the test")
            rename(spark, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr("vadose.sinks.staging.rename", rename_or_fail)
            yield

    return fail_before_commit


@pytest.fixture
def spark_jobs(spark, request) -> Iterator[Callable[[], list[int]]]:
    """Yield a function that lists the ids of the Spark jobs the test has run so far."""
    sc, tag = spark.sparkContext, str(id(request))
    sc.addJobTag(tag)

    def get_job_ids() -> list[int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return list(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))

    yield get_job_ids
    sc.removeJobTag(tag)


@pytest.fixture
def executor_lost_while_writing(spark, spark_jobs, set_option):
    """Return a context manager that simulates executor loss.

    All shuffle output is discarded once some part files have been written to the output directory.
    """
    set_option("spark.sql.shuffle.partitions", "48")
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")

    @contextlib.contextmanager
    def simulate_executor_loss(output_dir: Path) -> Iterator[None]:
        stop_event = threading.Event()
        tracker = spark.sparkContext.statusTracker()

        def count_part_files() -> int:
            return sum(
                not name.endswith(".crc")
                for _, _, names in os.walk(output_dir)
                for name in names
            )

        def drop_shuffle_output(min_part_files: int) -> None:
            while count_part_files() < min_part_files and not stop_event.wait(0.002):
                pass
            spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
                "driver"
            )

        watcher = threading.Thread(
            target=drop_shuffle_output, args=[count_part_files() + 12]
        )
        watcher.start()
        try:
            yield
        finally:
            stop_event.set()
            watcher.join()
        stages = (
            tracker.getStageInfo(stage_id)
            for job_id in spark_jobs()
            for stage_id in tracker.getJobInfo(job_id).stageIds
        )
        assert any(
            stage and stage.currentAttemptId > 0 for stage in stages
        ), "No stage had to run again."

    return simulate_executor_loss
