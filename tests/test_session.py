"""Concurrent steps run in parallel, preserve result order, inherit local properties and propagate errors."""

import threading

import pytest

from vadose.session import run_concurrently


def test_steps_run_concurrently_and_inherit_job_description(spark):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(2, timeout=30)

    def run_step(num_rows: int) -> tuple:
        start_barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty(
            "spark.job.description"
        )

    sc.setJobDescription("nightly")
    try:
        assert run_concurrently(spark, lambda: run_step(3), lambda: run_step(5)) == [
            (3, "nightly"),
            (5, "nightly"),
        ]
    finally:
        sc.setJobDescription(None)


def test_error_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(2).count())
        )
    assert counts == [2]
