"""Spark settings for the corpus operator tests."""

import pytest


@pytest.fixture(autouse=True)
def few_tasks(set_option) -> None:
    """Use three shuffle partitions: enough to split the small corpora while keeping multi-stage operators fast."""
    set_option("spark.sql.shuffle.partitions", "3")
