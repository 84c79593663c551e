"""Tests for checkpoint and work directory resolution."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from vadose.storage import (
    new_work_folder,
    extract_uri_path,
    qualify_path,
    get_checkpoint_dir,
)


def session_stub(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session_stub("yarn", "hdfs:///work")
    assert get_checkpoint_dir(spark) == "hdfs:///work"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///work")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        get_checkpoint_dir(session_stub(master, None))


def test_local_session_creates_default_checkpoint_dir():
    assert Path(get_checkpoint_dir(session_stub("local[2]", None))).is_dir()


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (new_work_folder(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(qualify_path(spark, get_checkpoint_dir(spark)))
    assert not list(Path(extract_uri_path(first)).iterdir())
