"""Atomic folder writes: output is written to a hidden staging folder, then renamed into place.

As in Spark's job commit, the driver renames the folder after all tasks have finished, so retried or speculative tasks
can't interfere. A replaced folder isn't deleted; it is kept next to the target as ``.<name>.replaced-<id>``.
"""

import contextlib
import posixpath
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from vadose.storage import exists, open_filesystem, rename


@contextlib.contextmanager
def staging_folder(root: str) -> Iterator[str]:
    """Yield a new hidden staging folder for one write. On exit, delete it along with any files left by lost tasks."""
    location = f"{root}/.staging-{uuid.uuid4().hex}"
    filesystem, path = open_filesystem(location)
    filesystem.create_dir(path)
    try:
        yield location
    finally:
        # Cleanup can race with a task that is still being killed, which must not fail a completed write.
        with contextlib.suppress(OSError):
            filesystem.delete_dir(path)


def publish_folder(spark: SparkSession, staged_path: str, target: str) -> None:
    """Rename a fully written folder to ``target``, backing up any existing one.

    If the job is killed between the two renames of a replacement, ``target`` is left missing.
    """
    if not exists(target):
        rename(spark, staged_path, target)
        return
    parent, name = posixpath.split(target)
    backup_path = f"{parent}/.{name}.replaced-{uuid.uuid4().hex}"
    rename(spark, target, backup_path)
    try:
        rename(spark, staged_path, target)
    except BaseException:
        rename(spark, backup_path, target)
        raise


@contextlib.contextmanager
def published(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path for a folder, and rename it to the fully qualified ``target`` if the block succeeds."""
    parent, name = posixpath.split(target)
    with staging_folder(parent) as staging_path:
        yield f"{staging_path}/{name}"
        publish_folder(spark, f"{staging_path}/{name}", target)
