"""Shared storage helpers for checkpointing and for file system access that works the same on every node."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

_URI = re.compile(
    r"(?P<scheme>[A-Za-z][A-Za-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>.*)",
    re.DOTALL,
)
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="vadose-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique, empty work folder for one run under the checkpoint directory."""
    folder = qualify_path(
        spark, f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    filesystem, path = open_filesystem(folder)
    filesystem.create_dir(path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result is computed once and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with aggregate ``metrics`` observed during the same job."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed, dict(observation.get)


def read_parquet(
    spark: SparkSession, schema: StructType | str, locations: Iterable[str]
) -> DataFrame:
    """Read Parquet folders into a single DataFrame, which is empty if no locations are given."""
    locations = list(locations)
    return (
        spark.read.schema(schema).parquet(*locations)
        if locations
        else spark.createDataFrame([], schema).limit(0)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark would to a fully qualified URI, including the file system scheme."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a qualified URI that must not exist. Unlike Arrow, Hadoop can do this on object storage too."""
    arrow_filesystem, path = open_filesystem(target)
    arrow_filesystem.create_dir(posixpath.dirname(path))
    (filesystem, src), (_, dst) = _get_hadoop_fs_and_path(
        spark, source
    ), _get_hadoop_fs_and_path(spark, target)
    if filesystem.exists(dst) or not filesystem.rename(src, dst):
        raise OSError(f"Could not rename {source} to {target}.")


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def extract_uri_path(location: str) -> str:
    """Return the path component of a qualified URI, without its scheme and host."""
    return _URI.fullmatch(location)["path"]


def open_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a qualified URI and the path within it."""
    scheme, authority, path = _URI.fullmatch(location).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


def require_folder(spark: SparkSession, path: str) -> str:
    """Return the qualified URI of an input folder, raising ``FileNotFoundError`` if there is no such folder."""
    location = qualify_path(spark, path)
    filesystem, folder = open_filesystem(location)
    if filesystem.get_file_info(folder).type != fs.FileType.Directory:
        raise FileNotFoundError(f"The input folder {path} does not exist.")
    return location


def exists(location: str) -> bool:
    """Return whether a file or folder exists at a qualified URI."""
    filesystem, path = open_filesystem(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists, to prevent overwriting it."""
    if exists(qualify_path(spark, path)):
        raise FileExistsError(f"{path} exists already.")


def list_names(location: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder doesn't exist."""
    filesystem, path = open_filesystem(location)
    return sorted(
        entry.base_name
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    )


def find_matching_folders(location: str, segments: Sequence[str | None]) -> list[str]:
    """Find the folders under a qualified URI that match the path ``segments``, where None is a wildcard."""
    if not segments:
        return [location]
    filesystem, path = open_filesystem(location)
    entries = filesystem.get_file_info(
        fs.FileSelector(path) if segments[0] is None else [f"{path}/{segments[0]}"]
    )
    folders = sorted(
        entry.base_name for entry in entries if entry.type == fs.FileType.Directory
    )
    return [
        match
        for name in folders
        for match in find_matching_folders(f"{location}/{name}", segments[1:])
    ]


def staging_path(path: str) -> str:
    """Return a unique, hidden sibling of ``path`` for staging a file before it is moved into place."""
    return posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.staged")


def read_text(location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = open_filesystem(location)
    with filesystem.open_input_stream(path) as stream:
        return stream.read().decode()


def write_text(location: str, text: str) -> None:
    """Write a small UTF-8 file atomically, so readers never see partial content."""
    filesystem, path = open_filesystem(location)
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = staging_path(path)
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(text.encode())
    filesystem.move(temp_path, path)
