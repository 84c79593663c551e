"""List and read files in a folder tree, using paths relative to its root."""

import itertools
import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, substr, url_decode
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from vadose.operators.balancing import get_shuffle_partitions
from vadose.storage import materialize, open_filesystem, extract_uri_path

# The schema of Spark's ``binaryFile`` source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_MAX_BATCH_CHARACTERS = 8 << 20
_FILE_INFO_SCHEMA = pa.schema(
    [
        ("is_folder", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us")),
    ]
)


def expand_rows(
    rows: DataFrame, expand: Callable[[dict], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Flat-map ``expand`` over the rows, emitting the results in size-bounded Arrow batches."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for batch in batches:
            for output_row in itertools.chain.from_iterable(
                map(expand, batch.to_pylist())
            ):
                buffer.append(output_row)
                buffered_chars += sum(
                    len(value)
                    for value in output_row.values()
                    if isinstance(value, str)
                )
                if buffered_chars >= _MAX_BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return rows.mapInArrow(expand_batches, from_arrow_schema(schema))


def repartition_paths(rows: DataFrame) -> DataFrame:
    """Repartition file or folder paths across the cluster. The rows are too small for size-based partitioning."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession))


def list_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Recursively list the files under a qualified root as ``path``, ``size_bytes`` and ``modified_at``.

    Folders are repartitioned at each level so that large subtrees are listed in parallel. Spark's file sources would
    list on a single machine and skip empty files, which must be reported as failed downloads or exports.
    """
    levels = [materialize(_list_entries(_create_root_df(spark), root))]
    while not (folders := levels[-1].where("is_folder")).isEmpty():
        levels.append(materialize(_list_entries(repartition_paths(folders), root)))
    return _filter_files(reduce(DataFrame.union, levels)).where(
        col("path").endswith(suffix)
    )


def list_files_in(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """Like ``list_files``, but list only the given qualified folders under ``root``, without recursing."""
    paths = pa.table(
        {
            "path": pa.array(
                [folder.removeprefix(f"{root}/") for folder in folders], pa.string()
            )
        }
    )
    return _filter_files(
        _list_entries(repartition_paths(spark.createDataFrame(paths)), root)
    )


def with_file_info(rows: DataFrame, root: str, path: Column) -> DataFrame:
    """Add ``is_folder``, ``modified_at`` and ``size_bytes`` (files only) for a path relative to a qualified root."""

    def add_file_info(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_filesystem(root)
        for batch in batches:
            entries = filesystem.get_file_info(
                [f"{base_path}/{name}" for name in batch["_path"].to_pylist()]
            )
            info = pa.RecordBatch.from_pylist(
                list(map(_get_file_info, entries)), _FILE_INFO_SCHEMA
            )
            yield pa.record_batch(
                [*batch.columns, *info.columns],
                [*batch.schema.names, *_FILE_INFO_SCHEMA.names],
            )

    df = rows.withColumn("_path", path)
    return df.mapInArrow(
        add_file_info, StructType([*df.schema, *from_arrow_schema(_FILE_INFO_SCHEMA)])
    ).drop("_path")


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Read small text files under a qualified root as ``path`` and ``content``, opening them by path on executors."""

    def read_content(file: dict) -> list[dict]:
        filesystem, base_path = open_filesystem(root)
        with filesystem.open_input_stream(
            f"{base_path}/{file['path']}", compression=None
        ) as stream:
            return [{**file, "content": stream.read().decode("utf-8-sig", "replace")}]

    return expand_rows(
        files.select("path"),
        read_content,
        pa.schema({"path": pa.string(), "content": pa.string()}),
    )


def _get_file_info(entry: fs.FileInfo) -> dict:
    size = entry.size if entry.is_file else None
    return {
        "is_folder": entry.type == fs.FileType.Directory,
        "size_bytes": size,
        "modified_at": entry.mtime,
    }


def _create_root_df(spark: SparkSession) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(lit("").alias("path"))


def _list_entries(folders: DataFrame, root: str) -> DataFrame:
    def list_folder(folder: dict) -> Iterator[dict]:
        filesystem, base_path = open_filesystem(root)
        for entry in filesystem.get_file_info(
            fs.FileSelector(f"{base_path}/{folder['path']}".rstrip("/"))
        ):
            yield {
                "path": posixpath.join(folder["path"], entry.base_name),
                **_get_file_info(entry),
            }

    return expand_rows(
        folders.select("path"),
        list_folder,
        _FILE_INFO_SCHEMA.insert(0, pa.field("path", pa.string())),
    )


def _filter_files(entries: DataFrame) -> DataFrame:
    return entries.where(col("size_bytes").isNotNull()).drop("is_folder")


def relative_path(root: str) -> Column:
    """Return the path of each row's source file, relative to a qualified root."""
    decoded = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return substr(
        regexp_replace(decoded, "^[^:/]+:(?://[^/]*)?", ""),
        lit(len(extract_uri_path(root).rstrip("/")) + 2),
    )


def create_recursive_reader(spark: SparkSession, extension: str) -> DataFrameReader:
    """Create a reader that recursively loads files with the given extension."""
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*.{extension}")
