"""Export long-format tables as folders of part files using Spark's commit protocol.

Only one attempt per task is committed, so stage retries and speculative execution can't drop or duplicate rows. Spark
has no GeoJSON writer, so ``vadose.sinks.files`` provides the same layout and guarantee for that format.
"""

import io
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, struct

from vadose.functions.names import partition_path
from vadose.operators.balancing import lookup_table, get_shuffle_partitions
from vadose.sinks.files import write_folder, write_folders
from vadose.sinks.formats import as_csv_value, get_file_format
from vadose.sinks.staging import publish_folder, published, staging_folder
from vadose.sources.exported import CSV_WRITE_OPTIONS
from vadose.sources.folders import BINARY_FILE_SCHEMA
from vadose.storage import list_names, open_filesystem, qualify_path, require_absent


def export_table(
    rows: DataFrame,
    folder: str,
    name: str,
    format_name: str = "parquet",
    *,
    overwrite: bool = False,
) -> None:
    """Write all rows to ``<folder>/<name>.<format>`` without a shuffle. Fail if it exists, unless ``overwrite``."""
    spark = rows.sparkSession
    file_format = get_file_format(format_name)
    target = f"{qualify_path(spark, folder)}/{name}.{file_format.extension}"
    if not overwrite:
        require_absent(spark, target)
    if file_format.extension == "geojson":
        write_folder(rows.select(struct("*").alias("attributes")), target, file_format)
    else:
        with published(spark, target) as staged_path:
            _build_writer(rows, file_format.extension).save(staged_path)
            _remove_header_only_part(staged_path)


def export_partitioned(
    rows: DataFrame,
    root: str,
    keys: Sequence[str],
    order: Sequence[str],
    format_name: str = "csv",
    *,
    overwrite: bool | Column = False,
) -> None:
    """Write rows to ``<root>/<key>=<value>/...``, partitioned by the string columns ``keys`` and sorted by ``order``.

    An existing partition is replaced only if the input has rows for it and ``overwrite``, which may be a predicate on
    the keys, is true. Large partitions are written by multiple tasks, with part file names following the sort order.
    A root holds one table in one format, and null keys are treated as empty strings. ``rows`` is evaluated twice, so
    materialize it first if it is expensive to compute.
    """
    if not keys:
        raise ValueError("A partitioned export needs at least one key.")
    spark = rows.sparkSession
    file_format = get_file_format(format_name)
    root = qualify_path(spark, root)
    rows = rows.fillna("", list(keys))
    is_new_table = not any(_list_partition_paths(root, keys))
    if not is_new_table and overwrite is not True:
        preserved_partitions = list_partition_keys(spark, root, keys).where(
            ~lit(overwrite)
        )
        rows = rows.join(
            lookup_table(preserved_partitions), list(keys), "left_anti"
        ).select(*rows.columns)
    # Set the partition count explicitly: much of the cost depends on the file count, which AQE doesn't account for.
    sorted_df = rows.repartitionByRange(
        get_shuffle_partitions(spark), *keys, *order
    ).sortWithinPartitions(*keys, *order)
    if file_format.extension == "geojson":
        output_df = sorted_df.select(
            partition_path(*keys).alias("output"), struct("*").alias("attributes")
        )
        write_folders(output_df, root, file_format)
        return
    writer = _build_writer(sorted_df, file_format.extension).partitionBy(*keys)
    if is_new_table:
        # Dynamic overwrite commits each partition with one rename, so an interrupted commit leaves none incomplete.
        writer.option("partitionOverwriteMode", "dynamic").save(root, mode="overwrite")
        return
    # Spark would delete the old partition before the new one is in place. Staging keeps it available for rollback.
    with staging_folder(root) as staging_path:
        writer.save(f"{staging_path}/table")
        for partition in _list_partition_paths(f"{staging_path}/table", keys):
            publish_folder(
                spark, f"{staging_path}/table{partition}", f"{root}{partition}"
            )


def list_partition_keys(
    spark: SparkSession, root: str, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct partition values under ``root``, parsed from folder names without opening any files."""
    files = spark.read.format("binaryFile").schema(
        ", ".join([BINARY_FILE_SCHEMA, *(f"`{key}` string" for key in keys)])
    )
    return files.load(root).select(*keys).fillna("").distinct()


def _list_partition_paths(
    root: str, keys: Sequence[str], prefix: str = ""
) -> Iterator[str]:
    """Yield the path of each partition relative to ``root``."""
    if not keys:
        yield prefix
        return
    for name in list_names(f"{root}{prefix}"):
        if name.startswith(f"{keys[0]}="):
            yield from _list_partition_paths(root, keys[1:], f"{prefix}/{name}")


def _remove_header_only_part(staged_path: str) -> None:
    """Delete the first CSV part file if it has no data rows and other part files exist.

    Spark's first task writes a file even when it has no rows, and other readers can't infer column types from it.
    """
    part_files = [name for name in list_names(staged_path) if name.endswith(".csv")]
    if len(part_files) > 1:
        filesystem, path = open_filesystem(f"{staged_path}/{part_files[0]}")
        with io.BufferedReader(filesystem.open_input_file(path)) as reader:
            has_rows = reader.readline() and reader.read(1)
        if not has_rows:
            filesystem.delete_file(path)


def _build_writer(rows: DataFrame, extension: str) -> DataFrameWriter:
    if extension == "parquet":
        return rows.write.format("parquet")
    columns = (
        as_csv_value(rows[index], field.dataType).alias(field.name)
        for index, field in enumerate(rows.schema)
    )
    return rows.select(*columns).write.format("csv").options(**CSV_WRITE_OPTIONS)
