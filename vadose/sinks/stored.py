"""Crash-safe, incrementally loaded Parquet tables.

Each load is stored in the partition ``version=<n>/load=<name>``. Spark writes it to a staging folder that is then
renamed, so loads are atomic and idempotent. Rows that share a key across loads are merged on read. Rewriting the table
creates a new version; only the folder names of earlier versions are still used, so their data files can be deleted.
Concurrent writers are not supported.
"""

from collections.abc import Callable
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StringType, StructField, StructType

from vadose.sinks.staging import published
from vadose.storage import exists, list_names, qualify_path, read_parquet


def week_start(time_col: str) -> Column:
    """Truncate a timestamp or date column to the Monday of its week, for use as a table's ``period``."""
    return trunc(col(time_col).cast("date"), "week").cast("string")


class StoredTable:
    """A Parquet table under ``root``, with each load optionally partitioned by the string expression ``period``.

    For upserts, ``combine`` reduces the rows of each key to the ones to retain. It must give the same result when
    applied incrementally, and the rows within each load must already be combined.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        period: Column | None = None,
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._combine, self._period = combine, period

    def loads(self) -> list[str]:
        """Return the names of the loads in the current table version."""
        folders = (
            name
            for version_path in self._versions()[-1:]
            for name in list_names(version_path)
        )
        return [
            unquote(name.removeprefix("load="))
            for name in folders
            if name.startswith("load=")
        ]

    def has(self, load_name: str) -> bool:
        """Return whether the load exists in any table version."""
        return any(
            exists(_load_partition_path(version_path, load_name))
            for version_path in reversed(self._versions())
        )

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not self._versions()

    def read(self) -> DataFrame:
        """Read the current table version, applying ``combine`` across loads if needed."""
        df = self.read_uncombined().drop("period")
        return (
            self._combine(df).select(*df.columns)
            if self._combine and len(self.loads()) > 1
            else df
        )

    def read_uncombined(self) -> DataFrame:
        """Read all current loads without combining them. Filtering on the ``period`` column prunes partitions."""
        return self._scan(self._versions()[-1:])

    def read_load(self, load_name: str) -> DataFrame:
        """Read the rows written by a single load."""
        load_paths = (
            _load_partition_path(version_path, load_name)
            for version_path in reversed(self._versions())
        )
        return self._scan([next(filter(exists, load_paths))]).drop("period")

    def append(self, df: DataFrame, load_name: str) -> None:
        """Append rows as a new load, or do nothing if the load already exists."""
        if self.is_new():
            self.rewrite(df, load_name)
        elif not self.has(load_name):
            with published(
                self.spark, _load_partition_path(self._versions()[-1], load_name)
            ) as staged_path:
                self._write(df, staged_path)

    def rewrite(self, df: DataFrame, load_name: str) -> None:
        """Replace all rows by writing a new version. Readers see the previous version until it is committed."""
        next_version = (
            max(
                (
                    int(version_path.rpartition("=")[2])
                    for version_path in self._versions()
                ),
                default=0,
            )
            + 1
        )
        with published(
            self.spark, f"{self.root}/version={next_version:09}"
        ) as staged_path:
            self._write(df, _load_partition_path(staged_path, load_name))

    def compact(self) -> None:
        """Rewrite the table as a single load to avoid merging on read."""
        if len(self.loads()) > 1:
            self.rewrite(self.read(), "compacted")

    def _versions(self) -> list[str]:
        return [
            f"{self.root}/{name}"
            for name in list_names(self.root)
            if name.startswith("version=")
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("period", StringType())])
        return read_parquet(self.spark, schema, paths).select(*schema.names)

    def _write(self, df: DataFrame, path: str) -> None:
        if self._period is None:
            df.to(self.schema).write.parquet(path)
        else:
            df.to(self.schema).withColumn("period", self._period).write.partitionBy(
                "period"
            ).parquet(path)


def _load_partition_path(version_path: str, load_name: str) -> str:
    return f"{version_path}/load={quote(load_name, safe='')}"
