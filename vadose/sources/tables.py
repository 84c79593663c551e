"""Read the Parquet tables in a data folder using their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vadose.schemas import TABLES

# By default a file stream ignores a new file whose modification time is a week older than the newest one's.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def check_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise ``SchemaError`` listing every missing column and type mismatch. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"Table {table_name}: {'; '.join(mismatches)}.")


def _lazy_table_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


class Tables:
    """Lazily loaded tables at ``<folder>/<name>.parquet``, each a single file or a folder of files."""

    observations = _lazy_table_property("observations")
    sensors = _lazy_table_property("sensors")
    archives = _lazy_table_property("archives")
    members = _lazy_table_property("members")
    csv_files = _lazy_table_property("csv_files")
    run_log = _lazy_table_property("run_log")
    grids = _lazy_table_property("grids")
    scenes = _lazy_table_property("scenes")
    optical_pixels = _lazy_table_property("optical_pixels")
    radar_pixels = _lazy_table_property("radar_pixels")
    dem = _lazy_table_property("dem")
    daily_history = _lazy_table_property("daily_history")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, batch_bytes: int = 256 << 30) -> DataFrame:
        """Read a table as a file stream, with about ``batch_bytes`` per micro-batch."""
        reader = self.spark.readStream.schema(TABLES[name]).options(
            maxBytesPerTrigger=batch_bytes, **UNLIMITED_FILE_AGE_OPTIONS
        )
        # A file stream doesn't accept a path to a single file, but it does accept a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def check(self, *names: str) -> None:
        """Validate stored schemas against the declared ones. A missing column would otherwise be read as null."""
        for name in names:
            check_schema(
                self.spark.read.parquet(f"{self.folder}/{name}.parquet").schema,
                TABLES[name],
                name,
            )
