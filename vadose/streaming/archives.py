"""Streaming ingestion of zip archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import convert_timezone, lit
from pyspark.sql.streaming import StreamingQuery

from vadose.jobs.ingest import ReadingStore
from vadose.sources.archives import archives_from_listing
from vadose.sources.folders import BINARY_FILE_SCHEMA, relative_path
from vadose.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from vadose.storage import require_folder
from vadose.streaming.runner import start_stream


def read_archive_stream(spark: SparkSession, data_root: str) -> DataFrame:
    """Stream the archives that arrive under a folder. Downloads must not be named ``*.zip`` until complete."""
    root = require_folder(spark, data_root)
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            pathGlobFilter="*.zip",
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        .load(root)
    )
    listing = files.select(
        relative_path(root),
        "length",
        convert_timezone(None, lit("UTC"), "modificationTime"),
    )
    return archives_from_listing(
        listing.toDF("path", "size_bytes", "modified_at"), root
    )


def ingest_archives(
    archives: DataFrame, store: ReadingStore, interval: str | None = None
) -> StreamingQuery:
    """Load each archive in the stream into the store exactly once."""
    return start_stream(
        archives, lambda batch, _: store.load(batch), store.root, interval
    )
