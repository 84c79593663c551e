"""Read zip archives of sensor files from a folder tree or a table of (path, content).

Both sources produce an *archives* DataFrame: ``archive`` (the path ``<root>/<continent>/.../<name>.zip``),
``continent``, ``size_bytes``, ``modified_at``, and either ``location`` or ``content``. Python only decompresses the
data; Spark does all text parsing.

A corrupt archive or member produces a row with an ``error``. Storage failures are raised instead, so that Spark
retries the task and valid data isn't reported as corrupt.
"""

import io
import itertools
import lzma
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    split,
    substring_index,
    when,
)

from vadose.functions.names import CANDIDATE_FILE
from vadose.sources.folders import repartition_paths, expand_rows, list_files
from vadose.storage import open_filesystem, require_folder

# Archive files are split into slices of this many bytes, each read by one task.
SLICE_BYTES = 64 << 20
# Members are passed to Spark in line-aligned blocks of roughly this many characters.
BLOCK_CHARACTERS = 1 << 20
# Continent assigned to archives located directly in the data root.
DEFAULT_CONTINENT = "unassigned"

# Upper bound on the Deflate compression ratio.
_MAX_COMPRESSION_RATIO = 1032
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)
_MEMBER_FIELDS = [
    ("archive", pa.string()),
    ("continent", pa.string()),
    ("file_path", pa.string()),
    ("member_index", pa.int32()),
]
_LISTING_SCHEMA = pa.schema(
    [
        *_MEMBER_FIELDS,
        ("size_bytes", pa.int64()),
        ("unpacked_bytes", pa.int64()),
        ("error", pa.string()),
    ]
)
_BLOCKS_SCHEMA = pa.schema(
    [
        *_MEMBER_FIELDS,
        ("header", pa.string()),
        ("first_line", pa.int64()),
        ("text", pa.string()),
        ("error", pa.string()),
    ]
)


def archives_in_table(files: DataFrame) -> DataFrame:
    """Select the zip archives from a table of ``path`` and ``content``."""
    path = col("path")
    size = length("content").cast("long").alias("size_bytes")
    archives = files.where(path.endswith(".zip"))
    return archives.select(
        path.alias("archive"), archive_continent(path), size, "modified_at", "content"
    )


def archives_in_folder(spark: SparkSession, data_root: str) -> DataFrame:
    """Recursively list the archives in a folder, including empty ones, without opening them."""
    root = require_folder(spark, data_root)
    return archives_from_listing(list_files(spark, root, ".zip"), root)


def archives_from_listing(files: DataFrame, root: str) -> DataFrame:
    """Build an archives DataFrame from ``path``, ``size_bytes`` and ``modified_at`` rows under a qualified root."""
    path = concat(lit(f"{root.rpartition('/')[2]}/"), "path")
    location = concat(lit(f"{root}/"), "path").alias("location")
    return files.select(
        path.alias("archive"),
        archive_continent(path),
        "size_bytes",
        "modified_at",
        location,
    )


def archive_continent(path: Column) -> Column:
    """Derive the ``continent`` column from an archive's top-level folder under the data root."""
    segments = split(path, "/")
    return (
        when(F.size(segments) > 2, segments[1])
        .otherwise(DEFAULT_CONTINENT)
        .alias("continent")
    )


def network_folder() -> Column:
    """Extract the network name, which is the first segment of a member's ``file_path``."""
    return substring_index("file_path", "/", 1)


def list_members(archives: DataFrame) -> DataFrame:
    """List each archive's entries. An empty or unreadable archive produces one row with a null ``file_path``."""
    return expand_rows(
        _distribute_archives(archives), _directory_entries, _LISTING_SCHEMA
    )


def estimate_uncompressed_size(archives: DataFrame, pattern: str) -> int:
    """Estimate the uncompressed bytes of members matching ``pattern``, for task sizing. Nothing is decompressed.

    A corrupt central directory can report any size, so each archive's total is capped by the maximum compression ratio.
    """
    members = list_members(archives).where(col("file_path").rlike(pattern))
    sizes = members.groupBy("archive", "size_bytes").agg(
        F.sum(col("unpacked_bytes").cast("double")).alias("claim")
    )
    return int(
        sizes.agg(
            F.sum(least("claim", col("size_bytes") * _MAX_COMPRESSION_RATIO))
        ).first()[0]
        or 0
    )


def build_inventory(archives: DataFrame) -> DataFrame:
    """Report whether each archive is readable, along with its member, sensor file and network counts."""
    is_file = ~col("file_path").endswith("/")
    is_sensor_file = col("file_path").endswith(".stm")
    counts = {
        "member_count": count_if(is_file),
        "unpacked_bytes": F.sum(when(is_file, col("unpacked_bytes")).otherwise(0)),
        "sensor_file_count": count_if(is_sensor_file),
        "network_count": count_distinct(when(is_sensor_file, network_folder())),
    }
    return (
        list_members(archives)
        .withColumn("is_readable", col("error").isNull())
        .groupBy("archive", "continent", "size_bytes", "is_readable")
        .agg(
            *(
                when(col("is_readable"), count).alias(name)
                for name, count in counts.items()
            )
        )
    )


def read_members(
    archives: DataFrame,
    pattern: str,
    *,
    listed: str | None = None,
    slice_bytes: int = SLICE_BYTES,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Read the full text of the members whose name matches ``pattern``, in blocks of lines.

    Each block has ``text`` with LF line endings, its starting line number (``first_line``), and the member's first line
    (``header``). Invalid UTF-8 is dropped. If ``archives`` has a ``networks`` column, other folders are skipped.
    Additional members matching ``listed`` aren't decompressed and produce one row each, with a name but no content.
    """
    return _read(
        archives,
        pattern,
        slice_bytes,
        partial(_read_text_blocks, block_characters),
        listed,
    )


def read_headers(archives: DataFrame, pattern: str) -> DataFrame:
    """Like ``read_members``, but return one row per member with only its ``header``. The checksum is still verified."""
    return _read(archives, pattern, SLICE_BYTES, _read_header)


def scan_members(archives: DataFrame, line_count: int = 100) -> DataFrame:
    """Read the first ``lines`` of each candidate sensor file, splitting only on LF as the catalog expects."""
    previews = _read(
        archives, CANDIDATE_FILE, SLICE_BYTES, partial(_read_first_lines, line_count)
    )
    lines = F.slice(split("text", "\n"), 1, line_count)
    return previews.select(
        "archive",
        "continent",
        "file_path",
        "member_index",
        lines.alias("lines"),
        "error",
    )


def _distribute_archives(archives: DataFrame) -> DataFrame:
    return repartition_paths(archives) if "location" in archives.columns else archives


def _read(
    archives: DataFrame,
    pattern: str,
    slice_bytes: int,
    reader: Callable,
    listed: str | None = None,
) -> DataFrame:
    if "location" in archives.columns:
        offsets = sequence(
            lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(slice_bytes)
        )
        slices = archives.withColumn("start", explode(offsets)).withColumn(
            "stop", col("start") + slice_bytes
        )
    else:
        slices = archives.withColumns({"start": lit(0), "stop": col("size_bytes")})
    include_regex = re.compile(f"{pattern}|{listed}" if listed else pattern)
    return expand_rows(
        _distribute_archives(slices),
        partial(_iter_member_rows, include_regex, re.compile(pattern), reader),
        _BLOCKS_SCHEMA,
    )


class StorageError(Exception):
    """Raised when an archive can't be fetched. Not an ``OSError``, which the zip reader would treat as corruption."""


class _ArrowFileAdapter(io.RawIOBase):
    """An Arrow file wrapper that distinguishes storage failures from invalid offsets in a corrupt central directory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("Can't seek to before the start of the archive.")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        try:
            self._file.seek(min(self._position, self._size))
            bytes_read = self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error
        self._position += bytes_read
        return bytes_read

    def close(self) -> None:
        self._file.close()
        super().close()


def _open_archive(archive: dict) -> IO[bytes]:
    if "content" in archive:
        return io.BytesIO(archive["content"])
    filesystem, path = open_filesystem(archive["location"])
    return io.BufferedReader(
        _ArrowFileAdapter(filesystem.open_input_file(path)), 1 << 20
    )


def _open_zip(stream: IO[bytes]) -> zipfile.ZipFile:
    """Open a zip file, trying UTF-8 names before the default CP437 because many tools omit the UTF-8 flag."""
    try:
        return zipfile.ZipFile(stream, metadata_encoding="utf-8")
    except UnicodeDecodeError:
        return zipfile.ZipFile(stream)


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _directory_entries(archive: dict) -> list[dict]:
    archive_fields = {
        name: archive[name] for name in ("archive", "continent", "size_bytes")
    }
    with _open_archive(archive) as stream:
        try:
            members = _open_zip(stream).infolist()
        except _CORRUPT_ARCHIVE_ERRORS as error:
            return [{**archive_fields, "error": _format_error(error)}]
    entries = [
        {
            **archive_fields,
            "file_path": member.filename,
            "member_index": index,
            "unpacked_bytes": member.file_size,
        }
        for index, member in enumerate(members)
    ]
    return entries or [archive_fields]


def _iter_member_rows(
    wanted: re.Pattern, unpacked: re.Pattern, reader: Callable, archive: dict
) -> Iterator[dict]:
    """Yield rows for the members that match ``wanted`` and start in this slice of the archive.

    Rows for members that also match ``unpacked`` include the output of ``reader``.
    """
    archive_fields = {name: archive[name] for name in ("archive", "continent")}
    networks = set(archive["networks"]) if "networks" in archive else None
    with _open_archive(archive) as stream:
        try:
            zip_file = _open_zip(stream)
        except _CORRUPT_ARCHIVE_ERRORS as error:
            if archive["start"] == 0:
                yield {**archive_fields, "error": _format_error(error)}
            return
        for index, member in enumerate(zip_file.infolist()):
            offset = min(max(member.header_offset, 0), archive["size_bytes"] - 1)
            if not (
                archive["start"] <= offset < archive["stop"]
                and wanted.search(member.filename)
            ):
                continue
            if (
                networks is not None
                and member.filename.partition("/")[0] not in networks
            ):
                continue
            member_fields = {
                **archive_fields,
                "file_path": member.filename,
                "member_index": index,
            }
            try:
                blocks = (
                    reader(partial(zip_file.open, member))
                    if unpacked.search(member.filename)
                    else [{}]
                )
                yield from ({**member_fields, **block} for block in blocks)
            except _CORRUPT_ARCHIVE_ERRORS as error:
                yield {**member_fields, "error": _format_error(error)}


def _as_text(member: IO[bytes], newline: str | None = None) -> IO[str]:
    return io.TextIOWrapper(member, encoding="utf-8", errors="ignore", newline=newline)


def _verify_checksum(member: IO[bytes]) -> None:
    """Read a member to EOF, which triggers the zip reader's CRC check."""
    while member.read(1 << 20):
        pass


def _read_header(open_member: Callable[[], IO[bytes]]) -> list[dict]:
    with _as_text(open_member()) as stream:
        header = stream.readline().rstrip("\n")
        _verify_checksum(stream.buffer)
    return [{"header": header}]


def _read_first_lines(count: int, open_member: Callable[[], IO[bytes]]) -> list[dict]:
    with _as_text(open_member(), newline="\n") as stream:
        first_lines = "".join(itertools.islice(stream, count))
        _verify_checksum(stream.buffer)
    return [{"text": first_lines}]


def _read_text_blocks(
    characters: int, open_member: Callable[[], IO[bytes]]
) -> Iterator[dict]:
    with _as_text(open_member()) as stream:
        blocks = iter(lambda: stream.read(characters) + stream.readline(), "")
        first_blocks = list(itertools.islice(blocks, 2)) or [""]
        if len(first_blocks) > 1:
            # Emitted blocks can't be retracted, so verify the checksum of a multi-block member up front.
            with open_member() as member:
                _verify_checksum(member)
        header, line_number = first_blocks[0].partition("\n")[0], 1
        for block in itertools.chain(first_blocks, blocks):
            yield {
                "header": header,
                "first_line": line_number,
                "text": block.removesuffix("\n"),
            }
            line_number += block.count("\n")
