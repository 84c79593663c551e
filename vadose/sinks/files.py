"""Writers for outputs Spark doesn't support: named files with per-file schemas, GeoJSON, and GeoParquet footers.

Tasks write part files to a hidden per-run staging folder, using a unique name for each attempt. The manifest of parts
is materialized before assembly, so executor loss cannot change it. An output is committed only after all its parts are
found with their expected sizes. Any output that exists is therefore complete, even if tasks ran more than once.
"""

import contextlib
import itertools
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from vadose.operators.balancing import lookup_table_or_none
from vadose.sinks.formats import FileFormat
from vadose.sinks.staging import publish_folder, published, staging_folder
from vadose.sources.folders import with_file_info
from vadose.storage import (
    list_names,
    materialize,
    open_filesystem,
    qualify_path,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

# Each row is either a staged part (``staged`` is set) or the receipt of a finalized or failed output.
_PARTS_SCHEMA = pa.schema(
    {
        "output": pa.string(),
        "part": pa.int64(),
        "staged": pa.string(),
        "size_bytes": pa.int64(),
        "error": pa.string(),
    }
)
# Maximum number of outputs logged individually per run.
_MAX_LOGGED_OUTPUTS = 200


class ExportError(OSError):
    """Raised when some outputs could not be written. All other outputs are complete."""


@dataclass(frozen=True)
class Receipts:
    """Write results: materialized ``rows`` of ``output`` and ``error``, plus metrics observed during the write."""

    rows: DataFrame
    written: int
    failed: int
    first_failure: str | None

    def checked(self) -> "Receipts":
        """Return ``self`` if all writes succeeded; otherwise raise an ``ExportError`` naming a failed output."""
        if self.failed:
            raise ExportError(
                f"{self.failed} outputs could not be written, such as {self.first_failure}"
            )
        return self


def existing_outputs(
    outputs: DataFrame, root: str, file_format: FileFormat
) -> DataFrame | None:
    """Return a lookup table of outputs whose files exist, or None if there are none. Later writes don't affect it."""
    root = qualify_path(outputs.sparkSession, root)
    if not list_names(root):
        return None
    file_info = with_file_info(
        outputs.select("output"),
        root,
        concat("output", lit(f".{file_format.extension}")),
    )
    return lookup_table_or_none(
        file_info.where(col("size_bytes").isNotNull()).select("output")
    )


def filter_pending_outputs(rows: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return the rows whose ``output`` is not in ``existing``."""
    return rows if existing is None else rows.join(existing, "output", "left_anti")


def with_exists_flag(rows: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Add an ``exists`` column indicating whether each row's ``output`` is in ``existing``."""
    if existing is None:
        return rows.withColumn("exists", lit(False))
    return rows.join(
        existing.select("output", lit(True).alias("exists")), "output", "left"
    ).fillna({"exists": False})


def log_outputs(outputs: DataFrame) -> None:
    """Log up to ``_MAX_LOGGED_OUTPUTS`` outputs as skipped or written, using the flag from ``with_exists_flag``."""
    if log.isEnabledFor(logging.INFO):
        count_exprs = {
            "written": count_if(~col("exists")),
            "skipped": count_if("exists"),
        }
        outputs, metrics = materialize_with_metrics(
            outputs.select("output", "exists"), **count_exprs
        )
        first_outputs = outputs.orderBy("output").take(_MAX_LOGGED_OUTPUTS + 1)
        for output, exists in first_outputs[:_MAX_LOGGED_OUTPUTS]:
            log.info("Skipped %s, which exists." if exists else "Wrote %s.", output)
        if len(first_outputs) > _MAX_LOGGED_OUTPUTS:
            log.info(
                "And so on: %(written)d outputs were written, and %(skipped)d skipped.",
                metrics,
            )


def write_files(rendered: DataFrame, root: str, file_format: FileFormat) -> Receipts:
    """Write rendered rows to ``<output>.<extension>``. A failed output is left unchanged and doesn't block the others.

    Rows with the same ``output`` and ``part`` must be contiguous and sorted within one partition, and ``is_last`` must
    mark the last row of each output. A single-part file is committed by the task that writes it. Multipart files need
    an extra stage that concatenates their parts.
    """
    root = qualify_path(rendered.sparkSession, root)
    finish = partial(_commit_file, root, file_format.extension, file_format.join)
    with staging_folder(root) as staging:
        stage_parts = partial(_stage_partition, staging, file_format.write, finish)
        receipts, has_parts = _materialize_parts(
            rendered.mapInArrow(stage_parts, from_arrow_schema(_PARTS_SCHEMA))
        )
        if has_parts:
            finalized = receipts.rows.where(col("staged").isNull())
            receipts, _ = _materialize_parts(
                finalized.union(_put_together(receipts.rows, finish))
            )
    return receipts


def write_folders(df: DataFrame, root: str, file_format: FileFormat) -> int:
    """Write a folder per ``output`` under a qualified root, with a part file per partition. Return the folder count.

    No folder is published unless all of them were assembled successfully.
    """
    part = spark_partition_id().cast("long").alias("part")
    rendered = df.select("output", part, *file_format.render(df, lit(True)))
    with staging_folder(root) as staging:
        stage_parts = partial(_stage_partition, staging, file_format.write, None)
        parts = materialize(
            rendered.mapInArrow(stage_parts, from_arrow_schema(_PARTS_SCHEMA))
        )
        receipts, _ = _materialize_parts(
            _put_together(
                parts, partial(_assemble_folder, staging, file_format.extension)
            )
        )
        for (output,) in receipts.checked().rows.select("output").toLocalIterator():
            publish_folder(df.sparkSession, f"{staging}/{output}", f"{root}/{output}")
    return receipts.written


def write_folder(df: DataFrame, target: str, file_format: FileFormat) -> None:
    """Write table rows to one folder at the qualified path ``target``. Empty input produces one schema-only part."""
    root, name = posixpath.split(target)
    if not write_folders(df.withColumn("output", lit(name)), root, file_format):
        with published(df.sparkSession, target) as staging:
            filesystem, folder = open_filesystem(staging)
            filesystem.create_dir(folder)
            with filesystem.open_output_stream(
                f"{folder}/{_part_name(0, file_format.extension)}"
            ) as stream:
                stream.write(file_format.without_rows(to_arrow_schema(df.schema)))


def _materialize_parts(parts: DataFrame) -> tuple[Receipts, bool]:
    """Materialize a manifest of receipts and parts. Return its ``Receipts`` and whether any staged parts remain."""
    is_part = col("staged").isNotNull()
    is_failure = col("error").isNotNull()
    rows, metrics = materialize_with_metrics(
        parts,
        parts=count_if(is_part),
        written=count_if(~is_part & ~is_failure),
        failed=count_if(is_failure),
        first_failure=F.min(concat("output", lit(": "), "error")),
    )
    has_parts = metrics.pop("parts") > 0
    return Receipts(rows, **metrics), has_parts


def _put_together(
    parts: DataFrame, finish: Callable[[str, list[dict]], None]
) -> DataFrame:
    """Call ``finish`` with each output's staged parts, in order, and return one receipt per output."""

    def finalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        groups = itertools.groupby(records, itemgetter("output"))
        yield pa.RecordBatch.from_pylist(
            [
                _finalize_with_receipt(finish, output, list(group))
                for output, group in groups
            ],
            _PARTS_SCHEMA,
        )

    by_output = (
        parts.where(col("staged").isNotNull())
        .repartition("output")
        .sortWithinPartitions("output", "part")
    )
    return by_output.mapInArrow(finalize_partition, from_arrow_schema(_PARTS_SCHEMA))


def _finalize_with_receipt(
    finish: Callable[[str, list[dict]], None], output: str, parts: list[dict]
) -> dict:
    try:
        finish(output, parts)
    except OSError as exc:
        return {"output": output, "error": str(exc)}
    return {"output": output}


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Split batches wherever the (output, part) key changes, and yield each slice with its key."""
    for batch in filter(len, batches):
        output, part = batch["output"], batch["part"]
        key_changed = pc.or_(
            pc.not_equal(output[1:], output[:-1]), pc.not_equal(part[1:], part[:-1])
        )
        boundaries = np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1
        for start, stop in itertools.pairwise([0, *boundaries, len(batch)]):
            yield (output[start].as_py(), part[start].as_py()), batch.slice(
                start, stop - start
            )


def _stage_partition(
    staging: str,
    write: Callable,
    finish: Callable | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stage each part in a partition under a unique name, and call ``finish``, if given, on single-part outputs."""
    filesystem, folder = open_filesystem(staging)
    records, reached_last_row = [], False

    def track_last_row(group: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        nonlocal reached_last_row
        for _, batch in group:
            reached_last_row = finish is not None and batch["is_last"][-1].as_py()
            yield batch

    for (output, part), group in itertools.groupby(
        _split_batches_by_part(batches), itemgetter(0)
    ):
        record = {
            "output": output,
            "part": part,
            "staged": f"{folder}/{uuid.uuid4().hex}",
        }
        with filesystem.open_output_stream(record["staged"]) as stream:
            write(stream, track_last_row(group))
            record["size_bytes"] = stream.tell()
        records.append(
            _finalize_with_receipt(finish, output, [record])
            if part == 0 and reached_last_row
            else record
        )
    yield pa.RecordBatch.from_pylist(records, _PARTS_SCHEMA)


def _verify_part_sizes(
    filesystem: fs.FileSystem, parts: list[dict], paths: list[str]
) -> None:
    for part, info in zip(parts, filesystem.get_file_info(paths)):
        if info.size != part["size_bytes"]:
            raise OSError(
                f"part {part['part']} should have {part['size_bytes']} bytes, but has {info.size or 'none'}"
            )


def _commit_file(
    root: str, extension: str, join: Callable, output: str, parts: list[dict]
) -> None:
    (filesystem, base_path), paths = open_filesystem(root), [
        part["staged"] for part in parts
    ]
    _verify_part_sizes(filesystem, parts, paths)
    staged_path = paths[0]
    target = f"{base_path}/{output}.{extension}"
    if len(parts) > 1:
        staged_path = f"{staged_path}-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(staged_path) as stream:
            join(stream, map(filesystem.open_input_file, paths))
    filesystem.create_dir(posixpath.dirname(target))
    filesystem.move(staged_path, target)


def _assemble_folder(
    staging: str, extension: str, output: str, parts: list[dict]
) -> None:
    filesystem, base_path = open_filesystem(staging)
    targets = [
        f"{base_path}/{output}/{_part_name(index, extension)}"
        for index in range(len(parts))
    ]
    filesystem.create_dir(f"{base_path}/{output}")
    for part, target in zip(parts, targets):
        # Another task attempt may have already moved this part.
        with contextlib.suppress(OSError):
            filesystem.move(part["staged"], target)
    _verify_part_sizes(filesystem, parts, targets)


def _part_name(index: int, extension: str) -> str:
    return f"part-{index:05}.{extension}"
