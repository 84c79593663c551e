"""Deduplicate passages across documents using content-defined chunking, keeping the earliest document's copy.

A rolling gear hash is computed over each text, and a chunk ends where the hash is the maximum within ``reach`` bytes
on either side. Boundaries therefore depend only on nearby bytes, and an insertion affects only adjacent boundaries.
Chunk sizes vary far less than with mask-based chunking, so short passages are rarely missed.

Chunks are small to minimize the duplicate text left at the edges of a passage. Short phrases can repeat by chance,
however, so each chunk's digest extends over the following chunks until it covers at least ``min_bytes``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from vadose.llm.batches import (
    GOLDEN_GAMMA,
    flatten_to_bytes,
    is_space,
    map_slices,
    mix64,
    is_utf8_start_byte,
)
from vadose.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    evaluate_once,
    join_results,
)
from vadose.operators.balancing import with_group_aggregates
from vadose.storage import materialize

# A random 16-bit number for each byte value. The hash shifts one bit per byte, giving a 16-byte rolling window.
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)
_GEAR_BITS = 16


def find_repeated_passages(
    docs: DataFrame, min_bytes: int = 128, reach: int = 16
) -> DataFrame:
    """Find passages that also appear in an earlier document.

    Returns each affected document's key and its ``spans``, as sorted (start, end) UTF-8 byte offsets.
    """
    schema = f"{DOC_KEY_SCHEMA}, start int, length int, digest long"
    chunks = map_slices(
        select_keyed_texts(docs),
        partial(_digest_chunks, min_bytes=min_bytes, reach=reach),
        schema,
    )
    order_bounds = F.min("doc_order").alias("first"), F.max("doc_order").alias("last")
    shared = with_group_aggregates(
        chunks, ["digest"], DOC_KEY, *order_bounds, having=col("first") < col("last")
    )
    span = struct("start", (col("start") + col("length")).alias("end"))
    duplicates = shared.where(col("doc_order") > col("first"))
    doc_spans = duplicates.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(span)).alias("runs")
    )
    return doc_spans.select(
        *DOC_KEY, evaluate_once(col("runs"), _merge_overlaps).alias("spans")
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 128, reach: int = 16
) -> DataFrame:
    """Remove passages from ``text`` that appear in a lower-id document; add ``removed_spans`` and ``removed_bytes``.

    Only duplicates of at least ``min_bytes`` are removed, barring hash collisions: about n^2 / 2^65 pairs among n
    digests, or one chunk in seven million at 100 TB. With the defaults, a 50-word passage is almost always detected.

    Spans start and end on word boundaries, or on character boundaries if there is no whitespace nearby. Texts that are
    null, empty or shorter than ``min_bytes`` are unchanged. Rows with the same id, or that both have a null id, are
    not deduplicated against each other, and duplicates within a single document are kept.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], array())
        deduplicated = evaluate_once(
            col("text").cast("binary"), lambda content: _remove_spans(content, spans)
        )
        removed_bytes = aggregate(
            spans, lit(0), lambda acc, span: acc + (span.end - span.start)
        )
        return {
            "text": when(result.isNull(), col("text")).otherwise(deduplicated),
            "removed_spans": spans,
            "removed_bytes": removed_bytes.cast("long"),
        }

    return join_results(
        docs,
        materialize(find_repeated_passages(docs, min_bytes, reach)),
        build_output_columns,
    )


def chunk_boundaries(data: np.ndarray, offsets: np.ndarray, reach: int) -> np.ndarray:
    """Return the chunk boundary offsets in a buffer of concatenated texts. Chunks average about 2 * ``reach`` bytes."""
    # Zero padding between texts keeps each text's hashes and boundaries independent of adjacent texts.
    pad_positions = np.repeat(offsets, max(reach, _GEAR_BITS))
    hashes = np.insert(GEAR_TABLE.take(data), pad_positions, 0)
    # Doubling the window four times is the vectorized equivalent of ``hash = (hash << 1) + GEAR[byte]`` per byte.
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    # Prefer boundaries after whitespace, and never split a multi-byte character.
    is_char_end = np.append(is_utf8_start_byte(data), True)[1:]
    priority = np.insert(
        is_char_end.astype(np.uint32) + is_space(data), pad_positions, 0
    )
    scores = (priority << _GEAR_BITS | hashes) * (priority > 0)

    window_max, width = scores, 1
    while width < reach:
        step = min(width, reach - width)
        window_max = np.maximum(window_max[:-step], window_max[step:])
        width = width + step
    center = scores[reach:-reach]
    peaks = (
        np.flatnonzero(
            (center > window_max[: -reach - 1]) & (center >= window_max[reach + 1 :])
        )
        + reach
    )
    return np.union1d(
        peaks
        + 1
        - np.searchsorted(pad_positions + np.arange(len(pad_positions)), peaks),
        offsets,
    )


def _digest_chunks(batch: pa.RecordBatch, min_bytes: int, reach: int) -> tuple:
    data, offsets = flatten_to_bytes(batch["text"])
    boundaries = chunk_boundaries(data, offsets, reach)
    text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    has_min_bytes = boundaries[:-1] + min_bytes <= offsets[text_idx + 1]
    text_idx, starts = text_idx[has_min_bytes], boundaries[:-1][has_min_bytes]
    ends = boundaries[np.searchsorted(boundaries, starts + min_bytes)]
    # A text's last span may stop before its end. Add one that reaches the end so exact duplicates are fully removed.
    tail_idx = np.flatnonzero(
        (np.diff(text_idx, append=-1) != 0) & (ends < offsets[text_idx + 1])
    )
    ends = np.append(ends, offsets[text_idx[tail_idx] + 1])
    starts = np.append(starts, starts[tail_idx])
    text_idx = np.append(text_idx, text_idx[tail_idx])
    span_bytes = map(
        data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, span_bytes), np.uint64, len(starts)
    )
    return (
        *(batch[name].take(text_idx) for name in DOC_KEY),
        starts - offsets[text_idx],
        ends - starts,
        digests.view(np.int64),
    )


def _merge_overlaps(runs: Column) -> Column:
    """Merge overlapping or adjacent spans. Starts and ends are both sorted, so only consecutive spans are compared."""
    first_runs = F.filter(
        runs, lambda run, i: (i == 0) | (get(runs, i - 1).end < run.start)
    )
    last_runs = F.filter(
        runs, lambda run, i: (i == size(runs) - 1) | (run.end < get(runs, i + 1).start)
    )
    return zip_with(
        first_runs,
        last_runs,
        lambda first, last: struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(content))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "")
