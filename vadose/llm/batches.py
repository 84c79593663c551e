"""Array helpers for vectorized processing of text batches inside a Spark task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vadose.llm.documents import unique_column_name

# Intermediate arrays take about 30x the size of the input text, so each task processes its rows in slices.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, which bounds the number of very short texts in a slice.
_ROW_BYTES = 512
# An odd constant with an irregular bit pattern: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    row_bytes: int = _ROW_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows regardless of input boundaries, ending each batch with the row that reaches ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        row_sizes = np.full(len(batch), row_bytes)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        offsets, start = lengths_to_offsets(row_sizes), 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. It must return one array per column of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def with_computed_columns(
    df: DataFrame, source: Column, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns of ``schema`` by applying ``func`` to slices of ``source``, the only column sent to Python."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_size(
            pa.record_batch({"source": array}) for array in arrays
        ):
            yield pa.record_batch(
                list(func(batch["source"])), schema=arrow_schema
            ).to_struct_array()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on one of its outputs.
    computed = arrow_udf(compute_columns, spark_schema).asNondeterministic()(source)
    name = unique_column_name(df, "computed")
    return (
        df.withColumn(name, computed)
        .withColumns({field: col(name)[field] for field in arrow_schema.names})
        .drop(name)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_to_bytes`` for ``data`` of any dtype. Offsets are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_lookup_table(members: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and each input's index into them. Uses hashing, which is faster than sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts, split on ASCII whitespace."""

    spellings: pa.Array  # dictionary of distinct words
    spelling: np.ndarray  # index of each word in ``spellings``
    text: np.ndarray  # index of the text containing each word
    counts: np.ndarray  # word count of each text

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        text_idx = pc.list_parent_indices(tokens).to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            codes[is_word],
            text_idx,
            np.bincount(text_idx, minlength=len(texts)),
        )

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each word in ``spellings``."""
        return np.bincount(self.spelling, minlength=len(self.spellings))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
