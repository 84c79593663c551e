"""Compute corpus-wide sums for the keys in each block of documents, without building a global key table.

Each block sends each of its keys once, with its partial sums, to that key's bucket. The bucket aggregates them and
responds in request order, so responses omit the keys. Nothing is broadcast. A bucket receives at most one entry per key
per block regardless of key frequency, so skew is no worse than in any shuffle with map-side aggregation.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vadose.llm.batches import (
    to_binary_array,
    factorize,
    flatten_to_bytes,
    lengths_to_offsets,
)
from vadose.operators.balancing import large_table

# Returns a block's keys (one or more distinct, unsigned 64-bit hashes) and a row of non-negative integers per key.
PartialAggregator = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_VARINT_LIMITS = 1 << 7 * np.arange(1, 9)
# Messages with fewer keys than this aren't worth the compression overhead.
_COMPRESSION_KEY_THRESHOLD = 32


class BlockSums(NamedTuple):
    """Global sums for one block, with one row per key and one column per value."""

    totals: np.ndarray
    is_first: (
        np.ndarray
    )  # true in exactly one of the blocks that contributed to a total

    def owned(self) -> np.ndarray:
        """Return the totals this block owns and 0 for the rest, so each total is counted once across all blocks."""
        return self.totals * self.is_first


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints and return the bytes and each value's offset."""
    offsets = lengths_to_offsets(1 + np.searchsorted(_VARINT_LIMITS, values, "right"))
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more * np.uint8(0x80)
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return data, offsets


def from_varints(data: np.ndarray) -> np.ndarray:
    """Decode integers encoded by ``to_varints``."""
    ends = np.flatnonzero(data < 0x80)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 0x7F)
    lookback = 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[ends[pending] - lookback] & 0x7F
        lookback += 1
        pending = pending[data[ends[pending] - lookback] > 0x7F]
    return values


def compressed(content: bytes, width: int = 1) -> bytes:
    """Byte-shuffle ``width``-byte values, grouping their bytes by position, and compress them with Zstandard."""
    return zstandard.compress(
        np.frombuffer(content, np.uint8).reshape(-1, width).T.tobytes(), 1
    )


def expanded(content: bytes, width: int = 1) -> bytes:
    """Decompress the output of ``compressed`` and undo its byte shuffle."""
    return (
        np.frombuffer(zstandard.decompress(content), np.uint8)
        .reshape(width, -1)
        .T.tobytes()
    )


def map_blocks(
    blocks: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each row of ``blocks`` as a one-row batch. It must return one array per ``schema`` column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield pa.record_batch(
                    list(func(batch.slice(row_idx, 1))), schema=arrow_schema
                )

    return blocks.mapInArrow(process_batches, schema)


def with_global_sums(
    blocks: DataFrame, output_col: str, aggregator: PartialAggregator, num_buckets: int
) -> DataFrame:
    """Sum the output of ``aggregator`` by key across all blocks and add it as ``output_col`` for ``read_sums``.

    Each row needs a unique ``block`` ID that is stable across task retries. When ``num_buckets`` equals the number of
    blocks, a bucket is about the size of a block.
    """

    def build_requests(block: pa.RecordBatch) -> tuple:
        keys, values = aggregator(block)
        order = np.argsort(keys)
        keys, (data, offsets) = keys[order], to_varints(values[order].ravel())
        bucket = ((keys >> 32) * num_buckets >> 32).view(np.int64)
        bounds = np.flatnonzero(np.diff(bucket, prepend=-1, append=num_buckets))
        sender = np.full(len(bounds) - 1, block["block"][0].as_py())
        should_compress = np.diff(bounds) >= _COMPRESSION_KEY_THRESHOLD
        encoded_keys = _transcode_messages(
            to_binary_array(keys, bounds), should_compress, compressed, keys.itemsize
        )
        encoded_values = _transcode_messages(
            to_binary_array(data, offsets[bounds * values.shape[1]]),
            should_compress,
            compressed,
        )
        return (
            bucket[bounds[:-1]],
            sender,
            should_compress,
            encoded_keys,
            encoded_values,
        )

    header_schema = "bucket long, sender long, is_compressed boolean"
    requests = map_blocks(
        blocks, build_requests, f"{header_schema}, keys binary, values binary"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _reduce_bucket, f"{header_schema}, sums binary"
    )
    sorted_responses = sort_array(
        collect_list(struct("bucket", "is_compressed", "sums"))
    )
    sums_by_block = responses.groupBy(col("sender").alias("block")).agg(
        sorted_responses.alias(output_col)
    )
    return blocks.join(large_table(sums_by_block), "block", "left")


def read_sums(block: pa.RecordBatch, sums_col: str, keys: np.ndarray) -> BlockSums:
    """Decode a column added by ``with_global_sums`` into the sums for the ``keys`` that the block sent."""
    _, is_compressed, sums = block[sums_col].flatten().flatten()
    decoded = from_varints(
        flatten_to_bytes(_transcode_messages(sums, is_compressed, expanded))[0]
    ).reshape(len(keys), -1)
    packed_sums = np.empty_like(decoded)
    packed_sums[np.argsort(keys)] = decoded
    return BlockSums(packed_sums >> 1, (packed_sums & 1).astype(bool))


def _transcode_messages(
    messages: pa.Array,
    mask: Sequence[bool],
    codec: Callable[..., bytes],
    width: int = 1,
) -> pa.Array:
    """Apply ``codec`` (``compressed`` or ``expanded``) to the messages selected by ``mask``, leaving the rest as is."""
    transcoded = [
        codec(message, width) for message in messages.filter(mask).to_pylist()
    ]
    return pc.replace_with_mask(messages, mask, pa.array(transcoded, messages.type))


def _reduce_bucket(asked: pa.Table) -> pa.Table:
    """Sum a bucket's values by key and replace each with ``2 * total``, plus 1 for the first contributing block."""
    asked = asked.sort_by("sender")
    is_compressed = asked["is_compressed"].combine_chunks()
    key_bytes, key_offsets = flatten_to_bytes(
        _transcode_messages(
            asked["keys"].combine_chunks(), is_compressed, expanded, width=8
        )
    )
    value_bytes, _ = flatten_to_bytes(
        _transcode_messages(asked["values"].combine_chunks(), is_compressed, expanded)
    )
    unique_keys, key_codes = factorize(key_bytes.view(np.uint64))
    values = from_varints(value_bytes).reshape(len(key_codes), -1)
    for column in values.T:
        nonzero_idx = np.flatnonzero(column)
        totals = np.zeros(len(unique_keys), np.int64)
        first_idx = np.full(len(unique_keys), len(key_codes))
        np.add.at(totals, key_codes[nonzero_idx], column[nonzero_idx])
        np.minimum.at(first_idx, key_codes[nonzero_idx], nonzero_idx)
        column[:] = 2 * totals[key_codes]
        column[first_idx[totals > 0]] += 1
    data, offsets = to_varints(values.ravel())
    sums = to_binary_array(
        data, offsets[key_offsets // unique_keys.itemsize * values.shape[1]]
    )
    return asked.drop_columns(["keys", "values"]).append_column(
        "sums", _transcode_messages(sums, is_compressed, compressed)
    )
