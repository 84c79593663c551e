"""Pack documents into full training sequences with roughly equal compute cost.

Documents are hash-partitioned into pools of a few megabytes, so each pool is a representative sample of the corpus and
the result is independent of input partitioning. Each pool uses the minimum number of sequences for its tokens.
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from vadose.llm.batches import to_binary_array, lengths_to_offsets, rebatch_by_size
from vadose.llm.bpe import BytePairCodec
from vadose.llm.documents import text_or_empty

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def attention_cost(length, hidden_size: int):
    """Estimate the compute cost, in token equivalents, of a piece that attends only to itself.

    A transformer layer with hidden size d takes 24 * d^2 operations per token and 4 * d per token pair.
    """
    return length + length * length / (6 * hidden_size)


def place_pieces(
    lengths: list[int], capacity: int, hidden_size: int
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack documents into the fewest sequences, returning (document, start, length, sequence, offset) rows.

    Pieces are assigned longest first to the lowest-cost sequence with enough space; ties go to the lower index. A piece
    that fits nowhere is split to fill the sequence with the most free space, and the remainder is requeued.
    """
    pieces = [
        (-min(capacity, length - start), doc_idx, start)
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(pieces)
    # Piece lengths never increase, so a sequence with enough space can stay in ``candidates`` until it is selected.
    candidates = []
    by_fill = [
        (0, seq_idx, 0.0) for seq_idx in range(math.ceil(sum(lengths) / capacity))
    ]
    placements = []
    while pieces:
        neg_length, doc_idx, start = heapq.heappop(pieces)
        while by_fill and by_fill[0][0] - neg_length <= capacity:
            filled, seq_idx, cost = heapq.heappop(by_fill)
            heapq.heappush(candidates, (cost, seq_idx, filled))
        if candidates:
            cost, seq_idx, filled = heapq.heappop(candidates)
        else:
            filled, seq_idx, cost = heapq.heappop(by_fill)
        length = min(-neg_length, capacity - filled)
        if length < -neg_length:
            heapq.heappush(pieces, (neg_length + length, doc_idx, start + length))
        placements.append((doc_idx, start, length, seq_idx, filled))
        heapq.heappush(
            by_fill,
            (filled + length, seq_idx, cost + attention_cost(length, hidden_size)),
        )
    return placements


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    separator_id: int = 0,
    hidden_size: int = 1024,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each document is encoded as its token ids followed by ``separator_id``, so a null or empty text yields only the
    separator. Long texts span multiple pieces. All rows are packed, including duplicates and rows with a null id.
    The output has ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``, ``sequence_id``,
    ``offset``, and the piece's ``token_ids`` and ``cost``; other columns are dropped. Total padding per pool is less
    than one sequence.
    """
    codec = BytePairCodec(tokenizer)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    row_overhead_bytes = 16
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + row_overhead_bytes)).first()[0] or 1
    )
    num_pools = math.ceil(total_bytes / pool_bytes)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        # Pools skewed by a very large text or a heavily duplicated row are packed in multiple batches.
        for batch in rebatch_by_size(batches, 2 * pool_bytes, row_overhead_bytes):
            documents = [
                np.append(ids, ids.dtype.type(separator_id))
                for ids in _encode_documents(codec, batch)
            ]
            lengths = np.array([len(ids) for ids in documents])
            placements = place_pieces(lengths.tolist(), capacity, hidden_size)
            ids = np.concatenate(
                [
                    documents[idx][start : start + length]
                    for idx, start, length, *_ in placements
                ]
            )
            doc_idx, start, length, seq_idx, offset = np.array(placements).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": lengths[doc_idx],
                    "sequence_id": (num_sequences + seq_idx) * num_pools
                    + key[0].as_py(),
                    "offset": offset,
                    "token_ids": to_binary_array(ids, lengths_to_offsets(length)),
                }
            )
            num_sequences += seq_idx.max() + 1

    pooled = texts.withColumn("pool", pmod(xxhash64("doc_id", "text"), lit(num_pools)))
    sorted_texts = pooled.repartition("pool").sortWithinPartitions(
        "pool", "doc_id", "text"
    )
    pieces = sorted_texts.groupBy("pool").applyInArrow(pack_pool, _PIECES_SCHEMA)
    return pieces.withColumn("cost", attention_cost(col("length"), hidden_size))


def join_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: unpadded ``token_ids``, ``doc_ids``, ``lengths`` and ``cost``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("cost").alias("cost"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            "cost",
        )
    )


def _encode_documents(
    codec: BytePairCodec, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    for sub_batch in rebatch_by_size([batch]):
        ids, offsets = codec.encode(sub_batch["text"])
        yield from np.split(ids, offsets[1:-1])
