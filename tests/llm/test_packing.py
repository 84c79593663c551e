"""Tests that packing places every token exactly once, needs minimal padding and balances cost across sequences."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import sorted_tuples
from vadose.llm.packing import (
    attention_cost,
    join_sequences,
    pack_documents,
    place_pieces,
)
from vadose.llm.queries import PACKING_TOKENIZER
from vadose.llm.tokenization import tokenizer_file


def reference_packing(
    lengths: list[int], capacity: int, hidden_size: int
) -> list[tuple]:
    """Reimplement ``place_pieces`` without heaps, scanning all pending pieces and all sequences at each step."""
    pending = [
        (-min(capacity, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    sequence_ids = range(math.ceil(sum(lengths) / capacity))
    filled = [0] * len(sequence_ids)
    costs = [0.0] * len(sequence_ids)
    placements = []
    while pending:
        neg_length, doc_index, start = pending.pop(pending.index(min(pending)))
        candidates = [i for i in sequence_ids if filled[i] - neg_length <= capacity]
        sequence_id = (
            min(candidates, key=costs.__getitem__)
            if candidates
            else min(sequence_ids, key=filled.__getitem__)
        )
        length = min(-neg_length, capacity - filled[sequence_id])
        pending += [(neg_length + length, doc_index, start + length)] * (
            length < -neg_length
        )
        placements.append((doc_index, start, length, sequence_id, filled[sequence_id]))
        filled[sequence_id] += length
        costs[sequence_id] += attention_cost(length, hidden_size)
    return placements


@given(st.lists(st.integers(1, 40), max_size=30))
@settings(deadline=None)
def test_placement_matches_reference(lengths):
    assert place_pieces(lengths, 16, 2) == reference_packing(lengths, 16, 2)


def test_prefers_lower_cost_sequence_when_equally_full():
    # Sequence 0 holds one 6-token piece and sequence 1 holds two 3-token pieces.
    assert place_pieces([6, 3, 3, 2], 8, 1)[-1] == (3, 0, 2, 1, 6)


def test_costs_are_more_balanced_than_sequential_packing():
    rng = random.Random(0)
    lengths = [min(1 + int(rng.lognormvariate(4.5, 1)), 700) for _ in range(2000)]
    balanced_costs = defaultdict(float)
    for _, _, length, sequence_id, _ in place_pieces(lengths, 1024, 64):
        balanced_costs[sequence_id] += attention_cost(length, 64)
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 1024))
    sequential_costs = np.bincount(
        boundaries[:-1] // 1024, attention_cost(np.diff(boundaries), 64)
    )[:-1]
    assert max(balanced_costs.values()) < sequential_costs.max()
    assert np.std(list(balanced_costs.values())) < sequential_costs.std()


def test_packs_each_edge_case_token_once_regardless_of_partitioning(
    spark, like_a_cluster
):
    # The last row is duplicated enough times that its pool is packed in several parts.
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 3 * n), "aa") for n in range(60)),
        *[(77, generate_text(77, 900), "aa")] * 200,
    ]
    path = tokenizer_file(PACKING_TOKENIZER)
    docs = with_colliding_columns(documents(spark, rows))
    pieces = pack_documents(docs, path, capacity=256, pool_bytes=400_000).cache()
    tokenizer = Tokenizer.from_file(path)
    token_ids = {
        row[:2]: [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]
        for row in set(rows)
    }

    packed, expected = Counter(), Counter()
    for piece in pieces.collect():
        tokens = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert len(tokens) == piece.length
        packed.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(tokens, piece.start)
        )
    for row in rows:
        expected.update(
            (row[0], len(token_ids[row[:2]]), *token)
            for token in enumerate(token_ids[row[:2]])
        )
    assert packed == expected

    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted_tuples(
        pieces.select("sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) == 256
    assert sum(end_offsets.values()) > 0.995 * 256 * len(end_offsets)
    assert {
        row.sequence_id: len(row.token_ids) // 4
        for row in join_sequences(pieces).collect()
    } == end_offsets
    assert sorted_tuples(
        pack_documents(docs.repartition(2), path, capacity=256, pool_bytes=400_000)
    ) == sorted_tuples(pieces)
    pieces.unpersist()


def test_empty_input_produces_no_pieces(spark):
    assert pack_documents(
        documents(spark, []), tokenizer_file(PACKING_TOKENIZER)
    ).isEmpty()
