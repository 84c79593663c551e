"""Tests that chunking is content-defined and that deduplication removes only repeated passages."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_passed_through,
    documents,
    generate_text,
    collect_sorted_rows,
    with_colliding_columns,
)
from vadose.llm.batches import flatten_to_bytes
from vadose.llm.passages import GEAR_TABLE, chunk_boundaries, remove_repeated_passages


def chunk_texts(texts: list[str], reach: int = 16) -> list[bytes]:
    data, offsets = flatten_to_bytes(pa.array(texts, pa.string()))
    boundaries = chunk_boundaries(data, offsets, reach)
    return [data[start:end].tobytes() for start, end in zip(boundaries, boundaries[1:])]


def reference_chunks(text: str, reach: int) -> list[bytes]:
    content = text.encode()
    rolling_hash = 0
    scores = []
    for pos, byte in enumerate(content):
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        is_char_boundary = pos + 1 == len(content) or content[pos + 1] & 0xC0 != 0x80
        scores.append(
            (1 + bytes([byte]).isspace(), rolling_hash) if is_char_boundary else (0, 0)
        )
    boundaries = {
        pos + 1
        for pos, score in enumerate(scores)
        if score > max(scores[max(pos - reach, 0) : pos], default=(0, 0))
        and score == max(scores[pos : pos + reach + 1])
    }
    boundaries = sorted({0, len(content), *boundaries})
    return [content[start:end] for start, end in zip(boundaries, boundaries[1:])]


@given(
    st.lists(st.text(" \nabcé谷🙂", max_size=60), min_size=1, max_size=5),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_chunks_match_rolling_hash_reference(texts, reach):
    assert chunk_texts(texts, reach) == [
        chunk for text in texts for chunk in reference_chunks(text, reach)
    ]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2000)
    before = chunk_texts([text])
    after = chunk_texts([f"shifted {text[:6000]}inserted{text[6000:]}"])
    assert 25 < np.mean(list(map(len, before))) < 45
    assert len(set(before) - set(after)) <= 5


def test_repeated_passages_are_kept_only_in_first_document(spark, like_a_cluster):
    passages = [generate_text(1000 + n, 55) for n in range(40)] + [
        generate_text(2000, 60, "cc").replace(" ", "")
    ]
    doc_parts = [
        (
            generate_text(n, 20 + n % 7),
            passages[n % len(passages)],
            generate_text(-n - 1, 30),
        )
        for n in range(3 * len(passages))
    ]
    footer = generate_text(3000, 12)
    clean_texts = [f"{generate_text(500 + n, 200)}\n{footer}" for n in range(20)] + [
        f"{generate_text(600, 80)} " * 3
    ]
    texts = [" ".join(parts) for parts in doc_parts] + clean_texts
    rows = collect_sorted_rows(remove_repeated_passages(documents(spark, texts)))
    for doc_id, (row, text) in enumerate(zip(rows, texts, strict=True)):
        if not len(passages) <= doc_id < len(doc_parts):
            assert (row["text"], row["removed_spans"], row["removed_bytes"]) == (
                text,
                [],
                0,
            )
            continue
        (prefix, passage, suffix), [span], content = (
            doc_parts[doc_id],
            row["removed_spans"],
            text.encode(),
        )
        assert row["text"].encode() == content[: span["start"]] + content[span["end"] :]
        assert (
            content[span["start"] : span["end"]]
            in texts[doc_id % len(passages)].encode()
        )
        assert row["text"].startswith(prefix) and row["text"].endswith(suffix)
        assert (
            row["removed_bytes"]
            == span["end"] - span["start"]
            > len(passage.encode()) / 2
        )


def test_edge_case_rows(spark):
    # Null ids sort last, so the text is kept in document 950 and removed from the document with a null id.
    duplicates = [
        (950, generate_text(906, 80)),
        (951, generate_text(905, 200_000)),
        (951, generate_text(905, 200_000)),
    ]
    rows = collect_sorted_rows(
        remove_repeated_passages(
            with_colliding_columns(documents(spark, [*EDGE_CASE_ROWS, *duplicates]))
        )
    )
    assert [(row["doc_id"], row["text"]) for row in rows if row["removed_bytes"]] == [
        (951, ""),
        (951, ""),
        (None, ""),
    ]
    unchanged = [
        (row["doc_id"], row["text"]) for row in rows if not row["removed_bytes"]
    ]
    assert sorted(unchanged, key=str) == sorted(
        (row[:2] for row in [*EDGE_CASE_ROWS[:-2], EDGE_CASE_ROWS[-1], duplicates[0]]),
        key=str,
    )
    assert_columns_passed_through(rows)
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_removed_spans_match_brute_force(spark):
    rng = random.Random(2)
    parts = [generate_text(seed, 5 + 4 * seed, "bb") for seed in range(14)]
    texts, seen, expected = (
        [" ".join(rng.choices(parts, k=4)) for _ in range(30)],
        set(),
        [],
    )
    for content in map(str.encode, texts):
        boundaries = list(
            accumulate(map(len, reference_chunks(content.decode(), 16)), initial=0)
        )
        runs = [
            (a, next(b for b in boundaries if b >= a + 128))
            for a in boundaries
            if a + 128 <= len(content)
        ]
        runs += [(start, len(content)) for start, _ in runs[-1:]]
        expected.append(
            {
                pos
                for start, end in runs
                if content[start:end] in seen
                for pos in range(start, end)
            }
        )
        seen |= {content[start:end] for start, end in runs}
    spans = [
        row["removed_spans"]
        for row in collect_sorted_rows(
            remove_repeated_passages(documents(spark, texts))
        )
    ]
    assert (
        [
            {pos for span in doc_spans for pos in range(*span.values())}
            for doc_spans in spans
        ]
        == expected
        != [set()] * 30
    )
