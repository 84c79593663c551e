"""Tests for the array helpers shared by the operators."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from vadose.llm.batches import Words, to_binary_array, flatten_to_bytes, rebatch_by_size

TEXTS = st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0abé谷", max_size=12), max_size=12)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_rebatching_preserves_rows_and_is_independent_of_input_batch_size(
    texts, batch_size
):
    table = pa.table({"text": pa.array(texts, pa.string())})
    from_small_batches, from_single_batch = (
        [
            batch["text"].to_pylist()
            for batch in rebatch_by_size(table.to_batches(size), 20, 1)
        ]
        for size in (batch_size, 100)
    )
    assert from_small_batches == from_single_batch
    assert sum(from_small_batches, []) == texts
    assert all(
        sum(len(text.encode()) + 1 for text in batch[:-1]) < 20
        for batch in from_small_batches
    )


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [
        (index, word)
        for index, text in enumerate(texts)
        for word in re.findall(r"[^\x20\x09-\x0D]+", text)
    ]
    assert (
        list(zip(words.text, words.spellings.take(words.spelling).to_pylist()))
        == expected
    )


@given(TEXTS)
@settings(deadline=None)
def test_flatten_to_bytes_round_trip(texts):
    assert to_binary_array(
        *flatten_to_bytes(pa.array(["skipped", *texts])[1:])
    ).to_pylist() == [text.encode() for text in texts]
