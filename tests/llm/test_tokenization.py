"""Tests that the BPE codec's output exactly matches the tokenizers library."""

import functools
import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_passed_through,
    documents,
    generate_text,
    collect_sorted_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows
from vadose.llm import bpe
from vadose.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from vadose.llm.tokenization import decode_ids, encode_texts, round_trip, tokenizer_file

TOKENIZER_FILES = [PACKING_TOKENIZER, WORD_TOKENIZER]
# Fragments whose boundaries exercise edge cases in pre-tokenization, Unicode composition and lowercasing.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "᠎",
    "\0",
    "a",
    "aa",
    "The",
    "'s",
    "'LL",
    "'",
    ".",
    "!!",
    "12",
    "é",
    "É",
    "é",
    "̸",
    "ß",
    "İ",
    "ΟΔΟΣ",
    "ǅ",
    "×",
    "한",
    "谷",
    "🙂",
    "<",
    ">",
    "|",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


@functools.cache
def both(name: str) -> tuple[bpe.BytePairCodec, Tokenizer]:
    return bpe.BytePairCodec(tokenizer_file(name)), Tokenizer.from_file(
        tokenizer_file(name)
    )


def assert_matches_tokenizers_library(name: str, texts: list[str]) -> None:
    codec, reference = both(name)
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [doc_ids.tolist() for doc_ids in np.split(ids, offsets[1:-1])] == expected
    assert codec.decode(ids, offsets).to_pylist() == [
        reference.decode(doc_ids, False) for doc_ids in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
        max_size=8,
    )
)
@settings(deadline=None, max_examples=300)
def test_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_tokenizers_library(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_on_all_edge_case_fragment_pairs(name):
    assert_matches_tokenizers_library(
        name,
        [
            prefix + a + b
            for prefix in ("", "x", " ", "\n")
            for a in EDGE_CASE_FRAGMENTS
            for b in EDGE_CASE_FRAGMENTS
        ],
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_on_latin1_followed_by_ascii(name):
    assert_matches_tokenizers_library(
        name,
        [
            f" f{chr(latin1_code)}{chr(ascii_code)}s"
            for latin1_code in range(0xC0, 0x100)
            for ascii_code in range(0x80)
        ],
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_on_long_words_and_repeated_characters(name):
    assert_matches_tokenizers_library(
        name,
        [
            "a" * 1001,
            "=" * 777,
            "ab" * 500,
            " " * 99 + "x",
            generate_text(1, 600).replace(" ", ""),
        ],
    )


def test_full_segment_cache_does_not_change_output(monkeypatch):
    monkeypatch.setattr(bpe, "_MEMORY_BYTES", 3000)
    for seed in range(6):
        assert_matches_tokenizers_library(WORD_TOKENIZER, [generate_text(seed, 100)])


def test_incomplete_utf8_sequence_decodes_to_replacement_character():
    codec, reference = both(PACKING_TOKENIZER)
    ids, _ = codec.encode(pa.array(["🙂"]))
    assert (
        codec.decode(ids[:1], np.array([0, 1])).to_pylist()
        == [reference.decode(ids[:1].tolist())]
        == ["�"]
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(tokenizer_file(PACKING_TOKENIZER)).read_bytes())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        bpe.BytePairCodec(str(tmp_path / "other.json"))


def test_round_trip_preserves_edge_case_rows(spark, like_a_cluster):
    path = tokenizer_file(PACKING_TOKENIZER)
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    rows = collect_sorted_rows(
        decode_ids(encode_texts(docs.withColumn("N_TOKENS", docs.lang), path), path)
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row["decoded"] == (row["text"] or "")
        and 4 * row["n_tokens"] == len(row["token_ids"])
        for row in rows
    )
    assert_columns_passed_through(rows)
    assert round_trip(documents(spark, []), path).isEmpty()


def test_round_trip_digests_match_reference_for_all_documents(spark, tables_folder):
    _, reference = both(WORD_TOKENIZER)
    expected = []
    for row in pq.read_table(f"{tables_folder}/documents.parquet").to_pylist():
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(bpe_round_trip(spark, tables_folder), expected)
