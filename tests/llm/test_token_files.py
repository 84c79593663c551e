"""Tests that token files losslessly compress the ids from the ``tokenizers`` library and raise on invalid data."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_sorted_rows,
    with_colliding_columns,
)
from tests.support import sorted_tuples
from vadose.llm import queries, token_files
from vadose.llm.range_coder import compress_ids, decompress_ids
from vadose.llm.token_files import read_block_index, read_token_files, write_token_files
from vadose.llm.tokenization import tokenizer_file

TEXTS = [generate_text(seed, 40) for seed in range(90)]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_file(queries.WORD_TOKENIZER)


def packed_ids(tokenizer_path: str, texts: list) -> list[bytes]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def bits_per_token(ids: np.ndarray) -> float:
    compressed = compress_ids(ids)
    assert np.array_equal(decompress_ids(compressed, len(ids)), ids)
    return 8 * len(compressed) / len(ids)


@settings(deadline=None, max_examples=25)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255, 49_407]), min_size=1, max_size=40),
    st.integers(1, 40),
)
def test_token_ids_round_trip(pattern, repeats):
    bits_per_token(np.array(pattern * repeats))


def test_compression_learns_every_context_order():
    rng, count = np.random.default_rng(5), 150_000
    assert bits_per_token(rng.integers(0, 1 << 20, 5000)) < 22
    assert (
        bits_per_token(
            rng.choice([7, 900, 31_000, 45_000], count, p=[0.5, 0.25, 0.125, 0.125])
        )
        < 2.3
    )
    # These ids are uniform, but every second id is determined by the previous one, or every third by the previous two.
    first, second = rng.integers(0, 32, (2, count))
    assert bits_per_token(np.stack([first, first + 32], 1).ravel()) < 3.5
    assert (
        bits_per_token(
            np.stack([first, second + 32, (first + second) % 32 + 64], 1).ravel()
        )
        < 4.9
    )


def test_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="at most"):
        compress_ids(np.array([1 << 20]))


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, vocabulary, like_a_cluster
):
    rows = [*((37 * n % 90, text) for n, text in enumerate(TEXTS)), *EDGE_CASE_ROWS]
    folder = str(tmp_path / "corpus")
    write_token_files(
        with_colliding_columns(documents(spark, rows)),
        folder,
        vocabulary,
        2,
        block_ids=1500,
    )
    stored = sorted(
        collect_sorted_rows(read_token_files(spark, folder)),
        key=lambda row: row["start"],
    )
    expected = zip(
        (row[0] for row in rows), packed_ids(vocabulary, [row[1] for row in rows])
    )
    assert sorted_tuples(
        [(row["doc_id"], row["token_ids"]) for row in stored]
    ) == sorted_tuples(list(expected))
    assert [row["doc_id"] for row in stored] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row["start"] for row in stored[1:]] == list(
        accumulate(len(row["token_ids"]) // 4 for row in stored[:-1])
    )
    assert (
        len(list(tmp_path.glob("corpus/*.tok")))
        == 3
        < read_block_index(spark, folder).count()
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), folder, vocabulary, 2)


def test_corrupt_block_is_reported_and_other_blocks_remain_readable(
    spark, tmp_path, vocabulary
):
    folder = str(tmp_path / "corpus")
    write_token_files(documents(spark, TEXTS), folder, vocabulary, 2, block_ids=1000)
    # Flip one bit to corrupt the first block.
    content = bytearray((tmp_path / "corpus/part-000000.tok").read_bytes())
    content[300] ^= 1
    (tmp_path / "corpus/part-000000.tok").write_bytes(content)
    with pytest.raises(Exception, match="part-000000.tok at byte 0 fails its checksum"):
        read_token_files(spark, folder).count()
    intact_rows = collect_sorted_rows(
        read_token_files(spark, folder, id_range=(40, 70))
    )
    assert [row["token_ids"] for row in intact_rows] == packed_ids(
        vocabulary, TEXTS[40:71]
    )


def test_task_retry_after_write_is_idempotent(spark, tmp_path, vocabulary, monkeypatch):
    original_write_file = token_files._write_file

    def write_and_fail_once(*args):
        yield from original_write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    monkeypatch.setattr(token_files, "_write_file", write_and_fail_once)
    write_token_files(documents(spark, TEXTS), str(tmp_path / "corpus"), vocabulary, 2)
    stored = collect_sorted_rows(read_token_files(spark, str(tmp_path / "corpus")))
    assert [row["token_ids"] for row in stored] == packed_ids(vocabulary, TEXTS)


def test_empty_corpus_is_readable_and_incomplete_corpus_raises(
    spark, tmp_path, vocabulary
):
    write_token_files(documents(spark, []), str(tmp_path / "corpus"), vocabulary, 2)
    assert read_token_files(spark, str(tmp_path / "corpus")).isEmpty()
    with pytest.raises(FileNotFoundError, match="no complete"):
        read_token_files(spark, str(tmp_path))


def test_compressed_tokens_query_matches_tokenizers_library(
    spark, tables_folder, vocabulary
):
    docs = pq.read_table(f"{tables_folder}/documents.parquet").sort_by("doc_id")
    ids = packed_ids(vocabulary, docs["text"].to_pylist())
    lengths = [len(packed) // 4 for packed in ids]
    expected = zip(
        docs["doc_id"].to_pylist(),
        accumulate(lengths, initial=0),
        lengths,
        map(zlib.crc32, ids),
    )
    assert sorted_tuples(queries.compressed_tokens(spark, tables_folder)) == list(
        expected
    )
