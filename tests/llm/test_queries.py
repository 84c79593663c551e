"""Tests that run the built-in corpus queries on a full table and check row-level invariants."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import collect_sorted_rows
from vadose.llm import queries
from vadose.llm.tokenization import tokenizer_file


@pytest.fixture(scope="module")
def texts(tables_folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{tables_folder}/documents.parquet").to_pylist()
    }


def test_every_removed_passage_appears_in_earlier_document(spark, tables_folder, texts):
    rows, seen_content = (
        collect_sorted_rows(queries.passage_dedup(spark, tables_folder)),
        bytearray(),
    )
    assert [row["doc_id"] for row in rows] == sorted(texts) and any(
        row["removed_spans"] for row in rows
    )
    for row in rows:
        content = texts[row["doc_id"]].encode()
        assert len(row["text"].encode()) == len(content) - row["removed_bytes"]
        assert all(
            content[span["start"] :][:128] in seen_content
            for span in row["removed_spans"]
        )
        seen_content += content


def test_line_dedup_removes_only_whole_lines(spark, tables_folder, texts):
    rows = collect_sorted_rows(queries.template_line_dedup(spark, tables_folder))
    assert [row["doc_id"] for row in rows] == sorted(texts) and any(
        row["removed_lines"] for row in rows
    )
    for row in filter(lambda row: row["text"], rows):
        before, after = texts[row["doc_id"]].split("\n"), row["text"].split("\n")
        remaining = iter(before)
        assert (
            all(line in remaining for line in after)
            and len(before) - len(after) == row["removed_lines"]
        )


def test_packed_pieces_cover_all_tokens_with_matching_checksums(
    spark, tables_folder, texts
):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    doc_offsets = defaultdict(int)
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    for piece in queries.packed_pieces(spark, tables_folder).orderBy("start").collect():
        assert (
            piece.start == doc_offsets[piece.doc_id]
            and piece.offset + piece.length <= 1024
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]]
        )
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}


def test_identical_texts_share_a_cluster_with_one_representative(
    spark, tables_folder, texts
):
    rows = collect_sorted_rows(queries.near_duplicates(spark, tables_folder))
    cluster_ids = {row["class_id"] for row in rows}
    assert (
        len({(texts[row["doc_id"]], row["class_id"]) for row in rows})
        == len(set(texts.values()))
        > len(cluster_ids)
    )
    assert sorted(row["class_id"] for row in rows if not row["is_duplicate"]) == sorted(
        cluster_ids
    )
