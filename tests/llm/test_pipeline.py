"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from collections import defaultdict

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_passed_through,
    documents,
    replace_words,
    generate_text,
    collect_sorted_rows,
    with_colliding_columns,
)
from vadose.llm.queries import PACKING_TOKENIZER
from vadose.llm.tokenization import tokenizer_file


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    footer = generate_text(700, 9)
    passage = generate_text(701, 70)
    rows = [
        (n, f"{generate_text(n, 150)}\n{footer}" if n < 6 else generate_text(n, 150))
        for n in range(40)
    ]
    rows += [
        (50, " | ".join(f"Cell{n}" for n in range(150))),
        (51, generate_text(10, 150)),
        (52, replace_words(generate_text(11, 150), 70)),
    ]
    rows += [
        (n, f"{generate_text(n, 60)} {passage} {generate_text(-n, 60)}")
        for n in (60, 61)
    ]
    # These columns collide with operator output columns but must still pass through unchanged.
    user_columns = {
        name: lit("mine")
        for name in ("kept", "perplexity", "removed_lines", "removed_bytes", "class_id")
    }
    docs = with_colliding_columns(documents(spark, rows + EDGE_CASE_ROWS)).withColumns(
        user_columns
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "new_work_folder", lambda *_: str(tmp_path))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()

    stage_texts = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_rows = collect_sorted_rows(
            spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        )
        assert list(stage_rows[0]) == docs.columns and all(
            stage_rows[0][column] == "mine" for column in user_columns
        )
        assert all(row["n_chars"] == len(row["text"]) for row in stage_rows)
        assert_columns_passed_through(stage_rows)
        stage_texts[name] = [(row["doc_id"], row["text"]) for row in stage_rows]
    assert [n for n, _ in stage_texts["quality_rules"]] == [
        *range(40),
        51,
        52,
        60,
        61,
        902,
        902,
        903,
        903,
        905,
        None,
    ]
    assert [n for n, text in stage_texts["line_dedup"] if footer in text] == [0]
    assert [n for n, _ in stage_texts["near_dedup"]] == [
        *range(40),
        60,
        61,
        902,
        903,
        903,
        905,
        None,
    ]
    assert [
        n for n, text in stage_texts["substring_dedup"] if passage[100:-100] in text
    ] == [60]
    assert stage_texts["substring_dedup"][1:40] == [
        (n, generate_text(n, 150)) for n in range(1, 40)
    ]

    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    packed = defaultdict(list)
    for piece in pieces:
        packed[piece.doc_id, piece.doc_tokens] += np.frombuffer(
            piece.token_ids, "<u4"
        ).tolist()
    assert {(n, tokenizer.decode(ids[:-1])) for (n, _), ids in packed.items()} == set(
        stage_texts["substring_dedup"]
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_substring_dedup_keeps_null_and_empty_inputs_but_drops_emptied_documents(spark):
    docs = documents(spark, [None, "", generate_text(1, 80), generate_text(1, 80)])
    rows = collect_sorted_rows(corpus_pipeline.substring_dedup(spark, docs, "unused"))
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (None, None),
        ("", 0),
        (generate_text(1, 80), len(generate_text(1, 80))),
    ]


def test_line_dedup_then_near_dedup_keeps_one_intact_document(spark):
    lines = [generate_text(n, 60) for n in range(12)]
    texts = [
        "\n".join(
            [*lines[: n % 12], replace_words(lines[n % 12], n), *lines[n % 12 + 1 :]]
        )
        for n in range(30)
    ]
    docs = corpus_pipeline.line_dedup(
        spark, documents(spark, texts), "unused"
    ).checkpoint()
    assert [
        row["text"]
        for row in collect_sorted_rows(
            corpus_pipeline.near_dedup(spark, docs, "unused")
        )
    ] == texts[:1]


def test_substring_dedup_drops_documents_trimmed_below_min_length(spark):
    docs = documents(
        spark,
        [
            generate_text(1, 80),
            f"{generate_text(1, 80)} {generate_text(2, 20)}",
            f"{generate_text(1, 80)} {generate_text(3, 60)}",
            "short",
        ],
    )
    assert [
        row["doc_id"]
        for row in collect_sorted_rows(
            corpus_pipeline.substring_dedup(spark, docs, "unused")
        )
    ] == [0, 2, 3]
