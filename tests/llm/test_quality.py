"""Tests that text statistics are exact and that both perplexity bounds reject synthetic low-quality text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_passed_through,
    documents,
    generate_text,
    collect_sorted_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows
from vadose.llm import text_statistics
from vadose.llm.documents import key_columns, read_table
from vadose.llm.ngrams import word_counts
from vadose.llm.quality import QualityRules, rate_quality
from vadose.llm.queries import perplexity_quality
from vadose.llm.word_model import word_losses

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXT_FRAGMENTS = st.sampled_from(["a ", "b ", "a\n", "\n", "\r", "é|", "\xa0", "🙂<"])


def counted_by_loops(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
@settings(deadline=None, max_examples=300)
def test_text_statistics_match_reference(texts):
    assert list(
        zip(*text_statistics._compute_text_statistics(pa.array(texts)))
    ) == list(map(counted_by_loops, texts))


def test_applies_lower_and_upper_perplexity_bounds_per_language(spark, like_a_cluster):
    choice, chars = random.Random(0).choice, "Qz7.,%"
    noise = " ".join(
        f"{choice(chars)}{n:0{choice([1, 9, 30])}}{choice(chars)}" for n in range(300)
    )
    table_text = " | ".join(f"Cell{n}" for n in range(150))
    texts = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["aa", "cc"] * 40)
    ]
    texts += [
        (100, noise, "aa"),
        (101, table_text, "aa"),
        (102, noise, "rare"),
        (103, generate_text(1, 200), "rare"),
    ]
    texts += [
        (104, generate_text(2, 49), "aa"),
        (105, f"{generate_text(3, 40)} " * 2, "aa"),
    ]
    docs = documents(spark, texts)
    rules = QualityRules(order=2, word_share=0.004, min_range=0.1, upper_fence=3)
    rows = collect_sorted_rows(
        rate_quality(docs, rules, training=docs.where(docs.text != noise))
    )
    assert [row["doc_id"] for row in rows if not row["kept"]] == [
        100,
        101,
        102,
        104,
        105,
    ]
    assert [row["doc_id"] for row in rows if row["base_failed"]] == [104, 105]
    assert (
        rows[80]["perplexity"] > rows[80]["max_perplexity"]
        and rows[81]["perplexity"] < rows[81]["min_perplexity"]
    )

    for language, source_langs in {
        "aa": ["aa"],
        "cc": ["cc"],
        "rare": ["aa", "cc", "rare"],
    }.items():
        losses = np.log(
            [
                row["perplexity"]
                for row in rows
                if row["lang"] in source_langs and not row["base_failed"]
            ]
        )
        q1, q3 = np.quantile(losses, [0.25, 0.75], method="inverted_cdf")
        margin = 3 * max(q3 - q1, 0.1)
        [bounds] = {
            (row["min_perplexity"], row["max_perplexity"])
            for row in rows
            if row["lang"] == language
        }
        assert np.log(bounds) == pytest.approx([q1 - margin, q3 + margin], abs=0.005)


def test_low_resource_language_keeps_its_frequent_words(spark):
    # "uno" and "dos" make up all of one language's text but fall below the word_share threshold for the whole corpus.
    training = documents(
        spark,
        [(n, generate_text(n, 2000), "aa") for n in range(20)]
        + [(20, "uno dos " * 5, None)],
    )
    in_vocab_row, oov_row = collect_sorted_rows(
        rate_quality(
            documents(spark, ["uno dos uno dos", "qqq zzz qqq zzz"]), training=training
        )
    )
    assert in_vocab_row["perplexity"] != pytest.approx(oov_row["perplexity"])


def test_heavy_duplication_does_not_skew_perplexity_or_reject_documents(spark):
    texts = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["aa", "aa", "cc"] * 35)
    ]
    duplicates = [
        (doc_id, generate_text(-1, 200, "cc"), "cc")
        for n in range(300)
        for doc_id in (1000 + n, 1000, None)
    ]
    with_duplicates, baseline = (
        collect_sorted_rows(rate_quality(documents(spark, texts + copies)))
        for copies in (duplicates, duplicates[:1])
    )
    assert len(with_duplicates) == len(texts) + len(duplicates) and all(
        row["kept"] for row in with_duplicates
    )
    perplexities = [
        {row["text"]: row["perplexity"] for row in rows}
        for rows in (with_duplicates, baseline)
    ]
    assert perplexities[0] == pytest.approx(perplexities[1])


def test_edge_case_rows(spark):
    input_rows = [*EDGE_CASE_ROWS, (902, generate_text(902, 80), "bb")]
    rows = collect_sorted_rows(
        rate_quality(with_colliding_columns(documents(spark, input_rows)))
    )
    assert len(rows) == len(input_rows)
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == counted_by_loops(
            row["text"] or ""
        )
        assert row["kept"] is (row["n_words"] > 0) is not row["base_failed"]
    assert_columns_passed_through(rows)


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_no_perplexity_bounds_without_usable_text(spark, texts):
    rows = collect_sorted_rows(
        rate_quality(documents(spark, texts), QualityRules(order=1))
    )
    assert [(row["kept"], row["min_perplexity"]) for row in rows] == [
        (False, None)
    ] * len(texts)


def test_filter_decisions_agree_with_held_out_labels(spark, tables_folder):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{tables_folder}/labels.parquet").to_pylist()
    }
    rated = [
        row
        for row in perplexity_quality(spark, tables_folder).collect()
        if row.doc_id in labels
    ]
    assert (
        np.mean(
            [row.kept for row in rated if labels[row.doc_id] and not row.base_failed]
        )
        > 0.99
    )
    assert np.mean([row.kept for row in rated if not labels[row.doc_id]]) < 0.1


@pytest.mark.parametrize(
    ("resident_share", "leave_own_out"), [(1e-9, True), (0.01, True), (0.01, False)]
)
def test_word_losses_match_reference_regardless_of_resident_share(
    spark, resident_share, leave_own_out
):
    rows = [
        (n, generate_text(n, 30 * n, doc_lang), doc_lang)
        for n, doc_lang in enumerate(["aa", "cc"] * 6)
    ]

    def compute_expected_loss(text: str, lang: str) -> float | None:
        counts = Counter(
            word
            for _, doc_text, doc_lang in rows
            if doc_lang == lang
            for word in doc_text.split()
        )
        excluded_counts = Counter(text.split() * leave_own_out)
        total = (
            counts.total()
            - excluded_counts.total()
            + 0.5 * (1 + sum(count > 1 for count in counts.values()))
        )
        adjusted_counts = [
            (counts[word] > 1) * (counts[word] - excluded_counts[word])
            for word in text.split()
        ]
        return (
            float(
                np.mean([math.log(total / (count + 0.5)) for count in adjusted_counts])
            )
            if text
            else None
        )

    docs = documents(spark, rows)
    keyed = docs.withColumns({**key_columns(), "group": xxhash64("lang")})
    losses = word_losses(
        keyed.union(keyed), word_counts(docs, "lang"), leave_own_out, resident_share
    )
    assert_same_rows(
        losses.select("doc_order", "word_loss"),
        [(n, compute_expected_loss(text, lang)) for n, text, lang in rows],
    )


def test_rejects_shuffled_and_gibberish_texts_seen_in_training(spark, tables_folder):
    # With only a thousand documents, the n-gram model would memorize the shuffled texts.
    folder = f"{tables_folder}/../sf0.1"
    high_quality = read_table(spark, folder, "labels").where("quality = 1")
    docs = read_table(spark, folder)
    rng = random.Random(1)
    originals = (
        docs.join(high_quality, "doc_id")
        .where("n_chars > 1500")
        .orderBy("doc_id")
        .take(40)
    )
    counts = Counter(
        word for (text,) in docs.select("text").collect() for word in text.split()
    )

    def randomize_if_rare(word: str) -> str:
        return (
            word
            if counts[word] > 500
            else re.sub("[a-z]", lambda _: rng.choice("abcdefghijklmnopqrstu"), word)
        )

    shuffled = [
        " ".join(rng.sample(words := row.text.split(), len(words)))
        for row in originals[:20]
    ]
    texts = shuffled + [
        " ".join(map(randomize_if_rare, row.text.split())) for row in originals[20:]
    ]
    corrupted_docs = documents(
        spark, [(i - 40, text, originals[i].lang) for i, text in enumerate(texts)]
    )
    rejected = [
        not row["kept"]
        for row in collect_sorted_rows(
            rate_quality(docs.unionByName(corrupted_docs)).where("doc_id < 0")
        )
    ]
    assert sum(rejected[:20]) >= 14 and sum(rejected[20:]) >= 18


def test_duplicates_count_once_regardless_of_table_size(spark):
    docs = documents(
        spark,
        [generate_text(n, 200) for n in range(40)] + [generate_text(0, 200), None],
    )
    padded = docs.unionByName(
        spark.range(100, 30_100).toDF("doc_id"), allowMissingColumns=True
    )
    small_result, large_result = (
        rate_quality(df).where("doc_id = 0").select("perplexity", "kept")
        for df in (docs, padded)
    )
    assert_same_rows(small_result, large_result)
