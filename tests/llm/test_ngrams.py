"""Tests that the additive weights reproduce the probabilities of standard modified Kneser-Ney smoothing."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_passed_through,
    documents,
    generate_text,
    collect_sorted_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows
from vadose.llm.documents import read_table
from vadose.llm.ngrams import (
    END,
    START,
    Vocabulary,
    fit_kneser_ney,
    frequent_words,
    token_losses,
    word_counts,
)
from vadose.llm.queries import cross_entropy_scores
from vadose.llm.selection import cross_entropy_difference


class ReferenceNgramModel:
    def __init__(self, texts: list[str], vocabulary: Vocabulary, order: int):
        self.vocabulary, self.order = vocabulary, order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1.0, 1.5]
            if all(count_of_counts[count] for count in (1, 2, 3, 4)):
                scale = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimated = [
                    count
                    - (count + 1)
                    * scale
                    * count_of_counts[count + 1]
                    / count_of_counts[count]
                    for count in (1, 2, 3)
                ]
                if min(estimated) > 0:
                    self.discounts[length] = [0, *estimated]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text: str) -> list[tuple]:
        tokens = [START] * (self.order - 1) + self.vocabulary.tokens(pa.array([text]))[
            0
        ].tolist()
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.vocabulary.size
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not followers:
            return self.probability(ngram[1:])
        count = followers.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(freq, 3)] for freq in followers.values())
        return (
            count
            - discounts[min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / sum(followers.values())

    def loss(self, text: str) -> float:
        return -float(
            np.mean([math.log(self.probability(ngram)) for ngram in self.ngrams(text)])
        )


def build_repeated_word_vocabulary(texts: list[str]) -> Vocabulary:
    counts = Counter(word for text in texts for word in text.split())
    return Vocabulary(pa.array([word for word, count in counts.items() if count > 1]))


def test_vocabulary_keeps_frequent_words_and_maps_oov_words_to_shapes(spark):
    counts = word_counts(
        documents(spark, ["a a a b", " b\nc c d ", "a a a b d d e a a a a a", None])
    )
    vocabulary = frequent_words(counts, 0.15)
    assert vocabulary.words.to_pylist() == ["a", "b", "d"]
    tokens, counts = vocabulary.tokens(
        pa.array(["a cat dog Dog dog. dog!! 1984 elephant", ""])
    )
    assert counts.tolist() == [9, 1] and tokens[-2:].tolist() == [END, END]
    assert tokens[1] == tokens[2] and len(set(tokens)) == 8


@pytest.mark.parametrize(("order", "resident_share"), [(1, 1e-9), (3, 0.002)])
def test_losses_match_reference_for_seen_and_unseen_texts(
    spark, like_a_cluster, order, resident_share
):
    texts = [generate_text(seed, 20 * seed) for seed in range(16)] + [
        generate_text(3, 60)
    ]
    vocabulary = frequent_words(word_counts(documents(spark, texts)), 0.001)
    reference = ReferenceNgramModel(texts, vocabulary, order)
    assert order == 1 or reference.discounts[order] != [0, 0.5, 1.0, 1.5]
    for ngram in reference.ngrams(texts[1])[:3]:
        assert sum(
            reference.probability((*ngram[:-1], END + n))
            for n in range(vocabulary.size)
        ) == pytest.approx(1)

    eval_texts = [
        *texts[:4],
        generate_text(99, 50),
        generate_text(5, 30, "bb"),
        "NEW 123 ???",
    ]
    model = fit_kneser_ney(documents(spark, texts), vocabulary, order)
    losses = token_losses(documents(spark, eval_texts), model, resident_share)
    expected = [
        (doc_id, len(text.split()) + 1, reference.loss(text))
        for doc_id, text in enumerate(eval_texts)
    ]
    assert_same_rows(losses.drop("text_hash"), expected)


def test_cross_entropy_difference_ranks_unseen_in_domain_texts_first(spark):
    target = [generate_text(seed, 200, "bb") for seed in range(8)]
    texts = [generate_text(50 + i, 60, "bb" if i < 3 else "aa") for i in range(12)]
    target_model, background_model = (
        ReferenceNgramModel(corpus, build_repeated_word_vocabulary(target), 2)
        for corpus in (target, texts)
    )
    rows = collect_sorted_rows(
        cross_entropy_difference(
            documents(spark, texts), documents(spark, target), block_bytes=3000
        )
    )
    scores = [row["score"] for row in rows]
    assert scores == pytest.approx(
        [target_model.loss(text) - background_model.loss(text) for text in texts]
    )
    assert max(scores[:3]) < min(scores[3:])


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_with_one_block_per_text(spark, like_a_cluster, order):
    target = [generate_text(seed, 200, "bb") for seed in range(8)]
    texts = [generate_text(50 + i, 60, "bb" if i < 3 else "aa") for i in range(12)] + [
        "",
        target[0],
        target[0],
    ]
    target_model, background_model = (
        ReferenceNgramModel(corpus, build_repeated_word_vocabulary(target), order)
        for corpus in (target, texts)
    )
    rows = collect_sorted_rows(
        cross_entropy_difference(
            documents(spark, texts), documents(spark, target), order, block_bytes=1
        )
    )
    assert [row["score"] for row in rows] == pytest.approx(
        [target_model.loss(text) - background_model.loss(text) for text in texts]
    )
    assert rows[-1]["score"] == rows[-2]["score"]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_predicate_selects_target_with_and_without_exchange_reuse(
    spark, set_option, reuse
):
    set_option("spark.sql.exchange.reuse", reuse)
    texts = [generate_text(i, 90, "bb" if i < 5 else "aa") for i in range(12)]
    target_model, background_model = (
        ReferenceNgramModel(corpus, build_repeated_word_vocabulary(texts[:4]), 2)
        for corpus in (texts[:4], texts)
    )
    rows = collect_sorted_rows(
        cross_entropy_difference(
            documents(spark, texts), when(col("doc_id") < 4, True), 2, 1500
        )
    )
    assert [row["score"] for row in rows] == pytest.approx(
        [target_model.loss(text) - background_model.loss(text) for text in texts]
    )


def test_plan_counts_each_ngram_order_once_without_broadcast(spark):
    scored = cross_entropy_difference(
        documents(spark, [generate_text(1, 50), generate_text(2, 50)]),
        documents(spark, [generate_text(3, 50)]),
    )
    scored.collect()
    plan = (
        scored._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FlatMapGroupsInArrow") == 4 and "Broadcast" not in plan


def test_word_seen_twice_in_large_target_scores_better_than_oov_word_of_same_shape(
    spark,
):
    target = [" ".join(f"w{i:05}" for i in range(60_000))] * 2
    texts = ["w59997 w59998 w59999", "x59997 x59998 x59999"]
    target_model, background_model = (
        ReferenceNgramModel(corpus, build_repeated_word_vocabulary(target), 2)
        for corpus in (target, texts)
    )
    rows = collect_sorted_rows(
        cross_entropy_difference(documents(spark, texts), documents(spark, target))
    )
    assert [row["score"] for row in rows] == pytest.approx(
        [target_model.loss(text) - background_model.loss(text) for text in texts]
    )
    assert rows[0]["score"] < rows[1]["score"]


def test_edge_case_rows_with_empty_target(spark):
    empty_docs = documents(spark, [])
    rows = collect_sorted_rows(
        cross_entropy_difference(
            with_colliding_columns(documents(spark, EDGE_CASE_ROWS)), empty_docs
        )
    )
    background_model = ReferenceNgramModel(
        [text or "" for _, text, _ in EDGE_CASE_ROWS],
        Vocabulary(pa.array([], pa.string())),
        2,
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        text = row["text"] or ""
        assert row["n_tokens"] == len(text.split()) + 1
        assert row["score"] == pytest.approx(
            math.log(background_model.vocabulary.size) - background_model.loss(text)
        )
    assert_columns_passed_through(rows)
    assert cross_entropy_difference(empty_docs, empty_docs).isEmpty()


def test_low_quality_documents_score_worse_than_high_quality_outside_target(
    spark, tables_folder
):
    labelled = cross_entropy_scores(spark, tables_folder).join(
        read_table(spark, tables_folder, "labels"), "doc_id"
    )
    non_target_rows = labelled.where("quality = 0 OR toxic = 1").collect()
    low_quality_scores, high_quality_scores = (
        [row.score for row in non_target_rows if row.quality == quality]
        for quality in (0, 1)
    )
    assert np.greater.outer(low_quality_scores, high_quality_scores).mean() > 0.95
