"""Tests for language identification and mixture proportions on unseen texts."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_columns_passed_through,
    documents,
    generate_text,
    collect_sorted_rows,
    with_colliding_columns,
)
from tests.support import sorted_tuples
from vadose.llm import languages
from vadose.llm.queries import language_mixtures


@pytest.fixture(scope="module")
def model(spark) -> languages.LanguageModel:
    rows = [
        (seed, generate_text(seed, 300, lang), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return languages.fit_languages(
        documents(spark, [*rows, (7, "qqq", None), (8, None, "xx"), (9, "12 !", "yy")])
    )


def test_recovers_mixture_proportions_and_ignores_single_foreign_word(spark, model):
    texts = [
        f"{generate_text(50, 240, 'bb')}\n{generate_text(51, 120, 'cc')} {generate_text(52, 40, 'aa')}",
        f"{generate_text(53, 100)} eich {generate_text(54, 100)}",
        generate_text(55, 3, "cc").upper(),
    ]
    mixed_row, foreign_word_row, short_row = collect_sorted_rows(
        languages.identify_languages(documents(spark, texts), model)
    )
    assert [entry["lang"] for entry in mixed_row["languages"]] == ["bb", "cc", "aa"]
    assert [entry["share"] for entry in mixed_row["languages"]] == pytest.approx(
        [0.6, 0.3, 0.1], abs=0.01
    )
    assert (mixed_row["lang_pred"], mixed_row["score"]) == (
        "bb",
        pytest.approx(0.6, abs=0.01),
    )
    assert foreign_word_row["languages"] == [{"lang": "aa", "share": 1.0}]
    assert short_row["lang_pred"] == "cc"


def test_estimated_shares_match_grid_search_maximum():
    likelihoods = np.array(
        [[1, 1, 1, 0.1, 0.02, 1, 0.5], [0.05, 0.2, 0.01, 1, 1, 0.1, 1]]
    )
    shares, log_likelihood = languages._estimate_shares(
        likelihoods, np.array([7]), np.ones((2, 1), bool)
    )
    grid = np.linspace(0, 1, 1001)
    grid_scores = np.log(
        np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1])
    ).sum(axis=1)
    assert (shares[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=1e-3
    )


def test_handles_edge_case_rows(spark, model, like_a_cluster):
    assert model.languages == ["aa", "bb", "cc"]
    docs = with_colliding_columns(documents(spark, [*EDGE_CASE_ROWS, (1, "12 ... 34")]))
    rows = collect_sorted_rows(languages.identify_languages(docs, model))
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"], row["score"]) == (
            ("aa", 1.0) if has_letter else ("und", 0.0)
        )
    assert_columns_passed_through(rows)


def test_tie_resolves_alphabetically_with_half_score(spark):
    identical_docs = documents(
        spark, [(1, "same words", "zz"), (2, "same words", "mm")]
    )
    result = languages.identify_languages(
        identical_docs, languages.fit_languages(identical_docs)
    )
    assert sorted_tuples(result.select("lang_pred", "score")) == [("mm", 0.5)] * 2


def test_predicts_undetermined_without_training_data(spark):
    empty_df = documents(spark, [])
    empty_model = languages.fit_languages(empty_df)
    assert sorted_tuples(
        languages.identify_languages(documents(spark, ["word"]), empty_model).select(
            "lang_pred"
        )
    ) == [("und",)]
    assert languages.identify_languages(empty_df, empty_model).isEmpty()


def test_held_out_accuracy(spark, tables_folder):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{tables_folder}/documents.parquet").to_pylist()
    }
    held_out = language_mixtures(spark, tables_folder).where("held_out").collect()
    assert 0.2 < len(held_out) / len(labels) < 0.3
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98


def reference_language_mixture(
    text: str, model: languages.LanguageModel
) -> dict[str, float]:
    def log_likelihood(word: str) -> np.ndarray:
        data = f" {word.lower()} ".encode()
        ngrams = [
            data[start : start + length]
            for length in range(1, 5)
            for start in range(len(data) - length + 1)
        ]
        features = [
            int.from_bytes(b"\1" + ngram) * int(languages.GOLDEN_GAMMA) % 2**64 >> 47
            for ngram in ngrams
        ]
        return model.log_likelihoods[:, features].sum(axis=1, dtype=float) / 4

    def fit_mixture(lang_indices: list[int]) -> tuple[np.ndarray, float]:
        shares = np.isin(range(len(model.languages)), lang_indices) / len(lang_indices)
        for _ in range(8):
            shares = np.mean(
                [shares * span / (shares @ span) for span in span_likelihoods], axis=0
            )
        return shares, sum(np.log(shares @ span) for span in span_likelihoods)

    words = text.split()
    span_likelihoods = [
        np.exp(sum(map(log_likelihood, words[start : start + 4])))
        for start in range(0, len(words), 4)
    ]
    top_language, *candidates = np.argsort(
        -fit_mixture(list(range(len(model.languages))))[0]
    )
    selected = [top_language]
    while candidates and fit_mixture([*selected, candidates[0]])[1] - fit_mixture(
        selected
    )[1] > 4 * np.log1p(len(words)):
        selected.append(candidates.pop(0))
    return {
        model.languages[lang_index]: fit_mixture(selected)[0][lang_index]
        for lang_index in selected
    }


def test_selected_languages_and_shares_match_reference(spark, model):
    texts = [
        f"{generate_text(n, 40)} {generate_text(n, n % 7, 'bb')} {generate_text(n, n // 7, 'cc')}"
        for n in range(35)
    ]
    rows = collect_sorted_rows(
        languages.identify_languages(documents(spark, texts), model)
    )
    assert {len(row["languages"]) for row in rows} == {1, 2, 3}
    for row, text in zip(rows, texts):
        actual = {entry["lang"]: entry["share"] for entry in row["languages"]}
        assert actual == pytest.approx(
            reference_language_mixture(text, model), abs=1e-4
        )


def test_rejects_too_many_language_labels(spark):
    with pytest.raises(ValueError, match="more than 256"):
        languages.fit_languages(
            documents(spark, [(n, "word", f"label{n}") for n in range(257)])
        )
