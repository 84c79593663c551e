"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over byte n-grams of words, and each document as a sequence of short
single-language word spans. Expectation-maximisation (EM) estimates the mixture weights, and a language is selected
only if it improves the log-likelihood by more than a penalty. See Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents" (2014).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vadose.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    flatten_to_bytes,
    map_slices,
    lengths_to_offsets,
    expand_run_indices,
    with_computed_columns,
)
from vadose.llm.documents import text_or_empty
from vadose.storage import materialize

UNDETERMINED = "und"
# N-grams are hashed into 2^17 features, so a model takes 0.5 MB per language and at most 128 MB in total.
MAX_LANGUAGES = 256
_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 4
# Weight of the cross-language average in each language's distribution, so that no n-gram has zero probability.
_SMOOTHING = 0.01
_EM_ITERATIONS = 8


class LanguageModel(NamedTuple):
    languages: list[str]
    log_likelihoods: np.ndarray  # languages × features


def fit_languages(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of ``text`` per ``lang``, ignoring rows with a null in either or no letters.

    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels, because every task holds the full model in memory.
    """
    texts = labelled_docs.select(col("lang").cast("string"), "text").dropna()
    partial_counts = map_slices(
        texts, _count_features, "lang string, feature int, count double"
    )
    counts_df = materialize(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang for row in counts_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    table = counts_df.toArrow()
    counts = np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32)
    language_idx = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_idx, table["feature"].to_numpy()] = table["count"].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True)
    background_probs = (probs.sum(axis=0) + 1 / probs.shape[1]) / (len(languages) + 1)
    return LanguageModel(
        languages, np.log((1 - _SMOOTHING) * probs + _SMOOTHING * background_probs)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, span_words: int = 4, penalty: float = 4.0
) -> DataFrame:
    """Add the detected ``languages``, each with its ``share`` of the text, and the dominant one as ``lang_pred``.

    ``score`` is the dominant language's share times its probability relative to the unselected languages. Each extra
    language must improve the log-likelihood by more than ``penalty`` × log(1 + words). Ties are broken alphabetically.
    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    """

    def predict_batch(texts: pa.Array) -> tuple:
        shares = np.zeros((len(model.languages) + 1, len(texts)))
        scores = np.zeros(len(texts))
        words = _words_with_letters(texts)
        if model.languages and len(words.text):
            has_words = words.counts > 0
            span_log_probs, span_counts = _span_likelihoods(words, model, span_words)
            shares[1:, has_words], scores[has_words] = _select_mixture(
                span_log_probs, span_counts, penalty * np.log1p(words.counts[has_words])
            )
        labels = pa.array([UNDETERMINED, *model.languages])
        ranking = np.argsort(-shares.T, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares.T, ranking, axis=1)
        entries = pa.StructArray.from_arrays(
            [labels.take(ranking[sorted_shares > 0]), sorted_shares[sorted_shares > 0]],
            ["lang", "share"],
        )
        mixtures = pa.ListArray.from_arrays(
            lengths_to_offsets((sorted_shares > 0).sum(axis=1)), entries
        )
        return labels.take(ranking[:, 0]), scores, mixtures

    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return with_computed_columns(docs, text_or_empty(), predict_batch, schema)


def _words_with_letters(texts: pa.Array) -> Words:
    words = Words.of(texts)
    has_letter = pc.match_substring_regex(words.spellings, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.spelling]
    counts = np.bincount(words.text[has_letter], minlength=len(texts))
    return Words(
        words.spellings, words.spelling[has_letter], words.text[has_letter], counts
    )


def _byte_ngram_features(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the word and feature indices of all byte n-grams in the lowercased, space-padded words."""
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(
            "", pc.utf8_lower(vocabulary.cast(pa.string())), "", " "
        )
    )
    word_idx, byte_idx = expand_run_indices(np.diff(offsets))
    ngrams = np.ones(len(data), np.uint64)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        ngrams = np.roll(ngrams, 1) << 8 | data
        is_complete = byte_idx >= length - 1
        yield word_idx[is_complete], (
            ngrams[is_complete] * GOLDEN_GAMMA >> 64 - _FEATURE_BITS
        ).view(np.int64)


def _count_features(batch: pa.RecordBatch) -> list[pa.Array]:
    count_batches = []
    for language in batch["lang"].unique():
        words = _words_with_letters(
            batch["text"].filter(pc.equal(batch["lang"], language))
        )
        frequencies = words.frequencies().astype(float)
        counts = sum(
            np.bincount(feature_idx, frequencies[word_idx], 1 << _FEATURE_BITS)
            for word_idx, feature_idx in _byte_ngram_features(words.spellings)
        )
        nonzero_idx = np.flatnonzero(counts)
        count_batches.append(
            pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero_idx)),
                    "feature": nonzero_idx,
                    "count": counts[nonzero_idx],
                }
            )
        )
    return pa.concat_batches(count_batches).columns


def _span_likelihoods(
    words: Words, model: LanguageModel, span_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span log-likelihoods (languages × spans) and the span count of each text with at least one word."""
    word_log_probs = np.zeros((len(model.languages), len(words.spellings)), np.float32)
    for word_idx, feature_idx in _byte_ngram_features(words.spellings):
        for totals, weights in zip(word_log_probs, model.log_likelihoods):
            totals += np.bincount(word_idx, weights[feature_idx], len(totals))
    span_starts = np.flatnonzero(expand_run_indices(words.counts)[1] % span_words == 0)
    span_log_probs = np.stack(
        [
            np.add.reduceat(totals[words.spelling], span_starts, dtype=float)
            for totals in word_log_probs
        ]
    )
    # N-grams of different lengths cover the same bytes, so average their log-likelihoods instead of summing them.
    return span_log_probs / _MAX_NGRAM_LENGTH, -(
        -words.counts[words.counts > 0] // span_words
    )


def _select_mixture(
    span_log_probs: np.ndarray, span_counts: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily add languages, largest unconstrained share first. Return the shares (languages × texts) and scores."""
    text_idx = np.arange(len(span_counts))
    likelihoods = np.exp(np.maximum(span_log_probs - span_log_probs.max(axis=0), -200))
    unconstrained_shares, _ = _estimate_shares(
        likelihoods, span_counts, np.ones((len(span_log_probs), len(text_idx)), bool)
    )
    shares = np.zeros_like(unconstrained_shares)
    best_log_probs = np.full(len(text_idx), -np.inf)
    is_active = np.ones(len(text_idx), bool)
    for candidate in np.argsort(-unconstrained_shares, axis=0, kind="stable"):
        allowed = shares > 0
        allowed[candidate, text_idx] = True
        active_idx = text_idx[is_active]
        trial_shares, trial_log_probs = _estimate_shares(
            likelihoods[:, np.repeat(is_active, span_counts)],
            span_counts[active_idx],
            allowed[:, active_idx],
        )
        is_active[active_idx] = is_better = (
            trial_log_probs - best_log_probs[active_idx] > penalties[active_idx]
        )
        shares[:, is_active], best_log_probs[is_active] = (
            trial_shares[:, is_better],
            trial_log_probs[is_better],
        )
        if not is_active.any():
            break
    text_log_probs = np.add.reduceat(
        span_log_probs, lengths_to_offsets(span_counts)[:-1], axis=1
    )
    unselected_log_ratios = np.where(
        shares > 0,
        -np.inf,
        text_log_probs - text_log_probs[shares.argmax(axis=0), text_idx],
    )
    return shares, shares.max(axis=0) * np.exp(
        -np.logaddexp.reduce(unselected_log_ratios, axis=0, initial=0.0)
    )


def _estimate_shares(
    likelihoods: np.ndarray, span_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the ``allowed`` languages and return each text's language shares and log-likelihood."""
    text_starts = lengths_to_offsets(span_counts)[:-1]
    shares = allowed / allowed.sum(axis=0)
    joint = likelihoods * np.repeat(shares, span_counts, axis=1)
    for _ in range(_EM_ITERATIONS if shares.max(axis=0).min() < 1 else 0):
        expected_counts = np.add.reduceat(
            joint / joint.sum(axis=0), text_starts, axis=1
        )
        shares = expected_counts / expected_counts.sum(axis=0)
        joint = likelihoods * np.repeat(shares, span_counts, axis=1)
    return shares, np.add.reduceat(np.log(joint.sum(axis=0)), text_starts)
