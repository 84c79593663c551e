"""Reject documents whose perplexity is an outlier for their language.

Two models are trained on the deduplicated texts. A Kneser-Ney trigram model scores a text's *structure*, using each
language's frequent words as tokens and word shapes for the rest. Scrambled text has much higher perplexity than prose,
while lists, tables and keyword spam have much lower, so each language gets both an upper and a lower threshold. A
full-vocabulary word model scores the actual words that the shapes replace, and gives made-up words high perplexity.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    grouping,
    ifnull,
    lit,
    posexplode,
    when,
)

from vadose.llm.documents import DOC_KEY, key_columns, text_or_empty, join_results
from vadose.llm.ngrams import (
    Vocabulary,
    fit_kneser_ney,
    frequent_words,
    token_losses,
    word_counts,
)
from vadose.llm.text_statistics import with_text_statistics
from vadose.llm.word_model import word_losses
from vadose.operators.balancing import large_table, lookup_table, sized_for_join
from vadose.storage import materialize

# Quartiles are computed from a histogram of all text losses, rounded to this many decimals.
_LOSS_DECIMALS = 3
_THRESHOLD_COLUMNS = ("low", "high", "word_high")


class QualityRules(NamedTuple):
    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 3
    # Words below this relative frequency in every language are replaced by their shape in the n-gram model.
    word_share: float = 4e-4
    # Outlier fences, in interquartile ranges (IQR) below Q1 and above Q3 of log-perplexity. They are asymmetric because
    # scrambling a text raises log-perplexity much less than repetition lowers it.
    lower_fence: float = 3.0
    upper_fence: float = 2.0
    # Minimum IQR, in nats, so that a language dominated by one text doesn't have all its other texts rejected.
    min_range: float = 0.2
    # Languages with fewer distinct texts fall back to the corpus-wide thresholds and skip the word perplexity check.
    min_texts: int = 30


def rate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    training: DataFrame | None = None,
) -> DataFrame:
    """Add text statistics, ``base_failed``, ``perplexity`` and ``word_perplexity`` with their thresholds, and ``kept``.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones. These are always
    rejected and are excluded when computing thresholds. Other texts are kept if both perplexities are within the
    inclusive thresholds for their ``lang``. A null ``lang`` is treated as a separate language. Duplicate texts are
    counted once, regardless of size.

    The models are fit on ``training``, which defaults to ``docs``. For a corpus of only a few pages, pass separate
    training data, or the n-gram model will overfit to the low-quality texts. Each ``lang`` contributes its own frequent
    words, however small its share of the corpus. Training data without that column is assigned a null language.
    """
    join_keys = {**key_columns(), "language": col("lang")}
    keyed = docs.select(
        *(column.alias(name) for name, column in join_keys.items()),
        text_or_empty().alias("text")
    )
    texts = _deduplicate_texts(docs if training is None else training)
    vocabulary, word_loss_df = _vocabulary_and_word_losses(
        texts, keyed.select(*DOC_KEY, "text"), rules, training is None
    )
    model = fit_kneser_ney(texts, vocabulary, rules.order)
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    metrics = materialize(
        with_text_statistics(keyed)
        .drop("text")
        .distinct()
        .withColumn(
            "base_failed",
            (n_words < rules.min_words)
            | (100 * n_repeats > rules.max_repeat_percent * n_words),
        )
        .join(large_table(word_loss_df), list(DOC_KEY))
        .join(large_table(token_losses(docs, model).drop("n_tokens")), list(DOC_KEY))
    )
    thresholds = materialize(
        _loss_thresholds(metrics.where(~col("base_failed")), rules)
    )
    defaults = thresholds.where("is_overall").select(
        "low", "high", lit(None)
    ).first() or [None] * len(_THRESHOLD_COLUMNS)

    def apply_thresholds(bounds: Column) -> dict[str, Column]:
        low, high, word_high = (
            coalesce(bounds[name], lit(default))
            for name, default in zip(_THRESHOLD_COLUMNS, defaults)
        )
        is_word_outlier = ifnull(col("word_loss") > word_high, lit(False))
        return {
            "perplexity": exp("loss"),
            "min_perplexity": exp(low),
            "max_perplexity": exp(high),
            "word_perplexity": exp("word_loss"),
            "max_word_perplexity": exp(word_high),
            "kept": ~col("base_failed")
            & col("loss").between(low, high)
            & ~is_word_outlier,
        }

    lang_thresholds = thresholds.where(
        ~col("is_overall") & (col("texts") >= rules.min_texts)
    )
    rated = join_results(
        metrics,
        lang_thresholds,
        apply_thresholds,
        {"language": col("language")},
        sized_for_join,
    )
    return join_results(docs, rated.drop("loss", "word_loss"), keys=join_keys)


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, regardless of document id. Only rows with a duplicate hash are grouped by full text."""
    language = (
        col("lang")
        if "lang" in map(str.lower, docs.columns)
        else lit(None).cast("string")
    )
    texts = docs.select(key_columns()["text_hash"], text_or_empty(), language).toDF(
        "text_hash", "text", "language"
    )
    duplicate_hashes = lookup_table(
        texts.groupBy("text_hash").count().where(col("count") > 1).drop("count")
    )
    duplicate_groups = texts.join(duplicate_hashes, "text_hash", "left_semi").groupBy(
        "text_hash", "text"
    )
    deduplicated = materialize(
        duplicate_groups.agg(F.min("language").alias("language"))
    )
    return texts.join(duplicate_hashes, "text_hash", "left_anti").unionByName(
        deduplicated
    )


def _vocabulary_and_word_losses(
    training: DataFrame, docs: DataFrame, rules: QualityRules, leave_one_out: bool
) -> tuple[Vocabulary, DataFrame]:
    """Return the frequent-word vocabulary and the materialized word losses for ``docs``.

    Neither result references the word counts, so Spark can free their disk space. Counts are pooled across languages
    so that a text isn't rejected for quoting another language.
    """
    counts = word_counts(training, "language")
    corpus_group = lit(0).cast("long").alias("group")
    corpus_counts = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .select("*", corpus_group)
    )
    losses = word_losses(
        docs.select("*", corpus_group), corpus_counts, leave_one_out
    ).drop("group")
    return frequent_words(counts, rules.word_share), materialize(losses)


def _loss_thresholds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute ``_THRESHOLD_COLUMNS`` for both losses per language, plus a corpus-wide row flagged ``is_overall``."""
    losses = metrics.groupBy("language", "text_hash").agg(
        array(F.min("loss"), F.min("word_loss")).alias("losses")
    )
    histogram = (
        losses.select("language", posexplode("losses").alias("model", "loss"))
        .withColumn("bin", F.round("loss", _LOSS_DECIMALS))
        .groupingSets(
            [["model", "bin", "language"], ["model", "bin"]], "model", "bin", "language"
        )
        .agg((grouping("language") == 1).alias("is_overall"), count("*").alias("texts"))
    )
    window = Window.partitionBy("is_overall", "language", "model")
    cdf = F.sum("texts").over(window.orderBy("bin")) / F.sum("texts").over(window)

    def compute_fences(model_idx: int) -> tuple[Column, Column]:
        model_bin = when(col("model") == model_idx, col("bin"))
        q1, q3 = (
            F.min(when(col("reached") >= quantile, model_bin))
            for quantile in (0.25, 0.75)
        )
        iqr = greatest(q3 - q1, lit(rules.min_range))
        return q1 - rules.lower_fence * iqr, q3 + rules.upper_fence * iqr

    thresholds = (
        fence.alias(name)
        for fence, name in zip(
            [*compute_fences(0), compute_fences(1)[1]], _THRESHOLD_COLUMNS
        )
    )
    text_count = F.sum(when(col("model") == 0, col("texts"))).alias("texts")
    return (
        histogram.withColumn("reached", cdf)
        .groupBy("is_overall", "language")
        .agg(text_count, *thresholds)
    )
