"""Score texts by their cross-entropy under a unigram model of the corpus's full vocabulary.

A model trained on a text has seen all its words, even nonsensical ones. Leave-one-out scoring therefore subtracts a
text's own counts first, which is exact and needs no second model.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    try_divide,
)

from vadose.llm.batches import Words, factorize, hash_strings, map_slices, mix64
from vadose.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from vadose.llm.ngrams import RESIDENT_SHARE
from vadose.operators.balancing import large_table, materialize_and_check_broadcast

# Additive smoothing pseudocount for every word, including the unknown-word token.
PRIOR_COUNT = 0.5


def word_losses(
    texts: DataFrame,
    counts: DataFrame,
    leave_one_out: bool,
    resident_share: float = RESIDENT_SHARE,
) -> DataFrame:
    """Compute ``word_loss``, in nats per word, for keyed texts using the ``word_counts`` of their ``group``.

    The loss is null for a text without words, and 0 in a group without counts. A vocabulary of up to
    1 / ``resident_share`` words is sent to every task as a sorted hash array. For a larger one, only words with at
    least that relative frequency are sent, and the rest are looked up with a join. This does not affect the losses.
    """
    aggregations = F.max("count").alias("total"), count("word").alias("vocabulary")
    totals, can_broadcast = materialize_and_check_broadcast(
        counts.groupBy("group").agg(*aggregations)
    )
    num_tokens, vocabulary_size = totals.agg(
        F.sum("total"), F.sum("vocabulary")
    ).first()
    needs_join = resident_share * (vocabulary_size or 0) > 1
    is_resident = col("count") >= (resident_share * num_tokens if needs_join else 0)
    resident = _hash_word_counts(counts.where(is_resident)).toArrow().sort_by("word")
    hashes = np.append(resident["word"].to_numpy(), np.iinfo(np.int64).max)
    resident_counts = np.append(resident["count"].to_numpy(), 0)

    def score_resident_words(batch: pa.RecordBatch) -> tuple:
        """Emit one row per text with the log-count sum of its resident words, plus one per word that needs the join."""
        words = Words.of(batch["text"])
        pairs, pair_indices = factorize(words.text << 32 | words.spelling)
        text_indices = pairs >> 32
        term_counts = np.bincount(pair_indices)
        ids = _ids(
            batch["group"].to_numpy()[text_indices],
            hash_strings(words.spellings)[pairs & 0xFFFFFFFF],
        )
        # Search in ascending order for cache locality.
        distinct_ids, inverse = np.unique(ids, return_inverse=True)
        positions = np.searchsorted(hashes, distinct_ids)
        matched_counts = (
            resident_counts[positions] * (hashes[positions] == distinct_ids)
        )[inverse]
        is_unresolved = (matched_counts == 0) & needs_join
        adjusted_counts = np.maximum(matched_counts - term_counts * leave_one_out, 0)
        log_sums = np.bincount(
            text_indices,
            term_counts * ~is_unresolved * np.log(adjusted_counts + PRIOR_COUNT),
            len(batch),
        )
        row_indices = np.append(np.arange(len(batch)), text_indices[is_unresolved])
        padding = (0, is_unresolved.sum())
        # Per-text rows get a synthetic join key, used only to spread them across partitions and avoid skew.
        join_keys = np.append(
            batch["doc_order"].to_numpy() ^ batch["text_hash"].to_numpy(),
            ids[is_unresolved],
        )
        keys = (batch[name].take(row_indices) for name in (*DOC_KEY, "group"))
        return (
            *keys,
            join_keys,
            np.pad(term_counts[is_unresolved], (len(batch), 0)),
            np.pad(log_sums, padding),
            np.pad(words.counts, padding),
        )

    partial_sums = map_slices(
        texts,
        score_resident_words,
        f"{DOC_KEY_SCHEMA}, group long, word long, own long, logs double, words long",
    )
    if needs_join:
        adjusted_count = greatest(
            col("count") - int(leave_one_out) * col("own"), lit(0)
        )
        partial_sums = partial_sums.join(
            large_table(_hash_word_counts(counts.where(~is_resident))), "word", "left"
        )
        partial_sums = partial_sums.withColumn(
            "logs", col("logs") + col("own") * log(adjusted_count + PRIOR_COUNT)
        )
    means = partial_sums.groupBy(*DOC_KEY, "group").agg(
        try_divide(F.sum("logs"), F.sum("words")).alias("mean_log"),
        F.max("words").alias("words"),
    )
    adjusted_total = greatest(col("total") - int(leave_one_out) * col("words"), lit(0))
    loss = log(
        adjusted_total + PRIOR_COUNT * (coalesce("vocabulary", lit(0)) + 1)
    ) - col("mean_log")
    joined_df = means.join(
        broadcast(totals) if can_broadcast else large_table(totals), "group", "left"
    )
    return joined_df.select(*DOC_KEY, "group", loss.alias("word_loss"))


def _hash_word_counts(counts: DataFrame) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> tuple:
        return (
            _ids(batch["group"].to_numpy(), hash_strings(batch["word"])),
            batch["count"],
        )

    return map_slices(counts.dropna(), hash_batch, "word long, count long")


def _ids(groups: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return mix64(groups.view(np.uint64) ^ word_hashes).view(np.int64)
