"""Word n-gram language models with modified Kneser-Ney smoothing (Chen and Goodman, 1998), trained on Spark.

A model is a table with one weight per n-gram, such that a text's log-likelihood is the sum of the weights of its
n-grams across all orders; unseen n-grams have zero weight. Each weight is the n-gram's log-probability gain over
backing off, plus its log backoff weight as the context of the next word. Lookups can therefore be split: frequent
n-grams use sorted hash arrays held in memory by every task, and the rest use a join. No n-grams are pruned.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    element_at,
    isnull,
    least,
    lit,
    log,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from vadose.llm.batches import (
    Words,
    byte_lookup_table,
    factorize,
    flatten_to_bytes,
    map_slices,
    lengths_to_offsets,
    expand_run_indices,
)
from vadose.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    text_or_empty,
)
from vadose.operators.balancing import large_table, sized_for_join
from vadose.storage import materialize

# N-grams with at least this relative frequency are sent to every task: at most four million per order, 16 bytes each.
# This keeps hot keys out of the join on the remaining n-grams.
RESIDENT_SHARE = 1 / 4_000_000

# An out-of-vocabulary word maps to a shape token: the character classes of its first and last byte and a length bucket.
# The classes are: other (lowercase and non-ASCII letters), uppercase, digit, period, clause separator and symbol.
_KINDS = (string.ascii_uppercase, string.digits, ".", ",;:", string.punctuation)
_BYTE_KIND = np.select(
    [byte_lookup_table(kind.encode()) for kind in _KINDS], range(1, len(_KINDS) + 1)
)
_LENGTH_LIMITS = (5, 20)
_SHAPES = (len(_KINDS) + 1, len(_KINDS) + 1, len(_LENGTH_LIMITS) + 1)
SHAPE_COUNT = math.prod(_SHAPES)
# Token ids start at 1, so that n-grams of different orders never share a hash, and the empty n-gram has hash 0.
START, END, _FIRST_SHAPE = 1, 2, 3
_FIRST_WORD = _FIRST_SHAPE + SHAPE_COUNT
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


class Vocabulary(NamedTuple):
    """A small word list sent to every task. Token ids are small enough to bit-pack an n-gram into one long."""

    words: pa.Array

    @property
    def size(self) -> int:
        """The number of tokens a model can predict: words, word shapes and the end-of-text token."""
        return _FIRST_WORD + len(self.words) - END

    @property
    def bits(self) -> int:
        return (_FIRST_WORD + len(self.words)).bit_length()

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``END`` after each text, and the token count per text."""
        words = Words.of(texts)
        vocab_idx = pc.index_in(words.spellings, self.words).fill_null(-1).to_numpy()
        tokens = np.where(
            vocab_idx >= 0, _FIRST_WORD + vocab_idx, shape_ids(words.spellings)
        )[words.spelling]
        return np.insert(tokens, np.cumsum(words.counts), END), words.counts + 1


class NgramModel(NamedTuple):
    vocabulary: Vocabulary
    order: int
    weights: DataFrame  # Columns: gram, weight, share (frequency relative to the total token count)


def word_counts(docs: DataFrame, group_col: str | None = None) -> DataFrame:
    """Return the materialized ``count`` per ``group`` and ``word``, keeping only counts above one.

    Rows with a null ``word`` hold group totals. ``group`` is the hash of ``group_col``; by default there is one group.
    """

    def count_batch(batch: pa.RecordBatch) -> tuple:
        words, (groups, group_idx) = Words.of(batch["text"]), factorize(
            batch["group"].to_numpy()
        )
        pairs, pair_idx = factorize(
            words.spelling * len(groups) + group_idx[words.text]
        )
        spelling_idx, pair_group_idx = np.divmod(pairs, len(groups))
        spellings = pa.concat_arrays(
            [
                words.spellings.take(spelling_idx),
                pa.nulls(len(groups), words.spellings.type),
            ]
        )
        totals = np.bincount(group_idx[words.text], minlength=len(groups))
        return (
            np.append(groups[pair_group_idx], groups),
            spellings,
            np.append(np.bincount(pair_idx), totals),
        )

    texts = docs.select(
        xxhash64(group_col or lit(0)).alias("group"), text_or_empty().alias("text")
    )
    partial = map_slices(texts, count_batch, "group long, word string, count long")
    total = F.sum("count").alias("count")
    return materialize(
        partial.groupBy("group", "word").agg(total).where(col("count") > 1)
    )


def frequent_words(counts: DataFrame, min_share: float) -> Vocabulary:
    """Build a vocabulary from the ``word_counts`` entries that make up at least ``min_share`` of any group.

    Each group contributes at most 1 / ``min_share`` words.
    """
    total = F.sum("count").alias("count")
    thresholds = counts.where(isnull("word")).select(
        "group", (min_share * col("count")).alias("least")
    )
    frequent = (
        counts.dropna()
        .join(sized_for_join(thresholds), "group")
        .where(col("count") >= col("least"))
    )
    ranked = (
        frequent.groupBy("word")
        .agg(total)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return Vocabulary(ranked["word"].combine_chunks().cast(pa.string()))


def fit_kneser_ney(docs: DataFrame, vocabulary: Vocabulary, order: int) -> NgramModel:
    """Fit an interpolated Kneser-Ney model on each document's full text. Empty input gives a uniform distribution."""
    bits = vocabulary.bits
    gram = col("gram")
    count = col("count")
    if not 1 <= order <= 63 // bits:
        raise ValueError(
            f"With this vocabulary, the order must be from 1 to {63 // bits}."
        )

    def suffix(length: int) -> Column:
        return col(_suffix_columns(length)[-1]) if length else lit(0).cast("long")

    def context(length: int) -> Column:
        rotated = suffix(length).bitwiseXOR(suffix(1))
        return shiftrightunsigned(rotated, bits).bitwiseOR(
            shiftleft(rotated, 64 - bits)
        )

    # The highest order uses raw counts; lower orders use continuation counts (distinct preceding tokens).
    levels = [_count_ngrams(docs, vocabulary, order).withColumn("seen", count)]
    for length in range(order - 1, 0, -1):
        by_suffix = levels[0].groupBy(*_suffix_columns(length))
        levels.insert(
            0,
            materialize(
                by_suffix.agg(F.count("*").alias("count"), F.sum("seen").alias("seen"))
            ),
        )
    share = (col("seen") / (levels[0].agg(F.sum("seen")).first()[0] or 1)).alias(
        "share"
    )

    probs = docs.sparkSession.range(0, 1, 1, 1).select(
        col("id").alias("gram"), lit(1 / vocabulary.size).alias("p")
    )
    gains = [probs.select("gram", log("p").alias("weight"), lit(1.0).alias("share"))]
    backoffs = []
    for length, counts in enumerate(levels, 1):
        discount = element_at(
            lit(list(_discounts_from_counts(counts))), least(count, lit(3)).cast("int")
        )
        counts = counts.withColumns(
            {
                "gram": suffix(length),
                "context": context(length),
                "suffix": suffix(length - 1),
            }
        )
        is_start = (context(min(length, 2)) == START).alias("is_start")
        backoff_weight = (F.sum(discount) / F.sum(count)).alias("backoff")
        contexts = materialize(
            counts.groupBy("context", is_start).agg(
                F.sum(count).alias("total"), backoff_weight
            )
        )
        suffixes = probs.select(gram.alias("suffix"), col("p").alias("lower_p"))
        backoff_prob = col("backoff") * col("lower_p")
        prob = (count - discount) / col("total") + backoff_prob
        level = counts.join(sized_for_join(contexts), "context").join(
            sized_for_join(suffixes), "suffix"
        )
        probs = level.select(
            "gram", prob.alias("p"), log(prob / backoff_prob).alias("weight"), share
        )
        probs = materialize(probs) if length < order else probs
        gains.append(probs.drop("p"))
        backoffs.append(
            contexts.select("context", "is_start", log("backoff").alias("weight"))
        )

    # Every text has exactly one start and one end, so the start contexts' backoff weights are assigned to END.
    backoff_key = when(col("is_start"), END).otherwise(col("context")).alias("gram")
    backoff_weights = reduce(DataFrame.union, backoffs).select(
        backoff_key, "weight", lit(0.0).alias("share")
    )
    return NgramModel(
        vocabulary, order, _sum_weights(backoff_weights, *gains[:-1]).union(gains[-1])
    )


def token_losses(
    docs: DataFrame, model: NgramModel, resident_share: float = RESIDENT_SHARE
) -> DataFrame:
    """Compute ``n_tokens`` (words plus the end token) and ``loss`` (nats per token) for each document key."""
    weights = materialize(model.weights)
    is_resident = col("share") >= resident_share
    resident = (
        weights.where(is_resident).select("gram", "weight").toArrow().sort_by("gram")
    )
    resident_hashes = np.append(resident["gram"].to_numpy(), np.iinfo(np.int64).max)
    resident_weights = np.append(resident["weight"].to_numpy(), 0.0)
    vocabulary = model.vocabulary
    bits = model.vocabulary.bits
    order = model.order

    def lookup_weights(batch: pa.RecordBatch) -> tuple:
        """Emit one row per text with the sum of its in-memory weights, plus one row per n-gram left for the join."""
        tokens, counts = vocabulary.tokens(batch["text"])
        text_idx, _ = expand_run_indices(counts)
        # The empty n-gram's weight applies to every token. The per-text row's join key is only a salt to avoid skew.
        weight_sums = counts * resident_weights[np.searchsorted(resident_hashes, 0)]
        row_indices = [np.arange(len(counts))]
        join_keys = [batch["doc_order"].to_numpy() ^ batch["text_hash"].to_numpy()]
        for grams in _ngram_hashes(tokens, counts, bits, order):
            unique_grams, gram_idx = factorize(grams)
            positions = np.searchsorted(resident_hashes, unique_grams)
            is_found = resident_hashes[positions] == unique_grams
            weight_sums += np.bincount(
                text_idx, (resident_weights[positions] * is_found)[gram_idx]
            )
            missing = np.flatnonzero(~is_found[gram_idx])
            row_indices.append(text_idx[missing])
            join_keys.append(grams[missing])
        source_rows = np.concatenate(row_indices)
        padding = (0, len(source_rows) - len(counts))
        doc_keys = (batch[name].take(source_rows) for name in DOC_KEY)
        return (
            *doc_keys,
            np.concatenate(join_keys),
            np.pad(weight_sums, padding),
            np.pad(counts, padding),
        )

    partial = map_slices(
        select_keyed_texts(docs),
        lookup_weights,
        f"{DOC_KEY_SCHEMA}, gram long, resident double, tokens long",
    )
    joined = partial.join(
        large_table(weights.where(~is_resident).select("gram", "weight")),
        "gram",
        "left",
    )
    loss = -F.sum(
        when(col("tokens") > 0, col("resident")).otherwise(col("weight"))
    ) / F.sum("tokens")
    return joined.groupBy(*DOC_KEY).agg(
        F.max("tokens").alias("n_tokens"), loss.alias("loss")
    )


def shape_ids(words: pa.Array) -> np.ndarray:
    """Return each word's shape token id, used when the word is out of vocabulary."""
    data, offsets = flatten_to_bytes(words)
    first_kind, last_kind = (
        _BYTE_KIND[np.append(data, np.uint8(0))[idx]]
        for idx in (offsets[:-1], offsets[1:] - 1)
    )
    length_bucket = np.searchsorted(_LENGTH_LIMITS, np.diff(offsets))
    return _FIRST_SHAPE + np.ravel_multi_index(
        (first_kind, last_kind, length_bucket), _SHAPES
    )


def estimate_discounts(count_freqs: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(count_freqs):
        return _FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = tuple(
        count - (count + 1) * scale * count_freqs[count] / count_freqs[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _ngram_hashes(
    tokens: np.ndarray, counts: np.ndarray, bits: int, order: int
) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, for every order from 1 to ``order``.

    Each hash is the context hash rotated left by ``bits``, XORed with the token id. This bit-packs ids of that width.
    """
    hashes, padding = [tokens], 0
    for _ in range(1, order):
        context = np.roll(hashes[-1], 1).view(np.uint64)
        padding = padding << bits | START
        context[lengths_to_offsets(counts)[:-1]] = padding
        hashes.append((context << bits | context >> 64 - bits).view(np.int64) ^ tokens)
    return hashes


def _suffix_columns(order: int) -> list[str]:
    """Return the column names for an n-gram's suffix hashes, for suffix lengths 1 to ``order``."""
    return [f"last_{length}" for length in range(1, order + 1)]


def _count_ngrams(docs: DataFrame, vocabulary: Vocabulary, order: int) -> DataFrame:
    """Return the materialized ``count`` of each n-gram, along with its ``_suffix_columns``."""
    bits, (*suffix_cols, gram_col) = vocabulary.bits, _suffix_columns(order)

    def count_batch(batch: pa.RecordBatch) -> tuple:
        # Sorted rows compress better in the shuffle.
        return np.unique(
            _ngram_hashes(*vocabulary.tokens(batch["text"]), bits, order)[-1],
            return_counts=True,
        )

    partial = map_slices(
        docs.select(text_or_empty().alias("text")),
        count_batch,
        f"{gram_col} long, count long",
    )
    counts = materialize(partial.groupBy(gram_col).agg(F.sum("count").alias("count")))
    # Token ids are bit-packed, so shorter suffixes can be derived with bitmasks instead of being shuffled.
    masks = {
        name: (1 << bits * length) - 1 for length, name in enumerate(suffix_cols, 1)
    }
    return counts.select(
        "*",
        *(col(gram_col).bitwiseAND(mask).alias(name) for name, mask in masks.items()),
    )


def _discounts_from_counts(counts: DataFrame) -> tuple[float, ...]:
    return estimate_discounts(
        counts.agg(*(count_if(col("count") == count) for count in (1, 2, 3, 4))).first()
    )


def _sum_weights(*weights: DataFrame) -> DataFrame:
    combined = reduce(DataFrame.union, weights)
    return combined.groupBy("gram").agg(
        F.sum("weight").alias("weight"), F.max("share").alias("share")
    )
