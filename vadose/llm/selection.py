"""Score documents by how much more they resemble a target corpus than the corpus they come from.

This is the cross-entropy difference of Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010),
under two interpolated, modified Kneser-Ney models.

The background is the scored corpus itself, so its model is as large as the corpus and is never stored as a table.
Instead the texts are split into words once, in blocks, and the shuffle that counts an n-gram also returns the global
count to the blocks that contain it. There is one such exchange for the vocabulary, and one for each n-gram length from
the model order down to zero. Each block then has all the counts it needs to compute its probabilities locally.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from vadose.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    factorize,
    hash_strings,
    mix64,
    lengths_to_offsets,
    rebatch_by_size,
)
from vadose.llm.block_sums import (
    BlockSums,
    compressed,
    expanded,
    from_varints,
    map_blocks,
    read_sums,
    to_varints,
    with_global_sums,
)
from vadose.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    key_columns,
    text_or_empty,
    join_results,
)
from vadose.llm.ngrams import END, SHAPE_COUNT, START, estimate_discounts, shape_ids

# Processing a block with this much text takes about 250 MB of memory.
BLOCK_BYTES = 8 << 20

_TARGET, _BACKGROUND = _MODELS = (0, 1)
# Indices into a model's statistics for an n-gram: its count, the total count of the n-grams that extend it, and how
# many of those have a count of 1, 2 and more. The empty n-gram also stores the vocabulary size and, for each length,
# the counts of counts for 1 to 4.
_COUNT = 0
_TOTAL = 1
_FOLLOWERS = slice(2, 5)
_KNOWN_WORDS = 5
_HAVING = slice(6, None)
# For each model, the boolean column that flags its training texts.
_MEMBERSHIP = ("in_target", "in_background")
_PACKED_COLUMNS = (*DOC_KEY, *_MEMBERSHIP, "lengths", "words", "shapes", "spelling")
# Per-row overhead added to the text size when sizing blocks.
_ROW_BYTES = 64


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame | Column,
    order: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_tokens`` and ``score``: the loss under a model of ``target`` minus that under a model of all ``docs``.

    The score is in nats per token, and lower means closer to the target. The two models have the same order and
    smoothing, and share one vocabulary: all the words that occur more than once in the target. Out-of-vocabulary words
    are replaced by their word shape. A null or empty text has only the end token. Duplicate rows all count towards the
    models. An empty target gives a uniform model over word shapes. Documents that are themselves part of the target
    score lower than comparable documents, and this bias grows as the target gets smaller.

    The target is a DataFrame of texts, or a predicate on ``docs``, which avoids reading those texts twice; a null
    predicate is treated as false. No n-gram is pruned; words and n-grams are identified by 64-bit hashes. A block ends
    with the text that reaches ``block_bytes``, however long that text is. The block size does not affect the scores.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    if isinstance(target, Column):
        texts = _select_texts(docs, coalesce(target, lit(False)), True)
    else:
        texts = _select_texts(docs, False, True).union(
            _select_texts(target.select(lit(0).alias("doc_id"), "text"), True, False)
        )
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    blocks = _pack_blocks(texts, block_bytes)
    num_buckets = total_bytes // block_bytes + 1
    blocks = with_global_sums(blocks, "vocabulary", _count_block_words, num_buckets)
    for length in range(order, -1, -1):
        blocks = with_global_sums(
            blocks,
            f"length_{length}",
            partial(_count_block_ngrams, order=order, length=length),
            num_buckets,
        )
    scores = map_blocks(
        blocks,
        partial(_score_block, order=order),
        f"{DOC_KEY_SCHEMA}, n_tokens long, score double",
    )
    return join_results(docs, scores.dropDuplicates(DOC_KEY))


def _select_texts(docs: DataFrame, *membership: Column | bool) -> DataFrame:
    columns = (
        key_columns()
        | dict(zip(_MEMBERSHIP, map(lit, membership)))
        | {"text": text_or_empty()}
    )
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def _pack_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Dictionary-encode each block of texts into one row, with its distinct words ordered by descending frequency.

    All exchanges read the blocks from one shuffle. The texts are sorted so that a retried task produces the same
    blocks, and a block's id is a content hash so that it can never receive the sums computed for another block.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(
            rebatch_by_size(batches, block_bytes, _ROW_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            words = Words.of(batch["text"])
            by_frequency = np.argsort(-words.frequencies(), kind="stable")
            distinct_words = words.spellings.take(by_frequency)
            word_indices = np.argsort(by_frequency)[words.spelling]
            doc_arrays = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in (*DOC_KEY, *_MEMBERSHIP)
            )
            word_arrays = (
                hash_strings(distinct_words),
                shape_ids(distinct_words).astype(np.uint8),
                to_varints(word_indices)[0],
            )
            buffers = [
                compressed(array.tobytes())
                for array in (*doc_arrays, words.counts, *word_arrays)
            ]
            block_id = xxhash.xxh3_64_intdigest(b"".join(buffers), block_index) - 2**63
            yield pa.record_batch(
                [[value] for value in (block_id, *buffers)], ["block", *_PACKED_COLUMNS]
            )

    schema = ", ".join(["block long", *(f"{name} binary" for name in _PACKED_COLUMNS)])
    return (
        texts.sortWithinPartitions(*DOC_KEY, *_MEMBERSHIP)
        .mapInArrow(pack_partition, schema)
        .repartition("block")
    )


def _unpack_array(
    block: pa.RecordBatch, name: str, dtype: type = np.uint8
) -> np.ndarray:
    return np.frombuffer(expanded(block[name][0].as_py()), dtype)


class _NgramLevel(NamedTuple):
    """The distinct n-grams of one length in a block."""

    keys: np.ndarray
    suffix: (
        np.ndarray
    )  # index in the level below of each n-gram without its first token
    context: (
        np.ndarray
    )  # index in the level below of each n-gram without its last token


class _BlockNgrams:
    """The n-grams of a block, with each text padded by ``START`` and ``END``."""

    def __init__(self, block: pa.RecordBatch, order: int):
        word_hashes = _unpack_array(block, "words", np.uint64)
        lengths = _unpack_array(block, "lengths", np.int64)
        self.block = block
        self.vocabulary = read_sums(block, "vocabulary", word_hashes)
        self.n_tokens = lengths + 1
        self.starts = lengths_to_offsets(lengths + 2)[:-1]
        ids = np.where(
            self.vocabulary.totals[:, 0] > 1,
            word_hashes,
            _unpack_array(block, "shapes"),
        )
        boundaries = np.repeat(lengths_to_offsets(lengths), 2)[1:-1]
        markers = np.tile([START, END], len(lengths))
        tokens = np.insert(
            ids[from_varints(_unpack_array(block, "spelling"))], boundaries, markers
        )

        # For each token, ``ending`` holds the index of the longest n-gram built so far that ends at that token.
        self.ending = np.zeros(len(tokens), np.int64)
        self.levels = [_NgramLevel(np.zeros(1, np.uint64), *np.zeros((2, 1), np.int64))]
        for _ in range(order):
            context_keys = np.roll(self.levels[-1].keys[self.ending], 1)
            context_keys[self.starts] = 0
            keys, ngram_indices = factorize(mix64(context_keys * GOLDEN_GAMMA + tokens))
            end_positions = np.empty(len(keys), np.int64)
            end_positions[ngram_indices] = np.arange(len(ngram_indices))
            self.levels.append(
                _NgramLevel(
                    keys, self.ending[end_positions], self.ending[end_positions - 1]
                )
            )
            self.ending = ngram_indices

    def sums(self, length: int) -> BlockSums:
        """Return corpus-wide statistics for the n-grams of one length, indexed by n-gram, statistic and model."""
        keys = self.levels[length].keys
        sums = read_sums(self.block, f"length_{length}", keys)
        return BlockSums(
            *(array.reshape(len(keys), -1, len(_MODELS)) for array in sums)
        )

    def occurrences(self, model: int) -> np.ndarray:
        """Count each highest-order n-gram in the block's training texts for ``model``."""
        is_counted = np.repeat(
            _unpack_array(self.block, _MEMBERSHIP[model], bool), self.n_tokens + 1
        )
        is_counted[self.starts] = False
        return np.bincount(self.ending[is_counted], minlength=len(self.levels[-1].keys))


def _count_block_words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's word hashes and the count of each in the block's target texts."""
    word_hashes = _unpack_array(block, "words", np.uint64)
    word_indices = from_varints(_unpack_array(block, "spelling"))
    in_target = np.repeat(
        _unpack_array(block, _MEMBERSHIP[_TARGET], bool),
        _unpack_array(block, "lengths", np.int64),
    )
    return (
        word_hashes,
        np.bincount(word_indices[in_target], minlength=len(word_hashes))[:, None],
    )


def _count_block_ngrams(
    block: pa.RecordBatch, order: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram keys of one length and the block's contribution to their statistics in both models."""
    ngrams = _BlockNgrams(block, order)
    keys = ngrams.levels[length].keys
    if length == order:
        return keys, np.column_stack([ngrams.occurrences(model) for model in _MODELS])
    count_by_key = partial(np.bincount, minlength=len(keys))
    next_level = ngrams.levels[length + 1]
    owned_counts = [
        ngrams.sums(n).owned()[:, _COUNT] for n in range(length + 1, order + 1)
    ]

    def compute_stats(model: int) -> np.ndarray:
        # Below the highest order, use continuation counts: the number of distinct tokens that precede an n-gram.
        owned = owned_counts[0][:, model]
        stats = [
            count_by_key(next_level.suffix[owned > 0]),
            count_by_key(next_level.context, owned).astype(np.int64),
        ]
        stats += [
            count_by_key(next_level.context[mask])
            for mask in (owned == 1, owned == 2, owned > 2)
        ]
        if length == 0:
            stats.append(np.count_nonzero(ngrams.vocabulary.owned() > 1))
            stats += [
                np.count_nonzero(level[:, model] == count)
                for level in owned_counts
                for count in (1, 2, 3, 4)
            ]
        return np.column_stack(stats)

    return keys, np.dstack([compute_stats(model) for model in _MODELS]).reshape(
        len(keys), -1
    )


def _probabilities(
    levels: list[_NgramLevel], stats: list[np.ndarray], vocabulary_size: int
) -> np.ndarray:
    """Return the conditional probability of the last token of each highest-order n-gram under one model."""
    p = np.array([1 / vocabulary_size])
    for length, counts_of_counts in enumerate(
        stats[0][0, _HAVING].reshape(-1, 4).tolist(), 1
    ):
        level = levels[length]
        context_stats = stats[length - 1]
        count = stats[length][:, _COUNT]
        discounts = np.array([0, *estimate_discounts(counts_of_counts)])
        backoff_mass = (context_stats[:, _FOLLOWERS] * discounts[1:]).sum(1)
        total = context_stats[level.context, _TOTAL]
        p_lower_order = p[level.suffix]
        mass = (
            count
            - discounts.take(count, mode="clip")
            + backoff_mass[level.context] * p_lower_order
        )
        p = np.divide(mass, total, out=p_lower_order, where=total > 0)
    return p


def _score_block(block: pa.RecordBatch, order: int) -> list:
    ngrams = _BlockNgrams(block, order)
    stats = [ngrams.sums(length).totals for length in range(order + 1)]
    vocabulary_size = stats[0][0, _KNOWN_WORDS, _TARGET] + SHAPE_COUNT + 1
    p_target, p_background = (
        _probabilities(
            ngrams.levels, [level[:, :, model] for level in stats], vocabulary_size
        )
        for model in _MODELS
    )
    log_ratios = np.log(p_background / p_target)[ngrams.ending]
    log_ratios[ngrams.starts] = 0
    scores = np.add.reduceat(log_ratios, ngrams.starts) / ngrams.n_tokens
    is_scored = _unpack_array(block, _MEMBERSHIP[_BACKGROUND], bool)
    keys = (_unpack_array(block, name, np.int64) for name in DOC_KEY)
    return [column[is_scored] for column in (*keys, ngrams.n_tokens, scores)]
