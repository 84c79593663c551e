"""Text statistics for detecting short, symbol-heavy and repetitive texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vadose.llm.batches import (
    Words,
    byte_lookup_table,
    factorize,
    flatten_to_bytes,
    with_computed_columns,
)
from vadose.llm.documents import text_or_empty

_IS_SYMBOL = byte_lookup_table(b"#*$%&|<>")


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add exact counts computed over each full text. All counts are 0 for a null or empty text.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence
    """
    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return with_computed_columns(
        docs, text_or_empty(), _compute_text_statistics, schema
    )


def _compute_text_statistics(texts: pa.Array) -> tuple:
    words, (data, offsets) = Words.of(texts), flatten_to_bytes(texts)
    char_counts = np.bincount(
        words.text,
        pc.utf8_length(words.spellings).to_numpy()[words.spelling],
        len(texts),
    )
    symbol_counts = np.diff(
        np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), offsets)
    )
    return (
        words.counts,
        char_counts.astype(np.int64),
        symbol_counts,
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[is_nonblank]
    distinct_keys, _ = factorize(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[is_nonblank]
    )
    return np.bincount(text_indices, minlength=len(texts)) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.text[:-2] == words.text[2:])
    _, prefix_ids = factorize(words.text[starts] << 32 | words.spelling[starts])
    _, suffix_ids = factorize(
        words.spelling[starts + 1] << 32 | words.spelling[starts + 2]
    )
    _, trigram_ids = factorize(prefix_ids << 32 | suffix_ids)
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(words.text), bool)
    is_covered[
        np.concatenate([repeated_starts, repeated_starts + 1, repeated_starts + 2])
    ] = True
    return np.bincount(words.text[is_covered], minlength=len(words.counts))
