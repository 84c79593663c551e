"""Vectorized byte-pair encoding (BPE) of text batches, using merge rounds over a flat array of symbols."""

import json
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vadose.llm.batches import (
    to_binary_array,
    byte_lookup_table,
    factorize,
    flatten_to_bytes,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")
_NO_MERGE = np.iinfo(np.int32).max
# Each task caches token IDs by segment and clears the cache when it exceeds this size.
_MEMORY_BYTES = 24 << 20

# Pre-tokenizer pattern for vocabularies that use an end-of-word suffix and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# A run of Latin-1 letters is one word in every Unicode version and is already NFC-normalized.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_ASCII_LETTER = byte_lookup_table(string.ascii_letters.encode())
# UTF-8 continuation bytes that complete a Latin-1 letter after the lead byte C3.
_LATIN_LETTER_END = byte_lookup_table({*range(0x80, 0xC0)} - {0x97, 0xB7})
# Bytes that start a visible character. Multibyte Unicode whitespace always starts with C2, E1, E2 or E3.
_VISIBLE_START = byte_lookup_table(
    {*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}
)


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, otherwise the next code point from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(substitutes)) for byte in range(256)]


def _lookup_bytes(content: bytes, members: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in a ``byte_lookup_table``. Unlike indexing, this avoids upcasting to 64 bits."""
    return np.frombuffer(content.translate(members.tobytes()), bool)


class MergeRules:
    """BPE merges as a sorted index of symbol pairs. ``rules`` holds (left, right, merged) rows in rank order."""

    def __init__(self, rules: np.ndarray):
        keys = rules[:, 0] << 32 | rules[:, 1]
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = rules[:, 2].astype(np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Pairs repeat often, so deduplicating first is cheaper than searching for every one.
        keys, codes = factorize(left.astype(np.int64) << 32 | right)
        positions = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[positions] == keys, self._ranks[positions], _NO_MERGE
        ).take(codes)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Merge the concatenated symbols into tokens per word. Each round merges every word's lowest-ranked pair."""
        word_idx = np.arange(len(lengths))
        symbols = symbols.astype(np.int32)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        finished = [(word_idx[:0], lengths[:0], symbols[:0])]
        while len(word_idx):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_done = min_ranks == _NO_MERGE
            is_active = np.repeat(~is_done, lengths)
            finished.append((word_idx[is_done], lengths[is_done], symbols[~is_active]))

            pair_idx = np.flatnonzero(
                (ranks == np.repeat(min_ranks, lengths)) & is_active
            )
            # Pairs overlap in a run such as "aaaa", so merge only every other pair.
            run_start = np.maximum.accumulate(
                np.where(np.diff(pair_idx, prepend=-2) > 1, pair_idx, 0)
            )
            pair_idx = pair_idx[(pair_idx - run_start) & 1 == 0]
            symbols[pair_idx] = self._merged[ranks[pair_idx]]
            is_active[pair_idx + 1], ranks[pair_idx] = False, -1
            lengths = lengths - np.add.reduceat(ranks < 0, offsets[:-1], dtype=np.int64)
            word_idx = word_idx[~is_done]
            lengths = lengths[~is_done]
            symbols = symbols[is_active]
            ranks = ranks[is_active]

            merged_idx = np.flatnonzero(ranks < 0)
            changed_idx = np.concatenate([merged_idx - 1, merged_idx])
            ranks[changed_idx] = self._rank(
                symbols[changed_idx], symbols.take(changed_idx + 1, mode="wrap")
            )
        word_idx, lengths, symbols = map(np.concatenate, zip(*finished))
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), symbols).take(
            np.argsort(word_idx)
        )


class BytePairCodec:
    """BPE encoder and decoder that matches ``tokenizers`` for the same file, without adding special tokens.

    Supports byte-level BPE and lowercase BPE with an end-of-word suffix. Texts are first split into segments at
    boundaries that no token can span, and each distinct segment is encoded once. The library is only used to normalize
    and pre-tokenize the few segments that aren't plain words, so that its Unicode version applies.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        model = config["model"]
        alphabet = _byte_alphabet()
        vocab = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = MergeRules(
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64
            ).reshape(-1, 3)
        )
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + self._word_end] for char in alphabet], np.int32
        )
        self._to_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )

        in_special_token = byte_lookup_table("".join(self._special).encode())
        self._ends_word = (np.arange(256) < 0x80) & ~_ASCII_LETTER & ~in_special_token
        self._follows_space = _VISIBLE_START & ~byte_lookup_table(
            token.encode()[0] for token in self._special
        )
        self._joins_bytes = config["decoder"] is not None
        id_to_bytes = {
            token_id: self._spell(token)
            for token, token_id in (vocab | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        data, text_offsets = flatten_to_bytes(texts)
        content = data.tobytes()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:] = (data[:-1] == 0xC3) & _lookup_bytes(
            content, _LATIN_LETTER_END
        )[1:]
        is_boundary[1:] |= _lookup_bytes(content, _ASCII_LETTER)
        is_boundary[:-1] &= _lookup_bytes(content, self._ends_word)
        is_boundary[:-2] |= (data[:-1] == 0x20) & _lookup_bytes(
            content, self._follows_space
        )[1:]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._recall(segments.dictionary.cast(pa.string())).take(segments.indices)
        flat_ids = ids.values.to_numpy().view(np.uint32).astype(ID_TYPE, copy=False)
        return (
            flat_ids,
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token IDs into texts. If the file defines no decoder, join the vocabulary tokens with spaces."""
        tokens = pa.ListArray.from_arrays(offsets, self._tokens.take(ids))
        joined = pc.binary_join(tokens, pa.scalar(b"" if self._joins_bytes else b" "))
        return pa.array(
            [content.decode(errors="replace") for content in joined.to_pylist()],
            pa.string(),
        )

    def _spell(self, token: str) -> bytes:
        is_byte_level = self._joins_bytes and token not in self._special
        return (
            token.translate(self._to_bytes).encode("latin-1")
            if is_byte_level
            else token.encode()
        )

    def _forget(self) -> None:
        self._segments, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _recall(self, segments: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct segments, encoding only the cache misses."""
        if self._segments.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        segment_idx = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        cache_idx = np.full(len(segments), -1)
        cache_idx[segment_idx[segment_idx >= 0]] = np.flatnonzero(segment_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._segments) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_segments(segments.take(misses))]
        )
        self._segments = pa.concat_arrays([self._segments, segments.take(misses)])
        return self._ids.take(cache_idx)

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(segments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = segments.filter(is_plain)
        if self._word_end:
            plain_words = pc.utf8_lower(pc.ascii_ltrim_whitespace(plain_words))
        pretokenized = [
            self._split(segment) for segment in segments.filter(~is_plain).to_pylist()
        ]
        other_words = [word for words in pretokenized for word in words]
        # A special token passes through the merge rounds as a single-symbol word.
        other_bytes = pa.array(
            [b"?" if isinstance(word, int) else word for word in other_words],
            pa.binary(),
        )
        data, offsets = flatten_to_bytes(
            pa.concat_arrays([plain_words.cast(pa.binary()), other_bytes])
        )
        symbols = self._byte_ids[data]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._last_byte_ids[data[last_idx]]
        special_idx = [i for i, word in enumerate(other_words) if isinstance(word, int)]
        symbols[last_idx[len(plain_words) :][special_idx]] = [
            other_words[i] for i in special_idx
        ]

        tokens = self._rules.apply(symbols, np.diff(offsets))
        word_offsets = lengths_to_offsets(
            np.array(
                [1] * len(plain_words) + [len(words) for words in pretokenized],
                np.int64,
            )
        )
        segment_tokens = pa.ListArray.from_arrays(
            tokens.offsets.take(word_offsets), tokens.values
        )
        return segment_tokens.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )

    def _split(self, segment: str) -> list[bytes | int]:
        """Pre-tokenize a segment, returning words as bytes and special tokens as IDs."""
        words = []
        normalizer = self._splitter.normalizer
        pre_tokenizer = self._splitter.pre_tokenizer
        for part in self._special_pattern.split(segment):
            if part in self._special:
                words.append(self._special[part])
            else:
                pieces = pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(part) if normalizer else part
                )
                words += [
                    piece.translate(self._to_bytes).encode("latin-1")
                    for piece, _ in pieces
                ]
        return words


def _check_supported(config: dict) -> None:
    """Reject configs for which segmentation or the merge rounds could produce different IDs than ``tokenizers``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {"type": "ByteLevel"}
    *steps, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if model.get("end_of_word_suffix"):
        normalizers = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        patterns = [step.get("pattern") for step in steps]
        is_supported = normalizers == ["NFC", "Replace", "Lowercase"] and patterns == [
            {"Regex": _WORD_PATTERN}
        ]
    else:
        is_supported = (
            not steps and not config["normalizer"] and byte_level.get("use_regex")
        )
    unsupported_options = [byte_level.get("add_prefix_space")]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    component_types = (model.get("type"), byte_level.get("type"), decoder["type"])
    if (
        not is_supported
        or any(unsupported_options)
        or component_types != ("BPE", "ByteLevel", "ByteLevel")
    ):
        raise ValueError(
            "Only plain byte-level BPE and lower-case BPE with word ends are supported."
        )
