"""Audit how term distributions differ between the sources of a corpus, per language.

A *term* is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A *group* is a (language, source)
pair. It gives each term in its language's vocabulary a smoothed share in parts per billion, so all arithmetic is exact.

The L1 distance between two groups sums over the vocabulary. Most terms are absent from both and take the groups'
*zero-count* shares. As in Gustavson's (1978) sparse matrix multiplication, each group scatters its terms through an
inverted index into a dense accumulator over its peers, correcting a baseline that assumes no terms in common.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    stack,
)

from vadose.llm.batches import (
    Words,
    to_binary_array,
    factorize,
    flatten_to_bytes,
    map_slices,
    lengths_to_offsets,
    expand_run_indices,
)
from vadose.operators.balancing import lookup_table
from vadose.operators.ranking import with_group_position
from vadose.storage import materialize

SHARE_SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
# Maps each byte to its normalized form within a term, or to a space if it is a delimiter.
_TERM_BYTE_MAP = np.array(
    [
        bytes([b]).lower()[0] if bytes([b]).isalpha() or b > 0x7F else 0x20
        for b in range(256)
    ],
    np.uint8,
)


class AuditConfig(NamedTuple):
    # Minimum document frequency for a term to be included in a language's vocabulary.
    min_documents: int = 30
    # Pseudocount for additive smoothing.
    smoothing: int = 5
    top_terms: int = 50
    # Tile size: groups in each of the two compared blocks, and approximate number of terms. Neither affects results.
    block_groups: int = 256
    block_terms: int = 2048


def audit_sources(docs: DataFrame, rules: AuditConfig = AuditConfig()) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, ranked by descending value, then item.

    In ``pair`` rows, the item is another source in the same language, and the value is the L1 distance between their
    term shares. In ``term`` rows, the items are the group's most overrepresented terms, and the value is the term's
    share in the group minus its share in the whole language.

    A null text, language or source is treated as empty. A group without terms has only zero-count shares, and all
    distances are 0 in a language with an empty vocabulary. Texts are not truncated, rows are not deduplicated, and no
    other column is read. Empty input produces no rows.
    """
    texts = docs.select(
        *(coalesce(name, lit("")).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    by_term = _term_counts(texts, ["lang"]).groupBy("lang", "term")
    term_totals = by_term.agg(
        F.sum("count").alias("lang_count"), F.sum("documents").alias("documents")
    )
    frequent_terms = term_totals.where(col("documents") >= rules.min_documents).drop(
        "documents"
    )
    vocab = lookup_table(
        frequent_terms.withColumn("term_id", monotonically_increasing_id())
    )
    lang_stats = vocab.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total")
    )

    # Most terms are rare. A second pass over the texts costs less than shuffling their counts for every source.
    partial_counts = _term_counts(texts, _GROUP_KEYS).join(vocab, ["lang", "term"])
    counts = materialize(
        partial_counts.groupBy("term_id", "source").agg(F.sum("count").alias("count"))
    ).join(vocab, "term_id")
    all_group_counts = counts.select(*_GROUP_KEYS, "count").union(
        texts.select(*_GROUP_KEYS, lit(0))
    )
    group_totals = all_group_counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("count").alias("total")
    )
    group_stats = group_totals.join(lookup_table(lang_stats), "lang", "left").fillna(0)
    groups = lookup_table(
        with_group_position(materialize(group_stats), ["lang"], ["source"])
    )

    postings = counts.join(groups, _GROUP_KEYS).withColumn(
        "share", _smoothed_share(col("count"), "total", rules)
    )
    excess_share = col("share") - _smoothed_share(
        col("lang_count"), "lang_total", rules
    )
    term_scores = postings.select(
        *_GROUP_KEYS, col("term").alias("item"), excess_share.alias("value")
    )
    top_terms = _rank_items(term_scores.where(col("value") > 0), "term").where(
        col("rank") <= rules.top_terms
    )
    return _rank_items(_pairwise_distances(postings, groups, rules), "pair").union(
        top_terms
    )


def _term_counts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute term frequency (``count``) and document frequency (``documents``) by keys and ``term`` for each slice."""

    def count_terms(batch: pa.RecordBatch) -> tuple:
        data, offsets = flatten_to_bytes(batch["text"])
        words = Words.of(
            to_binary_array(_TERM_BYTE_MAP.take(data), offsets).view(pa.string())
        )
        group_codes = 0
        for key in keys:
            _, group_codes = factorize(
                group_codes * len(batch)
                + batch[key].dictionary_encode().indices.to_numpy()
            )
        text_terms, text_term_codes = factorize(words.text << 32 | words.spelling)
        text_idx = text_terms >> 32
        term_idx = text_terms & 0xFFFFFFFF
        group_terms, row_idx = factorize(group_codes[text_idx] << 32 | term_idx)
        unique_idx = np.empty(len(group_terms), np.int64)
        unique_idx[row_idx] = np.arange(len(row_idx))
        key_arrays = (batch[key].take(text_idx[unique_idx]) for key in keys)
        return (
            *key_arrays,
            words.spellings.take(term_idx[unique_idx]),
            np.bincount(row_idx[text_term_codes]),
            np.bincount(row_idx),
        )

    schema = f"{' string, '.join(keys)} string, term string, count long, documents long"
    # Sorting puts texts with the same keys in the same slice, so partial aggregation emits far fewer rows.
    return map_slices(
        texts.select(*keys, "text").sortWithinPartitions(*keys), count_terms, schema
    )


def _smoothed_share(count: Column, total_col: str, rules: AuditConfig) -> Column:
    """Return the smoothed share of a count. Decimals keep it exact when the product would overflow 64 bits."""
    smoothed_total = greatest(col(total_col) + rules.smoothing * col("terms"), lit(1))
    return 1 + call_function(
        "div",
        (count + rules.smoothing).cast("decimal(20)") * SHARE_SCALE,
        smoothed_total,
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _pairwise_distances(
    postings: DataFrame, groups: DataFrame, rules: AuditConfig
) -> DataFrame:
    """Compute pairwise L1 distances between the groups of each language, summed over tiles of bounded size.

    A tile covers two blocks of groups and one block of terms. In addition to their postings, it receives one row per
    group with a null term, which holds the zero-count share.
    """

    def process_tile(tile_key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
        return _compute_tile_distances(
            entries, rules.block_groups, *(value.as_py() for value in tile_key)
        )

    num_term_blocks = greatest(ceil(col("terms") / rules.block_terms), lit(1))
    num_group_blocks = ceil(col("group_size") / rules.block_groups)
    own_block = floor(col("position") / rules.block_groups)
    other_block = col("other_block")
    group_cols = ("lang", "position", "group_size")
    term_shares = postings.select(
        *group_cols,
        "term_id",
        "share",
        pmod(F.hash("term_id"), num_term_blocks).alias("term_block"),
    )
    zero_shares = groups.select(
        *group_cols,
        "source",
        "terms",
        _smoothed_share(lit(0), "total", rules).alias("share"),
        explode(sequence(lit(0), num_term_blocks - 1)).alias("term_block"),
    )
    upper_triangle = (
        term_shares.unionByName(zero_shares, allowMissingColumns=True)
        .withColumn("other_block", explode(sequence(lit(0), num_group_blocks - 1)))
        .withColumns(
            {
                "row_block": least(own_block, other_block),
                "peer_block": greatest(own_block, other_block),
            }
        )
        .drop("group_size", "other_block")
        .groupBy("lang", "row_block", "peer_block", "term_block")
        .applyInArrow(process_tile, "lang string, one string, other string, value long")
        .groupBy("lang", "one", "other")
        .agg(F.sum("value").alias("value"))
    )
    symmetric_pairs = stack(lit(2), "one", "other", "other", "one").alias(
        "source", "item"
    )
    return upper_triangle.select("lang", symmetric_pairs, "value")


class _Block(NamedTuple):
    """A block of groups, with their postings stored contiguously by group."""

    sources: pa.Array
    zeros: np.ndarray
    starts: np.ndarray
    group: np.ndarray
    term: np.ndarray
    share: np.ndarray

    @classmethod
    def of(
        cls, entries: pa.Table, term: np.ndarray, block_idx: int, block_size: int
    ) -> "_Block":
        group = entries["position"].to_numpy() - block_idx * block_size
        share = entries["share"].to_numpy()
        row_idx = np.flatnonzero((group >= 0) & (group < block_size))
        row_idx = row_idx[np.lexsort((share[row_idx], group[row_idx]))]
        header_idx = row_idx[term[row_idx] < 0]
        posting_idx = row_idx[term[row_idx] >= 0]
        offsets = lengths_to_offsets(
            np.bincount(group[posting_idx], minlength=len(header_idx))
        )
        return cls(
            entries["source"].take(header_idx),
            share[header_idx],
            offsets,
            group[posting_idx],
            term[posting_idx],
            share[posting_idx],
        )

    def postings_of(self, group: int) -> slice:
        return slice(self.starts[group], self.starts[group + 1])

    def against(self, zero_shares: np.ndarray) -> np.ndarray:
        """Return the distance each group's terms add against peers with these zero-count shares and no terms."""
        deltas = -np.diff(self.starts)[:, None] * abs(self.zeros[:, None] - zero_shares)
        for group in range(len(self.zeros)):
            sorted_shares = self.share[self.postings_of(group)]
            num_below = np.searchsorted(sorted_shares, zero_shares)
            prefix_sums = lengths_to_offsets(sorted_shares)
            deltas[group] += (
                prefix_sums[-1]
                - 2 * prefix_sums[num_below]
                + zero_shares * (2 * num_below - len(sorted_shares))
            )
        return deltas


def _compute_tile_distances(
    entries: pa.Table,
    block_groups: int,
    lang: str,
    row_block: int,
    peer_block: int,
    term_block: int,
) -> pa.Table:
    """Compute a tile's partial distances between each group in ``row_block`` and each later group in ``peer_block``."""
    term = (
        entries["term_id"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    rows, peers = (
        _Block.of(entries, term, block_idx, block_groups)
        for block_idx in (row_block, peer_block)
    )
    zero_share_diffs = abs(rows.zeros[:, None] - peers.zeros)
    distances = rows.against(peers.zeros) + peers.against(rows.zeros).T
    if term_block == 0:
        distances += entries["terms"].drop_null()[0].as_py() * zero_share_diffs

    term_order = np.argsort(peers.term)
    peers_per_term = np.bincount(peers.term, minlength=term.max() + 1)
    term_offsets = lengths_to_offsets(peers_per_term)
    for group, accumulator in enumerate(distances):
        group_slice = rows.postings_of(group)
        posting_idx, position = expand_run_indices(
            peers_per_term[rows.term[group_slice]]
        )
        match_idx = term_order[
            term_offsets[rows.term[group_slice]][posting_idx] + position
        ]
        p = rows.share[group_slice][posting_idx]
        q = peers.share[match_idx]
        peer = peers.group[match_idx]
        # The baseline counted each common term twice, each time as if it were absent from the other group.
        baseline = (
            abs(p - peers.zeros[peer])
            + abs(rows.zeros[group] - q)
            - zero_share_diffs[group, peer]
        )
        np.add.at(accumulator, peer, abs(p - q) - baseline)

    row_idx, peer_idx = np.triu_indices(
        len(rows.zeros),
        1 if row_block == peer_block else -block_groups,
        len(peers.zeros),
    )
    columns = [
        pa.repeat(lang, len(row_idx)),
        rows.sources.take(row_idx),
        peers.sources.take(peer_idx),
        distances[row_idx, peer_idx],
    ]
    return pa.table(columns, ["lang", "one", "other", "value"])
