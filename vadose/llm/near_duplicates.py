"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Locality-sensitive hashing (LSH) on bands of BagMinHash signatures puts similar texts in the same buckets, and candidate
pairs are verified against the full texts. Clusters are the connected components of the verified pairs. Three steps keep
the number of candidate pairs small:

1. Exact duplicates are collapsed into one node, identified by the 64-bit hash of their text.
2. Each text is compared with the centre of each of its buckets, which resolves a group of near-duplicates in one pass.
3. In buckets that still span several clusters, prefix filtering pairs texts only if they share one of their rarest
   shingles and have enough shingles left to reach the threshold. This filter is exact, and excludes texts that only
   share a frequently quoted passage.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    nullif,
    struct,
)

from vadose.llm.bagminhash import shingle_bags, signatures, weighted_jaccard
from vadose.llm.batches import map_slices
from vadose.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    NULL_ID_ORDER,
    key_columns,
    select_keyed_texts,
    unique_column_name,
    join_results,
)
from vadose.operators.balancing import (
    large_table,
    lookup_table,
    explode_salts,
    salt,
    collect_salts,
    with_group_aggregates,
)
from vadose.operators.components import connected_components
from vadose.storage import materialize


class SimilarityRules(NamedTuple):
    threshold: float = 0.8
    shingle_words: int = 5
    # With 32 bands of 6 components, the LSH false negative rate at a similarity of 0.8 is about 1 in 17,000.
    bands: int = 32
    band_size: int = 6


def near_duplicate_classes(
    docs: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Add ``class_id`` (the lowest id in the document's cluster), ``class_size`` (its row count) and ``is_duplicate``.

    Two texts are linked if the weighted Jaccard similarity of their shingles reaches the threshold, ignoring case and
    whitespace type. A text shorter than one shingle matches only texts with the same words, so null, empty and blank
    texts form one cluster. Every document in a cluster except the first is marked as a duplicate. Ties on id are broken
    by text hash, and rows with the same id and text as the first document are not marked.
    """
    doc_key = key_columns()

    def build_output_columns(result: Column) -> dict[str, Column]:
        canonical_key = result["first"]
        return {
            "class_id": nullif(canonical_key["doc_order"], lit(NULL_ID_ORDER)),
            "class_size": result["class_size"],
            "is_duplicate": (canonical_key["doc_order"] != doc_key["doc_order"])
            | (canonical_key["text_hash"] != result["text_hash"]),
        }

    join_keys = {"text_hash": doc_key["text_hash"], "salt": salt(doc_key["doc_order"])}
    return join_results(
        docs,
        explode_salts(_cluster_texts(docs, rules)),
        build_output_columns,
        join_keys,
    )


def drop_near_duplicates(
    docs: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Keep exactly one row, the first document, per ``near_duplicate_classes`` cluster. The schema is unchanged."""
    canonical_keys = (
        _cluster_texts(docs, rules)
        .where(col("first.text_hash") == col("text_hash"))
        .select("first.*")
    )
    join_keys = [unique_column_name(docs, name) for name in DOC_KEY]
    keyed_docs = docs.withColumns(dict(zip(join_keys, key_columns().values())))
    # The join and the deduplication use the same keys, so they share one shuffle.
    return (
        keyed_docs.join(
            large_table(canonical_keys.toDF(*join_keys)), join_keys, "left_semi"
        )
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )


def _cluster_texts(docs: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Return each ``text_hash`` with the ``salts`` of its rows and its cluster's ``first`` key and ``class_size``."""
    doc_buckets = map_slices(
        select_keyed_texts(docs),
        partial(_compute_signatures, rules=rules),
        f"{DOC_KEY_SCHEMA}, buckets array<long>",
    )
    distinct_texts = materialize(
        doc_buckets.withColumn("salt", salt("doc_order"))
        .groupBy("text_hash")
        .agg(
            F.min("doc_order").alias("doc_order"),
            first("buckets").alias("buckets"),
            count("*").alias("rows"),
            collect_salts(),
        )
    )
    bucket_members = _shared_buckets(distinct_texts)
    candidate_keys = lookup_table(
        bucket_members.select("doc_order", col("node").alias("text_hash")).distinct()
    )
    texts = (
        select_keyed_texts(docs)
        .join(candidate_keys, list(DOC_KEY), "left_semi")
        .select(col("text_hash").alias("node"), "text")
    )
    texts = materialize(texts.dropDuplicates(["node"]))

    non_centre_nodes = bucket_members.where(col("node") != col("centre"))
    roots = connected_components(
        _verified(
            non_centre_nodes.select("node", col("centre").alias("other")), texts, rules
        )
    )
    unresolved = _unresolved_nodes(non_centre_nodes, roots)
    if not unresolved.isEmpty():
        pairs = _candidate_pairs(texts.join(large_table(unresolved), "node"), rules)
        roots = connected_components(roots.union(_verified(pairs, texts, rules)))

    nodes = distinct_texts.select(
        col("text_hash").alias("node"), *DOC_KEY, "rows", "salts"
    )
    aggregates = F.min(struct(*DOC_KEY)).alias("first"), F.sum("rows").alias(
        "class_size"
    )
    clusters = with_group_aggregates(
        _with_roots(nodes, roots), ["root"], ["node"], *aggregates
    )
    return clusters.select("text_hash", "salts", "first", "class_size")


def _compute_signatures(batch: pa.RecordBatch, rules: SimilarityRules) -> tuple:
    minhashes = signatures(
        shingle_bags(batch["text"], rules.shingle_words), rules.bands * rules.band_size
    )
    # Signature components are random and position-specific, so their sum is a good hash of a band.
    buckets = minhashes.reshape(-1, rules.band_size).sum(axis=1).view(np.int64)
    buckets_by_text = pa.ListArray.from_arrays(
        np.arange(0, len(buckets) + 1, rules.bands), buckets
    )
    return *(batch[name] for name in DOC_KEY), buckets_by_text


def _shared_buckets(distinct_texts: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with its ``centre``: the node whose bucket sizes sum highest."""
    entries = distinct_texts.select(
        col("text_hash").alias("node"), "doc_order", explode("buckets").alias("bucket")
    )
    shared_entries = with_group_aggregates(
        entries, ["bucket"], ["node"], count("*").alias("size"), having=col("size") > 1
    )
    scored_entries = materialize(
        shared_entries.withColumn(
            "company", F.sum("size").over(Window.partitionBy("node"))
        )
    )
    centre = F.max(struct("company", "node"))["node"].alias("centre")
    return materialize(
        with_group_aggregates(scored_entries, ["bucket"], ["node"], centre).drop(
            "size", "company"
        )
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(large_table(roots), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _verified(pairs: DataFrame, texts: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose texts meet the similarity threshold."""

    def filter_similar_pairs(batch: pa.RecordBatch) -> list[pa.Array]:
        similarity = weighted_jaccard(
            batch["text"], batch["other_text"], rules.shingle_words
        )
        return (
            batch.select(["node", "other"])
            .filter(similarity >= rules.threshold)
            .columns
        )

    # Join on the skewed key, ``other``, last. The rows then include a text, so AQE sees their real size.
    pairs_with_text = pairs.distinct().join(large_table(texts), "node")
    text_pairs = pairs_with_text.join(
        large_table(texts.toDF("other", "other_text")), "other"
    )
    return map_slices(text_pairs, filter_similar_pairs, "node long, other long")


def _unresolved_nodes(non_centre_nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root`` from buckets whose non-centre nodes span multiple clusters."""
    nodes_with_roots = _with_roots(non_centre_nodes.select("bucket", "node"), roots)
    spans_clusters = F.min("root") < F.max("root")
    unresolved = with_group_aggregates(
        nodes_with_roots,
        ["bucket"],
        ["node"],
        spans_clusters.alias("is_mixed"),
        having=col("is_mixed"),
    )
    return materialize(unresolved.select("node", "root").distinct())


def _prefix_shingles(texts: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Return each text's prefix: the shingles that could be the rarest one it shares with a similar text.

    ``rest`` is the total weight of the shingle and all more frequent ones, and ``size`` is the weight of the whole bag.
    """

    def explode_shingles(batch: pa.RecordBatch) -> tuple:
        bags = shingle_bags(batch["text"], rules.shingle_words)
        node_cols = (batch[name].take(bags.bag) for name in ("node", "root"))
        return (
            *node_cols,
            bags.sizes().astype(np.int64)[bags.bag],
            bags.element.view(np.int64),
            bags.weight,
        )

    shingles = map_slices(
        texts,
        explode_shingles,
        "node long, root long, size long, shingle long, weight long",
    )
    shared_shingles = with_group_aggregates(
        shingles,
        ["shingle"],
        ["node"],
        count("*").alias("texts"),
        having=col("texts") > 1,
    )
    suffix_weight = (
        F.sum("weight")
        .over(Window.partitionBy("node").orderBy(desc("texts"), "shingle"))
        .alias("rest")
    )
    ranked_shingles = shared_shingles.select(
        "node", "root", "size", "shingle", suffix_weight
    )
    return ranked_shingles.where(col("rest") / col("size") >= rules.threshold)


def _candidate_pairs(texts: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Find cross-cluster pairs that could reach the threshold, using prefix filtering (Xiao et al., 2008).

    Two texts overlap by at most the smaller ``rest`` at their rarest common shingle, so no similar pair is missed.
    """

    def can_reach_threshold(other_suffix_weight: Column, other_size: Column) -> Column:
        max_overlap = least("rest", other_suffix_weight)
        return max_overlap / (col("size") + other_size - max_overlap) >= rules.threshold

    prefixes = materialize(
        _prefix_shingles(texts, rules).withColumn("salt", salt("node"))
    )
    cluster_stats = prefixes.groupBy("shingle", "root").agg(
        count("*").alias("nodes"), F.min("size").alias("smallest"), collect_salts()
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        F.max(struct("nodes", "root"))["root"].alias("main_root"),
        F.min("smallest").alias("smallest"),
        bit_or("salts").alias("salts"),
        count("*").alias("classes"),
    )
    # Only texts outside a shingle's largest cluster probe for matches. They are replicated across the shingle's salts.
    probes = prefixes.drop("salt").join(
        lookup_table(shingle_stats.where(col("classes") > 1)), "shingle"
    )
    probes = probes.where(col("root") != col("main_root"))
    probes = probes.where(
        can_reach_threshold(col("rest"), greatest("smallest", "rest"))
    )
    candidates = prefixes.select(
        "shingle", "salt", struct("node", "root", "size", "rest").alias("partner")
    )
    candidate = col("partner")
    is_canonical_pair = (candidate["root"] == col("main_root")) | (
        candidate["root"] < col("root")
    )
    return (
        explode_salts(probes)
        .join(large_table(candidates), ["shingle", "salt"])
        .where(
            is_canonical_pair
            & can_reach_threshold(candidate["rest"], candidate["size"])
        )
        .select("node", candidate["node"].alias("other"))
    )
