"""Tests that signatures estimate weighted Jaccard similarity and that clusters match a brute-force comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_passed_through,
    documents,
    replace_words,
    generate_text,
    collect_sorted_rows,
    with_colliding_columns,
)
from vadose.llm import near_duplicates
from vadose.llm.bagminhash import Bags, signatures, weighted_jaccard
from vadose.llm.batches import mix64


def bag(text: str, width: int = 5) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


def brute_force_clusters(texts: list[str]) -> list[int]:
    bags, cluster_ids = list(map(bag, texts)), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and similarity(bags[a], bags[b]) >= 0.8:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def signatures_from_weights(weights: list[list[int]], size: int) -> np.ndarray:
    bag_ids, elements = np.nonzero(weights)
    return signatures(
        Bags(
            bag_ids,
            mix64(elements.astype(np.uint64) + 1),
            np.array(weights)[bag_ids, elements],
        ),
        size,
    )


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1], [2]),
        ([3, 7, 0, 1], [5, 6, 2, 1]),
        ([10**9, 5], [7 * 10**8, 0]),
        ([4, 0], [0, 4]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(a, b):
    signature_a, signature_b = signatures_from_weights([a, b], 8192)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.02
    )


def test_signature_is_independent_of_other_bags_in_batch():
    weights = np.random.default_rng(0).integers(1, 9, (200, 100)).tolist()
    batched = signatures_from_weights(weights, 64)
    assert all(
        (signatures_from_weights([row], 64)[0] == signature).all()
        for row, signature in zip(weights[:30], batched)
    )


@given(
    st.lists(
        st.tuples(st.text("aAb \n", max_size=30), st.text("ab ", max_size=30)),
        min_size=1,
    ),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_weighted_jaccard_matches_reference(pairs, width):
    expected = [similarity(bag(a, width), bag(b, width)) for a, b in pairs]
    assert weighted_jaccard(*map(pa.array, zip(*pairs)), width).tolist() == expected


def test_clusters_match_brute_force_with_fewer_comparisons(
    spark, like_a_cluster, monkeypatch
):
    rng = random.Random(5)
    base_text = generate_text(1, 150)
    window_source = generate_text(2, 200)
    shared_prefix = generate_text(3, 100)
    texts = [
        replace_words(base_text, *rng.sample(range(150), rng.randint(1, 6)))
        for _ in range(120)
    ]
    texts += [
        " ".join(window_source.split()[start : start + 100])
        for start in range(0, 100, 9)
    ]
    texts += [
        f"{shared_prefix} {generate_text(100 + i, 6 + i // 2)}" for i in range(100)
    ]
    texts += [f"{generate_text(4, 20)} " * repeats for repeats in (3, 9, 10)] + [
        generate_text(seed, 80) for seed in range(10, 30)
    ]
    texts += [texts[0]] * 30 + [texts[-1].upper()]
    rng.shuffle(texts)

    pair_counts = []
    original_verified = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    rows = collect_sorted_rows(
        near_duplicates.near_duplicate_classes(documents(spark, texts))
    )
    expected = brute_force_clusters(texts)
    assert [
        (row["class_id"], row["class_size"], row["is_duplicate"]) for row in rows
    ] == [
        (cluster_id, expected.count(cluster_id), cluster_id != doc_id)
        for doc_id, cluster_id in enumerate(expected)
    ]
    # The two large groups of texts near the similarity threshold account for 12,000 pairs on their own.
    assert len(pair_counts) == 2 and sum(pair_counts) < 12_000 / 3


def test_edge_case_rows(spark):
    extra_rows = [
        (None, replace_words(generate_text(905, 200_000), 7)),
        (950, "two words"),
    ]
    docs = with_colliding_columns(documents(spark, [*EDGE_CASE_ROWS, *extra_rows]))
    rows = collect_sorted_rows(near_duplicates.near_duplicate_classes(docs))
    assert Counter(
        (row["doc_id"], row["class_id"], row["class_size"], row["is_duplicate"])
        for row in rows
    ) == {
        (-7, -7, 4, False): 1,
        (900, -7, 4, True): 1,
        (901, -7, 4, True): 1,
        (None, -7, 4, True): 1,
        (902, 902, 2, False): 2,
        (903, 903, 1, False): 2,
        (905, 905, 2, False): 1,
        (None, 905, 2, True): 1,
        (950, 950, 1, False): 1,
        (None, None, 1, False): 1,
    }
    deduplicated = collect_sorted_rows(near_duplicates.drop_near_duplicates(docs))
    assert [row["doc_id"] for row in deduplicated] == [
        -7,
        902,
        903,
        903,
        905,
        950,
        None,
    ]
    assert list(deduplicated[0]) == docs.columns
    assert_columns_passed_through(rows + deduplicated)
    assert near_duplicates.near_duplicate_classes(documents(spark, [])).isEmpty()
