"""Tests that shards are contiguous, never split a group and match the optimal max size from dynamic programming."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_passed_through,
    documents,
    collect_sorted_rows,
    with_colliding_columns,
)
from tests.support import create_df, sorted_tuples
from vadose.llm import sharding
from vadose.llm.queries import shard_manifest


def reference_min_capacity(sizes: list[int], num_shards: int) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], end - prefix_sums[: i + 1]).min()
                for i, end in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def random_sizes(seed: int, count: int) -> list[int]:
    rng = random.Random(seed)
    return [1 + int(rng.lognormvariate(6, 1.5)) for _ in range(count)]


@pytest.mark.parametrize(
    ("sizes", "shards"),
    [
        pytest.param(random_sizes(1, 1500), 5, id="many"),
        pytest.param(
            [*random_sizes(2, 300), 10**13, *random_sizes(3, 200)], 6, id="one huge"
        ),
        pytest.param([1] * 100, 16, id="ties"),
        pytest.param([5, 1, 9], 16, id="few"),
        pytest.param([5, 1, 9], 1, id="one shard"),
    ],
)
def test_boundaries_are_optimal_and_use_every_shard(spark, monkeypatch, sizes, shards):
    # Narrow the search window so that most candidate boundaries are never examined, as in a large corpus.
    monkeypatch.setattr(sharding, "_NEIGHBOURS", 1)
    monkeypatch.setattr(sharding, "_ZOOM_BITS", 5)
    end_offsets = np.cumsum(sizes).tolist()
    boundaries = sharding.minimax_cuts(
        create_df(spark, "end long", [(end,) for end in end_offsets]), shards
    )
    assert set(boundaries) <= set(end_offsets) and boundaries[-1] == end_offsets[-1]
    assert len(set(boundaries)) == len(boundaries) == min(shards, len(sizes))
    assert np.diff([0, *boundaries]).max() == reference_min_capacity(sizes, shards)


def test_rows_are_assigned_in_group_order(spark, like_a_cluster):
    sizes = random_sizes(4, 300)
    rows = [
        (n, None if n < 5 else 20 if n % 3 == 0 else n % 41, size)
        for n, size in enumerate(sizes)
    ]
    pages = create_df(spark, "doc_id long, host long, size long", rows)
    sharded = sharding.assign_shards(pages, 4, col("host"), col("size"))
    sorted_rows = sorted_tuples(
        sharded.select("host", "doc_id", "size", "shard", "slot")
    )
    row_counts = Counter()
    shard_sizes = Counter()
    host_sizes = Counter()
    for host, _, size, shard, slot in sorted_rows:
        assert slot == row_counts[shard] and shard >= max(row_counts, default=0)
        row_counts[shard] += 1
        shard_sizes[shard] += size
        host_sizes[host] += size
    assert len({(host, shard) for host, _, _, shard, _ in sorted_rows}) == len(
        host_sizes
    )
    assert max(shard_sizes.values()) == reference_min_capacity(
        list(host_sizes.values()), 4
    )


def test_edge_case_rows_get_unique_slots(spark):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "shard", lit("replaced")
    )
    rows = collect_sorted_rows(sharding.assign_shards(docs, 3))
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(EDGE_CASE_ROWS)
    assert {row["shard"] for row in rows} == {0, 1, 2}
    assert len({row["shard"] for row in rows if not row["text"]}) == 1
    assert_columns_passed_through(rows)
    assert sharding.assign_shards(documents(spark, []), 3).isEmpty()


def test_manifest_covers_all_documents(spark, tables_folder):
    doc_rows = pq.read_table(f"{tables_folder}/documents.parquet").to_pylist()
    contents = {row["doc_id"]: (row["text"] or "").encode() for row in doc_rows}
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for row in shard_manifest(spark, tables_folder).collect():
        content = contents.pop(row.doc_id)
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        shards_by_text[content].add(row.shard)
        shard_sizes[row.shard] += row.size
    assert not contents and all(len(shards) == 1 for shards in shards_by_text.values())
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) < 1.1 * shard_sizes.total() / 16
    )
