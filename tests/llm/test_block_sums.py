"""Tests that each block receives the global sums for its keys and that exactly one block owns each sum."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from vadose.llm.batches import mix64
from vadose.llm.block_sums import (
    from_varints,
    map_blocks,
    read_sums,
    to_varints,
    with_global_sums,
)


@given(
    st.lists(st.integers(0, 2**63 - 1) | st.sampled_from([0, 127, 128, 16_383, 16_384]))
)
def test_varints_round_trip(numbers):
    data, offsets = to_varints(np.array(numbers, np.int64))
    assert from_varints(data).tolist() == numbers
    assert np.diff(offsets).tolist() == [
        max(-(-number.bit_length() // 7), 1) for number in numbers
    ]


@pytest.mark.parametrize("buckets", [1, 1000])
def test_global_sums_match_reference(spark, like_a_cluster, buckets):
    def make_block_data(block_id: int) -> tuple[np.ndarray, np.ndarray]:
        keys = np.arange(0, 60, block_id + 1)
        return keys, np.column_stack(
            [keys * block_id % 3, np.full(len(keys), 2**40 + block_id)]
        )

    def compute_partial_sums(block):
        keys, values = make_block_data(block["block"][0].as_py())
        return mix64(keys.astype(np.uint64)), values

    def flatten_sums(block):
        keys = make_block_data(block["block"][0].as_py())[0]
        sums = read_sums(block, "sums", compute_partial_sums(block)[0])
        return (
            np.repeat(keys, 2),
            np.tile([0, 1], len(keys)),
            sums.totals.ravel(),
            sums.owned().ravel(),
        )

    expected = Counter()
    for keys, values in map(make_block_data, range(9)):
        for (key_index, column), value in np.ndenumerate(values):
            expected[keys[key_index], column] += value
    sums_df = with_global_sums(
        spark.range(9).toDF("block"), "sums", compute_partial_sums, buckets
    )
    rows = map_blocks(
        sums_df, flatten_sums, "name long, column long, total long, owned long"
    ).collect()
    assert len(rows) == sum(make_block_data(block_id)[1].size for block_id in range(9))
    assert all(row.total == expected[row.name, row.column] for row in rows)
    assert sorted(
        ((row.name, row.column), row.owned) for row in rows if row.owned
    ) == sorted((+expected).items())
