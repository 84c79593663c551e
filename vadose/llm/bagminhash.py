"""Vectorized word shingling and BagMinHash signatures (Ertl, 2018) for batches of texts.

Each unit of an element's weight is a level with its own Poisson process, whose points are assigned to random signature
components. Each component keeps its earliest point, so two bags match on it with a probability equal to their weighted
Jaccard similarity. Levels are not enumerated: a range of levels is sampled as one process at their combined rate, and
is split only while its next point is early enough to affect the result. The cost thus grows slowly with the weights.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vadose.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    factorize,
    hash_strings,
    mix64,
    lengths_to_offsets,
    expand_run_indices,
)

# The low bits of a point's hash select its component; the remaining bits determine the time to the next point.
_COMPONENT_BITS = 20
# When few processes remain, each draws several points per step, up to roughly this many in total.
_POINTS_PER_STEP = 16384


class Bags(NamedTuple):
    """Multisets as parallel arrays, with one entry for each distinct element of each bag."""

    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.bincount(self.bag, self.weight)


def shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Count the lowercased word shingles in each text. Short or empty texts are padded to a single shingle."""
    words = Words.of(texts)
    padded_lengths = np.maximum(words.counts, shingle_size)
    hashes = hash_strings(pc.utf8_lower(words.spellings))[words.spelling]
    hashes = np.insert(
        hashes, np.repeat(np.cumsum(words.counts), padded_lengths - words.counts), 0
    )
    rolling_hashes = np.zeros(len(hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + hashes[shift : shift + len(rolling_hashes)]
        )
    text_idx, position = expand_run_indices(padded_lengths - shingle_size + 1)
    shingles = mix64(
        rolling_hashes[lengths_to_offsets(padded_lengths)[text_idx] + position]
    )
    uniques, codes = factorize(shingles + text_idx.view(np.uint64))
    unique_idx = np.empty(len(uniques), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return Bags(text_idx[unique_idx], shingles[unique_idx], np.bincount(codes))


def weighted_jaccard(left: pa.Array, right: pa.Array, shingle_size: int) -> np.ndarray:
    """Return the weighted Jaccard similarity of each pair of texts: sum(min) / sum(max) of their shingle counts."""
    bags = shingle_bags(pa.concat_arrays([left, right]), shingle_size)
    side, pair_idx = np.divmod(bags.bag, len(left))
    uniques, codes = factorize(bags.element + pair_idx.view(np.uint64))
    weights = np.zeros((2, len(uniques)), np.int64)
    weights[side, codes] = bags.weight
    intersection = np.bincount(pair_idx, weights.min(axis=0)[codes]) / 2
    return intersection / (np.bincount(pair_idx, bags.weight) - intersection)


def signatures(bags: Bags, size: int) -> np.ndarray:
    """Return a signature of ``size`` components per bag. Bags must be numbered from 0, with positive integer weights."""
    # Nearly every bag has a point in each component by this time. The rest are retried with the limit doubled.
    time_limit = size * (np.log(size) + 2.5) / bags.sizes()
    min_times = np.full(len(time_limit) * size, np.inf)
    hashes = np.zeros(len(time_limit) * size, np.uint64)
    while len(bags.bag):
        for bag, time, point_hash in _generate_points(
            *_find_active_levels(bags, time_limit), time_limit
        ):
            component = (
                (point_hash & (1 << _COMPONENT_BITS) - 1) * size >> _COMPONENT_BITS
            ).view(np.int64)
            flat_idx = bag * size + component
            np.minimum.at(min_times, flat_idx, time)
            is_earliest = min_times[flat_idx] == time
            hashes[flat_idx[is_earliest]] = point_hash[is_earliest]
        is_incomplete = np.isinf(min_times).reshape(-1, size).any(axis=1)[bags.bag]
        bags, time_limit = (
            Bags(*(column[is_incomplete] for column in bags)),
            2 * time_limit,
        )
    return hashes.reshape(-1, size)


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Convert the high bits of each random number to an exponential sample with mean 1."""
    return -np.log(
        ((random_bits >> _COMPONENT_BITS).view(np.int64) + 0.5)
        * 2.0 ** (_COMPONENT_BITS - 64)
    )


def _find_active_levels(
    bags: Bags, time_limit: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bag, seed and first arrival time of each level within its element's weight and the time limit.

    The hierarchy starts from the ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on, so the common weight of 1 needs no
    splitting. Seeds depend only on the element and the split path, so a level has the same points in every bag.
    """
    entry, exponent = expand_run_indices(np.frexp(bags.weight - 1)[1] + 1)
    low = 1 << exponent >> 1
    width = np.maximum(low, 1)
    seed = mix64(bags.element[entry] + exponent.view(np.uint64) * GOLDEN_GAMMA)
    time = _sample_exponential(seed) / width
    active_levels = []
    while len(entry):
        is_active = (time <= time_limit[bags.bag[entry]]) & (low < bags.weight[entry])
        is_leaf = is_active & (width == 1)
        active_levels.append((bags.bag[entry[is_leaf]], seed[is_leaf], time[is_leaf]))
        ranges = np.flatnonzero(is_active & ~is_leaf)
        entry = entry[ranges]
        low = low[ranges]
        half_width = width[ranges] // 2
        seed = seed[ranges]
        time = time[ranges]
        # A random bit selects the half that inherits the point. Its sibling starts a new process from that time.
        selected_seed = mix64(seed + 1)
        sibling_seed = mix64(seed + 2)
        is_upper = (selected_seed & 1).view(np.int64)
        low = np.concatenate(
            [low + is_upper * half_width, low + (1 - is_upper) * half_width]
        )
        time = np.concatenate(
            [time, time + _sample_exponential(sibling_seed) / half_width]
        )
        entry = np.tile(entry, 2)
        width = np.tile(half_width, 2)
        seed = np.concatenate([selected_seed, sibling_seed])
    return tuple(map(np.concatenate, zip(*active_levels)))


def _generate_points(
    bag: np.ndarray, seed: np.ndarray, time: np.ndarray, time_limit: np.ndarray
) -> Iterator[tuple]:
    """Yield batches of (bag, arrival time, hash) for all points of the given levels up to the time limit."""
    while len(bag):
        steps = np.arange(
            1, 2 + min(_POINTS_PER_STEP // len(bag), 256), dtype=np.uint64
        )
        seeds = seed + steps[:, None] * GOLDEN_GAMMA
        hashes = mix64(seeds)
        times = np.cumsum(np.vstack([time, _sample_exponential(hashes)]), axis=0)
        in_range = times <= time_limit[bag]
        yield np.broadcast_to(bag, hashes.shape)[in_range[:-1]], times[:-1][
            in_range[:-1]
        ], hashes[in_range[:-1]]
        bag = bag[in_range[-1]]
        seed = seeds[-1][in_range[-1]]
        time = times[-1][in_range[-1]]
