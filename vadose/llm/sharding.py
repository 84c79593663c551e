"""Partition an ordered corpus into contiguous shards, minimising the size of the largest shard.

Group boundaries are the cumulative byte totals of the sorted groups. A binary search finds the smallest capacity for
which greedy packing covers the whole corpus. The boundaries are not collected to the driver: the search uses a coarse
summary of them, which is refined only around the cut points until every cut is an actual boundary.
"""

from bisect import bisect_left, bisect_right
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from vadose.llm.documents import text_or_empty
from vadose.operators.balancing import lookup_table
from vadose.operators.ranking import with_group_position
from vadose.storage import materialize

# Each round splits the 16 intervals on either side of each cut into at most 2^8 each, regardless of corpus size.
_NEIGHBOURS = 16
_ZOOM_BITS = 8


def text_group_key() -> Column:
    """Return the default group key: a hash of the text, which also gives a deterministic pseudo-random order."""
    return unhex(sha2(text_or_empty(), 256))


def stored_size() -> Column:
    """Return the default row size: the UTF-8 byte length of the text plus one byte for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard, ordered by ``group`` and ``doc_id``.

    Rows with the same ``group``, including null, share a shard, and shards follow the order of the groups. ``size`` is
    an integer, and is treated as 1 if null or below 1. Null and empty texts form one group, and duplicate rows each get
    their own slot. Shards are empty only if there are fewer groups than shards. All columns go through the sort, so
    pass ``group`` and ``size`` instead of the text if only a manifest is needed.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    group = text_group_key() if group is None else group
    size = stored_size() if size is None else size
    rows = materialize(
        docs.select(
            struct("*").dropFields("shard", "slot").alias("row"),
            group.alias("group"),
            greatest(size.cast("long"), lit(1)).alias("size"),
            "doc_id",
        )
    )
    boundaries = _group_boundaries(rows)
    cuts = minimax_cuts(boundaries.select("end"), num_shards)
    start_positions = sorted(
        [
            0,
            *(
                row.rows
                for row in boundaries.where(col("end").isin(cuts[:-1])).collect()
            ),
        ]
    )

    shard_starts = lit(start_positions).cast("array<long>")
    position = col("position")
    shard = F.size(F.filter(shard_starts, lambda start: start <= position)) - 1
    ranked_df = with_group_position(
        rows.withColumn("corpus", lit(0)), ["corpus"], ["group", "doc_id"]
    )
    return ranked_df.select(
        "row.*", shard.alias("shard"), (position - shard_starts[shard]).alias("slot")
    )


def _group_boundaries(rows: DataFrame) -> DataFrame:
    """Compute cumulative bytes (``end``) and ``rows`` at the end of each group, using range partitions."""
    groups = rows.groupBy("group").agg(
        F.sum("size").alias("end"), count("*").alias("rows")
    )
    partitioned_df = materialize(
        groups.repartitionByRange("group").withColumn("range", spark_partition_id())
    )
    sum_columns = ("end", "rows")
    partition_offsets = (
        partitioned_df.groupBy("range")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(
            "range",
            *(
                (F.sum(name).over(Window.orderBy("range")) - col(name)).alias(
                    f"{name}_before"
                )
                for name in sum_columns
            ),
        )
    )
    window = Window.partitionBy("range").orderBy("group")
    running_totals = (
        (F.sum(name).over(window) + col(f"{name}_before")).alias(name)
        for name in sum_columns
    )
    return materialize(
        partitioned_df.join(lookup_table(partition_offsets), "range").select(
            *running_totals
        )
    )


def minimax_cuts(boundaries: DataFrame, num_shards: int) -> list[int]:
    """Return each shard's end offset, chosen from the distinct, positive running totals in the ``end`` column."""
    total = boundaries.agg(F.max("end")).first()[0]
    if total is None:
        return []
    summary = _BoundarySummary(boundaries, total)
    while True:
        # The summary allows a superset of the valid cuts, so this capacity is a lower bound, met once all are valid.
        capacity = bisect_left(
            range(total),
            True,
            key=lambda size: summary.greedy_cuts(size, num_shards)[-1] == total,
        )
        cuts = summary.use_spare_shards(
            summary.greedy_cuts(capacity, num_shards), num_shards
        )
        if all(map(summary.is_boundary, cuts)):
            return cuts
        summary.refine_around(cuts)


class _BoundarySummary:
    """Sorted intervals (first, last, shift), each covering boundaries that are equal when shifted right by ``shift``.

    Both endpoints of an interval are actual boundaries. Until it is refined, every offset inside is treated as one too.
    """

    def __init__(self, boundaries: DataFrame, total: int):
        self._boundaries, self._total = boundaries, total
        self._stretches = [(0, 0, 0), *self._zoom([(total, total, total.bit_length())])]

    def greedy_cuts(self, capacity: int, num_shards: int) -> list[int]:
        cuts = [self._at_or_before(capacity)]
        while len(cuts) < num_shards and cuts[-1] < self._total:
            cuts.append(self._at_or_before(cuts[-1] + capacity))
        return cuts

    def use_spare_shards(self, cuts: list[int], num_shards: int) -> list[int]:
        """Split the largest shards to fill unused ones, which occur when a very large group inflates the capacity."""
        while len(cuts) < num_shards:
            candidates = [
                (end - start, self._halve(start, end))
                for start, end in pairwise([0, *cuts])
            ]
            _, cut = max(
                (candidate for candidate in candidates if candidate[1]),
                default=(0, None),
            )
            if cut is None:
                break
            cuts = sorted([*cuts, cut])
        return cuts

    def is_boundary(self, place: int) -> bool:
        return place in self._stretches[self._index(place)][:2]

    def refine_around(self, cuts: list[int]) -> None:
        nearby = (
            self._stretches[max(index - _NEIGHBOURS, 0) : index + _NEIGHBOURS]
            for index in map(self._index, cuts)
        )
        coarse = {
            interval
            for intervals in nearby
            for interval in intervals
            if interval[0] < interval[1]
        }
        self._stretches = sorted({*self._stretches, *self._zoom(list(coarse))} - coarse)

    def _index(self, place: int) -> int:
        return (
            bisect_right(self._stretches, place, key=lambda interval: interval[0]) - 1
        )

    def _at_or_before(self, place: int) -> int:
        return min(place, self._stretches[self._index(place)][1])

    def _halve(self, start: int, end: int) -> int | None:
        """Return the last boundary in a shard's first half, else the first in its second half, else None."""
        midpoint = (start + end) // 2
        following = [
            interval[0]
            for interval in self._stretches[
                self._index(midpoint) + 1 : self._index(midpoint) + 2
            ]
        ]
        return next(
            (
                cut
                for cut in [self._at_or_before(midpoint), *following]
                if start < cut < end
            ),
            None,
        )

    def _zoom(
        self, intervals: list[tuple[int, int, int]]
    ) -> list[tuple[int, int, int]]:
        """Subdivide the given intervals in one pass over the boundaries."""
        cells = pa.Table.from_pylist(
            [{"shift": shift, "cell": first >> shift} for first, _, shift in intervals]
        )
        shifts = lit(sorted({shift for *_, shift in intervals}))
        subintervals = (
            self._boundaries.withColumn("shift", explode(shifts))
            .withColumn("cell", expr("shiftright(`end`, shift)"))
            .join(
                broadcast(self._boundaries.sparkSession.createDataFrame(cells)),
                ["shift", "cell"],
                "left_semi",
            )
            .withColumn("shift", greatest(col("shift") - _ZOOM_BITS, lit(0)))
            .groupBy("shift", expr("shiftright(`end`, shift)"))
            .agg(F.min("end").alias("first"), F.max("end").alias("last"))
        )
        return sorted(
            zip(
                *subintervals.select("first", "last", "shift")
                .toArrow()
                .to_pydict()
                .values()
            )
        )
