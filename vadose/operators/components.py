"""Connected components of a graph given as edges between integer nodes.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014): the edge count never grows, and a chain of n nodes takes about log n iterations. Before each iteration,
every task merges the components within its own partition, which eliminates most of the iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from vadose.operators.balancing import lookup_table
from vadose.storage import materialize

# Larger partitions allow more local merging. This many edges need about 100 MB of working memory.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    ``edges`` must have two integer columns, in either order, and may contain duplicates.
    """
    src, dst = (col(name).cast("long") for name in edges.columns)
    links = edges.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        links = materialize(links.distinct())
        num_partitions = math.ceil(links.count() / edges_per_task)
        if not num_partitions:
            return links
        links = materialize(
            links.coalesce(num_partitions).mapInArrow(
                _merge_locally, "node long, root long"
            )
        )
        if num_partitions == 1 or _has_converged(links):
            return links
        links = _small_star(materialize(_large_star(links)))


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.select(
        stack(lit(2), "node", "root", "root", "node").alias("centre", "neighbour")
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(links)
        .groupBy("centre")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.where((col("least") < col("centre")) & (col("degree") > 1)).isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return links.join(lookup_table(min_neighbours), "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return links.join(lookup_table(min_neighbours), "node").select(
        src.alias("node"), col("least").alias("root")
    )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with edges from each node to the smallest node in its local component."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root][is_non_root]}
    )
