"""Cluster positions by distance (single linkage), avoiding an all-pairs comparison in dense areas.

Positions are bucketed into 3D grid cubes small enough that all positions in a cube are linked, so only links between
nearby cubes need to be found. One link per cube pair is enough: a pair is resolved once two representative positions
are linked or the bounding boxes are too far apart. Only unresolved pairs are subdivided into patches and rechecked.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from vadose.functions.geometry import (
    EARTH_RADIUS_KM,
    great_circle_km,
    has_position,
    unit_vector,
)
from vadose.operators.balancing import lookup_table
from vadose.operators.components import connected_components
from vadose.storage import materialize

_AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ["latitude", "longitude"]
# Floating-point tolerance, in Earth radii (a few micrometres).
_TOLERANCE = 1e-12
# Patches with at most this many positions, or narrower than a millimetre, are split into individual positions.
_SMALL_PATCH_LIMIT = 16
_MIN_PATCH_WIDTH = 1e-10


def proximity_groups(sensors: DataFrame, link_km: float = 5.0) -> DataFrame:
    """Return each located sensor's group, keyed by its minimum ``sensor_key``, with sensor and position counts."""
    if not 0 < link_km < EARTH_RADIUS_KM:
        raise ValueError(
            f"The link distance must be positive and less than the Earth's radius, not {link_km} km."
        )
    located_sensors = sensors.where(has_position()).select(
        "sensor_key", *_COORDINATE_COLUMNS
    )
    max_chord = 2 * math.sin(link_km / (2 * EARTH_RADIUS_KM))
    cube_size = (max_chord - _TOLERANCE) / math.sqrt(3)
    positions = materialize(
        located_sensors.groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min("sensor_key").alias("key"), count("*").alias("sensor_count"))
        .withColumns(unit_vector())
        .withColumn("patch", _cube_index(cube_size))
    )
    cubes = materialize(
        positions.groupBy("patch").agg(
            F.min("key").alias("node"),
            F.sum("sensor_count").alias("sensor_count"),
            _patch_summary().alias("outline"),
        )
    )
    components = connected_components(
        _linked_cubes(positions, cubes, cube_size, max_chord, link_km)
    )
    labelled_cubes = cubes.join(components, "node", "left").withColumn(
        "group_key", coalesce("root", "node")
    )
    group_sizes = labelled_cubes.groupBy("group_key").agg(
        F.sum("sensor_count").alias("sensor_count"),
        F.sum("outline.size").alias("position_count"),
    )
    groups = labelled_cubes.select("patch", "group_key").join(
        lookup_table(group_sizes), "group_key"
    )
    return (
        located_sensors.withColumns(unit_vector())
        .withColumn("patch", _cube_index(cube_size))
        .join(groups, "patch")
        .select("sensor_key", "group_key", "sensor_count", "position_count")
    )


def _cube_index(cube_size: float) -> Column:
    return array(*(floor(col(axis) / cube_size) for axis in _AXES))


def _patch_summary() -> Column:
    """Aggregate a patch to its position count, bounding box and one representative position."""
    return struct(
        "patch",
        count("*").alias("size"),
        array(*map(F.min, _AXES)).alias("low"),
        array(*map(F.max, _AXES)).alias("high"),
        *(min_by(name, "key").alias(name) for name in _COORDINATE_COLUMNS),
    )


def _nearby_cubes(cubes: DataFrame) -> DataFrame:
    """Self-join cubes on 4 x 4 x 4 blocks to get candidate pairs, including all at most two cubes apart per axis."""
    indices = [col("patch")[axis] for axis in range(3)]
    left = cubes.select(col("node").alias("node_a"), col("outline").alias("a"), "patch")
    for axis, index in zip(_AXES, indices):
        left = left.withColumn(
            axis, explode(sequence(floor((index - 2) / 4), floor((index + 2) / 4)))
        )
    block_keys = [floor(index / 4).alias(axis) for axis, index in zip(_AXES, indices)]
    right = cubes.select(
        col("node").alias("node_b"), col("outline").alias("b"), *block_keys
    )
    return left.join(right, list(_AXES)).where(col("node_a") < col("node_b"))


def _linked_cubes(
    positions: DataFrame,
    cubes: DataFrame,
    cube_size: float,
    max_chord: float,
    link_km: float,
) -> DataFrame:
    """Return the cube pairs (node_a, node_b) linked by two positions at most ``link_km`` apart."""
    a = col("a")
    b = col("b")
    pair_keys = ["node_a", "node_b"]
    gaps = [
        greatest(a["low"][i] - b["high"][i], b["low"][i] - a["high"][i], lit(0.0))
        for i in range(3)
    ]
    is_candidate = (
        reduce(add, (gap**2 for gap in gaps)) <= (max_chord + _TOLERANCE) ** 2
    )
    is_linked = (
        great_circle_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
        <= link_km
    )

    links, pairs = [], _nearby_cubes(cubes)
    while True:
        pairs = materialize(
            pairs.where(is_candidate).select(
                *pair_keys, a, b, is_linked.alias("is_linked")
            )
        )
        links.append(pairs.where("is_linked").select(*pair_keys).distinct())
        unresolved = materialize(
            pairs.where(a["size"] + b["size"] > 2).join(
                links[-1], pair_keys, "left_anti"
            )
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, links)
        cube_size /= 4
        positions = _split_patches(
            positions, unresolved.select(inline(array(a, b))), cube_size
        )
        children = lookup_table(
            positions.groupBy("parent", "patch")
            .agg(_patch_summary().alias("outline"))
            .drop("patch")
        )
        pairs = (
            unresolved.select(
                *pair_keys, a["patch"].alias("parent_a"), b["patch"].alias("parent_b")
            )
            .join(children.toDF("parent_a", "a"), "parent_a")
            .join(children.toDF("parent_b", "b"), "parent_b")
        )


def _split_patches(
    positions: DataFrame, patch_summaries: DataFrame, cube_size: float
) -> DataFrame:
    """Assign the positions in the given patches to a finer ``patch``, keeping the previous one as ``parent``."""
    is_small = (col("size") <= _SMALL_PATCH_LIMIT) | lit(cube_size < _MIN_PATCH_WIDTH)
    return materialize(
        positions.join(
            lookup_table(patch_summaries.select("patch", "size").distinct()), "patch"
        )
        .withColumns(
            {
                "parent": col("patch"),
                "patch": when(is_small, array("key")).otherwise(_cube_index(cube_size)),
            }
        )
        .drop("size")
    )
