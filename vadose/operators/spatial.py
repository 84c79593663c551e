"""Spatial joins implemented as equi-joins on a hierarchical grid index.

Cells at level n are 4**n degrees wide. A bounding box is indexed at the finest level at which it spans at most
3 x 3 cells, so a box of any size produces at most nine rows and is only compared with nearby candidates. Boxes use
the columns ``min_lon``, ``min_lat``, ``max_lon`` and ``max_lat``; bounds are inclusive, and longitudes don't wrap.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from vadose.functions.geometry import clamp
from vadose.operators.balancing import (
    materialize_and_check_broadcast,
    get_shuffle_partitions,
)
from vadose.schemas import BOX
from vadose.storage import materialize, materialize_with_metrics

# Cells of about 7 km, slightly smaller than the smallest typical scene footprint.
FINEST_LEVEL = -2
COARSEST_LEVEL = 4

# Target points per task when salting a cell. Only the densest cells can be hot keys.
POINTS_PER_TASK = 256
_DENSEST_CELLS = 10_000

_CELL_KEYS = ["_level", "_column", "_row"]
_EXTENT = 4.0**COARSEST_LEVEL


def _index(degrees: Column) -> Column:
    return floor(clamp(degrees, -_EXTENT, _EXTENT) / F.pow(4.0, "_level"))


def _grid_level_for_box(box: Column, finest_level: int) -> Column:
    size = greatest(
        F.abs(box["max_lon"] - box["min_lon"]), F.abs(box["max_lat"] - box["min_lat"])
    )
    level = ceil(log(4.0, greatest(size / 2, lit(4.0 ** (finest_level - 1)))))
    return clamp(level, finest_level, COARSEST_LEVEL).cast("int")


def _explode_to_cells(boxes: DataFrame, box: Column) -> DataFrame:
    column_indices = sequence(_index(box["min_lon"]), _index(box["max_lon"]))
    row_indices = sequence(_index(box["min_lat"]), _index(box["max_lat"]))
    return boxes.withColumn("_column", explode(column_indices)).withColumn(
        "_row", explode(row_indices)
    )


def _boxes_overlap(a: Column, b: Column) -> Column:
    return (
        (a["min_lon"] <= b["max_lon"])
        & (b["min_lon"] <= a["max_lon"])
        & (a["min_lat"] <= b["max_lat"])
        & (b["min_lat"] <= a["max_lat"])
    )


def points_in_boxes(
    points: DataFrame,
    boxes: DataFrame,
    box: Column | None = None,
    finest_level: int = FINEST_LEVEL,
) -> DataFrame:
    """Join each row of ``points`` (``longitude``, ``latitude``) to every row of ``boxes`` that contains it.

    ``box`` is a struct of the four bounds and defaults to the box columns of ``boxes``. Each side is computed once.
    If the points' measured size is small enough, they are indexed at every level and broadcast, which avoids shuffling
    the boxes. Otherwise both sides are shuffled by cell.
    """
    bounds = col("_box")
    levels = list(range(finest_level, COARSEST_LEVEL + 1))
    boxes_with_level = boxes.withColumn("_box", struct(*BOX) if box is None else box)
    boxes_with_level = boxes_with_level.withColumn(
        "_level", _grid_level_for_box(bounds, finest_level)
    )
    # A cell key is no larger than the point itself, so budget two copies per level.
    points, can_broadcast = materialize_and_check_broadcast(
        points, copies=2 * len(levels)
    )
    if can_broadcast:
        pairs = broadcast(_with_cell_index(points, levels)).join(
            _explode_to_cells(boxes_with_level, bounds), _CELL_KEYS
        )
    else:
        pairs = _salted_join_by_cell(points, boxes_with_level)
    return (
        pairs.where(col("longitude").between(bounds["min_lon"], bounds["max_lon"]))
        .where(col("latitude").between(bounds["min_lat"], bounds["max_lat"]))
        .drop("_box", *_CELL_KEYS)
    )


def _with_cell_index(points: DataFrame, levels: list[int]) -> DataFrame:
    exploded = points.withColumn("_level", explode(lit(levels).cast("array<int>")))
    return exploded.withColumns(
        {"_column": _index(col("longitude")), "_row": _index(col("latitude"))}
    )


def _salted_join_by_cell(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join points and boxes on grid cell, salting dense cells.

    A dense cell has few input rows but many output pairs, so AQE skew join handling wouldn't split it.
    """
    # Index only the levels that boxes use; an unused coarse level would needlessly skew all points into a few cells.
    boxes, metrics = materialize_with_metrics(boxes, levels=collect_set("_level"))
    point_cells = _with_cell_index(points, metrics["levels"])
    partitions = get_shuffle_partitions(points.sparkSession)
    num_salts = coalesce("_salts", lit(1))
    salt_counts = point_cells.groupBy(*_CELL_KEYS).agg(
        least(ceil(count("*") / POINTS_PER_TASK), lit(partitions)).alias("_salts")
    )
    hot_cells = broadcast(
        salt_counts.where(num_salts > 1)
        .orderBy(desc("_salts"), *_CELL_KEYS)
        .limit(_DENSEST_CELLS)
    )
    box_cells = _explode_to_cells(boxes, col("_box")).join(
        hot_cells, _CELL_KEYS, "left"
    )
    return (
        point_cells.join(hot_cells, _CELL_KEYS, "left")
        .withColumn("_salt", pmod(xxhash64("longitude", "latitude"), num_salts))
        .repartition(partitions, *_CELL_KEYS, "_salt")
        .join(
            box_cells.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
            [*_CELL_KEYS, "_salt"],
        )
        .drop("_salt", "_salts")
    )


def join_overlapping_boxes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join rows whose boxes overlap or touch, returning each pair once without the box columns.

    A pair matches only at the level of its larger box, in the cell containing the south-west corner of the
    intersection, so no deduplication is needed.
    """

    def index_boxes(boxes: DataFrame, box_col: str, is_left: bool) -> DataFrame:
        base_level, level = col("_own"), col("_level")
        # Break ties between boxes at the same level by treating the left one as larger.
        base_level_flags = [True] if is_left else [True, False]
        left_is_larger = when(level == base_level, lit(base_level_flags)).otherwise(
            lit([not is_left])
        )
        exploded = (
            boxes.withColumn(box_col, struct(*BOX))
            .withColumn("_own", _grid_level_for_box(col(box_col), FINEST_LEVEL))
            .withColumn("_level", explode(sequence(base_level, lit(COARSEST_LEVEL))))
            .withColumn("_left_is_larger", explode(left_is_larger))
        )
        return _explode_to_cells(exploded, col(box_col)).drop("_own", *BOX)

    left_box = col("_left")
    right_box = col("_right")
    west, south = (
        greatest(left_box[bound], right_box[bound]) for bound in ("min_lon", "min_lat")
    )
    return (
        index_boxes(left, "_left", True)
        .join(index_boxes(right, "_right", False), [*_CELL_KEYS, "_left_is_larger"])
        .where(_boxes_overlap(left_box, right_box))
        .where((_index(west) == col("_column")) & (_index(south) == col("_row")))
        .drop("_left", "_right", "_left_is_larger", *_CELL_KEYS)
    )


def aggregate_overlaps(
    regions: DataFrame,
    boxes: DataFrame,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate columns of the ``boxes`` that overlap each distinct region, dropping regions with no overlap.

    Each aggregate must be able to merge its own partial results, as sum and min can. Nearby boxes of similar size are
    pre-aggregated into buckets, and a region that overlaps every box in a bucket uses the partial result. A large
    region is therefore compared with individual boxes only along its boundary.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregates.items()]

    def aggregate_bounds(
        lower_agg: Callable[[str], Column], upper_agg: Callable[[str], Column]
    ) -> list[Column]:
        return [
            (lower_agg if name.startswith("min") else upper_agg)(name).alias(name)
            for name in BOX
        ]

    bucket_key = struct(
        "_level",
        _index(col("min_lon")).alias("column"),
        _index(col("min_lat")).alias("row"),
    )
    bucketed_boxes = boxes.withColumn(
        "_level", _grid_level_for_box(struct(*BOX), FINEST_LEVEL)
    ).withColumn("_bundle", bucket_key)
    # A region that overlaps a bucket's innermost bounds overlaps every box in the bucket.
    buckets = bucketed_boxes.groupBy("_bundle").agg(
        *aggregate_bounds(F.min, F.max),
        struct(*aggregate_bounds(F.max, F.min)).alias("_innermost"),
        *agg_exprs,
    )
    region = col("_region")
    matches = materialize(
        join_overlapping_boxes(
            regions.select(struct("*").alias("_region"), *BOX), buckets
        )
    )
    overlaps_all = _boxes_overlap(region, col("_innermost"))
    candidates = (
        matches.where(~overlaps_all)
        .select(region, "_bundle")
        .join(bucketed_boxes, "_bundle")
    )
    return (
        candidates.where(_boxes_overlap(region, struct(*BOX)))
        .select(region, *aggregates)
        .unionByName(matches.where(overlaps_all).select(region, *aggregates))
        .groupBy(region)
        .agg(*agg_exprs)
        .select("_region.*", *aggregates)
    )
