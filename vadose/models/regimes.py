"""Cluster sensors into moisture regimes by the mean and standard deviation of their soil moisture.

Uses k-means, initialised from equal-sized buckets ordered by mean moisture. Spark's ``KMeans`` samples its initial
centres per partition, so its results depend on how the input is partitioned. This implementation is independent of
partitioning, and never fits worse than the initial assignment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    stddev_pop,
)

from vadose.operators.ranking import with_group_position
from vadose.storage import materialize

FEATURES = ("sm_mean", "sm_std")
# Round centres and scaling parameters so that floating-point summation order can't change a cluster assignment.
_DIGITS = 10

Centres = dict[int, tuple[float, float]]


def cluster_regimes(
    sensor_stats: DataFrame, num_regimes: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Add a ``regime`` label (0 is the driest) to rows of ``sensor_key``, ``sm_mean`` and ``sm_std``.

    Iteration stops once the fraction of sensors that would be reassigned is at most ``tolerance``.
    """
    columns = ["sensor_key", *FEATURES]
    initial_cluster = floor(col("position") * num_regimes / col("group_size")).cast(
        "int"
    )
    ranked = with_group_position(
        sensor_stats.select(*columns), [], ["sm_mean", "sensor_key"]
    )
    points = _standardise_features(
        materialize(ranked.select(*columns, initial_cluster.alias("start")))
    )

    assignment = col("start")
    centres, _ = _update_centres(points, assignment, assignment)
    while len(centres) > 1:
        nearest = _nearest_cluster(centres)
        new_centres, reassigned_fraction = _update_centres(points, nearest, assignment)
        if reassigned_fraction <= tolerance:
            break
        assignment, centres = nearest, new_centres
    sorted_clusters = lit(sorted(centres, key=centres.get)).cast("array<int>")
    return points.select(
        *columns,
        (array_position(sorted_clusters, assignment) - 1).cast("int").alias("regime")
    )


def _standardise_features(df: DataFrame) -> DataFrame:
    """Add the features as ``x`` and ``y``, scaled to zero mean and unit variance. A constant feature becomes 0."""
    moments = df.agg(*(array(avg(name), stddev_pop(name)) for name in FEATURES)).first()
    for axis, name, feature_moments in zip("xy", FEATURES, moments):
        mean, std = (round(moment or 0.0, _DIGITS) for moment in feature_moments)
        df = df.withColumn(axis, (col(name) - mean) / std if std else lit(0.0))
    return df


def _nearest_cluster(centres: Centres) -> Column:
    distances = [(col("x") - x) ** 2 + (col("y") - y) ** 2 for x, y in centres.values()]
    return array_min(
        arrays_zip(array(*distances), lit(list(centres)).alias("cluster"))
    )["cluster"]


def _update_centres(
    points: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[Centres, float]:
    """Return the cluster centres and the fraction of points whose cluster differs from ``previous_cluster``."""
    is_reassigned = col("cluster") != col("before")
    clusters = (
        points.select(
            "x", "y", cluster.alias("cluster"), previous_cluster.alias("before")
        )
        .groupBy("cluster")
        .agg(
            avg("x").alias("x"),
            avg("y").alias("y"),
            count("*").alias("size"),
            count_if(is_reassigned).alias("moved"),
        )
        .collect()
    )
    centres = {
        row.cluster: (round(row.x, _DIGITS), round(row.y, _DIGITS)) for row in clusters
    }
    return centres, sum(row.moved for row in clusters) / max(
        sum(row.size for row in clusters), 1
    )
