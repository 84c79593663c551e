"""Operators that split oversized groups across tasks still return the same results."""

import datetime
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from tests.support import (
    assert_same_rows,
    day,
    create_df,
    table,
    sorted_tuples,
    write_tree,
)
from vadose.operators.balancing import (
    lookup_table,
    prefilter_by_keys,
    with_group_aggregates,
)
from vadose.operators.calibration import depth_neighbour_fits, sensor_pair_fits
from vadose.operators.clipping import sigma_clipped_statistics
from vadose.operators.ranking import ranked_quantile, with_group_position
from vadose.operators.spatial import points_in_boxes
from vadose.sources.folders import list_files
from vadose.storage import qualify_path


def test_positions_and_quantiles_for_group_spanning_partitions(spark, like_a_cluster):
    rng = random.Random(1)
    groups = {
        name: [float(rng.randrange(50)) for _ in range(size)]
        for name, size in (("hot", 600), ("one", 1), (None, 10))
    }
    df = create_df(
        spark,
        "name string, value double",
        [(name, value) for name, values in groups.items() for value in values],
    )
    ranked = with_group_position(df, ["name"], ["value"])
    expected = [
        (name, value, n, len(values))
        for name, values in groups.items()
        for n, value in enumerate(sorted(values))
    ]
    assert_same_rows(ranked, expected)
    probabilities = (0.0, 0.25, 0.5, 0.9, 1.0)
    quantiles = ranked.groupBy("name").agg(
        *(ranked_quantile("value", p) for p in probabilities)
    )
    assert_same_rows(
        quantiles,
        [
            (name, *map(float, np.quantile(values, probabilities)))
            for name, values in groups.items()
        ],
    )


def test_tied_values_are_ranked_across_partitions(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked = with_group_position(
        spark.range(600, numPartitions=6).select(lit(0.25).alias("value")),
        [],
        ["value"],
    )
    assert_same_rows(ranked.select("position"), [(n,) for n in range(600)])
    assert (
        ranked.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        == 100
    )


@pytest.mark.parametrize("histogram_limit", [1000, 5])
def test_sigma_clipping_matches_reference_implementation(spark, histogram_limit):
    series = {
        1: [0.1] * 40,
        2: [0.0] * 200 + [4.0**-power for power in range(6)],
        3: [0.1, 0.2, 0.3, 0.4, 0.5, 0.6],
    }
    expected = []
    for key, values in series.items():
        inliers, rounds = values, 0
        while True:
            mean, std = statistics.fmean(inliers), statistics.pstdev(inliers)
            next_inliers = [
                value for value in inliers if abs(value - mean) <= 3 * std + 1e-9
            ]
            if next_inliers == inliers:
                break
            inliers, rounds = next_inliers, rounds + 1
        expected.append(
            (
                key,
                rounds,
                len(inliers),
                len(values) - len(inliers),
                mean,
                std,
                min(inliers),
                max(inliers),
            )
        )
    assert expected[1][1] >= 3
    rows = [
        (key, value)
        for key, values in series.items()
        for value in (*values, -9999.0, None)
    ]
    readings = create_df(spark, "sensor_key long, value double", rows)
    assert_same_rows(
        sigma_clipped_statistics(readings, histogram_limit=histogram_limit), expected
    )


def test_station_split_into_blocks_yields_each_pair_once(spark, like_a_cluster):
    sensors = table(
        spark,
        "sensors",
        [
            {"sensor_key": key, "station": "Hill" if key < 8 else "Vale"}
            for key in range(9)
        ],
    )
    rows = [
        (key, day("2024-01-01") + datetime.timedelta(n), key * n / 200)
        for key in range(9)
        for n in range(key, key + 15)
    ]
    fits = sensor_pair_fits(
        sensors,
        create_df(spark, "sensor_key long, date date, sm_mean double", rows),
        block_size=3,
    )
    expected = [
        (a, b, 15 - abs(a - b), *((a / b, 0.0, 1.0) if a and b else (None,) * 3))
        for a in range(8)
        for b in range(8)
        if 1 <= abs(a - b) <= 5
    ]
    assert_same_rows(fits, expected)


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, set_option
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(60_000, numPartitions=6).withColumn(
        "key", when(col("id") % 3 > 0, 0).otherwise(col("id") % 100)
    )
    joined = df.join(
        lookup_table(df.groupBy("key").agg(F.max("id").alias("last"))), "key"
    ).agg(F.sum(col("last") - col("id")))
    joined.collect()
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def count_rows_per_partition(df) -> list[int]:
    return [
        count for _, count in sorted_tuples(df.groupBy(spark_partition_id()).count())
    ]


def test_group_aggregates_spread_hot_key_across_partitions(spark, like_a_cluster):
    df = spark.range(900).withColumn(
        "key", when(col("id") < 800, -1).otherwise(floor(col("id") / 99))
    )
    result = with_group_aggregates(
        df, ["key"], ["id"], F.count("*").alias("size"), having=col("size") > 9
    )
    assert sorted_tuples(result.select("id", "size")) == [
        (n, 800 if n < 800 else 91) for n in range(891)
    ]
    assert max(count_rows_per_partition(result)) < 300


def test_lookup_is_broadcast_only_within_size_limit(spark, set_option, capsys):
    set_option("spark.vadose.broadcastBytes", "1000")
    df = spark.range(500)
    for count, should_broadcast in ((0, True), (10, True), (100, False)):
        df.join(lookup_table(spark.range(count)), "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == should_broadcast
        assert prefilter_by_keys(df, spark.range(count)).count() == (
            count if should_broadcast else 500
        )


def test_file_listing_spreads_skewed_continent_across_partitions(spark, tmp_path):
    root = write_tree(
        tmp_path,
        {f"europe/all/{number}/a.zip": "" for number in range(40)} | {"asia/b.zip": ""},
    )
    counts = count_rows_per_partition(
        list_files(spark, qualify_path(spark, root), ".zip")
    )
    assert sum(counts) == 41 and max(counts) <= 10


@pytest.mark.parametrize("limit", [0, 1 << 25])
def test_spatial_join_spreads_dense_area_across_partitions(spark, set_option, limit):
    set_option("spark.vadose.broadcastBytes", str(limit))
    points = spark.range(4000).select(
        (5 + col("id") / 1e6).alias("longitude"), lit(5.01).alias("latitude")
    )
    bounds = {
        "min_lon": lit(4.99),
        "min_lat": lit(5.0),
        "max_lon": lit(5.02),
        "max_lat": lit(5.02),
    }
    counts = count_rows_per_partition(
        points_in_boxes(points.coalesce(1), spark.range(10).withColumns(bounds))
    )
    assert sum(counts) == 40_000 and max(counts) <= 20_000


def test_large_station_is_calibrated_against_depth_neighbours_across_partitions(
    spark, like_a_cluster
):
    depths = [7 * key % 60 for key in range(60)]
    sensors = [
        {"sensor_key": key, "depth_from": depth, "depth_to": depth}
        for key, depth in enumerate(depths)
    ]
    rows = [
        (key, day(f"2024-01-1{n}"), (key + 1) * n / 999)
        for key in range(60)
        for n in range(10)
    ]
    fits = depth_neighbour_fits(
        table(spark, "sensors", sensors),
        create_df(spark, "sensor_key long, date date, sm_mean double", rows),
    )
    pairs = [
        (a, b) for a in range(60) for b in range(60) if abs(depths[a] - depths[b]) == 1
    ]
    assert_same_rows(fits, [(a, b, 10, (a + 1) / (b + 1), 0.0, 1.0) for a, b in pairs])
    assert max(count_rows_per_partition(fits)) < len(pairs) / 3
