"""Tests that validate approximate aggregations and models against exact results and held-out data."""

import itertools
import json

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    day,
    connect_duckdb,
    create_df,
    table,
    sorted_tuples,
)
from vadose.jobs.retrieval import train_and_test
from vadose.models.regimes import cluster_regimes
from vadose.models.retrieval import RetrievalModel
from vadose.operators.holdings import estimated_overview
from vadose.plans import ground, reports, satellite
from vadose.plans.satellite_sql import GROUND_SATELLITE_MATCHUPS, RASTER_VIEWS
from vadose.plans.shared_sql import GROUND_VIEWS
from vadose.schemas import SITE
from vadose.sources.tables import Tables

EXAMPLES_SCHEMA = (
    "vv double, vh double, angle double, ndvi double, soil_moisture double"
)
SENSOR_STATS_SCHEMA = "sensor_key long, sm_mean double, sm_std double"


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, awkward_folder
):
    exact = connect_duckdb(awkward_folder).sql(
        """SELECT coalesce(continent, '*'), count(*), count(DISTINCT sensor_key),
            count(DISTINCT (sensor_key, ts::DATE)), count(DISTINCT (sensor_key, ts))
        FROM observations GROUP BY ROLLUP (continent)"""
    )
    estimated = reports.approx_dataset_overview(spark, awkward_folder)
    for actual, expected in zip(
        sorted_tuples(estimated.drop("scope")),
        sorted_tuples(exact.fetchall()),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
    observations = Tables(spark, awkward_folder).observations
    estimated_with_duplicates = estimated_overview(
        observations.union(observations).repartition(5)
    )
    assert sorted_tuples(estimated_with_duplicates.drop("row_count")) == sorted_tuples(
        estimated.drop("row_count")
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, awkward_folder):
    exact = connect_duckdb(awkward_folder).sql(
        """SELECT continent, network, date_trunc('month', ts)::DATE, list(value ORDER BY value) FROM observations
        WHERE variable = 'soil_moisture' AND value BETWEEN 0 AND 1 GROUP BY 1, 2, 3"""
    )
    estimated = sorted_tuples(reports.approx_moisture_quantiles(spark, awkward_folder))
    for row, (*group_key, values) in zip(
        estimated, sorted_tuples(exact.fetchall()), strict=True
    ):
        assert row[:4] == (*group_key, len(values))
        tolerance = 0.005 * len(values) + 1
        for quantile, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), row[4:], strict=True
        ):
            min_rank = values.index(estimate) + 1
            assert (
                min_rank - tolerance
                <= quantile * len(values)
                <= min_rank + values.count(estimate) - 1 + tolerance
            )


def test_regime_clusters_are_compact_ordered_and_deterministic(spark, tables_folder):
    result = ground.sensor_regime_clusters(spark, tables_folder)
    sensor_stats_sql = f"""WITH {GROUND_VIEWS}
        SELECT sensor_key, avg(sm_mean), stddev_pop(sm_mean) FROM valid_days GROUP BY 1 HAVING count(*) >= 10"""
    assert_same_rows(
        result.drop("regime"),
        connect_duckdb(tables_folder).sql(sensor_stats_sql).fetchall(),
    )

    sensors = result.toPandas().sort_values("sm_mean")
    features = sensors[["sm_mean", "sm_std"]].to_numpy()
    labels = sensors["regime"].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(5)])
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (
        np.linalg.norm(scaled[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    baseline_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in np.array_split(scaled, 5)
    )
    assert ((scaled - centroids[labels]) ** 2).sum() <= baseline_inertia
    assert sorted_tuples(
        cluster_regimes(result.drop("regime").repartition(7))
    ) == sorted_tuples(result)


@pytest.mark.parametrize(
    ("means", "regimes"),
    [([], []), ([0.3], [0]), ([0.3, 0.1], [1, 0]), ([0.1] * 7, [0] * 7)],
)
def test_few_or_identical_sensors_produce_fewer_clusters(spark, means, regimes):
    sensor_stats = create_df(
        spark,
        SENSOR_STATS_SCHEMA,
        [(key, mean, 0.05) for key, mean in enumerate(means)],
    )
    assert [row[-1] for row in sorted_tuples(cluster_regimes(sensor_stats))] == regimes


def test_overview_returns_total_row_for_empty_input(spark):
    assert sorted_tuples(estimated_overview(table(spark, "observations", []))) == [
        ("total", "*", 0, 0, 0, 0)
    ]


def test_retrieval_holdout_rmse_is_comparable_to_linear_vv_baseline(
    spark, tables_folder
):
    examples = (
        connect_duckdb(tables_folder)
        .sql(GROUND_SATELLITE_MATCHUPS)
        .to_arrow_table()
        .to_pandas()
        .dropna(subset=["vv", "vh"])
    )
    is_test = examples["date"] >= satellite.FIRST_TEST_DATE
    train = examples[~is_test]
    test = examples[is_test]
    baseline_errors = (
        np.polyval(np.polyfit(train["vv"], train["soil_moisture"], 1), test["vv"])
        - test["soil_moisture"]
    )

    scored = satellite.moisture_retrieval_model(spark, tables_folder)
    assert_same_rows(
        scored.drop("predicted"), list(test.iloc[:, :6].itertuples(index=False))
    )
    errors = scored.select(col("predicted") - col("observed")).toPandas().to_numpy()
    assert np.sqrt(np.mean(errors**2)) <= 1.1 * np.sqrt(np.mean(baseline_errors**2))


def test_saved_model_recovers_linear_relationship_and_clips_predictions(
    spark, tmp_path
):
    rows = [
        (vv, vv - 7, angle, ndvi, 0.25 + 0.02 * vv + 0.01 * angle - 0.1 * (ndvi or 0.5))
        for vv, angle, ndvi in itertools.product(
            (-5.0, -10.0, -15.0), (30.0, 40.0), (None, 0.2, 0.8)
        )
    ] * 2000
    RetrievalModel.fit(create_df(spark, EXAMPLES_SCHEMA, rows)).save(
        spark, str(tmp_path / "model.json")
    )
    model = RetrievalModel.load(spark, str(tmp_path / "model.json"))
    assert model == RetrievalModel.fit(
        create_df(spark, EXAMPLES_SCHEMA, rows[::-1]).repartition(3)
    )
    test_rows = [
        (-10.5, -17.5, None, 0.4, None),
        (90.0, 83.0, 35.0, None, None),
        (None, -20.0, 35.0, 0.4, None),
    ]
    test_rows += [(-5.0, None, 30.0, 0.8, None)]
    predictions = sorted_tuples(
        create_df(spark, EXAMPLES_SCHEMA, test_rows).select(model.prediction())
    )
    assert [value for (value,) in predictions] == [
        None,
        pytest.approx(0.35, abs=0.002),
        pytest.approx(0.45),
        1.0,
    ]


def test_holdout_labels_do_not_leak_and_empty_training_set_returns_no_rows(
    spark, tmp_path
):
    def train_and_predict(test_label: float, first_test_date: str) -> list[tuple]:
        rows = [
            (
                -n,
                -20.0,
                None,
                None,
                n / 10 if n < 5 else test_label,
                day(f"2024-01-0{n}"),
            )
            for n in range(1, 8)
        ]
        examples = create_df(spark, f"{EXAMPLES_SCHEMA}, date date", rows).withColumns(
            dict.fromkeys(SITE, lit(0))
        )
        return sorted_tuples(
            train_and_test(examples, day(first_test_date), str(tmp_path)).select(
                "predicted"
            )
        )

    assert train_and_predict(0.1, "2024-01-05") == train_and_predict(0.9, "2024-01-05")
    metrics = json.loads((tmp_path / "test_errors.json").read_text())
    assert metrics == pytest.approx(
        {"example_count": 3, "bias": -0.3, "rmse": (0.29 / 3) ** 0.5}
    )
    assert train_and_predict(0.1, "2024-01-01") == []


@pytest.mark.parametrize("labels", [[0.25], [0.125, 0.375]])
def test_constant_features_predict_label_mean(spark, labels):
    examples = create_df(
        spark, EXAMPLES_SCHEMA, [(-10.0, -20.0, None, None, label) for label in labels]
    )
    assert_same_rows(
        examples.select(RetrievalModel.fit(examples).prediction()).distinct(), [(0.25,)]
    )
    assert RetrievalModel.fit(examples.limit(0)) is None


def test_moisture_map_covers_all_pixels_and_beats_constant_baseline_at_stations(
    spark, tables_folder
):
    connection = connect_duckdb(tables_folder)
    connection.register(
        "mapped", satellite.moisture_map_prediction(spark, tables_folder).toArrow()
    )

    def run_query(query: str) -> list[tuple]:
        return connection.sql(f"WITH {RASTER_VIEWS} {query}").fetchall()

    assert_same_rows(
        run_query(
            "SELECT scene_id, px, py, soil_moisture BETWEEN 0 AND 1, basis = 'vv_and_vh' FROM mapped"
        ),
        run_query(
            """SELECT DISTINCT scene_id, px, py, nullif(isfinite(vv), false), coalesce(isfinite(vv + vh), false)
            FROM radar_pixels"""
        ),
    )
    [(rmse, baseline_rmse)] = run_query(
        """SELECT sqrt(avg(pow(m.soil_moisture - s.soil_moisture, 2))), stddev_pop(s.soil_moisture)
        FROM surface_days s NATURAL JOIN site_cells JOIN mapped m USING (scene_id, px, py)"""
    )
    assert rmse < baseline_rmse
