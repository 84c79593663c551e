"""Tests for the query plan properties that determine scalability."""

import re

import pytest

from vadose.plans import catalog, downloads, exchange, ground, reports, satellite


@pytest.fixture
def plan_of(spark, tables_folder, set_option, capsys):
    """Return a function that captures a query's physical plan, with auto-broadcast off to simulate large tables."""
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain_query(query) -> str:
        query(spark, tables_folder).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        catalog.catalog_summary,
        exchange.feature_gap_fill_job,
        ground.station_multi_variable_daily,
        reports.networks_without_data,
        satellite.layover_shadow_mask,
        satellite.network_scene_search,
        satellite.scenes_near_sites,
        satellite.ground_satellite_matchups,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert not [
        name
        for name in ("Cartesian", "NestedLoop", "Python", "InArrow")
        if name in plan
    ]


def test_daily_statistics_read_four_columns_and_shuffle_once(plan_of):
    plan = plan_of(ground.daily_statistics)
    assert "EqualTo(variable,soil_moisture)" in plan
    assert (
        "ReadSchema: struct<sensor_key:bigint,variable:string,ts:timestamp_ntz,value:double>"
        in plan
    )
    assert plan.count(") Exchange") == 1


def test_terrain_shuffles_cells_once_for_both_directions(plan_of):
    assert (
        plan_of(satellite.terrain_slope_aspect).count("hashpartitioning(grid_id") == 3
    )


def test_pixel_deduplication_spreads_scene_across_partitions(plan_of):
    assert "hashpartitioning(row#" in plan_of(satellite.spectral_index_rasters)


def test_scene_filters_are_pushed_down(plan_of):
    plan = plan_of(satellite.spectral_index_rasters)
    assert all(
        predicate in plan
        for predicate in (
            "GreaterThanOrEqual(acquired_at",
            "LessThan(acquired_at",
            "LessThan(cloud_pct",
        )
    )


def test_coordinate_regex_is_evaluated_once_per_file(plan_of):
    assert (
        plan_of(catalog.coords_from_metadata).count("location|coordinates|position")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [ground.site_daily_statistics, ground.soil_water_index, reports.network_summary],
)
def test_semi_join_filters_readings_before_first_aggregation(
    spark, tables_folder, capsys, query
):
    query(spark, tables_folder).explain()
    lines = capsys.readouterr().out.splitlines()
    scan_index = next(
        i for i, line in enumerate(lines) if "FileScan" in line and ",ts#" in line
    )
    next_operator = next(
        line
        for line in reversed(lines[:scan_index])
        if re.search("Join|Aggregate|Exchange", line)
    )
    assert "BroadcastHashJoin" in next_operator and "LeftSemi" in next_operator


@pytest.fixture
def all_plans_of(spark, tables_folder, monkeypatch, capsys):
    """Return a function that captures the physical plan lines of each checkpoint in a query, then of its result."""

    def explain_query(query) -> list[list[str]]:
        plans, dataframe_cls = [], type(spark.range(0))
        original_checkpoint = dataframe_cls.checkpoint

        def record_plan(df):
            df.explain()
            plans.append(capsys.readouterr().out.splitlines())
            return df

        monkeypatch.setattr(
            dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        record_plan(query(spark, tables_folder))
        return plans

    return explain_query


def count_column_scans(column: str, plans: list[list[str]]) -> int:
    return sum(
        "FileScan" in line and f",{column}#" in line for plan in plans for line in plan
    )


def test_terrain_correction_scans_and_shuffles_pixels_once(all_plans_of):
    plans = all_plans_of(satellite.radar_terrain_correction)
    assert count_column_scans("angle", plans) == 1
    lines = next(plan for plan in plans if count_column_scans("angle", [plan]))
    scan_index = next(
        i for i, line in enumerate(lines) if count_column_scans("angle", [[line]])
    )
    assert sum("Exchange hash" in line for line in lines[:scan_index] + plans[-1]) == 1


@pytest.mark.parametrize(
    "query", [satellite.scene_look_direction, satellite.radar_features_job]
)
def test_deduplication_look_direction_and_sampling_share_one_shuffle_by_block(
    all_plans_of, query
):
    plans = all_plans_of(query)
    assert count_column_scans("angle", plans) == 1
    lines = next(plan for plan in plans if count_column_scans("angle", [plan]))
    aggregate_index = next(i for i, line in enumerate(lines) if "[avg(angle" in line)
    scan_index = next(
        i for i, line in enumerate(lines) if count_column_scans("angle", [[line]])
    )
    assert (
        sum("Exchange hash" in line for line in lines[aggregate_index:scan_index]) == 1
    )


@pytest.mark.parametrize("limit", [0, 1 << 25])
def test_sites_and_scenes_are_scanned_once_and_broadcast_avoids_shuffles(
    all_plans_of, set_option, limit
):
    set_option("spark.vadose.broadcastBytes", str(limit))
    plans = all_plans_of(satellite.scenes_near_sites)
    assert (
        count_column_scans("latitude", plans)
        == count_column_scans("min_lon", plans)
        == 1
    )
    assert any("Exchange hash" in line for line in plans[-1]) == (limit == 0)


@pytest.mark.parametrize(
    "query", [downloads.daily_extraction_job, exchange.site_rollup_job]
)
def test_main_pipelines_trigger_bounded_number_of_spark_jobs(
    spark, tables_folder, spark_jobs, query
):
    query(spark, tables_folder).write.format("noop").mode("overwrite").save()
    assert 0 < len(spark_jobs()) < 25
