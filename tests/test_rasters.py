"""Tests for optical, terrain and radar operators on synthetic surfaces with known results."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import acos, col, degrees, lit

from tests.support import (
    NAN,
    arrow_table,
    assert_same_rows,
    day,
    create_df,
    table,
    parse_timestamp,
    sorted_tuples,
)
from vadose.functions import backscatter
from vadose.functions.spectral import INDICES, optical_variable
from vadose.operators import radar, scenes, terrain
from vadose.operators.balancing import BROADCAST_LIMIT_KEY
from vadose.operators.sampling import CellPicker
from vadose.operators.sites import distinct_sites
from vadose.operators.voids import fill_voids
from vadose.sources.tables import SchemaError, Tables

ONE_METRE_DEG = 1 / 111320
FOOTPRINT = {
    "grid_id": 1,
    "min_lon": -1.0,
    "min_lat": -1.0,
    "max_lon": 1.0,
    "max_lat": 0.0,
}


@pytest.fixture
def grids(spark):
    """Return grids of one-metre cells with their origin on the equator."""
    return table(
        spark,
        "grids",
        [
            {"grid_id": n, "west": 0.0, "north": 0.0, "cell_deg": ONE_METRE_DEG}
            for n in (1, 2, 3)
        ],
    )


@pytest.fixture
def site(spark):
    """Return a site on the corner of cell (0, 0) and on the edge of the footprint."""
    return distinct_sites(
        table(spark, "sensors", [{"sensor_key": 1, "latitude": 0.0, "longitude": 0.0}])
    )


def make_elevation_grid(grid_id: int, elevation_fn, size: int = 3) -> list[dict]:
    coords = range(-size, size + 1)
    return [
        {"grid_id": grid_id, "px": px, "py": py, "elevation": elevation_fn(px, py)}
        for px in coords
        for py in coords
    ]


def test_spectral_indices_and_cloud_mask(spark):
    bands = {"b3": 2000.0, "b4": 1000.0, "b8": 3000.0, "b11": 1500.0, "b12": 750.0}
    overrides = [{"qa60": flags} for flags in (0, 512, 1024, 2048, None)] + [
        {"b8": 0.0, "b4": 0.0},
        {"b4": -1.0, "b12": NAN},
    ]
    pixels = table(
        spark,
        "optical_pixels",
        [
            {"px": n, "qa60": 0, **bands, **override}
            for n, override in enumerate(overrides)
        ],
    )
    expected = (
        [(0.5, -0.2, 0.6, 0.5)] * 2
        + [(None,) * 4] * 3
        + [(None, 1.0, -1.0, None), (None, -0.2, None, 0.5)]
    )
    indices = pixels.select(
        "px", *(optical_variable(name).alias(name) for name in INDICES)
    )
    assert_same_rows(indices, [(n, *values) for n, values in enumerate(expected)])


def test_period_end_and_cloud_threshold_are_exclusive(spark):
    rows = [
        ("2016-06-01", 19.9),
        ("2025-06-13 23:59:59", 0.0),
        ("2025-06-14", 0.0),
        ("2020-01-01", 20.0),
        ("2020-01-01", None),
    ]
    scene_rows = [
        {
            "scene_id": n,
            "collection": "optical",
            "acquired_at": parse_timestamp(acquired_at),
            "cloud_pct": cloud_pct,
        }
        for n, (acquired_at, cloud_pct) in enumerate(rows)
    ]
    clear_scenes = scenes.clear_optical_scenes(
        scenes.filter_by_period(table(spark, "scenes", scene_rows))
    )
    assert sorted_tuples(clear_scenes.select("scene_id")) == [(0,), (1,)]
    with pytest.raises(ValueError, match="must start before it ends"):
        scenes.Period(day("2024-01-01"), day("2024-01-01"))


@pytest.mark.parametrize(
    ("limit", "broadcasts"), [("1000", "Inner"), ("200", "LeftSemi"), ("10", None)]
)
def test_cell_selection_is_consistent_across_join_strategies(
    spark, set_option, limit, broadcasts
):
    set_option(BROADCAST_LIMIT_KEY, limit)
    target_cells = [(scene, 1, 2) for scene in range(30)]
    raster = create_df(
        spark,
        "scene_id long, px long, py long",
        [(scene, 1, py) for scene in range(10, 40) for py in (2, 3)],
    )
    result = CellPicker(
        create_df(spark, "scene_id long, px long, py long", target_cells)
    ).pick(raster)
    assert sorted_tuples(result) == target_cells[10:]
    broadcast_joins = [
        line
        for line in result._jdf.queryExecution().optimizedPlan().toString().splitlines()
        if "broadcast" in line
    ]
    assert [broadcasts in line for line in broadcast_joins] == (
        [True] if broadcasts else []
    )


def test_slope_and_aspect_of_planes_across_tile_boundaries(spark, grids):
    dem = (
        make_elevation_grid(1, lambda px, py: float(px))
        + make_elevation_grid(2, lambda px, py: -float(py))
        + make_elevation_grid(3, lambda px, py: 7.0)
    )
    result = terrain.slope_and_aspect(table(spark, "dem", dem), grids, tile_size=2)
    planes = {1: (45.0, 270.0), 2: (45.0, 180.0), 3: (0.0, 0.0)}
    cells = [(cell["grid_id"], cell["px"], cell["py"]) for cell in dem]
    assert_same_rows(
        result,
        [
            (
                grid,
                px,
                py,
                *(planes[grid] if max(abs(px), abs(py)) < 3 else (None, None)),
            )
            for grid, px, py in cells
        ],
    )


def make_random_terrain(void_fraction: float) -> list[dict]:
    """Generate random DEM rows with voids (null or NaN elevations) and missing cells."""
    rng = random.Random(3)
    cells = make_elevation_grid(
        1,
        lambda px, py: (
            rng.choice([None, NAN]) if rng.random() < void_fraction else rng.random()
        ),
        size=9,
    )
    return [cell for cell in cells if rng.random() > void_fraction / 4]


def test_slope_and_aspect_lookup_matches_full_grid_computation(spark, grids):
    dem = table(spark, "dem", make_random_terrain(0.1))
    all_cells = table(
        spark, "dem", make_elevation_grid(1, lambda px, py: None, size=10)
    ).drop("elevation")
    assert_same_rows(
        terrain.slope_and_aspect_at(all_cells, dem, grids),
        terrain.slope_and_aspect(dem, grids, tile_size=4),
    )


@pytest.mark.parametrize(("tile_size", "rounds_per_pass"), [(256, 32), (4, 3)])
def test_fill_voids_matches_reference_implementation(spark, tile_size, rounds_per_pass):
    cells = [
        *make_random_terrain(0.97),
        {"grid_id": 1, "px": 50, "py": 50, "elevation": None},
    ]
    elevations = {(cell["px"], cell["py"]): cell["elevation"] for cell in cells}
    known = {
        cell: value
        for cell, value in elevations.items()
        if value is not None and not math.isnan(value)
    }
    voids, fill_rounds = elevations.keys() - known.keys(), {}
    for round_number in range(1, len(cells)):
        neighbours = {
            (x, y): [
                known[coord]
                for coord in ((x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1))
                if coord in known
            ]
            for x, y in voids
        }
        filled = {
            cell: sum(values) / len(values)
            for cell, values in neighbours.items()
            if values and cell not in known
        }
        known |= filled
        fill_rounds |= dict.fromkeys(filled, round_number)
    assert max(fill_rounds.values()) > 6
    result = fill_voids(table(spark, "dem", cells), tile_size, rounds_per_pass)
    assert_same_rows(
        result, [(1, *cell, known.get(cell), fill_rounds.get(cell)) for cell in voids]
    )


@pytest.mark.parametrize("limit", ["1000000", "10"])
def test_radar_on_flat_terrain_needs_no_correction_at_reference_angle(
    spark, site, grids, set_option, limit
):
    set_option(BROADCAST_LIMIT_KEY, limit)
    # The incidence angle increases eastward, so its direction of steepest descent is west (270 degrees).
    angles = {
        (0, 0): 35.0,
        (1000, 0): 36.0,
        (-1000, 0): 34.0,
        (0, 1000): 35.0,
        (0, -1000): 35.0,
    }
    pixels = [
        {"scene_id": 1, "px": px, "py": py, "vv": -10.0, "vh": -20.0, "angle": angle}
        for (px, py), angle in angles.items()
    ]
    scene = table(
        spark,
        "scenes",
        [{**FOOTPRINT, "scene_id": 1, "acquired_at": parse_timestamp("2024-01-01")}],
    )
    inputs = (scene, grids, table(spark, "radar_pixels", pixels))
    assert_same_rows(radar.look_directions(*inputs), [(1, 1, 270.0)])

    flat_dem = table(spark, "dem", make_elevation_grid(1, lambda px, py: 0.0))
    gamma = 0.1 / math.cos(math.radians(35))
    expected = (
        0.1,
        0.01,
        -10.0,
        -20.0,
        35.0,
        gamma,
        gamma / 10,
        gamma,
        gamma / 10,
        -10.0,
    )
    assert_same_rows(
        radar.radar_features(site, *inputs, flat_dem).select("variable", "value"),
        list(zip(radar.RADAR_VARIABLES, expected)),
    )
    nadir_result = radar.radar_features(
        site, *inputs, flat_dem, ["VV_gamma0_norm"], reference_angle=0
    ).select("value")
    assert_same_rows(nadir_result, [(0.1 / math.cos(math.radians(35)) ** 3,)])


def test_local_incidence_angle_and_legacy_layover_shadow_flags_on_slopes(spark):
    slopes = create_df(
        spark,
        "slope double, aspect double",
        [(10.0, 90.0), (10.0, 270.0), (50.0, 90.0), (50.0, 270.0)],
    )
    angle = lit(35.0)
    slope = col("slope")
    aspect = col("aspect")
    local_angle = degrees(
        acos(backscatter.local_incidence_cosine(angle, lit(90.0), slope, aspect))
    )
    assert_same_rows(
        slopes.select(
            local_angle,
            backscatter.is_layover(angle, slope, aspect),
            backscatter.is_shadow(angle, slope),
        ),
        [
            (25.0, False, True),
            (45.0, False, True),
            (15.0, True, False),
            (85.0, False, False),
        ],
    )


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    grids = (
        arrow_table("grids", [])
        .drop_columns(["west", "north"])
        .append_column("north", pa.array([], pa.string()))
    )
    pq.write_table(grids, tmp_path / "grids.parquet")
    with pytest.raises(
        SchemaError,
        match="west should be double but is absent; north should be double but is string",
    ):
        Tables(spark, str(tmp_path)).check("grids")
