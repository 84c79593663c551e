"""Tests for coordinate extraction rules and catalog reports, using synthetic files."""

import pytest

from tests.support import assert_same_rows, create_df, table, sorted_tuples
from vadose.operators import catalog, catalog_reports

STANDARD_NAME = "N/S/N_N_S_sm_0.050000_0.100000_Probe_20240101_20240103.stm"

CASCADE_CASES = [
    (
        ["Latitude: 13.5", "longitude = 2.5", "latitude: 14.5", "latitude: 99"],
        None,
        (14.5, 2.5, "header"),
    ),
    (["latitude: 0", "longitude: 0"], None, (0.0, 0.0, "header")),
    (
        ["N N Hill 13.54760 2.69610 250.00 0.05 0.10 Probe"],
        None,
        (13.5476, 2.6961, "metadata"),
    ),
    (
        ["N N Hill2 13.54760 2.69610 250.00 0.05 0.10 Probe"],
        None,
        (2.0, 13.5476, "metadata"),
    ),
    ([None, "position 120.5 35.25"], None, (35.25, 120.5, "metadata")),
    (["x,y", "# 1,2", "12.5d,3", "12.5,3.5\r"], None, (12.5, 3.5, "pattern_match")),
    ([""], STANDARD_NAME, (0.05, 0.1, "filename")),
    ([], "N/S/a_sm_0.05_0.05_7.stm", (None, None, None)),
    (["12.5,3.5"], None, (None, None, None)),
    ([*[""] * 49, "latitude: 1", "longitude: 2"], None, (None, None, None)),
]

SIMPLE_CASES = [
    (["lon 2.5", "lat 13.5"], None, (2.5, 13.5, False)),
    (["lon 120.5", "7 8", "lat .5"], None, (0.5, 120.5, False)),
    (["2024 500 45.5 170"], None, (45.5, 170.0, False)),
    (
        ["lat 5", "# station 10.5 20.5", "# location 11.5 21.5", "# station 1 2"],
        None,
        (11.5, 21.5, True),
    ),
    ([" # station 10.5 20.5"], None, (None, None, None)),
]


@pytest.mark.parametrize(
    ("method", "detail", "cases"),
    [
        ("cascade", "coordinate_source", CASCADE_CASES),
        ("simple", "used_fallback", SIMPLE_CASES),
    ],
)
def test_coordinate_extraction_rules(spark, method, detail, cases):
    rows = [
        {"member_id": n, "lines": lines, "file_path": path or "N/S/a.stm"}
        for n, (lines, path, _) in enumerate(cases)
    ]
    actual = catalog.search(table(spark, "members", rows), method).select(
        "member_id", "latitude", "longitude", detail
    )
    assert sorted_tuples(actual) == [
        (n, *expected) for n, (*_, expected) in enumerate(cases)
    ]


def test_identifiers_are_parsed_from_file_path(spark):
    paths = [
        "_NET_A\\\\Süd_1\\x.y.stm",
        "NET/top.csv",
        f"first_{'x' * 50}/S/.sm_a",
        "lonely.stm",
        "NET/S/photo.jpg",
    ]
    members = table(
        spark,
        "members",
        [{"file_path": path, "lines": []} for path in paths] + [{"lines": None}],
    )
    assert_same_rows(
        catalog.identify_sensor_files(members).select(
            "network_id", "station_id", "sensor_id"
        ),
        [("NET A", "Süd 1", "x.y"), ("NET", "top.csv", "top"), ("first", "S", ".sm_a")],
    )


def longitudes_df(spark, values: list[float]):
    return create_df(
        spark, "latitude double, longitude double", [(1.0, value) for value in values]
    )


def test_duplicate_coordinate_reports_use_exclusive_thresholds_and_half_even_rounding(
    spark,
):
    sensors = longitudes_df(
        spark, [0.0625] * 11 + [0.062] * 10 + [-0.0001] * 10 + [0.0001] * 10
    )
    assert sorted_tuples(catalog_reports.repeated_locations(sensors)) == [
        (1.0, 0.0625, 11)
    ]
    assert sorted_tuples(catalog_reports.longitude_artifacts(sensors)) == [(0.062, 21)]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.0, 1.0, 4.0], [(0, 0, 2, 2), (1, 2, 4, 1)]),
        ([3.0, 3.0], [(0, 2.5, 3, 0), (1, 3, 3.5, 2)]),
        ([], []),
    ],
)
def test_histogram_bin_edges(spark, values, expected):
    assert (
        sorted_tuples(
            catalog_reports.longitude_histogram(longitudes_df(spark, values), bins=2)
        )
        == expected
    )


def test_compare_methods_returns_four_rows_for_empty_input(spark):
    comparison = catalog_reports.compare_methods(table(spark, "members", []))
    assert (
        sorted_tuples(comparison.drop("method", "stage"))
        == [(0, 0, 0, 0, None, None, None, None)] * 4
    )
