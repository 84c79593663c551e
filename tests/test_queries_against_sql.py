"""Compare every query that has a SQL equivalent against that SQL, using tables of edge-case rows."""

import importlib

import pytest

from tests.support import assert_same_rows, connect_duckdb

QUERY_MODULES = (
    "catalog",
    "downloads",
    "exchange",
    "ground",
    "monitoring",
    "reports",
    "satellite",
    "updates",
)


def _cases():
    for module_name in QUERY_MODULES:
        query_module = importlib.import_module(f"vadose.plans.{module_name}")
        for name, statement in vars(
            importlib.import_module(f"vadose.plans.{module_name}_sql")
        ).items():
            if name.isupper() and callable(
                query := getattr(query_module, name.lower(), None)
            ):
                yield pytest.param(query, statement, id=name.lower())


@pytest.mark.parametrize(("query", "statement"), list(_cases()))
def test_query_matches_reference_sql(spark, awkward_folder, query, statement):
    result = query(spark, awkward_folder)
    expected = connect_duckdb(awkward_folder).sql(statement).to_arrow_table()
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
