"""Shared test helpers for building small tables and archives and comparing results."""

import datetime
import io
import math
import zipfile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vadose.schemas import TABLES

NAN, INF = math.nan, math.inf

_DEFAULTS = {
    "observations": {
        "sensor_key": 1,
        "continent": "africa",
        "network": "NET",
        "variable": "soil_moisture",
    },
    "sensors": {
        "continent": "africa",
        "network": "NET",
        "station": "Hill",
        "variable": "soil_moisture",
        "latitude": 10.0,
        "longitude": 2.0,
    },
    "members": {
        "archive": "data/africa/a.zip",
        "continent": "africa",
        "file_path": "NET/Hill/probe.stm",
    },
}


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it requires no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with defaults or nulls."""
    return pa.Table.from_pylist(
        [{**_DEFAULTS.get(name, {}), **row} for row in rows],
        to_arrow_schema(TABLES[name]),
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def reading(
    ts: str, value: float | None, delivery_ts: str | None = None, **columns
) -> dict:
    return {
        "ts": parse_timestamp(ts),
        "value": value,
        "delivered_at": parse_timestamp(delivery_ts or ts),
        **columns,
    }


def zip_bytes(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_tree(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``tables_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        if Path(f"{tables_dir}/{name}.parquet").exists():
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
    return connection


def sorted_tuples(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows as tuples in a deterministic order that tolerates small rounding differences."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both results contain the same rows, ignoring order, with a numeric tolerance of 1e-9."""
    actual, expected = sorted_tuples(actual), sorted_tuples(expected)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if row != expected_row and not _is_close(row, expected_row)
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as {mismatches[0][0]} from {mismatches[0][1]}"


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value + 1.7e-10, 7))
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)


def _is_close(a, b) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
