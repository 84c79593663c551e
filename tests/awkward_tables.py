"""Build a copy of the input tables with edge-case values for each column type injected into some rows.

All names and texts here are synthetic test data.
"""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import arrow_table, connect_duckdb
from vadose.schemas import TABLES


def _inject_values_sql(
    column: str, hash_key: str, num_buckets: int, *values: str
) -> str:
    """Build SQL that sets ``column`` to each value in about 1 in ``num_buckets`` rows, by hashing ``hash_key``."""
    cases = " ".join(f"WHEN {index} THEN {value}" for index, value in enumerate(values))
    return f"CASE hash({hash_key}, '{column}') // 7 % {num_buckets} {cases} ELSE {column} END AS {column}"


_NON_FINITE_LITERALS = ("'nan'::DOUBLE", "'inf'::DOUBLE", "'-inf'::DOUBLE")
_NETWORK_REPLACEMENT = _inject_values_sql(
    "network",
    "network",
    12,
    "'a/b'",
    "'_x'",
    "''",
    "'007'",
    "'..'",
    "'n.part-00001'",
    "'Ü %2F+, \"q\":'",
)
_PIXEL_KEY = "scene_id, px, py"
# Shift each grid's origin so that its cells fall on both sides of zero and therefore cross tile boundaries.
_SHIFTED_PIXEL_COORDS = "px - 128 AS px, py - 128 AS py"

_COLUMN_REPLACEMENTS = {
    "sensors": [
        _NETWORK_REPLACEMENT,
        _inject_values_sql(
            "station",
            "station",
            20,
            "''",
            "' padded '",
            "'a,\"b\"'",
            "E'two\\nlines'",
            "E'cr\\r\\nlf'",
            "'back\\'",
        ),
        _inject_values_sql(
            "variable", "sensor_key", 40, "'Soil Moisture'", "'snow_depth'"
        ),
        _inject_values_sql(
            "latitude",
            "sensor_key",
            70,
            *_NON_FINITE_LITERALS,
            "90",
            "89.99",
            "-89.999",
            "0",
        ),
        _inject_values_sql(
            "longitude",
            "sensor_key",
            70,
            *_NON_FINITE_LITERALS,
            "179.999",
            "-179.999",
            "180",
            "1e-7",
        ),
        *(
            _inject_values_sql(name, "sensor_key", 30, *_NON_FINITE_LITERALS)
            for name in ("elevation", "depth_from", "depth_to")
        ),
    ],
    "observations": [
        _NETWORK_REPLACEMENT,
        _inject_values_sql("sensor_key", "sensor_key", 50, "-sensor_key"),
        _inject_values_sql(
            "variable", "sensor_key, ts", 200, "'soil_moisture'", "'other'"
        ),
        _inject_values_sql(
            "value", "sensor_key, ts", 300, *_NON_FINITE_LITERALS, "0", "1"
        ),
        _inject_values_sql(
            "quality_flag",
            "sensor_key, ts",
            200,
            "''",
            "' G , D02,,G '",
            "' , '",
            "'none'",
            "'g'",
            "'é'",
        ),
        _inject_values_sql(
            "ts",
            "sensor_key, ts",
            2000,
            "TIMESTAMP '2025-03-09 02:30:00'",
            "TIMESTAMP '2025-01-31 23:59:59.999999'",
        ),
    ],
    "grids": [
        "west + 128 * cell_deg AS west, north - 128 * cell_deg AS north",
        _inject_values_sql("grid_id", "grid_id", 15, "-grid_id"),
    ],
    "scenes": [
        _inject_values_sql(
            "collection", "scene_id", 80, "'optical'", "'radar'", "'lidar'"
        ),
        _inject_values_sql("cloud_pct", "scene_id", 50, "'nan'::DOUBLE", "20"),
        _inject_values_sql(
            "polarisations", "scene_id", 40, "['VV', NULL]", "[NULL, 'VH', 'VV']"
        ),
        *(
            f"CASE hash(scene_id) % 60 WHEN 0 THEN {bound} WHEN 1 THEN {name} + {bound} / 20 ELSE {name} END AS {name}"
            for name, bound in (
                ("min_lon", -180),
                ("min_lat", -90),
                ("max_lon", 180),
                ("max_lat", 90),
            )
        ),
    ],
    "optical_pixels": [
        _SHIFTED_PIXEL_COORDS,
        _inject_values_sql("b8", _PIXEL_KEY, 60, *_NON_FINITE_LITERALS, "0"),
        _inject_values_sql("qa60", _PIXEL_KEY, 60, "-1", "512"),
    ],
    "radar_pixels": [
        _SHIFTED_PIXEL_COORDS,
        *(
            _inject_values_sql(name, _PIXEL_KEY, 80, *_NON_FINITE_LITERALS)
            for name in ("vv", "vh", "angle")
        ),
    ],
    "dem": [
        _SHIFTED_PIXEL_COORDS,
        _inject_values_sql("elevation", "grid_id, px, py", 150, *_NON_FINITE_LITERALS),
    ],
    "daily_history": [
        _inject_values_sql(
            "sm_mean", "sensor_key, date", 300, *_NON_FINITE_LITERALS, "0", "1"
        )
    ],
    "members": [
        _inject_values_sql(
            "lines",
            "member_id",
            25,
            "[]",
            "[NULL] || lines",
            "['lon 120.5', '# station 10.5 20.5']",
            "['  # station 1 2.5', 'LAT .5', 'x 7 8', 'long -170']",
            "['t', ',1,2', '1e1\t2.5e1,x']",
            "['latitude: 91 latitude: 5', 'Latitude=4.', 'LONGITUDE :-0']",
        ),
        _inject_values_sql(
            "file_path",
            "member_id",
            40,
            "'N/S/sm_dir/'",
            "'N\\S\\sm_dir\\'",
            "'_N_/..a.b.csv'",
            "'only.stm'",
            "'N/...csv'",
        ),
    ],
}

_DAILY_HEADER = (
    ",sensor_id,network,station,sensor_name,latitude,longitude,a,b,c,d,e,f,g"
)
_EXTRA_ROWS = {
    "csv_files": [
        {
            "path": "data/asia/extracted_data/mean/ODD.csv",
            "content": (
                f'{_DAILY_HEADER},2024-01-02,"2024-01-01",2024-02-30,2024-1-3,geometry\r\n'
                '0,0,ODD," ",p,1.50,2,,,,,,,, 0.25 ,1d,3,4,POINT (2 1.5)\r\n'
                '1,1,ODD,"a,""b""",p,15e-1,2.0,,,,,,,,NaN,"0.5",inf,"0,5",\r\n'
                '2,2,ODD,"cut, inside'
            ),
        },
        {
            "path": "data/asia/extracted_data/mean/NO_DATES.csv",
            "content": f"{_DAILY_HEADER},geometry\n0,0,N,S,p,1,2\n",
        },
        {"path": "data/asia/extracted_data/mean/NARROW.csv", "content": "a,b\n1,2\n"},
        {
            "path": "other/asia/extracted_data/mean/N.csv",
            "content": f"{_DAILY_HEADER},2024-01-01,g\n0,0,N,S,p,1,2\n",
        },
        {
            "path": "data/satellite_data/asia/NDVI/ODD.csv",
            "content": "network,station,Latitude,Longitude,2024-03-01,note,2024-01-01,2024-01-02\nN,,1,2,4,9,1,\nN\n",
        },
    ],
}


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    connection = connect_duckdb(source_dir)
    for name in TABLES:
        replace_clause = (
            f"REPLACE ({', '.join(_COLUMN_REPLACEMENTS[name])})"
            if name in _COLUMN_REPLACEMENTS
            else ""
        )
        extra_rows = arrow_table(name, _EXTRA_ROWS.get(name, []))
        modified_table = (
            connection.sql(f"SELECT * {replace_clause} FROM {name}")
            .to_arrow_table()
            .cast(extra_rows.schema)
        )
        pq.write_table(
            pa.concat_tables([modified_table, extra_rows]),
            f"{target_dir}/{name}.parquet",
        )
