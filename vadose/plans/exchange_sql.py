"""DuckDB SQL equivalents of the ``exchange`` queries, computed without file I/O."""

from vadose.plans.satellite_sql import SATELLITE_FEATURES_JOB
from vadose.plans.shared_sql import GROUND_VIEWS, parse_decimal, mask_invalid_moisture


def _wide_views(
    path_pattern: str, key_column: str, leading_columns: int, trailing_columns: int
) -> str:
    """Build the CTEs ``records`` (one row per line of the matching files) and ``entries`` (date columns unpivoted)."""
    return rf"""
    split_lines AS (
        SELECT path, generate_subscripts(lines, 1) - 2 AS row_no, unnest(lines) AS line
        FROM (SELECT path, regexp_extract_all(content, '[^\r\n]+') AS lines FROM csv_files)
        WHERE regexp_full_match(path, '{path_pattern}')
    ),
    records AS (
        SELECT unnest(regexp_extract(path, '{path_pattern}', ['continent', '{key_column}', 'network'])), path, row_no, [
            if(cell LIKE ',"%', replace(regexp_replace(cell[3:], '"$', ''), '""', '"'), cell[2:])
            FOR cell IN regexp_extract_all(',' || line, ',("([^"]|"")*("|$)|[^,]*)')
        ] AS cells
        FROM split_lines
    ),
    header_labels AS (
        SELECT path, unnest(cells) AS label, generate_subscripts(cells, 1) AS place, len(cells) AS width
        FROM records WHERE row_no = -1
    ),
    entries AS (
        SELECT records.*, label, {parse_decimal("trim(cells[place])")} AS value,
            CASE WHEN regexp_full_match(label, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST(label AS DATE) END AS date
        FROM records JOIN header_labels USING (path)
        WHERE row_no >= 0 AND place > {leading_columns} AND place <= width - {trailing_columns}
    )"""


_DAILY_ENTRIES = _wide_views(
    r"data/([^/]+)/extracted_data/([^/]+)/([^/]+)\.csv", "statistic", 14, 1
)
_FEATURE_ENTRIES = _wide_views(
    r"data/satellite_data/([^/]+)/([^/]+)/([^/]+)\.csv", "variable", 4, 0
)
_DAILY_VALUES = f"""{_DAILY_ENTRIES},
daily_values AS (
    SELECT continent, statistic, network, row_no, label, date, nullif(cells[4], '') AS station,
        {parse_decimal("trim(cells[6])")} AS latitude, {parse_decimal("trim(cells[7])")} AS longitude, value
    FROM entries
)"""

WIDE_CSV_TO_LONG = f"WITH {_DAILY_VALUES} SELECT * FROM daily_values"

SITE_ROLLUP_JOB = f"""
WITH {_DAILY_VALUES}
SELECT continent, statistic, network, latitude, longitude, date,
    arg_min(station, row_no) FILTER (trim(station) <> '') AS station, avg(value) AS agg_mean, min(value) AS agg_min,
    max(value) AS agg_max, median(value) AS agg_median, stddev_samp(value) AS agg_std
FROM daily_values WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
"""

ROLLUP_FEATURES_RESUME_JOB = f"""
SELECT 'rollup' AS stage, continent, network, statistic || '/' || roll_up AS table_name,
    if(statistic = 'mean', 'skipped', 'success') AS status, count(DISTINCT (latitude, longitude)) AS site_count,
    count(value) AS value_count
FROM ({SITE_ROLLUP_JOB}) UNPIVOT INCLUDE NULLS (value FOR roll_up IN (agg_mean, agg_min, agg_max, agg_median, agg_std))
GROUP BY continent, network, statistic, roll_up
UNION ALL
SELECT 'features', continent, network, variable,
    if(regexp_full_match(variable, 'B[0-9]+|NDVI|NDWI|NBR|MSI'), 'skipped', 'success'), site_count, value_count
FROM ({SATELLITE_FEATURES_JOB})
"""

STATION_LIST_SCAN = f"""
WITH {_DAILY_ENTRIES}
SELECT continent, network, {parse_decimal("trim(cells[6])")} AS latitude, {parse_decimal("trim(cells[7])")} AS longitude,
    coalesce(arg_min(cells[4], row_no) FILTER (trim(cells[4]) <> ''), '') AS station
FROM records
WHERE statistic = 'mean' AND row_no >= 0 AND path IN (SELECT path FROM header_labels WHERE width > 14)
GROUP BY 1, 2, 3, 4 HAVING latitude IS NOT NULL AND longitude IS NOT NULL
"""

FEATURE_GAP_FILL_JOB = f"""
WITH {_FEATURE_ENTRIES},
steps AS (
    SELECT *, row_number() OVER (PARTITION BY path, row_no ORDER BY date) AS step FROM entries WHERE date IS NOT NULL
),
anchored AS (
    SELECT *, max([step, value]) FILTER (value IS NOT NULL) OVER (PARTITION BY path, row_no ORDER BY step) AS a,
        min([step, value]) FILTER (value IS NOT NULL) OVER (PARTITION BY path, row_no ORDER BY step DESC) AS b
    FROM steps
)
SELECT continent, variable, network, row_no, date, cells[2] AS station, value,
    coalesce(value, (a[2] * (b[1] - step) + b[2] * (step - a[1])) / (b[1] - a[1]), a[2]) AS filled
FROM anchored
"""

_SENSOR_SERIES = """
series AS (SELECT sensor_key, list(sm_mean ORDER BY date) AS cells FROM calendar_days GROUP BY sensor_key)"""

EXPORT_WIDE_CSV = f"""
WITH {GROUND_VIEWS}, {_SENSOR_SERIES}
SELECT continent, network, sensor_id, station, first_date, last_date, days + 15 AS column_count, cells
FROM moisture_sensors JOIN calendars USING (continent, network) JOIN series USING (sensor_key)
"""

EXPORT_GEOJSON = f"""
WITH {GROUND_VIEWS}, {_SENSOR_SERIES}
SELECT continent, network, sensor_id, station, if(isfinite(latitude + longitude), longitude, NULL) AS x,
    if(isfinite(latitude + longitude), latitude, NULL) AS y, 13 + len(cells) AS property_count,
    list_count(cells) AS valid_days, list_sum(cells) AS value_sum
FROM moisture_sensors JOIN series USING (sensor_key)
"""

EXPORT_GEOPARQUET = """
SELECT sensor_key, continent, network, station, variable, latitude, longitude,
    CASE WHEN isfinite(latitude + longitude)
        THEN hex(ST_AsWKB(('POINT (' || longitude || ' ' || latitude || ')')::GEOMETRY)) END AS geometry_hex
FROM sensors
"""

EXPORT_PARTITIONED = f"""
WITH {GROUND_VIEWS},
first_exported AS (
    SELECT * FROM moisture_readings
    QUALIFY delivered_at < '2025-02-01' OR min(delivered_at) OVER (PARTITION BY continent, network) >= '2025-02-01'
),
stored AS (
    SELECT 'mean' AS statistic, continent, network, date, {mask_invalid_moisture("avg(v)")} AS v
    FROM moisture_readings GROUP BY continent, network, sensor_key, date
    UNION ALL
    SELECT 'max', continent, network, date, {mask_invalid_moisture("max(v)")}
    FROM first_exported GROUP BY continent, network, sensor_key, date
)
SELECT statistic, continent, network, count(*) AS row_count, count(v) AS value_count, sum(v) AS value_sum,
    max(date) AS last_date
FROM stored GROUP BY statistic, continent, network
"""

DAILY_LONG_EXPORT_JOB = f"""
WITH {GROUND_VIEWS}
SELECT continent, network, sensor_id, date, station, raw_mean AS soil_moisture, latitude, longitude
FROM moisture_sensors JOIN sensor_days USING (continent, network, sensor_key) WHERE raw_mean IS NOT NULL
"""

SENSOR_PROFILE_JOB = f"""
WITH {GROUND_VIEWS}
SELECT sensor_key, continent, sensor_id, network, station, instrument AS sensor_nm, latitude AS lat, longitude AS lon,
    elevation, depth_from, depth_to, clay_fraction AS clay_frac, sand_fraction AS sand_frac, silt_fraction AS silt_frac,
    organic_carbon AS org_carbon, sm_mean, sm_std, sm_min, sm_max, sm_median, valid AS data_count, coverage AS data_cov,
    days - valid AS invalid_ct, raw_min AS orig_min, raw_max AS orig_max
FROM profiles
"""

_CLASSES = ", ".join(
    f"coalesce({name}, 'Unknown') AS {name}"
    for name in (
        "climate_kg",
        "climate_insitu",
        "lc_2000",
        "lc_2005",
        "lc_2010",
        "lc_insitu",
    )
)

DAILY_POINT_LAYER_JOB = f"""
WITH {GROUND_VIEWS},
days AS (
    SELECT sensor_key, date, avg(v) AS sm_mean, max(v) AS sm_max, min(v) AS sm_min, stddev_samp(v) AS sm_std
    FROM readings GROUP BY sensor_key, date
)
SELECT days.*, network, station, latitude, longitude, elevation, clay_fraction, sand_fraction, silt_fraction,
    organic_carbon,
    saturation, coalesce(instrument, 'Unknown') AS instrument, variable, {_CLASSES}, timerange_from, timerange_to
FROM days JOIN sensors USING (sensor_key) WHERE lower(variable) IN ('soil_moisture', 'soil moisture')
"""
