"""DuckDB SQL fragments shared across query groups."""

SITE = "continent, network, latitude, longitude"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def mask_invalid_moisture(expr: str) -> str:
    """Return SQL that replaces soil-moisture values outside [0, 1] with null."""
    return f"CASE WHEN {expr} BETWEEN 0 AND 1 THEN {expr} END"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, yielding null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL}') THEN TRY_CAST({expr} AS DOUBLE) END"


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL for the haversine distance between two points, in kilometres."""
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"""


# Common table expressions over sensors and observations.
GROUND_VIEWS = f"""
readings AS (SELECT *, ts::DATE AS date, {finite_or_null("value")} AS v FROM observations),
moisture_readings AS (SELECT * FROM readings WHERE variable = 'soil_moisture'),
moisture_sensors AS (
    SELECT *, row_number() OVER (PARTITION BY continent, network ORDER BY sensor_key) - 1 AS sensor_id
    FROM sensors WHERE variable = 'soil_moisture'
),
sites AS (
    SELECT {SITE}, arg_min(station, sensor_key) AS station
    FROM moisture_sensors WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL
),
sensor_days AS (
    SELECT s.continent, s.network, sensor_key, date, avg(v) AS raw_mean, {mask_invalid_moisture("avg(v)")} AS sm_mean
    FROM moisture_sensors s JOIN readings USING (sensor_key) GROUP BY s.continent, s.network, sensor_key, date
),
valid_days AS (
    SELECT sensor_key, date, avg(v) AS sm_mean FROM moisture_readings GROUP BY ALL HAVING avg(v) BETWEEN 0 AND 1
),
calendars AS (
    SELECT continent, network, min(date) AS first_date, max(date) AS last_date, max(date) - min(date) + 1 AS days
    FROM sensor_days GROUP BY continent, network
),
calendar_days AS (
    SELECT slots.*, d.raw_mean, d.sm_mean, d.sensor_key IS NOT NULL AS is_observed
    FROM (
        SELECT continent, network, sensor_key, first_date, last_date, first_date + unnest(range(days))::INT AS date
        FROM moisture_sensors JOIN calendars USING (continent, network)
    ) slots LEFT JOIN sensor_days d ON d.sensor_key = slots.sensor_key AND d.date = slots.date
),
profiles AS (
    SELECT s.*, p.* EXCLUDE (sensor_key, valid), coalesce(valid, 0) AS valid, coalesce(days, 0) AS days,
        coalesce(100e0 * valid / days, 0) AS coverage
    FROM moisture_sensors s LEFT JOIN calendars USING (continent, network) LEFT JOIN (
        SELECT sensor_key, avg(d.sm_mean) AS sm_mean, stddev_pop(d.sm_mean) AS sm_std, min(d.sm_mean) AS sm_min,
            max(d.sm_mean) AS sm_max, median(d.sm_mean) AS sm_median, count(d.sm_mean) AS valid,
            min(raw_mean) AS raw_min, max(raw_mean) AS raw_max
        FROM sensor_days d GROUP BY sensor_key
    ) p USING (sensor_key)
)"""
