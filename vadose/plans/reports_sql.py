"""DuckDB SQL equivalents of the ``reports`` queries, excluding the approximate ones."""

from vadose.plans.shared_sql import GROUND_VIEWS, finite_or_null

QUALITY_REPORT = f"""
WITH {GROUND_VIEWS}
SELECT continent, network, count(*) AS sensor_count, max(days) AS calendar_days,
    sum(days - valid)::BIGINT AS invalid_days,
    avg(coverage) AS mean_coverage, count(*) FILTER (coverage > 50) AS sensors_above_half, min(raw_min) AS raw_min,
    max(raw_max) AS raw_max, min(sm_min) AS clean_min, max(sm_max) AS clean_max
FROM profiles GROUP BY continent, network
"""

NETWORK_SUMMARY = f"""
WITH {GROUND_VIEWS}
SELECT continent, network, count(*) AS sensor_count, count(DISTINCT station) AS station_count,
    min({finite_or_null("latitude")}) AS lat_min, max({finite_or_null("latitude")}) AS lat_max,
    min({finite_or_null("longitude")}) AS lon_min, max({finite_or_null("longitude")}) AS lon_max,
    min({finite_or_null("elevation")}) AS elevation_min, max({finite_or_null("elevation")}) AS elevation_max,
    min({finite_or_null("depth_from")}) AS depth_min, max({finite_or_null("depth_to")}) AS depth_max,
    min(sm_mean) AS sm_mean_min, max(sm_mean) AS sm_mean_max
FROM profiles GROUP BY continent, network
"""

STATISTIC_DISTRIBUTION = f"""
WITH {GROUND_VIEWS},
metrics AS (
    SELECT continent, network, unnest(['sm_mean', 'sm_std']) AS metric, unnest([sm_mean, sm_std]) AS v
    FROM profiles WHERE valid > 0
),
boxes AS (
    SELECT continent, network, metric, quantile_cont(v, 0.25) AS q1, median(v) AS q2, quantile_cont(v, 0.75) AS q3
    FROM metrics GROUP BY continent, network, metric
),
fenced AS (
    SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM metrics JOIN boxes USING (continent, network, metric)
)
SELECT continent, network, metric, count(*) AS sensor_count, q1, q2, q3,
    least(q1, min(v) FILTER (is_inside)) AS whisker_low,
    greatest(q3, max(v) FILTER (is_inside)) AS whisker_high, count(*) FILTER (NOT is_inside) AS outlier_count
FROM fenced GROUP BY continent, network, metric, q1, q2, q3
"""

DATASET_OVERVIEW = f"""
SELECT continent, network, variable, count(*) AS row_count, count(*) - count({finite_or_null("value")}) AS missing_count,
    count(DISTINCT sensor_key) AS sensor_count, count(DISTINCT ts) AS time_points, min(ts) AS first_ts,
    max(ts) AS last_ts
FROM observations GROUP BY continent, network, variable
"""

QUALITY_FLAG_SUMMARY = """
WITH flagged AS (
    SELECT continent, network, variable, date_trunc('month', ts)::DATE AS month_start, sensor_key,
        count(*) OVER (PARTITION BY continent, network, variable, date_trunc('month', ts)) AS all_rows,
        list_distinct([trim(c, ' ') FOR c IN string_split(quality_flag, ',') IF trim(c, ' ') <> '']) AS codes
    FROM observations
),
coded AS (SELECT *, unnest(if(len(codes) > 0, codes, ['none'])) AS code FROM flagged)
SELECT continent, network, variable, month_start, code, count(*) AS row_count,
    count(DISTINCT sensor_key) AS sensor_count,
    100e0 * count(*) / all_rows AS share_pct
FROM coded GROUP BY continent, network, variable, month_start, code, all_rows
"""

NETWORKS_WITHOUT_DATA = """
WITH wanted AS (
    SELECT DISTINCT continent, network,
        unnest(['soil_moisture', 'soil_temperature', 'air_temperature', 'precipitation']) AS variable
    FROM sensors
)
SELECT continent, network, variable, count(sensor_key) AS sensor_count,
    if(count(sensor_key) = 0, 'no_sensor', 'no_readings') AS reason
FROM wanted LEFT JOIN sensors USING (continent, network, variable)
GROUP BY continent, network, variable
HAVING count(*) FILTER (sensor_key IN (SELECT sensor_key FROM observations WHERE isfinite(value))) = 0
"""
