"""DuckDB SQL that computes each final table of ``updates`` in a single batch query."""

from vadose.plans import ground_sql, satellite_sql
from vadose.plans.satellite_sql import RASTER_VIEWS
from vadose.plans.shared_sql import GROUND_VIEWS, mask_invalid_moisture

OBSERVATION_UPSERT = f"""
WITH {GROUND_VIEWS}
SELECT sensor_key, ts, v AS value, quality_flag, delivered_at FROM readings
QUALIFY row_number() OVER (
    PARTITION BY sensor_key, ts ORDER BY delivered_at DESC, v DESC NULLS LAST, quality_flag DESC NULLS LAST
) = 1
"""

DAILY_INCREMENTAL_REFRESH = f"""
WITH {GROUND_VIEWS}
SELECT sensor_key, date, count(v) AS reading_count, {mask_invalid_moisture("avg(v)")} AS sm_mean,
    CASE WHEN min(delivered_at) >= '2025-03-01' THEN 'inserted' WHEN max(delivered_at) >= '2025-03-01' THEN 'updated'
        ELSE 'unchanged' END AS refresh_action
FROM moisture_readings GROUP BY sensor_key, date
"""

STREAM_DAILY_STATISTICS = f"""
WITH {GROUND_VIEWS}
SELECT sensor_key, date, count(v) AS reading_count, {mask_invalid_moisture("avg(v)")} AS sm_mean, {mask_invalid_moisture("min(v)")} AS sm_min,
    {mask_invalid_moisture("max(v)")} AS sm_max, {mask_invalid_moisture("stddev_pop(v)")} AS sm_std
FROM moisture_readings GROUP BY sensor_key, date
"""

STREAM_LATEST_READING = """
SELECT sensor_key, s.network, station, latitude, longitude, ts, value
FROM sensors s JOIN observations USING (sensor_key) WHERE s.variable = 'soil_moisture' AND value BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY sensor_key ORDER BY ts DESC, delivered_at DESC, value DESC) = 1
"""

STREAM_REPORTING_SESSIONS = """
WITH pauses AS (
    SELECT sensor_key, ts, ts > lag(ts) OVER (PARTITION BY sensor_key ORDER BY ts) + INTERVAL 36 HOURS AS is_break
    FROM observations WHERE isfinite(value) AND value NOT IN (-9999, -999)
),
numbered AS (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY sensor_key ORDER BY ts) AS session FROM pauses)
SELECT sensor_key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS reading_count
FROM numbered GROUP BY sensor_key, session
"""

STREAM_LATE_AND_REPEATED = f"""
WITH {GROUND_VIEWS},
kinds AS (
    SELECT continent, network, date, delivered_at > ts + INTERVAL 168 HOURS AS is_late,
        row_number() OVER (PARTITION BY continent, network, sensor_key, ts, v ORDER BY delivered_at) > 1 AS is_repeat
    FROM readings
)
SELECT continent, network, date, count(*) FILTER (NOT is_late AND NOT is_repeat) AS accepted_count,
    count(*) FILTER (NOT is_late AND is_repeat) AS repeat_count, count(*) FILTER (is_late) AS late_count
FROM kinds GROUP BY continent, network, date
"""

STREAM_NDVI_AT_SITES = f"WITH {RASTER_VIEWS} SELECT * FROM ndvi_samples"

# The final results of these streaming queries must match their batch equivalents.
STREAM_DAILY_MEDIANS = ground_sql.DAILY_STATISTICS
STREAM_OPTICAL_FEATURES = satellite_sql.OPTICAL_FEATURES_JOB
STREAM_RADAR_FEATURES = satellite_sql.RADAR_FEATURES_JOB
