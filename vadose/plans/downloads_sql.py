"""DuckDB SQL equivalents of the run-log queries in ``downloads``. The rest read zip archives, which SQL can't open."""

from vadose.plans.updates_sql import OBSERVATION_UPSERT

PENDING_WORK = """
WITH items AS (
    SELECT DISTINCT continent, network, unnest(['mean', 'max', 'min', 'std', 'median']) AS statistic FROM sensors
)
SELECT continent, network, statistic, count(DISTINCT run_id) FILTER (status = 'failed') AS failed_runs,
    max(logged_at) AS last_attempt
FROM items LEFT JOIN run_log USING (continent, network, statistic)
GROUP BY continent, network, statistic HAVING count(*) FILTER (status = 'success') = 0
"""

RUN_SUMMARY = """
WITH entries AS (SELECT DISTINCT * FROM run_log),
scoped AS (
    SELECT run_id, 'archive' AS scope, archive, status FROM entries
    UNION ALL SELECT run_id, 'total', '*', status FROM entries
)
SELECT run_id, scope, archive, count(*) FILTER (status = 'success') AS success_count,
    count(*) FILTER (status = 'skipped') AS skipped_count, count(*) FILTER (status = 'failed') AS failed_count
FROM scoped GROUP BY run_id, scope, archive
"""

# Onboarding summary, with a null sensor_key for new sensors. SQL can't extract archives, so this reads the
# sensor_files and file_readings views, which hold the results of archive_sensor_metadata and archive_readings_load.
ONBOARDED_SENSORS = f"""
WITH files AS (
    SELECT *, struct_pack(
        continent := split_part(archive, '/', 2), network, station, variable, depth_from, depth_to, instrument
    ) AS identity
    FROM sensor_files JOIN (
        VALUES ('sm', 'soil_moisture'), ('ts', 'soil_temperature'), ('ta', 'air_temperature'), ('p', 'precipitation')
    ) names(variable_code, variable) USING (variable_code)
),
registered AS (
    SELECT struct_pack(continent, network, station, variable, depth_from, depth_to, instrument) AS identity,
        min(sensor_key) AS sensor_key
    FROM sensors GROUP BY ALL
),
downloaded AS (
    SELECT identity, ts, value FROM files JOIN file_readings USING (archive, file_path) JOIN archives ON path = archive
    QUALIFY row_number() OVER (
        PARTITION BY identity, ts ORDER BY modified_at DESC, archive DESC, file_path DESC, line_no DESC
    ) = 1
),
stored AS (
    FROM downloaded UNION ALL
    SELECT identity, ts, value FROM registered JOIN ({OBSERVATION_UPSERT}) USING (sensor_key)
    ANTI JOIN downloaded USING (identity, ts)
)
SELECT unnest(identity), sensor_key, sensor_key IS NULL AS is_new, file_count,
    coalesce(n, 0) AS reading_count, value_sum
FROM (SELECT identity, count(*) AS file_count FROM files GROUP BY ALL) LEFT JOIN registered USING (identity)
LEFT JOIN (SELECT identity, count(*) AS n, sum(value) AS value_sum FROM stored GROUP BY ALL) USING (identity)
"""
