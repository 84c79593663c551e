"""DuckDB SQL equivalents of the ``monitoring`` queries, written for readability on small tables, not for scale."""

from vadose.plans import ground_sql
from vadose.plans.shared_sql import GROUND_VIEWS, SITE, great_circle_km

_HISTORY = (
    "history AS (SELECT DISTINCT * FROM daily_history WHERE sm_mean BETWEEN 0 AND 1)"
)
_SITE_DAYS = f"site_days AS (SELECT {SITE}, date, surface_moisture AS v FROM ({ground_sql.SOIL_WATER_INDEX}))"

DROUGHT_MONITOR_JOB = f"""
WITH {GROUND_VIEWS}, {_HISTORY},
seasons AS (
    SELECT date, (date - to_years(years_back::INT))::DATE + apart::INT AS earlier
    FROM (SELECT DISTINCT date FROM valid_days), range(1, 30) y(years_back), range(-15, 16) d(apart)
),
baselines AS (
    SELECT d.sensor_key, d.date, count(*) AS n, median(h.sm_mean) AS middle,
        sum(if(abs(h.sm_mean - d.sm_mean) < 1e-9, 50, if(h.sm_mean < d.sm_mean, 100, 0))) AS points
    FROM valid_days d JOIN seasons s USING (date) JOIN history h ON h.sensor_key = d.sensor_key AND h.date = s.earlier
    GROUP BY ALL
)
SELECT sensor_key, date, sm_mean, coalesce(n, 0) AS baseline_days, if(n >= 20, middle, NULL) AS normal,
    sm_mean - normal AS anomaly, if(n >= 20, points / n, NULL) AS percentile,
    CASE WHEN baseline_days < 20 THEN 'unknown' WHEN points <= 2 * n THEN 'exceptional'
        WHEN points <= 5 * n THEN 'extreme' WHEN points <= 10 * n THEN 'severe'
        WHEN points <= 20 * n THEN 'moderate' ELSE 'none' END AS drought_class
FROM valid_days LEFT JOIN baselines USING (sensor_key, date)
"""

GRIDDED_MOISTURE_JOB = f"""
WITH {_SITE_DAYS},
positions AS (
    SELECT DISTINCT latitude, longitude FROM site_days
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude, longitude) <> (0, 0)
),
reached AS (
    SELECT *, {great_circle_km("latitude", "longitude", "(90 - (py + 0.5) / 4)", "((px + 0.5) / 4 - 180)")} AS d
    FROM positions JOIN range(720) y(py) ON abs(90 - (py + 0.5) / 4 - latitude) < 1, range(1440) x(px)
)
SELECT px, py, date, count(*) AS site_count, min(d) AS nearest_km,
    sum(v / pow(greatest(d, 1), 2)) / sum(1 / pow(greatest(d, 1), 2)) AS soil_moisture
FROM site_days JOIN reached USING (latitude, longitude) WHERE d <= 50 GROUP BY ALL
"""

DRYDOWN_RATES = f"""
WITH {GROUND_VIEWS},
known AS (
    SELECT sensor_key, date, sm_mean, min(sm_mean) OVER (PARTITION BY sensor_key) - 0.01 AS residual
    FROM sensor_days WHERE sm_mean IS NOT NULL
),
rain AS (
    SELECT sensor_key, date, precipitation
    FROM moisture_sensors JOIN ({ground_sql.STATION_MULTI_VARIABLE_DAILY}) USING (continent, network, station)
),
rises AS (
    SELECT a.sensor_key, a.date, a.sm_mean - b.sm_mean AS rise
    FROM known a JOIN known b ON b.sensor_key = a.sensor_key AND b.date = a.date - 1
),
wet AS (
    SELECT sensor_key, date FROM rain FULL JOIN rises USING (sensor_key, date)
    WHERE coalesce(round(precipitation, 9) >= 1, round(rise, 9) >= 0.01)
),
dry AS (
    SELECT *, date - (row_number() OVER (PARTITION BY sensor_key ORDER BY date))::INT AS run
    FROM known ANTI JOIN wet USING (sensor_key, date)
),
runs AS (
    SELECT sensor_key, min(dry.date) - 1 AS date, regr_slope(ln(sm_mean - residual), dry.date - run) AS slope
    FROM dry GROUP BY sensor_key, run HAVING count(*) >= 5
),
drydowns AS (SELECT *, if(slope < -1e-6, -1 / slope, NULL) AS tau FROM runs SEMI JOIN wet USING (sensor_key, date))
SELECT sensor_key, count(slope) AS drydown_count, count(tau) AS falling_count, residual, median(tau) AS tau_days
FROM moisture_sensors LEFT JOIN (SELECT DISTINCT sensor_key, residual FROM known) USING (sensor_key)
LEFT JOIN drydowns USING (sensor_key) GROUP BY sensor_key, residual
"""

SENSOR_LEVEL_SHIFTS = f"""
WITH {GROUND_VIEWS}, {_HISTORY},
steps AS (
    SELECT sensor_key, continent, network, station, date, avg(sm_mean) OVER later - avg(sm_mean) OVER earlier AS step
    FROM history JOIN moisture_sensors USING (sensor_key)
    WINDOW later AS (PARTITION BY sensor_key ORDER BY date RANGE BETWEEN CURRENT ROW AND INTERVAL 29 DAYS FOLLOWING),
        earlier AS (
            PARTITION BY sensor_key ORDER BY date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        )
    QUALIFY count(*) OVER later >= 20 AND count(*) OVER earlier >= 20
),
shifts AS (
    SELECT a.sensor_key, date, a.step, count(*) AS neighbour_count, a.step - median(b.step) AS shift
    FROM steps a JOIN steps b USING (continent, network, station, date)
    WHERE a.sensor_key <> b.sensor_key GROUP BY a.sensor_key, date, a.step
)
SELECT * FROM shifts a WHERE 0.05 - abs(shift) < 1e-9 AND NOT EXISTS (
    FROM shifts b WHERE b.sensor_key = a.sensor_key AND abs(b.shift) > 0.04 AND abs(b.date - a.date) <= 30
    AND if(abs(abs(b.shift) - abs(a.shift)) < 1e-9, b.date < a.date, abs(b.shift) > abs(a.shift))
)
"""

HOMOGENISED_HISTORY_JOB = f"""
WITH {_HISTORY},
found AS (SELECT s.*, continent, network, station FROM ({SENSOR_LEVEL_SHIFTS}) s JOIN sensors USING (sensor_key)),
own AS (
    SELECT * FROM found a WHERE neighbour_count >= 3 OR NOT EXISTS (
        FROM found b WHERE b.continent = a.continent AND b.network = a.network AND b.station = a.station
        AND b.neighbour_count < 3 AND abs(b.date - a.date) <= 30 AND a.shift * b.shift < 0
        AND [round(abs(b.shift), 9), round(abs(b.step), 9)] >= [round(abs(a.shift), 9), round(abs(a.step), 9)]
    )
),
adjusted AS (
    SELECT h.sensor_key, h.date, h.sm_mean AS measured, coalesce(sum(own.shift), 0) AS adjustment
    FROM history h LEFT JOIN own ON own.sensor_key = h.sensor_key AND own.date > h.date GROUP BY ALL
)
SELECT sensor_key, date, least(greatest(measured + adjustment, 0), 1) AS sm_mean, measured, adjustment FROM adjusted
"""

REPRESENTATIVE_SITES = f"""
WITH {_SITE_DAYS},
differences AS (
    SELECT *, (v - avg(v) OVER day) / avg(v) OVER day AS difference FROM site_days
    WINDOW day AS (PARTITION BY continent, network, date) QUALIFY count(*) OVER day >= 3 AND avg(v) OVER day > 0
),
scores AS (
    SELECT {SITE}, count(*) AS day_count, avg(difference) AS mean_difference, stddev_samp(difference) AS std_difference,
        sqrt(pow(mean_difference, 2) + pow(std_difference, 2)) AS score
    FROM differences GROUP BY {SITE} HAVING count(*) >= 10
)
SELECT *, row_number() OVER (PARTITION BY continent, network ORDER BY round(score, 9), latitude, longitude) AS place
FROM scores
"""
