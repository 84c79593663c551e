"""DuckDB SQL equivalents of the ``ground`` queries, written for readability on small tables rather than for scale."""

from vadose.plans.shared_sql import (
    GROUND_VIEWS,
    SITE,
    finite_or_null,
    great_circle_km,
    mask_invalid_moisture,
)

STATIC_ATTRIBUTES = f"""
WITH {GROUND_VIEWS}
SELECT sensor_key, continent, sensor_id, network, station, instrument AS sensor_name, latitude, longitude, elevation,
    depth_from, depth_to, clay_fraction, sand_fraction, silt_fraction, organic_carbon
FROM moisture_sensors
"""

SELECT_SERIES = """
SELECT sensor_key, row_number() OVER (PARTITION BY sensor_key ORDER BY ts, value) AS seq, station, depth_from, ts, value
FROM sensors s JOIN observations USING (sensor_key)
WHERE s.network = 'OROVANE' AND replace(lower(s.variable), '_', ' ') = 'soil moisture' AND isfinite(value)
"""

DAILY_STATISTICS = f"""
WITH {GROUND_VIEWS}
SELECT sensor_key, date, count(v) AS reading_count, {mask_invalid_moisture("avg(v)")} AS sm_mean, {mask_invalid_moisture("median(v)")} AS sm_median,
    {mask_invalid_moisture("min(v)")} AS sm_min, {mask_invalid_moisture("max(v)")} AS sm_max, {mask_invalid_moisture("sum(v)")} AS sm_sum,
    {mask_invalid_moisture("stddev_pop(v)")} AS sm_std
FROM moisture_readings GROUP BY sensor_key, date
"""

DAILY_PERCENTILES = f"""
WITH {GROUND_VIEWS},
levels AS (
    SELECT sensor_key, date, count(*) AS reading_count, quantile_cont(v, [0.1, 0.25, 0.75, 0.9]) AS q
    FROM moisture_readings WHERE v IS NOT NULL GROUP BY sensor_key, date
)
SELECT sensor_key, date, reading_count, {mask_invalid_moisture("q[1]")} AS p10, {mask_invalid_moisture("q[2]")} AS p25, {mask_invalid_moisture("q[3]")} AS p75,
    {mask_invalid_moisture("q[4]")} AS p90
FROM levels
"""

FLAG_SCREENED_DAILY_MEAN = f"""
WITH {GROUND_VIEWS}
SELECT sensor_key, date, {mask_invalid_moisture("avg(v)")} AS default_mean,
    count(*) FILTER (v BETWEEN 0 AND 1) AS in_range_count, avg(v) FILTER (v BETWEEN 0 AND 1) AS in_range_mean,
    count(*) FILTER (v BETWEEN 0 AND 1 AND quality_flag = 'G') AS good_count,
    avg(v) FILTER (v BETWEEN 0 AND 1 AND quality_flag = 'G') AS good_mean
FROM moisture_readings GROUP BY sensor_key, date
"""

STATION_MULTI_VARIABLE_DAILY = """
WITH kept AS (
    SELECT s.continent, s.network, station, s.variable, sensor_key, ts::DATE AS date, value
    FROM sensors s JOIN observations USING (sensor_key)
    WHERE isfinite(value) AND value NOT IN (-9999, -999) AND CASE s.variable
        WHEN 'soil_moisture' THEN value BETWEEN 0 AND 1 WHEN 'precipitation' THEN value >= 0
        ELSE s.variable IN ('soil_temperature', 'air_temperature') END
    QUALIFY row_number() OVER (PARTITION BY sensor_key, ts ORDER BY delivered_at DESC, value DESC) = 1
),
days AS (
    SELECT continent, network, station, variable, date, if(variable = 'precipitation', sum(value), avg(value)) AS v
    FROM kept GROUP BY continent, network, station, variable, sensor_key, date
)
SELECT continent, network, station, date, avg(v) FILTER (variable = 'soil_moisture') AS soil_moisture,
    avg(v) FILTER (variable = 'soil_temperature') AS soil_temperature,
    avg(v) FILTER (variable = 'air_temperature') AS air_temperature,
    avg(v) FILTER (variable = 'precipitation') AS precipitation
FROM days GROUP BY continent, network, station, date
"""

DAILY_CALENDAR = f"""
WITH {GROUND_VIEWS}
SELECT sensor_key, date, continent, network, sm_mean,
    CASE WHEN sm_mean IS NOT NULL THEN 'valid' WHEN raw_mean IS NOT NULL THEN 'out_of_range'
        WHEN is_observed THEN 'missing' ELSE 'silent' END AS day_state
FROM calendar_days
"""

DAILY_SUM = f"""
WITH {GROUND_VIEWS}
SELECT sensor_key, date, {mask_invalid_moisture("coalesce(total, 0)")} AS sm_sum
FROM moisture_sensors JOIN (SELECT DISTINCT continent, network, date FROM sensor_days) USING (continent, network)
LEFT JOIN (SELECT sensor_key, date, sum(v) AS total FROM readings GROUP BY sensor_key, date) USING (sensor_key, date)
"""

PIVOT_DATES = f"""
SELECT * FROM (
    PIVOT (
        WITH {GROUND_VIEWS},
        axis AS (SELECT min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date FROM valid_days)
        FROM axis LEFT JOIN valid_days USING (date)
    ) ON date USING max(sm_mean) GROUP BY sensor_key
) WHERE sensor_key IS NOT NULL
"""

SENSOR_DATA_GAPS = f"""
WITH {GROUND_VIEWS},
empty_days AS (
    SELECT *, date - (row_number() OVER (PARTITION BY sensor_key ORDER BY date))::INT AS run
    FROM calendar_days WHERE sm_mean IS NULL
)
SELECT sensor_key, min(date) AS gap_start, max(date) AS gap_end, count(*) AS gap_days,
    CASE WHEN min(date) = first_date AND max(date) = last_date THEN 'whole' WHEN min(date) = first_date THEN 'leading'
        WHEN max(date) = last_date THEN 'trailing' ELSE 'inner' END AS gap_kind
FROM empty_days GROUP BY sensor_key, first_date, last_date, run
"""

_FIRST_FINITE_VALUES = ", ".join(
    f"arg_min({name}, sensor_key) FILTER (isfinite({name})) AS {name}"
    for name in (
        "elevation",
        "depth_from",
        "depth_to",
        "clay_fraction",
        "sand_fraction",
        "silt_fraction",
        "organic_carbon",
    )
)

SITE_ATTRIBUTES = f"""
SELECT {SITE}, count(*) AS sensor_count, arg_min(station, sensor_key) AS station,
    arg_min(instrument, sensor_key) FILTER (instrument IS NOT NULL) AS instrument, {_FIRST_FINITE_VALUES}
FROM sensors WHERE variable = 'soil_moisture' AND isfinite(latitude) AND isfinite(longitude) GROUP BY {SITE}
"""

SITE_DAILY_STATISTICS = f"""
WITH {GROUND_VIEWS},
days AS (
    SELECT s.continent, s.network, latitude, longitude, date,
        [avg(v), max(v), min(v), stddev_pop(v), median(v)] AS results
    FROM moisture_sensors s JOIN readings USING (sensor_key) WHERE isfinite(latitude) AND isfinite(longitude)
    GROUP BY s.continent, s.network, latitude, longitude, sensor_key, date
),
stacked AS (
    SELECT *, unnest(['mean', 'max', 'min', 'std', 'median']) AS statistic, unnest(results) AS result FROM days
),
kept AS (SELECT *, {mask_invalid_moisture("result")} AS v FROM stacked)
SELECT {SITE}, statistic, date, count(v) AS sensor_count, avg(v) AS agg_mean, min(v) AS agg_min, max(v) AS agg_max,
    median(v) AS agg_median, stddev_samp(v) AS agg_std
FROM kept GROUP BY {SITE}, statistic, date
"""

_PAIR_DISTANCE = great_circle_km(
    "a.latitude", "a.longitude", "b.latitude", "b.longitude"
)

NEAREST_SITES = f"""
WITH {GROUND_VIEWS}
SELECT a.continent, a.network, a.latitude, a.longitude,
    (row_number() OVER (
        PARTITION BY a.continent, a.network, a.latitude, a.longitude
        ORDER BY round({_PAIR_DISTANCE} * 1e6), b.continent, b.network, b.latitude, b.longitude
    ))::INT AS place,
    b.continent AS neighbour_continent, b.network AS neighbour_network, b.latitude AS neighbour_latitude,
    b.longitude AS neighbour_longitude, {_PAIR_DISTANCE} AS distance_km
FROM sites a JOIN sites b ON {_PAIR_DISTANCE} <= 50
    AND (a.continent, a.network, a.latitude, a.longitude) <> (b.continent, b.network, b.latitude, b.longitude)
QUALIFY place <= 3
"""

SITE_PROXIMITY_GROUPS = f"""
WITH RECURSIVE positions AS (
    SELECT latitude, longitude, min(sensor_key) AS node, count(*) AS sensor_count
    FROM sensors WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY latitude, longitude
),
links AS MATERIALIZED (
    SELECT a.node AS origin, b.node AS target FROM positions a JOIN positions b ON {_PAIR_DISTANCE} <= 5
),
reached AS (
    SELECT node, node AS other FROM positions
    UNION SELECT node, target FROM reached JOIN links ON origin = other
),
labelled AS (
    SELECT latitude, longitude, group_key, (sum(sensor_count) OVER grouped)::BIGINT AS sensor_count,
        count(*) OVER grouped AS position_count
    FROM positions JOIN (SELECT node, min(other) AS group_key FROM reached GROUP BY node) USING (node)
    WINDOW grouped AS (PARTITION BY group_key)
)
SELECT sensor_key, group_key, sensor_count, position_count FROM sensors JOIN labelled USING (latitude, longitude)
"""

WEEKLY_MONTHLY_STATISTICS = f"""
WITH {GROUND_VIEWS},
periods AS (
    SELECT sensor_key, sm_mean AS v, 'week' AS period, date_trunc('week', date)::DATE AS period_start, 7 AS days
    FROM valid_days
    UNION ALL SELECT sensor_key, sm_mean, 'month', date_trunc('month', date)::DATE, day(last_day(date)) FROM valid_days
)
SELECT sensor_key, period, period_start, count(*) AS valid_days, 100e0 * count(*) / days AS coverage_pct,
    avg(v) AS sm_mean, min(v) AS sm_min, max(v) AS sm_max, median(v) AS sm_median, stddev_pop(v) AS sm_std
FROM periods GROUP BY sensor_key, period, period_start, days
"""

ROLLING_MOISTURE_ANOMALY = f"""
WITH {GROUND_VIEWS},
baselines AS (
    SELECT d.sensor_key, d.date, d.sm_mean, count(b.sm_mean) AS baseline_days, avg(b.sm_mean) AS baseline_mean,
        stddev_samp(b.sm_mean) AS baseline_std
    FROM valid_days d LEFT JOIN valid_days b ON b.sensor_key = d.sensor_key AND d.date - b.date BETWEEN 1 AND 30
    GROUP BY d.sensor_key, d.date, d.sm_mean
)
SELECT *, CASE WHEN baseline_days >= 10
    AND baseline_std >= 1e-6 THEN (sm_mean - baseline_mean) / baseline_std END AS z_score
FROM baselines
"""

MOISTURE_BY_LAND_COVER = f"""
WITH {GROUND_VIEWS}
SELECT coalesce(climate_kg, 'Unknown') AS climate, coalesce(lc_2010, 'Unknown') AS land_cover,
    CASE WHEN {finite_or_null("depth_from")} IS NULL THEN 'Unknown'
        WHEN depth_from < 0.3 THEN 'topsoil' ELSE 'subsoil' END AS layer,
    date_trunc('month', date)::DATE AS month_start, count(DISTINCT sensor_key) AS sensor_count, count(*) AS sensor_days,
    avg(d.sm_mean) AS sm_mean, median(d.sm_mean) AS sm_median
FROM sensor_days d JOIN sensors USING (sensor_key) WHERE d.sm_mean IS NOT NULL GROUP BY 1, 2, 3, 4
"""

SIGMA_CLIPPED_STATISTICS = """
WITH RECURSIVE clipping AS (
    SELECT sensor_key, 0 AS rounds, count(*) AS total, list(value) AS kept
    FROM observations WHERE variable = 'soil_moisture' AND value BETWEEN 0 AND 1 GROUP BY sensor_key
    UNION ALL
    SELECT sensor_key, rounds + 1, total, list_filter(kept, lambda v: abs(v - mean) <= reach)
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-9 AS reach FROM clipping)
    WHERE list_max(kept) - mean > reach OR mean - list_min(kept) > reach
)
SELECT sensor_key, rounds, len(kept) AS kept_count, total - len(kept) AS removed_count, list_avg(kept) AS sm_mean,
    list_stddev_pop(kept) AS sm_std, list_min(kept) AS sm_min, list_max(kept) AS sm_max
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY sensor_key)
"""

SENSOR_PAIR_CALIBRATION = f"""
WITH {GROUND_VIEWS},
days AS (SELECT d.*, station FROM sensor_days d JOIN sensors USING (sensor_key) WHERE sm_mean IS NOT NULL),
fits AS (
    SELECT a.sensor_key, b.sensor_key AS partner_key, count(*) AS shared_days,
        least(max(a.sm_mean) - min(a.sm_mean), max(b.sm_mean) - min(b.sm_mean)) >= 1e-9 AS varies,
        regr_slope(a.sm_mean, b.sm_mean) AS slope, regr_intercept(a.sm_mean, b.sm_mean) AS intercept,
        corr(a.sm_mean, b.sm_mean) AS r
    FROM days a JOIN days b USING (continent, network, station, date)
    WHERE a.sensor_key <> b.sensor_key GROUP BY a.sensor_key, b.sensor_key
)
SELECT sensor_key, partner_key, shared_days, if(varies, slope, NULL) AS slope, if(varies, intercept, NULL) AS intercept,
    if(varies, r * r, NULL) AS r_squared
FROM fits WHERE shared_days >= 10
"""

_NEIGHBOUR_FITS = f"""
by_depth AS (
    SELECT sensor_key, row_number() OVER (
        PARTITION BY continent, network, station ORDER BY {finite_or_null("depth_from + depth_to")} NULLS FIRST, sensor_key
    ) AS place
    FROM moisture_sensors
    WHERE sensor_key IN (SELECT sensor_key FROM sensor_days GROUP BY 1 HAVING count(sm_mean) >= 10)
),
neighbour_fits AS (
    SELECT f.* FROM ({SENSOR_PAIR_CALIBRATION}) f JOIN by_depth a USING (sensor_key)
    JOIN by_depth b ON b.sensor_key = f.partner_key WHERE abs(a.place - b.place) = 1
)"""

DEPTH_NEIGHBOUR_CALIBRATION = (
    f"WITH {GROUND_VIEWS}, {_NEIGHBOUR_FITS} SELECT * FROM neighbour_fits"
)

NEIGHBOUR_GAP_FILL_JOB = f"""
WITH {GROUND_VIEWS}, {_NEIGHBOUR_FITS},
known AS (SELECT sensor_key, date, sm_mean FROM sensor_days WHERE sm_mean IS NOT NULL),
offers AS (
    SELECT f.sensor_key, date, partner_key, least(1, greatest(0, intercept + slope * sm_mean)) AS estimate
    FROM neighbour_fits f JOIN known ON known.sensor_key = partner_key WHERE round(r_squared, 6) >= 0.7
    QUALIFY row_number() OVER (PARTITION BY f.sensor_key, date ORDER BY round(r_squared, 6) DESC, partner_key) = 1
),
choices AS (
    SELECT c.sensor_key, c.date, c.sm_mean, estimate, partner_key, CASE WHEN b.date - a.date <= 4
        THEN a.sm_mean + (b.sm_mean - a.sm_mean) * (c.date - a.date) / (b.date - a.date) END AS on_line
    FROM calendar_days c LEFT JOIN offers o ON o.sensor_key = c.sensor_key AND o.date = c.date
    ASOF LEFT JOIN known a ON a.sensor_key = c.sensor_key AND a.date < c.date
    ASOF LEFT JOIN known b ON b.sensor_key = c.sensor_key AND b.date > c.date
)
SELECT sensor_key, date, coalesce(sm_mean, estimate, on_line) AS soil_moisture,
    CASE WHEN sm_mean NOTNULL THEN 'observed' WHEN estimate NOTNULL THEN 'partner'
        WHEN on_line NOTNULL THEN 'interpolated' ELSE 'unfilled' END AS origin,
    CASE WHEN sm_mean IS NULL THEN partner_key END AS partner_key
FROM choices
"""

READING_QUALITY_CONTROL_JOB = f"""
WITH {GROUND_VIEWS},
latest AS (
    SELECT sensor_key, ts, date, v, s.continent, s.network, station, s.variable, saturation
    FROM readings JOIN sensors s USING (sensor_key)
    QUALIFY row_number() OVER (PARTITION BY sensor_key, ts ORDER BY delivered_at DESC, v DESC NULLS LAST) = 1
),
frost AS (
    SELECT DISTINCT continent, network, station, date, true AS is_frozen
    FROM latest WHERE variable = 'soil_temperature' AND v < 0 AND v NOT IN (-9999, -999)
),
spikes AS (
    SELECT sensor_key, ts,
        lag(ts) OVER w >= ts - INTERVAL 24 HOUR AND lead(ts) OVER w <= ts + INTERVAL 24 HOUR AND (
            v - lag(v) OVER w > 0.1 AND v - lead(v) OVER w > 0.1 OR lag(v) OVER w - v > 0.1 AND lead(v) OVER w - v > 0.1
        ) AS is_spike
    FROM latest WHERE v BETWEEN 0 AND 1 WINDOW w AS (PARTITION BY sensor_key ORDER BY ts)
)
SELECT sensor_key, ts, v AS value, CASE
    WHEN v IS NULL OR v IN (-9999, -999) THEN 'missing' WHEN v NOT BETWEEN 0 AND 1 THEN 'out_of_range'
    WHEN v > {finite_or_null("saturation")} THEN 'above_saturation' WHEN is_frozen THEN 'frozen' WHEN is_spike THEN 'spike'
    ELSE 'good' END AS verdict
FROM latest LEFT JOIN frost USING (continent, network, station, date) LEFT JOIN spikes USING (sensor_key, ts)
WHERE variable = 'soil_moisture'
"""

STUCK_SENSOR_RUNS = f"""
WITH {GROUND_VIEWS},
flat AS (
    SELECT sensor_key, date, min(v) AS level, count(DISTINCT ts) AS times
    FROM moisture_readings WHERE v BETWEEN 0 AND 1 GROUP BY ALL HAVING min(v) = max(v)
),
breaks AS (
    SELECT *, coalesce(lag(date) OVER w <> date - 1 OR lag(level) OVER w <> level, true) AS is_break
    FROM flat WINDOW w AS (PARTITION BY sensor_key ORDER BY date)
)
SELECT sensor_key, min(date) AS run_start, max(date) AS run_end, count(*) AS run_days, min(level) AS stuck_value,
    sum(times)::BIGINT AS reading_count
FROM (SELECT *, sum(is_break::INT) OVER (PARTITION BY sensor_key ORDER BY date) AS run FROM breaks)
GROUP BY sensor_key, run HAVING count(*) >= 3
"""

_SURFACE_MEANS = f"""
surface_means AS (
    SELECT s.*, date, sm_mean FROM moisture_sensors s JOIN sensor_days USING (sensor_key)
    WHERE {finite_or_null("depth_from")} >= 0 AND {finite_or_null("depth_to")} <= 0.1 AND sm_mean IS NOT NULL
)"""

WETTING_WITHOUT_RAIN = f"""
WITH {GROUND_VIEWS}, {_SURFACE_MEANS},
dry AS (
    SELECT m.* FROM surface_means m JOIN ({STATION_MULTI_VARIABLE_DAILY}) USING (continent, network, station, date)
    WHERE precipitation = 0
)
SELECT b.sensor_key, b.date, b.continent, b.network, b.station, a.sm_mean AS previous_mean, b.sm_mean,
    b.sm_mean - a.sm_mean AS rise
FROM dry a JOIN dry b ON a.sensor_key = b.sensor_key AND a.date + 1 = b.date WHERE round(rise, 9) >= 0.05
"""

SOIL_WATER_INDEX = f"""
WITH {GROUND_VIEWS}, {_SURFACE_MEANS},
surface AS (
    SELECT {SITE}, date, avg(sm_mean) AS moisture
    FROM surface_means WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL
)
SELECT {SITE}, today.date, today.moisture AS surface_moisture,
    sum(past.moisture * exp((past.date - today.date) / 20)) / sum(exp((past.date - today.date) / 20)) AS swi
FROM surface today JOIN surface past USING ({SITE}) WHERE past.date <= today.date GROUP BY ALL
"""

PROFILE_WATER_STORAGE = f"""
WITH {GROUND_VIEWS},
depths AS (
    SELECT s.continent, s.network, station, date, round(500 * (depth_from + depth_to)) AS mm, avg(sm_mean) AS moisture
    FROM moisture_sensors s JOIN sensor_days USING (sensor_key)
    WHERE depth_from >= 0 AND depth_to >= 0 AND mm <= 1000 AND sm_mean IS NOT NULL GROUP BY ALL
),
layers AS (
    SELECT *, (lead(mm, 1, 2000 - mm) OVER w - lag(mm, 1, -mm) OVER w) / 2 AS thickness
    FROM depths WINDOW w AS (PARTITION BY continent, network, station, date ORDER BY mm)
)
SELECT continent, network, station, date, count(*) AS depth_count, max(mm)::BIGINT AS deepest_mm,
    sum(moisture * thickness) AS storage_mm
FROM layers GROUP BY ALL
"""
