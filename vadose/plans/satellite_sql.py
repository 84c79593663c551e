"""DuckDB SQL equivalents of the exact ``satellite`` queries, using range joins and self-joins instead of tiling."""

from vadose.plans.shared_sql import GROUND_VIEWS, SITE, finite_or_null

_BANDS = ("B2", "B3", "B4", "B5", "B6", "B7", "B8", "B11", "B12")
_OPTICAL = (*_BANDS, "NDVI", "NDWI", "NBR", "MSI")
_RADAR = (
    "VV_sigma0",
    "VH_sigma0",
    "VV_sigma0_dB",
    "VH_sigma0_dB",
    "local_incidence_angle",
    "VV_gamma0",
    "VH_gamma0",
    "VV_gamma0_norm",
    "VH_gamma0_norm",
    "VH_VV_ratio_norm_dB",
)
_ASPECT = "if(gx = 0 AND gy = 0, 0, (degrees(atan2(-gx, -gy)) + 360) % 360)"


def _normalized_difference(a: str, b: str) -> str:
    return (
        f"CASE WHEN {a} >= 0 AND {b} >= 0 THEN ({a} - {b}) / nullif({a} + {b}, 0) END"
    )


def _join_neighbours(table: str, raster_key: str) -> str:
    """Return SQL that left-joins the table, aliased as ``c``, to its east, west, north and south neighbours."""
    offsets = {"e": (1, 0), "w": (-1, 0), "n": (0, -1), "s": (0, 1)}
    return f"{table} c " + " ".join(
        f"LEFT JOIN {table} {alias} ON {alias}.{raster_key} = c.{raster_key} "
        f"AND {alias}.px = c.px + {dx} AND {alias}.py = c.py + {dy}"
        for alias, (dx, dy) in offsets.items()
    )


def _latest_samples(pixel_table: str, variables: tuple[str, ...]) -> str:
    return f"""
    SELECT {SITE}, variable, date, value, scene_id FROM (
        SELECT {SITE}, date, acquired_at, scene_id, unnest({list(variables)}) AS variable,
            unnest([{", ".join(variables)}]) AS value
        FROM site_cells JOIN {pixel_table} USING (scene_id, px, py)
    ) WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {SITE}, variable, date ORDER BY acquired_at DESC, scene_id DESC) = 1"""


_CLEAR_BANDS = ", ".join(
    f"if(qa60 & 3072 = 0, {finite_or_null(band)}, NULL) AS {band.lower()}"
    for band in _BANDS
)

# Common table expressions over the ground and raster tables.
RASTER_VIEWS = f"""{GROUND_VIEWS},
period_scenes AS (
    SELECT *, acquired_at::DATE AS date FROM scenes WHERE acquired_at >= '2016-06-01' AND acquired_at < '2025-06-14'
),
clear_scenes AS (SELECT * FROM period_scenes WHERE collection = 'optical' AND cloud_pct < 20),
site_cells AS (
    SELECT {SITE}, scene_id, acquired_at, date, west, north, cell_deg,
        floor((longitude - west) / cell_deg)::BIGINT AS px, floor((north - latitude) / cell_deg)::BIGINT AS py
    FROM period_scenes JOIN grids USING (grid_id)
    JOIN sites ON longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat
),
spectra AS (
    SELECT *, {_normalized_difference("b8", "b4")} AS ndvi, {_normalized_difference("b3", "b8")} AS ndwi,
        {_normalized_difference("b8", "b12")} AS nbr, b11 / nullif(b8, 0) AS msi
    FROM (
        SELECT DISTINCT scene_id, px, py, coalesce(qa60 & 3072 = 0, false) AS is_clear, {_CLEAR_BANDS}
        FROM optical_pixels
    )
    SEMI JOIN clear_scenes USING (scene_id)
),
heights AS (SELECT grid_id, px, py, {finite_or_null("elevation")} AS z FROM dem),
terrain AS (
    SELECT grid_id, px, py, degrees(atan(sqrt(gx * gx + gy * gy))) AS slope, {_ASPECT} AS aspect FROM (
        SELECT c.*, if(c.z IS NULL, NULL, n.z - s.z) / (2 * (cell_deg * 111320)) AS gy,
            (e.z - w.z) / (2 * (cell_deg * 111320) * cos(radians(north - (c.py + 0.5e0) * cell_deg))) AS gx
        FROM {_join_neighbours("heights", "grid_id")} JOIN grids ON grids.grid_id = c.grid_id
    )
),
echoes AS (
    SELECT DISTINCT scene_id, px, py, {finite_or_null("vv")} AS vv, {finite_or_null("vh")} AS vh, {finite_or_null("angle")} AS angle
    FROM radar_pixels
),
angle_blocks AS (
    SELECT scene_id, north, k, cell_deg, floor(px / k) AS px, floor(py / k) AS py, avg(angle) AS z
    FROM echoes JOIN scenes USING (scene_id)
    JOIN (SELECT *, greatest(floor(1000 / (cell_deg * 111320) + 0.5), 1) AS k FROM grids) USING (grid_id)
    WHERE collection = 'radar' GROUP BY 1, 2, 3, 4, 5, 6
),
looks AS (
    SELECT scene_id, count({_ASPECT}) AS block_count, avg({_ASPECT}) AS look_direction FROM (
        SELECT c.scene_id, if(c.z IS NULL, NULL, n.z - s.z) AS gy,
            (e.z - w.z) / cos(radians(c.north - (c.py + 0.5) * c.k * c.cell_deg)) AS gx
        FROM {_join_neighbours("angle_blocks", "scene_id")}
    ) GROUP BY scene_id
),
incidences AS (
    SELECT scene_id, px, py, vv, vh, pow(10, vv / 10) AS vv_sigma0, pow(10, vh / 10) AS vh_sigma0,
        acos(cos(atan(tan(radians(slope)) * sin(radians(look_direction - aspect))))
            * cos(radians(angle) - atan(tan(radians(slope)) * cos(radians(look_direction - aspect))))) AS l
    FROM echoes JOIN scenes USING (scene_id) LEFT JOIN looks USING (scene_id) LEFT JOIN terrain USING (grid_id, px, py)
    WHERE collection = 'radar' AND instrument_mode = 'IW' AND list_has_all(polarisations, ['VV', 'VH'])
),
corrected AS (
    SELECT * EXCLUDE (l, f), vv AS vv_sigma0_db, vh AS vh_sigma0_db, degrees(l) AS local_incidence_angle,
        vv_sigma0 / cos(l) AS vv_gamma0, vh_sigma0 / cos(l) AS vh_gamma0, vv_sigma0 / cos(l) * f AS vv_gamma0_norm,
        vh_sigma0 / cos(l) * f AS vh_gamma0_norm, 10 * log10(f * vh_sigma0 / vv_sigma0) AS vh_vv_ratio_norm_db
    FROM (SELECT *, pow(cos(radians(35)) / cos(l), 2) AS f FROM incidences)
),
optical_samples AS ({_latest_samples("spectra", _OPTICAL)}),
radar_samples AS ({_latest_samples("corrected", _RADAR)}),
plain_samples AS ({_latest_samples("corrected", ("VV", "VH"))}),
ndvi_samples AS (SELECT {SITE}, date, value AS ndvi, scene_id FROM optical_samples WHERE variable = 'NDVI'),
site_terrain AS (
    SELECT sites.*, grid_id, slope, aspect FROM sites LEFT JOIN (
        SELECT * FROM (
            SELECT {SITE}, grid_id, floor((longitude - west) / cell_deg) AS px,
                floor((north - latitude) / cell_deg) AS py
            FROM sites, grids
        ) JOIN terrain USING (grid_id, px, py)
        QUALIFY grid_id = min(grid_id) OVER (PARTITION BY {SITE})
    ) USING ({SITE})
),
surface_days AS (
    SELECT s.continent, s.network, latitude, longitude, date, avg(sm_mean) AS soil_moisture
    FROM sensors s JOIN sensor_days USING (sensor_key)
    WHERE sm_mean IS NOT NULL AND isfinite(latitude + longitude + depth_from + depth_to) AND depth_from >= 0
        AND depth_to <= 0.1
    GROUP BY s.continent, s.network, latitude, longitude, date
)"""

SPECTRAL_INDEX_RASTERS = f"WITH {RASTER_VIEWS} SELECT scene_id, px, py, is_clear, ndvi, ndwi, nbr, msi FROM spectra"
TERRAIN_SLOPE_ASPECT = f"WITH {RASTER_VIEWS} SELECT * FROM terrain"
SCENE_LOOK_DIRECTION = f"WITH {RASTER_VIEWS} SELECT * FROM looks"
RADAR_TERRAIN_CORRECTION = (
    f"WITH {RASTER_VIEWS} SELECT * EXCLUDE (vv, vh) FROM corrected"
)
OPTICAL_FEATURES_JOB = f"WITH {RASTER_VIEWS} SELECT * FROM optical_samples"
RADAR_FEATURES_JOB = f"WITH {RASTER_VIEWS} SELECT * FROM radar_samples"
TERRAIN_FEATURES_JOB = f"WITH {RASTER_VIEWS} SELECT * FROM site_terrain"

RASTER_TABLE_AUDIT = f"""
WITH pixels AS (
    SELECT 'optical' AS collection, scene_id, [px, py] AS cell, qa60 & 3072 = 0
        AND isfinite({" + ".join(_BANDS)}) AS is_usable
    FROM optical_pixels
    UNION ALL SELECT 'radar', scene_id, [px, py], isfinite(vv + vh + angle) FROM radar_pixels
)
SELECT scene_id, collection, count(cell) AS row_count, count(DISTINCT cell) AS cell_count,
    count(DISTINCT cell) FILTER (is_usable) AS usable_count,
    CASE WHEN grid_id NOT IN (SELECT grid_id FROM grids) THEN 'no_grid' WHEN row_count = 0 THEN 'no_pixels'
        WHEN usable_count = 0 THEN 'unusable' WHEN row_count > cell_count THEN 'repeats' ELSE 'ok' END AS status
FROM scenes LEFT JOIN pixels USING (scene_id, collection) GROUP BY scene_id, collection, grid_id
"""

NETWORK_SCENE_SEARCH = f"""
WITH {RASTER_VIEWS},
boxes AS (
    SELECT continent, network, min(longitude) AS min_lon, min(latitude) AS min_lat, max(longitude) AS max_lon,
        max(latitude) AS max_lat
    FROM sites GROUP BY continent, network
)
SELECT b.*, count(scene_id) AS scene_count, first(scene_id ORDER BY acquired_at, scene_id) AS first_scene_id,
    min(date) AS first_date
FROM boxes b LEFT JOIN clear_scenes s
    ON s.min_lon <= b.max_lon AND b.min_lon <= s.max_lon AND s.min_lat <= b.max_lat AND b.min_lat <= s.max_lat
GROUP BY ALL
"""

SCENES_NEAR_SITES = f"""
WITH {RASTER_VIEWS}
SELECT {SITE}, scene_id, collection, acquired_at, 111320 * sqrt(
    pow(greatest(min_lon - longitude, 0, longitude - max_lon) * cos(radians(latitude)), 2)
    + pow(greatest(min_lat - latitude, 0, latitude - max_lat), 2)
) AS distance_m
FROM sites JOIN period_scenes ON latitude BETWEEN min_lat - 1 AND max_lat + 1 WHERE distance_m <= 250
"""

NDVI_MONTHLY_COMPOSITE = f"""
WITH {RASTER_VIEWS}
SELECT grid_id, px, py, date_trunc('month', date)::DATE AS month_start, count(*) AS scene_count,
    median(ndvi) AS ndvi_median, max(ndvi) AS ndvi_max,
    last(scene_id ORDER BY ndvi, acquired_at, scene_id) AS greenest_scene_id
FROM spectra JOIN clear_scenes USING (scene_id) WHERE ndvi IS NOT NULL GROUP BY 1, 2, 3, 4
"""

NDVI_BUFFER_MEAN = f"""
WITH {RASTER_VIEWS}
SELECT {SITE}, scene_id, date, count(*) AS pixel_count, avg(ndvi) AS ndvi_mean, stddev_pop(ndvi) AS ndvi_std
FROM site_cells JOIN spectra p USING (scene_id)
WHERE ndvi IS NOT NULL AND 111320 * sqrt(
    pow((west + (p.px + 0.5e0) * cell_deg - longitude) * cos(radians(latitude)), 2)
    + pow(north - (p.py + 0.5e0) * cell_deg - latitude, 2)
) <= 250
GROUP BY {SITE}, scene_id, date
"""

NDVI_DAILY_INTERPOLATION = f"""
WITH {RASTER_VIEWS},
segments AS (
    SELECT *, lead(date) OVER series - date AS gap, lead(ndvi) OVER series AS next_ndvi FROM ndvi_samples
    WINDOW series AS (PARTITION BY {SITE} ORDER BY date)
)
SELECT {SITE}, date, ndvi, false AS is_interpolated FROM ndvi_samples
UNION ALL
SELECT {SITE}, date + step::INT, (ndvi * (gap - step) + next_ndvi * step) / gap, true
FROM (SELECT *, unnest(range(1, gap)) AS step FROM segments WHERE gap <= 60)
"""

DEM_VOID_FILL = f"""
WITH RECURSIVE heights AS (SELECT grid_id, px, py, {finite_or_null("elevation")} AS z FROM dem),
rims AS MATERIALIZED (
    SELECT grid_id, px, py, px + unnest([1, -1, 0, 0]) AS rim_x, py + unnest([0, 0, 1, -1]) AS rim_y
    FROM heights WHERE z IS NULL
),
known(grid_id, px, py, z, fill_round) USING KEY (grid_id, px, py) AS (
    SELECT *, 0 FROM heights WHERE z IS NOT NULL
    UNION ALL
    SELECT r.grid_id, r.px, r.py, avg(k.z), max(k.fill_round) + 1
    FROM rims r JOIN known k ON k.grid_id = r.grid_id AND k.px = rim_x AND k.py = rim_y
    ANTI JOIN recurring.known done ON done.grid_id = r.grid_id AND done.px = r.px AND done.py = r.py
    GROUP BY r.grid_id, r.px, r.py
)
SELECT grid_id, px, py, known.z AS elevation, fill_round
FROM heights LEFT JOIN known USING (grid_id, px, py) WHERE heights.z IS NULL
"""

LAYOVER_SHADOW_MASK = f"""
WITH {RASTER_VIEWS}
SELECT scene_id, px, py, abs(aspect - angle) < 90 AND slope >= angle AS is_layover, slope <= angle AS is_shadow,
    NOT (is_layover OR is_shadow) AS is_kept
FROM echoes JOIN period_scenes USING (scene_id) LEFT JOIN terrain USING (grid_id, px, py)
WHERE collection = 'radar' AND instrument_mode = 'IW' AND orbit_pass = 'DESCENDING' AND resolution_m = 10
"""

RADAR_MEAN_DECIBELS = f"""
WITH {RASTER_VIEWS}
SELECT grid_id, px, py, orbit_pass, count(vv) AS vv_count, count(vh) AS vh_count,
    10 * log10(avg(pow(10, vv / 10))) AS vv_mean_db, 10 * log10(avg(pow(10, vh / 10))) AS vh_mean_db
FROM echoes JOIN period_scenes USING (scene_id)
WHERE collection = 'radar' AND instrument_mode = 'IW' AND orbit_pass IS NOT NULL
GROUP BY grid_id, px, py, orbit_pass HAVING vv_count + vh_count > 0
"""

FEATURE_DATE_AXIS = f"""
WITH {RASTER_VIEWS}
SELECT continent, network, variable, list(DISTINCT date ORDER BY date) AS dates
FROM (SELECT * FROM optical_samples WHERE variable = 'NDVI' UNION ALL SELECT * FROM plain_samples) GROUP BY 1, 2, 3
"""

SITE_SERIES_ARRAYS = f"""
WITH {RASTER_VIEWS}
SELECT {SITE}, variable, coalesce(list(date ORDER BY date) FILTER (date IS NOT NULL), []) AS sample_dates,
    coalesce(list(value ORDER BY date) FILTER (date IS NOT NULL), []) AS sample_values
FROM (SELECT *, unnest(['VV', 'VH']) AS variable FROM sites) LEFT JOIN plain_samples USING ({SITE}, variable)
GROUP BY {SITE}, variable
"""

NDVI_SERIES_JOB = f"""
WITH {RASTER_VIEWS},
axes AS (
    SELECT DISTINCT continent, network, date,
        dense_rank() OVER (PARTITION BY continent, network ORDER BY date) - 1 AS date_index
    FROM ndvi_samples
)
SELECT {SITE}, date, date_index, ndvi
FROM sites JOIN axes USING (continent, network) LEFT JOIN ndvi_samples USING ({SITE}, date)
"""

SATELLITE_FEATURES_JOB = f"""
WITH {RASTER_VIEWS},
samples AS (
    SELECT continent, network, variable, date, value FROM optical_samples
    UNION ALL SELECT continent, network, variable, date, value FROM radar_samples
    UNION ALL SELECT continent, network, unnest(['slope', 'aspect']), NULL, unnest([slope, aspect]) FROM site_terrain
),
outputs AS (
    SELECT *, unnest({[*_OPTICAL, *_RADAR, "slope", "aspect"]}) AS variable
    FROM (SELECT continent, network, count(*) AS site_count FROM sites GROUP BY continent, network)
)
SELECT continent, network, variable, site_count, count(DISTINCT date) AS date_count, count(value) AS value_count,
    min(value) AS value_min, max(value) AS value_max, avg(value) AS value_mean
FROM outputs LEFT JOIN samples USING (continent, network, variable) GROUP BY continent, network, variable, site_count
"""

GROUND_SATELLITE_MATCHUPS = f"""
WITH {RASTER_VIEWS},
recent_ndvi AS (
    SELECT {SITE}, date + age::INT AS date, arg_max(ndvi, date) AS ndvi, max(date) AS ndvi_date
    FROM (SELECT *, unnest(range(11)) AS age FROM ndvi_samples) GROUP BY 1, 2, 3, 4, 5
)
SELECT * FROM surface_days
LEFT JOIN (SELECT {SITE}, date, value AS vv FROM plain_samples WHERE variable = 'VV') USING ({SITE}, date)
LEFT JOIN (SELECT {SITE}, date, value AS vh FROM plain_samples WHERE variable = 'VH') USING ({SITE}, date)
LEFT JOIN recent_ndvi USING ({SITE}, date)
"""

RADAR_MOISTURE_CORRELATION = f"""
WITH {RASTER_VIEWS},
fits AS (
    SELECT {SITE}, variable, count(*) AS pair_count, corr(value, soil_moisture) AS r,
        regr_slope(value, soil_moisture) AS slope,
        least(max(value) - min(value), max(soil_moisture) - min(soil_moisture)) >= 1e-9 AS varies
    FROM surface_days JOIN plain_samples USING ({SITE}, date) GROUP BY {SITE}, variable
)
SELECT {SITE}, variable, pair_count, if(varies, r, NULL) AS correlation, if(varies, slope, NULL) AS sensitivity
FROM fits WHERE pair_count >= 3
"""
