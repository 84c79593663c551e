"""The queries of ``catalog`` as DuckDB SQL. Lines and numbers are rows here, where the queries keep them in arrays."""

from vadose.plans.shared_sql import parse_decimal, great_circle_km

_NUMBER = r"[-+]?[0-9]+\.?[0-9]*"
_IN_RANGE = "abs(latitude) <= 90 AND abs(longitude) <= 180"
_PLAUSIBLE = f"{_IN_RANGE} AND abs(latitude) >= 0.001 AND abs(longitude) >= 0.001 AND latitude <> longitude"
_COORDINATE_RANGES = "min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max"


def _strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"


def _clean_name(name: str) -> str:
    spaced = _strip_whitespace(f"replace({name}, '_', ' ')")
    return rf"if(length({spaced}) > 50, regexp_extract({spaced}, '\S+'), {spaced})"


def _number_pairs(pattern: str, condition: str) -> str:
    """Each number on the lines that meet the condition as ``latitude``, with the next one as ``longitude``."""
    return f"""(
        SELECT member_id, line_no, generate_subscripts(numbers, 1) AS place, unnest(numbers)::DOUBLE AS latitude,
            unnest(numbers[2:])::DOUBLE AS longitude
        FROM (SELECT *, regexp_extract_all(text, '{pattern}') AS numbers FROM file_lines WHERE {condition})
    )"""


def _qualify_first_row(order: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY {order}) = 1"


_DEDUPLICATE_SENSORS = """
QUALIFY member_id = min(member_id) OVER (PARTITION BY sensor_id, station_id, network_id, latitude, longitude)"""
_METADATA_LINE = r"""(text LIKE '#%' AND text ILIKE '%station%')
    OR regexp_matches(lower(text), 'location|coordinates|position|[0-9]\.[0-9]{4}')"""
_COMMENT_PAIRS = _number_pairs(
    r"[-+]?[0-9]+\.?[0-9]+",
    "line LIKE '#%' AND regexp_matches(lower(line), 'station|location')",
)
_KEYWORD_NUMBERS = _number_pairs(
    r"[-+]?[0-9]*\.?[0-9]+",
    "text NOT LIKE '#%' AND regexp_matches(lower(text), 'lat|lon')",
)

_VIEWS = rf"""
file_lines AS (
    SELECT *, {_strip_whitespace("line")} AS text
    FROM (SELECT member_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM members)
    WHERE line_no <= 100
),
identified AS (
    SELECT member_id, {_clean_name("parts[1]")} AS network_id, {_clean_name("parts[2]")} AS station_id,
        if(ltrim(parts[-1], '.') LIKE '%.%', regexp_replace(parts[-1], '\.[^.]*$', ''), parts[-1]) AS sensor_id,
        file_path, lines
    FROM (SELECT *, regexp_extract_all(file_path, '[^/\\]+') AS parts FROM members)
    WHERE lines IS NOT NULL AND len(parts) >= 2 AND file_path NOT LIKE '%/'
        AND (file_path LIKE '%.stm' OR file_path LIKE '%.csv' OR contains(lower(file_path), 'sm_'))
),
label_lines AS (
    SELECT member_id, line_no,
        TRY_CAST(regexp_extract(lower(line), 'latitude\s*[=:]\s*({_NUMBER})', 1) AS DOUBLE) AS lat,
        TRY_CAST(regexp_extract(lower(line), 'longitude\s*[=:]\s*({_NUMBER})', 1) AS DOUBLE) AS lon
    FROM file_lines WHERE line_no <= 50
),
by_labels AS (
    SELECT member_id, arg_max(lat, line_no) FILTER (abs(lat) <= 90) AS latitude,
        arg_max(lon, line_no) FILTER (abs(lon) <= 180) AS longitude
    FROM label_lines GROUP BY member_id HAVING latitude IS NOT NULL AND longitude IS NOT NULL
),
metadata_pairs AS {_number_pairs(_NUMBER, _METADATA_LINE)},
by_metadata AS (
    SELECT member_id, latitude, longitude FROM (
        SELECT *, false AS is_swapped FROM metadata_pairs
        UNION ALL SELECT member_id, line_no, place, longitude, latitude, true FROM metadata_pairs
    ) WHERE {_PLAUSIBLE} {_qualify_first_row("line_no, place, is_swapped")}
),
by_data_rows AS (
    SELECT member_id, {parse_decimal("tokens[1]")} AS latitude, {parse_decimal("tokens[2]")} AS longitude
    FROM (SELECT *, regexp_split_to_array(text, '[,\s]+') AS tokens FROM file_lines WHERE line_no BETWEEN 2 AND 20)
    WHERE {_PLAUSIBLE} {_qualify_first_row("line_no")}
),
by_filename AS (
    SELECT member_id, TRY_CAST(pair.a AS DOUBLE) AS latitude, TRY_CAST(pair.b AS DOUBLE) AS longitude
    FROM (
        SELECT member_id,
            regexp_extract(regexp_extract(file_path, '[^/\\]*$'), '({_NUMBER})_({_NUMBER})', ['a', 'b']) AS pair
        FROM members
    ) WHERE {_PLAUSIBLE}
),
by_comments AS (
    SELECT member_id, latitude, longitude FROM {_COMMENT_PAIRS} WHERE {_IN_RANGE} {_qualify_first_row("line_no DESC, place")}
),
by_cascade AS (
    SELECT * EXCLUDE (trust) FROM (
        SELECT *, 'header' AS coordinate_source, 1 AS trust FROM by_labels
        UNION ALL SELECT *, 'metadata', 2 FROM by_metadata
        UNION ALL SELECT *, 'pattern_match', 3 FROM by_data_rows
        UNION ALL SELECT *, 'filename', 4 FROM by_filename
    ) {_qualify_first_row("trust")}
),
keyword_numbers AS (
    SELECT member_id, line_no, [line_no, place] AS turn, latitude AS number,
        [line_no, place] = min([line_no, place]) FILTER (abs(latitude) <= 90)
            OVER (PARTITION BY member_id) AS is_latitude
    FROM {_KEYWORD_NUMBERS} WHERE abs(latitude) <= 180
),
by_scan AS (
    SELECT member_id, latitude, longitude FROM (
        SELECT member_id, min(line_no) AS line_no, 0 AS place, min(number) FILTER (is_latitude) AS latitude,
            arg_min(number, turn) FILTER (is_latitude IS NOT TRUE) AS longitude
        FROM keyword_numbers GROUP BY member_id
        UNION ALL SELECT * FROM {_number_pairs(_NUMBER, "text NOT LIKE '#%'")} WHERE {_IN_RANGE}
    ) {_qualify_first_row("line_no, place")}
),
by_first_numbers AS (
    SELECT * FROM (
        SELECT *, false AS used_fallback FROM by_scan WHERE {_IN_RANGE} UNION ALL SELECT *, true FROM by_comments
    ) {_qualify_first_row("used_fallback")}
),
located AS (
    SELECT member_id, sensor_id, station_id, network_id, latitude, longitude, file_path, coordinate_source
    FROM identified JOIN by_cascade USING (member_id)
),
simply_located AS (
    SELECT member_id, sensor_id, station_id, network_id, latitude, longitude, file_path
    FROM identified JOIN by_first_numbers USING (member_id)
),
catalogued AS (
    SELECT * FROM located WHERE latitude <> 0 AND longitude <> 0 AND latitude <> longitude {_DEDUPLICATE_SENSORS}
),
simply_catalogued AS (SELECT * FROM simply_located {_DEDUPLICATE_SENSORS})
"""

CATALOG_IDENTIFIERS = (
    f"WITH {_VIEWS} SELECT member_id, network_id, station_id, sensor_id FROM identified"
)
COORDS_FROM_LABELS = f"WITH {_VIEWS} SELECT * FROM by_labels"
COORDS_FROM_METADATA = f"WITH {_VIEWS} SELECT * FROM by_metadata"
COORDS_FROM_DATA_ROWS = f"WITH {_VIEWS} SELECT * FROM by_data_rows"
COORDS_FROM_FILENAME = f"WITH {_VIEWS} SELECT * FROM by_filename"
COORDS_FROM_COMMENTS = f"WITH {_VIEWS} SELECT * FROM by_comments"
COORDS_SIMPLE = f"WITH {_VIEWS} SELECT * FROM by_first_numbers"
SENSOR_CATALOG_JOB = f"WITH {_VIEWS} SELECT * FROM catalogued"
SIMPLE_CATALOG_JOB = f"WITH {_VIEWS} SELECT * FROM simply_catalogued"

COORDS_CASCADE = f"""
WITH {_VIEWS}
SELECT member_id, latitude, longitude, coordinate_source, if(latitude IS NULL, 'no_coordinates_found', NULL) AS issue,
    if(latitude IS NULL, lines[1:10], NULL) AS first_lines
FROM identified LEFT JOIN by_cascade USING (member_id)
"""

EXPORT_REJECTS = f"""
WITH {_VIEWS}
SELECT archive, file_path, 'no_coordinates_found' AS issue, lines[1:10] AS first_lines
FROM members SEMI JOIN identified USING (member_id) ANTI JOIN by_cascade USING (member_id)
"""

_STAGE_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{method}' AS method, '{stage}' AS stage, count(*) AS sensor_count,
        count(DISTINCT station_id) AS station_count, count(DISTINCT network_id) AS network_count,
        (SELECT count(*) FROM {prefix}located) - count(*) AS removed_count, {_COORDINATE_RANGES} FROM {prefix}{view}"""
    for method, prefix in (("cascade", ""), ("simple", "simply_"))
    for stage, view in (("located", "located"), ("final", "catalogued"))
)

CATALOG_SUMMARY = f"WITH {_VIEWS} {_STAGE_SUMMARIES}"

CATALOG_POSITION_AUDIT = rf"""
WITH {_VIEWS},
headers AS (
    SELECT member_id, {parse_decimal("fields[4]")} AS header_latitude, {parse_decimal("fields[5]")} AS header_longitude
    FROM (SELECT member_id, regexp_split_to_array(text, '\s+') AS fields FROM file_lines WHERE line_no = 1)
    WHERE len(fields) >= 9 AND abs(header_latitude) <= 90 AND abs(header_longitude) <= 180
)
SELECT member_id, latitude, longitude, coordinate_source, header_latitude, header_longitude,
    {great_circle_km("latitude", "longitude", "header_latitude", "header_longitude")} AS error_km,
    latitude <> header_latitude OR longitude <> header_longitude AS is_misplaced
FROM located JOIN headers USING (member_id)
"""

COORDINATE_SOURCE_COUNTS = f"""
WITH {_VIEWS} SELECT coordinate_source, count(*) AS sensor_count, {_COORDINATE_RANGES} FROM located GROUP BY coordinate_source
"""

REPEATED_LOCATIONS = f"""
WITH {_VIEWS}
SELECT latitude, longitude, count(*) AS sensor_count FROM located
GROUP BY latitude, longitude HAVING count(*) > 10 ORDER BY latitude, longitude LIMIT 5
"""

LONGITUDE_ARTIFACTS = f"""
WITH {_VIEWS}
SELECT round_even(longitude * 1000, 0) / 1000 AS longitude, count(*) AS sensor_count FROM located
GROUP BY 1 HAVING count(*) > 20 ORDER BY 2 DESC, 1 LIMIT 5
"""

LONGITUDE_HISTOGRAM = f"""
WITH {_VIEWS},
bounds AS (
    SELECT min(longitude) - if(min(longitude) = max(longitude), 0.5, 0) AS lo,
        max(longitude) + if(min(longitude) = max(longitude), 0.5, 0) AS hi
    FROM catalogued HAVING count(*) > 0
),
bins AS (SELECT lo, hi, unnest(range(100))::INT AS bin FROM bounds)
SELECT bin, lo + bin * (hi - lo) / 100 AS bin_start, lo + (bin + 1) * (hi - lo) / 100 AS bin_end,
    count(longitude) AS sensor_count
FROM bins LEFT JOIN catalogued ON bin = least(floor((longitude - lo) / (hi - lo) * 100), 99) GROUP BY bin, lo, hi
"""

TOP_NETWORKS = f"""
WITH {_VIEWS}
SELECT network_id, count(*) AS sensor_count, (row_number() OVER (ORDER BY count(*) DESC, network_id))::INT AS place
FROM simply_located GROUP BY network_id QUALIFY place <= 5
"""
