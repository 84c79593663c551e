"""Heuristics for extracting coordinates from sensor files with an unknown layout.

Each rule returns a (latitude, longitude) struct, or null if nothing matches. Digits in a station name or depths in
a file name can be mistaken for coordinates, so results record which rule produced them. Files in the standard
layout are parsed by field instead, in ``vadose.sources.sensor_files``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from vadose.functions.names import base_name
from vadose.functions.values import DECIMAL, SPACE

# Number of leading lines to scan for the header, coordinate labels and first data rows.
HEADER_LINES = 100
LABEL_LINES = 50
DATA_ROW_LINES = 20

# Number patterns: general, with an optional integer part, and with at least two digits.
NUMBER = r"[-+]?[0-9]+\.?[0-9]*"
BARE_FRACTION_NUMBER = r"[-+]?[0-9]*\.?[0-9]+"
LONG_NUMBER = r"[-+]?[0-9]+\.?[0-9]+"

# Patterns for lines that are likely to contain coordinates.
METADATA_LINE = (
    rf"(?is)^{SPACE}*#.*station|location|coordinates|position|[0-9]\.[0-9]{{4}}"
)
POSITION_COMMENT = r"(?is)^#.*(?:station|location)"
AXIS_KEYWORD = r"(?i)lat|lon"

MAX_LATITUDE = 90.0
MAX_LONGITUDE = 180.0
# Coordinates closer to zero than this are treated as placeholders.
MIN_ABS_COORDINATE = 0.001

_POSITION_TYPE = "struct<latitude: double, longitude: double>"


def _position(latitude: Column, longitude: Column) -> Column:
    return struct(latitude.alias("latitude"), longitude.alias("longitude"))


def is_in_range(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return (F.abs(latitude) <= MAX_LATITUDE) & (F.abs(longitude) <= MAX_LONGITUDE)


def is_plausible(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range, not near zero, and different from each other."""
    return (
        F.abs(latitude).between(MIN_ABS_COORDINATE, MAX_LATITUDE)
        & F.abs(longitude).between(MIN_ABS_COORDINATE, MAX_LONGITUDE)
        & (latitude != longitude)
    )


def _position_if_in_range(first: Column, second: Column) -> Column:
    return when(is_in_range(first, second), _position(first, second))


def _position_if_plausible(first: Column, second: Column) -> Column:
    return when(is_plausible(first, second), _position(first, second))


def _first_match(
    lines: Column, rule: Callable[[Column], Column], result_type: str = _POSITION_TYPE
) -> Column:
    """Return the first non-null result of ``rule``, without evaluating it on later lines."""
    return aggregate(
        lines, lit(None).cast(result_type), lambda acc, line: coalesce(acc, rule(line))
    )


def _extract_numbers(line: Column, pattern: str) -> Column:
    return regexp_extract_all(line, lit(pattern), 0).cast("array<double>")


def _find_adjacent_pair(
    numbers: Column, to_position: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``to_position`` to each pair of adjacent numbers and return the first non-null result."""
    return get(
        array_compact(
            zip_with(numbers, F.slice(numbers, 2, size(numbers)), to_position)
        ),
        0,
    )


def _extract_pair(text: Column, pattern: str) -> Column:
    """Return the first match's two capture groups as a position, or null if it is implausible."""
    first, second = (
        regexp_extract(text, pattern, group).try_cast("double") for group in (1, 2)
    )
    return when(text.rlike(pattern), _position_if_plausible(first, second))


def from_labels(lines: Column) -> Column:
    """``latitude: 13.5`` and ``longitude = 2.5``. For each axis the last line within range wins."""
    label_lines = reverse(
        F.filter(
            F.slice(lines, 1, LABEL_LINES), lambda line: lower(line).contains("itude")
        )
    )

    def find_last_value(label: str, limit: float) -> Column:
        def parse_value(line: Column) -> Column:
            number = regexp_extract(
                line, rf"(?i){label}{SPACE}*[=:]{SPACE}*({NUMBER})", 1
            ).try_cast("double")
            return when(F.abs(number) <= limit, number)

        return _first_match(label_lines, parse_value, "double")

    candidates = array(
        _position(
            find_last_value("latitude", MAX_LATITUDE),
            find_last_value("longitude", MAX_LONGITUDE),
        )
    )
    return get(F.filter(candidates, _is_complete), 0)


def from_number_pairs(line: Column) -> Column:
    """Return the first plausible position formed by adjacent numbers in a line, trying both axis orders."""
    return _find_adjacent_pair(
        _extract_numbers(line, NUMBER),
        lambda a, b: coalesce(
            _position_if_plausible(a, b), _position_if_plausible(b, a)
        ),
    )


def from_metadata(lines: Column) -> Column:
    """Return the first plausible position on a header line with a location keyword or high-precision number."""
    header = F.slice(lines, 1, HEADER_LINES)
    return _first_match(
        header, lambda line: when(line.rlike(METADATA_LINE), from_number_pairs(line))
    )


def from_data_rows(lines: Column) -> Column:
    """Extract a position from the first row after the header line that starts with a latitude and longitude."""
    row_pattern = rf"^{SPACE}*({DECIMAL})[,{SPACE}]+({DECIMAL})(?:[,{SPACE}]|\z)"
    return _first_match(
        F.slice(lines, 2, DATA_ROW_LINES - 1),
        lambda line: _extract_pair(line, row_pattern),
    )


def from_filename(path: Column) -> Column:
    """Extract a position from the first pair of underscore-separated numbers in the file name."""
    return _extract_pair(base_name(path), f"({NUMBER})_({NUMBER})")


def from_comments(lines: Column) -> Column:
    """Extract a position from the last station or location comment that contains one."""
    comments = F.filter(
        F.slice(lines, 1, HEADER_LINES),
        lambda line: line.startswith("#") & line.rlike(POSITION_COMMENT),
    )
    return _first_match(
        reverse(comments),
        lambda line: _find_adjacent_pair(
            _extract_numbers(line, LONG_NUMBER), _position_if_in_range
        ),
    )


def by_cascade(lines: Column, path: Column) -> Column:
    """Return the position from the most reliable matching rule, with the rule name in ``coordinate_source``."""
    rules = {
        "header": from_labels(lines),
        "metadata": from_metadata(lines),
        "pattern_match": from_data_rows(lines),
        "filename": from_filename(path),
    }
    return coalesce(
        *(
            _tag_position(position, "coordinate_source", name)
            for name, position in rules.items()
        )
    )


def by_first_numbers(lines: Column) -> Column:
    """Apply the legacy rule: use the first in-range numbers outside comments, in order, regardless of axis label.

    Falls back to comments and records this in the extra field ``used_fallback``.
    """

    def assign_coordinate(position: Column, number: Column) -> Column:
        latitude = position["latitude"]
        longitude = position["longitude"]
        return (
            when(
                latitude.isNull() & (F.abs(number) <= MAX_LATITUDE),
                _position(number, longitude),
            )
            .when(
                longitude.isNull() & (F.abs(number) <= MAX_LONGITUDE),
                _position(latitude, number),
            )
            .otherwise(position)
        )

    def scan_line(acc: Column, line: Column) -> Column:
        def fall_back_to_pair(position: Column) -> Column:
            is_empty = position["latitude"].isNull() & position["longitude"].isNull()
            return coalesce(
                when(
                    is_empty,
                    _find_adjacent_pair(
                        _extract_numbers(line, NUMBER), _position_if_in_range
                    ),
                ),
                position,
            )

        labelled_numbers = _extract_numbers(
            when(line.rlike(AXIS_KEYWORD), line).otherwise(""), BARE_FRACTION_NUMBER
        )
        should_skip = _is_complete(acc) | line.isNull() | line.rlike(f"^{SPACE}*#")
        return when(should_skip, acc).otherwise(
            aggregate(labelled_numbers, acc, assign_coordinate, fall_back_to_pair)
        )

    null_coord = lit(None).cast("double")
    scanned_position = aggregate(
        F.slice(lines, 1, HEADER_LINES),
        _position(null_coord, null_coord),
        scan_line,
        lambda acc: when(_is_complete(acc), acc),
    )
    return coalesce(
        _tag_position(scanned_position, "used_fallback", False),
        _tag_position(from_comments(lines), "used_fallback", True),
    )


def _is_complete(position: Column) -> Column:
    return position["latitude"].isNotNull() & position["longitude"].isNotNull()


def _tag_position(position: Column, field_name: str, value: str | bool) -> Column:
    """Add a field to a position. The lambda evaluates it once; a direct ``withField`` evaluates it per field."""
    return transform(array(position), lambda x: x.withField(field_name, lit(value)))[0]
