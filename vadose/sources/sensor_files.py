"""Parse standard-layout sensor files into readings and sensor metadata.

A sensor file is named ``<network>/<station>/<prefix>_<code>_<from>_<to>_<instrument>_<first>_<last>.stm``. Its first
line is the header, and data lines have the format ``yyyy/MM/dd HH:mm value quality_flag provider_flag``. A station's
attribute file has a header line followed by ``key;unit;depth_from;depth_to;value`` lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    min_by,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_element_at,
    try_to_date,
    when,
)

from vadose.functions.values import (
    DECIMAL,
    select_by_name,
    finite_or_null,
    parse_decimal,
)
from vadose.operators.balancing import lookup_table
from vadose.schemas import LAND_CLASSES, SOIL_PROPERTIES, UNKNOWN

MEMBER_KEY = ("archive", "file_path")
# Member name patterns for the readers in vadose.sources.archives. The variable code is the sixth field from the end.
SENSOR_FILE_PATTERN = r"\.stm\Z"
MOISTURE_FILE_PATTERN = r"(?:^|_)sm(?:_[^_]*){5}\.stm\Z"
ATTRIBUTE_FILE_PATTERN = r"_static_variables\.csv\Z"
# Maps the variable codes used in file names to variable names.
VARIABLE_NAMES = {
    "sm": "soil_moisture",
    "ts": "soil_temperature",
    "ta": "air_temperature",
    "p": "precipitation",
}
# Skip reason for an archive member that is not a sensor file, or that was listed but not read.
NOT_PARSED = "not_parsed"
# Header fields in file order. The instrument takes up the rest of the line.
HEADER_FIELDS = (
    "experiment",
    "network",
    "station",
    "latitude",
    "longitude",
    "elevation",
    "depth_from",
    "depth_to",
    "instrument",
)
# Minimum length in bytes of a line that contains a reading.
MIN_READING_LENGTH = len("yyyy/MM/dd HH:mm 0\n")

_READING = (
    r"^[ \t]*+(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}[ \t]++[0-9]{2}:[0-9]{2}[ \t]++"
    rf"(?:{DECIMAL}|NaN)(?![^ \t])"
)


def _replace_tabs(line: Column | str) -> Column:
    return replace(line, lit("\t"), lit(" "))


def _split_fields(line: Column | str) -> Column:
    return array_remove(split(_replace_tabs(line), " "), "")


def _extract_header_field(name: str) -> Column:
    return get(_split_fields("header"), HEADER_FIELDS.index(name))


def _extract_variable_code() -> Column:
    return try_element_at(split("file_path", "_"), lit(-6)).alias("variable_code")


def lookup_variable_name() -> Column:
    """Map ``variable_code`` to its variable name, or to null if the code is unknown."""
    return select_by_name(
        "variable_code", {code: lit(name) for code, name in VARIABLE_NAMES.items()}
    )


def parse_service_period() -> dict[str, Column]:
    """Parse ``timerange_from`` and ``timerange_to`` from the two trailing ``yyyyMMdd`` fields of the file name."""

    def parse_date_field(index: int) -> Column:
        date_str = substring_index(
            try_element_at(split("file_path", "_"), lit(index)), ".", 1
        )
        return when(
            date_str.rlike(r"^[0-9]{8}\z"), try_to_date(date_str, "yyyyMMdd")
        ).cast("timestamp_ntz")

    return {
        "timerange_from": parse_date_field(-2),
        "timerange_to": parse_date_field(-1),
    }


def _extract_folder() -> Column:
    return regexp_replace("file_path", r"(?:^|/)[^/]*+\z", "").alias("folder")


def member_skip_reason() -> Column:
    """Return the skip reason for a row from the archive readers, or null if the member is valid."""
    latitude, longitude = (
        parse_decimal(_extract_header_field(name)) for name in ("latitude", "longitude")
    )
    return (
        when(col("file_path").isNull(), "unreadable_archive")
        .when(col("error").isNotNull(), "unreadable_member")
        .when(col("header").isNull() | ~col("file_path").endswith(".stm"), NOT_PARSED)
        .when(
            _extract_header_field("instrument").isNull()
            | latitude.isNull()
            | longitude.isNull(),
            "bad_header",
        )
    )


def parse_lines(
    blocks: DataFrame, headers: bool = True, carried: Sequence[str] = ()
) -> DataFrame:
    """Parse text blocks into one row per non-blank line of a valid member, and one per skipped member or archive.

    Line 1 is the header and is included only if ``headers`` is true. Every other row is a reading unless ``problem``
    is set, in which case ``line`` holds the malformed line or header, or the error. ``NaN`` is parsed as a reading
    with a null value. ``carried`` lists extra columns to pass through from each block to its lines.
    """
    problem = col("problem")
    line = col("line")
    fields = col("fields")
    is_data = problem.isNull() & (col("line_no") > 1)
    is_blank = trim(_replace_tabs(line)) == ""
    iso_time = concat(replace(fields[0], lit("/"), lit("-")), lit(" "), fields[1])
    reading_cols = {
        "ts": iso_time.try_cast("timestamp_ntz"),
        "value": finite_or_null(fields[2].cast("double")),
        "quality_flag": get(fields, 3),
        "provider_flag": get(fields, 4),
    }
    return (
        _explode_numbered_lines(blocks, carried)
        .where(problem.isNotNull() | (~is_blank & (is_data | headers)))
        .withColumn("fields", when(is_data & line.rlike(_READING), _split_fields(line)))
        .withColumns(reading_cols)
        .withColumn(
            "problem", when(is_data & col("ts").isNull(), "bad_line").otherwise(problem)
        )
        .drop("fields")
    )


def _explode_numbered_lines(blocks: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Explode valid members into numbered lines. Others yield one error or header row, or their unsplit blocks."""
    is_valid = col("problem").isNull()
    lines = (
        when(is_valid, split("text", "\n"))
        .when(col("error").isNotNull(), array("error"))
        .when(col("problem") == NOT_PARSED, array("text"))
        .when(col("first_line") == 1, array("header"))
    )
    member_cols = [
        *MEMBER_KEY,
        "continent",
        "member_index",
        "variable_code",
        "problem",
        *carried,
    ]
    return (
        blocks.select(
            "*", _extract_variable_code(), member_skip_reason().alias("problem")
        )
        .select(*member_cols, "first_line", posexplode(lines).alias("index", "line"))
        .select(
            *member_cols, (col("first_line") + col("index")).alias("line_no"), "line"
        )
    )


def parse_station_attributes(blocks: DataFrame) -> DataFrame:
    """Build a lookup of ``attributes`` per station ``folder`` from the known keys in its first attribute file."""

    def parse_attribute_line(line: Column, line_offset: Column) -> Column:
        key, _, depth_from, depth_to, value = (
            get(split(line, ";", 5), i) for i in range(5)
        )
        return struct(
            (col("first_line") + line_offset).alias("line_no"),
            key.alias("key"),
            ((depth_from == "") & (depth_to == "")).alias("any_depth"),
            parse_decimal(depth_from).alias("top"),
            parse_decimal(depth_to).alias("bottom"),
            value.alias("value"),
        )

    def is_known_attribute(line: Column) -> Column:
        return (
            (line["line_no"] > 1)
            & line["key"].isin(*SOIL_PROPERTIES, *LAND_CLASSES)
            & line["value"].isNotNull()
        )

    known_attributes = F.filter(
        transform(split("text", "\n"), parse_attribute_line), is_known_attribute
    )
    return lookup_table(
        blocks.select(*MEMBER_KEY, _extract_folder(), known_attributes.alias("lines"))
        .repartition("archive", "folder")
        .groupBy(*MEMBER_KEY, "folder")
        .agg(sort_array(flatten(collect_list("lines"))).alias("lines"))
        .groupBy("archive", "folder")
        .agg(min_by("lines", "file_path").alias("attributes"))
    )


def parse_headers(members: DataFrame) -> DataFrame:
    """Parse the ``header`` of valid members into typed columns and add ``variable_code``."""
    fields = _split_fields("header")
    return members.select(
        *(name for name in members.columns if name != "header"),
        _extract_variable_code(),
        *(_extract_header_field(name).alias(name) for name in ("network", "station")),
        *(
            parse_decimal(_extract_header_field(name)).alias(name)
            for name in HEADER_FIELDS[3:-1]
        ),
        array_join(F.slice(fields, len(HEADER_FIELDS), size(fields)), " ").alias(
            "instrument"
        ),
    )


def with_station_attributes(sensors: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add soil, climate and land cover columns, each from the first attribute line matching the sensor's depth."""

    def matches_depth(line: Column) -> Column:
        return line["any_depth"] | (
            (line["top"] <= col("depth_from")) & (col("depth_from") < line["bottom"])
        )

    def get_first_value(key: str) -> Column:
        return get(
            "attributes.value", array_position("attributes.key", key).cast("int") - 1
        )

    return (
        sensors.withColumn("folder", _extract_folder())
        .join(attributes, ["archive", "folder"], "left")
        .withColumn("attributes", F.filter("attributes", matches_depth))
        .select(
            *sensors.columns,
            *(
                parse_decimal(get_first_value(key)).alias(key)
                for key in SOIL_PROPERTIES
            ),
            *(
                coalesce(nullif(get_first_value(key), lit("")), lit(UNKNOWN)).alias(key)
                for key in LAND_CLASSES
            ),
        )
    )
