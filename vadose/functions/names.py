"""Column expressions for parsing identifiers from archive member paths and encoding names as path segments."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from vadose.functions.values import SPACE, as_column, strip

# Matches candidate sensor files by extension or a case-insensitive "sm_". Valid as both a Java and a Python regex.
CANDIDATE_FILE = r"(?s)\.(?:stm|csv)(?!.)|[sS][mM]_.*(?<!/)(?!.)"
MAX_NAME_LENGTH = 50

# Percent-encodings for characters that are unsafe in file names on common storage systems.
_ESCAPES = {
    "%": "%25",
    "/": "%2F",
    "\\": "%5C",
    ":": "%3A",
    "\n": "%0A",
    "\r": "%0D",
    "\0": "%00",
}


def path_segments(path: Column) -> Column:
    """Split a path on slashes or backslashes, dropping empty segments."""
    return array_remove(split(translate(path, "\\", "/"), "/"), "")


def base_name(path: Column) -> Column:
    """Return the text after the last slash or backslash."""
    return substring_index(translate(path, "\\", "/"), "/", -1)


def file_stem(name: Column) -> Column:
    """Remove the extension from a file name. Leading dots are not treated as extension separators."""
    return regexp_replace(name, r"(?s)^(\.*+.+)\.[^.]*\z", "$1")


def clean_name(name: Column) -> Column:
    """Normalize a network or station name. Overlong names are treated as descriptions and cut to the first word."""
    normalized = strip(translate(name, "_", " "))
    return when(
        length(normalized) > MAX_NAME_LENGTH,
        regexp_extract(normalized, f"^[^{SPACE}]*", 0),
    ).otherwise(normalized)


def is_variable(variable: Column | str, expected: str) -> Column:
    """Check whether a variable name matches ``expected``, ignoring case and treating spaces as underscores."""
    return translate(lower(variable), " ", "_") == expected.lower().replace(" ", "_")


def to_path_segment(name: Column | str) -> Column:
    """Encode a name as a single path segment, preventing hidden output files and path traversal."""
    return regexp_replace(_escape_segment(name), r"^(?=[._]|\z)", "%-")


def _escape_segment(name: Column | str) -> Column:
    segment = as_column(name)
    for character, code in _ESCAPES.items():
        segment = replace(segment, lit(character), lit(code))
    return segment


def from_path_segment(segment: Column) -> Column:
    """Decode a name encoded by ``to_path_segment``."""
    name = replace(segment, lit("%-"))
    for character, code in reversed(_ESCAPES.items()):
        name = replace(name, lit(code), lit(character))
    return name


def output_path(*names: Column | str) -> Column:
    """Build a relative path with one encoded segment per name."""
    return array_join(transform(array(*names), to_path_segment), "/")


def partition_path(*keys: str) -> Column:
    """Build a relative Hive-style path ``<key>=<value>/...`` from string columns, for Spark partition discovery."""
    values = (
        when(col(key) != "", _escape_segment(key)).otherwise(
            "__HIVE_DEFAULT_PARTITION__"
        )
        for key in keys
    )
    return concat_ws(
        "/", *(concat(lit(f"{key}="), value) for key, value in zip(keys, values))
    )
