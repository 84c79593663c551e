"""CSV parsing and RFC 4180 quoting for files whose columns differ from one file to the next.

Spark's CSV source applies one schema by position to every file in a read, which would assign values to another
file's date columns. These expressions instead keep each file's fields as an array alongside its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)


def csv_records(content: Column) -> Column:
    """Split file content into non-empty lines."""
    return array_remove(split(replace(content, lit("\r\n"), lit("\n")), "\n"), "")


def multiline_records(content: Column) -> Column:
    """Split file content into non-empty records, allowing newlines inside quoted fields."""
    records = regexp_extract_all(content, lit(r'(?:[^"\n]++|"[^"]*+"?)++'), 0)
    trimmed = transform(
        records,
        lambda record: when(
            record.endswith("\r"), left(record, length(record) - 1)
        ).otherwise(record),
    )
    return when(content.contains('"'), array_remove(trimmed, "")).otherwise(
        csv_records(content)
    )


def parse_csv_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. An unclosed quote in a truncated record extends to its end."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'), 1
    )
    unquoted = transform(
        raw_fields,
        lambda field: when(
            field.startswith('"'), regexp_replace(field, '^"|"("?)', "$1")
        ).otherwise(field),
    )
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def quote_csv_field(text: Column) -> Column:
    """Quote a CSV field only when required. Empty strings are quoted to distinguish them from nulls."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]|^\z'), quoted).otherwise(text)
