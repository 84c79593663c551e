"""Export file formats: CSV, GeoJSON and GeoParquet.

Each format takes *table rows* with the following columns:

- ``attributes``: a struct whose fields become the leading columns;
- ``labels`` and ``cells`` (optional): parallel arrays that become one numeric column per label, usually a date;
- ``geometry`` (optional): a point from ``vadose.functions.geometry.point``, or a preformatted string for CSV.

Spark renders each row; Python only writes the rendered rows to a file.
"""

import io
import itertools
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    format_string,
    lit,
    map_from_arrays,
    regexp_replace,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from vadose.functions.delimited import quote_csv_field
from vadose.functions.geometry import point_wkt
from vadose.functions.statistics import check_names
from vadose.functions.values import finite_or_null

# GeoParquet file metadata. Without a "crs" entry, coordinates default to WGS 84 longitude and latitude.
GEO_METADATA = {
    "version": "1.1.0",
    "primary_column": "geometry",
    "columns": {"geometry": {"encoding": "WKB", "geometry_types": ["Point"]}},
}
# Well-known binary (WKB) point layout: byte order (1 = little-endian), geometry type (1 = point), x and y.
_WKB_POINT = np.dtype([("order", "u1"), ("type", "<u4"), ("x", "<f8"), ("y", "<f8")])
_COLLECTION_HEAD = '{"type":"FeatureCollection","features":['
_COLLECTION_TAIL = "\n]}\n"
_ROW_GROUP_BYTES = 64 << 20
_COPY_BYTES = 8 << 20
_NESTED = (ArrayType, MapType, StructType)


@dataclass(frozen=True)
class FileFormat:
    """The serialization functions for an export format.

    ``render`` builds the payload columns from table rows and a flag marking the first row of each file. ``write``
    writes the payload to a file, and ``join`` streams part files into a single file. ``without_rows`` returns the file
    content for an empty table with the given row schema.
    """

    extension: str
    render: Callable[[DataFrame, Column], list[Column]]
    write: Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], None]
    join: Callable[[pa.NativeFile, Iterator[pa.NativeFile]], None]
    without_rows: Callable[[pa.Schema], bytes]


def _json_attributes(rows: DataFrame) -> Iterator[tuple[StructField, Column]]:
    """Yield the field and JSON-safe value of each attribute, replacing NaN and infinity with null."""
    for field in rows.schema["attributes"].dataType:
        value = col("attributes")[field.name]
        yield field, (
            finite_or_null(value) if isinstance(field.dataType, DoubleType) else value
        )


def as_csv_value(value: Column, data_type: DataType) -> Column:
    """Make a value CSV-compatible: serialize nested types as JSON, and replace NaN and infinity with null."""
    if isinstance(data_type, _NESTED):
        return to_json(value)
    return finite_or_null(value) if isinstance(data_type, DoubleType) else value


def _csv_cell(field: StructField) -> Column:
    value = as_csv_value(col("attributes")[field.name], field.dataType)
    return (
        quote_csv_field(value)
        if isinstance(field.dataType, (StringType, *_NESTED))
        else value.cast("string")
    )


def _render_csv(rows: DataFrame, opens_file: Column) -> list[Column]:
    names = rows.schema["attributes"].dataType.names
    labels = [lit([_csv_label(name) for name in names])]
    cells = [array(*map(_csv_cell, rows.schema["attributes"].dataType))]
    if "cells" in rows.columns:
        labels.append(col("labels").cast("array<string>"))
        cells.append(col("cells").cast("array<string>"))
    if "geometry" in rows.columns:
        geometry = col("geometry")
        is_string = isinstance(rows.schema["geometry"].dataType, StringType)
        labels.append(lit(["geometry"]))
        cells.append(
            array(quote_csv_field(geometry) if is_string else point_wkt(geometry))
        )
    header, line = (array_join(concat(*arrays), ",", "") for arrays in (labels, cells))
    return [when(opens_file, header).alias("head"), line.alias("line")]


def _csv_label(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if set(name) & set('",\r\n') else name


def _render_geojson(rows: DataFrame, opens_file: Column) -> list[Column]:
    geometry = lit("null")
    if "geometry" in rows.columns:
        point = struct(
            lit("Point").alias("type"),
            array("geometry.x", "geometry.y").alias("coordinates"),
        )
        geometry = when(col("geometry").isNotNull(), to_json(point)).otherwise(geometry)
    feature = format_string(
        '{"type":"Feature","geometry":%s,"properties":%s}',
        geometry,
        _json_properties(rows),
    )
    return [when(opens_file, _COLLECTION_HEAD).alias("head"), feature.alias("line")]


def _json_properties(rows: DataFrame) -> Column:
    """Serialize the attributes and cells as a single JSON object."""
    json_options = {"ignoreNullFields": "false"}
    attributes = to_json(
        struct(*(value.alias(field.name) for field, value in _json_attributes(rows))),
        json_options,
    )
    if "cells" not in rows.columns:
        return attributes
    cells = to_json(
        map_from_arrays(col("labels").cast("array<string>"), "cells"), json_options
    )
    merged = concat(regexp_replace(attributes, r"\}\z", ","), substr(cells, lit(2)))
    return when(F.size("labels") > 0, merged).otherwise(attributes)


def _render_parquet(rows: DataFrame, opens_file: Column) -> list[Column]:
    payload = [
        col(name)
        for name in ("attributes", "cells", "geometry")
        if name in rows.columns
    ]
    if "cells" in rows.columns:
        payload.append(
            when(opens_file, col("labels").cast("array<string>")).alias("head")
        )
    return payload


def _write_lines(
    stream: pa.NativeFile, batches: Iterator[pa.RecordBatch], separator: str, tail: str
) -> None:
    for batch_index, batch in enumerate(batches):
        prefix = separator if batch_index else batch["head"][0].as_py() + "\n"
        stream.write(
            (
                prefix + separator.join(batch["line"].to_numpy(zero_copy_only=False))
            ).encode()
        )
    stream.write(tail.encode())


def _join_lines(
    stream: pa.NativeFile, parts: Iterator[pa.NativeFile], separator: str, tail: str
) -> None:
    """Concatenate part files, keeping only the first part's header line and writing ``tail`` once."""
    for part_index, part in enumerate(parts):
        with io.BufferedReader(part) as reader:
            if part_index:
                reader.readline()
                stream.write(separator.encode())
            end_offset = part.size() - len(tail)
            while chunk := reader.read(min(_COPY_BYTES, end_offset - reader.tell())):
                stream.write(chunk)
    stream.write(tail.encode())


def _csv_header(schema: pa.Schema) -> str:
    names = [field.name for field in schema.field("attributes").type] + ["geometry"] * (
        "geometry" in schema.names
    )
    return ",".join(map(_csv_label, names))


def _text_format(
    extension: str,
    render: Callable,
    build_header: Callable[[pa.Schema], str],
    separator: str,
    tail: str,
) -> FileFormat:
    write, join = (
        partial(func, separator=separator, tail=tail)
        for func in (_write_lines, _join_lines)
    )
    return FileFormat(
        extension,
        render,
        write,
        join,
        lambda schema: (build_header(schema) + tail).encode(),
    )


def wkb_points(points: pa.StructArray) -> pa.Array:
    """Encode (x, y) points as WKB, preserving nulls."""
    encoded = np.ones(len(points), _WKB_POINT)
    encoded["x"], encoded["y"] = (
        axis.to_numpy(zero_copy_only=False) for axis in points.flatten()
    )
    size = _WKB_POINT.itemsize
    return pa.array(
        encoded.view(f"S{size}"), pa.binary(size), mask=np.isnan(encoded["x"])
    ).cast(pa.binary())


def _flatten_batch(batch: pa.RecordBatch, labels: list[str]) -> pa.Table:
    """Flatten a batch to the output schema: the attributes, one column per label, and the geometry."""
    attributes = batch["attributes"]
    columns = dict(zip((field.name for field in attributes.type), attributes.flatten()))
    if labels:
        cell_columns = (
            batch["cells"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), len(labels))
            .T
        )
        columns |= {
            label: pa.array(values, from_pandas=True)
            for label, values in zip(labels, cell_columns)
        }
    if "geometry" not in batch.schema.names:
        return pa.table(columns)
    return pa.table(
        columns | {"geometry": wkb_points(batch["geometry"])},
        metadata={"geo": json.dumps(GEO_METADATA)},
    )


def _write_parquet(stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(batches)
    labels = (
        first_batch["head"][0].as_py() if "head" in first_batch.schema.names else []
    )
    with pq.ParquetWriter(
        stream, _flatten_batch(first_batch.slice(0, 0), labels).schema
    ) as writer:
        row_group = []
        for batch in itertools.chain([first_batch], batches):
            if sum(table.nbytes for table in row_group) >= _ROW_GROUP_BYTES:
                writer.write_table(pa.concat_tables(row_group))
                row_group = []
            row_group.append(_flatten_batch(batch, labels))
        writer.write_table(pa.concat_tables(row_group))


def _join_parquet(stream: pa.NativeFile, parts: Iterator[pa.NativeFile]) -> None:
    files = map(pq.ParquetFile, parts)
    first_file = next(files)
    with pq.ParquetWriter(stream, first_file.schema_arrow) as writer:
        for file in itertools.chain([first_file], files):
            for row_group_index in range(file.num_row_groups):
                writer.write_table(file.read_row_group(row_group_index))
            file.close(force=True)


def _empty_parquet_bytes(schema: pa.Schema) -> bytes:
    stream = pa.BufferOutputStream()
    _write_parquet(stream, iter([pa.RecordBatch.from_pylist([], schema)]))
    return stream.getvalue().to_pybytes()


FORMATS = {
    "csv": _text_format("csv", _render_csv, _csv_header, "\n", "\n"),
    "geojson": _text_format(
        "geojson", _render_geojson, lambda _: _COLLECTION_HEAD, ",\n", _COLLECTION_TAIL
    ),
    "parquet": FileFormat(
        "parquet", _render_parquet, _write_parquet, _join_parquet, _empty_parquet_bytes
    ),
}


def get_file_format(name: str) -> FileFormat:
    """Look up a format by case-insensitive name, raising ``ValueError`` if it is unsupported."""
    return FORMATS[check_names([name.lower()], tuple(FORMATS), "export format")[0]]
