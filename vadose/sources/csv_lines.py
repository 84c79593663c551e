"""Read CSV files of any size with Spark's text source, assigning per-file row numbers.

Each line is identified by its split's offset and a sequence number that increases within the split. The first pass
aggregates each split to its line count and first line. A cumulative window over these gives each split its starting row
number and file header, which the second pass joins back to the lines. This avoids collecting a file in a single task or
sorting its lines.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    first,
    left,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sort_array,
    struct,
    when,
)

from vadose.operators.balancing import lookup_table
from vadose.sources.folders import create_recursive_reader, relative_path
from vadose.storage import materialize, materialize_with_metrics

_SPLIT_KEYS = ["path", "split"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
# Number of records per synthetic split after multiline records are merged.
_RECORDS_PER_JOINED_SPLIT = 1000


def read_text_lines(
    spark: SparkSession, root: str, folders: Sequence[str], path_filter: Column
) -> DataFrame:
    """Read the CSV files in ``folders`` as ``path``, ``split`` and ``text``. Filtered-out files aren't opened."""
    if not folders:
        return spark.createDataFrame([], "path string, split long, text string").limit(
            0
        )
    # Both passes must use the same splits. The default split size depends on the executor count, which can change.
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) for folder in folders]
    lines = create_recursive_reader(spark, "csv").text(escaped_paths, lineSep="\n")
    split = col("_metadata.file_block_start").alias("split")
    text = make_valid_utf8("value").alias("text")
    return lines.select(relative_path(root).alias("path"), split, text).where(
        path_filter
    )


def to_numbered_records(
    lines: DataFrame, parse_header: Callable[[DataFrame], DataFrame], multiline: bool
) -> DataFrame:
    """Return ``path``, a zero-based ``row_no`` and ``record`` for each non-empty record after a file's header.

    ``parse_header`` replaces the ``header`` column (the first non-empty record) with the columns to add to each record.
    Quoted fields can span lines only with ``multiline``; without it, a row truncated inside quotes affects no others.
    """
    records = lines.where(~_is_blank()).withColumn(
        "serial", monotonically_increasing_id()
    )
    splits = _summarise_splits(records, multiline)
    if multiline:
        splits, metrics = materialize_with_metrics(
            splits, open_quotes=bool_or("has_open_quote")
        )
        if metrics["open_quotes"]:
            records = materialize(_merge_multiline_records(lines))
            splits = _summarise_splits(records, False)

    file_window = Window.partitionBy("path").orderBy("split")
    split_offsets = splits.select(
        *_SPLIT_KEYS,
        "first_serial",
        "count",
        (F.sum("count").over(file_window) - col("count") - 1).alias("first_row"),
        _strip_carriage_return(first("first_text").over(file_window)).alias("header"),
    )
    offset = col("serial") - col("first_serial")
    mismatch_error = raise_error(
        concat("path", lit(" was cut differently when it was read again."))
    )
    row_no = when(
        offset.between(0, col("count") - 1), col("first_row") + offset
    ).otherwise(mismatch_error)
    return (
        records.join(lookup_table(parse_header(split_offsets)), _SPLIT_KEYS, "left")
        .withColumns({"row_no": row_no, "record": _strip_carriage_return(col("text"))})
        .where(col("row_no") >= 0)
        .drop("split", "serial", "text", "first_serial", "count", "first_row")
    )


def _is_blank() -> Column:
    return col("text").isin("", "\r")


def _has_odd_quotes() -> Column:
    return (octet_length("text") - octet_length(replace("text", lit('"')))) % 2 == 1


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _summarise_splits(records: DataFrame, check_quotes: bool) -> DataFrame:
    return records.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("count"),
        F.min("serial").alias("first_serial"),
        min_by("text", "serial").alias("first_text"),
        bool_or(lit(check_quotes) & _has_odd_quotes()).alias("has_open_quote"),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each line that starts inside a quoted field with the previous line, including across splits.

    Record starts are counted for both possible initial states of a split: outside quotes and inside quotes.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("serial")
    quote_parity = _has_odd_quotes().cast("long")
    quote_state = col("state")
    start_counts = (
        count_if(~_is_blank() & (quote_state == initial)).over(split_window)
        for initial in (0, 1)
    )
    annotated_lines = materialize(
        lines.withColumns(
            {"serial": monotonically_increasing_id(), "is_odd": quote_parity}
        )
        .withColumn("state", (F.sum("is_odd").over(split_window) - col("is_odd")) % 2)
        .withColumn("started", array(*start_counts))
    )
    file_window = Window.partitionBy("path").orderBy("split")
    start_count = col("started")[col("initial")]
    splits = (
        annotated_lines.groupBy(*_SPLIT_KEYS)
        .agg(F.sum("is_odd").alias("odd"), F.max("started").alias("started"))
        .withColumn("initial", (F.sum("odd").over(file_window) - col("odd")) % 2)
        .select(
            *_SPLIT_KEYS,
            "initial",
            (F.sum(start_count).over(file_window) - start_count).alias("before"),
        )
    )
    sorted_lines = sort_array(collect_list(struct("split", "serial", "text")))
    return (
        annotated_lines.join(lookup_table(splits), _SPLIT_KEYS)
        .where(~_is_blank() | (quote_state != col("initial")))
        .groupBy("path", (col("before") + start_count).alias("number"))
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
        .selectExpr(
            "path",
            f"number div {_RECORDS_PER_JOINED_SPLIT} AS split",
            "text",
            "number AS serial",
        )
    )
