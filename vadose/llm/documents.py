"""Helpers for reading documents, deriving their keys, and joining computed results back to them."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from vadose.operators.balancing import large_table

# IDs can be null or duplicated, so documents use a composite key of ID and text hash.
DOC_KEY = ("doc_order", "text_hash")
DOC_KEY_SCHEMA = "doc_order long, text_hash long"
NULL_ID_ORDER = 2**63 - 1


def read_table(
    spark: SparkSession, directory: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<directory>/<name>.parquet``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def key_columns() -> dict[str, Column]:
    """Return the ``DOC_KEY`` expressions: the document ID, with nulls ordered last, and the text hash."""
    return {
        "doc_order": coalesce(col("doc_id").cast("long"), lit(NULL_ID_ORDER)),
        "text_hash": xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` of each document, with nulls filled."""
    return docs.select(
        *(column.alias(name) for name, column in key_columns().items()),
        text_or_empty().alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def join_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]] | None = None,
    keys: Mapping[str, Column] | None = None,
    join_strategy: Callable[[DataFrame], DataFrame] = large_table,
) -> DataFrame:
    """Left join the non-key columns of ``results`` to ``docs``. ``results`` must have at most one row per key.

    If given, ``derive_columns`` builds the added columns instead, from the matched row as a struct (null if unmatched).
    ``keys`` maps each join key in ``results`` to an expression on ``docs``. The join is null-safe.
    """
    keys = keys or key_columns()
    result_col = unique_column_name(docs, "result")
    key_aliases = {name: unique_column_name(docs, f"own_{name}") for name in keys}
    result = col(result_col)
    new_columns = (
        derive_columns(result)
        if derive_columns
        else {name: result[name] for name in results.columns if name not in keys}
    )
    join_conditions = [col(key_aliases[name]).eqNullSafe(result[name]) for name in keys]
    return (
        docs.withColumns({key_aliases[name]: column for name, column in keys.items()})
        .join(
            join_strategy(results.select(struct("*").alias(result_col))),
            join_conditions,
            "left",
        )
        .withColumns(dict(new_columns))
        .drop(result_col, *key_aliases.values())
    )


def apply_text_operator(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    input_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``operator`` to filter rows or transform texts, returning exactly the original columns of ``docs``.

    The operator receives ``doc_id``, ``text`` and any additional ``input_cols``.
    """
    passthrough = struct("*").withField("text", lit("")).alias("others")
    result = operator(docs.select("doc_id", "text", *input_cols, passthrough))
    return result.select(
        *(
            "text" if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if ``func`` references it for every element of an array."""
    return transform(array(expr), lambda value: func(value))[0]
