"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table directory. All stages but the
last preserve their input columns, regardless of name. Null and empty texts fail the quality rules; when run standalone,
the later stages treat both as empty. Every stage accepts null or duplicate ids and empty tables. Duplicate rows are
collapsed into one during near-duplicate removal.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from vadose.llm.documents import read_table, apply_text_operator
from vadose.llm.line_templates import drop_template_lines
from vadose.llm.near_duplicates import drop_near_duplicates
from vadose.llm.packing import pack_documents
from vadose.llm.passages import remove_repeated_passages
from vadose.llm.quality import QualityRules, rate_quality
from vadose.llm.queries import PACKING_TOKENIZER
from vadose.llm.tokenization import tokenizer_file
from vadose.storage import new_work_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short or repetitive, or whose perplexity is an outlier for their language."""
    return apply_text_operator(
        docs, lambda texts: rate_quality(texts).where("kept"), ["lang"]
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring template lines from all but their first document. Leave near duplicates for ``near_dedup``."""
    return _apply_trimming_operator(
        docs,
        partial(drop_template_lines, keep_first=True, spare_copies=True),
        "removed_lines",
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return _apply_trimming_operator(docs, remove_repeated_passages, "removed_bytes")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment with its token ids and their checksum."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written under ``spark.checkpoint.dir``, and reread."""
    docs = read_table(spark, sf_dir)
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}.parquet")
        docs = read_table(spark, work_dir, name)
    return docs


def _apply_trimming_operator(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    removed_count_col: str,
    min_words: int = QualityRules().min_words,
) -> DataFrame:
    """Apply a text-trimming operator, drop documents it trims below ``min_words``, and recompute ``n_chars``."""
    keep_condition = (col(removed_count_col) == 0) | col("text").rlike(
        rf"^\s*+(?:\S++\s*+){{{min_words}}}"
    )
    result = apply_text_operator(
        docs, lambda texts: operator(texts).where(keep_condition)
    )
    return (
        result.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else result
    )
