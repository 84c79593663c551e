"""Corpus queries with standard parameters. Each takes a SparkSession and a directory with the ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from vadose.llm.divergence import audit_sources
from vadose.llm.documents import read_table, text_or_empty
from vadose.llm.languages import fit_languages, identify_languages
from vadose.llm.line_templates import drop_template_lines
from vadose.llm.near_duplicates import near_duplicate_classes
from vadose.llm.packing import pack_documents
from vadose.llm.passages import remove_repeated_passages
from vadose.llm.quality import rate_quality
from vadose.llm.selection import cross_entropy_difference
from vadose.llm.sharding import assign_shards, text_group_key, stored_size
from vadose.llm.token_files import read_token_files, write_token_files
from vadose.llm.tokenization import round_trip, tokenizer_file
from vadose.operators.balancing import lookup_table
from vadose.storage import new_work_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SHARDS = 16
END_OF_DOCUMENT = 2


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report the removed spans."""
    return remove_repeated_passages(read_table(spark, sf_dir).select("doc_id", "text"))


def template_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each text, and report the templates they matched."""
    return drop_template_lines(read_table(spark, sf_dir).select("doc_id", "text"))


def cross_entropy_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document against those marked high-quality and non-toxic in ``labels``; lower is more similar."""
    docs = read_table(spark, sf_dir).select("doc_id", "text")
    good_labels = read_table(spark, sf_dir, "labels").where(
        (col("quality") == 1) & (col("toxic") == 0)
    )
    good_flags = lookup_table(
        good_labels.select("doc_id", lit(True).alias("is_good")).distinct()
    )
    scored = cross_entropy_difference(
        docs.join(good_flags, "doc_id", "left"), col("is_good")
    )
    return scored.select("doc_id", "score", "n_tokens")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, sf_dir), tokenizer_file(PACKING_TOKENIZER)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def language_mixtures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's languages, training on a 75% split. Rows with a null id are excluded from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, sf_dir)
    texts = docs.select(
        "doc_id", coalesce(is_held_out, lit(False)).alias("held_out"), "text"
    )
    return identify_languages(texts, fit_languages(docs.where(~is_held_out))).drop(
        "text"
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts."""
    docs = read_table(spark, sf_dir)
    checksum = crc32(text_or_empty()).alias("text_crc32")
    doc_sizes = docs.select(
        "doc_id", stored_size().alias("size"), checksum, text_group_key().alias("group")
    )
    assignments = assign_shards(doc_sizes, SHARDS, col("group"), col("size"))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def perplexity_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, quality flags, perplexities and per-language thresholds."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    score_cols = (
        "perplexity",
        "min_perplexity",
        "max_perplexity",
        "word_perplexity",
        "max_word_perplexity",
    )
    return rate_quality(read_table(spark, sf_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", *score_cols
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, sf_dir)).select(
        "doc_id", "class_id", "class_size", "is_duplicate"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text's token count, with SHA-256 digests of its token ids and decoded text."""
    encoded = round_trip(
        read_table(spark, sf_dir).select("doc_id", "text"),
        tokenizer_file(WORD_TOKENIZER),
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure word distribution divergence between sources in each language, and list their overrepresented terms."""
    return audit_sources(read_table(spark, sf_dir))


def compressed_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and return each document's location and checksum."""
    output_dir = f"{new_work_folder(spark, 'tokens')}/corpus"
    write_token_files(
        read_table(spark, sf_dir),
        output_dir,
        tokenizer_file(WORD_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )
