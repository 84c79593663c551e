"""Remove boilerplate lines, including those with a name, date or number that varies between pages.

As in the Drain log parser (He et al., 2017), tokens containing a digit are masked, and a fixed-depth tree assigns each
line to a leaf by its token count and leading tokens. Drain then compares the lines in a leaf sequentially. This module
instead counts the tokens at each position in a leaf and replaces those much rarer than the rest of their line with
wildcards. Templates are therefore independent of line order, and no leaf has to fit in a single task.

A short line is its own template. Because lines such as "Yes." also recur by chance, a short line must appear in far
more texts than its word frequencies predict.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from vadose.llm.batches import Words, factorize, map_slices
from vadose.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    evaluate_once,
    join_results,
)
from vadose.operators.balancing import (
    large_table,
    lookup_table,
    explode_salts,
    salt,
    collect_salts,
    sized_for_join,
    with_group_aggregates,
)
from vadose.storage import materialize

WILDCARD = "<*>"
# Leaves with more tokens than this are treated as skewed and aggregated across tasks. Does not affect results.
CROWDED_LEAF_TOKENS = 100_000
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s0-9]++(?!\S)"
_UNSPACED_CHARACTER = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
)
# Pseudocount added to every word, because a small corpus is not enough evidence that a word is rare.
_PRIOR_WORD_COUNT = 100


class TemplateRules(NamedTuple):
    # Minimum number of distinct texts for a recurring template. Exact duplicates count once, or all would be emptied.
    min_texts: int = 5
    # Number of leading tokens used to assign a line to a leaf.
    depth: int = 2
    # Fraction of the remaining tokens that is never generalised to wildcards.
    similarity: float = 0.5
    # Lines with fewer tokens are neither masked nor generalised, since too little content would remain.
    min_tokens: int = 3
    # A short line must also exceed its expected frequency by this factor, applied once per word.
    min_excess: float = 10.0
    # A text is a near-duplicate if its recurring lines total at least this many characters and make up most of it.
    min_copy_characters: int = 300


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the document key and zero-based ``line_number`` of each line with a recurring ``template``.

    ``texts`` is the number of distinct texts with that template, and ``first`` is their minimum ``doc_order``.
    """
    lines = _parse_lines(docs, rules)
    is_skewed = F.sum("length") > CROWDED_LEAF_TOKENS
    text_count = count_distinct("text_hash").alias("texts")
    leaf_stats = lines.groupBy("leaf").agg(
        count("*").alias("lines"), is_skewed.alias("is_crowded")
    )
    frequent_leaves = lookup_table(
        leaf_stats.where(col("lines") >= rules.min_texts).drop("lines")
    )
    candidates = materialize(
        lines.drop("length")
        .join(frequent_leaves, "leaf")
        .withColumn("salt", salt(*DOC_KEY))
    )
    shapes = materialize(
        candidates.groupBy("leaf", "is_crowded", "shape").agg(
            text_count, collect_salts()
        )
    )
    templates = explode_salts(
        _extract_templates(_drop_coincidental_lines(shapes, docs, rules), rules)
    )
    keyed_lines = candidates.select(
        *DOC_KEY, "line_number", "salt", xxhash64("shape").alias("shape_id")
    )
    templated_lines = materialize(
        keyed_lines.join(large_table(templates), ["shape_id", "salt"]).drop(
            "shape_id", "salt"
        )
    )
    first_doc = F.min("doc_order").alias("first")
    return with_group_aggregates(
        templated_lines,
        ["template"],
        DOC_KEY,
        text_count,
        first_doc,
        having=col("texts") >= rules.min_texts,
    )


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    keep_first: bool = False,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines with a recurring template from ``text``, and add ``removed_lines`` and ``removed_templates``.

    Lines are split on line feeds, and the remaining lines keep their exact content and order. A near-duplicate keeps
    lines whose template appears under no lower id, so one copy of the shared text is retained; ``keep_first`` applies
    this to every document. With ``spare_copies``, near-duplicates are left intact for downstream deduplication. Null
    and empty texts are unchanged, and a text with all its lines removed becomes empty.
    """

    def collect_removals(condition: Column) -> Column:
        line_numbers, templates = (
            collect_set(when(condition, col(name)))
            for name in ("line_number", "template")
        )
        return struct(
            line_numbers.alias("numbers"), sort_array(templates).alias("templates")
        )

    is_later_doc = col("doc_order") > col("first")
    removals_df = (
        find_recurring_lines(docs, rules)
        .groupBy(*DOC_KEY)
        .agg(
            collect_removals(is_later_doc | (not keep_first)).alias("usual"),
            collect_removals(is_later_doc & (not spare_copies)).alias("of_copy"),
        )
    )

    def build_output_columns(removals: Column) -> dict[str, Column]:
        def count_removable_chars(lines: Column) -> Column:
            return aggregate(
                removals["usual"]["numbers"],
                lit(0),
                lambda acc, i: acc + F.length(lines[i]),
            )

        def concat_remaining_lines(lines: Column) -> Column:
            remaining_idx = array_except(
                sequence(lit(0), size(lines) - 1), to_remove["numbers"]
            )
            return array_join(transform(remaining_idx, lambda i: lines[i]), "\n")

        char_threshold = greatest(F.length("text") / 2, lit(rules.min_copy_characters))
        is_near_duplicate = removals.isNotNull() & (
            evaluate_once(split("text", "\n"), count_removable_chars) >= char_threshold
        )
        to_remove = when(is_near_duplicate, removals["of_copy"]).otherwise(
            removals["usual"]
        )
        return {
            "text": when(removals.isNull(), col("text")).otherwise(
                evaluate_once(split("text", "\n"), concat_remaining_lines)
            ),
            "removed_lines": coalesce(array_size(to_remove["numbers"]), lit(0)).cast(
                "long"
            ),
            "removed_templates": coalesce(to_remove["templates"], array()),
        }

    return join_results(docs, materialize(removals_df), build_output_columns)


def _parse_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Split texts into lines, each with a ``leaf``, a ``length`` in tokens and a ``shape`` (space-joined masked tokens)."""
    line, tokens = col("line"), col("tokens")
    # Treat all-numeric lines as data. Masking them would make them all match each other.
    has_mixed_tokens = line.rlike("[0-9]") & line.rlike(_TOKEN_WITHOUT_DIGIT)
    has_min_tokens = line.rlike(rf"^\s*+(?:\S++\s*+){{{max(rules.min_tokens, 1)}}}")
    masked = when(
        has_mixed_tokens & has_min_tokens,
        regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD),
    ).otherwise(line)
    prefix = when(size(tokens) < rules.min_tokens, tokens).otherwise(
        F.slice(tokens, 1, rules.depth)
    )
    leaf = xxhash64(size(tokens), prefix)
    return (
        select_keyed_texts(docs)
        .select(*DOC_KEY, posexplode(split("text", "\n")).alias("line_number", "line"))
        # The explode blocks predicate pushdown, which would split each line a second time.
        .select(
            *DOC_KEY,
            "line_number",
            explode(array(array_remove(split(masked, r"\s"), ""))).alias("tokens"),
        )
        .where(size(tokens) > 0)
        .withColumns(
            {"leaf": leaf, "length": size(tokens), "shape": array_join(tokens, " ")}
        )
        .drop("tokens")
    )


def _drop_coincidental_lines(
    shapes: DataFrame, docs: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Exclude short lines that could recur by chance if all lines of their length followed a unigram model of prose."""

    def explode_words(batch: pa.RecordBatch) -> tuple:
        words = _normalised_words(batch["shape"])
        line_cols = (batch[name].take(words.text) for name in ("leaf", "texts"))
        return (
            *line_cols,
            _line_length_terms(words.counts[words.text]),
            words.spellings.take(words.spelling),
        )

    short_shapes = shapes.where(
        (col("texts") >= rules.min_texts)
        & (size(split("shape", " ")) < rules.min_tokens)
    )
    schema = "leaf long, texts long, size string, term string"
    words = materialize(
        map_slices(short_shapes.select("leaf", "texts", "shape"), explode_words, schema)
    )
    if words.isEmpty():
        return shapes
    term_counts = materialize(
        _count_terms(docs, words.select("term").distinct(), rules)
    )
    total_words = term_counts.where(col("term") == " ").first()["count"]
    count_lookup = sized_for_join(term_counts)
    word_prob = (coalesce("count", lit(0)) + _PRIOR_WORD_COUNT) / (
        total_words + _PRIOR_WORD_COUNT
    )
    log_factor = F.sum(log(rules.min_excess * word_prob)).alias("log_factor")
    lines = (
        words.join(count_lookup, "term", "left")
        .groupBy("leaf", "texts", "size")
        .agg(log_factor)
    )
    line_stats = lines.withColumnRenamed("size", "term").join(count_lookup, "term")
    coincidental_lines = line_stats.where(
        log("texts") < log("count") + col("log_factor")
    )
    return shapes.join(
        lookup_table(coincidental_lines.select("leaf")), "leaf", "left_anti"
    )


def _count_terms(
    docs: DataFrame, target_terms: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the ``count`` of each ``term`` across distinct texts.

    Words in ``target_terms`` are counted in lines of at least ``min_tokens`` words. The sentinel term " " holds the
    total word count of those lines, and the ``_line_length_terms`` hold the number of lines of each length.
    """

    def count_batch_terms(batch: pa.RecordBatch) -> tuple:
        lines = pc.split_pattern(batch["text"], "\n")
        words = _normalised_words(lines.flatten())
        line_weights = (
            1
            / batch["copies"]
            .fill_null(1)
            .take(pc.list_parent_indices(lines))
            .to_numpy()
        )
        word_weights = (line_weights * (words.counts >= rules.min_tokens))[words.text]
        frequencies = np.bincount(words.spelling, word_weights, len(words.spellings))
        lengths, length_idx = factorize(words.counts)
        terms = pa.concat_arrays(
            [
                words.spellings.cast(pa.string()),
                pa.array([" "]),
                _line_length_terms(lengths),
            ]
        )
        return terms, np.concatenate(
            [frequencies, [frequencies.sum()], np.bincount(length_idx, line_weights)]
        )

    texts = select_keyed_texts(docs)
    duplicate_counts = lookup_table(
        texts.groupBy("text_hash")
        .agg(count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    weighted_texts = texts.join(duplicate_counts, "text_hash", "left").select(
        "text", "copies"
    )
    return (
        map_slices(weighted_texts, count_batch_terms, "term string, count double")
        .join(
            lookup_table(target_terms.withColumn("is_wanted", lit(True))),
            "term",
            "left",
        )
        .where(col("is_wanted") | col("term").startswith(" "))
        .groupBy("term")
        .agg(F.round(F.sum("count")).alias("count"))
    )


def _normalised_words(lines: pa.Array) -> Words:
    """Tokenise into lowercase words and trim surrounding punctuation. Scripts without spaces are split per character."""
    words = Words.of(pc.replace_substring_regex(lines, _UNSPACED_CHARACTER, r" \1 "))
    normalised = pc.utf8_lower(pc.ascii_trim(words.spellings, string.punctuation))
    return words._replace(
        spellings=pc.if_else(pc.equal(normalised, ""), words.spellings, normalised)
    )


def _line_length_terms(lengths: np.ndarray) -> pa.Array:
    """Encode per-line word counts as terms, prefixed with a space so they cannot collide with real words."""
    return pc.binary_join_element_wise("", pa.array(lengths).cast(pa.string()), " ")


def _extract_templates(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Derive templates from shapes using token ``support``: the leaf's line count for that token and position."""

    def explode_tokens(df: DataFrame) -> DataFrame:
        keyed_shapes = df.withColumn("shape_id", xxhash64("shape"))
        return keyed_shapes.select(
            "*", posexplode(split("shape", " ")).alias("place", "token")
        ).drop("shape")

    group_keys = ["leaf", "place", "token"]
    support = F.sum("texts")
    is_skewed = col("is_crowded")
    # Aggregate each unskewed leaf within one partition. Only skewed leaves justify a token-level shuffle.
    unskewed_tokens = explode_tokens(shapes.where(~is_skewed).repartition("leaf"))
    unskewed_tokens = unskewed_tokens.withColumn(
        "support", support.over(Window.partitionBy(*group_keys))
    )
    skewed_tokens = with_group_aggregates(
        explode_tokens(shapes.where(is_skewed)),
        group_keys,
        ["shape_id"],
        support.alias("support"),
    )
    return _generalise(unskewed_tokens, rules).union(_generalise(skewed_tokens, rules))


def _generalise(tokens: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``template`` and ``salts`` for each ``shape_id``.

    The tokens with the highest support form the fixed part of a line. Any token with at most half of their minimum
    support is replaced with a wildcard.
    """
    sorted_tokens = sort_array(collect_list(struct("place", "token", "support"))).alias(
        "tokens"
    )
    length = size("tokens")
    num_fixed = least(
        length,
        rules.depth + ceil(rules.similarity * (length - rules.depth)).cast("int"),
    )

    def mask_rare_tokens(min_fixed_support: Column) -> Column:
        return transform(
            "tokens",
            lambda entry: when(
                2 * entry.support > min_fixed_support, entry.token
            ).otherwise(WILDCARD),
        )

    template = array_join(
        evaluate_once(
            get(sort_array("tokens.support", asc=False), num_fixed - 1),
            mask_rare_tokens,
        ),
        " ",
    )
    lines = tokens.groupBy("leaf", "shape_id", "salts").agg(sorted_tokens)
    return lines.select("shape_id", "salts", template.alias("template"))
