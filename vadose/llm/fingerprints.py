"""I-Match fingerprints, implemented with built-in DataFrame functions only.

The lexicon contains the terms within an IDF range. A signature is the hash of a document's sorted, distinct lexicon
terms, so it ignores word order and out-of-lexicon terms. Additional signatures use random subsets of the lexicon and
are unaffected by edits to terms outside their subset. See Chowdhury et al. (2002), and Kołcz, Chowdhury
and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon Randomization" (2004).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    log,
    lower,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vadose.llm.documents import text_or_empty
from vadose.operators.balancing import sized_for_join
from vadose.storage import materialize

# Fraction of the lexicon in each subset, from 1 down to 1/630. Large subsets separate near-duplicates from loosely
# related texts, while small ones still match after heavy edits, giving a graded similarity at any document length.
SUBSET_FRACTIONS = tuple(2 ** (-0.3 * step) for step in range(32))
# Subsets form six independent chains, each using ten bits of the term hash. Within a chain, each subset is sampled
# from the previous one, which makes the small subsets very cheap to compute.
_CHAINS, _CHAIN_BITS = 6, 10


def _distinct_terms(text: Column) -> Column:
    """Tokenise text into distinct lowercase runs of letters, marks and digits. May include the empty string."""
    return array_distinct(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"))


def _random_subset(terms_col: str, chain: int, fraction: float) -> Column:
    """Filter the term hashes in ``terms_col`` to a deterministic sample covering ``fraction`` of the lexicon."""
    mask = 2**_CHAIN_BITS - 1
    limit = math.ceil(fraction * 2**_CHAIN_BITS)
    shift = chain * _CHAIN_BITS
    return F.filter(
        terms_col, lambda term: term.bitwiseAND(mask << shift) < limit << shift
    )


def idf_lexicon(
    docs: DataFrame, min_idf: float = 1.5, max_idf: float = 10.0
) -> DataFrame:
    """Build a materialized lexicon of ``term`` hashes with an IDF between ``min_idf`` and ``max_idf``.

    IDF is ln(documents / documents containing the term). The defaults keep terms found in at most 22% of documents and
    at least 1 in 22,000. The minimum frequency stops the lexicon from growing with the corpus; for a smaller corpus,
    lower ``max_idf`` to exclude typos. Every row counts as a document, including duplicate and empty ones.
    """
    terms = docs.select(explode(_distinct_terms(text_or_empty())).alias("term")).where(
        col("term") != ""
    )
    frequencies = terms.groupBy(xxhash64("term").alias("term")).count()
    idf = log(lit(docs.count()) / col("count"))
    return materialize(frequencies.where(idf.between(min_idf, max_idf)).select("term"))


def imatch_signatures(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    fractions: Sequence[float] = SUBSET_FRACTIONS,
) -> DataFrame:
    """Return each document's ``keys``, lexicon term count (``n_terms``) and ``signatures``, one per subset.

    A signature is null if the document has no terms in that subset. A text with no lexicon terms, such as a null or
    empty one, uses the full-text hash as its first signature and so matches only exact duplicates. Rows are
    deduplicated by keys and text; null keys are kept. All other columns are dropped.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*keys, text_or_empty()).toDF(*key_aliases, "text")
    terms = (
        texts.withColumn("text_hash", xxhash64("text"))
        .select(
            *key_aliases,
            "text_hash",
            posexplode(_distinct_terms(col("text"))).alias("place", "term"),
        )
        .withColumn("term", xxhash64("term"))
    )
    lexicon_terms = sized_for_join(lexicon.select(col("term").alias("known")))
    # Every text has a first term, possibly empty. Keep it so that texts with no lexicon match stay in the result.
    filtered_terms = terms.join(
        lexicon_terms, col("term") == col("known"), "left"
    ).where("known IS NOT NULL OR place = 0")
    doc_terms = filtered_terms.groupBy(*key_aliases, "text_hash").agg(
        sort_array(collect_set("known")).alias("terms")
    )

    subset_cols = [f"subset_{i}" for i in range(len(fractions))]
    for i, fraction in enumerate(sorted(fractions, reverse=True)):
        parent_col = subset_cols[i - _CHAINS] if i >= _CHAINS else "terms"
        doc_terms = doc_terms.withColumn(
            subset_cols[i], _random_subset(parent_col, i % _CHAINS, fraction)
        )
    first_hash, *other_hashes = (
        when(size(subset) > 0, xxhash64(subset)) for subset in subset_cols
    )
    signatures = array(coalesce(first_hash, "text_hash"), *other_hashes)
    return doc_terms.select(*key_aliases, size("terms"), signatures).toDF(
        *keys, "n_terms", "signatures"
    )


def format_signatures(signatures: Column) -> Column:
    """Format signatures as a colon-separated hex string, with nulls as empty fields."""
    return array_join(
        transform(signatures, lambda signature: lower(F.hex(signature))), ":", ""
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring subsets where both are null."""
    matches = zip_with(
        left, right, lambda a, b: when(coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    comparisons = array_compact(matches)
    return size(array_remove(comparisons, False)) / size(comparisons)
