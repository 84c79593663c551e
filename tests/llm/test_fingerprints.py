"""Tests that I-Match signatures match exactly when documents have the same terms within the IDF range."""

import itertools
import math
import re
from collections import Counter

from pyspark.sql.functions import avg, col, least, lit, split, transform, xxhash64

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_sorted_rows,
    with_colliding_columns,
)
from tests.support import create_df, sorted_tuples
from vadose.llm.fingerprints import (
    SUBSET_FRACTIONS,
    format_signatures,
    idf_lexicon,
    imatch_signatures,
    signature_similarity,
)


def test_first_signatures_match_when_lexicon_terms_match(spark, like_a_cluster):
    texts = [f"always {generate_text(seed, 4)}" for seed in range(150)]
    texts += [
        ", ".join(reversed(texts[0].upper().split())),
        f"{texts[1]} {texts[1]} typo",
    ]
    terms = [set(re.findall(r"\w+", text.lower())) for text in texts]
    doc_frequencies = Counter(itertools.chain(*terms))
    lexicon_terms = {
        term
        for term, count in doc_frequencies.items()
        if 1.5 <= math.log(len(texts) / count) <= 4.0
    }

    docs = documents(spark, texts)
    lexicon = idf_lexicon(docs, 1.5, 4.0)
    rows = collect_sorted_rows(imatch_signatures(docs, lexicon))
    assert lexicon.count() == len(lexicon_terms) and not lexicon_terms & {
        "always",
        "typo",
    }
    assert [row["n_terms"] for row in rows] == [
        len(doc_terms & lexicon_terms) for doc_terms in terms
    ]
    for a, b in itertools.combinations(range(len(texts)), 2):
        should_match = (terms[a] & lexicon_terms or texts[a]) == (
            terms[b] & lexicon_terms or texts[b]
        )
        assert (rows[a]["signatures"][0] == rows[b]["signatures"][0]) == should_match
        assert rows[a]["signatures"] == rows[b]["signatures"] or not should_match


def test_signature_similarity_decreases_with_edit_size(spark, capsys):
    originals = [generate_text(seed, 300) for seed in range(40)]
    versions = [
        (
            index,
            edit_size,
            f"{text[: len(text) - edit_size]} {originals[index - 1][:edit_size]}",
        )
        for index, text in enumerate(originals)
        for edit_size in (0, 30, 500, len(text))
    ]
    docs = create_df(spark, "number int, cut int, text string", versions)
    lexicon = idf_lexicon(documents(spark, originals))
    signatures_df = imatch_signatures(docs, lexicon, ["number", "cut"])
    unedited_df = signatures_df.where("cut = 0").select(
        "number", col("signatures").alias("original")
    )
    mean_similarity = avg(signature_similarity(col("signatures"), col("original")))
    similarities = dict(
        sorted_tuples(
            signatures_df.join(unedited_df, "number")
            .groupBy(least("cut", lit(999)))
            .agg(mean_similarity)
        )
    )
    assert (
        similarities[0] == 1
        and similarities[30] > 0.5
        and 0.1 < similarities[500] < 0.4
        and similarities[999] < 0.02
    )
    signatures_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_similarity_ignores_subsets_empty_on_both_sides(spark):
    pair_df = create_df(
        spark,
        "a array<long>, b array<long>",
        [([255, None, None, 3, -1], [255, None, 7, 4, -1])],
    )
    assert pair_df.select(
        signature_similarity(pair_df.a, pair_df.b), format_signatures(pair_df.a)
    ).first() == (0.5, "ff:::3:ffffffffffffffff")


def test_handles_edge_case_rows(spark):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    rows = collect_sorted_rows(
        imatch_signatures(docs, idf_lexicon(docs), ["doc_id", "term", "text_hash"])
    )
    assert [row["doc_id"] for row in rows] == [
        -7,
        900,
        901,
        902,
        903,
        903,
        905,
        None,
        None,
    ]
    null_signatures, empty_signatures, blank_signatures = (
        row["signatures"] for row in rows[:3]
    )
    assert (
        null_signatures == empty_signatures != blank_signatures
        and null_signatures[0] is not None
    )
    assert {(row["term"], row["text_hash"]) for row in rows} == {("term", "text_hash")}
    empty_df = documents(spark, [])
    assert imatch_signatures(empty_df, idf_lexicon(empty_df)).isEmpty()


def test_each_signature_identifies_its_term_subset(spark):
    docs = documents(
        spark,
        [
            f"{generate_text(seed % 4, 1500)} {generate_text(seed, 3 * seed)}"
            for seed in range(24)
        ],
    )
    term_hashes_df = docs.select(
        "doc_id",
        transform(split("text", " "), lambda term: xxhash64(term)).alias("hashes"),
    )
    rows = collect_sorted_rows(
        imatch_signatures(docs, idf_lexicon(docs, 0, 9)).join(term_hashes_df, "doc_id")
    )
    for index, fraction in enumerate(SUBSET_FRACTIONS):
        subsets = [
            {
                term_hash
                for term_hash in row["hashes"]
                if term_hash >> index % 6 * 10 & 1023 < fraction * 1024
            }
            for row in rows
        ]
        signatures = [row["signatures"][index] for row in rows]
        assert [signature is None for signature in signatures] == [
            not subset for subset in subsets
        ]
        assert list(map(signatures.index, signatures)) == list(
            map(subsets.index, subsets)
        )
