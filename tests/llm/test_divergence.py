"""Tests that compare the source audit with dense Python and SQL reference implementations."""

import random
import re
from collections import Counter

import duckdb
import pytest

from tests.llm.samples import generate_text, with_colliding_columns
from tests.support import create_df, sorted_tuples
from vadose.llm import queries, queries_sql
from vadose.llm.divergence import AuditConfig, audit_sources

SCHEMA = "lang string, source string, text string"


def reference_source_audit(rows: list[tuple], rules: AuditConfig) -> list[tuple]:
    def compute_distribution(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] + rules.smoothing for term in vocab)
        return {
            term: 1 + 10**9 * (counts[term] + rules.smoothing) // total
            for term in vocab
        }

    def tokenize(text: str) -> list[str]:
        return re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )

    docs = [
        (lang or "", source or "", tokenize(text or "")) for lang, source, text in rows
    ]
    expected = []
    for lang in {doc[0] for doc in docs}:
        lang_docs = [doc[1:] for doc in docs if doc[0] == lang]
        vocab = [
            t
            for t, n in Counter(t for _, terms in lang_docs for t in set(terms)).items()
            if n >= rules.min_documents
        ]
        counts = {
            name: Counter(
                t for source, terms in lang_docs if source == name for t in terms
            )
            for name, _ in lang_docs
        }
        p, q = {
            name: compute_distribution(counts[name], vocab) for name in counts
        }, compute_distribution(sum(counts.values(), Counter()), vocab)
        for name in counts:
            distances = {
                other: sum(abs(p[name][t] - p[other][t]) for t in vocab)
                for other in counts
                if other != name
            }
            term_scores = {
                t: p[name][t] - q[t]
                for t in vocab
                if counts[name][t] and p[name][t] > q[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", term_scores, rules.top_terms),
            ):
                ranked = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                expected += [
                    (lang, name, part, item, values[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(expected)


def corpus() -> list[tuple]:
    """Build a skewed corpus: one source with about half of the texts, many small sources, and edge-case rows."""
    rng = random.Random(3)
    sources = (
        ["hot"] * 12
        + [f"site{index}" for index in range(11)]
        + ["Ünï", "\U0001f600", "￮"]
    )
    rows = [
        (lang, rng.choice(sources), generate_text(n, n % 70, lang))
        for n in range(150)
        for lang in ("aa", "cc")
    ]
    return rows + [
        *[
            ("aa", name, "THE the_end İ ǅ 12ab cd\x00er")
            for name in ("twin", "twin", "tied", "tied")
        ],
        ("aa", "silent", None),
        ("aa", None, "er"),
        ("aa", "", ""),
        ("aa", "long", generate_text(1, 200_000)),
        (None, "one", "too rare"),
        ("", "two", "1 2 3"),
        ("alone", "one", "a a"),
    ]


@pytest.mark.parametrize(
    "rules",
    [
        AuditConfig(3),
        AuditConfig(2, smoothing=1, top_terms=4, block_groups=4, block_terms=300),
    ],
)
def test_audit_matches_reference_regardless_of_block_size(spark, rules, like_a_cluster):
    rows = corpus()
    result = audit_sources(
        with_colliding_columns(create_df(spark, SCHEMA, rows).coalesce(3)), rules
    )
    assert result.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    actual = sorted(sorted_tuples(result))
    assert actual == reference_source_audit(rows, rules)
    assert {("aa", "twin", "pair", "tied", 0), ("", "one", "pair", "two", 0)} <= {
        row[:-1] for row in actual
    }


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(create_df(spark, SCHEMA, [])).isEmpty()


def test_source_divergence_matches_reference_sql(spark, tables_folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables_folder}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries_sql.SOURCE_DIVERGENCE_SQL).to_arrow_table()
    result = queries.source_divergence(spark, tables_folder)
    assert result.columns == expected.column_names and set(
        expected["part"].to_pylist()
    ) == {"pair", "term"}
    assert sorted_tuples(result) == sorted_tuples(expected)
