"""Tests that compare Merkle manifests with reference trees built level by level in memory."""

import hashlib

import pytest
from pyspark.sql.functions import expr, lit, nullif

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_passed_through,
    documents,
    collect_sorted_rows,
    with_colliding_columns,
)
from tests.support import create_df, sorted_tuples
from vadose.llm.merkle import (
    DOCUMENT_FIELDS,
    document_manifest,
    root_from_proof,
    verify_documents,
    with_proofs,
)


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(row: dict) -> str:
    values = (row[name] for name in DOCUMENT_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Build a Merkle tree and return its root hash and the inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            group_start = node_index - node_index % fanout
            proof.append(
                (
                    "".join(nodes[group_start:node_index]),
                    "".join(nodes[node_index + 1 : group_start + fanout]),
                )
            )
        nodes, leaves_per_node = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ], leaves_per_node * fanout
    return nodes[0], proofs


def reference_manifest(leaves: list[tuple], fanout: int = 2) -> list[tuple]:
    """Extend each (doc_id, lang, leaf) row with its subroot, root and inclusion proof."""
    languages = sorted(
        {lang for _, lang, _ in leaves},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    lang_groups = [
        sorted_tuples([row for row in leaves if row[1] == lang]) for lang in languages
    ]
    subtrees = [tree([leaf for *_, leaf in rows], fanout) for rows in lang_groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (*row, subroot, root, leaf_proof + subroot_proof)
        for rows, (subroot, leaf_proofs), subroot_proof in zip(
            lang_groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(rows, leaf_proofs)
    ]


def as_tuples(rows: list[dict]) -> list[tuple]:
    columns = ("doc_id", "lang", "leaf", "subroot", "root")
    return sorted_tuples(
        [
            (*map(row.get, columns), [tuple(step.values()) for step in row["proof"]])
            for row in rows
        ]
    )


@pytest.mark.parametrize(("fanout", "partition_leaves"), [(2, 4), (3, 1), (5, 4096)])
def test_manifest_matches_reference_across_tree_shapes(
    spark, like_a_cluster, fanout, partition_leaves
):
    sizes = {
        None: 3,
        "": 1,
        "a": 2,
        "b": 4,
        "c": 5,
        "d": 8,
        "e": 9,
        "f": 27,
        "￮": 17,
        "\U0001f600": 131,
    }
    leaves = [
        (7 * n % size - 2, lang, digest(f"{lang}{n}"))
        for lang, size in sizes.items()
        for n in range(size)
    ]
    leaves_df = with_colliding_columns(
        create_df(spark, "doc_id long, lang string, leaf string", leaves).coalesce(3)
    )
    manifest = with_proofs(
        leaves_df.withColumn("root", lit(1)),
        fanout=fanout,
        partition_leaves=partition_leaves,
    )
    rows = collect_sorted_rows(manifest.withColumn("folded", root_from_proof()))
    assert as_tuples(rows) == sorted_tuples(reference_manifest(leaves, fanout))
    assert all(row["folded"] == row["root"] for row in rows)
    assert_columns_passed_through(rows)


def test_verification_accepts_edge_cases_and_rejects_modified_documents_and_forged_proofs(
    spark,
):
    docs = documents(spark, EDGE_CASE_ROWS)
    manifest = document_manifest(docs).checkpoint()
    expected = reference_manifest(
        [
            (row["doc_id"], row["lang"], reference_leaf_hash(row))
            for row in collect_sorted_rows(docs)
        ]
    )
    assert as_tuples(collect_sorted_rows(manifest)) == sorted_tuples(expected)

    def get_unverified_ids(candidate_docs, proofs=manifest) -> list:
        result = verify_documents(candidate_docs, proofs, root=expected[0][4])
        return [
            row["doc_id"] for row in collect_sorted_rows(result) if not row["verified"]
        ]

    modified_docs = docs.withColumn("text", nullif("text", lit("")))
    assert get_unverified_ids(docs) == []
    assert get_unverified_ids(modified_docs) == [900]
    forged_leaf = reference_leaf_hash(
        next(row for row in collect_sorted_rows(modified_docs) if row["doc_id"] == 900)
    )
    assert get_unverified_ids(
        modified_docs,
        manifest.withColumn("leaf", expr(f"if(doc_id = 900, '{forged_leaf}', leaf)")),
    ) == [900]


def test_handles_single_leaf_empty_input_and_invalid_fanout(spark):
    [row] = collect_sorted_rows(document_manifest(documents(spark, ["only"])))
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
    assert document_manifest(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two children"):
        with_proofs(documents(spark, []), fanout=1)
