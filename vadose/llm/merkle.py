"""Merkle manifests: a root hash that commits to every row of a dataset, plus an inclusion proof for each row.

A tree's sorted leaves are split into partitions, each a whole subtree. The partitions then run a butterfly exchange:
in round r, the ``fanout`` partitions whose ids differ only in digit r exchange roots, and each computes the parent
hash locally. Every partition ends up with the root and its own upper proof, so no top-down pass is needed.

Digests are lowercase hex SHA-256 strings, and a parent is the digest of its children's concatenated digests. A
``proof`` has one step per level, containing the ``left`` and ``right`` siblings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
)

from vadose.functions.values import as_column
from vadose.llm.documents import evaluate_once, join_results
from vadose.operators.balancing import lookup_table
from vadose.operators.ranking import with_group_position
from vadose.storage import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A task holds one partition in memory at a time, which takes a few megabytes including proofs.
PARTITION_LEAVES = 4096

_PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(fields: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row. Each field is encoded as ``<bytes>:<text>``, or ``-`` if null, so the encoding is unambiguous."""
    string_fields = (as_column(field).cast("string") for field in fields)
    encoded_fields = (
        coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
        for text in string_fields
    )
    return sha2(concat(*encoded_fields), 256)


def root_from_proof(
    leaf: Column | str = "leaf", proof: Column | str = "proof"
) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def document_manifest(
    docs: DataFrame, fields: Sequence[Column | str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``leaf`` and the ``with_proofs`` columns. Null and empty texts hash differently."""
    return with_proofs(docs.select("doc_id", "lang", leaf_digest(fields).alias("leaf")))


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[Column | str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Add ``verified``: whether the manifest proves the row's current content is included under the trusted ``root``."""
    verified_leaves = (
        manifest.where(root_from_proof() == root).select("leaf").distinct()
    )
    return join_results(
        docs,
        verified_leaves,
        lambda result: {"verified": result.isNotNull()},
        {"leaf": leaf_digest(fields)},
    )


def with_proofs(
    leaves: DataFrame,
    group: str = "lang",
    order: str = "doc_id",
    fanout: int = 2,
    partition_leaves: int = PARTITION_LEAVES,
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with a ``leaf``. All columns are shuffled, so drop text first.

    Each ``group`` forms a tree over its leaves, sorted by ``order``. Every ``fanout`` consecutive nodes are hashed into
    a parent, including a final chunk of one, until one node remains. A group's only leaf is its own subroot. Subroots
    are sorted by group and combined into the root in the same way. Both sorts put nulls first, ties are broken by leaf,
    and duplicate rows each get their own position. Empty input gives empty output.
    ``partition_leaves`` does not affect the result.
    """
    if fanout < 2:
        raise ValueError("A parent needs room for at least two children.")
    payload = struct("*").dropFields("subroot", "root", "proof")
    group_trees = _MerkleForest(
        materialize(_as_leaves(leaves, payload, struct(group), order, "leaf")),
        fanout,
        partition_leaves,
    )
    subroots = _as_leaves(
        group_trees.partitions.where(col("partition") == 0),
        "tree",
        lit(0),
        "tree",
        "root",
    )
    top_tree = _MerkleForest(subroots, fanout, partition_leaves)
    subroot_proofs = top_tree.proven(top_tree.partitions).select(
        col("row").alias("tree"), "root", col("proof").alias("above")
    )
    partitions = group_trees.partitions.withColumnRenamed("root", "subroot").join(
        lookup_table(subroot_proofs), "tree"
    )
    partition_proofs = partitions.withColumn("proof", concat("proof", "above")).drop(
        "above"
    )
    return group_trees.proven(partition_proofs).select(
        "row.*", "subroot", "root", "proof"
    )


def _as_leaves(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.select(*columns).toDF("row", "tree", "key", "leaf")


class _MerkleForest:
    """Merkle trees built together. ``partitions`` holds each partition's tree ``root`` and its ``proof`` to that root."""

    def __init__(self, leaves: DataFrame, fanout: int, partition_leaves: int):
        self._fanout = fanout
        self._powers = [
            fanout**exponent for exponent in range(63) if fanout**exponent < 2**63
        ]
        partition_size = max(
            power for power in self._powers if power <= partition_leaves
        )
        partition_height = self._powers.index(partition_size)
        tree_height = size(F.filter(self._power(), lambda n: n < col("group_size")))
        self._placed = with_group_position(
            leaves, ["tree"], ["key", "leaf"]
        ).withColumns(
            {
                "partition": expr(f"position div {partition_size}"),
                "place": (col("position") % partition_size).cast("int"),
            }
        )
        self._heights = {
            "height": least(tree_height, lit(partition_height)),
            "rounds": greatest(tree_height - partition_height, lit(0)),
        }
        roots = self._subtrees().select(
            "tree",
            "partition",
            "rounds",
            expr(f"(group_size - 1) div {partition_size} + 1").alias("count"),
            element_at("levels", -1)[0].alias("root"),
        )
        self.partitions = materialize(self._exchanged(materialize(roots)))

    def proven(self, partitions: DataFrame) -> DataFrame:
        """Return each leaf's ``row`` with its partition's columns, extending ``proof`` down to the leaf."""

        def build_entry(member: Column, levels: Column) -> Column:
            def build_proof_step(nodes: Column, level: Column) -> Column:
                return self._step(nodes, floor(member["place"] / self._power()[level]))

            return struct(
                member["row"].alias("row"),
                transform(levels, build_proof_step).alias("lower"),
            )

        def build_entries(levels: Column) -> Column:
            return transform("members", lambda member: build_entry(member, levels))

        entries_col = evaluate_once(
            F.slice("levels", 1, "height"), build_entries
        ).alias("entries")
        entries_df = self._subtrees("row").select("tree", "partition", entries_col)
        leaf_rows = entries_df.join(partitions, ["tree", "partition"]).select(
            *partitions.columns, inline_outer("entries")
        )
        return leaf_rows.withColumn("proof", concat("lower", "proof"))

    def _subtrees(self, *extra_cols: str) -> DataFrame:
        """Return one row per partition with its sorted ``members`` and its subtree's ``levels``, leaves first."""

        def append_parent_level(levels: Column, _: Column) -> Column:
            nodes = element_at(levels, -1)
            starts = sequence(lit(0), size(nodes) - 1, lit(self._fanout))
            return array_append(
                levels, transform(starts, lambda start: self._parent(nodes, start))
            )

        members = collect_list(struct("place", "leaf", *extra_cols))
        sorted_members = array_sort(members, lambda a, b: a["place"] - b["place"])
        levels = aggregate(
            array_repeat(lit(0), "height"), array("members.leaf"), append_parent_level
        )
        return (
            self._placed.groupBy("tree", "partition")
            .agg(
                sorted_members.alias("members"), F.max("group_size").alias("group_size")
            )
            .withColumns(self._heights)
            .withColumn("levels", levels)
        )

    def _exchanged(self, roots: DataFrame) -> DataFrame:
        """Run the butterfly exchange, padding each tree with empty partitions that relay roots for missing peers."""
        partition = col("partition")
        rounds = col("rounds")
        partition_ids = sequence(partition, self._power()[rounds] - 1, col("count"))
        has_leaves = partition < col("count")
        state = roots.withColumn("partition", explode(partition_ids))
        state = state.withColumns(
            {"root": when(has_leaves, col("root")), "proof": array().cast(_PROOF)}
        )
        for round_idx, stride in enumerate(
            self._powers[: roots.agg(F.max(rounds)).first()[0] or 0]
        ):
            digit = expr(f"partition div {stride} % {self._fanout}")
            peer_roots = col("swapped")
            parent = self._parent(peer_roots, lit(0))
            peer_window = Window.partitionBy(
                "tree", partition - digit * stride
            ).orderBy(partition)
            unbounded_window = peer_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            state = state.withColumn(
                "swapped", collect_list("root").over(unbounded_window)
            ).withColumns(
                {
                    "root": when(round_idx >= rounds, col("root")).when(
                        size(peer_roots) > 0, parent
                    ),
                    "proof": F.slice(
                        array_append("proof", self._step(peer_roots, digit)), 1, rounds
                    ),
                }
            )
        return state.where(has_leaves).select("tree", "partition", "root", "proof")

    def _step(self, nodes: Column, position: Column) -> Column:
        """Build a proof step from the left and right siblings of the node at ``position`` in its level."""
        position, offsets = position.cast("int"), range(1, self._fanout)
        child_idx = position % self._fanout
        left = (
            when(child_idx >= offset, get(nodes, position - offset))
            for offset in reversed(offsets)
        )
        right = (
            when(child_idx + offset < self._fanout, get(nodes, position + offset))
            for offset in offsets
        )
        return struct(
            concat_ws("", *left).alias("left"), concat_ws("", *right).alias("right")
        )

    def _parent(self, nodes: Column, start: Column) -> Column:
        # Index the nodes individually, because Spark's ``slice`` copies the whole array inside a lambda.
        return sha2(
            concat_ws(
                "",
                *(get(nodes, start + child_idx) for child_idx in range(self._fanout)),
            ),
            256,
        )

    def _power(self) -> Column:
        return expr(f"array({', '.join(f'{power}L' for power in self._powers)})")
