"""A Merkle tree over a corpus, with an inclusion proof for every document.

Each source has a tree over its documents, and a top tree combines their subroots. Each level takes one aggregation.

Proofs are built by pointer jumping (Wyllie, 1979). Every node starts with a pointer to its parent and a one-step
proof segment: its left and right siblings. A self-join replaces the pointer with that of the node it points to and
appends that node's segment, so the distance doubles until all nodes point at the root. Sibling leaves (a ``run``)
share all steps but the first, so they are processed as one row, and long segments are never copied per leaf.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.models.saved import SavedModel, TableReader
from tillguard.operators.folds import Sum
from tillguard.operators.joins import join_lookup
from tillguard.operators.ordering import with_running_aggregates
from tillguard.runtime import create_local_df, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16

# Tree ids are chosen so that the null source sorts first and the top tree cannot collide with a source tree.
SOURCE_TREE = "coalesce(concat('+', source), '')"
TOP_TREE = "'*'"

EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


def leaf_digest(fields: Sequence[str] = FIELDS) -> str:
    """Return SQL for a row's SHA-256. Each field is encoded as ``<byte length>:<text>``, or ``-`` if null."""
    encoded = (
        f"coalesce(concat(octet_length(string(`{name}`)), ':', string(`{name}`)), '-')"
        for name in fields
    )
    return f"sha2(concat({', '.join(encoded)}), 256)"


def folded_root(leaf: str, proof: str) -> str:
    """Return SQL that recomputes the root from a leaf and its proof, without needing the rest of the tree."""
    return f"aggregate({proof}, {leaf}, (digest, step) -> sha2(concat(step.before, digest, step.after), 256))"


@dataclass(frozen=True)
class Manifest(SavedModel):
    """A Merkle tree manifest of a corpus.

    ``leaves`` maps each document's ``leaf`` digest to its sibling group (``run``) and its index within that group
    (``seat``). ``runs`` holds the proof data for each group.
    """

    leaves: DataFrame
    runs: DataFrame
    root: str | None
    fields: Sequence[str]

    @classmethod
    def build(
        cls, docs: DataFrame, fields: Sequence[str] = FIELDS, fan_out: int = FAN_OUT
    ) -> Self:
        """Build a manifest by hashing ``fields`` of every row. Digests are stored and concatenated as lower-case hex.

        Within a ``source``, leaves are ordered by ``doc_id``, nulls first, with ties broken by digest. Each group of
        ``fan_out`` nodes (the last may be smaller) is hashed into a parent until one node remains. Subroots are
        ordered bytewise by source, null first. Duplicate rows each get a leaf, and texts may be empty or of any
        length. Other columns are ignored. Empty input produces no leaves and a root of None.
        """
        if fan_out < 2:
            raise ValueError("a node needs room for two children")
        hashed = docs.selectExpr(
            f"{SOURCE_TREE} AS tree", "doc_id", f"{leaf_digest(fields)} AS leaf"
        )
        leaves = materialize(
            _with_leaf_positions(hashed).selectExpr(
                "*", f"{_node_id(1, f'place div {fan_out}')} AS run"
            )
        )
        leaf_groups = materialize(_group_leaves(leaves, fan_out))
        lower, subroots, lower_height = _build_tree_levels(
            leaf_groups.drop("leaves"), fan_out
        )

        ranked = with_running_aggregates(
            subroots,
            [],
            ["tree"],
            before={"place": Sum("1")},
            overall={"width": Sum("1")},
        )
        upper, roots, upper_height = _build_tree_levels(
            materialize(ranked.withColumn("tree", F.expr(TOP_TREE))), fan_out
        )
        paths = _extend_paths_to_root(
            _parent_pointers(lower.unionByName(upper), roots),
            lower_height + upper_height,
        )
        group_proofs = join_lookup(
            leaf_groups,
            subroots.selectExpr("tree", "digest AS subroot"),
            ["tree"],
            "node",
        ).join(paths, "node")
        return cls(
            leaves.selectExpr(
                "doc_id", "leaf", "run", f"int(place % {fan_out}) AS seat"
            ),
            materialize(
                group_proofs.selectExpr("node AS run", "leaves", "subroot", "segment")
            ),
            roots.agg(F.max("digest")).first()[0],
            fields,
        )

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and the inclusion ``proof`` for each leaf.

        Steps are ordered from leaf to root. Each holds the sibling digests ``before`` and ``after`` the path node.
        """
        return self._with_proofs(self.leaves.join(self.runs, "run"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row against the manifest.

        Returns the ``proofs`` entry for the row's id, the ``folded_root`` of its current content, and ``verified``.
        If an id (including null) has several entries, one with matching content is preferred. A row whose id is
        not in the manifest gets nulls and fails verification.
        """
        min_entry = F.expr("min(struct(run, seat, leaf))")
        by_content = materialize(
            self.leaves.groupBy("doc_id", F.col("leaf").alias("own_leaf")).agg(
                min_entry.alias("alike")
            )
        )
        by_id = by_content.groupBy("doc_id").agg(F.min("alike").alias("first"))
        # Duplicate rows have no distinguishing column to salt the joins with, so add a unique id before materializing.
        row_exprs = (
            f"{leaf_digest(self.fields)} AS own_leaf",
            "monotonically_increasing_id() AS draw",
        )
        hashed = materialize(docs.selectExpr("doc_id", *row_exprs))
        matched = join_lookup(
            join_lookup(hashed, by_content, ["doc_id", "own_leaf"], "draw"),
            by_id,
            ["doc_id"],
            "draw",
        )
        resolved = matched.selectExpr("*", "coalesce(alike, first) AS entry").select(
            *hashed.columns, "entry.*"
        )
        with_proofs = self._with_proofs(
            join_lookup(materialize(resolved), self.runs, ["run"], "draw"), "own_leaf"
        )
        recomputed = with_proofs.selectExpr(
            "* EXCEPT (own_leaf)", f"{folded_root('own_leaf', 'proof')} AS folded_root"
        )
        return recomputed.selectExpr("*", "(folded_root = root) IS TRUE AS verified")

    def _with_proofs(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        # A source's only leaf is its own subroot, so it needs no first step.
        first_step = f"IF(leaf = subroot, array(), array({_proof_step('leaves')}))"
        root = F.lit(self.root).cast("string").alias("root")
        proof = F.expr(f"concat({first_step}, segment) AS proof")
        return df.select("doc_id", "leaf", "subroot", root, proof, *extra_cols)

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        metadata = create_local_df(
            spark, [(self.root, list(self.fields))], "root string, fields array<string>"
        )
        return {
            "manifest_leaves": self.leaves,
            "manifest_runs": self.runs,
            "manifest_root": metadata,
        }

    @classmethod
    def from_tables(cls, read: TableReader) -> Self:
        return cls(
            read("manifest_leaves"),
            read("manifest_runs"),
            *read("manifest_root").first(),
        )


def _node_id(level: int, position: str) -> str:
    return f"concat_ws(':', {level}, {position}, tree)"


def _proof_step(digests: str) -> str:
    """Return SQL for the siblings before and after index ``seat`` in the ``digests`` array."""
    before = f"slice({digests}, 1, seat)"
    after = f"slice({digests}, seat + 2, size({digests}))"
    return (
        f"struct(array_join({before}, '') AS before, array_join({after}, '') AS after)"
    )


def _with_leaf_positions(hashed: DataFrame) -> DataFrame:
    """Add each leaf's position (``place``) and its tree's leaf count (``width``). Duplicates are ranked as a group."""
    distinct = hashed.groupBy("tree", "doc_id", "leaf").agg(
        F.count("*").alias("n_copies")
    )
    order_by = ["int(doc_id IS NOT NULL)", "coalesce(doc_id, 0)", "leaf"]
    n_rows = Sum("n_copies")
    ranked = with_running_aggregates(
        distinct,
        ["tree"],
        order_by,
        before={"first": n_rows},
        overall={"width": n_rows},
    )
    # Explode in two stages to bound the array size for heavily duplicated rows.
    last_position = "first + n_copies - 1"
    chunks = ranked.selectExpr(
        "*", f"explode(sequence(first, {last_position}, 65536)) AS start"
    )
    positions = (
        f"explode(sequence(start, least(start + 65535, {last_position}))) AS place"
    )
    return chunks.selectExpr("tree", "doc_id", "leaf", "width", positions)


def _group_leaves(leaves: DataFrame, fan_out: int) -> DataFrame:
    """Build the lowest level of internal nodes, each with its ``leaves``."""
    grouped = leaves.groupBy(
        "tree", "width", F.expr("run AS node"), F.expr(f"place div {fan_out} AS place")
    )
    return grouped.agg(
        F.expr("sort_array(collect_list(struct(place, leaf))).leaf AS leaves")
    ).selectExpr(
        "tree",
        "place",
        f"(width - 1) div {fan_out} + 1 AS width",
        "node",
        "IF(width = 1, leaves[0], sha2(array_join(leaves, ''), 256)) AS digest",
        "0 AS height",
        "leaves",
    )


def _build_tree_levels(
    nodes: DataFrame, fan_out: int
) -> tuple[DataFrame, DataFrame, int]:
    """Build all levels above a materialized level of nodes.

    Returns the new nodes with their ``children``, the root of each tree, and the number of levels added.
    """
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    levels = []
    level = nodes
    while fan_out ** len(levels) < max_width:
        level = materialize(_build_parent_nodes(level, len(levels) + 2, fan_out))
        levels.append(level)
    ancestors = reduce(
        DataFrame.unionByName, levels, _build_parent_nodes(nodes.limit(0), 0, fan_out)
    )
    roots = (
        nodes.unionByName(ancestors.drop("children"))
        .filter("width = 1")
        .drop("place", "width")
    )
    return ancestors, roots, len(levels)


def _build_parent_nodes(nodes: DataFrame, level: int, fan_out: int) -> DataFrame:
    grouped = nodes.filter("width > 1").groupBy(
        "tree", "width", F.expr(f"place div {fan_out} AS run_no")
    )
    return grouped.agg(
        F.expr(
            "sort_array(collect_list(struct(place, node, digest, height))) AS children"
        )
    ).selectExpr(
        "tree",
        "run_no AS place",
        f"(width - 1) div {fan_out} + 1 AS width",
        f"{_node_id(level, 'run_no')} AS node",
        "sha2(array_join(children.digest, ''), 256) AS digest",
        "array_max(children.height) + 1 AS height",
        "children",
    )


def _parent_pointers(parents: DataFrame, root: DataFrame) -> DataFrame:
    """Return each ``node`` with its parent (``ancestor``) and the proof ``segment`` to it. The root points at itself."""
    children = parents.selectExpr(
        "node", "children.digest AS digests", "posexplode(children) AS (seat, child)"
    )
    segment_expr = f"array({_proof_step('digests')}) AS segment"
    pointers = children.selectExpr(
        "child.node", "child.height", "node AS ancestor", segment_expr
    )
    return materialize(
        pointers.union(root.selectExpr("node", "height", "node", EMPTY_PROOF))
    )


def _extend_paths_to_root(paths: DataFrame, height: int) -> DataFrame:
    """Extend all segments to the root, which is at most ``height`` steps away."""
    distance = 1
    while distance < height:
        # Only nodes at least this high can be pointer targets, so the lookup side shrinks quickly.
        # Nodes near the root are hot join keys.
        ancestors = paths.filter(f"height >= {distance}")
        next_hops = ancestors.selectExpr(
            "node AS ancestor", "ancestor AS next", "segment AS rest"
        )
        joined = join_lookup(paths, next_hops, ["ancestor"], "node", "inner")
        paths = materialize(
            joined.selectExpr(
                "node", "height", "next AS ancestor", "concat(segment, rest) AS segment"
            )
        )
        distance *= 2
    return paths.select("node", "segment")
