"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each iteration maps every node to a representative: the minimum of itself and its neighbours under a
random ordering. This shrinks any graph, including long chains, by a constant factor in expectation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.functions.numeric import random_key
from tillguard.operators.joins import join_lookup
from tillguard.runtime import materialize

# Graphs with at most this many edges are solved in a single task.
FINAL_LINKS = 1_000_000


def connected_components(edges: DataFrame, iteration: int = 0) -> DataFrame:
    """Return each ``node`` and its component ``label``, given edges with long columns ``node`` and ``other``."""
    edges = materialize(edges)
    if edges.count() <= FINAL_LINKS:
        return edges.coalesce(1).mapInArrow(_label_partition, "node long, label long")

    endpoints = edges.selectExpr(
        "explode(array(node, other)) AS node", "array(node, other) AS pair"
    )
    candidates = endpoints.selectExpr("node", "explode(pair) AS choice")
    leaders = materialize(
        candidates.groupBy("node").agg(
            F.expr(
                f"min_by(choice, {random_key('contraction', iteration, 'choice')}) AS leader"
            )
        )
    )
    reversed_edges = materialize(
        join_lookup(edges, leaders, ["node"], "other").selectExpr(
            "other AS node", "leader AS other"
        )
    )
    contracted = (
        join_lookup(reversed_edges, leaders, ["node"], "other")
        .filter("leader != other")
        .selectExpr("least(leader, other) AS node", "greatest(leader, other) AS other")
    )
    labels = connected_components(
        contracted.distinct(), iteration + 1
    ).withColumnRenamed("node", "leader")
    return join_lookup(leaders, labels, ["leader"], "node").selectExpr(
        "node", "coalesce(label, leader) AS label"
    )


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(left))
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        nodes, labels = local_connected_components(
            edges["node"].to_numpy(), edges["other"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "label": labels})
