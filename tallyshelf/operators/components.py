"""Connected components by randomised contraction.

In each pass every node merges into the member of its neighbourhood with the smallest hash. A pass
removes a constant fraction of the nodes on average, so even a long chain takes a logarithmic number
of progressively smaller passes. See Boegeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020.

A node's neighbourhood is extended to all nodes reachable through edges in the same Arrow batch,
which requires no shuffle. The last ``LAST_PASS_EDGES`` edges are merged in one pass.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.operators.skew import lookup_join
from tallyshelf.storage.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAST_PASS_EDGES = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge (``a``, ``b``) to another node.

    Nodes are 64-bit integers, and each component is labelled with its minimum node id. The result
    is materialized.
    """
    edges = materialize(_links(edges), "edges")
    leaders_by_pass = []
    while edges.count() > LAST_PASS_EDGES:
        leaders = materialize(
            _find_leaders(edges, seed=len(leaders_by_pass)), "leaders"
        )
        leaders_by_pass.append(leaders)
        contracted = _relabel_endpoint(
            _relabel_endpoint(edges, leaders, "a", "b"), leaders, "b", "a"
        )
        edges = materialize(_links(contracted).distinct(), "edges")

    components = edges.coalesce(1).mapInArrow(
        _resolve_components_locally, "node long, component long"
    )
    components = materialize(components, "components")
    for leaders in reversed(leaders_by_pass):
        leader_components = components.withColumnRenamed("node", "leader")
        joined_df = lookup_join(
            leaders, leader_components, ["leader"], ["node"], "left"
        )
        component = F.coalesce("component", "leader").alias("component")
        components = materialize(joined_df.select("node", component), "components")
    return _relabel_by_min_node(components) if leaders_by_pass else components


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the edges (``a``, ``b``) into the union-find array ``roots``.

    Nodes are indexed from 0. The result maps each node to the minimum index in its component.
    """
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _links(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that ``a < b``."""
    links = edges.filter(F.col("a") != F.col("b"))
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-hash node reachable from it within any one batch."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, a_hash, b_hash = (column.to_numpy() for column in batch.columns)
            endpoints = np.column_stack(
                [np.concatenate([a_hash, b_hash]), np.concatenate([a, b])]
            )
            sorted_by_hash, indices = np.unique(endpoints, axis=0, return_inverse=True)
            nodes = sorted_by_hash[:, 1]
            roots = union_components(np.arange(len(nodes)), *indices.reshape(2, -1))
            yield pa.record_batch({"node": nodes, "offer": nodes[roots]})

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    candidates = edges.select("a", "b", hash_node("a"), hash_node("b")).mapInArrow(
        find_candidates, "node long, offer long"
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("leader")
    )


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.concat_batches(batches).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = union_components(np.arange(len(nodes)), *indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _relabel_endpoint(
    edges: DataFrame, leaders: DataFrame, end: str, other_end: str
) -> DataFrame:
    joined_df = lookup_join(
        edges, leaders.withColumnRenamed("node", end), [end], [other_end]
    )
    return joined_df.select(F.col("leader").alias(end), other_end)


def _relabel_by_min_node(components: DataFrame) -> DataFrame:
    min_nodes = components.groupBy("component").agg(F.min("node").alias("least"))
    joined_df = lookup_join(components, min_nodes, ["component"], ["node"])
    return materialize(
        joined_df.select("node", F.col("least").alias("component")), "components"
    )
