"""Connected components of a graph with 64-bit node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.expressions import aliased_columns
from filinglake.llm.skew import salted_left_join, with_group_aggregates
from filinglake.llm.tasks import map_batches
from filinglake.workspace import materialize, release

EDGE_SCHEMA = "node long, root long"
# Number of edges a task buffers before contracting them.
CONTRACTION_BATCH_EDGES = 500_000


class UnionFind:
    """Vectorized union-find over the indices in `range(size)`."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges and update `roots` to map each index to the smallest in its component."""
        while (
            disjoint := (left := self.roots[left]) != (right := self.roots[right])
        ).any():
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Return one edge from each non-root node to its root, using the ids in `nodes`."""
        roots = nodes[self.roots]
        return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def with_component_roots(rows: DataFrame, links: DataFrame, salt_by: str) -> DataFrame:
    """Add `root`, the smallest node reachable from each row's `node` via `links`, or itself."""
    joined = salted_left_join(rows, find_component_roots(links), "node", salt_by)
    return joined.withColumn("root", F.coalesce("root", "node"))


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return a (`node`, `root`) row per non-root node; the root is the component's smallest node.

    Each iteration hooks every node to its smallest neighbour, halves the resulting paths and
    redirects the remaining edges accordingly (Liu and Tarjan, 2019). Tasks also contract their
    edges locally. Iterations are materialized in the shared folder and continue until the graph is
    a star forest.
    """
    edges = materialize(_contract_edges(links))
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_contract_edges(_hook_and_shortcut(edges)))
        release(previous_edges)
    return edges


def _contract_edges(links: DataFrame) -> DataFrame:
    oriented_edges = links.where("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    return map_batches(oriented_edges.distinct(), _contract_batches, EDGE_SCHEMA)


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_star_forest(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.stack(
            [column.to_numpy() for column in pa.concat_batches(buffer).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.join(*node_indices.reshape(2, -1))
        return union_find.links(nodes)

    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_edges := n_edges + len(batch)) >= CONTRACTION_BATCH_EDGES:
            yield to_star_forest(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield to_star_forest(buffer)


def _hook_and_shortcut(links: DataFrame) -> DataFrame:
    parents = links.groupBy(F.col("node").alias("lower")).agg(
        F.min("root").alias("above_lower")
    )
    hooked = with_group_aggregates(
        links.withColumnRenamed("root", "lower"), "node", "lower", parent="min(lower)"
    )
    return salted_left_join(hooked, parents, "lower", "node").selectExpr(
        "IF(lower = parent, node, parent) AS node",
        "coalesce(above_lower, lower) AS root",
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_upper)"
    )
    degrees = endpoints.groupBy("node").agg(
        *aliased_columns(links="count(*)", is_upper="bool_or(is_upper)")
    )
    return degrees.where("is_upper AND links > 1").isEmpty()
