"""Distributed connected components for graphs that may not fit on a single machine.

Edges always point from a `node` to a smaller `parent`, and are rewired until each component is a
star around its smallest node. This uses the large-star/small-star algorithm of Kiveris et al.
(SoCC 2014), whose iteration count grows with the logarithm of the longest path. Between
iterations, each task also contracts the subgraph in its own partition.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from stayledger.operators.joins import skew_join
from stayledger.sources.scratch import materialize

# Approximate number of edges that a task buffers in memory at a time.
_CHUNK_EDGES = 2_000_000

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src_indices, dst_indices = np.split(indices, 2)
    root = np.arange(len(nodes))
    while not np.array_equal(src := root[src_indices], dst := root[dst_indices]):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparents := root[root]):
            root = grandparents
    is_child = nodes[root] != nodes
    return nodes[is_child], nodes[root][is_child]


def _build_star_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, parents = compute_star_edges(
        edges["node"].to_numpy(), edges["parent"].to_numpy()
    )
    return pa.record_batch({"node": nodes, "parent": parents})


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _CHUNK_EDGES:
            yield _build_star_batch(chunk)
            chunk = []
    if chunk:
        yield _build_star_batch(chunk)


def _contract_partitions(edges: DataFrame) -> DataFrame:
    # Rebalancing co-locates edges with the same parent but still splits skewed partitions.
    return materialize(
        edges.hint("rebalance", "parent").mapInArrow(_contract_chunks, edges.schema)
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's children to its smallest parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, ["parent"], "left")
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and its other parents, to its smallest parent."""
    joined = skew_join(edges, _min_parents(edges), ["node"])
    return joined.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    parents_as_roots = edges.select(col("parent").alias("node"), "parent")
    by_node = edges.union(parents_as_roots).groupBy("node")
    return (
        by_node.agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` in the edge list `df` to its `component`, identified by its smallest node.

    That smallest node gets no row of its own. Nodes must be non-null bigints.
    """
    edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = _contract_partitions(edges)
    while not _is_star_forest(edges):
        edges = _contract_partitions(_small_star(_large_star(edges)))
    return edges.distinct().withColumnRenamed("parent", "component")


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the `component` of the node in `node_col`. An isolated node is its own component."""
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component", coalesce("component", node_col))
