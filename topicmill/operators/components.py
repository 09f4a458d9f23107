"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.skew import with_group_aggregates
from topicmill.storage.scratch import materialize

MAX_LOCAL_EDGES = 2**20
"""Maximum number of edges that a task contracts in memory at a time."""


def component_roots(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Map each non-root ``node`` to its component's minimum id (``root``), given edges as two bigint columns."""
    src, dst = (F.col(name) for name in edges.columns)
    graph = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        graph = materialize(
            _contract_locally(graph.distinct(), max_local_edges).distinct()
        )
        if _is_star_forest(graph):
            return graph
        graph = _small_star(materialize(_large_star(graph)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = edges.toDF("node", "other").union(edges.select("root", "node"))
    with_min = with_group_aggregates(
        neighbours, ["node"], "other", lowest=(F.min, "other")
    )
    larger_neighbours = with_min.filter(F.col("other") > F.col("node"))
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("node", "lowest").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    with_min = with_group_aggregates(edges, ["node"], "root", lowest=(F.min, "root"))
    src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min.select(src.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has a single root and no root points to another node."""
    endpoints = edges.select("node", F.lit(False).alias("is_root")).union(
        edges.select("root", F.lit(True))
    )
    roles = endpoints.groupBy("node").agg(
        (F.count_if(~F.col("is_root")) + F.max("is_root").cast("int")).alias("roles")
    )
    return roles.filter(F.col("roles") > 1).isEmpty()


def _contract_locally(edges: DataFrame, max_edges: int) -> DataFrame:
    """Contract each partition's edges into stars. This preserves connectivity and saves iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), dtype=np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            while buffer.shape[1] >= max_edges:
                yield local_component_roots(buffer[:, :max_edges])
                buffer = buffer[:, max_edges:]
        yield local_component_roots(buffer)

    return edges.mapInArrow(contract_partition, "node long, root long")


def local_component_roots(edges: np.ndarray) -> pa.RecordBatch:
    """Return the connected components of an in-memory ``(2, n_edges)`` array as ``node, root`` rows."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while True:
        src_roots, dst_roots = parent[endpoints.reshape(edges.shape)]
        if np.array_equal(src_roots, dst_roots):
            break
        np.minimum.at(
            parent, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})
