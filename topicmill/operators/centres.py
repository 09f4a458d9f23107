"""Nearest-centroid assignment of topic vectors, shared by clustering and nearest-neighbour search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.bounds import TooLargeError
from topicmill.operators.vectors import TopicAxis

MAX_CENTRE_CELLS = 2**24
"""Maximum number of elements (128 MB) in the centroid matrix, which is broadcast to every executor."""


@dataclass(frozen=True, eq=False)
class ClusterStatistics:
    """Per-cluster size, mean vector and sum of squared distances to the centroid."""

    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray


def assign_clusters(
    vectors: DataFrame, axis: TopicAxis, centroids: np.ndarray
) -> DataFrame:
    """Return ``document_id, entries`` with the nearest centroid's index (``cell``) and Euclidean ``distance``."""
    if centroids.size > MAX_CENTRE_CELLS:
        raise TooLargeError(
            f"{len(centroids)} centres of {len(axis)} topics are too many to broadcast"
        )
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in axis.blocks(batches, width=len(centroids_bc.value)):
            labels = (
                (centroids_bc.value**2).sum(axis=1) - 2 * block @ centroids_bc.value.T
            ).argmin(axis=1)
            distances = np.linalg.norm(block - centroids_bc.value[labels], axis=1)
            yield batch.append_column(
                "cell", pa.array(labels, pa.int32())
            ).append_column("distance", pa.array(distances))

    input_df = vectors.select("document_id", "entries")
    return input_df.mapInArrow(
        assign_partition, f"{input_df.schema.toDDL()}, cell int, distance double"
    )


def compute_cluster_statistics(
    assignments: DataFrame, axis: TopicAxis, n_clusters: int
) -> ClusterStatistics:
    """Aggregate the output of :func:`assign_clusters`, collecting at most one row per cluster and topic."""
    entries = assignments.select(
        "cell", "distance", F.posexplode("entries").alias("place", "entry")
    )
    is_first = F.col("place") == 0
    sums = entries.groupBy("cell", "entry.topic_id").agg(
        F.sum("entry.weight"),
        F.count_if(is_first),
        F.sum(F.when(is_first, F.pow("distance", 2)).otherwise(0.0)),
    )
    cluster_ids, topic_ids, weight_sums, counts, costs = (
        column.to_numpy() for column in sums.toArrow().columns
    )
    sizes = np.bincount(cluster_ids, counts, n_clusters).astype(np.int64)
    means = np.zeros((n_clusters, len(axis)))
    means[cluster_ids, np.searchsorted(axis.ids, topic_ids)] = (
        weight_sums / sizes[cluster_ids]
    )
    return ClusterStatistics(sizes, means, np.bincount(cluster_ids, costs, n_clusters))
