"""Cluster documents by topic mix using k-means."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.models.features import feature_vector
from topicmill.operators.bounds import create_local_dataframe
from topicmill.operators.centres import assign_clusters, compute_cluster_statistics
from topicmill.operators.ranking import require_positive
from topicmill.operators.vectors import MixVectors, mix_vectors
from topicmill.storage.parquet import write_parquet

CONVERGENCE_TOLERANCE = 0.005
"""Centres have converged once moving them to their cluster means would reduce the cost by less than this fraction."""

_DISTANCE_EPSILON = 1e-7


def cluster_documents(
    states: DataFrame, centres_folder: str, n_clusters: int = 12, seed: int = 0
) -> DataFrame:
    """Return each document's ``cluster_id`` and its Euclidean ``distance`` to the cluster centre.

    No cluster is empty, and there are fewer than ``n_clusters`` only if there are fewer distinct mixes. The centres
    and cluster sizes are written to ``centres_folder``, one row per cluster and topic.
    """
    require_positive("n_clusters", n_clusters)
    mixes = mix_vectors(states)
    centres, sizes = _refine_centres(
        mixes, _fit_kmeans_centres(mixes, n_clusters, seed), n_clusters
    )
    rows = [
        (cluster_id, int(sizes[cluster_id]), int(topic_id), float(weight))
        for cluster_id, centre in enumerate(centres)
        for topic_id, weight in zip(mixes.axis.ids, centre)
    ]
    schema = "cluster_id int, n_documents long, topic_id long, weight double"
    write_parquet(
        create_local_dataframe(states.sparkSession, rows, schema).coalesce(1),
        centres_folder,
    )
    assignments = assign_clusters(mixes.vectors, mixes.axis, centres)
    return assignments.select(
        "document_id", F.col("cell").alias("cluster_id"), "distance"
    )


def _fit_kmeans_centres(mixes: MixVectors, n_clusters: int, seed: int) -> np.ndarray:
    if n_clusters == 1 or mixes.n_documents < 2:
        return mixes.means[None, :]
    features = mixes.vectors.select(feature_vector(mixes.axis))
    return np.array(
        KMeans(k=n_clusters, seed=seed, maxIter=20, tol=1e-3)
        .fit(features)
        .clusterCenters()
    )


def _refine_centres(
    mixes: MixVectors, centres: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reseed missing clusters and run Lloyd's algorithm to convergence, returning the centres and cluster sizes.

    Spark's k-means may stop early, leave clusters empty, or return too few clusters.
    """
    while True:
        assignments = assign_clusters(mixes.vectors, mixes.axis, centres)
        stats = compute_cluster_statistics(assignments, mixes.axis, len(centres))
        non_empty = stats.sizes > 0
        if non_empty.sum() < n_clusters:
            candidates = assignments.filter(
                F.col("distance") > _DISTANCE_EPSILON
            ).orderBy(F.desc("distance"), "document_id")
            farthest = candidates.limit(1).toArrow()["entries"].combine_chunks()
            if len(farthest):
                centres = np.vstack([centres[non_empty], mixes.axis.dense(farthest)])
                continue
        cost_reduction = stats.sizes @ ((stats.means - centres) ** 2).sum(axis=1)
        if (
            cost_reduction
            <= CONVERGENCE_TOLERANCE * stats.costs.sum()
            + mixes.n_documents * _DISTANCE_EPSILON**2
        ):
            return centres[non_empty], stats.sizes[non_empty]
        centres = stats.means[non_empty]
