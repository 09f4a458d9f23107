"""Topic similarity, co-occurrence and clustering. All metrics pool rows across all states."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.numeric import TIE_DECIMALS, snap_to_zero
from topicmill.operators.vectors import (
    bounded_argmax,
    gram,
    mix_vectors,
    sum_topic_pairs,
    with_diagonals,
    word_vectors,
)


def topic_distances(states: DataFrame) -> DataFrame:
    """Compute the Jensen-Shannon divergence in bits, cosine similarity and shared word count for each topic pair."""
    pairs = sum_topic_pairs(
        *word_vectors(states),
        dot=gram,
        shared=lambda block: gram((block > 0).astype(float)),
        common_bits=_jensen_shannon_similarity,
    )
    return with_diagonals(pairs, "dot").select(
        "topic_a",
        "topic_b",
        snap_to_zero(1 - F.col("common_bits")).alias("js_divergence"),
        (F.col("dot") / F.sqrt(F.col("dot_a") * F.col("dot_b"))).alias("cosine"),
        F.col("shared").cast("long").alias("n_shared"),
    )


def topic_network(states: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Return edges between topics that both reach ``min_share`` of a document, with Jaccard index and correlation."""
    mixtures = mix_vectors(states)
    means = mixtures.means
    has_variance = ~mixtures.constant
    pairs = sum_topic_pairs(
        mixtures.vectors,
        mixtures.axis,
        both=lambda block: gram((block >= min_share).astype(float)),
        scatter=lambda block: gram((block - means) * has_variance),
    )
    edges = with_diagonals(pairs, "both", "scatter").where(F.col("both") > 0)
    return edges.select(
        "topic_a",
        "topic_b",
        F.col("both").cast("long").alias("n_documents"),
        (F.col("both") / (F.col("both_a") + F.col("both_b") - F.col("both"))).alias(
            "jaccard"
        ),
        snap_to_zero(
            F.try_divide("scatter", F.sqrt(F.col("scatter_a") * F.col("scatter_b")))
        ).alias("correlation"),
    )


def topic_hierarchy(states: DataFrame) -> DataFrame:
    """Return the merge steps of average-linkage clustering on topic Bhattacharyya coefficients, to suggest themes.

    Aggregation over the vocabulary is distributed. Clustering uses only the topic-by-topic matrix.
    """
    pairs = sum_topic_pairs(
        *word_vectors(states), similarity=lambda block: gram(np.sqrt(block))
    )
    schema = "step int, group_a long, group_b long, similarity double, n_topics long"
    return pairs.groupBy().applyInPandas(_cluster_average_linkage, schema)


def _jensen_shannon_similarity(block: np.ndarray) -> np.ndarray:
    """Compute one minus the Jensen-Shannon divergence. Only words in both topics contribute, so others are skipped."""
    similarity = np.zeros((block.shape[1], block.shape[1]))
    for topic in range(block.shape[1]):
        weights = block[block[:, topic] > 0, topic:]
        word_indices, topic_offsets = np.nonzero(weights)
        p = weights[word_indices, 0]
        q = weights[word_indices, topic_offsets]
        terms = (p * np.log2(1 + q / p) + q * np.log2(1 + p / q)) / 2
        similarity[topic, topic:] = np.bincount(
            topic_offsets, terms, minlength=weights.shape[1]
        )
    return similarity


def _cluster_average_linkage(pairs: pd.DataFrame) -> pd.DataFrame:
    ids = np.unique(pairs["topic_a"])
    a = np.searchsorted(ids, pairs["topic_a"])
    b = np.searchsorted(ids, pairs["topic_b"])
    linkage = np.zeros((len(ids), len(ids)))
    linkage[a, b] = linkage[b, a] = pairs["similarity"]
    np.fill_diagonal(linkage, -np.inf)
    rounded_linkage = linkage.round(TIE_DECIMALS)
    sizes = np.ones(len(ids), dtype=np.int64)
    upper_bounds = rounded_linkage.max(axis=1)

    merges = []
    for step in range(1, len(ids)):
        # Taking the first maximum of the symmetric matrix breaks ties by lowest row, then lowest column.
        low, high = bounded_argmax(rounded_linkage, upper_bounds)
        merges.append(
            (step, ids[low], ids[high], linkage[low, high], sizes[low] + sizes[high])
        )
        merged = np.average(linkage[[low, high]], axis=0, weights=sizes[[low, high]])
        sizes[low] += sizes[high]
        for matrix, values in (
            (linkage, merged),
            (rounded_linkage, merged.round(TIE_DECIMALS)),
        ):
            matrix[low, :] = matrix[:, low] = values
            matrix[high, :] = matrix[:, high] = -np.inf
        np.maximum(upper_bounds, rounded_linkage[low], out=upper_bounds)
    return pd.DataFrame(
        merges, columns=["step", "group_a", "group_b", "similarity", "n_topics"]
    )
