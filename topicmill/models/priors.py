"""Estimate each topic's Dirichlet prior by fixed-point iteration (Minka, 2000).

The iteration only needs the number of documents with each count (Wallach, 2008), so Spark aggregates the states into
histograms. Counts that sum to N have fewer than sqrt(2N) distinct values, so each state's histograms are small and all
of its iterations run in a single task without rescanning the state.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.operators.weights import DOCUMENT_TOPIC, pair_counts

# Coefficients of 1/x^2, 1/x^4 and so on in the asymptotic series of the digamma function.
_DIGAMMA_COEFFICIENTS = (-1 / 12, 1 / 120, -1 / 252, 1 / 240, -1 / 132, 691 / 32760)
_DIGAMMA_SHIFT = 10


def estimate_alpha(
    states: DataFrame, iterations: int = 50, initial_alpha: float = 0.1
) -> DataFrame:
    """Estimate ``alpha`` for every topic, independently for each state."""
    document_window = Window.partitionBy("state_id", "document_id")
    length = F.when(
        F.col("topic_id") == F.min("topic_id").over(document_window),
        F.sum("n").over(document_window),
    )
    topic_counts = pair_counts(states, *DOCUMENT_TOPIC).withColumn("length", length)
    counts = topic_counts.unpivot(
        ["state_id", "topic_id"], ["n", "length"], "kind", "value"
    ).where(F.col("value").isNotNull())
    histograms = counts.groupBy("state_id", "topic_id", "kind", "value").agg(
        F.count("*").alias("documents")
    )

    def fit_alpha(state_pdf: pd.DataFrame) -> pd.DataFrame:
        topic_hist = state_pdf[state_pdf["kind"] == "n"]
        length_hist = state_pdf[state_pdf["kind"] == "length"]
        topic_ids, topic_indices = np.unique(
            topic_hist["topic_id"], return_inverse=True
        )
        alpha = np.full(len(topic_ids), initial_alpha)
        for _ in range(iterations):
            alpha = (
                alpha
                * np.bincount(
                    topic_indices,
                    _weighted_digamma_difference(topic_hist, alpha[topic_indices]),
                )
                / _weighted_digamma_difference(length_hist, alpha.sum()).sum()
            )
        return pd.DataFrame(
            {
                "state_id": state_pdf["state_id"].iloc[0],
                "topic_id": topic_ids,
                "alpha": alpha,
            }
        )

    return histograms.groupBy("state_id").applyInPandas(
        fit_alpha, "state_id long, topic_id long, alpha double"
    )


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of the log-gamma function for ``x > 0``."""
    shifted = x + _DIGAMMA_SHIFT
    series = sum(
        coefficient / shifted ** (2 * order)
        for order, coefficient in enumerate(_DIGAMMA_COEFFICIENTS, start=1)
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        + series
        - sum(1 / (x + step) for step in range(_DIGAMMA_SHIFT))
    )


def _weighted_digamma_difference(
    histogram: pd.DataFrame, prior: np.ndarray
) -> np.ndarray:
    return histogram["documents"].to_numpy() * (
        digamma(histogram["value"].to_numpy() + prior) - digamma(prior)
    )
