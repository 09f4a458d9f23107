"""Project document topic mixes onto their first two principal components (PCA)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.numeric import TIE_DECIMALS
from topicmill.operators.vectors import MixVectors, gram, mix_vectors, sum_topic_pairs

_VARIANCE_EPSILON = 1e-13
"""Eigenvalues at or below this fraction of the largest are floating-point noise and are treated as zero."""


def document_map(states: DataFrame) -> DataFrame:
    """Return each document's ``x`` and ``y`` coordinates. A missing or zero-variance component yields 0."""
    mixes = mix_vectors(states)
    x, y = (
        _project_onto_direction(mixes, direction)
        for direction in principal_directions(mixes, 2)
    )
    return mixes.vectors.select("document_id", x.alias("x"), y.alias("y"))


def principal_directions(mixes: MixVectors, n_components: int) -> np.ndarray:
    """Return unit eigenvectors by descending variance, each signed so that its largest-magnitude entry is positive.

    The scatter matrix is aggregated in parallel, and only that topic-by-topic matrix is collected and decomposed.
    """
    means, has_variance = mixes.means, ~mixes.constant
    pairs = sum_topic_pairs(
        mixes.vectors,
        mixes.axis,
        scatter=lambda block: gram((block - means) * has_variance),
    ).toArrow()
    row_idx, col_idx = (
        np.searchsorted(mixes.axis.ids, pairs[name].to_numpy())
        for name in ("topic_a", "topic_b")
    )
    scatter = np.zeros((len(mixes.axis), len(mixes.axis)))
    scatter[row_idx, col_idx] = pairs["scatter"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(scatter, UPLO="U")

    directions = np.zeros((n_components, len(mixes.axis)))
    for direction, eigenvalue, eigenvector in zip(
        directions, eigenvalues[::-1], eigenvectors.T[::-1]
    ):
        if eigenvalue > _VARIANCE_EPSILON * eigenvalues[-1]:
            direction[:] = eigenvector * np.sign(
                eigenvector[np.abs(eigenvector).round(TIE_DECIMALS).argmax()]
            )
    return directions


def _project_onto_direction(mixes: MixVectors, direction: np.ndarray) -> Column:
    if not direction.any():
        return F.lit(0.0)
    loadings = F.map_from_arrays(mixes.axis.column(), F.lit(direction))
    mean_offset = F.lit(-float(mixes.means @ direction))
    return F.aggregate(
        "entries",
        mean_offset,
        lambda acc, entry: acc + entry["weight"] * loadings[entry["topic_id"]],
    )
