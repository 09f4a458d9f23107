"""Top-k cosine similarity search over unit vectors within a single task."""

import numpy as np

from topicmill.operators.vectors import BLOCK_CELLS, top_k_indices


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length."""
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def exact_cosine_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidate indices and cosine similarities, scoring in blocks to bound memory."""
    indices, similarities = [], []
    for block in np.array_split(
        queries, len(queries) * len(candidates) // BLOCK_CELLS + 1
    ):
        scores = block @ candidates.T
        indices.append(top_k_indices(scores, k))
        similarities.append(np.take_along_axis(scores, indices[-1], axis=1))
    return np.concatenate(indices), np.concatenate(similarities)
