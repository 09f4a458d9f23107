"""Align topics across models with unrelated topic ids. Averaging such models is meaningless without alignment.

Topic similarity is the Bhattacharyya coefficient of the two word distributions, summed over the vocabulary in
parallel using matrix products. Matching is greedy and runs on each model's topic similarity matrix independently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.numeric import TIE_DECIMALS
from topicmill.functions.predicates import is_positive, all_not_null
from topicmill.operators.bounds import TooLargeError
from topicmill.operators.skew import lookup_join
from topicmill.operators.vectors import (
    MAX_TOPICS,
    TopicAxis,
    as_vectors,
    bounded_argmax,
    word_vectors,
)
from topicmill.operators.weights import TOPIC_TOKEN, averaged_weights, pair_counts
from topicmill.storage.scratch import materialize

_SAVED_TOPIC_KEYS = ["model_id", "saved_topic_id"]


def match_topics(states: DataFrame, saved_weights: DataFrame) -> DataFrame:
    """Match each saved model's topics one-to-one with the pooled topics of ``states``, by descending similarity.

    Returns ``model_id, saved_topic_id, topic_id, similarity``. The last two are null for unmatched saved topics.
    """
    valid_weights = saved_weights.filter(
        all_not_null(*TOPIC_TOKEN) & is_positive("weight")
    )
    summed_weights = materialize(
        valid_weights.groupBy("model_id", *TOPIC_TOKEN).agg(
            F.sum("weight").alias("weight")
        )
    )
    topic_counts = summed_weights.groupBy("model_id").agg(
        F.count_distinct("topic_id").alias("n_topics")
    )
    if not topic_counts.filter(F.col("n_topics") > MAX_TOPICS).isEmpty():
        raise TooLargeError(f"a saved model has more than {MAX_TOPICS} topics")

    current_vectors, axis = word_vectors(states)
    saved_vectors = as_vectors(
        summed_weights.repartition("token_id"), "token_id", "model_id"
    ).withColumnRenamed("entries", "saved")
    products = _bhattacharyya_coefficients(
        saved_vectors.join(current_vectors, "token_id"), axis
    )
    topic_totals = summed_weights.groupBy(
        "model_id", F.col("topic_id").alias("saved_topic_id")
    ).agg(F.sum("weight").alias("total"))

    def match_model(model_totals: pa.Table, model_products: pa.Table) -> pa.Table:
        return _match_greedily(
            model_totals.sort_by("saved_topic_id"), model_products, axis
        )

    schema = "model_id long, saved_topic_id long, topic_id long, similarity double"
    return (
        topic_totals.groupBy("model_id")
        .cogroup(products.groupBy("model_id"))
        .applyInArrow(match_model, schema)
    )


def align_states(states: DataFrame) -> DataFrame:
    """Match every state's topics to the first state's: ``state_id, topic_id, aligned_topic_id, similarity``."""
    valid_rows = states.filter(all_not_null(*TOPIC_TOKEN))
    first_state_id = valid_rows.agg(F.min("state_id")).first()[0]
    counts = pair_counts(valid_rows, *TOPIC_TOKEN).toDF(
        "model_id", *TOPIC_TOKEN, "weight"
    )
    matches = match_topics(
        valid_rows.filter(F.col("state_id") == first_state_id), counts
    )
    return matches.toDF("state_id", "topic_id", "aligned_topic_id", "similarity")


def relabel_topics(states: DataFrame, alignment: DataFrame) -> DataFrame:
    """Replace topic ids in ``states`` using the mapping from :func:`align_states`. Unmatched topics become null."""
    aligned = lookup_join(
        states,
        materialize(alignment.drop("similarity")),
        ["state_id", "topic_id"],
        "left",
    )
    return aligned.withColumn("topic_id", F.col("aligned_topic_id")).select(
        states.columns
    )


def aligned_topic_weights(states: DataFrame) -> DataFrame:
    """Average topic-word weights across states after aligning their topic ids to the first state."""
    return averaged_weights(relabel_topics(states, align_states(states)), *TOPIC_TOKEN)


def _bhattacharyya_coefficients(vectors: DataFrame, axis: TopicAxis) -> DataFrame:
    """Sum ``sqrt(saved weight * current weight)`` for each pair of saved and current topics with words in common."""

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model_id in pc.unique(batch["model_id"]).to_pylist():
                model_batch = batch.filter(pc.equal(batch["model_id"], model_id))
                saved_axis = TopicAxis(
                    np.unique(model_batch["saved"].flatten().field("topic_id"))
                )
                sums = sum(
                    np.sqrt(saved_axis.dense(rows["saved"])).T @ np.sqrt(block)
                    for rows, block in axis.blocks([model_batch], width=len(saved_axis))
                )
                saved_idx, current_idx = np.nonzero(sums)
                columns = [
                    np.full(len(saved_idx), model_id),
                    saved_axis.ids[saved_idx],
                    axis.ids[current_idx],
                    sums[saved_idx, current_idx],
                ]
                yield pa.record_batch(
                    columns, names=[*_SAVED_TOPIC_KEYS, "topic_id", "product"]
                )

    sorted_vectors = vectors.select(
        "model_id", "saved", "entries"
    ).sortWithinPartitions("model_id")
    partial_sums = sorted_vectors.mapInArrow(
        multiply_batches,
        "model_id long, saved_topic_id long, topic_id long, product double",
    )
    return partial_sums.groupBy(*_SAVED_TOPIC_KEYS, "topic_id").agg(
        F.sum("product").alias("product")
    )


def _match_greedily(
    topic_totals: pa.Table, products: pa.Table, axis: TopicAxis
) -> pa.Table:
    row_indices = np.searchsorted(
        topic_totals["saved_topic_id"].to_numpy(), products["saved_topic_id"].to_numpy()
    )
    similarity = np.zeros((len(topic_totals), len(axis)))
    similarity[
        row_indices, np.searchsorted(axis.ids, products["topic_id"].to_numpy())
    ] = products["product"].to_numpy()
    similarity /= np.sqrt(topic_totals["total"].to_numpy())[:, None]

    matched_ids: list[int | None] = [None] * len(topic_totals)
    matched_scores: list[float | None] = [None] * len(topic_totals)
    candidate_scores = similarity.round(TIE_DECIMALS)
    upper_bounds = candidate_scores.max(axis=1, initial=-np.inf)
    for _ in range(min(candidate_scores.shape)):
        # Taking the first maximum breaks ties by lowest saved topic id, then by lowest current topic id.
        saved_idx, current_idx = bounded_argmax(candidate_scores, upper_bounds)
        matched_ids[saved_idx], matched_scores[saved_idx] = (
            axis.ids[current_idx],
            similarity[saved_idx, current_idx],
        )
        candidate_scores[saved_idx, :] = candidate_scores[:, current_idx] = -np.inf
    matches = topic_totals.select(_SAVED_TOPIC_KEYS).append_column(
        "topic_id", pa.array(matched_ids, pa.int64())
    )
    return matches.append_column("similarity", pa.array(matched_scores, pa.float64()))
