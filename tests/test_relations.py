"""Tests for topic merging and matching against simple reference calculations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, assert_same_table
from tests.examples import dense_share_matrix, load, create_states_df
from topicmill.analysis import matching, relations
from topicmill.operators.bounds import create_local_dataframe
from topicmill.operators.weights import TOPIC_TOKEN, pair_counts
from topicmill.plans import chains, topics
from topicmill.sources.tables import SCHEMAS, read_table


def load_topic_distributions(data_dir):
    return dense_share_matrix(
        load(data_dir, "state_tokens", "topic_id", "token_id"), "topic_id", "token_id"
    )


@pytest.fixture
def twins(spark):
    """Return a state with two pairs of identical topics, (3, 9) and (5, 7), with no words shared between pairs."""
    return create_states_df(
        spark,
        [
            (0, 0, word, "word", topic)
            for topic, word in ((9, 1), (7, 2), (5, 2), (3, 1))
        ],
    )


def test_hierarchy_breaks_ties_by_lowest_group_id(twins):
    assert_rows(
        relations.topic_hierarchy(twins),
        [(1, 3, 9, 1, 2), (2, 5, 7, 1, 2), (3, 3, 5, 0, 4)],
    )


def test_identical_and_disjoint_topics_have_min_and_max_distance(twins):
    distances = relations.topic_distances(twins).where("topic_a = 3")
    assert_rows(distances, [(3, 5, 1, 0, 0), (3, 7, 1, 0, 0), (3, 9, 0, 1, 1)])


def test_match_topics_returns_nulls_without_current_topics(spark):
    saved_weights = create_local_dataframe(
        spark, [(1, 2, 3, 0.5)], SCHEMAS["saved_topic_weights"]
    )
    assert_rows(
        matching.match_topics(create_states_df(spark), saved_weights),
        [(1, 2, None, None)],
    )


def test_alignment_restores_permuted_topic_ids(spark, medium_dir):
    states = read_table(spark, medium_dir, "state_tokens").where(
        "topic_id BETWEEN 0 AND 39"
    )
    permuted = states.withColumn(
        "topic_id", (F.col("topic_id") + 7 * F.col("state_id")) % 40
    )
    restored = matching.relabel_topics(permuted, matching.align_states(permuted))
    assert_same_table(restored.toArrow(), states.toArrow())


def test_average_restarts_aligns_topics_to_first_chain(spark, large_dir):
    averaged = (
        chains.average_restarts(spark, large_dir)
        .toPandas()
        .set_index(list(TOPIC_TOKEN))
        .weight
    )
    np.testing.assert_allclose(averaged.groupby("topic_id").sum(), 1)

    restart_states = load(large_dir, "restart_states").query("not burn_in")
    rows = (
        load(large_dir, "restart_tokens", *TOPIC_TOKEN)
        .merge(restart_states)
        .query("0 <= topic_id < n_topics")
    )
    reference, unaligned = (
        subset.groupby("topic_id").token_id.value_counts(normalize=True)
        for subset in (rows[rows.state_id == rows.state_id.min()], rows)
    )
    assert set(averaged.index.unique("topic_id")) == set(
        reference.index.unique("topic_id")
    )
    assert (
        np.sqrt(reference * averaged).sum() > 1.1 * np.sqrt(reference * unaligned).sum()
    )
