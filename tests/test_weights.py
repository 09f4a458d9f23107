import math
import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.examples import STATE_A, STATE_B, create_states_df, with_topics
from topicmill.operators import weights
from topicmill.operators.bounds import create_local_dataframe
from topicmill.operators.weights import DOCUMENT_TOPIC, TOPIC_TOKEN


def test_conditional_weights_for_single_state(spark):
    states = create_states_df(spark, STATE_A)
    assert_rows(
        weights.conditional_weights(states, *DOCUMENT_TOPIC),
        [(0, 0, 0, 3, 4, 3 / 4), (0, 0, 1, 1, 4, 1 / 4), (0, 1, 1, 2, 2, 1)],
    )
    assert_rows(
        weights.conditional_weights(states, *TOPIC_TOKEN).select(
            *TOPIC_TOKEN, "weight"
        ),
        [(0, 0, 1 / 3), (0, 1, 1 / 3), (0, 2, 1 / 3), (1, 0, 2 / 3), (1, 1, 1 / 3)],
    )


def test_averaged_weights_pooled_weights_and_mean_counts_differ(spark):
    states = create_states_df(spark, STATE_A, STATE_B)
    assert_rows(
        weights.averaged_weights(states, *DOCUMENT_TOPIC),
        [(0, 0, 5 / 8), (0, 1, 3 / 8), (1, 1, 1), (2, 2, 1)],
    )
    assert_rows(
        weights.pooled_weights(states, *DOCUMENT_TOPIC),
        [(0, 0, 2 / 3), (0, 1, 1 / 3), (1, 1, 1), (2, 2, 1)],
    )
    assert_rows(
        weights.mean_counts(states, *DOCUMENT_TOPIC, 2),
        [(0, 0, 2), (0, 1, 1), (1, 1, 1), (2, 2, 1 / 2)],
    )
    assert_rows(
        weights.combine_cells(weights.count_cells(states, *TOPIC_TOKEN), *TOPIC_TOKEN),
        [
            (0, 0, 2 / 3, 1 / 2, 2, 2),
            (0, 1, 1 / 6, 1 / 4, 1, 1),
            (0, 2, 1 / 6, 1 / 4, 1, 1),
            (1, 0, 1 / 3, 1 / 2, 2, 1),
            (1, 1, 1 / 6, 1 / 4, 1, 1),
            (1, 2, 1 / 2, 1 / 4, 1, 1),
            (2, 3, 1, 1, 1, 1),
        ],
    )


def test_combining_per_state_tables_matches_averaging_states(spark):
    state_dfs = [
        create_states_df(spark, state) for state in (STATE_A, STATE_A, STATE_B, [])
    ]
    averaged = weights.combine_weights(
        [weights.conditional_weights(df, *DOCUMENT_TOPIC) for df in state_dfs],
        *DOCUMENT_TOPIC
    )
    assert_rows(averaged, [(0, 0, 2 / 3), (0, 1, 1 / 3), (1, 1, 1), (2, 2, 1)])
    counts = weights.combine_counts(
        [weights.pair_counts(df, *DOCUMENT_TOPIC) for df in state_dfs], *DOCUMENT_TOPIC
    )
    assert_rows(counts, [(0, 0, 7 / 4), (0, 1, 3 / 4), (1, 1, 1), (2, 2, 1 / 4)])


def test_null_topics_count_toward_document_length_except_when_pruning(spark):
    counts = weights.count_cells(
        create_states_df(spark, with_topics([0, 0, 1, None])), *DOCUMENT_TOPIC
    )
    assert_rows(
        weights.normalize_counts(counts, *DOCUMENT_TOPIC).select("topic_id", "weight"),
        [(0, 1 / 2), (1, 1 / 4)],
    )
    assert_rows(
        weights.normalize_and_prune(counts, *DOCUMENT_TOPIC).select(
            "topic_id", "weight"
        ),
        [(0, 2 / 3), (1, 1 / 3)],
    )


def test_pruning_keeps_weights_at_threshold_and_does_not_renormalize(spark):
    counts = weights.count_cells(
        create_states_df(spark, with_topics([0] * 999 + [1], [0] * 1000 + [1])),
        *DOCUMENT_TOPIC
    )
    pruned = weights.normalize_and_prune(counts, *DOCUMENT_TOPIC)
    assert_rows(pruned, [(0, 0, 0, 0.999), (0, 0, 1, 0.001), (0, 1, 0, 1000 / 1001)])


def test_null_and_non_finite_weights_count_as_zero(spark):
    rows = [
        (1, 1, 30.0),
        (1, 1, 30.0),
        (1, 2, 20.0),
        (1, 3, math.nan),
        (2, 1, math.inf),
        (2, 2, None),
        (None, 1, 1.0),
    ]
    df = create_local_dataframe(
        spark, rows, "topic_id long, token_id long, weight double"
    )
    assert_rows(
        weights.combine_weights([df], *TOPIC_TOKEN),
        [(1, 1, 0.75), (1, 2, 0.25), (1, 3, 0), (2, 1, None), (2, 2, None)],
    )


def test_equal_counts_give_identical_weights_under_any_partitioning(
    spark, many_partitions, configure
):
    rng = random.Random(1)
    states = []
    for _ in range(9):
        counts = [rng.randint(1, 9) for _ in range(5)]
        states.append(
            [
                (0, 0, token_id, "word", 0)
                for token_id in range(40)
                for _ in range(counts[token_id % 5])
            ]
        )

    results = []
    for n_partitions, ordered_states in ((3, states), (11, states[::-1])):
        configure("spark.sql.shuffle.partitions", n_partitions)
        averaged = weights.averaged_weights(
            create_states_df(spark, *ordered_states), *TOPIC_TOKEN
        )
        results.append({row.token_id: row.weight for row in averaged.collect()})
    assert results[0] == results[1]
    assert all(
        weight == results[0][token_id % 5] for token_id, weight in results[0].items()
    )


def test_pooled_weights_accept_arbitrary_column_names(spark):
    df = create_local_dataframe(
        spark, [("x", 1), ("x", 1), ("x", None), ("x", 2)], "a string, b int"
    ).toDF("n", "the.`total`")
    result = weights.pooled_weights(df, "n", "the.`total`")
    assert result.columns == ["n", "the.`total`", "weight"]
    assert_rows(result, [("x", 1, 0.5), ("x", 2, 0.25)])


def test_weights_sum_to_one(spark):
    averaged = weights.averaged_weights(
        create_states_df(spark, STATE_A, STATE_B, with_topics([0, None, 5])),
        *DOCUMENT_TOPIC
    )
    assert_rows(
        averaged.groupBy("document_id").agg(F.sum("weight")), [(0, 1), (1, 1), (2, 1)]
    )


@pytest.mark.parametrize("pair", [("topic_id", "topic_id"), ("topic_id", "pos")])
def test_conditional_weights_require_two_distinct_id_columns(spark, pair):
    with pytest.raises(ValueError, match="two different columns"):
        weights.conditional_weights(create_states_df(spark, STATE_A), *pair)


def test_combine_weights_rejects_empty_table_list():
    with pytest.raises(ValueError, match="no tables"):
        weights.combine_weights([], *DOCUMENT_TOPIC)
