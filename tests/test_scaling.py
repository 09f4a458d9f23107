"""Tests that skew-handling operators match their naive equivalents and produce the expected query plans."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tests.comparing import assert_rows, assert_same_table
from topicmill.analysis.reading import topic_phrases
from topicmill.operators import weights
from topicmill.operators.bounds import (
    BROADCAST_SETTING,
    TooLargeError,
    collect_bounded,
    fits_broadcast,
    create_local_dataframe,
)
from topicmill.operators.components import component_roots
from topicmill.operators.numbering import with_ordinal
from topicmill.operators.ranking import top_per_group
from topicmill.operators.skew import (
    TASK_ROWS_SETTING,
    lookup_join,
    with_group_aggregates,
)
from topicmill.operators.vocabulary import enumerate_types
from topicmill.plans import statement

N_ROWS = 20_000


@pytest.fixture
def skewed(spark, configure, many_partitions):
    """Return a DataFrame with 50% of rows on one hot key and 25% null keys; disable automatic broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id") % 999)
    return spark.range(N_ROWS).withColumn("key", key)


def max_partition_size(df):
    return max(df.rdd.glom().map(len).collect())


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def test_group_aggregates_distribute_hot_key_across_partitions(skewed):
    df = skewed.dropna()
    result = with_group_aggregates(
        df, ["key"], "id", total=(F.sum, "id"), least=(F.min, "id")
    )
    window = Window.partitionBy("key")
    expected = df.select(
        "key",
        "id",
        F.sum("id").over(window).alias("total"),
        F.min("id").over(window).alias("least"),
    )
    assert_same_table(result.toArrow(), expected.toArrow())
    assert max_partition_size(result) < N_ROWS / 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_over_broadcast_limit_distributes_hot_and_null_keys(
    spark, skewed, configure, how
):
    configure(BROADCAST_SETTING, 1000)
    lookup_df = spark.range(900).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("label")
    )
    result = lookup_join(skewed, lookup_df, ["key"], how, hot_keys=3)
    assert_same_table(result.toArrow(), skewed.join(lookup_df, "key", how).toArrow())
    assert max_partition_size(result) < N_ROWS / 8
    assert "SortMergeJoin" in get_final_plan(result)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_salts_hot_keys_too_large_to_broadcast(
    spark, skewed, configure, how
):
    configure(BROADCAST_SETTING, 0)
    configure("spark.sql.shuffle.partitions", 32)
    lookup_df = spark.range(900).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("label")
    )
    result = lookup_join(skewed, lookup_df, ["key"], how, hot_keys=3)
    assert_same_table(result.toArrow(), skewed.join(lookup_df, "key", how).toArrow())
    assert max_partition_size(result) < N_ROWS / 5


def test_enumerate_types_over_broadcast_limit_avoids_extra_hot_key_scan(
    spark, configure
):
    configure(BROADCAST_SETTING, 1000)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = spark.range(1000).selectExpr(
        "id AS row_id", "0L AS state_id", "string(id % 100) AS token"
    )
    numbered = enumerate_types(df.mapInArrow(count_rows, df.schema)).collect()
    assert sorted((row.row_id, row.type_id) for row in numbered) == [
        (i, i % 100) for i in range(1000)
    ]
    # One scan each for the dictionary, the hot-key rows and the remaining rows.
    assert rows_scanned.value <= 3 * 1000


def test_broadcast_size_estimate_includes_nested_values(spark, configure):
    configure(BROADCAST_SETTING, 1000)
    assert fits_broadcast(
        create_local_dataframe(spark, [(["a", None],), (None,)], "words array<string>")
    )
    assert not fits_broadcast(
        create_local_dataframe(spark, [(["a" * 1000],)], "words array<string>")
    )


def test_collect_bounded_raises_over_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(TooLargeError, match="more than 4 things"):
        collect_bounded(spark.range(5), 4, "things")


def test_with_ordinal_distributes_hot_key_across_partitions(skewed):
    df = skewed.dropna()
    result = with_ordinal(df, [F.desc("id")], within=["key"])
    expected_ordinal = (
        F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id"))) - 1
    ).cast("long")
    assert_same_table(
        result.toArrow(), df.select(expected_ordinal.alias("ordinal"), "*").toArrow()
    )
    assert max_partition_size(result) < N_ROWS / 6


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group_below_and_above_optimizer_threshold(skewed, k):
    ranked = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    )
    result = top_per_group(skewed, ["key"], [F.desc("id")], k)
    assert_same_table(result.toArrow(), ranked.filter(f"rank <= {k}").toArrow())


@pytest.mark.parametrize("local_edges", [1, 10_000])
def test_connected_components_of_path_and_star_graphs(
    spark, many_partitions, local_edges
):
    nodes = random.Random(2).sample(range(-(2**61), 2**61), 600)
    components = [nodes[:300], nodes[300:500], nodes[500:]]
    edges = [
        *zip(components[0], components[0][1:]),
        *((node, components[1][0]) for node in components[1]),
    ]
    edges += [*zip(sorted(components[2]), sorted(components[2])[1:]), *edges[:5]]
    roots = component_roots(
        create_local_dataframe(spark, edges, "a long, b long"), local_edges
    )
    assert sorted(map(tuple, roots.collect())) == sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


def test_graph_with_only_self_loop_has_no_components(spark):
    assert_rows(
        component_roots(create_local_dataframe(spark, [(1, 1)], "a long, b long")), []
    )


@pytest.mark.parametrize(
    "pair",
    [
        ("token_id", "document_id"),
        ("document_id", "token_id"),
        ("token_id", "topic_id"),
    ],
)
def test_conditional_weights_scale_partitions_with_row_count(
    skewed, configure, monkeypatch, pair
):
    configure("spark.sql.shuffle.partitions", 1)
    configure(TASK_ROWS_SETTING, 2000)
    monkeypatch.setattr(weights, "SLICE_ROWS", 200)
    id_exprs = [
        "key AS token_id",
        "nullif(id % 7001, 0) AS document_id",
        "id % 5 AS topic_id",
    ]
    states = skewed.selectExpr("id div 19000 AS state_id", *id_exprs)
    result = weights.conditional_weights(states, *pair)
    expected = weights.normalize_counts(
        weights.count_cells(states, *pair), *pair
    ).toArrow()
    assert_same_table(result.toArrow(), expected)
    assert max_partition_size(result) < len(expected) / 4
