"""Approximate aggregations using bounded-size sketches, built during the scan and merged in the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.predicates import all_not_null
from topicmill.operators.weights import TOPIC_TOKEN, document_mixes, topic_distributions

CARDINALITY_PRECISION = 13
"""Log2 of the HyperLogLog register count: at most 8 KB per sketch, with a standard error of 1.2%."""

PERCENTILES = (10, 50, 90, 99)


def cardinality_sketches(states: DataFrame) -> DataFrame:
    """Build HLL sketches of ``words`` and ``documents`` per state and topic, to be stored in place of the states."""
    grouped = states.filter(all_not_null("topic_id")).groupBy("state_id", "topic_id")
    return grouped.agg(
        F.hll_sketch_agg("token_id", CARDINALITY_PRECISION).alias("words"),
        F.hll_sketch_agg("document_id", CARDINALITY_PRECISION).alias("documents"),
    )


def estimate_topic_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate each topic's distinct word and document counts, per state and cumulatively.

    Requires only the output of :func:`cardinality_sketches`.
    """
    cumulative_window = (
        Window.partitionBy("topic_id")
        .orderBy("state_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sketch_columns = ("words", "documents")
    return sketches.select(
        "state_id",
        "topic_id",
        *(F.hll_sketch_estimate(name).alias(f"n_{name}") for name in sketch_columns),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"n_{name}_so_far"
            )
            for name in sketch_columns
        ),
    )


def frequent_words(states: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every word with at least ``min_share`` of a topic's rows, and none below ``0.8 * min_share``.

    Each topic uses a fixed number of counters. The error in ``n`` is at most ``min_share * topic_rows / 10``.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0001 and 1, not {min_share}")
    # The error of a frequent-items sketch with c counters is less than 3.5 / c of the row count.
    k = int(1.25 / min_share) + 1
    n_counters = int(35 / min_share) + 1
    top_k = F.expr(f"approx_top_k(token_id, {k}, {n_counters})").alias("leading")
    topics = (
        states.filter(all_not_null(*TOPIC_TOKEN))
        .groupBy("topic_id")
        .agg(top_k, F.count("*").alias("topic_rows"))
    )
    words = topics.select(
        "topic_id", F.inline("leading").alias("token_id", "n"), "topic_rows"
    )
    return words.filter(F.col("n") >= 0.9 * min_share * F.col("topic_rows"))


def weight_quantiles(
    states: DataFrame, percents: tuple[int, ...] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate quantiles of each topic's pooled weights in the document-topic and topic-token matrices.

    The relative rank error is at most ``1 / accuracy``.
    """

    def label_weights(name: str, weights: DataFrame) -> DataFrame:
        return weights.select(F.lit(name).alias("matrix_name"), "topic_id", "weight")

    def build_quantile_struct(index: int, percent: int) -> Column:
        return F.struct(
            F.lit(percent).alias("percent"), F.get("quantiles", index).alias("weight")
        )

    document_weights = label_weights("document_topic", document_mixes(states))
    grouped = document_weights.union(
        label_weights("topic_token", topic_distributions(states))
    ).groupBy("matrix_name", "topic_id")
    quantiles = F.percentile_approx(
        "weight", [percent / 100 for percent in percents], accuracy
    ).alias("quantiles")
    summaries = grouped.agg(quantiles, F.count("*").alias("n_weights"))
    rows = summaries.select(
        "*",
        F.inline(
            F.array(*(build_quantile_struct(*item) for item in enumerate(percents)))
        ),
    )
    return rows.select("matrix_name", "topic_id", "percent", "n_weights", "weight")
