"""Diagnostics for checking sampler convergence and choosing how many states to average."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.numeric import (
    snap_to_zero,
    log_gamma,
    zero_filled_min,
    zero_filled_variance,
)
from topicmill.functions.predicates import is_positive, all_not_null
from topicmill.operators.bounds import MAX_STATES, collect_bounded
from topicmill.operators.selection import (
    filter_listed_states,
    filter_valid_topic_rows,
    filter_post_burn_in,
)
from topicmill.operators.weights import (
    DOCUMENT_TOPIC,
    TOPIC_TOKEN,
    count_cells,
    group_totals,
    pair_counts,
    normalize_counts,
)
from topicmill.storage.scratch import materialize


def log_likelihood(states: DataFrame, sampler_states: DataFrame) -> DataFrame:
    """Compute the joint word-topic log-likelihood of each state with valid priors (Griffiths and Steyvers, 2004).

    Each term depends on a single count, so the counts are aggregated into a histogram before evaluating the terms.
    """
    priors = sampler_states.filter(is_positive("alpha") & is_positive("beta"))
    valid_rows = filter_valid_topic_rows(
        states.filter(all_not_null("document_id", "token_id")), priors
    )
    # Derive marginal totals from the pair counts, which have far fewer rows than the input.
    document_topic_counts = pair_counts(valid_rows, *DOCUMENT_TOPIC)
    topic_token_counts = pair_counts(valid_rows, *TOPIC_TOKEN)
    counts_by_kind = {
        "document_cell": document_topic_counts,
        "topic_cell": topic_token_counts,
    }
    marginals = [
        ("document", document_topic_counts, "document_id"),
        ("topic", topic_token_counts, "topic_id"),
        ("word", topic_token_counts, "token_id"),
    ]
    counts_by_kind |= {
        kind: df.groupBy("state_id", key).agg(F.sum("n").alias("n"))
        for kind, df, key in marginals
    }
    labeled_counts = (
        df.select("state_id", F.lit(kind).alias("kind"), "n")
        for kind, df in counts_by_kind.items()
    )
    by_count = reduce(DataFrame.union, labeled_counts).groupBy("state_id", "kind", "n")
    histogram = by_count.agg(F.count("*").alias("times"))

    def sum_for_kinds(kinds: list[str], value: Column) -> Column:
        return F.sum(F.when(F.col("kind").isin(kinds), value))

    with_vocab_size = histogram.withColumn(
        "n_words",
        sum_for_kinds(["word"], F.col("times")).over(Window.partitionBy("state_id")),
    )
    prior = (
        F.when(F.col("kind") == "document_cell", F.col("alpha"))
        .when(F.col("kind") == "document", F.col("alpha") * F.col("n_topics"))
        .when(F.col("kind") == "topic_cell", F.col("beta"))
        .when(F.col("kind") == "topic", F.col("beta") * F.col("n_words"))
    )
    sign = F.when(F.col("kind").endswith("_cell"), 1).otherwise(-1)
    term = (
        sign
        * F.col("times")
        * (log_gamma(F.col("n") + F.col("prior")) - log_gamma(F.col("prior")))
    )
    terms = (
        filter_listed_states(with_vocab_size, priors, "n_topics", "alpha", "beta")
        .withColumn("prior", prior)
        .withColumn("term", term)
    )
    components = terms.groupBy("state_id").agg(
        sum_for_kinds(["topic"], F.col("n") * F.col("times")).alias("n_tokens"),
        sum_for_kinds(["document_cell", "document"], F.col("term")).alias(
            "document_part"
        ),
        sum_for_kinds(["topic_cell", "topic"], F.col("term")).alias("topic_part"),
    )
    return components.withColumn(
        "per_token", (F.col("document_part") + F.col("topic_part")) / F.col("n_tokens")
    )


def potential_scale_reduction(
    states: DataFrame, sampler_states: DataFrame
) -> DataFrame:
    """Compute ``r_hat`` for each topic's corpus share (Gelman and Rubin, 1992); values near 1 mean that chains agree.

    Only chains with at least two post-burn-in states are used, and each is truncated to the shortest chain's length,
    keeping its latest states. Returns no rows if fewer than two chains qualify.
    """
    topic_totals = filter_listed_states(
        group_totals(states, "topic_id"),
        filter_post_burn_in(sampler_states),
        "chain_name",
        "iteration",
    )
    chain_window = Window.partitionBy("chain_name")
    draws = materialize(
        topic_totals.repartition("chain_name")
        .withColumn(
            "share",
            F.col("total")
            / F.sum("total").over(Window.partitionBy("chain_name", "state_id")),
        )
        .withColumn(
            "age",
            F.dense_rank().over(
                chain_window.orderBy(F.desc("iteration"), F.desc("state_id"))
            ),
        )
        .withColumn("length", F.max("age").over(chain_window))
        .filter(F.col("length") >= 2)
    )
    chains = collect_bounded(
        draws.select("chain_name", "length").distinct(), MAX_STATES, "chains"
    )
    n_draws = F.lit(
        min(row.length for row in chains) if len(chains) >= 2 else None
    ).cast("int")
    n_chains = F.lit(len(chains))

    by_chain = draws.filter(F.col("age") <= n_draws).groupBy("topic_id", "chain_name")
    moments = by_chain.agg(
        (F.sum("share") / n_draws).alias("mean"),
        zero_filled_variance("share", n_draws).alias("variance"),
    )
    within_variance = F.sum("variance") / n_chains
    between_variance = zero_filled_variance("mean", n_chains)
    return moments.groupBy("topic_id").agg(
        (F.sum("mean") / n_chains).alias("mean_share"),
        F.sqrt(
            (n_draws - 1) / n_draws + F.try_divide(between_variance, within_variance)
        ).alias("r_hat"),
    )


def weight_uncertainty(states: DataFrame, sampler_states: DataFrame) -> DataFrame:
    """Compute the mean, range and standard deviation of each document's topic weights over its post-burn-in states."""
    counts = pair_counts(
        filter_listed_states(states, filter_post_burn_in(sampler_states)),
        *DOCUMENT_TOPIC
    ).repartition("document_id")
    document_window = Window.partitionBy("document_id")
    weights = (
        normalize_counts(counts, *DOCUMENT_TOPIC)
        .withColumn(
            "nth_state", F.dense_rank().over(document_window.orderBy("state_id"))
        )
        .withColumn("n_states", F.max("nth_state").over(document_window).cast("long"))
    )
    n_states = F.col("n_states")
    return weights.groupBy(*DOCUMENT_TOPIC, "n_states").agg(
        (F.sum("weight") / n_states).alias("mean_weight"),
        zero_filled_min("weight", n_states).alias("min_weight"),
        F.max("weight").alias("max_weight"),
        F.sqrt(zero_filled_variance("weight", n_states)).alias("sd_weight"),
    )


def running_average_change(states: DataFrame) -> DataFrame:
    """Measure how much each state changes the running average of document-topic weights, in ``state_id`` order."""
    weights = normalize_counts(
        count_cells(states, *DOCUMENT_TOPIC).repartition("document_id"), *DOCUMENT_TOPIC
    )

    def running_sum(keys: tuple[str, ...], frame_end: int) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy("nth_state")
            .rangeBetween(Window.unboundedPreceding, frame_end)
        )
        return F.sum("weight").over(window)

    previous_avg = F.coalesce(
        running_sum(DOCUMENT_TOPIC, -1), F.lit(0.0)
    ) / running_sum(("document_id",), -1)
    current_avg = running_sum(DOCUMENT_TOPIC, 0) / running_sum(("document_id",), 0)
    # Both averages sum to 1, so half their L1 distance is the sum of increases. Only this state's topics can increase.
    increases = (
        weights.withColumn(
            "nth_state",
            F.dense_rank().over(Window.partitionBy("document_id").orderBy("state_id")),
        )
        .withColumn("gain", F.greatest(current_avg - previous_avg, F.lit(0.0)))
        .filter(F.col("nth_state") > 1)
    )
    changes = increases.groupBy("document_id", "state_id").agg(
        F.sum("gain").alias("change")
    )
    return changes.groupBy("state_id").agg(
        F.count("*").alias("n_documents"),
        snap_to_zero(F.avg("change")).alias("mean_change"),
        snap_to_zero(F.max("change")).alias("max_change"),
    )
