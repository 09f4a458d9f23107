"""Counts and weights, per state and aggregated across states."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators import vocabulary, weights
from topicmill.operators.selection import filter_listed_states
from topicmill.operators.weights import DOCUMENT_TOPIC, TOPIC_TOKEN
from topicmill.sources.tables import read_table, read_tables

REVERSE_VIEWS = {
    "token_topic": ("token_id", "topic_id"),
    "topic_document": ("topic_id", "document_id"),
    "document_token": ("document_id", "token_id"),
    "token_document": ("token_id", "document_id"),
}


def document_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per document and topic in each state."""
    return weights.pair_counts(
        read_table(spark, data_dir, "state_tokens"), *DOCUMENT_TOPIC
    )


def topic_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per topic and word in each state."""
    return weights.pair_counts(
        read_table(spark, data_dir, "state_tokens"), *TOPIC_TOKEN
    )


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document lengths and topic sizes in each state."""
    states = read_table(spark, data_dir, "state_tokens")
    document_totals, topic_totals = (
        weights.group_totals(states, f"{kind}_id").select(
            "state_id", F.lit(kind), f"{kind}_id", "total"
        )
        for kind in ("document", "topic")
    )
    return document_totals.union(topic_totals).toDF(
        "state_id", "kind", "group_id", "total"
    )


def document_topic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's topic counts, length and topic distribution per state."""
    return weights.conditional_weights(
        read_table(spark, data_dir, "state_tokens"), *DOCUMENT_TOPIC
    )


def topic_token_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's word counts, size and word distribution per state."""
    return weights.conditional_weights(
        read_table(spark, data_dir, "state_tokens"), *TOPIC_TOKEN
    )


def conditional_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the other four conditional distributions per state, such as P(topic | word) and P(document | topic)."""
    states = read_table(spark, data_dir, "state_tokens")
    distributions = (
        weights.conditional_weights(states, key_a, key_b).select(
            "state_id", F.lit(pair_name), key_a, key_b, "weight"
        )
        for pair_name, (key_a, key_b) in REVERSE_VIEWS.items()
    )
    return reduce(DataFrame.union, distributions).toDF(
        "state_id", "pair_name", "key_a", "key_b", "weight"
    )


def document_topic_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's document-topic weights and prune negligible values."""
    counts = weights.count_cells(
        read_table(spark, data_dir, "state_tokens"), *DOCUMENT_TOPIC
    )
    return weights.normalize_and_prune(counts, *DOCUMENT_TOPIC)


def topic_type_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's topic-word weights, keyed by newly assigned word indices, and prune negligible values."""
    states = read_table(spark, data_dir, "state_tokens")
    counts = weights.count_cells(states, "topic_id", "token")
    return vocabulary.pruned_type_weights(counts, vocabulary.type_dictionary(states))


def document_topic_averaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's topic distribution, weighting all states equally."""
    return weights.averaged_weights(
        read_table(spark, data_dir, "state_tokens"), *DOCUMENT_TOPIC
    )


def topic_token_averaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's word distribution, weighting all states equally."""
    return weights.averaged_weights(
        read_table(spark, data_dir, "state_tokens"), *TOPIC_TOKEN
    )


def document_topic_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's topic distribution, weighting all tokens equally."""
    return weights.pooled_weights(
        read_table(spark, data_dir, "state_tokens"), *DOCUMENT_TOPIC
    )


def topic_token_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's word distribution, weighting all tokens equally."""
    return weights.pooled_weights(
        read_table(spark, data_dir, "state_tokens"), *TOPIC_TOKEN
    )


def event_type_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's event type distribution by applying pooled weights to a non-state table."""
    return weights.pooled_weights(
        read_table(spark, data_dir, "events"), "user_id", "event_type"
    )


def document_topic_mean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean row count per document and topic across the listed states."""
    states, state_metadata = read_tables(
        spark, data_dir, "state_tokens", "sampler_states"
    )
    return weights.mean_counts(
        filter_listed_states(states, state_metadata),
        *DOCUMENT_TOPIC,
        n_states=state_metadata.count(),
    )


def topic_token_mean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean row count per topic and word across the listed states."""
    states, state_metadata = read_tables(
        spark, data_dir, "state_tokens", "sampler_states"
    )
    return weights.mean_counts(
        filter_listed_states(states, state_metadata),
        *TOPIC_TOKEN,
        n_states=state_metadata.count(),
    )


def combine_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all previous exports, which may be pruned or unnormalized, into one topic distribution per document."""
    return weights.combine_weights(
        [read_table(spark, data_dir, "saved_document_weights")], *DOCUMENT_TOPIC
    )


def compare_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the averaged weight, pooled weight and mean count for each topic and word in the listed states."""
    states, state_metadata = read_tables(
        spark, data_dir, "state_tokens", "sampler_states"
    )
    combined = weights.combine_cells(
        weights.count_cells(filter_listed_states(states, state_metadata), *TOPIC_TOKEN),
        *TOPIC_TOKEN,
    )
    return combined.select(
        *TOPIC_TOKEN,
        "averaged",
        "pooled",
        (F.col("n") / state_metadata.count()).alias("n_z"),
    )
