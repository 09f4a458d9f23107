"""Convergence diagnostics for sampler chains and agreement between their states."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.analysis import agreement, convergence, matching
from topicmill.operators.selection import filter_valid_topic_rows, filter_post_burn_in
from topicmill.sources.tables import read_table, read_tables
from topicmill.storage.parquet import write_parquet
from topicmill.storage.scratch import new_scratch_path


def state_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint log-likelihood of each state."""
    return convergence.log_likelihood(
        *read_tables(spark, data_dir, "state_tokens", "sampler_states")
    )


def chain_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the potential scale reduction factor (R-hat) of each topic's share of the corpus."""
    return convergence.potential_scale_reduction(
        *read_tables(spark, data_dir, "state_tokens", "sampler_states")
    )


def document_topic_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and dispersion of each document's topic weights after burn-in."""
    return convergence.weight_uncertainty(
        *read_tables(spark, data_dir, "state_tokens", "sampler_states")
    )


def running_average_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each additional state changes the running average of the topic distributions."""
    return convergence.running_average_change(
        read_table(spark, data_dir, "state_tokens")
    )


def topic_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token topic transitions between consecutive states of a chain."""
    return agreement.topic_transitions(
        *read_tables(spark, data_dir, "state_tokens", "sampler_states")
    )


def state_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between states on token topic assignments."""
    return agreement.state_agreement(read_table(spark, data_dir, "state_tokens"))


def consensus_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the majority vote of the post-burn-in states as a state table and return its vote counts."""
    consensus = agreement.consensus_state(
        *read_tables(spark, data_dir, "state_tokens", "sampler_states")
    )
    stored = write_parquet(consensus, new_scratch_path(spark, "consensus"))
    return stored.select(
        "document_id", "pos", "token_id", "topic_id", "n_votes", "n_states"
    )


def top_word_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each topic's top words across states."""
    return agreement.top_word_stability(read_table(spark, data_dir, "state_tokens"))


def align_state_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each state's topics to the first state's, to detect and correct label switching before averaging."""
    return matching.align_states(read_table(spark, data_dir, "state_tokens"))


def average_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align topics across independent chains and average the topic-word weights over their post-burn-in states."""
    states, state_metadata = read_tables(
        spark, data_dir, "restart_tokens", "restart_states"
    )
    return matching.aligned_topic_weights(
        filter_valid_topic_rows(states, filter_post_burn_in(state_metadata))
    )
