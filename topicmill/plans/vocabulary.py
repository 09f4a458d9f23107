"""Dictionaries, word indices and top words."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.analysis import words
from topicmill.operators import ranking, vocabulary
from topicmill.operators.weights import TOPIC_TOKEN, averaged_weights
from topicmill.sources.tables import read_table, read_tables


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each token id to the word from its first occurrence across all states."""
    return vocabulary.dictionary(read_table(spark, data_dir, "state_tokens"))


def dictionary_single_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each token id to the word from its first occurrence within each state."""
    entries = vocabulary.get_first_token_occurrences(
        read_table(spark, data_dir, "state_tokens"), within=["state_id"]
    )
    return entries.select("state_id", "token_id", "token")


def dictionary_new_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find token ids that appear in the states but not in the published dictionary."""
    states, published_dictionary = read_tables(
        spark, data_dir, "state_tokens", "saved_dictionary"
    )
    return vocabulary.find_new_entries(
        vocabulary.get_first_token_occurrences(states), published_dictionary
    ).select("token_id", "token")


def label_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the saved topic weights with words from the published dictionary."""
    return vocabulary.label_tokens(
        *read_tables(spark, data_dir, "saved_topic_weights", "saved_dictionary")
    )


def type_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each state's words in order of first occurrence."""
    return vocabulary.type_dictionary(read_table(spark, data_dir, "state_tokens"))


def enumerate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a word index to each row, assigned in order of first occurrence within its state."""
    return vocabulary.enumerate_types(
        read_table(spark, data_dir, "state_tokens").select(
            "row_id", "state_id", "token"
        )
    )


def top_tokens_ranked(
    spark: SparkSession, data_dir: str, n_tokens: int = ranking.TOP_WORDS
) -> DataFrame:
    """Return each topic's top words by averaged weight as ranked rows."""
    states = read_table(spark, data_dir, "state_tokens")
    top_words = ranking.top_tokens(averaged_weights(states, *TOPIC_TOKEN), n_tokens)
    labelled = vocabulary.with_tokens(
        top_words, vocabulary.get_first_token_occurrences(states)
    )
    return labelled.select("topic_id", "rank", "token_id", "token", "weight")


def top_tokens_per_topic(
    spark: SparkSession, data_dir: str, n_tokens: int = ranking.TOP_WORDS
) -> DataFrame:
    """Return each topic's top words by averaged weight as a single string."""
    states = read_table(spark, data_dir, "state_tokens")
    top_words = ranking.top_tokens(averaged_weights(states, *TOPIC_TOKEN), n_tokens)
    return ranking.topic_overview(
        top_words, vocabulary.get_first_token_occurrences(states)
    )


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find token ids that map to multiple words and words that map to multiple ids."""
    return words.dictionary_conflicts(read_table(spark, data_dir, "state_tokens"))


def dictionary_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's dictionary with term and document frequencies."""
    return words.dictionary_frequencies(read_table(spark, data_dir, "state_tokens"))


def fold_word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate topic-word weights by normalized word."""
    return words.normalized_word_topic_weights(
        read_table(spark, data_dir, "state_tokens")
    )


def filtered_topic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-word weights, excluding stop words and very rare or very common words."""
    return words.filtered_topic_weights(
        *read_tables(spark, data_dir, "state_tokens", "stop_words")
    )


def reconcile_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of token ids linked by shared words, showing the extent of an id mapping error."""
    return words.connected_token_ids(read_table(spark, data_dir, "state_tokens"))
