"""Topic quality metrics, labels and relationships."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.analysis import coherence, matching, reading, relations, sketches, topics
from topicmill.sources.tables import read_table, read_tables
from topicmill.storage.parquet import write_parquet
from topicmill.storage.scratch import new_scratch_path


def topic_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of quality metrics per topic."""
    return topics.topic_diagnostics(read_table(spark, data_dir, "state_tokens"))


def topic_relevant_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that are both frequent in a topic and specific to it."""
    return topics.relevant_words(read_table(spark, data_dir, "state_tokens"))


def salient_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word saliency: how informative each word is about the topic."""
    return topics.salient_words(read_table(spark, data_dir, "state_tokens"))


def topic_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's most frequent bigrams and trigrams."""
    return reading.topic_phrases(read_table(spark, data_dir, "state_tokens"))


def topic_coherence_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's coherence from the document co-occurrence of its top words."""
    return coherence.document_coherence(read_table(spark, data_dir, "state_tokens"))


def topic_coherence_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's coherence from the co-occurrence of its top words within a context window."""
    return coherence.nearby_coherence(read_table(spark, data_dir, "state_tokens"))


def topic_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the topics' word distributions."""
    return relations.topic_distances(read_table(spark, data_dir, "state_tokens"))


def topic_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an edge list of topics that co-occur in documents."""
    return relations.topic_network(read_table(spark, data_dir, "state_tokens"))


def topic_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a topic hierarchy by agglomerative clustering."""
    return relations.topic_hierarchy(read_table(spark, data_dir, "state_tokens"))


def match_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each saved model's topics one-to-one with the current topics."""
    return matching.match_topics(
        *read_tables(spark, data_dir, "state_tokens", "saved_topic_weights")
    )


def approx_topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cardinality sketches per state and topic, then estimate the topics' distinct word and document counts."""
    topic_sketches = sketches.cardinality_sketches(
        read_table(spark, data_dir, "state_tokens")
    )
    return sketches.estimate_topic_cardinality(
        write_parquet(topic_sketches, new_scratch_path(spark, "reach"))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's frequent words using bounded memory."""
    return sketches.frequent_words(read_table(spark, data_dir, "state_tokens"))


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each topic's document weights and word weights."""
    return sketches.weight_quantiles(read_table(spark, data_dir, "state_tokens"))
