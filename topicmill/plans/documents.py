"""Document profiling, search and text inspection."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.analysis import documents, neighbours, novelty, reading, search
from topicmill.sources.tables import read_table, read_tables


def document_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top two topics and its topic diversity."""
    return documents.document_profiles(read_table(spark, data_dir, "state_tokens"))


def smoothed_document_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dense document-topic matrix, smoothed with the sampler's prior."""
    return documents.smoothed_weights(
        *read_tables(spark, data_dir, "state_tokens", "sampler_states")
    )


def theme_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's distribution over manually labelled themes."""
    return documents.theme_weights(
        *read_tables(spark, data_dir, "state_tokens", "topic_themes")
    )


def top_documents_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most representative documents for each topic."""
    return documents.top_documents(
        *read_tables(spark, data_dir, "state_tokens", "document_index")
    )


def reading_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a weighted random sample of documents for each topic."""
    return documents.sample_documents_by_topic(
        read_table(spark, data_dir, "state_tokens"), seed=seed
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's nearest neighbours by topic distribution."""
    return neighbours.similar_documents(read_table(spark, data_dir, "state_tokens"))


def topic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top documents for each saved search, ranked using the topics of its search terms."""
    return search.topic_search(
        *read_tables(spark, data_dir, "state_tokens", "search_terms")
    )


def word_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of the search terms with its surrounding context."""
    return reading.concordance(
        *read_tables(spark, data_dir, "state_tokens", "search_terms")
    )


def annotated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with every word annotated with its topic."""
    return reading.annotated_documents(read_table(spark, data_dir, "state_tokens"))


def topic_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract single-topic passages."""
    return reading.topic_passages(read_table(spark, data_dir, "state_tokens"))


def document_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each speech's topics diverge from those of the preceding and following years."""
    return novelty.document_novelty(
        *read_tables(spark, data_dir, "state_tokens", "document_index")
    )
