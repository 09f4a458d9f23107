"""Topic prevalence by time, party and speaker."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.analysis import prevalence
from topicmill.models import effects
from topicmill.sources.tables import read_tables

_TABLES = ("state_tokens", "document_index")


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's raw and smoothed mean weight per year."""
    return prevalence.topic_trends(*read_tables(spark, data_dir, *_TABLES))


def topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a topic's share is at least twice its baseline."""
    return prevalence.topic_bursts(*read_tables(spark, data_dir, *_TABLES))


def topic_prevalence_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate topic prevalence by party and decade, including all subtotals."""
    return prevalence.prevalence_cube(*read_tables(spark, data_dir, *_TABLES))


def topic_prevalence_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of time and party on each topic's weight, each controlling for the other."""
    return effects.prevalence_effects(*read_tables(spark, data_dir, *_TABLES))


def speaker_signature_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each speaker's most characteristic topics."""
    return prevalence.signature_topics(*read_tables(spark, data_dir, *_TABLES))


def topic_words_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each topic's top words change across decades."""
    return prevalence.words_by_decade(*read_tables(spark, data_dir, *_TABLES))


def party_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's most distinctive words within each topic."""
    return prevalence.party_keywords(*read_tables(spark, data_dir, *_TABLES))
