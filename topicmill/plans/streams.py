"""Streaming jobs that run until all available data in the source table has been processed."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.sources.tables import read_table, stream_table
from topicmill.storage.scratch import new_scratch_path
from topicmill.streaming.documents import DocumentScorer, VocabularyDrift
from topicmill.streaming.lines import StreamingStateLineParser
from topicmill.streaming.states import (
    StreamingAssignmentChanges,
    StreamingDictionary,
    StreamingDocumentWeights,
    StreamingTopWords,
)


def stream_state_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-word counts per state from a stream of sampler output lines."""
    job = StreamingStateLineParser(
        spark,
        new_scratch_path(spark, "live-lines"),
        read_table(spark, data_dir, "state_files"),
    )
    return job.catch_up(stream_table(spark, data_dir, "state_lines"))


def stream_document_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each document's averaged topic distribution."""
    job = StreamingDocumentWeights(spark, new_scratch_path(spark, "live-weights"))
    return job.catch_up(stream_table(spark, data_dir, "state_tokens"))


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ranking of each topic's top words."""
    job = StreamingTopWords(spark, new_scratch_path(spark, "live-top-words"))
    return job.catch_up(stream_table(spark, data_dir, "state_tokens"))


def stream_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a dictionary that keeps the first word for each token id."""
    job = StreamingDictionary(spark, new_scratch_path(spark, "live-dictionary"))
    return job.catch_up(stream_table(spark, data_dir, "state_tokens"))


def stream_assignment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how often each document's tokens change topic."""
    job = StreamingAssignmentChanges(spark, new_scratch_path(spark, "live-changes"))
    return job.catch_up(stream_table(spark, data_dir, "state_tokens"))


def stream_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast estimate of each incoming document's topic distribution."""
    job = DocumentScorer(
        spark,
        new_scratch_path(spark, "live-scores"),
        read_table(spark, data_dir, "state_tokens"),
    )
    return job.catch_up(stream_table(spark, data_dir, "incoming_documents"))


def stream_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the out-of-vocabulary rate against the published dictionary over sliding one-week windows."""
    job = VocabularyDrift(
        spark,
        new_scratch_path(spark, "live-drift"),
        read_table(spark, data_dir, "saved_dictionary"),
    )
    return job.catch_up(stream_table(spark, data_dir, "incoming_documents"))
