"""Build sparse per-state summaries that are small enough to explore in a notebook."""

from pyspark.sql import SparkSession

from topicmill.functions.fields import Dialect
from topicmill.jobs.running import JobResult
from topicmill.jobs.tally import tally_files
from topicmill.operators.vocabulary import pruned_type_weights, type_dictionary
from topicmill.operators.weights import DOCUMENT_TOPIC, MIN_WEIGHT, normalize_and_prune
from topicmill.sources.state_files import StatePaths, locate_states, missing_headings


def summarize_states(
    spark: SparkSession,
    paths: StatePaths,
    min_weight: float = MIN_WEIGHT,
    strict: bool = False,
) -> JobResult:
    """Build the ``dictionary``, ``document_topic`` and ``topic_type`` tables for each state independently.

    States are parsed with the whitespace dialect. Words are keyed by text and assigned new ids in order of first
    appearance. Weights below ``min_weight`` are dropped without renormalizing the rest. With ``strict``, a header
    that is missing an id column raises an error.
    """
    states = locate_states(spark, paths, Dialect.WHITESPACE, strict)
    tally, dropped_lines = tally_files(spark, states, Dialect.WHITESPACE, ["token"])
    dictionary = type_dictionary(tally.spellings())
    tables = {
        "dictionary": dictionary,
        "document_topic": normalize_and_prune(
            tally.document_cells(), *DOCUMENT_TOPIC, min_weight
        ),
        "topic_type": pruned_type_weights(
            tally.topic_cells("token"), dictionary, min_weight
        ),
    }
    return JobResult(tables, dropped_lines, missing_headings(states))
