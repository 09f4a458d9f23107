"""Export pooled weights, to which every token of every state contributes equally."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.fields import Dialect
from topicmill.functions.predicates import all_not_null
from topicmill.jobs.exports import export_plain
from topicmill.jobs.running import JobResult, run_concurrently
from topicmill.jobs.tally import tally_files
from topicmill.operators.weights import DOCUMENT_TOPIC, TOPIC_TOKEN, normalize_counts
from topicmill.sources.state_files import StatePaths, locate_states, missing_headings
from topicmill.storage import files


def write_pooled(
    spark: SparkSession, paths: StatePaths, target_folder: str, strict: bool = False
) -> JobResult:
    """Write ``doc_topic_weights`` and ``topic_token_weights`` as uncompressed TSV sorted by key, then read them back.

    The states are read in the quoted dialect. A rerun overwrites existing or partially written tables. With
    ``strict``, a header that is missing an id column raises an error.
    """
    states = locate_states(spark, paths, Dialect.QUOTED, strict)
    tally, dropped_lines = tally_files(spark, states, Dialect.QUOTED, ["token_id"])
    matrices = {
        "doc_topic_weights": (tally.document_cells(), DOCUMENT_TOPIC),
        "topic_token_weights": (tally.spellings(), TOPIC_TOKEN),
    }
    writes = [
        partial(
            export_plain,
            _pooled_weights(counts, *keys),
            keys,
            files.join(target_folder, name),
        )
        for name, (counts, keys) in matrices.items()
    ]
    tables = dict(zip(matrices, run_concurrently(spark, *writes)))
    return JobResult(
        tables, dropped_lines, missing_headings(states), str(target_folder)
    )


def _pooled_weights(counts: DataFrame, key_a: str, key_b: str) -> DataFrame:
    pooled_counts = (
        counts.filter(all_not_null(key_a))
        .groupBy(key_a, key_b)
        .agg(F.sum("n").alias("n"))
    )
    return normalize_counts(pooled_counts, key_a, key_b, within=()).select(
        key_a, key_b, "weight"
    )
