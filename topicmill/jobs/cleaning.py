"""Validate loaded states and split them into clean and quarantine tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.predicates import all_not_null
from topicmill.jobs.running import run_concurrently
from topicmill.operators.skew import lookup_join
from topicmill.storage import files
from topicmill.storage.parquet import write_parquet
from topicmill.storage.scratch import materialize

OK = "ok"
_POSITION_KEYS = ["state_id", "document_id", "pos"]


@dataclass(frozen=True)
class CleanedStates:
    """The valid rows, unchanged, and the quarantined rows with their validation ``outcome``."""

    clean: DataFrame
    quarantine: DataFrame

    def summary(self) -> DataFrame:
        """Return the row count, document count and ``row_id`` range per state and outcome."""
        all_rows = self.clean.withColumn("outcome", F.lit(OK)).unionByName(
            self.quarantine
        )
        return all_rows.groupBy("state_id", "outcome").agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("document_id").alias("n_documents"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )


def with_outcome(states: DataFrame, sampler_states: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with the first validation check that each row fails.

    In order: ``unlisted_state``; ``missing_value`` for a null id or position; ``bad_topic`` outside the state's range;
    ``repeated_position`` if an earlier row that passed those checks has the same position; otherwise ``ok``.
    """
    reject_reason = (
        F.when(F.col("n_topics").isNull(), "unlisted_state")
        .when(
            ~all_not_null("document_id", "pos", "token_id", "topic_id"), "missing_value"
        )
        .when(
            (F.col("topic_id") < 0) | (F.col("topic_id") >= F.col("n_topics")),
            "bad_topic",
        )
    )
    joined = lookup_join(
        states, sampler_states.select("state_id", "n_topics"), ["state_id"], "left"
    )
    validated = joined.withColumn("fault", reject_reason)

    # Shuffle only the keys to find duplicates. There are usually few, so the join back needn't shuffle the wide rows.
    by_position = validated.filter(F.col("fault").isNull()).groupBy(_POSITION_KEYS)
    duplicates = by_position.agg(
        F.min("row_id").alias("first_row"), F.count("*").alias("n")
    ).filter(F.col("n") > 1)
    flagged = lookup_join(
        validated, materialize(duplicates.drop("n")), _POSITION_KEYS, "left"
    )
    duplicate_reason = F.when(F.col("row_id") > F.col("first_row"), "repeated_position")
    return flagged.select(
        *states.columns,
        F.coalesce("fault", duplicate_reason, F.lit(OK)).alias("outcome")
    )


def clean_states(
    states: DataFrame, sampler_states: DataFrame, folder: str
) -> CleanedStates:
    """Write ``clean`` and ``quarantine`` under ``folder``, overwriting existing tables, then read them back."""
    validated = with_outcome(states, sampler_states)
    is_valid = F.col("outcome") == OK
    clean, quarantine = run_concurrently(
        states.sparkSession,
        partial(
            write_parquet,
            validated.filter(is_valid).drop("outcome"),
            files.join(folder, "clean"),
        ),
        partial(
            write_parquet, validated.filter(~is_valid), files.join(folder, "quarantine")
        ),
    )
    return CleanedStates(clean, quarantine)
