"""Compute all the counts that the export jobs need in a single pass over the states.

Reading the states, and especially parsing their text, dominates the cost of those jobs, so it is done only once.
The counts are materialized in the shared folder, and every output table is derived from them.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.fields import Dialect
from topicmill.functions.predicates import all_not_null
from topicmill.operators.bounds import MAX_STATES, collect_bounded
from topicmill.sources.state_files import StateFile, read_lines
from topicmill.sources.state_lines import REJECTED, parse_lines
from topicmill.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tally:
    """Row count ``n`` and minimum ``row_id``, grouped by (state, document, topic) and by (state, topic, word)."""

    counts: DataFrame

    @classmethod
    def of(cls, df: DataFrame, word_cols: Sequence[str]) -> "Tally":
        """Aggregate a state table, using ``word_cols`` as the key that identifies a word."""
        if "rejected" not in df.columns:
            df = df.withColumn("rejected", F.lit(False))
        grouping_sets = [
            ["state_id", "topic_id", "document_id", "rejected"],
            ["state_id", "topic_id", *word_cols],
        ]
        counts = df.groupingSets(grouping_sets, *grouping_sets[0], *word_cols).agg(
            F.count("*").alias("n"),
            F.min("row_id").alias("row_id"),
            (F.grouping("document_id") == 1).alias("by_word"),
        )
        return cls(materialize(counts))

    def document_cells(self) -> DataFrame:
        """Return document-topic counts in the same format as :func:`topicmill.operators.weights.count_cells`."""
        return self.counts.filter(all_not_null("document_id")).select(
            "state_id", "document_id", "topic_id", "n"
        )

    def topic_cells(self, word_col: str) -> DataFrame:
        """Return topic-word counts keyed by ``word_col``, one of the tally's word columns."""
        grouped = (
            self.spellings()
            .filter(all_not_null("topic_id"))
            .groupBy("state_id", "topic_id", word_col)
        )
        return grouped.agg(F.sum("n").alias("n"))

    def spellings(self) -> DataFrame:
        """Return word counts with their first ``row_id``, usable in place of the states to build a dictionary."""
        return self.counts.filter("by_word")

    def rejected_rows(self) -> dict[int, int]:
        """Return the number of ``rejected`` rows per state, omitting states that have none."""
        return dict(
            collect_bounded(
                self.counts.filter("rejected").select("state_id", "n"),
                MAX_STATES,
                "states",
            )
        )


def tally_files(
    spark: SparkSession,
    states: Sequence[StateFile],
    dialect: Dialect,
    word_cols: Sequence[str],
) -> tuple[Tally, dict[int, int]]:
    """Aggregate state files. Also log and return the number of lines dropped per state for invalid ids."""
    lines = parse_lines(read_lines(spark, states), dialect)
    tally = Tally.of(
        lines.withColumn("rejected", F.col("status") == REJECTED), word_cols
    )
    dropped_lines = {state.state_id: 0 for state in states} | tally.rejected_rows()
    for state in states:
        if dropped_lines[state.state_id]:
            log.warning(
                "%s: dropped %d lines with ids that are not integers",
                state.path,
                dropped_lines[state.state_id],
            )
    return tally, dropped_lines
