"""Streaming jobs for sampler state rows. Rows may arrive out of order, and late rows are never dropped."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.predicates import all_not_null
from topicmill.operators.positions import POSITION
from topicmill.operators.ranking import most_frequent_words, require_positive
from topicmill.operators.weights import (
    DOCUMENT_TOPIC,
    TOPIC_TOKEN,
    combine_cells,
    count_cells,
)
from topicmill.storage.scratch import cached
from topicmill.streaming.job import StreamJob, upsert_increments


class StreamingDictionary(StreamJob):
    """Keep the first token per ``token_id``, ordered by state and ``row_id``, so a late row can correct an entry."""

    output_mode = "update"
    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "token_id long, token string, dfs long, first_state_id long, first_row_id long"
        self.entries = self.table("dictionary", schema, key=["token_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        row = F.struct(
            F.col("state_id").alias("first_state_id"),
            F.col("row_id").alias("first_row_id"),
            "token",
        )
        return (
            stream_df.filter(all_not_null("token_id"))
            .groupBy("token_id")
            .agg(F.min(row).alias("first"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.entries.write(
            batch_df.select("token_id", "first.*", F.lit(0).alias("dfs")), batch_id
        )

    def read(self) -> DataFrame:
        return self.entries.read()


class StreamingTopWords(StreamJob):
    """Maintain the top N words per topic by frequency across all rows processed so far.

    Spark keeps exact counts in the state store and emits those that changed. Counts only increase, so the new top N
    is a subset of the previous top N and the updated words, which avoids scanning the rest of the vocabulary.
    """

    output_mode = "update"
    stateful = True

    def __init__(self, spark: SparkSession, folder: str, n_words: int = 20):
        super().__init__(spark, folder)
        require_positive("n_words", n_words)
        self.n_words = n_words
        self.board = self.table(
            "board",
            "topic_id long, rank int, token_id long, n long, weight double",
            ["topic_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Count each row once for its token, if any, and once for the topic total, which is keyed by a null token_id.
        null_token = F.lit(None).cast("long")
        count_keys = F.when(
            all_not_null("token_id"), F.array("token_id", null_token)
        ).otherwise(F.array(null_token))
        df = stream_df.filter(all_not_null("topic_id")).select(
            "topic_id", F.explode(count_keys).alias("token_id")
        )
        return df.groupBy(*TOPIC_TOKEN).agg(F.count("*").alias("n"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.filter(F.col("token_id").isNull()).select(
            "topic_id", F.col("n").alias("total")
        )
        previous_top_df = self.board.read(before=batch_id).select(*TOPIC_TOKEN, "n")
        candidates = (
            batch_df.filter(all_not_null("token_id"))
            .unionByName(previous_top_df)
            .groupBy(*TOPIC_TOKEN)
        )
        top_df = most_frequent_words(
            candidates.agg(F.max("n").alias("n")), self.n_words
        ).join(totals_df, "topic_id")
        self.board.write(
            top_df.withColumn("weight", F.col("n") / F.col("total")), batch_id
        )

    def read(self) -> DataFrame:
        return self.board.read()


class StreamingDocumentWeights(StreamJob):
    """Maintain average topic weights per document. Each batch recomputes the affected documents from stored counts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.cells = self.table(
            "cells",
            "state_id long, document_id long, topic_id long, n long",
            ["document_id"],
        )
        self.weights = self.table(
            "weights",
            "document_id long, topic_id long, weight double, n_states long",
            key=["document_id"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(count_cells(batch_df, *DOCUMENT_TOPIC)) as new_df:
            existing_df = self.cells.read(
                before=batch_id, matching=new_df.select("document_id").distinct()
            )
            counts = (
                existing_df.unionByName(new_df)
                .groupBy("state_id", *DOCUMENT_TOPIC)
                .agg(F.sum("n").alias("n"))
            )
            with cached(counts):
                self.cells.write(counts, batch_id)
                weights = combine_cells(counts, *DOCUMENT_TOPIC).withColumnRenamed(
                    "averaged", "weight"
                )
                self.weights.write(weights, batch_id)

    def read(self) -> DataFrame:
        return self.weights.read()


class StreamingAssignmentChanges(StreamJob):
    """Track how often each document's tokens change topic between consecutive states.

    ``trails`` stores each position's topic assignment history. Each batch merges its rows into the affected histories
    and adds the resulting deltas to the per-document metrics, so it never has to read an entire document.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        history_type = "array<struct<state_id: long, row_id: long, topic_id: long>>"
        self.trails = self.table(
            "trails", f"document_id long, pos long, trail {history_type}", key=POSITION
        )
        self.figures = self.table(
            "figures",
            "document_id long, n_positions long, n_comparisons long, n_changes long",
            key=["document_id"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.filter(all_not_null(*POSITION, "topic_id")).groupBy(
            "state_id", *POSITION
        )
        deduped_df = grouped.agg(
            F.min("row_id").alias("row_id"),
            F.min_by("topic_id", "row_id").alias("topic_id"),
        )
        assignments = F.collect_list(F.struct("state_id", "row_id", "topic_id")).alias(
            "arrived"
        )
        new_df = deduped_df.repartition(*POSITION).groupBy(*POSITION).agg(assignments)
        # Cache the new rows because the history lookup reads them again. The first batch has no history to look up.
        with cached(new_df) if batch_id > 0 else nullcontext():
            existing_df = self.trails.read(
                before=batch_id, matching=new_df.select(*POSITION)
            )
            joined_df = new_df.join(
                existing_df.withColumnRenamed("trail", "old"), list(POSITION), "left"
            )
            history = F.sort_array(F.coalesce(F.concat("old", "arrived"), "arrived"))
            merged_df = joined_df.withColumn("visits", history).withColumn(
                "trail", _drop_consecutive_duplicates("visits", "state_id")
            )
            deltas = _metric_deltas()
            with cached(
                merged_df.withColumns(deltas).select(*POSITION, "trail", *deltas)
            ) as history_df:
                self.trails.write(history_df, batch_id)
                increments_df = history_df.groupBy("document_id").agg(
                    *(F.sum(c).alias(c) for c in deltas)
                )
                upsert_increments(self.figures, increments_df, batch_id)

    def read(self) -> DataFrame:
        return self.figures.read().withColumn(
            "change_rate", F.try_divide("n_changes", "n_comparisons")
        )


def _drop_consecutive_duplicates(array_col: str, field: str) -> Column:
    """Keep the first array element and each element whose ``field`` differs from the previous element's."""
    return F.filter(
        array_col, lambda x, i: ~x[field].eqNullSafe(F.get(array_col, i - 1)[field])
    )


def _metric_deltas() -> dict[str, Column]:
    """Return the change in each metric between a position's previous (``old``) and updated (``trail``) history."""

    def length_delta(length_fn: Callable[[str], Column]) -> Column:
        return length_fn("trail") - F.coalesce(length_fn("old"), F.lit(1))

    return {
        "n_positions": F.col("old").isNull().cast("int"),
        "n_comparisons": length_delta(F.array_size),
        "n_changes": length_delta(
            lambda history: F.array_size(
                _drop_consecutive_duplicates(history, "topic_id")
            )
        ),
    }
