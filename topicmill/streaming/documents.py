"""Streaming jobs for incoming documents. Documents are deduplicated, and late arrivals are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.predicates import is_word, all_not_null
from topicmill.operators.skew import lookup_join
from topicmill.operators.vectors import as_vectors
from topicmill.operators.weights import (
    DOCUMENT_TOPIC,
    pair_counts,
    normalize_counts,
    with_total,
)
from topicmill.sources.tables import SCHEMAS
from topicmill.storage.scratch import cached, materialize
from topicmill.streaming.job import StreamJob, upsert_increments, deduplicate_documents

_MICROS_PER_HOUR = 3600 * 10**6
_DOCUMENT_SCHEMA = SCHEMAS["incoming_documents"]


class DocumentScorer(StreamJob):
    """Score each new document by averaging the topic distributions that its known words have in ``states``.

    Each document's scores are written to ``weights`` once. Documents with no known words are written to ``unscored``.
    """

    stateful = True

    def __init__(self, spark: SparkSession, folder: str, states: DataFrame):
        super().__init__(spark, folder)
        counts = pair_counts(
            states.filter(is_word(F.col("token"))), "token", "topic_id", within=()
        )
        self.word_topics = materialize(
            as_vectors(
                normalize_counts(counts, "token", "topic_id", within=()), "token"
            )
        )
        self.weights = self.table(
            "weights", "document_id long, topic_id long, n_known long, weight double"
        )
        self.unscored = self.table("unscored", _DOCUMENT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_documents(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            batch_df.select("document_id", F.explode("words").alias("token"))
            .groupBy("document_id", "token")
            .count()
        )
        matched_df = lookup_join(counts, self.word_topics, ["token"])
        entries_df = matched_df.select(
            "document_id", "count", F.posexplode("entries").alias("place", "entry")
        )
        topic_sums = entries_df.groupBy("document_id", "entry.topic_id").agg(
            F.sum(F.col("count") * F.col("entry.weight")).alias("mass"),
            F.sum(F.when(F.col("place") == 0, F.col("count"))).alias("words"),
        )
        totals_df = with_total(
            topic_sums, ["document_id"], "topic_id", "words", "n_known"
        )
        weight = (F.col("mass") / F.col("n_known")).alias("weight")
        with cached(totals_df.select(*DOCUMENT_TOPIC, "n_known", weight)) as scored_df:
            self.weights.write(scored_df, batch_id)
            self.unscored.write(
                batch_df.join(scored_df, "document_id", "left_anti"), batch_id
            )

    def read(self) -> DataFrame:
        return self.weights.read()


class VocabularyDrift(StreamJob):
    """Track the out-of-vocabulary rate against ``dictionary`` over sliding windows that start at each UTC midnight.

    A document is late if it was received more than ``late_hours`` after publication. This depends on its timestamps,
    not on processing order, so no watermark is used. Late and undated documents are written to ``set_aside``.
    """

    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: DataFrame,
        days: int = 7,
        late_hours: int = 48,
    ):
        super().__init__(spark, folder)
        self.dictionary = dictionary
        self.days = days
        self.late_hours = late_hours
        schema = "window_start date, n_documents long, n_late long, n_words long, n_unknown long"
        self.windows = self.table("windows", schema, key=["window_start"])
        self.set_aside = self.table("set_aside", f"{_DOCUMENT_SCHEMA}, reason string")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_documents(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = (
            F.unix_micros("received_at") - F.unix_micros("published_at")
            > self.late_hours * _MICROS_PER_HOUR
        )
        reason = F.when(F.col("published_at").isNull(), "undated").when(is_late, "late")
        self.set_aside.write(
            batch_df.withColumn("reason", reason).filter(all_not_null("reason")),
            batch_id,
        )

        epoch_day = (
            F.floor(F.unix_seconds("published_at") / 86400).cast("int").alias("day")
        )
        words = F.when(~is_late, F.filter("words", is_word)).alias("words")
        dated_df = batch_df.filter(all_not_null("published_at")).select(
            epoch_day, is_late.alias("late"), words
        )
        document_counts = dated_df.groupBy("day").agg(
            F.count_if(~F.col("late")).alias("n_documents"),
            F.count_if("late").alias("n_late"),
            F.sum(F.array_size("words")).alias("n_words"),
        )
        counts = (
            dated_df.select("day", F.explode("words").alias("token"))
            .groupBy("day", "token")
            .count()
        )
        oov_df = (
            counts.join(self.dictionary, "token", "left_anti")
            .groupBy("day")
            .agg(F.sum("count").alias("n_unknown"))
        )

        # Pre-aggregate by day so that daily metrics, not individual words, are exploded into the overlapping windows.
        daily_df = document_counts.join(oov_df, "day", "left").fillna(0)
        exploded_df = daily_df.withColumn(
            "start", F.explode(F.sequence(F.col("day") - self.days + 1, "day"))
        )
        by_window = exploded_df.groupBy(
            F.date_from_unix_date("start").alias("window_start")
        )
        upsert_increments(
            self.windows,
            by_window.agg(*(F.sum(c).alias(c) for c in daily_df.columns[1:])),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.windows.read().withColumn(
            "unknown_share", F.try_divide("n_unknown", "n_words")
        )
