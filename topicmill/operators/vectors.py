"""Linear algebra along the topic dimension.

There are far fewer topics than documents or words, so pairwise topic metrics are computed as sums of small
topic-by-topic matrices over documents or words. Each task computes a partial sum with numpy, and only those sums are
shuffled; the topic pairs within a document or word are never exploded into rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.numeric import TIE_DECIMALS
from topicmill.operators.bounds import collect_bounded
from topicmill.operators.weights import TOPIC_TOKEN, document_mixes, topic_distributions
from topicmill.storage.scratch import materialize

MAX_TOPICS = 5000
"""Maximum number of topics for operators that hold a topic-by-topic matrix, which takes 200 MB at this limit."""

BLOCK_CELLS = 2**18
"""Maximum number of elements in one dense block of vectors."""


@dataclass(frozen=True, eq=False)
class TopicAxis:
    """A model's topic ids in ascending order, used as the column index of dense blocks."""

    ids: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "TopicAxis":
        """Build an axis from the distinct ``topic_id`` values in ``df``."""
        topics = collect_bounded(df.select("topic_id").distinct(), MAX_TOPICS, "topics")
        return cls.from_ids(row.topic_id for row in topics)

    @classmethod
    def from_ids(cls, ids: Iterable[int]) -> "TopicAxis":
        """Build an axis from distinct ``ids``, given in any order."""
        return cls(np.array(sorted(ids), dtype=np.int64))

    def __len__(self) -> int:
        return len(self.ids)

    def column(self) -> Column:
        """Return the topic ids as an array literal."""
        return F.expr(f"array({', '.join(map(str, self.ids))})").cast("array<long>")

    def dense(self, entries: pa.ListArray) -> np.ndarray:
        """Convert each list of ``(topic_id, weight)`` entries to a dense row, ignoring topics not on the axis."""
        block = np.zeros((len(entries), len(self)))
        flat = entries.flatten()
        topic_ids = flat.field("topic_id").to_numpy()
        weights = flat.field("weight").to_numpy()
        row_indices = np.repeat(
            np.arange(len(entries)), entries.value_lengths().to_numpy()
        )
        on_axis = np.isin(topic_ids, self.ids)
        block[row_indices[on_axis], np.searchsorted(self.ids, topic_ids[on_axis])] = (
            weights[on_axis]
        )
        return block

    def blocks(
        self, batches: Iterable[pa.RecordBatch], width: int = 0
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield batch slices with their ``entries`` as dense blocks, sized to allow results of ``width`` columns."""
        rows_per_block = max(1, BLOCK_CELLS // max(len(self), width, 1))
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_block):
                chunk = batch.slice(start, rows_per_block)
                yield chunk, self.dense(chunk.column("entries"))


@dataclass(frozen=True, eq=False)
class MixVectors:
    """Document-topic distributions as materialized ``document_id, entries`` rows, with per-topic statistics."""

    vectors: DataFrame
    axis: TopicAxis
    n_documents: int
    means: np.ndarray
    constant: np.ndarray
    """Whether a topic has the same weight in every document."""


def as_vectors(weights: DataFrame, *keys: str) -> DataFrame:
    """Collect each key's ``(topic_id, weight)`` pairs into an ``entries`` array sorted by topic."""
    return weights.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("topic_id", "weight"))).alias("entries")
    )


def mix_vectors(states: DataFrame) -> MixVectors:
    """Compute each document's pooled topic distribution, along with per-topic statistics."""
    vectors = materialize(as_vectors(document_mixes(states), "document_id"))
    entries = vectors.select(F.posexplode("entries").alias("place", "entry")).select(
        "place", "entry.*"
    )
    topic_stats = entries.groupBy("topic_id").agg(
        F.count_if(F.col("place") == 0).alias("leads"),
        F.count("*").alias("n"),
        F.sum("weight").alias("mass"),
        (F.min("weight") == F.max("weight")).alias("level"),
    )
    topics = sorted(collect_bounded(topic_stats, MAX_TOPICS, "topics"))
    n_documents = sum(topic.leads for topic in topics)
    return MixVectors(
        vectors,
        TopicAxis.from_ids(topic.topic_id for topic in topics),
        n_documents,
        means=np.array([topic.mass / n_documents for topic in topics]),
        constant=np.array(
            [topic.level and topic.n == n_documents for topic in topics], dtype=bool
        ),
    )


def word_vectors(states: DataFrame) -> tuple[DataFrame, TopicAxis]:
    """Return each word's pooled topic weights as sparse ``token_id, entries`` rows, along with the topic axis."""
    weights = materialize(topic_distributions(states).select(*TOPIC_TOKEN, "weight"))
    return as_vectors(weights, "token_id"), TopicAxis.of(weights)


def gram(block: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of a block's columns."""
    return block.T @ block


def sum_topic_pairs(
    vectors: DataFrame, axis: TopicAxis, **metrics: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Sum each metric over all vectors, returning one row per pair with ``topic_a <= topic_b``.

    A metric maps a dense block of vectors to a topic-by-topic matrix, of which the upper triangle is used. Each task
    emits one row of partial sums per topic, which is only exploded after the shuffle for the final aggregation.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for _, block in axis.blocks(batches):
            for name, metric in metrics.items():
                sums[name] = sums.get(name, 0.0) + metric(block)
        batch_size = max(1, BLOCK_CELLS // max(len(axis), 1))
        for start in range(0, len(axis) if sums else 0, batch_size):
            topic_indices = range(start, min(start + batch_size, len(axis)))
            upper_rows = {
                name: [matrix[i, i:] for i in topic_indices]
                for name, matrix in sums.items()
            }
            yield pa.record_batch(
                {"a": pa.array(topic_indices, pa.int32()), **upper_rows}
            )

    schema = ", ".join(["a int", *(f"{name} array<double>" for name in metrics)])
    partial_sums = (
        vectors.select("entries").mapInArrow(sum_partition, schema).repartition("a")
    )
    exploded_df = partial_sums.select(
        "a", F.posexplode(F.arrays_zip(*metrics)).alias("step", "cell")
    )
    sums = exploded_df.groupBy("a", "step").agg(
        *(F.sum(F.col("cell")[name]).alias(name) for name in metrics)
    )
    topic_a, topic_b = (
        F.get(axis.column(), index)
        for index in (F.col("a"), F.col("a") + F.col("step"))
    )
    return sums.select(topic_a.alias("topic_a"), topic_b.alias("topic_b"), *metrics)


def cross_join_topics(df: DataFrame, topics_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with the distinct ``topic_id`` values in ``topics_df``, with no limit on the topic count."""
    topic_ids = topics_df.agg(F.collect_set("topic_id")).scalar()
    return df.withColumn("topic_id", topic_ids).withColumn(
        "topic_id", F.explode("topic_id")
    )


def with_diagonals(pairs: DataFrame, *metrics: str) -> DataFrame:
    """Return the off-diagonal pairs, adding both topics' diagonal values of each metric ``m`` as ``m_a``, ``m_b``."""
    is_diagonal = F.col("topic_a") == F.col("topic_b")
    for side in "ab":
        window = Window.partitionBy(f"topic_{side}")
        pairs = pairs.withColumns(
            {
                f"{m}_{side}": F.max(F.when(is_diagonal, F.col(m))).over(window)
                for m in metrics
            }
        )
    return pairs.filter(~is_diagonal)


def bounded_argmax(scores: np.ndarray, upper_bounds: np.ndarray) -> tuple[int, int]:
    """Return the row and column of the highest score, breaking ties by lowest row, then lowest column.

    ``upper_bounds`` holds one bound per row and is tightened in place. As long as scores never increase, it can be
    reused across calls, so only rows that could contain the maximum are rescanned.
    """
    while True:
        row = upper_bounds.argmax()
        column = scores[row].argmax()
        if scores[row, column] == upper_bounds[row]:
            return row, column
        upper_bounds[row] = scores[row, column]


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, highest first, breaking ties by lowest index."""
    n_cols = scores.shape[1]
    k = min(k, n_cols)
    # Pack the score and column index into one integer so that the partial sort also breaks ties.
    scaled = scores * -(10.0**TIE_DECIMALS)
    packed = np.rint(scaled, out=scaled).astype(np.int64)
    packed *= n_cols
    packed += np.arange(n_cols)
    packed.partition(k - 1)
    return np.sort(packed[:, :k]) % n_cols
