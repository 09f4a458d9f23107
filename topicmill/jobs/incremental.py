"""Incrementally update averaged weights and mean counts as a sampler produces new states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.numeric import from_fixed_point, to_fixed_point
from topicmill.operators.weights import (
    DOCUMENT_TOPIC,
    TOPIC_TOKEN,
    count_cells,
    normalize_counts,
    with_total,
)
from topicmill.storage.versioned import VersionedTable

MATRICES = {"document_topic": DOCUMENT_TOPIC, "topic_token": TOPIC_TOKEN}
_KEYS = ["table_name", "key_a", "key_b"]
_SUMS = ["n", "share_high", "share_low"]


class IncrementalBundle:
    """Running sums of row counts and weights for each key pair, stored under ``folder``.

    Adding a state reads only that state and the sums, never an earlier state. The sums are integers, so the result is
    order-independent. They are committed atomically with the list of states that they cover, so an interrupted run
    neither loses nor double-counts a state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "table_name string, key_a long, key_b long, n long, share_high long, share_low long"
        self.sums = VersionedTable(spark, folder, schema)

    def state_ids(self) -> list[int]:
        """Return the ids of all added states, including empty ones, in insertion order."""
        return self.sums.note().get("state_ids", [])

    def add(self, state_id: int, df: DataFrame) -> bool:
        """Add the rows of one state. Returns False, and changes nothing, if that state was already added."""
        existing_ids = self.state_ids()
        if state_id in existing_ids:
            return False
        contributions = self.sums.read()
        for name, (key_a, key_b) in MATRICES.items():
            weights = normalize_counts(
                count_cells(df, key_a, key_b, within=()), key_a, key_b, within=()
            )
            high, low = to_fixed_point(F.col("weight"))
            contributions = contributions.union(
                weights.select(F.lit(name), key_a, key_b, "n", high, low)
            )
        sums = contributions.groupBy(_KEYS).agg(
            *(F.sum(column).alias(column) for column in _SUMS)
        )
        self.sums.replace(
            sums, len(existing_ids), {"state_ids": [*existing_ids, state_id]}
        )
        return True

    def matrix(self, name: str) -> DataFrame:
        """Return one of :data:`MATRICES` with its averaged ``weight`` and its mean count ``n_z``."""
        key_a, key_b = MATRICES[name]
        n_states = len(self.state_ids())
        weight_sum = from_fixed_point(F.col("share_high"), F.col("share_low")).alias(
            "summed"
        )
        sums = self.sums.read(before=n_states).filter(F.col("table_name") == name)
        pairs = sums.select(
            F.col("key_a").alias(key_a), F.col("key_b").alias(key_b), "n", weight_sum
        )
        return with_total(pairs, [key_a], key_b, "summed").select(
            key_a,
            key_b,
            (F.col("summed") / F.col("total")).alias("weight"),
            F.try_divide("n", F.lit(n_states)).alias("n_z"),
        )

    def read(self) -> DataFrame:
        """Return both matrices as one table: ``table_name, key_a, key_b, weight, n_z``."""
        documents, topics = (
            self.matrix(name).select(F.lit(name), "*") for name in MATRICES
        )
        return documents.union(topics).toDF(*_KEYS, "weight", "n_z")
