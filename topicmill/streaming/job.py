"""Base class and helpers for streaming jobs that update versioned tables with exactly-once semantics.

Spark replays an unfinished micro-batch with the same ID and rows. Each table commits batch N as version N and skips
versions it has already committed, and a batch only reads table versions that precede it. A failure at any point, even
between writes to two tables, therefore causes neither data loss nor duplicates.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.storage import files
from topicmill.storage.scratch import cached, materialize
from topicmill.storage.versioned import VersionedTable


class StreamJob(ABC):
    """Base class for streaming jobs. The query checkpoint and the output tables are stored under ``folder``."""

    output_mode = "append"
    stateful = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones, that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the changes from one prepared micro-batch to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's latest committed output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. It stops once caught up unless given a trigger ``interval``, e.g. "1 minute"."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", files.join(self.folder, "checkpoint")
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, then return the committed output."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def table(self, name: str, schema: str, key: Sequence[str] = ()) -> VersionedTable:
        """Return the versioned table ``name`` under the job's directory."""
        return VersionedTable(self.spark, files.join(self.folder, name), schema, key)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state as the batch is evaluated, so evaluate it exactly once, even if all tables committed it.
        self.apply(materialize(batch_df) if self.stateful else batch_df, batch_id)


def upsert_increments(
    table: VersionedTable, increments_df: DataFrame, batch_id: int
) -> None:
    """Add a batch's increments (one row per key) to the stored metrics, upserting only the affected keys."""
    if batch_id == 0:
        table.write(increments_df, batch_id)
        return
    metric_cols = [name for name in table.schema.names if name not in table.key]
    with cached(increments_df):
        existing_df = table.read(
            before=batch_id, matching=increments_df.select(table.key)
        )
        totals_df = (
            existing_df.unionByName(increments_df)
            .groupBy(table.key)
            .agg(*(F.sum(c).alias(c) for c in metric_cols))
        )
        table.write(totals_df, batch_id)


def deduplicate_documents(df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``document_id``, however late duplicates arrive. The state store holds only the IDs.

    Deduplicating within each input partition first keeps a heavily duplicated document from skewing a single task.
    """
    deduped_df = df.withColumn("_reader", F.spark_partition_id()).dropDuplicates(
        ["document_id", "_reader"]
    )
    return deduped_df.drop("_reader").dropDuplicates(["document_id"])
