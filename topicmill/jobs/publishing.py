"""Published tables that can be extended or refreshed from new states without affecting concurrent readers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicmill.functions.predicates import is_finite, all_not_null
from topicmill.operators.vocabulary import get_first_token_occurrences, find_new_entries
from topicmill.operators.weights import DOCUMENT_TOPIC, averaged_weights
from topicmill.storage.versioned import VersionedTable


class PublishedDictionary:
    """An append-only dictionary table. ``added_by`` is the id of the state that introduced an entry."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, folder, "token_id long, token string, dfs long, added_by long"
        )

    def start_from(self, entries: DataFrame) -> None:
        """Initialize the table from an existing dictionary. Does nothing if it is already initialized."""
        self.table.write(entries.withColumn("added_by", F.lit(None)), 0)

    def merge(self, states: DataFrame) -> None:
        """Insert the new token ids in ``states``, each with its first word. Merging them again adds no entries."""
        version = self.table.next_version()
        new_entries = find_new_entries(
            get_first_token_occurrences(states), self.table.read(before=version)
        )
        self.table.write(
            new_entries.withColumns({"dfs": F.lit(0), "added_by": F.col("state_id")}),
            version,
        )

    def read(self) -> DataFrame:
        """Return the stored entries."""
        return self.table.read()


class PublishedWeights:
    """A table of document-topic weights in which a refresh atomically replaces whole documents."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "document_id long, topic_id long, weight double, refresh long, replaced boolean"
        self.table = VersionedTable(spark, folder, schema, key=["document_id"])

    def start_from(self, exports: DataFrame) -> None:
        """Initialize the table from earlier exports. Does nothing if it is already initialized."""
        self.table.write(
            latest_export(exports).withColumns(
                {"refresh": F.lit(None), "replaced": F.lit(None)}
            ),
            0,
        )

    def refresh(self, states: DataFrame) -> None:
        """Upsert the averaged weights of ``states``, replacing all rows of matching documents and keeping the rest."""
        version = self.table.next_version()
        existing_documents = (
            self.table.read(before=version)
            .groupBy("document_id")
            .agg(F.lit(True).alias("replaced"))
        )
        updates = averaged_weights(states, *DOCUMENT_TOPIC).join(
            existing_documents, "document_id", "left"
        )
        self.table.write(updates.withColumn("refresh", F.lit(version)), version)

    def read(self) -> DataFrame:
        """Return the weights with each document's ``outcome`` in the latest refresh: replaced, inserted or kept."""
        latest_version = self.table.next_version() - 1
        change_type = F.when(F.col("replaced"), "replaced").otherwise("inserted")
        outcome = F.when(F.col("refresh") == latest_version, change_type).otherwise(
            "kept"
        )
        return self.table.read(before=latest_version + 1).select(
            *DOCUMENT_TOPIC, "weight", outcome.alias("outcome")
        )


def latest_export(exports: DataFrame) -> DataFrame:
    """Return each document's valid weights from the latest export that has any.

    Topics within a document are deduplicated by keeping the largest weight.
    """
    valid_rows = exports.filter(all_not_null(*DOCUMENT_TOPIC) & is_finite("weight"))
    deduplicated = valid_rows.groupBy(*DOCUMENT_TOPIC).agg(
        F.max(F.struct("bundle_id", "weight")).alias("last")
    )
    with_latest_id = deduplicated.withColumn(
        "newest", F.max("last.bundle_id").over(Window.partitionBy("document_id"))
    )
    return with_latest_id.filter(F.col("last.bundle_id") == F.col("newest")).select(
        *DOCUMENT_TOPIC, "last.weight"
    )
