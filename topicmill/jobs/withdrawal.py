"""Remove documents from stored states after a corpus revision, and update the topics without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.predicates import all_not_null
from topicmill.operators.selection import filter_listed_states
from topicmill.operators.skew import lookup_join
from topicmill.operators.weights import (
    TOPIC_TOKEN,
    combine_cells,
    count_cells,
    group_totals,
    pair_counts,
)
from topicmill.sources.tables import SCHEMAS
from topicmill.storage import files
from topicmill.storage.scratch import materialize
from topicmill.storage.versioned import VersionedTable


class RevisableStore:
    """Versioned states and their topic-word table under ``folder``, with a log of withdrawn documents.

    A revision logs its documents first and commits by publishing the topic-word table. Readers only see committed
    revisions, and an interrupted revision is resumed from the log. Older versions, including withdrawn rows, remain on
    disk until the :meth:`superseded` folders are deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def open_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(spark, files.join(folder, name), schema)

        self._documents = open_table(
            "withdrawn_documents", "document_id long, n_rows long, revision long"
        )
        self._removed = open_table(
            "withdrawn_counts", "topic_id long, token_id long, n long"
        )
        self._states = open_table("state_tokens", SCHEMAS["state_tokens"])
        self._words = open_table(
            "topic_words", "topic_id long, token_id long, weight double, n_z double"
        )

    def start_from(self, states: DataFrame, sampler_states: DataFrame) -> None:
        """Initialize the store with the listed states, unless it is already initialized."""
        self._states.replace(
            filter_listed_states(states, sampler_states),
            0,
            {"n_states": sampler_states.count()},
        )
        for log_table in (self._documents, self._removed):
            log_table.write(log_table.read(), 0)
        self._publish_words(0)

    def withdraw(self, revised_docs: DataFrame) -> None:
        """Remove rows whose ``document_id`` is not in ``revised_docs``. Rows with a null ``document_id`` are kept."""
        if not self._words.next_version():
            raise FileNotFoundError(f"{self._words.folder} belongs to no started store")
        if self._documents.next_version() > self._words.next_version():
            self._apply(self._words.next_version())

        doc_lengths = group_totals(
            self.states(), "document_id", within=()
        ).withColumnRenamed("total", "n_rows")
        withdrawn_docs = materialize(
            doc_lengths.join(
                revised_docs.select("document_id"), "document_id", "left_anti"
            )
        )
        if not withdrawn_docs.isEmpty():
            revision = self._words.next_version()
            self._documents.write(
                withdrawn_docs.withColumn("revision", F.lit(revision)), revision
            )
            self._apply(revision)

    def states(self) -> DataFrame:
        """Return the state rows as of the latest committed revision."""
        return self._states.read(before=self._words.next_version())

    def topic_words(self) -> DataFrame:
        """Return the averaged ``weight`` and mean count ``n_z`` of each topic-word pair that still has rows."""
        return self._words.read()

    def withdrawn_documents(self) -> DataFrame:
        """Return each withdrawn document with its ``n_rows`` and the ``revision`` that removed it."""
        return self._documents.read(before=self._words.next_version())

    def report(self) -> DataFrame:
        """Return every topic-word pair ever stored, with its removed row count and its current values, if any."""
        removed_by_pair = self._removed.read(before=self._words.next_version()).groupBy(
            *TOPIC_TOKEN
        )
        pairs = removed_by_pair.agg(F.sum("n").alias("n_removed")).join(
            self.topic_words(), list(TOPIC_TOKEN), "full"
        )
        return pairs.fillna({"n_removed": 0})

    def superseded(self) -> list[str]:
        """Return the folders of older versions."""
        return self._states.superseded() + self._words.superseded()

    def _apply(self, revision: int) -> None:
        withdrawn_docs = self._documents.read().filter(F.col("revision") == revision)
        flagged_rows = lookup_join(
            self._states.read(before=revision), withdrawn_docs, ["document_id"], "left"
        )
        self._removed.write(
            pair_counts(
                flagged_rows.filter(all_not_null("revision")), *TOPIC_TOKEN, within=()
            ),
            revision,
        )
        self._states.replace(
            flagged_rows.filter(~all_not_null("revision")),
            revision,
            self._states.note(),
        )
        self._publish_words(revision)

    def _publish_words(self, revision: int) -> None:
        pairs = combine_cells(
            count_cells(self._states.read(before=revision + 1), *TOPIC_TOKEN),
            *TOPIC_TOKEN,
        )
        mean_count = F.try_divide("n", F.lit(self._states.note()["n_states"]))
        self._words.replace(
            pairs.withColumns({"weight": F.col("averaged"), "n_z": mean_count}),
            revision,
        )
