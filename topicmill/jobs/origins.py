"""Build the document list, which bundles omit, from state files so that weights can be traced to their source texts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.fields import Dialect
from topicmill.functions.predicates import all_not_null
from topicmill.operators.positions import distinct_positions
from topicmill.operators.vocabulary import ROW_ORDER
from topicmill.sources.state_files import StatePaths, read_states
from topicmill.storage.parquet import write_parquet
from topicmill.storage.scratch import stage


@dataclass(frozen=True)
class DocumentList:
    """The stored document list and the state rows it was built from, including their ``source_name``."""

    documents: DataFrame
    rows: DataFrame


def list_documents(spark: SparkSession, paths: StatePaths, folder: str) -> DocumentList:
    """Write ``document_id, source_name, n_sources, n_states, n_positions``, reading the files once.

    The states are read in the whitespace dialect. ``source_name`` comes from the document's first line, even if null.
    More than one source suggests that the states assign document ids differently.
    """
    rows = stage(
        read_states(spark, paths, Dialect.WHITESPACE, with_source=True), "rows"
    )
    by_source = rows.filter(all_not_null("document_id")).groupBy(
        "document_id", "state_id", "source_name"
    )
    document_sources = (
        by_source.agg(F.min("row_id").alias("row_id"))
        .groupBy("document_id")
        .agg(
            F.min(F.struct(*ROW_ORDER, "source_name"))["source_name"].alias(
                "source_name"
            ),
            F.count_distinct("source_name").alias("n_sources"),
            F.count_distinct("state_id").alias("n_states"),
        )
    )
    documents = document_sources.join(
        distinct_positions(rows), "document_id", "left"
    ).fillna({"n_positions": 0})
    return DocumentList(write_parquet(documents, folder), rows)
