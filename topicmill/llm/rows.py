"""Row keys for document tables, so that results can be computed separately from the texts and joined back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_COLUMNS = ["row_id", "row_hash"]
"""Columns produced by :func:`row_key`. They are never null, and sorting by them orders rows by id."""

MAX_ID = 2**63 - 1


def row_key() -> list[Column]:
    """Return the row key: the document id and a text hash, which only needs to distinguish rows with the same id."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(MAX_ID)).alias("row_id"),
        F.xxhash64("text", doc_id.isNull()).alias("row_hash"),
    ]


def keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``row_id, row_hash, text`` and ``extra_cols``, casting text to binary and treating null text as empty."""
    return docs.select(
        *row_key(),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        *extra_cols
    )


def pack(df: DataFrame, *temp_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with the ``temp_cols`` added alongside it."""
    return df.select(F.struct("*").alias("row"), *temp_cols)


def unpack(packed: DataFrame, *result_cols: str, **computed_cols: Column) -> DataFrame:
    """Undo :func:`pack` and add result columns, replacing any original columns with the same name."""
    original_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    added_cols = {name: F.col(name) for name in (*result_cols, *computed_cols)}
    return packed.withColumns(computed_cols).select(
        *(original_cols | added_cols).values()
    )


def join_row_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``docs``. ``results`` must be unique on :data:`ROW_KEY_COLUMNS`."""
    return unpack(
        pack(docs, *row_key()).join(results, ROW_KEY_COLUMNS, "left"),
        *results.drop(*ROW_KEY_COLUMNS).columns
    )
