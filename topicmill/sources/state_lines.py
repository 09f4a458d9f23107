"""Parse the text lines of a state into typed rows.

A state file has a header followed by one line per word occurrence. Field positions are resolved from each state's own
header, so column order may differ between states. The same parsing applies to lines read from text files, a table or
a stream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.fields import (
    Dialect,
    as_integer,
    field_value,
    is_blank,
    split_fields,
)
from topicmill.operators.skew import lookup_join

# Maps internal column names to the names that samplers write in a state's header.
SAMPLER_COLUMN_NAMES = {
    "document_id": "#doc",
    "pos": "pos",
    "token_id": "typeindex",
    "token": "type",
    "topic_id": "topic",
}
SOURCE_HEADING, NO_SOURCE = "source", "NA"
WORD_FIELD = 4
"""Zero-based index of the word field. Only the whitespace dialect resolves it from the header instead."""

ID_FIELDS = ("document_id", "token_id", "topic_id")

BLANK = "blank"
COMMENT = "comment"
REJECTED = "rejected"
ACCEPTED = "accepted"


def rename_sampler_columns(df: DataFrame) -> DataFrame:
    """Rename sampler columns to their internal names, leaving other columns unchanged."""
    return df.withColumnsRenamed(
        {sampler_name: name for name, sampler_name in SAMPLER_COLUMN_NAMES.items()}
    )


def header_layout(header: Column) -> Column:
    """Return each column's zero-based position for every dialect, or -1 if it is missing from the header."""
    return F.struct(
        *(
            _column_positions(header, dialect).alias(dialect.value)
            for dialect in Dialect
        )
    )


def join_state_lines(state_files: DataFrame, state_lines: DataFrame) -> DataFrame:
    """Join a table of non-header lines to every state that references their file."""
    layouts = state_files.select(
        "file_path", "state_id", header_layout(F.col("header_line")).alias("layout")
    )
    return (
        lookup_join(state_lines, layouts, ["file_path"])
        .drop("file_path")
        .withColumn("is_header", F.lit(False))
    )


def parse_lines(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Add the typed columns and a ``status`` to rows that have ``line_text``, ``layout`` and ``is_header``.

    The status is the first match among ``blank``, ``comment`` (a header or a line starting with ``#``), ``rejected`` (an
    id is present but not an integer) and ``accepted``. Missing and empty fields are null, as are all fields of a line
    that isn't accepted. Words are kept as strings, including ``null``, ``NA`` and ``0042``.
    """
    line = F.col("line_text")
    split_df = _with_columns_evaluated_once(lines, _fields=split_fields(line, dialect))
    raw_values = {
        name: field_value(F.get("_fields", F.col(f"layout.{dialect}.{name}")), dialect)
        for name in SAMPLER_COLUMN_NAMES
    }
    extracted_df = split_df.withColumns(
        {f"_{name}": raw_value for name, raw_value in raw_values.items()}
    )
    typed_df = _with_columns_evaluated_once(
        extracted_df, **{name: as_integer(F.col(f"_{name}")) for name in ID_FIELDS}
    )

    malformed = F.lit(False)
    for name in ID_FIELDS:
        malformed = malformed | (F.col(name).isNull() & F.col(f"_{name}").isNotNull())
    blank = F.col("document_id").isNull() & is_blank(line)
    comment = F.col("is_header") | line.startswith("#")
    status = (
        F.when(blank, BLANK)
        .when(comment, COMMENT)
        .when(malformed, REJECTED)
        .otherwise(ACCEPTED)
    )

    values = {name: F.col(name) for name in ID_FIELDS} | {
        "pos": as_integer(F.col("_pos")),
        "token": F.col("_token"),
    }
    accepted = F.col("status") == ACCEPTED
    fields = (
        F.when(accepted, values[name]).alias(name) for name in SAMPLER_COLUMN_NAMES
    )
    return typed_df.withColumn("status", status).select(
        *lines.columns, "status", *fields
    )


def source_name(dialect: Dialect) -> Column:
    """Extract the document source that the sampler recorded on a line, or null if it is missing or ``NA``."""
    field = F.get(
        split_fields(F.col("line_text"), dialect),
        F.col(f"layout.{dialect}.source_name"),
    )
    return F.nullif(field_value(field, dialect), F.lit(NO_SOURCE)).alias("source_name")


def _column_positions(header: Column, dialect: Dialect) -> Column:
    header_names = F.transform(
        split_fields(header, dialect), lambda field: field_value(field, dialect)
    )
    column_mapping = SAMPLER_COLUMN_NAMES | {"source_name": SOURCE_HEADING}
    positions = {
        name: (F.array_position(header_names, sampler_name) - 1).cast("int")
        for name, sampler_name in column_mapping.items()
    }
    if dialect != Dialect.WHITESPACE:
        positions["token"] = F.lit(WORD_FIELD)
    return F.struct(*(position.alias(name) for name, position in positions.items()))


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator to avoid re-evaluating their expressions.

    Spark inlines ordinary column expressions into every filter that references them, which would split and match
    each line a dozen times. It never pushes a filter on generated columns below the generator.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
