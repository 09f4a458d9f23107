"""Validate state files before combining them in a long-running job."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicmill.functions.fields import Dialect
from topicmill.functions.predicates import all_not_null
from topicmill.operators.bounds import create_local_dataframe
from topicmill.sources.state_files import (
    StatePaths,
    locate_states,
    read_lines,
    with_line_numbers,
)
from topicmill.sources.state_lines import ID_FIELDS, parse_lines
from topicmill.storage.scratch import materialize

_CONTENT_HASH_COLUMNS = ["content_0", "content_1"]


def screen_states(spark: SparkSession, paths: StatePaths) -> DataFrame:
    """Return ``state_id, verdict, missing_columns, n_tokens, n_documents, n_absent, copy_of`` for each listed file.

    Only lines with all three ids count as tokens. ``n_absent`` counts documents that appear only in other files, and
    ``copy_of`` is the first earlier state with identical lines, based on a 128-bit hash. The verdict is the first
    match among ``missing_column``, ``empty``, ``copy``, ``incomplete`` and ``ok``.

    Pass ``strict=True`` to a job to make it fail on ``missing_column`` before writing any output.
    """
    states = locate_states(spark, paths, allow_empty=True)
    missing_columns = [
        (state.state_id, " ".join(state.missing_headings) or None) for state in states
    ]
    header_checks = create_local_dataframe(
        spark, missing_columns, "state_id long, missing_columns string"
    )

    lines = parse_lines(with_line_numbers(read_lines(spark, states)), Dialect.PLAIN)
    hash_aggs = (
        F.bit_xor(F.xxhash64(F.lit(name), "line_no", "line_text")).alias(name)
        for name in _CONTENT_HASH_COLUMNS
    )
    valid_doc_id = F.when(all_not_null(*ID_FIELDS), F.col("document_id")).alias(
        "document_id"
    )
    doc_stats = materialize(
        lines.groupBy("state_id", valid_doc_id).agg(
            F.count(valid_doc_id).alias("n"), *hash_aggs
        )
    )

    count_aggs = F.sum("n").alias("n_tokens"), F.count("document_id").alias(
        "n_documents"
    )
    totals = doc_stats.groupBy("state_id").agg(
        *count_aggs, *(F.bit_xor(name).alias(name) for name in _CONTENT_HASH_COLUMNS)
    )
    first_state_id = F.min("state_id").over(Window.partitionBy(_CONTENT_HASH_COLUMNS))
    comparisons = {
        "n_absent": doc_stats.agg(F.count_distinct("document_id")).scalar()
        - F.col("n_documents"),
        "copy_of": F.when(first_state_id < F.col("state_id"), first_state_id),
    }
    verdict = (
        F.when(all_not_null("missing_columns"), "missing_column")
        .when(F.col("n_tokens") == 0, "empty")
        .when(all_not_null("copy_of"), "copy")
        .when(F.col("n_absent") > 0, "incomplete")
        .otherwise("ok")
    )
    report = (
        header_checks.join(totals, "state_id", "left")
        .fillna({"n_tokens": 0, "n_documents": 0})
        .withColumns(comparisons)
    )
    return report.select(
        "state_id",
        verdict.alias("verdict"),
        "missing_columns",
        "n_tokens",
        "n_documents",
        *comparisons
    )
