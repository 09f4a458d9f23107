"""Data quality checks for state files, states and previous exports."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.analysis import audits
from topicmill.sources.state_lines import join_state_lines
from topicmill.sources.tables import read_table, read_tables


def state_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, partially parsed and rejected lines per state file and dialect."""
    state_files, state_lines = read_tables(
        spark, data_dir, "state_files", "state_lines"
    )
    return audits.audit_lines(join_state_lines(state_files, state_lines), state_files)


def scan_state_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the priors from each state file's comment lines."""
    return audits.state_priors(
        join_state_lines(*read_tables(spark, data_dir, "state_files", "state_lines")),
        "line_id",
    )


def state_corpus_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose corpus data is inconsistent across states."""
    return audits.corpus_mismatches(read_table(spark, data_dir, "state_tokens"))


def saved_weights_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality issues in each previous export."""
    return audits.audit_exports(
        *read_tables(spark, data_dir, "saved_document_weights", "document_index")
    )


def saved_weights_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each document's topic distribution since each previous export."""
    return audits.export_drift(
        *read_tables(spark, data_dir, "saved_document_weights", "state_tokens")
    )
