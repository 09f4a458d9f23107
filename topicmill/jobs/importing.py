"""Load state text files into a typed Parquet table, so that downstream jobs don't have to parse them again."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.fields import Dialect
from topicmill.operators.skew import task_count
from topicmill.sources.state_files import (
    StatePaths,
    locate_states,
    read_lines,
    with_line_numbers,
)
from topicmill.sources.state_lines import (
    ACCEPTED,
    SAMPLER_COLUMN_NAMES,
    REJECTED,
    parse_lines,
)
from topicmill.storage import files
from topicmill.storage.parquet import replace_partitions

_STORED_SCHEMA = "line_no long, document_id long, pos long, token_id long, token string, topic_id long, line_text string"
_LINE_BLOCK_BITS = 14


@dataclass(frozen=True)
class ImportedStates:
    """The accepted lines as typed rows, and the rejected lines with their state, line number and raw text."""

    tokens: DataFrame
    quarantine: DataFrame

    def as_states(self) -> DataFrame:
        """Return the tokens in the schema that operators and reports expect, with the line number as ``row_id``."""
        return self.tokens.withColumnRenamed("line_no", "row_id")


def import_states(
    spark: SparkSession,
    paths: StatePaths,
    folder: str,
    dialect: Dialect = Dialect.PLAIN,
    strict: bool = False,
) -> ImportedStates:
    """Load states into ``folder/status=accepted/state_id=N`` and their malformed lines into ``status=rejected``.

    Reloading a state overwrites only its own partitions. To add to an existing table, pass the paths as a mapping
    keyed by ``state_id``. Each line is read and parsed once, and the rows are not sorted. With ``strict``, a header
    that is missing an id column raises an error.
    """
    states = locate_states(spark, paths, dialect, strict)
    lines = with_line_numbers(read_lines(spark, states))
    parsed = parse_lines(lines, dialect)
    rejected_text = F.when(F.col("status") == REJECTED, F.col("line_text")).alias(
        "line_text"
    )
    rows = parsed.filter(F.col("status").isin(ACCEPTED, REJECTED))
    partitions = {
        "status": [ACCEPTED, REJECTED],
        "state_id": [state.state_id for state in states],
    }
    output = rows.select("line_no", *SAMPLER_COLUMN_NAMES, rejected_text, *partitions)
    # Each task buffers its rows to sort by output partition, so give it a bounded number, in contiguous line blocks.
    n_tasks = task_count(lines)
    block_id = F.hash("state_id") + F.shiftright("line_no", _LINE_BLOCK_BITS)
    replace_partitions(
        output.repartitionById(n_tasks, F.pmod(block_id, F.lit(n_tasks)).cast("int")),
        folder,
        partitions,
    )
    return read_imported(spark, folder)


def read_imported(spark: SparkSession, folder: str) -> ImportedStates:
    """Read the table written by :func:`import_states`. A filter on ``state_id`` reads only that state's files."""
    df = spark.read.schema(f"{_STORED_SCHEMA}, status string, state_id long").parquet(
        files.escape_glob(folder)
    )
    return ImportedStates(
        tokens=df.filter(F.col("status") == ACCEPTED).select(
            "state_id", "line_no", *SAMPLER_COLUMN_NAMES
        ),
        quarantine=df.filter(F.col("status") == REJECTED).select(
            "state_id", "line_no", "line_text"
        ),
    )
