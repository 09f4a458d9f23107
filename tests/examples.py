"""Two sample states small enough to verify by hand, and helpers for building test data."""

import bz2
import gzip
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.bounds import create_local_dataframe

HEADER = "#doc source pos typeindex type topic"

# (document_id, pos, token_id, token, topic_id)
STATE_A = [
    (0, 0, 2, "river", 0),
    (0, 1, 0, "bank", 0),
    (0, 2, 0, "bank", 1),
    (0, 3, 1, "loan", 0),
    (1, 0, 1, "loan", 1),
    (1, 1, 0, "bank", 1),
]
# Relative to STATE_A: omits document 1, adds a document, a topic and a token, and maps ID 2 to a different token.
STATE_B = [(0, 0, 2, "stream", 1), (0, 1, 0, "bank", 0), (2, 0, 3, "tax", 2)]


def create_states_df(spark: SparkSession, *states: list[tuple]) -> DataFrame:
    """Create a state DataFrame from the given states, with rows reversed to expose any dependence on row order."""
    rows = [
        (state_id, *token) for state_id, tokens in enumerate(states) for token in tokens
    ]
    schema = "row_id long, state_id long, document_id long, pos long, token_id long, token string, topic_id long"
    return create_local_dataframe(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)][::-1], schema
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that is incremented each time a row is read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def with_topics(*documents: list[int | None]) -> list[tuple]:
    """Build a state from per-document topic assignments, using a placeholder token."""
    return [
        (document_id, pos, 0, "word", topic)
        for document_id, topics in enumerate(documents)
        for pos, topic in enumerate(topics)
    ]


def format_state_lines(state: list[tuple]) -> list[str]:
    return [
        f"{document_id} NA {pos} {token_id} {token} {topic}"
        for document_id, pos, token_id, token, topic in state
    ]


def write_lines(path: Path, lines: list[str], line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + line_end for line in lines).encode()
    path.write_bytes(
        {".gz": gzip.compress, ".bz2": bz2.compress}.get(path.suffix, bytes)(content)
    )
    return str(path)


def write_state(path: Path, state: list[tuple]) -> str:
    return write_lines(path, [HEADER, *format_state_lines(state)])


def read_table_lines(table_dir: Path) -> list[str]:
    """Read the part files of a TSV table and return their shared header followed by all data lines."""
    parts = [
        (
            gzip.decompress(part.read_bytes())
            if part.suffix == ".gz"
            else part.read_bytes()
        )
        .decode()
        .split("\n")[:-1]
        for part in sorted(table_dir.glob("part-*"))
    ]
    (header,) = {lines[0] for lines in parts}
    return [header, *(line for lines in parts for line in lines[1:])]


def load(data_dir: str, name: str, *required_columns: str) -> pd.DataFrame:
    """Load a table into pandas without losing integer precision, dropping rows with a null in any required column."""
    table = pq.read_table(Path(data_dir, f"{name}.parquet")).to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype()}.get
    )
    return table.dropna(subset=list(required_columns))


def dense_share_matrix(df: pd.DataFrame, row_key: str, column_key: str) -> pd.DataFrame:
    """Return a dense, row-normalized crosstab of ``row_key`` by ``column_key``."""
    counts = pd.crosstab(
        df[row_key].astype(object), df[column_key].astype(object)
    ).astype(float)
    return counts.div(counts.sum(axis=1), axis=0)


def dense_document_topic_matrix(data_dir: str) -> pd.DataFrame:
    return dense_share_matrix(
        load(data_dir, "state_tokens", "document_id", "topic_id"),
        "document_id",
        "topic_id",
    )
