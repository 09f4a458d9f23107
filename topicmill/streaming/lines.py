"""Parse a sampler's text output incrementally as it is written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.fields import Dialect
from topicmill.operators.weights import TOPIC_TOKEN, pair_counts
from topicmill.sources.state_lines import (
    ACCEPTED,
    SAMPLER_COLUMN_NAMES,
    REJECTED,
    join_state_lines,
    parse_lines,
)
from topicmill.storage.scratch import cached
from topicmill.streaming.job import StreamJob, upsert_increments

_TOKEN_SCHEMA = "state_id long, row_id long, document_id long, pos long, token_id long, token string, topic_id long"


class StreamingStateLineParser(StreamJob):
    """Parse a stream of ``line_id, file_path, line_text`` using the headers in ``state_files``.

    Accepted lines are appended to the state table ``tokens``, once for each state that references their file. Rejected
    lines are appended to ``quarantine``. ``counts`` stores row counts per state, topic and token.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state_files: DataFrame,
        dialect: Dialect = Dialect.PLAIN,
    ):
        super().__init__(spark, folder)
        self.state_files = state_files
        self.dialect = dialect
        self.tokens = self.table("tokens", _TOKEN_SCHEMA)
        self.quarantine = self.table(
            "quarantine", "state_id long, line_id long, line_text string"
        )
        self.counts = self.table(
            "counts",
            "state_id long, topic_id long, token_id long, n long",
            key=["state_id", *TOPIC_TOKEN],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(
            join_state_lines(self.state_files, batch_df), self.dialect
        )
        is_rejected = F.col("status") == REJECTED
        rejected_text = F.when(is_rejected, F.col("line_text")).alias("line_text")
        with cached(
            parsed_df.select(
                "state_id", "line_id", "status", rejected_text, *SAMPLER_COLUMN_NAMES
            )
        ) as df:
            accepted_df = df.filter(F.col("status") == ACCEPTED)
            self.tokens.write(
                accepted_df.withColumnRenamed("line_id", "row_id"), batch_id
            )
            self.quarantine.write(df.filter(is_rejected), batch_id)
            upsert_increments(
                self.counts, pair_counts(accepted_df, *TOPIC_TOKEN), batch_id
            )

    def read(self) -> DataFrame:
        return self.counts.read()
