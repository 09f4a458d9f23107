"""Readers for the Parquet tables in a data directory. Each is ``NAME.parquet``, a file or a directory of part files."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.storage import files

SCHEMAS = {
    "state_tokens": (
        "row_id long, state_id long, document_id long, source_name string, pos long, token_id long, token string,"
        " topic_id long"
    ),
    "sampler_states": (
        "state_id long, chain_name string, iteration int, burn_in boolean, n_topics int, alpha double, beta double,"
        " saved_at timestamp"
    ),
    "restart_tokens": (
        "row_id long, state_id long, document_id long, pos long, token_id long, token string, topic_id long"
    ),
    "restart_states": "state_id long, chain_name string, iteration int, burn_in boolean, n_topics int",
    "state_files": "state_id long, file_path string, header_line string",
    "state_lines": "line_id long, file_path string, line_text string",
    "document_index": "document_id long, title string, spoken_on date, speaker_id long, party string, subject string",
    "incoming_documents": "document_id long, published_at timestamp, received_at timestamp, words array<string>",
    "saved_document_weights": "bundle_id long, document_id long, topic_id long, weight double",
    "saved_topic_weights": "model_id long, topic_id long, token_id long, weight double",
    "saved_dictionary": "token_id long, token string, dfs long",
    "topic_themes": "topic_id long, theme string",
    "stop_words": "word string",
    "search_terms": "search_id long, word string",
    "events": "event_id long, user_id long, event_type string",
}

BATCH_BYTES = 16 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(files.escape_glob(data_dir), f"{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_folder(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``folder`` in size-limited micro-batches, using the schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(str(folder))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming DataFrame."""
    if not files.exists(spark, files.join(data_dir, f"{name}.parquet")):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    # The streaming file source rejects a single file path, but accepts a glob matching either a file or a directory.
    return stream_folder(
        spark, files.join(files.escape_glob(data_dir), f"{{{name}.parquet}}"), name
    )
