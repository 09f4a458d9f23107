"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the previous stage's
full output. See :mod:`topicmill.llm` and the operators for how nulls, duplicate rows and extra columns are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm.decontamination import drop_contaminated
from topicmill.llm.phrase_dedup import remove_repeated_phrases
from topicmill.llm.quality import drop_low_quality
from topicmill.llm.queries import read_table, training_mix
from topicmill.llm.rows import pack, unpack
from topicmill.llm.simhash import drop_near_duplicates
from topicmill.llm.suffix_dedup import remove_repeated_bytes
from topicmill.storage.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicated 400-byte substrings, then all but the first of each 50-word sequence.

    The second pass is needed because 50 words often span fewer than 400 bytes. No rows are dropped, and ``n_chars``
    is recomputed for modified texts.
    """
    has_removed_spans = F.size("removed_spans") > 0
    metadata = F.col("row").withField("text", F.lit("")).alias("row")
    byte_deduped_df = remove_repeated_bytes(
        pack(docs, F.col("doc_id"), F.col("text")), min_bytes=400
    )
    byte_deduped_df = stage(
        byte_deduped_df.select(
            metadata, "doc_id", "text", has_removed_spans.alias("shortened")
        ),
        "shortened",
    )
    phrase_deduped_df = remove_repeated_phrases(byte_deduped_df, min_words=50)
    n_chars = F.when(
        F.col("shortened") | has_removed_spans, F.length("text")
    ).otherwise(F.col("row.n_chars"))
    return unpack(phrase_deduped_df, "text", n_chars=n_chars)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word sequence with any item in the benchmark table under ``sf_dir``."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``domain, n_tokens, epoch, draw``. Drop empty texts."""
    return training_mix(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each output as Parquet under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
