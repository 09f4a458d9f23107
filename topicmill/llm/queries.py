"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each query applies one operator to full tables and reports per-row results, replacing long texts with digests. Where a
result can be expressed in plain SQL, ``sql/NAME.sql`` holds the DuckDB equivalent of the function ``NAME``.
"""

import string
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm.chat import format_chats
from topicmill.llm.decontamination import find_contamination
from topicmill.llm.expressions import IRREGULAR_SPACE, covered_length
from topicmill.llm.mixing import mix_sources
from topicmill.llm.phrase_dedup import remove_repeated_phrases
from topicmill.llm.ppm import ppm_scores
from topicmill.llm.quality import evaluate_quality
from topicmill.llm.rows import ROW_KEY_COLUMNS, join_row_results
from topicmill.llm.simhash import near_duplicate_groups
from topicmill.llm.suffix_dedup import remove_repeated_bytes
from topicmill.llm.unigram import unigram_scores
from topicmill.llm.urls import classify_urls
from topicmill.llm.warc_reader import read_archives
from topicmill.llm.warc_writer import write_archives
from topicmill.operators.skew import lookup_join, with_group_aggregates
from topicmill.storage import files
from topicmill.storage.scratch import new_scratch_path, stage

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

# Training mix configuration: the sources in each domain, the domain weights, and the language weights within a domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
OTHER_DOMAIN = "web"
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.25, "news": 0.25}
LANGUAGE_WEIGHTS = {"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0}
MAX_EPOCHS = 2

TITLE_CHARS = 60
# HTML entities to unescape. The ampersand comes last to avoid double decoding.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#x27;": "'", "&amp;": "&"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(files.escape_glob(data_dir), f"{name}.parquet")
    )


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the query ``name``."""
    return (
        package_files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's record type, payload size and payload SHA-1."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )

    is_response = F.col("record_type") == "response"
    payload = F.struct(
        "page_id",
        F.length("payload").cast("long").alias("size"),
        F.sha1("payload").alias("sha1"),
    )
    records = read_archives(spark, archive_dir).select(
        "page_id",
        "record_type",
        "record_id",
        F.coalesce("refers_to", "record_id").alias("response_id"),
        F.when(is_response, payload).alias("own"),
    )
    resolved = with_group_aggregates(
        stage(records, "records"), ["response_id"], "record_id", stored=(F.max, "own")
    )
    return resolved.select(
        "page_id",
        F.col("stored.size").alias("payload_bytes"),
        _base32(F.col("stored.sha1")).alias("payload_digest"),
        "record_type",
        F.when(~is_response, F.col("stored.page_id")).alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and include a digest of the matching item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and return per-document removal statistics.

    A 50-word passage is often shorter than 400 bytes, so two extra columns are included: ``n_passage_bytes`` counts the
    bytes in duplicated 50-word passages, and ``cleaned_sha256`` is the digest of the text with both kinds removed.
    """
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=400, min_words=50
    ).select(
        "doc_id",
        (F.length("kept_bytes") + covered_length("removed_spans")).alias("n_bytes"),
        covered_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        covered_length("passage_spans").alias("n_passage_bytes"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("cleaned_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents and epochs sampled by :func:`training_mix`, without the text column."""
    mix = training_mix(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "domain", "lang", "source", "epoch", "draw", "n_tokens")


def training_mix(docs: DataFrame) -> DataFrame:
    """Sample a training mix with a token budget equal to the word count of ``docs``.

    Uses ``DOMAIN_WEIGHTS`` and ``LANGUAGE_WEIGHTS``. Sources within a language are weighted equally.
    """
    domain_cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    weights = {(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()}
    weights |= {
        (domain, lang): weight
        for domain in DOMAIN_WEIGHTS
        for lang, weight in LANGUAGE_WEIGHTS.items()
    }
    docs_with_domain = docs.withColumn(
        "domain", F.coalesce(*domain_cases, F.lit(OTHER_DOMAIN))
    )
    return mix_sources(docs_with_domain, weights, max_epochs=MAX_EPOCHS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and the lowest id in its component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their training spans, excluding any that are snapshots of another conversation."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and PPM log10 probabilities, holding out one seventh of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = unigram_scores(docs, ~held_out).join(
        ppm_scores(docs, ~held_out, order=4), ROW_KEY_COLUMNS
    )
    return join_row_results(docs, scores).select(
        "doc_id", held_out.alias("held_out"), *scores.drop(*ROW_KEY_COLUMNS).columns
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the allowlist and blocklist, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    outcomes = page_outcomes(
        pages,
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
    )
    classified = classify_urls(
        pages.select("page_id", "url"), outcomes, ALLOWED_URLS, BLOCKED_URLS
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url, bad`` for pages that match a labelled document, where ``bad`` means low quality or toxic.

    Labels are keyed by document id, which is unrelated to page id, so the join matches the page title to the prefix of
    the document's first line. Documents that share a prefix are resolved by majority vote, and a tie is not bad.
    """
    is_bad = (
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad")
    )
    doc_titles = docs.select(
        "doc_id",
        F.substring_index(F.substring("text", 1, TITLE_CHARS), "\n", 1).alias("title"),
    )
    labelled = doc_titles.join(labels.groupBy("doc_id").agg(is_bad), "doc_id")
    title_labels = stage(
        labelled.groupBy("title").agg((F.avg("bad") > 0.5).alias("bad")), "titles"
    )

    title = F.regexp_extract("html", "<title>([^<]*)", 1)
    for entity, character in ENTITIES.items():
        title = F.replace(title, F.lit(entity), F.lit(character))
    return lookup_join(
        pages.select("url", title.alias("title")),
        title_labels.filter("title != ''"),
        ["title"],
    ).drop("title")


def phrase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word phrases seen earlier in the corpus and return per-document removal statistics."""
    cleaned = remove_repeated_phrases(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), IRREGULAR_SPACE, " ")
    ).alias("kept")
    n_spaces = F.octet_length("kept") - F.octet_length(F.replace("kept", F.lit(" ")))
    return cleaned.select(
        "doc_id", normalized_text, covered_length("removed_spans").alias("n_removed")
    ).select(
        "doc_id",
        (
            F.when(F.col("kept") != "", n_spaces + 1).otherwise(0) + F.col("n_removed")
        ).alias("n_words"),
        "n_removed",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the fixed rules and its language and source thresholds."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    failed_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex SHA-1 digest to Base32, ten hex digits at a time."""
    digits = F.concat(
        *(
            F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
            for pos in range(1, 40, 10)
        )
    )
    return F.translate(
        digits,
        (string.digits + string.ascii_uppercase)[:32],
        string.ascii_uppercase + "234567",
    )
