"""Test the predefined queries on a data directory against their reference SQL or brute-force implementations."""

import base64
import hashlib
import zlib
from collections import Counter
from pathlib import Path
from statistics import mean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows, assert_same_table
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_duplicate_rows,
    read_stored_rows,
)
from topicmill.llm import queries


@pytest.fixture(scope="module")
def documents(small_dir):
    return read_stored_rows(small_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    texts = [text for _, text in generate_duplicate_rows()] + [
        "  a \t b\r\nc\x0cd\u00a0e\x1f \n"
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    pq.write_table(docs.toArrow(), data_dir / "documents.parquet")
    benchmark_df = docs.where("doc_id < 11").selectExpr("doc_id AS item_id", "text")
    pq.write_table(benchmark_df.toArrow(), data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.phrase_dedup]
)
def test_query_matches_reference_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = pa.table(connection.sql(queries.get_query_sql(query.__name__)))
    assert_same_table(query(spark, data_dir).toArrow(), expected)


def test_warc_round_trip(spark, small_dir):
    pages = [
        (page_id, html.encode())
        for page_id, html in read_stored_rows(small_dir, "pages", "page_id", "html")
    ]
    max_page_ids = {payload: page_id for page_id, payload in sorted(pages)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_page_ids[payload] == page_id
            else ("revisit", max_page_ids[payload])
        )
        for page_id, payload in pages
    ]
    assert_rows(queries.warc_round_trip(spark, small_dir), expected)


def test_suffix_dedup(spark, small_dir, documents):
    texts = [text.encode() for _, text in documents]
    passage_offsets_per_doc = map(
        brute_force.word_bytes,
        texts,
        brute_force.repeated_places([text.split() for text in texts], 50),
    )
    expected = []
    for (doc_id, _), text, removed_offsets, passage_offsets in zip(
        documents,
        texts,
        brute_force.repeated_places(texts, 400),
        passage_offsets_per_doc,
    ):
        digest = hashlib.sha256(
            bytes(brute_force.remove_positions(text, removed_offsets))
        ).hexdigest()
        cleaned = brute_force.remove_bytes_and_decode(
            text, removed_offsets | passage_offsets
        )
        word_dedup_result = (
            len(passage_offsets),
            hashlib.sha256(cleaned.encode()).hexdigest(),
        )
        expected.append(
            (
                doc_id,
                len(text),
                len(removed_offsets),
                len(brute_force.find_consecutive_spans(removed_offsets)),
                digest,
                *word_dedup_result,
            )
        )
    assert_rows(queries.suffix_dedup(spark, small_dir), expected)


def test_suffix_dedup_detects_50_word_duplicates_under_400_bytes(spark, tmp_path):
    def hash_text(text):
        return hashlib.sha256(brute_force.encode_text(text)).hexdigest()

    passage_50 = " ".join(f"a{i}" for i in range(50))
    passage_49 = " ".join(f"b{i}" for i in range(49))
    texts = [
        f"one {passage_50} two",
        f"{passage_50}\nthree",
        f"four {passage_49}",
        f"{passage_49} five",
        None,
    ]
    pq.write_table(
        create_documents_df(spark, list(enumerate(texts))).toArrow(),
        tmp_path / "documents.parquet",
    )
    word_dedup_results = [
        (len(passage_50), "one  two"),
        (len(passage_50), "\nthree"),
        *((0, text) for text in texts[2:]),
    ]
    expected = [
        (doc_id, len(text or ""), 0, 0, hash_text(text), n_removed, hash_text(cleaned))
        for doc_id, (text, (n_removed, cleaned)) in enumerate(
            zip(texts, word_dedup_results)
        )
    ]
    assert_rows(queries.suffix_dedup(spark, str(tmp_path)), expected)


def test_simhash_groups(spark, small_dir, documents):
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in brute_force.simhash_groups(documents)
    ]
    assert_rows(queries.simhash_groups(spark, small_dir), expected)


def test_language_model_scores(spark, small_dir, documents):
    held_out_ids = {
        doc_id for doc_id, _ in documents if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [text for doc_id, text in documents if doc_id not in held_out_ids]
    score_unigrams = brute_force.unigram_model(training_texts)
    ppm_model = brute_force.PartialMatcher(training_texts, 4)
    scores_df = queries.language_model_scores(spark, small_dir)
    expected = [
        (doc_id, doc_id in held_out_ids, *score_unigrams(text), ppm_model.score(text))
        for doc_id, text in documents
    ]
    assert_rows(scores_df.drop("bits_per_byte"), expected)
    assert mean(row.bits_per_byte for row in scores_df.where("held_out").collect()) < 3


def test_quality_verdicts_agree_with_labels(spark, medium_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        assert verdicts[doc_id][1:7] == brute_force.quality_counts(text)
    labels = read_stored_rows(medium_dir, "labels", "doc_id", "quality")
    threshold_results = [
        (verdicts[doc_id].kept, is_good)
        for doc_id, is_good in labels
        if not verdicts[doc_id].base_failed
    ]
    assert mean(passed for passed, is_good in threshold_results if is_good) > 0.98
    assert mean(passed for passed, is_good in threshold_results if not is_good) < 0.1


def test_source_mix_matches_domain_weights(spark, large_dir):
    domain_tokens = (
        queries.source_mix(spark, large_dir).toPandas().groupby("domain").n_tokens.sum()
    )
    assert (domain_tokens / domain_tokens.sum()).to_dict() == pytest.approx(
        queries.DOMAIN_WEIGHTS, abs=0.01
    )


def test_every_page_and_conversation_is_reported(spark, small_dir):
    assert_rows(
        queries.url_verdicts(spark, small_dir).select("page_id"),
        read_stored_rows(small_dir, "pages", "page_id"),
    )
    turn_counts = Counter(
        conv_id
        for (conv_id,) in read_stored_rows(small_dir, "conversations", "conv_id")
    )
    assert_rows(
        queries.chat_transcripts(spark, small_dir).select("conv_id", "n_turns"),
        list(turn_counts.items()),
    )


def test_pages_inherit_labels_from_matching_documents(spark, medium_dir):
    pages, docs, labels = (
        queries.read_table(spark, medium_dir, name)
        for name in ("pages", "documents", "labels")
    )
    outcomes = queries.page_outcomes(pages, docs, labels).join(pages, "url").collect()
    symbol_heavy_labels = [
        row.bad for row in outcomes if "%%%" in row.html.partition("</title>")[0]
    ]
    assert (
        len(outcomes) > pages.count() / 4
        and symbol_heavy_labels
        and all(symbol_heavy_labels)
    )
