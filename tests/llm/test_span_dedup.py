"""Test byte-level and phrase-level deduplication against brute-force implementations."""

import os
import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_same_rows,
    create_documents_df,
    generate_text,
    generate_duplicate_rows,
    with_conflicting_columns,
)
from topicmill.llm.phrase_dedup import remove_repeated_phrases
from topicmill.llm.pieces import SearchConfig, Windows, find_duplicate_windows
from topicmill.llm.suffix_dedup import remove_repeated_bytes
from topicmill.llm.suffix_sort import SuffixSorter


def spans(positions):
    return [
        Row(start=start, stop=stop)
        for start, stop in brute_force.find_consecutive_spans(positions)
    ]


def assert_bytes_removed(spark, rows, min_bytes, keep_first=False, **options):
    ids = [row[0] for row in rows]
    texts = [brute_force.encode_text(row[1]) for row in rows]
    removed_positions = (
        brute_force.later_places(ids, texts, min_bytes)
        if keep_first
        else brute_force.repeated_places(texts, min_bytes)
    )
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows), min_bytes, keep_first, **options
    )
    expected = [
        (doc_id, spans(positions), bytes(brute_force.remove_positions(text, positions)))
        for doc_id, text, positions in zip(ids, texts, removed_positions)
    ]
    assert_same_rows(
        result_df.select("doc_id", "removed_spans", "kept_bytes"), expected
    )


def assert_phrases_removed(spark, rows, min_words, **options):
    ids = [row[0] for row in rows]
    texts = [brute_force.encode_text(row[1]).split() for row in rows]
    removed_positions = brute_force.later_places(ids, texts, min_words)
    result_rows = remove_repeated_phrases(
        create_documents_df(spark, rows), min_words, **options
    ).collect()
    actual = [
        (row.doc_id, row.removed_spans, brute_force.encode_text(row.text).split())
        for row in result_rows
    ]
    expected = [
        (doc_id, spans(positions), brute_force.remove_positions(text, positions))
        for doc_id, text, positions in zip(ids, texts, removed_positions)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def assert_passages_removed(
    spark, rows, min_bytes, min_words, keep_first=False, **options
):
    ids = [row[0] for row in rows]
    texts = [brute_force.encode_text(row[1]) for row in rows]
    find_duplicate_positions = (
        partial(brute_force.later_places, ids)
        if keep_first
        else brute_force.repeated_places
    )
    passages = map(
        brute_force.word_bytes,
        texts,
        find_duplicate_positions([text.split() for text in texts], min_words),
    )
    expected = []
    for (doc_id, original), text, byte_positions, passage_positions in zip(
        rows, texts, find_duplicate_positions(texts, min_bytes), passages
    ):
        cleaned = original and brute_force.remove_bytes_and_decode(
            text, byte_positions | passage_positions
        )
        expected.append(
            (
                doc_id,
                spans(byte_positions),
                bytes(brute_force.remove_positions(text, byte_positions)),
                spans(passage_positions),
                cleaned,
            )
        )
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows),
        min_bytes,
        keep_first,
        min_words=min_words,
        **options,
    )
    assert_same_rows(
        result_df.select(
            "doc_id", "removed_spans", "kept_bytes", "passage_spans", "text"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "options", [{}, {"bucket_pieces": 3}, {"keep_first": True, "bucket_pieces": 10}]
)
def test_removes_repeated_bytes(spark, many_partitions, options):
    assert_bytes_removed(spark, generate_duplicate_rows(), 400, **options)


@pytest.mark.parametrize("options", [{}, {"keep_first": True, "bucket_pieces": 10}])
def test_removes_repeated_bytes_and_passages(
    spark, many_partitions, no_broadcasts, options
):
    assert_passages_removed(spark, generate_duplicate_rows(), 400, 50, **options)


@pytest.mark.parametrize("n_texts, min_words", [(0, 10), (60, 1), (60, 10)])
def test_removes_overlapping_passage_and_byte_spans_in_random_text(
    spark, n_texts, min_words
):
    rng = random.Random(min_words)
    words = [
        rng.choices(["é ", "éè ", "é\t\n"], [9, 9, 1], k=rng.randrange(60))
        for _ in range(n_texts)
    ]
    assert_passages_removed(spark, list(enumerate(map("".join, words))), 40, min_words)


@pytest.mark.parametrize("options", [{}, {"bucket_pieces": 2}])
def test_removes_repeated_phrases(spark, many_partitions, no_broadcasts, options):
    assert_phrases_removed(spark, generate_duplicate_rows(), 20, **options)


@pytest.mark.parametrize("length", [1, 16])
def test_deduplicates_random_text_over_binary_alphabet(spark, length):
    rng = random.Random(length)
    symbols = [rng.choices("ab", k=rng.randrange(120)) for _ in range(60)]
    assert_bytes_removed(
        spark, list(enumerate(map("".join, symbols))), length, bucket_pieces=20
    )
    assert_phrases_removed(spark, list(enumerate(map(" ".join, symbols))), length)


def test_deduplicates_very_long_periodic_texts(spark):
    rows = [
        (1, "x" * 2_000_000),
        (2, f"<{'word ' * 300_000}>"),
        (3, "one two three " * 50_000),
    ]
    span_bounds = F.col("removed_spans.start"), F.col("removed_spans.stop")
    byte_dedup_df = remove_repeated_bytes(create_documents_df(spark, rows)).select(
        "text", *span_bounds
    )
    assert_same_rows(
        byte_dedup_df,
        [("", [0], [2_000_000]), ("<>", [1], [1_500_001]), ("", [0], [700_000])],
    )
    phrase_dedup_df = (
        remove_repeated_phrases(create_documents_df(spark, rows))
        .filter("doc_id > 1")
        .select("text", *span_bounds)
    )
    assert_same_rows(
        phrase_dedup_df,
        [("<word word >", [2], [300_000]), ("one two three ", [3], [150_000])],
    )


def test_match_must_reach_min_length_within_one_document(spark):
    text = generate_text(0, 200).encode("ascii", "ignore").decode()
    rows = [
        (1, text[:399]),
        (2, text[:399]),
        (3, text[399:]),
        (4, f"<{text[400:800]}>"),
    ]
    result_df = remove_repeated_bytes(create_documents_df(spark, rows)).select(
        "doc_id", "removed_spans"
    )
    assert_same_rows(
        result_df,
        [(1, []), (2, []), (3, spans(range(1, 401))), (4, spans(range(1, 401)))],
    )


def test_drops_partial_utf8_characters_and_preserves_other_columns(spark):
    rows = [(1, "oné0123456789ène"), (2, "twĩ0123456789éo"), (3, None)]
    result_df = remove_repeated_bytes(
        with_conflicting_columns(create_documents_df(spark, rows)), 10
    )
    expected = [
        (1, "onne", b"on\xc3\xa8ne"),
        (2, "two", b"tw\xc4\xa9o"),
        (3, None, b""),
    ]
    assert_same_rows(result_df.select("doc_id", "text", "kept_bytes"), expected)
    assert_same_rows(
        result_df.select("row", "spans", "`a.b`").distinct(), [("mine",) * 3]
    )
    assert len(result_df.columns) == 5 + len(CONFLICTING_COLUMNS) + 1


def test_preserves_whitespace_of_remaining_words(spark):
    rows = [(1, " a b c"), (2, "x\n\ny a\tb c z\tw"), (3, None)]
    result_df = remove_repeated_phrases(
        with_conflicting_columns(create_documents_df(spark, rows)), 3
    ).select("doc_id", "text", "row_id")
    assert_same_rows(
        result_df,
        [(1, " a b c", "mine"), (2, "x\n\ny z\tw", "mine"), (3, None, "mine")],
    )


def test_bucket_size_is_bounded_when_all_documents_share_a_passage(spark):
    def check_bucket_sizes(pieces):
        assert np.unique(pieces["bucket"].to_numpy(), return_counts=True)[1].max() <= 20
        return np.empty((3, 0), np.int64)

    docs_df = create_documents_df(
        spark,
        [
            (
                i,
                f"{generate_text(i, 30)} {generate_text(-1, 30)} {generate_text(1000 + i, 30)}",
            )
            for i in range(2, 300)
        ],
    )
    assert (
        find_duplicate_windows(
            docs_df, SearchConfig(Windows(20, 8, True), check_bucket_sizes, 64, 20)
        ).count()
        == 0
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_phrases])
def test_empty_input_returns_no_rows(spark, remove):
    assert_same_rows(
        remove(create_documents_df(spark, [])).select("text", "removed_spans"), []
    )


@pytest.mark.parametrize("modulus", [2**31 - 1, 4093])
def test_suffixes_are_sorted_even_if_hashes_collide(modulus):
    rng = np.random.default_rng(0)
    sorter = SuffixSorter(modulus)
    for _ in range(20):
        data = rng.integers(0, 3, 400).astype(np.uint8)
        starts, lengths, sizes = (
            rng.integers(0, 300, 60),
            rng.integers(0, 100, 60),
            np.array([1, 37, 2, 20]),
        )
        order, lcp_lengths = sorter.sort(data, starts, lengths, sizes)

        suffixes = [
            data[start : start + length].tobytes()
            for start, length in zip(starts, lengths)
        ]
        groups = [
            sorted(suffixes[stop - size : stop])
            for size, stop in zip(sizes, sizes.cumsum())
        ]
        assert [suffixes[index] for index in order] == [
            suffix for group in groups for suffix in group
        ]
        expected_lcp_lengths = (
            [-1, *(len(os.path.commonprefix(pair)) for pair in zip(group, group[1:]))]
            for group in groups
        )
        assert list(lcp_lengths) == [
            length for group in expected_lcp_lengths for length in group
        ]
    assert (sorter.collisions > 0) == (modulus == 4093)
