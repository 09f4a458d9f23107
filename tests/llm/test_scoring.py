"""Test language model scores against a dictionary-based trie reference implementation."""

import math

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.llm.brute_force import PartialMatcher, unigram_model
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    generate_duplicate_rows,
    with_conflicting_columns,
)
from topicmill.llm import scoring
from topicmill.llm.ppm import context_counts, ppm_scores
from topicmill.llm.rows import join_row_results
from topicmill.llm.unigram import unigram_scores
from topicmill.operators.bounds import BROADCAST_SETTING

ROWS = [
    *generate_duplicate_rows(),
    (1001, "Zq\x00 unseen ÿ BYTES"),
    (1003, generate_text(11, 40)),
    (1003, generate_text(11, 40)),
    (1005, "k"),
]
TRAINING_TEXTS = [
    text for doc_id, text in ROWS if doc_id is not None and doc_id % 2 == 0
]


@pytest.mark.parametrize(("order", "budget"), [(4, 2**26), (2, 8000), (0, 0)])
def test_ppm_scores_match_reference_for_any_broadcast_budget(
    spark, configure, order, budget
):
    configure(BROADCAST_SETTING, budget)
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    model = PartialMatcher(TRAINING_TEXTS, order)
    scored_df = join_row_results(
        docs_df, ppm_scores(docs_df, F.col("doc_id") % 2 == 0, order)
    )
    assert_rows(
        scored_df.select("doc_id", "score"),
        [(doc_id, model.score(text)) for doc_id, text in ROWS],
    )


@pytest.mark.parametrize("budget", [2**26, 8000])
def test_unigram_scores_match_reference(
    spark, configure, many_partitions, monkeypatch, budget
):
    configure(BROADCAST_SETTING, budget)
    monkeypatch.setattr(scoring, "TALLY_ROWS", 300)
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    model = unigram_model(TRAINING_TEXTS)
    scored_df = join_row_results(
        docs_df, unigram_scores(docs_df, F.col("doc_id") % 2 == 0)
    )
    columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    assert_rows(
        scored_df.select(columns), [(doc_id, *model(text)) for doc_id, text in ROWS]
    )


@pytest.mark.parametrize("context", [b"kalo", b"zzlo", b"zzzz", b"\xff" * 4])
def test_ppm_probabilities_sum_to_one_with_exclusion(context):
    model = PartialMatcher([generate_text(0, 300)], 4)
    assert sum(
        model.probability(context + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)


def test_pretrained_model_scores_another_corpus(spark):
    pretrained_counts = context_counts(
        create_documents_df(spark, [(1, generate_text(0, 300))]), order=6
    )
    scores_df = ppm_scores(
        create_documents_df(spark, [(1, generate_text(1, 50))]),
        F.lit(False),
        6,
        pretrained_counts,
    )
    assert_rows(
        scores_df.select("score"),
        [(PartialMatcher([generate_text(0, 300)], 6).score(generate_text(1, 50)),)],
    )


def test_handles_empty_training_set_and_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, "abc")])
    assert_rows(
        ppm_scores(docs_df, F.lit(False), 1).select("score", "bits_per_byte"),
        [(-4 * math.log10(256), 8.0)],
    )
    assert_rows(
        unigram_scores(docs_df, F.lit(False)).select("n_known", "base_score"),
        [(0, 0.0)],
    )
    assert (
        ppm_scores(docs_df.limit(0), F.lit(True), 1).isEmpty()
        and unigram_scores(docs_df.limit(0), F.lit(True)).isEmpty()
    )
