"""Tests for reports with large numbers of topics, states and searches."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from topicmill.analysis import agreement, search
from topicmill.analysis.prevalence import topic_trends
from topicmill.models.effects import prevalence_effects
from topicmill.operators.vectors import bounded_argmax


def test_trends_and_effects_scale_to_6000_topics(spark):
    states = spark.range(6000).selectExpr(
        "0L AS state_id", "id % 2 AS document_id", "id AS topic_id"
    )
    index_exprs = [
        "id AS document_id",
        "make_date(2000 + 10 * id, 1, 1) AS spoken_on",
        "'a' AS party",
    ]
    index = spark.range(2).selectExpr(*index_exprs)
    trends = (
        topic_trends(states, index)
        .groupBy("year", F.col("topic_id") % 2, F.round("mean_weight", 12))
        .count()
    )
    share = round(1 / 3000, 12)
    assert_rows(
        trends,
        [
            (2000, 0, share, 3000),
            (2000, 1, 0, 3000),
            (2010, 0, 0, 3000),
            (2010, 1, share, 3000),
        ],
    )

    slope = F.col("coefficient") * F.when(
        F.col("term") == "decades", F.col("topic_id") % 2 * 2 - 1
    ).otherwise(1)
    effects = (
        prevalence_effects(states, index)
        .groupBy("term")
        .agg(F.count("*"), F.avg(slope))
    )
    assert_rows(
        effects,
        [
            ("intercept", 6000, 1 / 6000),
            ("decades", 6000, 1 / 9000),
            ("party:a", 6000, 0),
        ],
    )


def test_agreement_and_stability_scale_to_200_states(spark):
    """Even and odd states contain the same two topics with swapped IDs."""
    columns = [
        "id AS row_id",
        "id div 10 AS state_id",
        "0L AS document_id",
        "id % 10 AS pos",
        "id % 10 AS token_id",
    ]
    states = spark.range(2000).selectExpr(*columns, "(id + id div 10) % 2 AS topic_id")
    pairs = (
        agreement.state_agreement(states)
        .groupBy("n_positions", "same_share", F.round("nmi", 9))
        .count()
    )
    assert_rows(pairs, [(10, 1, 1, 9900), (10, 0, 1, 10_000)])
    assert_rows(
        agreement.top_word_stability(states),
        [(topic, 200, 9900 / 19_900, 0, 0) for topic in (0, 1)],
    )


def test_cross_tabulation_yields_bounded_batches():
    topics = np.random.default_rng(0).integers(0, 200, (50, 200)).tolist()
    histories = [
        [{"state_id": state, "topic_id": topic} for state, topic in enumerate(row)]
        for row in topics
    ]
    batches = list(agreement._cross_tabulate([pa.record_batch({"trail": histories})]))
    assert max(map(len, batches)) < agreement.BATCH_CELLS + 50
    assert sum(batch["n"].to_numpy().sum() for batch in batches) == 50 * 19_900


def test_topic_search_scales_to_3000_queries_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(search, "TILE_CELLS", 5000)
    rng = np.random.default_rng(0)
    documents = np.arange(6000) % 150
    topics = rng.integers(0, 5, 6000)
    words = rng.integers(0, 50, 6000)
    queries = np.argsort(rng.random((3000, 50)))[:, :3]
    states = spark.createDataFrame(
        pa.table(
            {"document_id": documents, "topic_id": topics, "token": words.astype(str)}
        )
    )
    terms = spark.createDataFrame(
        pa.table(
            {"search_id": np.arange(9000) // 3, "word": queries.ravel().astype(str)}
        )
    )

    word_topic = np.zeros((50, 5))
    document_topic = np.zeros((150, 5))
    np.add.at(word_topic, (words, topics), 1)
    np.add.at(document_topic, (documents, topics), 1 / 40)
    scores = np.log(
        (word_topic + 0.01) / (word_topic.sum(axis=0) + 0.5) @ document_topic.T
    )[queries].sum(axis=1)
    result = (
        search.topic_search(states, terms, n_documents=4)
        .toPandas()
        .sort_values(["search_id", "rank"])
    )
    np.testing.assert_allclose(
        result.score, -np.sort(-scores)[:, :4].ravel(), atol=2e-9, rtol=0
    )
    np.testing.assert_allclose(
        result.score, scores[result.search_id, result.document_id], atol=1e-11, rtol=0
    )
    assert not result.duplicated(["search_id", "document_id"]).any()


@pytest.mark.parametrize("levels", [3, 1000])
def test_bounded_argmax_with_reused_bounds_matches_full_scan(levels):
    scores = np.random.default_rng(0).integers(0, levels, (40, 50)).astype(float)
    bounds = scores.max(axis=1)
    for _ in range(40):
        row, column = bounded_argmax(scores, bounds)
        assert (row, column) == np.unravel_index(scores.argmax(), scores.shape)
        scores[row, :] = scores[:, column] = -np.inf
