"""Test that sketches, samples and approximate nearest neighbours stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, assert_same_table
from tests.examples import load, create_states_df, with_topics
from topicmill.analysis import neighbours
from topicmill.analysis.documents import sample_documents_by_topic
from topicmill.analysis.neighbours import similar_documents
from topicmill.analysis.sketches import frequent_words
from topicmill.plans import documents, topics
from topicmill.sources.tables import read_table


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request):
    """Use the large dataset instead of the small one, because sketches are exact on small inputs."""
    if request.param == "awkward":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(f"{request.param}_dir")


def check_frequent_words(result_pdf: pd.DataFrame, tokens_pdf: pd.DataFrame) -> None:
    exact_counts = tokens_pdf.groupby(["topic_id", "token_id"]).size()
    topic_sizes = tokens_pdf.groupby("topic_id").size().to_dict()
    estimates = {(row.topic_id, row.token_id): row.n for row in result_pdf.itertuples()}
    assert len(estimates) == len(result_pdf)
    assert all(
        row.topic_rows == topic_sizes[row.topic_id] for row in result_pdf.itertuples()
    )
    assert {
        pair for pair, n in exact_counts.items() if n >= 0.005 * topic_sizes[pair[0]]
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert (
            exact_counts[pair] >= 0.004 * topic_sizes[pair[0]]
            and abs(estimate - exact_counts[pair]) <= 0.0005 * topic_sizes[pair[0]]
        )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    position = F.col("id") % 10_000
    token_id = (
        F.when(position < 50, -1)
        .when(position < 89, -2)
        .when(position < 3000, -3)
        .otherwise(F.col("id"))
    )
    tokens_df = spark.range(500_000).select(
        F.lit(0).cast("long").alias("topic_id"), token_id.alias("token_id")
    )
    check_frequent_words(
        frequent_words(tokens_df).toPandas(), tokens_df.toArrow().to_pandas()
    )


def test_sample_depends_on_seed_but_not_on_row_order(spark, medium_dir):
    states_df = read_table(spark, medium_dir, "state_tokens")
    sample = set(sample_documents_by_topic(states_df).collect())
    assert (
        set(sample_documents_by_topic(states_df.repartition(7, "token")).collect())
        == sample
    )
    assert set(sample_documents_by_topic(states_df, seed=1).collect()) != sample


def test_recall_meets_threshold_with_large_cells(spark):
    rng = np.random.default_rng(0)
    counts = np.array(
        [
            rng.multinomial(25, distribution)
            for distribution in rng.dirichlet([0.2] * 40, 15_000)
        ]
    )
    document_ids, topic_ids = (
        np.repeat(indices, counts[counts > 0]) for indices in np.nonzero(counts)
    )
    states_df = spark.createDataFrame(
        pa.table({"document_id": document_ids, "topic_id": topic_ids})
    )
    result_pdf = (
        similar_documents(states_df, n_cells=6).toPandas().query("document_id < 1000")
    )

    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    tenth_best_similarity = np.sort(unit_vectors[:1000] @ unit_vectors.T)[:, -11]
    assert (
        len(result_pdf) == 10_000
        and (
            result_pdf.similarity
            >= tenth_best_similarity[result_pdf.document_id] - 1e-9
        ).mean()
        >= 0.94
    )


def test_neighbours_do_not_depend_on_tile_size_or_row_order(
    spark, medium_dir, many_partitions, monkeypatch
):
    states_df = read_table(spark, medium_dir, "state_tokens")
    expected = similar_documents(states_df).toArrow()
    monkeypatch.setattr(neighbours, "TILE_CELLS", 300)
    assert_same_table(
        similar_documents(states_df.repartition(5, "token")).toArrow(), expected
    )


def test_neighbours_with_identical_topic_distributions_and_one_outlier(spark):
    result_df = similar_documents(
        create_states_df(spark, with_topics(*[[0]] * 200, [1])), n_neighbours=2
    )
    expected = [
        (document, rank, neighbour, float(document < 200))
        for document in range(201)
        for rank, neighbour in enumerate(
            [other for other in range(3) if other != document][:2], start=1
        )
    ]
    assert_rows(result_df, expected)


def test_fewer_documents_than_neighbours(spark):
    assert_rows(
        similar_documents(create_states_df(spark, with_topics([0], [1]))),
        [(0, 1, 1, 0), (1, 1, 0, 0)],
    )
    assert_rows(similar_documents(create_states_df(spark, with_topics([0]))), [])
