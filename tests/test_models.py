"""Tests for inference, priors and topic mixture models against directly computed reference values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.examples import load, create_states_df, with_topics
from topicmill.functions.numeric import log_gamma
from topicmill.models.classification import SubjectModel, classify_documents
from topicmill.models.clustering import cluster_documents
from topicmill.models.projection import document_map
from topicmill.operators.bounds import create_local_dataframe
from topicmill.operators.vectors import as_vectors
from topicmill.operators.weights import document_mixes
from topicmill.sources.tables import read_table


def load_model_rows(data_dir):
    return load(data_dir, "state_tokens", "topic_id", "token").query("token != ''")


def word_probabilities(rows, vocabulary):
    counts = pd.crosstab(rows.token, rows.topic_id.astype(object)).reindex(
        sorted(vocabulary), fill_value=0
    )
    return (counts + 0.01) / (counts.sum() + 0.01 * len(vocabulary))


def load_known_words(data_dir, vocabulary):
    docs = load(data_dir, "incoming_documents", "words").drop_duplicates("document_id")
    return {
        int(row.document_id): [word for word in row.words if word in vocabulary]
        for row in docs.itertuples()
    }


def fit_topic_weights(probabilities, iterations):
    weights = np.full(probabilities.shape[1], 1 / probabilities.shape[1])
    for _ in range(iterations):
        joint = probabilities * weights
        weights = ((joint / joint.sum(axis=1, keepdims=True)).sum(axis=0) + 0.1) / (
            len(joint) + 0.1 * len(weights)
        )
    return weights


def test_log_gamma(spark):
    values = [1e-9, 0.01, 0.5, 3.0, 9.999, 10.0, 10.5, 1e4, 1e15]
    df = create_local_dataframe(spark, [(value,) for value in values], "x double")
    assert_rows(
        df.select("x", log_gamma(F.col("x"))),
        [(value, math.lgamma(value)) for value in values],
    )


def test_document_map_returns_zero_for_zero_variance_axes(spark):
    assert_rows(
        document_map(create_states_df(spark, with_topics([0], [1]))),
        [(0, 0.5**0.5, 0), (1, -(0.5**0.5), 0)],
    )
    identical_docs = create_states_df(spark, with_topics(*[[0, 1, 1]] * 7))
    assert_rows(
        document_map(identical_docs), [(document, 0, 0) for document in range(7)]
    )


@pytest.mark.parametrize(
    ("n_copies", "n_others", "n_clusters"),
    [(0, 0, 0), (1, 0, 1), (9, 2, 3), (3000, 11, 12)],
)
def test_cluster_count_matches_distinct_mixture_count(
    spark, tmp_path, n_copies, n_others, n_clusters
):
    mixtures = [[0, 0, 1]] * n_copies + [
        [0] * (30 + i) + [1] * 14 for i in range(n_others)
    ]
    result = cluster_documents(
        create_states_df(spark, with_topics(*mixtures)), tmp_path
    ).toPandas()
    assert len(result) == len(mixtures) and set(result.cluster_id) == set(
        range(n_clusters)
    )
    assert (result.distance < 1e-12).all()


def create_subjects_df(spark, *labels):
    return create_local_dataframe(
        spark, enumerate(labels), "document_id long, subject string"
    )


def test_saved_classifier_predicts_labels_for_new_documents(spark, tmp_path):
    states = create_states_df(spark, with_topics([0], [0], [0, 0, 1], [1], [1, 1, 0]))
    classify_documents(
        states,
        create_subjects_df(spark, "held out", "tax", "tax", "Tax", "Tax"),
        tmp_path,
    )
    model = SubjectModel.load(spark, tmp_path)
    assert model.labels == ["Tax", "tax"]
    new_vectors = as_vectors(
        document_mixes(create_states_df(spark, with_topics([1, 99], [0, -5]))),
        "document_id",
    )
    assert_rows(model.predict(new_vectors).drop("confidence"), [(0, "Tax"), (1, "tax")])


def test_classifier_handles_one_or_no_training_labels(spark, tmp_path):
    states = create_states_df(spark, with_topics([0], [1]))
    one_label = classify_documents(
        states, create_subjects_df(spark, "a", "b"), tmp_path
    )
    assert_rows(one_label, [(0, "test", "b", 1), (1, "train", "b", 1)])
    no_label = classify_documents(states, create_subjects_df(spark, "a"), tmp_path)
    assert_rows(no_label, [(0, "test", None, None), (1, "unlabelled", None, None)])
