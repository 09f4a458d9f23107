"""Tests that jobs updating stored tables can be safely rerun after an interruption."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.examples import STATE_A, STATE_B, create_states_df
from tests.stopping import stopped_at_step
from topicmill.analysis.agreement import consensus_state
from topicmill.jobs.cleaning import clean_states
from topicmill.jobs.incremental import IncrementalBundle
from topicmill.jobs.publishing import PublishedDictionary, PublishedWeights
from topicmill.jobs.withdrawal import RevisableStore
from topicmill.operators.bounds import create_local_dataframe
from topicmill.operators.vocabulary import dictionary
from topicmill.operators.weights import DOCUMENT_TOPIC, averaged_weights
from topicmill.sources.tables import SCHEMAS


def test_incremental_bundle_adds_each_state_exactly_once(spark, tmp_path):
    a, b, empty = (create_states_df(spark, state) for state in (STATE_A, STATE_B, []))
    assert IncrementalBundle(spark, str(tmp_path)).add(20, b)
    with stopped_at_step():
        IncrementalBundle(spark, str(tmp_path)).add(10, a)

    store = IncrementalBundle(spark, str(tmp_path))
    assert store.state_ids() == [20]
    assert_rows(
        store.matrix("document_topic"), [(0, 0, 0.5, 1), (0, 1, 0.5, 1), (2, 2, 1, 1)]
    )
    assert [
        store.add(10, a),
        store.add(20, a),
        store.add(30, empty),
        store.add(30, a),
    ] == [True, False, True, False]
    assert store.state_ids() == [20, 10, 30]
    assert_rows(
        store.matrix("document_topic"),
        [
            (0, 0, 5 / 8, 4 / 3),
            (0, 1, 3 / 8, 2 / 3),
            (1, 1, 1, 2 / 3),
            (2, 2, 1, 1 / 3),
        ],
    )


def test_dictionary_merge_is_insert_only_and_idempotent(spark, tmp_path):
    published = create_local_dataframe(
        spark, [(0, None, 5), (9, "unused", 0)], SCHEMAS["saved_dictionary"]
    )
    store = PublishedDictionary(spark, str(tmp_path))
    store.start_from(published)
    with stopped_at_step():
        store.merge(create_states_df(spark, STATE_B))
    for states in ((STATE_A, STATE_B), (STATE_B, STATE_A)):
        store.start_from(published)
        store.merge(create_states_df(spark, *states))
    assert_rows(
        store.read(),
        [
            (0, None, 5, None),
            (9, "unused", 0, None),
            (1, "loan", 0, 0),
            (2, "river", 0, 0),
            (3, "tax", 0, 1),
        ],
    )


def test_refresh_upserts_weights_by_document(spark, tmp_path):
    exports = create_local_dataframe(
        spark,
        [(1, 0, 7, 0.9), (1, 5, 1, 0.8), (2, 5, 2, 0.4)],
        SCHEMAS["saved_document_weights"],
    )
    store = PublishedWeights(spark, str(tmp_path))
    store.start_from(exports)
    with stopped_at_step():
        store.refresh(create_states_df(spark, STATE_A))
    previous_snapshot = store.read()

    store.refresh(create_states_df(spark, STATE_A))
    expected = [
        (0, 0, 0.75, "replaced"),
        (0, 1, 0.25, "replaced"),
        (1, 1, 1, "inserted"),
        (5, 2, 0.4, "kept"),
    ]
    assert_rows(store.read(), expected)
    assert_rows(previous_snapshot, [(0, 7, 0.9, "kept"), (5, 2, 0.4, "kept")])

    store.start_from(exports)
    store.refresh(create_states_df(spark, STATE_A))
    assert_rows(store.read().drop("outcome"), [row[:3] for row in expected])


def test_consensus_state_is_valid_input_to_state_operators(spark):
    metadata = create_local_dataframe(
        spark, [(0, False), (1, False), (2, False)], "state_id long, burn_in boolean"
    )
    consensus = consensus_state(
        create_states_df(spark, STATE_A, STATE_B, STATE_B), metadata
    )
    assert_rows(
        averaged_weights(consensus, *DOCUMENT_TOPIC),
        [(0, 0, 0.5), (0, 1, 0.5), (1, 1, 1), (2, 2, 1)],
    )
    assert_rows(
        dictionary(consensus),
        [(0, "bank", 0), (1, "loan", 0), (2, "river", 0), (3, "tax", 0)],
    )


@pytest.mark.parametrize("stop", [2, 4])
def test_withdrawal_is_atomic_and_idempotent(spark, tmp_path, stop):
    def create_index_df(*document_ids):
        return create_local_dataframe(spark, zip(document_ids), "document_id long")

    states = create_states_df(
        spark, STATE_A, [*STATE_B, (None, 0, 0, "bank", 0)]
    ).withColumn("source_name", F.lit("NA"))
    RevisableStore(spark, str(tmp_path)).start_from(
        states, spark.range(4).toDF("state_id")
    )
    with stopped_at_step(stop):
        RevisableStore(spark, str(tmp_path)).withdraw(create_index_df(0, 1))
    store = RevisableStore(spark, str(tmp_path))
    assert store.states().count() == 10 and store.withdrawn_documents().isEmpty()

    for _ in range(2):
        store.withdraw(create_index_df(1))
    assert_rows(store.withdrawn_documents(), [(2, 1, 1), (0, 6, 2)])
    assert_rows(
        store.states().select("state_id", "document_id"), [(0, 1), (0, 1), (1, None)]
    )
    remaining = [(0, 0, 2, 1, 0.25), (1, 0, 1, 0.5, 0.25), (1, 1, 0, 0.5, 0.25)]
    assert_rows(
        store.report(),
        remaining
        + [(*pair, 1, None, None) for pair in [(0, 1), (0, 2), (1, 2), (2, 3)]],
    )
    assert store.topic_words().count() == len(remaining)
