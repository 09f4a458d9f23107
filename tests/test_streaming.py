"""Tests that streaming results match batch results with out-of-order rows, multiple micro-batches and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.comparing import assert_rows
from tests.examples import STATE_A, STATE_B, with_read_counter, create_states_df
from tests.stopping import stopped_at_step
from topicmill.operators.bounds import create_local_dataframe
from topicmill.plans import statement
from topicmill.sources.tables import SCHEMAS, read_table, stream_table
from topicmill.streaming.states import StreamingAssignmentChanges, StreamingTopWords


def test_assignment_changes_scan_batch_once_and_cache_only_reused_data(
    spark, tmp_path, monkeypatch
):
    batch, rows_read = with_read_counter(create_states_df(spark, STATE_A, STATE_B))
    persist = type(batch).persist
    persisted_columns = []
    monkeypatch.setattr(
        type(batch),
        "persist",
        lambda df: persisted_columns.append(df.columns) or persist(df),
    )
    job = StreamingAssignmentChanges(spark, str(tmp_path))

    job.apply(batch, 0)
    assert len(persisted_columns) == 1
    job.apply(batch, 1)
    assert not any("old" in columns for columns in persisted_columns)
    assert rows_read.value == 2 * len(STATE_A + STATE_B)


@pytest.mark.parametrize("step", [1, 2])
def test_assignment_changes_handle_edge_case_rows_after_first_batch_failure(
    spark, tmp_path, step
):
    def create_batch(*assignments):
        rows = [
            (*ids, None, pos, None, None, topic_id)
            for *ids, pos, topic_id in assignments
        ]
        return create_local_dataframe(spark, rows, SCHEMAS["state_tokens"])

    # (row_id, state_id, document_id, pos, topic_id)
    incomplete = [(1, 0, None, 0, 5), (2, 0, 3, None, 5), (3, 0, 1, 0, None)]
    first_batch = create_batch(
        *incomplete,
        (5, 0, 1, 0, 7),
        (5, 0, 1, 0, 7),
        (6, 0, 1, 0, 8),
        (9, 2, 1, 0, 8),
        (7, 0, 2, 0, 1),
    )
    job = StreamingAssignmentChanges(spark, str(tmp_path))
    with stopped_at_step(step):
        job.apply(first_batch, 0)
    job.apply(first_batch, 0)
    assert_rows(job.read(), [(1, 1, 1, 1, 1.0), (2, 1, 0, 0, None)])

    job.apply(create_batch(), 1)
    # A row with a lower row_id overrides the topic in state 2, and state 1 arrives late.
    job.apply(create_batch((8, 2, 1, 0, 7), (10, 1, 1, 0, 7), (11, 1, 2, 1, 1)), 2)
    assert_rows(job.read(), [(1, 1, 2, 0, 0.0), (2, 2, 0, 0, None)])


def test_word_reenters_top_words_with_cumulative_count(spark, tmp_path):
    input_dir = tmp_path / "state_tokens.parquet"
    input_dir.mkdir()
    job = StreamingTopWords(spark, str(tmp_path / "job"), n_words=1)
    query = job.start(
        stream_table(spark, str(tmp_path), "state_tokens"), interval="50 milliseconds"
    )
    try:
        snapshots = []
        for batch_id, token_ids in enumerate([[None], [1, 1], [2, 2, 2], [1, 1]]):
            rows = [(0, 0, 0, None, 0, token_id, None, 7) for token_id in token_ids]
            pq.write_table(
                awkward.to_arrow_table("state_tokens", rows), tmp_path / "draft"
            )
            (tmp_path / "draft").rename(input_dir / f"delivery-{batch_id}.parquet")
            query.processAllAvailable()
            snapshots.append(
                [(row.token_id, row.n, row.weight) for row in job.read().collect()]
            )
    finally:
        query.stop()
    assert snapshots == [[], [(1, 2, 2 / 3)], [(2, 3, 3 / 6)], [(1, 4, 4 / 8)]]
