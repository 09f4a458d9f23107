"""Tests that the sampler recovers synthetic topics and that the training jobs built on it behave correctly."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_same_table
from tests.examples import load, create_states_df
from tests.stopping import stopped_at_step
from topicmill.analysis.convergence import log_likelihood
from topicmill.models.continuation import ResumableChainTrainer
from topicmill.operators.bounds import create_local_dataframe
from topicmill.operators.skew import TASK_ROWS_SETTING
from topicmill.sources.tables import read_table, read_tables
from topicmill.storage import scratch


def generate_synthetic_state(n_documents, seed, long_document_length=0):
    """Generate a state with four topics of twenty words each, where every document has one dominant topic."""
    rng = random.Random(seed)
    state = []
    for document_id, length in enumerate([40] * n_documents + [long_document_length]):
        for pos in range(length):
            topic_id = document_id % 4 if rng.random() < 0.9 else rng.randrange(4)
            token_id = 20 * topic_id + rng.randrange(20)
            state.append((document_id, pos, token_id, f"word{token_id}", topic_id))
    return state


def capture_partition_sizes(monkeypatch, target):
    """Patch the storage function ``target`` and return a list that records each input's row counts per partition."""
    partition_sizes = []
    original_func = getattr(scratch, target.rpartition(".")[2])

    def record_sizes(df, *args):
        partition_sizes.append(df.rdd.glom().map(len).collect())
        return original_func(df, *args)

    monkeypatch.setattr(target, record_sizes)
    return partition_sizes


def test_resumed_training_matches_uninterrupted_training(spark, small_dir, tmp_path):
    states, sampler_states = read_tables(
        spark, small_dir, "state_tokens", "sampler_states"
    )
    baseline, interrupted = (
        ResumableChainTrainer(spark, str(tmp_path / name))
        for name in ("steady", "stopped")
    )
    baseline.train(states, sampler_states)
    with stopped_at_step(4):
        interrupted.train(states, sampler_states)
    assert (
        interrupted.sampler_states().count()
        == interrupted.states().select("state_id").distinct().count()
        == 2
    )
    interrupted.train(states, sampler_states)
    assert_same_table(
        interrupted.sampler_states().toArrow(), baseline.sampler_states().toArrow()
    )
    assert_same_table(interrupted.states().toArrow(), baseline.states().toArrow())
    row_ids = (
        baseline.states().orderBy("state_id", "document_id", "pos").toPandas().row_id
    )
    assert list(row_ids) == list(range(len(row_ids)))

    before = log_likelihood(states, sampler_states.where("NOT burn_in")).toPandas()
    after = log_likelihood(baseline.states(), baseline.sampler_states()).toPandas()
    assert (
        after.state_id.min() > before.state_id.max()
        and after.per_token.min() > before.per_token.min()
    )


def test_row_numbering_bounds_partition_size_and_scoring_avoids_expand(
    spark, configure, monkeypatch, tmp_path
):
    configure("spark.sql.shuffle.partitions", 1)
    configure(TASK_ROWS_SETTING, 500)
    partition_sizes = capture_partition_sizes(
        monkeypatch, "topicmill.operators.numbering.materialize"
    )
    trainer = ResumableChainTrainer(spark, str(tmp_path))
    sampler_states = create_local_dataframe(
        spark, [(0, "a", 10, False, 4, 0.1, 0.05)], trainer.listing.schema
    )
    trainer.train(
        create_states_df(spark, generate_synthetic_state(50, seed=0)),
        sampler_states,
        n_states=1,
    )
    assert sum(partition_sizes[0]) == 2000 and max(partition_sizes[0]) < 1000
    scores = log_likelihood(trainer.states(), trainer.sampler_states())
    assert "Expand" not in scores._jdf.queryExecution().optimizedPlan().toString()
