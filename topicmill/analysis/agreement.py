"""Agreement metrics between states, based on per-token topic assignments and top words."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.numeric import snap_to_zero, jaccard
from topicmill.functions.predicates import all_not_null
from topicmill.operators.positions import POSITION, assignments, state_positions
from topicmill.operators.ranking import most_frequent_words
from topicmill.operators.selection import filter_listed_states, filter_post_burn_in
from topicmill.operators.weights import TOPIC_TOKEN, pair_counts
from topicmill.storage.scratch import materialize

BATCH_CELLS = 2**16
"""Number of buffered contingency table cells at which a task emits a record batch."""

_STATE_PAIR = ["state_a", "state_b"]


def topic_transitions(states: DataFrame, sampler_states: DataFrame) -> DataFrame:
    """Count per-position topic transitions between consecutive listed states of each chain."""
    chain_window = Window.partitionBy("chain_name").orderBy("iteration", "state_id")
    successors = sampler_states.select(
        "state_id", F.lead("state_id").over(chain_window)
    )
    state_pairs = successors.toDF("from_state", "to_state").filter(
        all_not_null("to_state")
    )
    # Key each row by its state's incoming and outgoing transitions, so one shuffle both deduplicates and pairs rows.
    endpoints = state_pairs.withColumn(
        "state_id", F.explode(F.array("from_state", "to_state"))
    )
    tokens = filter_listed_states(
        states.filter(all_not_null(*POSITION, "topic_id")),
        endpoints,
        "from_state",
        "to_state",
    )

    def get_first_topic(state_col: str) -> Column:
        return F.min_by(
            "topic_id", F.when(F.col("state_id") == F.col(state_col), F.col("row_id"))
        )

    transitions = (
        tokens.groupBy("from_state", "to_state", *POSITION)
        .agg(
            get_first_topic("from_state").alias("from_topic"),
            get_first_topic("to_state").alias("to_topic"),
        )
        .filter(all_not_null("from_topic", "to_topic"))
    )
    by_transition = transitions.groupBy(
        "from_state", "to_state", "from_topic", "to_topic"
    )
    outgoing_total = F.sum("n").over(Window.partitionBy("from_state", "from_topic"))
    return by_transition.agg(F.count("*").alias("n")).withColumn(
        "share", F.col("n") / outgoing_total
    )


def state_agreement(states: DataFrame) -> DataFrame:
    """Compute the fraction of matching topics and ``nmi`` for each pair of states, over their shared positions.

    ``nmi`` is the normalized mutual information, which is invariant to topic relabeling.
    """
    assignment_list = F.collect_list(F.struct("state_id", "topic_id")).alias("trail")
    position_assignments = (
        assignments(states)
        .repartition(*POSITION)
        .groupBy(*POSITION)
        .agg(assignment_list)
        .select("trail")
    )
    partial_counts = position_assignments.mapInArrow(
        _cross_tabulate,
        "state_a long, state_b long, topic_a long, topic_b long, n long",
    )
    counts = (
        partial_counts.groupBy(*_STATE_PAIR, "topic_a", "topic_b")
        .agg(F.sum("n").alias("n"))
        .repartition(*_STATE_PAIR)
    )

    def sum_by(*topic_cols: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*_STATE_PAIR, *topic_cols))

    probabilities = counts.withColumns(
        {
            "p": F.col("n") / sum_by(),
            "p_a": sum_by("topic_a") / sum_by(),
            "p_b": sum_by("topic_b") / sum_by(),
        }
    )
    p_joint = F.col("p")
    p_independent = F.col("p_a") * F.col("p_b")
    mutual_info = F.sum(p_joint * F.log(p_joint / p_independent))
    entropy_sum = -F.sum(p_joint * F.log(p_independent))
    return probabilities.groupBy(_STATE_PAIR).agg(
        F.sum("n").alias("n_positions"),
        (
            F.sum(F.col("n") * (F.col("topic_a") == F.col("topic_b")).cast("int"))
            / F.sum("n")
        ).alias("same_share"),
        F.when(entropy_sum > 0, snap_to_zero(2 * mutual_info / entropy_sum)).alias(
            "nmi"
        ),
    )


def consensus_state(
    states: DataFrame, sampler_states: DataFrame, state_id: int = 0
) -> DataFrame:
    """Combine the post-burn-in states by majority vote at each position, breaking ties by lowest ``topic_id``.

    The token and ``row_id`` come from the voting row with the lowest ``state_id``. ``n_votes`` counts the votes for
    the selected topic, and ``n_states`` counts all votes at that position.
    """
    passthrough_cols = [
        name
        for name in ("row_id", "source_name", "token_id", "token")
        if name in states.columns
    ]
    post_burn_in = filter_listed_states(
        states.filter(all_not_null("topic_id")), filter_post_burn_in(sampler_states)
    )
    votes = state_positions(post_burn_in, "topic_id", *passthrough_cols).repartition(
        *POSITION
    )
    vote_counts = votes.groupBy(*POSITION, "topic_id").agg(
        F.count("*").alias("votes"),
        F.min(F.struct("state_id", *passthrough_cols)).alias("first"),
    )
    consensus = vote_counts.groupBy(*POSITION).agg(
        F.min("first").alias("first"),
        F.min_by("topic_id", F.struct(-F.col("votes"), "topic_id")).alias("topic_id"),
        F.max("votes").alias("n_votes"),
        F.sum("votes").alias("n_states"),
    )
    state_id_col = F.lit(state_id).cast("long").alias("state_id")
    return consensus.select(
        state_id_col,
        *POSITION,
        *(f"first.{name}" for name in passthrough_cols),
        "topic_id",
        "n_votes",
        "n_states",
    )


def top_word_stability(states: DataFrame, n_words: int = 20) -> DataFrame:
    """Compute the Jaccard similarity of each topic's top words between states, and count those common to all."""
    top_words = materialize(
        most_frequent_words(
            pair_counts(states, *TOPIC_TOKEN), n_words, ["topic_id", "state_id"]
        )
    )
    word_sets = top_words.groupBy("topic_id", "state_id").agg(
        F.collect_list("token_id").alias("words")
    )
    state_pairs = word_sets.join(
        word_sets.toDF("topic_id", "other_state", "other_words"), "topic_id"
    ).filter("state_id < other_state")
    overlaps = state_pairs.withColumn(
        "overlap", jaccard(F.col("words"), F.col("other_words"))
    ).groupBy("topic_id")
    overlap_stats = overlaps.agg(
        F.avg("overlap").alias("mean_overlap"), F.min("overlap").alias("min_overlap")
    )

    word_counts = top_words.groupBy(*TOPIC_TOKEN).agg(
        F.count("*").alias("n"), F.count_if(F.col("rank") == 1).alias("leads")
    )
    word_counts = word_counts.withColumn(
        "n_states", F.sum("leads").over(Window.partitionBy("topic_id"))
    )
    core_counts = word_counts.groupBy("topic_id", "n_states").agg(
        F.count_if(F.col("n") == F.col("n_states")).alias("n_core")
    )
    stability = core_counts.join(overlap_stats, "topic_id", "left")
    return stability.select(
        "topic_id", "n_states", "mean_overlap", "min_overlap", "n_core"
    )


def _cross_tabulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch into one topic contingency table per state pair, so only counts are shuffled."""
    column_names = [*_STATE_PAIR, "topic_a", "topic_b", "n"]
    buffer, n_cells = [], 0
    for table in _iter_contingency_tables(batches):
        buffer.append(table)
        n_cells += table.shape[1]
        if n_cells >= BATCH_CELLS:
            yield pa.record_batch(list(np.hstack(buffer)), column_names)
            buffer, n_cells = [], 0
    if buffer:
        yield pa.record_batch(list(np.hstack(buffer)), column_names)


def _iter_contingency_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        assignment_lists = batch.column("trail")
        flat_assignments = assignment_lists.flatten()
        state_ids, state_indices = np.unique(
            flat_assignments.field("state_id").to_numpy(), return_inverse=True
        )
        topic_ids, topic_indices = np.unique(
            flat_assignments.field("topic_id").to_numpy(), return_inverse=True
        )
        labels = np.full((len(state_ids), len(assignment_lists)), -1)
        labels[
            state_indices,
            np.repeat(
                np.arange(len(assignment_lists)),
                assignment_lists.value_lengths().to_numpy(),
            ),
        ] = topic_indices

        for a, b in combinations(range(len(state_ids)), 2):
            shared_mask = (labels[a] >= 0) & (labels[b] >= 0)
            cell_indices, counts = np.unique(
                labels[a, shared_mask] * len(topic_ids) + labels[b, shared_mask],
                return_counts=True,
            )
            topic_a, topic_b = np.divmod(cell_indices, len(topic_ids))
            yield np.stack(
                np.broadcast_arrays(
                    state_ids[a],
                    state_ids[b],
                    topic_ids[topic_a],
                    topic_ids[topic_b],
                    counts,
                )
            )
