"""Tests for reports on small, hand-computed cases covering ties and boundary values."""

from datetime import date
from math import log, log2, sqrt

from tests.comparing import assert_rows
from tests.examples import create_states_df, with_topics
from topicmill.analysis.agreement import state_agreement, topic_transitions
from topicmill.analysis.convergence import (
    log_likelihood,
    running_average_change,
    potential_scale_reduction,
)
from topicmill.analysis.novelty import document_novelty
from topicmill.analysis.prevalence import party_keywords, topic_bursts, topic_trends
from topicmill.analysis.search import topic_search
from topicmill.analysis.topics import topic_diagnostics
from topicmill.operators.bounds import create_local_dataframe


def create_sampler_states_df(spark, *states):
    """Create state metadata from (chain_name, iteration, burn_in) tuples, with two topics and alpha = beta = 1."""
    schema = "state_id long, chain_name string, iteration int, burn_in boolean, n_topics int, alpha double, beta double"
    return create_local_dataframe(
        spark,
        [(state_id, *state, 2, 1.0, 1.0) for state_id, state in enumerate(states)],
        schema,
    )


def create_document_index_df(spark, dates):
    return create_local_dataframe(
        spark, enumerate(dates), "document_id long, spoken_on date"
    )


def build_state_rows(*documents):
    """Build state rows from documents given as lists of (token_id, topic_id) pairs."""
    tokens = (
        (document, pos, *token)
        for document, pairs in enumerate(documents)
        for pos, token in enumerate(pairs)
    )
    return [
        (document, pos, word, f"word{word}", topic)
        for document, pos, word, topic in tokens
    ]


def test_log_likelihood_matches_polya_urn_probabilities(spark):
    """Topics 0, 0, 1 have probability 1/2 * 2/3 * 1/4; their words have 1/2 * 1/3 and 1/2. Topic 2 is out of range."""
    states = create_states_df(spark, build_state_rows([(5, 0), (6, 0), (5, 1), (7, 2)]))
    result = log_likelihood(states, create_sampler_states_df(spark, ("a", 1, False)))
    assert_rows(result, [(0, 3, log(1 / 12), log(1 / 12), 2 * log(1 / 12) / 3)])


def test_scale_reduction_uses_same_number_of_latest_states_per_chain(spark):
    """Topic 0 has shares 1/4, 2/4 in one chain and 2/4, 3/4 in the other, so variances W and B are both 1/32."""
    topics = [
        [1, 1, 1, 1],
        [0, 1, 1, 2],
        [0, 0, 1, 2],
        [0, 0, 1, 2],
        [0, 0, 0, 2],
        [1, 1, 1, 1],
    ]
    chains = [
        ("a", 5, False),
        ("a", 5, False),
        ("a", 6, False),
        ("b", 1, False),
        ("b", 2, False),
        ("b", 3, True),
    ]
    result = potential_scale_reduction(
        create_states_df(spark, *map(with_topics, topics)),
        create_sampler_states_df(spark, *chains),
    )
    assert_rows(result, [(0, 0.5, sqrt(1.5)), (1, 0.25, sqrt(1.5)), (2, 0.25, None)])


def test_agreement_of_relabelled_independent_and_constant_states(spark):
    topics = [[0, 0, 1, 1], [1, 1, 0, 0], [0, 1, 0, 1], [0, 0]]
    expected = [(0, 1, 4, 0, 1), (0, 2, 4, 0.5, 0), (1, 2, 4, 0.5, 0)]
    expected += [(0, 3, 2, 1, None), (1, 3, 2, 0, None), (2, 3, 2, 0.5, 0)]
    assert_rows(
        state_agreement(create_states_df(spark, *map(with_topics, topics))), expected
    )


def test_transitions_follow_iteration_order_and_stop_at_empty_state(spark):
    state_with_duplicate = [*with_topics([0, 1, 1, None]), (0, 0, 0, "word", 9)]
    states = create_states_df(
        spark, state_with_duplicate, with_topics([0, 0, 0, 0]), [], with_topics([1])
    )
    metadata = create_sampler_states_df(
        spark, ("a", 20, False), ("a", 10, True), ("a", 20, False), ("a", 30, False)
    )
    assert_rows(
        topic_transitions(states, metadata),
        [(1, 0, 0, 0, 1, 1 / 3), (1, 0, 0, 1, 2, 2 / 3)],
    )


def test_running_average_converges(spark):
    """Document 0's average moves from (1, 0) to (1/2, 1/2) and stays; document 1's ends at (2/3, 1/3)."""
    states = create_states_df(
        spark,
        with_topics([0], [0]),
        with_topics([1], [0]),
        with_topics([0, 1], [1], [0]),
    )
    assert_rows(
        running_average_change(states), [(1, 2, 1 / 4, 1 / 2), (2, 2, 1 / 6, 1 / 3)]
    )


def test_diagnostics_break_dominant_topic_ties_by_lowest_id(spark):
    states = create_states_df(
        spark, build_state_rows([(1, 0), (1, 1)], [(2, 0), (1, 1)])
    )
    expected = [
        (0, 0.5, 2, 2, 2, (log(2 / 3) + log(2)) / 2, log(2), 2),
        (1, 0.5, 1, 2, 1, log(4 / 3), log(2), 0),
    ]
    assert_rows(topic_diagnostics(states), expected)


def test_trend_smoothing_window_extends_two_years_each_way(spark):
    states = create_states_df(spark, with_topics([0], [0, 1], [1], [0], [2]))
    index = create_document_index_df(
        spark,
        [
            date(2000, 1, 1),
            date(2000, 12, 31),
            date(2002, 6, 1),
            date(2005, 1, 1),
            None,
        ],
    )
    expected = [
        (2000, 0, 2, 3 / 4, 1 / 2),
        (2000, 1, 2, 1 / 4, 1 / 2),
        (2002, 0, 1, 0, 1 / 2),
        (2002, 1, 1, 1, 1 / 2),
    ]
    assert_rows(
        topic_trends(states, index), [*expected, (2005, 0, 1, 1, 1), (2005, 1, 1, 0, 0)]
    )


def test_burst_at_exactly_twice_baseline_spans_year_boundary(spark):
    """Topic 1 has 25% of all rows and 50% in each of three calendar quarters; the last has only one document."""
    states = create_states_df(spark, with_topics(*[[0, 1]] * 5, [0] * 10))
    dates = [
        date(1999, 10, 1),
        date(1999, 12, 31),
        date(2000, 1, 1),
        date(2000, 3, 31),
        date(2000, 4, 1),
    ]
    bursts = topic_bursts(
        states, create_document_index_df(spark, [*dates, date(2005, 1, 1)])
    )
    assert_rows(bursts, [(1, date(1999, 10, 1), 2, 4, 2)])


def test_keywords_exclude_equal_rates_and_break_ties_by_id(spark):
    states = create_states_df(
        spark,
        build_state_rows([(9, 0), (2, 0), (1, 0)], [(9, 0), (3, 0), (3, 0), (4, 1)]),
    )
    parties = create_local_dataframe(
        spark, [(0, "a"), (1, "b")], "document_id long, party string"
    )
    expected = [
        (0, "a", 1, 1, 1, 2 * log(2)),
        (0, "a", 2, 2, 1, 2 * log(2)),
        (0, "b", 1, 3, 2, 4 * log(2)),
    ]
    assert_rows(party_keywords(states, parties), expected)


def test_search_scores_same_topic_documents_equally_with_or_without_query_term(spark):
    states = create_states_df(spark, build_state_rows([(3, 1)], [(2, 0)], [(1, 0)]))
    terms = create_local_dataframe(
        spark,
        [(7, "WORD1"), (7, "word1"), (7, "new"), (8, "new")],
        "search_id long, word string",
    )
    expected = [
        (7, 1, 1, log(1.01 / 2.03)),
        (7, 2, 2, log(1.01 / 2.03)),
        (7, 3, 0, log(0.01 / 1.03)),
    ]
    assert_rows(topic_search(states, terms), expected)


def test_novelty_window_spans_365_days_and_excludes_same_day(spark):
    states = create_states_df(spark, with_topics([0], [1], [0], [1]))
    index = create_document_index_df(
        spark, [date(2001, 1, 1), date(2002, 1, 1), date(2002, 1, 1), date(2002, 1, 2)]
    )
    kl_div = 0.99 * log2(0.995 / 0.005)
    expected = [
        (0, 0, 2, None, kl_div / 2, None),
        (1, 1, 1, kl_div, 0, kl_div),
        (2, 1, 1, 0, kl_div, -kl_div),
    ]
    assert_rows(
        document_novelty(states, index), [*expected, (3, 2, 0, kl_div / 2, None, None)]
    )
