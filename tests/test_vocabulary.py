import pytest

from tests.comparing import assert_rows
from tests.examples import STATE_A, STATE_B, create_states_df
from topicmill.analysis.words import normalized_word_topic_weights
from topicmill.operators import vocabulary
from topicmill.operators.ranking import top_tokens, topic_overview
from topicmill.operators.weights import TOPIC_TOKEN, averaged_weights, count_cells


def test_dictionary_keeps_token_from_first_state(spark):
    common_entries = [(0, "bank", 0), (1, "loan", 0), (3, "tax", 0)]
    assert_rows(
        vocabulary.dictionary(create_states_df(spark, STATE_A, STATE_B)),
        [*common_entries, (2, "river", 0)],
    )
    assert_rows(
        vocabulary.dictionary(create_states_df(spark, STATE_B, STATE_A)),
        [*common_entries, (2, "stream", 0)],
    )


def test_dictionary_keeps_first_token_even_if_null(spark):
    assert_rows(
        vocabulary.dictionary(
            create_states_df(spark, [(0, 0, 7, None, 0), (0, 1, 7, "late", 0)])
        ),
        [(7, None, 0)],
    )


def test_find_new_entries_excludes_existing_token_ids(spark):
    existing, incoming = (
        vocabulary.dictionary(create_states_df(spark, state))
        for state in (STATE_A, STATE_B)
    )
    assert_rows(vocabulary.find_new_entries(incoming, existing), [(3, "tax", 0)])


def test_types_are_numbered_by_first_appearance_in_each_state(spark, many_partitions):
    numbered = vocabulary.enumerate_types(
        create_states_df(spark, STATE_A, STATE_B)
    ).orderBy("row_id")
    assert [row.type_id for row in numbered.collect()] == [0, 1, 1, 2, 2, 1, 0, 1, 2]


def test_pruning_drops_topic_with_only_rare_words(spark):
    states = create_states_df(
        spark, [(0, 0, 0, f"word{i}", 0) for i in range(1001)] + [(0, 0, 0, "word5", 1)]
    )
    counts = count_cells(states, "topic_id", "token")
    pruned = vocabulary.pruned_type_weights(counts, vocabulary.type_dictionary(states))
    assert_rows(pruned, [(0, 1, 5, 1)])


@pytest.mark.parametrize(
    ("n_tokens", "known", "expected"),
    [
        (500, "true", ["bank loan river", "river bank loan", "tax"]),
        (2, "true", ["bank loan", "river bank", "tax"]),
        (500, "token_id NOT IN (1, 3)", ["bank  river", "river bank ", ""]),
    ],
)
def test_top_words_break_ties_by_id_and_leave_blanks_for_unknown_tokens(
    spark, n_tokens, known, expected
):
    states = create_states_df(spark, STATE_A, STATE_B)
    top_words = top_tokens(averaged_weights(states, *TOPIC_TOKEN), n_tokens)
    overview = topic_overview(top_words, vocabulary.dictionary(states).filter(known))
    assert_rows(
        overview, [(topic_id, words, 0) for topic_id, words in enumerate(expected)]
    )


@pytest.mark.parametrize("n_tokens", [0, -1])
def test_at_least_one_top_word_is_required(spark, n_tokens):
    with pytest.raises(ValueError, match="at least 1"):
        top_tokens(
            averaged_weights(create_states_df(spark, STATE_A), *TOPIC_TOKEN), n_tokens
        )


def test_word_normalization_uses_full_unicode_case_mapping(spark):
    words = ["ΟΔΟΣ", "οδος", "İ", " CAFÉ ", "café", "\tx"]
    normalized = normalized_word_topic_weights(
        create_states_df(
            spark, [(0, 0, token_id, word, 0) for token_id, word in enumerate(words)]
        )
    )
    assert_rows(
        normalized.select("word", "n"),
        [(words[1], 2), ("i\u0307", 1), ("café", 2), ("\tx", 1)],
    )
