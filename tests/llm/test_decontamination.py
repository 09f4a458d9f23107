"""Test contamination detection against the brute-force reference, using a synthetic benchmark."""

import pytest
from pyspark.sql import Row

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from topicmill.llm import decontamination
from topicmill.llm.decontamination import drop_contaminated, find_contamination
from topicmill.operators.bounds import create_local_dataframe

QUESTION = generate_text(1, 30)
WORDS = QUESTION.split()
ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Lone"),
    (3, "a PAIR"),
    (4, "one two three four five six"),
]
ITEMS += [(5, None), (6, "?!"), (None, "no id here"), (7, "la " * 12)]
ROWS = [
    *enumerate(
        [
            None,
            "",
            generate_text(2, 80),
            QUESTION,
            "lone",
            "lonely, a; pair",
            "a",
            "pair",
            "no id here",
            "la " * 25,
        ]
    ),
    (
        20,
        f"{generate_text(3, 9)} {'_, '.join(WORDS[4:14]).replace('k', 'K')}. {generate_text(4, 9)}",
    ),
    (21, " ".join(WORDS[:9])),
    (22, " ".join(WORDS[9:18])),
    (23, apply_random_edits(QUESTION, 0, 3)),
    (24, QUESTION.replace("é", "É")),
    (25, "one two three four five seven"),
    (26, "filler " * 40_000 + QUESTION),
    (27, "LONE"),
    (27, "LONE"),
    (27, "company"),
    (None, QUESTION),
]


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id long, text string")
    )


def assert_contamination_matches(spark, min_overlap):
    result_df = find_contamination(
        with_conflicting_columns(create_documents_df(spark, ROWS)),
        create_benchmark_df(spark, ITEMS),
        10,
        3,
        min_overlap,
    )
    expected = []
    for doc_id, text in ROWS:
        n_words, hit_ranges, item_ids = brute_force.compute_contamination(
            text, ITEMS, min_overlap
        )
        spans = [Row(start=start, stop=stop) for start, stop in hit_ranges]
        expected.append(
            (
                doc_id,
                n_words,
                spans,
                sum(stop - start for start, stop in hit_ranges),
                item_ids,
            )
        )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "hit_spans", "n_hit", "item_ids"),
        expected,
    )


@pytest.mark.parametrize("share", [1.0, 0.5])
def test_hit_spans_and_item_ids_match_reference(spark, share):
    assert_contamination_matches(spark, share)


def test_handles_benchmark_exceeding_filter_and_broadcast_limits(
    spark, many_partitions, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    assert_contamination_matches(spark, 1.0)


def test_drops_only_contaminated_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(1, QUESTION), (1, "clean"), (None, None), (None, None)]
        )
    )
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, ITEMS))
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, "clean"), (None, None), (None, None)]
    )


def test_handles_empty_inputs(spark):
    assert_same_rows(
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, ITEMS)
        ),
        [],
    )
    result_df = find_contamination(
        create_documents_df(spark, [(1, QUESTION)]), create_benchmark_df(spark, [])
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), [(1, 30, 0, [])]
    )
