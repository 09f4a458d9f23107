"""Tests for token budget allocation, checked against hand-computed values, and for document sampling."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_same_rows,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from topicmill.llm.mixing import leaf_budgets, mix_sources
from topicmill.operators.bounds import create_local_dataframe

LEVELS = ("lang", "source")
SUPPLY = [
    (["web", "en", "a"], 10),
    (["web", "en", "b"], 100),
    (["web", "de", "a"], 300),
    (["books", None, "c"], 1000),
]


@pytest.mark.parametrize(
    ("weights", "total", "budgets"),
    [
        pytest.param({}, 40, [5, 5, 10, 20], id="no shortage"),
        pytest.param(
            {}, 400, [10, 90, 100, 200], id="a source makes up for its sibling"
        ),
        pytest.param({}, 600, [10, 100, 190, 300], id="then a language"),
        pytest.param({}, 1000, [10, 100, 300, 590], id="and last a domain"),
        pytest.param({}, 10**12, [10, 100, 300, 1000], id="more than there is"),
        pytest.param(
            {("web",): 3, ("web", "de"): 4, ("books", None): 9},
            200,
            [10, 20, 120, 50],
            id="weights",
        ),
        pytest.param({("web", "de"): 0}, 400, [10, 100, None, 290], id="weight 0"),
        pytest.param({("web",): 2}, 10, [2, 2, 3, 3], id="rounding keeps the total"),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, weights, total, budgets
):
    supply_df = create_local_dataframe(spark, SUPPLY, "leaf array<string>, tokens long")
    result_df = leaf_budgets(supply_df, weights, 3, total, max_epochs=1)
    assert_same_rows(
        result_df,
        [
            (*leaf, budget)
            for leaf, budget in zip(SUPPLY, budgets)
            if budget is not None
        ],
    )


def test_selects_shortest_prefix_meeting_each_leaf_budget(
    spark, many_partitions, no_broadcasts
):
    sizes = {("en", "hot"): 300, ("en", None): 40, (None, "small"): 15}
    rows = [
        (i, generate_text(i, 1 + i % 19), *leaf)
        for leaf, size in sizes.items()
        for i in range(size)
    ]
    docs = create_documents_df(
        spark,
        [
            *rows,
            (None, "no id", "en", "hot"),
            (500, None, "en", "hot"),
            (501, " ", "xx", "x"),
        ],
    )
    full_mix = mix_sources(docs, {}, LEVELS, 10**9, max_epochs=3, seed=5).collect()
    assert len(full_mix) == 3 * (len(rows) + 1)

    expected = []
    for leaf, budget in zip(sizes, (1200, 400, 200)):
        ordered_rows = sorted(
            (row for row in full_mix if (row.lang, row.source) == leaf),
            key=lambda row: row[-2:],
        )
        token_offsets = accumulate((row.n_tokens for row in ordered_rows), initial=0)
        expected += [
            tuple(row)
            for row, offset in zip(ordered_rows, token_offsets)
            if offset < budget
        ]
    mixed_df = mix_sources(
        docs.repartition(5),
        {("en",): 8, ("en", "hot"): 3},
        LEVELS,
        1800,
        max_epochs=3,
        seed=5,
    )
    assert_same_rows(mixed_df, expected)


def test_sampling_order_differs_by_seed_and_epoch(spark):
    docs = create_documents_df(spark, [(i, "word") for i in range(30)])
    mixes = [
        mix_sources(docs, {}, LEVELS, 60, seed=seed).orderBy("draw").collect()
        for seed in (1, 2)
    ]
    assert (
        len(
            {
                tuple(row.doc_id for row in mix if row.epoch == epoch)
                for mix in mixes
                for epoch in (0, 1)
            }
        )
        == 4
    )


def test_samples_duplicates_together_and_does_not_truncate_long_texts(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(1, "a b"), (1, "a b"), (2, "x " * 200_000, "de", "src0")]
        )
    )
    mixed_df = mix_sources(docs, {}, LEVELS, total_tokens=2)
    mixed_df = mixed_df.select("doc_id", F.length("text"), "n_tokens", "epoch", "leaf")
    assert_same_rows(
        mixed_df,
        [(1, 3, 2, 0, "mine"), (1, 3, 2, 0, "mine"), (2, 400_000, 200_000, 0, "mine")],
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert_same_rows(mix_sources(create_documents_df(spark, []), {}, LEVELS), [])
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(create_documents_df(spark, []), {("en",): -1}, LEVELS)
