"""Test quality metrics against brute force, and thresholds per language and source. Low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    create_documents_df,
    generate_text,
    generate_duplicate_rows,
    with_conflicting_columns,
)
from topicmill.llm import quantiles
from topicmill.llm.quality import drop_low_quality, evaluate_quality
from topicmill.operators.bounds import create_local_dataframe

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_tabular_text(seed):
    return generate_text(seed, 100).replace(" ", "| ")


def test_edge_case_counts_match_reference(spark, many_partitions, no_broadcasts):
    repeated_phrase = generate_text(1, 15)
    rows = [
        *generate_duplicate_rows(),
        (1000, "a\n\n \na\na\r\n \na"),
        (1001, "😀\u00a0#*$%&|<> \x85x"),
    ]
    rows += [
        (1002, f"{repeated_phrase} {generate_text(2, 70)} {repeated_phrase}"),
        (1003, f"{repeated_phrase} {generate_text(2, 69)} {repeated_phrase}"),
    ]
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows]
    assert [row[-2:] for row in expected[-2:]] == [(30, False), (30, True)]
    assert_same_rows(
        evaluate_quality(
            with_conflicting_columns(create_documents_df(spark, rows))
        ).select("doc_id", *COUNT_COLUMNS),
        expected,
    )


def test_thresholds_adapt_to_language_and_source(spark):
    rows = [(i, generate_text(i, 100), "en", "essays") for i in range(400)]
    rows += [(400 + i, generate_tabular_text(i), None, None) for i in range(60)]
    passes_by_group = {
        "en essays": False,
        "en rare": False,
        "rare rare": False,
        "None rare": True,
        "None None": True,
    }
    rows += [
        (
            999,
            generate_tabular_text(99),
            *(None if part == "None" else part for part in group.split()),
        )
        for group in passes_by_group
    ]
    rows += [
        (1000, generate_text(0, 100).upper(), "en", "essays"),
        (1001, None, "en", "essays"),
        rows[0],
    ]

    docs = with_conflicting_columns(create_documents_df(spark, rows))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    expected = [
        *rows[:460],
        rows[0],
        *(row for row, passes in zip(rows[460:], passes_by_group.values()) if passes),
    ]
    assert_same_rows(filtered_df.select("doc_id", "text", "lang", "source"), expected)


def test_merged_sketches_are_within_one_percent(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 2001)
    df = create_local_dataframe(
        spark, [(i % 7, value) for i, value in enumerate(values)], "part long, x double"
    )
    merged_sketch = quantiles.merge(
        quantiles.build_quantile_sketch(df, ["part"], {"x": F.col("x")}), []
    )
    n, quartiles = quantiles.quartiles(merged_sketch, []).first()
    assert n == len(values) and list(quartiles["x"]) == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75]), rel=0.01
    )


def test_handles_empty_input(spark):
    assert_same_rows(
        evaluate_quality(create_documents_df(spark, [])).select("kept"), []
    )
