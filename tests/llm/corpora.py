"""Small synthetic corpora for the tests."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators.bounds import create_local_dataframe

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "Ne",
    "ßu",
    "té",
    "ra",
    "語",
    "vo",
    "shi",
    "pe",
    "du",
    "an",
    "or",
    "el",
    "it",
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "row_id",
    "row_hash",
    "spans",
    "Removed_Spans",
    "leaf",
    "epoch",
    "n_tokens",
    "group",
    "site",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def generate_duplicate_rows() -> list[tuple[int | None, str | None]]:
    """Generate exact and near duplicates, texts sharing a passage, periodic and very long texts, and edge-case IDs."""
    passage = generate_text(1, 90)
    original = generate_text(2, 200)
    long_text = generate_text(3, 45_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        generate_text(4, 19),
        generate_text(4, 20),
        generate_text(5, 150),
        "a" * 900,
        "ab " * 300,
        "😀" * 101,
    ]
    texts += (
        [original] * 3
        + [apply_random_edits(original, seed, 2) for seed in range(12)]
        + [original.replace(" ", " \x0b")]
    )
    texts += [
        f"{generate_text(10 + i, 3 * i)} {passage}\n{generate_text(40 + i, 60 - 2 * i)}"
        for i in range(25)
    ]
    texts += [
        f"{long_text} {passage} {long_text[100_000:101_000]}",
        "é" + "x1" * 200 + "é",
        "ĩ" + "x1" * 200 + "è",
    ]
    duplicate_text = generate_text(6, 100)
    return [
        *enumerate(texts, -3),
        (900, duplicate_text),
        (900, duplicate_text),
        (901, generate_text(7, 80)),
        (901, None),
        (None, original),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    full_rows = [
        (*row, "en", "src0")[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    return create_local_dataframe(
        spark,
        full_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_same_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order. Supports nulls and array columns."""
    actual_counts = Counter(repr(tuple(row)) for row in actual.collect())
    expected_counts = Counter(map(repr, expected))
    assert (
        actual_counts == expected_counts
    ), f"{list(actual_counts - expected_counts)[:3]} instead of {list(expected_counts - actual_counts)[:3]}"
