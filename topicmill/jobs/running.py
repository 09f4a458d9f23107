"""Shared utilities for jobs that produce multiple output tables."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")


@dataclass(frozen=True)
class JobResult:
    """Output tables by name, plus each state's count of lines dropped for invalid ids and its missing id columns."""

    tables: Mapping[str, DataFrame]
    dropped_lines: Mapping[int, int]
    missing_headings: Mapping[int, list[str]]
    folder: str | None = None


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve executor utilization.

    Waits for all actions to finish, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def stack_tables(
    tables: Mapping[str, DataFrame],
    label_col: str = "table_name",
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Union keyed tables into one long-format table, with each row's source table name in ``label_col``.

    Id columns map to ``key_a`` and ``key_b``, the numeric column to ``value`` and the string column to ``text``.
    Columns in ``keep_cols`` pass through unchanged, and ``ordinal`` is dropped.
    """
    stacked = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            df.select(
                *keep_cols,
                F.lit(name).alias(label_col),
                *_stacked_columns(df, keep_cols)
            )
            for name, df in tables.items()
        ),
    )
    output_cols = [
        name for name in ("key_a", "key_b", "value", "text") if name in stacked.columns
    ]
    return stacked.select(*keep_cols, label_col, *output_cols)


def _stacked_columns(df: DataFrame, keep_cols: Sequence[str]) -> list:
    key_aliases = iter(("key_a", "key_b"))
    output_cols = []
    for name, dtype in df.drop("ordinal", *keep_cols).dtypes:
        if name.endswith("_id"):
            output_cols.append(F.col(name).alias(next(key_aliases)))
        elif dtype == "string":
            output_cols.append(F.col(name).alias("text"))
        else:
            output_cols.append(F.col(name).cast("double").alias("value"))
    return output_cols
