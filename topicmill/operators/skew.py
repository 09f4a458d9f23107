"""Skew-resistant aggregations and joins for data dominated by one topic, word or document."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.predicates import all_not_null
from topicmill.operators.bounds import fits_broadcast
from topicmill.storage.scratch import materialize

MAX_HOT_KEYS = 4096
"""Number of hot keys that :func:`lookup_join` joins separately. No other key can hold over 1/4096 of the rows."""

TASK_ROWS_SETTING = "spark.topicmill.taskRows"
"""Session config key for the target number of rows per task when sorting or grouping a corpus-sized table."""

DEFAULT_TASK_ROWS = 2**20
SALT_COLUMN = "_salt"

Aggregate = tuple[Callable[[Column | str], Column], Column | str]


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame, n_rows: int | None = None) -> int:
    """Choose a task count that keeps the cores busy and bounds rows per task. Counts ``df`` if ``n_rows`` is omitted.

    The session's shuffle partition count is fixed, and adaptive execution only coalesces partitions by compressed size.
    With those alone, each task's sort buffer or hash table grows with the corpus until it spills.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    min_tasks = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return max(
        min_tasks, min(shuffle_partitions(df), spark.sparkContext.defaultParallelism)
    )


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add :data:`SALT_COLUMN` by hashing ``salt_by`` into at least as many buckets as there are shuffle partitions."""
    n_buckets = 2 ** (shuffle_partitions(df) - 1).bit_length()
    return df.withColumn(SALT_COLUMN, F.xxhash64(salt_by).bitwiseAND(n_buckets - 1))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggs: Aggregate
) -> DataFrame:
    """Add group aggregates to every row, like a window function, without shuffling a whole group to one task.

    Each aggregate is a function that can merge its partial results (``F.sum``, ``F.min`` or ``F.max``) and a column,
    e.g. ``total=(F.sum, "n")``. Groups are salted on ``salt_by`` and pre-aggregated to one row per salt bucket.
    The keys must not be null.
    """
    salted_df = with_salt(df, salt_by)
    partial_aggs = salted_df.groupBy(*keys, SALT_COLUMN).agg(
        *(fn(col).alias(name) for name, (fn, col) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {name: fn(name).over(window) for name, (fn, _) in aggs.items()}
    )
    return salted_df.join(final_aggs, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: int = MAX_HOT_KEYS,
    frequency: str | None = None,
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``lookup`` table with few rows per key. ``how`` is "inner" or "left".

    Broadcasts ``lookup`` if it fits the budget and otherwise falls back to :func:`large_lookup_join`. ``lookup`` is
    scanned more than once, so pass a stored or materialized table.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return large_lookup_join(facts, lookup, on, how, hot_keys, frequency)


def large_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: int = MAX_HOT_KEYS,
    frequency: str | None = None,
) -> DataFrame:
    """Join like :func:`lookup_join`, skipping the size check for a lookup table that grows with the facts.

    Only the lookup rows for hot keys are broadcast, so facts with a hot or null key avoid a shuffle; the long tail
    uses a balanced shuffle join. If even those rows are too large to broadcast, the hot keys are salted. If ``lookup``
    has a column with the fact count per key, pass its name as ``frequency`` to save a scan of ``facts``.
    """
    on = list(on)
    if frequency is None:
        key_counts = (
            facts.filter(all_not_null(*on))
            .groupBy(*on)
            .agg(F.count("*").alias("_rows"))
        )
    else:
        key_counts = lookup.groupBy(*on).agg(F.max(frequency).alias("_rows"))
    hot_key_counts = materialize(
        key_counts.orderBy(F.desc("_rows"), *on).limit(hot_keys)
    )
    flagged_facts = facts.join(F.broadcast(hot_key_counts), on, "left")
    is_hot = F.col("_rows").isNotNull() | ~all_not_null(*on)
    hot_facts = flagged_facts.filter(is_hot)
    hot_lookup = materialize(lookup.join(F.broadcast(hot_key_counts), on))
    if fits_broadcast(hot_lookup):
        hot_joined = hot_facts.join(F.broadcast(hot_lookup), on, how)
    else:
        hot_joined = _salted_join(
            hot_facts,
            hot_lookup,
            on,
            how,
            hot_key_counts.agg(F.sum("_rows")).first()[0],
        )
    return hot_joined.drop("_rows").unionByName(
        flagged_facts.filter(~is_hot).drop("_rows").join(lookup, on, how)
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str, n_rows: int
) -> DataFrame:
    """Join with each key salted in proportion to its ``_rows``, replicating about one lookup row per task."""
    n_partitions = shuffle_partitions(facts)
    n_buckets = F.coalesce(
        F.ceil(F.col("_rows") / n_rows * n_partitions), F.lit(n_partitions)
    ).cast("int")
    # Hash the partition id and bigint columns: unlike a random salt, this is stable across task retries.
    id_cols = [name for name, dtype in facts.dtypes if dtype == "bigint"]
    salted_facts = facts.withColumn(
        SALT_COLUMN, F.pmod(F.hash(F.spark_partition_id(), *id_cols), n_buckets)
    )
    replicated_lookup = lookup.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_facts.join(replicated_lookup, [*on, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )
