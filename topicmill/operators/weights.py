"""Counts and weights of id pairs, per state and aggregated across states.

A matrix is identified by an ordered pair of columns ``(a, b)``, such as ``("document_id", "topic_id")``, and stored in
long format with one row per observed pair. A weight is the relative frequency of ``b`` given ``a``. A row with a null
``b`` forms no pair, but still counts towards the total for its ``a``.

States can be combined in three ways, which give different results:

* *averaged*: every state that contains ``a`` is weighted equally;
* *pooled*: every token is weighted equally;
* *mean count*: the pair's mean row count per state, where a state without the pair counts as 0.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.numeric import from_fixed_point, to_fixed_point
from topicmill.functions.predicates import is_finite, all_not_null
from topicmill.operators.skew import (
    SALT_COLUMN,
    with_salt,
    task_count,
    with_group_aggregates,
)

ID_COLUMNS = ("document_id", "topic_id", "token_id")
DOCUMENT_TOPIC = ("document_id", "topic_id")
TOPIC_TOKEN = ("topic_id", "token_id")
PER_STATE = ("state_id",)
MIN_WEIGHT = 0.001

SLICE_ROWS = 2**14
"""Target rows per salt bucket. A document, topic or word with more rows than this in a state is salted."""


def count_cells(
    rows: DataFrame, a: str, b: str, within: Sequence[str] = PER_STATE
) -> DataFrame:
    """Count rows per ``(a, b)`` as ``n``. Rows with a null ``b`` are kept because they count towards the totals."""
    return (
        rows.filter(all_not_null(*within, a))
        .groupBy(*within, a, b)
        .agg(F.count("*").alias("n"))
    )


def pair_counts(
    rows: DataFrame, a: str, b: str, within: Sequence[str] = PER_STATE
) -> DataFrame:
    """Count rows per pair of non-null ``a`` and ``b`` as ``n``."""
    return count_cells(rows.filter(all_not_null(b)), a, b, within)


def group_totals(
    rows: DataFrame, a: str, within: Sequence[str] = PER_STATE
) -> DataFrame:
    """Count rows per non-null ``a`` as ``total``, e.g. the length of each document or the size of each topic."""
    return (
        rows.filter(all_not_null(a))
        .groupBy(*within, a)
        .agg(F.count("*").alias("total"))
    )


def with_total(
    df: DataFrame,
    keys: Sequence[str],
    b: str,
    value_col: str = "n",
    name: str = "total",
) -> DataFrame:
    """Add the sum of ``value_col`` over each ``keys`` group, which has one row per value of ``b``.

    Groups with one row per topic are small and use a plain window. Others may span the vocabulary or corpus, so they are salted.
    """
    if b == "topic_id":
        return df.withColumn(name, F.sum(value_col).over(Window.partitionBy(*keys)))
    return with_group_aggregates(df, keys, b, **{name: (F.sum, value_col)})


def normalize_counts(
    counts: DataFrame, a: str, b: str, within: Sequence[str] = PER_STATE
) -> DataFrame:
    """Add ``total`` and ``weight = n / total`` to ``counts``, then drop rows with a null ``b``."""
    weights = with_total(counts, [*within, a], b).withColumn("weight", _pair_weight(b))
    return weights.filter(all_not_null("weight")).select(
        *within, a, b, "n", "total", "weight"
    )


def conditional_weights(states: DataFrame, a: str, b: str) -> DataFrame:
    """Compute the weight of ``b`` given ``a`` in each state, for any ordered pair of the three id columns.

    The input is counted first so that the partition count scales with it and per-task memory stays bounded.
    """
    if a == b or not {a, b} <= set(ID_COLUMNS):
        raise ValueError(f"choose two different columns of {ID_COLUMNS}, not {(a, b)}")
    if b == "topic_id":
        return normalize_counts(
            count_cells(states, a, b).repartition(task_count(states), "state_id", a),
            a,
            b,
        )
    if "document_id" in (a, b):
        return _salted_conditional_weights(states, a, b)
    return normalize_counts(count_cells(states, a, b), a, b)


def normalize_and_prune(
    counts: DataFrame, a: str, b: str, min_weight: float = MIN_WEIGHT
) -> DataFrame:
    """Normalize each state's counts of non-null pairs, then drop weights below ``min_weight`` without renormalizing."""
    weights = normalize_counts(counts.filter(all_not_null(b)), a, b)
    return weights.filter(F.col("weight") >= min_weight).select(
        "state_id", a, b, "weight"
    )


def pooled_weights(rows: DataFrame, a: str, b: str) -> DataFrame:
    """Compute the relative frequency of ``b`` given ``a`` over all rows, for any two columns of any table."""
    if a == b:
        raise ValueError(f"choose two different columns, not {a!r} twice")
    a_alias, b_alias = (
        name if name in ID_COLUMNS else temp_name
        for name, temp_name in ((a, "_a"), (b, "_b"))
    )
    pairs = rows.select(
        _quoted_column(a).alias(a_alias), _quoted_column(b).alias(b_alias)
    )
    weights = normalize_counts(
        count_cells(pairs, a_alias, b_alias, within=()), a_alias, b_alias, within=()
    )
    return weights.select(a_alias, b_alias, "weight").toDF(a, b, "weight")


def mean_counts(states: DataFrame, a: str, b: str, n_states: int) -> DataFrame:
    """Compute each pair's mean count per state as ``n_z``. ``n_states`` is passed in because empty states count too."""
    return pair_counts(states, a, b, within=()).select(
        a, b, (F.col("n") / n_states).alias("n_z")
    )


def averaged_weights(states: DataFrame, a: str, b: str) -> DataFrame:
    """Sum the per-state weights across states and renormalize them to total 1 per ``a``."""
    return combine_cells(count_cells(states, a, b), a, b).select(
        a, b, F.col("averaged").alias("weight")
    )


def combine_cells(counts: DataFrame, a: str, b: str) -> DataFrame:
    """Compute all cross-state aggregates of per-state counts at once; Spark prunes those the caller doesn't select.

    Returns ``a``, ``b``, the ``averaged`` and ``pooled`` weights, the pair's row count ``n`` and the number of states
    containing it, ``n_states``. Pairs with equal counts in every state get exactly equal weights.
    """
    weights = (
        _with_marginals(counts, a, b)
        .withColumn("share", _pair_weight(b))
        .filter(all_not_null("share"))
    )
    high, low = to_fixed_point(F.col("share"))
    return weights.groupBy(a, b).agg(
        (from_fixed_point(F.sum(high), F.sum(low)) / F.max("mass")).alias("averaged"),
        (F.sum("n") / F.max("size")).alias("pooled"),
        F.sum("n").alias("n"),
        F.count("*").alias("n_states"),
    )


def combine_weights(tables: Sequence[DataFrame], a: str, b: str) -> DataFrame:
    """Average possibly unnormalized weight tables by summing them and normalizing to total 1 per ``a``.

    Non-finite weights are treated as 0. If the total for an ``a`` is 0, its weights are null.
    """
    finite_weight = F.when(is_finite("weight"), F.col("weight")).otherwise(0.0)
    sums = (
        _union_tables(tables, a, b, "weight")
        .groupBy(a, b)
        .agg(F.sum(finite_weight).alias("summed"))
    )
    return with_total(sums, [a], b, "summed").select(
        a, b, F.try_divide("summed", "total").alias("weight")
    )


def combine_counts(tables: Sequence[DataFrame], a: str, b: str) -> DataFrame:
    """Average each pair's count ``n`` across ``tables`` as ``n_z``. A table without the pair counts as 0."""
    return (
        _union_tables(tables, a, b, "n")
        .groupBy(a, b)
        .agg((F.sum("n") / len(tables)).alias("n_z"))
    )


def document_mixes(states: DataFrame) -> DataFrame:
    """Compute each document's pooled topic distribution (``n``, ``total``, ``weight``) from rows with both ids."""
    return normalize_counts(
        pair_counts(states, *DOCUMENT_TOPIC, within=()), *DOCUMENT_TOPIC, within=()
    )


def topic_distributions(states: DataFrame) -> DataFrame:
    """Compute each topic's pooled word distribution (``n``, ``total``, ``weight``) from rows with both ids."""
    return normalize_counts(
        pair_counts(states, *TOPIC_TOKEN, within=()), *TOPIC_TOKEN, within=()
    )


def _pair_weight(b: str) -> Column:
    """Return ``n / total``, or null where ``b`` is null.

    Filtering on this rather than on ``b`` prevents predicate pushdown below the join with the totals. Both sides of
    that join then reuse the same shuffle of counts, so the input is scanned once.
    """
    return F.when(F.col(b).isNotNull(), F.col("n") / F.col("total"))


def _salted_conditional_weights(states: DataFrame, a: str, b: str) -> DataFrame:
    """Like :func:`normalize_counts`, for high-cardinality pairs where map-side aggregation would buffer a whole split.

    Rows are shuffled once, then counted and totalled within each partition. Only large groups are salted.
    Their totals are broadcast, and there is at most one for every :data:`SLICE_ROWS` rows.
    """
    keys = ["state_id", a]
    large_groups = group_totals(states, a).filter(F.col("total") > SLICE_ROWS)
    rows = (
        states.filter(all_not_null(*keys))
        .select(*keys, b)
        .join(F.broadcast(large_groups), keys, "left")
    )
    salted_df = rows.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(b), F.ceil(F.col("total") / SLICE_ROWS))
    )
    repartitioned_df = salted_df.repartition(task_count(states), *keys, SALT_COLUMN)
    counts = repartitioned_df.groupBy(*keys, SALT_COLUMN, b).agg(
        F.count("*").alias("n"), F.max("total").alias("total")
    )
    totals = counts.withColumn(
        "total",
        F.coalesce("total", F.sum("n").over(Window.partitionBy(*keys, SALT_COLUMN))),
    )
    return (
        totals.withColumn("weight", _pair_weight(b))
        .filter(all_not_null("weight"))
        .select(*keys, b, "n", "total", "weight")
    )


def _with_marginals(counts: DataFrame, a: str, b: str) -> DataFrame:
    """Add the row count of ``a`` per state (``total``) and across states (``size``), and its weight sum (``mass``)."""
    pair_count = F.when(F.col(b).isNotNull(), F.col("n")).otherwise(0)
    if b == "topic_id":
        return _compute_marginals(
            counts.repartition(a).withColumns(
                {"rows": F.col("n"), "paired": pair_count}
            ),
            a,
        )
    salted_df = with_salt(counts, b)
    partial_sums = salted_df.groupBy("state_id", a, SALT_COLUMN).agg(
        F.sum("n").alias("rows"), F.sum(pair_count).alias("paired")
    )
    return salted_df.join(
        _compute_marginals(partial_sums.repartition(a), a), ["state_id", a, SALT_COLUMN]
    )


def _compute_marginals(partial_sums: DataFrame, a: str) -> DataFrame:
    state_window = Window.partitionBy(a, "state_id")
    overall_window = Window.partitionBy(a)
    high, low = to_fixed_point(F.col("paired") / F.col("total"))
    weight_sum = from_fixed_point(
        F.sum(high).over(overall_window), F.sum(low).over(overall_window)
    )
    totals = partial_sums.withColumn("total", F.sum("rows").over(state_window))
    return totals.withColumns(
        {"size": F.sum("rows").over(overall_window), "mass": weight_sum}
    )


def _union_tables(
    tables: Sequence[DataFrame], a: str, b: str, value_col: str
) -> DataFrame:
    if not tables:
        raise ValueError("no tables to combine")
    return reduce(
        DataFrame.unionByName, (table.select(a, b, value_col) for table in tables)
    ).filter(all_not_null(a, b))


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
