"""Resample a corpus to target weights by domain, language and source, using only built-in Spark functions.

The token budget is allocated top-down through the hierarchy. A node's shortfall is redistributed to its siblings, and
to the rest of the tree only once all siblings are at capacity. Each leaf fills its budget with full epochs plus one
partial epoch, each in its own seeded order. A radix search finds the partial epoch's cutoff without sorting the texts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.expressions import words
from topicmill.llm.rows import ROW_KEY_COLUMNS, pack, row_key, unpack
from topicmill.operators.skew import lookup_join
from topicmill.storage.scratch import stage

Weights = Mapping[tuple[str | None, ...], float]
"""Maps a node's path from the root, such as ``("web", "en")``, to its weight relative to its siblings (default 1)."""

RADIX_SHIFTS = (56, 48, 0)
"""Bit shifts for the radix search, which sums a leaf's tokens by the sampling key's first byte, then its second byte,
then the full key. Each pass narrows the search to the range that contains the budget cutoff."""


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    levels: Sequence[Column | str] = ("domain", "lang", "source"),
    total_tokens: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return each row of ``docs`` once per epoch that samples it, adding ``n_tokens``, ``epoch`` and ``draw``.

    ``epoch`` is zero-based and ``draw`` is a seeded random sampling key; sort by ``epoch, draw`` to get the sampling
    order. ``total_tokens`` defaults to the corpus size, and ``n_tokens`` to the word count. Each leaf samples documents
    until it reaches its budget, so it overshoots by less than one document. No document is sampled more than
    ``max_epochs`` times; if the corpus is too small to meet the total, all available data is returned.

    Documents with no tokens, including null texts, are dropped. A null level is treated as a regular node. Rows with
    the same id and text share a sampling key and are included or excluded together. See :mod:`topicmill.llm` for how
    other columns are handled.
    """
    leaf = F.array(
        *(
            (F.col(level) if isinstance(level, str) else level).cast("string")
            for level in levels
        )
    )
    token_count = (F.size(words("text")) if n_tokens is None else n_tokens).cast("long")
    rows = pack(docs, *row_key(), leaf.alias("leaf"), token_count.alias("n_tokens"))
    sizes = stage(rows.drop("row"), "sizes").filter(F.col("n_tokens") > 0)

    leaf_tokens = stage(
        sizes.groupBy("leaf").agg(F.sum("n_tokens").alias("tokens")), "supply"
    )
    budgets = leaf_budgets(leaf_tokens, weights, len(levels), total_tokens, max_epochs)
    epochs = budgets.selectExpr(
        "leaf", "int(budget div tokens) AS whole", "budget % tokens AS wanted"
    )
    plan = _with_sampling_cutoffs(sizes, stage(epochs, "budgets"), seed)

    extra_epoch = F.when(
        _sampling_key(seed, "whole") <= F.col("last_draw"), 1
    ).otherwise(0)
    n_epochs = F.when(F.col("n_tokens") > 0, F.col("whole") + extra_epoch).otherwise(0)
    sampled = lookup_join(rows, plan, ["leaf"]).select(
        "*", F.posexplode(F.array_repeat(F.lit(0), n_epochs)).alias("epoch", "_")
    )
    return unpack(sampled, "n_tokens", "epoch", draw=_sampling_key(seed, "epoch"))


def leaf_budgets(
    leaf_tokens: DataFrame,
    weights: Weights,
    depth: int,
    total_tokens: int | None = None,
    max_epochs: int = 4,
) -> DataFrame:
    """Add an integer ``budget`` column to ``leaf, tokens`` rows. Leaves with a zero weight on their path are dropped."""
    if (
        max_epochs < 1
        or (total_tokens or 0) < 0
        or not all(0 <= weight < float("inf") for weight in weights.values())
    ):
        raise ValueError(
            "max_epochs must be positive, and the total and weights finite and not negative"
        )
    if total_tokens is None:
        total_tokens = leaf_tokens.agg(F.sum("tokens")).first()[0] or 0

    paths = [F.slice("leaf", 1, level) for level in range(depth + 1)]
    for path in paths[1:]:
        leaf_tokens = leaf_tokens.filter(_lookup_weight(weights, path) > 0)

    budgets = None
    for parent, path in zip(paths, paths[1:]):
        capacity = (F.sum("tokens") * max_epochs).alias("capacity")
        nodes = leaf_tokens.groupBy(parent.alias("parent"), path.alias("node")).agg(
            capacity
        )
        if budgets is None:
            nodes = nodes.withColumn("available", F.lit(total_tokens))
        else:
            nodes = nodes.join(budgets.toDF("parent", "available"), "parent")
        budgets = _allocate_budgets(
            nodes.withColumn("weight", _lookup_weight(weights, F.col("node")))
        )
    return leaf_tokens.join(budgets.toDF("leaf", "budget"), "leaf")


def _allocate_budgets(nodes: DataFrame) -> DataFrame:
    """Compute ``node, budget`` by water-filling: sibling budgets are proportional to weight, capped at capacity."""
    by_parent = Window.partitionBy("parent")
    by_ratio = by_parent.orderBy(F.col("capacity") / F.col("weight"), "node")
    cumulative = by_ratio.rowsBetween(Window.unboundedPreceding, 0)
    by_ratio_desc = by_parent.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("node")
    )

    remaining = F.col("available") - (
        F.sum("capacity").over(cumulative) - F.col("capacity")
    )
    nodes = nodes.withColumn("level", remaining / F.sum("weight").over(by_ratio_desc))
    nodes = nodes.withColumn(
        "share", F.least("capacity", F.max("level").over(by_parent) * F.col("weight"))
    )
    # Round the running total rather than each share to preserve the total budget.
    nodes = nodes.withColumn(
        "reached", F.round(F.sum("share").over(cumulative)).cast("long")
    )
    budget = F.col("reached") - F.lag("reached", 1, 0).over(by_ratio)
    return nodes.select("node", F.least(budget, "capacity").alias("budget"))


def _with_sampling_cutoffs(sizes: DataFrame, epochs: DataFrame, seed: int) -> DataFrame:
    """Return each leaf's sampling plan as ``leaf, whole, last_draw``.

    ``last_draw`` is the sampling key at which the partial epoch, after ``whole`` full epochs, reaches ``wanted`` tokens.
    """

    def find_cutoff(df: DataFrame, prefix: Column) -> DataFrame:
        buckets = df.groupBy("leaf", "whole", "wanted", prefix.alias("step")).agg(
            F.sum("n_tokens").alias("n")
        )
        preceding_tokens = F.sum("n").over(
            Window.partitionBy("leaf").orderBy("step")
        ) - F.col("n")
        buckets = buckets.withColumn("wanted", F.col("wanted") - preceding_tokens)
        return buckets.filter(F.col("wanted").between(1, F.col("n"))).drop("n")

    *prefixes, full_key = (
        F.shiftright(_sampling_key(seed, "whole"), shift) for shift in RADIX_SHIFTS
    )
    candidates = lookup_join(sizes, epochs, ["leaf"])
    for prefix in prefixes:
        candidates = lookup_join(
            sizes, stage(find_cutoff(candidates, prefix), "ranges"), ["leaf"]
        ).filter(prefix == F.col("step"))
    cutoffs = find_cutoff(candidates, full_key)
    return stage(
        epochs.drop("wanted").join(
            cutoffs.selectExpr("leaf", "step AS last_draw"), "leaf", "left"
        ),
        "plan",
    )


def _sampling_key(seed: int, epoch_col: str) -> Column:
    return F.xxhash64(F.lit(seed), epoch_col, *ROW_KEY_COLUMNS)


def _lookup_weight(weights: Weights, path: Column) -> Column:
    paths = F.array(
        *(
            F.array(*(F.lit(name).cast("string") for name in node_path))
            for node_path in weights
        )
    )
    values = F.array(*(F.lit(float(weight)) for weight in weights.values()))
    weight_map = F.map_from_arrays(
        paths.cast("array<array<string>>"), values.cast("array<double>")
    )
    return F.coalesce(F.try_element_at(weight_map, path), F.lit(1.0))
