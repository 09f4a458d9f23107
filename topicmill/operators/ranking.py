"""Top-k rows per group and top words per topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.text import join_in_order
from topicmill.operators.vocabulary import with_tokens

TOP_WORDS = 500


def require_positive(name: str, value: int) -> None:
    """Raise ``ValueError`` if ``value`` is less than 1."""
    if value < 1:
        raise ValueError(f"{name} must be at least 1, not {value}")


def top_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a one-based ``rank``.

    Whole groups are never shuffled to one task: Spark's window group limit optimization takes each partition's top
    ``k`` before the shuffle. If ``k`` exceeds that optimization's threshold, the same limit is applied explicitly.
    """
    require_positive("the number of rows per group", k)
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_slice", F.spark_partition_id())
        df = _filter_top_k(with_partition_id, [*group, "_slice"], order_by, k).drop(
            "_slice", "rank"
        )
    return _filter_top_k(df, group, order_by, k)


def most_frequent_words(
    counts: DataFrame, k: int, group: Sequence[str] = ("topic_id",)
) -> DataFrame:
    """Return the top ``k`` tokens per group by count ``n``, breaking ties by lowest ``token_id``."""
    return top_per_group(counts, group, [F.desc("n"), "token_id"], k)


def top_tokens(
    weights: DataFrame,
    n_tokens: int = TOP_WORDS,
    group: Sequence[str] = ("topic_id",),
    decimals: int | None = 12,
) -> DataFrame:
    """Return each topic's top ``n_tokens`` by weight rounded to ``decimals``, breaking ties by lowest ``token_id``."""
    weight = F.col("weight") if decimals is None else F.round("weight", decimals)
    return top_per_group(weights, group, [weight.desc(), "token_id"], n_tokens)


def topic_overview(
    ranked_df: DataFrame, vocab: DataFrame, group: Sequence[str] = ("topic_id",)
) -> DataFrame:
    """Aggregate the output of :func:`top_tokens` to one row per topic, with its words joined by spaces.

    An id without a word keeps its position as an empty string. ``alpha`` is a placeholder the output schema requires.
    """
    overview = (
        with_tokens(ranked_df, vocab)
        .groupBy(*group)
        .agg(join_in_order(F.col("token"), "rank").alias("tokens"))
    )
    return overview.withColumn("alpha", F.lit(0.0))


def _filter_top_k(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("rank") <= k)
