"""Estimate the effects of time and party on each topic's weight using ridge regression.

Each document has one party, so given the intercept and slope, a party's coefficient depends only on its own sums.
Substituting this into the normal equations leaves two equations per topic, regardless of the number of parties. The
exact solution therefore needs only grouped sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.numeric import snap_to_zero
from topicmill.functions.predicates import all_not_null
from topicmill.operators.skew import lookup_join
from topicmill.operators.vectors import as_vectors, cross_join_topics
from topicmill.operators.weights import document_mixes
from topicmill.storage.scratch import materialize


def prevalence_effects(
    states: DataFrame,
    document_index: DataFrame,
    base_year: int = 2005,
    penalty: float = 1.0,
) -> DataFrame:
    """Return each topic's ``coefficient`` for ``intercept``, ``decades`` since ``base_year`` and ``party:NAME``.

    ``penalty`` is the L2 regularization strength, applied to every coefficient except the intercept.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be above 0, not {penalty}")
    party_stats = _aggregate_party_statistics(states, document_index, base_year)
    n, x, xx, y, xy = (F.col(name) for name in ("n", "x", "xx", "y", "xy"))
    penalized_n = n + penalty

    a11 = F.sum(penalty * n / penalized_n)
    a12 = F.sum(penalty * x / penalized_n)
    a22 = F.sum(xx - x * x / penalized_n) + penalty
    b1 = F.sum(penalty * y / penalized_n)
    b2 = F.sum(xy - x * y / penalized_n)
    determinant = a11 * a22 - a12 * a12
    trends = materialize(
        party_stats.groupBy("topic_id").agg(
            ((b1 * a22 - b2 * a12) / determinant).alias("intercept"),
            ((b2 * a11 - b1 * a12) / determinant).alias("decades"),
        )
    )

    party_effects = lookup_join(party_stats, trends, ["topic_id"]).select(
        "topic_id",
        F.concat(F.lit("party:"), "party"),
        (y - F.col("intercept") * n - F.col("decades") * x) / penalized_n,
    )
    terms = trends.unpivot(
        "topic_id", ["intercept", "decades"], "term", "coefficient"
    ).union(party_effects)
    return terms.withColumn("coefficient", snap_to_zero(F.col("coefficient")))


def _aggregate_party_statistics(
    states: DataFrame, document_index: DataFrame, base_year: int
) -> DataFrame:
    """Compute the document count ``n`` and sums of time ``x``, weight ``y``, ``xx`` and ``xy`` per party and topic."""
    covariates = document_index.filter(all_not_null("spoken_on", "party"))
    covariates = covariates.select(
        "document_id", "party", ((F.year("spoken_on") - base_year) / 10).alias("time")
    )
    documents = as_vectors(document_mixes(states), "document_id").join(
        covariates, "document_id"
    )
    entries = documents.select(
        "party", "time", F.posexplode("entries").alias("place", "entry")
    )
    time = F.col("time")
    weight = F.col("entry.weight")

    def sum_once_per_document(value: Column) -> Column:
        return F.sum(F.when(F.col("place") == 0, value))

    sums = materialize(
        entries.groupBy("party", "entry.topic_id").agg(
            sum_once_per_document(F.lit(1)).alias("n"),
            sum_once_per_document(time).alias("x"),
            sum_once_per_document(time * time).alias("xx"),
            F.sum(weight).alias("y"),
            F.sum(time * weight).alias("xy"),
        )
    )
    party_totals = sums.groupBy("party").agg(
        *(F.sum(name).alias(name) for name in ("n", "x", "xx"))
    )
    dense_stats = cross_join_topics(party_totals, sums).join(
        sums.drop("n", "x", "xx"), ["party", "topic_id"], "left"
    )
    return dense_stats.fillna({"y": 0.0, "xy": 0.0})
