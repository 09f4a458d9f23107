"""Novelty, transience and resonance (Barron et al., 2018), which measure a speech's lasting influence.

A document's mean divergence from other documents is linear in their log topic weights. These are aggregated by topic
and day, avoiding a pairwise join. Taking each log weight relative to that of an absent topic keeps the mixtures sparse.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.numeric import snap_to_zero
from topicmill.functions.predicates import all_not_null
from topicmill.operators.ranking import require_positive
from topicmill.operators.skew import lookup_join
from topicmill.operators.weights import document_mixes
from topicmill.storage.scratch import materialize


def document_novelty(
    states: DataFrame, document_index: DataFrame, days: int = 365, blur: float = 0.01
) -> DataFrame:
    """Compute each dated document's mean KL divergence, in bits, from documents up to ``days`` before and after it.

    These are its ``novelty`` and ``transience`` respectively, null if the window is empty, and ``resonance`` is their
    difference. Both windows exclude the document's own day. ``blur`` is the smoothing factor: the fraction of each
    topic mixture that is spread uniformly over all topics.
    """
    require_positive("days", days)
    if not 0 < blur < 1:
        raise ValueError(f"blur must lie between 0 and 1, not {blur}")
    document_days = document_index.filter(all_not_null("spoken_on")).select(
        "document_id", F.unix_date("spoken_on").alias("day")
    )
    mixtures = materialize(document_mixes(states).join(document_days, "document_id"))
    baseline = blur / max(mixtures.select("topic_id").distinct().count(), 1)

    # Each document has one term per topic it contains, plus a null-topic term for the baseline shared by all topics.
    excess = (1 - blur) * F.col("weight")
    log_ratio = F.log2(1 + excess / baseline)
    topic_terms = mixtures.select(
        "document_id", "day", "topic_id", excess.alias("mass"), log_ratio.alias("gain")
    )
    baseline_terms = mixtures.groupBy("document_id", "day").agg(
        F.lit(baseline).alias("mass"), F.sum(log_ratio).alias("gain")
    )
    terms = topic_terms.unionByName(
        baseline_terms, allowMissingColumns=True
    ).withColumn("term", F.struct("topic_id"))

    term_window = Window.partitionBy("term").orderBy("day")
    frames = {
        "before": term_window.rangeBetween(-days, -1),
        "after": term_window.rangeBetween(1, days),
    }
    daily_totals = terms.groupBy("term", "day").agg(
        F.count("*").alias("n"), F.sum("gain").alias("gain")
    )
    rolling_sums = [
        F.sum(name).over(frame).alias(f"{name}_{side}")
        for side, frame in frames.items()
        for name in ("n", "gain")
    ]
    terms_with_sums = lookup_join(
        terms,
        materialize(daily_totals.select("term", "day", *rolling_sums)),
        ["term", "day"],
    )

    def count_documents(side: str) -> Column:
        return F.max(F.when(F.col("topic_id").isNull(), F.col(f"n_{side}")))

    def compute_divergence(side: str) -> Column:
        return F.sum(F.col("mass") * F.col("gain")) - F.sum(
            F.col("mass") * F.col(f"gain_{side}")
        ) / count_documents(side)

    return terms_with_sums.groupBy("document_id").agg(
        *(
            F.coalesce(count_documents(side), F.lit(0)).alias(f"n_{side}")
            for side in frames
        ),
        snap_to_zero(compute_divergence("before")).alias("novelty"),
        snap_to_zero(compute_divergence("after")).alias("transience"),
        snap_to_zero(compute_divergence("before") - compute_divergence("after")).alias(
            "resonance"
        ),
    )
