"""Topic prevalence and word usage by speaker, party and time period.

Rows are aggregated by document and topic before the join with the document index, so long documents cause no skew.
The two word-level reports cannot pre-aggregate and use :func:`topicmill.operators.skew.lookup_join` instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.numeric import TIE_DECIMALS, decade_of
from topicmill.functions.predicates import all_not_null
from topicmill.operators.numbering import with_ordinal
from topicmill.operators.ranking import top_per_group
from topicmill.operators.skew import lookup_join, with_group_aggregates
from topicmill.operators.vectors import cross_join_topics
from topicmill.operators.vocabulary import get_first_token_occurrences, with_tokens
from topicmill.operators.weights import (
    DOCUMENT_TOPIC,
    TOPIC_TOKEN,
    averaged_weights,
    pair_counts,
)
from topicmill.storage.scratch import materialize


def topic_trends(
    states: DataFrame, document_index: DataFrame, smoothing_years: int = 2
) -> DataFrame:
    """Compute the yearly mean of each topic's averaged weights, and a rolling mean over +/- ``smoothing_years``."""
    document_years = document_index.filter(all_not_null("spoken_on")).select(
        "document_id", F.year("spoken_on").alias("year")
    )
    sums = materialize(
        _weight_sums(
            _document_weights(states).join(document_years, "document_id"), "year"
        )
    )
    yearly_counts = sums.groupBy("year").agg(F.sum("documents").alias("n_documents"))
    weight_sum = F.coalesce("mass", F.lit(0.0))
    rolling_window = (
        Window.partitionBy("topic_id")
        .orderBy("year")
        .rangeBetween(-smoothing_years, smoothing_years)
    )
    return (
        cross_join_topics(yearly_counts, sums)
        .join(sums, ["year", "topic_id"], "left")
        .select(
            "year",
            "topic_id",
            "n_documents",
            (weight_sum / F.col("n_documents")).alias("mean_weight"),
            (
                F.sum(weight_sum).over(rolling_window)
                / F.sum("n_documents").over(rolling_window)
            ).alias("smoothed_weight"),
        )
    )


def prevalence_cube(states: DataFrame, document_index: DataFrame) -> DataFrame:
    """Compute each topic's mean averaged weight by party and decade, with all subtotals. Nulls form their own group."""
    metadata = document_index.select(
        "document_id", "party", decade_of("spoken_on").alias("decade")
    )
    sums = _weight_sums(
        _document_weights(states).join(metadata, "document_id", "left"),
        "party",
        "decade",
    )
    by_party = F.grouping("party") == 0
    by_decade = F.grouping("decade") == 0
    breakdown = (
        F.when(by_party & by_decade, "party_decade")
        .when(by_party, "party")
        .when(by_decade, "decade")
    )
    grouping_sets = [
        ["topic_id", *columns]
        for columns in (["party", "decade"], ["party"], ["decade"], [])
    ]
    cube = sums.groupingSets(grouping_sets, "topic_id", "party", "decade").agg(
        breakdown.otherwise("all").alias("breakdown"),
        F.sum("mass").alias("mass"),
        F.sum("documents").alias("documents"),
    )
    group_keys = ["breakdown", "party", "decade"]
    n_documents = F.sum("documents").over(Window.partitionBy(group_keys))
    mean_weight = (F.col("mass") / n_documents).alias("mean_weight")
    return cube.select(
        *group_keys, "topic_id", n_documents.alias("n_documents"), mean_weight
    )


def topic_bursts(
    states: DataFrame,
    document_index: DataFrame,
    min_lift: float = 2.0,
    min_documents: int = 2,
) -> DataFrame:
    """Find runs of consecutive calendar quarters in which a topic is unusually prevalent.

    In each quarter, the topic must reach ``min_lift`` times its overall share and occur in ``min_documents`` or more.
    """
    quarter = (F.year("spoken_on") * 4 + F.quarter("spoken_on")).alias("quarter")
    first_day = F.trunc("spoken_on", "quarter").alias("first_day")
    document_quarters = document_index.filter(all_not_null("spoken_on")).select(
        "document_id", quarter, first_day
    )
    counts = materialize(_count_by_topic_and_metadata(states, document_quarters))
    with_totals = counts.withColumns(
        {
            "quarter_rows": F.sum("n").over(Window.partitionBy("quarter")),
            "usual": F.sum("n").over(Window.partitionBy("topic_id"))
            / counts.agg(F.sum("n")).scalar(),
        }
    )
    burst_quarters = with_totals.filter(
        (F.col("n") / F.col("quarter_rows") >= min_lift * F.col("usual"))
        & (F.col("n_documents") >= min_documents)
    )
    run_id = F.col("quarter") - F.row_number().over(
        Window.partitionBy("topic_id").orderBy("quarter")
    )
    bursts = burst_quarters.withColumn("run", run_id).groupBy("topic_id", "run")
    return bursts.agg(
        F.min("first_day").alias("first_quarter"),
        F.count("*").cast("int").alias("n_quarters"),
        F.sum("n_documents").alias("n_documents"),
        (F.sum("n") / F.sum("quarter_rows") / F.max("usual")).alias("lift"),
    ).drop("run")


def signature_topics(
    states: DataFrame,
    document_index: DataFrame,
    n_topics: int = 3,
    min_share: float = 0.05,
    min_documents: int = 2,
) -> DataFrame:
    """Return each speaker's top topics by ``lift``: the topic's share for that speaker relative to all speakers."""
    speakers = document_index.filter(all_not_null("speaker_id")).select(
        "document_id", "speaker_id"
    )
    counts = materialize(_count_by_topic_and_metadata(states, speakers))
    with_totals = with_group_aggregates(
        counts, ["topic_id"], "speaker_id", topic_rows=(F.sum, "n")
    )
    with_share = with_totals.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("speaker_id"))
    )
    candidates = with_share.filter(
        (F.col("n_documents") >= min_documents) & (F.col("share") >= min_share)
    )
    with_lift = candidates.withColumn(
        "lift", F.col("share") / (F.col("topic_rows") / counts.agg(F.sum("n")).scalar())
    )
    top = top_per_group(
        with_lift,
        ["speaker_id"],
        [F.round("lift", TIE_DECIMALS).desc(), "topic_id"],
        n_topics,
    )
    return top.select("speaker_id", "rank", "topic_id", "n_documents", "share", "lift")


def words_by_decade(
    states: DataFrame, document_index: DataFrame, n_words: int = 20
) -> DataFrame:
    """Return each topic's top words per decade with their previous decade's rank, even if it exceeds ``n_words``."""
    group_keys = ["topic_id", "decade"]
    document_decades = document_index.filter(all_not_null("spoken_on")).select(
        "document_id", decade_of("spoken_on").alias("decade")
    )
    counts = pair_counts(
        lookup_join(states, document_decades, ["document_id"]),
        *TOPIC_TOKEN,
        within=["decade"]
    )
    ordered = with_ordinal(counts, [F.desc("n"), "token_id"], within=group_keys)
    ranked = ordered.withColumn("rank", (F.col("ordinal") + 1).cast("int"))

    totals = ranked.groupBy(group_keys).agg(F.sum("n").alias("total"))
    previous_ranks = ranked.select(
        *TOPIC_TOKEN,
        (F.col("decade") + 10).alias("decade"),
        F.col("rank").alias("previous_rank")
    )
    top = (
        ranked.filter(F.col("rank") <= n_words)
        .join(totals, group_keys)
        .join(previous_ranks, [*group_keys, "token_id"], "left")
    )
    weight = (F.col("n") / F.col("total")).alias("weight")
    return with_tokens(top, get_first_token_occurrences(states)).select(
        *group_keys, "rank", "token_id", "token", weight, "previous_rank"
    )


def party_keywords(
    states: DataFrame, document_index: DataFrame, n_words: int = 10
) -> DataFrame:
    """Rank the words a party uses more than other parties within a topic by log-likelihood keyness (Dunning, 1993)."""
    group_keys = ["topic_id", "party"]
    parties = document_index.filter(all_not_null("party")).select(
        "document_id", "party"
    )
    counts = materialize(
        pair_counts(
            lookup_join(states, parties, ["document_id"]),
            *TOPIC_TOKEN,
            within=["party"]
        )
    )
    party_totals = counts.groupBy(group_keys).agg(F.sum("n").alias("party_rows"))
    totals = materialize(
        with_group_aggregates(
            party_totals, ["topic_id"], "party", topic_rows=(F.sum, "party_rows")
        )
    )
    with_totals = lookup_join(
        with_group_aggregates(counts, TOPIC_TOKEN, "party", word_rows=(F.sum, "n")),
        totals,
        group_keys,
    )

    n_party = F.col("n")
    n_other = F.col("word_rows") - F.col("n")
    party_rate = n_party / F.col("party_rows")
    other_rate = F.try_divide(n_other, F.col("topic_rows") - F.col("party_rows"))
    pooled_rate = F.col("word_rows") / F.col("topic_rows")
    keyness = 2 * (
        n_party * F.log(party_rate / pooled_rate)
        + F.when(n_other > 0, n_other * F.log(other_rate / pooled_rate)).otherwise(0.0)
    )
    scored = with_totals.filter(party_rate > other_rate).withColumn("keyness", keyness)
    top = top_per_group(
        scored, group_keys, [F.round("keyness", 6).desc(), "token_id"], n_words
    )
    return top.select(*group_keys, "rank", "token_id", "n", "keyness")


def _document_weights(states: DataFrame) -> DataFrame:
    """Return averaged weights with a ``leads`` flag on one row per document, so document counts are additive."""
    is_first_topic = F.col("topic_id") == F.min("topic_id").over(
        Window.partitionBy("document_id")
    )
    return averaged_weights(states, *DOCUMENT_TOPIC).withColumn("leads", is_first_topic)


def _weight_sums(weights: DataFrame, *group_keys: str) -> DataFrame:
    grouped = weights.groupBy(*group_keys, "topic_id")
    return grouped.agg(
        F.sum("weight").alias("mass"), F.count_if("leads").alias("documents")
    )


def _count_by_topic_and_metadata(states: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count rows (``n``) and documents (``n_documents``), grouped by topic and the document metadata columns."""
    counts = pair_counts(states, *DOCUMENT_TOPIC, within=()).join(
        metadata, "document_id"
    )
    grouped = counts.groupBy(*metadata.drop("document_id").columns, "topic_id")
    return grouped.agg(F.sum("n").alias("n"), F.count("*").alias("n_documents"))
