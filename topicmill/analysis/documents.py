"""Reports on document-topic distributions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.numeric import uniform_hash
from topicmill.functions.predicates import is_positive, is_word, all_not_null
from topicmill.functions.text import lower_case
from topicmill.operators.positions import distinct_positions
from topicmill.operators.ranking import top_per_group
from topicmill.operators.selection import filter_valid_topic_rows, filter_post_burn_in
from topicmill.operators.skew import lookup_join
from topicmill.operators.weights import (
    DOCUMENT_TOPIC,
    averaged_weights,
    document_mixes,
    pair_counts,
)

NO_THEME = "unassigned"


def document_profiles(states: DataFrame) -> DataFrame:
    """Return each document's top two topics, and the exponential of its entropy as ``effective_topics``."""
    rank_window = Window.partitionBy("document_id").orderBy(F.desc("n"), "topic_id")
    ranked = document_mixes(states).withColumn(
        "place", F.row_number().over(rank_window)
    )

    def get_at_rank(rank: int, col_name: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(col_name)))

    entropy = -F.sum(F.col("weight") * F.log("weight"))
    return ranked.groupBy("document_id").agg(
        F.count("*").alias("n_topics"),
        get_at_rank(1, "topic_id").alias("first_topic"),
        get_at_rank(1, "weight").alias("first_weight"),
        get_at_rank(2, "topic_id").alias("second_topic"),
        get_at_rank(2, "weight").alias("second_weight"),
        F.least(F.exp(entropy), F.count("*").cast("double")).alias("effective_topics"),
    )


def top_documents(
    states: DataFrame,
    document_index: DataFrame,
    n_documents: int = 50,
    min_positions: int = 20,
) -> DataFrame:
    """Return each topic's top documents by weight, with title and date, skipping any shorter than ``min_positions``."""
    eligible_documents = distinct_positions(
        states.filter(all_not_null("topic_id"))
    ).filter(F.col("n_positions") >= min_positions)
    candidates = document_mixes(states).join(
        eligible_documents, "document_id", "left_semi"
    )
    top_ranked = top_per_group(
        candidates, ["topic_id"], [F.desc("weight"), "document_id"], n_documents
    )
    with_metadata = top_ranked.join(document_index, "document_id", "left")
    return with_metadata.select(
        "topic_id", "rank", "document_id", "weight", "title", "spoken_on"
    )


def sample_documents_by_topic(
    states: DataFrame, n_documents: int = 25, seed: int = 0
) -> DataFrame:
    """Sample documents for each topic without replacement, in proportion to their weight.

    Each candidate gets an exponentially distributed sort key with its weight as the rate, and the smallest keys are
    selected in order (Efraimidis and Spirakis, 2006). The same seed gives the same sample under any partitioning.
    """
    with_sort_key = document_mixes(states).withColumn(
        "wait", -F.log(uniform_hash(seed, *DOCUMENT_TOPIC)) / F.col("weight")
    )
    sampled = top_per_group(
        with_sort_key, ["topic_id"], ["wait", "document_id"], n_documents
    )
    candidates = pair_counts(states, *DOCUMENT_TOPIC, within=()).groupBy("topic_id")
    with_counts = sampled.join(
        candidates.agg(F.count_if(F.col("n") > 0).alias("n_candidates")), "topic_id"
    )
    return with_counts.select(
        "topic_id",
        F.col("rank").alias("draw_no"),
        "document_id",
        "weight",
        "n_candidates",
    )


def smoothed_weights(states: DataFrame, sampler_states: DataFrame) -> DataFrame:
    """Compute dense document-topic weights, smoothed by each state's ``alpha`` and averaged over post-burn-in states."""
    priors = filter_post_burn_in(sampler_states).filter(is_positive("alpha"))
    state_cols = ["state_id", "n_topics", "alpha"]
    counts = pair_counts(
        filter_valid_topic_rows(states, priors, "alpha"),
        *DOCUMENT_TOPIC,
        within=state_cols
    )
    by_document_state = counts.repartition("document_id").groupBy(
        "document_id", *state_cols
    )
    document_stats = by_document_state.agg(
        F.sum("n").alias("length"),
        F.map_from_entries(F.collect_list(F.struct("topic_id", "n"))).alias("counts"),
    )
    with_state_count = document_stats.withColumn(
        "n_states", F.count("*").over(Window.partitionBy("document_id"))
    )
    dense = with_state_count.withColumn(
        "topic_id", F.explode(F.sequence(F.lit(0), F.col("n_topics").cast("long") - 1))
    )
    token_count = F.coalesce(F.try_element_at("counts", F.col("topic_id")), F.lit(0))
    smoothed = (token_count + F.col("alpha")) / (
        F.col("length") + F.col("n_topics") * F.col("alpha")
    )
    return dense.groupBy(*DOCUMENT_TOPIC).agg(
        (F.sum(smoothed) / F.max("n_states")).alias("weight")
    )


def theme_weights(states: DataFrame, topic_themes: DataFrame) -> DataFrame:
    """Sum each document's averaged weights by manually assigned theme, splitting a topic equally among its themes."""
    normalized = topic_themes.select(
        "topic_id", lower_case(F.trim("theme")).alias("theme")
    )
    valid_themes = normalized.filter(
        all_not_null("topic_id") & is_word(F.col("theme"))
    ).distinct()
    theme_lookup = valid_themes.withColumn(
        "n_themes", F.count("*").over(Window.partitionBy("topic_id"))
    )
    joined = lookup_join(
        averaged_weights(states, *DOCUMENT_TOPIC), theme_lookup, ["topic_id"], "left"
    )
    filled = joined.fillna({"theme": NO_THEME, "n_themes": 1})
    return filled.groupBy("document_id", "theme").agg(
        F.sum(F.col("weight") / F.col("n_themes")).alias("weight")
    )
