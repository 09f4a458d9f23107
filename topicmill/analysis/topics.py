"""Per-topic diagnostics, word relevance and word saliency. All metrics pool rows across all states."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.numeric import TIE_DECIMALS, snap_to_zero
from topicmill.functions.predicates import all_not_null
from topicmill.operators.ranking import top_per_group
from topicmill.operators.vocabulary import get_first_token_occurrences, with_tokens
from topicmill.operators.weights import (
    DOCUMENT_TOPIC,
    ID_COLUMNS,
    TOPIC_TOKEN,
    pair_counts,
    topic_distributions,
)


def topic_diagnostics(states: DataFrame) -> DataFrame:
    """Return one row of metrics per topic for identifying very small, diffuse and background topics.

    ``effective_words`` is the inverse of the summed squared word weights, ``corpus_divergence`` the Kullback-Leibler
    divergence from the corpus, and ``n_dominated`` counts the documents in which the topic has the most rows.
    """
    valid_rows = states.filter(all_not_null(*ID_COLUMNS))
    n = F.col("n").cast("double")
    topic_size = F.sum(n)

    word_counts = pair_counts(valid_rows, *TOPIC_TOKEN, within=())
    word_counts = word_counts.withColumn(
        "word_rows", F.sum("n").over(Window.partitionBy("token_id"))
    )
    word_stats = word_counts.groupBy("topic_id").agg(
        topic_size.alias("size"),
        F.count("*").alias("n_words"),
        (topic_size * topic_size / F.sum(n * n)).alias("effective_words"),
        (F.sum(n * F.log(n / F.col("word_rows"))) / topic_size).alias("mean_log_share"),
    )

    rank_window = Window.partitionBy("document_id").orderBy(F.desc("n"), "topic_id")
    document_topic_counts = pair_counts(
        valid_rows, *DOCUMENT_TOPIC, within=()
    ).withColumn("place", F.row_number().over(rank_window))
    entropy = F.when(
        F.count("*") > 1, F.log(topic_size) - F.sum(n * F.log(n)) / topic_size
    ).otherwise(0.0)
    document_stats = document_topic_counts.groupBy("topic_id").agg(
        F.count("*").alias("n_documents"),
        entropy.alias("document_entropy"),
        F.count_if(F.col("place") == 1).alias("n_dominated"),
    )

    token_share = F.col("size") / word_counts.agg(F.sum("n")).scalar()
    return word_stats.join(document_stats, "topic_id").select(
        "topic_id",
        token_share.alias("token_share"),
        "n_words",
        "n_documents",
        "effective_words",
        (F.col("mean_log_share") - F.log(token_share)).alias("corpus_divergence"),
        "document_entropy",
        "n_dominated",
    )


def relevant_words(
    states: DataFrame, n_words: int = 30, frequency_weight: float = 0.6
) -> DataFrame:
    """Rank each topic's words by relevance (Sievert and Shirley, 2014), which combines in-topic frequency and lift."""
    word_window = Window.partitionBy("token_id")
    p = F.col("weight")
    q = F.sum("n").over(word_window) / F.col("all_rows")
    scored = _word_weights(states).select(
        *TOPIC_TOKEN,
        (frequency_weight * F.log(p) + (1 - frequency_weight) * F.log(p / q)).alias(
            "relevance"
        ),
        (p / F.sum(p).over(word_window)).alias("exclusivity"),
    )
    top = top_per_group(
        scored,
        ["topic_id"],
        [F.round("relevance", TIE_DECIMALS).desc(), "token_id"],
        n_words,
    )
    labelled = with_tokens(top, get_first_token_occurrences(states))
    return labelled.select(
        "topic_id", "rank", "token_id", "token", "relevance", "exclusivity"
    )


def salient_words(states: DataFrame) -> DataFrame:
    """Compute each word's distinctiveness and saliency (Chuang et al., 2012).

    Distinctiveness measures how informative a word is about the topic. Saliency weights it by word frequency.
    """
    n = F.col("n")
    # The sum of p * ln(p / q) with p = n / rows, rearranged so that it needs only one pass over a word's topics.
    divergence = F.sum(n * F.log(n / (F.col("total") / F.col("all_rows")))) / F.sum(
        n
    ) - F.log(F.sum(n))
    word_stats = (
        _word_weights(states)
        .groupBy("token_id")
        .agg(
            F.sum(n).alias("n"),
            F.count("*").alias("n_topics"),
            F.min_by("topic_id", F.struct(-n, "topic_id")).alias("main_topic"),
            snap_to_zero(divergence).alias("distinctiveness"),
            (snap_to_zero(divergence) * F.sum(n) / F.max("all_rows")).alias("saliency"),
        )
    )
    return with_tokens(word_stats, get_first_token_occurrences(states)).select(
        "token_id", "token", *word_stats.columns[1:]
    )


def _word_weights(states: DataFrame) -> DataFrame:
    total_rows = pair_counts(states, *TOPIC_TOKEN, within=()).agg(F.sum("n")).scalar()
    return topic_distributions(states).withColumn("all_rows", total_rows)
