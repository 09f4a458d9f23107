"""Vocabulary analysis of states: dictionary conflicts, frequencies, and topic weights over a cleaned vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.predicates import is_word, all_not_null
from topicmill.functions.text import normalize_nfc, lower_case
from topicmill.operators.components import component_roots
from topicmill.operators.skew import lookup_join, with_group_aggregates
from topicmill.operators.vocabulary import get_first_token_occurrences
from topicmill.operators.weights import TOPIC_TOKEN, pair_counts, with_total
from topicmill.storage.scratch import materialize


def dictionary_conflicts(states: DataFrame) -> DataFrame:
    """Return the id-word pairs that are not one-to-one. ``wins`` flags the pairs that the dictionary uses."""
    by_state = states.filter(all_not_null("token_id")).groupBy(
        "token_id", "token", "state_id"
    )
    by_pair = by_state.agg(
        F.count("*").alias("n"), F.min("row_id").alias("row_id")
    ).groupBy("token_id", "token")
    pairs = materialize(
        by_pair.agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_states"),
            F.min(F.struct("state_id", "row_id")).alias("first_row"),
        )
    )
    has_token = all_not_null("token").cast("long")
    id_stats = with_group_aggregates(
        pairs,
        ["token_id"],
        "token",
        words_of_id=(F.sum, has_token),
        first_of_id=(F.min, "first_row"),
    )
    non_null_pairs = materialize(id_stats.filter(all_not_null("token")))
    word_stats = with_group_aggregates(
        non_null_pairs, ["token"], "token_id", ids_of_word=(F.sum, has_token)
    )
    is_first = (F.col("first_row") == F.col("first_of_id")).alias("wins")
    conflicts = word_stats.filter(
        (F.col("words_of_id") > 1) | (F.col("ids_of_word") > 1)
    )
    return conflicts.select(
        "token_id",
        "token",
        "n_rows",
        "n_states",
        "words_of_id",
        "ids_of_word",
        is_first,
    )


def dictionary_frequencies(states: DataFrame) -> DataFrame:
    """Return each state's dictionary with term frequency ``tf``, document frequency ``dfs`` and ``idf``."""
    words = get_first_token_occurrences(states, within=["state_id"])
    frequencies = (
        states.filter(all_not_null("token_id"))
        .groupBy("state_id", "token_id")
        .agg(F.count("*").alias("tf"), F.count_distinct("document_id").alias("dfs"))
    )
    document_counts = materialize(
        states.groupBy("state_id").agg(
            F.count_distinct("document_id").alias("n_documents")
        )
    )
    entries = lookup_join(
        frequencies.join(words, ["state_id", "token_id"]), document_counts, ["state_id"]
    )
    idf = F.log(F.try_divide("n_documents", "dfs")).alias("idf")
    return entries.select("state_id", "token_id", "token", "tf", "dfs", idf)


def normalized_word_topic_weights(states: DataFrame) -> DataFrame:
    """Compute pooled topic-word weights keyed by the trimmed, lowercased, NFC-normalized word.

    Use this for states whose token ids or spellings differ.
    """
    token_counts = (
        states.filter(all_not_null("topic_id", "token"))
        .groupBy("topic_id", "token_id", "token")
        .count()
    )
    lowercased = materialize(
        token_counts.withColumn("token", lower_case(F.trim("token")))
    )
    non_ascii_tokens = (
        lowercased.filter(F.octet_length("token") > F.length("token"))
        .select("token")
        .distinct()
    )
    nfc_forms = non_ascii_tokens.withColumn("form", normalize_nfc(F.col("token")))
    by_word = lowercased.join(nfc_forms, "token", "left").groupBy(
        "topic_id", F.coalesce("form", "token").alias("word")
    )
    word_counts = materialize(
        by_word.agg(
            F.sum("count").alias("n"), F.count_distinct("token_id").alias("n_ids")
        )
    )
    with_totals = with_total(
        word_counts.filter(F.col("word") != ""), ["topic_id"], "word"
    )
    return with_totals.select(
        "topic_id", "word", "n", "n_ids", (F.col("n") / F.col("total")).alias("weight")
    )


def filtered_topic_weights(
    states: DataFrame,
    stop_words: DataFrame,
    min_documents: int = 2,
    max_document_share: float = 0.5,
) -> DataFrame:
    """Compute pooled topic-word weights, excluding stop words and words outside the document frequency bounds."""
    n_documents = states.agg(F.count_distinct("document_id")).scalar()
    by_token_id = states.filter(all_not_null("token_id")).groupBy("token_id")
    frequencies = by_token_id.agg(F.count_distinct("document_id").alias("dfs"))
    in_range = frequencies.filter(
        (F.col("dfs") >= min_documents)
        & (F.col("dfs") <= n_documents * max_document_share)
    )
    allowed = get_first_token_occurrences(states).join(
        stop_words, lower_case("token") == lower_case("word"), "left_anti"
    )
    vocabulary = in_range.join(allowed, "token_id").select("token_id", "token")

    counts = materialize(
        pair_counts(states, *TOPIC_TOKEN, within=()).join(vocabulary, "token_id")
    )
    with_totals = with_total(counts, ["topic_id"], "token_id")
    return with_totals.select(
        *TOPIC_TOKEN, "token", (F.col("n") / F.col("total")).alias("weight")
    )


def connected_token_ids(states: DataFrame) -> DataFrame:
    """Find connected components of token ids linked by shared words across states, labeled by their lowest id."""
    word = F.when(is_word(F.col("token")), F.col("token")).alias("word")
    pairs = materialize(
        states.filter(all_not_null("token_id")).select("token_id", word).distinct()
    )
    # Link each id only to its word's lowest id (the anchor), so there is at most one edge per id-word pair.
    edges = materialize(
        with_group_aggregates(
            pairs.filter(all_not_null("word")),
            ["word"],
            "token_id",
            anchor=(F.min, "token_id"),
        )
    )
    roots = component_roots(edges.select("token_id", "anchor")).toDF("token_id", "root")

    is_anchor = (F.col("token_id") == F.col("anchor")).cast("long").alias("words")
    all_ids = edges.select("token_id", is_anchor).union(
        pairs.select("token_id", F.lit(0))
    )
    vertices = (
        all_ids.groupBy("token_id")
        .agg(F.sum("words").alias("words"))
        .join(roots, "token_id", "left")
    )
    labeled = vertices.withColumn("group_id", F.coalesce("root", "token_id"))
    stats = with_group_aggregates(
        labeled,
        ["group_id"],
        "token_id",
        n_ids=(F.sum, F.lit(1)),
        n_words=(F.sum, "words"),
    )
    return stats.select("token_id", "group_id", "n_ids", "n_words")
