"""Views of the document text, reconstructed from the token positions in the states."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.predicates import is_word, all_not_null
from topicmill.functions.text import join_in_order, lower_case
from topicmill.operators.positions import (
    POSITION,
    block_of,
    block_window,
    by_block,
    corpus,
    in_blocks,
    rows_near,
    state_positions,
)
from topicmill.operators.ranking import top_per_group
from topicmill.operators.skew import lookup_join
from topicmill.storage.scratch import materialize


def annotated_pages(states: DataFrame) -> DataFrame:
    """Return each document's tokens and topics from its latest state, one ``page`` per block of positions.

    A null token is rendered as an empty string to preserve its position, and a null topic as ``?``. Unlike a whole
    document, a page always fits in a single column value.
    """
    latest_states = materialize(
        states.filter(all_not_null(*POSITION))
        .groupBy("document_id")
        .agg(F.max("state_id").alias("state_id"))
    )
    rows = state_positions(
        lookup_join(states, latest_states, ["document_id", "state_id"]),
        "token",
        "topic_id",
    )
    return rows.groupBy("document_id", "state_id", block_of().alias("page")).agg(
        F.count("*").alias("n_tokens"),
        join_in_order(F.col("token"), "pos").alias("text"),
        join_in_order(
            F.coalesce(F.col("topic_id").cast("string"), F.lit("?")), "pos"
        ).alias("topics"),
    )


def annotated_documents(states: DataFrame) -> DataFrame:
    """Concatenate each document's :func:`annotated_pages` into one row."""
    documents = annotated_pages(states).groupBy("document_id", "state_id")
    return documents.agg(
        F.sum("n_tokens").alias("n_tokens"),
        join_in_order(F.col("text"), "page").alias("text"),
        join_in_order(F.col("topics"), "page").alias("topics"),
    )


def concordance(
    states: DataFrame, search_terms: DataFrame, width: int = 5
) -> DataFrame:
    """Return each case-insensitive search term match with its topic and ``width`` positions of context on each side.

    Matches are located first, so only the surrounding text is reconstructed.
    """
    window = block_window()

    def build_context(offsets: range) -> Column:
        words = []
        for offset in offsets:
            distance = F.abs(F.lead("pos", offset).over(window) - F.col("pos"))
            words.append(
                F.when(distance <= width, F.lead("token", offset).over(window))
            )
        return F.concat_ws(" ", *words)

    terms = (
        search_terms.filter(all_not_null("word"))
        .select("search_id", lower_case("word").alias("word"))
        .distinct()
    )
    lowercase_tokens = states.select(*POSITION, lower_case("token").alias("word"))
    match_positions = lookup_join(
        lowercase_tokens, terms.select("word").distinct(), ["word"]
    )
    context_tokens = in_blocks(
        corpus(rows_near(states, match_positions, width), "token", "topic_id"),
        behind=width,
        ahead=width,
    )
    with_context = context_tokens.withColumns(
        {
            "left_text": build_context(range(-width, 0)),
            "right_text": build_context(range(1, width + 1)),
        }
    )
    matches = lookup_join(
        with_context.filter("at_home").withColumn("word", lower_case("token")),
        terms,
        ["word"],
    )
    return matches.select(
        "search_id", *POSITION, "token", "topic_id", "left_text", "right_text"
    )


def topic_passages(states: DataFrame, min_length: int = 5) -> DataFrame:
    """Find each state's maximal runs of at least ``min_length`` consecutive positions with the same topic."""
    document_keys = ["state_id", "document_id"]
    window = block_window(["state_id"])

    def is_same_run(offset: int) -> Column:
        adjacent = (F.lead("pos", offset).over(window) - F.col("pos")).eqNullSafe(
            offset
        )
        return adjacent & (F.lead("topic_id", offset).over(window) == F.col("topic_id"))

    rows = in_blocks(
        state_positions(states, "topic_id").filter(all_not_null("topic_id")),
        behind=1,
        ahead=1,
    )
    flagged = rows.withColumns({"starts": ~is_same_run(-1), "ends": ~is_same_run(1)})
    boundaries = flagged.filter(F.col("at_home") & (F.col("starts") | F.col("ends")))

    # Starts and ends alternate, so the matching boundary is in the adjacent row unless the passage spans blocks.
    first_pos = F.when(F.col("starts"), F.col("pos")).otherwise(
        F.lag("pos").over(window)
    )
    last_pos = F.when(F.col("ends"), F.col("pos")).otherwise(F.lead("pos").over(window))
    meets_min_length = F.col("last_pos") - F.col("first_pos") >= min_length - 1
    is_complete = all_not_null("first_pos", "last_pos")
    segments = boundaries.withColumns({"first_pos": first_pos, "last_pos": last_pos})
    segments = segments.filter(~is_complete | (F.col("starts") & meets_min_length))

    # Pair incomplete segments (at most two per block) by document. Each complete one gets its own window partition.
    cross_block_window = Window.partitionBy(
        *document_keys, "topic_id", F.when(is_complete, F.col("pos"))
    ).orderBy("pos")
    passages = segments.withColumn(
        "last_pos", F.coalesce("last_pos", F.lead("pos").over(cross_block_window))
    )
    return passages.filter(meets_min_length).select(
        *document_keys, "first_pos", "last_pos", "topic_id"
    )


def topic_phrases(
    states: DataFrame, n_phrases: int = 20, max_words: int = 3
) -> DataFrame:
    """Return each topic's most frequent n-grams per length from 2 to ``max_words``. All words must share the topic."""
    if max_words < 2:
        raise ValueError(f"a phrase has at least 2 words, not {max_words}")
    window = block_window(["state_id", "cohort"])

    phrase, phrases = F.col("token"), []
    for offset in range(1, max_words):
        adjacent = F.lead("pos", offset).over(window) - F.col("pos") == offset
        same_topic = F.lead("topic_id", offset).over(window) == F.col("topic_id")
        phrase = F.when(
            adjacent & same_topic,
            F.concat(phrase, F.lit(" "), F.lead("token", offset).over(window)),
        )
        phrases.append(
            F.struct(F.lit(offset + 1).alias("n_words"), phrase.alias("phrase"))
        )

    def extract_phrases(blocks: DataFrame) -> DataFrame:
        rows = state_positions(blocks, "topic_id", "token", per_block=True)
        words = rows.filter(all_not_null("topic_id") & is_word(F.col("token")))
        with_phrases = words.withColumn("phrases", F.array(*phrases)).filter("at_home")
        return with_phrases.select("topic_id", F.inline("phrases")).filter(
            all_not_null("phrase")
        )

    # States share the same text, so map-side aggregation combines many of a block's phrases before the shuffle.
    occurrences = reduce(
        DataFrame.union, map(extract_phrases, by_block(states, ahead=max_words - 1))
    )
    counts = occurrences.groupBy("topic_id", "n_words", "phrase").agg(
        F.count("*").alias("n")
    )
    top = top_per_group(
        counts, ["topic_id", "n_words"], [F.desc("n"), "phrase"], n_phrases
    )
    return top.select("topic_id", "n_words", "rank", "phrase", "n")
