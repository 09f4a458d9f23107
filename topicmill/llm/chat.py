"""Deduplicate chat logs and render them for training.

A service that logs the full history on every request produces many snapshots of each conversation. Each turn gets a
rolling hash of the turns up to it, and a conversation whose final hash matches a prefix of another is such a snapshot.
Deduplication uses only digests; the texts are shuffled once, for rendering.

No task has to hold an entire conversation. Turns are grouped into bounded-size buckets (the ``cell`` column) whose keys
sort in turn order, and only one aggregate row per bucket is combined at the conversation level.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from topicmill.llm.expressions import SPANS_TYPE, span
from topicmill.llm.rows import MAX_ID
from topicmill.operators.bounds import fits_broadcast
from topicmill.operators.skew import lookup_join
from topicmill.storage.scratch import stage

PART_TURNS = 4096
"""Approximate turns per part. Longer conversations are numbered, hashed and rendered in parts, across tasks."""

_CELL = ["conversation", "cell"]
_PART = ["conversation", "part"]
_HASH_COLUMNS = ["lane_0", "lane_1"]


class Template(NamedTuple):
    """Chat template that renders each turn as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame, template: Template = Template(), part_turns: int = PART_TURNS
) -> DataFrame:
    """Deduplicate and render the conversations in a ``conv_id, turn, role, text`` table.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among exact duplicates the lowest id
    is kept, and ``n_copies`` counts them. Returns ``conv_id, part, n_turns, n_copies, text, loss_spans``. Up to
    ``part_turns`` turns produce one row with ``part`` 0; longer conversations continue in later parts. ``loss_spans``
    are the character ranges to train on: each text of the trained role plus its closing marker. To prevent turn
    injection, markers inside a role or text are escaped with a space, and line breaks in a role become spaces.

    Turns are ordered by turn number, which may have gaps; nulls sort last, and ties are broken by a hash of role and
    text. Duplicate rows count once. Null text is treated as empty and a null role as ``unknown``. Rows with a null id
    form one conversation, which has the lowest priority among duplicates. Other columns are ignored, and empty input
    produces empty output.
    """
    if part_turns < 1:
        raise ValueError("a part needs at least one turn")
    # Keep the flag nullable to match the stored key's schema. Otherwise a join would cast it and reshuffle the texts.
    conversation_key = F.struct(
        F.when(F.col("conv_id").isNull(), True).alias("unnamed"), "conv_id"
    )
    turns = turns.select(
        conversation_key.alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(MAX_ID)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = _with_turn_buckets(turns, part_turns)
    digest = _digest(F.col("role"), F.col("text")).alias("digest")
    digests = F.sort_array(F.collect_set(F.struct("turn", digest)))["digest"].alias(
        "digests"
    )
    buckets = stage(turns.groupBy(*_CELL).agg(digests), "cells")

    offsets = buckets.select(
        *_CELL,
        F.sum(F.size("digests"))
        .over(_preceding_rows_window(["conversation"], "cell"))
        .alias("before"),
    )
    offsets = stage(offsets.filter(F.col("before") > 0), "offsets")

    def with_offset_and_part(df: DataFrame) -> DataFrame:
        df = lookup_join(df, offsets, _CELL, "left").fillna({"before": 0})
        return df.withColumn("part", F.expr(f"before div {part_turns}"))

    buckets = with_offset_and_part(buckets)
    dedup_status = stage(
        buckets.select(*_PART)
        .distinct()
        .join(_find_maximal_conversations(buckets), "conversation", "left"),
        "fates",
    )
    superseded = dedup_status.filter(F.col("n_copies").isNull()).select("conversation")
    # Optimization only: avoid shuffling superseded texts, which the final join would drop anyway.
    if fits_broadcast(superseded):
        turns = turns.join(F.broadcast(superseded), "conversation", "left_anti")

    parts = (
        with_offset_and_part(turns)
        .groupBy(*_PART)
        .agg(F.collect_set(F.struct("turn", "role", "text")).alias("messages"))
    )
    parts = parts.join(
        dedup_status.filter(F.col("n_copies").isNotNull()).hint("shuffle_hash"), _PART
    )
    rendered_cols = _render_messages(_sort_messages(F.col("messages")), template)
    return parts.select(
        "conversation.conv_id", "part", "n_turns", "n_copies", *rendered_cols
    )


def _with_turn_buckets(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add the bucket key ``cell``: a block of turn numbers, split by turn and digest range if ties skew the block."""
    block_key = ["conversation", "block"]
    turn_key = ["conversation", "turn"]
    turns = turns.withColumn("block", F.expr(f"turn div {part_turns}"))
    skewed_blocks = stage(
        turns.groupBy(*block_key)
        .count()
        .filter(F.col("count") > 2 * part_turns)
        .drop("count"),
        "crowded",
    )
    range_counts = (
        lookup_join(turns, skewed_blocks, block_key)
        .groupBy(*turn_key)
        .agg(F.ceil(F.count("*") / part_turns).alias("n_ranges"))
    )

    hash_fraction = (
        F.conv(
            F.hex(F.substring(_digest(F.col("role"), F.col("text")), 1, 6)), 16, 10
        ).cast("long")
        / 2**48
    )
    sub_bucket = F.when(
        F.col("n_ranges").isNotNull(),
        F.array("turn", F.floor(hash_fraction * F.col("n_ranges"))),
    )
    joined = lookup_join(turns, stage(range_counts, "ranges"), turn_key, "left")
    return joined.withColumn(
        "cell", F.struct("block", sub_bucket.alias("within"))
    ).drop("block", "n_ranges")


def _find_maximal_conversations(buckets: DataFrame) -> DataFrame:
    """Return ``conversation, n_turns, n_copies`` for distinct conversations that are not a prefix of a longer one.

    The rolling hash is the cumulative XOR of the hashes of each turn and its position, held in two 64-bit columns.
    """

    def explode_turn_hashes(df: DataFrame) -> DataFrame:
        df = df.select("*", F.posexplode("digests").alias("step", "digest")).drop(
            "digests"
        )
        df = df.withColumn("place", F.col("before") + F.col("step"))
        return df.withColumns(
            {name: F.xxhash64(F.lit(name), "place", "digest") for name in _HASH_COLUMNS}
        )

    def cumulative_xor(name: str, window: WindowSpec) -> Column:
        return F.coalesce(F.bit_xor(name).over(window), F.lit(0))

    hash_aggs = [F.bit_xor(name).alias(name) for name in _HASH_COLUMNS]
    bucket_totals = stage(
        explode_turn_hashes(buckets)
        .groupBy(*_CELL)
        .agg(F.count("*").alias("n_turns"), *hash_aggs),
        "totals",
    )
    initial_hash = F.struct(
        *(
            cumulative_xor(
                name, _preceding_rows_window(["conversation"], "cell")
            ).alias(name)
            for name in _HASH_COLUMNS
        )
    )
    turn_hashes = explode_turn_hashes(
        buckets.repartition(*_CELL).join(
            bucket_totals.select(*_CELL, initial_hash.alias("carried")), _CELL
        )
    )
    prefix_hashes = (
        cumulative_xor(name, _preceding_rows_window(_CELL, "place"))
        .bitwiseXOR(F.col("carried")[name])
        .alias(name)
        for name in _HASH_COLUMNS
    )
    prefixes = turn_hashes.select(
        F.col("place").alias("n_turns"), *prefix_hashes
    ).distinct()

    conversation_hashes = bucket_totals.groupBy("conversation").agg(
        F.sum("n_turns").alias("n_turns"), *hash_aggs
    )
    dedup_aggs = F.min("conversation").alias("conversation"), F.count("*").alias(
        "n_copies"
    )
    deduplicated = conversation_hashes.groupBy(*prefixes.columns).agg(*dedup_aggs)
    return deduplicated.join(prefixes, prefixes.columns, "left_anti").drop(
        *_HASH_COLUMNS
    )


def _preceding_rows_window(partition_cols: list[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _digest(role: Column, text: Column) -> Column:
    return F.unhex(
        F.substring(
            F.sha2(F.to_json(F.struct(role.alias("role"), text.alias("text"))), 256),
            1,
            32,
        )
    )


def _sort_messages(messages: Column) -> Column:
    """Sort distinct messages by turn number, computing digests only when needed to break ties."""

    def with_sort_key(message: Column) -> Column:
        digest = _digest(message["role"], message["text"])
        return F.struct(
            message["turn"].alias("turn"),
            digest.alias("digest"),
            message.alias("message"),
        )

    has_unique_turns = F.size(F.array_distinct(messages["turn"])) == F.size(messages)
    return F.when(has_unique_turns, F.sort_array(messages)).otherwise(
        F.sort_array(F.transform(messages, with_sort_key))["message"]
    )


def _render_messages(messages: Column, template: Template) -> list[Column]:
    marker_pattern = "|".join(map(re.escape, (template.opening, template.closing)))

    def escape_markers(text: Column) -> Column:
        return F.regexp_replace(text, f"(?s)(?={marker_pattern}).", "$0 ")

    def render_turn(message: Column) -> Column:
        header = F.concat(
            F.lit(template.opening),
            escape_markers(F.translate(message["role"], "\r\n", "  ")),
            F.lit("\n"),
        )
        body = F.concat(escape_markers(message["text"]), F.lit(template.closing))
        is_trained_role = message["role"] == template.trained_role
        return F.struct(
            header.alias("head"), body.alias("body"), is_trained_role.alias("loss")
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        stop = start + F.length(turn["body"])
        spans = F.when(
            turn["loss"], F.array_append(acc["spans"], span(start, stop))
        ).otherwise(acc["spans"])
        return F.struct((stop + 1).alias("length"), spans.alias("spans"))

    turns = F.transform(messages, render_turn)
    text = F.array_join(
        F.transform(
            turns, lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
        ),
        "",
    )
    initial_acc = F.struct(F.lit(0), F.array()).cast(
        f"struct<length: int, spans: {SPANS_TYPE}>"
    )
    return [
        text.alias("text"),
        F.aggregate(turns, initial_acc, accumulate_spans)["spans"].alias("loss_spans"),
    ]
