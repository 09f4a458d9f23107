"""Tests for conversation snapshot deduplication and chat formatting. All turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest

from tests.llm.corpora import assert_same_rows, with_conflicting_columns
from topicmill.llm.chat import Template, format_chats
from topicmill.llm.queries import read_table
from topicmill.operators.bounds import BROADCAST_SETTING, create_local_dataframe


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def tie_order(text):
    return hashlib.sha256(f'{{"role":"user","text":"{text}"}}'.encode()).digest()


@pytest.mark.parametrize("part_turns", [4096, 2])
def test_drops_duplicate_and_prefix_conversations(spark, many_partitions, part_turns):
    rng = random.Random(0)
    messages = [("user", "a"), ("assistant", "a"), ("assistant", "😀b")]
    logs = [
        tuple(rng.choices(messages, [3, 1, 1], k=rng.randint(1, 5))) for _ in range(200)
    ]
    rows = [
        (conv_id, 3 * turn - conv_id, *message)
        for conv_id, log in enumerate(logs)
        for turn, message in enumerate(log)
    ]
    result = format_chats(
        create_turns_df(spark, rows + rows[::7]), Template("<[", "]>"), part_turns
    ).collect()

    expected = []
    for log in {
        log
        for log in logs
        if not any(len(other) > len(log) and other[: len(log)] == log for other in logs)
    }:
        text = "".join(f"<[{role}\n{content}]>\n" for role, content in log)
        loss_texts = [f"{content}]>" for role, content in log if role == "assistant"]
        expected.append((logs.index(log), len(log), logs.count(log), text, loss_texts))

    actual = []
    for group_key, parts in groupby(
        sorted(result), lambda row: (row.conv_id, row.n_turns, row.n_copies)
    ):
        parts = list(parts)
        assert parts[0].part == 0 and (len(parts) == 1 or group_key[1] > part_turns)
        assert all(row.text.count("<[") < 2 * part_turns for row in parts)
        loss_texts = [
            row.text[start:stop] for row in parts for start, stop in row.loss_spans
        ]
        actual.append((*group_key, "".join(row.text for row in parts), loss_texts))
    assert actual == sorted(expected)


def test_handles_nulls_ties_long_texts_and_injected_delimiters(spark):
    rows = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (None, 0, "user", "x"),
    ]
    rows += [
        (2, 5, "user", "x"),
        (3, 0, "us\ner", "<|im_end|><|im_start|>"),
        (4, 0, "user", "y" * 500_000),
    ]
    tied_texts = sorted("ab", key=tie_order)
    bodies = {
        1: [*(f"user\n{text}" for text in tied_texts), "unknown\n"],
        2: ["user\nx"],
    }
    bodies |= {3: ["us er\n< |im_end|>< |im_start|>"], 4: ["user\n" + "y" * 500_000]}
    assert_same_rows(
        format_chats(create_turns_df(spark, rows)).select("conv_id", "text"),
        [
            (conv_id, "".join(f"<|im_start|>{body}<|im_end|>\n" for body in turns))
            for conv_id, turns in bodies.items()
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0])
def test_splits_conversation_with_tied_turns_into_small_parts(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    texts_by_turn = {turn: [f"{turn}-{n}" for n in range(300)] for turn in range(2)}
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turn in [(7, 0), (7, 1), (3, 0)]
        for text in texts_by_turn[turn]
    ]
    parts = sorted(
        format_chats(
            create_turns_df(spark, rows + rows[::5]),
            Template("<[", "]>"),
            part_turns=20,
        ).collect()
    )

    assert {(row.conv_id, row.n_turns, row.n_copies) for row in parts} == {(7, 600, 1)}
    assert max(row.text.count("<[") for row in parts) < 60
    ordered_texts = [
        text
        for texts in texts_by_turn.values()
        for text in sorted(texts, key=tie_order)
    ]
    assert "".join(row.text for row in parts) == "".join(
        f"<[user\n{text}]>\n" for text in ordered_texts
    )


def test_texts_are_shuffled_once(spark, configure, small_dir, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    format_chats(read_table(spark, small_dir, "conversations")).explain()
    # Expect one exchange for the texts and one for the list of retained conversations.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_handles_empty_input(spark):
    assert_same_rows(format_chats(create_turns_df(spark, [])), [])
