"""Count the units (words or byte strings) in a corpus and sum their model scores without shuffling the texts.

A model has one row per distinct unit, so it grows with the corpus. The most frequent units, up to the broadcast budget,
are looked up map-side. The remaining units, none of which can be a hot key, go through a shuffle join.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.batches import split_batches
from topicmill.llm.rows import ROW_KEY_COLUMNS, keyed_texts
from topicmill.operators.bounds import broadcast_budget, collect_bounded
from topicmill.storage.scratch import stage

CHUNK_BYTES = 2 * 2**20
TALLY_ROWS = 2**19
"""A task merges its partial counts above this many rows, and flushes them if more than half this many remain."""


class Tokenizer(NamedTuple):
    """A unit's Spark type and a function that splits texts into a flat array of units plus per-text offsets.

    Every text must produce at least one unit.
    """

    kind: str
    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def count_units(docs: DataFrame, tokenizer: Tokenizer, is_train: Column) -> DataFrame:
    """Return ``unit, n, uses``: each unit's count in rows where ``is_train`` is true, and its count in all rows."""

    def merge_partials(partials: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(partials)
            .group_by("unit", use_threads=False)
            .aggregate([("n", "sum"), ("uses", "sum")])
        )
        return sums.select(["unit", "n_sum", "uses_sum"]).rename_columns(
            ["unit", "n", "uses"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for chunk, vocab, unit_ids, offsets in _dictionary_encode_batches(
            batches, tokenizer
        ):
            held_out = np.repeat(
                ~chunk["learn"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            total_counts = np.bincount(unit_ids)
            train_counts = total_counts - np.bincount(
                unit_ids[held_out], minlength=len(total_counts)
            )
            partials.append(
                pa.table({"unit": vocab, "n": train_counts, "uses": total_counts})
            )
            if sum(map(len, partials)) > TALLY_ROWS:
                partials = [merge_partials(partials)]
                if len(partials[0]) > TALLY_ROWS // 2:
                    yield from partials.pop().to_batches(2**16)
        if partials:
            yield from merge_partials(partials).to_batches(2**16)

    texts = keyed_texts(docs, F.coalesce(is_train, F.lit(False)).alias("learn")).drop(
        *ROW_KEY_COLUMNS
    )
    return merge_counts(
        texts.mapInArrow(count_partition, f"unit {tokenizer.kind}, n long, uses long")
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum partial ``unit, n, uses`` counts into one row per unit."""
    return counts.groupBy("unit").agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses")
    )


def sum_scores(docs: DataFrame, tokenizer: Tokenizer, model: DataFrame) -> DataFrame:
    """Return ``row_id, row_hash, n_units, n_known, score`` per distinct row. A unit is known if its ``n`` is positive.

    ``model`` must be a materialized ``unit, n, uses, score`` table that covers every unit in ``docs``.
    """
    model = model.select("unit", "uses", (F.col("n") > 0).alias("known"), "score")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        _collect_most_frequent_units(model)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, vocab, unit_ids, offsets in _dictionary_encode_batches(
            batches, tokenizer
        ):
            matches = pc.index_in(broadcast_model.value["unit"], vocab)
            entries = broadcast_model.value.filter(matches.is_valid())
            hit_ids = matches.drop_null().to_numpy()
            scores = np.zeros(len(vocab))
            is_known = np.zeros(len(vocab), bool)
            is_rare = np.ones(len(vocab), bool)
            scores[hit_ids], is_known[hit_ids], is_rare[hit_ids] = (
                entries["score"].to_numpy(),
                entries["known"].to_numpy(),
                False,
            )

            n_known = np.add.reduceat(is_known[unit_ids], offsets[:-1], dtype=np.int64)
            sums = [
                np.diff(offsets),
                n_known,
                np.add.reduceat(scores[unit_ids], offsets[:-1]),
            ]
            yield pa.record_batch(
                [
                    *chunk.select(ROW_KEY_COLUMNS).columns,
                    pa.nulls(len(chunk), vocab.type),
                    *sums,
                ],
                output_cols,
            )

            rare_positions = np.flatnonzero(is_rare[unit_ids])
            pair_ids = (np.searchsorted(offsets, rare_positions, "right") - 1) * len(
                vocab
            ) + unit_ids[rare_positions]
            pair_ids, counts = np.unique(pair_ids, return_counts=True)
            row_keys = chunk.select(ROW_KEY_COLUMNS).take(pair_ids // len(vocab))
            rare_units = vocab.take(pair_ids % len(vocab))
            yield pa.record_batch(
                [
                    *row_keys.columns,
                    rare_units,
                    counts,
                    np.zeros_like(counts),
                    np.zeros(len(pair_ids)),
                ],
                output_cols,
            )

    # Each text produces one row with a null unit holding its map-side totals, plus one row per rare unit.
    output_cols = [*ROW_KEY_COLUMNS, "unit", "n_units", "n_known", "score"]
    schema = f"row_id long, row_hash long, unit {tokenizer.kind}, n_units long, n_known long, score double"
    partial_scores = stage(
        keyed_texts(docs).mapInArrow(score_partition, schema), "scores"
    )
    broadcast_model.unpersist()

    rare_scores = partial_scores.select(*ROW_KEY_COLUMNS, "unit", "n_units").join(
        model, "unit"
    )
    known_count = F.when(F.col("known"), F.col("n_units"))
    weighted_score = F.col("score") * F.col("n_units")
    rare_totals = rare_scores.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sum(known_count).alias("more_known"),
        F.sum(weighted_score).alias("more_score"),
    )
    max_exprs = (F.max(name).alias(name) for name in output_cols[3:])
    map_side_totals = (
        partial_scores.filter(F.col("unit").isNull())
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.count("*").alias("copies"), *max_exprs)
    )
    return map_side_totals.join(rare_totals, ROW_KEY_COLUMNS, "left").selectExpr(
        *ROW_KEY_COLUMNS,
        "n_units",
        "n_known + coalesce(more_known div copies, 0) AS n_known",
        "score + coalesce(more_score / copies, 0) AS score",
    )


def _dictionary_encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield each chunk with its distinct units, the dictionary index of each occurrence, and per-text offsets."""
    for chunk in split_batches(batches, CHUNK_BYTES):
        units, offsets = tokenizer.split(chunk["text"])
        units = units.dictionary_encode()
        yield chunk, units.dictionary, units.indices.to_numpy(), offsets


def _collect_most_frequent_units(model: DataFrame) -> pa.Table:
    """Collect the most frequent units, capped at a quarter of the broadcast budget as each worker holds a copy."""
    tier = F.floor(F.log2("uses") * 4)
    unit_bytes = (
        F.octet_length("unit") + 4
        if dict(model.dtypes)["unit"] == "binary"
        else F.lit(8)
    )
    used_units = model.filter(F.col("uses") > 0)
    tier_sizes = sorted(
        collect_bounded(
            used_units.groupBy(tier).agg(F.sum(unit_bytes + 9)), 4 * 64, "tiers"
        ),
        reverse=True,
    )
    budget = broadcast_budget(model.sparkSession) // 4
    top_tiers = [
        row[0]
        for row, total in zip(tier_sizes, accumulate(row[1] for row in tier_sizes))
        if total <= budget
    ]
    return (
        used_units.filter(tier.isin(top_tiers)).drop("uses").toArrow().combine_chunks()
    )
