"""Score texts using prediction by partial matching (PPM; Cleary and Witten, 1984) with Moffat's escape method C.

Each byte is predicted from the longest context in which it was observed. Backing off from a longer context incurs an
escape probability and excludes that context's observed bytes from the shorter ones. The model is static: counts are
not updated during scoring.

The trie is stored as a table with one row per context and next byte, packed into a big-endian integer. Each node has
at most 256 children, so the joins and window functions that build it have no hot keys.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.batches import LOWER_CASE, flatten
from topicmill.llm.rows import ROW_KEY_COLUMNS
from topicmill.llm.scoring import Tokenizer, merge_counts, count_units, sum_scores
from topicmill.storage.scratch import stage

SYMBOLS = 256
MAX_ORDER = 6
BOUNDARY = b"\xff"
"""Sentinel byte that never occurs in UTF-8. Marks the end of each text and left-pads the contexts at its start."""


def context_counts(
    docs: DataFrame, order: int = 4, train_filter: Column | None = None
) -> DataFrame:
    """Return the deepest trie level as ``unit, n, uses``. Save it and pass it as ``pretrained`` to score other corpora."""
    return count_units(
        docs, _units(order), F.lit(True) if train_filter is None else train_filter
    )


def ppm_scores(
    docs: DataFrame,
    train_filter: Column,
    order: int = 4,
    pretrained: DataFrame | None = None,
) -> DataFrame:
    """Return ``row_id, row_hash, score, bits_per_byte`` for use with :func:`topicmill.llm.rows.join_row_results`.

    ``score`` is the log10 probability of a text's ASCII-lowercased UTF-8 bytes and its end-of-text marker. The model
    uses contexts of up to ``order`` bytes. It is trained on the rows matching ``train_filter``, combined with any
    ``pretrained`` :func:`context_counts` of the same order.

    Null text is scored as an empty string, using only the end-of-text marker. Duplicate rows each count in training.
    With no training data, every byte costs 8 bits.
    """
    counts = context_counts(docs, order, train_filter)
    if pretrained is not None:
        counts = merge_counts(
            counts.unionByName(pretrained.select("unit", "n", F.lit(0).alias("uses")))
        )
    model = _probabilities(stage(counts, "contexts"), order).withColumn(
        "score", F.log10("p")
    )
    bits = -F.col("score") / F.log10(F.lit(2)) / F.col("n_units")
    return sum_scores(docs, _units(order), model).select(
        *ROW_KEY_COLUMNS, "score", bits.alias("bits_per_byte")
    )


def _probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Add ``p`` (the byte's probability) and ``mass`` (its context's total count, including escapes) to a trie level."""
    if order == 0:
        nodes = counts.withColumns(
            {
                "n_below": F.lit(1),
                "mass_below": F.lit(SYMBOLS),
                "p_below": F.lit(1 / SYMBOLS),
            }
        )
    else:
        suffix = F.col("unit").bitwiseAND(SYMBOLS**order - 1)
        backoff = _probabilities(
            stage(merge_counts(counts.withColumn("unit", suffix)), "contexts"),
            order - 1,
        )
        backoff = backoff.selectExpr(
            "unit AS shorter", "n AS n_below", "mass AS mass_below", "p AS p_below"
        )
        nodes = counts.withColumn("shorter", suffix).join(backoff, "shorter")

    by_context = Window.partitionBy(F.shiftright("unit", 8))
    is_observed = F.col("n") > 0
    escapes = F.count_if(is_observed).over(by_context)
    mass = F.sum("n").over(by_context) + escapes
    # Bytes observed in this context also occur in the lower-order one, so excluding them only renormalizes the rest.
    excluded = F.sum(F.when(is_observed, F.col("n_below"))).over(by_context)
    backoff_prob = (
        escapes
        / mass
        * F.col("p_below")
        * F.col("mass_below")
        / (F.col("mass_below") - excluded)
    )
    p = (
        F.when(is_observed, F.col("n") / mass)
        .when(escapes > 0, backoff_prob)
        .otherwise(F.col("p_below"))
    )
    return stage(
        nodes.select("unit", "n", "uses", mass.alias("mass"), p.alias("p")), "trie"
    )


def _units(order: int) -> Tokenizer:
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
    return Tokenizer("long", partial(_encode_byte_contexts, order))


def _encode_byte_contexts(order: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte, including end-of-text markers, into an integer with its ``order`` preceding bytes."""
    data, offsets = flatten(texts, BOUNDARY)
    padded = np.concatenate([np.zeros(7, np.uint8), LOWER_CASE[data]])
    packed = np.ndarray(len(data), ">i8", padded, strides=(1,)) & (
        SYMBOLS ** (order + 1) - 1
    )
    for context_length in range(order):
        pad_positions = (offsets[:-1] + context_length)[
            np.diff(offsets) > context_length
        ]
        packed[pad_positions] |= SYMBOLS ** (order + 1) - SYMBOLS ** (
            context_length + 1
        )
    return pa.array(packed), offsets
