"""Deduplicate phrases across a corpus using sharded Aho-Corasick automata (Aho and Corasick, 1975).

Phrases are sharded by anchor (see :mod:`topicmill.llm.pieces`). Documents are split into pieces, and each piece is
routed to the only shard that can contain its phrases, so total work doesn't grow with the number of shards. Each shard
verifies its duplicate phrases by exact match, compiles them into an automaton, and streams its pieces through it.
"""

from collections import Counter
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.batches import RollingHash, expand_counts
from topicmill.llm.expressions import SPACE, SPANS_TYPE, WORD, span_gaps, let
from topicmill.llm.pieces import (
    BUCKET_PIECES,
    SearchConfig,
    Windows,
    covered_spans,
    find_duplicate_windows,
)
from topicmill.llm.rows import ROW_KEY_COLUMNS, pack, row_key, unpack
from topicmill.operators.bounds import broadcast_if_small
from topicmill.storage.scratch import stage

ANCHOR_WORDS = 8
SHARD_PIECES = 64
"""Keeps automata small: child lookup is a linear scan, and the root has one child per distinct first word."""

# Each shard dictionary-encodes its words as single code points above the surrogate range.
FIRST_LETTER = 0xE000
LETTERS = 0x110000 - FIRST_LETTER


def remove_repeated_phrases(
    docs: DataFrame, min_words: int = 20, bucket_pieces: int = BUCKET_PIECES
) -> DataFrame:
    """Remove every word covered by a phrase of ``min_words`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by id, then by start
    offset within a text; different texts with the same id have an arbitrary but deterministic order. Duplicates are
    detected on the input, before any removal.

    Returns every row of ``docs`` with ``removed_spans`` (the merged spans removed, as word offsets into the input) and
    an updated ``text``, in which each remaining word keeps its trailing whitespace.

    Null text stays null. Duplicate rows tie in the ordering, so they get the same result. See :mod:`topicmill.llm` for
    how null ids and other columns are handled.
    """
    windows = Windows(min_words, min(ANCHOR_WORDS, (min_words + 1) // 2), of_words=True)
    max_encodable = LETTERS // (4 * min_words)
    matcher = partial(_locate_phrases, RollingHash(), min_words)
    config = SearchConfig(
        windows,
        matcher,
        min(SHARD_PIECES, max_encodable),
        min(bucket_pieces, max_encodable),
    )
    duplicates = find_duplicate_windows(docs, config).filter(~F.col("earliest"))
    spans = broadcast_if_small(stage(covered_spans(duplicates, min_words), "spans"))

    text = F.col("row.text")
    return unpack(
        pack(docs, *row_key()).join(spans, ROW_KEY_COLUMNS, "left"),
        text=F.when(F.col("spans").isNull(), text).otherwise(
            _remove_word_spans(text, F.col("spans"))
        ),
        removed_spans=F.coalesce("spans", F.array().cast(SPANS_TYPE)),
    )


def _locate_phrases(
    hasher: RollingHash, length: int, pieces: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = pc.split_pattern(pieces["body"], " ")
    offsets = words.offsets.to_numpy()
    code_points = (
        words.flatten().dictionary_encode().indices.to_numpy() + FIRST_LETTER
    ).astype("<u4")
    encoded_text = code_points.tobytes().decode("utf-32-le")

    rows, starts = expand_counts(np.diff(offsets) - length + 1)
    positions = offsets[rows] + starts
    copies = pieces["copies"].to_numpy()[rows]
    hash_ids = np.unique(
        hasher.of_windows(code_points, length)[positions], return_inverse=True
    )[1]
    is_candidate = np.bincount(hash_ids, copies)[hash_ids] > 1
    candidate_positions = np.repeat(
        positions[is_candidate], np.minimum(copies[is_candidate], 2)
    )
    counts = Counter(
        [encoded_text[pos : pos + length] for pos in candidate_positions.tolist()]
    )

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_id, phrase in enumerate(
        phrase for phrase, count in counts.items() if count > 1
    ):
        automaton.add_word(phrase, phrase_id)
    automaton.make_automaton()

    matches = chain.from_iterable(
        automaton.iter(encoded_text) if len(automaton) else ()
    )
    end_positions, phrase_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
    rows = np.searchsorted(offsets, end_positions, "right") - 1
    starts = end_positions - (length - 1) - offsets[rows]
    in_bounds = starts >= 0
    return rows[in_bounds], starts[in_bounds], phrase_ids[in_bounds]


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        gaps = span_gaps(spans, F.size(words))
        parts = F.transform(
            gaps,
            lambda gap: F.slice(words, gap["start"] + 1, gap["stop"] - gap["start"]),
        )
        return F.array_join(F.flatten(parts), "")

    return let(
        F.regexp_extract_all(text, F.lit(f"{WORD}[{SPACE}]*"), 0), join_remaining_words
    )
