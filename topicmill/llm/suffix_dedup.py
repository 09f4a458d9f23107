"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

:mod:`topicmill.llm.pieces` aligns equal substrings on their anchor. Each task then sorts the suffixes that start at the
anchors and the reversed prefixes that end there. Two substrings that start ``t`` bytes before their anchors are equal
if they share a longest common prefix (LCP) interval of depth ``t`` in the prefix array and one of the remaining depth
in the suffix array. Duplicate word sequences are found the same way, with each word encoded as an integer id.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.batches import (
    split_batches,
    find_words,
    flatten,
    run_starts,
    expand_counts,
)
from topicmill.llm.expressions import SPANS_TYPE, span_gaps, let, merge_spans, span
from topicmill.llm.pieces import (
    BUCKET_PIECES,
    SearchConfig,
    Windows,
    covered_spans,
    find_duplicate_windows,
)
from topicmill.llm.rows import ROW_KEY_COLUMNS, keyed_texts, pack, row_key, unpack
from topicmill.llm.suffix_sort import SuffixSorter
from topicmill.operators.bounds import broadcast_if_small
from topicmill.storage.scratch import stage

ANCHOR_BYTES = 64
ANCHOR_WORDS = 12
CHUNKS_PER_SHARD = 1024


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = False,
    bucket_pieces: int = BUCKET_PIECES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Texts are treated as UTF-8. Matches are computed on the original input. They may overlap or occur within a single
    document, but never cross document boundaries. All occurrences are removed unless ``keep_first`` is set, which keeps
    the one with the lowest id and start offset.

    Returns every row of ``docs`` with ``removed_spans`` (the merged removed ranges, as input byte offsets),
    ``kept_bytes`` (the remaining bytes) and an updated ``text``: those bytes without any partially removed characters.

    A passage of many short words can be shorter than ``min_bytes``. If ``min_words`` is set, sequences of that many
    words that occur more than once in the input are also removed from ``text``, ignoring differences in ASCII
    whitespace. ``passage_spans`` holds their merged ranges as input byte offsets. These may overlap ``removed_spans``,
    which, like ``kept_bytes``, reflects only the ``min_bytes`` matches.

    A null text stays null and has empty ``kept_bytes``. Identical rows count as duplicates of each other, so their text
    is removed if it is long enough; with ``keep_first`` they all get the same result. See :mod:`topicmill.llm` for how
    ids and other columns are handled.
    """
    byte_windows = Windows(
        min_bytes, min(ANCHOR_BYTES, (min_bytes + 1) // 2), of_words=False
    )
    packed = pack(docs, *row_key()).join(
        _find_duplicate_spans(docs, byte_windows, keep_first, bucket_pieces),
        ROW_KEY_COLUMNS,
        "left",
    )

    text = F.col("row.text")
    spans = F.col("spans")
    empty_spans = F.array().cast(SPANS_TYPE)
    remaining_text = F.when(spans.isNull(), F.coalesce(text, F.lit(""))).otherwise(
        _remove_spans(text, spans, False)
    )
    results = {
        "removed_spans": F.coalesce(spans, empty_spans),
        "kept_bytes": remaining_text.cast("binary"),
    }
    spans_to_remove = results["removed_spans"]
    if min_words is not None:
        word_windows = Windows(
            min_words, min(ANCHOR_WORDS, (min_words + 1) // 2), of_words=True
        )
        passages = _to_byte_spans(
            docs, _find_duplicate_spans(docs, word_windows, keep_first, bucket_pieces)
        )
        packed = packed.join(
            passages.withColumnRenamed("spans", "passages"), ROW_KEY_COLUMNS, "left"
        )
        results["passage_spans"] = F.coalesce("passages", empty_spans)
        spans_to_remove = _merge_spans(spans_to_remove, results["passage_spans"])
    return unpack(
        packed,
        text=F.when(F.size(spans_to_remove) == 0, text).otherwise(
            _remove_spans(text, spans_to_remove, True)
        ),
        **results
    )


def _find_duplicate_spans(
    docs: DataFrame, windows: Windows, keep_first: bool, bucket_pieces: int
) -> DataFrame:
    matcher = partial(_find_duplicate_substrings, SuffixSorter(), windows)
    duplicates = find_duplicate_windows(
        docs, SearchConfig(windows, matcher, CHUNKS_PER_SHARD, bucket_pieces)
    )
    if keep_first:
        duplicates = duplicates.filter(~F.col("earliest"))
    return broadcast_if_small(stage(covered_spans(duplicates, windows.length), "spans"))


def _to_byte_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Convert word spans to byte spans, from the start of the first word to the end of the last."""

    def compute_byte_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = find_words(chunk["text"])
            word_spans = chunk["spans"].flatten()
            row_indices = expand_counts(
                pc.list_value_length(chunk["spans"]).to_numpy()
            )[0]
            starts = words.starts[
                words.bounds[row_indices] + word_spans.field("start").to_numpy()
            ]
            stops = words.stops[
                words.bounds[row_indices] + word_spans.field("stop").to_numpy() - 1
            ]
            text_offsets = flatten(chunk["text"], b" ")[1][row_indices]
            key_cols = {name: chunk[name].take(row_indices) for name in ROW_KEY_COLUMNS}
            yield pa.record_batch(
                key_cols | {"start": starts - text_offsets, "n_windows": stops - starts}
            )

    schema = "row_id long, row_hash long, start long, n_windows long"
    byte_ranges = (
        keyed_texts(docs)
        .join(spans, ROW_KEY_COLUMNS)
        .mapInArrow(compute_byte_offsets, schema)
    )
    return broadcast_if_small(stage(covered_spans(byte_ranges, 1), "passages"))


def _find_duplicate_substrings(
    sorter: SuffixSorter, windows: Windows, pieces: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = (
        _encode_words(pieces["body"]) if windows.of_words else flatten(pieces["body"])
    )
    anchor_offsets = pieces["lead"].to_numpy().astype(np.int64)
    anchors = offsets[:-1] + anchor_offsets
    bucket_sizes = np.diff(run_starts(pieces["bucket"].to_numpy()), append=len(pieces))

    def sort_suffixes(
        symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        raw_bytes = np.ascontiguousarray(symbols).view(np.uint8)
        itemsize = symbols.itemsize
        order, lcp = sorter.sort(
            raw_bytes, starts * itemsize, lengths * itemsize, bucket_sizes
        )
        return order, lcp // itemsize

    rows, starts = expand_counts(np.diff(offsets) - windows.length + 1)
    prefix_lengths = anchor_offsets[rows] - starts
    left_intervals = _find_lcp_intervals(
        *sort_suffixes(data[::-1], len(data) - anchors, anchor_offsets),
        rows,
        prefix_lengths
    )
    right_intervals = _find_lcp_intervals(
        *sort_suffixes(data, anchors, offsets[1:] - anchors),
        rows,
        windows.length - prefix_lengths
    )

    substring_ids = (
        pa.array(
            (prefix_lengths * len(pieces) + left_intervals) * len(pieces)
            + right_intervals
        )
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_duplicate = (np.bincount(substring_ids, pieces["copies"].to_numpy()[rows]) > 1)[
        substring_ids
    ]
    return rows[is_duplicate], starts[is_duplicate], substring_ids[is_duplicate]


def _encode_words(bodies: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words of all pieces, returning the word ids and per-piece offsets."""
    words = pc.split_pattern(bodies, " ")
    return (
        words.flatten().dictionary_encode().indices.to_numpy(),
        words.offsets.to_numpy(),
    )


def _find_lcp_intervals(
    order: np.ndarray, lcp: np.ndarray, suffixes: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """For each suffix and depth, return the id of the LCP interval whose suffixes share a prefix of that length."""
    interval_ids = np.cumsum(
        lcp[:, None] < np.arange(depths.max() + 1), axis=0, dtype=np.int32
    )
    return interval_ids[np.argsort(order)[suffixes], depths] - 1


def _merge_spans(left: Column, right: Column) -> Column:
    """Merge two span arrays into maximal non-overlapping spans."""
    all_spans = F.concat(left, right)
    # Zipping the sorted starts with the sorted stops preserves coverage and eliminates nested spans.
    return merge_spans(
        F.zip_with(
            F.sort_array(all_spans["start"]), F.sort_array(all_spans["stop"]), span
        )
    )


def _remove_spans(text: Column, spans: Column, align_to_chars: bool) -> Column:
    def align_offset(data: Column, offset: Column, step: int) -> Column:
        """Move ``offset`` to the nearest UTF-8 character boundary in direction ``step``, if alignment is enabled."""
        candidates = F.array(*(offset + step * distance for distance in range(4)))
        boundaries = F.filter(
            candidates,
            lambda pos: ~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"),
        )
        return F.coalesce(F.get(boundaries, 0), offset) if align_to_chars else offset

    def extract_segment(data: Column, gap: Column) -> Column:
        start = align_offset(data, gap["start"], 1)
        stop = align_offset(data, gap["stop"], -1)
        return F.substring(data, start + 1, stop - start).cast("string")

    def concat_segments(data: Column) -> Column:
        return F.array_join(
            F.transform(
                span_gaps(spans, F.length(data)), lambda gap: extract_segment(data, gap)
            ),
            "",
        )

    return let(text.cast("binary"), concat_segments)
