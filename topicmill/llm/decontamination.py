"""Find benchmark passages in documents using a prefix-filtered set join (Xiao, Wang, Lin and Yu, "PPJoin", 2008).

A benchmark window is a set of positional shingles. A text that meets the overlap threshold must contain one of the
rarest few, the window's *prefix*, so only those are joined with the corpus. Length and position filters then prune
pairs that cannot align, and the remaining candidates are verified by comparing their words.

Documents are never shuffled. Each task prefilters their shingles with a size-bounded Bloom filter before the join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.batches import (
    BLOCK,
    RollingHash,
    Words,
    split_batches,
    find_words,
    mix_hash_bits,
)
from topicmill.llm.expressions import covered_length, let, merge_spans, span
from topicmill.llm.rows import ROW_KEY_COLUMNS, keyed_texts, pack, row_key, unpack
from topicmill.operators.bounds import broadcast_if_small
from topicmill.operators.skew import lookup_join
from topicmill.storage.scratch import stage

WORD_BYTES = np.array([byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)])

FILTER_BITS_PER_TOKEN = 128
MAX_FILTER_BITS = 2**27
"""Bloom filter size limit. A fuller filter sends more false positives to the join but does not affect the results."""

FILTER_SHIFTS = (0, 18, 36)
PROBE = pa.struct(
    {
        "token": pa.int64(),
        "place": pa.int32(),
        "before": pa.int32(),
        "context": pa.list_(pa.binary()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the row key and ``doc_id, n_words, hit_spans, n_hit, item_ids`` for each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each ``benchmark`` item
    (``item_id, text``) is split into sliding windows of ``window_words`` words; a shorter item is a single window. An
    equally long run of document words matches if it has at least ``min_containment`` of a window's shingles at the same
    positions, so 1 requires an exact match. ``hit_spans`` are the maximal runs of matched words, and ``item_ids`` is
    sorted.

    Documents and items with null text or no words never match. An item with a null id can match but is not listed.
    Duplicate items count once, duplicate documents each get a result row, and other columns are ignored.
    """
    if min(window_words, shingle_words) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "windows and shingles need at least one word, and min_containment must lie in (0, 1]"
        )

    windows = stage(_item_windows(benchmark, window_words, shingle_words), "windows")
    texts = keyed_texts(docs, F.col("doc_id").cast("long"))
    prefixes = stage(
        _select_prefix_shingles(windows, texts, shingle_words, min_containment),
        "prefixes",
    )
    prefiltered = stage(
        _prefilter_texts(
            texts, _build_bloom_filter(prefixes), window_words, shingle_words
        ),
        "probes",
    )

    probes = prefiltered.select(*ROW_KEY_COLUMNS, "n_words", F.inline("probes"))
    length = F.size("words")
    start = F.col("place") - F.col("offset")
    candidates = lookup_join(probes, prefixes, ["token"]).filter(
        length <= F.col("n_words")
    )
    in_bounds = start.between(0, F.col("n_words") - length)
    aligned_words = F.slice("context", F.col("before") - F.col("offset") + 1, length)
    overlap = F.when(
        in_bounds,
        let(
            aligned_words,
            lambda doc_words: _count_shared_shingles(
                doc_words, F.col("words"), shingle_words
            ),
        ),
    )
    hits = candidates.filter(overlap >= F.col("needed")).select(
        *ROW_KEY_COLUMNS, "window", span(start, start + length).alias("span")
    )
    hits = stage(hits, "hits")

    positions = hits.select(
        *ROW_KEY_COLUMNS,
        F.explode(F.sequence("span.start", F.col("span.stop") - 1)).alias("place"),
    )
    hit_words = positions.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set(span(F.col("place"), F.col("place") + 1)).alias("hit")
    )
    hit_items = lookup_join(
        hits.select(*ROW_KEY_COLUMNS, "window").distinct(),
        windows.select("window", "item_id"),
        ["window"],
    )
    item_ids = hit_items.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )

    report = prefiltered.filter(F.col("probes").isNull()).join(
        hit_words.join(item_ids, ROW_KEY_COLUMNS), ROW_KEY_COLUMNS, "left"
    )
    report = report.withColumns(
        {
            "hit_spans": merge_spans(F.col("hit")),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )
    return report.select(
        *ROW_KEY_COLUMNS,
        "doc_id",
        "n_words",
        "hit_spans",
        covered_length("hit_spans").alias("n_hit"),
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination` and return the rest unchanged."""
    report = find_contamination(
        docs, benchmark, window_words, shingle_words, min_containment
    )
    contaminated = stage(
        report.filter(F.col("n_hit") > 0).select(*ROW_KEY_COLUMNS), "contaminated"
    )
    return unpack(
        pack(docs, *row_key()).join(
            broadcast_if_small(contaminated), ROW_KEY_COLUMNS, "left_anti"
        )
    )


def _item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return ``item_id, words, tokens, window``: each window with its shingle hashes and a digest of its words."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words, tokens in _iter_shingle_hashes(batches, shingle_words):
            windows = [
                (item_index, window_start, min(window_words, stop - window_start))
                for item_index, (start, stop) in enumerate(
                    zip(words.bounds.tolist(), words.bounds[1:].tolist())
                )
                for window_start in range(
                    start, min(stop, max(stop - window_words, start) + 1)
                )
            ]
            for block_start in range(0, len(windows), BLOCK):
                block = windows[block_start : block_start + BLOCK]
                word_lists = [words.between(start, start + n) for _, start, n in block]
                hashes = [
                    tokens[size := min(n, shingle_words)][start : start + n - size + 1]
                    for _, start, n in block
                ]
                item_ids = chunk["item_id"].take(
                    [item_index for item_index, _, _ in block]
                )
                yield pa.record_batch(
                    {"item_id": item_ids, "words": word_lists, "tokens": hashes}
                )

    texts = benchmark.select(
        "item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    schema = f"item_id {texts.schema[0].dataType.simpleString()}, words array<binary>, tokens array<long>"
    digest = F.unhex(
        F.sha2(F.array_join(F.col("words").cast("array<string>"), " "), 256)
    )
    return texts.mapInArrow(generate_windows, schema).withColumn("window", digest)


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return ``token, offset, window, words, needed`` for each distinct window's rarest shingles in the corpus."""
    min_overlap = F.greatest(
        F.ceil(F.round(F.size("tokens") * min_containment, 9)), F.lit(1)
    )
    shingle_sets = windows.select("window", "words", "tokens").distinct()
    shingle_sets = shingle_sets.withColumns(
        {"needed": min_overlap, "prefix": F.size("tokens") - min_overlap + 1}
    )
    shingles = shingle_sets.select(
        "window",
        "words",
        "needed",
        "prefix",
        F.posexplode("tokens").alias("offset", "token"),
    )
    bloom_filter = _build_bloom_filter(
        windows.select(F.explode("tokens").alias("token"))
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, tokens in _iter_shingle_hashes(batches, shingle_words):
            candidates = np.concatenate(
                [
                    hashes[_probe_bloom_filter(hashes, bloom_filter.value)]
                    for hashes in tokens.values()
                ]
            )
            yield pa.record_batch(
                list(np.unique(candidates, return_counts=True)), ["token", "n"]
            )

    counts = (
        texts.select("text")
        .mapInArrow(count_shingles, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    rank_window = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("n"), "token", "offset"
    )
    ranked = lookup_join(
        shingles, stage(counts, "rarity"), ["token"], "left"
    ).withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= F.col("prefix")).select(
        "token", "offset", "window", "words", "needed"
    )


def _prefilter_texts(
    texts: DataFrame, bloom_filter: Broadcast, window_words: int, shingle_words: int
) -> DataFrame:
    """Emit one row per text with null ``probes``, plus one per shingle that passes the filter, with its context."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words, tokens in _iter_shingle_hashes(batches, shingle_words):
            rows = chunk.drop_columns("text").append_column(
                "n_words", pa.array(np.diff(words.bounds))
            )
            yield rows.append_column("probes", pa.nulls(len(rows), pa.list_(PROBE)))
            for size, hashes in tokens.items():
                positions = _probe_bloom_filter(hashes, bloom_filter.value)
                row_indices = np.searchsorted(words.bounds, positions, "right") - 1
                starts = np.maximum(
                    positions - max(window_words - size, 0), words.bounds[row_indices]
                )
                stops = np.minimum(
                    positions + window_words, words.bounds[row_indices + 1]
                )
                fields = np.stack(
                    [
                        hashes[positions],
                        positions - words.bounds[row_indices],
                        positions - starts,
                        starts,
                        stops,
                    ]
                ).T
                for block_start in range(0, len(fields), BLOCK):
                    block = slice(block_start, block_start + BLOCK)
                    probes = [
                        [(*head, words.between(start, stop))]
                        for *head, start, stop in fields[block].tolist()
                    ]
                    yield rows.take(row_indices[block]).append_column(
                        "probes", pa.array(probes, pa.list_(PROBE))
                    )

    probes_type = (
        "array<struct<token: long, place: int, before: int, context: array<binary>>>"
    )
    return texts.mapInArrow(
        generate_probes,
        f"row_id long, row_hash long, doc_id long, n_words long, probes {probes_type}",
    )


def _iter_shingle_hashes(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, Words, dict[int, np.ndarray]]]:
    """Yield each chunk, its words and its shingle hashes by start position, for each size up to ``shingle_words``."""
    hasher = RollingHash()
    for chunk in split_batches(batches):
        words = find_words(chunk["text"], WORD_BYTES, lower=True)
        word_hashes = hasher.of_words(words)
        sizes = range(1, shingle_words + 1)
        yield chunk, words, {
            size: mix_hash_bits(hasher.of_windows(word_hashes, size)).view(np.int64)
            for size in sizes
        }


def _count_shared_shingles(left: Column, right: Column, shingle_words: int) -> Column:
    """Count the shingles that match at the same position in two word arrays of equal length."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(right) - (shingle_words - 1), F.lit(1))
    )
    return F.size(
        F.filter(
            starts,
            lambda pos: F.slice(left, pos, shingle_words)
            == F.slice(right, pos, shingle_words),
        )
    )


def _build_bloom_filter(tokens: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 16 MB over the ``token`` column."""
    n_bits = min(
        2 ** math.ceil(math.log2(FILTER_BITS_PER_TOKEN * (tokens.count() + 1))),
        MAX_FILTER_BITS,
    )
    bit_indices = F.array(
        *(
            F.shiftright("token", shift).bitwiseAND(n_bits - 1)
            for shift in FILTER_SHIFTS
        )
    )
    bits_by_block = tokens.select(F.explode(bit_indices).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("cell")
    )
    bitmasks = bits_by_block.agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")
    ).toArrow()
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(bitset)


def _probe_bloom_filter(tokens: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    """Return the indices of the tokens that pass the Bloom filter."""
    indices = None
    for shift in FILTER_SHIFTS:
        bit_indices = tokens >> shift & (len(bitset) * 64 - 1)
        matches = np.flatnonzero(
            bitset[bit_indices >> 6] >> (bit_indices & 63) & 1 != 0
        )
        tokens = tokens[matches]
        indices = matches if indices is None else indices[matches]
    return indices
