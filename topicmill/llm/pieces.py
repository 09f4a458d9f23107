"""Co-locate identical text windows in the same task without shuffling every window.

A window's *anchor* is its minimizer, the substring with the lowest hash (winnowing; Schleimer, Wilkerson and Aiken,
2003), so identical windows have identical anchors. Adjacent windows usually share an anchor and are shuffled together
as a single text segment, called a *piece*.

1. Count anchors. A piece whose anchor is unique in the corpus can't contain duplicates and is never extracted.
2. Deduplicate identical pieces into one row, so large duplicate groups don't cause skew.
3. Bucket pieces by anchor. Oversized buckets are split on progressively longer substrings of their windows.
4. Run a matcher on a few complete buckets at a time, and join its matches back to every occurrence of each piece.

Anchors are only used for partitioning: a hash collision puts more pieces in a bucket but doesn't affect the result.
Pieces are deduplicated and matched on their bytes; the join back uses a 128-bit hash as its key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.batches import (
    BLOCK,
    RollingHash,
    split_batches,
    find_words,
    flatten,
    run_starts,
    rebatch_by_key,
)
from topicmill.llm.expressions import merge_spans, span
from topicmill.llm.rows import ROW_KEY_COLUMNS, keyed_texts
from topicmill.operators.bounds import broadcast_if_small
from topicmill.operators.skew import large_lookup_join
from topicmill.storage.scratch import stage

BUCKET_PIECES = 8192
"""Maximum number of distinct pieces searched as one bucket. Larger buckets are split; no pieces are dropped."""

NARROWING = 8
_PIECE_KEYS = ["name_0", "name_1"]

Matcher = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]
"""Takes a batch of pieces (``bucket, lead, body, copies``; ``lead`` is the anchor's offset in the body). Returns every
occurrence of a duplicate window, in text order: its piece index, its start offset in that piece, and a content id."""


@dataclass(frozen=True)
class Windows:
    """Defines sliding windows of ``length`` bytes or words, with anchors of length ``anchor_length``."""

    length: int
    anchor_length: int
    of_words: bool

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_length <= self.length:
            raise ValueError(
                "windows and anchors need a length of at least 1, and an anchor must fit in a window"
            )

    @property
    def reach(self) -> int:
        """Number of possible anchor positions within a window."""
        return self.length - self.anchor_length + 1

    def size(self, body: Column) -> Column:
        """Return the number of symbols (bytes or words) in a piece."""
        return (
            F.size(F.split(body.cast("string"), " "))
            if self.of_words
            else F.length(body)
        )

    def part(self, body: Column, start: Column, length: Column) -> Column:
        """Return ``length`` symbols of a piece, starting at the zero-based offset ``start``."""
        if self.of_words:
            return F.array_join(
                F.slice(F.split(body.cast("string"), " "), start + 1, length), " "
            ).cast("binary")
        return F.substring(body, start + 1, length)


class SearchConfig(NamedTuple):
    """Duplicate search settings: the window definition, the matcher, and the shard and bucket sizes in pieces."""

    windows: Windows
    matcher: Matcher
    shard_pieces: int
    bucket_pieces: int


class _Runs(NamedTuple):
    """Runs of windows sharing an anchor: anchor hash and offset, text index, window range, and byte range in ``data``."""

    anchors: np.ndarray
    leads: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    data: bytes
    extents: np.ndarray


def find_duplicate_windows(docs: DataFrame, config: SearchConfig) -> DataFrame:
    """Return all windows that occur more than once, as ``row_id, row_hash, start, n_windows, earliest``.

    Each row represents ``n_windows`` windows at consecutive start offsets. ``earliest`` is true if they are first
    occurrences, ordered by row key and start offset.
    """
    texts = keyed_texts(docs)
    pieces = stage(
        _find_shared_pieces(
            texts,
            stage(_find_unique_pieces(texts, config.windows), "lone"),
            config.windows,
        ),
        "pieces",
    )
    first = F.struct(*ROW_KEY_COLUMNS, "start").alias("first")
    owner = F.struct(*ROW_KEY_COLUMNS, "further").alias("owner")
    pieces = pieces.select(
        "bucket", "lead", "body", "copies", first, owner, F.col("start").alias("shift")
    )
    matches = _search(pieces, config, config.windows.reach).select(
        "owner.*", "start", "n_windows", "earliest"
    )
    return matches.withColumn("n_windows", F.col("n_windows") + F.col("further")).drop(
        "further"
    )


def covered_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge window runs into spans, returning ``row_id, row_hash, spans`` for each text with at least one run."""
    spans = F.collect_set(
        span(F.col("start"), F.col("start") + F.col("n_windows") + (length - 1))
    )
    return (
        runs.groupBy(*ROW_KEY_COLUMNS)
        .agg(spans.alias("spans"))
        .withColumn("spans", merge_spans(F.col("spans")))
    )


def _find_unique_pieces(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return, for each text, the start offsets of pieces whose anchor is unique in the corpus.

    Selecting unique rather than shared anchors avoids a join on the anchor: aggregating a single-row group preserves
    its position.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, runs in _winnow(batches, windows):
            columns = {name: batch[name].take(runs.texts) for name in ROW_KEY_COLUMNS}
            yield pa.record_batch(
                columns
                | {"start": runs.starts.astype(np.int32), "anchor": runs.anchors}
            )

    anchors = texts.mapInArrow(
        extract_anchors, "row_id long, row_hash long, start int, anchor long"
    )
    counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("n"),
        *(F.max(c).alias(c) for c in [*ROW_KEY_COLUMNS, "start"]),
    )
    unique = counts.filter(F.col("n") == 1).drop("anchor", "n")
    return (
        unique.repartition(*ROW_KEY_COLUMNS)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.collect_list("start").alias("lone"))
    )


def _find_shared_pieces(
    texts: DataFrame, unique_pieces: DataFrame, windows: Windows
) -> DataFrame:
    """Extract the pieces whose anchor is not unique, along with their positions.

    Periodic text produces many consecutive copies of the same piece. All copies after the first are run-length encoded
    as one row, where ``copies`` is their count and ``further`` is the number of additional windows the row covers.
    """

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, runs in _winnow(batches, windows):
            row_indices = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["lone"]).fill_null(0)
            )
            unique_keys = row_indices << 32 | batch["lone"].flatten().to_numpy()
            shared = np.flatnonzero(
                ~np.isin(
                    runs.texts << 32 | runs.starts, unique_keys, assume_unique=True
                )
            )
            rows, starts, stops = (
                runs.texts[shared],
                runs.starts[shared],
                runs.stops[shared],
            )
            bodies = pa.array(
                [runs.data[a:b] for a, b in zip(*runs.extents[:, shared].tolist())],
                batch["text"].type,
            )

            is_repeat = np.zeros(len(shared), bool)
            is_repeat[1:] = pc.equal(bodies[1:], bodies[:-1]).to_numpy(
                zero_copy_only=False
            )
            is_repeat[1:] &= (rows[1:] == rows[:-1]) & (starts[1:] == stops[:-1])
            keep_idx = np.flatnonzero(~(is_repeat & np.roll(is_repeat, 1)))
            copies = np.diff(keep_idx, append=len(shared))

            int_columns = {
                "start": starts[keep_idx],
                "further": stops[keep_idx + copies - 1] - stops[keep_idx],
            }
            int_columns["lead"] = runs.leads[shared[keep_idx]]
            yield pa.record_batch(
                {name: batch[name].take(rows[keep_idx]) for name in ROW_KEY_COLUMNS}
                | {
                    name: values.astype(np.int32)
                    for name, values in int_columns.items()
                }
                | {
                    "copies": copies,
                    "bucket": runs.anchors[shared[keep_idx]],
                    "body": bodies.take(keep_idx),
                }
            )

    schema = "row_id long, row_hash long, start int, further int, lead int, copies long, bucket long, body binary"
    return texts.join(unique_pieces, ROW_KEY_COLUMNS, "left").mapInArrow(
        extract_pieces, schema
    )


def _winnow(
    batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[tuple[pa.RecordBatch, _Runs]]:
    """Split texts into pieces, yielding a bounded number at a time. A text's pieces are independent of batching."""
    hasher = RollingHash()
    for batch in split_batches(batches):
        if windows.of_words:
            words = find_words(batch["text"]).single_spaced()
            data = words.data.tobytes()
            symbols = hasher.of_words(words)
            offsets = words.bounds
        else:
            symbols, offsets = flatten(batch["text"])
            data = symbols.tobytes()

        for (starts, positions, anchors), stops in _anchor_changes(
            symbols, windows, hasher
        ):
            rows = np.searchsorted(offsets, positions, "right") - 1
            starts = np.maximum(starts, offsets[rows])
            stops = np.minimum(stops, offsets[rows + 1] - windows.length + 1)
            starts, stops, positions, anchors, rows = np.stack(
                [starts, stops, positions, anchors, rows]
            )[:, starts < stops]
            ends = stops + windows.length - 2
            row_starts = offsets[rows]
            extents = np.stack(
                (words.starts[starts], words.stops[ends])
                if windows.of_words
                else (starts, ends + 1)
            )
            yield batch, _Runs(
                anchors,
                positions - starts,
                rows,
                starts - row_starts,
                stops - row_starts,
                data,
                extents,
            )


def _anchor_changes(
    symbols: np.ndarray, windows: Windows, hasher: RollingHash
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of windows sharing an anchor: stacked run starts, anchor positions and hashes, plus the run stops."""
    indices = np.arange(BLOCK + windows.reach, dtype=np.uint64)
    position_mask = np.uint64(2 ** len(indices).bit_length() - 1)
    changes = np.empty((3, 0), np.int64)
    for offset in range(0, len(symbols) - windows.length + 1, BLOCK):
        hashes = hasher.of_windows(
            symbols[offset : offset + BLOCK + windows.length - 1], windows.anchor_length
        )
        # Pack the position into the low bits so the minimum hash also gives its position and ties break leftmost.
        minima = hashes & ~position_mask | indices[: len(hashes)]
        width = 1
        while width < windows.reach:
            step = min(width, windows.reach - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts = run_starts(minima)
        positions = (minima[starts] & position_mask).view(np.int64)
        block_changes = np.stack(
            [starts + offset, positions + offset, hashes[positions].view(np.int64)]
        )
        continues_run = offset > 0 and block_changes[1, 0] == changes[1, -1]
        changes = np.hstack([changes, block_changes[:, int(continues_run) :]])
        if changes.shape[1] > BLOCK:
            yield changes[:, :-1], changes[0, 1:]
            changes = changes[:, -1:]
    yield changes, np.append(changes[0], len(symbols))[1:]


def _search(occurrences: DataFrame, config: SearchConfig, width: int) -> DataFrame:
    """Find duplicate windows in piece occurrences, returning ``owner, start, n_windows, earliest``.

    ``shift`` is each piece's offset, in symbols, within its ``owner``. Across the windows of a bucket, the anchor has
    at most ``width`` distinct positions.
    """
    key_cols = [
        F.xxhash64(F.lit(seed), "body").alias(name)
        for seed, name in enumerate(_PIECE_KEYS)
    ]
    grouped = occurrences.groupBy("bucket", "lead", "body")
    pieces = stage(
        grouped.agg(F.sum("copies").alias("copies"), F.min("first").alias("first")),
        "distinct",
    )
    pieces = pieces.withColumn("owner", F.struct(*key_cols, "copies", "first"))

    bucket_sizes = pieces.groupBy("bucket").count()
    oversized = stage(
        bucket_sizes.filter(F.col("count") > config.bucket_pieces).select("bucket"),
        "crowded",
    )
    if width == 1 or oversized.isEmpty():
        matches = _match(pieces, config)
    else:
        oversized = broadcast_if_small(oversized)
        band_width = max(
            NARROWING**power
            for power in range(width.bit_length())
            if NARROWING**power < width
        )
        bands = _split_into_bands(
            pieces.join(oversized, "bucket", "left_semi"), config.windows, band_width
        )
        matches = _match(pieces.join(oversized, "bucket", "left_anti"), config).union(
            _search(bands, config, band_width)
        )

    origin = F.when(F.col("earliest"), F.col("owner.first")).alias("origin")
    matches = stage(
        matches.select("owner.*", "start", "n_windows", origin).drop("first"), "finds"
    )
    joined = large_lookup_join(
        occurrences.select(*key_cols, "owner", "shift", "first"),
        matches,
        _PIECE_KEYS,
        frequency="copies",
    )
    is_earliest = F.col("first").eqNullSafe(F.col("origin")).alias("earliest")
    return joined.select(
        "owner",
        (F.col("shift") + F.col("start")).alias("start"),
        "n_windows",
        is_earliest,
    )


def _split_into_bands(pieces: DataFrame, windows: Windows, width: int) -> DataFrame:
    """Split pieces into bands of ``width`` anchor positions, rebucketed by the substring all windows in a band share."""
    body = F.col("body")
    lead = F.col("lead")
    band = F.col("band")
    last_lead = lead - (windows.size(body) - windows.length)
    bands = F.sequence(
        F.floor(last_lead / width).cast("int"), F.floor(lead / width).cast("int")
    )
    low = F.greatest(band * width, last_lead)
    high = F.least(band * width + (width - 1), lead)
    common_substring = windows.part(
        body, lead - band * width, F.lit(windows.length - width + 1)
    )
    return pieces.withColumn("band", F.explode(bands)).select(
        F.xxhash64("bucket", band, common_substring).alias("bucket"),
        high.alias("lead"),
        windows.part(body, lead - high, high - low + windows.length).alias("body"),
        "copies",
        F.col("first")
        .withField("start", F.col("first.start") + lead - high)
        .alias("first"),
        "owner",
        (lead - high).alias("shift"),
    )


def _match(pieces: DataFrame, config: SearchConfig) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", max(config.shard_pieces, 2048)):
            runs, offset = [], 0
            for shard in rebatch_by_key([batch], "bucket", config.shard_pieces):
                rows, starts, content_ids = config.matcher(shard)
                earliest = np.zeros(len(rows), np.int32)
                earliest[np.unique(content_ids, return_index=True)[1]] = 1
                idx = run_starts(rows, starts - np.arange(len(rows)), earliest)
                runs.append(
                    np.stack(
                        [
                            rows[idx] + offset,
                            starts[idx],
                            np.diff(idx, append=len(rows)),
                            earliest[idx],
                        ]
                    )
                )
                offset += len(shard)
            rows, starts, counts, earliest = np.hstack(runs).astype(np.int32)
            owners = batch["owner"].take(rows)
            yield pa.record_batch(
                {
                    "owner": owners,
                    "start": starts,
                    "n_windows": counts,
                    "earliest": earliest > 0,
                }
            )

    sorted_pieces = (
        pieces.drop("first")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "owner.first")
    )
    owner_type = pieces.schema["owner"].dataType.simpleString()
    return sorted_pieces.mapInArrow(
        match_partition,
        f"owner {owner_type}, start int, n_windows int, earliest boolean",
    )
