"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007) and bit-sliced comparison.

Distinct fingerprints are compared only if they match on enough bit blocks to be within the Hamming distance threshold.
Oversized buckets are split the same way on their remaining free bits, which bounds task size without losing matches.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.batches import BLOCK, run_starts, expand_counts, rebatch_by_key
from topicmill.llm.rows import ROW_KEY_COLUMNS, keyed_texts, pack, row_key, unpack
from topicmill.operators.bounds import (
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
)
from topicmill.operators.components import component_roots, local_component_roots
from topicmill.operators.skew import lookup_join, with_group_aggregates
from topicmill.storage.scratch import stage

SEED = 42
BITS = LANES = 64
ALL_LANES_MASK = np.uint64(2**LANES - 1)
MAX_BUCKET_FINGERPRINTS = 4096
"""Maximum number of distinct fingerprints compared in one bucket. Larger buckets are split, never dropped."""

MAX_MASKS = 100_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_prints: int = MAX_BUCKET_FINGERPRINTS,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64 of more
    than half of the text's shingles; a text shorter than ``shingle_words`` is a single shingle. Fingerprints within
    Hamming distance ``max_distance`` are connected, and ``component_id`` is the lowest id in the connected component.

    Texts that are null or have no words get fingerprint 0 and are matched like any other. ``component_id`` is null if
    all ids in the component are null. Sharing an id does not connect rows. Other columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, bucket_prints)
    return groups.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_prints: int = MAX_BUCKET_FINGERPRINTS,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one copy of the lowest-id row in each group from :func:`near_duplicate_groups`."""
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, bucket_prints)
    is_leader = F.struct(*ROW_KEY_COLUMNS) == F.struct(
        "leader.row_id", "leader.row_hash"
    )
    key_stats = groups.groupBy(*ROW_KEY_COLUMNS).agg(
        F.max(is_leader).alias("leads"), F.count("*").alias("n")
    )
    duplicate_keys = stage(
        key_stats.filter(~F.col("leads") | (F.col("n") > 1)).drop("n"), "duplicates"
    )

    packed = pack(docs, *row_key())
    deduped_leaders = packed.join(
        broadcast_if_small(duplicate_keys.filter("leads")), ROW_KEY_COLUMNS, "left_semi"
    ).dropDuplicates(ROW_KEY_COLUMNS)
    return unpack(
        packed.join(
            broadcast_if_small(duplicate_keys), ROW_KEY_COLUMNS, "left_anti"
        ).unionByName(deduped_leaders)
    )


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int,
    bucket_prints: int = MAX_BUCKET_FINGERPRINTS,
) -> DataFrame:
    """Return ``fingerprint, root`` for each fingerprint connected to a lower one. ``fingerprints`` must be distinct."""
    if max_distance < 0 or bucket_prints < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and a bucket must have room for 2**max_distance values"
        )

    pending, masks, edges = (
        fingerprints.select("fingerprint", F.lit(-1).cast("long").alias("free")),
        [-1],
        None,
    )
    while masks:
        mask_rows = [(mask, _narrower_masks(mask, max_distance)) for mask in masks]
        mask_lookup = F.broadcast(
            create_local_dataframe(
                fingerprints.sparkSession, mask_rows, "free long, masks array<long>"
            )
        )
        entries = pending.join(mask_lookup, "free").select(
            "fingerprint", F.explode("masks").alias("free")
        )
        if len(masks) > 1:
            # Different masks can yield the same submask. Duplicate fingerprints would keep a bucket oversized forever.
            entries = entries.distinct()
        entries = entries.withColumn(
            "fixed", F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
        )

        bucket_sizes = entries.groupBy("free", "fixed").count()
        oversized = stage(
            bucket_sizes.filter(F.col("count") > bucket_prints).drop("count"), "crowded"
        )
        masks = [
            row.free
            for row in collect_bounded(
                oversized.select("free").distinct(), MAX_MASKS, "bit masks"
            )
        ]
        if masks:
            oversized = broadcast_if_small(oversized)
            pending = stage(
                entries.join(oversized, ["free", "fixed"], "left_semi").drop("fixed"),
                "pending",
            )
            entries = entries.join(oversized, ["free", "fixed"], "left_anti")
        new_edges = _build_bucket_edges(entries, max_distance)
        edges = new_edges if edges is None else edges.union(new_edges)
    return component_roots(edges).toDF("fingerprint", "root")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    n_shingles = max(len(words) - shingle_words + 1, min(len(words), 1))
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, BLOCK):
        block_words = words[start : start + BLOCK + shingle_words - 1]
        shingles = map(
            b" ".join,
            zip(
                *(
                    block_words[offset:]
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8
        )
        bit_counts += (
            np.unpackbits(hashes).reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "big", signed=True)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_prints: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("fingerprint", values)

    texts = keyed_texts(docs, F.col("doc_id").cast("long"))
    fingerprints = stage(
        texts.mapInArrow(
            compute_fingerprints,
            "row_id long, row_hash long, doc_id long, fingerprint long",
        )
    )
    doc_key = F.struct(*ROW_KEY_COLUMNS, "doc_id")
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(doc_key).alias("first"), F.count("*").alias("n")
        )
    )

    components = distinct_fingerprints.join(
        find_fingerprint_components(distinct_fingerprints, max_distance, bucket_prints),
        "fingerprint",
        "left",
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    with_leaders = with_group_aggregates(
        components,
        ["root"],
        "fingerprint",
        leader=(F.min, "first"),
        members=(F.sum, "n"),
    )
    leaders = stage(
        with_leaders.filter(F.col("members") > 1).select("fingerprint", "leader"),
        "leaders",
    )
    return lookup_join(fingerprints, leaders, ["fingerprint"], "left").withColumn(
        "leader", F.coalesce("leader", doc_key)
    )


def _narrower_masks(free: int, max_distance: int) -> list[int]:
    """Return submasks of ``free`` such that any ``max_distance`` of its bits are contained in at least one submask."""
    bits = [bit for bit in range(BITS) if free >> bit & 1]
    n_blocks = min(max_distance + 2, len(bits))
    blocks = [
        sum(1 << bit for bit in bits[offset::n_blocks]) for offset in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_bucket_edges(entries: DataFrame, max_distance: int) -> DataFrame:
    """Return edges spanning each bucket's connected components: at most one per entry, however many pairs match."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "bucket", MAX_BUCKET_FINGERPRINTS):
            fingerprints = shard["fingerprint"].to_numpy()
            sizes = np.diff(run_starts(shard["bucket"].to_numpy()), append=len(shard))
            yield local_component_roots(
                fingerprints[
                    _find_hamming_pairs(
                        fingerprints, np.repeat(np.cumsum(sizes), sizes), max_distance
                    )
                ]
            )

    buckets = entries.select("fingerprint", F.xxhash64("free", "fixed").alias("bucket"))
    return (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(build_edges, "node long, root long")
    )


def _find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return index pairs of fingerprints within Hamming distance ``max_distance``.

    Each fingerprint is compared with at least those that follow it, up to its end index in ``ends``.

    Fingerprints are stored in blocks of 64, one machine word per bit plane, so each step updates 64 distances. The
    distances are vertical counters initialized to overflow as soon as ``max_distance`` is exceeded. A carry-save adder
    processes two planes at a time, and a block is pruned once all its lanes have overflowed.
    """
    planes = _to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    first_block = (indices + 1) // LANES
    queries, block_offsets = expand_counts(
        np.where(indices + 1 < ends, (ends - 1) // LANES - first_block + 1, 0)
    )
    blocks = first_block[queries] + block_offsets

    n_digits = max(max_distance.bit_length(), 1)
    counters = np.zeros((n_digits, len(queries)), np.uint64)
    counters[[digit for digit in range(n_digits) if not max_distance >> digit & 1]] = (
        ALL_LANES_MASK
    )
    n_skipped_lanes = np.maximum(queries + 1 - blocks * LANES, 0).astype(np.uint64)
    n_padding_lanes = np.maximum((blocks + 1) * LANES - len(fingerprints), 0).astype(
        np.uint64
    )
    active_lanes = (ALL_LANES_MASK << n_skipped_lanes) & (
        ALL_LANES_MASK >> n_padding_lanes
    )

    for bit in range(0, BITS, 2):
        query_values = fingerprints[queries]
        diff_lo, diff_hi = (
            planes[i][blocks] ^ (-(query_values >> i & 1)).view(np.uint64)
            for i in (bit, bit + 1)
        )
        carry = (diff_lo & diff_hi) | (counters[0] & (diff_lo ^ diff_hi))
        counters[0] ^= diff_lo ^ diff_hi
        for digit in counters[1:]:
            digit ^= carry
            carry &= ~digit
        active_lanes &= ~carry
        if not active_lanes.all():
            keep = active_lanes != 0
            queries, blocks, active_lanes, counters = (
                queries[keep],
                blocks[keep],
                active_lanes[keep],
                counters[:, keep],
            )

    pairs, lanes = np.nonzero(_unpack_bits(active_lanes))
    return np.stack([queries[pairs], blocks[pairs] * LANES + lanes])


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: row ``b``, column ``k`` holds bit ``b`` of the 64 fingerprints in block ``k``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)
