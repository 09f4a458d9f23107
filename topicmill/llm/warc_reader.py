"""Read WARC archives in parallel without an index, ignoring records embedded in payloads.

Each file split is scanned for candidate records, and each candidate points to the offset where the next record would
start. The actual records form the chain starting at offset 0. Pointer jumping resolves that chain in a logarithmic
number of steps: first within each split, then across splits, where only one pointer per chain remains.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from topicmill.llm.warc_format import (
    BLANK_LINE,
    GZIP_WBITS,
    GZIP_MAGIC,
    RECORD_MAGIC,
    read_header,
    read_records,
)
from topicmill.operators.skew import shuffle_partitions
from topicmill.storage import files
from topicmill.storage.direct import open_file
from topicmill.storage.scratch import stage

SPLIT_BYTES = 16 * 2**20
READ_BYTES = 2**13
BATCH_BYTES = 2**21

OFFSETS_TYPE = pa.list_(pa.int64())
CANDIDATE_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "split": pa.int64()}
    | {"offsets": OFFSETS_TYPE, "successors": OFFSETS_TYPE, "exits": OFFSETS_TYPE}
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read records from a WARC file or directory. Files may be uncompressed or have one gzip member per record.

    Returns ``path, offset, headers, payload`` plus the header-derived columns ``record_type, record_id, url, refers_to,
    payload_digest, page_id``, which are null when the header is missing. Revisit records have an empty payload.

    Raises ``ValueError`` if a file's record chain breaks before EOF. With ``strict=False``, returns the records before
    the break instead; later records cannot be distinguished from payload bytes. Empty files and directories yield no
    records. The files must be on a filesystem that pyarrow can access from the executors.
    """
    if split_bytes < 1:
        raise ValueError("a split needs at least one byte")
    input_files = (
        spark.read.format("binaryFile")
        .load(files.escape_glob(path))
        .where(F.col("length") > 0)
    )
    last_split_expr = f"(length - 1) div {split_bytes} AS last"
    archives = input_files.selectExpr(
        "_metadata.file_path AS path", "length AS size", last_split_expr
    )
    max_split_index, n_splits = (
        value or 0
        for value in archives.agg(F.max("last"), F.sum(F.col("last") + 1)).first()
    )
    n_partitions = max(min(n_splits, shuffle_partitions(archives)), 1)

    splits = archives.select(
        "path", "size", F.explode(F.sequence(F.lit(0), "last")).alias("split")
    )
    candidates = stage(
        _find_candidates(splits.repartition(n_partitions), split_bytes), "candidates"
    )
    start_offsets = _find_split_start_offsets(candidates, max_split_index)
    if strict and (invalid_start := start_offsets.where("broken").first()):
        raise ValueError(
            f"{invalid_start.path} has no valid record at offset {invalid_start.offset}"
        )

    valid_starts = start_offsets.where("NOT broken").selectExpr(
        "path", f"offset div {split_bytes} AS split", "offset AS entry"
    )
    records = (
        candidates.drop("exits")
        .join(valid_starts, ["path", "split"])
        .repartition(n_partitions)
    )
    headers = F.col("headers")
    return records.mapInArrow(
        _read_chains, from_arrow_schema(RECORD_SCHEMA)
    ).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "url": headers["warc-target-uri"],
            "refers_to": headers["warc-refers-to"],
            "payload_digest": headers["warc-payload-digest"],
            "page_id": headers["warc-page-id"].try_cast("long"),
        }
    )


def _find_candidates(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Add each split's candidate ``offsets``, their ``successors``, and the ``exits`` where their chains leave it."""

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with open_file(split["path"]) as archive:
                offsets, successors = _scan_record_offsets(
                    archive, split["split"] * split_bytes, split_bytes, split["size"]
                )
            *_, tail_indices = _iter_jump_tables(offsets, successors)
            candidates = {
                "offsets": offsets,
                "successors": successors,
                "exits": successors[tail_indices],
            }
            yield pa.RecordBatch.from_pylist([split | candidates], CANDIDATE_SCHEMA)

    return splits.mapInArrow(scan_splits, from_arrow_schema(CANDIDATE_SCHEMA))


def _find_split_start_offsets(candidates: DataFrame, max_split_index: int) -> DataFrame:
    """Return ``path, offset, broken`` for each offset where a file's record chain enters a split or finds no record."""
    node_keys = ["path", "offset"]
    targets = candidates.select(
        "path",
        "size",
        F.explode(F.array_union("exits", F.array(F.lit(0)))).alias("offset"),
    )
    # Force a sort-merge join: Spark's size estimate misses that this has one row per record and would allow a broadcast.
    exits = (
        candidates.select("path", F.inline(F.arrays_zip("offsets", "exits")))
        .toDF(*node_keys, "jump")
        .hint("merge")
    )
    nodes = (
        targets.where(F.col("offset") < F.col("size"))
        .select(*node_keys)
        .distinct()
        .join(exits, node_keys, "left")
    )
    nodes = stage(
        nodes.withColumns(
            {"broken": F.col("jump").isNull(), "reached": F.col("offset") == 0}
        ),
        "chain",
    )

    for _ in range((max_split_index + 1).bit_length()):
        reached_targets = nodes.where("reached").selectExpr(
            "path", "jump AS offset", "true AS arrived"
        )
        next_jumps = nodes.selectExpr("path", "offset AS jump", "jump AS further")
        joined = nodes.join(reached_targets, node_keys, "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        reached = (F.col("reached") | F.col("arrived").isNotNull()).alias("reached")
        nodes = stage(
            joined.select(
                *node_keys, F.col("further").alias("jump"), "broken", reached
            ),
            "chain",
        )
    return nodes.where("reached").select(*node_keys, "broken")


def _read_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for split in (
        row
        for batch in batches
        for i in range(len(batch))
        for row in batch.slice(i, 1).to_pylist()
    ):
        offsets = np.array(split["offsets"])
        successors = np.array(split["successors"])
        reached = offsets == split["entry"]
        for jump_table in _iter_jump_tables(offsets, successors):
            reached[jump_table[reached]] = True

        with open_file(split["path"]) as archive:
            archive.seek(split["entry"])
            for offset, successor in zip(
                offsets[reached].tolist(), successors[reached].tolist()
            ):
                raw_bytes = archive.read(successor - offset)
                content = (
                    gzip.decompress(raw_bytes)
                    if raw_bytes.startswith(GZIP_MAGIC)
                    else raw_bytes
                )
                for headers, payload in read_records(io.BytesIO(content)):
                    buffer.append(
                        {
                            "path": split["path"],
                            "offset": offset,
                            "headers": headers,
                            "payload": payload,
                        }
                    )
                buffered_bytes += len(content)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield tables mapping each candidate in a split to the one 1, 2, 4, ... hops ahead, clamped to its chain's tail."""
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    jump_table = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]


def _scan_record_offsets(
    archive: BinaryIO, start: int, length: int, file_size: int
) -> np.ndarray:
    """Return a two-row array with the start and end offsets of the complete candidate records that start in a split."""
    is_compressed = archive.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    magic = GZIP_MAGIC if is_compressed else RECORD_MAGIC
    archive.seek(start)
    spans = []
    for match in re.finditer(
        re.escape(magic), archive.read(min(length + len(magic) - 1, file_size - start))
    ):
        archive.seek(offset := start + match.start())
        if successor := (
            _find_gzip_member_end(archive)
            if is_compressed
            else _find_record_end(archive, file_size)
        ):
            spans.append((offset, successor))
    return np.array(spans, np.int64).reshape(-1, 2).T


def _find_record_end(archive: BinaryIO, file_size: int) -> int | None:
    if not (fields := read_header(archive)):
        return None
    archive.seek(min(archive.tell() + int(fields["content-length"]), file_size))
    return archive.tell() if archive.read(len(BLANK_LINE)) == BLANK_LINE else None


def _find_gzip_member_end(archive: BinaryIO) -> int | None:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    prefix = b""
    while (
        not decompressor.eof
        and RECORD_MAGIC.startswith(prefix)
        and (chunk := archive.read(READ_BYTES))
    ):
        try:
            prefix += decompressor.decompress(chunk)[: len(RECORD_MAGIC) - len(prefix)]
        except zlib.error:
            return None
    return (
        archive.tell() - len(decompressor.unused_data)
        if decompressor.eof and prefix == RECORD_MAGIC
        else None
    )
