"""Read an ordered list of state text files in one scan.

A state is either a single file, with compression inferred from its extension, or a directory of part files whose first
part starts with the header. Large uncompressed files are split across tasks. Gzip is not splittable: one task
decompresses the file and, if it is large, its lines are repartitioned for parallel parsing. ``state_id`` is the index
of a path in the list, so a path that is listed twice produces two states.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from topicmill.functions.fields import (
    Dialect,
    as_integer,
    field_value,
    has_heading,
    split_fields,
)
from topicmill.operators.bounds import broadcast_budget, create_local_dataframe
from topicmill.operators.skew import lookup_join, shuffle_partitions
from topicmill.sources.state_lines import (
    ACCEPTED,
    SAMPLER_COLUMN_NAMES,
    ID_FIELDS,
    REJECTED,
    WORD_FIELD,
    header_layout,
    parse_lines,
    source_name,
)
from topicmill.storage import files
from topicmill.storage.scratch import stage

log = logging.getLogger(__name__)

LARGE_COMPRESSED_BYTES = 16 * 2**20
"""Size above which a compressed file contains too much text to parse in a single task."""

_UNSPLITTABLE_EXTENSIONS = (".gz", ".zst", ".lz4", ".snappy", ".deflate")
_ARCHIVE_EXTENSIONS = (".zip", ".xz", ".tar", ".tgz", ".tar.gz", ".tar.bz2")
_REPARTITION_BLOCK_LINES = 10_000
_PART_BYTES, _STATE_BYTES = 40, 300

# row_id packs the split index within the state into the high bits and a per-task line counter into the low 33 bits.
# The split index is its byte offset divided by a stride, which is far smaller than a split but keeps the index in 30 bits.
_LINE_BITS = 33
_MAX_SPLITS = 2**29

StatePaths = Sequence[str] | Mapping[int, str]
"""An ordered sequence of paths, or a mapping from ``state_id`` to path."""


@dataclass(frozen=True)
class StateFile:
    """Metadata for one state: its files in read order, its header, and any id columns missing from the header."""

    state_id: int
    path: str
    parts: tuple[files.FileEntry, ...]
    header: str
    missing_headings: list[str]


def locate_states(
    spark: SparkSession,
    paths: StatePaths,
    dialect: Dialect = Dialect.PLAIN,
    strict: bool = False,
    allow_empty: bool = False,
) -> list[StateFile]:
    """Validate the state paths and read their headers. Raise if the list is empty or a path does not exist.

    An empty file also raises unless ``allow_empty`` is set. If a header parsed with ``dialect`` is missing an id column,
    raise in ``strict`` mode; otherwise log a warning and read those ids as null.
    """
    if isinstance(paths, str):
        raise TypeError("pass a list of state paths, not a single string")
    indexed_paths = (
        sorted(paths.items()) if isinstance(paths, Mapping) else list(enumerate(paths))
    )
    if not indexed_paths:
        raise ValueError("no state files given")
    missing_paths = [
        str(path) for _, path in indexed_paths if not files.exists(spark, path)
    ]
    if missing_paths:
        raise FileNotFoundError(f"state files not found: {', '.join(missing_paths)}")
    states = [
        _locate_state(spark, state_id, str(path), dialect, allow_empty)
        for state_id, path in indexed_paths
    ]
    for state in (state for state in states if state.missing_headings):
        message = f"{state.path}: the header lacks {', '.join(state.missing_headings)}"
        if strict:
            raise ValueError(message)
        log.warning("%s, so those ids are read as null", message)
    return states


def missing_headings(states: Sequence[StateFile]) -> dict[int, list[str]]:
    """Map ``state_id`` to the id columns missing from its header, omitting states with none missing."""
    return {
        state.state_id: state.missing_headings
        for state in states
        if state.missing_headings
    }


def read_lines(spark: SparkSession, states: Sequence[StateFile]) -> DataFrame:
    """Read all lines, including headers, as ``state_id, row_id, layout, is_header, line_text``.

    Within a state, ``row_id`` increases in file order, with gaps, regardless of how Spark splits and partitions the files.
    """
    part_rows, header_rows = [], []
    for state in states:
        offsets = [0, *accumulate(part.size for part in state.parts)]
        stride = offsets[-1] // _MAX_SPLITS + 1
        for part_index, part in enumerate(state.parts):
            part_rows.append(
                (part.uri, state.state_id, offsets[part_index] + part_index * stride)
            )
        header_rows.append((state.state_id, stride, state.header))
    parts = (
        create_local_dataframe(
            spark, part_rows, "uri string, state_id long, offset long"
        )
        .withColumns(_file_key())
        .drop("uri")
    )
    layouts = create_local_dataframe(
        spark, header_rows, "state_id long, stride long, header string"
    )
    layouts = layouts.withColumn("layout", header_layout(F.col("header")))
    estimated_bytes = len(part_rows) * _PART_BYTES + sum(
        _STATE_BYTES + len(state.header) for state in states
    )
    if estimated_bytes <= broadcast_budget(spark):
        parts = F.broadcast(parts)
        layouts = F.broadcast(layouts)

    raw_lines = _scan(
        spark, {part for state in states for part in state.parts}
    ).withColumns(_file_key())
    state_id = F.coalesce(
        "state_id", F.raise_error(F.concat(F.lit("unlisted file: "), "uri"))
    )
    joined = raw_lines.join(parts, list(_file_key()), "left").withColumn(
        "state_id", state_id
    )
    row_id = (
        F.shiftleft(F.expr("(offset + start) div stride"), _LINE_BITS) + F.col("place")
    ).alias("row_id")
    is_header = (F.col("line_text") == F.col("header")).alias("is_header")
    lines = joined.join(layouts, "state_id", "left").select(
        "state_id", row_id, "layout", is_header, "line_text"
    )
    # A repeated header that starts with "#" is treated as a comment anyway, so its flag need not be cleared.
    return (
        lines
        if all(state.header.startswith("#") for state in states)
        else _unflag_repeated_headers(lines)
    )


def parse_states(
    spark: SparkSession, paths: StatePaths, dialect: Dialect = Dialect.PLAIN
) -> DataFrame:
    """Parse each line into typed fields and a status; see :func:`topicmill.sources.state_lines.parse_lines`."""
    return parse_lines(read_lines(spark, locate_states(spark, paths, dialect)), dialect)


def read_states(
    spark: SparkSession,
    paths: StatePaths,
    dialect: Dialect = Dialect.PLAIN,
    strict: bool = False,
    observation: Observation | None = None,
    with_source: bool = False,
) -> DataFrame:
    """Read the accepted lines into a state table usable by any operator. ``with_source`` adds ``source_name``.

    Lines with a non-integer id are dropped. ``observation`` reports their count as ``rejected`` once the table has
    been read. In ``strict`` mode such a line raises an error, as does a header with a missing id column.
    """
    lines = parse_lines(
        read_lines(spark, locate_states(spark, paths, dialect, strict)), dialect
    )
    accepted = _validate_lines(
        lines, F.col("status") == REJECTED, strict, observation
    ).filter(F.col("status") == ACCEPTED)
    return accepted.select(
        "state_id",
        "row_id",
        *SAMPLER_COLUMN_NAMES,
        *([source_name(dialect)] if with_source else []),
    )


def read_vocabulary(
    spark: SparkSession,
    paths: StatePaths,
    strict: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Read ``token_id`` and ``token`` from the fourth and fifth fields of each line, ignoring the header's names.

    Lines with a non-integer id are counted or raise an error, as in :func:`read_states`.
    """
    lines = read_lines(spark, locate_states(spark, paths))
    lines = lines.filter(~F.col("is_header") & ~F.col("line_text").startswith("#"))
    fields = split_fields(F.col("line_text"), Dialect.PLAIN)
    raw_id, token = (
        field_value(F.get(fields, index), Dialect.PLAIN)
        for index in (WORD_FIELD - 1, WORD_FIELD)
    )
    entries = lines.withColumns({"token_id": as_integer(raw_id), "token": token})
    entries = _validate_lines(
        entries, raw_id.isNotNull() & F.col("token_id").isNull(), strict, observation
    )
    return entries.filter(F.col("token_id").isNotNull()).select(
        "state_id", "row_id", "token_id", "token"
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace the ``row_id`` from :func:`read_lines` with ``line_no``, where the header is line 1. Lines are not sorted.

    Two scans may split the files differently, for example after an executor is lost. The text is therefore
    materialized once, and both the per-split line counts and the lines are read from that copy.
    """
    split_keys = ["state_id", "split"]
    lines = stage(lines, "lines").withColumn(
        "split", F.shiftright("row_id", _LINE_BITS)
    )
    split_stats = lines.groupBy(split_keys).agg(
        F.count("*").alias("length"), F.min("row_id").alias("first")
    )
    preceding_count = F.sum("length").over(
        Window.partitionBy("state_id").orderBy("split")
    ) - F.col("length")
    offsets = stage(
        split_stats.select(
            *split_keys, (preceding_count + 1 - F.col("first")).alias("shift")
        ),
        "shifts",
    )
    offset = F.coalesce(
        "shift", F.raise_error("a stored line belongs to no counted split")
    )
    numbered = lookup_join(lines, offsets, split_keys, "left").withColumn(
        "line_no", F.col("row_id") + offset
    )
    return numbered.drop("split", "row_id", "shift")


def _validate_lines(
    lines: DataFrame, rejected: Column, strict: bool, observation: Observation | None
) -> DataFrame:
    if observation is not None:
        lines = lines.observe(observation, F.count_if(rejected).alias("rejected"))
    if not strict:
        return lines
    # Embed the check in every parsed column. If it were a separate filter, Spark could run another filter before it.
    message = F.format_string(
        "state %d has a line with an id that is no integer: %s", "state_id", "line_text"
    )
    parsed_columns = [
        name for name in ("status", *SAMPLER_COLUMN_NAMES) if name in lines.columns
    ]
    return lines.withColumns(
        {
            name: F.when(rejected, F.raise_error(message)).otherwise(lines[name])
            for name in parsed_columns
        }
    )


def _unflag_repeated_headers(lines: DataFrame) -> DataFrame:
    """Set ``is_header`` only on each state's first line, so that repeated headers are parsed like any other line."""
    lines = stage(lines, "lines")
    first_headers = stage(
        lines.filter("is_header")
        .groupBy("state_id")
        .agg(F.min("row_id").alias("first")),
        "headers",
    )
    joined = lookup_join(lines, first_headers, ["state_id"], "left")
    return joined.withColumn(
        "is_header", F.col("row_id").eqNullSafe(F.col("first"))
    ).drop("first")


def _file_key() -> dict[str, Column]:
    """Hash a file's ``uri`` into a 128-bit join key, so that a list of a million parts fits the broadcast budget."""
    return {f"file_{salt}": F.xxhash64(F.lit(salt), "uri") for salt in range(2)}


def _scan(spark: SparkSession, parts: set[files.FileEntry]) -> DataFrame:
    """Read each line with its file URI, its split's byte offset and its row index within the task that read it."""
    value = F.col("value")
    scans = (
        []
        if parts
        else [
            create_local_dataframe(
                spark, [], "uri string, start long, place long, line_text string"
            )
        ]
    )
    for should_repartition, group in groupby(
        sorted(parts, key=lambda part: (_needs_repartition(part), part.path)),
        _needs_repartition,
    ):
        lines = spark.read.text(
            [files.escape_glob(part.path) for part in group], lineSep="\n"
        ).select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id()
            .bitwiseAND(2**_LINE_BITS - 1)
            .alias("place"),
            F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
            .otherwise(value)
            .alias("line_text"),
        )
        if should_repartition:
            lines = lines.repartition(
                shuffle_partitions(lines),
                "uri",
                F.floor(F.col("place") / _REPARTITION_BLOCK_LINES),
            )
        scans.append(lines)
    return reduce(DataFrame.union, scans)


def _needs_repartition(part: files.FileEntry) -> bool:
    return (
        part.name.endswith(_UNSPLITTABLE_EXTENSIONS)
        and part.size > LARGE_COMPRESSED_BYTES
    )


def _locate_state(
    spark: SparkSession, state_id: int, path: str, dialect: Dialect, allow_empty: bool
) -> StateFile:
    entries = [
        entry
        for entry in files.list_entries(spark, path)
        if not files.is_hidden(entry.name)
    ]
    if any(entry.is_folder for entry in entries):
        raise ValueError(
            f"{path} holds folders; a state is a file or a folder of part files"
        )
    if any(entry.name.endswith(_ARCHIVE_EXTENSIONS) for entry in entries):
        raise ValueError(
            f"{path} is an archive that Spark can't open; unpack it, or use gzip or bzip2"
        )
    parts = sorted(
        (entry for entry in entries if entry.size),
        key=lambda entry: _natural_sort_key(entry.name),
    )
    first_lines = (files.read_first_line(spark, part.path) for part in parts)
    header = next((line for line in first_lines if line is not None), None)
    if header is None and not allow_empty:
        raise ValueError(
            f"{path} is empty or has a name that Spark skips, one that starts with '_' or '.'"
        )
    missing_columns = [
        SAMPLER_COLUMN_NAMES[name]
        for name in ID_FIELDS
        if not has_heading(header or "", SAMPLER_COLUMN_NAMES[name], dialect)
    ]
    return StateFile(state_id, path, tuple(parts), header or "", missing_columns)


def _natural_sort_key(name: str) -> list[str | int]:
    """Return a natural sort key that orders ``part-9`` before ``part-10``."""
    return [
        int(segment) if index % 2 else segment
        for index, segment in enumerate(re.split(r"([0-9]+)", name))
    ]
