"""Export a state table as sampler text files, for tools that only support that format."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.predicates import all_not_null
from topicmill.operators.bounds import (
    MAX_STATES,
    collect_bounded,
    create_local_dataframe,
)
from topicmill.operators.selection import filter_listed_states
from topicmill.operators.skew import task_count
from topicmill.sources.state_files import locate_states, read_lines, with_line_numbers
from topicmill.sources.state_lines import NO_SOURCE
from topicmill.storage import files

HEADER = "#doc source pos typeindex type topic"
_SEPARATORS = " \t\r\n"
_ORDER = ("state_id", "row_id")
_MAX_IDS_PER_ROW = 4


@dataclass(frozen=True)
class ExportedStates:
    """Each state's output folder, usable as input to the file-based jobs, and the number of sanitized rows."""

    paths: dict[int, str]
    n_altered: int

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the exported files back as ``state_id, line_no, line_text``."""
        states = locate_states(spark, self.paths) if self.paths else []
        # Prune columns first: line numbering materializes all its input columns, and the lines aren't parsed here.
        raw_lines = read_lines(spark, states).select("state_id", "row_id", "line_text")
        return with_line_numbers(raw_lines).select("state_id", "line_no", "line_text")


def export_states(
    states: DataFrame, sampler_states: DataFrame, folder: str, compress: bool = True
) -> ExportedStates:
    """Write each listed state to ``folder/state_id=N``, overwriting any previous or partial output for that state.

    Concatenating the part files in name order gives the header followed by the rows in ``row_id`` order. Range
    partitioning spreads each state across tasks. Every line has six fields: nulls are written as empty fields, a
    missing source as ``NA``, and spaces, tabs or line breaks in a source or word as underscores.
    """
    spark = states.sparkSession
    state_ids = sampler_states.select("state_id")
    state_id_rows = collect_bounded(state_ids, MAX_STATES, "states")
    paths = {
        state_id: files.join(folder, f"state_id={state_id}")
        for (state_id,) in state_id_rows
    }
    if not paths:
        return ExportedStates(paths, 0)
    for path in paths.values():
        files.require_table_folder(spark, path)

    source = F.col("source_name") if "source_name" in states.columns else F.lit("")
    sanitized_source = F.when(source != "", _sanitize_field(source)).otherwise(
        NO_SOURCE
    )
    fields = [
        "document_id",
        sanitized_source,
        "pos",
        "token_id",
        _sanitize_field(F.concat_ws("", "token")),
        "topic_id",
    ]
    is_altered = _has_separator(F.concat_ws("", source, "token")).alias("altered")
    line = F.concat_ws(" ", *(F.concat_ws("", field) for field in fields)).alias("line")
    listed_states = create_local_dataframe(spark, state_id_rows, state_ids.schema)
    body = filter_listed_states(states, listed_states).select(
        "state_id", "row_id", line, is_altered
    )
    lines = body.union(
        listed_states.select("state_id", F.lit(None), F.lit(HEADER), F.lit(False))
    )

    observation = Observation()
    # Bounded partitions are sorted in memory, which avoids spilling the text before the write.
    sorted_lines = _partition_by_range(lines).sortWithinPartitions(*_ORDER)
    observed_lines = sorted_lines.observe(observation, F.count_if("altered").alias("n"))
    writer = (
        observed_lines.select("state_id", "line")
        .write.partitionBy("state_id")
        .mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "dynamic").text(
        str(folder), compression="gzip" if compress else "none"
    )
    return ExportedStates(paths, observation.get["n"])


def _partition_by_range(lines: DataFrame) -> DataFrame:
    """Range-partition the lines into partitions of bounded size, using one pass over their keys.

    ``row_id`` is unique within a state, so after concatenating the states' id ranges, no partition has more rows than
    ids. If the ids are too sparse, fall back to ``repartitionByRange``, whose sampling computes every line twice.
    """
    id_stats = (
        lines.filter(all_not_null("row_id"))
        .groupBy("state_id")
        .agg(F.min("row_id"), F.max("row_id"), F.count("*"))
    )
    id_ranges, n_ids, n_rows = [], 0, 0
    for state_id, min_id, max_id, row_count in sorted(
        collect_bounded(id_stats, MAX_STATES, "states")
    ):
        id_ranges.append((state_id, min_id, max_id, n_ids))
        n_ids += max_id - min_id + 1
        n_rows += row_count
    n_tasks = task_count(lines, n_rows)
    if not id_ranges or n_ids > _MAX_IDS_PER_ROW * n_rows:
        return lines.repartitionByRange(n_tasks, *_ORDER)

    ids_per_partition = math.ceil(min(n_ids, n_rows) / n_tasks)
    offsets = create_local_dataframe(
        lines.sparkSession,
        id_ranges,
        "state_id long, first long, last long, start long",
    )
    # Headers have a null row_id and share a partition with their state's first row (partition 0 for an empty state).
    position = (
        F.least(F.greatest("row_id", "first"), "last") - F.col("first") + F.col("start")
    )
    partition_id = (
        F.coalesce(F.floor(position / ids_per_partition), F.lit(0))
        .cast("int")
        .alias("task")
    )
    assigned_lines = lines.join(F.broadcast(offsets), "state_id", "left").select(
        *lines.columns, partition_id
    )
    return assigned_lines.repartitionById(
        math.ceil(n_ids / ids_per_partition), "task"
    ).drop("task")


def _has_separator(text: Column) -> Column:
    return reduce(or_, (text.contains(separator) for separator in _SEPARATORS))


def _sanitize_field(text: Column) -> Column:
    return F.when(
        _has_separator(text), F.translate(text, _SEPARATORS, "_" * len(_SEPARATORS))
    ).otherwise(text)
