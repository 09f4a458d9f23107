"""Build a model bundle, the topic model tables used by browsing and plotting tools, from an ordered list of states."""

import json
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.fields import Dialect
from topicmill.jobs.running import JobResult, run_concurrently
from topicmill.jobs.tally import Tally, tally_files
from topicmill.operators.bounds import MAX_STATES, collect_bounded
from topicmill.operators.numbering import with_ordinal
from topicmill.operators.ranking import (
    TOP_WORDS,
    require_positive,
    top_tokens,
    topic_overview,
)
from topicmill.operators.selection import filter_listed_states
from topicmill.operators.vocabulary import (
    ROW_ORDER,
    as_dictionary,
    get_first_token_occurrences,
)
from topicmill.operators.weights import DOCUMENT_TOPIC, TOPIC_TOKEN, combine_cells
from topicmill.sources.state_files import StatePaths, locate_states
from topicmill.storage import files
from topicmill.storage.scratch import materialize
from topicmill.storage.tsv import ORDINAL, read_tsv, write_tsv

# Bundle table names and schemas, as expected by downstream tools.
TABLE_SCHEMAS = {
    "document_topic_weights": "ordinal long, document_id long, topic_id long, weight double",
    "topic_type_weights": "ordinal long, topic_id long, token_id long, weight double",
    "dictionary": "token_id long, token string, dfs long",
    "top_types_per_topic": "topic_id long, tokens string, alpha double",
    "document_topic_sufficient_statistics": "ordinal long, document_id long, topic_id long, n_z double",
    "topic_type_sufficient_statistics": "ordinal long, topic_id long, token_id long, n_z double",
}
DEFAULT_FOLDER = "tm-bundle-%Y%m%d-%H%M%S"
MANIFEST = "_bundle.json"

_TOKEN_COLUMNS = ("token_id", "token")


def write_bundle(
    spark: SparkSession,
    paths: StatePaths,
    target_folder: str | None = None,
    with_counts: bool = False,
    n_tokens: int = TOP_WORDS,
    strict: bool = False,
) -> JobResult:
    """Write both averaged weight matrices, the dictionary and each topic's top words, then read them back.

    ``with_counts`` adds the mean counts of both matrices. The folder has a timestamped name by default and may already
    exist. The manifest is marked complete last, and a rerun overwrites any partial output. A folder containing mean
    counts is rejected unless ``with_counts`` is set, as the stale counts would no longer match the weights.

    States whose header is missing an id column are reported in the result and the manifest. With ``strict`` they
    raise an error, and nothing is written.
    """
    require_positive("n_tokens", n_tokens)
    states = locate_states(spark, paths, Dialect.PLAIN, strict)
    folder = _validate_target_folder(spark, target_folder, with_counts)
    tally, dropped_lines = tally_files(spark, states, Dialect.PLAIN, _TOKEN_COLUMNS)
    sources = [
        {
            "state_id": state.state_id,
            "path": state.path,
            "dropped_lines": dropped_lines[state.state_id],
            "missing_headings": state.missing_headings,
        }
        for state in states
    ]
    return _write_bundle_tables(tally, sources, folder, with_counts, n_tokens)


def write_bundle_from_table(
    states: DataFrame,
    sampler_states: DataFrame,
    target_folder: str | None = None,
    with_counts: bool = False,
    n_tokens: int = TOP_WORDS,
) -> JobResult:
    """Write a bundle like :func:`write_bundle`, from a table of imported, cleaned or newly trained states.

    Only the states listed in ``sampler_states`` are included.
    """
    require_positive("n_tokens", n_tokens)
    folder = _validate_target_folder(states.sparkSession, target_folder, with_counts)
    state_ids = sorted(
        row.state_id
        for row in collect_bounded(
            sampler_states.select("state_id"), MAX_STATES, "states"
        )
    )
    tally = Tally.of(filter_listed_states(states, sampler_states), _TOKEN_COLUMNS)
    sources = [{"state_id": state_id, "dropped_lines": 0} for state_id in state_ids]
    return _write_bundle_tables(tally, sources, folder, with_counts, n_tokens)


def read_bundle(spark: SparkSession, folder: str) -> JobResult:
    """Read a bundle's tables. Raises ``FileNotFoundError`` if the bundle is missing or incomplete."""
    path = files.join(folder, MANIFEST)
    manifest = (
        json.loads(files.read_first_line(spark, path) or "{}")
        if files.exists(spark, path)
        else {}
    )
    if not manifest.get("complete"):
        raise FileNotFoundError(f"{folder} holds no complete bundle")
    tables = {
        name: read_tsv(spark, files.join(folder, name), TABLE_SCHEMAS[name])
        for name in manifest["tables"]
    }
    tables["top_types_per_topic"] = tables["top_types_per_topic"].fillna({"tokens": ""})
    dropped_lines = {
        state["state_id"]: state["dropped_lines"] for state in manifest["states"]
    }
    missing = {
        state["state_id"]: names
        for state in manifest["states"]
        if (names := state.get("missing_headings"))
    }
    return JobResult(tables, dropped_lines, missing, folder)


def _table_names(with_counts: bool) -> list[str]:
    return [
        name
        for name in TABLE_SCHEMAS
        if with_counts or not name.endswith("sufficient_statistics")
    ]


def _validate_target_folder(
    spark: SparkSession, target_folder: str | None, with_counts: bool
) -> str:
    folder = str(target_folder or datetime.now().strftime(DEFAULT_FOLDER))
    stale = sorted(
        (TABLE_SCHEMAS.keys() - _table_names(with_counts)).intersection(
            files.list_names(spark, folder)
        )
    )
    if stale:
        raise FileExistsError(
            f"{folder} holds an older {stale[0]}; write the counts too, or choose another folder"
        )
    return folder


def _write_bundle_tables(
    tally: Tally, sources: list[dict], folder: str, with_counts: bool, n_tokens: int
) -> JobResult:
    spark = tally.counts.sparkSession
    values = {"weights": F.col("weight")}
    if with_counts:
        values["sufficient_statistics"] = (F.col("n") / len(sources)).alias("n_z")

    def write_table(name: str, df: DataFrame) -> None:
        write_tsv(df, files.join(folder, name))

    def write_matrix(prefix: str, matrix: DataFrame, keys: tuple[str, str]) -> None:
        """Write a matrix's tables. Weights and counts have the same keys, so they are sorted and numbered together."""
        numbered = with_ordinal(matrix, keys, name=ORDINAL)
        tables = {
            f"{prefix}_{suffix}": numbered.select(ORDINAL, *keys, value)
            for suffix, value in values.items()
        }
        run_concurrently(
            spark, *(partial(write_table, name, df) for name, df in tables.items())
        )

    def write_token_tables() -> None:
        matrix, entries = run_concurrently(
            spark,
            lambda: materialize(
                _combine_weights(tally.topic_cells("token_id"), TOPIC_TOKEN)
            ),
            lambda: materialize(get_first_token_occurrences(tally.spellings())),
        )
        overview = topic_overview(top_tokens(matrix, n_tokens), entries)
        run_concurrently(
            spark,
            lambda: write_matrix("topic_type", matrix, TOPIC_TOKEN),
            lambda: write_table(
                "dictionary", as_dictionary(entries.orderBy(*ROW_ORDER))
            ),
            lambda: write_table("top_types_per_topic", overview.orderBy("topic_id")),
        )

    manifest_path = files.join(folder, MANIFEST)
    files.write_line(spark, manifest_path, json.dumps({"complete": False}))
    doc_weights = _combine_weights(tally.document_cells(), DOCUMENT_TOPIC)
    run_concurrently(
        spark,
        write_token_tables,
        lambda: write_matrix("document_topic", doc_weights, DOCUMENT_TOPIC),
    )
    table_names = _table_names(with_counts)
    files.write_line(
        spark,
        manifest_path,
        json.dumps({"complete": True, "tables": table_names, "states": sources}),
    )
    return read_bundle(spark, folder)


def _combine_weights(counts: DataFrame, keys: tuple[str, str]) -> DataFrame:
    return combine_cells(counts, *keys).select(
        *keys, F.col("averaged").alias("weight"), "n"
    )
