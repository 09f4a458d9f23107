"""Load the ZIP archives of earlier bundles into typed tables, for models whose states are no longer available.

``NAME.zip`` contains one member, ``NAME.csv``: tab-separated UTF-8 with a header and minimal quoting. ZIP members are
not splittable, so one task streams each in batches. Casting, validation and writing are then spread across all tasks.
"""

import zipfile
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.fields import as_number
from topicmill.functions.predicates import is_finite, all_not_null
from topicmill.jobs.running import run_concurrently
from topicmill.operators.bounds import create_local_dataframe
from topicmill.storage import files
from topicmill.storage.direct import open_file
from topicmill.storage.parquet import replace_partitions
from topicmill.storage.scratch import stage

TABLES = {
    "document_topic_weights": {
        "document_id": "long",
        "topic_id": "long",
        "weight": "double",
    },
    "topic_type_weights": {"topic_id": "long", "token_id": "long", "weight": "double"},
    "dictionary": {"token_id": "long", "token": "string", "dfs": "long"},
}
QUARANTINE_COLUMNS = {
    "archive": "string",
    "row_number": "long",
    "fields": "array<string>",
}

_BLOCK_BYTES = 8 * 2**20
_UNPACKED_SCHEMA = "source_id long, table_name string, archive string, place long, number string, a string, b string, c string"


@dataclass(frozen=True)
class ImportedBundles:
    """The typed tables by name, and the rejected rows. A filter on ``source_id`` reads only that bundle's files."""

    tables: Mapping[str, DataFrame]
    quarantine: DataFrame


def import_bundles(
    spark: SparkSession, bundles: Sequence[str] | Mapping[int, str], folder: str
) -> ImportedBundles:
    """Load bundle folders, given as an ordered list or keyed by ``source_id``, into ``folder/NAME/source_id=N``.

    Missing tables are skipped. Weight rows need both ids and a finite, non-negative weight, and numeric dictionary
    fields must be integers or empty; other rows are quarantined. An unreadable archive raises an error before any
    output is written. Reloading a bundle overwrites all of its partitions and no others.
    """
    if isinstance(bundles, str):
        raise TypeError("pass a list of bundle folders, not a single string")
    sources = (
        dict(bundles) if isinstance(bundles, Mapping) else dict(enumerate(bundles))
    )
    if missing := [
        str(path) for path in sources.values() if not files.exists(spark, path)
    ]:
        raise FileNotFoundError(f"bundles not found: {', '.join(missing)}")

    expected = [
        (source, name, files.join(path, f"{name}.zip"))
        for source, path in sources.items()
        for name in TABLES
    ]
    found = [
        (*archive, files.uri(spark, archive[-1]))
        for archive in expected
        if files.exists(spark, archive[-1])
    ]
    schema = "task int, source_id long, table_name string, archive string, uri string"
    archives = create_local_dataframe(
        spark, [(task, *archive) for task, archive in enumerate(found)], schema
    )
    partitioned = archives.repartitionById(len(found) or 1, "task").drop("task")
    unpacked = stage(
        partitioned.mapInArrow(_unpack_archives, _UNPACKED_SCHEMA), "unpacked"
    )

    typed = {
        name: _typed(unpacked.filter(F.col("table_name") == name), columns)
        for name, columns in TABLES.items()
    }
    results = {
        name: df.filter("valid").select(*TABLES[name], "source_id")
        for name, df in typed.items()
    }
    rejected = (
        df.filter("NOT valid").select(*QUARANTINE_COLUMNS, "source_id")
        for df in typed.values()
    )
    results["quarantine"] = reduce(DataFrame.union, rejected)
    overwrite = partial(replace_partitions, partitions={"source_id": list(sources)})
    run_concurrently(
        spark,
        *(
            partial(overwrite, df, files.join(folder, name))
            for name, df in results.items()
        ),
    )
    return read_imported_bundles(spark, folder)


def read_imported_bundles(spark: SparkSession, folder: str) -> ImportedBundles:
    """Read the tables written by :func:`import_bundles`."""

    def read_table(name: str, columns: Mapping[str, str]) -> DataFrame:
        schema = ", ".join(
            f"{column} {dtype}"
            for column, dtype in {**columns, "source_id": "long"}.items()
        )
        return spark.read.schema(schema).parquet(
            files.escape_glob(files.join(folder, name))
        )

    tables = {name: read_table(name, columns) for name, columns in TABLES.items()}
    return ImportedBundles(tables, read_table("quarantine", QUARANTINE_COLUMNS))


def _typed(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    raw = {
        name: F.when(F.col(field) != "", F.col(field))
        for name, field in zip(columns, "abc")
    }
    parsers = {"long": _parse_integer, "double": as_number, "string": lambda text: text}
    typed = df.withColumns(
        {name: parsers[dtype](raw[name]) for name, dtype in columns.items()}
    )
    if "weight" in columns:
        is_valid = all_not_null(*columns) & is_finite("weight") & (F.col("weight") >= 0)
    else:
        is_valid = (all_not_null("token_id") | raw["token_id"].isNull()) & (
            all_not_null("dfs") | raw["dfs"].isNull()
        )
    row_number = F.coalesce(_parse_integer(F.col("number")), "place")
    return typed.withColumns(
        {"valid": is_valid, "row_number": row_number, "fields": F.array(*"abc")}
    )


def _parse_integer(text: Column) -> Column:
    """Parse an integer, allowing the trailing ``.0`` that dataframe libraries write for columns containing nulls."""
    return F.regexp_extract(text, r"\A(-?[0-9]+)(?:\.0)?\z", 1).try_cast("long")


def _unpack_archives(
    input_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for archive in (
        row for input_batch in input_batches for row in input_batch.to_pylist()
    ):
        uri, offset = archive.pop("uri"), 0
        try:
            for batch in _read_archive_batches(uri, archive["table_name"]):
                metadata = {
                    name: pa.repeat(value, len(batch))
                    for name, value in archive.items()
                }
                fields = dict(zip(["number", *"abc"], batch.columns))
                yield pa.record_batch(
                    metadata
                    | {"place": np.arange(offset, offset + len(batch))}
                    | fields
                )
                offset += len(batch)
        except (
            zipfile.BadZipFile,
            zlib.error,
            EOFError,
            KeyError,
            OSError,
            ValueError,
        ) as error:
            raise ValueError(f"can't read {archive['archive']}: {error}") from error


def _read_archive_batches(uri: str, table_name: str) -> Iterator[pa.RecordBatch]:
    """Yield batches of string columns: the row number (null if the table has none), then the table's columns."""
    columns = ["", *TABLES[table_name]]
    read_options = csv.ReadOptions(use_threads=False, block_size=_BLOCK_BYTES)
    parse_options = csv.ParseOptions(delimiter="\t", newlines_in_values=True)
    convert_options = csv.ConvertOptions(
        column_types=dict.fromkeys(columns, pa.string()),
        include_columns=columns,
        include_missing_columns=True,
    )
    with open_file(uri) as stream, zipfile.ZipFile(stream) as archive, archive.open(
        f"{table_name}.csv"
    ) as member:
        for batch in csv.open_csv(member, read_options, parse_options, convert_options):
            if missing_columns := [
                column for column in TABLES[table_name] if batch[column].null_count
            ]:
                raise ValueError(f"its header lacks {', '.join(missing_columns)}")
            yield batch
