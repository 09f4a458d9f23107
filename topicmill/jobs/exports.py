"""Export any keyed table in one of three TSV layouts. Each function reads back and returns the table it wrote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from topicmill.operators.numbering import with_ordinal
from topicmill.storage.tsv import ORDINAL, write_tsv


def export_numbered(table: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    """Write compressed TSV sorted by key, with an unnamed zero-based index column first, as in a bundle's matrices."""
    return write_tsv(with_ordinal(_keys_first(table, keys), keys, name=ORDINAL), folder)


def export_keyed(table: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    """Write compressed TSV sorted by key, with the key columns first."""
    return write_tsv(_keys_first(table, keys).orderBy(*keys), folder)


def export_plain(table: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    """Write uncompressed TSV sorted by key, with the key columns first."""
    return write_tsv(_keys_first(table, keys).orderBy(*keys), folder, compress=False)


def _keys_first(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return table.select(
        *keys, *(column for column in table.columns if column not in keys)
    )
