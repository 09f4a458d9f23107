"""Column expressions for normalizing and concatenating text."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def lower_case(text: Column | str) -> Column:
    """Lowercase text using locale-independent Unicode rules. Plain ``lower`` depends on the executor's JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC.

    This uses a UDF because Spark has no built-in equivalent, so apply it to distinct words, not to every occurrence.
    """

    def normalize(words: pa.Array) -> pa.Array:
        return pa.array(
            [word and unicodedata.normalize("NFC", word) for word in words.to_pylist()],
            words.type,
        )

    return F.arrow_udf(normalize, StringType())(text)


def join_in_order(text: Column, order_by: str) -> Column:
    """Aggregate: concatenate strings with single spaces, by ascending ``order_by``. Nulls become empty strings."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(F.col(order_by), text.alias("piece")))
    )
    return F.array_join(sorted_parts.getField("piece"), " ", "")
