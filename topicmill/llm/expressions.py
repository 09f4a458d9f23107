"""Column expressions for texts and text spans. A span is a zero-based ``start, stop`` struct."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"
IRREGULAR_SPACE = rf"[{SPACE}](?:[{SPACE}]+|(?<! ))"
"""Matches any whitespace sequence other than a single space."""

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per inner-loop element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def span(start: Column, stop: Column) -> Column:
    """Build a span from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent.

    No span may be strictly contained in another. Null input returns an empty array.
    """

    def merge_sorted(ordered: Column) -> Column:
        default = F.lit(True)
        first_spans = F.filter(
            ordered,
            lambda s, i: F.coalesce(
                s["start"] > F.get(ordered, i - 1)["stop"], default
            ),
        )
        last_spans = F.filter(
            ordered,
            lambda s, i: F.coalesce(
                s["stop"] < F.get(ordered, i + 1)["start"], default
            ),
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["stop"]),
        )

    return F.coalesce(
        let(F.sort_array(spans), merge_sorted), F.array().cast(SPANS_TYPE)
    )


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the complement of sorted, disjoint spans in ``[0, length)``. The first and last gaps may be empty."""
    starts = F.concat(F.array(F.lit(0)), spans["stop"])
    return F.zip_with(starts, F.concat(spans["start"], F.array(length)), span)


def covered_length(spans: Column | str) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["stop"] - s["start"]
    )
