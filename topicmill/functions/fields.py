"""Split state file lines into fields and parse their values."""

import re
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the regex engine from recursing on very long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_QUOTED_FIELD = f"({_QUOTED}|[^ ]*) "
_SPACED_FIELD = rf"({_QUOTED}|[^ \t]+)(?![^ \t])"
_INTEGER = r"\A-?[0-9]{1,18}\z"
_NUMBER = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


class Dialect(StrEnum):
    """Delimiter and quoting rules of a sampler's output.

    ``PLAIN`` splits on single spaces and treats quotes as ordinary characters. ``QUOTED`` also splits on single
    spaces, but a field enclosed in double quotes may contain spaces, with inner quotes escaped by doubling.
    ``WHITESPACE`` uses the same quoting and splits on runs of spaces and tabs.
    """

    PLAIN = "plain"
    QUOTED = "quoted"
    WHITESPACE = "whitespace"


def split_fields(line: Column, dialect: Dialect) -> Column:
    """Split a line into raw fields. Use :func:`field_value` to unquote each one."""
    simple_split = F.split(line, " ")
    if dialect == Dialect.PLAIN:
        return simple_split
    if dialect == Dialect.QUOTED:
        needs_regex = line.contains('"')
        regex_split = F.regexp_extract_all(
            F.concat(line, F.lit(" ")), F.lit(_QUOTED_FIELD), 1
        )
    else:
        needs_regex = (
            line.contains('"')
            | line.contains("\t")
            | line.contains("  ")
            | line.startswith(" ")
        )
        regex_split = F.regexp_extract_all(line, F.lit(_SPACED_FIELD), 1)
    # Nearly all lines split the same way in every dialect, and a plain split is several times faster.
    return F.when(needs_regex, regex_split).otherwise(simple_split)


def field_value(field: Column, dialect: Dialect) -> Column:
    """Unquote a field according to the dialect, returning null if it is empty."""
    value = F.when(field != "", field)
    if dialect == Dialect.PLAIN:
        return value
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z")
    return F.when(is_quoted, F.when(field != '""', unquoted)).otherwise(value)


def has_heading(header: str, column_name: str, dialect: Dialect) -> bool:
    """Check a header for a plain ``column_name``, using the rules of :func:`split_fields` and :func:`field_value`."""
    if dialect == Dialect.PLAIN:
        return column_name in header.split(" ")
    fields = re.findall(
        _QUOTED_FIELD if dialect == Dialect.QUOTED else _SPACED_FIELD, header + " "
    )
    return column_name in fields or f'"{column_name}"' in fields


def as_integer(text: Column) -> Column:
    """Parse an optional minus sign and 1 to 18 ASCII digits as a bigint. Anything else is null."""
    return F.when(text.rlike(_INTEGER), text.cast("long"))


def as_number(text: Column) -> Column:
    """Parse digits with an optional sign, fraction and exponent as a double. Anything else, including NaN, is null."""
    return F.when(text.rlike(_NUMBER), text.cast("double"))


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) == ""
