"""Filter predicates that Spark can push down to a scan."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true if none of the columns is null."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def is_finite(column: str) -> Column:
    """Return true if the value is neither NaN nor infinite. Spark sorts NaN above infinity, so two bounds suffice."""
    return (F.col(column) > -math.inf) & (F.col(column) < math.inf)


def is_positive(column: str) -> Column:
    """Return true if the value is finite and greater than 0."""
    return (F.col(column) > 0) & (F.col(column) < math.inf)


def is_word(text: Column) -> Column:
    """Return true if the text is neither null nor empty."""
    return text.isNotNull() & (text != "")
