"""Convert topic mixes to feature vectors for Spark ML estimators."""

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from topicmill.operators.vectors import TopicAxis


def feature_vector(
    axis: TopicAxis, transform: Callable[[Column], Column] = lambda weight: weight
) -> Column:
    """Convert the ``entries`` column to a dense vector along ``axis``, applying ``transform`` to each weight."""
    zeros = F.map_from_arrays(axis.column(), F.array_repeat(F.lit(0.0), len(axis)))
    weights = F.map_from_entries("entries")
    dense_weights = F.map_zip_with(
        zeros, weights, lambda _, zero, weight: F.coalesce(transform(weight), zero)
    )
    return array_to_vector(F.slice(F.map_values(dense_weights), 1, len(axis))).alias(
        "features"
    )
