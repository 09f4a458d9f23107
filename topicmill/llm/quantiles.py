"""Quantile sketches stored as tables of logarithmic bucket counts (Masson, Rim and Lee, "DDSketch", 2019).

Sketches are merged by summing their counts, so results are independent of partitioning. Quantile estimates have a
relative error of at most 1%.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_GROWTH_FACTOR = 1.02
MIN_BUCKET_VALUE = 1e-6
"""Smaller values, including zero, are clamped to this minimum."""

QUARTILES = {"low": 0.25, "median": 0.5, "high": 0.75}


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Build a sketch per group and metric, as ``keys, metric, bucket, n``. Metrics must be non-null and non-negative."""

    def build_entry(name: str, value: Column) -> Column:
        bucket = F.ceil(
            F.log(F.greatest(value, F.lit(MIN_BUCKET_VALUE)))
            / math.log(BUCKET_GROWTH_FACTOR)
        )
        return F.struct(F.lit(name).alias("metric"), bucket.alias("bucket"))

    entries = df.select(
        *keys,
        F.inline(
            F.array(*(build_entry(name, value) for name, value in metrics.items()))
        )
    )
    return entries.groupBy(*keys, "metric", "bucket").agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into the coarser groups defined by ``keys``."""
    return sketches.groupBy(*keys, "metric", "bucket").agg(F.sum("n").alias("n"))


def quartiles(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys, n, quartiles``: each group's row count and a map from metric to ``low, median, high``."""
    window = Window.partitionBy(*keys, "metric")
    ranked = sketches.withColumn(
        "rank", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    value = (
        F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") * 2 / (1 + BUCKET_GROWTH_FACTOR)
    )
    estimates = F.struct(
        *(
            F.min(F.when(F.col("rank") >= rank, value)).alias(name)
            for name, rank in QUARTILES.items()
        )
    )
    metrics = ranked.groupBy(*keys, "metric").agg(
        F.sum("n").alias("n"), estimates.alias("found")
    )
    by_metric = F.map_from_entries(F.collect_list(F.struct("metric", "found")))
    return metrics.groupBy(*keys).agg(
        F.max("n").alias("n"), by_metric.alias("quartiles")
    )
