"""Consecutive row numbering without shuffling to a single partition."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.operators.bounds import collect_bounded, create_local_dataframe
from topicmill.storage.scratch import materialize

MAX_RUNS = 1_000_000


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "ordinal",
    n_tasks: int | None = None,
) -> DataFrame:
    """Sort ``df`` and prepend a zero-based row number that restarts for each ``within`` group.

    Range partitioning keeps the sort parallel even inside one group. The sorted rows are checkpointed so that their
    positions stay stable after executor loss. Only the first row id and row count per partition and group are
    collected. ``order_by`` must leave no ties, and ``within`` must be low-cardinality and non-null.
    ``n_tasks`` sets the number of sort partitions; by default Spark chooses it.
    """
    keys = [*within, *order_by]
    sorted_df = (
        df.repartitionByRange(n_tasks, *keys).sortWithinPartitions(keys)
        if n_tasks
        else df.orderBy(keys)
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    runs = indexed_df.groupBy("_partition", *within).agg(
        F.min("_place").alias("_shift"), F.count("*").alias("_length")
    )

    running_counts: Counter = Counter()
    offsets = []
    for partition, *group, first_id, row_count in sorted(
        collect_bounded(runs, MAX_RUNS, "groups and partitions")
    ):
        offsets.append((partition, *group, running_counts[tuple(group)] - first_id))
        running_counts[tuple(group)] += row_count

    offsets_df = F.broadcast(
        create_local_dataframe(df.sparkSession, offsets, runs.drop("_length").schema)
    )
    ordinal = F.col("_place") + F.col("_shift")
    return indexed_df.join(offsets_df, ["_partition", *within]).select(
        ordinal.alias(name), *df.columns
    )
