"""Full and partition-level overwrites of unversioned Parquet tables."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from topicmill.storage import files


def write_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows``, overwriting any existing table, and return a DataFrame that reads the written files."""
    spark = rows.sparkSession
    files.require_table_folder(spark, folder)
    rows.write.mode("overwrite").parquet(str(folder))
    return spark.read.schema(rows.schema).parquet(files.escape_glob(folder))


def replace_partitions(
    rows: DataFrame, folder: str, partitions: Mapping[str, Sequence]
) -> None:
    """Overwrite all partitions matching the given column values with ``rows``, leaving the others unchanged."""
    spark = rows.sparkSession
    partition_levels = (
        [f"{column}={value}" for value in values]
        for column, values in partitions.items()
    )
    paths = [files.join(folder, *names) for names in product(*partition_levels)]
    for path in paths:
        files.require_table_folder(spark, path)
    existing_files = {path: files.list_names(spark, path) for path in paths}
    writer = rows.write.partitionBy(*partitions).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(str(folder))

    # Dynamic overwrite only replaces partitions that receive rows, so clear stale data from targets that received none.
    for path, names in existing_files.items():
        if names and names == files.list_names(spark, path):
            write_parquet(rows.drop(*partitions).limit(0), path)
