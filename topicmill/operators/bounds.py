"""Size checks for rows collected to the driver and for broadcast tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

BROADCAST_SETTING = "spark.topicmill.broadcastBytes"
"""Session config key for the maximum size of a broadcast table, in uncompressed bytes."""

DEFAULT_BROADCAST_BYTES = 64 * 2**20
MAX_STATES = 100_000


class TooLargeError(ValueError):
    """Raised when data that must be small, such as a model's topic list, exceeds its size limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising an error instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit} {description}")
    return rows


def broadcast_budget(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, as configured by :data:`BROADCAST_SETTING`."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast budget. This scans it once, so materialize expensive inputs first."""
    row_bytes = sum(
        (_estimate_bytes(df[field.name], field.dataType) for field in df.schema),
        F.lit(8),
    )
    total_bytes = df.agg(F.sum(row_bytes)).collect()[0][0] or 0
    return total_bytes <= broadcast_budget(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the budget; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Arrow embeds them in the plan without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(dtype, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            F.lit(16),
        )
    if isinstance(dtype, ArrayType):
        array_bytes = F.aggregate(
            value,
            F.lit(24).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
        )
        return F.coalesce(array_bytes, F.lit(8))
    if isinstance(dtype, MapType):
        keys_type = ArrayType(dtype.keyType)
        values_type = ArrayType(dtype.valueType)
        return _estimate_bytes(F.map_keys(value), keys_type) + _estimate_bytes(
            F.map_values(value), values_type
        )
    return F.lit(8)
