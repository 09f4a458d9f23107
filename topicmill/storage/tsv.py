"""Read and write TSV tables with headers and minimal quoting.

A table is a directory of part files written in parallel. Each file has a header, and reading the files in name order
gives the DataFrame's row order. A field is quoted only if it contains a tab, a quote or a line break. Nulls and empty
strings are both written as empty fields and read back as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from topicmill.storage import files

ORDINAL = "ordinal"
"""The row number column. Its header is left empty so that DataFrame libraries treat it as the index."""

_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tsv(df: DataFrame, folder: str, compress: bool = True) -> DataFrame:
    """Write ``df`` in its current row order, overwriting any existing table, and return the data read back."""
    spark = df.sparkSession
    files.require_table_folder(spark, folder)
    writer = df.withColumnRenamed(ORDINAL, "").write.mode("overwrite")
    writer.csv(
        str(folder),
        emptyValue="",
        compression="gzip" if compress else "none",
        **_CSV_OPTIONS
    )
    return read_tsv(spark, folder, df.schema)


def read_tsv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a table written by :func:`write_tsv`, failing on malformed rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tsv_schema = StructType(
        [StructField("" if f.name == ORDINAL else f.name, f.dataType) for f in schema]
    )
    has_text = any(isinstance(f.dataType, StringType) for f in schema)
    df = spark.read.csv(
        files.escape_glob(folder),
        schema=tsv_schema,
        mode="FAILFAST",
        multiLine=has_text,
        **_CSV_OPTIONS
    )
    return df.toDF(*schema.names)
