"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They apply the operators to the tables in :mod:`topicmill.sources.tables` with default parameters. Queries that write
data use a new directory under ``spark.checkpoint.dir``; call the underlying job to choose the output path.

If a query ``NAME`` can be expressed in plain SQL, ``sql/NAME.sql`` holds an unoptimized reference implementation in
DuckDB's dialect. The tests compare each query's result with its reference SQL.
"""

from importlib.resources import files


def statement(name: str) -> str:
    """Load the reference SQL for the query ``name``."""
    return files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
