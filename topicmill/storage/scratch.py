"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from topicmill.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

STAGING_SETTINGS = {
    # Shuffle files are never reused once a table is staged, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit Python worker memory usage when rows are wide.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory deleted when Python exits.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        conf_dir
        and posixpath.normpath(urlparse(conf_dir).path or "/") not in current_dir
    ):
        sc.setCheckpointDir(conf_dir or _temporary_folder(sc.master))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return files.join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and truncate lineage, preserving partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, prefix: str = "stage") -> DataFrame:
    """Write ``rows`` to the shared directory as compressed Parquet and return a DataFrame that reads the files.

    Unlike :func:`materialize`, this preserves neither partitioning nor row order. It uses much less storage and
    allows column pruning on later reads.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, prefix)
    with _default_session_settings(spark, STAGING_SETTINGS):
        rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(files.escape_glob(folder))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _default_session_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of a ``with`` block, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _temporary_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors of {master} share"
        )
    folder = tempfile.mkdtemp(prefix="topicmill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
