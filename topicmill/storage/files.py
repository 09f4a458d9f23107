"""File operations not covered by the DataFrame API, for any filesystem that Spark is configured to use."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or directory. ``uri`` uses the same format as Spark's ``_metadata.file_path`` column."""

    name: str
    path: str
    uri: str
    size: int
    is_folder: bool


def join(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a single path."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def is_hidden(name: str) -> bool:
    """Return whether Spark readers skip files with this name, such as markers and checksums."""
    return name.startswith(("_", "."))


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of ``path``, for clients unaware of Spark's defaults."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.exists(hadoop_path)


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List the entries of a directory, or a single entry if ``path`` is a file."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    entries = []
    for status in filesystem.listStatus(hadoop_path):
        location = status.getPath().toString()
        uri = _to_hadoop_path(spark, location).toUri().toString()
        entries.append(
            FileEntry(
                location.rsplit("/", 1)[-1],
                location,
                uri,
                status.getLen(),
                status.isDirectory(),
            )
        )
    return entries


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a UTF-8 file, or None if it is empty. Compression is inferred from the extension."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        filesystem.getConf()
    ).getCodec(hadoop_path)
    stream = filesystem.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        line = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        ).readLine()
    finally:
        stream.close()
    return line if line is None else line.removeprefix("\ufeff")


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write ``line`` to a file, overwriting any existing content."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()


def publish_line(spark: SparkSession, path: str, line: str) -> None:
    """Atomically create a new single-line file."""
    temp_path = join(path.rsplit("/", 1)[0], f".draft-{uuid.uuid4().hex}")
    write_line(spark, temp_path, line)
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        _to_hadoop_path(spark, temp_path), hadoop_path
    ):
        raise FileExistsError(f"{path} was created by another writer")


def require_table_folder(spark: SparkSession, folder: str) -> None:
    """Raise unless ``folder`` is safe to overwrite: it must be absent or contain only Spark output files."""
    unexpected_names = [
        name
        for name in list_names(spark, folder)
        if not re.match(r"\.?(part-|_)", name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"will not replace {folder}: {unexpected_names[0]!r} is not part of a table"
        )


def _to_hadoop_path(spark: SparkSession, path: str):
    return getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(str(path))


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
