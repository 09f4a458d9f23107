"""Executor-side file access for formats that Spark has no reader for. Works on any filesystem pyarrow supports."""

import io
import string
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

# Maps Hadoop URI schemes to their pyarrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark URI to a pyarrow URI. Spark uses Hadoop schemes and leaves non-ASCII characters unescaped."""
    scheme, colon, rest = uri.partition(":")
    return quote(
        ARROW_SCHEMES.get(scheme, scheme) + colon + rest, safe=string.punctuation
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a pyarrow filesystem and path. Credentials come from the executor's environment."""
    return fs.FileSystem.from_uri(to_arrow_uri(uri))


def open_file(uri: str) -> BinaryIO:
    """Open ``uri`` as a buffered, seekable binary reader."""
    filesystem, path = resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), 2**20)
