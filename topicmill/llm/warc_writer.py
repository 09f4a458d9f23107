"""Write pages as WARC archives with deduplicated payloads."""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.warc_format import GZIP_WBITS, REVISIT_PROFILE, base32, encode_record
from topicmill.operators.skew import with_group_aggregates
from topicmill.storage import files
from topicmill.storage.direct import resolve_filesystem
from topicmill.storage.scratch import stage

HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PLACEHOLDER_URL = "about:invalid"
COPIES_PER_ROW = 4096
"""Chunk size for distributing a heavily duplicated row's revisit records across tasks, to limit skew."""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row and return ``path, n_records`` for each output file.

    ``folder`` must not exist and must be on a filesystem that pyarrow can access from the executors. Each task writes
    one archive to a hidden temporary file and then renames it, so task retries are idempotent. With ``compress``, each
    record is a separate gzip member. The payload is the UTF-8 encoded HTML, and the id is stored in ``WARC-Page-ID``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest id, then the highest URL,
    becomes the response record, and the others, including exact duplicates of that row, become revisits of it. Shorter
    payloads are always written as responses. Null HTML is treated as empty, null ids sort lowest, and null URLs are
    written as ``about:invalid``. Spaces and control characters in URLs are percent-encoded. Other columns are ignored,
    and empty input produces no archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = files.uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_row := next(rows, None)) is None:
            return
        task_context, (filesystem, output_dir) = TaskContext.get(), resolve_filesystem(
            uri
        )
        filename = (
            f"part-{task_context.partitionId():05d}.warc{'.gz' if compress else ''}"
        )
        temp_path = f"{output_dir}/_{filename}.{task_context.taskAttemptId()}"
        filesystem.create_dir(output_dir)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as archive:
            for n_records, row in enumerate(chain([first_row], rows), 1):
                record = _serialize_record(row, timestamp)
                archive.write(
                    zlib.compress(record, 1, GZIP_WBITS) if compress else record
                )
        filesystem.move(temp_path, f"{output_dir}/{filename}")
        yield pa.record_batch(
            {"path": [files.join(folder, filename)], "n_records": [n_records]}
        )

    manifest = stage(
        _plan_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string, n_records long"
        )
    )
    files.write_line(spark, files.join(folder, "_SUCCESS"), "")
    return manifest


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per output record, with ``content, page, copy`` and either a ``payload`` or the ``original`` page.

    Duplicate payloads are combined map-side, before the shuffle.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("url")
    )
    small_page_key = F.when(F.length(payload) < min_revisit_bytes, page).alias("apart")
    dedup_key = F.struct(
        F.unhex(F.sha1(payload)).alias("digest"),
        F.length(payload).alias("length"),
        small_page_key,
    )
    keyed_pages = pages.select(
        dedup_key.alias("content"), page.alias("page"), payload.alias("payload")
    )

    row_count = F.count("*").alias("n")
    deduplicated = keyed_pages.groupBy("content").agg(
        F.max("page").alias("page"),
        F.max_by("payload", "page").alias("payload"),
        row_count,
    )
    last_copy = F.when(F.col("content.apart").isNull(), 0).otherwise(F.col("n") - 1)
    responses = deduplicated.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), last_copy))
    ).drop("n")

    visits = stage(
        keyed_pages.filter(F.length("payload") >= min_revisit_bytes).select(
            "content", "page"
        ),
        "visits",
    )
    visits = with_group_aggregates(
        visits.groupBy("content", "page").agg(row_count),
        ["content"],
        "page",
        original=(F.max, "page"),
    )
    first_copy = (F.col("page") == F.col("original")).cast("long")
    last_copy = F.col("n") - 1
    chunk_starts = F.explode(F.sequence(first_copy, last_copy, F.lit(COPIES_PER_ROW)))
    chunks = (
        visits.filter(first_copy <= last_copy)
        .withColumn("copy", chunk_starts)
        .repartition("content", "page", "copy")
    )
    chunk_end = F.least(F.col("copy") + COPIES_PER_ROW - 1, last_copy)
    revisits = chunks.withColumn("copy", F.explode(F.sequence("copy", chunk_end)))
    return responses.unionByName(revisits.drop("n"), allowMissingColumns=True)


def _serialize_record(row: dict, timestamp: str) -> bytes:
    page = row["page"]
    original = row["original"]
    digest = base32(row["content"]["digest"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest, timestamp, row["copy"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, timestamp, 0),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": timestamp,
        }
    return encode_record(
        fields,
        HTTP_HEADER_TEMPLATE % row["content"]["length"] + (row["payload"] or b""),
    )


def _make_record_id(page: dict, digest: str, timestamp: str, copy_index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest, timestamp, copy_index))).urn}>"


def _format_target_uri(url: str | None) -> str:
    return (
        PLACEHOLDER_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )
