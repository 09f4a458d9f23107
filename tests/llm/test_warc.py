"""Test WARC round trips. The pages, the records embedded in payloads and the corruption are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from tests.llm.corpora import assert_same_rows, generate_text, with_conflicting_columns
from topicmill.llm.warc_reader import read_archives
from topicmill.llm.warc_writer import write_archives
from topicmill.operators.bounds import create_local_dataframe


def build_warc_record(target_uri, block):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-target-uri: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (
            target_uri.encode(),
            len(block),
            block,
        )
    )


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )


def summarize_records(records):
    """Verify each record's payload digest and yield its page ID, type, original page ID and full payload."""
    records_by_id = {row.record_id: row for row in records}
    assert len(records_by_id) == len(records)
    for row in records:
        original = records_by_id[row.refers_to or row.record_id]
        assert original.record_type == "response" and (
            row is original or row.payload == b""
        )
        assert (
            row.payload_digest
            == "sha1:"
            + base64.b32encode(hashlib.sha1(original.payload).digest()).decode()
        )
        yield row.page_id, row.record_type, original.page_id, original.payload.decode()


@pytest.mark.parametrize(("compress", "split_bytes"), [(True, 2**24), (False, 100_000)])
def test_round_trip_of_edge_case_pages(spark, tmp_path, compress, split_bytes):
    embedded_records = "\r\n\r\n" + build_warc_record("fake", b"x").decode() * 3
    long_text = generate_text(0, 60_000)
    rows = [
        (1, "http://a/", "same"),
        (3, "http://b/\r\nWARC-Type: x", "same"),
        (None, None, "same"),
        (4, "c", None),
    ]
    rows += [
        (5, "d", ""),
        (6, "é", embedded_records),
        (7, "f", long_text),
        (8, "g", "twin"),
        (8, "g", "twin"),
        (8, "h", "\x00😀"),
    ]
    folder = str(tmp_path / "a b%20[é]")
    written_files = write_archives(
        create_pages_df(spark, rows), folder, compress=compress
    ).collect()
    assert sum(file.n_records for file in written_files) == len(rows)
    file_bytes = Path(written_files[0].path).read_bytes()
    assert (gzip.decompress(file_bytes) if compress else file_bytes).startswith(
        b"WARC/1.1\r\n"
    )

    records = read_archives(spark, folder, split_bytes).collect()
    responses = [
        (3, "same"),
        (5, ""),
        (6, embedded_records),
        (7, long_text),
        (8, "twin"),
        (8, "\x00😀"),
    ]
    expected = [(page_id, "response", page_id, html) for page_id, html in responses]
    expected += [
        (1, "revisit", 3, "same"),
        (None, "revisit", 3, "same"),
        (4, "revisit", 5, ""),
    ]
    expected += [(8, "revisit", 8, "twin")]
    assert sorted(summarize_records(records), key=repr) == sorted(expected, key=repr)
    assert {row.url for row in records} >= {
        "http://b/%0D%0AWARC-Type:%20x",
        "about:invalid",
        "é",
    }


def test_short_payloads_are_always_responses(spark, tmp_path):
    rows = [
        (1, "a", "abc"),
        (2, "a", "abc"),
        (2, "a", "abc"),
        (3, "a", "abcd"),
        (4, "a", "abcd"),
    ]
    write_archives(
        create_pages_df(spark, rows), str(tmp_path / "out"), min_revisit_bytes=4
    )
    actual = [
        summary[:3]
        for summary in summarize_records(
            read_archives(spark, str(tmp_path / "out")).collect()
        )
    ]
    assert sorted(actual) == [
        (1, "response", 1),
        *[(2, "response", 2)] * 2,
        (3, "revisit", 4),
        (4, "response", 4),
    ]


@pytest.mark.parametrize("split_bytes", [61, 2**20])
def test_records_embedded_in_payloads_are_not_parsed(spark, tmp_path, split_bytes):
    fake_record = build_warc_record("fake", b"inner")
    # One embedded record ends at the same offset as its enclosing record, so its record chain merges with the real one.
    blocks = [
        fake_record * 4,
        fake_record[:-4],
        b"",
        b"WARC/1.0\r\n" * 9,
        gzip.compress(fake_record) * 3,
        fake_record.replace(b": 5", b": 999999"),
    ]
    records = [
        build_warc_record(str(index), block) for index, block in enumerate(blocks)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(record, compresslevel=0) for record in records)
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "empty.warc").touch()
    result_df = read_archives(spark, str(tmp_path), split_bytes).select(
        "url", "payload"
    )
    assert_same_rows(
        result_df, [(str(index), block) for index, block in enumerate(blocks)] * 3
    )


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    valid_record = build_warc_record("good", b"text")
    (tmp_path / "cut.warc").write_bytes(
        valid_record + build_warc_record("cut", b"x" * 50)[:-20] + valid_record
    )
    with pytest.raises(
        ValueError, match=f"cut.warc has no valid record at offset {len(valid_record)}"
    ):
        read_archives(spark, str(tmp_path))
    assert_same_rows(
        read_archives(spark, str(tmp_path), strict=False).select("offset", "url"),
        [(0, "good")],
    )


def test_handles_empty_input_and_rejects_existing_folder(spark, tmp_path):
    folder = str(tmp_path / "out")
    assert (
        write_archives(create_pages_df(spark, []), folder).isEmpty()
        and read_archives(spark, folder).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, []), folder)
