from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.awkward import WORDS
from tests.comparing import assert_rows
from tests.examples import read_table_lines
from topicmill.jobs.exports import export_keyed, export_numbered, export_plain
from topicmill.operators.bounds import create_local_dataframe
from topicmill.storage.direct import to_arrow_uri
from topicmill.storage.scratch import CHECKPOINT_SETTING, shared_folder
from topicmill.storage.versioned import VersionedTable

KEY_VALUE_SCHEMA = "key long, value string"


def test_export_round_trips_edge_case_tokens(spark, tmp_path):
    rows = [
        *enumerate(word or None for word in WORDS),
        (-1, "nul\0inside"),
        (-2, '\0"'),
    ]
    assert_rows(
        export_keyed(
            create_local_dataframe(spark, rows, KEY_VALUE_SCHEMA),
            ["key"],
            tmp_path / "odd [name]",
        ),
        rows,
    )


def test_quoting_is_minimal(spark, tmp_path):
    df = create_local_dataframe(
        spark,
        enumerate([" a b ", 'a"b', "a\tb", "a\\b", "", None, "#a,'"]),
        KEY_VALUE_SCHEMA,
    )
    export_keyed(df.select("value", "key"), ["key"], tmp_path / "table")
    assert read_table_lines(tmp_path / "table") == [
        "key\tvalue",
        "0\t a b ",
        '1\t"a""b"',
        '2\t"a\tb"',
        "3\ta\\b",
        "4\t",
        "5\t",
        "6\t#a,'",
    ]


def test_row_numbers_are_contiguous_across_part_files(spark, tmp_path, many_partitions):
    df = spark.range(1000).select(
        (F.col("id") * 37 % 1000 - 500).alias("key"), F.lit(1 / 3).alias("weight")
    )
    exported = export_numbered(df, ["key"], tmp_path / "table")
    assert len(list((tmp_path / "table").glob("part-*.gz"))) > 4
    expected_lines = [f"{row}\t{row - 500}\t{1 / 3}" for row in range(1000)]
    assert read_table_lines(tmp_path / "table") == ["\tkey\tweight", *expected_lines]
    assert exported.columns == ["ordinal", "key", "weight"]


def test_export_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    export_keyed(
        create_local_dataframe(spark, [(1, "old")], KEY_VALUE_SCHEMA),
        ["key"],
        tmp_path / "table",
    )
    new_df = create_local_dataframe(spark, [(2, "new")], KEY_VALUE_SCHEMA)
    assert_rows(export_plain(new_df, ["key"], tmp_path / "table"), [(2, "new")])
    assert not list((tmp_path / "table").glob("*.gz"))
    with pytest.raises(FileExistsError, match="not part of a table"):
        export_plain(new_df, ["key"], tmp_path)
    assert read_table_lines(tmp_path / "table") == ["key\tvalue", "2\tnew"]


def test_versioned_writes_upsert_by_key_and_are_compacted(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"], merge_after=3
    )
    assert_rows(table.read(), [])
    batches = [
        [(1, "a"), (1, "b"), (2, "c")],
        [(1, "d"), (3, "e"), (3, "f")],
        [(3, "g")],
        [(2, "h")],
        [(4, "i")],
    ]
    expected: list[tuple] = []
    for version, rows in enumerate(batches):
        table.write(create_local_dataframe(spark, rows, KEY_VALUE_SCHEMA), version)
        assert_rows(table.read(before=version), expected)
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_rows(table.read(), expected)
    assert [version.whole for version in table.versions()] == [
        False,
        False,
        False,
        True,
        False,
    ]
    assert len(table.superseded()) == 3
    assert_rows(
        table.read(matching=create_local_dataframe(spark, [(1,), (4,)], "key long")),
        [(1, "d"), (4, "i")],
    )


def test_versioned_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.write(create_local_dataframe(spark, [(1, "a")], KEY_VALUE_SCHEMA), 0)
    uncommitted_path = Path(table.folder, table.versions()[0].name.replace("0-", "1-"))
    create_local_dataframe(spark, [(9, "half")], KEY_VALUE_SCHEMA).write.parquet(
        str(uncommitted_path)
    )
    assert_rows(table.read(), [(1, "a")])
    for value in ("b", "again"):
        table.write(create_local_dataframe(spark, [(1, value)], KEY_VALUE_SCHEMA), 1)
    assert_rows(table.read(), [(1, "a"), (1, "b")])


def test_reader_sees_new_versions_and_writer_rejects_version_gaps(spark, tmp_path):
    reader, writer = (
        VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA) for _ in range(2)
    )
    df = create_local_dataframe(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    for version in range(2):
        writer.write(df, version)
        assert reader.read().count() == version + 1
    with pytest.raises(ValueError, match="lacks step 2"):
        writer.write(df, 3)


def test_uris_are_normalized_for_pyarrow():
    assert to_arrow_uri("s3a://example/a%20b/é.gz") == "s3://example/a%20b/%C3%A9.gz"
    assert to_arrow_uri("hdfs://example:8020/s3a:1") == "hdfs://example:8020/s3a:1"


def create_stub_session(master, settings):
    dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=dirs.append,
        getCheckpointDir=lambda: dirs[-1] if dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_is_resolved_from_session_config():
    assert (
        shared_folder(
            create_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    local_session = create_stub_session("local[2]", {})
    assert Path(shared_folder(local_session)).is_dir()
    local_session.conf[CHECKPOINT_SETTING] = "/mnt/shared"
    assert shared_folder(local_session) == "/mnt/shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(create_stub_session("yarn", {}))
