"""Test the jobs that read state files. The malformed lines are synthetic test data."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows
from tests.examples import (
    HEADER,
    STATE_A,
    STATE_B,
    with_read_counter,
    format_state_lines,
    create_states_df,
    read_table_lines,
    with_topics,
    write_lines,
    write_state,
)
from topicmill import __main__ as command_line
from topicmill.jobs import bundle
from topicmill.jobs.bundle import read_bundle, write_bundle
from topicmill.jobs.importing import import_states
from topicmill.jobs.origins import list_documents
from topicmill.jobs.pooled import write_pooled
from topicmill.jobs.running import stack_tables
from topicmill.jobs.screening import screen_states
from topicmill.jobs.state_export import export_states
from topicmill.jobs.summary import summarize_states
from topicmill.operators.bounds import create_local_dataframe
from topicmill.operators.skew import TASK_ROWS_SETTING
from topicmill.operators.vocabulary import dictionary

BAD_LINE = "0 NA 9 x word 0"


@pytest.fixture
def paths(tmp_path):
    second_path = write_lines(
        tmp_path / "a.txt.gz",
        [HEADER, "#beta : 0.1", BAD_LINE, *format_state_lines(STATE_B)],
    )
    return [write_state(tmp_path / "z.txt", STATE_A), second_path]


def test_writes_expected_bundle_files(spark, tmp_path, paths, caplog, many_partitions):
    folder = tmp_path / "bundle"
    result = write_bundle(spark, paths, folder, with_counts=True)

    assert result.dropped_lines == {0: 0, 1: 1}
    assert "a.txt.gz: dropped 1 lines" in caplog.text
    assert all(part.suffix == ".gz" for part in folder.glob("*/part-*"))
    assert read_table_lines(folder / "document_topic_weights") == [
        "\tdocument_id\ttopic_id\tweight",
        "0\t0\t0\t0.625",
        "1\t0\t1\t0.375",
        "2\t1\t1\t1.0",
        "3\t2\t2\t1.0",
    ]
    assert read_table_lines(folder / "document_topic_sufficient_statistics") == [
        "\tdocument_id\ttopic_id\tn_z",
        "0\t0\t0\t2.0",
        "1\t0\t1\t1.0",
        "2\t1\t1\t1.0",
        "3\t2\t2\t0.5",
    ]
    assert read_table_lines(folder / "dictionary") == [
        "token_id\ttoken\tdfs",
        "2\triver\t0",
        "0\tbank\t0",
        "1\tloan\t0",
        "3\ttax\t0",
    ]
    assert read_table_lines(folder / "top_types_per_topic") == [
        "topic_id\ttokens\talpha",
        "0\tbank loan river\t0.0",
        "1\triver bank loan\t0.0",
        "2\ttax\t0.0",
    ]
    keys = [(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 0), (4, 1, 1), (5, 1, 2), (6, 2, 3)]
    for name, values in (
        ("topic_type_weights", [2 / 3, 1 / 6, 1 / 6, 1 / 3, 1 / 6, 1 / 2, 1]),
        ("topic_type_sufficient_statistics", [1, 0.5, 0.5, 1, 0.5, 0.5, 0.5]),
    ):
        assert_rows(
            result.tables[name], [(*key, value) for key, value in zip(keys, values)]
        )


def test_errors_propagate_and_rerun_overwrites_partial_bundle(spark, tmp_path, paths):
    folder = tmp_path / "bundle"
    write_bundle(spark, paths, folder)

    def raise_disk_full(*_):
        raise OSError("disk full")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="disk full"
    ):
        patch.setattr(bundle, "topic_overview", raise_disk_full)
        write_bundle(spark, paths[:1], folder)
    with pytest.raises(FileNotFoundError, match="no complete bundle"):
        read_bundle(spark, str(folder))

    tables = write_bundle(spark, paths[1:], folder, n_tokens=1).tables
    assert list(tables) == [
        "document_topic_weights",
        "topic_type_weights",
        "dictionary",
        "top_types_per_topic",
    ]
    assert_rows(
        tables["top_types_per_topic"], [(0, "bank", 0), (1, "stream", 0), (2, "tax", 0)]
    )
    assert_rows(
        tables["document_topic_weights"], [(0, 0, 0, 0.5), (1, 0, 1, 0.5), (2, 2, 2, 1)]
    )


def test_empty_state_writes_empty_tables_to_timestamped_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bundle, "DEFAULT_FOLDER", f"{tmp_path}/{bundle.DEFAULT_FOLDER}")
    result = write_bundle(
        spark, [write_state(tmp_path / "empty.txt", [])], with_counts=True
    )
    (timestamp,) = re.findall(r"/tm-bundle-(\d{8}-\d{6})$", result.folder)
    assert datetime.strptime(timestamp, "%Y%m%d-%H%M%S") <= datetime.now()
    assert len(result.tables) == 6 and stack_tables(result.tables).isEmpty()


@pytest.mark.parametrize("job", [write_bundle, write_pooled, import_states])
def test_invalid_path_list_raises_without_writing_output(spark, tmp_path, paths, job):
    with pytest.raises(ValueError):
        job(spark, [], tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        job(spark, [*paths, str(tmp_path / "gone.txt")], tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_cli_writes_pooled_files(spark, tmp_path, paths, capsys, monkeypatch):
    monkeypatch.setattr(command_line, "cluster_session", lambda name: spark)
    quoted_path = write_state(tmp_path / "quoted.txt", [(2, 1, 4, '"new york"', 2)])
    for state_paths in (paths, [*paths, quoted_path]):
        command_line.main(["pooled", *state_paths, "--target-folder", str(tmp_path)])
    assert capsys.readouterr().out.split() == [str(tmp_path)] * 2
    assert not list(tmp_path.glob("*/part-*.gz"))
    assert read_table_lines(tmp_path / "doc_topic_weights") == [
        "document_id\ttopic_id\tweight",
        f"0\t0\t{2 / 3}",
        f"0\t1\t{1 / 3}",
        "1\t1\t1.0",
        "2\t2\t1.0",
    ]
    assert read_table_lines(tmp_path / "topic_token_weights") == [
        "topic_id\ttoken_id\tweight",
        "0\t0\t0.5",
        "0\t1\t0.25",
        "0\t2\t0.25",
        "1\t0\t0.5",
        "1\t1\t0.25",
        "1\t2\t0.25",
        "2\t3\t0.5",
        "2\t4\t0.5",
    ]


def test_summarizes_each_state_independently(spark, paths):
    result = summarize_states(spark, paths, min_weight=0.5)
    assert result.dropped_lines == {0: 0, 1: 1}
    assert_rows(
        result.tables["dictionary"],
        [
            (0, 0, "river"),
            (0, 1, "bank"),
            (0, 2, "loan"),
            (1, 0, "stream"),
            (1, 1, "bank"),
            (1, 2, "tax"),
        ],
    )
    assert_rows(
        result.tables["document_topic"],
        [(0, 0, 0, 0.75), (0, 1, 1, 1), (1, 0, 0, 0.5), (1, 0, 1, 0.5), (1, 2, 2, 1)],
    )
    assert_rows(
        result.tables["topic_type"],
        [(0, 1, 1, 2 / 3), (1, 0, 1, 1), (1, 1, 0, 1), (1, 2, 2, 1)],
    )


def test_import_preserves_order_and_quarantines_malformed_lines(spark, tmp_path, paths):
    imported = import_states(spark, paths, tmp_path / "table")
    expected = [(0, line_no, *row) for line_no, row in enumerate(STATE_A, start=2)]
    assert_rows(
        imported.tokens,
        expected + [(1, line_no, *row) for line_no, row in enumerate(STATE_B, start=4)],
    )
    assert_rows(imported.quarantine, [(1, 3, BAD_LINE)])
    assert spark.read.parquet(
        str(tmp_path / "table/status=accepted/state_id=1")
    ).count() == len(STATE_B)
    assert (
        dictionary(imported.as_states()).filter("token_id = 2").first().token == "river"
    )


def test_reimporting_a_state_overwrites_only_its_rows(spark, tmp_path, paths):
    import_states(spark, [*paths, paths[0]], tmp_path / "table")
    replacement_paths = {
        1: write_state(tmp_path / "mended.txt", with_topics([5])),
        2: write_state(tmp_path / "empty.txt", []),
    }
    imported = import_states(spark, replacement_paths, tmp_path / "table")
    assert_rows(imported.tokens.groupBy("state_id").count(), [(0, 6), (1, 1)])
    assert imported.quarantine.isEmpty()


def test_state_without_header_is_reported_or_rejected(
    spark, tmp_path, paths, monkeypatch
):
    state_paths = [
        paths[0],
        write_lines(tmp_path / "bare.txt", format_state_lines(STATE_B)),
    ]
    folder = str(tmp_path / "bundle")
    write_bundle(spark, state_paths, folder)

    monkeypatch.setattr(command_line, "cluster_session", lambda name: spark)
    for job in ("bundle", "pooled", "import"):
        with pytest.raises(
            ValueError, match="bare.txt: the header lacks #doc, typeindex, topic"
        ):
            command_line.main([job, state_paths[1], "--target-folder", folder])
    assert read_bundle(spark, folder).missing_headings == {
        1: ["#doc", "typeindex", "topic"]
    }


def test_only_first_line_is_parsed_as_header(spark, tmp_path):
    header = "topic pos #doc typeindex type"
    path = write_lines(
        tmp_path / "state.txt", [header, "1 0 0 7 word", header, "2 1 0 7 word"]
    )
    imported = import_states(spark, [path], tmp_path / "states")
    assert_rows(imported.quarantine, [(0, 3, header)])
    assert_rows(imported.tokens.select("line_no", "topic_id"), [(2, 1), (4, 2)])
    assert summarize_states(spark, [path]).dropped_lines == {0: 1}


def test_rejects_overwrite_that_would_leave_stale_counts(spark, tmp_path, paths):
    write_bundle(spark, paths, tmp_path / "bundle", with_counts=True)
    with pytest.raises(
        FileExistsError, match="older document_topic_sufficient_statistics"
    ):
        write_bundle(spark, paths[:1], tmp_path / "bundle")
    assert len(read_bundle(spark, str(tmp_path / "bundle")).tables) == 6


def test_screening_reports_every_verdict_type(spark, tmp_path, paths):
    lines_by_file = {
        "copy.gz": [HEADER, *format_state_lines(STATE_A)],
        "reversed.txt": [HEADER, *format_state_lines(STATE_A[::-1])],
        "all.txt": [HEADER, *format_state_lines(STATE_A + STATE_B), "9 NA 0 1 cut"],
        "header.txt": [HEADER],
        "quoted.txt": [
            HEADER.replace("topic", '"topic"'),
            *format_state_lines(STATE_A),
        ],
        "bare.txt": format_state_lines(STATE_A),
        "nothing.txt": [],
    }
    state_paths = [
        *paths,
        *(write_lines(tmp_path / name, lines) for name, lines in lines_by_file.items()),
    ]
    expected = [
        ("incomplete", None, 6, 2, 1, None),
        ("incomplete", None, 3, 2, 1, None),
        ("copy", None, 6, 2, 1, 0),
    ]
    expected += [
        ("incomplete", None, 6, 2, 1, None),
        ("ok", None, 9, 3, 0, None),
        ("empty", None, 0, 0, 3, None),
    ]
    expected += [
        ("missing_column", missing_columns, 0, 0, 3, None)
        for missing_columns in ("topic", *["#doc typeindex topic"] * 2)
    ]
    assert_rows(
        screen_states(spark, state_paths),
        [(state_id, *row) for state_id, row in enumerate(expected)],
    )
    with pytest.raises(ValueError, match="quoted.txt: the header lacks topic"):
        write_bundle(spark, state_paths[:7], tmp_path / "bundle", strict=True)


def test_document_source_comes_from_its_first_line(spark, tmp_path):
    first_lines = [
        HEADER,
        '1 "a b" 0 0 w 0',
        "1 c 00 0 w 0",
        "2 NA x 0 w 0",
        "3 bad 0 x w 0",
    ]
    second_lines = ["#doc pos source typeindex topic", "2 x late 0 0", "1 7 c 0 0"]
    paths = [
        write_lines(tmp_path / name, lines)
        for name, lines in (("z.txt", first_lines), ("a.gz", second_lines))
    ]
    result = list_documents(spark, [*paths, paths[0]], tmp_path / "documents")
    assert_rows(result.documents, [(1, "a b", 2, 3, 2), (2, None, 1, 3, 0)])
    assert result.rows.filter("source_name = 'c'").count() == 3


def test_exported_parts_concatenate_to_full_state_and_rerun_overwrites_them(
    spark, tmp_path, many_partitions
):
    state_ids_df = spark.range(2).toDF("state_id")
    state = with_topics(range(100))
    export_states(create_states_df(spark, STATE_A, STATE_B), state_ids_df, tmp_path)
    edge_case_rows = [(None, None, 1, 'a b\t"\r\n', None), (1, 2, None, None, 3)]
    assert (
        export_states(
            create_states_df(spark, state + edge_case_rows, [], STATE_A),
            state_ids_df,
            tmp_path,
            compress=False,
        ).n_altered
        == 1
    )

    expected = [
        [HEADER, *format_state_lines(state), ' NA  1 a_b_"__ ', "1 NA 2   3"],
        [HEADER],
    ]
    parts_by_state = [
        sorted(folder.glob("part-*")) for folder in sorted(tmp_path.glob("state_id=*"))
    ]
    assert [
        "".join(part.read_text() for part in parts).splitlines()
        for parts in parts_by_state
    ] == expected
    assert len(parts_by_state[0]) > 4


def test_large_state_is_imported_by_tasks_of_bounded_size(spark, tmp_path, configure):
    configure("spark.sql.leafNodeDefaultParallelism", 1)
    configure(TASK_ROWS_SETTING, 10_000)
    path = write_state(tmp_path / "long.txt", with_topics(range(100_000)))
    tokens_df = import_states(spark, [path], tmp_path / "table").tokens
    assert tokens_df.filter("line_no = pos + 2").count() == tokens_df.count() == 100_000
    assert (
        max(
            pq.read_metadata(part).num_rows for part in tmp_path.rglob("part-*.parquet")
        )
        < 50_000
    )


def test_large_state_is_exported_in_parts_of_bounded_size(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 1)
    configure(TASK_ROWS_SETTING, 100)
    state = with_topics(range(1000))
    export_states(
        create_states_df(spark, state),
        spark.range(1).toDF("state_id"),
        tmp_path,
        compress=False,
    )
    parts = [
        part.read_text().splitlines()
        for part in sorted(tmp_path.glob("state_id=0/part-*"))
    ]
    assert [line for part in parts for line in part] == [
        HEADER,
        *format_state_lines(state),
    ]
    assert max(map(len, parts)) < 200


def read_exported_parts(folder, state_id):
    return [
        part.read_text().splitlines()
        for part in sorted(folder.glob(f"state_id={state_id}/part-*"))
    ]


def test_export_scans_state_ids_once_and_states_twice(spark, tmp_path):
    state = with_topics(range(100))
    states_df, state_reads = with_read_counter(create_states_df(spark, state, state))
    state_ids_df, state_id_reads = with_read_counter(
        spark.range(2, numPartitions=1).toDF("state_id")
    )
    export_states(states_df, state_ids_df, tmp_path)
    assert (state_id_reads.value, state_reads.value) == (2, 2 * 200)


@pytest.mark.parametrize(
    "row_ids",
    [
        range(-200, 200),
        [*range(300), *range(1400, 1500)],
        range(2**63 - 400, 2**63),
        [-(2**63), *range(398), 2**63 - 1],
        sorted([*range(200)] * 2),
    ],
    ids=["negative", "a gap", "highest", "wide gaps", "repeated"],
)
def test_exported_parts_are_ordered_and_bounded_for_any_row_ids(
    spark, tmp_path, configure, row_ids
):
    configure("spark.sql.shuffle.partitions", 1)
    configure(TASK_ROWS_SETTING, 50)
    rows = [
        (state_id, row_id, None, row_id, None, None, None)
        for state_id in (7, -1, 9, None)
        for row_id in row_ids
    ]
    schema = "state_id long, row_id long, document_id long, pos long, token_id long, token string, topic_id long"
    state_ids_df = create_local_dataframe(spark, [(7,), (3,), (-1,)], "state_id long")
    export_states(
        create_local_dataframe(spark, rows[::-1], schema),
        state_ids_df,
        tmp_path,
        compress=False,
    )

    assert len(list(tmp_path.glob("state_id=*"))) == 3 and read_exported_parts(
        tmp_path, 3
    ) == [[HEADER]]
    for state_id in (7, -1):
        parts = read_exported_parts(tmp_path, state_id)
        assert [line for part in parts for line in part] == [
            HEADER,
            *(f" NA {row_id}   " for row_id in row_ids),
        ]
        assert max(map(len, parts)) < 100


def test_duplicate_state_id_exports_every_line_twice(spark, tmp_path):
    state_ids_df = create_local_dataframe(spark, [(0,), (0,)], "state_id long")
    export_states(
        create_states_df(spark, STATE_A), state_ids_df, tmp_path, compress=False
    )
    exported_lines = [
        line for part in read_exported_parts(tmp_path, 0) for line in part
    ]
    assert exported_lines == [
        line for line in [HEADER, *format_state_lines(STATE_A)] for _ in range(2)
    ]


def test_line_numbering_materializes_only_keys_and_line_text(spark, tmp_path):
    states_df = create_states_df(spark, [(None, None, None, None, None)])
    state_ids_df = spark.range(2).toDF("state_id")
    lines_df = export_states(states_df, state_ids_df, tmp_path).lines(spark)
    assert_rows(lines_df, [(0, 1, HEADER), (0, 2, " NA    "), (1, 1, HEADER)])
    materialized_df = spark.read.parquet(
        *(path for path in lines_df.inputFiles() if "/lines-" in path)
    )
    assert materialized_df.columns == ["state_id", "row_id", "line_text"]
