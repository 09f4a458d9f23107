"""Tests for reading and parsing state files. The malformed lines are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.examples import (
    HEADER,
    STATE_A,
    STATE_B,
    format_state_lines,
    write_lines,
    write_state,
)
from topicmill.analysis.audits import state_priors
from topicmill.functions.fields import Dialect
from topicmill.operators.bounds import BROADCAST_SETTING
from topicmill.operators.vocabulary import ROW_ORDER, dictionary, type_dictionary
from topicmill.sources import state_files
from topicmill.sources.state_files import (
    locate_states,
    parse_states,
    read_lines,
    read_states,
    read_vocabulary,
    with_line_numbers,
)
from topicmill.sources.state_lines import (
    SAMPLER_COLUMN_NAMES,
    parse_lines,
    rename_sampler_columns,
)


def read_ordered_rows(spark, paths, dialect=Dialect.PLAIN):
    return [
        tuple(row)
        for row in read_states(spark, paths, dialect)
        .orderBy(*ROW_ORDER)
        .select(*SAMPLER_COLUMN_NAMES)
        .collect()
    ]


def test_edge_case_tokens_are_read_verbatim(spark, tmp_path):
    words = [
        '"open',
        "null",
        "#tag",
        "räksmörgås",
        "007",
        "a\\b",
        'close"',
        "NA",
        "in\rside",
    ]
    state = [(0, pos, pos, word, 0) for pos, word in enumerate(words)]
    assert (
        read_ordered_rows(spark, [write_state(tmp_path / "state.txt", state)]) == state
    )


def test_each_state_is_parsed_with_its_own_header(spark, tmp_path):
    reordered = [
        "topic pos #doc typeindex type",
        *(f"{k} {p} {d} {i} {word}" for d, p, i, word, k in STATE_A),
    ]
    commented = [
        HEADER,
        "#alpha : 0.1 0.1",
        "#beta : 0.01",
        *format_state_lines(STATE_B),
        "",
        HEADER,
    ]
    paths = [
        write_lines(tmp_path / "z.txt", reordered),
        write_lines(tmp_path / "a.txt", commented),
    ]
    assert read_ordered_rows(spark, paths) == STATE_A + STATE_B
    assert parse_states(spark, paths).filter("status = 'rejected'").isEmpty()


def test_duplicate_paths_are_read_as_separate_states(spark, tmp_path):
    a = write_state(tmp_path / "a.txt", STATE_A)
    b = write_state(tmp_path / "b.txt", STATE_B)
    assert_rows(
        read_states(spark, [a, b, a]).groupBy("state_id").count(),
        [(0, 6), (1, 3), (2, 6)],
    )
    assert_rows(
        read_states(spark, {7: a, -1: b}).groupBy("state_id").count(), [(7, 6), (-1, 3)]
    )


def test_reads_compressed_files_and_paths_with_special_characters(spark, tmp_path):
    names = [
        "state.txt.gz",
        "state.bz2",
        "a b/z 1.txt",
        "100%20sure.txt",
        "run[1]/{a,b}*.txt",
        "k=v/å#+.txt",
    ]
    assert read_ordered_rows(
        spark, [write_state(tmp_path / name, STATE_A) for name in names]
    ) == STATE_A * len(names)


def test_handles_crlf_and_byte_order_mark(spark, tmp_path):
    path = write_lines(
        tmp_path / "state.txt",
        ["\N{BYTE ORDER MARK}" + HEADER, *format_state_lines(STATE_A)],
        line_end="\r\n",
    )
    assert read_ordered_rows(spark, [path]) == STATE_A
    assert parse_states(spark, [path]).filter("status = 'rejected'").isEmpty()


def test_part_files_are_read_as_one_state_in_natural_order(spark, tmp_path):
    write_lines(tmp_path / "state" / "part-1.gz", [])
    write_state(tmp_path / "state" / "part-9.gz", STATE_A)
    write_lines(tmp_path / "state" / "part-10", format_state_lines(STATE_B))
    write_lines(tmp_path / "state" / "_SUCCESS", ["done"])
    assert read_ordered_rows(spark, [tmp_path / "state"]) == STATE_A + STATE_B


@pytest.mark.parametrize("dialect", [Dialect.QUOTED, Dialect.WHITESPACE])
def test_quoted_fields(spark, tmp_path, dialect):
    words = {
        '"new york"': "new york",
        '"a""b"': 'a"b',
        '""': None,
        '"open': '"open',
        'a"b"': 'a"b"',
        '"': '"',
    }
    path = write_state(
        tmp_path / "state.txt", [(0, 0, 0, raw_field, 1) for raw_field in words]
    )
    assert read_ordered_rows(spark, [path], dialect) == [
        (0, 0, 0, word, 1) for word in words.values()
    ]


def test_consecutive_whitespace_is_one_delimiter(spark, tmp_path):
    separators = ["\t", "  ", " \t ", " ", "\t\t", "   ", " "]
    lines = [
        sep + line.replace(" ", sep) + sep
        for sep, line in zip(separators, format_state_lines(STATE_A))
    ]
    path = write_lines(
        tmp_path / "state.txt", [HEADER.replace(" ", "\t"), "", *lines, " \t"]
    )
    assert read_ordered_rows(spark, [path], Dialect.WHITESPACE) == STATE_A


def test_rejects_malformed_integer_ids(spark, tmp_path):
    valid = ["-3", "007", "9" * 18, ""]
    invalid = [
        "+3",
        "3.0",
        "1e3",
        "x",
        "-",
        "9" * 19,
        "3\t",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    path = write_lines(
        tmp_path / "state.txt",
        [HEADER, *(f"0 NA 0 0 word {topic}" for topic in valid + invalid)],
    )
    statuses = [
        row.status for row in parse_states(spark, [path]).orderBy(*ROW_ORDER).collect()
    ]
    assert statuses == ["comment"] + ["accepted"] * len(valid) + ["rejected"] * len(
        invalid
    )


def test_vocabulary_columns_are_resolved_by_position(spark, tmp_path, caplog):
    path = write_lines(
        tmp_path / "state.txt", ["a b c d e f", *format_state_lines(STATE_B)]
    )
    assert_rows(
        read_vocabulary(spark, [path]).select("token_id", "token"),
        [(2, "stream"), (0, "bank"), (3, "tax")],
    )
    assert "the header lacks #doc, typeindex, topic" in caplog.text


def test_priors_are_read_from_files(spark, tmp_path):
    path = write_lines(
        tmp_path / "state.txt",
        [HEADER, "#alpha : 0.5 x 2E-1", "#beta : 0.01", "#alpha : 9"],
    )
    priors = state_priors(read_lines(spark, locate_states(spark, [path])))
    assert_rows(priors, [(0, 0, 0.5, 0.01), (0, 1, None, 0.01), (0, 2, 0.2, 0.01)])


def test_order_and_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, configure, many_partitions
):
    configure("spark.sql.files.maxPartitionBytes", 30_000)
    configure("spark.sql.files.openCostInBytes", 0)
    states = [
        [(0, pos, pos % 3001, f"{name}{pos % 7001}", 0) for pos in range(12_000)]
        for name in ("first", "b")
    ]
    paths = [write_state(tmp_path / name, state) for name, state in zip("za", states)]

    lines = read_lines(spark, locate_states(spark, paths))
    assert lines.rdd.getNumPartitions() > 15
    numbered = with_line_numbers(lines).select("state_id", "line_no", "line_text")
    expected = [
        (state_id, line_no, line)
        for state_id, state in enumerate(states)
        for line_no, line in enumerate([HEADER, *format_state_lines(state)], start=1)
    ]
    assert sorted(map(tuple, numbered.collect())) == expected

    df = read_states(spark, paths)
    assert all(row.token == f"first{row.token_id}" for row in dictionary(df).collect())
    types = type_dictionary(df).collect()
    assert len(types) == 2 * 7001 and all(
        row.token == f"{('first', 'b')[row.state_id]}{row.type_id}" for row in types
    )


@pytest.mark.parametrize(("suffix", "n_files"), [(".txt", 2), (".gz", 12)])
def test_line_numbers_are_stable_when_parallelism_changes(
    spark, tmp_path, configure, suffix, n_files
):
    configure("spark.sql.files.openCostInBytes", 0)
    configure("spark.sql.leafNodeDefaultParallelism", 4)
    file_contents = [
        [HEADER, *(f"{file} NA {pos} 0 w 0" for pos in range(3000 + file))]
        for file in range(n_files)
    ]
    paths = [
        write_lines(tmp_path / f"{file}{suffix}", lines)
        for file, lines in enumerate(file_contents)
    ]
    numbered = with_line_numbers(read_lines(spark, locate_states(spark, paths)))

    for path in paths:
        write_lines(tmp_path / path, ["the text must not be read again"])
    expected = [
        (file, *line)
        for file, lines in enumerate(file_contents)
        for line in enumerate(lines, start=1)
    ]
    for parallelism in (3, 6):
        configure("spark.sql.leafNodeDefaultParallelism", parallelism)
        assert_rows(numbered.select("state_id", "line_no", "line_text"), expected)


@pytest.mark.parametrize(
    ("read", "n_rejected"), [(read_states, 2), (read_vocabulary, 1)]
)
def test_rejected_lines_are_counted_or_raise_in_strict_mode(
    spark, tmp_path, read, n_rejected
):
    path = write_lines(
        tmp_path / "state.txt",
        [
            HEADER,
            "0 NA 0 x word 0",
            "",
            "0 NA 0 1 word x",
            *format_state_lines(STATE_B),
        ],
    )
    observation = Observation()
    assert (
        len(read(spark, [path], observation=observation).collect())
        == len(STATE_B) + 2 - n_rejected
    )
    assert observation.get == {"rejected": n_rejected}
    with pytest.raises(
        PySparkException,
        match="state 0 has a line with an id that is no integer: 0 NA 0 x word 0",
    ):
        read(spark, [path], strict=True).filter("token_id > 0").count()
    assert read(
        spark, [write_state(tmp_path / "good.txt", STATE_B)], strict=True
    ).count() == len(STATE_B)


def test_source_column_is_read_when_requested(spark, tmp_path):
    source_path = write_lines(
        tmp_path / "named.txt", [HEADER, '0  "a b.txt"\t0 1 word 2']
    )
    no_source_path = write_lines(
        tmp_path / "unnamed.txt", ["#doc pos typeindex type topic", "0 0 1 word 2"]
    )
    df = read_states(
        spark, [source_path, no_source_path], Dialect.WHITESPACE, with_source=True
    )
    assert_rows(
        df.select("state_id", "source_name", "topic_id"),
        [(0, "a b.txt", 2), (1, None, 2)],
    )


def test_reads_states_when_file_list_exceeds_broadcast_limit(
    spark, tmp_path, configure
):
    configure(BROADCAST_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    paths = [
        write_state(tmp_path / "z.txt", STATE_A),
        write_state(tmp_path / "a.txt", STATE_B),
    ]
    assert read_ordered_rows(spark, paths) == STATE_A + STATE_B


def test_large_gzip_file_is_parsed_in_parallel_and_preserves_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_files, "LARGE_COMPRESSED_BYTES", 1000)
    large_path = write_state(
        tmp_path / "large.gz", [(0, pos, 0, "word", 0) for pos in range(80_000)]
    )
    small_path = write_state(tmp_path / "small.gz", STATE_A[:4])
    lines = read_lines(spark, locate_states(spark, [large_path, small_path]))
    partition_sizes = (
        lines.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 40_000
    df = parse_lines(with_line_numbers(lines), Dialect.PLAIN).filter(
        "status = 'accepted'"
    )
    assert_rows(
        df.groupBy("state_id", F.col("line_no") - F.col("pos")).count(),
        [(0, 2, 80_000), (1, 2, 4)],
    )


def test_sampler_columns_are_renamed(spark):
    df = spark.range(1).select(*["id"] * 6).toDF(*HEADER.split())
    assert rename_sampler_columns(df).columns == [
        "document_id",
        "source",
        "pos",
        "token_id",
        "token",
        "topic_id",
    ]


def test_locate_states_rejects_invalid_path_lists(spark, tmp_path):
    valid_path = write_state(tmp_path / "state.txt", STATE_A)
    with pytest.raises(ValueError, match="no state files"):
        locate_states(spark, [])
    with pytest.raises(FileNotFoundError, match="gone.txt"):
        locate_states(spark, [valid_path, str(tmp_path / "gone.txt")])
    with pytest.raises(ValueError, match="archive"):
        locate_states(spark, [write_state(tmp_path / "state.zip", STATE_A)])
    with pytest.raises(TypeError):
        locate_states(spark, valid_path)
    for path in (
        write_lines(tmp_path / "empty.txt", []),
        write_state(tmp_path / "_hidden.txt", STATE_A),
    ):
        with pytest.raises(ValueError, match="is empty or has a name"):
            locate_states(spark, [path])
