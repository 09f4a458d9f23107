"""Small tables of edge-case rows. All words, titles and malformed lines are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from topicmill.sources.tables import SCHEMAS

HIGHEST, LOWEST = 2**63 - 1, -(2**63)
TOPICS = [0, 0, 0, 1, 1, 2, 3, 4, -1, 2**53 + 1]
WORDS = [
    "river",
    "River",
    "RIVER ",
    " river",
    "bank",
    "loan",
    "tax",
    "null",
    "NA",
    "nan",
    "0042",
    "",
    " ",
    "#tag",
    '"',
    '""',
    '"open',
    'close"',
    'a"b',
    "a\\b",
    "back\\",
    '\\"',
    "new york",
    "tab\there",
    "line\nbreak",
    "cr\rlf\r\n",
    "café",
    "cafe\u0301",
    "CAFÉ",
    "no\u00a0break",
    "\U0001d4b6",
    "\uff41",
    "жук",
    "long" * 2000,
    *(f"word{number}" for number in range(25)),
]
HEADER = "#doc source pos typeindex type topic"
DAMAGED_LINES = [
    "",
    " \t ",
    "   ",
    "# resumed",
    HEADER,
    " #1 NA 0 1 a 1",
    "7",
    "7 NA 3",
    "7 NA 3 4 cut",
    " NA 3 4 a 1",
    "7 NA 3  a 1",
    "7 NA 3 90  1",
    "7 NA x 4 a 1 more 5",
    "7\tNA\t3\t4\ta\t1",
    "  7  NA  3  4  a  1 ",
    "7 NA 3 4 a 1.0",
    "+7 NA 3 4 a 1",
    "-7 NA -3 -4 a -1",
    "007 NA 3 04 a 01",
    "7 NA 3 4 a \u0661",
    "- NA 3 4 a 1",
    "7 NA 3 4 a 1\t",
    f"{'9' * 18} NA 3 4 a 1",
    f"{'1' * 19} NA 3 4 a 1",
    f"7 NA {'9' * 30} 4 a 1",
    '"7" NA "3" "4" "a" "1"',
    '7 NA 3 91 "new york" 1',
    '7 NA 3 92 "a""b" 1',
    '7 NA 3 93 "" 1',
    '7 NA 3 94 " 1',
    '7 " 3 95 " 1',
    '7 NA 3 96 "a"b 1',
    '7 NA 3 97 """" 1',
    '7 NA 3 98 "a\tb" 1',
    '"" NA 3 4 a ""',
    "7 NA 3 99 in\rside 1",
    '7 NA 3 100 "' + "x y" * 5000 + '" 1',
    "#alpha : 0.5\t2.5E-02  NaN x -1 +.5 7.",
    "#alpha : 9 9",
    "#beta :0.01 2",
    "#Alpha : 3",
    "#alpha: 4",
    "#beta : inf",
]
_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (column, _TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _generate_state_text_tables(rng: random.Random) -> dict[str, list[tuple]]:
    state_files = [
        (9, "a/first.txt", HEADER),
        (-1, "b [x]/second.txt.gz", "#doc topic pos typeindex type source"),
        (4, "a/first.txt", HEADER),
        (5, "empty.txt", HEADER),
        (6, "spaced.txt", '#doc  source "pos" typeindex word topic type'),
    ]
    lines = []
    for path in ("a/first.txt", "b [x]/second.txt.gz", "spaced.txt", "unlisted.txt"):
        words = [word for word in WORDS if "\n" not in word]
        numeric_fields = [
            [rng.randrange(limit) for limit in (6, 4, 50, 30, 4)] for _ in range(150)
        ]
        texts = [
            f"{a} {b} {c} {d} {rng.choice(words)} {e}"
            for a, b, c, d, e in numeric_fields
        ] + DAMAGED_LINES
        rng.shuffle(texts)
        lines += [(path, text) for text in texts]
    state_lines = [(2 * line_id - 100, *line) for line_id, line in enumerate(lines)]
    rng.shuffle(state_lines)
    return {"state_files": state_files, "state_lines": state_lines}


def _generate_incoming_document(rng: random.Random, document_id: int) -> tuple:
    midnight = datetime(
        *rng.choice([(2024, 3, 1), (2024, 3, 5), (1970, 1, 1)]), tzinfo=UTC
    )
    published_at = midnight + timedelta(microseconds=rng.choice([0, -1, 1, 50 * 10**9]))
    received_at = published_at + timedelta(
        hours=rng.choice([-2, 1, 48]), microseconds=rng.choice([0, 1])
    )
    words = rng.choices([*WORDS, None, "unheard"], k=rng.choice([0, 1, 2, 9, 40]))
    return (
        document_id,
        rng.choice([published_at] * 6 + [None]),
        received_at,
        rng.choice([words] * 9 + [None, ["unheard"]]),
    )
