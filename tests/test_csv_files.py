"""Tests for CSV parsing with per-file headers."""

import csv
import io
import random

from pyspark.sql import functions as F

from tests.support import assert_rows
from townledger.sources.csv_files import parse_csv_headers, parse_csv_rows

FILES_SCHEMA = "file_id int, content string"


def test_csv_module_output_round_trips(frame):
    rng = random.Random(1)
    fragments = ["a", "007", '"', ",", " ", "\\", "é", "\t", "$1", '""']
    files, expected = [], []
    for file_id in range(60):
        header = rng.sample(["x", "y", "z", 'other, "odd"'], 4)
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            header,
            lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writeheader()
        for line_no in range(rng.randrange(12)):
            row = {
                name: "".join(rng.choices(fragments, k=rng.randrange(4)))
                for name in header
            }
            writer.writerow(row)
            expected.append((file_id, line_no, *(row[name] or None for name in "xyz")))
        files.append((file_id, rng.choice(["", "\ufeff"]) + buffer.getvalue()))
    assert_rows(parse_csv_rows(frame(FILES_SCHEMA, files), ["x", "y", "z"]), expected)


def test_missing_fields_are_null_and_extra_fields_are_ignored(frame):
    files = [(1, "\nx,y\n1\n2,3,4"), (2, "y\n5"), (3, None), (4, ""), (5, "x,y\r\n")]
    expected = [(1, 0, "1", None), (1, 1, "2", "3"), (2, 0, None, "5")]
    assert_rows(parse_csv_rows(frame(FILES_SCHEMA, files), ["x", "y"]), expected)


def test_long_quoted_field_is_not_truncated(frame):
    value = 'say "a, b" ' * 100_000
    content = 'x,y\n"' + value.replace('"', '""') + '",end'
    assert_rows(
        parse_csv_rows(frame(FILES_SCHEMA, [(1, content)]), ["x", "y"]),
        [(1, 0, value, "end")],
    )


def test_supports_title_lines_positional_columns_and_header_normalization(frame):
    files_df = frame(
        FILES_SCHEMA, [(1, '"A title, 2020"\n,TOTAL\nNorth,4'), (2, "Only a title")]
    )
    parsed_df = parse_csv_rows(
        files_df, {"area": 0, "n": "total"}, normalize_header=F.lower, title_lines=1
    )
    assert_rows(parsed_df, [(1, 0, "North", "4")])


def test_header_parsing_skips_empty_lines(frame):
    files = [
        (1, '\ufeff\r\n"a",b\r\n\r\n\r\n1,2\n3,4'),
        (2, "\na,b\n\n\n"),
        (3, "a\n1"),
    ]
    headers_df = parse_csv_headers(frame(FILES_SCHEMA, files))
    assert_rows(
        headers_df, [(1, ["a", "b"], True), (2, ["a", "b"], False), (3, ["a"], True)]
    )
