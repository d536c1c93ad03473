"""Tests for reading and validating request files. All malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pytest
from pyarrow import parquet
from skyqueue.functions.text import parse_csv_line
from skyqueue.queries.intake import check_inbox_files
from skyqueue.runtime import session_settings
from skyqueue.schemas import SUBMISSION_SCHEMA
from tests.builders import make_arrow_table, request, collect_sorted_rows

HEADER = ",".join(SUBMISSION_SCHEMA)


def make_csv_line(columns=tuple(SUBMISSION_SCHEMA), **overrides) -> str:
    values = request(1) | overrides
    return ",".join(str(values.get(name, "")) for name in columns)


def write_text(folder: Path, name: str, *lines: str, line_ending: str = "\n") -> None:
    (folder / name).write_bytes("".join(line + line_ending for line in lines).encode())


def write_parquet(
    folder: Path, name: str, *rows: dict, schema=SUBMISSION_SCHEMA
) -> None:
    parquet.write_table(make_arrow_table(schema, rows), folder / name)


def collect_skipped_files(inbox) -> dict[str, tuple]:
    return {
        Path(report.file).name: (report.status, report.detail)
        for report in inbox.skipped.collect()
    }


def test_parse_csv_line_parses_stdlib_output_and_rejects_malformed_lines(spark):
    rng = random.Random(11)
    records = [
        ["".join(rng.choices('a,"\\ 星', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    for index, fields in enumerate(records):
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if index % 3 == 0 else csv.QUOTE_MINIMAL
        ).writerow(fields)
    malformed_lines = ['"a', 'a"b', '"a"b', '"a"",b', ' "a"']
    lines_df = spark.createDataFrame(
        enumerate(buffer.getvalue().splitlines() + malformed_lines),
        "number int, line string",
    )
    assert collect_sorted_rows(
        lines_df.select("number", parse_csv_line("line"))
    ) == list(enumerate(records + [None] * len(malformed_lines)))
