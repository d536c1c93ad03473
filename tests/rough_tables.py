"""Build a deliberately corrupted copy of the tables using synthetic test values."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

# Non-null columns that together form each table's unique key. All other columns may hold any value.
KEY_COLUMNS = {
    "submissions": ("row_id", "file_name", "received_at"),
    "inbox_lines": ("file_name", "line_no", "line"),
    "stored_targets": ("target_id",),
    "stored_metadata": ("target_id",),
    "sky_catalog": ("catalogid",),
    "survey_sources": ("source_id", "survey"),
    "catalog_links": ("origin",),
    "identities": ("identity_id",),
    "fiber_assignments": ("pk", "observatory", "logged_at"),
    "bright_masks": ("design_mode", "fiber_type"),
    "sky_fields": ("pk", "racen", "deccen", "observatory"),
    "design_modes": ("design_mode",),
    "fiber_optics": ("observatory", "fiber_type", "lunation"),
}
TABLES_ALLOWING_DUPLICATES = ("catalog_links", "bright_masks")

_EDGE_CASE_FLOATS = [
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -999.0,
    99.9,
    360.0,
    90.0,
    -90.0,
]
EDGE_CASE_VALUES = {
    "double": [*_EDGE_CASE_FLOATS, 1e30, -1e30, 60500.0],
    "float": _EDGE_CASE_FLOATS,
    "int16": [0, -1, 2**15 - 1, -(2**15)],
    "int32": [0, -1, 2**31 - 1, -(2**31), 60736, 60500],
    "int64": [0, -1, 2**63 - 1, -(2**63) + 1],
    "bool": [True, False],
    "string": [
        "",
        " ",
        "null",
        'say "hi", twice',
        "two\nlines",
        "dos\r\nlines",
        "back\\slash",
        "#note",
        "ß星🌠",
    ],
    "date32[day]": [date(1900, 1, 1), date(2025, 3, 1), date(2999, 12, 31)],
    "timestamp[us, tz=UTC]": [
        datetime(2024, 11, 1, tzinfo=timezone.utc),
        datetime(1950, 1, 1, tzinfo=timezone.utc),
    ],
}

EDGE_CASE_MODES = [
    {"design_mode": "dark_unset"},
    {"design_mode": "Bright_upper", "boss_bright_limit_targets_min": [20.0]},
    {
        "design_mode": "bright_short",
        "boss_bright_limit_targets_min": [None, math.nan, 11.0],
        "apogee_bright_limit_targets_max": [-999.0] * 8 + [25.0, 1.0, 2.0],
        "boss_bright_limit_targets_max": [],
        "boss_sky_neighbors_targets": [1.0, None, 12.0],
        "apogee_sky_neighbors_targets": [1.0, 0.5],
    },
]


def _corrupt_line(line: str, rng: random.Random) -> str:
    return rng.choice(
        [
            "",
            f"{line},",
            f'{line}"',
            line.replace(",true,", ",yes,"),
            line.replace(",,", ',"",'),
        ]
    )


def write_corrupted_copy(
    source_dir: Path, output_dir: Path, seed: int = 7, corruption_rate: float = 0.03
) -> None:
    """Copy the tables, replacing a fraction of cells with null, an edge-case value or another row's value."""
    rng = random.Random(seed)
    for name, key_columns in KEY_COLUMNS.items():
        table = parquet.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        for column in table.schema:
            if column.name not in key_columns and (
                edge_cases := EDGE_CASE_VALUES.get(str(column.type))
            ):
                for row in rng.sample(rows, round(corruption_rate * len(rows))):
                    row[column.name] = rng.choice(
                        [None, rng.choice(edge_cases), rng.choice(rows)[column.name]]
                    )
        if "ra" in table.column_names:
            for row in rng.sample(rows, round(corruption_rate * len(rows))):
                row["ra"], row["decl"] = rng.choice(
                    [(123.456, -7.89), (359.9999, 12.3), (0.0001, 12.3)]
                )
        if "observatory" in key_columns:
            for row in rng.sample(rows, round(corruption_rate * len(rows))):
                row["observatory"] = rng.choice(["apo", "KPNO"])
        if name == "inbox_lines":
            for row in rng.sample(rows, 12):
                row["line"] = _corrupt_line(row["line"], rng)
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        if name == "design_modes":
            rows += EDGE_CASE_MODES
        rng.shuffle(rows)
        parquet.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
