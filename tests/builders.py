"""Builders and helpers for small test rows, DataFrames and table stores."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from skyqueue.schemas import INPUT_TABLES, TABLES, Schema, to_ddl
from skyqueue.settings import Clock
from skyqueue.sources import files
from skyqueue.sources.tables import TableStore

CLOCK = Clock(datetime(2025, 3, 1, 20, tzinfo=timezone.utc))
ARCSEC = 1 / 3600
NAN = float("nan")
INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (NAN, 1.0),
    (1.0, NAN),
    (360.0, 0.0),
    (-0.1, 0.0),
    (5.0, 90.0),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
        ),
    )


def make_df(
    spark: SparkSession, table_or_schema: str | Schema, rows: Iterable[Mapping]
) -> DataFrame:
    schema = (
        TABLES[table_or_schema] if isinstance(table_or_schema, str) else table_or_schema
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def make_positions_df(
    spark: SparkSession, id_column: str, positions: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame of positions with sequential IDs starting at 0."""
    rows = [
        {id_column: index, "ra": ra, "decl": decl}
        for index, (ra, decl) in enumerate(positions)
    ]
    return make_df(spark, {id_column: "bigint", "ra": "double", "decl": "double"}, rows)


def make_store(
    spark: SparkSession, root_dir: Path, **tables: Iterable[Mapping]
) -> TableStore:
    (base_dir := root_dir / "base").mkdir(parents=True)
    for name, rows in (dict.fromkeys(INPUT_TABLES, ()) | tables).items():
        parquet.write_table(
            make_arrow_table(TABLES[name], rows), base_dir / f"{name}.parquet"
        )
    return TableStore(spark, str(root_dir / "store"), str(base_dir))


def request(target_id: int | None, **overrides) -> dict:
    """Build a valid request that can also be used as a row of either registry table."""
    return {
        "row_id": target_id,
        "file_name": "requests.parquet",
        "received_at": CLOCK.now,
        "target_id": target_id,
        "fiber_type": "BOSS",
        "sky_brightness_mode": "dark",
        "ra": 10.0 + (target_id or 0) % 300,
        "decl": 20.0,
        "g_mag": 18.0,
        "can_offset": False,
        "n_exposures": 2,
        "active": True,
        "added_on": date(2025, 1, 1),
        **overrides,
    }


def sky_object(
    catalogid: int, ra: float = 200.0, decl: float = -40.0, **overrides
) -> dict:
    return {
        "catalogid": catalogid,
        "ra": ra,
        "decl": decl,
        "version_id": 31,
        **overrides,
    }


def make_link(
    source_id: int, catalogid: int | None, origin: str = "target", **overrides
) -> dict:
    return {
        "source_id": source_id,
        "catalogid": catalogid,
        "origin": origin,
        "version_id": 31,
        "best": True,
        **overrides,
    }


def field(
    pk: int, ra: float, decl: float, observatory: str = "APO", **overrides
) -> dict:
    centre = {
        "pk": pk,
        "field_id": 100 + pk,
        "racen": ra,
        "deccen": decl,
        "observatory": observatory,
    }
    return {**centre, "plan_name": "theta-1", "scheduling": True, **overrides}


def make_exposure(
    catalogid: int | None, epoch: float | None, observatory: str = "APO", **overrides
) -> dict:
    return {
        "catalogid": catalogid,
        "epoch": epoch,
        "observatory": observatory,
        "logged_at": CLOCK.now,
        **overrides,
    }


def design_mode(name: str, g_min: float = 15.0, **overrides) -> dict:
    return {"design_mode": name, "boss_bright_limit_targets_min": [g_min], **overrides}


def make_optics(
    observatory: str, fiber_type: str = "BOSS", lunation: str = "dark", **overrides
) -> dict:
    """Build an optics row. APO has a larger fibre diameter and seeing FWHM than other observatories."""
    sizes = zip(
        ("fiber_diameter", "seeing_fwhm"),
        (2.0, 1.5) if observatory == "APO" else (1.3, 0.9),
    )
    key_fields = {
        "observatory": observatory,
        "fiber_type": fiber_type,
        "lunation": lunation,
    }
    return {**key_fields, **dict(sizes), "beta": 3.0, "margin_mag": 0.5, **overrides}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        (tuple(row.values()) for row in table.to_pylist()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def snapshot_tables(store: TableStore, *table_names: str) -> dict[str, Counter]:
    return {
        name: Counter(map(repr, store.read(name).toArrow().to_pylist()))
        for name in table_names
    }


def pairwise_separation_arcsec(
    left: Iterable[tuple], right: Iterable[tuple]
) -> np.ndarray:
    """Compute the angular separation of every left/right position pair using cross and dot products."""

    def to_unit_vectors(positions: Iterable[tuple]) -> np.ndarray:
        ra, decl = np.radians(np.array(list(positions), dtype=float)).T
        return np.column_stack(
            [np.cos(decl) * np.cos(ra), np.cos(decl) * np.sin(ra), np.sin(decl)]
        )

    a = to_unit_vectors(left)
    b = to_unit_vectors(right)
    return (
        np.degrees(np.arctan2(np.linalg.norm(np.cross(a[:, None], b), axis=2), a @ b.T))
        * 3600
    )


def make_uniform_positions(
    rng: np.random.Generator, count: int
) -> list[tuple[float, float]]:
    """Sample positions uniformly over the celestial sphere."""
    return list(
        zip(
            rng.uniform(0, 360, count).tolist(),
            np.degrees(np.arcsin(rng.uniform(-1, 1, count))).tolist(),
        )
    )


def make_edge_case_clusters(
    rng: np.random.Generator, count: int, spread_arcsec: float
) -> list[tuple[float, float]]:
    """Generate clusters of ``count`` positions at both poles, across the RA 0 wraparound and at a typical location."""
    spread_deg = spread_arcsec * ARCSEC
    positions = [
        (rng.uniform(0, 360), sign * (90 - rng.uniform(1e-9, spread_deg)))
        for sign in (1, -1)
        for _ in range(count)
    ]
    for ra, decl in ((0.0, 0.0), (0.0, 55.0), (211.3, -33.0)):
        positions += [
            (
                (ra + rng.uniform(-spread_deg, spread_deg)) % 360,
                decl + rng.uniform(-spread_deg, spread_deg),
            )
            for _ in range(count)
        ]
    return positions


@contextmanager
def stopped_while_writing(table_name: str) -> Iterator[None]:
    """Inject a failure between writing a table's files and committing them, and assert that the block raises."""

    def inject_failure(commit: Callable[..., None]) -> Callable[..., None]:
        def failing_commit(spark: SparkSession, *paths: str) -> None:
            if any(f"/{table_name}/" in f"{path}/" for path in paths):
                raise InterruptedError("stopped on purpose")
            commit(spark, *paths)

        return failing_commit

    patcher = mock.patch.multiple(
        files,
        create_marker=inject_failure(files.create_marker),
        rename=inject_failure(files.rename),
    )
    with patcher, pytest.raises(Exception, match="stopped on purpose"):
        yield
