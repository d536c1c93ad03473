"""Parquet-backed tables with atomic commits, and a store that looks them up by name.

Plain Parquet has no atomic append, and Spark cannot overwrite a folder that it is reading. So every write
goes to a new numbered subfolder and only becomes visible once its commit marker exists::

    stored_targets/000001-append/      rows appended to earlier commits
    stored_metadata/000002-replace/    a full snapshot that supersedes earlier commits

An interrupted job leaves only an uncommitted folder, which readers ignore. An existing DataFrame keeps reading
the same files regardless of later writes. Nothing is ever deleted, and concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from skyqueue.errors import ConfigurationError
from skyqueue.frames import create_empty_df, select_schema
from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import materialize_with_size
from skyqueue.schemas import INPUT_TABLES, TABLES, UPSERT_KEYS, Schema, to_ddl
from skyqueue.sources import files
from skyqueue.sources.mask_files import read_masks

_PART_NAME_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<mode>append|replace|upsert)(?:-(?P<label>.+))?"
)
_COMPLETE_MARKER = "_COMPLETE"

Validator = Callable[[DataFrame], object]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` with the table's declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(
        files.escape_glob(f"{data_dir}/{name}.parquet")
    )


class TableCommit(NamedTuple):
    """Metadata for a single write to a table."""

    number: int
    mode: str
    label: str | None
    path: str


@dataclass(frozen=True)
class Table:
    """A table that supports atomic appends, overwrites and upserts.

    ``base`` is an existing dataset with the table's initial rows. It is read-only, so a working copy of a
    table requires no data to be copied. A write's optional ``label`` is an idempotency key: the write is
    skipped if that label is already committed, which makes replays safe.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    base: str | None = None
    key: Sequence[str] = ()

    def parts(self) -> list[TableCommit]:
        """Return the commits in the current snapshot, oldest first."""
        commits = []
        for commit in reversed(self._attempts()):
            if self._is_complete(commit):
                commits.append(commit)
                if commit.mode == "replace":
                    break
        return commits[::-1]

    def paths(self) -> list[str]:
        """Return the data paths of the current snapshot."""
        return [commit.path for commit in self._parts_from_base()]

    def find(self, label: str) -> TableCommit | None:
        """Return the completed commit with this label, or None."""
        return next(
            (
                commit
                for commit in self._attempts()
                if commit.label == label and self._is_complete(commit)
            ),
            None,
        )

    def read(self, commits: Sequence[TableCommit] | None = None) -> DataFrame:
        """Read the whole table, or only the given commits."""
        commits = self._parts_from_base() if commits is None else commits
        if uncompacted_paths := [
            commit.path for commit in commits if commit.mode == "upsert"
        ]:
            raise ConfigurationError(
                f"Compact {uncompacted_paths} into the table with the release that wrote them"
            )
        return self._scan(commits)

    def read_written(self) -> DataFrame:
        """Read the rows written to this table, excluding the base dataset."""
        return self.read(self.parts())

    def read_marking_new(self, flag_col: str) -> DataFrame:
        """Read an append-only table, adding a column that is true for appended rows and false for base rows."""
        base = [
            commit for commit in self._parts_from_base() if commit.path == self.base
        ]
        return (
            self.read(base)
            .withColumn(flag_col, lit(False))
            .union(self.read_written().withColumn(flag_col, lit(True)))
        )

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append rows atomically and return the number written."""
        return self._write(df, "append", label)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Append the rows whose integer key is not already in the table, and return the number written."""
        incoming = materialize_with_size(df)
        # Usually few of the keys already exist, so they can be broadcast to avoid shuffling the incoming rows.
        existing_keys = materialize_with_size(
            incoming.narrow_down(self.read().select(*keys), keys[0])
        )
        return self.append(
            join_skewed(incoming.rows, existing_keys.lookup, keys, "left_anti")
        )

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        validator: Validator | None = None,
    ) -> int:
        """Overwrite the table and return the number of rows written. ``df`` may be derived from the table itself.

        ``validator`` receives the written rows before the commit and can abort it by raising.
        """
        return self._write(df, "replace", label, validator)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert rows by ``key`` using null-safe equality. This rewrites the whole table."""
        if not self.key:
            raise ConfigurationError(f"{self.folder} has no key to upsert by")
        if label is not None and self.find(label):
            return
        updates = materialize_with_size(select_schema(df, self.schema))
        keys = updates.subset(
            updates.rows.select(*(col(name).alias(f"_new_{name}") for name in self.key))
        )
        join_condition = [
            col(name).eqNullSafe(col(f"_new_{name}")) for name in self.key
        ]
        self.replace(
            updates.rows.unionByName(
                self.read().join(keys.lookup, join_condition, "left_anti")
            ),
            label,
        )

    def _parts_from_base(self) -> list[TableCommit]:
        commits = self.parts()
        is_replaced = any(commit.mode == "replace" for commit in commits)
        return (
            commits
            if is_replaced or not self.base
            else [TableCommit(0, "replace", None, self.base), *commits]
        )

    def _scan(self, commits: Sequence[TableCommit]) -> DataFrame:
        paths = [files.escape_glob(commit.path) for commit in commits]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str | None,
        validator: Validator | None = None,
    ) -> int:
        if label is not None and self.find(label):
            return 0
        commit_number = (
            max((commit.number for commit in self._attempts()), default=0) + 1
        )
        path = f"{self.folder}/{commit_number:06d}-{mode}" + (
            f"-{label}" if label else ""
        )
        observation = Observation()
        select_schema(df, self.schema).observe(
            observation, count(lit(1)).alias("n_rows")
        ).write.parquet(path)
        if validator:
            validator(self._scan([TableCommit(commit_number, mode, label, path)]))
        files.create_marker(self.spark, f"{path}/{_COMPLETE_MARKER}")
        return observation.get["n_rows"]

    def _attempts(self) -> list[TableCommit]:
        return sorted(
            TableCommit(int(match["number"]), match["mode"], match["label"], entry.path)
            for entry in files.list_folder(self.spark, self.folder)
            if (match := _PART_NAME_PATTERN.fullmatch(entry.name))
        )

    def _is_complete(self, commit: TableCommit) -> bool:
        return files.exists(self.spark, f"{commit.path}/{_COMPLETE_MARKER}")


@dataclass(frozen=True)
class TableStore:
    """The tables of one deployment, stored under ``folder``.

    ``base_dir`` contains the initial tables, each as ``name.parquet``; tables that the jobs populate are
    optional. If ``mask_folder`` is set, bright-neighbour masks are read from its files instead of a table.
    """

    spark: SparkSession
    folder: str
    base_dir: str | None = None
    mask_folder: str | None = None

    def __post_init__(self) -> None:
        if self.base_dir is not None and not files.exists(self.spark, self.base_dir):
            raise ConfigurationError(
                f"The folder of base tables {self.base_dir} does not exist"
            )

    def table(self, name: str, schema: Schema | None = None) -> Table:
        """Return a table by name. ``schema`` is required for tables not listed in ``TABLES``."""
        base_path = f"{self.base_dir}/{name}.parquet"
        base = (
            base_path
            if self.base_dir is not None and files.exists(self.spark, base_path)
            else None
        )
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            schema or TABLES[name],
            base,
            key=UPSERT_KEYS.get(name, ()),
        )

    def read(self, name: str) -> DataFrame:
        if name == "bright_masks" and self.mask_folder is not None:
            return read_masks(self.spark, self.mask_folder)
        table = self.table(name)
        if name in INPUT_TABLES and not table.base and not table.parts():
            raise ConfigurationError(
                f"The table {name} is neither among the base tables nor in the store"
            )
        return table.read()
