"""Partitioned Parquet tables with atomic, idempotent writes.

Spark's ``append`` duplicates rows when a job is retried, and its ``overwrite`` deletes the old files
before the new ones are in place. So every write goes to its own directory and becomes visible only once
a commit references it. A commit has one entry per write, listing the partitions retired from it since::

    data/write=<id>/event_date=2026-03-01/part-*.parquet
    _commits/000000000007/_state.json
"""

import math
from collections.abc import Callable, Mapping, Sequence
from copy import deepcopy
from datetime import date
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructField, StructType

from adtally.operators.skew import Lookup
from adtally.schemas import TEXT, struct
from adtally.session import reads_spread_over, run_concurrently
from adtally.sources.commits import CommitLog, Load, WriteConflict
from adtally.sources.location import Location, OwnFolder

# Approximate number of stored rows each task sorts during a rewrite without a shuffle.
REWRITE_ROWS_SETTING = "spark.adtally.rewriteRows"
DEFAULT_REWRITE_ROWS = 500_000

_EMPTY_STATE = {"writes": {}, "loads": {}, "added_columns": []}
# High enough that two days rarely hash to the same task. Spark then coalesces and splits partitions by size.
_REBALANCE_SLOTS = 200


class FileGroup(NamedTuple):
    """The files that one write added to one partition."""

    write: str
    partition: str


class CommitStats(NamedTuple):
    """The number of rows a commit added and removed."""

    added: int = 0
    removed: int = 0


class StagedChange(NamedTuple):
    """A change ready to commit: the file groups to retire, with their row counts, and their replacements."""

    old: Mapping[FileGroup, int] = {}
    new: Sequence[FileGroup] = ()
    added: int = 0


class Table:
    """A Parquet table partitioned by a date or integer column. It is empty until first written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str = "event_date",
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.sort_by = tuple(sort_by)
        self._declared = schema
        self._data = Location(spark, f"{path}/data")
        self._commits = CommitLog(Location(spark, f"{path}/_commits"))
        self._own_writes: dict[str, OwnFolder] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using its stored schema, partitioning and sort order."""
        _, state = CommitLog(Location(spark, f"{path}/_commits")).latest()
        if not state:
            raise FileNotFoundError(f"there is no table at {path}")
        layout = state["layout"]
        return cls(
            spark,
            path,
            StructType.fromJson(layout["schema"]),
            layout["partition_by"],
            layout["sort_by"],
        )

    @property
    def schema(self) -> StructType:
        """The declared columns and those added by :meth:`widen`."""
        return StructType(
            [
                *self._declared,
                *map(StructField.fromJson, self._state()["added_columns"]),
            ]
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commits.latest()[0] > 0

    def row_count(self) -> int:
        """Return the row count from commit metadata, without scanning the data."""
        return sum(self.writes().values())

    def writes(self) -> dict[str, int]:
        """Return the row count of each write in the current snapshot."""
        return {
            write_id: entry["rows"]
            for write_id, entry in self._state()["writes"].items()
        }

    def has(self, load: Load | None) -> bool:
        """Return whether ``load`` has already been committed."""
        return load is not None and load.is_among(self._state()["loads"])

    def pieces(self) -> list[FileGroup]:
        """List the file groups in the current snapshot."""
        writes = self._state()["writes"]
        return [
            group
            for write_id, entry in writes.items()
            for group in self._pieces_of(write_id, entry["retired"])
        ]

    def pieces_between(
        self, date_from: date | None, date_to: date | None
    ) -> list[FileGroup]:
        """List the file groups in an inclusive date range. ``None`` leaves that end unbounded."""
        first = str(date_from or date.min)
        last = str(date_to or date.max)
        return [group for group in self.pieces() if first <= group.partition <= last]

    def pieces_beside(
        self, rows: DataFrame, among: Sequence[FileGroup] | None = None
    ) -> list[FileGroup]:
        """List the file groups in the same partitions as ``rows``, optionally restricted to ``among``."""
        among = self.pieces() if among is None else among
        if not among:
            return []
        partitions = {
            str(partition)
            for (partition,) in rows.select(self.partition_by).distinct().collect()
        }
        return [group for group in among if group.partition in partitions]

    def pieces_with(
        self, lookup: Lookup, among: Sequence[FileGroup] | None = None
    ) -> list[FileGroup]:
        """List the file groups containing any lookup key, optionally restricted to ``among``. Reads only the keys."""
        return sorted(self._count(self.pieces() if among is None else among, lookup))

    def read(self, file_groups: Sequence[FileGroup] | None = None) -> DataFrame:
        """Read the given file groups, or the whole table. Later commits do not change the result."""
        if file_groups is not None:
            return self._scan(list(map(self.path_of, file_groups)), self.schema)
        paths = []
        for write_id, entry in self._state()["writes"].items():
            remaining = entry["retired"] and self._pieces_of(write_id, entry["retired"])
            paths += (
                map(self.path_of, remaining)
                if remaining
                else [f"{self._data.path}/write={write_id}"]
            )
        return self._scan(paths, self.schema)

    def read_between(self, date_from: date | None, date_to: date | None) -> DataFrame:
        """Read an inclusive date range. Other partitions are pruned before their files are listed."""
        return self.read(self.pieces_between(date_from, date_to))

    def append(self, rows: DataFrame, load: Load | None = None) -> CommitStats:
        """Append rows, unless ``load`` has already been committed."""
        return self.replace([], rows, load)

    def replace(
        self,
        file_groups: Sequence[FileGroup],
        rows: DataFrame,
        load: Load | None = None,
    ) -> CommitStats:
        """Atomically replace ``file_groups`` with ``rows``. Concurrent appends are preserved."""
        if self.has(load):
            return CommitStats()
        return self.commit(self.stage(rows, replacing=file_groups), load)

    def remove(self, file_groups: Sequence[FileGroup]) -> CommitStats:
        """Remove file groups from the table without deleting their files."""
        return self.commit(StagedChange(self._count(file_groups)))

    def delete_own(self, unused_groups: Sequence[FileGroup]) -> None:
        """Delete the given unused file groups, skipping any that this instance did not write."""
        for group in unused_groups:
            if group.write in self._own_writes:
                self._own_writes[group.write].delete(
                    f"{self.partition_by}={group.partition}"
                )

    def rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for writing, so a small partition yields one file and a large one is split across tasks."""
        return rows.hint("rebalance", _REBALANCE_SLOTS, self.partition_by)

    def stage(
        self,
        rows: DataFrame,
        replacing: Sequence[FileGroup] = (),
        rebalance: bool = True,
    ) -> StagedChange:
        """Write rows without making them visible to readers. ``rebalance=False`` skips the shuffle."""
        missing = set(self._declared.names) - set(rows.columns)
        if missing:
            raise ValueError(
                f"rows for {self._data.path} lack the columns {sorted(missing)}"
            )
        rows = rows.to(self.schema)
        if not rebalance:
            return self._stage_as_read(rows, replacing)
        rows = self.rebalanced(rows)
        old, (new, added) = run_concurrently(
            self.spark, lambda: self._count(replacing), lambda: self._write(rows)
        )
        return StagedChange(old, new, added)

    def commit(self, staged: StagedChange, load: Load | None = None) -> CommitStats:
        """Atomically commit a staged change, making it visible to readers."""
        old, new, added = staged

        def apply_change(state: dict[str, Any]) -> bool:
            if load and load.is_among(state["loads"]):
                return False
            writes = state["writes"] | {
                group.write: {"rows": added, "retired": []} for group in new
            }
            for (write_id, partition), row_count in old.items():
                if write_id not in writes or partition in writes[write_id]["retired"]:
                    raise WriteConflict(
                        f"another job has rewritten the same part of {self._data.path}"
                    )
                writes[write_id]["rows"] -= row_count
                writes[write_id]["retired"].append(partition)
            state["writes"] = {
                write_id: entry for write_id, entry in writes.items() if entry["rows"]
            }
            state["loads"].update([load] if load else [])
            return True

        return (
            CommitStats(added, sum(old.values()))
            if (old or new) and self._update(apply_change)
            else CommitStats()
        )

    def widen(self, columns: Sequence[StructField]) -> None:
        """Add columns, kept sorted by name, without rewriting data. They are null in existing rows."""

        def add_columns(state: dict[str, Any]) -> bool:
            state["added_columns"] += [column.jsonValue() for column in columns]
            state["added_columns"].sort(key=lambda column: column["name"])
            return True

        self._update(add_columns)

    def unused_pieces(self) -> list[FileGroup]:
        """List the file groups that are retired or were never committed."""
        stored = (
            group
            for folder in self._data.names()
            for group in self._pieces_of(_parse_partition_value(folder))
        )
        return sorted(set(stored).difference(self.pieces()))

    def unused_folders(self) -> list[str]:
        """List the paths of unused data and superseded commits. Safe to delete while no job uses the table."""
        return [*map(self.path_of, self.unused_pieces()), *self._commits.superseded()]

    def path_of(self, file_group: FileGroup) -> str:
        return f"{self._data.path}/write={file_group.write}/{self.partition_by}={file_group.partition}"

    def _pieces_of(self, write_id: str, retired: Sequence[str] = ()) -> list[FileGroup]:
        partitions = map(
            _parse_partition_value, (self._data / f"write={write_id}").names()
        )
        return [
            FileGroup(write_id, partition)
            for partition in partitions
            if partition not in retired
        ]

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return self.spark.range(0).select().to(schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._data.path)
            .parquet(*paths)
            .to(schema)
        )

    def _count(
        self, file_groups: Sequence[FileGroup], lookup: Lookup | None = None
    ) -> dict[FileGroup, int]:
        if not file_groups:
            return {}
        group_cols = ("write", self.partition_by)
        df = self._scan(
            list(map(self.path_of, file_groups)), struct(self.schema, write=TEXT)
        )
        if lookup:
            df = lookup.join(df.select(*{*group_cols, *lookup.keys}), "left_semi")
        return {
            FileGroup(write_id, str(part)): n
            for write_id, part, n in df.groupBy(*group_cols).count().collect()
        }

    def _stage_as_read(
        self, rows: DataFrame, replacing: Sequence[FileGroup]
    ) -> StagedChange:
        """Stage with tasks sized by row count. Spark sizes by bytes on disk, which grow tenfold in a sort and spill."""
        old = self._count(replacing)
        rows_per_task = int(
            self.spark.conf.get(REWRITE_ROWS_SETTING, str(DEFAULT_REWRITE_ROWS))
        )
        with reads_spread_over(
            self.spark, math.ceil(sum(old.values()) / rows_per_task)
        ):
            return StagedChange(old, *self._write(rows))

    def _write(self, rows: DataFrame) -> tuple[list[FileGroup], int]:
        folder = self._data.new_child("write=w")
        observation = Observation()
        (
            rows.observe(observation, count("*").alias("rows"))
            .sortWithinPartitions(self.partition_by, *self.sort_by)
            .write.partitionBy(self.partition_by)
            .parquet(folder.path)
        )
        self._own_writes[_parse_partition_value(folder.path)] = folder
        file_groups = self._pieces_of(_parse_partition_value(folder.path))
        return file_groups, observation.get["rows"] if file_groups else 0

    def _state(self) -> dict[str, Any]:
        return self._commits.latest()[1] or _EMPTY_STATE

    def _update(self, apply_change: Callable[[dict[str, Any]], bool]) -> bool:
        """Commit a change to the latest state with optimistic concurrency, retrying if another writer commits first."""
        layout = {
            "schema": self._declared.jsonValue(),
            "partition_by": self.partition_by,
            "sort_by": self.sort_by,
        }
        while True:
            version, stored = self._commits.latest()
            state = deepcopy(stored or _EMPTY_STATE | {"layout": layout})
            if not apply_change(state):
                return False
            if self._commits.commit(self._commits.stage(), version + 1, state):
                return True


def append_in_order(
    table_dfs: Mapping[Table, DataFrame], load: Load | None = None
) -> dict[Table, CommitStats]:
    """Append to several tables, staging the writes concurrently and then committing them in order.

    If a table has committed ``load``, so have the tables before it. A retry writes only to the remaining tables.
    """
    pending = [table for table in table_dfs if not table.has(load)]
    stats = dict.fromkeys(table_dfs, CommitStats())
    if pending:
        staged = run_concurrently(
            pending[0].spark,
            *(partial(table.stage, table_dfs[table]) for table in pending),
        )
        stats |= {
            table: table.commit(change, load)
            for table, change in zip(pending, staged, strict=True)
        }
    return stats


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
