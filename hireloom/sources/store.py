"""A Parquet table store with atomic multi-table commits.

Spark writes each change to a new folder, and a new manifest then adds those folders to their tables.
An interrupted job therefore leaves no visible changes, and existing files are never modified.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hireloom.filesystem import FileSystem
from hireloom.session import run_concurrently, new_scratch_path
from hireloom.sources.layout import ScanFilter, bucket_count
from hireloom.sources.manifest import Location, Manifest
from hireloom.sources.tables import Table

Changes = Mapping[Table, DataFrame]

# A local rename overwrites its target, so publishing is serialized across an application's threads.
_COMMIT_LOCK = threading.Lock()
# Append and update folder counts at which a commit compacts small recent folders into its own output.
_MANY_FOLDERS, _MANY_UPDATES = 32, 4


class ConcurrentModificationError(RuntimeError):
    """A commit conflicts with another job's changes. Reopen the store and rerun."""


class Store:
    """A consistent snapshot of the tables under ``root``, as of opening or this instance's last commit.

    A new store initializes its input tables from ``data_dir``, if provided; all other tables start empty.
    *Marks* are small key-value metadata entries, such as a stream's last batch, committed atomically with the
    tables. Marks prefixed with ``stream`` are part of a stream's saved progress.
    """

    def __init__(
        self, spark: SparkSession, root: str, data_dir: str | None = None
    ) -> None:
        self.spark, self.root = spark, root
        self._manifest = Manifest.latest(spark, root, data_dir)
        self._used_tables: set[str] = set()
        self._new_marks: dict[str, Any] = {}
        self._staged: dict[str, Location] = {}

    @classmethod
    def sandbox(
        cls, spark: SparkSession, data_dir: str, without: Iterable[Table] = ()
    ) -> Store:
        """Create a store in the session's shared scratch folder, seeded from a folder of tables or another store.

        Completed one-time work is preserved, but stream progress is reset. Use ``without`` to exclude stream outputs.
        """
        root = new_scratch_path(spark, "store")
        source_manifest = Manifest.latest(spark, str(data_dir), str(data_dir))
        if source_manifest.version:
            excluded = {table.name for table in without}
            tables = {
                name: location
                for name, location in source_manifest.tables.items()
                if name not in excluded
            }
            marks = {
                name: value
                for name, value in source_manifest.marks.items()
                if not name.startswith("stream ")
            }
            Manifest(1, source_manifest.data_dir, tables, marks).publish(spark, root)
        return cls(spark, root, source_manifest.data_dir)

    @classmethod
    def view(cls, spark: SparkSession, data_dir: str) -> Store:
        """Open a folder of tables or a store for read-only use."""
        return cls(spark, str(data_dir), str(data_dir))

    @property
    def data_dir(self) -> str | None:
        return self._manifest.data_dir

    @property
    def version(self) -> int:
        return self._manifest.version

    def reopened(self) -> Store:
        return Store(self.spark, self.root, self.data_dir)

    def location(self, table: Table) -> Location:
        self._used_tables.add(table.name)
        return self._staged.get(table.name) or table.location(self._manifest)

    def read(self, table: Table, narrowed: ScanFilter = ScanFilter()) -> DataFrame:
        return table.scan(self.spark, **self.location(table), narrowed=narrowed)

    def read_matching(
        self, table: Table, batch: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Read the rows that match ``batch`` on ``join_keys``. Updates must never change these columns."""
        if not self.holds(table):
            return table.empty(self.spark)
        return self.read(
            table,
            table.layout.matching(
                batch, join_keys, bucket_count(self.location(table)["folders"])
            ),
        )

    def last_change(self, table: Table) -> list[str]:
        """Return a token that changes with every commit to ``table``."""
        return [folders[-1] for folders in self.location(table).values() if folders]

    def holds(self, table: Table) -> bool:
        return any(self.location(table).values())

    def mark(self, name: str) -> Any:
        return self._manifest.marks.get(name)

    def set_mark(self, name: str, value: Any) -> None:
        """Set a mark as part of the next commit."""
        self._new_marks[name] = value

    def stage(self, table: Table, folders: list[str]) -> None:
        """Stage fully written ``folders`` to replace the table's contents in the next commit.

        Staged data is immediately visible to this instance, so reopen the store after a job fails.
        """
        self._staged[table.name] = {"folders": folders, "updates": []}

    def new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def commit(
        self,
        *,
        append: Changes | None = None,
        upsert: Changes | None = None,
        replace: Changes | None = None,
    ) -> None:
        """Write the changes concurrently, then publish them atomically.

        ``upsert`` expects complete rows, one per key. Like ``append``, it writes only those rows and occasionally
        compacts small recent changes, so each row is rewritten a logarithmic number of times.
        """
        marks, self._new_marks = self._new_marks, {}
        writes = {}
        for write_fn, changes in (
            (self._append, append),
            (self._upsert, upsert),
            (self._replace, replace),
        ):
            for table, df in (changes or {}).items():
                if table.name in writes:
                    raise ValueError(
                        f"a commit can change {table.name} in one way only"
                    )
                writes[table.name] = partial(write_fn, table, df)
        try:
            self._publish(
                self._staged
                | dict(
                    zip(writes, run_concurrently(self.spark, list(writes.values())))
                ),
                marks,
            )
        finally:
            self._staged = {}

    def compact(self, table: Table, n_buckets: int | None = None) -> None:
        """Rewrite a table with its updates merged in. ``n_buckets`` defaults to a count based on table size."""
        self.stage(table, self._replace(table, self.read(table), n_buckets)["folders"])
        self.commit()

    def _append(self, table: Table, df: DataFrame) -> Location:
        location = self.location(table)
        retained, to_compact = self._split_off_small(location["folders"], _MANY_FOLDERS)
        if to_compact:
            df = table.scan(self.spark, to_compact).unionByName(table.conform(df))
        return location | {"folders": [*retained, *table.write(df, self.root)]}

    def _upsert(self, table: Table, df: DataFrame) -> Location:
        location = self.location(table)
        retained, to_compact = self._split_off_small(location["updates"], _MANY_UPDATES)
        if to_compact:
            df = table.overlay(
                [
                    *(table.scan(self.spark, [folder]) for folder in to_compact),
                    table.conform(df),
                ]
            )
        return location | {"updates": [*retained, *table.write(df, self.root)]}

    def _split_off_small(
        self, folders: list[str], min_folders: int
    ) -> tuple[list[str], list[str]]:
        """Split ``folders`` into those to retain and those to compact.

        Only unbucketed folders under this store's root are candidates, and at least ``min_folders`` are required.
        Compaction starts at the first candidate that is no larger than all later candidates combined.
        """
        candidates = [
            folder
            for folder in folders
            if folder.startswith(f"{self.root}/") and bucket_count([folder]) == 1
        ]
        if len(candidates) >= min_folders:
            sizes = list(map(FileSystem(self.spark, self.root).size, candidates))
            for index in range(len(candidates) - 1):
                if sizes[index] <= sum(sizes[index + 1 :]):
                    return [
                        folder for folder in folders if folder not in candidates[index:]
                    ], candidates[index:]
        return folders, []

    def _replace(
        self, table: Table, df: DataFrame, n_buckets: int | None = None
    ) -> Location:
        n_buckets = n_buckets or table.layout.buckets_for(
            self.spark, sum(self.location(table).values(), [])
        )
        return {"folders": table.write(df, self.root, n_buckets), "updates": []}

    def _publish(self, tables: dict[str, dict], marks: dict[str, Any]) -> None:
        """Publish the next manifest on top of any concurrent commits, provided they do not conflict."""
        with _COMMIT_LOCK:
            snapshot = self._manifest
            latest = Manifest.latest(self.spark, self.root, self.data_dir)
            conflicts = [
                name
                for name in {*self._used_tables, *tables}
                if latest.tables.get(name) != snapshot.tables.get(name)
            ]
            conflicts += [
                name
                for name in marks
                if latest.marks.get(name) != snapshot.marks.get(name)
            ]
            if conflicts:
                raise ConcurrentModificationError(
                    f"changed by another job: {', '.join(sorted(conflicts))}"
                )
            next_manifest = Manifest(
                latest.version + 1,
                self.data_dir,
                latest.tables | tables,
                latest.marks | marks,
            )
            if not next_manifest.publish(self.spark, self.root):
                raise ConcurrentModificationError(
                    f"another job published version {next_manifest.version} first"
                )
        self._manifest, self._used_tables = next_manifest, set()
