"""Versioned JSON manifests that list the Parquet folders of a store's tables."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from hireloom.filesystem import FileSystem

type Location = dict[str, list[str]]


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a store at one version. An uninitialized store has the empty version 0.

    ``tables`` maps each written table to its base ``folders`` and its ``updates`` folders, whose rows supersede
    those with the same key. Input tables that have never been written are read from ``data_dir``.
    """

    version: int = 0
    data_dir: str | None = None
    tables: dict[str, Location] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str, data_dir: str | None) -> Manifest:
        """Load the latest manifest. Versions are contiguous, so a galloping search avoids listing them all."""
        fs, version, step = FileSystem(spark, root), 0, 1
        while step:
            if fs.exists(_path(root, version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return cls.at(spark, root, version, data_dir)

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, version: int, data_dir: str | None
    ) -> Manifest:
        if not version:
            return cls(data_dir=data_dir)
        return cls(
            **json.loads(FileSystem(spark, root).read_text(_path(root, version)))
        )

    def publish(self, spark: SparkSession, root: str) -> bool:
        """Publish this manifest. Return False if another writer has already published this version."""
        return FileSystem(spark, root).publish_text(
            _path(root, self.version), json.dumps(asdict(self))
        )


def manifest_glob(root: str) -> str:
    """Return a glob matching all current and future manifests of the store at ``root``."""
    return f"{root}/manifests/*.json"


def _path(root: str, version: int) -> str:
    return f"{root}/manifests/{version:010d}.json"
