"""Physical Parquet layout of tables, optimized for data skipping on key lookups.

The library maintains no index of its own. Rows are sorted by key into small row groups and pages, key columns get
Parquet Bloom filters, and large tables are split with ``partitionBy`` into hash buckets or days. A lookup prunes
partitions by key and pushes the keys down as a predicate to skip row groups and pages.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from heapq import nlargest
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hireloom.filesystem import FileSystem
from hireloom.functions.sql import (
    any_of,
    with_columns,
    literal,
    to_aliased_columns,
    is_in,
)
from hireloom.functions.times import to_utc_date
from hireloom.operators.grouping import join_null_safe

BUCKET_BYTES = 128 << 20
MAX_BUCKETS = 4096
ROWS_PER_GROUP, ROWS_PER_PAGE = 50_000, 2_000
# Maximum number of string keys pushed down as an IN predicate. Above this, only bucket pruning applies.
MOST_NAMED_KEYS = 1_000
# Numeric keys are grouped into at most MOST_CELLS equal-width bins, then merged into at most MOST_RANGES predicates.
MOST_CELLS, MOST_RANGES = 4096, 32

_PARTITIONED_FOLDER = re.compile(
    r"(?P<base>.*)/load=\w+(?:/(?P<bucket>bucket_of_(?P<count>\d+))=(?P<number>\d+)|/day=[\w-]+)?"
)
# The end of the year 9999. Timestamps before 1970 or after this go to the null day partition.
_MAX_EPOCH_SECONDS = 253_402_300_799
_NULL_DAY_PARTITION = "day=__HIVE_DEFAULT_PARTITION__"
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class ScanFilter:
    """A two-step scan filter: ``folders`` prunes paths before file listing, then ``rows`` filters the scanned data."""

    folders: Callable[[Sequence[str]], list[str]] = list
    rows: Callable[[DataFrame], DataFrame] = lambda rows: rows


@dataclass(frozen=True)
class Layout:
    """A table's physical layout. ``keys`` are the lookup columns; the first is also the sort and bucketing key.

    If ``day_of`` names an epoch-seconds column, the table is partitioned by its UTC date instead of by bucket.
    """

    keys: tuple[str, ...] = ()
    day_of: str | None = None

    def write(
        self, rows: DataFrame, table_folder: str, n_buckets: int = 1
    ) -> list[str]:
        """Write ``rows`` to a uniquely named folder and return its path, or one path per bucket if bucketed."""
        load_id = uuid.uuid4().hex
        if self.day_of:
            partition_cols = {
                "day": f"if({self.day_of} BETWEEN 0 AND {_MAX_EPOCH_SECONDS}, {to_utc_date(self.day_of)}, NULL)"
            }
        else:
            partition_cols = (
                {f"bucket_of_{n_buckets}": _bucket_expr(self.keys[0], n_buckets)}
                if self.keys and n_buckets > 1
                else {}
            )
        folder = (
            f"{table_folder}/load={load_id}"
            if partition_cols
            else f"{table_folder}/{load_id}"
        )
        # Rebalancing keeps the file count per partition low while still splitting a skewed day or key across tasks.
        rows = (
            with_columns(rows, **partition_cols).hint("rebalance", *partition_cols)
            if partition_cols
            else rows
        )
        rows = (
            rows.sortWithinPartitions(*partition_cols, self.keys[0])
            if self.keys
            else rows
        )
        rows.write.options(**self._options(rows)).partitionBy(*partition_cols).parquet(
            folder
        )
        if partition_cols and not self.day_of:
            return [
                f"{folder}/{bucket}"
                for bucket in FileSystem(rows.sparkSession, folder).subfolders(folder)
            ]
        return [folder]

    def buckets_for(self, spark: SparkSession, folders: Sequence[str]) -> int:
        """Return the bucket count for rewriting ``folders``: the current count, or more if their size requires it."""
        if self.day_of or not self.keys:
            return 1
        total_bytes = sum(FileSystem(spark, folder).size(folder) for folder in folders)
        return max(
            bucket_count(folders), min(1 + total_bytes // BUCKET_BYTES, MAX_BUCKETS)
        )

    def matching(
        self, wanted: DataFrame, join_keys: Sequence[str], n_buckets: int = 1
    ) -> ScanFilter:
        """Build a filter for rows that match any row of ``wanted`` on ``join_keys``, using null-safe equality.

        A bounded summary of the first key is computed at run time and pushed down as a predicate. A semi join
        removes any false positives, so the result is exact for any number of keys.
        """
        first_key = join_keys[0]
        keys_df = wanted.select(*join_keys)
        summary = _summarize_keys(
            keys_df.select(first_key), n_buckets if self.keys[:1] == (first_key,) else 1
        )

        def may_contain_keys(folder: str) -> bool:
            if summary.buckets is None or bucket_count([folder]) != n_buckets:
                return True
            return (
                int(_PARTITIONED_FOLDER.fullmatch(folder)["number"]) in summary.buckets
            )

        def filter_rows(rows: DataFrame) -> DataFrame:
            rows = rows.filter(summary.condition)
            can_skip_join = summary.is_exact and len(join_keys) == 1
            return (
                rows
                if can_skip_join
                else join_null_safe(rows, keys_df.distinct(), join_keys, "left_semi")
            )

        return ScanFilter(
            lambda folders: list(filter(may_contain_keys, folders)), filter_rows
        )

    def _options(self, rows: DataFrame) -> dict[str, object]:
        if not self.keys:
            return {}
        options = {
            "block.row.count.limit": ROWS_PER_GROUP,
            "page.row.count.limit": ROWS_PER_PAGE,
        }
        # Size each Bloom filter to its row group, so small batches avoid the overhead of a full-size filter.
        options |= {
            "bloom.filter.adaptive.enabled": True,
            "bloom.filter.max.bytes": 256 << 10,
        }
        # Numeric keys are looked up with range predicates, which Bloom filters do not support.
        for key in (
            name
            for name, dtype in rows.dtypes
            if name in self.keys and dtype == "string"
        ):
            bloom_options = {"enabled": True, "fpp": 0.0001, "candidates.number": 8}
            options |= {
                f"bloom.filter.{name}#{key}": value
                for name, value in bloom_options.items()
            }
        return {f"parquet.{name}": value for name, value in options.items()}


def read_folders(
    spark: SparkSession, ddl: str, folders: Iterable[str]
) -> list[DataFrame]:
    """Return one DataFrame for unpartitioned folders and one per partitioned dataset, with its partition columns."""
    groups = defaultdict(list)
    for folder in folders:
        match = _PARTITIONED_FOLDER.fullmatch(folder)
        groups[
            match
            and (
                match["base"],
                f"{match['bucket']} INT" if match["bucket"] else "day DATE",
            )
        ].append(folder)
    return [
        (
            spark.read.schema(f"{ddl}, load STRING, {partitioning[1]}")
            .option("basePath", partitioning[0])
            .parquet(*paths)
            if partitioning
            else spark.read.schema(ddl).parquet(*paths)
        )
        for partitioning, paths in groups.items()
    ]


def bucket_count(folders: Iterable[str]) -> int:
    """Return the largest bucket count encoded in the paths of ``folders``, or 1 if none are bucketed."""
    matches = filter(None, map(_PARTITIONED_FOLDER.fullmatch, folders))
    return max((int(match["count"] or 1) for match in matches), default=1)


def build_day_range_filter(
    spark: SparkSession, start: int | None, end: int | None
) -> ScanFilter:
    """Build a filter that prunes day partitions outside an inclusive epoch-seconds range before file listing."""
    bounds = {">=": start, "<=": end}
    day_bounds = {
        op: to_utc_date(literal(min(max(ts, -1), _MAX_EPOCH_SECONDS)))
        for op, ts in bounds.items()
        if ts is not None
    }
    if not day_bounds:
        return ScanFilter()
    min_ts = -1 if start is None else start
    max_ts = _MAX_EPOCH_SECONDS + 1 if end is None else end

    def overlaps_range(partition: str) -> bool:
        if partition == _NULL_DAY_PARTITION:
            return min_ts < 0 or max_ts > _MAX_EPOCH_SECONDS
        day_start = (
            datetime.fromisoformat(partition.removeprefix("day="))
            .replace(tzinfo=UTC)
            .timestamp()
        )
        return min_ts < day_start + _SECONDS_PER_DAY and day_start <= max_ts

    def prune_partitions(folder: str) -> list[str]:
        if not _PARTITIONED_FOLDER.fullmatch(folder):
            return [folder]
        names = FileSystem(spark, folder).subfolders(folder)
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith("day=") and overlaps_range(name)
        ]

    condition = "day IS NULL OR " + " AND ".join(
        f"day {op} {day}" for op, day in day_bounds.items()
    )
    return ScanFilter(
        lambda folders: [
            partition for folder in folders for partition in prune_partitions(folder)
        ],
        lambda rows: rows.filter(condition) if "day" in rows.columns else rows,
    )


def _bucket_expr(key: str, n_buckets: int) -> str:
    return f"int(pmod(xxhash64({key}), {n_buckets}))"


class _KeySummary(NamedTuple):
    """A ``condition`` matching all lookup keys, whether it matches only those, and their ``buckets`` if bucketed."""

    condition: str = "true"
    is_exact: bool = False
    buckets: set[int] | None = None


def _summarize_keys(keys_df: DataFrame, n_buckets: int) -> _KeySummary:
    """Summarize keys as an IN list for a few strings, or as ranges for integers, which are mostly sequential."""
    ((key, dtype),) = keys_df.dtypes
    bucket_expr = _bucket_expr(key, n_buckets)
    summary = _KeySummary()
    if dtype in ("int", "bigint"):
        ranges = [
            f"({key} >= {low} AND {key} <= {high})"
            for low, high in _compute_key_ranges(keys_df.toDF("number"))
        ]
        summary = _KeySummary(any_of([f"{key} IS NULL", *ranges]))
    elif dtype == "string":
        key_rows = (
            keys_df.distinct().selectExpr(key, bucket_expr).take(MOST_NAMED_KEYS + 1)
        )
        values = [value for value, _ in key_rows if value is not None]
        # Invalid UTF-8 bytes do not round-trip through Python.
        if len(key_rows) <= MOST_NAMED_KEYS and not any(
            "\ufffd" in value for value in values
        ):
            condition = is_in(key, values) + (
                f" OR {key} IS NULL" if len(values) < len(key_rows) else ""
            )
            return _KeySummary(
                condition,
                True,
                {bucket_id for _, bucket_id in key_rows} if n_buckets > 1 else None,
            )
    if n_buckets == 1:
        return summary
    return summary._replace(
        buckets=set(keys_df.selectExpr(f"collect_set({bucket_expr})").first()[0])
    )


def _compute_key_ranges(keys_df: DataFrame) -> list[tuple[int, int]]:
    """Return inclusive ranges covering every ``number``, split at the widest gaps so outliers barely widen the scan."""
    for bits in range(14, 64, 8):
        binned = with_columns(
            keys_df.dropna(), cell=f"shiftright(bigint(number), {bits})"
        )
        bin_bounds = binned.groupBy("cell").agg(
            *to_aliased_columns(low="min(number)", high="max(number)")
        )
        if len(bins := sorted(bin_bounds.take(MOST_CELLS + 1))) <= MOST_CELLS:
            break
    split_points = nlargest(
        MOST_RANGES - 1, range(1, len(bins)), lambda i: bins[i].low - bins[i - 1].high
    )
    return [
        (bins[start].low, bins[end - 1].high)
        for start, end in pairwise(sorted({0, *split_points, len(bins)}))
    ]
