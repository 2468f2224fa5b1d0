"""Partition-level reads and rewrites whose cost scales with the size of the change rather than the table."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from hireloom.filesystem import FileSystem
from hireloom.functions.sql import select_columns
from hireloom.functions.text import regex_extract
from hireloom.sources.layout import bucket_count, read_folders
from hireloom.sources.manifest import Location, Manifest
from hireloom.sources.store import Store
from hireloom.sources.tables import Table

# Below this size, a full scan in a single task is faster than summarizing the lookup keys.
SMALL_INPUT_BYTES = 32 << 20


def read_pruned_by_keys(
    store: Store, table: Table, rows: DataFrame, /, **join_keys: str
) -> DataFrame:
    """Read a superset of the table rows that match ``rows``, for a subsequent join on ``join_keys``.

    Each join key maps a table column, which updates must never change, to an expression over ``rows``. Only matching
    buckets and row groups are read. A small, unmodified input table has nothing to prune and is read in full.
    """
    input_path = table.path(store.data_dir)
    is_unmodified = store.location(table) == {"folders": [input_path], "updates": []}
    if (
        is_unmodified
        and FileSystem(store.spark, input_path).size(input_path) < SMALL_INPUT_BYTES
    ):
        return store.read(table)
    return store.read_matching(
        table, select_columns(rows, **join_keys), list(join_keys)
    )


def rewrite_matching_partitions(
    store: Store,
    table: Table,
    keys_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to the folders containing a key in ``keys_df`` and stage the result for the next commit.

    ``transform`` may update and delete rows but must not change their keys. Large unbucketed folders are bucketed
    to make later rewrites cheap. A table with ``updates`` folders is rewritten in full.
    """
    spark = store.spark
    location = store.location(table)
    folders = location["folders"]
    n_buckets = bucket_count(location["folders"])
    if location["updates"]:
        store.stage(
            table,
            table.write(
                transform(store.read(table)),
                store.root,
                table.layout.buckets_for(spark, folders),
            ),
        )
        return

    affected_folders = _find_folders_with_keys(store, table, keys_df)
    new_folders = []
    bucketed = [folder for folder in affected_folders if bucket_count([folder]) > 1]
    if bucketed:
        new_folders += table.write(
            transform(table.scan(spark, bucketed)), store.root, n_buckets
        )
    if unbucketed := sorted(set(affected_folders) - set(bucketed)):
        new_bucket_count = (
            table.layout.buckets_for(spark, unbucketed) if n_buckets == 1 else 1
        )
        new_folders += table.write(
            transform(table.scan(spark, unbucketed)), store.root, new_bucket_count
        )
    if affected_folders:
        store.stage(
            table,
            [
                *(folder for folder in folders if folder not in affected_folders),
                *new_folders,
            ],
        )


def get_folders_added_since(
    store: Store, table: Table, version: int | None
) -> Location | None:
    """Return the folders added to a table since ``version``, or None if it is unset or the table was fully rewritten.

    They contain every row inserted or updated since then, and may include unchanged rows compacted with them.
    """
    if version is None:
        return None
    previous = table.location(
        Manifest.at(store.spark, store.root, version, store.data_dir)
    )
    current = store.location(table)
    if previous["folders"][:1] != current["folders"][:1]:
        return None
    return {
        kind: [folder for folder in folders if folder not in previous[kind]]
        for kind, folders in current.items()
    }


def _find_folders_with_keys(
    store: Store, table: Table, keys_df: DataFrame
) -> list[str]:
    folders = store.location(table)["folders"]
    scan_filter = table.layout.matching(keys_df, keys_df.columns, bucket_count(folders))
    if not (folders := scan_filter.folders(folders)):
        return []
    # Folders written by a store are identified by their UUID. Any other folder is the table's original input.
    folder_pattern = (
        rf"/{re.escape(table.name)}/((?:load=)?[0-9a-f]{{32}}(?:/bucket_of_\d+=\d+)?)"
    )
    folder_name_expr = regex_extract("file", f"{folder_pattern}/[^/]*$")
    folder_name_dfs = [
        scan_filter.rows(df.selectExpr("*", "_metadata.file_path AS file")).selectExpr(
            folder_name_expr
        )
        for df in read_folders(store.spark, table.ddl, folders)
    ]
    names = {
        name
        for (name,) in reduce(DataFrame.union, folder_name_dfs).distinct().collect()
    }
    return [
        folder
        for folder in folders
        if ((match := re.search(f"{folder_pattern}$", folder)) and match[1]) in names
    ]
