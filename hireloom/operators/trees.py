"""Traversing parent-pointer trees of arbitrary depth.

Each node stores the state of its partial path to the root, and ``above``, the next ancestor to visit.
Nodes are first range-partitioned and sorted to co-locate related nodes, so each task can resolve nearly all
pointers from recently seen rows. The rest are resolved by pointer jumping: each pass of
joins quadruples the length of the partial paths. A tree never has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrow import map_arrow_batches
from hireloom.functions.sql import with_columns, select_columns, struct_of
from hireloom.operators.grouping import join_null_safe
from hireloom.session import materialize

_JUMPS_PER_PASS = 3
# These limits bound per-task memory; the join passes complete any paths they leave unresolved.
_MAX_LOCAL_PATH_LENGTH = 256
_MAX_CACHED_NODES = 50_000
_MAX_BROADCAST_IDS = 100_000


def with_ancestry(nodes: DataFrame, parent: str, sort_keys: Sequence[str]) -> DataFrame:
    """Add ``path``, the ids from the topmost ancestor down to the node, and ``is_rooted``.

    Traversal stops at a null parent, which sets ``is_rooted``, or at a missing or already visited node.
    ``sort_keys`` should place parents close to their children; it only affects performance.
    """

    def merge_paths(path: list[str], ancestor_path: list[str]) -> list[str] | None:
        return (
            path + ancestor_path
            if len(ancestor_path) < _MAX_LOCAL_PATH_LENGTH
            else None
        )

    merge_exprs = {
        "way_up": "if(upper IS NULL, way_up, array_union(way_up, upper.way_up))",
        "above": "if(arrays_overlap(way_up, upper.way_up), NULL, upper.above)",
    }
    traversal = _TraversalState(
        _traverse_within_partitions(
            with_columns(nodes, way_up="array(id)"),
            parent,
            sort_keys,
            "way_up",
            merge_paths,
        )
    )
    while traversal.climbing:
        traversal.jump("way_up", merge_exprs)
    return with_columns(traversal.nodes(), path="reverse(way_up)").drop(
        "way_up", "above"
    )


def with_nearest_marked_ancestors(
    nodes: DataFrame, parent: str, sort_keys: Sequence[str], is_marked: str, limit: int
) -> DataFrame:
    """Add ``marked``: the ids of the last ``limit`` nodes on the ``with_ancestry`` path that satisfy ``is_marked``.

    Traversal stops once it has enough ids, so the full path is never built. A cycle is detected when
    the minimum visited id, ``least``, is encountered a second time.
    """

    def merge_states(state: dict, ancestor_state: dict) -> dict:
        distinct_ids = list(dict.fromkeys(state["ids"] + ancestor_state["ids"]))
        return {
            "ids": distinct_ids[:limit],
            "least": min(state["least"], ancestor_state["least"]),
        }

    merged_ids = f"slice(array_union(seen.ids, upper.seen.ids), 1, {limit})"
    merge_exprs = {
        "seen": f"if(upper IS NULL, seen, {struct_of(ids=merged_ids, least='least(seen.least, upper.seen.least)')})",
        "above": f"if(size({merged_ids}) = {limit} OR seen.least = upper.seen.least, NULL, upper.above)",
    }
    initialized = with_columns(
        nodes, seen=struct_of(ids=f"if({is_marked}, array(id), array())", least="id")
    )
    locally_resolved = _traverse_within_partitions(
        initialized, parent, sort_keys, "seen", merge_states
    )
    traversal = _TraversalState(
        with_columns(
            locally_resolved, above=f"if(size(seen.ids) = {limit}, NULL, above)"
        )
    )
    while traversal.climbing:
        traversal.jump("seen", merge_exprs)
    return with_columns(traversal.nodes(), marked="reverse(seen.ids)").drop(
        "seen", "above", "is_rooted"
    )


def compute_rooted_depths(
    nodes: DataFrame, parent: str, sort_keys: Sequence[str]
) -> DataFrame:
    """Return the nodes reachable from a root, with their ``depth`` (1 for the root itself).

    While any reachable node is unresolved, each pass resolves at least one. If a pass resolves none, only
    cycles and orphans remain.
    """
    traversal = _TraversalState(
        _traverse_within_partitions(
            with_columns(nodes, depth="1L"), parent, sort_keys, "depth", int.__add__
        )
    )
    while traversal.climbing and traversal.newly_rooted:
        traversal.jump(
            "depth",
            {"depth": "depth + coalesce(upper.depth, 0)", "above": "upper.above"},
        )
    return traversal.nodes().filter("is_rooted").drop("above", "is_rooted")


def _traverse_within_partitions(
    nodes: DataFrame,
    parent: str,
    sort_keys: Sequence[str],
    state_column: str,
    merge: Callable[[Any, Any], Any],
) -> DataFrame:
    """Combine each node's ``state_column`` with its parent's using ``merge``, if the parent is available in the task."""
    cache: dict[str, tuple] = {}

    def traverse_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if len(cache) > _MAX_CACHED_NODES:
            cache.clear()
        ids = batch["id"].to_pylist()
        pending = dict(
            zip(ids, zip(batch[state_column].to_pylist(), batch["above"].to_pylist()))
        )
        for node_id in ids:
            stack = []
            while node_id in pending:
                stack.append((node_id, *pending.pop(node_id)))
                node_id = stack[-1][2]
            for child_id, state, parent_id in reversed(stack):
                merged = (
                    merge(state, cache[parent_id][0]) if parent_id in cache else None
                )
                cache[child_id] = (
                    (state, parent_id)
                    if merged is None
                    else (merged, cache[parent_id][1])
                )
        for name, values in zip((state_column, "above"), zip(*map(cache.get, ids))):
            field = batch.schema.field(name)
            batch = batch.set_column(
                batch.schema.get_field_index(name), field, pa.array(values, field.type)
            )
        yield batch

    ordered = (
        with_columns(nodes, above=parent)
        .repartitionByRange(*sort_keys, "id")
        .sortWithinPartitions(*sort_keys, "id")
    )
    return with_columns(
        map_arrow_batches(ordered, traverse_batch, ordered.schema),
        is_rooted="above IS NULL",
    )


class _TraversalState:
    """Node state between pointer-jumping passes. Finished nodes are kept separately and never rematerialized."""

    def __init__(self, nodes: DataFrame) -> None:
        self._arrived: list[DataFrame] = []
        self._settle(nodes)

    def nodes(self) -> DataFrame:
        return reduce(DataFrame.union, self._arrived, self._latest)

    def jump(self, state_column: str, merge_exprs: dict[str, str]) -> None:
        """Run one pass. ``merge_exprs`` combines each row with ``upper``: its next ancestor, or null if missing."""
        active = self._latest.filter("above IS NOT NULL")
        ancestor_ids = active.select("above")
        ancestor_ids = (
            F.broadcast(ancestor_ids)
            if self.climbing <= _MAX_BROADCAST_IDS
            else ancestor_ids.distinct()
        )
        ancestors = select_columns(
            self.nodes(), above="id", upper=f"struct({state_column}, above, is_rooted)"
        )
        ancestors = ancestors.join(ancestor_ids, "above", "left_semi")
        for _ in range(_JUMPS_PER_PASS):
            joined = join_null_safe(active, ancestors, ["above"])
            merged = with_columns(
                joined, **merge_exprs, is_rooted="is_rooted OR upper.is_rooted IS TRUE"
            )
            active = merged.selectExpr(*self._latest.columns)
        self._arrived.append(self._latest.filter("above IS NULL"))
        self._settle(active)

    def _settle(self, nodes: DataFrame) -> None:
        self._latest = materialize(nodes)
        self.climbing, self.newly_rooted = self._latest.selectExpr(
            "count(above)", "count_if(is_rooted)"
        ).first()
