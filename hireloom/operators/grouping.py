"""Ranking, running aggregates and lookup joins that stay parallel under key skew.

A plain window sends a whole group to one task. These operators prune the group before the shuffle,
check that no group is large, or range-partition the rows and carry over one summary row per partition.
Sort orders are SQL expressions such as ``"score DESC"`` and must leave no ties within a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.sql import (
    with_columns,
    to_aliased_columns,
    select_columns,
    struct_of,
)
from hireloom.session import materialize

# One task sorts a group of this many rows in about a second.
LARGEST_WHOLE_GROUP = 200_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_PRECEDING_FRAME = "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_SLICE_WINDOW = "PARTITION BY _group, _slice ORDER BY _place"


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Up to ``windowGroupLimitThreshold``, Spark also ranks within each input partition, so a hot key shuffles few rows.
    """
    if limit > 1 and limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_columns(
            with_row_number(rows, keys, order_by, rank),
            **{rank: f"try_cast({rank} AS INT)"},
        )
    else:
        ranked = with_columns(
            rows, **{rank: f"row_number() OVER ({_window_spec(keys, order_by)})"}
        )
    return ranked.filter(f"{rank} <= {int(limit)}")


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Each input partition shuffles at most one row per group."""
    return top_per_group(rows, keys, order_by, 1, "_first").drop("_first")


def join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    Null-safe join keys also force a separate shuffle of ``lookup``, even if it was just grouped by them.
    Adaptive query execution needs that shuffle to split a skewed key's rows across several tasks.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return rows.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def with_join_hint(rows: DataFrame, row_bytes_expr: str) -> DataFrame:
    """Measure the lookup side of a join with exploded rows and hint broadcast if it is small, otherwise sort-merge.

    The planner estimates exploded rows at their input size and might otherwise broadcast them instead.
    """
    return with_join_hint_for_size(
        rows, rows.selectExpr(f"sum({row_bytes_expr})").first()[0] or 0
    )


def with_join_hint_for_size(rows: DataFrame, n_bytes: int) -> DataFrame:
    """Apply the same hint as ``with_join_hint`` using a precomputed size."""
    return F.broadcast(rows) if n_bytes <= MAX_BROADCAST_BYTES else rows.hint("merge")


def has_large_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group is too large for one task. Only partial counts are shuffled."""
    largest_group = (
        rows.groupBy(*keys).count().orderBy("count", ascending=False).first()
    )
    return largest_group is not None and largest_group["count"] > LARGEST_WHOLE_GROUP


def order_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], split: bool = True
) -> WindowedGroups | RangePartitionedGroups:
    """Order each group for row numbering or aggregation over preceding rows.

    Pass ``split=has_large_group(...)`` where groups are usually small; they then take a single shuffle.
    """
    if not split:
        return WindowedGroups(rows, _window_spec(keys, order_by))
    sort_cols = [
        (
            F.expr(term.removesuffix(" DESC")).desc()
            if term.endswith(" DESC")
            else F.expr(term)
        )
        for term in order_by
    ]
    ordered = rows.repartitionByRange(*keys, *sort_cols).sortWithinPartitions(
        *keys, *sort_cols
    )
    group_key = f"struct({', '.join(keys) or '0'})"
    indexed = with_columns(
        ordered,
        _group=group_key,
        _slice="spark_partition_id()",
        _place="monotonically_increasing_id()",
    )
    # Range partition boundaries are sampled and would differ if the sort were recomputed.
    return RangePartitionedGroups(materialize(indexed), is_one_group=not keys)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str = "rank",
    split: bool = True,
) -> DataFrame:
    """Add ``row_number()`` as a BIGINT for groups of any size. With no keys, number the whole table."""
    return order_groups(rows, keys, order_by, split).number(name).rows


def max_over_covering_spans(
    spans: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each of ``points(keys, at, count)``, return the maximum ``value`` of the ``spans(keys, start, end)`` covering it.

    A group's positions run from 0 to its ``count``, and spans are end-exclusive. As in a segment tree, a span is split
    into aligned power-of-two blocks and a point is joined to the blocks containing it, so a group of any size
    costs a logarithmic number of rows per span and point instead of their Cartesian product.
    """
    levels_template = "explode(sequence(0, int(log2({})) + 1)) AS level"
    start_block = "shiftright(start - 1L, level) + 1"
    end_block = "shiftright(bigint(end), level)"
    boundary_blocks = f"array(if(({start_block}) % 2 = 1, {start_block}, NULL), if({end_block} % 2 = 1, {end_block} - 1, NULL))"
    span_blocks = spans.selectExpr("*", levels_template.format("end - start")).filter(
        f"{start_block} < {end_block}"
    )
    span_blocks = select_columns(
        span_blocks,
        *keys,
        "level value",
        block=f"explode(array_compact({boundary_blocks}))",
    )
    block_maxima = span_blocks.groupBy(*keys, "level", "block").agg(
        *to_aliased_columns(value="max(value)")
    )
    point_blocks = with_columns(
        points.selectExpr(*keys, "at", levels_template.format("count + 1")),
        block="shiftright(bigint(at), level)",
    )
    return (
        join_null_safe(point_blocks, block_maxima, [*keys, "level", "block"])
        .groupBy(*keys, "at")
        .agg(*to_aliased_columns(value="max(value)"))
    )


def _window_spec(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"


@dataclass(frozen=True)
class WindowedGroups:
    """Window operations over ordered groups that are known to be small. Each operation adds one column."""

    rows: DataFrame
    window: str

    def number(self, name: str) -> WindowedGroups:
        """Add the 1-based row number within each group."""
        return self._with(name, f"bigint(row_number() OVER ({self.window}))")

    def max_before(self, name: str, value: str) -> WindowedGroups:
        """Add the maximum ``value`` over the preceding rows of the group."""
        return self._with(
            name, f"max({value}) OVER ({self.window} ROWS {_PRECEDING_FRAME})"
        )

    def last_before(self, name: str, value: str) -> WindowedGroups:
        """Add the last non-null ``value`` among the preceding rows of the group."""
        return self._with(
            name, f"last({value}, true) OVER ({self.window} ROWS {_PRECEDING_FRAME})"
        )

    def lasts_before(self, **values: str) -> WindowedGroups:
        """Apply ``last_before`` to several columns at once."""
        return reduce(
            lambda groups, column: groups.last_before(*column), values.items(), self
        )

    def _with(self, name: str, expression: str) -> WindowedGroups:
        return replace(self, rows=with_columns(self.rows, **{name: expression}))


@dataclass(frozen=True)
class RangePartitionedGroups:
    """Equivalent of ``WindowedGroups`` for groups of any size, using sorted, evenly sized range partitions.

    Only a partition's first and last groups can cross its boundaries, so each partition
    carries over just one summary row, regardless of data size.
    """

    sliced: DataFrame
    is_one_group: bool

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_group", "_slice", "_place")

    def number(self, name: str) -> RangePartitionedGroups:
        # The low 33 bits of _place hold the row index within the partition.
        local_row_number = (
            f"_place % {2**33} + 1"
            if self.is_one_group
            else f"row_number() OVER ({_SLICE_WINDOW})"
        )
        last_group_size = (
            "max(_place) + max(struct(_group, -_place AS start)).start + 1"
        )
        return self._with(
            {name: (local_row_number, last_group_size)}, "sum", "{} + coalesce({}, 0)"
        )

    def max_before(self, name: str, value: str) -> RangePartitionedGroups:
        return self._maxima_before({name: value})

    def last_before(self, name: str, value: str) -> RangePartitionedGroups:
        return self.lasts_before(**{name: value})

    def lasts_before(self, **values: str) -> RangePartitionedGroups:
        indexed_values = {
            name: f"if({value} IS NULL, NULL, struct(_place, {value} AS value))"
            for name, value in values.items()
        }
        with_maxima = self._maxima_before(indexed_values)
        return replace(
            with_maxima,
            sliced=with_columns(
                with_maxima.sliced, **{name: f"{name}.value" for name in values}
            ),
        )

    def _maxima_before(self, values: dict[str, str]) -> RangePartitionedGroups:
        columns = {
            name: (
                f"max({value}) OVER ({_SLICE_WINDOW} ROWS {_PRECEDING_FRAME})",
                f"max(struct(_group, {value} AS peak)).peak",
            )
            for name, value in values.items()
        }
        return self._with(columns, "max", "greatest({}, {})")

    def _with(
        self, columns: dict[str, tuple[str, str]], agg_func: str, combine_template: str
    ) -> RangePartitionedGroups:
        """Add columns, each given as a partition-local expression and a partial aggregate of the partition's last group.

        ``agg_func`` merges a group's partials from preceding partitions; ``combine_template`` combines that with the local value.
        """
        partial_aggs = struct_of(
            **{name: partial_agg for name, (_, partial_agg) in columns.items()}
        )
        summary_exprs = to_aliased_columns(
            opening="min(_group)", closing="max(_group)", amounts=partial_aggs
        )
        boundary_expr = "stack(2, true, opening, NULL, false, closing, amounts) AS (opens, _group, passed)"
        boundary_groups = (
            self.sliced.groupBy("_slice")
            .agg(*summary_exprs)
            .coalesce(1)
            .selectExpr("_slice", boundary_expr)
        )
        preceding_window = (
            f"OVER (PARTITION BY _group ORDER BY _slice RANGE {_PRECEDING_FRAME})"
        )
        carryover_expr = struct_of(
            **{
                name: f"{agg_func}(passed.{name}) {preceding_window}"
                for name in columns
            }
        )
        # Safe to broadcast: there is only one row per shuffle partition.
        carryovers = (
            select_columns(
                boundary_groups, "opens _group _slice", _carried=carryover_expr
            )
            .filter("opens")
            .drop("opens")
        )
        local_results = with_columns(
            self.sliced,
            **{name: local_expr for name, (local_expr, _) in columns.items()},
        )
        joined = local_results.join(
            F.broadcast(carryovers), ["_group", "_slice"], "left"
        )
        combined = with_columns(
            joined,
            **{
                name: combine_template.format(name, f"_carried.{name}")
                for name in columns
            },
        )
        return replace(self, sliced=combined.drop("_carried"))
