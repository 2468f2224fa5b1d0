"""Incrementally maintain the job count and latest update timestamp for each status.

A count can be decremented when a job leaves a status, but a maximum cannot be retracted. Each status therefore retains
counts for its latest few hundred timestamps, plus one *overflow* row (``is_rest``) for all earlier ones, whose
timestamp is only an upper bound (Yi et al., "Efficient maintenance of materialized top-k views", ICDE 2003). A status
needs a full recompute only when all its retained timestamps have been retracted.

*Timestamp counts* have the schema ``(status, updated_at, is_rest, jobs)``. Timestamps are compared as strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireloom.functions.sql import with_columns, to_aliased_columns, select_columns
from hireloom.operators.grouping import join_null_safe, top_per_group
from hireloom.session import materialize

KEPT_TIMES = 500


def apply_job_changes(
    timestamp_counts: DataFrame, retracted: DataFrame, added: DataFrame
) -> DataFrame:
    """Update the timestamp counts for the ``retracted`` and ``added`` jobs. An updated job appears in both."""
    deltas = [
        select_columns(df, "status updated_at", is_rest="false", jobs=sign)
        for df, sign in ((retracted, "-1L"), (added, "1L"))
    ]
    merged = materialize(
        _compact_timestamps(
            timestamp_counts.unionByName(deltas[0].union(deltas[1])),
            timestamp_counts.filter("is_rest"),
        )
    )
    ranked = top_per_group(merged, ["status"], ["updated_at DESC"], KEPT_TIMES + 1)
    return _compact_timestamps(merged, ranked.filter(f"rank > {KEPT_TIMES}"))


def find_exhausted_statuses(timestamp_counts: DataFrame) -> DataFrame:
    """Return the statuses whose latest timestamp is unknown because only their overflow row remains."""
    return (
        timestamp_counts.groupBy("status")
        .agg(*to_aliased_columns(is_exhausted="bool_and(is_rest)"))
        .filter("is_exhausted")
        .select("status")
    )


def aggregate_status_totals(timestamp_counts: DataFrame) -> DataFrame:
    """Return ``total`` and ``latest_updated_at`` for each status. Assumes that no status is exhausted."""
    return timestamp_counts.groupBy("status").agg(
        *to_aliased_columns(total="sum(jobs)", latest_updated_at="max(updated_at)")
    )


def _compact_timestamps(timestamp_counts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Sum counts per timestamp, merging those at or before the status's cutoff in ``bounds`` into its overflow row."""
    bounded = join_null_safe(
        timestamp_counts,
        select_columns(bounds, "status", bound="struct(updated_at)"),
        ["status"],
    )
    is_overflow = "bound IS NOT NULL AND struct(updated_at) <= bound"
    compacted_timestamp = f"if({is_overflow}, bound.updated_at, updated_at)"
    reassigned = with_columns(
        bounded, is_rest=f"is_rest OR {is_overflow}", updated_at=compacted_timestamp
    )
    return (
        reassigned.groupBy("status", "updated_at", "is_rest")
        .agg(*to_aliased_columns(jobs="sum(jobs)"))
        .filter("jobs != 0")
    )
