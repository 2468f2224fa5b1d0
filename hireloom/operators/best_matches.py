"""Incrementally maintain each name's top matches against a changing candidate list.

In each row ``(name, floor, matches)``, ``matches`` is guaranteed to hold every candidate scoring at least ``floor``.
Added candidates are compared with the existing names, and removed candidates are dropped from the matches. Rows store
more matches than needed, so many removals can occur before a name must be compared with the full list again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from hireloom.functions.sql import with_columns, to_aliased_columns, select_columns
from hireloom.operators import similarity
from hireloom.operators.grouping import with_join_hint
from hireloom.session import materialize

KEPT_PER_NAME = 10


def find_top_matches(
    names: DataFrame, candidates: DataFrame, min_score: int, kept: int
) -> DataFrame:
    """Return one row per name with its top ``kept`` candidates scoring at least ``min_score``, including ties."""
    pairs = similarity.similar_names(names, candidates, min_score)
    return _packed(with_columns(names, floor=str(min_score)), pairs, kept)


def update_top_matches(
    known: DataFrame, added: DataFrame, removed: DataFrame, min_score: int, kept: int
) -> DataFrame:
    """Apply the ``added`` and ``removed`` candidates (column ``other``) to ``known`` and return the changed rows.

    Only rows affected by an added or removed match are re-aggregated.
    """
    new_matches = explode_matches(known).limit(0)
    removed_candidates = with_join_hint(removed, "octet_length(other) + 32")
    if not added.isEmpty():
        new_matches = materialize(
            similarity.similar_names(known.select("name"), added, min_score)
        )
    change_sources = (
        new_matches,
        explode_matches(known).join(removed_candidates, "other", "left_semi"),
        known.filter(f"floor < {min_score}"),
    )
    affected_names = materialize(
        reduce(DataFrame.union, [df.select("name") for df in change_sources]).distinct()
    )
    known = known.join(affected_names, "name", "left_semi")
    retained_matches = explode_matches(known).join(
        removed_candidates, "other", "left_anti"
    )
    floors = select_columns(known, "name", floor=f"greatest(floor, {min_score})")
    return _packed(floors, retained_matches.unionByName(new_matches), kept).join(
        known, known.columns, "left_anti"
    )


def has_enough_matches(min_score: int, needed: int) -> str:
    """Build a SQL predicate checking that a row holds its top ``needed`` matches scoring at least ``min_score``."""
    return f"floor <= {min_score} OR size(matches) >= {needed}"


def explode_matches(rows: DataFrame, needed: int | None = None) -> DataFrame:
    """Explode matches into ``(name, score, other)`` rows, optionally only each name's top ``needed`` plus ties."""
    if needed:
        cutoff_score = f"nvl(get(matches, {needed - 1}).score, 0)"
        rows = with_columns(
            rows, matches=f"filter(matches, match -> match.score >= {cutoff_score})"
        )
    return rows.selectExpr("name", "inline(matches)")


def _packed(floors: DataFrame, pairs: DataFrame, kept: int) -> DataFrame:
    """Aggregate ``pairs`` into one row per name in ``floors(name, floor)``.

    Each task shuffles only the top ``kept`` pairs per name, including ties.
    """
    matches = "sort_array(collect_list(struct(score, other)) FILTER (WHERE score IS NOT NULL), false)"
    combined = floors.unionByName(pairs, allowMissingColumns=True)
    # The floor row has a null score and ranks first, hence the limit of kept + 1.
    ranked = with_columns(
        combined, rank="rank() OVER (PARTITION BY name ORDER BY score DESC NULLS FIRST)"
    )
    aggregated = (
        ranked.filter(f"rank <= {kept + 1}")
        .groupBy("name")
        .agg(*to_aliased_columns(floor="max(floor)", matches=matches))
    )
    with_updated_floor = with_columns(
        aggregated, floor=f"int(greatest(floor, get(matches, {kept - 1}).score))"
    )
    return with_columns(
        with_updated_floor, matches="filter(matches, match -> match.score >= floor)"
    )
