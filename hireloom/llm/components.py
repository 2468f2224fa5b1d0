"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireloom.functions.sql import to_aliased_columns, select_columns
from hireloom.operators.grouping import join_null_safe
from hireloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each BIGINT node in ``edges(a, b)`` that has an edge to another node.

    Nodes in the same component share a root. Each iteration relabels every node with the minimum node in its
    neighbourhood and drops the resulting self-loops. Nodes are ordered by hash, so a chain converges in roughly
    O(log n) iterations regardless of its numbering. Neighbours of high-degree nodes are aggregated before the
    shuffle and never collected.
    """
    label_history = []
    edges = materialize(edges.filter("a != b"))
    while not edges.isEmpty():
        neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        min_node_expr = "min(least(struct(xxhash64(node), node), struct(xxhash64(other), other AS node))).node"
        labels = materialize(
            neighbours.groupBy("node").agg(*to_aliased_columns(root=min_node_expr))
        )
        label_history.append(labels)
        for endpoint in "ab":
            edges = join_null_safe(
                edges,
                select_columns(labels, **{endpoint: "node", f"new_{endpoint}": "root"}),
                [endpoint],
                "inner",
            )
        contracted_edges = select_columns(
            edges.filter("new_a != new_b"),
            a="least(new_a, new_b)",
            b="greatest(new_a, new_b)",
        )
        edges = materialize(contracted_edges.distinct())

    roots = (
        label_history.pop()
        if label_history
        else select_columns(edges, node="a", root="b")
    )
    for labels in reversed(label_history):
        joined = join_null_safe(
            labels, select_columns(roots, root="node", final="root"), ["root"]
        )
        roots = materialize(
            select_columns(joined, "node", root="coalesce(final, root)")
        )
    return roots
