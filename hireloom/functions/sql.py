"""Helpers for quoting and composing Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Value = str | int | float | bool | date | None


def literal(value: Value) -> str:
    """Render a Python value as a SQL literal. All caller-supplied parameters are escaped here."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, date):
        return f"DATE'{value:%Y-%m-%d}'"
    # Also escape "${" to prevent Spark's variable substitution.
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"


def array_of(values: Iterable[Value]) -> str:
    return f"array({', '.join(map(literal, values))})"


def struct_of(**members: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in members.items())
        + ")"
    )


def is_in(value: str, allowed: Iterable[Value]) -> str:
    """Build an IN predicate that is false, never null, for a null value or an empty list."""
    in_list = ", ".join(map(literal, allowed))
    return f"({value} IS NOT NULL AND {value} IN ({in_list}))" if in_list else "false"


def only(value: str, allowed: Iterable[Value]) -> str:
    """Return the value if it is in ``allowed``, otherwise null."""
    allowed_array = array_of(allowed)
    return f"try_element_at(map_from_arrays({allowed_array}, {allowed_array}), {value})"


def any_of(conditions: Iterable[str]) -> str:
    return "(" + (" OR ".join(conditions) or "false") + ")"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true, treating null as false."""
    return (
        "("
        + (" + ".join(f"if({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )


def map_lookup(
    value: str, mapping: Mapping[Value, Value], default: Value = None
) -> str:
    """Look up a value in a small constant mapping."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {literal(default)} END"


def case_when(rules: Mapping[Value, str], default: Value = None) -> str:
    """Return the label of the first rule whose condition is true, otherwise ``default``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert expressions to aliased columns for ``agg`` and ``select``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def select_columns(rows: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select existing columns, given as space-separated names, followed by computed columns."""
    computed_columns = [
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    ]
    return rows.selectExpr(*" ".join(kept).split(), *computed_columns)


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns without letting downstream filters recompute them.

    Catalyst inlines a plain projection into every predicate pushed down through it. Generator output
    is not inlined, so each expression is evaluated exactly once per row.
    """
    return rows.selectExpr("*", f"inline(array({struct_of(**expressions)}))")
