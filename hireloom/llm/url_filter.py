"""Allow or block URLs by host and path rules, using a sort-merge range join in plain Spark SQL.

Reversing the labels of ``blog.example.org`` gives ``org.example.blog.``, so a host and all its subdomains share
a key prefix and form a contiguous range in sort order. One sweep over these keys finds the rule hosts that match
each URL's host, and a second finds the longest matching rule path for each of them. Neither side is broadcast,
so there can be as many rules as URLs, and a hot host is spread across range partitions to avoid skew.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
    struct_of,
)
from hireloom.llm.rows import expand_struct
from hireloom.session import materialize

_HOST_AND_PATH = "'://([^/?#]*)([^?#]*)'"
_PUSH, _LOOK, _POP = 1, 0, -1
_RUNNING_WINDOW = "PARTITION BY slice ORDER BY key, step DESC ROWS UNBOUNDED PRECEDING"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` (or ``default``) for each row's ``url``.

    The host follows the first ``://`` and is ASCII-lowercased. A null URL, or one without ``://``, gets an empty
    host and path. A rule in ``rules(host, path, verdict)`` matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest combined host and path takes precedence, then the longer host, then
    ``block``. Rules without a host are ignored, a null path matches all paths, and any verdict other than ``allow``
    blocks. Every row is evaluated, including duplicates. All columns go through the sort, so drop large ones first.
    """
    rules = select_columns(
        rules.filter("host != ''"),
        "verdict",
        host=_ascii_lower("host"),
        path="coalesce(path, '')",
    )
    rules = rules.groupBy("host", "path").agg(
        *to_aliased_columns(verdict="if(every(verdict <=> 'allow'), 'allow', 'block')")
    )
    rules = materialize(rules)

    host, path = (
        f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH}, {group})"
        for group in (1, 2)
    )
    urls = select_columns(
        pages, probe=struct_of(host=_ascii_lower(host), path=path, row="struct(*)")
    )
    host_probes = with_columns(
        urls, key=_reverse_host_labels("probe.host"), tie="xxhash64(string(probe))"
    )
    host_matches = find_matching_prefixes(
        host_probes,
        select_columns(
            rules, key=_reverse_host_labels("host"), value="host"
        ).distinct(),
    )

    # Hosts never contain "?", so using it as the separator keeps each rule host's paths contiguous in sort order.
    exploded_hosts = host_matches.selectExpr(
        "struct(place, probe.*) AS probe", "explode_outer(stack) AS rule_host"
    )
    path_probes = with_columns(
        exploded_hosts,
        key="concat(coalesce(rule_host, ''), '?', probe.path)",
        tie="probe.place",
    )
    rule_priority = struct_of(
        size="length(host || path)",
        host_size="length(host)",
        name="host || path",
        verdict="verdict",
    )
    path_matches = find_matching_prefixes(
        path_probes,
        select_columns(rules, key="concat(host, '?', path)", value=rule_priority),
    )

    best_matches = path_matches.groupBy("probe.place").agg(
        *to_aliased_columns(url="first(probe)", rule="max(try_element_at(stack, -1))")
    )
    verdict = f"coalesce(rule.verdict, {literal(default)})"
    result_struct = struct_of(
        host="url.host", path="url.path", rule="rule.name", verdict=verdict
    )
    return expand_struct(best_matches, F.expr(result_struct), kept="url.row.*")


def find_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Match each row of ``probes(key, tie, probe)`` to the distinct ``prefixes(key, value)`` its key starts with.

    Returns ``probe``, a unique row id ``place``, and the matching values as a ``stack`` with the longest prefix last.
    ``tie`` acts as a salt that spreads probes with equal keys across partitions.
    """
    # The byte FF never occurs in UTF-8, so appending it gives an upper bound for all keys with the prefix.
    bounds_expr = (
        f"stack(2, {_PUSH}, prefix, {_POP}, concat(prefix, X'FF')) AS (step, key)"
    )
    boundary_events = select_columns(
        prefixes, "value", prefix="binary(key)"
    ).selectExpr("*", bounds_expr)
    events = select_columns(
        probes, "probe tie", key="binary(key)", step=str(_LOOK)
    ).unionByName(boundary_events, True)
    # Materialize because range partition bounds are sampled and would change on recomputation.
    partitioned = events.repartitionByRange("key", F.desc("step"), "tie").drop("tie")
    partitioned = materialize(
        with_columns(
            partitioned,
            slice="spark_partition_id()",
            place="monotonically_increasing_id()",
        )
    )

    # Repeat the push event of any prefix still open at the start of a partition, so partitions are swept independently.
    span_aggs = to_aliased_columns(
        value="first(value)", opens="min(slice)", closes="max(slice)"
    )
    spanning_prefixes = (
        partitioned.filter(f"step != {_LOOK}")
        .groupBy("prefix")
        .agg(*span_aggs)
        .filter("opens < closes")
    )
    carryover_events = select_columns(
        spanning_prefixes,
        "value",
        key="prefix",
        step=str(_PUSH),
        slice="explode(sequence(opens + 1, closes))",
    )
    events = partitioned.unionByName(carryover_events, True).drop("prefix")

    height = f"int(sum(step) OVER ({_RUNNING_WINDOW}))"
    max_height = (
        select_columns(events.filter(f"step != {_LOOK}"), height=height)
        .selectExpr("max(height)")
        .first()[0]
        or 1
    )
    # Slot n of the stack holds the value most recently pushed at height n.
    push_exprs = [
        f"if(step = {_PUSH} AND height = {slot}, value, NULL)"
        for slot in range(1, max_height + 1)
    ]
    slot_exprs = [
        f"last({push_expr}, true) OVER ({_RUNNING_WINDOW})" for push_expr in push_exprs
    ]
    with_stack = with_columns(
        with_columns(events, height=height),
        stack=f"slice(array({', '.join(slot_exprs)}), 1, height)",
    )
    return with_stack.filter(f"step = {_LOOK}").select("probe", "place", "stack")


def _ascii_lower(host: str) -> str:
    return f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _reverse_host_labels(host: str) -> str:
    return f"concat(array_join(reverse(split({host}, '[.]')), '.'), '.')"
