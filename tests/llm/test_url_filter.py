"""Tests for URL filtering. All hosts and rules are synthetic."""

import random
import re
from collections import Counter

from hireloom.llm.url_filter import apply_url_rules
from tests.llm.support import to_multiset, with_conflicting_columns


def run_url_filter(spark, urls, rules, **options):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url STRING").coalesce(2)
    rules_df = spark.createDataFrame(
        rules, "host STRING, path STRING, verdict STRING"
    ).coalesce(1)
    return apply_url_rules(with_conflicting_columns(pages_df), rules_df, **options)


def reference_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return url, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_nested_rules_match_brute_force_across_partitions(spark):
    rng = random.Random(7)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 13)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    def generate_host_and_path(max_length):
        host = ".".join(
            rng.choices(
                ["a", "b", "ab", "a-b"], [5, 1, 1, 1], k=rng.randint(1, max_length)
            )
        )
        return host, "/" + "".join(
            rng.choices("xy/\U0010ffff", [4, 1, 1, 1], k=rng.randint(0, max_length))
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(70)
    ]
    urls = [
        "https://{}{}?q=/x".format(*generate_host_and_path(5)) for _ in range(1_500)
    ]
    verdicts = run_url_filter(session, urls, rules)
    assert to_multiset(verdicts, "url", "rule", "verdict") == Counter(
        reference_verdict(url, rules) for url in urls
    )
    assert not re.search(
        "Python|Arrow|Pandas|Join|Cartesian",
        verdicts._jdf.queryExecution().executedPlan().toString(),
    )


def test_edge_case_urls_rules_and_tie_breaking(spark):
    rules = [
        ("ORG", None, "allow"),
        ("a.org", "/", "allow"),
        ("a.org", "/", None),
        ("org", "/xy", "allow"),
    ]
    long_path = "/" + "x" * 200_000
    cases = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "a.org/x": ("", "", None, "block"),
        "HTTP://É.A.Org/Xy#/z": ("É.a.org", "/Xy", "a.org/", "block"),
        "http://a.org/xy": ("a.org", "/xy", "a.org/", "block"),
        "http://a.org?next=http://b.com/": ("a.org", "", "org", "allow"),
        "http://borg/": ("borg", "/", None, "block"),
        f"http://ba.org{long_path}": ("ba.org", long_path, "org", "allow"),
    }
    verdicts = run_url_filter(
        spark,
        2 * list(cases),
        [*rules, (None, "/", "allow"), ("", "", "allow")],
        default="block",
    )
    expected = Counter({(url, *outcome, "mine"): 2 for url, outcome in cases.items()})
    assert (
        to_multiset(verdicts, "url", "host", "path", "rule", "verdict", "probe")
        == expected
    )


def test_empty_tables(spark):
    assert run_url_filter(spark, [], [("org", "/", "block")]).collect() == []
    assert to_multiset(
        run_url_filter(spark, ["http://a.org/"], []), "rule", "verdict"
    ) == Counter([(None, "allow")])
