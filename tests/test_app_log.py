import json
import random
import re

from hireloom.functions.documents import dump_json, load
from hireloom.operators import app_log
from hireloom.plans.logs import product_usage_buckets
from hireloom.sources.tables import APP_LOG
from tests.support import make_df, logged, values


def clean_payloads(spark, payloads: list[str | None]) -> list[str | None]:
    log_df = make_df(
        spark,
        APP_LOG,
        [
            logged(seq, "product", "click", None, text)
            for seq, text in enumerate(payloads)
        ],
    )
    return [
        payload
        for _, payload in values(app_log.as_product_events(log_df), "seq clean_payload")
    ]


def reference_clean_payload(payload: str) -> str | None:
    fields = fields if isinstance(fields := load(payload), dict) else {}
    safe_keys = [
        key
        for key in fields
        if not re.search("query|url|token|secret|password|code", key.lower())
    ]
    sanitised = {
        key: fields[key]
        for key in sorted(safe_keys)
        if not isinstance(fields[key], (dict, list))
    }
    return dump_json(sanitised) if sanitised else None


def test_drops_sensitive_and_nested_fields_from_usage_payloads(spark):
    payloads = [
        '{"z": 1.50, "postCode": "x", "list": [], "a": null}',
        '{"url": "x"}',
        "[1]",
        '{"cut',
        None,
    ]
    assert clean_payloads(spark, payloads) == [
        '{"a":null,"z":1.50}',
        None,
        None,
        None,
        None,
    ]


def test_payload_cleaning_matches_strict_json_parser(spark):
    rng = random.Random(4)
    keys = ["a", "b", "", "é", "\U0001f600", "\uffff", "{", r"x\"y"]
    keys += [r"\u0061", r"U\u0052L", r"\ud83d\uDE00", r"\udc00"]
    scalars = ["0", "-0.0", "1E+400", "10" * 30, "true", "null", '"]"', '"a: \x7f,"']
    scalars += [r'"\/\b\u001F\u00e9\\u0041\u0022"', r'"\ud800\ud800\udc00\n\u005c"']

    def generate_json(depth: int) -> str:
        padding = rng.choice(["", " ", "\n\t"])
        size = rng.randrange(5)
        if not depth or rng.random() < 0.15:
            fields = ",".join(
                f'{padding}"{rng.choice(keys)}"{padding}:{generate_json(depth + 1)}'
                for _ in range(size)
            )
            return f"{padding}{{{fields}}}{padding}"
        if rng.random() < 0.15:
            return (
                f"[{padding}{','.join(generate_json(depth + 1) for _ in range(size))}]"
            )
        return rng.choice(scalars)

    def corrupt_json(text: str) -> str:
        """Apply a random insertion, deletion or replacement to simulate malformed JSON."""
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", *'{}[],:"0.\\\n', "{}", '"a":'])
            + text[pos + rng.randrange(2) :]
        )

    payloads = [generate_json(0) for _ in range(1_000)] + [
        corrupt_json(generate_json(0)) for _ in range(4_000)
    ]
    payloads += [
        '{"a":1},',
        '{"a":1}{}',
        '{"a":1,"a":[]}',
        f'{{"b":{"[" * 5_000}{"]" * 5_000},"a":"{"x" * 200_000}"}}',
    ]
    actual = dict(zip(payloads, clean_payloads(spark, payloads)))
    assert [
        payload
        for payload in payloads
        if actual[payload] != reference_clean_payload(payload)
    ][:3] == []


def test_searches_are_bucketed_by_query_length(spark, tables):
    queries = ["", "é" * 3, "four", "x" * 10, "x" * 30, "x" * 100, "x" * 101, 7]
    log = [
        logged(seq, "product", "search", None, {"query": query})
        for seq, query in enumerate(queries)
    ]
    buckets = product_usage_buckets(spark, tables(app_log=log), by_query_length=True)
    expected = {"0": 1, "1_3": 1, "4_10": 2, "11_30": 1, "31_100": 1, "101_plus": 1}
    assert dict(values(buckets, "bucket events")) == expected


def test_each_event_resets_debounce_window(spark):
    seconds = [0, 2.9, 5.8, 8.8, 8.8, 30]
    log = [
        logged(seq, "product", "click", None, {"a": 1}, after=offset)
        for seq, offset in enumerate(seconds)
    ]
    log += [
        log[0],
        logged(9, "product", "click", None, {"a": 1}, after=1, actor="other"),
    ]
    assert values(
        app_log.debounce_events(
            app_log.extract_product_events(make_df(spark, APP_LOG, log))
        ),
        "seq",
    ) == [0, 3, 5, 9]


def test_redaction_masks_secrets_and_truncates_large_values():
    # These are dummy credentials.
    payload = {
        "X-Api-Key": "made-up",
        "user": {"PASSWORD": {"a": 1}, "api__key": "kept"},
        "long": "é" * 803,
        "list": list(range(32)),
        "wide": {str(key): key for key in range(31)},
        "deep": [[[["kept", ["cut"]]]]],
    }
    assert json.loads(app_log.redact(json.dumps(payload))) == {
        "X-Api-Key": "[REDACTED]",
        "user": {"PASSWORD": "[REDACTED]", "api__key": "kept"},
        "long": "é" * 800 + "…(truncated 3 chars)",
        "list": [*range(30), "[TRUNCATED_ITEMS 2]"],
        "wide": {str(key): key for key in range(30)} | {"__truncatedKeys": 1},
        "deep": [[[["kept", "[TRUNCATED_DEPTH]"]]]],
    }


def test_errors_are_deduplicated_and_redacted_preserving_key_order_and_number_format(
    spark,
):
    payloads = ['{"b": 1.0, "a": 1e2}', "null", "oops", None]
    log = [
        logged(seq, "error", "failed", None, payload)
        for seq, payload in enumerate(payloads)
    ] * 2
    redacted = values(
        app_log.extract_redacted_errors(make_df(spark, APP_LOG, log)), "seq redacted"
    )
    assert redacted == [(0, '{"b":1.0,"a":1e2}'), (1, "null"), (2, None), (3, None)]
