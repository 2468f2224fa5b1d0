import pytest

from hireloom.functions import documents, payloads, salary, text, times, urls, visitors
from hireloom.functions.markup import SelectorIndex, line_of, parse_html
from hireloom.functions.sql import literal
from tests.support import settings


@pytest.fixture
def check(spark):
    """Return a helper that asserts a SQL expression over ``x`` yields the expected value for each input."""

    def assert_expression(expression: str, cases: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], "x STRING"
        ).coalesce(1)
        assert dict(input_df.selectExpr("x", expression).collect()) == cases

    return assert_expression


def member(reader) -> str:
    return reader(
        payloads.parse_payload("""'{"v":' || x || '}'""", payloads.fields("v")) + ".v"
    )


def test_literals_round_trip_quotes_backslashes_and_variable_references(spark):
    values = [
        "it's",
        "a\\b\\",
        "${spark.app.name}",
        "line\nbreak",
        "\\u0041 %_",
        "한글 😀",
        -3,
        2.5,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_whitespace_normalization_handles_unicode(check):
    check(
        text.non_blank("x"),
        {"\u3000a b\xa0\r\n": "a b", "\t": None, None: None, "\u200ba": "\u200ba"},
    )
    check(text.collapse_whitespace("x"), {" a\u2003\n b\tc ": "a b c", "": ""})


def test_strip_tags_replaces_tags_with_spaces_and_keeps_unclosed_brackets(check):
    check(
        text.strip_tags("x"),
        {
            "<p>a</p><b>b</b> < c": "a b < c",
            "a<x<y>b": "a b",
            "<" * 50_000: "<" * 50_000,
        },
    )


def test_word_boundaries_are_ascii(check):
    check(
        text.matches("x", text.whole_word_pattern(["co"])),
        {"coé": True, "a-co": True, "co_": False, "coco": False},
    )


def test_only_strict_json_objects_are_parsed(check):
    invalid_payloads = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1},{"b":2}',
        '{"a":1',
        "{'a':1}",
        '{"a":1,}',
        '{"a":NaN}',
        "[1]",
        "null",
        "",
    ]
    is_object = f"{payloads.parse_payload('x', payloads.fields('a'))} IS NOT NULL"
    check(
        is_object,
        {"{}": True, ' {"a":1,"a":2} ': True, None: False}
        | dict.fromkeys(invalid_payloads, False),
    )


def test_lenient_and_strict_type_conversions(check):
    check(
        member(payloads.loose_text),
        {
            '" a "': "a",
            '"[x]"': "[x]",
            "12": "12",
            "true": "true",
            "[1]": None,
            '" "': None,
        },
    )
    check(
        member(payloads.plain_text),
        {'" a "': " a ", '""': None, "12": None, "null": None},
    )
    number_cases = {"5": 5.0, '" 1e3 "': 1000.0} | dict.fromkeys(
        ['"45,000"', '"1d"', '"NaN"', "1e999", "true", '""']
    )
    check(member(payloads.loose_number), number_cases)
    check(
        member(payloads.loose_boolean),
        {'" YES"': True, '"off"': False, "2": True, "0.0": False, '"2"': None},
    )
    check(
        member(payloads.as_whole_number),
        {"7": 7, "7.0": 7, "7.5": None, '"7"': None, "1e30": None},
    )


def test_timestamps_use_utc_regardless_of_session_time_zone(spark, check):
    valid_cases = {
        "2025-03-30T01:30:07.890Z": "2025-03-30T01:30:07.890Z",
        "2025-03-30 01:30:07": "2025-03-30T01:30:07.000Z",
    }
    invalid_inputs = [
        "2025-02-30 01:00:00",
        "2025-03-04",
        "2025-03-04T05:06:07Z",
        "2025-03-04 05:06:07\n",
        "soon",
        None,
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Europe/London"}):
        check(
            times.format_iso_timestamp(times.parse_timestamp("x")),
            valid_cases | dict.fromkeys(invalid_inputs),
        )
        check(
            f"string({times.to_utc_date('bigint(x)')})",
            {"-1": "1969-12-31", "86399": "1970-01-01"},
        )


def test_host_extraction_and_url_key_normalization(check):
    host_cases = {
        "HTTPS://me:x@Mail.Example:443/a": "mail.example",
        "http://mail.example:443": "mail.example:443",
        "http://mail.example:8080?q=@x": "mail.example:8080",
        "app://[::1]:80/": "[::1]:80",
    }
    check(
        urls.extract_host("x"),
        host_cases
        | dict.fromkeys(["/inbox", "https:///path", "mail.example", "", None]),
    )
    check(
        urls.url_key("x"),
        {"https://a.example/B//#c/#d": "https://a.example/B/", "x?y=/": "x?y="},
    )


def test_network_prefixes(check):
    prefix_cases = {
        "203.0.113.42": "203.0.113.0/24",
        "::ffff:203.0.113.42": "203.0.113.0/24",
        "2001:db8::1:2:3": "2001:db8:1:2::/64",
        "::1": "1::/64",
    }
    check(
        visitors.network_prefix(visitors.strip_ipv4_mapped_prefix("x")),
        prefix_cases | dict.fromkeys(["::", "unknown", "1.2.3", None]),
    )


def test_bot_detection_matches_whole_words_only(check):
    check(
        visitors.is_bot("x"),
        {"chrome/126 linkedinbot": True, "curl/8": True, "googlebot/2.1": False},
    )


def test_extracts_amounts_from_salary_text(check):
    amount_cases = {
        "£35k-£40.5 K": [35000, 40500],
        "45,000,000": [450000],
        "59,000.50": [59001],
        "18 an hour": [],
        "5km": [],
    }
    check(salary.extract_salary_amounts("x"), amount_cases)


def test_json_documents_preserve_number_formatting():
    assert (
        documents.dump_json(documents.load('{"b": [1.50, 1E2, -0], "a": "é\\n/"}'))
        == '{"b":[1.50,1E2,-0],"a":"é\\n/"}'
    )
    assert documents.load('["\\ud83d\\ude00", "\\ud83d", "\\\\ud83d"]') == [
        "😀",
        "\ufffd",
        "\\ud83d",
    ]
    assert [documents.load(invalid_json) for invalid_json in ("NaN", "{", None)] == [
        None
    ] * 3


def test_parse_html_tolerates_missing_and_unmatched_end_tags():
    page = SelectorIndex(
        parse_html(
            "<ul><li class='a b'>one<br>!<li>two</span> <b>&amp;<li><!-- <li> -->three</ul><![x]><p>end"
        )
    )
    assert [line_of(element) for element in page.all("li")] == [
        "one!",
        "two &",
        "three",
    ]
    assert [line_of(element) for element in page.all("p, ul li.b")] == ["one!", "end"]
    assert line_of(page.first("table")) is None
