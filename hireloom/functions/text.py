"""Unicode-aware text cleaning and matching."""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Sequence

from hireloom.functions.sql import any_of, let, literal

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"


def regex_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def matches(text: str, pattern: str) -> str:
    return f"({text} RLIKE {literal(pattern)})"


def regex_extract(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match; null if there is no match or the group is empty."""
    return non_empty(f"regexp_extract({text}, {literal(pattern)}, {group})")


def non_empty(text: str) -> str:
    """Replace an empty string with null. Unlike ``nullif``, this evaluates its argument once in any context."""
    return f"get(array_remove(array({text}), ''), 0)"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def non_blank(text: str) -> str:
    """Return the trimmed text, or null if it is blank."""
    return non_empty(trim_whitespace(text))


def collapse_whitespace(text: str) -> str:
    """Collapse each run of whitespace to a single space and trim the result."""
    return f"trim({regex_replace(text, f'{SPACE}{{2,}}|[{SPACE}&&[^ ]]', ' ')})"


def strip_tags(text: str) -> str:
    """Replace each span from ``<`` to the next ``>`` with a space, then collapse whitespace."""
    # Anchoring each match to the previous one keeps a long tail of unclosed "<" from being rescanned.
    return collapse_whitespace(regex_replace(text, r"\G([^<]*+)<[^>]*+>", "$1 "))


def decode_html_entities(text: str) -> str:
    """Decode numeric and named HTML character references that end in a semicolon."""
    # Spark map lookups are linear scans, so the most common entities come first.
    entity_names = [
        "amp;",
        "nbsp;",
        "lt;",
        "gt;",
        "quot;",
        *(name for name in html.entities.html5 if name.endswith(";")),
    ]
    cp1252_codes = [f"#{code};" for code in range(0x80, 0xA0)]
    entities_json = json.dumps(
        {f"&{name}": html.unescape(f"&{name}") for name in entity_names + cp1252_codes}
    )
    entity_map = f"from_json({literal(entities_json)}, 'MAP<STRING, STRING>')"
    decimal, hexadecimal = regex_extract("piece", r"^&#0*(\d{1,9});"), regex_extract(
        "piece", r"^&#[xX]0*(\p{XDigit}{1,7});"
    )
    char_expr = f"""CASE WHEN code IS NULL OR code BETWEEN 128 AND 159
            THEN coalesce(try_element_at({entity_map}, coalesce('&#' || code || ';', piece)), piece)
        WHEN code = 0 OR code BETWEEN {0xD800} AND {0xDFFF} OR code > {0x10FFFF} THEN '\ufffd'
        ELSE decode(unhex(lpad(hex(code), 8, '0')), 'UTF-32') END"""
    decoded = let(
        "code", f"int(coalesce({decimal}, conv({hexadecimal}, 16, 10)))", char_expr
    )
    segments = f"split({text}, '(?=&)|(?<=;)')"
    return f"array_join(transform({segments}, piece -> if(piece LIKE '&%;', {decoded}, piece)), '')"


def truncate_text(text: str, max_length: int, suffix: str = "...") -> str:
    return f"if(length({text}) > {max_length}, concat(left({text}, {max_length}), {literal(suffix)}), {text})"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    return any_of(f"contains({text}, {literal(substring)})" for substring in substrings)


def whole_word_pattern(words: Sequence[str]) -> str:
    """Build a regex matching any of ``words`` between ASCII word boundaries (Java's ``\\b`` is not ASCII-only)."""
    # A lookahead on the first letter lets the matcher skip most positions cheaply.
    first_chars = re.escape("".join(sorted({word[0] for word in words})))
    return rf"(?=[{first_chars}])(?<!\w)(?:{'|'.join(map(re.escape, words))})(?!\w)"


def deterministic_uuid(*parts: str) -> str:
    """Hash ``parts`` into a UUID-formatted id, so that retried tasks produce the same value."""
    digest = (
        f"sha2(to_json(array({', '.join(f'string({part})' for part in parts)})), 256)"
    )
    return regex_replace(
        digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
