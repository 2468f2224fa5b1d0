"""Spark SQL expressions that extract the scalar members of a JSON object verbatim.

Spark's built-in parsers reformat numbers, ignore trailing content and limit nesting depth. Here a regex splits the text
into tokens (a member, an element or a closing bracket), and a single fold checks that the brackets are balanced.
"""

from __future__ import annotations

import json

from hireloom.functions.sql import let, literal, map_lookup, struct_of

_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = rf"{_STRING}|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null"
# A value must be followed by a comma and another item, a closing bracket, or the end of input.
_SEPARATOR = rf"{_WHITESPACE}(?:,{_WHITESPACE}(?![\]}}]|\z)|(?=[\]}}]|\z))"
# Group 1 is a token's key and group 2 its value or bracket. Tokens are contiguous, starting after the
# opening brace. The last token is empty only if the entire input was consumed.
_TOKEN_PATTERN = (
    rf"\G(?:\A{_WHITESPACE}\{{{_WHITESPACE}|(?!\A))(?:({_STRING}){_WHITESPACE}:{_WHITESPACE})?+"
    rf"({_SCALAR}|[\[\]{{}}]|\z)(?:(?<=[\[{{]){_WHITESPACE}|(?<![\[{{]){_SEPARATOR})"
)
_STRING_SEGMENT = r"(?i)\\ud[89ab]..\\ud[c-f]..|\\u....|\\.|[^\\]++"
_SHORT_ESCAPES = {f"\\{char}": json.loads(f'"\\{char}"') for char in '"\\/bfnrt'}
_REQUIRED_ESCAPES = {
    char: json.dumps(char)[1:-1] for char in ['"', "\\", *map(chr, range(0x20))]
}


def extract_scalar_members(text: str) -> str:
    """Return an array of ``(name, value, compact)`` for an object's top-level scalar members, sorted by name.

    ``name`` is decoded, ``value`` is JSON and ``compact`` is the whole member. The last two escape only quotes, backslashes
    and control characters. Duplicate keys keep the last member. Return null unless the text is a strict JSON object.
    """
    tokens = f"arrays_zip({', '.join(f'regexp_extract_all({text}, {literal(_TOKEN_PATTERN)}, {group})' for group in (1, 2))})"
    tokens = f"CAST({tokens} AS ARRAY<STRUCT<key: STRING, value: STRING>>)"

    # ``open`` is the stack of expected closing brackets and becomes null on any syntax error.
    # ``is_top`` accumulates one digit per token: 1 for a top-level member, otherwise 0.
    bracket_stack = """CASE
        WHEN step.value = '' THEN if(state.open = '' AND step.key = '', 'end', NULL)
        WHEN step.value IN (']', '}')
            THEN if(startswith(state.open, step.value) AND step.key = '', substr(state.open, 2), NULL)
        WHEN startswith(state.open, if(step.key = '', ']', '}'))
            THEN CASE step.value WHEN '[' THEN ']' WHEN '{' THEN '}' ELSE '' END || state.open END"""
    next_state = struct_of(
        open=bracket_stack,
        is_top="state.is_top || if(state.open = '}' AND step.key != '', '1', '0')",
    )
    top_level_tokens = "array_compact(zip_with(steps, split(state.is_top, ''), (step, is_top) -> if(is_top = '1', step, NULL)))"
    members = f"""aggregate(steps, {struct_of(open="'}'", is_top="''")}, (state, step) -> {next_state},
        state -> if(state.open = 'end', {top_level_tokens}, NULL))"""

    indexed_member = struct_of(
        name=decode_json_string("member.key"),
        place="place",
        key="member.key",
        value="member.value",
    )
    sorted_members = f"sort_array(transform({let('steps', tokens, members)}, (member, place) -> {indexed_member}))"
    is_last = "NOT get(members, place + 1).name <=> member.name"
    is_scalar = "member.value NOT IN ('[', '{')"
    scalar_members = let(
        "members",
        sorted_members,
        f"filter(members, (member, place) -> {is_last} AND {is_scalar})",
    )
    output_struct = struct_of(
        name="member.name",
        value="value",
        compact=f"{_normalize_escapes('member.key')} || ':' || value",
    )
    return f"transform({scalar_members}, member -> {let('value', _normalize_escapes('member.value'), output_struct)})"


def decode_json_string(json_string: str) -> str:
    """Unquote and unescape a JSON string literal. Unpaired surrogates become U+FFFD."""
    return _replace_escapes(
        f"substr({json_string}, 2, length({json_string}) - 2)", "character"
    )


def _normalize_escapes(value: str) -> str:
    return _replace_escapes(
        value, f"coalesce({map_lookup('character', _REQUIRED_ESCAPES)}, character)"
    )


def _replace_escapes(text: str, replacement_expr: str) -> str:
    """Replace each escape sequence with ``replacement_expr``, an expression over the decoded ``character``."""
    decoded_char = rf"""CASE WHEN length(piece) = 2 THEN {map_lookup("piece", _SHORT_ESCAPES)}
        WHEN piece RLIKE '(?i)^.ud[89a-f]..$' THEN {literal("\ufffd")}
        ELSE decode(unhex(replace(piece, '\\u', '')), 'UTF-16BE') END"""
    segment_expr = rf"if(startswith(piece, '\\'), {let('character', decoded_char, replacement_expr)}, piece)"
    segments = f"regexp_extract_all({text}, {literal(_STRING_SEGMENT)}, 0)"
    return rf"if(contains({text}, '\\'), array_join(transform({segments}, piece -> {segment_expr}), ''), {text})"
