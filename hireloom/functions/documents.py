"""JSON parsing and serialization in Python that preserves number literals verbatim."""

from __future__ import annotations

import json
import re
from typing import Any

# Escaped backslashes and surrogate pairs are consumed first, so group 1 captures only unpaired surrogates.
_SURROGATE_ESCAPES = re.compile(
    r"\\\\|\\ud[89ab]\w\w\\ud[c-f]\w\w|(\\ud[89a-f][0-9a-f]{2})", re.IGNORECASE
)
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\w.+-]++|[^ \t\r\n]')


class JsonNumber:
    """A JSON number stored as its original text."""

    def __init__(self, text: str) -> None:
        self.text = text


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def load(text: str | None, default: Any = None) -> Any:
    """Parse strict JSON of any depth; return ``default`` if null or invalid. Duplicate keys keep the last value."""
    if text is None:
        return default
    if "\\u" in text:
        text = _SURROGATE_ESCAPES.sub(
            lambda match: "\ufffd" if match[1] else match[0], text
        )
    try:
        try:
            return _parse(text)
        except RecursionError:
            return _parse_deep(text)
    except ValueError:
        return default


def dump_json(value: Any) -> str:
    """Serialize a value of any depth to compact JSON, escaping only quotes, backslashes and control characters."""
    parts, stack = [], [("", value)]
    while stack:
        prefix, *rest = stack.pop()
        parts.append(prefix)
        match rest:
            case [dict(members)]:
                keys = [
                    f"{',' if index else ''}{_dump_scalar(key)}:"
                    for index, key in enumerate(members)
                ]
                entries = list(zip(keys, members.values()))
                stack += [("}",), *reversed(entries), ("{",)]
            case [list(elements)]:
                entries = [
                    ("," if index else "", element)
                    for index, element in enumerate(elements)
                ]
                stack += [("]",), *reversed(entries), ("[",)]
            case [scalar]:
                parts.append(_dump_scalar(scalar))
    return "".join(parts)


def _dump_scalar(value: Any) -> str:
    if isinstance(value, str):
        return json.encoder.encode_basestring(value)
    return value.text if isinstance(value, JsonNumber) else json.dumps(value)


def _parse(text: str) -> Any:
    return json.loads(
        text,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=_reject_constant,
    )


def _parse_deep(text: str) -> Any:
    """Parse containers iteratively, innermost first, replacing the n-th with the placeholder ``[n]`` in its parent."""
    parsed_containers, token_stack = [], [[]]

    def resolve_placeholder(value: Any) -> Any:
        return (
            parsed_containers[int(value[0].text)] if isinstance(value, list) else value
        )

    for token in _TOKEN.findall(text):
        if token in ("[", "{"):
            token_stack.append([])
        token_stack[-1].append(token)
        if token in ("]", "}") and len(token_stack) > 1:
            container = _parse(" ".join(token_stack.pop()))
            token_stack[-1].append(f"[{len(parsed_containers)}]")
            parsed_containers.append(
                list(map(resolve_placeholder, container))
                if token == "]"
                else {key: resolve_placeholder(container[key]) for key in container}
            )
    if len(token_stack) > 1:
        raise ValueError("the text is cut off")
    return resolve_placeholder(_parse(" ".join(token_stack[0])))
