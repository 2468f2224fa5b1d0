"""Parser and abstract syntax tree (AST) for the chat template language.

The language is the subset of Jinja that chat templates need: ``{{ value }}``, ``{# comment #}``, and the statements
``for``, ``if``/``elif``/``else``, ``set`` and ``generation``, which marks the text a model is trained to produce. A
minus sign inside a delimiter trims the whitespace on that side. Expressions support literals, lists, ``a.b``,
``a[b]``, ``+ - % ~``, comparisons, ``in``, ``and``, ``or``, ``not``, ``a if b else c`` and the ``FILTERS``.

Templates are sandboxed by design: dot access only reads dictionary keys, and there are no function calls, imports
or ranges, so a template can only access the values passed to it.
"""

from __future__ import annotations

import ast
import json
import operator
import re
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is invalid or references an undefined name."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    test: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class Emit:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Body
    otherwise: Body


@dataclass(frozen=True)
class For:
    name: str
    items: Expression
    body: Body


@dataclass(frozen=True)
class Generation:
    body: Body


type Expression = Constant | Variable | Apply | Conditional
type Body = tuple[Emit | Assign | If | For | Generation, ...]


def as_text(value: object) -> str:
    return "" if value is None else str(value)


def item_of(container: object, key: object) -> object:
    """Return the dictionary value or sequence element at ``key``, or None if it is missing."""
    if isinstance(container, dict):
        return container.get(key)
    is_sequence_index = isinstance(container, list | tuple | str) and isinstance(
        key, int
    )
    return (
        container[key]
        if is_sequence_index and -len(container) <= key < len(container)
        else None
    )


FILTERS = {
    "trim": lambda value: as_text(value).strip(),
    "lower": lambda value: as_text(value).lower(),
    "upper": lambda value: as_text(value).upper(),
    "capitalize": lambda value: as_text(value).capitalize(),
    "replace": lambda value, old, new: as_text(value).replace(old, new),
    "join": lambda values, separator="": separator.join(map(as_text, values)),
    "default": lambda value, fallback: fallback if value is None else value,
    "length": lambda value: len(value or ()),
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
}

# Binary operators, from lowest to highest precedence.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, items: item in items,
        "not in": lambda item, items: item not in items,
    },
    {"+": operator.add, "-": operator.sub},
    {"~": lambda left, right: as_text(left) + as_text(right)},
    {"%": lambda left, right: operator.index(left) % operator.index(right)},
)
_NAMED_CONSTANTS = {"true": True, "false": False, "none": None}
_STRING = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*" """.strip()
_TAG = re.compile(
    rf"(\{{\#.*?\#\}}|\{{\{{(?:{_STRING}|[^'\"])*?\}}\}}|\{{%(?:{_STRING}|[^'\"])*?%\}})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING}|not in\b|\w+|[=!<>]=|\S")


def parse(source: str) -> Body:
    segments = _TAG.split(source)
    for index in range(1, len(segments), 2):
        if segments[index][2] == "-":
            segments[index - 1] = segments[index - 1].rstrip()
        if segments[index][-3] == "-":
            segments[index + 1] = segments[index + 1].lstrip()
    return _parse_body(deque(enumerate(segments)))[0]


def _parse_body(
    segments: deque[tuple[int, str]], *end_tokens: str
) -> tuple[Body, _TagParser | None]:
    """Parse statements until a tag starts with one of ``end_tokens``. Return the statements and that tag's parser."""
    body = []
    while segments:
        index, segment = segments.popleft()
        if index % 2 == 0:
            if re.search(r"\{[{%#]", segment):
                raise TemplateError(f"unclosed tag in {segment!r}")
            body.append(Emit(Constant(segment)))
        elif not segment.startswith("{#"):
            parser = _TagParser(segment[2:-2].removeprefix("-").removesuffix("-"))
            if segment.startswith("{%") and parser.next in end_tokens:
                return tuple(body), parser
            body.append(
                Emit(parser.last_expression())
                if segment.startswith("{{")
                else _parse_statement(parser, segments)
            )
    if end_tokens:
        raise TemplateError(f"missing {end_tokens[-1]}")
    return tuple(body), None


def _parse_statement(
    parser: _TagParser, segments: deque
) -> Assign | If | For | Generation:
    match parser.expect("set", "for", "if", "generation"):
        case "set":
            name = parser.name()
            parser.expect("=")
            return Assign(name, parser.last_expression())
        case "for":
            name = parser.name()
            parser.expect("in")
            return For(
                name, parser.last_expression(), _parse_body(segments, "endfor")[0]
            )
        case "if":
            return _parse_if(parser, segments)
    return Generation(_parse_body(segments, "endgeneration")[0])


def _parse_if(parser: _TagParser, segments: deque) -> If:
    test = parser.last_expression()
    then, end_parser = _parse_body(segments, "elif", "else", "endif")
    if end_parser.accept("elif"):
        return If(test, then, (_parse_if(end_parser, segments),))
    return If(
        test,
        then,
        _parse_body(segments, "endif")[0] if end_parser.accept("else") else (),
    )


class _TagParser:
    """Recursive descent parser for the contents of a single tag."""

    def __init__(self, source: str) -> None:
        self._source = source.strip()
        self._words = deque(_TOKEN_PATTERN.findall(source))

    @property
    def next(self) -> str:
        return self._words[0] if self._words else ""

    def accept(self, *choices: str) -> str | None:
        return self._words.popleft() if self.next in choices else None

    def expect(self, *choices: str) -> str:
        return self.accept(*choices) or self._fail(" or ".join(choices))

    def name(self) -> str:
        return (
            self._words.popleft() if self.next.isidentifier() else self._fail("a name")
        )

    def last_expression(self) -> Expression:
        value = self._expression()
        return self._fail("the end of the tag") if self._words else value

    def _fail(self, expected: str) -> None:
        raise TemplateError(
            f"expected {expected} but found {self.next!r} in {self._source!r}"
        )

    def _expression(self) -> Expression:
        value = self._either()
        if not self.accept("if"):
            return value
        return Conditional(
            self._either(),
            value,
            self._expression() if self.accept("else") else Constant(None),
        )

    def _either(self) -> Expression:
        left = self._both()
        return Conditional(left, left, self._either()) if self.accept("or") else left

    def _both(self) -> Expression:
        left = self._negation()
        return Conditional(left, self._both(), left) if self.accept("and") else left

    def _negation(self) -> Expression:
        return (
            Apply(operator.not_, (self._negation(),))
            if self.accept("not")
            else self._binary(0)
        )

    def _binary(self, precedence: int) -> Expression:
        if precedence == len(_OPERATORS):
            return self._suffixed()
        value = self._binary(precedence + 1)
        while symbol := self.accept(*_OPERATORS[precedence]):
            value = Apply(
                _OPERATORS[precedence][symbol], (value, self._binary(precedence + 1))
            )
        return value

    def _suffixed(self) -> Expression:
        value = self._atom()
        while symbol := self.accept(".", "[", "|"):
            if symbol == ".":
                value = Apply(item_of, (value, Constant(self.name())))
            elif symbol == "[":
                value = Apply(item_of, (value, self._enclosed("]")))
            else:
                function = FILTERS[self.expect(*FILTERS)]
                value = Apply(
                    function, (value, *(self._listed(")") if self.accept("(") else ()))
                )
        return value

    def _atom(self) -> Expression:
        if self.accept("("):
            return self._enclosed(")")
        if self.accept("["):
            return Apply(lambda *items: items, self._listed("]"))
        if self.accept("-"):
            return Apply(operator.neg, (self._suffixed(),))
        if re.fullmatch(rf"0|[1-9][0-9]*|{_STRING}", self.next):
            return Constant(ast.literal_eval(self._words.popleft()))
        name = self.name()
        return (
            Constant(_NAMED_CONSTANTS[name.lower()])
            if name.lower() in _NAMED_CONSTANTS
            else Variable(name)
        )

    def _enclosed(self, end_token: str) -> Expression:
        value = self._expression()
        self.expect(end_token)
        return value

    def _listed(self, end_token: str) -> tuple[Expression, ...]:
        values = []
        while not self.accept(end_token):
            if values:
                self.expect(",")
            values.append(self._expression())
        return tuple(values)
