"""Compile a chat template once into closures that can render any number of conversations.

Anything that does not depend on the messages is evaluated at compile time: constants are propagated and folded,
dead branches are eliminated and adjacent text literals are merged. The remaining AST is compiled into nested
Python closures. Template source is never executed as Python code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from hireloom.llm.template_syntax import (
    FILTERS,
    Apply,
    Assign,
    Body,
    Conditional,
    Constant,
    Emit,
    Expression,
    For,
    Generation,
    If,
    TemplateError,
    Variable,
    as_text,
    item_of,
    parse,
)

type Scope = dict[str, object]
type Step = Callable[[Scope, Rendering], None]
# Symbol table for constant folding: maps each name in scope to a Constant, or a Variable if resolved at render time.
type Known = dict[str, Constant | Variable]

# The only conversation-level values available when rendering a slice. Templates cannot assign to these names.
_FIRST_MESSAGE = "messages[0]"
_N_MESSAGES = "messages | length"


@dataclass
class Rendering:
    """Rendered text and the ``(start, end)`` code point offsets of each generation block."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


@dataclass(frozen=True)
class ChatTemplate:
    """A template compiled in three parts so that very long conversations can be rendered in independent slices."""

    opening: Step
    message_name: str
    turn: Step
    closing: Step

    def render(
        self,
        messages: Sequence[Mapping],
        start: int = 0,
        total: int | None = None,
        first_message: Mapping | None = None,
    ) -> Rendering:
        """Render a full conversation, or a slice beginning at index ``start`` of one with ``total`` messages.

        When rendering a slice, ``first_message`` is the message at index 0 of the full conversation.
        """
        total = len(messages) if total is None else total
        first_message = first_message if start else next(iter(messages), None)
        scope = {_FIRST_MESSAGE: first_message, _N_MESSAGES: total}
        output = Rendering()
        self.opening(scope, Rendering() if start else output)
        for loop_scope in _iter_loop_scopes(
            scope, self.message_name, messages, start, total
        ):
            self.turn(loop_scope, output)
        if start + len(messages) == total:
            self.closing(scope, output)
        return output


def compile_template(source: str, **constants: object) -> ChatTemplate:
    """Compile a template with exactly one top-level loop over ``messages``. Raise ``TemplateError`` if it is invalid.

    ``messages[0]`` (the system prompt, if any) and ``messages | length`` may be used anywhere. Inside any loop,
    ``loop`` has ``index``, ``index0``, ``first``, ``last`` and ``length``, and assignments are scoped to one iteration.
    """
    body = parse(source)
    loop_indices = [
        i
        for i, node in enumerate(body)
        if isinstance(node, For) and node.items == Variable("messages")
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a chat template needs exactly one top-level loop over messages"
        )
    loop = body[loop_indices[0]]
    bindings = {name: Constant(value) for name, value in constants.items()}
    opening = fold_constants(body[: loop_indices[0]], bindings)
    turn = fold_constants(
        loop.body, bindings | _make_variable_bindings(loop.name, "loop")
    )
    closing = fold_constants(body[loop_indices[0] + 1 :], bindings)
    return ChatTemplate(
        _compile_body(opening), loop.name, _compile_body(turn), _compile_body(closing)
    )


def fold_constants(body: Body, bindings: Known) -> Body:
    """Return an equivalent body with constants folded, recording assignments in ``bindings`` in place."""
    folded = []
    for statement in body:
        for node in _fold_statement(statement, bindings):
            match folded[-1:], node:
                case [Emit(Constant(previous_text))], Emit(Constant(text)):
                    folded[-1] = Emit(Constant(as_text(previous_text) + as_text(text)))
                case _ if node != Emit(Constant("")):
                    folded.append(node)
    return tuple(folded)


def _fold_statement(
    statement: Emit | Assign | If | For | Generation, bindings: Known
) -> Body:
    match statement:
        case Emit(value):
            return (Emit(_fold_expression(value, bindings)),)
        case Assign(name, value):
            value = _fold_expression(value, bindings)
            bindings[name] = value if isinstance(value, Constant) else Variable(name)
            return (Assign(name, value),)
        case For(name, items, body):
            return (
                For(
                    name,
                    _fold_expression(items, bindings),
                    fold_constants(
                        body, bindings | _make_variable_bindings(name, "loop")
                    ),
                ),
            )
        case Generation(body):
            return (Generation(fold_constants(body, bindings)),)
        case If(test, then, otherwise):
            return _fold_branches(
                _fold_expression(test, bindings), then, otherwise, bindings
            )


def _fold_branches(
    test: Expression, then: Body, otherwise: Body, bindings: Known
) -> Body:
    if isinstance(test, Constant):
        return fold_constants(then if test.value else otherwise, bindings)
    then_bindings = dict(bindings)
    else_bindings = dict(bindings)
    if_node = If(
        test,
        fold_constants(then, then_bindings),
        fold_constants(otherwise, else_bindings),
    )
    # A name assigned in only one branch is no longer constant, so its previous value must be available at render time.
    dynamic_names = [
        name
        for name in then_bindings | else_bindings
        if then_bindings.get(name) is not else_bindings.get(name)
    ]
    initializers = [
        Assign(name, bindings[name])
        for name in dynamic_names
        if isinstance(bindings.get(name), Constant)
    ]
    bindings |= _make_variable_bindings(*dynamic_names)
    return (*initializers, if_node)


def _fold_expression(value: Expression, bindings: Known) -> Expression:
    match value:
        case Variable(name) if name not in bindings:
            raise TemplateError(f"{name!r} is not available here")
        case Variable(name):
            return bindings[name]
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, bindings)
            return Conditional(
                test,
                _fold_expression(then, bindings),
                _fold_expression(otherwise, bindings),
            )
        case Apply(function, (Variable("messages"), Constant(0))) if (
            function is item_of and "messages" not in bindings
        ):
            return Variable(_FIRST_MESSAGE)
        case Apply(function, (Variable("messages"),)) if (
            function is FILTERS["length"] and "messages" not in bindings
        ):
            return Variable(_N_MESSAGES)
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, bindings) for argument in arguments
            )
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(str(error)) from error
    return value


def _make_variable_bindings(*names: str) -> Known:
    return {name: Variable(name) for name in names}


def _iter_loop_scopes(
    scope: Scope, name: str, items: Sequence, start: int, total: int
) -> Iterator[Scope]:
    for index, item in enumerate(items, start):
        loop = {
            "index": index + 1,
            "index0": index,
            "first": index == 0,
            "last": index + 1 == total,
            "length": total,
        }
        yield scope | {name: item, "loop": loop}


def _compile_body(body: Body) -> Step:
    steps = [_compile_statement(statement) for statement in body]

    def run_steps(scope: Scope, output: Rendering) -> None:
        for step in steps:
            step(scope, output)

    return steps[0] if len(steps) == 1 else run_steps


def _compile_statement(statement: Emit | Assign | If | For | Generation) -> Step:
    match statement:
        case Emit(value):
            value = _compile_expression(value)

            def step(scope: Scope, output: Rendering) -> None:
                text = as_text(value(scope))
                output.pieces.append(text)
                output.length += len(text)

        case Assign(name, value):
            value = _compile_expression(value)

            def step(scope: Scope, output: Rendering) -> None:
                scope[name] = value(scope)

        case If(test, then, otherwise):
            test = _compile_expression(test)
            then = _compile_body(then)
            otherwise = _compile_body(otherwise)

            def step(scope: Scope, output: Rendering) -> None:
                (then if test(scope) else otherwise)(scope, output)

        case For(name, items, body):
            items, body = _compile_expression(items), _compile_body(body)

            def step(scope: Scope, output: Rendering) -> None:
                loop_items = list(items(scope) or ())
                for loop_scope in _iter_loop_scopes(
                    scope, name, loop_items, 0, len(loop_items)
                ):
                    body(loop_scope, output)

        case Generation(body):
            body = _compile_body(body)

            def step(scope: Scope, output: Rendering) -> None:
                start = output.length
                n_prior_spans = len(output.spans)
                body(scope, output)
                output.spans[n_prior_spans:] = [(start, output.length)]

    return step


def _compile_expression(value: Expression) -> Callable[[Scope], object]:
    match value:
        case Constant(constant):
            return lambda scope: constant
        case Variable(name):
            return lambda scope: scope.get(name)
        case Conditional(test, then, otherwise):
            test, then, otherwise = map(_compile_expression, (test, then, otherwise))
            return lambda scope: then(scope) if test(scope) else otherwise(scope)
        case Apply(function, (left, Constant(right))):
            left = _compile_expression(left)
            return lambda scope: function(left(scope), right)
        case Apply(function, arguments):
            arguments = [_compile_expression(argument) for argument in arguments]
            return lambda scope: function(*[argument(scope) for argument in arguments])
