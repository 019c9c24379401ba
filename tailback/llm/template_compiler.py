"""Compile chat templates by folding constants and converting the remaining AST into closures.

The language is sandboxed by design. A template can only access the values passed to it, by key or
index, and the operations listed here. No Python source is generated and no attributes are read.
"""

import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, is_dataclass

from tailback.llm.template_syntax import (
    Apply,
    Assign,
    ConditionalExpression,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Name,
    Statement,
    TemplateError,
    Write,
    parse,
)


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    """Look up a key or index, returning ``None`` if it is missing."""
    if isinstance(container, dict):
        return container.get(key)
    is_indexable = isinstance(container, (list, str)) and isinstance(key, int)
    return (
        container[key]
        if is_indexable and -len(container) <= key < len(container)
        else None
    )


_OPERATIONS: dict[str, Callable] = {
    "item": _get_item,
    "list": lambda *items: list(items),
    "not": operator.not_,
    "in": lambda value, container: value in container,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _text(left) + _text(right),
    "|default": lambda value, default: default if value is None else value,
    "|length": lambda value: len(value or ()),
    "|lower": lambda value: _text(value).lower(),
    "|upper": lambda value: _text(value).upper(),
    "|capitalize": lambda value: _text(value).capitalize(),
    "|trim": lambda value: _text(value).strip(),
    "|replace": lambda value, old, new: _text(value).replace(old, new),
    "|join": lambda items, separator="": _text(separator).join(map(_text, items)),
}


@dataclass
class _OutputBuffer:
    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


RenderResult = tuple[str, list[tuple[int, int]]]

_Evaluator = Callable[[dict], object]
_RenderStep = Callable[[dict, _OutputBuffer], None]


class Template:
    """A compiled template. ``tree`` is its syntax tree with the ``constants`` folded in.

    ``filters`` registers custom filter functions, which must have no side effects.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ) -> None:
        self._operations = _OPERATIONS | {
            f"|{name}": f for name, f in (filters or {}).items()
        }
        self._constants = dict(constants or {})
        parsed = parse(source)
        bound_names = set(_bound_names(parsed))
        self._known = {
            name: v for name, v in self._constants.items() if name not in bound_names
        }
        self.tree = self._fold_block(parsed)
        self._run = self._compile_block(self.tree)

    def render(self, **variables: object) -> RenderResult:
        """Return the rendered text and the half-open code point spans of ``generation`` blocks."""
        return _run_render_step(self._run, variables | self._constants)

    def in_parts(self, name: str) -> Callable[[list, int, int], RenderResult] | None:
        """Return a function that renders the list ``name`` in chunks, or None if unsupported.

        The function takes a chunk of ``items``, its ``offset`` and the list's ``total`` length.
        Concatenating the rendered chunks gives the same text as :meth:`render`. This works when the
        template reads the list only in a single top-level loop, since iterations share no state.
        """
        loops = [s for s in self.tree if isinstance(s, For) and s.items == Name(name)]
        if (
            not loops
            or _count_references(self.tree, name) > 1
            or name in _bound_names(self.tree)
        ):
            return None
        loop_index = self.tree.index(loops[0])
        loop_var = loops[0].name
        constants = self._constants
        blocks = (self.tree[:loop_index], loops[0].body, self.tree[loop_index + 1 :])
        prologue, body, epilogue = map(self._compile_block, blocks)

        def render_chunk(items: list, offset: int, total: int) -> RenderResult:
            def run(scope: dict, output: _OutputBuffer) -> None:
                # Later chunks need the prologue's assignments, but discard its output.
                prologue(scope, _OutputBuffer() if offset else output)
                for loop_scope in _iter_loop_scopes(
                    scope, loop_var, items, offset, total
                ):
                    body(loop_scope, output)
                if offset + len(items) == total:
                    epilogue(scope, output)

            return _run_render_step(run, dict(constants))

        return render_chunk

    def _fold_block(self, block: tuple[Statement, ...]) -> tuple[Statement, ...]:
        folded: list[Statement] = []
        for statement in (new for old in block for new in self._fold_statement(old)):
            match folded[-1:], statement:
                case _, Write(Constant("" | None)):
                    pass
                case [Write(Constant(first))], Write(Constant(second)):
                    folded[-1] = Write(Constant(_text(first) + _text(second)))
                case _:
                    folded.append(statement)
        return tuple(folded)

    def _fold_statement(self, statement: Statement) -> tuple[Statement, ...]:
        match statement:
            case Write(value):
                return (Write(self._fold(value)),)
            case Assign(name, value):
                return (Assign(name, self._fold(value)),)
            case For(name, items, body):
                return (For(name, self._fold(items), self._fold_block(body)),)
            case Generation(body):
                return (Generation(self._fold_block(body)),)
            case If(test, then, otherwise):
                test = self._fold(test)
                branches = [self._fold_block(b) for b in (then, otherwise)]
                if isinstance(test, Constant):
                    return branches[not test.value]
                return (If(test, *branches),)

    def _fold(self, expression: Expression) -> Expression:
        match expression:
            case Name(name) if name in self._known:
                return Constant(self._known[name])
            case ConditionalExpression(test, then, otherwise):
                test, *branches = map(self._fold, (test, then, otherwise))
                if isinstance(test, Constant):
                    return branches[not test.value]
                return ConditionalExpression(test, *branches)
            case Apply(operation, operands):
                if operation not in self._operations:
                    raise TemplateError(
                        f"Unknown filter {operation.removeprefix('|')!r}"
                    )
                operands = tuple(map(self._fold, operands))
                if not all(isinstance(operand, Constant) for operand in operands):
                    return Apply(operation, operands)
                try:
                    return Constant(
                        self._operations[operation](*[o.value for o in operands])
                    )
                except (TypeError, ArithmeticError):
                    # Defer the error to render time, since this branch may never execute.
                    return Apply(operation, operands)
            case _:
                return expression

    def _compile_block(self, block: tuple[Statement, ...]) -> _RenderStep:
        steps = [self._compile_statement(statement) for statement in block]

        def run(scope: dict, output: _OutputBuffer) -> None:
            for step in steps:
                step(scope, output)

        return steps[0] if len(steps) == 1 else run

    def _compile_statement(self, statement: Statement) -> _RenderStep:
        match statement:
            case Write(value):
                return _make_write_step(self._compile(value))
            case Assign(name, value):
                value_fn = self._compile(value)
                return lambda scope, output: scope.update({name: value_fn(scope)})
            case If(test, then, otherwise):
                test_fn, then_fn, else_fn = self._compile(test), *map(
                    self._compile_block, (then, otherwise)
                )
                return lambda scope, output: (then_fn if test_fn(scope) else else_fn)(
                    scope, output
                )
            case For(name, items, body):
                return _make_loop_step(
                    name, self._compile(items), self._compile_block(body)
                )
            case Generation(body):
                return _make_span_step(self._compile_block(body))

    def _compile(self, expression: Expression) -> _Evaluator:
        match expression:
            case Constant(value):
                return lambda scope: value
            case Name(name):
                return lambda scope: scope.get(name)
            case ConditionalExpression(test, then, otherwise):
                test_fn, then_fn, else_fn = map(self._compile, (test, then, otherwise))
                return lambda scope: (
                    then_fn(scope) if test_fn(scope) else else_fn(scope)
                )
            case Apply(operation, operands):
                op_fn = self._operations[operation]
                operand_fns = list(map(self._compile, operands))
                return lambda scope: op_fn(
                    *[operand_fn(scope) for operand_fn in operand_fns]
                )


def _run_render_step(step: _RenderStep, scope: dict) -> RenderResult:
    output = _OutputBuffer()
    try:
        step(scope, output)
    except (TypeError, ArithmeticError) as error:
        raise TemplateError(str(error)) from error
    return "".join(output.parts), output.spans


def _make_write_step(value: _Evaluator) -> _RenderStep:
    def write(scope: dict, output: _OutputBuffer) -> None:
        text = _text(value(scope))
        output.parts.append(text)
        output.length += len(text)

    return write


def _make_loop_step(name: str, items: _Evaluator, body: _RenderStep) -> _RenderStep:
    def run_loop(scope: dict, output: _OutputBuffer) -> None:
        values = list(items(scope) or ())
        for loop_scope in _iter_loop_scopes(scope, name, values, 0, len(values)):
            body(loop_scope, output)

    return run_loop


def _iter_loop_scopes(
    scope: dict, name: str, values: list, offset: int, total: int
) -> Iterator[dict]:
    """Yield a new scope for each iteration, with the loop variable and ``loop`` metadata."""
    for index, value in enumerate(values, offset):
        boundary_flags = {"first": index == 0, "last": index == total - 1}
        loop = {"index0": index, "index": index + 1, "length": total, **boundary_flags}
        yield {**scope, name: value, "loop": loop}


def _make_span_step(body: _RenderStep) -> _RenderStep:
    """Build a step that records the span written by ``body``, replacing any nested spans."""

    def record_span(scope: dict, output: _OutputBuffer) -> None:
        start = output.length
        span_count = len(output.spans)
        body(scope, output)
        output.spans[span_count:] = [(start, output.length)]

    return record_span


def _count_references(node: object, name: str) -> int:
    """Count the reads of variable ``name`` in an AST subtree."""
    if isinstance(node, (Name, Constant)):
        return int(node == Name(name))
    children = tuple(vars(node).values()) if is_dataclass(node) else node
    return (
        sum(_count_references(child, name) for child in children)
        if isinstance(children, tuple)
        else 0
    )


def _bound_names(block: tuple[Statement, ...]) -> Iterator[str]:
    for statement in block:
        match statement:
            case Assign(name, _):
                yield name
            case For(name, _, body):
                yield from (name, "loop", *_bound_names(body))
            case If(_, then, otherwise):
                yield from _bound_names(then + otherwise)
            case Generation(body):
                yield from _bound_names(body)
