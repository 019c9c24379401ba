"""Parser for chat templates, supporting a small subset of Jinja syntax.

``{{ expression }}`` outputs a value and ``{# ... #}`` is a comment. The statements are
``{% if %}`` with ``elif`` and ``else``, ``{% for name in ... %}``, ``{% set name = ... %}`` and
``{% generation %}``, which marks the training target; blocks close with ``endif``, ``endfor``
and ``endgeneration``. A ``-`` just inside a tag delimiter strips the whitespace on that side.

Expressions support strings, integers, ``true``, ``false``, ``none``, lists, ``a.b``, ``a[b]``,
``a | filter(...)``, ``%``, ``+``, ``-``, ``~``, comparisons, ``in``, ``not``, ``and``, ``or`` and
``a if b else c``. Function calls are not supported.
"""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator, or a filter written ``|name``, applied to its operands."""

    operation: str
    operands: tuple


@dataclass(frozen=True)
class ConditionalExpression:
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Write:
    value: "Expression"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class If:
    test: "Expression"
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class For:
    name: str
    items: "Expression"
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


Expression = Constant | Name | Apply | ConditionalExpression
Statement = Write | Assign | If | For | Generation

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_TAG_BODY_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    rf"(\{{\{{{_TAG_BODY_PATTERN}\}}\}}|\{{%{_TAG_BODY_PATTERN}%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_KEYWORD_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (("==", "!=", "<", "<=", ">", ">=", "in"), ("+", "-", "~"), ("%",))


def parse(source: str) -> tuple[Statement, ...]:
    """Parse a template into its syntax tree."""
    return _parse_block(_tokenize_template(source))[0]


def _tokenize_template(source: str) -> Iterator["Write | _Tag"]:
    """Yield a ``Write`` for literal text and ``{{ }}``, and an unparsed tag for ``{% %}``."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if unclosed_tag := re.search(r"\{[{%#].{0,20}", text):
            raise TemplateError(f"A tag is not closed: {unclosed_tag[0]!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield Write(Constant(text.rstrip() if tag[2:3] == "-" else text))
        tag_parser = _Tag(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith("{{"):
            yield Write(tag_parser.last_expression())
        elif tag.startswith("{%"):
            yield tag_parser


def _parse_block(
    tokens: Iterator, *end_keywords: str
) -> tuple[tuple[Statement, ...], "_Tag | None"]:
    """Parse until a tag starts with one of ``end_keywords``; return the statements and that tag."""
    body = []
    for token in tokens:
        if isinstance(token, Write):
            body.append(token)
        elif token.peek() in end_keywords:
            return tuple(body), token
        else:
            body.append(_parse_statement(token, tokens))
    if end_keywords:
        raise TemplateError(f"The template ends before {end_keywords[-1]!r}")
    return tuple(body), None


def _parse_closed_block(tokens: Iterator, end_keyword: str) -> tuple[Statement, ...]:
    body, tag = _parse_block(tokens, end_keyword)
    tag.expect(end_keyword, "")
    return body


def _parse_statement(tag: "_Tag", tokens: Iterator) -> Statement:
    match tag.name():
        case "if":
            return _parse_if(tag, tokens)
        case "for":
            name = tag.name()
            tag.expect("in")
            return For(
                name, tag.last_expression(), _parse_closed_block(tokens, "endfor")
            )
        case "set":
            name = tag.name()
            tag.expect("=")
            return Assign(name, tag.last_expression())
        case "generation":
            tag.expect("")
            return Generation(_parse_closed_block(tokens, "endgeneration"))
        case other:
            raise TemplateError(f"Unexpected statement {other!r}")


def _parse_if(tag: "_Tag", tokens: Iterator) -> If:
    test = tag.last_expression()
    then, closing_tag = _parse_block(tokens, "elif", "else", "endif")
    keyword = closing_tag.name()
    if keyword == "elif":
        return If(test, then, (_parse_if(closing_tag, tokens),))
    closing_tag.expect("")
    return If(
        test, then, _parse_closed_block(tokens, "endif") if keyword == "else" else ()
    )


class _Tag:
    """Recursive descent parser for the tokens inside one tag. ``""`` marks the end of input."""

    def __init__(self, text: str) -> None:
        self._text = text.strip()
        self._tokens = deque([*_TOKEN_PATTERN.findall(text), ""])

    def peek(self) -> str:
        return self._tokens[0]

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self._accept(token):
                raise self._error(repr(token) if token else "the end of the tag")

    def name(self) -> str:
        if not self.peek().isidentifier() or self.peek().startswith("_"):
            raise self._error("a name")
        return self._tokens.popleft()

    def last_expression(self) -> Expression:
        value = self._expression()
        self.expect("")
        return value

    def _expression(self) -> Expression:
        value = self._disjunction()
        if not self._accept("if"):
            return value
        test = self._disjunction()
        return ConditionalExpression(
            test, value, self._expression() if self._accept("else") else Constant(None)
        )

    def _disjunction(self) -> Expression:
        value = self._conjunction()
        return (
            ConditionalExpression(value, value, self._disjunction())
            if self._accept("or")
            else value
        )

    def _conjunction(self) -> Expression:
        value = self._negation()
        return (
            ConditionalExpression(value, self._conjunction(), value)
            if self._accept("and")
            else value
        )

    def _negation(self) -> Expression:
        return (
            Apply("not", (self._negation(),))
            if self._accept("not")
            else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._postfix()
        value = self._binary(level + 1)
        while self.peek() in _PRECEDENCE_LEVELS[level]:
            value = Apply(self._tokens.popleft(), (value, self._binary(level + 1)))
        return value

    def _postfix(self) -> Expression:
        value = self._atom()
        while True:
            if self._accept("."):
                value = Apply("item", (value, Constant(self.name())))
            elif self._accept("["):
                value = Apply("item", (value, self._expression()))
                self.expect("]")
            elif self._accept("|"):
                name = self.name()
                value = Apply(
                    f"|{name}", (value, *(self._list(")") if self._accept("(") else ()))
                )
            else:
                return value

    def _atom(self) -> Expression:
        if self._accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self._accept("["):
            return Apply("list", self._list("]"))
        if self._accept("-"):
            return Apply("-", (Constant(0), self._postfix()))
        if self.peek().isdecimal():
            return Constant(int(self._tokens.popleft()))
        if re.fullmatch(_STRING_PATTERN, self.peek(), re.DOTALL):
            escaped = self._tokens.popleft()[1:-1]
            return Constant(
                re.sub(r"(?s)\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), escaped)
            )
        name = self.name()
        return (
            Constant(_KEYWORD_LITERALS[name])
            if name in _KEYWORD_LITERALS
            else Name(name)
        )

    def _list(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self._accept(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)

    def _accept(self, token: str) -> bool:
        if self.peek() != token:
            return False
        self._tokens.popleft()
        return True

    def _error(self, expected: str) -> TemplateError:
        return TemplateError(
            f"Expected {expected} but found {self.peek()!r} in {self._text!r}"
        )
