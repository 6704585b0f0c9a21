"""Chat template compiler: parses to an AST, folds constants, then generates Python closures.

The language supports text, ``{{ expression }}``, ``{# comments #}`` and these blocks::

    {% for message in messages %} ... {% endfor %}        once, at the top level
    {% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}              text the model is trained to generate

A ``-`` inside a delimiter strips the adjacent whitespace. Expressions use Python syntax and
support literals, caller-supplied constants, ``message.role``, ``message.content``,
``loop.first``, ``loop.last``, ``loop.index``, ``loop.index0``, ``loop.length``, comparisons,
``and``, ``or``, ``not``, ``+``, ``-``, ``%``, ``x if c else y`` and the filters ``trim``, ``lower``
and ``upper``.

Templates are sandboxed: anything else is rejected at compile time, and ``eval`` is never used.
There are no calls, attribute access on Python objects or nested loops, so rendering takes linear
time. Turns are independent, so any slice of a conversation can be rendered in a separate task.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

_TAG_PATTERN = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}|\{#(.*?)#\}", re.DOTALL)
_LOOP_PATTERN = re.compile(r"(\w+)\s+in\s+messages")
_LOOP_FIELDS = ("first", "last", "index", "index0", "length")
_MESSAGE_FIELDS = ("role", "content")
_FILTERS = {"trim": str.strip, "lower": str.lower, "upper": str.upper}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}

# Takes the fields of one turn and appends (text, is_generated) segments to an output list.
Renderer = Callable[[Mapping[str, Any], list[tuple[str, bool]]], None]


class TemplateError(ValueError):
    """Raised when a template is malformed or uses syntax that the sandbox does not allow."""


class Template(NamedTuple):
    """Renderers for the text before the message loop, each turn, and the text after the loop."""

    opening: Renderer
    turn: Renderer
    closing: Renderer


class Node(NamedTuple):
    """A node in the template AST.

    Expression kinds are ``constant``, ``field`` (named by ``value``) and ``call`` (applies
    ``value`` to the children). Statement kinds are ``text``, ``emit`` (outputs its child), and
    ``block``, ``generation`` and ``loop``, which contain other statements.
    A ``choice`` has a condition and two branches, and can be an expression or a statement.
    """

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


def compile_template(
    source: str, constants: Mapping[str, Any] | None = None
) -> Template:
    """Compile ``source``, resolving names such as ``eos_token`` from ``constants``."""
    statements = parse(source, constants).children
    loop_indices = [
        index for index, node in enumerate(statements) if node.kind == "loop"
    ]
    if len(loop_indices) != 1:
        raise TemplateError("A template needs exactly one loop over the messages.")
    parts = (
        statements[: loop_indices[0]],
        statements[loop_indices[0]].children,
        statements[loop_indices[0] + 1 :],
    )
    return Template(
        *(
            _compile_renderer(fold(Node("block", children=part)), False)
            for part in parts
        )
    )


def parse(source: str, constants: Mapping[str, Any] | None = None) -> Node:
    """Parse ``source`` into an AST."""
    bindings = {"true": True, "false": False, "none": None, **(constants or {})}
    symbols = {name: Node("constant", value) for name, value in bindings.items()}
    return _block(_tokenize(source), symbols, ("end of template",))[0]


def fold(node: Node) -> Node:
    """Return the AST with constant expressions folded and adjacent text nodes merged."""
    children = tuple(map(fold, node.children))
    if node.kind == "call" and all(child.kind == "constant" for child in children):
        try:
            return Node("constant", node.value(*(child.value for child in children)))
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(
                f"An expression cannot be worked out: {error}."
            ) from error
    if node.kind == "choice" and children[0].kind == "constant":
        return children[1] if children[0].value else children[2]
    if node.kind == "emit" and children[0].kind == "constant":
        return Node("text", _to_output_string(children[0].value))
    if node.kind != "block":
        return node._replace(children=children)
    statements = []
    for child in children:
        for statement in child.children if child.kind == "block" else [child]:
            if statements and statement.kind == statements[-1].kind == "text":
                statement = Node("text", statements.pop().value + statement.value)
            statements.append(statement)
    return Node("block", children=tuple(statements))


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (keyword, content) tokens. Text and ``{{ }}`` use keywords that no tag can produce."""
    position, strip_next = 0, False
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        tag_body = tag[tag.lastindex] if tag else ""
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}.")
        text = text.lstrip() if strip_next else text
        yield "plain text", text.rstrip() if tag_body.startswith("-") else text
        if tag:
            position = tag.end()
            strip_next = tag_body.endswith("-")
            tag_body = tag_body.removeprefix("-").removesuffix("-").strip()
            if tag.lastindex == 1:
                yield "an expression", tag_body
            elif tag.lastindex == 2:
                yield re.fullmatch(r"(\w*)\s*(.*)", tag_body, re.DOTALL).groups()
    yield "end of template", ""


def _block(
    tokens: Iterator, symbols: dict, terminators: tuple[str, ...]
) -> tuple[Node, str, str]:
    """Parse up to one of ``terminators``; return the block, the terminator and its content."""
    statements = []
    while (token := next(tokens))[0] not in terminators:
        keyword, content = token
        if keyword == "plain text":
            statements.append(Node("text", content))
        elif keyword == "an expression":
            statements.append(
                Node("emit", children=(_parse_expression(content, symbols),))
            )
        elif keyword == "if":
            statements.append(_parse_conditional(tokens, symbols, content))
        elif keyword == "generation":
            statements.append(
                Node(
                    "generation",
                    children=_block(tokens, symbols, ("endgeneration",))[:1],
                )
            )
        elif (
            keyword == "for"
            and "end of template" in terminators
            and (loop_match := _LOOP_PATTERN.fullmatch(content))
        ):
            fields = {
                (loop_match[1], name): Node("field", name) for name in _MESSAGE_FIELDS
            }
            fields |= {("loop", name): Node("field", name) for name in _LOOP_FIELDS}
            statements.append(
                Node("loop", children=_block(tokens, symbols | fields, ("endfor",))[:1])
            )
        else:
            raise TemplateError(
                f"Found '{keyword} {content}' while looking for {' or '.join(terminators)}."
            )
    return Node("block", children=tuple(statements)), *token


def _parse_conditional(tokens: Iterator, symbols: dict, condition: str) -> Node:
    then_branch, keyword, content = _block(tokens, symbols, ("elif", "else", "endif"))
    else_branch = Node("block")
    if keyword == "elif":
        else_branch = _parse_conditional(tokens, symbols, content)
    elif keyword == "else":
        else_branch = _block(tokens, symbols, ("endif",))[0]
    return Node(
        "choice",
        children=(_parse_expression(condition, symbols), then_branch, else_branch),
    )


def _parse_expression(source: str, symbols: dict) -> Node:
    def convert(node: ast.expr) -> Node:
        match node:
            case ast.Constant(value=str() | int() | None as value):
                return Node("constant", value)
            case ast.Name(id=name) if name in symbols:
                return symbols[name]
            case ast.Attribute(
                value=ast.Name(id=object_name), attr=name
            ) | ast.Subscript(
                value=ast.Name(id=object_name), slice=ast.Constant(value=name)
            ) if (
                object_name,
                name,
            ) in symbols:
                return symbols[object_name, name]
            case ast.List(elts=items) | ast.Tuple(elts=items):
                return Node("call", lambda *values: values, tuple(map(convert, items)))
            case ast.BinOp(left=value, op=ast.BitOr(), right=ast.Name(id=name)) if (
                name in _FILTERS
            ):
                return Node("call", _FILTERS[name], (convert(value),))
            case ast.UnaryOp(op=op, operand=value) if type(op) in _OPERATORS:
                return Node("call", _OPERATORS[type(op)], (convert(value),))
            case ast.BinOp(left=left, op=op, right=right) | ast.Compare(
                left=left, ops=[op], comparators=[right]
            ) if (type(op) in _OPERATORS):
                return Node(
                    "call", _OPERATORS[type(op)], (convert(left), convert(right))
                )
            case ast.BoolOp(op=op, values=[first, *others]):
                first = convert(first)
                rest = convert(ast.BoolOp(op, others) if others[1:] else others[0])
                branches = (first, rest) if isinstance(op, ast.Or) else (rest, first)
                return Node("choice", children=(first, *branches))
            case ast.IfExp(test=condition, body=then_branch, orelse=else_branch):
                return Node(
                    "choice",
                    children=tuple(map(convert, (condition, then_branch, else_branch))),
                )
        raise TemplateError(f"Templates may not use {ast.unparse(node)}.")

    try:
        return convert(ast.parse(f"({source}\n)", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"Cannot read the expression {source!r}.") from error


def _compile_renderer(node: Node, is_generated: bool) -> Renderer:
    match node:
        case Node("text", text):
            return lambda turn, out: out.append((text, is_generated))
        case Node("emit", _, [expression]):
            evaluate = _compile_evaluator(expression)
            return lambda turn, out: out.append(
                (_to_output_string(evaluate(turn)), is_generated)
            )
        case Node("generation", _, [body]):
            return _compile_renderer(body, True)
        case Node("choice", _, [condition, *branches]):
            predicate = _compile_evaluator(condition)
            then_branch, else_branch = (
                _compile_renderer(branch, is_generated) for branch in branches
            )
            return lambda turn, out: (then_branch if predicate(turn) else else_branch)(
                turn, out
            )
    renderers = [_compile_renderer(child, is_generated) for child in node.children]

    def render_block(turn: Mapping[str, Any], out: list) -> None:
        for renderer in renderers:
            renderer(turn, out)

    return render_block


def _compile_evaluator(node: Node) -> Callable[[Mapping[str, Any]], Any]:
    value = node.value
    operands = [_compile_evaluator(child) for child in node.children]
    if node.kind == "constant":
        return lambda turn: value
    if node.kind == "field":
        return operator.itemgetter(value)
    if node.kind == "call":
        return lambda turn: value(*(operand(turn) for operand in operands))
    predicate, then_branch, else_branch = operands
    return lambda turn: (then_branch if predicate(turn) else else_branch)(turn)


def _to_output_string(value: Any) -> str:
    return "" if value is None else str(value)
