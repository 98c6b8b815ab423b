"""A small sandboxed template language for chat formats, compiled to Python closures.

Text stands for itself. ``{{ value }}`` prints, ``{% for x in list %}``,
``{% if test %}`` (with ``elif`` and ``else``) and ``{% generation %}`` open
blocks that ``{% endfor %}``, ``{% endif %}`` and ``{% endgeneration %}`` close. Values are string and
whole-number literals, names, ``x.field``, ``==``, ``!=``, ``+``, ``and``,
``or``, ``not`` and ``value | filter``. Names reach only what the caller passes,
fields only dictionary keys, filters only the given functions, so a template
can't touch anything else.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

_TAGS = re.compile(r"\{%-?\s*(?P<block>.*?)\s*-?%\}|\{\{\s*(?P<value>.*?)\s*\}\}", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>\w+)|(?P<sign>==|!=|[.|+()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}

Scope = dict[str, Any]
Value = Callable[[Scope], Any]


@dataclass
class Output:
    """Printed pieces, and the spans (start, end) printed under a generation block, in characters."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Node:
    """``kind`` with its parts: child nodes, names or a constant."""

    kind: str
    parts: tuple


def _constant(value: Any) -> Node:
    return Node("constant", (value,))


class _Expression:
    """Recursive-descent parser of one value; folds constants while it builds the tree."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.filters, self.tokens, at = filters, [], 0
        source = source.strip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise ValueError(f"can't read {source[at:]!r} in a template")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tokens.append(("end", ""))

    def take(self, *texts: str) -> str | None:
        if self.tokens[0][0] != "text" and self.tokens[0][1] in texts:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> Node:
        node = self.either()
        if self.tokens[0][0] != "end":
            raise ValueError(f"unexpected {self.tokens[0][1]!r} in a template")
        return node

    def fold(self, kind: str, *parts: Any) -> Node:
        node = Node(kind, parts)
        if all(p.kind == "constant" for p in parts if isinstance(p, Node)):
            return _constant(_value(node, self.filters)({}))
        return node

    def chain(self, words: tuple[str, ...], below: Callable[[], Node]) -> Node:
        node = below()
        while word := self.take(*words):
            node = self.fold(word, node, below())
        return node

    def either(self) -> Node:
        return self.chain(("or",), lambda: self.chain(("and",), self.negated))

    def negated(self) -> Node:
        return self.fold("not", self.negated()) if self.take("not") else self.chain(("==", "!="), self.total)

    def total(self) -> Node:
        return self.chain(("+",), self.filtered)

    def filtered(self) -> Node:
        node = self.single()
        while sign := self.take(".", "|"):
            kind, name = self.tokens.pop(0)
            if kind != "name" or (sign == "|" and name not in self.filters):
                raise ValueError(f"unknown {'filter' if sign == '|' else 'field'} {name!r} in a template")
            node = self.fold("filter", node, name) if sign == "|" else Node("field", (node, name))
        return node

    def single(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise ValueError("a parenthesis in a template isn't closed")
            return node
        kind, text = self.tokens.pop(0)
        if kind == "text":
            return _constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.DOTALL))
        if kind == "number":
            return _constant(int(text))
        if kind == "name":
            return Node("name", (text,))
        raise ValueError(f"unexpected {text or 'end'!r} in a template")


def _value(node: Node, filters: dict[str, Callable]) -> Value:
    """The closure that computes an expression node."""
    if node.kind == "constant":
        (constant,) = node.parts
        return lambda scope: constant
    if node.kind == "name":
        (name,) = node.parts
        return lambda scope: scope[name]
    first = _value(node.parts[0], filters)
    if node.kind == "field":
        key = node.parts[1]
        return lambda scope: first(scope)[key]
    if node.kind == "filter":
        run = filters[node.parts[1]]
        return lambda scope: run(first(scope))
    if node.kind == "not":
        return lambda scope: not first(scope)
    second = _value(node.parts[1], filters)
    return {
        "==": lambda scope: first(scope) == second(scope),
        "!=": lambda scope: first(scope) != second(scope),
        "+": lambda scope: first(scope) + second(scope),
        "and": lambda scope: first(scope) and second(scope),
        "or": lambda scope: first(scope) or second(scope),
    }[node.kind]


def parse(source: str, filters: dict[str, Callable]) -> Node:
    """The template's syntax tree, with constant parts folded and neighbouring text joined."""
    items, at = [], 0
    for tag in _TAGS.finditer(source):
        items += [("text", source[at:tag.start()]), ("value", tag["value"]) if tag["block"] is None
                  else ("block", tag["block"])]
        at = tag.end()
    items = [x for x in [*items, ("text", source[at:])] if x != ("text", "")][::-1]

    def body(*ends: str) -> tuple[Node, str]:
        nodes: list[Node] = []

        def add(node: Node) -> None:
            if node.kind == "print" and node.parts[0].kind == "constant":
                text = str(node.parts[0].parts[0])
                if nodes and nodes[-1].kind == "text":
                    text = nodes.pop().parts[0] + text
                node = Node("text", (text,))
            nodes.append(node)

        while items:
            kind, content = items.pop()
            word, _, rest = content.partition(" ")
            if kind == "text":
                add(Node("print", (_constant(content),)))
            elif kind == "value":
                add(Node("print", (_Expression(content, filters).whole(),)))
            elif word in ends:
                return Node("body", tuple(nodes)), content
            elif word == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
                add(Node("for", (loop[1], _Expression(loop[2], filters).whole(), body("endfor")[0])))
            elif word == "generation":
                add(Node("generation", (body("endgeneration")[0],)))
            elif word == "if":
                add(branches(rest))
            else:
                raise ValueError(f"unexpected block {content!r} in a template")
        if ends:
            raise ValueError(f"a template block lacks its {ends[0]}")
        return Node("body", tuple(nodes)), ""

    def branches(test: str) -> Node:
        condition = _Expression(test, filters).whole()
        then, end = body("endif", "elif", "else")
        word, _, rest = end.partition(" ")
        otherwise = branches(rest) if word == "elif" else body("endif")[0] if word == "else" else Node("body", ())
        if condition.kind == "constant":
            return then if condition.parts[0] else otherwise
        return Node("if", (condition, then, otherwise))

    return body()[0]


def _printer(node: Node, filters: dict[str, Callable]) -> Callable[[Scope, Output], None]:
    """The closure that prints a statement node."""
    if node.kind == "text":
        (text,) = node.parts
        return lambda scope, out: out.write(text)
    if node.kind == "print":
        value = _value(node.parts[0], filters)
        return lambda scope, out: out.write(str(value(scope)))
    if node.kind == "body":
        steps = [_printer(n, filters) for n in node.parts]

        def body(scope: Scope, out: Output) -> None:
            for step in steps:
                step(scope, out)
        return body
    if node.kind == "for":
        name, items, inner = node.parts[0], _value(node.parts[1], filters), _printer(node.parts[2], filters)

        def loop(scope: Scope, out: Output) -> None:
            for item in items(scope):
                inner(scope | {name: item}, out)
        return loop
    if node.kind == "if":
        test, (then, otherwise) = _value(node.parts[0], filters), (_printer(n, filters) for n in node.parts[1:])
        return lambda scope, out: (then if test(scope) else otherwise)(scope, out)
    inner = _printer(node.parts[0], filters)

    def generation(scope: Scope, out: Output) -> None:
        start = out.length
        inner(scope, out)
        out.spans.append((start, out.length))
    return generation


def compile_template(source: str, filters: dict[str, Callable[[Any], Any]]) -> Callable[[Scope], Output]:
    """A function from the template's variables to its output."""
    run = _printer(parse(source, filters), filters)

    def render(scope: Scope) -> Output:
        out = Output()
        run(scope, out)
        return out
    return render
