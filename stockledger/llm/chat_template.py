"""A small template language for chats, compiled to Python closures.

    text  {{ value }}  {% for m in messages %} ... {% endfor %}
    {% if value %} ... {% elif value %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}

Values are strings, whole numbers, names, fields (``m.role``), ``loop.first``,
``==``, ``!=``, ``+``, ``and``, ``or``, ``not``, parentheses and filters
(``m.text | escape``).  A template reaches the given names and the filters
below, nothing else of Python.  A compiled template yields parts of text with
whether they belong to a ``generation`` block, one message after the other, so
a chat of any length is rendered in the memory of one message.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

Part = tuple[str, bool]
Value = Callable[[dict], object]
Render = Callable[[dict, bool], Iterator[Part]]

_PIECE = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_WORD = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.+|()]))""")
_CONTROL = re.compile(r"<\\*(?=\|)|\|\\*(?=>)")
_ESCAPED = re.compile(r"(<\\*)\\(?=\|)|(\|\\*)\\(?=>)")


def escape(text: str) -> str:
    """Break up ``<|`` and ``|>`` with a backslash, so that no text can pass for a marker."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1] or m[2], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


def _text(value: object) -> str:
    return "" if value is None else str(value)


class _Expression:
    """Parses one value into a tree: ("const", v), ("name", n), ("field", tree, n), ("call", function, *trees)."""

    def __init__(self, source: str):
        self.words, at = [], 0
        source = source.strip()
        while at < len(source):
            if not (m := _WORD.match(source, at)):
                raise SyntaxError(f"unexpected text in template value: {source[at:]!r}")
            self.words.append(m[0].strip())
            at = m.end()
        self.at = 0
        self.tree = self.either()
        if self.at < len(self.words):
            raise SyntaxError(f"unexpected {self.words[self.at]!r} in template value")

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.words) and (not wanted or self.words[self.at] in wanted):
            self.at += 1
            return self.words[self.at - 1]
        return None

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = _call(lambda a, b: a or b, tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.inverse()
        while self.take("and"):
            tree = _call(lambda a, b: a and b, tree, self.inverse())
        return tree

    def inverse(self) -> tuple:
        if self.take("not"):
            return _call(lambda a: not a, self.inverse())
        tree = self.joined()
        if sign := self.take("==", "!="):
            return _call((lambda a, b: a == b) if sign == "==" else (lambda a, b: a != b), tree, self.joined())
        return tree

    def joined(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = _call(lambda a, b: _text(a) + _text(b), tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.single()
        while self.take("|"):
            name = self.take() or ""
            if name not in FILTERS:
                raise SyntaxError(f"unknown template filter {name!r}")
            tree = _call(lambda a, f=FILTERS[name]: f(_text(a)), tree)
        return tree

    def single(self) -> tuple:
        word = self.take()
        if word is None:
            raise SyntaxError("a template value is missing")
        if word == "(":
            tree = self.either()
            if not self.take(")"):
                raise SyntaxError("a closing parenthesis is missing in a template value")
        elif word[0] in "'\"":
            tree = ("const", word[1:-1])
        elif word.isdigit():
            tree = ("const", int(word))
        elif word.isidentifier():
            tree = ("name", word)
        else:
            raise SyntaxError(f"unexpected {word!r} in template value")
        while self.take("."):
            tree = ("field", tree, self.take() or "")
        return tree


def _call(function: Callable, *trees: tuple) -> tuple:
    """A call, or its result if all arguments are constants."""
    if all(t[0] == "const" for t in trees):
        return "const", function(*(t[1] for t in trees))
    return ("call", function, *trees)


def _value(tree: tuple) -> Value:
    if tree[0] == "const":
        return lambda env, v=tree[1]: v
    if tree[0] == "name":
        return lambda env, n=tree[1]: env[n]
    if tree[0] == "field":
        of, name = _value(tree[1]), tree[2]
        return lambda env: of(env)[name]
    function, arguments = tree[1], [_value(t) for t in tree[2:]]
    if len(arguments) == 1:
        return lambda env, a=arguments[0]: function(a(env))
    return lambda env, a=arguments[0], b=arguments[1]: function(a(env), b(env))


class _Template:
    """Parses the text into blocks, each a list of nodes."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        for m in _PIECE.finditer(source):
            self.tokens += [("text", source[at : m.start()]), ("value", m[1]) if m[1] is not None else ("tag", m[2].strip())]
            at = m.end()
        self.tokens.append(("text", source[at:]))
        self.nodes, left = self.block()
        if left:
            raise SyntaxError(f"unexpected {{% {left} %}}")

    def block(self, *ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while self.tokens:
            kind, body = self.tokens.pop(0)
            word = body.split(maxsplit=1)[0] if kind == "tag" and body else ""
            if kind == "text":
                node = ("text", body)
            elif kind == "value":
                tree = _Expression(body).tree
                node = ("text", _text(tree[1])) if tree[0] == "const" else ("value", tree)
            elif word in ends:
                return nodes, body
            elif word == "generation":
                node = ("generation", self.block("endgeneration")[0])
            elif m := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", body, re.S):
                node = ("for", m[1], _Expression(m[2]).tree, self.block("endfor")[0])
            elif word == "if":
                node = self.condition(body[2:])
            else:
                return nodes, body
            if node[0] == "text" and nodes and nodes[-1][0] == "text":
                node = ("text", nodes.pop()[1] + node[1])
            if node != ("text", ""):
                nodes.append(node)
        if ends:
            raise SyntaxError(f"{{% {ends[-1]} %}} is missing")
        return nodes, ""

    def condition(self, source: str) -> tuple:
        test = _Expression(source).tree
        then, end = self.block("elif", "else", "endif")
        if end.startswith("elif"):
            other = [self.condition(end[4:])]
        else:
            other = self.block("endif")[0] if end == "else" else []
        return ("if", test, then, other)


def _render(nodes: list[tuple]) -> Render:
    steps = [_step(n) for n in nodes]

    def run(env: dict, trained: bool) -> Iterator[Part]:
        for step in steps:
            yield from step(env, trained)

    return run


def _step(node: tuple) -> Render:
    kind = node[0]
    if kind == "text":
        return lambda env, trained: ((node[1], trained),)
    if kind == "value":
        value = _value(node[1])
        return lambda env, trained: ((_text(value(env)), trained),)
    if kind == "generation":
        inner = _render(node[1])
        return lambda env, trained: inner(env, True)
    if kind == "if":
        then, other = _render(node[2]), _render(node[3])
        if node[1][0] == "const":
            return then if node[1][1] else other
        test = _value(node[1])
        return lambda env, trained: (then if test(env) else other)(env, trained)
    name, items, body = node[1], _value(node[2]), _render(node[3])

    def loop(env: dict, trained: bool) -> Iterator[Part]:
        for i, item in enumerate(items(env)):
            yield from body(env | {name: item, "loop": {"first": i == 0, "index": i + 1}}, trained)

    return loop


def compile_template(source: str) -> Callable[[Iterable[dict]], Iterator[Part]]:
    """A function from messages to parts of text; a faulty template raises SyntaxError."""
    run = _render(_Template(source).nodes)
    return lambda messages: run({"messages": messages}, False)
