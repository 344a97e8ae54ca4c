"""Conversations as training text, written by a compiled template.

A template is parsed into a syntax tree, constant parts are folded, and every
node becomes a Python closure. Closures yield text piece by piece with a mark
for what the model shall learn to generate, so that a conversation of any
length passes through a task one turn at a time.

The language has ``{{ value }}``, ``{% for x in list %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}`` and ``{% generation %}``, each closed by its
``end`` tag. Values are strings in quotes, names, ``name.part``, ``a ~ b``,
``a == b``, ``a != b``, ``not``, ``and``, ``or`` and ``value | filter``. A
template sees only the values it is given and the filters below; it can't call
functions or reach Python attributes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from gridmix.llm.tables import written_once

TURN, END = "<turn>", "</turn>\n"
TEMPLATE = (
    "{% for turn in turns %}<turn>{{ turn.role | escape_line }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}"
    "</turn>\n{% endfor %}{% if reply %}<turn>assistant\n{% endif %}"
)
PIECE_CHARS = 1 << 20

_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_WORDS = re.compile(r"""\s*('[^']*'|"[^"]*"|==|!=|[~|.()]|[A-Za-z_]\w*)""")


def escape(text: str) -> str:
    """``text`` without control strings: it can't open or close a turn."""
    return text.replace("\\", "\\\\").replace("<turn>", "\\lturn>").replace("</turn>", "\\l/turn>")


def unescape(text: str) -> str:
    if "\\" not in text:
        return text
    return re.sub(r"\\(.)", lambda m: {"l": "<", "n": "\n"}.get(m[1], m[1]), text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape,
    "escape_line": lambda text: escape(text).replace("\n", "\\n"),
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
}


class TemplateError(ValueError):
    pass


class _Values:
    """Parses one expression into a tree of tuples; an operation on constants becomes its result."""

    def __init__(self, source: str):
        self.words, at = [], 0
        while source[at:].strip():
            found = _WORDS.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:].strip()!r}")
            self.words.append(found[1])
            at = found.end()
        self.at = 0

    def peek(self) -> str | None:
        return self.words[self.at] if self.at < len(self.words) else None

    def take(self, *wanted: str) -> str | None:
        word = self.peek()
        if word is None or wanted and word not in wanted:
            return None
        self.at += 1
        return word

    def whole(self) -> tuple:
        tree = self.either()
        if self.peek() is not None:
            raise TemplateError(f"{self.peek()!r} isn't expected here")
        return tree

    def either(self) -> tuple:
        left = self.both()
        while self.take("or"):
            left = folded("or", left, self.both())
        return left

    def both(self) -> tuple:
        left = self.compared()
        while self.take("and"):
            left = folded("and", left, self.compared())
        return left

    def compared(self) -> tuple:
        if self.take("not"):
            return folded("not", self.compared())
        left = self.joined()
        sign = self.take("==", "!=")
        return folded(sign, left, self.joined()) if sign else left

    def joined(self) -> tuple:
        left = self.filtered()
        while self.take("~"):
            left = folded("~", left, self.filtered())
        return left

    def filtered(self) -> tuple:
        word = self.take()
        if word == "(":
            value = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket isn't closed")
        elif word and word[0] in "'\"":
            value = ("constant", word[1:-1])
        elif word and re.match(r"\w", word):
            value = ("name", word)
            while self.take("."):
                value = ("part", value, self.take())
        else:
            raise TemplateError("a value is missing")
        while self.take("|"):
            name = self.take()
            if name not in FILTERS:
                raise TemplateError(f"there is no filter {name!r}")
            value = folded("filter", value, ("constant", name))
        return value


_OPERATIONS: dict[str, Callable] = {
    "or": lambda a, b: a or b,
    "and": lambda a, b: a and b,
    "not": lambda a: not a,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "~": lambda a, b: f"{a}{b}",
    "filter": lambda a, name: FILTERS[name](a),
}


def folded(operation: str, *parts: tuple) -> tuple:
    if all(kind == "constant" for kind, *_ in parts):
        return ("constant", _OPERATIONS[operation](*(part[1] for part in parts)))
    return (operation, *parts)


def parsed(template: str) -> list[tuple]:
    """The template's syntax tree, with constant output merged into its neighbours and decided branches removed."""
    parts = [part for part in _TAGS.split(template) if part]
    at = 0

    def block(*ends: str) -> tuple[list[tuple], str, str]:
        nonlocal at
        found: list[tuple] = []

        def add(node: tuple) -> None:
            if node[0] == "text" and found and found[-1][0] == "text":
                found[-1] = ("text", found[-1][1] + node[1])
            elif node != ("text", ""):
                found.append(node)

        while at < len(parts):
            part = parts[at]
            at += 1
            if part.startswith("{{"):
                value = _Values(part[2:-2]).whole()
                add(("text", f"{value[1]}") if value[0] == "constant" else ("output", value))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return found, word, rest
                if word == "for":
                    name, _, source = rest.partition(" in ")
                    add(("for", name.strip(), _Values(source).whole(), block("endfor")[0]))
                elif word == "generation":
                    add(("generation", block("endgeneration")[0]))
                elif word == "if":
                    branches, condition = [], _Values(rest).whole()
                    while True:
                        body, word, rest = block("elif", "else", "endif")
                        if condition[0] != "constant" or condition[1]:
                            branches.append((condition, body))
                        if word == "endif":
                            break
                        condition = _Values(rest).whole() if word == "elif" else ("constant", True)
                    if branches and branches[0][0][0] == "constant":
                        for node in branches[0][1]:
                            add(node)
                    elif branches:
                        add(("if", branches))
                else:
                    raise TemplateError(f"{part!r} isn't expected here")
            else:
                add(("text", part))
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return found, "", ""

    return block()[0]


def _value(tree: tuple) -> Callable[[dict], object]:
    kind, *parts = tree
    if kind == "constant":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope.get(parts[0], "")
    if kind == "part":
        whole = _value(parts[0])
        return lambda scope: whole(scope).get(parts[1], "")
    operation, values = _OPERATIONS[kind], [_value(part) for part in parts]
    if kind == "filter":
        change, value = FILTERS[parts[1][1]], values[0]
        return lambda scope: change(f"{value(scope)}")
    return lambda scope: operation(*(value(scope) for value in values))


Renderer = Callable[[dict], Iterator[tuple[str, bool]]]


def _closure(nodes: list[tuple], learned: bool = False) -> Renderer:
    def closure(kind: str, *parts) -> Renderer:
        if kind == "text":
            return lambda scope: iter([(parts[0], learned)])
        if kind == "output":
            value = _value(parts[0])
            return lambda scope: iter([(f"{value(scope)}", learned)])
        if kind == "generation":
            return _closure(parts[0], True)
        if kind == "for":
            name, source, body = parts[0], _value(parts[1]), _closure(parts[2], learned)
            return lambda scope: (piece for item in source(scope) for piece in body({**scope, name: item}))
        branches = [(_value(condition), _closure(body, learned)) for condition, body in parts[0]]
        return lambda scope: next((body(scope) for condition, body in branches if condition(scope)), iter(()))

    steps = [closure(*node) for node in nodes]
    return steps[0] if len(steps) == 1 else lambda scope: (piece for step in steps for piece in step(scope))


def compiled(template: str) -> Renderer:
    """A function from the template's values to pieces of text, each with whether the model generates it."""
    return _closure(parsed(template))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 256).columns), strict=True)


FORMATTED = "part int, text string, learned array<struct<start: int, stop: int>>"


def formatted(turns: DataFrame, template: str = TEMPLATE, reply: bool = False) -> DataFrame:
    """The text of each conversation, and the ranges of it that the model shall learn to generate.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows go by
    ``turn``, those without one first; ties by role and text. A null role or
    text is empty, rows with a null ``conv_id`` are one conversation, and
    repeated rows are repeated turns. A text of more than PIECE_CHARS comes in
    several rows, numbered by ``part``. With ``reply``, an opened assistant
    turn follows the last one.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compiled(template)
        arrow = pa.struct([("start", pa.int32()), ("stop", pa.int32())])

        def row(conv_id: object, part: int, pieces: list[str], learned: list[tuple[int, int]]) -> pa.RecordBatch:
            spans = [{"start": a, "stop": b} for a, b in learned]
            return pa.RecordBatch.from_arrays(
                [pa.array([conv_id], id_type), pa.array([part], pa.int32()), pa.array(["".join(pieces)]), pa.array([spans], pa.list_(arrow))],
                ["conv_id", "part", "text", "learned"],
            )

        id_type = None

        def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field("conv_id").type
                yield batch

        for conv_id, rows in groupby(_rows(typed(batches)), itemgetter(0)):
            own = ({"role": role or "", "text": text or ""} for _, role, text in rows)
            part, pieces, learned, length = 0, [], [], 0
            for piece, wanted in write({"turns": own, "reply": reply}):
                if length + len(piece) > PIECE_CHARS and length:
                    yield row(conv_id, part, pieces, learned)
                    part, pieces, learned, length = part + 1, [], [], 0
                pieces.append(piece)
                if wanted and piece:
                    learned.append((length, length + len(piece)))
                length += len(piece)
            yield row(conv_id, part, pieces, learned)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(render, f"conv_id {kind}, {FORMATTED}")


def turn_digests(texts: DataFrame) -> DataFrame:
    """Reads conversations back from what :func:`formatted` wrote with the default template.

    ``turns_sha256`` covers role, line end, text and line end of each turn;
    ``loss_chars`` and ``loss_sha256`` cover the text in learned ranges,
    unescaped; ``formatted_chars`` is the length of the whole text.
    """
    kind = texts.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv_id, parts in groupby(_rows(batches), itemgetter(0)):
            turns, loss, n_turns, loss_chars, chars, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
            for _, text, learned in parts:
                chars += len(text)
                for span in learned:
                    own = unescape(text[span["start"] : span["stop"]])
                    loss_chars += len(own)
                    loss.update(own.encode())
                *whole, rest = (rest + text).split(END)
                for turn in whole:
                    role, _, said = turn.removeprefix(TURN).partition("\n")
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                n_turns += len(whole)
            found.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(found) == 1000:
                yield batch_of(found)
                found = []
        yield batch_of(found)

    columns = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        names = [column.split()[0] for column in columns.split(", ")]
        return pa.RecordBatch.from_pydict({name: [row[i] for row in rows] for i, name in enumerate(names)})

    ordered = texts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.select("conv_id", "text", "learned").mapInArrow(digest, columns)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations to a table in the shared folder and returns what is read back from it."""
    return turn_digests(written_once(formatted(turns), "conversations"))
