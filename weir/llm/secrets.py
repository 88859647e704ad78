"""Secret scan: fixed credential shapes, and an assignment-aware lexer.

The lexer reads source and configuration syntax into pairs of a name and a
literal, carries constants from the names that hold them to the names they are
assigned to, and scores each literal by how sensitive its names are and how
random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.llm.texts import map_texts

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "literal")
#: Literals that score at least this much are reported.
THRESHOLD = 1.0

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX_LENGTH = 24
_HEX_MAP = bytes(ord("h") if chr(b) in "0123456789abcdef" else ord(" ") for b in range(256))
_HEX_RUN = re.compile(b"h" * _HEX_LENGTH + b"h*")

#: How random a literal looks is judged by this many of its characters; all of it is reported.
JUDGED_LENGTH = 10_000

#: How telling a part of a name is for the value assigned to it.
SENSITIVE_PARTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "apikey": 1.0, "privatekey": 1.0, "accesskey": 1.0, "auth": 0.7, "bearer": 0.8,
    "signature": 0.6, "salt": 0.6, "key": 0.5, "private": 0.4, "api": 0.3, "access": 0.3, "encryption": 0.4,
    "client": 0.1, "session": 0.3, "cookie": 0.4, "webhook": 0.4, "dsn": 0.5,
}
#: Values that stand for a missing secret.
PLACEHOLDERS = re.compile(
    r"(?i)^(x+|\*+|\.+|none|null|nil|true|false|changeme|example|placeholder|todo|your.*|<.*>|\$\{.*\}|\{\{.*\}\}|%\(?.*)$"
)

_STRINGS = {'"': r'''"(?:[^"\\\n]|\\.)*+"''', "'": r"""'(?:[^'\\\n]|\\.)*+'"""}
# One token of source or configuration text: a quoted string, a name (dots,
# dashes and subscripts belong to it), an assignment sign, or a statement's end.
# There is one pattern for each set of quotes that may still be closed on the line.
_TOKEN = {quotes: re.compile(
    (f"(?P<string>{'|'.join(_STRINGS[q] for q in quotes)})|(?P<open>[{quotes}])|" if quotes else "")
    + r"""(?P<sign>:=|=>|[:=](?![=:]))|(?P<skip>[=!<>]=|::)"""
    r"""|(?P<word>[^\s"'=:,;(){}\[\]<>&|+]+)|(?P<plus>\+)|(?P<end>[\n;,{}&|<>]+)|(?P<other>[()\[\]])"""
) for quotes in ("\"'", '"', "'", "")}
# A line with an assignment, and the lines that a plus sign at a line's end or start adds to it.
_STATEMENT = re.compile(r"(?m)^[^\n]*[:=][^\n]*(?:(?<=\+)\n[^\n]*|\n[ \t]+\+[^\n]*)*")
# The type between a declared name's colon and the sign before its value.
_TYPE = re.compile(r"""(?:[\w.?*&|'\]> \t]++|\[[^\]\n]*+\]|<[^>\n]*+>)++(?==[ \t]*[\w"'$(])""")
_NAME = re.compile(r"[A-Za-z_$][\w$.\-]*$")


def _tokens(text: str, start: int, end: int) -> Iterator[re.Match]:
    """The tokens of a statement.

    A quote that isn't closed on its line is passed over. Then no later quote of its
    kind on that line is closed either, so none is tried again.
    """
    quotes = "\"'"
    while start < end:
        for token in _TOKEN[quotes].finditer(text, start, end):
            if token.lastgroup == "open":
                quotes, start = quotes.replace(token.group(), ""), token.end()
                break
            yield token
            if len(quotes) < 2 and "\n" in token.group():
                quotes, start = "\"'", token.end()
                break
        else:
            return


def _places(value: tuple, seen: set[int]) -> Iterator[tuple[int, int]]:
    """(start, end) of all literals that a value is joined from, but for those ``seen`` before."""
    waiting = [value]
    while waiting:
        part = waiting.pop()
        if id(part) not in seen:
            seen.add(id(part))
            if isinstance(part[0], int):
                yield part
            else:
                waiting.extend(reversed(part))


def assignments(text: str) -> list[tuple[str, str, int, int]]:
    """(name, literal, start, end) of all assignments, constants carried along.

    Strings joined by ``+`` are one literal, listed once for the place of each part.
    """
    return [(name, literal, *at) for name, literal, value in assigned_values(text) for at in _places(value, set())]


def assigned_values(text: str) -> list[tuple[str, str, tuple]]:
    """(name, literal, value) of all assignments, constants carried along.

    A name that is assigned another name gets that one's literal, with the places
    where its parts stand (see ``_places``). Unquoted values count as literals when they
    are no known name. A type between a name and its value is passed over.
    """
    found: list[tuple[str, str, tuple]] = []
    constants: dict[str, tuple[str, tuple]] = {}

    def assign(targets: list[str], parts: list[tuple[str, tuple]]) -> None:
        literal = "".join(part[0] for part in parts)[:JUDGED_LENGTH]
        value = tuple(part[1] for part in parts)
        for target in targets if parts else ():
            found.append((target, literal, value))
            constants[target] = literal, value

    for statement in _STATEMENT.finditer(text):
        name = declared = None
        value_at = -1  # where the sign after a declared name's type stands
        words: list[str] = []
        targets: list[str] = []
        parts: list[tuple[str, tuple]] = []
        last_equals = text.rfind("=", statement.start(), statement.end())
        wanted = bare = False  # a value comes next; the last one was an unknown name
        for token in _tokens(text, statement.start(), statement.end()):
            kind, value = token.lastgroup, token.group()
            if kind == "sign":
                assign(targets, parts)
                targets, parts, wanted, bare = [name] if name else [], [], True, False
                if token.start() == value_at:
                    targets.append(declared)
                elif len(words) == 3 and words[0] in ("var", "const") and _NAME.match(words[1]):
                    targets.append(words[1])  # the type follows the name without a colon
                if value == ":" and name and token.end() < last_equals and (kept := _TYPE.match(text, token.end(), statement.end())):
                    declared, value_at = name, kept.end()
                    targets = []  # what follows is a type, no value
                name, words = None, []
            elif kind == "string" or kind == "word":
                start, end = token.span()
                if kind == "string":
                    value, start, end = value[1:-1], start + 1, end - 1
                else:
                    words.append(value)
                if wanted and targets:
                    known = constants.get(value) if kind == "word" else None
                    bare = kind == "word" and not known
                    if known or value and not (bare and parts):
                        parts.append(known or (value, (start, end)))
                wanted = False
                name = value.rstrip("?!") if _NAME.match(value.rstrip("?!")) else None
            elif kind == "plus":
                if bare:
                    assign(targets, parts)
                    parts, bare = [], False
                wanted = True
            elif kind == "end" and value != "\n":  # a statement goes on over its line ends
                assign(targets, parts)
                name, words, targets, parts, wanted, bare = None, [], [], [], False, False
        assign(targets, parts)
    return found


def sensitivity(name: str) -> float:
    """How sensitive a name is: the sum over its parts, from 0 to 1."""
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    joined = {a.lower() + b.lower() for a, b in zip(parts, parts[1:])}
    return min(1.0, sum(SENSITIVE_PARTS.get(p, 0.0) for p in {*map(str.lower, parts), *joined}))


def literal_score(name: str, literal: str) -> float:
    """Sensitivity of the name plus how random the literal looks (0 to 1 each)."""
    if len(literal) < 6 or PLACEHOLDERS.match(literal) or " " in literal.strip():
        return 0.0
    n = len(literal)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    mixed = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return sensitivity(name) + min(1.0, bits / 5) * min(1.0, n / 20) * (0.4 + 0.2 * mixed)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then by kind."""
    spans = []
    signs = ":" in text or "=" in text
    if signs:
        lower = text.lower()
        if any(word in lower for word in _ASSIGN_WORDS):
            spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    # One byte per code point, hex digits all alike: a long run is a plain substring then.
    plain = text.encode("latin-1", "replace").translate(_HEX_MAP)
    spans += [(*m.span(), "hex") for m in _HEX_RUN.finditer(plain)]
    if signs:
        scores: dict[tuple[str, str], float] = {}
        seen: set[int] = set()
        values = assigned_values(text)
        for name, literal, value in values:
            if (name, literal) not in scores:
                scores[name, literal] = literal_score(name, literal) if sensitivity(name) > 0 else 0.0
            if scores[name, literal] >= THRESHOLD:
                spans += [(*at, "literal") for at in _places(value, seen)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every whole text: the id and ``secrets``, one row per document.

    ``secrets`` lists (kind, start, end) in code points, end exclusive, by start.
    Null and empty texts have none; repeated rows repeat.
    """
    def work():
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return lambda texts: [pa.array(
            [[{"kind": k, "start": s, "end": e} for s, e, k in find_secrets(t)] for t in texts.to_pylist()], kind
        )]

    return map_texts(docs, "secrets array<struct<kind: string, start: long, `end`: long>>", work, id_col, text_col)


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every secret replaced by ``mark``; overlapping spans become one."""
    out, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with the secrets in their texts replaced; all rows and columns stay.

    The length column, where there is one, follows the new text. Null texts stay null.
    """
    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(redact, na_action="ignore")

    # Only texts that can hold a secret go to Python.
    may = F.col(text_col).rlike("[:=]|AKIA|[0-9a-f]{24}")
    out = docs.withColumn(text_col, F.when(may, clean(F.when(may, F.col(text_col)))).otherwise(F.col(text_col)))
    if length_col and length_col in docs.columns:
        out = out.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return out
