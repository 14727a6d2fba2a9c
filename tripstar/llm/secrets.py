"""Secrets in text: fixed formats, and literals assigned to sensitive names.

Fixed formats are regular expressions. The rest comes from assignment-aware
lexing: source and configuration text is read as name-value pairs, names that
refer to other names are followed to all literals they stand for, and each
literal is scored by the sensitive names that lead to it.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Kinds of span in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "literal")

# A literal in one or three quotes. Only the latter may hold line ends, unless escaped.
QUOTED = r"""(?:[A-Za-z@$]{0,2}(?:\"{3}(?:[^\\]|\\.)*?\"{3}|'{3}(?:[^\\]|\\.)*?'{3}|"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'))"""
# A type after a colon, such as "str | None", "&'static str" or "Map<String, String>".
ANGLED = r"<(?:[^<>\n]|<(?:[^<>\n]|<[^<>\n]{0,99}+>){0,99}+>){0,99}+>"
SQUARE = r"\[(?:[^\[\]\n]|\[(?:[^\[\]\n]|\[[^\[\]\n]{0,99}+\]){0,99}+\]){0,99}+\]"
ATOM = rf"""(?>(?:[&*]*(?:'\w+[ \t]+)?(?:mut[ \t]+)?[A-Za-z_][\w.:]*+(?:{ANGLED}|{SQUARE})?|{SQUARE}|"[^"=\n]{{1,99}}"|'[^'=\n]{{1,99}}')[?!*]*)"""
TYPED = rf""":[ \t]*{ATOM}(?:[ \t]*[|&][ \t]*{ATOM}){{0,9}}+(?:[ \t]+=(?![=>])|=(?=[ \t]*{QUOTED}))"""
# Go and SQL put the type behind the name without a colon.
BARE_TYPE = r"(?:[ \t]+(?:\*?string|\[\]byte|(?i:n?(?:var)?char|text)(?:\(\w+\))?)(?=[ \t]*=))?"
# A name, an assignment sign and a value: quoted, perhaps on a later line, or up to white space or a separator.
PAIR = re.compile(
    rf"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)["'\]]{{0,2}}{BARE_TYPE}[ \t]*(?:{TYPED}|:=|=>|=(?!=)|:(?![:/]))"""
    rf"""(?:[ \t]*(?:\\\r?\n[ \t]*)?(?:(?P<quoted>{QUOTED})|(?P<bare>[^\s"',;(){{}}\[\]\\][^\s"',;(){{}}\[\]]*|\\[^\s"',;(){{}}\[\]]+))"""
    rf"""|(?P<open>\s*+(?:\(\s*+)?)(?P<later>{QUOTED})(?![ \t]*[:=]))""", re.A | re.S
)
# What may stand between the parts of one literal, without and within parentheses.
PART = re.compile(rf"""(?:\s*\+\s*|[ \t]*\\\r?\n[ \t]*|[ \t]+)({QUOTED})(?![ \t]*[:=])""", re.A | re.S)
PART_WITHIN = re.compile(rf"""\s*(?:\+\s*)?({QUOTED})(?![ \t]*[:=])""", re.A | re.S)
INNER = re.compile(r"""[A-Za-z@$]{0,2}(?:(\"{3}|'{3})(?:\\\r?\n)?\s*(.*?)\s*\1|(["'])(.*)\3)""", re.A | re.S)
REFERENCE = re.compile(r"\$?\{?([A-Za-z_][\w.-]*)\}?", re.A)
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", re.A)

FOUND = pa.struct([
    ("found", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))), ("clean_text", pa.string()),
])

# How strongly a word within a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
    "apikey": 1.0, "token": 0.9, "bearer": 0.8, "auth": 0.4, "key": 0.4, "private": 0.5, "access": 0.3, "signing": 0.4, "api": 0.4,
}
PLACEHOLDER = re.compile(r"example|changeme|placeholder|your[_-]|dummy|redacted|x{4}|\*{3}|<.*>|\$\{", re.I)


def name_score(name: str) -> float:
    """0 to 1: how sensitive a variable or setting name is."""
    return min(1.0, sum(SENSITIVE.get(part.lower(), 0.0) for part in set(NAME_PARTS.findall(name))))


def _run_length(value: str) -> float:
    """The mean length of runs of letters of one case pattern or of digits:
    long in words, short in random characters."""
    runs = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+", value)
    return sum(map(len, runs)) / max(1, len(runs))


def literal_score(value: str) -> float:
    """0 to 1: how far a literal looks like a secret rather than a word."""
    if len(value) < 8 or PLACEHOLDER.search(value) or re.search(r"\s", value):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    random = bool(re.search("[0-9]", value)) or _run_length(value) < 4
    return min(1.0, entropy / 3) * (1.0 if random else 0.5)


def is_reference(value: str, following: str) -> bool:
    """True when unquoted text names something else: it is called or indexed, or
    made of words joined by dots, dashes or underscores."""
    if following[:1] in ("(", "["):
        return True
    return bool(REFERENCE.fullmatch(value)) and _run_length(value) >= 4 and ("." in value or not re.search("[0-9]", value))


def assignments(text: str) -> list[tuple[str, str | None, str, int, int]]:
    """(name, name it refers to, literal, start, end) of every assignment. The
    parts of a continued literal are joined; a reference has an empty literal."""
    found = []
    for m in PAIR.finditer(text):
        if m["bare"]:
            ref = REFERENCE.fullmatch(m["bare"])
            literal = "" if is_reference(m["bare"], text[m.end("bare") : m.end("bare") + 1]) else m["bare"]
            found.append((m["name"], ref and ref[1], literal, *m.span("bare")))
            continue
        span, literal = m.span("quoted" if m["quoted"] else "later"), ""
        more, start, end = PART_WITHIN if "(" in (m["open"] or "") else PART, None, 0
        while span:
            inner = INNER.fullmatch(text, *span)
            group = 2 if inner[1] else 4
            literal += re.sub(r"\\\r?\n", "", inner[group])
            start, end = inner.start(group) if start is None else start, inner.end(group)
            part = more.match(text, span[1])
            span = part and part.span(1)
        found.append((m["name"], None, literal, start, end))
    return found


def assigned_secrets(text: str, threshold: float) -> list[tuple[int, int]]:
    """Spans of literals that reach ``threshold`` through a sensitive name."""
    lower = text.lower()
    if not any(word in lower for word in SENSITIVE):
        return []
    pairs = assignments(text)
    scores = {name: name_score(name) for name, *_ in pairs}
    refers: dict[str, set[str]] = {}
    for name, ref, *_ in pairs:
        if ref in scores and ref != name:
            refers.setdefault(name, set()).add(ref)
    # Every name gets the highest score of the names that lead to it.
    done: set[str] = set()
    for first in sorted(filter(scores.get, scores), key=scores.get, reverse=True):
        score, reached = scores[first], [first]
        while reached:
            name = reached.pop()
            if name not in done:
                done.add(name)
                scores[name] = max(score, scores[name])
                reached += refers.get(name, ())
    found = set()
    for name, ref, literal, start, end in pairs:
        if scores[name] and ref not in refers.get(name, ()) and scores[name] * literal_score(literal) >= threshold:
            found.add((start, end))
    return sorted(found)


def secret_spans(text: str | None, threshold: float = 0.5) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind. Positions
    count code points; a null text is empty."""
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("literal", *span) for span in assigned_secrets(text, threshold)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """``text`` with every run of overlapping spans replaced by ``mask``."""
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def secrets_of(text: Column, threshold: float = 0.5, mask: str = "[secret]") -> Column:
    """``found`` (kind, start and end of each secret) and ``clean_text`` (the
    text with its secrets masked; null where nothing was found)."""

    @F.arrow_udf("found array<struct<kind: string, start: bigint, end: bigint>>, clean_text string")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            spans = secret_spans(text, threshold)
            found = [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]
            rows.append({"found": found, "clean_text": masked(text, spans, mask) if spans else None})
        return pa.array(rows, FOUND)

    return scan(text)


def find_secrets(docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``found`` and ``clean_text`` (see ``secrets_of``) for every row.

    Each text is scanned on its own, so rows need no shuffle. Null and empty
    texts have no secrets; repeated rows each get their own result.
    """
    return docs.select(id_col, secrets_of(F.col(text_col), threshold).alias("result")).select(id_col, "result.*")


def mask_secrets(docs: DataFrame, threshold: float = 0.5, mask: str = "[secret]", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` masked and all else unchanged."""
    clean = secrets_of(F.col(text_col), threshold, mask)["clean_text"]
    return docs.withColumn(text_col, F.coalesce(clean, text_col))
