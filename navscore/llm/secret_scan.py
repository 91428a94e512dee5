"""Secrets in text: keyword prefilter, anchored expressions, checksums.

An Aho-Corasick automaton finds the keywords that a secret starts with in one
pass; the expression of a kind is tried only where one of its keywords begins.
Runs of hexadecimal digits have no keyword and are found by their own class.
Tokens that carry a checksum of themselves are reported only if it is right, so
look-alikes are left out.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navscore.llm.common import map_rows

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def crc32_base62(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of those after the prefix."""
    body, check = token.partition("_")[2][:-6], token[-6:]
    value = 0
    for c in check:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


@dataclass(frozen=True)
class Kind:
    name: str
    keywords: tuple[str, ...]  # lower case; matched in either case
    pattern: re.Pattern
    accepts: object  # of a match: whether it is reported


# In the order in which kinds are listed at equal starts.
KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        lambda m: len(m[2]) >= 6,
    ),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", (), re.compile(r"[0-9a-f]{24,}"), lambda m: True),
    # Code-host and package-registry tokens: 30 random characters and a checksum.
    Kind(
        "checked",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        lambda m: crc32_base62(m[0]),
    ),
)


def _automaton():
    found = ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for word in kind.keywords:
            found.add_word(word, (number, len(word)))
    found.make_automaton()
    return found


AUTOMATON = _automaton()


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``kind, start, end`` in code points, end exclusive, by start and kind.

    Matches of one kind do not overlap: the leftmost wins, reported or not.
    """
    if not text:
        return []
    found: list[tuple[int, int, int]] = []
    past = [0] * len(KINDS)
    # U+0130 is the only character whose lower case is longer than itself.
    for last, (number, length) in AUTOMATON.iter(text.replace("İ", "i").lower()):
        start = last - length + 1
        if start >= past[number] and (m := KINDS[number].pattern.match(text, start)):
            past[number] = m.end()
            if KINDS[number].accepts(m):
                found.append((start, number, m.end()))
    for number, kind in enumerate(KINDS):
        if not kind.keywords:
            found += [(m.start(), number, m.end()) for m in kind.pattern.finditer(text) if kind.accepts(m)]
    return [(KINDS[number].name, start, end) for start, number, end in sorted(found)]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets`` for every row: an array of ``kind, start, end``.

    A null or empty text has none; repeated rows stay; other columns are ignored.
    """

    def run(ids, texts):
        return [ids, [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in texts]]

    return map_rows(docs.select("doc_id", "text"), run, "doc_id bigint, secrets array<struct<kind:string,start:int,end:int>>")


def redact(text: str | None) -> str | None:
    """``text`` with every secret replaced by ``[kind]``; overlapping ones become one."""
    out, past = [], 0
    for kind, start, end in find_secrets(text):
        if start >= past:
            out += [text[past:start], f"[{kind}]"]
        past = max(past, end)
    return "".join(out) + text[past:] if out else text


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets replaced in ``text`` and, where present, ``n_chars`` counted anew.

    All rows and columns stay; texts without secrets are unchanged.
    """
    from collections.abc import Iterator

    import pyarrow as pa

    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([redact(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    clean = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        kept_type = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.char_length("text").cast(kept_type))
    return clean
