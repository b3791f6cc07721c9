"""Secrets in texts: passwords, access keys, long hexadecimal values and tokens.

An Aho-Corasick automaton finds the words that introduce a secret in one pass over a
text, and a pattern anchored at each hit decides. Runs of hexadecimal digits have no
such word and are searched by their own pattern. Tokens that end in a checksum count
only if it holds.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import slices

#: Kinds of secrets, in the order of those that start together. The last two are
#: tokens of code hosts and package registries with a checksum.
KINDS = ("assign", "access", "hex", "host", "package")
#: Words that introduce each kind, in lower case.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",),
    "host": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "package": ("npm_",),
}
TOKEN = r"_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"
PATTERNS = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA([A-Z0-9]+)"), "hex": re.compile(r"[0-9a-f]{24,}"),
    "host": re.compile("gh[oprsu]" + TOKEN), "package": re.compile("npm" + TOKEN),
}
#: Least length of the value, for kinds without a checksum.
VALUE_LENGTH = {"assign": 6, "access": 16}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(value: str) -> str:
    """The six letters that end a token with ``value``: its CRC-32 to the base 62."""
    rest, out = zlib.crc32(value.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        out = DIGITS[digit] + out
    return out


@functools.lru_cache(1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _lower(text: str) -> str:
    """``text`` in lower case, letter by letter, so that positions stay."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower()[0] for c in text)


def secrets_in(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets of ``text``, by start and kind.

    Matches of a kind don't overlap: the leftmost wins, also over a later one if its own
    value turns out too short or its checksum wrong.
    """
    found = [("hex", *m.span()) for m in PATTERNS["hex"].finditer(text or "")]
    free = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _keywords().iter(_lower(text)) if text else ():
        start = last + 1 - length
        match = PATTERNS[kind].match(text, start) if start >= free[kind] else None
        if match:
            free[kind] = match.end()
            if len(match[1]) >= VALUE_LENGTH[kind] if kind in VALUE_LENGTH else checksum(match[1]) == match[2]:
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, secrets) for every row of ``docs``: ``secrets`` holds (kind, start, end) for
    each one, by start and then in the order of ``KINDS``.

    Positions count code points, the end excluded. Null and empty texts have none. Rows
    with equal or null ids stay separate. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame, "text"):
                found = [[dict(zip(("kind", "start", "end"), s)) for s in secrets_in(t)] for t in part["text"]]
                yield pd.DataFrame({"id": part["id"].to_numpy(), "secrets": found})

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(scan, f"id {id_type}, secrets array<struct<kind string, start int, end int>>").withColumnRenamed("id", id_col)
