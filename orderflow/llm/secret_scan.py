"""Finding credentials in text.

An Aho-Corasick automaton finds the keywords that credentials start with; the
regular expressions then run only at those places.  Token formats that carry a
checksum are reported only when it is right, so look-alikes stay out.  Bare
hexadecimal keys have no keyword and are found by their length.

A null or empty text has no spans.  Offsets count code points, end exclusive.
Repeated rows each get their spans.
"""

from __future__ import annotations

import functools
import re
import string
import zlib

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.arrow_text import add_text_columns

KINDS = ("assign", "access", "hex", "github", "npm")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                  T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Prefix, 30 random characters, then their CRC-32 in six base-62 digits.
CHECKED = re.compile(r"(gh[pousr]_|npm_)([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
            "apikey": "assign", "api_key": "assign", "akia": "access",
            "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
            "npm_": "npm"}
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@functools.cache
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (kind, len(word) - 1))
    automaton.make_automaton()
    return automaton


def checksum_digits(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def match_at(kind: str, text: str, start: int) -> tuple[int, bool] | None:
    """End of the match of ``kind`` that begins at ``start`` and whether it counts."""
    if kind == "assign":
        found = ASSIGN.match(text, start)
        return found and (found.end(), len(found[2]) >= 6)
    if kind == "access":
        found = ACCESS.match(text, start)
        return found and (found.end(), found.end() - start >= 20)
    found = CHECKED.match(text, start)
    return found and (found.end(), checksum_digits(found[2]) == found[3])


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)``, by start, then in the order of ``KINDS``."""
    if not text:
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # a letter whose lower case takes two characters
        lowered = text.translate(ASCII_LOWER)
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)  # matches of one kind don't overlap
    for last, (kind, back) in keyword_automaton().iter(lowered):
        start = last - back
        if start >= free[kind] and (found := match_at(kind, text, start)):
            free[kind], counts = found
            if counts:
                spans.append((kind, start, free[kind]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(df: DataFrame, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``secrets``, the list of spans found in each text."""
    return add_text_columns(df, text_col, [T.StructField("secrets", SPANS)],
                            lambda: lambda texts: [[find_secrets(t) for t in texts]], keep_text)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
