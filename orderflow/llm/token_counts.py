"""Counting tokens without keeping them.

A tokenizer that encodes word by word is a transducer: reading on within a word
emits nothing, and the step that closes a word emits its tokens.  Only the
number of tokens is written on these steps.  White space always closes a word,
so a piece of text acts on the count in a simple way whatever came before it:
it completes the word left open, adds a fixed number, and leaves a word open
itself.  Such pieces compose associatively.  Long texts are therefore cut
anywhere into chunks, summarised one by one, and composed by a prefix scan.

A null or empty text has no tokens.  Repeated rows each get their count.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderflow.llm.arrow_text import add_text_columns
from orderflow.llm.tokenizer_words import WHITE_SPACE, WordTable

CHUNK_CHARS = 1 << 16
GAP = re.compile(f"[{WHITE_SPACE}]")


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does: ``head`` closes the open word, ``tail`` opens one.

    ``tail`` is ``None`` if the chunk has no white space; it then only
    lengthens the open word by ``head``.
    """

    head: str
    count: int = 0
    tail: str | None = None


class TokenCounter:
    def __init__(self, path: str):
        self.table = WordTable(path, len, sum)

    def count(self, text: str) -> int:
        return self.table.encode(text)

    def chunk_map(self, chunk: str) -> ChunkMap:
        gap = GAP.search(chunk)
        if not gap:
            return ChunkMap(chunk)
        tail = last_part(chunk)
        return ChunkMap(chunk[:gap.start()], self.count(chunk[gap.start():len(chunk) - len(tail)]), tail)

    def compose(self, first: ChunkMap, then: ChunkMap) -> ChunkMap:
        if first.tail is None:
            return ChunkMap(first.head + then.head, then.count, then.tail)
        if then.tail is None:
            return ChunkMap(first.head, first.count, first.tail + then.head)
        return ChunkMap(first.head, first.count + self.count(first.tail + then.head) + then.count, then.tail)

    def scan(self, maps: list[ChunkMap]) -> list[ChunkMap]:
        """The composition of each prefix of ``maps``, by halves."""
        if len(maps) < 2:
            return maps
        half = len(maps) // 2
        left, right = self.scan(maps[:half]), self.scan(maps[half:])
        return left + [self.compose(left[-1], m) for m in right]

    def total(self, text: str | None, chunk_chars: int = CHUNK_CHARS) -> int:
        if not text:
            return 0
        if "<|" in text and self.table.special.search(text):
            return len(self.table.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(text) <= chunk_chars:
            return self.count(text)
        chunks: Iterable[str] = (text[i:i + chunk_chars] for i in range(0, len(text), chunk_chars))
        whole = self.scan([self.chunk_map(c) for c in chunks])[-1]
        return self.count(whole.head) + whole.count + self.count(whole.tail or "")


@functools.cache
def token_counter(path: str) -> TokenCounter:
    """One counter per worker, with the words it has seen."""
    return TokenCounter(path)


def last_part(chunk: str) -> str:
    """The text after the last white space."""
    end = len(chunk)
    while end and not GAP.match(chunk, end - 1):
        end -= 1
    return chunk[end:]


def count_tokens(df: DataFrame, tokenizer_path: str, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``n_tokens``, as the tokenizer counts each whole text without added tokens."""

    def make():
        counter = token_counter(tokenizer_path)
        return lambda texts: [[counter.total(t) for t in texts]]

    return add_text_columns(df, text_col, [T.StructField("n_tokens", T.LongType())], make, keep_text)
