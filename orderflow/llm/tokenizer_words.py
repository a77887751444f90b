"""Splitting text into the words that a byte-pair tokenizer encodes one by one.

For tokenizers of the ``tokenizers`` library that lower-case text, drop white
space and encode letters, single digits and other signs as separate words.
Within a word the library itself gives the ids; each distinct word is encoded
once per task, which makes a corpus many times faster than whole texts.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterable

WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
REMEMBERED = 500_000


def character_ranges(category: str, last: int) -> str:
    """All characters up to ``last`` of a Unicode category, for a regular expression."""
    parts, start = [], None
    for code in range(last + 2):
        inside = code <= last and unicodedata.category(chr(code))[0] == category
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            parts.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(parts)


def word_finder(last: int) -> Callable[[str], list[str]]:
    """The tokenizer's split pattern for texts of characters up to ``last``."""
    letters, numbers = character_ranges("L", last), character_ranges("N", last)
    return re.compile(f"[{letters}]+|'s|'t|'re|'ve|'m|'ll|'d|[{numbers}]|[^{WHITE_SPACE}{letters}{numbers}]+").findall


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level tokenizers write for each byte."""
    shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTable(dict):
    """What a text's parts between blanks encode to, worked out once per part.

    ``value`` turns a word's ids into what is kept of them, and ``join`` adds up
    the values of a part's words.
    """

    def __init__(self, path: str, value: Callable[[list[int]], object], join: Callable[[Iterable], object]):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.value, self.join = Tokenizer.from_file(path), value, join
        if PATTERN not in str(self.tokenizer.pre_tokenizer):
            raise ValueError(f"{path} splits text by another rule than this table")
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
                                  or "(?!)")
        self.letters, self.model, self.words = byte_letters(), self.tokenizer.model, {}
        self.finders = {last: word_finder(last) for last in (0x7F, 0xFFFF)}  # larger classes are much slower

    def __missing__(self, part: str):
        last = 0x7F if part.isascii() else 0xFFFF if max(part) <= "\uffff" else sys.maxunicode
        if last not in self.finders:
            self.finders[last] = word_finder(last)
        if len(self) >= REMEMBERED:
            self.clear()
        made = self[part] = self.join([self.word(w) for w in self.finders[last](part)])
        return made

    def word(self, word: str):
        if (known := self.words.get(word)) is None:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            letters = word.encode().decode("latin-1").translate(self.letters)
            known = self.words[word] = self.value([t.id for t in self.model.tokenize(letters)])
        return known

    def encode(self, text: str):
        """The joined value of ``text``, which must not hold a special token's string."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # one small sigma wherever it stands
        return self.join(map(self.__getitem__, text.lower().replace("\n", " ").split(" ")))
