"""Finding benchmark passages in training documents.

The test items go into one generalised suffix automaton over words.  Each
document streams through it once while the length of the longest match that
ends at each word is tracked, so the cost follows the documents and not the
number of items.  An item matches by any ``window`` consecutive words, or as a
whole if it is shorter.  A benchmark too large for one automaton is matched in
parts, whose hits are merged for each document.

Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.
A null or empty text has no words and no hits; an item without words is never
found.  Equal items all count.  An empty benchmark leaves every document clean.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.arrow_text import add_text_columns
from orderflow.session import fresh_dir

WINDOW_WORDS = 13
PART_WORDS = 500_000  # an automaton takes up to a kilobyte a word
PIECES_A_PART = 64
BETWEEN_WORDS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = re.compile(f"[^{BETWEEN_WORDS}]+")
# Bytes of UTF-8 text: letters to lower case, all other ASCII but digits to a space.
FOLD = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
             for b in range(256))

FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
          T.StructField("hit_spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                                               T.StructField("end", T.IntegerType())]))),
          T.StructField("hit_items", T.ArrayType(T.StringType()))]


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(FOLD).split() if text else []


class ItemAutomaton:
    """A generalised suffix automaton over the words of test items.

    ``steps[s]`` maps a word to the next state, ``link[s]`` is the state of the
    longest suffix with other continuations, and ``length[s]`` the longest
    phrase of state ``s``.  ``found[s]`` names the items of which a full window
    of at most ``length[s]`` words ends in ``s``, as ``(window length, item)``.
    """

    def __init__(self, items: Iterable[tuple[str, Sequence[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.found: dict[int, set[tuple[int, str]]] = {}
        items = [(item, list(words)) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in items:
            size = min(window, len(words))
            state = matched = 0
            for word in words:
                state, matched = self.follow(state, matched, word)
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                    matched = self.length[state]
                if matched >= size:
                    self.found.setdefault(state, set()).add((size, item))
        # Shorter windows also end wherever a longer phrase does.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if above := self.found.get(self.link[state]):
                self.found[state] = self.found.get(state, set()) | above

    def _add_state(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Copy ``target`` for the phrases that reach it through ``state``."""
        copy = self._add_state(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if (known := self.steps[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add_state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.steps[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def follow(self, state: int, matched: int, word: bytes) -> tuple[int, int]:
        """State and length of the longest match that ends with ``word``."""
        while (step := self.steps[state].get(word)) is None:
            state = self.link[state]
            if state < 0:
                return 0, 0
            matched = self.length[state]
        return step, matched + 1

    def scan(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
        """Merged word ranges covered by windows, and the sorted items found."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        steps, found = self.steps, self.found
        state = matched = 0
        for at, word in enumerate(words):
            step = steps[state].get(word)
            if step is None:
                if not state:
                    continue
                state, matched = self.follow(state, matched, word)
            else:
                state, matched = step, matched + 1
            if state in found:
                hits = [(size, item) for size, item in found[state] if size <= matched]
                if hits:
                    items.update(item for _, item in hits)
                    start = at + 1 - max(size for size, _ in hits)
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at + 1))
        return spans, sorted(items)


def cut_item(text: str, window: int, size: int) -> list[str]:
    """The words of an item in pieces of at most ``size``, so that every window is whole in one of them."""
    words = words_of(text)
    return [b" ".join(words[at:at + size]).decode() for at in range(0, max(1, len(words) - window + 1), size - window + 1)]


def merge_hits(spans: Iterable[Sequence[tuple[int, int]]], items: Iterable[Sequence[str]]) -> tuple[int, list, list[str]]:
    """Words covered, merged word ranges and sorted items of one document's hits in several parts."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(tuple(s) for part in spans for s in part):
        if merged and merged[-1][1] >= start:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    return sum(b - a for a, b in merged), merged, sorted({item for part in items for item in part})


def match_items(docs: DataFrame, items: DataFrame, text_col: str, window: int, keep_text: bool) -> DataFrame:
    """Add the hits of ``items`` (``item``, ``words``), of which every task builds one automaton."""
    shared = docs.sparkSession.sparkContext.broadcast(sorted((r[0], words_of(r[1])) for r in items.collect()))

    def make() -> Callable[[list], Sequence[Sequence]]:
        automaton = ItemAutomaton(shared.value, window)

        def compute(texts):
            out = []
            for text in texts:
                words = words_of(text)
                spans, hits = automaton.scan(words)
                out.append((len(words), sum(b - a for a, b in spans), spans, hits))
            return list(zip(*out, strict=True))

        return compute

    return add_text_columns(docs, text_col, FIELDS, make, keep_text)


def match_parts(docs: DataFrame, items: DataFrame, parts: int, text_col: str, window: int, part_words: int,
                keep_text: bool) -> DataFrame:
    """As :func:`match_items`, with one automaton after the other for ``parts`` shares of the items."""
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "benchmark-parts")
    size = max(2 * window, part_words // PIECES_A_PART)
    cut = F.udf(lambda text: cut_item(text, window, size), "array<string>")
    (items.select("item", F.explode(cut("words")).alias("words")).distinct()
          .withColumn("part", F.pmod(F.xxhash64("item", "words"), F.lit(parts)))
          .write.partitionBy("part").parquet(f"{folder}/items"))
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/docs")
    pieces, rows = spark.read.parquet(f"{folder}/items"), spark.read.parquet(f"{folder}/docs")
    found = [match_items(rows.select("_row", text_col), pieces.where(F.col("part") == part).select("item", "words"),
                         text_col, window, False).where("n_hit > 0") for part in range(parts)]
    merge = F.udf(lambda spans, items: merge_hits(spans, items), T.StructType(FIELDS[1:]))
    hits = (functools.reduce(DataFrame.unionAll, found).groupBy("_row")
                     .agg(F.collect_list("hit_spans").alias("_spans"), F.collect_list("hit_items").alias("_items"))
                     .select("_row", merge("_spans", "_items").alias("_hits")))
    names = [f.name for f in FIELDS]
    kept = [c for c in docs.columns if c not in names and (keep_text or c != text_col)]
    n_words = F.coalesce(F.regexp_count(text_col, F.lit(WORD.pattern)), F.lit(0)).cast("long").alias("n_words")
    none = {"n_hit": F.lit(0).cast("long"), "hit_spans": F.array().cast(FIELDS[2].dataType),
            "hit_items": F.array().cast(FIELDS[3].dataType)}
    return rows.join(hits, "_row", "left").select(
        *kept, n_words, *[F.coalesce(F.col("_hits")[name], empty).alias(name) for name, empty in none.items()])


def match_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", window: int = WINDOW_WORDS,
                    part_words: int = PART_WORDS, keep_text: bool = False) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` (word ranges) and ``hit_items``.

    The automaton of up to ``part_words`` benchmark words is sent to every task;
    a larger benchmark is matched in parts of about that size, each of which
    reads the documents once.  Items with a null id are ignored.
    """
    items = (benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull())
                      .select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("words")))
    size = items.agg(F.sum(F.regexp_count("words", F.lit(WORD.pattern)))).first()[0] or 0
    if size <= part_words:
        return match_items(docs, items, text_col, window, keep_text)
    return match_parts(docs, items, -(-size // part_words), text_col, window, part_words, keep_text)


def is_contaminated(share: int = 20):
    """At least one word in ``share`` is covered by benchmark windows."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def remove_passages(matched: DataFrame, text_col: str = "text", min_words: int = WINDOW_WORDS) -> DataFrame:
    """Cut covered ranges of ``min_words`` or more out of the text of matched documents.

    What stands between the words of a range goes with them.
    """
    between = f"[{BETWEEN_WORDS}]*"
    pieces = F.regexp_extract_all(text_col, F.lit(f"({between}{WORD.pattern})"))  # each word with what precedes it

    def left(piece: Column, place: Column) -> Column:
        cut = lambda s: (s["start"] <= place) & (place < s["end"]) & (s["end"] - s["start"] >= min_words)
        first = F.exists("hit_spans", lambda s: cut(s) & (s["start"] == place))
        return (F.when(~F.exists("hit_spans", cut), piece)
                 .when(first, F.regexp_extract(piece, f"^({between})", 1)).otherwise(F.lit("")))

    tail = F.regexp_extract(text_col, f"({between})\\z", 1)
    edited = F.concat(F.array_join(F.transform(pieces, left), ""), tail)
    return matched.withColumn(text_col, F.when(F.col("n_hit") > 0, edited).otherwise(F.col(text_col)))
