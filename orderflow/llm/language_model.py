"""Scoring text with a hashed maximum-entropy language model.

The next word is predicted from the word before, the two words before together,
and the second last alone (a skip feature).  Features are hashed to rows of
weights.  The softmax is factored into nested classes of ``WIDTH`` members: frequent
words lie near the top, rare ones deeper, so a word costs about the same however many
words the model knows.  Words beyond its vocabulary share one place and divide its
probability by their counts, so every text has a proper probability.

The vocabulary and the number of weights follow from the counted words.  It holds
all words with at least ``LEAST_COUNT`` occurrences; if these are more than
``MOST_WORDS``, which every task can hold, the limit doubles until they fit.

Training passes over all training texts once, in rounds.  In each round every task
starts from the same weights, follows the gradient through its share of the texts,
and hands back what it changed; Spark averages these changes row by row.

Word counts are exact and cover all training texts.  The vocabulary goes to every
task; the counts of rarer words are joined, which no frequent word can unbalance.

Words are runs without white space, A-Z in lower case, and each text ends with an
end token.  Null texts are empty: the end token alone.  Without training texts all
words are unseen.  Repeated rows each get their score.
"""

from __future__ import annotations

import copy
import math
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.arrow_text import ROWS_PER_CALL, add_text_columns
from orderflow.session import fresh_dir

END = b"\n"
LEAST_COUNT = 4
MOST_WORDS = 1 << 17
LONGEST_WORD = 256  # bytes; longer words are never in the vocabulary
WIDTH = 16  # members of a class
MOST_ROW_BITS = 16  # rows of weights per kind of feature, as a power of two
ROUNDS = 2
RATE = 0.3
HIGHEST_WEIGHT = 20.0  # keeps sums of three within the range of a float's exponential
TOKENS_AT_ONCE = 4096
TOKENS_PER_TASK = 1_000_000  # that a training task sees at least
COUNTED_AT_ONCE = 400_000
MIX = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)


def tokens(text: str | None) -> list[bytes]:
    return [*(text.encode().lower().split() if text else ()), END]


def count_tokens(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``c``, the exact number of times it occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                                pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    return texts.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("c"))


def nested_classes(masses: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort words into nested classes, the lightest deepest (a Huffman code of ``WIDTH`` digits).

    ``masses`` fall.  Returns each class's log shares of its members, and the steps to
    each word: their number, and their classes and members, word after word.
    """
    words = len(masses)
    spare = max(WIDTH - words, (1 - words) % (WIDTH - 1))
    single = deque((m, i) for i, m in enumerate([*masses.tolist(), *[0.0] * spare]))
    joined: deque = deque()
    parent, shares = {}, []
    while len(single) + len(joined) > 1:
        members = [joined.popleft() if joined and (not single or joined[0][0] < single[-1][0]) else single.pop()
                   for _ in range(WIDTH)]
        name = -1 - len(shares)
        parent.update((child, (-1 - name, member)) for member, (_, child) in enumerate(members))
        shares.append([m for m, _ in members])
        joined.append((sum(shares[-1]), name))
    steps = []
    for word in range(words):
        path, at = [], word
        while at in parent:
            path.append(parent[at])
            at = -1 - path[-1][0]
        steps.append(path)
    flat = np.array([step for path in steps for step in path], np.int32)
    with np.errstate(divide="ignore"):
        logs = np.log(np.array(shares) / np.sum(shares, axis=1, keepdims=True))
    return logs.astype(np.float32), np.array([len(p) for p in steps]), flat[:, 0], flat[:, 1]


@dataclass
class Model:
    """The vocabulary by falling count, its nested classes, and the weights of their members."""

    words: dict[bytes, int]
    counts: np.ndarray
    total: int
    distinct: int
    shares: np.ndarray = field(init=False)
    weights: np.ndarray = field(init=False)  # by kind of feature, row and member

    def __post_init__(self):
        self.other = len(self.words)  # stands for all words beyond the vocabulary
        masses = np.append(self.counts, self.other_mass)
        order = np.argsort(-masses, kind="stable")
        self.shares, depth, self.classes, self.members = nested_classes(masses[order])
        self.depth, self.first = np.zeros((2, len(masses)), np.int64)
        self.depth[order], self.first[order] = depth, np.cumsum(depth) - depth
        self.row_bits = min(max(self.distinct.bit_length() - 2, 8), MOST_ROW_BITS)
        self.weights = np.zeros((3, 1 << self.row_bits, WIDTH), np.float32)
        self.end = self.words.get(END, self.other)

    @property
    def other_mass(self) -> float:
        """Smoothed count of all words beyond the vocabulary, unseen ones included."""
        return float(self.total - self.counts.sum() + 0.5 * (self.distinct - len(self.counts) + 1))

    def ids(self, texts: list[list[bytes]]) -> np.ndarray:
        get, other = self.words.get, self.other
        return np.array([get(word, other) for words in texts for word in words], np.int64)

    def steps(self, ids: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Each token's steps through the classes, some thousand tokens at a time.

        Gives the token, class, member and rows of weights of each step.
        """
        starts = np.cumsum(lengths) - lengths
        last, second = np.roll(ids, 1), np.roll(ids, 2)
        last[starts] = second[starts] = self.end
        second[starts[lengths > 1] + 1] = self.end
        last, second = last.astype(np.uint32), second.astype(np.uint32)
        features = np.stack([last * MIX[0] + 1, (last * MIX[1] ^ second) * MIX[2] + 2, second * MIX[3] + 3])
        features = (features ^ features >> 15) * MIX[1]
        for at in range(0, len(ids), TOKENS_AT_ONCE):
            here = ids[at:at + TOKENS_AT_ONCE]
            depth = self.depth.take(here)
            token = np.repeat(np.arange(at, at + len(here)), depth)
            step = np.arange(len(token)) + np.repeat(self.first.take(here) - np.cumsum(depth) + depth, depth)
            classes = self.classes.take(step)
            mixed = classes.astype(np.uint32) * MIX[2]
            rows = [((f.take(token) ^ mixed) * MIX[0] >> 32 - self.row_bits).astype(np.int64) for f in features]
            yield token, classes, self.members.take(step), rows

    def odds(self, classes: np.ndarray, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The odds of each member of each step's class, and their sum."""
        odds = self.shares.take(classes, axis=0)
        for weights, row in zip(self.weights, rows, strict=True):
            odds += weights.take(row, axis=0)
        np.exp(odds, out=odds)
        return odds, np.einsum("ij->i", odds)

    def log_chances(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log-probability of each text, all words beyond the vocabulary taken as one."""
        text = np.repeat(np.arange(len(lengths)), lengths)
        out = np.zeros(len(lengths))
        for token, classes, members, rows in self.steps(ids, lengths):
            odds, sums = self.odds(classes, rows)
            chances = odds[np.arange(len(token)), members] / sums
            first = text[token[0]]
            sums = np.bincount(text[token] - first, np.log(np.maximum(chances, 1e-30)))
            out[first:first + len(sums)] += sums
        return out


class Trainer:
    """Follows the gradient from a model's weights; steps shrink where much has changed."""

    def __init__(self, model: Model):
        self.model = model
        self.moved = np.zeros(model.weights.shape[:2], np.float32)
        self.before = model.weights.copy()

    def step(self, kind: int, rows: np.ndarray, error: np.ndarray) -> None:
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        ordered = rows.take(order)
        starts = np.flatnonzero(np.diff(ordered, prepend=ordered[0] ^ 1))
        found = ordered.take(starts)
        sums = error.take(order.take(starts), axis=0)
        times = np.diff(starts, append=len(order))
        if len(several := np.flatnonzero(times > 1)):
            # Added as pairs, which numpy does several times faster.
            repeated = error.take(order[np.repeat(times > 1, times)], axis=0).view(np.complex64)
            ends = np.cumsum(times[several])
            sums[several] = np.add.reduceat(repeated, ends - times[several], axis=0).view(np.float32)
        moved, weights = self.moved[kind], self.model.weights[kind]
        size = moved.take(found) + np.einsum("ij,ij->i", sums, sums)
        moved[found] = size
        changed = weights.take(found, axis=0) - sums * (RATE / np.sqrt(size + 1e-6))[:, None]
        weights[found] = np.clip(changed, -HIGHEST_WEIGHT, HIGHEST_WEIGHT)

    def learn(self, texts: list[list[bytes]]) -> None:
        lengths = np.array([len(words) for words in texts])
        for token, classes, members, rows in self.model.steps(self.model.ids(texts), lengths):
            odds, sums = self.model.odds(classes, rows)
            error = odds / sums[:, None]
            error[np.arange(len(token)), members] -= 1
            for kind in range(3):
                self.step(kind, rows[kind], error)

    def changes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for kind, moved in enumerate(self.moved):
            rows = np.flatnonzero(moved)
            yield kind, rows, self.model.weights[kind][rows] - self.before[kind][rows]


def mean_changes(changes: DataFrame) -> DataFrame:
    """The average change of each row of weights, over the tasks that changed it.

    A task gives each row once, so nothing can be combined before the shuffle: it carries
    the plain floats, which take less room than sums and counts.
    """
    return changes.repartition("kind", "row").groupBy("kind", "row").agg(
        *[F.avg(F.col("change")[i]).cast("float").alias(f"w{i}") for i in range(WIDTH)])


def train(texts: DataFrame, model: Model, text_col: str = "text", rounds: int = ROUNDS) -> Model:
    """Adjust the model's weights; each text is used in one of the rounds."""
    context = texts.sparkSession.sparkContext
    tasks = max(1, model.total // (rounds * TOKENS_PER_TASK))
    for now in range(rounds):
        shared = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = copy.copy(shared.value)
            own.weights = own.weights.copy()
            trainer = Trainer(own)
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_PER_CALL):
                    trainer.learn([tokens(t) for t in batch.column(0).slice(at, ROWS_PER_CALL).to_pylist()])
            for kind, rows, values in trainer.changes():
                if len(rows):
                    vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * WIDTH, pa.int32()),
                                                       pa.array(values.ravel(), pa.float32()))
                    yield pa.RecordBatch.from_arrays([pa.array([kind] * len(rows), pa.int32()),
                                                      pa.array(rows, pa.int32()), vectors],
                                                     names=["kind", "row", "change"])

        share = texts.where(F.pmod(F.xxhash64(text_col), F.lit(rounds)) == now).select(text_col).coalesce(tasks)
        changes = share.mapInArrow(learn, "kind int, row int, change array<float>")
        for batch in mean_changes(changes).toArrow().to_batches():
            kind, row, *values = (column.to_numpy() for column in batch.columns)
            model.weights[kind, row] += np.stack(values, axis=1)
        shared.destroy()
    return model


def score_texts(df: DataFrame, rare_counts: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` (single words) and ``score`` (the model), in log10.

    ``rare_counts`` holds the counted words beyond the model's vocabulary.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(model)
    fields = [T.StructField("_row", T.LongType()), T.StructField("n_tokens", T.LongType()),
              T.StructField("_counts", T.DoubleType()), T.StructField("_model", T.DoubleType()),
              T.StructField("_rare", T.ArrayType(T.LongType()))]

    def make():
        own, made = shared.value, TaskContext.get().partitionId() << 33
        logs = np.append(np.log10(own.counts + 0.5), 0)

        def compute(texts):
            nonlocal made
            split = [tokens(t) for t in texts]
            ids, lengths = own.ids(split), np.array([len(words) for words in split])
            starts = np.cumsum(lengths) - lengths
            words = [word for words in split for word in words]
            others = np.flatnonzero(ids == own.other)
            hashes = np.array([xxhash.xxh64_intdigest(words[i], 42) for i in others], np.uint64).view(np.int64)
            rare = np.split(hashes, np.searchsorted(others, starts[1:]))
            made += len(texts)
            return (np.arange(made - len(texts), made), lengths, np.add.reduceat(logs[ids], starts),
                    own.log_chances(ids, lengths) / math.log(10), rare)

        return compute

    folder = fresh_dir(spark, "scored-texts")
    add_text_columns(df, text_col, fields, make).write.parquet(folder)
    scored = spark.read.parquet(folder)
    rare = scored.select("_row", F.explode("_rare").alias("_hash")).groupBy("_row", "_hash").agg(F.count(F.lit(1)).alias("n"))
    known = rare_counts.select(F.xxhash64("word").alias("_hash"), "c")
    sums = (rare.join(known, "_hash", "left").groupBy("_row")
                .agg(F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("_rare_counts"),
                     F.sum(F.when(F.col("c").isNull(), F.col("n")).otherwise(0)).alias("_unseen")))
    rare_logs, mass = F.coalesce("_rare_counts", F.lit(0.0)), math.log10(model.total + 0.5 * (model.distinct + 1))
    return (scored.withColumn("_others", F.size("_rare")).drop("_rare").join(sums, "_row", "left")
                  .withColumn("n_known", F.col("n_tokens") - F.coalesce("_unseen", F.lit(0)))
                  .withColumn("base_score", F.col("_counts") + rare_logs - F.col("n_tokens") * mass)
                  .withColumn("score", F.col("_model") + rare_logs - F.col("_others") * math.log10(model.other_mass))
                  .drop("_row", "_counts", "_model", "_others", "_rare_counts", "_unseen"))


def vocabulary_rule(counts: DataFrame, most_words: int = MOST_WORDS) -> Column:
    """Whether a counted word is in the vocabulary, which has at most ``most_words``."""
    short = F.length("word") <= LONGEST_WORD
    doublings = F.floor(F.log2(F.col("c") / LEAST_COUNT)).cast("int")
    sizes = dict(counts.where(short & (F.col("c") >= LEAST_COUNT)).groupBy(doublings).count().collect())
    limit, held = max(sizes, default=0) + 1, 0
    while limit and held + sizes.get(limit - 1, 0) <= most_words:
        limit -= 1
        held += sizes.get(limit, 0)
    return short & (F.col("c") >= LEAST_COUNT << limit)


def start_model(counts: DataFrame, in_vocabulary: Column) -> Model:
    """A model of single-word frequencies, to be trained."""
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    head = counts.where(in_vocabulary).orderBy(F.desc("c"), "word").select("word", "c").toArrow()
    return Model({word: i for i, word in enumerate(head["word"].to_pylist())}, head["c"].to_numpy(), total, distinct)


def train_and_score(df: DataFrame, is_training, text_col: str = "text") -> DataFrame:
    """Score every row with a model of the rows for which ``is_training`` holds."""
    texts = df.where(is_training).select(text_col)
    folder = fresh_dir(df.sparkSession, "word-counts")
    count_tokens(texts, text_col).write.parquet(folder)
    counts = df.sparkSession.read.parquet(folder)
    in_vocabulary = vocabulary_rule(counts)
    model = train(texts, start_model(counts, in_vocabulary), text_col)
    return score_texts(df, counts.where(~in_vocabulary), model, text_col).withColumn("train_tokens", F.lit(model.total).cast("long"))
