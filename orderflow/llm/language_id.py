"""Language identification from hashed subwords.

A text's runs of three and four bytes, word ends included, are hashed to rows of
an embedding table; their average goes through a linear layer and a softmax.
Both tables are trained by stochastic gradient descent on short stretches of a
bounded sample of labelled documents.  On stretches held back from training, a
temperature makes the probabilities honest, and the confidence that nearly all
right answers reach becomes the limit below which a prediction is rejected.

Prediction reads whole texts.  Averaging and the linear layer are both linear,
so a trained model is one table of scores per subword.

A null text, or one without a letter, is ``und`` with score 0 and is rejected.
With no labelled rows every text is ``und``.  Repeated rows each get their language.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.arrow_text import add_text_columns

UNKNOWN = "und"
BUCKET_BITS = 17
DIMENSIONS = 16
SAMPLE_ROWS = 400  # labelled documents per language
SAMPLE_STRETCHES = 8  # per sampled document
REJECTED_RIGHT = 0.0001  # share of right answers that may fall below the limit
NO_BETTER_THAN_CHANCE = 1.25  # times the chance of one language among all; the limit never exceeds it
PIECE = 1 << 20
# Bytes of lower-cased text: letters and non-ASCII stay, the rest separates words.
FOLD = bytes(b if b >= 0x80 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: str) -> np.ndarray:
    """Buckets of all three- and four-byte runs of ``text``, words parted by one blank."""
    folded = b" " + b" ".join(text.lower().encode().translate(FOLD).split()) + b"  "
    codes = np.frombuffer(folded, np.uint8).astype(np.uint32)
    three = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16
    four = three | codes[3:] << 24
    shift = 32 - BUCKET_BITS
    return np.concatenate([three * np.uint32(2654435761) >> shift, four * np.uint32(2246822519) >> shift])


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # one row per bucket
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), PIECE):
            found = subwords(text[start:start + PIECE])
            total += self.scores[found].sum(axis=0, dtype=np.float64)
            count += len(found)
        return total / max(count, 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability, and whether to reject it."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        chances = softmax(self.logits(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] < self.reject_below)


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def stretches(text: str, rng: np.random.Generator, most: int = SAMPLE_STRETCHES) -> list[str]:
    """Random runs of 1 to 40 words from all over a text."""
    words = text.split()
    starts = rng.integers(0, len(words), min(most, len(words))) if words else []
    return [" ".join(words[s:s + int(rng.integers(1, 41))]) for s in starts]


def fit(examples: Sequence[tuple[str, str]], epochs: int = 3, rate: float = 2.0, seed: int = 5) -> LanguageModel:
    """Train on ``(text, language)``; every fifth example only calibrates."""
    languages = sorted({language for _, language in examples})
    if not languages:
        return LanguageModel([], np.zeros((0, 0), np.float32))
    rng = np.random.default_rng(seed)
    examples = [examples[i] for i in rng.permutation(len(examples))]
    rows = [(subwords(text), languages.index(language)) for text, language in examples]
    held, train = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows
    table = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    layer = rng.normal(0, 1, (DIMENSIONS, len(languages))).astype(np.float32)
    steps = epochs * len(train)
    for step in range(steps):
        found, language = train[step % len(train)]
        speed = rate * (1 - step / steps)
        hidden = table[found].mean(axis=0)
        error = softmax(hidden @ layer)
        error[language] -= 1
        back = layer @ error
        layer -= 0.05 * speed * np.outer(hidden, error)
        table[found] -= speed * back / np.sqrt(len(found))  # a repeated subword moves once
    model = LanguageModel(languages, table @ layer)
    logits = np.array([model.scores[found].mean(axis=0) for found, _ in held])
    truth = np.array([language for _, language in held])
    at = np.arange(len(truth))
    model.temperature = min((0.25 * 1.25 ** i for i in range(24)),
                            key=lambda t: -np.log(softmax(logits / t)[at, truth] + 1e-12).mean())
    chances = softmax(logits / model.temperature)
    right = chances[at, truth][chances.argmax(axis=1) == truth]
    limit = np.quantile(right, REJECTED_RIGHT) if len(right) else 0.0
    model.reject_below = float(min(limit, NO_BETTER_THAN_CHANCE / len(languages)))
    return model


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         sample_rows: int = SAMPLE_ROWS, seed: int = 5) -> LanguageModel:
    """Fit on about ``sample_rows`` documents of each language; null texts and labels are left out."""
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return fit([])
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, sample_rows / n)])
    sample = known.where(F.rand(seed) < share[F.col(lang_col)]).select(text_col, lang_col)
    field = T.StructField("stretches", T.ArrayType(T.StringType()))

    def cut():
        return lambda texts: [[stretches(t, np.random.default_rng(len(t))) for t in texts]]

    rows = add_text_columns(sample, text_col, [field], cut).collect()
    return fit(sorted((s, r[lang_col]) for r in rows for s in r["stretches"] if any(map(str.isalpha, s))), seed=seed)


def identify_languages(df: DataFrame, model: LanguageModel, text_col: str = "text",
                       keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` from each whole text."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
              T.StructField("rejected", T.BooleanType())]

    def make():
        predict = shared.value.predict
        return lambda texts: list(zip(*map(predict, texts), strict=True))

    return add_text_columns(df, text_col, fields, make, keep_text)
