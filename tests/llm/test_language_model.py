"""The language model against plain counting, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import language_model as lm

RNG = random.Random(8)
PLACES = [f"w{int(RNG.paretovariate(0.7)) % 900}" for _ in range(6000)]
TEXTS = [None, "", " \n", "Same Text", "same text", "x" * 5000, *[" ".join(PLACES[i:i + 60]) for i in range(0, 6000, 60)]]


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "\n"]


def test_base_score_equals_plain_counting(spark):
    rows = [(i, text, i % 4 != 1) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id long, text string, learn boolean")
    counts = Counter(w for _, text, learn in rows if learn for w in words(text))
    total = sum(counts.values())
    got = {r.id: r for r in lm.train_and_score(df, F.col("learn")).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words(text))
        assert got[i].base_score == pytest.approx(want) and got[i].score < 0
        assert got[i].n_tokens == len(words(text)) and got[i].n_known == sum(w in counts for w in words(text))


@pytest.mark.parametrize("size", [0, 1, 15, 16, 300])
def test_chances_of_all_next_words_sum_to_one(size):
    vocabulary = {f"w{i}".encode(): i for i in range(size)}
    model = lm.Model(vocabulary, np.arange(size, 0, -1) + 3, 9 * size * size, 2 * size)
    learnt = [lm.tokens(text) for text in TEXTS]
    lm.Trainer(model).learn(learnt)
    for start in ([], [b"w1"], [b"w2", b"unseen"]):
        texts = [[*start, word] for word in [*vocabulary, b"unseen"]]
        lengths = np.array([len(t) for t in texts])
        before = model.log_chances(model.ids([start]), np.array([len(start)]))[0] if start else 0
        assert np.exp(model.log_chances(model.ids(texts), lengths) - before).sum() == pytest.approx(1, abs=1e-4)


def test_vocabulary_grows_with_the_corpus_up_to_its_bound(spark):
    def size(words, most):
        counts = spark.range(words).select(F.col("id").cast("string").cast("binary").alias("word"),
                                           (F.lit(4 * words) / (F.col("id") + 1)).cast("long").alias("c"))
        return counts.where(lm.vocabulary_rule(counts, most)).count()

    assert size(0, 1000) == 0 and size(100, 1000) == 100 and size(900, 1000) == 900
    assert 500 <= size(5000, 1000) <= 1000


def test_weight_changes_are_shuffled_as_plain_floats(spark):
    rows = [(0, 5, [1.0] * lm.WIDTH), (0, 5, [4.0] * lm.WIDTH), (1, 5, [7.0] * lm.WIDTH)]
    mean = lm.mean_changes(spark.createDataFrame(rows, "kind int, row int, change array<float>"))
    assert {(r.kind, r.row): set(r[2:]) for r in mean.collect()} == {(0, 5): {2.5}, (1, 5): {7.0}}
    plan = mean._jdf.queryExecution().executedPlan().toString()
    assert "avg(" not in plan[plan.rindex("Exchange"):]
