"""Corpus operators on small tables with odd rows, and against exact results."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderflow.llm import (decontamination, fingerprints, language_id, language_model, mixing, secret_scan, simhash,
                           token_counts, token_records)
from orderflow.llm.components import connected_components
from orderflow.session import fresh_dir


@pytest.fixture()
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_row_operators_keep_odd_rows(spark, odd_rows, tokenizer):
    model = language_id.train_language_model(odd_rows)
    benchmark = spark.createDataFrame([("a", "same text twice"), (None, "over"), ("b", None)], "item_id string, text string")
    for made in (secret_scan.scan_secrets(odd_rows), token_counts.count_tokens(odd_rows, tokenizer),
                 language_id.identify_languages(odd_rows, model), simhash.add_simhash(odd_rows)):
        assert made.count() == odd_rows.count()
    hits = decontamination.match_benchmark(odd_rows, benchmark).where("n_hit > 0").collect()
    assert len(hits) == 3 and all(r.hit_items == ["a"] and r.n_hit == 3 for r in hits)
    assert decontamination.match_benchmark(odd_rows.limit(0), benchmark).count() == 0


def test_large_benchmark_is_matched_in_parts(spark, odd_rows):
    rng = random.Random(6)  # made-up words
    texts = [" ".join(rng.choices("a b c d é".split(), k=rng.randint(0, 60))) for _ in range(80)]
    benchmark = spark.createDataFrame([(str(i % 17), t) for i, t in enumerate(texts[:20])], "item_id string, text string")
    docs = odd_rows.unionByName(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"),
                                allowMissingColumns=True)
    whole, parts = (decontamination.match_benchmark(docs, benchmark, window=5, part_words=size, keep_text=True)
                    for size in (10_000, 60))
    assert whole.columns == parts.columns and whole.where("n_hit > 0").count() > 20
    assert sorted(whole.collect(), key=str) == sorted(parts.collect(), key=str)


def test_mixed_documents_keep_their_whole_text(spark):
    texts = [f"{i} " + "word  " * (i % 40) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "ab"[i % 3 > 0], len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n_chars int")
    drawn = corpus_pipeline.mix_to_targets(spark, docs, "").collect()
    assert {r.text for r in drawn} <= set(texts)
    sizes = {s: sum(len(t.split()) for i, t in enumerate(texts) if "ab"[i % 3 > 0] == s) for s in "ab"}
    for source, target in mixing.target_sizes(sizes).items():
        assert -1 < sum(len(r.text.split()) for r in drawn if r.source == source) - target < 41


def test_different_texts_with_one_id_are_all_kept(spark):
    first, second = ("the quick brown fox jumps over a lazy dog " * 3, "nothing in here is like any other text at all " * 3)
    docs = spark.createDataFrame([(1, first), (1, second), (1, second), (2, first), (None, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (1, second), (None, None)], key=str)


def test_likeness_estimates_generalised_jaccard(spark):
    texts = {"a": "w x x y y y z", "b": "w x y y q q", "c": "only other words"}
    df = spark.createDataFrame(list(texts.items()), "id string, text string")
    made = {r.id: r.signature for r in fingerprints.document_fingerprints(df, ["id"], samples=90).collect()}
    a, b = Counter(texts["a"].split()), Counter(texts["b"].split())
    exact = sum((a & b).values()) / sum((a | b).values())
    same = np.mean(np.array(made["a"]) == np.array(made["b"]))
    assert abs(same - exact) < 4 * math.sqrt(exact * (1 - exact) / 90)
    assert np.mean(np.array(made["a"]) == np.array(made["c"])) < 0.05


def test_usual_fingerprints_err_as_stated(spark):
    rng, pairs = random.Random(11), 80  # made-up texts
    texts = {}
    for i in range(pairs):
        shared = rng.choices(range(60), k=100)
        for side in "ab":
            words = shared + rng.choices(range(60, 200), k=rng.randint(5, 60))
            texts[f"{side}{i}"] = " ".join(f"w{i}x{w}" for w in words)
    df = spark.createDataFrame(list(texts.items()), "id string, text string")
    made = {r.id: np.array(r.signature) for r in fingerprints.document_fingerprints(df, ["id"]).collect()}
    errors = []
    for i in range(pairs):
        a, b = Counter(texts[f"a{i}"].split()), Counter(texts[f"b{i}"].split())
        exact = sum((a & b).values()) / sum((a | b).values())
        errors.append((np.mean(made[f"a{i}"] == made[f"b{i}"]) - exact) / math.sqrt(exact * (1 - exact) / 40))
    assert abs(np.mean(errors)) < 4 / math.sqrt(pairs)
    assert 0.7 < np.std(errors) < 1.35


def test_near_duplicate_links_equal_brute_force(spark):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) & (1 << 64) - 1 for c in centres for _ in range(30)}
    prints = np.array(sorted(values), np.uint64)
    table = spark.createDataFrame([(int(v),) for v in prints.view(np.int64)], "fingerprint long")
    found = {r.node: r.root for r in connected_components(simhash.close_links(table, shard_rows=100)).collect()}
    groups = simhash.Groups(len(prints))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    groups.link(a, b)
    roots = groups.roots(np.arange(len(prints)))
    signed = prints.view(np.int64).tolist()
    made = {}
    for value, root in zip(signed, roots.tolist(), strict=True):
        assert made.setdefault(found.get(value, value), root) == root
    assert len(made) == len(set(roots.tolist()))


def test_fingerprints_visit_few_buckets(spark):
    table = spark.createDataFrame([(random.getrandbits(64) - (1 << 63),) for _ in range(500)], "fingerprint long")
    placed = table.select("fingerprint", F.explode(simhash.buckets_of("fingerprint", 4)).alias("bucket"))
    assert placed.count() == 2500 and placed.groupBy("bucket").count().agg(F.max("count")).first()[0] < 10


def test_mix_reaches_targets(spark, odd_rows):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.randint(0, 60)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    drawn = mixing.mix_sources(docs, block_words=500, shards=5)
    for r in drawn.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 1
    assert drawn.where(F.col("taken") > F.col("size")).count() == 0
    assert sorted(drawn.collect(), key=str) == sorted(mixing.mix_sources(docs, block_words=500, shards=5).collect(), key=str)
    odd = mixing.mix_sources(odd_rows.withColumn("size", mixing.word_count("text")))
    assert odd.select("doc_id").distinct().count() == odd_rows.select("doc_id").distinct().count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_split_keeps_every_block():
    dealt = mixing.split_blocks([5, 0, 91], 7, np.random.default_rng(1))
    assert dealt.sum(axis=0).tolist() == [5, 0, 91] and max(dealt.sum(axis=1)) - min(dealt.sum(axis=1)) <= 2


def test_token_records_round_trip(spark, odd_rows, tokenizer):
    folder = fresh_dir(spark, "records")
    token_records.write_token_records(odd_rows, folder, tokenizer, 2)
    rows = token_records.read_token_records(spark, folder).orderBy("start").collect()
    assert len(rows) == odd_rows.count() and rows[0].key is None
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    assert all(np.frombuffer(r.ids, "<u4")[-1] == 2 for r in rows)
    with pytest.raises(ValueError, match="damaged"):
        token_records.unframe(token_records.frame(b"abcd")[:-5] + b"x1234")


def test_language_model_scores(spark, odd_rows):
    rows = {tuple(r) for r in language_model.train_and_score(odd_rows.select("doc_id", "text"), F.lit(True))
            .select("doc_id", "n_tokens", "n_known", "train_tokens").collect()}
    assert all(n == known for _, n, known, _ in rows)
    nothing = language_model.train_and_score(odd_rows.select("doc_id", "text"), F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in nothing)
