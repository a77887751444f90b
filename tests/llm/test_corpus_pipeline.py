"""All stages of the corpus pipeline over made-up documents."""

import random

import pytest

import corpus_pipeline
from orderflow.session import fresh_dir

WORDS = {"en": "the and of house river window garden was when they under bright morning letter".split(),
         "de": "der und von Haus Fluss Fenster Garten war als sie unter heller Morgen Brief".split()}


@pytest.fixture()
def corpus(spark):
    rng = random.Random(5)
    item = " ".join(f"question{i}" for i in range(20))
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang]) + (f"{rng.randrange(90)}" if rng.random() < 0.4 else "") for _ in range(n))
    docs = [(i, text(lang, 80), lang, f"s{i % 3}") for i in range(150) for lang in ["en" if i % 2 else "de"]]
    long, other = text("en", 900), text("de", 900)
    docs += [(900, docs[0][1], "de", "s0"), (901, other, "de", "s1"), (906, other + " einmal", "de", "s1"),  # copies
             (902, f"{text('en', 60)} {item}", "en", "s1"), (903, f"{long} {item} the end", "en", "s1"),
             (904, "12345 !!! 999", None, "s2"), (905, None, None, None)]
    folder = fresh_dir(spark, "pipeline-input")
    rows = [(i, t, lang, source, t and len(t)) for i, t, lang, source in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {i: t for i, t, *_ in docs}, long


def test_stages_keep_clean_documents_and_the_mixed_order(spark, corpus):
    folder, texts, long = corpus
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = f"{folder}/out-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        seen[name] = docs.collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in seen.items()}
    assert ids["language identification"] == set(texts) - {904, 905}
    assert ids["near-duplicate removal"] == set(texts) - {900, 904, 905, 906}
    clean = {r.doc_id: r for r in seen["benchmark decontamination"]}
    assert set(clean) == ids["near-duplicate removal"] - {902}
    assert clean[903].text == f"{long}  the end" and clean[903].n_chars == len(clean[903].text)
    assert all(r.text == texts[i] for i, r in clean.items() if i != 903)
    mixed = [r.doc_id for r in seen["source mixing"]]
    records = [r.doc_id for r in sorted(seen["token records"], key=lambda r: r.start)]
    assert sorted(records) == sorted(mixed) and records != sorted(records)


def test_run_reads_back_every_stage(spark, corpus):
    assert corpus_pipeline.run(spark, corpus[0]).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
