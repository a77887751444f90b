"""Whitening, manifest and line removal against plain Python on small tables with odd rows."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import line_dedup, manifest, whitening

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- lines -----------------------------------------------------------------

def line_docs(spark, odd_rows):
    rng = random.Random(13)  # made-up lines
    common = ["All Rights  reserved", " all rights  RESERVED\t", "ÄB ", "äb", "", " "]
    texts = ["\n".join(rng.choices(common, k=3) + [f"own line {i}"] + rng.choices(common, k=rng.randint(0, 2)))
             for i in range(60)]
    made = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return odd_rows.unionByName(made, allowMissingColumns=True)


@pytest.mark.parametrize("min_docs, batches", [(2, 5), (30, 1)])
def test_frequent_lines_go_everywhere(spark, odd_rows, min_docs, batches):
    docs = line_docs(spark, odd_rows)
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    key = lambda line: line.strip(line_dedup.BLANKS).translate(LOWER)
    held = Counter(k for _, t in texts for k in {key(line) for line in t.split("\n")})
    expected = []
    for doc_id, text in texts:
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < min_docs]
        expected.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    made = line_dedup.drop_frequent_lines(docs, min_docs, batches=batches)
    assert made.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter(tuple(r) for r in made.select("doc_id", "n_lines", "n_dropped", "text").collect()) == Counter(expected)
    assert line_dedup.drop_frequent_lines(docs.limit(0), min_docs).count() == 0


def test_runs_are_merged_by_level(spark):
    batches = [[(line, 1) for line in range(i, i + 5)] for i in range(9)]
    with line_dedup.LineRuns(spark, min_docs=3) as runs:
        for batch in batches:
            runs.add(spark.createDataFrame(batch, "line long, docs long"))
        assert [len(level) for level in runs.levels] == [1, 2]
        held = Counter(line for batch in batches for line, _ in batch)
        assert {r.line for r in runs.frequent_lines().collect()} == {k for k, n in held.items() if n >= 3}
        tables = [t.name for t in spark.catalog.listTables() if t.name.startswith("line_run_")]
        assert len(tables) == 3
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


# --- manifest --------------------------------------------------------------

def tree(nodes):
    """The root, and for each leaf its siblings (before, after) on every level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                for leaf in under[j]:
                    paths[leaf].append(("".join(nodes[k] for k in run if k < j), "".join(nodes[k] for k in run if k > j)))
        nodes, under = [sha("".join(nodes[k] for k in run)) for run in runs], [[x for k in run for x in under[k]] for run in runs]
    return nodes[0], paths


def test_manifest_equals_plain_trees(spark, odd_rows):
    rows = [(i, f"Text {i}", "s" if i % 3 else f"s{i % 60}") for i in range(900)]
    docs = odd_rows.unionByName(spark.createDataFrame(rows, "doc_id long, text string, source string"), allowMissingColumns=True)
    leaf = lambda r, text: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, text)))
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.source].append(r)
    subtrees = []
    for name in sorted(groups, key=lambda s: (s is not None, s or "")):
        members = sorted(groups[name], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        subtrees.append((members, *tree([leaf(r, r.text) for r in members])))
    root, tops = tree([subroot for _, subroot, _ in subtrees])
    expected = []
    for (members, subroot, paths), top in zip(subtrees, tops, strict=True):
        for r, path in zip(members, paths, strict=True):
            folded = leaf(r, r.text and r.text.lower())
            for before, after in path + top:
                folded = sha(before + folded + after)
            expected.append((r.doc_id, leaf(r, r.text), subroot, root, sha("".join(b + a for b, a in path + top)),
                             folded, folded == root))
    made = manifest.prove_records(docs, manifest.record_digest("doc_id", "text"),
                                  manifest.record_digest("doc_id", F.lower("text")), keep_proofs=True, block_levels=1).collect()
    assert Counter(tuple(r)[:-1] for r in made) == Counter(expected)
    r = next(r for r in made if r.verified)
    folded = r.leaf
    for before, after in r.proof:
        folded = sha(before + folded + after)
    assert folded == root


def test_manifest_of_few_records(spark, odd_rows):
    digest = manifest.record_digest("doc_id", "text")
    assert manifest.prove_records(odd_rows.limit(0), digest).count() == 0
    only = manifest.prove_records(odd_rows.where("doc_id = 0"), digest).first()
    assert only.leaf == only.subroot == only.root and only.verified and only.proof_sha256 == sha("")


# --- whitening -------------------------------------------------------------

def test_leading_eigenpairs_of_hard_spectra():
    rng = np.random.default_rng(4)
    for values in (rng.uniform(0, 9, 40), [5] * 7 + [1] * 9, [2, 2 - 1e-13, 2 - 2e-13, 1, 0, 0], [0] * 4, [3], [1e-9, 1e9, 1]):
        values = np.sort(np.array(values, float))[::-1]
        basis, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
        matrix = basis * values @ basis.T
        found, vectors = whitening.leading_eigenpairs((matrix + matrix.T) / 2, 16)
        slack = 1e-13 * max(1, values[0])
        above = values[values > slack]
        assert len(above[:16]) == len(found) and np.allclose(found, above[:16], rtol=0, atol=slack)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-10)
        assert np.allclose(matrix @ vectors, vectors * found, atol=10 * slack)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)))]
    odd = [None, [], [1.0], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5]
    table = spark.createDataFrame(rows + rows[:40] * 5 + [(None, rows[0][1])] + [(900 + i, v) for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(table, components=4)
    levels = np.floor(np.array([v for _, v in rows]) * 64).astype(int) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(levels.T, bias=True))
    assert model.n == 300 and model.identity_error < 1e-9 and np.allclose(model.values, values[::-1][:4])
    white = (levels - levels.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    made = whitening.whiten(table, model).collect()
    assert len(made) == 4 * (300 + 200 + 1)
    exact = [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x, levels.sum(axis=0), strict=True)) for x in levels]
    for r in made:
        row = r.vec_id or 0
        assert r.deviation == exact[row] and abs(abs(r.whitened) - abs(white[row, r.component - 1])) < 1e-8


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    for rows in (table, table.limit(0)):
        assert whitening.whiten(rows, whitening.fit_whitening(rows)).count() == 0
