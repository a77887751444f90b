"""Mixing sources to target weights.

Each source's documents form one stream in hashed order, read again from its
start when the target is larger than the source.  The stream is cut into blocks
of a fixed number of words.  A splitting tree deals each source's exact number
of blocks to the output shards: every node halves the shards and draws what
the left half gets from a multivariate hypergeometric distribution.  Each shard
then takes its own blocks in permuted order and is shuffled by itself.

Offsets within a stream come from sums over hash ranges, so no task holds a
whole source.  The driver holds one row per source and shard.  Everything is
seeded, so reruns agree.

Null sources are a source of their own.  Rows of size 0 or null are never
drawn.  Repeated rows count as documents of their own.  An empty table gives an
empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^ \t\n\x0B\f\r]+"
ROWS_PER_RANGE = 4096
BROADCAST_SOURCES = 100_000  # rows of about 100 bytes


def word_count(text_col: str):
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: dict[str | None, int], weights: Sequence[float] = (1, 2, 3),
                 max_repeats: int = 3) -> dict[str | None, float]:
    """Words each source should give: all sizes shared by weight.

    Sources take the weights in turn, by code point, null last.  No target
    exceeds ``max_repeats`` times its source; the excess is shared again.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, total = float(sum(sizes.values())), sum(sizes.values())
    while total and len(targets) < len(names):
        shares = sum(weight[s] for s in names if s not in targets)
        now = {s: left * weight[s] / shares for s in names if s not in targets}
        full = {s: float(max_repeats * sizes[s]) for s in now if now[s] > max_repeats * sizes[s]}
        targets |= full or now
        left -= sum(full.values())
    return targets or dict.fromkeys(names, 0.0)


def split_blocks(quotas: Sequence[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); columns sum to ``quotas``."""
    quotas = np.asarray(quotas, dtype=np.int64)
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    count = int(quotas.sum()) * half // shards
    left = rng.multivariate_hypergeometric(quotas, count, method="marginals")
    return np.vstack([split_blocks(left, half, rng), split_blocks(quotas - left, shards - half, rng)])


def coprime_step(n: int) -> int:
    """A step near the golden section of ``n`` that visits all of 0..n-1."""
    step = max(1, int(n * 0.618))
    while math.gcd(step, n) != 1:
        step += 1
    return step


def stream_offsets(df: DataFrame, source_col: str, size_col: str, order: Sequence[str],
                   ranges: int, seed: int) -> DataFrame:
    """Add ``_offset``: the words before each row in its source's hashed order."""
    bits = max(0, math.ceil(math.log2(max(1, ranges))))
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in order])
    rows = df.withColumn("_key", key).withColumn(
        "_range", F.shiftrightunsigned("_key", 64 - bits) if bits else F.lit(0).cast("long"))
    within = Window.partitionBy(source_col, "_range").orderBy("_key", *order, size_col)
    rows = rows.withColumn("_within", F.sum(size_col).over(
        within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size_col))
    sums = (df.withColumn("_key", key)
              .withColumn("_range", F.shiftrightunsigned("_key", 64 - bits) if bits else F.lit(0).cast("long"))
              .groupBy(F.col(source_col).alias("_of"), F.col("_range").alias("_at"))
              .agg(F.sum(size_col).alias("_sum")))
    before = sums.withColumn("_before", F.sum("_sum").over(
        Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_sum"))
    return (rows.join(before, rows[source_col].eqNullSafe(before["_of"]) & (rows["_range"] == before["_at"]))
                .withColumn("_offset", F.col("_before") + F.col("_within"))
                .drop("_key", "_range", "_within", "_of", "_at", "_sum", "_before"))


def mix_sources(df: DataFrame, source_col: str = "source", size_col: str = "size",
                order: Sequence[str] = ("doc_id",), weights: Sequence[float] = (1, 2, 3),
                max_repeats: int = 3, block_words: int = 16_384, shards: int | None = None,
                seed: int = 20) -> DataFrame:
    """The mix: each input row once per copy drawn, or once with ``shard`` null if not drawn.

    Adds ``source_size`` and ``target`` (words), ``copy`` (from 0), ``shard`` and
    ``taken``, the words this copy gives.  ``taken`` equals the row's size but
    for the one document per source at which the target is reached.  ``order``
    names the columns that identify a row; they alone decide its place.
    ``shards`` defaults to the session's shuffle partitions.  Read the input
    from a table or a checkpoint: it is scanned three times.
    """
    spark = df.sparkSession
    df = df.withColumn(size_col, F.coalesce(F.col(size_col), F.lit(0)).cast("long"))
    totals = df.groupBy(source_col).agg(F.sum(size_col).alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    sizes = {r[source_col]: r["n"] for r in totals}
    targets = target_sizes(sizes, weights, max_repeats)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    words = {s: round(targets[s]) for s in names}
    quotas = [-(-words[s] // block_words) for s in names]
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = split_blocks(quotas, shards, np.random.default_rng(seed)) if names else np.zeros((1, 0), np.int64)
    ends = dealt.cumsum(axis=0)

    sources = spark.createDataFrame(
        [(s, i, sizes[s], targets[s], words[s], max(1, quotas[i]), coprime_step(max(1, quotas[i])))
         for i, s in enumerate(names)],
        "_name string, _source int, source_size long, target double, _words long, _blocks long, _step long")
    owners = spark.createDataFrame(
        [(i, shard, int(ends[shard, i] - dealt[shard, i]), int(ends[shard, i]) - 1)
         for shard in range(shards) for i in range(len(names)) if dealt[shard, i]],
        "_owner int, shard int, _first long, _last long"
    ).select("_owner", "shard", F.explode(F.sequence("_first", "_last")).alias("_place"))

    ranges = -(-sum(r["rows"] for r in totals) // ROWS_PER_RANGE)
    placed = stream_offsets(df, source_col, size_col, order, ranges, seed)
    size, start = F.col(size_col), F.col("_offset") + F.col("copy") * F.col("source_size")
    copies = F.when((size > 0) & (F.col("_offset") < F.col("_words")), F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_words") - F.col("_offset") - 1) / F.greatest("source_size", F.lit(1)))))
    if len(names) <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    drawn = (placed.join(sources, placed[source_col].eqNullSafe(sources["_name"]))
                   .select(*df.columns, "source_size", "target", "_source", "_words", "_blocks", "_step",
                           "_offset", F.explode_outer(copies).alias("copy"))
                   .withColumn("taken", F.when(F.col("copy").isNull(), 0)
                               .otherwise(F.least(size, F.col("_words") - start)).cast("long"))
                   .withColumn("_place", F.expr(f"floor((_offset + copy * source_size) / {block_words}) * _step % _blocks")))
    return (drawn.join(owners, (drawn["_source"] == owners["_owner"]) & (drawn["_place"] == owners["_place"]), "left")
                 .select(*df.columns, "source_size", "target", "copy", "shard", "taken"))


def shuffle_shards(mixed: DataFrame, order: Sequence[str] = ("doc_id",), shards: int | None = None,
                   seed: int = 20) -> DataFrame:
    """The drawn copies, one partition per shard, each in its own random order."""
    shards = shards or int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (mixed.where(F.col("shard").isNotNull())
                 .repartitionById(shards, "shard")
                 .sortWithinPartitions(F.xxhash64(F.lit(seed + 1), "copy", *order)))
