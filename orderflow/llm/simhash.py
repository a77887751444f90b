"""Near-duplicate documents by SimHash.

Every text gets a 64-bit fingerprint: each bit is the majority of that bit over
the hashes of all word shingles.  Texts whose fingerprints differ in few bits are
linked, and linked texts form groups.

The pairs are found exactly.  The 64 bits are cut into one block more than
``max_bits``, so two close fingerprints agree in a whole block: each distinct
fingerprint visits one bucket per block, however many there are.  Within a bucket a
vantage-point tree parts the fingerprints by their Hamming distance to one of them.  By
the triangle inequality two close ones lie on different sides only if both are near the
radius; those also visit the other side.  A bucket passes on only as many links as
connect its groups, so a large group of near copies costs one link per member and not
one per pair.

Null and empty texts have the fingerprint 0 and are linked like any other.  Rows
with a null key are grouped like others but don't name a group unless it has no
other key.  Repeated rows stay.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.arrow_text import add_text_columns
from orderflow.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SHARD_ROWS = 32_768
SCAN_ROWS = 256
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit integer."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
                if len(words) > shingle_words else [b" ".join(words)])
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start:start + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_simhash(df: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                keep_text: bool = False) -> DataFrame:
    """Add ``fingerprint`` (long) of each whole text."""
    return add_text_columns(df, text_col, [T.StructField("fingerprint", T.LongType())],
                            lambda: lambda texts: [[simhash(t, shingle_words) for t in texts]], keep_text)


def distances(prints: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ vantage).astype(np.int16)


def part(near: np.ndarray, radius: int, guests: np.ndarray, max_bits: int) -> tuple[np.ndarray, ...]:
    """Who goes where at a node, given distances of residents and guests to its vantage point.

    Residents live on one side.  Those inside also visit the outside if a
    partner could be there; guests visit every side where one could be.
    Returns masks: residents inside, residents visiting, guests inside, guests outside.
    """
    inside = near <= radius
    return inside, inside & (near > radius - max_bits), guests <= radius + max_bits, guests > radius - max_bits


def buckets_of(fingerprint: str, max_bits: int) -> Column:
    """One bucket for each of ``max_bits + 1`` blocks of bits, known by the block and its bits."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, low).bitwiseAND(
        F.lit((1 << high - low) - 1)).alias("bits")) for i, (low, high) in enumerate(zip(cuts, cuts[1:]))])


class Groups:
    """Joins indices into groups; ``root`` leads to a group's first member."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, of: np.ndarray) -> np.ndarray:
        found = self.parent[of]
        while (above := self.parent[found]).tobytes() != found.tobytes():
            found = above
        self.parent[of] = found
        return found

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = self.roots(a), self.roots(b)
        new = a != b
        size = len(self.parent)
        for pair in np.unique(np.minimum(a, b)[new] * size + np.maximum(a, b)[new]).tolist():
            first, second = self.roots(np.array(divmod(pair, size)))
            self.parent[max(first, second)] = min(first, second)


def link_close(prints: np.ndarray, residents: np.ndarray, guests: np.ndarray, max_bits: int, groups: Groups) -> None:
    """Join all residents and guests (indices of ``prints``) that are close to a resident."""
    if not len(residents) or len(residents) + len(guests) < 2:
        return
    if len(residents) > SCAN_ROWS:
        vantage = prints[residents[len(residents) // 2]]
        near, beyond = distances(prints[residents], vantage), distances(prints[guests], vantage)
        radius = int(np.median(near))
        inside, visiting, in_low, in_high = part(near, radius, beyond, max_bits)
        if not inside.all():
            link_close(prints, residents[inside], guests[in_low], max_bits, groups)
            link_close(prints, residents[~inside], np.concatenate([guests[in_high], residents[visiting]]),
                       max_bits, groups)
            return
    asking = np.concatenate([residents, guests])
    step = max(1, (1 << 20) // len(residents))
    for start in range(0, len(asking), step):
        some = asking[start:start + step]
        a, b = np.nonzero(np.bitwise_count(prints[some][:, None] ^ prints[residents][None, :]) <= max_bits)
        a, b = some[a], residents[b]
        other = a != b
        if other.any():
            groups.link(a[other], b[other])


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_bits`` (1 to 63)."""
    shards = math.ceil((max_bits + 1) * max(1, prints.count()) / shard_rows)
    placed = (prints.select("fingerprint", F.explode(buckets_of("fingerprint", max_bits)).alias("bucket"))
                    .select("fingerprint", F.xxhash64("bucket").alias("bucket")))

    def link(table: pa.Table) -> pa.Table:
        bucket, values = (table.column(c).to_numpy() for c in ("bucket", "fingerprint"))
        order = np.argsort(bucket, kind="stable")
        values, bucket = values[order], bucket[order]
        prints, groups = values.view(np.uint64), Groups(len(values))
        edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]).tolist()
        for start, end in zip(edges, edges[1:]):
            if end - start > 1:
                link_close(prints, np.arange(start, end), np.arange(0), max_bits, groups)
        every = np.arange(len(values))
        roots = groups.roots(every)
        joined = roots != every
        return pa.table({"a": values[joined], "b": values[roots[joined]]})

    return (placed.groupBy(F.pmod("bucket", F.lit(shards)).alias("shard")).applyInArrow(link, "a long, b long"))


def group_near_duplicates(df: DataFrame, key_col: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id``, the smallest key of each row's group, to rows with a ``fingerprint``.

    Read ``df`` from a table or a checkpoint: it is scanned twice.
    """
    prints = df.groupBy("fingerprint").agg(F.min(key_col).alias("_first")).checkpoint()
    roots = connected_components(close_links(prints, max_bits))
    placed = (prints.join(roots, prints["fingerprint"] == roots["node"], "left")
                    .select("fingerprint", "_first", F.coalesce("root", "fingerprint").alias("_root")))
    names = placed.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = placed.join(names, "_root").select(F.col("fingerprint").alias("_print"), "component_id")
    return (df.drop("component_id").join(named, F.col("fingerprint") == F.col("_print")).drop("_print"))
