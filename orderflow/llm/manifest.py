"""Merkle manifest of a dataset: one digest for all records, and a proof for each.

The records of a group (a source) are the leaves of a tree in which every 16
consecutive nodes give one parent; the roots of all groups are the leaves of a last tree.
Both are worked off by time-forward processing.  Nodes are labelled in the order in
which their children are complete.  A priority queue ordered by label delivers each
digest to its parent, and a reversed sweep delivers to each leaf the rest of its proof,
which its parent has passed on.  Between tasks the queue is Spark's sorted, spilling
shuffle: a task sweeps blocks of 4,096 leaves, whose digests are the leaves of the next
round, so a group of any size is spread over many tasks and the rounds grow with the
logarithm of the records.

Repeated rows are leaves of their own, in the order of their digests; null ids come
first.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

FAN_OUT = 16
BLOCK_LEVELS = 3  # a task sweeps blocks of 16 ** 3 leaves
NODE = T.StructType([*[T.StructField(n, T.LongType()) for n in ("tree", "place", "nodes")],
                     T.StructField("digest", T.StringType())])
PATH = T.StructField("path", T.ArrayType(T.StructType([T.StructField("before", T.StringType()),
                                                       T.StructField("after", T.StringType())])))
MESSAGE = T.StructType([T.StructField("tree", T.LongType()), T.StructField("block", T.LongType()), PATH])
ROWS_PER_BATCH = 4096


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a record's values, each with its length in bytes, or ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def digest(parts: str) -> str:
    return hashlib.sha256(parts.encode()).hexdigest()


def levels_above(nodes: int) -> int:
    """Levels of parents until one node is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


def sweep_up(leaves: Sequence[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """The children's digests of every node, keyed by (last leaf, level), the order of the sweep."""
    queue, children = [], {}

    def send(level: int, place: int, made: str) -> None:
        if level < levels:
            parent = place // FAN_OUT
            last = min((parent + 1) * FAN_OUT ** (level + 1), len(leaves)) - 1
            heapq.heappush(queue, (last, level + 1, place, made))

    for place, leaf in enumerate(leaves):
        send(0, place, leaf)
        while queue and queue[0][0] == place:
            label = queue[0][:2]
            received = []
            while queue and queue[0][:2] == label:
                *_, child, made = heapq.heappop(queue)
                received.append(made)
            children[label] = received
            send(label[1], child // FAN_OUT, digest("".join(received)))
    return children


def sweep_down(leaves: int, children: dict[tuple[int, int], list[str]], levels: int,
               path: tuple) -> Iterator[tuple[int, tuple]]:
    """Each leaf's place and proof, last leaf first: what stands before and after it on every level.

    A proof is a chain ``((before, after), rest)``, so siblings share what their parent was sent.
    """
    queue = [(1 - leaves, -levels, 0, path)]
    while queue:
        last, level, place, rest = heapq.heappop(queue)
        if not level:
            yield place, rest
            continue
        run, below = children[-last, -level], -level - 1
        for i in range(len(run)):
            child = place * FAN_OUT + i
            end = min((child + 1) * FAN_OUT ** below, leaves) - 1
            heapq.heappush(queue, (-end, -below, child, (("".join(run[:i]), "".join(run[i + 1:])), rest)))


def steps(path: tuple | None) -> Iterator[tuple[str, str]]:
    while path:
        step, path = path
        yield step


def fold(leaf: str, path: tuple | None) -> str:
    """The root that a leaf and its proof lead to."""
    for before, after in steps(path):
        leaf = digest(before + leaf + after)
    return leaf


def sweep_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[dict]]]:
    """The rows of each block: its message from above, if any, and its nodes."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, lambda r: (r["tree"], r["block"])):
        block = list(group)
        yield (block[0], block[1:]) if block[0]["place"] is None else ({}, block)


def in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(held, schema)


def block_of_place(block_levels: int) -> Column:
    return F.expr(f"place div {FAN_OUT ** block_levels}").alias("block")


def by_block(rows: DataFrame) -> DataFrame:
    """Rows dealt to tasks by block and sorted by place: the queue between two rounds."""
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", F.asc_nulls_first("place"))


def block_digests(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The nodes of the next round: one for each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[dict]:
            for _, rows in sweep_blocks(batches):
                size, leaves = rows[0]["nodes"], [r["digest"] for r in rows]
                levels = min(levels_above(size), block_levels)
                top = digest("".join(sweep_up(leaves, levels)[len(leaves) - 1, levels])) if levels else leaves[0]
                yield {"tree": rows[0]["tree"], "place": rows[0]["block"], "nodes": -(-size // FAN_OUT ** block_levels), "digest": top}
        yield from in_batches(made(), to_arrow_schema(NODE))

    inside = nodes.select("tree", block_of_place(block_levels), "place", "nodes", "digest")
    return by_block(inside).mapInArrow(run, NODE)


def message_to_block(node: dict, proof: tuple | None) -> dict:
    return {"tree": node["tree"], "block": node["place"],
            "path": [{"before": before, "after": after} for before, after in steps(proof)]}


def delivered(nodes: DataFrame, messages: DataFrame, block_levels: int, schema: T.StructType = MESSAGE,
              result: Callable[[dict, tuple | None], dict] = message_to_block) -> DataFrame:
    """``result`` of every node and its proof, from the ``messages`` (``tree``, ``block``, ``path``) to their blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[dict]:
            for message, rows in sweep_blocks(batches):
                path = None
                for step in reversed(message["path"]):
                    path = (step["before"], step["after"]), path
                leaves, levels = [r["digest"] for r in rows], min(levels_above(rows[0]["nodes"]), block_levels)
                for place, proof in sweep_down(len(leaves), sweep_up(leaves, levels), levels, path):
                    yield result(rows[place], proof)
        yield from in_batches(made(), to_arrow_schema(schema))

    queued = nodes.withColumn("block", block_of_place(block_levels)).unionByName(messages, allowMissingColumns=True)
    return by_block(queued).mapInArrow(run, schema)


def rounds_up(nodes: DataFrame, largest: int, block_levels: int) -> list[DataFrame]:
    """The nodes of every round, the last of which has one node a tree."""
    rounds = [nodes]
    while largest > 1:
        rounds.append(block_digests(rounds[-1], block_levels).checkpoint())
        largest = -(-largest // FAN_OUT ** block_levels)
    return rounds


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``place``, a row's number within its tree from zero, and ``nodes``, the rows of the tree.

    Rows are range-partitioned and saved in that order, so a tree may span any number of tasks.
    """
    saved = (rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                 .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    span = F.struct(F.col(tree), F.shiftrightunsigned("_at", 33).alias("part"))
    held = saved.groupBy(span.alias("_span")).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    whole = Window.partitionBy(f"_span.{tree}")
    earlier = whole.orderBy("_span.part").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("_span", "_first", F.sum("_n").over(whole).alias("nodes"),
                         F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (saved.withColumn("_span", span).join(starts, "_span")
                 .withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
                 .drop("_span", "_at", "_first", "_before"))


def prove_records(records: DataFrame, leaf: Column, presented: Column | None = None, id_col: str = "doc_id",
                  group_col: str = "source", keep_proofs: bool = False,
                  block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``records``, and where each record's proof leads.

    ``leaf`` is a record's digest and ``presented`` that of the copy to be checked, by
    default the same.  Per record: its id, ``leaf``, ``subroot`` (of its group), ``root``,
    ``proof_sha256`` (of all siblings on the way to the root), ``folded_root`` (what the
    presented digest and the proof lead to) and ``verified``.  ``keep_proofs`` adds the
    ``proof`` itself, one pair of texts a level.
    """
    digests = records.select(F.col(id_col).alias("id"), F.struct(F.col(group_col).alias("name")).alias("group"),
                             leaf.alias("digest"), (leaf if presented is None else presented).alias("presented"))
    leaves = numbered(digests.checkpoint(), "group", ["id", "digest"])
    sizes = leaves.groupBy("group").agg(F.max("nodes").alias("size"))
    groups = numbered(sizes.withColumn("all", F.lit(0)), "all", ["group"]).checkpoint()
    count, largest = groups.agg(F.count(F.lit(1)), F.max("size")).first()
    leaves = leaves.join(groups.select("group", F.col("place").alias("tree")), "group").drop("group").checkpoint()

    rounds = rounds_up(leaves, largest or 0, block_levels)
    subroots = rounds[-1].select("tree", F.col("digest").alias("subroot"))
    top = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                          F.lit(count).cast("long").alias("nodes"), F.col("subroot").alias("digest"))
    tops = rounds_up(top, count, block_levels)
    root = tops[-1].first()
    spark = records.sparkSession
    messages = spark.createDataFrame([(0, 0, [])] if root else [], MESSAGE)
    for nodes in reversed(tops[:-1] or tops):
        messages = delivered(nodes.select("tree", "place", "nodes", "digest"), messages, block_levels)
    messages = messages.select(F.col("block").alias("tree"), F.lit(0).cast("long").alias("block"), "path")
    for nodes in reversed(rounds[1:-1]):
        messages = delivered(nodes, messages, block_levels)

    def checked(node: dict, proof: tuple | None) -> dict:
        made = {"id": node["id"], "tree": node["tree"], "leaf": node["digest"],
                "proof_sha256": digest("".join(before + after for before, after in steps(proof))),
                "folded_root": fold(node["presented"], proof)}
        return made | (message_to_block(node, proof) if keep_proofs else {})

    schema = T.StructType([T.StructField("id", digests.schema["id"].dataType), T.StructField("tree", T.LongType())]
                          + [T.StructField(n, T.StringType()) for n in ("leaf", "proof_sha256", "folded_root")]
                          + [PATH] * keep_proofs)
    proved = delivered(leaves, messages, block_levels, schema, checked).join(subroots, "tree")
    root_digest = F.lit(root.digest if root else None).cast("string")
    return proved.select(F.col("id").alias(id_col), "leaf", "subroot", root_digest.alias("root"), "proof_sha256",
                         "folded_root", (F.col("folded_root") == root_digest).alias("verified"),
                         *[F.col("path").alias("proof")] * keep_proofs)
