"""Removal of lines that recur in many documents.

Lines are known by a 64-bit hash of their key: the line without the blanks around it
and with A-Z in lower case.  How many documents hold each key is kept in levelled
runs, tables that are bucketed and sorted by hash.  A new batch of documents counts
its keys, drops those that the runs show to be frequent already (a merge anti-join,
bucket by bucket), and adds the rest as a run of its own.  As soon as a level holds
four runs they are merged into one of the next level, so a key is rewritten a
logarithmic number of times and a batch meets few runs.

Everything is built-in expressions.  A frequent line counts once a document, is summed
up before any shuffle, and then is a single row, so no task gathers its copies.  With
10**12 different keys, some 10**8 of them frequent, the hash mistakes about five lines.

A null or empty text is one empty line.  Repeated rows count as documents of their own.
A null id is an id like any other.  An empty table gives no rows.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import fresh_dir
from orderflow.sinks.files import remove_own_folder

BLANKS = " \t\n\x0b\f\r"
RUNS_PER_LEVEL = 4
BATCHES = 4


def lines_of(text: str | Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def key_hashes(lines: Column, min_chars: int) -> Column:
    """The hash of each line's key; null for keys of under ``min_chars`` code points."""
    def key_hash(line: Column) -> Column:
        key = F.btrim(line, F.lit(BLANKS))
        return F.when(F.length(key) >= min_chars,
                      F.xxhash64(F.translate(key, string.ascii_uppercase, string.ascii_lowercase)))
    return F.transform(lines, key_hash)


class LineRuns:
    """Document counts by line hash, in runs of several levels.

    The runs are tables of the session's catalog whose files lie in the shared folder;
    ``close`` deletes both.
    """

    def __init__(self, spark: SparkSession, min_docs: int):
        self.spark, self.min_docs = spark, min_docs
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = fresh_dir(spark, "line-runs")
        self.levels: list[list[str]] = []

    def __enter__(self) -> LineRuns:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def add(self, counts: DataFrame) -> None:
        """Add a batch of documents, given as ``line`` (hash) and ``docs`` (documents that hold it)."""
        counts = counts.groupBy("line").agg(F.sum("docs").alias("docs"))
        for run in self._runs():
            frequent = self.spark.table(run).where(F.col("docs") >= self.min_docs)
            counts = counts.join(frequent.hint("merge"), "line", "left_anti")
        self._write(counts, 0)

    def frequent_lines(self) -> DataFrame:
        """``line`` of every key found in at least ``min_docs`` documents."""
        return self._merged(self._runs()).where(F.col("docs") >= self.min_docs).select("line")

    def close(self) -> None:
        for run in self._runs():
            self.spark.sql(f"DROP TABLE IF EXISTS {run}")
        self.levels = []
        remove_own_folder(self.spark, self.folder)

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[str]) -> DataFrame:
        rows = self.spark.createDataFrame([], "line long, docs long")
        for run in runs:
            rows = rows.unionByName(self.spark.table(run))
        return rows.groupBy("line").agg(F.sum("docs").alias("docs"))

    def _write(self, counts: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (counts.write.bucketBy(self.buckets, "line").sortBy("line").option("path", f"{self.folder}/{name}")
               .saveAsTable(name))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._merged(merged), level + 1)
            for run in merged:
                self.spark.sql(f"DROP TABLE {run}")
                remove_own_folder(self.spark, f"{self.folder}/{run}")


def count_lines(docs: DataFrame, text_col: str = "text", batches: int = 1, min_chars: int = 1) -> DataFrame:
    """``line`` and ``docs`` of every key, for each of ``batches`` parts of the documents (``batch``)."""
    part = F.pmod(F.xxhash64(text_col), F.lit(batches)).alias("batch")
    lines = F.explode(F.array_distinct(key_hashes(lines_of(text_col), min_chars))).alias("line")
    return docs.select(part, lines).where("line IS NOT NULL").groupBy("batch", "line").agg(F.count(F.lit(1)).alias("docs"))


def without_lines(docs: DataFrame, frequent: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_chars: int = 1) -> DataFrame:
    """Documents without the lines in ``frequent``; adds ``n_lines`` (before) and ``n_dropped``."""
    keyed = docs.withColumn("_key", F.struct(F.col(id_col), F.xxhash64(text_col)))
    placed = keyed.select("_key", F.posexplode(key_hashes(lines_of(text_col), min_chars)).alias("place", "line"))
    dropped = (placed.where("line IS NOT NULL").join(frequent, "line", "left_semi")
                     .groupBy("_key").agg(F.collect_set("place").alias("_dropped")))
    lines = lines_of(text_col)
    n_lines = F.size(lines)
    # Even marks stay and odd ones go; sorted, they stand in the order of the lines.
    stay = F.array_except(F.sequence(F.lit(0), n_lines - 1), "_dropped")
    marks = F.array_sort(F.concat(F.transform(stay, lambda p: 2 * p), F.transform("_dropped", lambda p: 2 * p + 1)))
    left = F.array_join(F.zip_with(lines, marks, lambda line, mark: F.when(mark % 2 == 0, line)), "\n")
    return (keyed.join(dropped, "_key", "left")
                 .withColumns({"n_lines": n_lines.cast("long"),
                               "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
                               text_col: F.when(F.col("_dropped").isNull(), F.coalesce(text_col, F.lit(""))).otherwise(left)})
                 .drop("_key", "_dropped"))


def drop_frequent_lines(docs: DataFrame, min_docs: int, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 1, batches: int = BATCHES) -> DataFrame:
    """Remove every line whose key at least ``min_docs`` of the documents hold."""
    spark = docs.sparkSession
    counted = count_lines(docs, text_col, batches, min_chars).checkpoint()
    with LineRuns(spark, min_docs) as runs:
        for batch in range(batches):
            runs.add(counted.where(F.col("batch") == batch).select("line", "docs"))
        frequent = runs.frequent_lines().checkpoint()
    return without_lines(docs, frequent, id_col, text_col, min_chars)
