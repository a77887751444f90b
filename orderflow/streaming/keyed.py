"""Tables with one row per key that micro-batches keep current.

A row lies in the partition that its key decides.  A micro-batch reads the partitions its
keys fall into, merges its rows and replaces these partitions, in a way that loses nothing
if the stream stops half-way (see :mod:`orderflow.sinks.partitions`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sinks.partitions import read_partitioned, replace_partitions


def bucket_of(key: str, buckets: int) -> Column:
    """The partition of a key that has no natural one."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def upsert(rows: DataFrame, folder: str, partition: Column, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the touched partitions by ``merge(their rows, new rows)``.

    ``merge`` must give the same result when a replayed micro-batch is merged again.
    """
    spark = rows.sparkSession
    placed = rows.withColumn("part", partition).persist()
    try:
        parts = [r.part for r in placed.select("part").distinct().collect()]
        current = read_partitioned(spark, folder, placed.schema).where(F.col("part").isin(parts))
        replace_partitions(spark, merge(current, placed).select(placed.columns), folder, "part", parts,
                           lambda df: df.repartition("part"))
    finally:
        placed.unpersist()


def read_keyed(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table's rows; ``schema`` (columns as DDL) is that of the rows given to :func:`upsert`."""
    columns = spark.createDataFrame([], schema)
    found = spark.createDataFrame([], f"{schema}, part string").schema
    return read_partitioned(spark, folder, found).select(columns.columns)
