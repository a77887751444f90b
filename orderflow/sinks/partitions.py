"""Replacing whole partitions of a Parquet folder without losing rows if the run stops.

The new rows are first staged in full.  A note in the folder's ``_swaps`` then says which
partitions they replace, and only after that Spark overwrites those partitions.  If a run
stops in between, :func:`read_partitioned` takes the partitions of an open note from the
staged rows, and the next run that replaces or appends anything completes the swap.  Staged
rows of a stopped run stay in the shared folder.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.session import fresh_dir
from orderflow.sinks.files import path_exists, read_notes, remove_own_folder, write_note

Layout = Callable[[DataFrame], DataFrame]


def _in(column: str, values: Iterable) -> F.Column:
    return F.coalesce(F.col(column).cast("string").isin([str(v) for v in values]), F.lit(False))


def _open_swaps(spark: SparkSession, folder: str) -> dict[str, dict]:
    notes = read_notes(spark, f"{folder}/_swaps")
    return {name: json.loads(text) for name, text in sorted(notes.items())
            if not name.endswith(".done") and f"{name}.done" not in notes}


def read_partitioned(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of a folder; empty before the first write."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(folder).select(schema.names)
    for swap in _open_swaps(spark, folder).values():
        staged = spark.read.schema(schema).parquet(swap["staging"])
        rows = rows.where(~_in(swap["column"], swap["values"])).unionByName(staged)
    return rows


def complete_swaps(spark: SparkSession, folder: str, schema: T.StructType, layout: Layout) -> None:
    """Finish what a stopped run left half-way."""
    for name, swap in _open_swaps(spark, folder).items():
        staged = spark.read.schema(schema).parquet(swap["staging"])
        _overwrite(spark, staged, folder, swap["column"], swap["values"], layout)
        write_note(spark, f"{folder}/_swaps/{name}.done", "")


def replace_partitions(spark: SparkSession, rows: DataFrame, folder: str, column: str, values: Iterable,
                       layout: Layout) -> int:
    """Make the rows of the partitions ``values`` exactly those of ``rows``; returns their number.

    ``rows`` may be read from the folder itself.  ``layout`` deals rows to files.
    """
    values, staging, written = sorted({str(v) for v in values}), fresh_dir(spark, "staged"), Observation("staged")
    if not values:
        return 0
    try:
        rows.where(_in(column, values)).observe(written, F.count(F.lit(1)).alias("n")).write.parquet(staging)
        complete_swaps(spark, folder, rows.schema, layout)
    except Exception:
        remove_own_folder(spark, staging)
        raise
    note = f"{folder}/_swaps/{uuid.uuid4().hex}"
    write_note(spark, note, json.dumps({"staging": staging, "column": column, "values": values}))
    _overwrite(spark, spark.read.schema(rows.schema).parquet(staging), folder, column, values, layout)
    remove_own_folder(spark, note)
    remove_own_folder(spark, staging)
    return int(written.get.get("n", 0) or 0)


def _overwrite(spark: SparkSession, staged: DataFrame, folder: str, column: str, values: list[str], layout: Layout) -> None:
    filled = {r[0] for r in staged.select(F.col(column).cast("string")).distinct().collect()}
    if filled:
        (layout(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                       .partitionBy(column).parquet(folder))
    emptied = [v for v in values if v not in filled]
    if emptied:
        _empty(spark, staged.schema, folder, column, emptied)


def _empty(spark: SparkSession, schema: T.StructType, folder: str, column: str, values: list[str]) -> None:
    """Overwrite partitions with no rows, which only a table's insert does."""
    table = f"orderflow_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    others = ", ".join(f"`{f.name}`" for f in schema.fields if f.name != column)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({column}) LOCATION '{folder}'")
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        spark.createDataFrame([], schema).createOrReplaceTempView(f"{table}_none")
        for value in values:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = '{value}') SELECT {others} FROM {table}_none")
    finally:
        spark.catalog.dropTempView(f"{table}_none")
        spark.sql(f"DROP TABLE IF EXISTS {table}")
