"""The order-line store: a Parquet table partitioned by ``order_date``.

Appends add files to the day partitions.  Replacing days rewrites only these days,
and a run that stops half-way loses no row (see :mod:`orderflow.sinks.partitions`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderflow.plans.fact import STORE_COLUMNS, store_schema
from orderflow.sinks.partitions import Layout, complete_swaps, read_partitioned, replace_partitions


def conform(rows: DataFrame) -> DataFrame:
    """Cast to the stored column types and order; absent columns become null."""
    out = []
    for field in store_schema().fields:
        if field.name in rows.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*out)


def by_day(rows: DataFrame) -> DataFrame:
    """Cluster rows by business day and order for writing.

    All lines of an order go to one file, so a write that fails half-way leaves
    whole orders, which the next load completes by key.  A day may use every
    shuffle partition; adaptive execution merges those of small days.
    """
    return rows.repartition("order_date", "numero_pedido", "shop_code")


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored order-line table with its declared types (empty before the first load)."""
    return read_partitioned(spark, store_path, store_schema())


def append(rows: DataFrame, store_path: str) -> int:
    """Append rows partitioned by ``order_date``; returns the number written."""
    complete_swaps(rows.sparkSession, store_path, store_schema(), by_day)
    seen = Observation("appended")
    by_day(conform(rows)).observe(seen, F.count(F.lit(1)).alias("n")) \
        .write.mode("append").partitionBy("order_date").parquet(store_path)
    return int(seen.get.get("n", 0) or 0)


def replace_days(spark: SparkSession, rows: DataFrame, store_path: str,
                 days: Iterable[dt.date], layout: Layout = by_day) -> int:
    """Make the stored rows of ``days`` exactly ``rows`` (whose dates must lie in ``days``).

    Returns the number of rows written.  Other days are not touched.
    """
    return replace_partitions(spark, conform(rows), store_path, "order_date", days, layout)


def delete_days(spark: SparkSession, store_path: str, first: dt.date, last: dt.date) -> None:
    """Remove the stored rows of business days ``first`` .. ``last`` (inclusive):
    those days are overwritten with no rows; other days are not touched."""
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    replace_days(spark, read_store(spark, store_path).limit(0), store_path, days)


def seed(rows: DataFrame, store_path: str) -> None:
    """Write a new store at ``store_path`` from rows in the stored layout."""
    (by_day(conform(rows)).write.mode("errorifexists").partitionBy("order_date").parquet(store_path))
