"""The paged order listing: windows, counts, pages and key lookups.

The source serves orders created in a time window in pages of 1,000.  Over
landed listings the same reads are plain filters and a rank, so they are
pushed to the Parquet scan (``creationtime`` bounds) and never pass through
the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.plans import orders as O

PAGE_SIZE = 1000


def in_window(col: str, start: dt.datetime, end: dt.datetime):
    """Half-open window ``start <= col < end``; null never matches."""
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def filter_creation_window(headers: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Listing rows created in ``[start, end)``, repeats kept."""
    return headers.where(in_window("creationtime", start, end)).select(
        "code", "shop_code", "pk", "creationtime", "page", "listed_at")


def orders_in_window(headers: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Orders whose latest listing was created in ``[start, end)``.

    The window finds the candidates at the scan; all their listings are then
    read, so an order relisted outside the window drops out.
    """
    narrow = headers.select("code", "shop_code", "creationtime", *O.LISTING_ORDER)
    keys = narrow.where(in_window("creationtime", start, end)).select("code", "shop_code").distinct()
    a, b = narrow.alias("a"), keys.alias("b")
    match = (F.col("a.code") == F.col("b.code")) & F.col("a.shop_code").eqNullSafe(F.col("b.shop_code"))
    latest = O.listed_orders(a.join(b, match, "left_semi"), ["creationtime"])
    return latest.where(in_window("creationtime", start, end))


def paged_scan(headers: DataFrame, start: dt.datetime, end: dt.datetime,
               page_size: int = PAGE_SIZE) -> DataFrame:
    """Each order of the window once, numbered into pages of ``page_size``.

    Orders are ranked by creation time, code and shop (nulls first).  The
    global rank is a range-partitioned sort, not a single-partition window.
    """
    orders = orders_in_window(headers, start, end)
    ordered = orders.select("code", "shop_code", "creationtime") \
        .orderBy(F.col("creationtime"), F.col("code"), F.col("shop_code").asc_nulls_first())
    ranked = _global_rank(ordered)
    return ranked.select("code", "shop_code", "creationtime",
                         (F.floor(F.col("_rank") / page_size) + 1).cast("int").alias("page"))


def _global_rank(ordered: DataFrame) -> DataFrame:
    """0-based position of each row of a sorted DataFrame, as ``_rank``.

    ``monotonically_increasing_id`` holds the partition index in its upper bits
    and the row's position inside the (range-partitioned, sorted) partition in
    its lower 33 bits; each partition's offset is the number of rows in the
    partitions before it, from a tiny aggregate with one row per partition.
    No task ever sees more than its own partition.
    """
    with_id = ordered.withColumn("_id", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_id"), 33)
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    located = with_id.select("*", part.alias("_part"), local.alias("_local"))
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (located.join(F.broadcast(offsets), "_part")
            .withColumn("_rank", F.col("_local") + F.col("_offset")))


def source_count(headers: DataFrame, start: dt.datetime, end: dt.datetime,
                 page_size: int = PAGE_SIZE) -> DataFrame:
    """Distinct orders created in ``[start, end)`` and the pages of 1,000 needed to read them."""
    counted = orders_in_window(headers, start, end).agg(F.count(F.lit(1)).alias("orders"))
    return counted.select(F.col("orders").cast("bigint"),
                          F.ceil(F.col("orders") / page_size).cast("bigint").alias("pages"))


def key_lookup(headers: DataFrame, keys: DataFrame) -> DataFrame:
    """Cleaned header rows of the orders named by ``keys`` (``code``, ``shop_code``;
    null shop matched null-safely, repeated keys once)."""
    wanted = keys.select("code", "shop_code").distinct()
    a, b = headers.alias("a"), wanted.alias("b")
    match = (F.col("a.code") == F.col("b.code")) & F.col("a.shop_code").eqNullSafe(F.col("b.shop_code"))
    return O.order_header(O.listed_orders(a.join(b, match, "left_semi")))
