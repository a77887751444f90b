"""Care of the order-line store: merging small files, and erasing customers on request."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.values import NA
from orderflow.plans.store import DIGEST
from orderflow.sinks import store as sink

TARGET_FILE_BYTES = 128 << 20
DIGEST_COLUMNS = ("cpf", "celular", "email_ordem")


def files_by_day(spark: SparkSession, store_path: str, target_bytes: int) -> DataFrame:
    """Files of each stored day: their number, how many are under half the target, and their bytes."""
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(store_path)
                   .select("order_date", "length"))  # the content is not read
    return listed.groupBy(F.col("order_date").cast("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("length") < target_bytes / 2).alias("small"),
        F.sum("length").alias("bytes"))


def compact_store(spark: SparkSession, store_path: str, target_bytes: int = TARGET_FILE_BYTES) -> list[dt.date]:
    """Rewrite the days with two or more files under half the target size into fewer files.

    Rows keep every value, and an order's lines share a file.  Returns the rewritten
    days; running it again rewrites none.
    """
    wanted = F.least(F.greatest(F.expr(f"bytes div {target_bytes}"), F.lit(1)), F.col("files") - 1)
    crowded = files_by_day(spark, store_path, target_bytes).where("small >= 2").select("order_date", wanted.alias("files"))
    files = {r.order_date: r.files for r in crowded.collect()}
    if not files:
        return []
    first, total = {}, 0
    for day, count in sorted(files.items()):
        first[day], total = total, total + count
    places = spark.createDataFrame([(day, first[day], count) for day, count in files.items()],
                                   "order_date date, _first int, _files int")

    def into_files(rows: DataFrame) -> DataFrame:
        place = F.col("_first") + F.pmod(F.xxhash64("numero_pedido", "shop_code"), F.col("_files")).cast("int")
        return (rows.join(F.broadcast(places), "order_date").withColumn("_place", place)
                    .repartitionById(total, "_place").select(rows.columns))

    rows = sink.read_store(spark, store_path).where(F.col("order_date").isin(list(files)))
    sink.replace_days(spark, rows, store_path, files, into_files)
    return sorted(files)


def erase_customers(spark: SparkSession, store_path: str, customers: DataFrame) -> list[dt.date]:
    """Replace the digests of ``customers`` (a column ``cpf``) by ``na`` wherever they are stored.

    A customer's digests are all those in the rows with that tax id.  They go from every
    row, also from rows with another tax id or none, but lead to no further digests.
    Only days that hold such a digest are rewritten; returns these days.
    """
    store = sink.read_store(spark, store_path)
    asked = customers.select("cpf").where(F.col("cpf").rlike(DIGEST)).distinct()
    erased = (store.join(asked, "cpf", "left_semi").select(F.explode(F.array(*DIGEST_COLUMNS)).alias("digest"))
                   .where(F.col("digest").rlike(DIGEST)).distinct())
    held = store.select("order_date", F.explode(F.array(*DIGEST_COLUMNS)).alias("digest")).join(erased, "digest", "left_semi")
    days = [r.order_date for r in held.select("order_date").distinct().collect()]
    rows = store.where(F.col("order_date").isin(days))
    for column in DIGEST_COLUMNS:
        match = erased.select(F.col("digest").alias(f"_{column}"))
        rows = (rows.join(match, F.col(column) == F.col(f"_{column}"), "left")
                    .withColumn(column, F.when(F.col(f"_{column}").isNull(), F.col(column)).otherwise(F.lit(NA))))
    sink.replace_days(spark, rows, store_path, days)
    return sorted(days)
