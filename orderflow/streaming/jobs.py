"""Streaming jobs: new orders into the store, hourly order counts, latest payment."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.calendar import business_day
from orderflow.plans import fact as X
from orderflow.plans import orders as O
from orderflow.plans import store as S
from orderflow.plans.loads import Landed
from orderflow.sinks import store as sink
from orderflow.streaming import keyed


BYTES_PER_BATCH = 64 << 30  # a backlog is worked off in batches of about this size of landed files


def _source(spark: SparkSession, folder: str, schema, bytes_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)


def _started(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
             available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def new_orders_batch(spark: SparkSession, listings: DataFrame, landed: Landed, store_path: str,
                     salt: str, run_ts: dt.datetime) -> int:
    """Append the order lines of the listed orders not stored for their business day."""
    orders = O.listed_orders(listings).withColumn("_day", business_day("creationtime"))
    # Only the store partitions of the days this batch touches are read (a
    # batch spans a few days; late listings reach back at most ~40).
    days = [r[0] for r in orders.select("_day").where(F.col("_day").isNotNull()).distinct().collect()]
    if not days:
        return 0
    stored = (S.stored_orders(sink.read_store(spark, store_path))
              .where(F.col("order_date").isin(days)).distinct())
    a, b = orders.alias("a"), stored.alias("b")
    match = ((F.col("a.code") == F.col("b.numero_pedido"))
             & F.col("a.shop_code").eqNullSafe(F.col("b.shop_code"))
             & (F.col("a._day") == F.col("b.order_date")))
    fresh = a.join(b, match, "left_anti").drop("_day")
    return sink.append(landed.store_rows(salt, run_ts, orders=fresh), store_path)


def stream_new_orders(spark: SparkSession, listing_dir: str, listing_schema, landed: Landed,
                      store_path: str, checkpoint: str, salt: str, run_ts: dt.datetime,
                      bytes_per_batch: int = BYTES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Continuously append newly listed orders as order-line rows.

    An order is added once, from its first listing: a streaming aggregate
    keeps each order's earliest listing in the state store, and of tied ones
    that of the earliest micro-batch, so later listings of the order (even with
    another creation day) change nothing, whatever the micro-batch boundaries.  Each micro-batch appends the orders
    it touched that have no stored row for their business day; stored orders
    are never updated, and a batch replayed after a failure finds its orders
    already stored.  The checkpoint holds the processed files and the state.
    """
    listed = X.without_contacts(_source(spark, listing_dir, listing_schema, bytes_per_batch), salt)
    columns = [c for c in listed.columns if c not in ("code", "shop_code", "listed_at")]
    listed = listed.withColumn("_seen_at", F.current_timestamp())  # the micro-batch's time, also when it is replayed
    first = F.min(F.struct("listed_at", "_seen_at", *columns)).alias("l")
    stream = listed.groupBy("code", "shop_code").agg(first)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Saved, as several joins read it: the stateful step must not run for each of them.
        listings = batch.select("code", "shop_code", *[F.col(f"l.{c}").alias(c) for c in ["listed_at", *columns]]).persist()
        try:
            new_orders_batch(spark, listings, landed, store_path, salt, run_ts)
        finally:
            listings.unpersist()

    return _started(stream, handle, checkpoint, available_now)


NO_HOUR = -1 << 62  # of a listing without creation time
MOVED_BUCKETS = 64
MOVED_ORDERS = "code string, shop_code string, hour long, batch long"


def stream_hourly_orders(spark: SparkSession, listing_dir: str, listing_schema, output: str,
                         checkpoint: str, bytes_per_batch: int = BYTES_PER_BATCH,
                         available_now: bool = True) -> StreamingQuery:
    """Keep a table with one row per creation hour and its distinct orders.

    The state store holds each order's latest listing.  A listing that moves an order to
    another hour takes it back from the old one, so hours already written change with late
    listings, whatever the arrival order.  Each hour remembers the micro-batch that last
    changed it; a replayed one changes it no more.  ``output`` and ``checkpoint`` belong together.

    A streaming aggregate gives an order's new hour, not the one it replaces.  That is the hour
    of the order's first micro-batch as long as all its listings name the same; for the few
    orders with several hours, a table in ``checkpoint`` holds the one they are counted in.
    """
    since_epoch = lambda unit, time: F.expr(f"timestampdiff({unit}, TIMESTAMP_NTZ '1970-01-01 00:00:00', {time})")
    listed = _source(spark, listing_dir, listing_schema, bytes_per_batch).select(
        "code", "shop_code", since_epoch("MICROSECOND", "listed_at").alias("at"), "page",
        F.coalesce(since_epoch("HOUR", "date_trunc('HOUR', creationtime)"), F.lit(NO_HOUR)).alias("hour"),
        F.current_timestamp().alias("seen"))  # the micro-batch's time, also when it is replayed
    orders = listed.groupBy("code", "shop_code").agg(
        F.max(F.struct("at", "page", "hour")).alias("latest"), F.min(F.struct("seen", "hour")).alias("first"),
        F.max("seen").alias("seen"), (F.min("hour") != F.max("hour")).alias("moved")).select(
        "code", "shop_code", F.col("latest.hour").alias("hour"), "moved",
        F.when(F.col("first.seen") != F.col("seen"), F.col("first.hour")).alias("old"))
    moved = f"{checkpoint}/moved-orders"

    def handle(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("batch")
        # Saved, as several steps read it: the stateful step must not run for each of them.
        touched = batch.where("moved OR old IS NULL").persist()
        try:
            start = F.expr("timestampadd(HOUR, hour, TIMESTAMP_NTZ '1970-01-01 00:00:00')")
            changes = _moves(touched, keyed.read_keyed(spark, moved, MOVED_ORDERS))
            # Hours that gain as many as they lose are kept: they too must remember the micro-batch.
            hours = changes.groupBy("hour").agg(F.sum("change").alias("orders")).select(start.alias("hour_start"), "orders", number)
            keyed.upsert(hours, output, F.date_format("hour_start", "yyyy-MM-dd"), _add_changes)
            # Only now, as a replayed micro-batch needs the old hours until the new ones are written.
            keyed.upsert(touched.where("moved").select("code", "shop_code", "hour", number), moved,
                         keyed.bucket_of("code", MOVED_BUCKETS), _last_hours)
        finally:
            touched.unpersist()

    return _started(orders, handle, checkpoint, available_now)


def _moves(orders: DataFrame, moved: DataFrame) -> DataFrame:
    """Take orders out of the hour they are counted in (``moved``, else ``old``) and into their new one."""
    a, b = orders.alias("a"), moved.alias("b")
    match = F.col("a.code").eqNullSafe(F.col("b.code")) & F.col("a.shop_code").eqNullSafe(F.col("b.shop_code"))
    hours = a.join(b, match, "left").select("a.hour", F.coalesce("b.hour", "a.old").alias("old"))
    change = lambda hour, by: F.struct(F.col(hour).alias("hour"), F.lit(by).alias("change"))
    return (hours.where("old IS NULL OR old != hour")
                 .select(F.inline(F.array(change("hour", 1), change("old", -1)))).where(F.col("hour") != NO_HOUR))


def _last_hours(current: DataFrame, new: DataFrame) -> DataFrame:
    last = F.max(F.struct("batch", "hour")).alias("l")
    return current.unionByName(new).groupBy("code", "shop_code", "part").agg(last).select(
        "code", "shop_code", "l.hour", "l.batch", "part")


def _add_changes(hours: DataFrame, changes: DataFrame) -> DataFrame:
    """Hours with their changes added, unless the same or a later micro-batch has added them."""
    a, b = F.col("h.batch"), F.col("c.batch")
    count = F.coalesce("h.orders", F.lit(0)) + F.when(b.isNotNull() & (a.isNull() | (b > a)), F.col("c.orders")).otherwise(0)
    return hours.alias("h").join(changes.alias("c"), ["hour_start", "part"], "full").select(
        "hour_start", count.alias("orders"), F.greatest(a, b).alias("batch"), "part")


def hourly_orders(spark: SparkSession, output: str) -> DataFrame:
    """Current distinct-order count of each creation hour that has orders."""
    hours = keyed.read_keyed(spark, output, "hour_start timestamp_ntz, orders long, batch long")
    return hours.where("orders > 0").select("hour_start", "orders")


PAYMENT_COLUMNS = ("pos", "code", "transaction_time", "fi_status", "payment_provider")
PAYMENT_BUCKETS = 64


def _latest_payments(transactions: DataFrame) -> DataFrame:
    """One row per order (and its other key columns): the latest transaction, lowest pos on ties."""
    rest = [c for c in transactions.columns if c not in ("order_key", "transaction_time", "pos")]
    best = F.max(F.struct("transaction_time", (-F.col("pos")).alias("pos"), *rest)).alias("t")
    fields = {c: F.col(f"t.{c}").alias(c) for c in ("transaction_time", *rest)} | {"pos": (-F.col("t.pos")).alias("pos")}
    return transactions.groupBy("order_key").agg(best).select(
        *[fields.get(c, F.col(c)) for c in transactions.columns])


def stream_latest_payment(spark: SparkSession, transactions_dir: str, schema, output: str,
                          checkpoint: str, bytes_per_batch: int = BYTES_PER_BATCH,
                          available_now: bool = True, buckets: int = PAYMENT_BUCKETS) -> StreamingQuery:
    """Keep a table with one row per order: its latest transaction (lowest pos on ties).

    Orders are dealt to ``buckets`` by their key, and a micro-batch rewrites the buckets of
    its orders.  The table itself is the only state: taking a maximum gives the same
    result in any order of arrival and when a micro-batch is replayed.
    """
    stream = (_source(spark, transactions_dir, schema, bytes_per_batch)
              .where(F.col("transaction_time").isNotNull()).select("order_key", *PAYMENT_COLUMNS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(_latest_payments(batch), output, keyed.bucket_of("order_key", buckets),
                     lambda current, new: _latest_payments(current.unionByName(new)))

    return _started(stream, handle, checkpoint, available_now)


def latest_payments(spark: SparkSession, output: str) -> DataFrame:
    """Current latest transaction of each order."""
    return keyed.read_keyed(spark, output, "order_key string, pos int, code string, transaction_time timestamp_ntz, "
                                           "fi_status string, payment_provider string")
