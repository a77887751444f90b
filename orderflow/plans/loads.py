"""Load jobs that keep the order-line store current.

* :func:`incremental_load` appends the orders of one business day that are not
  stored for that day yet (never updating stored orders).
* :func:`backfill_load` rebuilds the stored rows of a look-back window, keeps
  the old rows of failed days, records failed batches and deduplicates.
* :func:`replace_window` is the replace step on its own.

Every job takes the landed tables as DataFrames, the store and side tables as
paths, and its clock and salt as arguments.  Rerunning a job with the same
inputs leaves the store as it was after the first run.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.calendar import DEFAULT_BATCH_DAYS, batch_ranges, business_day
from orderflow.plans import fact as X
from orderflow.plans import orders as O
from orderflow.plans import store as S
from orderflow.session import shared_dir
from orderflow.sinks import store as sink
from orderflow.sinks.tables import append_table, report_label, run_log_row


@dataclass(frozen=True)
class Landed:
    """The landed source tables one load reads."""
    headers: DataFrame
    responses: DataFrame
    entries: DataFrame
    transactions: DataFrame
    payment_entries: DataFrame
    consignments: DataFrame
    products: DataFrame

    def store_rows(self, salt: str, run_ts: dt.datetime, orders: DataFrame | None = None,
                   marker: str = "None") -> DataFrame:
        """The stored rows of all listed orders, or of ``orders``, which are best saved before."""
        landed = self if orders is None else self.fetched_for(orders)
        return X.store_rows(landed.headers, landed.responses, landed.entries, landed.transactions,
                            landed.payment_entries, landed.consignments, landed.products, salt, run_ts,
                            orders=orders, marker=marker)

    def fetched_for(self, orders: DataFrame) -> Landed:
        """Lookups and lines without those fetched before any of ``orders`` was created.

        An order's children can't be fetched before it exists.  The bound is a constant
        that reaches the scans, so files and row groups of earlier fetches are skipped.
        """
        earliest, unknown = orders.agg(F.min("creationtime"), F.count_if(F.col("creationtime").isNull())).first()
        if earliest is None or unknown:
            return self
        since = F.col("fetched_at") >= F.lit(earliest)
        return replace(self, responses=self.responses.where(since), entries=self.entries.where(since))


def saved(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared checkpoint folder.

    The orders a load builds feed a semi join with every child table; saving
    them cuts that lineage so the listing is filtered and deduplicated once.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)


@dataclass
class Run:
    """What a load run reports when it ends."""
    records: int = 0
    failed_batches: list[str] = field(default_factory=list)


@contextmanager
def logged_run(spark: SparkSession, run_log_path: str, kind: str, run_ts: dt.datetime) -> Iterator[Run]:
    """Append one run-log row when the block ends; a crash is logged with its text and raised again."""
    started, run, error = time.monotonic(), Run(), None
    try:
        yield run
    except Exception as crash:
        error = f"{type(crash).__name__}: {crash}"
        raise
    finally:
        append_table(run_log_row(spark, run_ts, report_label(kind, run_ts), run.records, run.failed_batches,
                                 error, time.monotonic() - started), run_log_path)


def incremental_load(spark: SparkSession, landed: Landed, store_path: str, run_log_path: str,
                     day: dt.date, salt: str, run_ts: dt.datetime) -> int:
    """Append the order lines of ``day``'s orders not yet stored for that day.

    Keys alone decide: equal counts of stored and source orders do not stop
    the load.  Nothing is written when no order is new.  One run-log row
    labelled ``Realtime`` is appended, also when the load fails.  Returns the rows written.
    """
    with logged_run(spark, run_log_path, "Realtime", run_ts) as run:
        store = sink.read_store(spark, store_path)
        orders = O.listed_orders_created(landed.headers, day, day, X.FACT_LISTING_COLUMNS)
        fresh = saved(spark, X.without_contacts(S.new_orders(orders, store, day), salt))
        if not fresh.isEmpty():
            run.records = sink.append(landed.store_rows(salt, run_ts, orders=fresh), store_path)
    return run.records


def saved_orders(landed: Landed, first: dt.date, last: dt.date, salt: str) -> DataFrame:
    """The orders created on days ``first`` .. ``last``, without contacts, found once and saved."""
    orders = O.listed_orders_created(landed.headers, first, last, X.FACT_LISTING_COLUMNS)
    return saved(orders.sparkSession, X.without_contacts(orders, salt))


def built_days(orders: DataFrame, skip: Iterable[dt.date]) -> DataFrame:
    """The saved orders whose business day is not in ``skip``."""
    return orders.where(~business_day("creationtime").isin(sorted(skip))) if skip else orders


def replace_window(spark: SparkSession, landed: Landed, store_path: str, first: dt.date,
                   last: dt.date, failed_days: Iterable[dt.date], salt: str,
                   run_ts: dt.datetime) -> int:
    """Replace the stored rows of days ``first``..``last`` not in ``failed_days``
    by freshly built rows; days built empty end with no rows."""
    failed = set(failed_days)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    built = [d for d in days if d not in failed]
    orders = built_days(saved_orders(landed, first, last, salt), failed)
    return sink.replace_days(spark, landed.store_rows(salt, run_ts, orders=orders), store_path, built)


# What makes stored rows the same order line after a reload, and which of them stays.
NEWEST_LINE = ((*S.STORE_DEDUP_KEY, "shop_code"), ("data_request", "uuid"))


def failed_batches(today: dt.date, lookback_days: int, failed_days: Iterable[dt.date],
                   batch_days: int = DEFAULT_BATCH_DAYS) -> list[tuple[int, dt.date, dt.date]]:
    """The window's batches that hold at least one failed day."""
    failed = set(failed_days)
    return [b for b in batch_ranges(today, lookback_days, batch_days)
            if any(b[1] + dt.timedelta(days=i) in failed for i in range((b[2] - b[1]).days + 1))]


def quarantine_rows(orders: DataFrame, batches: list[tuple[int, dt.date, dt.date]]) -> DataFrame:
    """One row per failed batch with orders: its orders' distinct local creation
    times (``yyyy-MM-dd HH:mm:ss``), ascending, comma-joined; null times skipped."""
    day = business_day("creationtime")
    batch = None
    for n, first, last in batches:
        hit = day.between(F.lit(first), F.lit(last))
        batch = F.when(hit, F.lit(n)) if batch is None else batch.when(hit, F.lit(n))
    if batch is None:
        return orders.where(F.lit(False)).select(F.lit("").alias("failed_dates"))
    times = (orders.select(batch.alias("batch"),
                           F.date_format("va_creation_time", "yyyy-MM-dd HH:mm:ss").alias("t"))
                   .where(F.col("batch").isNotNull()))
    return times.groupBy("batch").agg(
        F.array_join(F.array_sort(F.collect_set("t")), ",").alias("failed_dates")).select("failed_dates")


def _batch_text(first: dt.date, last: dt.date) -> str:
    start = dt.datetime.combine(first, dt.time(3, 0, 0))
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(2, 59, 59))
    return f"{start:%Y-%m-%d %H:%M:%S},{end:%Y-%m-%d %H:%M:%S}"


def backfill_load(spark: SparkSession, landed: Landed, store_path: str, run_log_path: str,
                  quarantine_path: str, today: dt.date, lookback_days: int,
                  failed_days: Iterable[dt.date], salt: str, run_ts: dt.datetime,
                  batch_days: int = DEFAULT_BATCH_DAYS) -> int:
    """Rebuild the look-back window ``today - N`` .. ``today - 1``.

    Days not in ``failed_days`` get freshly built rows (a day without orders
    ends empty); failed days keep their old rows.  Each failed batch is written
    to the quarantine table.  The whole store is then deduplicated on order, shop,
    SKU and quantity, keeping the newest load and then the greatest uuid.  One
    run-log row labelled ``D-<N>`` is appended.  Returns the rows built.
    """
    with logged_run(spark, run_log_path, f"D-{lookback_days}", run_ts) as run:
        run.records = rebuild_window(spark, landed, store_path, quarantine_path, today, lookback_days,
                                     set(failed_days), salt, run_ts, batch_days, run.failed_batches)
        dedup_store(spark, store_path, *NEWEST_LINE)
    return run.records


def rebuild_window(spark: SparkSession, landed: Landed, store_path: str, quarantine_path: str, today: dt.date,
                   lookback_days: int, failed_days: set[dt.date], salt: str, run_ts: dt.datetime,
                   batch_days: int, failures: list[str]) -> int:
    """Replace the window's rows and quarantine its failed batches, whose texts are added to ``failures``."""
    first, last = today - dt.timedelta(days=lookback_days), today - dt.timedelta(days=1)
    built = [d for d in (first + dt.timedelta(days=i) for i in range(lookback_days)) if d not in failed_days]
    bad = failed_batches(today, lookback_days, failed_days, batch_days)
    failures += [_batch_text(b[1], b[2]) for b in bad]
    orders = saved_orders(landed, first, last, salt)
    if bad:
        append_table(quarantine_rows(orders, bad), quarantine_path)
    rows = sink.conform(landed.store_rows(salt, run_ts, orders=built_days(orders, failed_days)))
    return sink.replace_days(spark, S.dedup_by_aggregate(rows, *NEWEST_LINE), store_path, built)


def repair_changed_orders(spark: SparkSession, landed: Landed, store_path: str, run_log_path: str, today: dt.date,
                          lookback_days: int, salt: str, run_ts: dt.datetime) -> int:
    """Rebuild the window's orders that are missing from the store or whose status changed.

    All stored rows of such an order give way to freshly built ones, on whatever day they
    are; other orders keep their rows, and only days that hold a changed order are
    rewritten.  One run-log row labelled ``Repair`` is appended.  Returns the orders rebuilt.
    """
    with logged_run(spark, run_log_path, "Repair", run_ts) as run:
        store = sink.read_store(spark, store_path)
        first, last = today - dt.timedelta(days=lookback_days), today - dt.timedelta(days=1)
        orders = saved_orders(landed, first, last, salt)
        changed = saved(spark, S.late_data_repair(orders, store, today, lookback_days))
        held = S.rows_of_orders(store, changed, "left_semi").select("order_date").union(changed.select("order_date"))
        days = [r.order_date for r in held.distinct().collect()]
        if days:
            rebuilt = orders.alias("a").join(changed.alias("b"), (F.col("a.code") == F.col("b.numero_pedido"))
                                             & F.col("a.shop_code").eqNullSafe(F.col("b.shop_code")), "left_semi")
            others = S.rows_of_orders(store.where(F.col("order_date").isin(days)), changed, "left_anti")
            fresh = landed.store_rows(salt, run_ts, orders=rebuilt)
            sink.replace_days(spark, sink.conform(fresh).unionByName(others), store_path, days)
        run.records = changed.count()
    return run.records


def dedup_store(spark: SparkSession, store_path: str,
                keys: tuple[str, ...] = S.STORE_DEDUP_KEY, rank: tuple[str, ...] = ("uuid",)) -> int:
    """Keep the row with the greatest ``rank`` per ``keys`` group over the whole store.

    A first pass over the key columns counts each group; only the days with
    rows of groups of several are then read in full and rewritten.  Rows with
    equal uuids are repetitions too.  Returns the number of rows removed;
    running it again removes nothing.
    """
    store = sink.read_store(spark, store_path)
    days_of = F.collect_set("order_date").alias("days")
    repeated = store.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), days_of).where(F.col("n") > 1)
    per_day = (repeated.select("n", F.explode_outer("days").alias("day"), F.size("days").alias("of"))
                       .groupBy("day").agg(F.sum((F.col("n") - 1) / F.col("of")).alias("n")).collect())
    if not per_day:
        return 0
    days = [r.day for r in per_day]
    touched = store.where(F.col("order_date").isin(days))
    sink.replace_days(spark, S.dedup_by_aggregate(touched, keys, rank), store_path, days)
    return round(sum(r.n for r in per_day))


def lookback_batches(orders: DataFrame, today: dt.date, lookback_days: int,
                     batch_days: int = DEFAULT_BATCH_DAYS) -> DataFrame:
    """The window's batches with the number of orders whose business day lies in each."""
    batches = batch_ranges(today, lookback_days, batch_days)
    first = today - dt.timedelta(days=lookback_days)
    spark = orders.sparkSession
    frame = spark.createDataFrame([(n, a, b) for n, a, b in batches],
                                  "batch int, first_day date, last_day date")
    day = business_day("creationtime")
    counted = (orders.select(day.alias("d"))
                     .where(F.col("d").between(F.lit(first), F.lit(today - dt.timedelta(days=1))))
                     .select((F.floor(F.datediff("d", F.lit(first)) / batch_days) + 1)
                             .cast("int").alias("batch"))
                     .groupBy("batch").agg(F.count(F.lit(1)).alias("orders")))
    return (frame.join(F.broadcast(counted), "batch", "left")
                 .select("batch", "first_day", "last_day",
                         F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def date_bounds(headers: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Earliest and latest business day of the orders created in ``[start, end)``; nulls for an
    empty window."""
    day = business_day("creationtime")
    inside = headers.where((F.col("creationtime") >= F.lit(start)) & (F.col("creationtime") < F.lit(end)))
    return inside.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def freshness_check(runs: DataFrame, now: dt.datetime, threshold_seconds: int = 900) -> DataFrame:
    """When the last realtime run started, the whole seconds since ``now`` and whether that
    exceeds the threshold; no row without such a run."""
    realtime = runs.where(F.col("report").contains("Realtime"))
    last = realtime.agg(F.max("start_time").alias("last_start")).where(F.col("last_start").isNotNull())
    since = _whole_seconds(F.col("last_start"), F.lit(now).cast("timestamp_ntz"))
    return last.select("last_start", since.alias("seconds_since"),
                       (since > threshold_seconds).alias("blocked"))


def _whole_seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end).cast("bigint")


def run_history_summary(runs: DataFrame) -> DataFrame:
    """Runs, failed runs, records and mean duration per local day and load kind."""
    kind = (F.when(F.col("report").contains("Realtime"), F.lit("Realtime"))
             .when(F.col("report").contains("D-15"), F.lit("D-15"))
             .when(F.col("report").contains("D-30"), F.lit("D-30"))
             .otherwise(F.lit("other")))
    return (runs.groupBy(F.to_date("start_time").alias("day"), kind.alias("kind"))
                .agg(F.count(F.lit(1)).alias("runs"),
                     F.count(F.when(F.col("failed"), 1)).alias("failed_runs"),
                     F.sum("records").cast("bigint").alias("records"),
                     F.avg("execution_time").alias("mean_seconds")))
