import datetime as dt
import uuid

from pyspark.sql import functions as F

from orderflow.plans.loads import Landed
from orderflow.session import shared_dir
from orderflow.sinks.store import read_store
from orderflow.streaming import jobs as J
from tests import builders as B


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_latest_payment_is_order_independent_and_resumes(spark):
    root = f"{shared_dir(spark)}/pay-{uuid.uuid4().hex[:8]}"
    landing, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    t = B.T0
    later = t + dt.timedelta(hours=1)
    # made-up transactions: the latest one arrives first, a tie arrives last
    _land(spark, [B.transaction("o1|LJ1", 2, later, "late")], B.TRANSACTIONS, landing)
    J.stream_latest_payment(spark, landing, spark.read.parquet(landing).schema, out, ckpt).awaitTermination()
    _land(spark, [B.transaction("o1|LJ1", 0, t, "early"), B.transaction("o2|LJ1", 0, None, "none")],
          B.TRANSACTIONS, landing)
    _land(spark, [B.transaction("o1|LJ1", 1, later, "tie")], B.TRANSACTIONS, landing)
    J.stream_latest_payment(spark, landing, spark.read.parquet(landing).schema, out, ckpt).awaitTermination()
    rows = {r.order_key: (r.pos, r.code) for r in J.latest_payments(spark, out).collect()}
    assert rows == {"o1|LJ1": (1, "tie")}


def test_hourly_orders_count_late_listing_once(spark):
    root = f"{shared_dir(spark)}/hourly-{uuid.uuid4().hex[:8]}"
    landing, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    h = dt.datetime(2026, 12, 1, 10, 15)
    _land(spark, [B.header("001", created=h), B.header("002", created=h)], B.HEADERS, landing)
    schema = spark.read.parquet(landing).schema
    J.stream_hourly_orders(spark, landing, schema, out, ckpt).awaitTermination()
    late = h + dt.timedelta(days=30)
    _land(spark, [B.header("001", created=h, listed=late, page=9),
                  B.header("003", created=h, listed=late), B.header("004", created=late)], B.HEADERS, landing)
    J.stream_hourly_orders(spark, landing, schema, out, ckpt).awaitTermination()
    got = {r.hour_start: r.orders for r in J.hourly_orders(spark, out).collect()}
    assert got == {dt.datetime(2026, 12, 1, 10): 3, dt.datetime(2026, 12, 31, 10): 1}


def _stored_files(spark, out):
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(out).select("path", "modificationTime")


def test_latest_payments_rewrite_only_touched_buckets(spark):
    root = f"{shared_dir(spark)}/pay-{uuid.uuid4().hex[:8]}"
    landing, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    _land(spark, [B.transaction(f"o{i}|LJ1", 0, B.T0, f"t{i}") for i in range(40)], B.TRANSACTIONS, landing)
    schema = spark.read.parquet(landing).schema
    J.stream_latest_payment(spark, landing, schema, out, ckpt).awaitTermination()
    before = {r.path for r in _stored_files(spark, out).collect()}
    _land(spark, [B.transaction("o7|LJ1", 1, B.T0 + dt.timedelta(hours=1), "new")], B.TRANSACTIONS, landing)
    J.stream_latest_payment(spark, landing, schema, out, ckpt).awaitTermination()
    assert len(before - {r.path for r in _stored_files(spark, out).collect()}) == 1
    stored = spark.read.parquet(out)
    assert stored.count() == stored.select("order_key").distinct().count() == 40
    assert stored.where("order_key = 'o7|LJ1'").first().code == "new"


def test_order_leaves_its_old_hour_when_it_moves(spark):
    root = f"{shared_dir(spark)}/hourly-{uuid.uuid4().hex[:8]}"
    landing, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    h = dt.datetime(2026, 12, 1, 10, 15)
    _land(spark, [B.header("001", created=h, shop=None), B.header("002", created=h)], B.HEADERS, landing)
    schema = spark.read.parquet(landing).schema
    J.stream_hourly_orders(spark, landing, schema, out, ckpt).awaitTermination()
    moved, later = h + dt.timedelta(hours=2), h + dt.timedelta(days=1)
    _land(spark, [B.header("001", created=moved, shop=None, listed=later),
                  B.header("002", created=moved, listed=h - dt.timedelta(days=1))], B.HEADERS, landing)  # an older listing
    J.stream_hourly_orders(spark, landing, schema, out, ckpt).awaitTermination()
    want = {dt.datetime(2026, 12, 1, 10): 1, dt.datetime(2026, 12, 1, 12): 1}
    assert {r.hour_start: r.orders for r in J.hourly_orders(spark, out).collect()} == want
    # the last micro-batch again, as after a stop before it was committed
    changes = spark.createDataFrame([(dt.datetime(2026, 12, 1, 12), 1, 1)], "hour_start timestamp_ntz, orders long, batch long")
    J.keyed.upsert(changes, out, F.date_format("hour_start", "yyyy-MM-dd"), J._add_changes)
    stored = spark.read.parquet(out)
    assert {r.hour_start: r.orders for r in stored.collect()} == want


def test_order_that_moves_again_and_again_is_counted_once(spark, capsys):
    root = f"{shared_dir(spark)}/hourly-{uuid.uuid4().hex[:8]}"
    landing, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    h, hour = dt.datetime(2026, 12, 1, 10, 15), dt.timedelta(hours=1)
    places = [0, 1, 0, 0, 2]  # the hour that each listing of order 001 names; 002 stays
    for day, place in enumerate(places):
        listed = h + dt.timedelta(days=day)
        _land(spark, [B.header("001", created=h + place * hour, listed=listed, shop=None),
                      B.header("002", created=h, listed=listed)], B.HEADERS, landing)
        query = J.stream_hourly_orders(spark, landing, B.HEADERS, out, ckpt)
        query.awaitTermination()
        got = {r.hour_start: r.orders for r in J.hourly_orders(spark, out).collect()}
        start = h.replace(minute=0)
        assert got == ({start: 2} if place == 0 else {start: 1, start + place * hour: 1})
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan  # a Python call for each order takes milliseconds


def test_tied_first_listings_store_an_order_once(spark):
    root = f"{shared_dir(spark)}/new-{uuid.uuid4().hex[:8]}"
    landing, store, ckpt = f"{root}/in", f"{root}/store", f"{root}/ckpt"
    first = B.header("005", created=B.T0, listed=B.T0, page=2)
    tied = B.header("005", created=B.T0 - dt.timedelta(days=3), listed=B.T0, page=1)
    empty = [spark.createDataFrame([], s) for s in (B.HEADERS, B.RESPONSES, B.ENTRIES, B.TRANSACTIONS,
                                                    B.PAYMENT_ENTRIES, B.CONSIGNMENTS, B.PRODUCTS)]
    for rows in ([first], [tied]):
        _land(spark, rows, B.HEADERS, landing)
        J.stream_new_orders(spark, landing, empty[0].schema, Landed(*empty), store, ckpt, "s", B.T0).awaitTermination()
    stored = read_store(spark, store).collect()
    assert [(r.numero_pedido, r.order_date) for r in stored] == [("005", B.T0.date())]
