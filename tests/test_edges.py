"""Edge cases of paging, loads, freshness, stock and prices on small built rows."""

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from orderflow.plans import catalog as C
from orderflow.plans import loads as L
from orderflow.plans import orders as O
from orderflow.sinks.tables import RUN_LOG_SCHEMA
from orderflow.sources import listing
from tests import builders as B

START, END = dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 2)


def _headers(spark, n):
    rows = [B.header(f"{i:011d}", created=START + dt.timedelta(seconds=i)) for i in range(n)]
    return spark.createDataFrame(rows, B.HEADERS)


def test_pages_of_1000(spark):
    for n, pages in ((0, 0), (1000, 1), (1001, 2)):
        headers = _headers(spark, n)
        counted = listing.source_count(headers, START, END).first()
        assert (counted.orders, counted.pages) == (n, pages)
        scanned = listing.paged_scan(headers, START, END)
        assert scanned.count() == n
        if n:
            assert scanned.agg(F.max("page")).first()[0] == pages
            last = scanned.where(F.col("page") == pages).count()
            assert last == (n - 1000 * (pages - 1))


def test_freshness_threshold(spark):
    now = dt.datetime(2026, 12, 28, 18, 0, 0)
    for age, blocked in ((900, False), (901, True)):
        runs = spark.createDataFrame(
            [(now - dt.timedelta(seconds=age), "Carga pedidos Realtime - 17:45", 1, False, None, 1.0),
             (now - dt.timedelta(seconds=10), "Carga pedidos D-15 - 17:59", 1, False, None, 1.0)],
            RUN_LOG_SCHEMA)
        row = L.freshness_check(runs, now).first()
        assert (row.seconds_since, row.blocked) == (age, blocked)
    empty = spark.createDataFrame([], RUN_LOG_SCHEMA)
    assert L.freshness_check(empty, now).count() == 0


def test_negative_sellable_stock_and_tied_prices(spark):
    stock = spark.createDataFrame(
        [("SKU1", "SKU1|CD1", 5, 1, 10, "2026-12-01T10:00:00", None),
         ("SKU1", "SKU1", None, 1, 1, "2026-12-01 10:00:00.5", None),
         ("SKU2", "SKU2|CD1", 1, 0, 0, "/Date(1789826814864)/", None)],
        "product_code string, integration_key string, available bigint, over_selling bigint, "
        "reserved bigint, va_stock_creation_time string, va_stock_delivery_time string")
    rows = C.stock_availability(stock).collect()
    assert rows[0].lvut == -4 and rows[0].warehouse == "CD1"
    assert rows[0].created_at == dt.datetime(2026, 12, 1, 10, 0, 0)
    assert rows[1].lvut is None and rows[1].warehouse is None
    assert rows[1].created_at == dt.datetime(2026, 12, 1, 10, 0, 0, 500000)
    assert rows[2].created_at is None
    prices = spark.createDataFrame(
        [("Online|cat|SKU1", 0, Decimal("10.00"), 2, None, None, None, None, "BRL"),
         ("Online|cat|SKU1", 1, Decimal("9.00"), 2, None, None, None, None, "BRL"),
         ("Online|cat|SKU1", 2, Decimal("8.00"), 1, None, None, None, None, "BRL"),
         ("Online|cat|SKU2", 0, Decimal("8.00"), None, None, None, None, None, "BRL")],
        "product_key string, pos int, price decimal(18,2), priority int, va_price_start decimal(18,2), "
        "va_price_end decimal(18,2), start_time timestamp_ntz, end_time timestamp_ntz, currency string")
    top = sorted((r.sku, r.pos) for r in C.effective_price(prices).collect())
    assert top == [("SKU1", 0), ("SKU1", 1)]


def test_failed_batch_quarantine_lists_local_times(spark):
    rows = [B.header("001", created=dt.datetime(2026, 12, 11, 12, 0, 0)),
            B.header("002", created=dt.datetime(2026, 12, 12, 2, 0, 0)),
            B.header("003", created=dt.datetime(2026, 12, 14, 12, 0, 0))]
    orders = O.listed_orders(spark.createDataFrame(rows, B.HEADERS))
    bad = L.failed_batches(dt.date(2026, 12, 20), 15, [dt.date(2026, 12, 11)])
    assert [(a, b) for _, a, b in bad] == [(dt.date(2026, 12, 11), dt.date(2026, 12, 13))]
    got = [r.failed_dates for r in L.quarantine_rows(orders, bad).collect()]
    assert got == ["2026-12-11 09:00:00,2026-12-11 23:00:00"]


def test_datasheet_first_value_wins_and_class_of_last_new_qualifier(spark):
    feats = [("demo/1.0/caseClassificacao.ean", "789"), ("demo/1.0/phoneClassificacao.marca", "Luma"),
             ("demo/1.0/caseClassificacao.ean", "999"), ("demo/1.0/phoneClassificacao.marca", "Other")]
    products = spark.createDataFrame(
        [B.product(1, "SKU1", features=feats), B.product(2, "SKU2", features=[])], B.PRODUCTS)
    got = {r.sku: r for r in C.product_datasheet(products).collect()}
    assert (got["SKU1"].marca, got["SKU1"].ean, got["SKU1"].codigofabricante) == ("Luma", "789", "")
    assert got["SKU1"].classe == "phone"
    assert got["SKU2"].classe == "NA" and got["SKU2"].marca == ""
