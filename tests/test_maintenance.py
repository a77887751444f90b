"""Compaction, erasure, repair and interrupted writes on small stores built here."""

import datetime as dt
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from orderflow.plans import loads as L
from orderflow.session import shared_dir
from orderflow.sinks import store as sink
from tests import builders as B

DAYS = [dt.date(2026, 12, d) for d in (1, 2, 3)]
A, A2, MAIL, OTHER = ("a" * 64, "b" * 64, "c" * 64, "d" * 64)  # made-up digests


@pytest.fixture()
def path(spark):
    return f"{shared_dir(spark)}/store-{uuid.uuid4().hex[:8]}"


def rows_of(spark, path):
    return sorted(map(tuple, sink.read_store(spark, path).collect()), key=str)


def files_of(spark, path):
    return {r.path for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path").collect()}


def test_repair_rebuilds_only_changed_orders(spark, path):
    def landed(*headers):
        tables = [(headers, B.HEADERS), ([], B.RESPONSES), ([B.entry("001|LJ1", 0)], B.ENTRIES), ([], B.TRANSACTIONS),
                  ([], B.PAYMENT_ENTRIES), ([], B.CONSIGNMENTS), ([], B.PRODUCTS)]
        return L.Landed(*[spark.createDataFrame(rows, schema) for rows, schema in tables])

    today, log = B.T0.date() + dt.timedelta(days=3), f"{path}-runs"
    old = landed(B.header("001", status="OPEN"), B.header("002"), B.header("003", shop=None))
    sink.append(old.store_rows("s", B.T0), path)
    wrong_day = sink.read_store(spark, path).where("numero_pedido = '001'").withColumn("order_date", F.lit(dt.date(2026, 1, 1)))
    sink.append(wrong_day, path)
    later = B.T0 + dt.timedelta(days=1)
    new = landed(B.header("001", status="COMPLETED"), B.header("002"), B.header("003", shop=None), B.header("004"))
    assert L.repair_changed_orders(spark, new, path, log, today, 15, "s", later) == 2
    rows = {(r.numero_pedido, r.status_pedido, str(r.order_date), r.data_request) for r in sink.read_store(spark, path).collect()}
    day = str(B.T0.date())
    assert rows == {("001", "COMPLETED", day, str(later)), ("002", "COMPLETED", day, str(B.T0)),
                    ("003", "COMPLETED", day, str(B.T0)), ("004", "COMPLETED", day, str(later))}
    files = files_of(spark, path)
    assert L.repair_changed_orders(spark, new, path, log, today, 15, "s", later) == 0
    assert files_of(spark, path) == files and spark.read.parquet(log).count() == 2
