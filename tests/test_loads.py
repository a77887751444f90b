"""Load jobs over a private copy of the smallest landed tables."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from orderflow.plans import loads as L
from orderflow.session import shared_dir
from orderflow.sinks import store as sink
from orderflow.sources import listing
from orderflow.sources.tables import Tables

SALT = "test-salt"
RUN = dt.datetime(2026, 12, 20, 6, 0, 0)
TODAY = dt.date(2026, 12, 20)


@pytest.fixture()
def setup(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, base)
    root = f"{shared_dir(spark)}/loads-{uuid.uuid4().hex[:8]}"
    store_path, log_path, quarantine = f"{root}/store", f"{root}/runs", f"{root}/failed"
    sink.seed(t.order_line_store, store_path)
    landed = L.Landed(t.order_headers, t.link_responses, t.order_entries, t.payment_transactions,
                      t.payment_entries, t.consignments, t.products)
    return spark, t, landed, store_path, log_path, quarantine


def _files(path):
    out = []
    for folder, _, names in os.walk(path):
        out += [os.path.join(folder, n) for n in names]
    return sorted(out)


def _rows(spark, path):
    return sorted(tuple(r) for r in sink.read_store(spark, path).collect())


def test_replace_empties_built_days_without_orders(setup):
    spark, _, landed, store_path, _, _ = setup
    far = dt.date(2027, 3, 1)
    extra = sink.read_store(spark, store_path).limit(3).withColumn("order_date", F.lit(far))
    sink.append(extra, store_path)
    L.replace_window(spark, landed, store_path, far, far, [], SALT, RUN)
    assert sink.read_store(spark, store_path).where(F.col("order_date") == far).count() == 0


def test_delete_days_removes_only_that_range(setup):
    spark, _, _, store_path, _, _ = setup
    before = sink.read_store(spark, store_path)
    first, last = dt.date(2026, 12, 10), dt.date(2026, 12, 12)
    inside = F.col("order_date").between(F.lit(first), F.lit(last))
    kept = sorted(tuple(r) for r in before.where(~inside).collect())
    sink.delete_days(spark, store_path, first, last)
    after = sink.read_store(spark, store_path)
    assert after.where(inside).count() == 0
    assert sorted(tuple(r) for r in after.collect()) == kept


def test_first_incremental_load_creates_the_store(setup):
    spark, _, landed, _, log_path, _ = setup
    fresh_store = f"{shared_dir(spark)}/first-{uuid.uuid4().hex[:8]}/store"
    assert sink.read_store(spark, fresh_store).count() == 0
    written = L.incremental_load(spark, landed, fresh_store, log_path, dt.date(2026, 12, 19), SALT, RUN)
    assert written > 0
    assert sink.read_store(spark, fresh_store).count() == written


def test_saved_orders_hold_no_contacts(setup):
    spark, t, landed, store_path, log_path, _ = setup
    before = set(_files(shared_dir(spark).removeprefix("file:")))
    L.incremental_load(spark, landed, store_path, log_path, dt.date(2026, 12, 20), SALT, RUN)
    emails = [r[0].strip().encode() for r in t.order_headers.select("email").dropna().distinct().collect()]
    for path in set(_files(shared_dir(spark).removeprefix("file:"))) - before:
        with open(path, "rb") as f:
            content = f.read()
        assert not [e for e in emails if e and e in content], path


def test_lines_of_an_order_share_a_file(setup):
    spark, _, landed, store_path, log_path, _ = setup
    day = dt.date(2026, 12, 20)
    L.incremental_load(spark, landed, store_path, log_path, day, SALT, RUN)
    stored = spark.read.parquet(store_path).where(F.col("order_date") == F.lit(day))
    placed = stored.select("numero_pedido", "shop_code", F.input_file_name().alias("file")).distinct()
    spread = placed.groupBy("numero_pedido", "shop_code").agg(F.count(F.lit(1)).alias("n"))
    assert spread.where("n > 1").count() == 0


def test_store_dedup_removes_rows_with_equal_ids(setup):
    spark, _, _, store_path, _, _ = setup
    L.dedup_store(spark, store_path)
    before = _rows(spark, store_path)
    sink.append(sink.read_store(spark, store_path).orderBy("uuid").limit(3), store_path)
    assert L.dedup_store(spark, store_path) == 3
    assert _rows(spark, store_path) == before


def test_failed_load_is_logged_and_raised(setup):
    spark, _, landed, store_path, log_path, _ = setup
    broken = L.Landed(**{**landed.__dict__, "headers": landed.headers.drop("creationtime")})
    with pytest.raises(Exception, match="creationtime"):
        L.incremental_load(spark, broken, store_path, log_path, TODAY, SALT, RUN)
    run = spark.read.parquet(log_path).first()
    assert run.failed and run.records == 0 and "creationtime" in run.error_message


def test_backfill_creates_a_missing_store(setup):
    spark, _, landed, _, log_path, quarantine = setup
    path = f"{shared_dir(spark)}/new-{uuid.uuid4().hex[:8]}/store"
    built = L.backfill_load(spark, landed, path, log_path, quarantine, TODAY, 15, [], SALT, RUN)
    assert built > 0 and sink.read_store(spark, path).count() == built


def test_order_relisted_outside_the_window_is_not_counted(spark):
    row = "code string, shop_code string, creationtime timestamp_ntz, listed_at timestamp_ntz, page int, pk long, guid string"
    at = [dt.datetime(2026, 11, d) for d in (5, 20)]
    headers = spark.createDataFrame([("1", None, at[0], at[0], 1, 1, "a"), ("1", None, at[1], at[1], 2, 1, "a")], row)
    window = dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 10)
    assert listing.paged_scan(headers, *window).count() == 0
    assert listing.source_count(headers, *window).first()["orders"] == 0
