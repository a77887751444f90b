import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from orderflow.__main__ import main
from orderflow.session import shared_dir
from orderflow.sinks import store as sink
from orderflow.sources.tables import read_table


def test_report_command_writes_parquet(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = f"{shared_dir(spark)}/cli-{uuid.uuid4().hex[:8]}"
    assert main(["report", "sku_daily_demand", "--landed", base, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["report", "no_such_report", "--landed", base, "--out", out + "x"]) == 2


def test_backfill_command_keeps_days_with_an_incomplete_feed(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in os.listdir(base):
        if name != "feed_responses.parquet":
            os.symlink(os.path.join(base, name), tmp_path / name)
    # Made-up feed: the listing page of one day was never answered.
    spark.createDataFrame([("2026-12-08", "Orders", 0, 500, "error"), ("2026-12-07", "Orders", 0, 200, '{"d":{"results":[]}}')],
                          "key string, property string, skip int, status int, body string"
                          ).write.parquet(str(tmp_path / "feed_responses.parquet"))
    root = f"{shared_dir(spark)}/cli-{uuid.uuid4().hex[:8]}"
    sink.seed(read_table(spark, base, "order_line_store"), f"{root}/store")
    ids = lambda day: {r.uuid for r in sink.read_store(spark, f"{root}/store").where(F.col("order_date") == day).collect()}
    lost, whole = dt.date(2026, 12, 8), dt.date(2026, 12, 7)
    before = {day: ids(day) for day in (lost, whole)}
    assert main(["backfill", "--landed", str(tmp_path), "--store", f"{root}/store", "--run-log", f"{root}/runs",
                 "--quarantine", f"{root}/failed", "--today", "2026-12-20", "--salt", "made-up"]) == 0
    assert ids(lost) and ids(lost) <= before[lost]
    assert not ids(whole) & before[whole]
