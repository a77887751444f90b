"""Reports on small hand-built tables."""

import datetime as dt

from orderflow.plans import reports as R
from tests.builders import ENTRIES, HEADERS, T0, entry, header


def test_stock_coverage_counts_the_week_by_the_latest_listing(spark):
    old, later = T0 - dt.timedelta(days=30), T0 + dt.timedelta(hours=1)
    headers = spark.createDataFrame([
        header("1"), header("2", created=old), header("3"), header("3", created=old, listed=later)], HEADERS)
    entries = spark.createDataFrame([
        entry("1|LJ1", 0, "SOLD", qty=7), entry("2|LJ1", 0, "SOLD", qty=50), entry("3|LJ1", 0, "SOLD", qty=90)], ENTRIES)
    stock = spark.createDataFrame([("SOLD", 1, 15, 2), ("UNSOLD", 0, 5, 0)],
                                  "product_code string, over_selling long, available long, reserved long")
    made = R.stock_coverage(stock, headers, entries, T0.date())
    assert {tuple(r) for r in made.collect()} == {("SOLD", 14, 7, 14.0), ("UNSOLD", 5, 0, None)}
