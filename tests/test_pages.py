"""The listing's data source, answered from recorded pages."""

import os

from orderflow.plans import feed
from orderflow.sources.pages import ListingTransport, order_pages
from orderflow.sources.tables import read_table

EMPTY = '{"d":{"results":[]}}'


def test_recorded_pages_come_back_through_the_reader(spark):
    landed = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "feed_responses").where("property = 'Orders'")
    recorded = {(r.key, str(r.skip)): (r.status, r.body) for r in landed.orderBy("fetched_at").collect()}
    spark.dataSource.register(order_pages(lambda: lambda day, skip: recorded.get((day, skip), (200, EMPTY))))
    days = sorted(day for day, _ in recorded)
    pages = spark.read.format("order_pages").option("first", days[0]).option("last", days[-1]).option("pause", 0).load()
    assert pages.rdd.getNumPartitions() >= len(set(days))
    read = {(r.key, str(r.skip)): (r.status, r.body) for r in pages.collect()}
    assert {page: answer for page, answer in read.items() if answer != (200, EMPTY)} == recorded
    assert feed.order_documents(pages).count() == feed.order_documents(landed).count()


def test_failed_pages_are_retried_and_landed(spark):
    # Made-up answers: one day is whole after a retry, on the other the service is down.
    page = '{"d":{"results":[{"code":"1"}]}}'

    def make():
        answers = {("2026-12-01", "0"): [(429, "slow down"), (200, page)], ("2026-12-01", "1000"): [(200, EMPTY)]}
        return lambda day, skip: answers[day, skip].pop(0) if (day, skip) in answers else (503, "down")

    spark.dataSource.register(order_pages(make))
    days = spark.read.format("order_pages").options(first="2026-12-01", last="2026-12-02", pause="0", retries="1").load()
    assert sorted((r.key, r.skip, r.status) for r in days.collect()) == [
        ("2026-12-01", 0, 200), ("2026-12-01", 1000, 200), ("2026-12-02", 0, 503), ("2026-12-02", 1000, 503)]


def test_page_address():
    address = ListingTransport("https://service.example/odata").address("2026-12-01", "1000")
    assert address.startswith("https://service.example/odata/Orders?") and "%24skip=1000" in address
    assert "2026-12-01T03%3A00%3A00" in address and "2026-12-02T03%3A00%3A00" in address
