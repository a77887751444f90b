"""The order service's paged listing as a Spark data source.

    spark.dataSource.register(order_pages(lambda: ListingTransport(base_url, headers)))
    pages = spark.read.format("order_pages").option("first", "2026-12-01").option("last", "2026-12-15").load()

Every business day is one partition, whose pages are asked for one after another until one
is empty.  Rows have the layout of the landed feed.  Write them before decoding: the service is
not repeatable, and Spark may run a task again.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from orderflow.sources.fetch import HttpTransport, Transport, fetch_with_retries

FEED_SCHEMA = "key string, property string, skip int, status int, body string, fetched_at timestamp_ntz"
PAGE_SIZE = 1000
FAILED_PAGES = 2  # so many failed pages in a row end a day, as its length is unknown


class ListingTransport(HttpTransport):
    """GET a page of the orders created on a business day (03:00 to 03:00 UTC)."""

    def address(self, key: str, prop: str) -> str:
        start = dt.datetime.fromisoformat(key) + dt.timedelta(hours=3)
        window = (f"creationtime ge datetime'{start.isoformat()}' and "
                  f"creationtime lt datetime'{(start + dt.timedelta(days=1)).isoformat()}'")
        query = {"$filter": window, "$orderby": "creationtime,code", "$skip": prop, "$top": PAGE_SIZE, "$format": "json"}
        return f"{self.base_url}/{self.entity}?{urllib.parse.urlencode(query)}"


def is_empty(status: int, body: str) -> bool:
    """Whether a good page lists no orders."""
    try:
        return status == 200 and json.loads(body)["d"]["results"] == []
    except (ValueError, KeyError, TypeError):
        return False


def read_day(transport: Transport, day: str, retries: int, pause_seconds: float) -> Iterator[tuple]:
    """The landed responses for a day's pages."""
    failed = skip = 0
    while failed < FAILED_PAGES:
        status, body = fetch_with_retries(transport, day, str(skip), retries, pause_seconds)
        yield day, "Orders", skip, status, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        if is_empty(status, body):
            return
        failed = 0 if status == 200 else failed + 1
        skip += PAGE_SIZE


def order_pages(make_transport: Callable[[], Transport]) -> type[DataSource]:
    """The data source ``order_pages``; every task makes a transport, called with a day and a page's offset.

    Options: ``first`` and ``last`` business day, ``retries`` (3) and ``pause`` in seconds (3).
    """
    class Reader(DataSourceReader):
        def __init__(self, options: dict):
            self.options = options

        def partitions(self) -> list[InputPartition]:
            first, last = (dt.date.fromisoformat(self.options[name]) for name in ("first", "last"))
            return [InputPartition(str(first + dt.timedelta(days=i))) for i in range((last - first).days + 1)]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            return read_day(make_transport(), partition.value, int(self.options.get("retries", 3)),
                            float(self.options.get("pause", 3)))

    class OrderPages(DataSource):
        @classmethod
        def name(cls) -> str:
            return "order_pages"

        def schema(self) -> str:
            return FEED_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Reader(self.options)

    return OrderPages
