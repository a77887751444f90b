"""The raw order feed, with made-up responses."""

import datetime as dt
import json
import uuid
from decimal import Decimal

from orderflow.plans import feed
from orderflow.plans.feed_load import load_order_feed
from orderflow.session import shared_dir
from orderflow.sinks import store as sink
from orderflow.sources.fetch import retry_plan
from orderflow.sources.lookups import decode_envelope
from tests import builders as B

SCHEMA = "key string, property string, skip int, status int, body string, fetched_at timestamp_ntz"
AT = dt.datetime(2026, 12, 2, 3)


def response(key, prop, results, minutes=0, status=200, skip=0):
    body = results if isinstance(results, str) else json.dumps({"d": {"results": results}})
    return (key, prop, skip, status, body, AT + dt.timedelta(minutes=minutes))


def order(code, shop=None, **fields):
    return {"code": code, "shopCode": shop, "guid": f"g{code}", "creationtime": "/Date(1764590400500)/",
            "email": f"{code}@mail.example", "totalPrice": "10.50"} | fields


def whole(key):
    return [response(key, prop, []) for prop in feed.CHILDREN]


def test_failed_days(spark):
    rows = [response("2026-12-01", "Orders", "error", status=500), response("2026-12-01", "Orders", [order("1")]),
            response("2026-12-02", "Orders", [order("2")]), response("2026-12-02", "Orders", '{"d":{"results":[', skip=1000),
            response("2026-12-03", "Orders", '{"d":{"results":[]}} and more')]
    rows += whole("1|null") + [r for r in whole("2|null") if r[1] != "paymentTransactions"]
    found = sorted((str(r[0]), *r[1:]) for r in feed.failed_days(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [("2026-12-02", 1, 1, 1), ("2026-12-03", 1, 0, 0)]


def test_documents_take_the_latest_usable_responses(spark):
    line = {"integrationKey": "Online|c|1|S|7", "quantity": "2", "basePrice": 5, "totalPrice": "x", "giveAway": "true"}
    rows = [response("2026-12-01", "Orders", [order("1", "S", totalPrice=1), order(None), None, "text", order("2")]),
            response("2026-12-02", "Orders", [order("1", "S", totalPrice=20.255)], minutes=5),
            response("1|S", "entries", [line, {}], minutes=1), response("1|S", "entries", '{"d":{"results":"[]"}}', minutes=2),
            response("1|S", "consignments", []), response("1|S", "entries", [], minutes=-1)]
    made = {r.code: r for r in feed.order_documents(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    assert set(made) == {"1", "2"} and made["2"].entries is None and made["2"].shopCode is None
    first = made["1"]
    assert first.totalPrice == Decimal("20.26") and first.creationtime == dt.datetime(2025, 12, 1, 12, 0, 0, 500000)
    assert [tuple(e) for e in first.entries] == [("Online|c|1|S|7", 2, Decimal("5.00"), None, True), (None,) * 5]
    assert first.consignments == [] and first.paymentTransactions is None


def test_feed_load_waits_for_missing_collections(spark):
    root = f"{shared_dir(spark)}/feed-{uuid.uuid4().hex[:8]}"
    paths = f"{root}/store", f"{root}/runs", f"{root}/quarantine"
    products = spark.createDataFrame([], B.PRODUCTS)
    rows = [response("2026-12-01", "Orders", [order("1"), order("2", "S"), order("3", creationtime="soon")]),
            response("2|S", "consignments", "<html>", status=503)]
    rows += whole("1|null") + whole("3|null") + [r for r in whole("2|S") if r[1] != "consignments"]
    load = lambda more: load_order_feed(spark, spark.createDataFrame(rows + more, SCHEMA), products, *paths, "s", AT)
    assert load([]) == 1 and load([]) == 0
    before = [r.numero_pedido for r in sink.read_store(spark, paths[0]).collect()]
    line = {"integrationKey": "Online|c|2|S|7", "quantity": "2"}
    assert load(whole("2|S") + [response("2|S", "entries", [line, line], minutes=9)]) == 2
    stored = sink.read_store(spark, paths[0]).collect()
    assert before == ["1"] and sorted((r.numero_pedido, r.sku_produto) for r in stored) == [("1", "None"), ("2", "7"), ("2", "7")]
    assert all(len(r.email_ordem) == 64 and r.cpf == "na" for r in stored)
    assert [(r.key, r.status) for r in spark.read.parquet(paths[2]).collect()] == [("2|S", 503)]
    assert spark.read.parquet(paths[1]).count() == 3


def test_retry_plan_doubles_the_pause(spark):
    good = '{"d":{}}'
    history = {"first": [503], "second": [503, 429], "spent": [500, 500, 500], "final": [503, 404], "timeout": [408],
               "cut": [200], "cured": [503, 200]}
    rows = [(key, "user", status, good if key == "cured" else "{", AT + dt.timedelta(seconds=10 * n))
            for key, statuses in history.items() for n, status in enumerate(statuses)]
    table = spark.createDataFrame(rows + rows[:3], "key string, property string, status int, body string, fetched_at timestamp_ntz")
    plan = {r.key: (r.attempts, r.last_status, r.next_fetch_at and (r.next_fetch_at - AT).total_seconds())
            for r in retry_plan(table).collect()}
    assert plan == {"first": (1, 503, 3), "second": (2, 429, 16), "spent": (3, 500, None), "final": (2, 404, None),
                    "timeout": (1, 408, 3), "cut": (1, 200, 3)}


def test_envelopes(spark):
    cases = {'{"d":{"results":[]}}': ("empty", 0), '{"d":{"results":[1,2]}}': ("ok", 2), '{"d":{"results":"[]"}}': ("ok", 1),
             '{"d":{"results":[]}} trailing text': ("error", None), '{"d":{}': ("error", None), "[1]": ("error", None),
             '{"d":null}': ("ok", 1), "": ("error", None)}
    rows = [("k", "p", 0, 200, body, AT) for body in cases] + [("k", "p", 0, 500, '{"d":{}}', AT)]
    made = decode_envelope(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.state, r.entities) for r in made] == [*cases.values(), ("error", None)]
