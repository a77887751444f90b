import datetime as dt

from orderflow.sources.fetch import (answer_from_landed, encode_key, fetch_lookups, fetch_with_retries,
                                     lookup_requests)
from orderflow.sources.lookups import decode_envelope


class FlakyService:
    """Made up for the test: answers 503 twice per lookup, then a JSON entity."""

    def __init__(self):
        self.calls = {}

    def __call__(self, key, prop):
        n = self.calls.get((key, prop), 0) + 1
        self.calls[(key, prop)] = n
        if n <= 2:
            return 503, "<html>busy</html>"
        return 200, '{"d":{"uid":"made-up"}}'


def test_bounded_retries():
    service = FlakyService()
    assert fetch_with_retries(service, "k", "user", retries=3, pause_seconds=0) == (200, '{"d":{"uid":"made-up"}}')
    service = FlakyService()
    assert fetch_with_retries(service, "k", "user", retries=1, pause_seconds=0)[0] == 503
    assert service.calls[("k", "user")] == 2


def test_connection_errors_are_landed():
    def refused(key, prop):
        raise ConnectionRefusedError("made-up refusal")
    status, body = fetch_with_retries(refused, "k", "user", retries=2, pause_seconds=0)
    assert status == 599 and "refusal" in body


def test_fetch_lookups_lands_every_key_and_property(spark):
    keys = spark.createDataFrame([("001|LJ1",), ("001|LJ1",), ("002|null",)], "key string")
    requests = lookup_requests(keys, ("user", "paymentInfo"))
    landed = fetch_lookups(requests, FlakyService, partitions=2, retries=3, pause_seconds=0)
    rows = landed.collect()
    assert sorted((r.key, r.property, r.status) for r in rows) == [
        ("001|LJ1", "paymentInfo", 200), ("001|LJ1", "user", 200),
        ("002|null", "paymentInfo", 200), ("002|null", "user", 200)]
    states = {r.state for r in decode_envelope(landed).collect()}
    assert states == {"ok"}


def test_encode_key():
    assert encode_key("001|LJ 1/x") == "001%7CLJ%201/x"


def test_landed_answers_follow_the_retries(spark):
    start = dt.datetime(2026, 12, 1, 10)
    # Made-up statuses of each lookup in landing order.
    history = {"once": [200], "retried": [503, 503, 404, 200], "late": [500, 501, 502, 503, 200], "short": [503, 500]}
    rows = [(k, "user", s, f"{k} {n}", start + dt.timedelta(seconds=n)) for k, v in history.items() for n, s in enumerate(v)]
    responses = spark.createDataFrame(rows[::-1], "key string, property string, status int, body string, fetched_at timestamp_ntz")
    requests = spark.createDataFrame([(k, "user") for k in [*history, "never"]], "key string, property string")
    got = {r.key: (r.status, r.body) for r in answer_from_landed(requests, responses).collect()}
    assert got == {"once": (200, "once 0"), "retried": (404, "retried 2"), "late": (503, "late 3"),
                   "short": (500, "short 1"), "never": (599, None)}
