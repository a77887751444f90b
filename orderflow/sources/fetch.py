"""Fetching per-order lookups from the remote order service.

For every order key and lookup property one request is made; responses are
landed as ``key, property, status, body, fetched_at`` (the layout every
other job reads).  Requests are spread over ``partitions`` tasks -- the task
count caps the number of requests in flight -- and each task opens its own
transport.  Connection failures and the statuses 408, 429 and 5xx are retried a
bounded number of times with a growing pause; the last answer (or the connection error) is
landed either way, so failed lookups stay visible and can be fetched again.

Land the result once (write it) before decoding: the remote service is not
repeatable, and Spark may re-run a task.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.json_text import has_entity

LOOKUP_PROPERTIES = ("user", "paymentInfo", "appliedCouponCodes", "deliveryAddress", "discounts")
LANDED_SCHEMA = "key string, property string, status int, body string, fetched_at timestamp_ntz"
CONNECTION_FAILED = 599
PASSING_STATUSES = (408, 429)  # timeout and too many requests: worth another attempt, as from 500 on

Transport = Callable[[str, str], tuple[int, str]]


def encode_key(key: str) -> str:
    """Form-encode a key for an address path: ``+`` as ``%20``, ``/`` kept."""
    return urllib.parse.quote_plus(key, safe="*").replace("+", "%20").replace("%2F", "/")


class HttpTransport:
    """GET ``<base_url>/<entity>('<key>')/<property>`` with fixed headers."""

    def __init__(self, base_url: str, headers: dict[str, str] | None = None,
                 timeout_seconds: float = 300.0, entity: str = "Orders"):
        self.base_url = base_url.rstrip("/")
        self.headers = dict(headers or {})
        self.timeout = timeout_seconds
        self.entity = entity

    def address(self, key: str, prop: str) -> str:
        return f"{self.base_url}/{self.entity}('{encode_key(key)}')/{prop}"

    def __call__(self, key: str, prop: str) -> tuple[int, str]:
        request = urllib.request.Request(self.address(key, prop), headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as answer:
                return answer.status, answer.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def fetch_with_retries(transport: Transport, key: str, prop: str, retries: int,
                       pause_seconds: float) -> tuple[int, str]:
    """Call the transport until its answer is final or ``retries`` extra attempts are spent."""
    status, body = CONNECTION_FAILED, ""
    for attempt in range(retries + 1):
        try:
            status, body = transport(key, prop)
        except (OSError, urllib.error.URLError) as err:
            status, body = CONNECTION_FAILED, f"connection failed: {err}"
        if status < 500 and status not in PASSING_STATUSES:
            break
        if attempt < retries and pause_seconds:
            time.sleep(pause_seconds * (attempt + 1))
    return status, body


def lookup_requests(keys: DataFrame, properties: Sequence[str] = LOOKUP_PROPERTIES) -> DataFrame:
    """One request per distinct key and property."""
    return (keys.select("key").distinct()
                .select("key", F.explode(F.array(*[F.lit(p) for p in properties])).alias("property")))


def fetch_lookups(requests: DataFrame, make_transport: Callable[[], Transport], partitions: int = 8,
                  retries: int = 3, pause_seconds: float = 3.0) -> DataFrame:
    """Fetch every ``(key, property)`` request and land the answers.

    ``partitions`` tasks run the requests.
    """
    spread = requests.repartition(partitions, "key")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for batch in batches:
            rows = []
            for key, prop in zip(batch["key"], batch["property"]):
                status, body = fetch_with_retries(transport, key, prop, retries, pause_seconds)
                landed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                rows.append((key, prop, int(status), body, landed_at))
            yield pd.DataFrame(rows, columns=["key", "property", "status", "body", "fetched_at"])

    return spread.select("key", "property").mapInPandas(run, LANDED_SCHEMA)


def answer_from_landed(requests: DataFrame, responses: DataFrame, retries: int = 3) -> DataFrame:
    """Answer every ``(key, property)`` request from landed responses, as a fetch with retries would.

    A lookup's landed responses are its attempts, in order of time.  Its answer is
    the first final one among the first ``retries + 1``, or else the last of these.
    A lookup that never landed gets the status of a failed connection.
    """
    lookup = ["key", "property"]
    order = Window.partitionBy(*lookup).orderBy("fetched_at", "status", "body")
    tried = (responses.select(*lookup, "status", "body", "fetched_at").withColumn("_attempt", F.row_number().over(order))
                      .where(F.col("_attempt") <= retries + 1))
    answer = F.struct("status", "body", "fetched_at")
    answered = F.when((F.col("status") < 500) & ~F.col("status").isin(*PASSING_STATUSES), F.col("_attempt"))
    answers = tried.groupBy(*lookup).agg(
        F.coalesce(F.min_by(answer, answered), F.max_by(answer, "_attempt")).alias("_answer"))
    return requests.select(*lookup).join(answers, lookup, "left").select(
        *lookup, F.coalesce("_answer.status", F.lit(CONNECTION_FAILED)).cast("int").alias("status"),
        "_answer.body", "_answer.fetched_at")


def retry_plan(responses: DataFrame, max_attempts: int = 3, pause_seconds: float = 3.0) -> DataFrame:
    """Whether and when to repeat each lookup that has never succeeded.

    The pause doubles with every attempt.  A lookup ends after ``max_attempts``, or with a
    status from 400 to 499 other than 408 and 429.  A success has status 200 and a whole
    JSON object with a member ``d``.
    """
    lookup = ["key", "property"]
    good = (F.col("status") == 200) & has_entity(F.col("body"))
    attempts = responses.groupBy(*lookup, "fetched_at").agg(F.max("status").alias("status"), F.max(good).alias("good"))
    lookups = attempts.groupBy(*lookup).agg(F.count(F.lit(1)).alias("attempts"), F.max("good").alias("good"),
                                            F.max(F.struct("fetched_at", "status")).alias("last"))
    final = F.col("last.status").between(400, 499) & ~F.col("last.status").isin(*PASSING_STATUSES)
    retry = (F.col("attempts") < max_attempts) & ~final
    pause = F.make_dt_interval(secs=(F.pow(F.lit(2.0), F.col("attempts") - 1) * pause_seconds).cast("decimal(18,6)"))
    return lookups.where(~F.col("good")).select(
        *lookup, "attempts", F.col("last.status").alias("last_status"), F.col("last.fetched_at").alias("last_fetched_at"),
        retry.alias("retry"), F.when(retry, F.col("last.fetched_at") + pause).alias("next_fetch_at"))
