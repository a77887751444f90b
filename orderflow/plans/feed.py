"""The raw order feed: pages of listed orders, and each order's child collections.

A response is usable if its status is 200 and its body is whole JSON with a list of
results.  Of an order's listings, and of the responses for one of its collections, the
latest usable one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.json_text import epoch_date, json_field, results_of
from orderflow.functions.keys import order_key

CHILDREN = {
    "entries": {"integrationKey": "string", "quantity": "bigint", "basePrice": "money", "totalPrice": "money",
                "giveAway": "boolean"},
    "paymentTransactions": {"code": "string", "VAPaymentTransactionTime": "timestamp_ntz",
                            "VANormalizedFIStatus": "string", "paymentProvider": "string"},
    "consignments": {"code": "string", "trackingID": "string", "VAConsignmentCreationTime": "timestamp_ntz",
                     "sapErrorMessage": "string"},
}
LISTED = {"guid": "string", "creationtime": "string", "VACreationTime": "timestamp_ntz", "totalPrice": "money",
          "totalDiscounts": "money"}
CONTACTS = {"name": "string", "email": "string"}
ORDER_COLUMNS = ("code", "shopCode", *LISTED, *CHILDREN)


def with_results(responses: DataFrame) -> DataFrame:
    """Responses with their ``results``, null if unusable, in place of status and body."""
    return responses.withColumn("results", F.when(F.col("status") == 200, results_of(F.col("body")))).drop("status", "body")


def _fields(element: Column, kinds: dict[str, str]) -> list[Column]:
    return [json_field(element, name, kind).alias(name) for name, kind in kinds.items()]


def _items(kinds: dict[str, str]) -> Column:
    return F.transform("results", lambda element: F.struct(*_fields(element, kinds)))


def order_documents(responses: DataFrame, contacts: bool = False) -> DataFrame:
    """One typed document per listed order, with its lines, payments and consignments in source order.

    A collection without any usable response is null, an empty one an empty list.
    ``contacts`` adds the buyer's name and e-mail.
    """
    read = with_results(responses.select("key", "property", "status", "body", "fetched_at"))
    kinds = LISTED | (CONTACTS if contacts else {})
    element = F.col("element")
    listed = (read.where(F.col("property") == "Orders").select("fetched_at", F.explode("results").alias("element"))
                  .select("fetched_at", *_fields(element, {"code": "string", "shopCode": "string"} | kinds))
                  .where("code IS NOT NULL"))
    orders = listed.groupBy("code", "shopCode").agg(F.max(F.struct("fetched_at", *kinds)).alias("listing"))
    collections = [F.max(F.when((F.col("property") == prop) & F.col("results").isNotNull(),
                                F.struct("fetched_at", _items(kinds).alias("items"))))["items"].alias(prop)
                   for prop, kinds in CHILDREN.items()]
    children = read.where(F.col("property").isin(*CHILDREN)).groupBy("key").agg(*collections)
    return (orders.withColumn("key", order_key("code", "shopCode")).join(children, "key", "left")
                  .select("code", "shopCode", *[F.col(f"listing.{name}").alias(name) for name in kinds], *CHILDREN)
                  .withColumn("creationtime", epoch_date(F.col("creationtime"))))


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Responses to set aside, each once.

    Their bodies may hold personal data even when cut off, so only length and digest
    are kept; with these, the body can be found among the landed responses.
    """
    columns = ["key", "property", "skip", "status", "fetched_at"]
    results = F.when(F.col("status") == 200, results_of(F.col("body")))
    reason = F.when(F.col("status") == 200, F.lit("unreadable body")).otherwise(F.lit("error status"))
    return responses.where(results.isNull()).select(
        *columns, reason.alias("reason"), F.octet_length("body").alias("body_bytes"), F.sha2("body", 256).alias("body_sha256")
    ).distinct()


def failed_days(responses: DataFrame) -> DataFrame:
    """Business days with a listing page or an order that never got a usable response.

    An order fails if any of its child collections has none.
    """
    read = with_results(responses.select("key", "property", "skip", "status", "body"))
    day = F.when(F.col("key").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("key", "yyyy-MM-dd"))
    pages = read.where(F.col("property") == "Orders").withColumn("order_date", day).where("order_date IS NOT NULL")
    failed_pages = (pages.groupBy("order_date", "skip").agg(F.count("results").alias("good"))
                         .groupBy("order_date").agg(F.count_if(F.col("good") == 0).alias("failed_pages")))
    listed = pages.select("order_date", F.explode("results").alias("order")).select(
        "order_date", json_field(F.col("order"), "code").alias("code"),
        json_field(F.col("order"), "shopCode").alias("shop")).where("code IS NOT NULL").distinct()
    landed = (read.where(F.col("property").isin(*CHILDREN) & F.col("results").isNotNull())
                  .select("key", "property").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("landed")))
    orders = (listed.withColumn("key", order_key("code", "shop")).join(landed, "key", "left").groupBy("order_date")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.count_if(F.coalesce("landed", F.lit(0)) < len(CHILDREN)).alias("failed_orders")))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (failed_pages.join(orders, "order_date", "left")
                        .select("order_date", "failed_pages", zero("orders"), zero("failed_orders"))
                        .where((F.col("failed_pages") > 0) | (F.col("failed_orders") > 0)))
