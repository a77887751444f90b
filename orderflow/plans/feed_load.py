"""Loading the raw order feed into the order-line store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.keys import order_key
from orderflow.plans import fact as X
from orderflow.plans import feed
from orderflow.plans import store as S
from orderflow.plans.loads import Landed, logged_run, saved
from orderflow.sinks import store as sink
from orderflow.sinks.files import path_exists
from orderflow.sinks.tables import append_table

# Source fields and the landed columns of the same meaning; columns that the feed lacks.
LISTING = {"code": "code", "shopCode": "shop_code", "guid": "guid", "creationtime": "creationtime", "email": "email",
           "VACreationTime": "va_creation_time", "totalPrice": "total_price", "totalDiscounts": "total_discounts"}
LISTING_ABSENT = {"asb_id": "string", "status_code": "string", "vendor_uid": "string", "delivery_days": "int",
                  "sales_application": "string", "delivery_status": "string", "order_type": "string"}
LINES = {"integrationKey": "integration_key", "quantity": "quantity", "basePrice": "base_price",
         "totalPrice": "total_price", "giveAway": "give_away"}
LINES_ABSENT = {"entry_discount": "decimal(18,2)", "discount_values_internal": "string"}
TRANSACTIONS = {"code": "code", "VAPaymentTransactionTime": "transaction_time", "VANormalizedFIStatus": "fi_status",
                "paymentProvider": "payment_provider"}
TRANSACTIONS_ABSENT = dict.fromkeys(["fi_code", "authorization_code", "request_id", "request_token"], "string")
CONSIGNMENTS = {"code": "code", "trackingID": "tracking_id", "VAConsignmentCreationTime": "creation_time",
                "sapErrorMessage": "sap_error_message"}
CONSIGNMENTS_ABSENT = dict.fromkeys(["sap_code", "invoice_number", "invoice_series_number", "status_code"], "string") | {
    "shipping_date": "timestamp_ntz"}
PAYMENT_ENTRIES = ("transaction_code string, pos int, code string, pt_time timestamp_ntz, amount decimal(18,2), "
                   "transaction_status string, transaction_status_details string")
RESPONSES = "key string, property string, status int, body string, fetched_at timestamp_ntz"


def _absent(columns: dict[str, str]) -> list[F.Column]:
    return [F.lit(None).cast(kind).alias(name) for name, kind in columns.items()]


def complete_orders(responses: DataFrame) -> DataFrame:
    """Listed orders, with the order listing's column names and their collections, of which nothing is missing."""
    whole = " AND ".join(f"{c} IS NOT NULL" for c in ("creationtime", *feed.CHILDREN))
    documents = feed.order_documents(responses, contacts=True).where(whole)
    return documents.select(*[F.col(a).alias(b) for a, b in LISTING.items()], *_absent(LISTING_ABSENT),
                            order_key("code", "shopCode").alias("order_key"), *feed.CHILDREN)


def landed_tables(orders: DataFrame, products: DataFrame) -> Landed:
    """The collections inside ``orders`` as landed tables; what the feed doesn't fetch is empty."""
    def items(prop: str, names: dict[str, str], absent: dict[str, str]) -> DataFrame:
        rows = orders.select("order_key", F.col("creationtime").alias("fetched_at"), F.posexplode(prop).alias("pos", "item"))
        return rows.select("order_key", "pos", "fetched_at", *[F.col(f"item.{a}").alias(b) for a, b in names.items()],
                           *_absent(absent))

    spark = orders.sparkSession
    return Landed(orders, spark.createDataFrame([], RESPONSES), items("entries", LINES, LINES_ABSENT),
                  items("paymentTransactions", TRANSACTIONS, TRANSACTIONS_ABSENT),
                  spark.createDataFrame([], PAYMENT_ENTRIES), items("consignments", CONSIGNMENTS, CONSIGNMENTS_ABSENT),
                  products)


def quarantine(spark: SparkSession, responses: DataFrame, path: str) -> None:
    """Add the unusable responses to the quarantine table, each once over all runs."""
    bad = feed.unusable_responses(responses)
    if path_exists(spark, path):
        same = ["key", "property", "skip", "status", "fetched_at", "body_sha256"]
        bad = bad.join(spark.read.parquet(path), same, "left_anti")
    append_table(bad, path)


def load_order_feed(spark: SparkSession, responses: DataFrame, products: DataFrame, store_path: str, run_log_path: str,
                    quarantine_path: str, salt: str, run_ts: dt.datetime) -> int:
    """Append the order lines of completely fetched orders that the store doesn't hold on any day.

    Orders with a missing collection wait for a later run.  Stored rows never change.
    One run-log row labelled ``Feed`` is appended.  Returns the rows written.
    """
    with logged_run(spark, run_log_path, "Feed", run_ts) as run:
        quarantine(spark, responses, quarantine_path)
        known = S.stored_orders(sink.read_store(spark, store_path)).select("numero_pedido", F.col("shop_code").alias("shop"))
        new = (F.col("code") == F.col("numero_pedido")) & F.col("shop_code").eqNullSafe(F.col("shop"))
        orders = saved(spark, X.without_contacts(complete_orders(responses).join(known, new, "left_anti"), salt))
        if not orders.isEmpty():
            rows = landed_tables(orders, products).store_rows(salt, run_ts, orders=orders.drop(*feed.CHILDREN))
            run.records = sink.append(rows, store_path)
    return run.records
