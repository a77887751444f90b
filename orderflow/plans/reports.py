"""Operational reports over orders, lines, payments, lookups and stock.

Every report aggregates with partial (map-side) aggregation before its
shuffle, so a hot key -- the best-selling SKU, the busiest channel -- costs one
partial row per input partition.  Distinct counts are taken after first
reducing to one row per counted entity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.calendar import business_day
from orderflow.functions.keys import line_sku
from orderflow.functions.privacy import pseudonymize
from orderflow.functions.values import MONEY, digits_only
from orderflow.plans import catalog as C
from orderflow.plans import orders as O
from orderflow.operators.ranking import rank_within
from orderflow.sources.lookups import parse_body, successful_bodies

LOOKUPS_EXPECTED = ("user", "paymentInfo", "appliedCouponCodes", "deliveryAddress")


def _zero(c, dtype="bigint"):
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0).cast(dtype))


def dated_lines(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct lines of listed orders with their order's business day and SKU."""
    lines = O.distinct_lines(entries, ["integration_key", "quantity", "total_price"]).select(
        "order_key", "pos", line_sku("integration_key").alias("sku"), "quantity", "total_price")
    days = orders.select("order_key", business_day("creationtime").alias("order_date"),
                         "creationtime")
    return lines.join(days, "order_key", "inner")


def daily_channel_revenue(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Orders, lines, units and revenue per business day and sales channel (``na`` when missing);
    line sums per order first, so no distinct count is needed."""
    per_order_lines = (O.distinct_lines(entries, ["quantity", "total_price"]).groupBy("order_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("total_price").alias("line_revenue")))
    per_order = orders.select(
        "order_key", business_day("creationtime").alias("order_date"),
        F.coalesce("sales_application", F.lit("na")).alias("channel"), "total_price")
    joined = per_order.join(per_order_lines, "order_key", "left")
    return joined.groupBy("order_date", "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        _zero(F.sum("lines")).cast("bigint").alias("lines"),
        _zero(F.sum("units")).cast("bigint").alias("units"),
        _zero(F.sum("line_revenue"), MONEY).cast(MONEY).alias("line_revenue"),
        _zero(F.sum("total_price"), MONEY).cast(MONEY).alias("order_revenue"))


def sku_daily_demand(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue per business day and SKU; pre-aggregated per (day, SKU,
    order), so a hot SKU is combined map-side."""
    lines = dated_lines(orders, entries)
    per_order = lines.groupBy("order_date", "sku", "order_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"))
    return per_order.groupBy("order_date", "sku").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("orders"),
        _zero(F.sum("units")).cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"))


def top_skus_per_day(orders: DataFrame, entries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling SKUs by units per business day, ties kept (competition rank); Spark
    limits each day's group before the shuffle."""
    demand = sku_daily_demand(orders, entries).select("order_date", "sku", "units")
    return rank_within(demand, ["order_date"], "units", k).select(
        "order_date", "sku", "units", F.col("rank").cast("int"))


def stock_coverage(stock: DataFrame, headers: DataFrame, entries: DataFrame, day: dt.date) -> DataFrame:
    """Days of sellable stock per SKU at the daily sales rate of the seven business days ending
    ``day``; null when nothing sold.  Only the week's orders and their lines are deduplicated."""
    skus = C.stock_per_sku(stock).select("sku", _zero("stock").cast("bigint").alias("stock"))
    since = day - dt.timedelta(days=6)
    orders = O.listed_orders_created(headers, since, day, [])
    lines = entries.join(orders.select("order_key"), "order_key", "left_semi")
    sold = dated_lines(orders, lines).groupBy("sku").agg(F.sum("quantity").alias("units_7d"))
    joined = skus.join(sold, "sku", "left")
    units = _zero("units_7d").cast("bigint")
    cover = F.when(units != 0, F.col("stock").cast("double") / (units.cast("double") / 7.0))
    return joined.select("sku", "stock", units.alias("units_7d"), cover.alias("days_of_cover"))


def payment_outcome_by_provider(transactions: DataFrame) -> DataFrame:
    """Transactions and the approved share per business day and payment provider (status trimmed,
    case ignored)."""
    approved = F.lower(F.trim(F.col("fi_status"))) == "approved"
    rows = transactions.where(F.col("transaction_time").isNotNull()).select(
        business_day("transaction_time").alias("day"), "payment_provider",
        F.coalesce(approved, F.lit(False)).alias("_ok"))
    agg = rows.groupBy("day", "payment_provider").agg(
        F.count(F.lit(1)).alias("transactions"), F.count(F.when(F.col("_ok"), 1)).alias("approved"))
    return agg.withColumn("approval_rate", F.col("approved") / F.col("transactions"))


def coupon_redemption(orders: DataFrame, responses: DataFrame) -> DataFrame:
    """Orders and their value per applied coupon code (trimmed, case kept), each order counted
    once per code."""
    bodies = successful_bodies(responses, ("appliedCouponCodes",))
    coded = orders.select("order_key", "total_price").join(
        bodies, orders["order_key"] == bodies["key"], "inner")
    values = coded.select("order_key", "total_price", F.explode(
        parse_body(F.col("appliedCouponCodes"), "appliedCouponCodes")["results"]).alias("c"))
    used = (values.select("order_key", "total_price", F.trim("c.value").alias("coupon"))
                  .where(F.col("coupon").isNotNull() & (F.col("coupon") != ""))
                  .dropDuplicates(["order_key", "coupon"]))
    return used.groupBy("coupon").agg(F.count(F.lit(1)).alias("orders"),
                                      F.sum("total_price").cast(MONEY).alias("order_value"))


def promotion_target_sales(rules: DataFrame, orders: DataFrame, entries: DataFrame,
                           catalog: str = "mainCatalog") -> DataFrame:
    """Lines, units and revenue of each published rule's target SKU from the rule's start, zero
    when none sold."""
    terms = C.promotion_rule_terms(rules, catalog).select("code", "product_sku")
    published = (rules.where(F.col("status") == "PUBLISHED").select("code", "start_date")
                      .join(terms, "code").where(F.col("product_sku").isNotNull()))
    lines = dated_lines(orders, entries).select("sku", "creationtime", "quantity", "total_price")
    matched = lines.join(
        published, (lines["sku"] == published["product_sku"]) & (lines["creationtime"] >= published["start_date"]))
    sold = matched.groupBy("code").agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
                                       F.sum("total_price").alias("_revenue"))
    return published.join(sold, "code", "left").select(
        "code", "product_sku", _zero("_lines").cast("bigint").alias("lines"),
        _zero("_units").cast("bigint").alias("units"), _zero("_revenue", MONEY).cast(MONEY).alias("revenue"))


def order_total_mismatch(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Orders whose header total differs by more than 0.01 from the sum of their distinct lines'
    totals."""
    totals = O.distinct_lines(entries, ["total_price"]).groupBy("order_key").agg(F.sum("total_price").alias("_t"))
    priced = orders.where(F.col("total_price").isNotNull()).select(
        F.col("code").alias("numero_pedido"), "shop_code", "order_key",
        F.col("total_price").alias("header_total"))
    joined = priced.join(totals, "order_key", "left").withColumn(
        "lines_total", _zero("_t", MONEY).cast(MONEY))
    diff = (F.col("header_total") - F.col("lines_total")).cast(MONEY)
    return (joined.select("numero_pedido", "shop_code", "header_total", "lines_total",
                          diff.alias("difference"))
                  .where(F.abs(F.col("difference")) > F.lit(0.01).cast(MONEY)))


def duplicate_listings(headers: DataFrame) -> DataFrame:
    """Orders the paged listing returned more than once, with how often and on which pages."""
    return (headers.groupBy("code", "shop_code")
                   .agg(F.count(F.lit(1)).alias("times_listed"),
                        F.array_sort(F.collect_set("page")).alias("pages"))
                   .where(F.col("times_listed") > 1))


def expected_lookups(orders: DataFrame) -> DataFrame:
    """``(key, property)`` of every lookup an order needs: user, payment info,
    coupons and delivery address, plus discounts when it has a discount total."""
    props = F.array(*[F.lit(p) for p in LOOKUPS_EXPECTED])
    wanted = F.when(F.col("total_discounts") > 0, F.array_append(props, F.lit("discounts"))).otherwise(props)
    return orders.select(F.col("order_key").alias("key"), F.explode(wanted).alias("property"))


def refetch_candidates(orders: DataFrame, responses: DataFrame) -> DataFrame:
    """Expected lookups of every listed order that have no successful response, with attempts so
    far and the last status."""
    expected = expected_lookups(orders)
    landed = responses.groupBy("key", "property").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "status"))["status"].alias("last_status"),
        F.max((F.col("status") == 200).cast("int")).alias("_ok"))
    joined = expected.join(landed, ["key", "property"], "left")
    return (joined.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
                  .select("key", "property", _zero("attempts").cast("bigint").alias("attempts"),
                          F.col("last_status").cast("int")))


def link_response_health(responses: DataFrame) -> DataFrame:
    """Landed responses, successes, client and server errors and the error rate per fetch day and
    lookup property."""
    status = F.col("status")
    agg = responses.groupBy(business_day("fetched_at").alias("fetch_day"), "property").agg(
        F.count(F.lit(1)).alias("responses"), F.count(F.when(status == 200, 1)).alias("ok"),
        F.count(F.when(status.between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(status.between(500, 599), 1)).alias("server_errors"))
    return agg.withColumn("error_rate", (F.col("responses") - F.col("ok")) / F.col("responses"))


def shipping_lead_time_quantiles(orders: DataFrame, consignments: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile (mergeable sketches) of the hours from order
    creation to first shipment, per business day."""
    shipped = consignments.where(F.col("shipping_date").isNotNull())
    first = shipped.groupBy("order_key").agg(F.min(F.struct("pos", "shipping_date")).alias("c"))
    joined = orders.select("order_key", "creationtime").join(first, "order_key", "inner")
    hours = F.timestamp_diff("MICROSECOND", F.col("creationtime"), F.col("c.shipping_date")) / 3.6e9
    leads = joined.select(business_day("creationtime").alias("order_date"), hours.alias("h")) \
                  .where(F.col("order_date").isNotNull() & F.col("h").isNotNull())
    return leads.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("h", 0.5, accuracy).alias("p50"),
        F.percentile_approx("h", 0.9, accuracy).alias("p90"))


def _customers(orders: DataFrame, responses: DataFrame) -> DataFrame:
    joined = O.with_lookups(orders, responses, ("user",))
    cpf = digits_only(F.col("user_d")["VACPF"])
    return joined.select("order_key", "creationtime", "total_price",
                         F.when(F.col("user_ok") & (cpf != ""), cpf).alias("customer"))


def approx_daily_customers(orders: DataFrame, responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers (tax-id digits, HyperLogLog) and exact orders per business
    day."""
    rows = _customers(orders, responses).select(business_day("creationtime").alias("order_date"),
                                                "customer")
    return (rows.where(F.col("order_date").isNotNull()).groupBy("order_date")
                .agg(F.approx_count_distinct("customer", rsd).alias("approx_customers"),
                     F.count(F.lit(1)).alias("orders")))


def customer_repeat_orders(orders: DataFrame, responses: DataFrame, salt: str) -> DataFrame:
    """Orders, first and last business day and total value per customer, identified only by a
    salted digest of the tax id."""
    rows = _customers(orders, responses).where(F.col("customer").isNotNull())
    day = business_day("creationtime")
    return rows.groupBy(pseudonymize("customer", salt).alias("customer")).agg(
        F.count(F.lit(1)).alias("orders"), F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        F.sum("total_price").cast(MONEY).alias("total_value"))


SKUS_PER_TASK = 512


def bought_together(entries: DataFrame, skus_per_task: int = SKUS_PER_TASK) -> DataFrame:
    """Every two SKUs that share an order: how many orders hold both, and the lift over chance.

    An order counts once per SKU and pair.  The pairs of an order with very many SKUs are
    dealt to several tasks: its SKUs are split into parts, and each part meets all of them.
    """
    held = (entries.select("order_key", line_sku("integration_key").alias("sku")).where("sku IS NOT NULL AND sku != ''")
                   .distinct())
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_key")) / skus_per_task).cast("int")
    held = held.withColumn("parts", parts)
    a = held.select("order_key", F.pmod(F.xxhash64("sku"), F.col("parts")).cast("int").alias("part"), F.col("sku").alias("sku_a"))
    b = held.select("order_key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("sku").alias("sku_b"))
    pairs = (a.join(b, ["order_key", "part"]).where("sku_a < sku_b").groupBy("sku_a", "sku_b")
              .agg(F.count(F.lit(1)).alias("orders")))
    single = held.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    total = held.select("order_key").distinct().count()
    for side in "ab":
        pairs = pairs.join(single.select(F.col("sku").alias(f"sku_{side}"), F.col("n").alias(f"orders_{side}")), f"sku_{side}")
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
