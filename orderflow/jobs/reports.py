"""Entry points for the operational reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.jobs import defaults as D
from orderflow.jobs.catalog import PROMOTION_TERMS_SELECT
from orderflow.jobs.orders import LINES_CTE, LISTED_ORDERS_CTE, SUCCESSFUL_LOOKUPS_CTE
from orderflow.plans import orders as O
from orderflow.plans import reports as R
from orderflow.session import fresh_dir
from orderflow.sinks.tables import append_table
from orderflow.sources.tables import Tables


def _load(spark: SparkSession, data_dir: str, *columns: str):
    """The landed tables and the listed orders, reading only ``columns`` of the listing."""
    t = Tables(spark, data_dir)
    return t, O.listed_orders(t.order_headers, columns)


def daily_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines, units and revenue per business day and sales channel."""
    t, orders = _load(spark, data_dir, "creationtime", "sales_application", "total_price")
    return R.daily_channel_revenue(orders, t.order_entries)


DAILY_CHANNEL_REVENUE_SQL = f"""
WITH {LISTED_ORDERS_CTE}, {LINES_CTE},
pl AS (SELECT order_key, count(*) AS lines, sum(quantity) AS units, sum(total_price) AS rev
       FROM l GROUP BY order_key)
SELECT CAST(o.creationtime - INTERVAL 3 HOUR AS DATE) AS order_date,
       coalesce(o.sales_application, 'na') AS channel, count(*)::BIGINT AS orders,
       coalesce(sum(pl.lines), 0)::BIGINT AS lines, coalesce(sum(pl.units), 0)::BIGINT AS units,
       coalesce(sum(pl.rev), 0)::DECIMAL(18,2) AS line_revenue,
       coalesce(sum(o.total_price), 0)::DECIMAL(18,2) AS order_revenue
FROM o LEFT JOIN pl ON pl.order_key = o.order_key GROUP BY ALL"""

_DEMAND = f"""
WITH {LISTED_ORDERS_CTE}, {LINES_CTE},
dl AS (SELECT CAST(o.creationtime - INTERVAL 3 HOUR AS DATE) AS order_date, l.sku, l.order_key,
              l.quantity, l.total_price
       FROM l JOIN o ON o.order_key = l.order_key),
dem AS (SELECT order_date, sku, count(*)::BIGINT AS lines, count(DISTINCT order_key)::BIGINT AS orders,
               coalesce(sum(quantity), 0)::BIGINT AS units, sum(total_price)::DECIMAL(18,2) AS revenue
        FROM dl GROUP BY order_date, sku)"""


def sku_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders, units and revenue per business day and SKU."""
    t, orders = _load(spark, data_dir, "creationtime")
    return R.sku_daily_demand(orders, t.order_entries)


SKU_DAILY_DEMAND_SQL = _DEMAND + "\nSELECT * FROM dem"


def top_skus_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling SKUs by units per business day, ties kept."""
    t, orders = _load(spark, data_dir, "creationtime")
    return R.top_skus_per_day(orders, t.order_entries, D.TOP_K)


TOP_SKUS_PER_DAY_SQL = _DEMAND + f"""
SELECT order_date, sku, units, rnk::INTEGER AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY order_date ORDER BY units DESC) AS rnk FROM dem)
WHERE rnk <= {D.TOP_K}"""


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of sellable stock per SKU at the last seven days' sales rate."""
    t = Tables(spark, data_dir)
    return R.stock_coverage(t.stock_levels, t.order_headers, t.order_entries, D.COVERAGE_DAY)


STOCK_COVERAGE_SQL = _DEMAND + f"""
, st AS (SELECT product_code AS sku, coalesce(sum(over_selling + available - reserved), 0)::BIGINT AS stock
         FROM stock_levels GROUP BY 1),
u AS (SELECT sku, sum(units) AS units_7d FROM dem
      WHERE order_date BETWEEN DATE '{D.COVERAGE_DAY}' - INTERVAL 6 DAY AND DATE '{D.COVERAGE_DAY}'
      GROUP BY sku)
SELECT st.sku, st.stock, coalesce(u.units_7d, 0)::BIGINT AS units_7d,
       CASE WHEN coalesce(u.units_7d, 0) <> 0 THEN st.stock / (u.units_7d / 7.0) END::DOUBLE AS days_of_cover
FROM st LEFT JOIN u ON u.sku = st.sku"""


def payment_outcome_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and approval share per business day and payment provider."""
    return R.payment_outcome_by_provider(Tables(spark, data_dir).payment_transactions)


PAYMENT_OUTCOME_BY_PROVIDER_SQL = """
SELECT CAST(transaction_time - INTERVAL 3 HOUR AS DATE) AS day, payment_provider,
       count(*)::BIGINT AS transactions,
       count(*) FILTER (WHERE lower(trim(fi_status)) = 'approved')::BIGINT AS approved,
       count(*) FILTER (WHERE lower(trim(fi_status)) = 'approved') / count(*) AS approval_rate
FROM payment_transactions WHERE transaction_time IS NOT NULL GROUP BY ALL"""


def coupon_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and their value per applied coupon code."""
    t, orders = _load(spark, data_dir, "total_price")
    return R.coupon_redemption(orders, t.link_responses)


def promotion_target_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue of each published promotion's target product since it started."""
    t, orders = _load(spark, data_dir, "creationtime")
    return R.promotion_target_sales(t.promotion_rules, orders, t.order_entries, D.PROMOTION_CATALOG)


def order_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose header total differs from their lines' total, written to a
    quarantine table and read back."""
    t, orders = _load(spark, data_dir, "total_price")
    flagged = R.order_total_mismatch(orders, t.order_entries)
    target = fresh_dir(spark, "quarantine-order-total")
    append_table(flagged, target)
    return spark.read.parquet(target)


ORDER_TOTAL_MISMATCH_SQL = f"""
WITH {LISTED_ORDERS_CTE}, {LINES_CTE},
t AS (SELECT order_key, sum(total_price) AS s FROM l GROUP BY 1),
x AS (SELECT o.code AS numero_pedido, o.shop_code, o.total_price AS header_total,
             coalesce(t.s, 0)::DECIMAL(18,2) AS lines_total
      FROM o LEFT JOIN t ON t.order_key = o.order_key WHERE o.total_price IS NOT NULL)
SELECT *, (header_total - lines_total)::DECIMAL(18,2) AS difference FROM x
WHERE abs(header_total - lines_total) > 0.01"""


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders the paged listing returned more than once, with their pages."""
    return R.duplicate_listings(Tables(spark, data_dir).order_headers)


DUPLICATE_LISTINGS_SQL = """
SELECT code, shop_code, count(*)::BIGINT AS times_listed, list_sort(list_distinct(list(page))) AS pages
FROM order_headers GROUP BY code, shop_code HAVING count(*) > 1"""


def refetch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected order lookups with no successful response yet."""
    t, orders = _load(spark, data_dir, "total_discounts")
    return R.refetch_candidates(orders, t.link_responses)


REFETCH_CANDIDATES_SQL = f"""
WITH {LISTED_ORDERS_CTE},
e AS (SELECT order_key AS key, unnest(CASE WHEN total_discounts > 0
        THEN ['user', 'paymentInfo', 'appliedCouponCodes', 'deliveryAddress', 'discounts']
        ELSE ['user', 'paymentInfo', 'appliedCouponCodes', 'deliveryAddress'] END) AS property FROM o),
r AS (SELECT key, property, count(*) AS attempts, arg_max(status, fetched_at) AS last_status,
             bool_or(status = 200) AS ok FROM link_responses GROUP BY 1, 2)
SELECT e.key, e.property, coalesce(r.attempts, 0)::BIGINT AS attempts, r.last_status::INTEGER AS last_status
FROM e LEFT JOIN r ON r.key = e.key AND r.property = e.property
WHERE NOT coalesce(r.ok, false)"""


def link_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, successes and errors per fetch day and lookup property."""
    return R.link_response_health(Tables(spark, data_dir).link_responses)


LINK_RESPONSE_HEALTH_SQL = """
SELECT CAST(fetched_at - INTERVAL 3 HOUR AS DATE) AS fetch_day, property,
       count(*)::BIGINT AS responses, count(*) FILTER (WHERE status = 200)::BIGINT AS ok,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors,
       (count(*) - count(*) FILTER (WHERE status = 200)) / count(*) AS error_rate
FROM link_responses GROUP BY ALL"""


def shipping_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of hours from order creation to first shipment, per day."""
    t, orders = _load(spark, data_dir, "creationtime")
    return R.shipping_lead_time_quantiles(orders, t.consignments)


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers and exact orders per business day."""
    t, orders = _load(spark, data_dir, "creationtime", "total_price")
    return R.approx_daily_customers(orders, t.link_responses)


def customer_repeat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, first and last day and value per pseudonymized customer."""
    t, orders = _load(spark, data_dir, "creationtime", "total_price")
    return R.customer_repeat_orders(orders, t.link_responses, D.SALT)


CUSTOMER_REPEAT_ORDERS_SQL = f"""
WITH {LISTED_ORDERS_CTE}, {SUCCESSFUL_LOOKUPS_CTE},
c AS (SELECT o.*, regexp_replace(json_extract_string(ok.body, '$.d.VACPF'), '[^0-9]', '', 'g') AS cust
      FROM o JOIN ok ON ok.key = o.order_key AND ok.property = 'user')
SELECT sha256(cust || '{D.SALT}') AS customer, count(*)::BIGINT AS orders,
       min(CAST(creationtime - INTERVAL 3 HOUR AS DATE)) AS first_day,
       max(CAST(creationtime - INTERVAL 3 HOUR AS DATE)) AS last_day,
       sum(total_price)::DECIMAL(18,2) AS total_value
FROM c WHERE cust IS NOT NULL AND cust <> '' GROUP BY cust"""


COUPON_REDEMPTION_SQL = f"""
WITH {LISTED_ORDERS_CTE}, {SUCCESSFUL_LOOKUPS_CTE},
c AS (SELECT DISTINCT o.order_key, o.total_price,
             trim(json_extract_string(ok.body, '$.d.results[' || i || '].value')) AS coupon
      FROM o JOIN ok ON ok.key = o.order_key AND ok.property = 'appliedCouponCodes',
           range(coalesce(json_array_length(ok.body, '$.d.results'), 0)::BIGINT) t(i))
SELECT coupon, count(*)::BIGINT AS orders, sum(total_price)::DECIMAL(18,2) AS order_value
FROM c WHERE coupon IS NOT NULL AND coupon <> '' GROUP BY coupon"""


def _promotion_target_sales_sql() -> str:
    return f"""
WITH {LISTED_ORDERS_CTE}, {LINES_CTE},
terms AS ({PROMOTION_TERMS_SELECT}),
r AS (SELECT p.code, p.start_date, terms.product_sku FROM promotion_rules p JOIN terms USING (code)
      WHERE p.status = 'PUBLISHED' AND terms.product_sku IS NOT NULL),
dl AS (SELECT l.sku, o.creationtime, l.quantity, l.total_price FROM l JOIN o ON o.order_key = l.order_key)
SELECT r.code, r.product_sku, count(dl.sku)::BIGINT AS lines,
       coalesce(sum(dl.quantity), 0)::BIGINT AS units, coalesce(sum(dl.total_price), 0)::DECIMAL(18,2) AS revenue
FROM r LEFT JOIN dl ON dl.sku = r.product_sku AND dl.creationtime >= r.start_date
GROUP BY r.code, r.product_sku"""


PROMOTION_TARGET_SALES_SQL = _promotion_target_sales_sql()
