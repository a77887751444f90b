"""Estimated reports against exact answers computed by DuckDB."""

import math

from orderflow.jobs import reports
from orderflow.jobs.orders import LISTED_ORDERS_CTE, SUCCESSFUL_LOOKUPS_CTE
from tests.oracle import duckdb_rows

EXACT_CUSTOMERS_SQL = f"""
WITH {LISTED_ORDERS_CTE}, {SUCCESSFUL_LOOKUPS_CTE},
c AS (SELECT CAST(o.creationtime - INTERVAL 3 HOUR AS DATE) AS d,
             CASE WHEN ok.body IS NOT NULL THEN
               nullif(regexp_replace(json_extract_string(ok.body, '$.d.VACPF'), '[^0-9]', '', 'g'), '') END AS cust
      FROM o LEFT JOIN ok ON ok.key = o.order_key AND ok.property = 'user')
SELECT d, count(DISTINCT cust), count(*) FROM c WHERE d IS NOT NULL GROUP BY d"""

LEAD_HOURS_SQL = f"""
WITH {LISTED_ORDERS_CTE},
s AS (SELECT order_key, arg_min(shipping_date, pos) AS ship FROM consignments
      WHERE shipping_date IS NOT NULL GROUP BY order_key)
SELECT CAST(o.creationtime - INTERVAL 3 HOUR AS DATE) AS d,
       epoch_us(s.ship - o.creationtime) / 3.6e9 AS h
FROM o JOIN s ON s.order_key = o.order_key WHERE o.creationtime IS NOT NULL"""


def test_approx_daily_customers_within_five_percent(spark, data_dir):
    exact = {d: (c, n) for d, c, n in duckdb_rows(EXACT_CUSTOMERS_SQL, data_dir)[1]}
    got = {r.order_date: (r.approx_customers, r.orders)
           for r in reports.approx_daily_customers(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, (approx, orders) in got.items():
        customers, n = exact[day]
        assert orders == n
        assert abs(approx - customers) <= 0.05 * customers


def test_lead_time_quantiles_within_one_percent_of_rank(spark, data_dir):
    values = {}
    for d, h in duckdb_rows(LEAD_HOURS_SQL, data_dir)[1]:
        values.setdefault(d, []).append(h)
    got = reports.shipping_lead_time_quantiles(spark, data_dir).collect()
    assert {r.order_date for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.order_date])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for x in vals if x < v - 1e-9)
            at_or_below = sum(1 for x in vals if x <= v + 1e-9)
            target = q * n
            assert below <= target + 0.01 * n + 1 and at_or_below >= math.floor(target - 0.01 * n)
