"""Entry points over the listing, the landed lookups, the store and the run log.

These read the landed tables and return results; the ones that write
(quarantine tables) write under the session's shared folder and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.jobs import defaults as D
from orderflow.jobs.orders import LISTED_ORDERS_CTE
from orderflow.operators.columns import rename_by_dictionary as rename
from orderflow.plans import feed
from orderflow.plans import loads as L
from orderflow.plans import orders as O
from orderflow.plans import store as S
from orderflow.session import fresh_dir
from orderflow.sinks.tables import append_table, report_label, run_log_row
from orderflow.sources import listing
from orderflow.sources.lookups import decode_envelope as decode
from orderflow.sources.tables import Tables

_DAY = f"DATE '{D.STORED_DAY}'"
_START = f"TIMESTAMP '{D.WINDOW_START}'"
_END = f"TIMESTAMP '{D.WINDOW_END}'"
_WINDOW_FIRST = D.TODAY - dt.timedelta(days=D.LOOKBACK_DAYS)
_WINDOW_LAST = D.TODAY - dt.timedelta(days=1)


def filter_creation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows created in the half-open default window, repeats kept."""
    return listing.filter_creation_window(Tables(spark, data_dir).order_headers,
                                          D.WINDOW_START, D.WINDOW_END)


FILTER_CREATION_WINDOW_SQL = f"""
SELECT code, shop_code, pk, creationtime, page, listed_at FROM order_headers
WHERE creationtime >= {_START} AND creationtime < {_END}"""


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the default window once each, numbered into pages of 1,000."""
    return listing.paged_scan(Tables(spark, data_dir).order_headers, D.WINDOW_START, D.WINDOW_END)


PAGED_SCAN_SQL = f"""
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code, shop_code
                        ORDER BY listed_at DESC, page DESC, pk DESC, guid DESC) AS rn_ FROM order_headers)
      WHERE rn_ = 1 AND creationtime >= {_START} AND creationtime < {_END})
SELECT code, shop_code, creationtime,
       (floor((row_number() OVER (ORDER BY creationtime, code, shop_code NULLS FIRST) - 1) / 1000) + 1)::INTEGER
         AS page
FROM o"""


def source_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders of the default window and the pages needed to read them."""
    return listing.source_count(Tables(spark, data_dir).order_headers, D.WINDOW_START, D.WINDOW_END)


SOURCE_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS orders, ceil(count(*) / 1000)::BIGINT AS pages
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code, shop_code
                        ORDER BY listed_at DESC, page DESC, pk DESC, guid DESC) AS rn_ FROM order_headers)
      WHERE rn_ = 1 AND creationtime >= {_START} AND creationtime < {_END})"""


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header rows of the orders stored for the default stored day, fetched by key."""
    t = Tables(spark, data_dir)
    keys = S.loaded_keys(t.order_line_store, D.STORED_DAY).select(
        F.col("numero_pedido").alias("code"), "shop_code")
    return listing.key_lookup(t.order_headers, keys)


KEY_LOOKUP_SQL = f"""
WITH {LISTED_ORDERS_CTE},
k AS (SELECT DISTINCT numero_pedido AS code, nullif(shop_code, 'None') AS shop_code
      FROM order_line_store WHERE order_date = {_DAY})
SELECT o.code AS numero_pedido, o.shop_code, order_key, guid AS id_sistema, name AS nome_ordem,
       email AS email_ordem, phone AS telefone, asb_id, creationtime,
       va_creation_time AS data_criacao_pedido, total_price AS valor_total_pedido,
       total_discounts AS total_desconto,
       CASE WHEN length(global_discount_values_internal) > 2
            THEN TRY_CAST(split_part(global_discount_values_internal, '#', 2) AS DECIMAL(18,2))
            ELSE 0::DECIMAL(18,2) END AS valor_disconto_interno_carrinho
FROM o WHERE EXISTS (SELECT 1 FROM k WHERE k.code = o.code AND k.shop_code IS NOT DISTINCT FROM o.shop_code)"""


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed lookup response classified as ok, empty or error."""
    return decode(Tables(spark, data_dir).link_responses)


DECODE_ENVELOPE_SQL = """
WITH j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM link_responses),
k AS (SELECT *, status <> 200 OR jb IS NULL OR json_type(jb) <> 'OBJECT'
                OR NOT coalesce(list_contains(json_keys(jb), 'd'), false) AS bad
      FROM j)
SELECT key, property, status, fetched_at,
  CASE WHEN bad THEN 'error'
       WHEN json_type(jb, '$.d.results') = 'ARRAY' AND json_array_length(jb, '$.d.results') = 0 THEN 'empty'
       ELSE 'ok' END AS state,
  CASE WHEN bad THEN NULL
       WHEN json_type(jb, '$.d.results') = 'ARRAY' THEN json_array_length(jb, '$.d.results')::INTEGER
       ELSE 1 END AS entities
FROM k"""


ORDER_LISTING_NAMES = {
    "code": "numero_pedido", "guid": "id_sistema", "name": "nome_ordem", "email": "email_ordem",
    "phone": "telefone", "va_creation_time": "data_criacao_pedido",
    "total_price": "valor_total_pedido", "total_discounts": "total_desconto",
    "global_discount_values_internal": "valor_disconto_interno_carrinho",
}
RENAMED_LISTING_COLUMNS = (
    "numero_pedido", "shop_code", "id_sistema", "nome_ordem", "email_ordem", "telefone", "asb_id",
    "creationtime", "data_criacao_pedido", "valor_total_pedido", "total_desconto",
    "valor_disconto_interno_carrinho")


def rename_by_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing with source field names mapped to the warehouse's column names."""
    return rename(Tables(spark, data_dir).order_headers, ORDER_LISTING_NAMES,
                  keep=RENAMED_LISTING_COLUMNS)


RENAME_BY_DICTIONARY_SQL = """
SELECT code AS numero_pedido, shop_code, guid AS id_sistema, name AS nome_ordem,
       email AS email_ordem, phone AS telefone, asb_id, creationtime,
       va_creation_time AS data_criacao_pedido, total_price AS valor_total_pedido,
       total_discounts AS total_desconto,
       global_discount_values_internal AS valor_disconto_interno_carrinho
FROM order_headers"""


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order lines combined by column name, each (order_key, pos) once."""
    return O.distinct_lines(Tables(spark, data_dir).order_entries)


UNION_BATCHES_SQL = """
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_key, pos ORDER BY fetched_at DESC) AS rn_
  FROM order_entries) WHERE rn_ = 1"""


def loaded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order keys already stored for the default stored day."""
    return S.loaded_keys(Tables(spark, data_dir).order_line_store, D.STORED_DAY)


LOADED_KEYS_SQL = f"""
SELECT DISTINCT numero_pedido, nullif(shop_code, 'None') AS shop_code
FROM order_line_store WHERE order_date = {_DAY}"""


def new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the default load day not yet stored for that day."""
    t = Tables(spark, data_dir)
    orders = O.listed_orders_created(t.order_headers, D.LOAD_DAY, D.LOAD_DAY, [])
    fresh = S.new_orders(orders, t.order_line_store, D.LOAD_DAY)
    return fresh.select(F.col("code").alias("numero_pedido"), "shop_code", "creationtime")


NEW_ORDERS_SQL = f"""
WITH {LISTED_ORDERS_CTE},
s AS (SELECT DISTINCT numero_pedido, nullif(shop_code, 'None') AS shop_code FROM order_line_store
      WHERE order_date = DATE '{D.LOAD_DAY}')
SELECT code AS numero_pedido, shop_code, creationtime FROM o
WHERE CAST(creationtime - INTERVAL 3 HOUR AS DATE) = DATE '{D.LOAD_DAY}'
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.numero_pedido = o.code
                  AND s.shop_code IS NOT DISTINCT FROM o.shop_code)"""


def delete_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows outside the default look-back window (inclusive day range)."""
    first, last = D.TODAY - dt.timedelta(days=D.LOOKBACK_DAYS), D.TODAY - dt.timedelta(days=1)
    store = Tables(spark, data_dir).order_line_store
    inside = F.col("order_date").between(F.lit(first), F.lit(last))
    return store.where(~F.coalesce(inside, F.lit(False)))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest business day of the default load window."""
    return L.date_bounds(Tables(spark, data_dir).order_headers, D.WINDOW_START, D.WINDOW_END)


DATE_BOUNDS_SQL = f"""
SELECT min(CAST(creationtime - INTERVAL 3 HOUR AS DATE)) AS first_day,
       max(CAST(creationtime - INTERVAL 3 HOUR AS DATE)) AS last_day
FROM order_headers WHERE creationtime >= {_START} AND creationtime < {_END}"""


def lookback_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default look-back window in 3-day batches with their order counts."""
    orders = O.listed_orders_created(Tables(spark, data_dir).order_headers, _WINDOW_FIRST, _WINDOW_LAST, [])
    return L.lookback_batches(orders, D.TODAY, D.LOOKBACK_DAYS, D.BATCH_DAYS)


def failed_batch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed backfill batches as their orders' distinct local creation times."""
    orders = O.listed_orders_created(Tables(spark, data_dir).order_headers, _WINDOW_FIRST, _WINDOW_LAST,
                                     ["va_creation_time"])
    bad = L.failed_batches(D.TODAY, D.LOOKBACK_DAYS, D.FAILED_DAYS, D.BATCH_DAYS)
    return L.quarantine_rows(orders, bad)


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the last realtime load started and whether the loader is stale."""
    return L.freshness_check(Tables(spark, data_dir).load_runs, D.NOW_LOCAL, D.FRESHNESS_SECONDS)


FRESHNESS_CHECK_SQL = f"""
SELECT max(start_time) AS last_start,
       floor(epoch(TIMESTAMP '{D.NOW_LOCAL}' - max(start_time)))::BIGINT AS seconds_since,
       floor(epoch(TIMESTAMP '{D.NOW_LOCAL}' - max(start_time))) > {D.FRESHNESS_SECONDS} AS blocked
FROM load_runs WHERE contains(report, 'Realtime') HAVING max(start_time) IS NOT NULL"""


def run_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, failures, records and mean duration per day and load kind."""
    return L.run_history_summary(Tables(spark, data_dir).load_runs)


RUN_HISTORY_SUMMARY_SQL = """
SELECT CAST(start_time AS DATE) AS day,
       CASE WHEN contains(report, 'Realtime') THEN 'Realtime' WHEN contains(report, 'D-15') THEN 'D-15'
            WHEN contains(report, 'D-30') THEN 'D-30' ELSE 'other' END AS kind,
       count(*)::BIGINT AS runs, count(*) FILTER (WHERE failed)::BIGINT AS failed_runs,
       sum(records)::BIGINT AS records, avg(execution_time) AS mean_seconds
FROM load_runs GROUP BY ALL"""


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log with one more entry: a realtime run of the default clock."""
    runs = Tables(spark, data_dir).load_runs
    entry = run_log_row(spark, D.RUN_TS, report_label("Realtime", D.RUN_TS), 0,
                        failed_batches=[], error=None, duration_seconds=0.0)
    return runs.unionByName(entry)


def late_data_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window orders missing from the store or stored with an outdated status."""
    t = Tables(spark, data_dir)
    orders = O.listed_orders_created(t.order_headers, _WINDOW_FIRST, _WINDOW_LAST, ["status_code"])
    return S.late_data_repair(orders, t.order_line_store, D.TODAY, D.LOOKBACK_DAYS)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business day, distinct orders at the source against distinct orders stored."""
    t = Tables(spark, data_dir)
    return S.reconcile_counts(O.listed_orders(t.order_headers, ["creationtime"]), t.order_line_store)


RECONCILE_COUNTS_SQL = f"""
WITH {LISTED_ORDERS_CTE},
src AS (SELECT code, shop_code, CAST(creationtime - INTERVAL 3 HOUR AS DATE) AS d FROM o
        WHERE creationtime IS NOT NULL),
st AS (SELECT DISTINCT numero_pedido, nullif(shop_code, 'None') AS shop_code, order_date AS d
       FROM order_line_store),
a AS (SELECT d, count(*) AS n,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.numero_pedido = src.code
                 AND st.shop_code IS NOT DISTINCT FROM src.shop_code AND st.d = src.d)) AS unseen
      FROM src GROUP BY d),
b AS (SELECT d, count(*) AS n FROM st GROUP BY d)
SELECT coalesce(a.d, b.d) AS order_date, coalesce(a.n, 0)::BIGINT AS source_orders,
       coalesce(b.n, 0)::BIGINT AS stored_orders, (coalesce(a.n, 0) - coalesce(b.n, 0))::BIGINT AS difference,
       coalesce(a.unseen, 0)::BIGINT AS unseen
FROM a FULL JOIN b ON a.d = b.d"""


def stored_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses each stored order went through across successive loads."""
    return S.stored_status_history(Tables(spark, data_dir).order_line_store)


def store_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows failing a check, written to a quarantine table and read back."""
    failing = S.store_quality_check(Tables(spark, data_dir).order_line_store)
    target = fresh_dir(spark, "quarantine-store-quality")
    append_table(failing, target)
    return spark.read.parquet(target)


DELETE_DATE_RANGE_SQL = f"""
SELECT * FROM order_line_store
WHERE order_date IS NULL OR NOT (order_date BETWEEN DATE '{_WINDOW_FIRST}' AND DATE '{_WINDOW_LAST}')"""

LOOKBACK_BATCHES_SQL = f"""
WITH {LISTED_ORDERS_CTE},
b AS (SELECT (g + 1)::INTEGER AS batch,
             CAST(DATE '{_WINDOW_FIRST}' + INTERVAL (g * {D.BATCH_DAYS}) DAY AS DATE) AS first_day,
             CAST(least(DATE '{_WINDOW_FIRST}' + INTERVAL (g * {D.BATCH_DAYS} + {D.BATCH_DAYS} - 1) DAY,
                        DATE '{_WINDOW_LAST}') AS DATE) AS last_day
      FROM range(0, CAST(ceil({D.LOOKBACK_DAYS} / {D.BATCH_DAYS}) AS BIGINT)) t(g)),
d AS (SELECT CAST(creationtime - INTERVAL 3 HOUR AS DATE) AS bd FROM o WHERE creationtime IS NOT NULL)
SELECT batch, first_day, last_day,
       (SELECT count(*) FROM d WHERE d.bd BETWEEN b.first_day AND b.last_day)::BIGINT AS orders
FROM b"""

FAILED_BATCH_QUARANTINE_SQL = f"""
WITH {LISTED_ORDERS_CTE},
b AS (SELECT g + 1 AS batch,
             CAST(DATE '{_WINDOW_FIRST}' + INTERVAL (g * {D.BATCH_DAYS}) DAY AS DATE) AS first_day,
             CAST(least(DATE '{_WINDOW_FIRST}' + INTERVAL (g * {D.BATCH_DAYS} + {D.BATCH_DAYS} - 1) DAY,
                        DATE '{_WINDOW_LAST}') AS DATE) AS last_day
      FROM range(0, CAST(ceil({D.LOOKBACK_DAYS} / {D.BATCH_DAYS}) AS BIGINT)) t(g)),
bad AS (SELECT * FROM b WHERE EXISTS (SELECT 1 FROM (VALUES {", ".join(f"(DATE '{d}')" for d in D.FAILED_DAYS)}) f(d)
                                      WHERE f.d BETWEEN b.first_day AND b.last_day)),
x AS (SELECT bad.batch, strftime(o.va_creation_time, '%Y-%m-%d %H:%M:%S') AS t
      FROM o JOIN bad ON CAST(o.creationtime - INTERVAL 3 HOUR AS DATE) BETWEEN bad.first_day AND bad.last_day)
SELECT coalesce(string_agg(DISTINCT t, ',' ORDER BY t), '') AS failed_dates FROM x GROUP BY batch"""

RUN_LOG_APPEND_SQL = f"""
SELECT * FROM load_runs
UNION ALL
SELECT TIMESTAMP '{D.RUN_TS}', 'Carga pedidos Realtime - {D.RUN_TS:%H:%M}', 0, false, NULL, 0.0"""

LATE_DATA_REPAIR_SQL = f"""
WITH {LISTED_ORDERS_CTE},
w AS (SELECT code, shop_code, CAST(creationtime - INTERVAL 3 HOUR AS DATE) AS d,
             coalesce(status_code, 'na') AS st FROM o
      WHERE CAST(creationtime - INTERVAL 3 HOUR AS DATE) BETWEEN DATE '{_WINDOW_FIRST}' AND DATE '{_WINDOW_LAST}'),
s AS (SELECT numero_pedido, nullif(shop_code, 'None') AS shop, order_date, status_pedido FROM order_line_store
      WHERE order_date BETWEEN DATE '{_WINDOW_FIRST}' AND DATE '{_WINDOW_LAST}'),
r AS (SELECT w.code AS numero_pedido, w.shop_code, w.d AS order_date,
        CASE WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.numero_pedido = w.code
                              AND s.shop IS NOT DISTINCT FROM w.shop_code AND s.order_date = w.d) THEN 'missing'
             WHEN EXISTS (SELECT 1 FROM s WHERE s.numero_pedido = w.code AND s.shop IS NOT DISTINCT FROM w.shop_code
                          AND s.order_date = w.d AND s.status_pedido IS DISTINCT FROM w.st) THEN 'changed'
        END AS reason FROM w)
SELECT * FROM r WHERE reason IS NOT NULL"""

STORED_STATUS_HISTORY_SQL = """
WITH r AS (SELECT numero_pedido, nullif(shop_code, 'None') AS shop_code, status_pedido,
                  min(data_request) AS f FROM order_line_store GROUP BY 1, 2, 3)
SELECT numero_pedido, shop_code,
       list(status_pedido ORDER BY f NULLS FIRST, status_pedido NULLS FIRST) AS statuses,
       (count(*) - 1)::INTEGER AS changes
FROM r GROUP BY 1, 2"""

STORE_QUALITY_CHECK_SQL = r"""
WITH c AS (
  SELECT uuid, numero_pedido, order_date, list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(quantidade, '[0-9]+'), false) THEN 'quantity' END,
    CASE WHEN NOT coalesce(regexp_full_match(valor_total_sku, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 'amount' END,
    CASE WHEN NOT coalesce(cpf = 'na' OR regexp_full_match(cpf, '[0-9a-f]{64}'), false) THEN 'cpf' END,
    CASE WHEN coalesce(CASE WHEN regexp_full_match(substr(data_criacao_pedido, 1, 10), '\d{4}-\d{2}-\d{2}')
                            THEN TRY_CAST(substr(data_criacao_pedido, 1, 10) AS DATE) END <> order_date, true)
         THEN 'date' END], lambda x: x IS NOT NULL) AS reasons
  FROM order_line_store)
SELECT * FROM c WHERE len(reasons) > 0"""


def failed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business days whose raw order feed is incomplete, to be fetched again."""
    return feed.failed_days(Tables(spark, data_dir).feed_responses)
