"""Entry points for the order entities and the order-line fact table.

Each ``*_SQL`` constant states, in DuckDB SQL over the landed tables
registered as views under their own names, what the entry point of the same
name returns with the default parameters.  The test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.calendar import business_day
from orderflow.functions.encoding import encode_lookup_key as encode
from orderflow.jobs import defaults as D
from orderflow.plans import fact as X
from orderflow.plans import orders as O
from orderflow.sources.tables import Tables

# Latest listing per order, as a CTE named ``o`` with the lookup key ``order_key``.
LISTED_ORDERS_CTE = """
o AS (
  SELECT *, code || '|' || coalesce(shop_code, 'null') AS order_key
  FROM (
    SELECT *, row_number() OVER (PARTITION BY code, shop_code
                                 ORDER BY listed_at DESC, page DESC, pk DESC, guid DESC) AS rn_
    FROM order_headers)
  WHERE rn_ = 1)"""

# Latest status-200 body per lookup, as a CTE named ``ok``.
SUCCESSFUL_LOOKUPS_CTE = """
ok AS (
  SELECT key, property, body FROM (
    SELECT *, row_number() OVER (PARTITION BY key, property
                                 ORDER BY fetched_at DESC, body DESC) AS rn_
    FROM link_responses WHERE status = 200)
  WHERE rn_ = 1)"""


HEADER_SOURCE_COLUMNS = (
    "guid", "name", "email", "phone", "asb_id", "creationtime", "va_creation_time", "total_price",
    "total_discounts", "global_discount_values_internal")
# Listing column behind each one-to-one field.
FIELD_SOURCES = {"status_pedido": "status_code", "login": "vendor_uid", "dias_entrega": "delivery_days",
                 "sales_application": "sales_application", "delivery_status": "delivery_status",
                 "tipo_pedido": "order_type"}


def _orders(spark: SparkSession, data_dir: str, columns=()) -> tuple[Tables, DataFrame]:
    """The landed tables and the listed orders, reading only ``columns`` of the listing."""
    t = Tables(spark, data_dir)
    return t, O.listed_orders(t.order_headers, columns)


def order_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, typed header row per order with its key and cart discount."""
    _, orders = _orders(spark, data_dir, HEADER_SOURCE_COLUMNS)
    return O.order_header(orders)


ORDER_HEADER_SQL = f"""
WITH {LISTED_ORDERS_CTE}
SELECT code AS numero_pedido, shop_code, order_key, guid AS id_sistema, name AS nome_ordem,
       email AS email_ordem, phone AS telefone, asb_id, creationtime,
       va_creation_time AS data_criacao_pedido, total_price AS valor_total_pedido,
       total_discounts AS total_desconto,
       CASE WHEN length(global_discount_values_internal) > 2
            THEN TRY_CAST(split_part(global_discount_values_internal, '#', 2) AS DECIMAL(18,2))
            ELSE 0::DECIMAL(18,2) END AS valor_disconto_interno_carrinho
FROM o"""


def _field(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        _, orders = _orders(spark, data_dir, (FIELD_SOURCES[name],))
        return O.order_field(orders, name)
    return run


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status code per order, ``na`` when missing."""
    return _field("status_pedido")(spark, data_dir)


def order_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling agent's login per order, ``0`` when there is none."""
    return _field("login")(spark, data_dir)


def order_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promised delivery days per order, 0 when unknown."""
    return _field("dias_entrega")(spark, data_dir)


def order_sales_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales channel code per order."""
    return _field("sales_application")(spark, data_dir)


def order_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery status code per order."""
    return _field("delivery_status")(spark, data_dir)


def order_type_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order type code per order."""
    return _field("tipo_pedido")(spark, data_dir)


def _field_sql(expr: str, name: str) -> str:
    return f"WITH {LISTED_ORDERS_CTE}\nSELECT code AS numero_pedido, shop_code, {expr} AS {name} FROM o"


ORDER_STATUS_SQL = _field_sql("coalesce(status_code, 'na')", "status_pedido")
ORDER_VENDOR_SQL = _field_sql("coalesce(vendor_uid, '0')", "login")
ORDER_DELIVERY_DAYS_SQL = _field_sql("coalesce(delivery_days, 0)::INTEGER", "dias_entrega")
ORDER_SALES_CHANNEL_SQL = _field_sql("coalesce(sales_application, 'na')", "sales_application")
ORDER_DELIVERY_STATUS_SQL = _field_sql("coalesce(delivery_status, 'na')", "delivery_status")
ORDER_TYPE_CODE_SQL = _field_sql("coalesce(order_type, 'na')", "tipo_pedido")


def order_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer id, name, tax id and mobile from the user lookup (``na`` if it failed)."""
    t, orders = _orders(spark, data_dir)
    return O.lookup_entity(orders, t.link_responses, "user", O.customer_columns())


def _lookup_sql(prop: str, select: str) -> str:
    return f"""
WITH {LISTED_ORDERS_CTE}, {SUCCESSFUL_LOOKUPS_CTE}
SELECT o.code AS numero_pedido, o.shop_code, {select}
FROM o LEFT JOIN ok ON ok.key = o.order_key AND ok.property = '{prop}'"""


def _na(path: str) -> str:
    return f"CASE WHEN ok.body IS NULL THEN 'na' ELSE json_extract_string(ok.body, '{path}') END"


ORDER_CUSTOMER_SQL = _lookup_sql("user", ", ".join([
    f"{_na('$.d.uid')} AS codigo_unico_cliente", f"{_na('$.d.name')} AS nome_cliente",
    f"{_na('$.d.VACPF')} AS cpf", f"{_na('$.d.VAMobile')} AS celular"]))


def order_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two applied coupon codes per order: internal and cart coupon."""
    t, orders = _orders(spark, data_dir)
    return O.lookup_entity(orders, t.link_responses, "appliedCouponCodes", O.coupon_columns())


ORDER_COUPONS_SQL = _lookup_sql("appliedCouponCodes", """
  CASE WHEN ok.body IS NULL THEN 'na'
       WHEN coalesce(json_array_length(ok.body, '$.d.results'), 0) >= 1
         THEN json_extract_string(ok.body, '$.d.results[0].value')
       ELSE '' END AS cupom_interno,
  CASE WHEN ok.body IS NULL THEN 'na'
       WHEN coalesce(json_array_length(ok.body, '$.d.results'), 0) >= 2
         THEN json_extract_string(ok.body, '$.d.results[1].value')
       ELSE 'na' END AS cupom_carrinho""")


def order_payment_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalments, instalment value, payment id and card brand per order."""
    t, orders = _orders(spark, data_dir)
    return O.lookup_entity(orders, t.link_responses, "paymentInfo", O.payment_info_columns())


ORDER_PAYMENT_INFO_SQL = _lookup_sql("paymentInfo", f"""
  TRY_CAST(json_extract_string(ok.body, '$.d.VAInstallment') AS BIGINT) AS qtd_parcelas,
  TRY_CAST(json_extract_string(ok.body, '$.d.VAInstallmentValue') AS DECIMAL(18,2)) AS valor_parcela,
  {_na('$.d.code')} AS codigo_ident_pgto, {_na('$.d.VACardType')} AS bandeira_cartao""")


def delivery_address(spark: SparkSession, data_dir: str, keep_street: bool = False) -> DataFrame:
    """Delivery address id and key per order (street details only on request)."""
    t, orders = _orders(spark, data_dir)
    return O.lookup_entity(orders, t.link_responses, "deliveryAddress",
                           O.address_columns(keep_street))


DELIVERY_ADDRESS_SQL = _lookup_sql(
    "deliveryAddress", f"{_na('$.d.id')} AS region_id, {_na('$.d.integrationKey')} AS region_key")


def address_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code of each order's delivery region."""
    t, orders = _orders(spark, data_dir)
    return O.lookup_entity(orders, t.link_responses, "deliveryAddress", O.region_columns())


ADDRESS_REGION_SQL = _lookup_sql("deliveryAddress", f"{_na('$.d.region.isocodeShort')} AS regional")


def pseudonymize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail, phone, tax id and mobile per order as salted SHA-256 digests."""
    t, orders = _orders(spark, data_dir, ("email", "phone"))
    return O.pseudonymized_contacts(orders, t.link_responses, D.SALT)


PSEUDONYMIZE_CONTACTS_SQL = _lookup_sql("user", f"""
  sha256(o.email || '{D.SALT}') AS email_ordem, sha256(o.phone || '{D.SALT}') AS telefone,
  CASE WHEN ok.body IS NULL THEN 'na'
       ELSE sha256(json_extract_string(ok.body, '$.d.VACPF') || '{D.SALT}') END AS cpf,
  CASE WHEN ok.body IS NULL THEN 'na'
       ELSE sha256(json_extract_string(ok.body, '$.d.VAMobile') || '{D.SALT}') END AS celular""")


def business_day_of_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business day of each order (03:00 UTC to 02:59:59.999999 UTC next day)."""
    _, orders = _orders(spark, data_dir, ("creationtime",))
    return orders.select(orders["code"].alias("numero_pedido"), "shop_code", "creationtime",
                         business_day("creationtime").alias("order_date"))


BUSINESS_DAY_OF_ORDERS_SQL = f"""
WITH {LISTED_ORDERS_CTE}
SELECT code AS numero_pedido, shop_code, creationtime,
       CAST(creationtime - INTERVAL 3 HOUR AS DATE) AS order_date
FROM o"""


def encode_lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order key percent-encoded for a lookup address."""
    _, orders = _orders(spark, data_dir)
    return orders.select("order_key").distinct().select("order_key", encode("order_key").alias("encoded"))


def latest_payment_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's payment transactions at its latest transaction time, ties kept."""
    t, orders = _orders(spark, data_dir)
    return O.latest_transactions_all(orders, t.payment_transactions)


LATEST_PAYMENT_TRANSACTION_SQL = f"""
WITH {LISTED_ORDERS_CTE},
m AS (SELECT order_key, max(transaction_time) AS mt FROM payment_transactions
      WHERE transaction_time IS NOT NULL GROUP BY order_key),
top AS (SELECT p.* FROM payment_transactions p JOIN m
        ON p.order_key = m.order_key AND p.transaction_time = m.mt)
SELECT o.code AS numero_pedido, o.shop_code, top.pos,
       CASE WHEN top.order_key IS NULL THEN 'na' ELSE top.code END AS codigo_transacao,
       top.transaction_time AS data_transacao_pgto,
       CASE WHEN top.order_key IS NULL THEN 'na' ELSE top.fi_status END AS fii_status,
       coalesce(top.fi_code, '') AS fii_codigo,
       CASE WHEN top.order_key IS NULL THEN 'na' ELSE top.authorization_code END AS fii_autorizacao,
       CASE WHEN top.order_key IS NULL THEN 'na' ELSE top.request_id END AS codigo_requisicao,
       CASE WHEN top.order_key IS NULL THEN 'na' ELSE top.request_token END AS token_requisicao,
       CASE WHEN top.order_key IS NULL THEN 'na' ELSE top.payment_provider END AS provedor_pagamento
FROM o LEFT JOIN top ON top.order_key = o.order_key"""


def latest_payment_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest entry of each order's first latest payment transaction."""
    t, orders = _orders(spark, data_dir)
    return O.latest_payment_entry(orders, t.payment_transactions, t.payment_entries)


# First latest transaction per order (CTE ``ft``) and latest entry per transaction (``fe``).
PAYMENT_PICKS_CTE = """
ft AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_key
                      ORDER BY transaction_time DESC, pos ASC) AS rn_
                      FROM payment_transactions WHERE transaction_time IS NOT NULL) WHERE rn_ = 1),
fe AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_code
                      ORDER BY pt_time DESC, pos ASC) AS rn_
                      FROM payment_entries WHERE pt_time IS NOT NULL) WHERE rn_ = 1)"""

LATEST_PAYMENT_ENTRY_SQL = f"""
WITH {LISTED_ORDERS_CTE}, {PAYMENT_PICKS_CTE}
SELECT o.code AS numero_pedido, o.shop_code,
       CASE WHEN fe.pt_time IS NULL THEN 'na' ELSE fe.code END AS codigo_transacao_pgto,
       fe.pt_time AS data_transacao_final, fe.amount AS valor_transacao,
       CASE WHEN fe.pt_time IS NULL THEN 'na' ELSE fe.transaction_status END AS status_transacao,
       CASE WHEN fe.pt_time IS NULL THEN 'na' ELSE fe.transaction_status_details END
         AS status_transacao_detalhada
FROM o LEFT JOIN ft ON ft.order_key = o.order_key
       LEFT JOIN fe ON fe.transaction_code = ft.code"""


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with SKU, typed amounts, parsed discount and the order's gift flags."""
    t, orders = _orders(spark, data_dir)
    return O.order_lines(orders, t.order_entries)


# Distinct lines (CTE ``l``) with SKU, and gift flags per order (``g``).
LINES_CTE = """
l AS (SELECT *, CASE WHEN len(string_split(integration_key, '|')) = 4
                     THEN string_split(integration_key, '|')[4]
                     ELSE string_split(integration_key, '|')[5] END AS sku
      FROM (SELECT *, row_number() OVER (PARTITION BY order_key, pos ORDER BY fetched_at DESC) AS rn_
            FROM order_entries) WHERE rn_ = 1),
g AS (SELECT order_key, string_agg(CASE WHEN give_away THEN '1' ELSE '0' END, '|' ORDER BY pos) AS brinde
      FROM l GROUP BY order_key)"""

ORDER_LINES_SQL = f"""
WITH {LISTED_ORDERS_CTE}, {LINES_CTE}
SELECT o.code AS numero_pedido, o.shop_code, l.pos, l.sku AS sku_produto,
       l.quantity AS quantidade, l.base_price AS preco_base, l.total_price AS valor_total_sku,
       l.entry_discount AS desconto_global,
       CASE WHEN l.order_key IS NULL THEN NULL
            WHEN length(l.discount_values_internal) > 2
            THEN TRY_CAST(split_part(l.discount_values_internal, '#', 2) AS DECIMAL(18,2))
            ELSE 0::DECIMAL(18,2) END AS desconto_interno,
       g.brinde
FROM o LEFT JOIN l ON l.order_key = o.order_key LEFT JOIN g ON g.order_key = o.order_key"""


def line_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line's product EAN, names and manufacturer (one product per SKU)."""
    t, orders = _orders(spark, data_dir)
    return O.line_product(orders, t.order_entries, t.products)


PRODUCT_BY_SKU_CTE = """
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY pk) AS rn_
                     FROM products WHERE catalog_version = 'Online') WHERE rn_ = 1)"""

LINE_PRODUCT_SQL = f"""
WITH {LISTED_ORDERS_CTE}, {LINES_CTE}, {PRODUCT_BY_SKU_CTE}
SELECT o.code AS numero_pedido, o.shop_code, l.pos, l.sku AS sku_produto, p.ean,
       p.name AS nome_produto, p.commercial_name AS nome_comercial,
       p.manufacturer_aid AS codigo_fabricante, p.manufacturer_name AS nome_fabricante
FROM o JOIN l ON l.order_key = o.order_key LEFT JOIN p ON p.code = l.sku"""


def order_consignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's consignments as pipe-joined codes, invoices and ERP errors."""
    t, orders = _orders(spark, data_dir)
    cons = O.consignments_per_order(t.consignments)
    joined = O.order_ids(orders).join(cons, "order_key", "left")
    return joined.select("numero_pedido", "shop_code",
                         *O.consignment_columns(include_status=False))


CONSIGNMENTS_CTE = """
c AS (SELECT DISTINCT * FROM consignments),
cs AS (SELECT order_key,
         string_agg(coalesce(code, 'na'), '|' ORDER BY pos) AS codigo_rastreio,
         string_agg(coalesce(tracking_id, 'na'), '|' ORDER BY pos) AS ov,
         string_agg(coalesce(sap_code, 'na'), '|' ORDER BY pos) AS codigo_sap,
         string_agg(coalesce(invoice_number, 'na'), '|' ORDER BY pos) AS numero_nf,
         string_agg(coalesce(invoice_series_number, 'na'), '|' ORDER BY pos) AS numero_serie_nf,
         string_agg(CASE WHEN tracking_id IS NULL THEN coalesce(sap_error_message, 'na') ELSE 'na' END,
                    '|' ORDER BY pos) AS sap_msg,
         string_agg(coalesce(status_code, 'na'), '|' ORDER BY pos) AS status_macro,
         (array_agg(creation_time ORDER BY pos))[1] AS data_criacao_nf,
         (array_agg(shipping_date ORDER BY pos))[1] AS data_envio
       FROM c GROUP BY order_key)"""

ORDER_CONSIGNMENTS_SQL = f"""
WITH {LISTED_ORDERS_CTE}, {CONSIGNMENTS_CTE}
SELECT o.code AS numero_pedido, o.shop_code,
       coalesce(cs.codigo_rastreio, 'na') AS codigo_rastreio, coalesce(cs.ov, 'na') AS ov,
       coalesce(cs.codigo_sap, 'na') AS codigo_sap, coalesce(cs.numero_nf, 'na') AS numero_nf,
       coalesce(cs.numero_serie_nf, 'na') AS numero_serie_nf, coalesce(cs.sap_msg, 'na') AS sap_msg,
       cs.data_criacao_nf, cs.data_envio
FROM o LEFT JOIN cs ON cs.order_key = o.order_key"""


def consignment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of each order's consignments, pipe-joined in source order."""
    t, orders = _orders(spark, data_dir)
    cons = O.consignments_per_order(t.consignments).select("order_key", "status_macro")
    joined = O.order_ids(orders).join(cons, "order_key", "left")
    return joined.select("numero_pedido", "shop_code",
                         F.coalesce("status_macro", F.lit("na")).alias("status_macro"))


CONSIGNMENT_STATUS_SQL = f"""
WITH {LISTED_ORDERS_CTE}, {CONSIGNMENTS_CTE}
SELECT o.code AS numero_pedido, o.shop_code, coalesce(cs.status_macro, 'na') AS status_macro
FROM o LEFT JOIN cs ON cs.order_key = o.order_key"""


def region_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery region with its country."""
    return O.region_country(Tables(spark, data_dir).link_responses)


REGIONS_CTE = """
r AS (SELECT key, fetched_at, body FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, body DESC) AS rn_
        FROM link_responses WHERE status = 200 AND property = 'deliveryAddress') WHERE rn_ = 1)"""

REGION_COUNTRY_SQL = f"""
WITH {REGIONS_CTE},
x AS (SELECT json_extract_string(body, '$.d.region.isocode') AS region_isocode,
             json_extract_string(body, '$.d.region.isocodeShort') AS region_short,
             json_extract_string(body, '$.d.region.name') AS region_name,
             json_extract_string(body, '$.d.region.country.isocode') AS country_isocode,
             json_extract_string(body, '$.d.region.country.name') AS country_name,
             row_number() OVER (PARTITION BY json_extract_string(body, '$.d.region.isocode')
                                ORDER BY fetched_at DESC, body DESC) AS rn_
      FROM r)
SELECT region_isocode, region_short, region_name, country_isocode, country_name
FROM x WHERE rn_ = 1 AND region_isocode IS NOT NULL"""


def region_localized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery region's name per language."""
    return O.region_localized_names(Tables(spark, data_dir).link_responses)


def order_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's discount rows as its discounts lookup delivered them."""
    return O.order_discounts(Tables(spark, data_dir).link_responses)


def order_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line fact of every listed order, personal fields pseudonymized."""
    t = Tables(spark, data_dir)
    return X.order_line_fact(t.order_headers, t.link_responses, t.order_entries,
                             t.payment_transactions, t.payment_entries, t.consignments,
                             t.products, D.SALT, D.RUN_TS)


def stringify_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line fact rendered as text in the stored table's layout."""
    return X.stringify(order_line_fact(spark, data_dir), D.MARKER)


def _text_of(alias: str, path: str) -> str:
    return f"CASE WHEN {alias}.body IS NULL THEN 'na' ELSE json_extract_string({alias}.body, '{path}') END"


def _hashed_of(alias: str, path: str) -> str:
    return (f"CASE WHEN {alias}.body IS NULL THEN 'na' "
            f"ELSE sha256(json_extract_string({alias}.body, '{path}') || '{D.SALT}') END")


ORDER_LINE_FACT_SQL = f"""
WITH {LISTED_ORDERS_CTE}, {SUCCESSFUL_LOOKUPS_CTE}, {PAYMENT_PICKS_CTE}, {LINES_CTE},
{CONSIGNMENTS_CTE}, {PRODUCT_BY_SKU_CTE}
SELECT o.guid AS id_sistema,
       sha256(o.code || '|' || coalesce(o.shop_code, '') || '|' || coalesce(CAST(l.pos AS VARCHAR), ''))
         AS uuid,
       o.va_creation_time AS data_criacao_pedido, TIMESTAMP '{D.RUN_TS}' AS data_request,
       o.code AS numero_pedido, coalesce(o.status_code, 'na') AS status_pedido,
       {_hashed_of('u', '$.d.VACPF')} AS cpf, {_hashed_of('u', '$.d.VAMobile')} AS celular,
       sha256(o.email || '{D.SALT}') AS email_ordem, l.sku AS sku_produto,
       CASE WHEN pi.body IS NOT NULL
            THEN TRY_CAST(json_extract_string(pi.body, '$.d.VAInstallment') AS BIGINT) END AS qtd_parcelas,
       CASE WHEN pi.body IS NOT NULL
            THEN TRY_CAST(json_extract_string(pi.body, '$.d.VAInstallmentValue') AS DECIMAL(18,2)) END
         AS valor_parcela,
       l.total_price AS valor_total_sku, {_text_of('pi', '$.d.VACardType')} AS bandeira_cartao,
       o.total_price AS valor_total_pedido, o.total_discounts AS total_desconto,
       ft.transaction_time AS data_transacao_pgto, coalesce(ft.fi_code, '') AS fii_codigo,
       CASE WHEN ft.order_key IS NULL THEN 'na' ELSE ft.authorization_code END AS fii_autorizacao,
       CASE WHEN ft.order_key IS NULL THEN 'na' ELSE ft.fi_status END AS fii_status,
       CASE WHEN ft.order_key IS NULL THEN 'na' ELSE ft.request_token END AS token_requisicao,
       CASE WHEN ft.order_key IS NULL THEN 'na' ELSE ft.payment_provider END AS provedor_pagamento,
       CASE WHEN fe.pt_time IS NULL THEN 'na' ELSE fe.transaction_status END AS status_transacao,
       fe.amount AS valor_transacao, fe.pt_time AS data_transacao_final,
       CASE WHEN fe.pt_time IS NULL THEN 'na' ELSE fe.transaction_status_details END
         AS status_transacao_detalhada,
       g.brinde,
       CASE WHEN cc.body IS NULL THEN 'na'
            WHEN coalesce(json_array_length(cc.body, '$.d.results'), 0) >= 1
              THEN json_extract_string(cc.body, '$.d.results[0].value') ELSE '' END AS cupom_interno,
       CASE WHEN cc.body IS NULL THEN 'na'
            WHEN coalesce(json_array_length(cc.body, '$.d.results'), 0) >= 2
              THEN json_extract_string(cc.body, '$.d.results[1].value') ELSE 'na' END AS cupom_carrinho,
       coalesce(cs.codigo_sap, 'na') AS codigo_sap, coalesce(cs.ov, 'na') AS ov,
       coalesce(cs.numero_serie_nf, 'na') AS numero_serie_nf, cs.data_criacao_nf,
       coalesce(cs.codigo_rastreio, 'na') AS codigo_rastreio,
       coalesce(o.delivery_days, 0)::INTEGER AS dias_entrega, coalesce(cs.sap_msg, 'na') AS sap_msg,
       l.quantity AS quantidade, l.base_price AS preco_base, o.shop_code,
       coalesce(o.vendor_uid, '0') AS login, coalesce(cs.numero_nf, 'na') AS numero_nf,
       p.commercial_name AS nome_comercial, coalesce(o.sales_application, 'na') AS sales_application,
       o.asb_id, coalesce(o.delivery_status, 'na') AS delivery_status,
       coalesce(o.order_type, 'na') AS tipo_pedido, {_text_of('ad', '$.d.region.isocodeShort')} AS regional,
       coalesce(cs.status_macro, 'na') AS status_macro,
       CAST(o.creationtime - INTERVAL 3 HOUR AS DATE) AS order_date
FROM o
LEFT JOIN ok u ON u.key = o.order_key AND u.property = 'user'
LEFT JOIN ok pi ON pi.key = o.order_key AND pi.property = 'paymentInfo'
LEFT JOIN ok cc ON cc.key = o.order_key AND cc.property = 'appliedCouponCodes'
LEFT JOIN ok ad ON ad.key = o.order_key AND ad.property = 'deliveryAddress'
LEFT JOIN ft ON ft.order_key = o.order_key
LEFT JOIN fe ON fe.transaction_code = ft.code
LEFT JOIN cs ON cs.order_key = o.order_key
LEFT JOIN l ON l.order_key = o.order_key
LEFT JOIN g ON g.order_key = o.order_key
LEFT JOIN p ON p.code = l.sku"""

def stringify_sql(fact_sql: str) -> str:
    """The stored-layout text rendering of a fact statement."""
    return ("SELECT "
            + ", ".join(f"coalesce(CAST(f.{name} AS VARCHAR), '{D.MARKER}') AS {name}" for name in X.FACT_COLUMNS)
            + f", f.order_date FROM ({fact_sql}) f")


STRINGIFY_EXPORT_SQL = stringify_sql(ORDER_LINE_FACT_SQL)

ENCODE_LOOKUP_KEY_SQL = f"""
WITH {LISTED_ORDERS_CTE}
SELECT DISTINCT order_key,
       replace(replace(replace(url_encode(order_key), '%2F', '/'), '%2A', '*'), '~', '%7E') AS encoded
FROM o"""

REGION_LOCALIZED_NAMES_SQL = f"""
WITH {REGIONS_CTE},
n AS (SELECT json_extract_string(body, '$.d.region.isocode') AS region_isocode, fetched_at,
             json_extract_string(body, '$.d.region.localizedAttributes.results[' || i || '].language') AS language,
             json_extract_string(body, '$.d.region.localizedAttributes.results[' || i || '].name') AS name
      FROM r, range(coalesce(json_array_length(body, '$.d.region.localizedAttributes.results'), 0)::BIGINT) t(i))
SELECT region_isocode, language, name FROM (
  SELECT *, row_number() OVER (PARTITION BY region_isocode, language
                               ORDER BY fetched_at DESC, name DESC NULLS LAST) AS rn_ FROM n
  WHERE region_isocode IS NOT NULL)
WHERE rn_ = 1"""

ORDER_DISCOUNTS_SQL = f"""
WITH {SUCCESSFUL_LOOKUPS_CTE},
d AS (SELECT key, i, body FROM ok, range(coalesce(json_array_length(body, '$.d.results'), 0)::BIGINT) t(i)
      WHERE property = 'discounts')
SELECT split_part(key, '|', 1) AS numero_pedido, nullif(split_part(key, '|', 2), 'null') AS shop_code,
       i::INTEGER AS pos, json_extract_string(body, '$.d.results[' || i || '].code') AS code,
       TRY_CAST(json_extract_string(body, '$.d.results[' || i || '].value') AS DECIMAL(18,2)) AS value,
       TRY_CAST(json_extract_string(body, '$.d.results[' || i || '].absolute') AS BOOLEAN) AS absolute,
       json_extract_string(body, '$.d.results[' || i || '].currency') AS currency,
       TRY_CAST(json_extract_string(body, '$.d.results[' || i || '].appliedValue') AS DECIMAL(18,2))
         AS applied_value
FROM d"""
