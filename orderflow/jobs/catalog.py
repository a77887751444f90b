"""Entry points for the catalog, stock, price and promotion transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.jobs import defaults as D
from orderflow.plans import catalog as C
from orderflow.sources.tables import Tables


def stock_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellable stock (oversell + available - reserved) per product and warehouse."""
    return C.stock_availability(Tables(spark, data_dir).stock_levels)


STOCK_AVAILABILITY_SQL = r"""
SELECT product_code AS sku,
       CASE WHEN len(string_split(integration_key, '|')) >= 2
            THEN string_split(integration_key, '|')[2] END AS warehouse,
       available AS estoque_fisico, over_selling AS estoque_virtual, reserved AS reservado,
       over_selling + available - reserved AS lvut,
       CASE WHEN regexp_full_match(va_stock_creation_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
              OR regexp_full_match(va_stock_creation_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
            THEN TRY_CAST(replace(va_stock_creation_time, 'T', ' ') AS TIMESTAMP) END AS created_at
FROM stock_levels"""


def online_products(spark: SparkSession, data_dir: str, sku: str | None = None) -> DataFrame:
    """Products of the online catalog version, optionally for one SKU."""
    return C.online_products(Tables(spark, data_dir).products, sku)


ONLINE_PRODUCTS_SQL = """
SELECT DISTINCT ON (pk) pk, code AS sku, integration_key AS product_key,
       split_part(integration_key, '|', 1) AS type, name, average_rating
FROM products WHERE split_part(integration_key, '|', 1) = 'Online'"""


def effective_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows at each product's highest priority, ties kept."""
    return C.effective_price(Tables(spark, data_dir).price_rows)


EFFECTIVE_PRICE_SQL = """
WITH m AS (SELECT product_key, max(priority) AS mp FROM price_rows
           WHERE priority IS NOT NULL GROUP BY product_key)
SELECT p.product_key, p.pos, split_part(p.product_key, '|', 3) AS sku, p.price,
       p.priority AS prioridade, p.va_price_start AS preco_inicial, p.va_price_end AS preco_final,
       p.start_time AS data_inicio, p.end_time AS data_final
FROM price_rows p JOIN m ON p.product_key = m.product_key AND p.priority = m.mp"""

PRODUCT_PER_SKU_CTE = """
ps AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY pk) AS rn_
                      FROM products WHERE catalog_version = 'Online') WHERE rn_ = 1)"""


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SKU's ordered category names spread into four level columns."""
    return C.category_levels(Tables(spark, data_dir).products)


CATEGORY_LEVELS_SQL = f"""
WITH {PRODUCT_PER_SKU_CTE}
SELECT code AS sku, supercategories[1].name AS categoria_nvl_1,
       supercategories[2].name AS categoria_nvl_2, supercategories[3].name AS categoria_nvl_3,
       supercategories[4].name AS categoria_nvl_4
FROM ps"""


def category_localized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's name per language."""
    return C.category_localized_names(Tables(spark, data_dir).products)


CATEGORY_LOCALIZED_NAMES_SQL = """
WITH c AS (SELECT unnest(supercategories) AS c FROM products),
l AS (SELECT c.code AS category_code, unnest(c.localized) AS l FROM c)
SELECT category_code, l.language AS language, min(l.name) AS name
FROM l WHERE category_code IS NOT NULL GROUP BY ALL"""


def product_catalog_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's catalog version."""
    return C.product_catalog_version(Tables(spark, data_dir).products)


PRODUCT_CATALOG_VERSION_SQL = """
SELECT DISTINCT pk, integration_key AS product_key, catalog_version FROM products"""


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's catalog version and catalog."""
    return C.product_catalog(Tables(spark, data_dir).products)


PRODUCT_CATALOG_SQL = """
SELECT DISTINCT pk, integration_key AS product_key, catalog_version, catalog_id FROM products"""


def product_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's classification class names with their positions."""
    return C.product_classification(Tables(spark, data_dir).products)


PRODUCT_CLASSIFICATION_SQL = """
WITH p AS (SELECT DISTINCT ON (pk) pk, code, classification_classes FROM products)
SELECT pk, code AS sku, (g - 1)::INTEGER AS pos, classification_classes[g] AS classificacao
FROM p, generate_series(1, len(classification_classes)) t(g)
WHERE len(classification_classes) > 0
UNION ALL
SELECT pk, code, NULL, NULL FROM p
WHERE classification_classes IS NULL OR len(classification_classes) = 0"""


def product_datasheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand, model, manufacturer code, EAN and class per online SKU."""
    return C.product_datasheet(Tables(spark, data_dir).products)


def product_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's barcodes with their positions."""
    return C.product_barcodes(Tables(spark, data_dir).products)


PRODUCT_BARCODES_SQL = """
WITH p AS (SELECT DISTINCT ON (pk) pk, code, barcodes FROM products)
SELECT pk, code AS sku, (g - 1)::INTEGER AS pos, barcodes[g] AS barcode
FROM p, generate_series(1, len(barcodes)) t(g) WHERE len(barcodes) > 0"""


def product_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's approval status."""
    return C.product_approval(Tables(spark, data_dir).products)


PRODUCT_APPROVAL_SQL = "SELECT DISTINCT pk, code AS sku, approval_status FROM products"


def product_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's videos tagged with its SKU."""
    return C.product_videos(Tables(spark, data_dir).products)


PRODUCT_VIDEOS_SQL = """
WITH p AS (SELECT DISTINCT ON (pk) pk, integration_key, videos FROM products)
SELECT pk, split_part(integration_key, '|', 3) AS sku, (g - 1)::INTEGER AS pos,
       videos[g].url AS url, videos[g].title AS title
FROM p, generate_series(1, len(videos)) t(g) WHERE len(videos) > 0"""


def promotion_rule_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon flag and code, target product, discount amount and kind per promotion rule."""
    return C.promotion_rule_terms(Tables(spark, data_dir).promotion_rules, D.PROMOTION_CATALOG)


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, top category, lowest effective price, stock and approval per online SKU."""
    t = Tables(spark, data_dir)
    return C.catalog_snapshot(t.products, t.price_rows, t.stock_levels)


CATALOG_SNAPSHOT_SQL = f"""
WITH {PRODUCT_PER_SKU_CTE},
m AS (SELECT product_key, max(priority) AS mp FROM price_rows WHERE priority IS NOT NULL GROUP BY 1),
lp AS (SELECT p.product_key, min(p.price) AS price FROM price_rows p
       JOIN m ON p.product_key = m.product_key AND p.priority = m.mp GROUP BY 1),
st AS (SELECT product_code, sum(over_selling + available - reserved) AS stock
       FROM stock_levels GROUP BY 1)
SELECT ps.code AS sku, ps.name, ps.supercategories[1].name AS categoria_nvl_1, lp.price,
       st.stock::BIGINT AS stock, ps.approval_status
FROM ps LEFT JOIN lp ON lp.product_key = ps.integration_key
        LEFT JOIN st ON st.product_code = ps.code"""


PRODUCT_DATASHEET_SQL = f"""
WITH {PRODUCT_PER_SKU_CTE},
f AS (SELECT code AS sku, unnest(features) AS f, generate_subscripts(features, 1) AS i FROM ps),
firsts AS (SELECT sku, f.qualifier AS qualifier, min(i) AS first_i FROM f GROUP BY 1, 2),
cls AS (SELECT sku, arg_max(qualifier, first_i) AS q FROM firsts GROUP BY 1),
a AS (SELECT sku, split_part(f.qualifier, '.', 3) AS attr, f.value AS value, i FROM f)
SELECT ps.code AS sku,
       CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.sku = ps.code AND a.attr = 'marca')
            THEN (SELECT a.value FROM a WHERE a.sku = ps.code AND a.attr = 'marca' ORDER BY a.i LIMIT 1)
            ELSE '' END AS marca,
       CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.sku = ps.code AND a.attr = 'modelo')
            THEN (SELECT a.value FROM a WHERE a.sku = ps.code AND a.attr = 'modelo' ORDER BY a.i LIMIT 1)
            ELSE '' END AS modelo,
       CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.sku = ps.code AND a.attr = 'codigofabricante')
            THEN (SELECT a.value FROM a WHERE a.sku = ps.code AND a.attr = 'codigofabricante' ORDER BY a.i LIMIT 1)
            ELSE '' END AS codigofabricante,
       CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.sku = ps.code AND a.attr = 'ean')
            THEN (SELECT a.value FROM a WHERE a.sku = ps.code AND a.attr = 'ean' ORDER BY a.i LIMIT 1)
            ELSE '' END AS ean,
       CASE WHEN coalesce(len(ps.features), 0) = 0 THEN 'NA'
            ELSE split_part(split_part(cls.q, '/', 3), 'Classificacao', 1) END AS classe
FROM ps LEFT JOIN cls ON cls.sku = ps.code"""

# Coupon, target product and discount terms, as regular expressions over the JSON text.
PROMOTION_TERMS_SELECT = f"""
SELECT code,
       CASE WHEN coalesce(contains(conditions, 'coupons'), false) THEN 'S' ELSE 'N' END AS coupon_flag,
       list_filter(list_transform(regexp_extract_all(conditions, '"value":\\["(\\w+)', 1),
                                  lambda w: coalesce(nullif(regexp_extract(w, '\\w+\\d+'), ''),
                                                nullif(regexp_extract(w, '\\w+_\\w+'), ''))),
                   lambda c: c IS NOT NULL)[1] AS coupon,
       nullif(regexp_extract(conditions, '\\w+::{D.PROMOTION_CATALOG}'), '') AS product_ref,
       split_part(nullif(regexp_extract(conditions, '\\w+::{D.PROMOTION_CATALOG}'), ''), ':', 1) AS product_sku,
       TRY_CAST(nullif(regexp_extract(actions, '"value":(?:\\{{"BRL":)?(\\d+)', 1), '') AS BIGINT) AS discount,
       CASE WHEN actions IS NULL THEN NULL
            WHEN regexp_matches(actions, '"value":\\d') THEN 'Percentil'
            WHEN regexp_matches(actions, '"value":\\{{"BRL":\\d') THEN 'Real' ELSE 'na' END AS kind
FROM promotion_rules"""

PROMOTION_RULE_TERMS_SQL = PROMOTION_TERMS_SELECT
