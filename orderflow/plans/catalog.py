"""Catalog, stock, price and promotion transforms.

Products land with their nested lists (categories, classification classes,
barcodes, videos, features) in source order; list position is meaningful and
is kept as ``pos``.  Rows equal in ``pk`` are repeated landings of one product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import promotions as P
from orderflow.functions.keys import token
from orderflow.operators.dedup import latest_per_key
from orderflow.operators.ranking import top_with_ties

ISO_T = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
ISO_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"


def distinct_products(products: DataFrame) -> DataFrame:
    """Repeated landings of a product (equal ``pk``) once."""
    return products.dropDuplicates(["pk"])


def product_per_sku(products: DataFrame, columns=None) -> DataFrame:
    """The online product of each SKU, smallest ``pk`` when there are several.

    ``columns`` names the product columns needed (all when None)."""
    online = products.where(F.col("catalog_version") == "Online")
    if columns is not None:
        online = online.select(*dict.fromkeys(["code", "pk", *columns]))
    return latest_per_key(online.withColumnRenamed("code", "sku"), ["sku"], ["pk"], descending=False)


def parse_stock_time(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss[.fraction]``; anything else null."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(ISO_T) | text.rlike(ISO_SPACE), text.try_cast("timestamp_ntz"))


def sellable(over_selling="over_selling", available="available", reserved="reserved") -> Column:
    """Oversell plus available minus reserved; not clamped, null if any term is null."""
    return F.col(over_selling) + F.col(available) - F.col(reserved)


def stock_availability(stock: DataFrame) -> DataFrame:
    """Sellable stock per stock row: warehouse from the key, oversell + available - reserved (not
    clamped), parsed creation time."""
    return stock.select(
        F.col("product_code").alias("sku"), token("integration_key", 2).alias("warehouse"),
        F.col("available").alias("estoque_fisico"), F.col("over_selling").alias("estoque_virtual"),
        F.col("reserved").alias("reservado"), sellable().alias("lvut"),
        parse_stock_time("va_stock_creation_time").alias("created_at"))


def stock_per_sku(stock: DataFrame) -> DataFrame:
    """Sum of non-null sellable stock per SKU (null when no row has one)."""
    return stock.groupBy(F.col("product_code").alias("sku")).agg(F.sum(sellable()).alias("stock"))


def online_products(products: DataFrame, sku: str | None = None) -> DataFrame:
    """Distinct products whose key's first token is ``Online``, optionally of one SKU."""
    first = token("integration_key", 1)
    rows = distinct_products(products).where(first == "Online")
    if sku is not None:
        rows = rows.where(F.col("code") == sku)
    return rows.select("pk", F.col("code").alias("sku"), F.col("integration_key").alias("product_key"),
                       first.alias("type"), "name", "average_rating")


def effective_price(prices: DataFrame) -> DataFrame:
    """Price rows at each product's greatest priority, ties kept, dates not checked."""
    top = top_with_ties(prices, ["product_key"], "priority")
    return top.select(
        "product_key", "pos", token("product_key", 3).alias("sku"), "price",
        F.col("priority").alias("prioridade"), F.col("va_price_start").alias("preco_inicial"),
        F.col("va_price_end").alias("preco_final"), F.col("start_time").alias("data_inicio"),
        F.col("end_time").alias("data_final"))


def category_levels(products: DataFrame, max_levels: int = 4) -> DataFrame:
    """Each online SKU's category names by list position as ``categoria_nvl_1`` ..
    ``categoria_nvl_<max_levels>``."""
    per_sku = product_per_sku(products, ["supercategories"])
    return per_sku.select(
        "sku", *[F.get(F.col("supercategories"), i)["name"].alias(f"categoria_nvl_{i + 1}")
                 for i in range(max_levels)])


def category_localized_names(products: DataFrame) -> DataFrame:
    """One name per category and language over all products (the smallest text when they differ)."""
    cats = products.select(F.explode("supercategories").alias("c"))
    names = cats.select(F.col("c.code").alias("category_code"),
                        F.explode("c.localized").alias("l")).where(F.col("category_code").isNotNull())
    return (names.groupBy("category_code", F.col("l.language").alias("language"))
                 .agg(F.min("l.name").alias("name")))


def product_catalog_version(products: DataFrame) -> DataFrame:
    """Each distinct product's key and catalog version."""
    return distinct_products(products).select(
        "pk", F.col("integration_key").alias("product_key"), "catalog_version")


def product_catalog(products: DataFrame) -> DataFrame:
    """Each distinct product's key, catalog version and catalog."""
    return distinct_products(products).select(
        "pk", F.col("integration_key").alias("product_key"), "catalog_version", "catalog_id")


def product_classification(products: DataFrame) -> DataFrame:
    """Each distinct product's classification classes with their positions; one null row for an
    empty list."""
    rows = distinct_products(products).select(
        "pk", F.col("code").alias("sku"),
        F.posexplode_outer("classification_classes").alias("pos", "classificacao"))
    return rows.select("pk", "sku", F.col("pos").cast("int").alias("pos"), "classificacao")


DATASHEET_ATTRIBUTES = ("marca", "modelo", "codigofabricante", "ean")


def _attribute(qualifier: Column) -> Column:
    return F.split_part(qualifier, F.lit("."), F.lit(3))


def _feature_class(qualifier: Column) -> Column:
    return F.substring_index(F.split_part(qualifier, F.lit("/"), F.lit(3)), "Classificacao", 1)


def product_datasheet(products: DataFrame) -> DataFrame:
    """Features pivoted to brand, model, manufacturer code and EAN, plus the class.

    The first feature (list order) of an attribute wins; the class comes from
    the last distinct qualifier in order of first appearance.
    """
    per_sku = product_per_sku(products, ["features"])
    feats = F.coalesce(F.col("features"), F.array().cast("array<struct<qualifier:string,value:string>>"))

    def first_value(attr: str) -> Column:
        hits = F.filter(feats, lambda f: _attribute(f["qualifier"]) == attr)
        return F.when(F.size(hits) > 0, F.get(hits, 0)["value"]).otherwise(F.lit(""))

    qualifiers = F.array_distinct(F.transform(feats, lambda f: f["qualifier"]))
    classe = F.when(F.size(feats) == 0, F.lit("NA")).otherwise(
        _feature_class(F.element_at(qualifiers, -1)))
    return per_sku.select("sku", *[first_value(a).alias(a) for a in DATASHEET_ATTRIBUTES],
                          classe.alias("classe"))


def product_barcodes(products: DataFrame) -> DataFrame:
    """Each distinct product's barcodes with their positions."""
    rows = distinct_products(products).select(
        "pk", F.col("code").alias("sku"), F.posexplode("barcodes").alias("pos", "barcode"))
    return rows.select("pk", "sku", F.col("pos").cast("int").alias("pos"), "barcode")


def product_approval(products: DataFrame) -> DataFrame:
    """Each distinct product's approval status."""
    return distinct_products(products).select("pk", F.col("code").alias("sku"), "approval_status")


def product_videos(products: DataFrame) -> DataFrame:
    """Each distinct product's videos with their positions, tagged with the SKU from the product
    key."""
    rows = distinct_products(products).select(
        "pk", token("integration_key", 3).alias("sku"), F.posexplode("videos").alias("pos", "v"))
    return rows.select("pk", "sku", F.col("pos").cast("int").alias("pos"),
                       F.col("v.url").alias("url"), F.col("v.title").alias("title"))


def promotion_rule_terms(rules: DataFrame, catalog: str = P.DEFAULT_CATALOG) -> DataFrame:
    """Coupon flag and code, target product and SKU, discount amount and kind of every promotion
    rule."""
    ref = P.product_reference("conditions", catalog)
    return rules.select(
        "code", P.coupon_flag().alias("coupon_flag"), P.coupon_code().alias("coupon"),
        ref.alias("product_ref"), P.product_sku(ref).alias("product_sku"),
        P.discount_amount().alias("discount"), P.discount_kind().alias("kind"))


def catalog_snapshot(products: DataFrame, prices: DataFrame, stock: DataFrame) -> DataFrame:
    """Name, top category, lowest effective price, sellable stock and approval per online SKU."""
    per_sku = product_per_sku(products, ["integration_key", "name", "approval_status",
                                         "supercategories"]).select(
        "sku", "integration_key", "name", "approval_status",
        F.get(F.col("supercategories"), 0)["name"].alias("categoria_nvl_1"))
    lowest = (effective_price(prices).groupBy("product_key").agg(F.min("price").alias("price")))
    with_price = per_sku.join(lowest, per_sku["integration_key"] == lowest["product_key"], "left")
    return (with_price.join(stock_per_sku(stock), "sku", "left")
            .select("sku", "name", "categoria_nvl_1", "price", F.col("stock").cast("bigint"),
                    "approval_status"))
