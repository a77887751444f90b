"""Order entities: one row per order, keyed by ``order_key``.

Every function here works on all orders at once.  The listing may return an
order more than once; :func:`listed_orders` keeps the latest listing of each
order, and every other transform starts from it.  Children and lookups are
reduced to one row per order (or per line) *before* they are joined, so that
several payments, consignments or products never multiply a line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.calendar import business_day
from orderflow.functions.keys import line_sku, order_key, token
from orderflow.functions.privacy import pseudonymize
from orderflow.functions.values import MONEY, NA, parse_discount, text_or, to_money
from orderflow.operators.dedup import latest_per_key
from orderflow.operators.lists import join_field, sorted_items
from orderflow.operators.ranking import top_with_ties
from orderflow.sources.lookups import parse_body, successful_bodies


# Which listing of an order counts: the latest, then the higher page, pk and guid.
LISTING_ORDER = ("listed_at", "page", "pk", "guid")


def listed_orders(headers: DataFrame, columns=None) -> DataFrame:
    """One row per order ``(code, shop_code)``, null shop included: its latest
    listing, with the lookup key ``order_key`` added.

    ``columns`` names the listing columns the caller needs (all when None);
    only those are read and carried through the dedup.  A grouped aggregate:
    repeated listings of an order are combined map-side before the shuffle,
    so even an order listed a very large number of times never lands in one
    task as a whole.
    """
    if columns is not None:
        wanted = ["code", "shop_code", *LISTING_ORDER, *columns]
        headers = headers.select(*dict.fromkeys(wanted))
    latest = latest_per_key(headers, ["code", "shop_code"], list(LISTING_ORDER))
    return latest.withColumn("order_key", order_key("code", "shop_code"))


def listed_orders_created(headers: DataFrame, first_day, last_day, columns=None,
                          offset_hours: int = 3) -> DataFrame:
    """:func:`listed_orders` restricted to orders whose business day lies in
    ``first_day`` .. ``last_day`` -- without deduplicating the whole listing.

    A creation-time range (pushed into the Parquet scan) finds the candidate
    orders; all listings of those orders are then taken with a semi join, so
    the latest listing still decides the order's day, and only the
    candidates reach the dedup shuffle.
    """
    start = dt.datetime.combine(first_day, dt.time(offset_hours))
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(offset_hours))
    in_range = (F.col("creationtime") >= F.lit(start)) & (F.col("creationtime") < F.lit(end))
    keys = headers.where(in_range).select("code", "shop_code").distinct()
    a, b = headers.alias("a"), keys.alias("b")
    match = (F.col("a.code") == F.col("b.code")) & F.col("a.shop_code").eqNullSafe(F.col("b.shop_code"))
    candidates = a.join(b, match, "left_semi")
    day = business_day("creationtime", offset_hours)
    if columns is not None:
        columns = ["creationtime", *columns]
    return listed_orders(candidates, columns).where(day.between(F.lit(first_day), F.lit(last_day)))


def order_ids(orders: DataFrame) -> DataFrame:
    """``numero_pedido, shop_code, order_key`` of each listed order."""
    return orders.select(F.col("code").alias("numero_pedido"), "shop_code", "order_key")


# --- header fields ---------------------------------------------------------

def header_columns() -> list[Column]:
    """Columns of the cleaned header row of an order."""
    return [
        F.col("code").alias("numero_pedido"), F.col("shop_code"), F.col("order_key"),
        F.col("guid").alias("id_sistema"), F.col("name").alias("nome_ordem"),
        F.col("email").alias("email_ordem"), F.col("phone").alias("telefone"),
        F.col("asb_id"), F.col("creationtime"),
        F.col("va_creation_time").alias("data_criacao_pedido"),
        F.col("total_price").alias("valor_total_pedido"),
        F.col("total_discounts").alias("total_desconto"),
        parse_discount("global_discount_values_internal").alias("valor_disconto_interno_carrinho"),
    ]


def order_header(orders: DataFrame) -> DataFrame:
    """The cleaned, typed header row of every listed order."""
    return orders.select(*header_columns())


def status_columns() -> dict[str, Column]:
    """One-to-one lookups carried by the listing, with their defaults."""
    return {
        "status_pedido": text_or("status_code"),
        "login": text_or("vendor_uid", "0"),
        "dias_entrega": F.coalesce(F.col("delivery_days"), F.lit(0)).cast("int"),
        "sales_application": text_or("sales_application"),
        "delivery_status": text_or("delivery_status"),
        "tipo_pedido": text_or("order_type"),
    }


def order_field(orders: DataFrame, name: str) -> DataFrame:
    """``numero_pedido, shop_code`` and one of :func:`status_columns`."""
    return orders.select(F.col("code").alias("numero_pedido"), "shop_code",
                         status_columns()[name].alias(name))


# --- lookups ---------------------------------------------------------------

LOOKUP_PROPERTIES = ("user", "paymentInfo", "appliedCouponCodes", "deliveryAddress")


def with_lookups(orders: DataFrame, responses: DataFrame,
                 properties=LOOKUP_PROPERTIES) -> DataFrame:
    """Orders left-joined with the latest successful response of each lookup.

    Per property ``p`` two columns are added: ``p_ok`` (the lookup succeeded)
    and ``p_d`` (its ``d`` member, parsed once with the property's schema).
    """
    bodies = successful_bodies(responses, properties)
    parsed = bodies.select(
        "key", *[c for p in properties
                 for c in (F.col(p).isNotNull().alias(f"{p}_ok"), parse_body(F.col(p), p).alias(f"{p}_d"))])
    joined = orders.join(parsed, orders["order_key"] == parsed["key"], "left").drop("key")
    return joined.fillna(False, subset=[f"{p}_ok" for p in properties])


def _lookup(prop: str) -> tuple[Column, Column]:
    """(succeeded, parsed body) columns of a lookup added by :func:`with_lookups`."""
    return F.col(f"{prop}_ok"), F.col(f"{prop}_d")


def customer_columns() -> list[Column]:
    """Customer id, name, tax id and mobile from the user lookup; ``na`` when it failed."""
    ok, d = _lookup("user")

    def pick(f):
        return F.when(ok, d[f]).otherwise(F.lit(NA))
    return [pick("uid").alias("codigo_unico_cliente"), pick("name").alias("nome_cliente"),
            pick("VACPF").alias("cpf"), pick("VAMobile").alias("celular")]


def coupon_columns() -> list[Column]:
    """First and second applied coupon in source order: ``('', 'na')`` with none, ``('na',
    'na')`` when the lookup failed."""
    ok, d = _lookup("appliedCouponCodes")
    results = F.coalesce(d["results"], F.array().cast("array<struct<value:string>>"))
    n = F.size(results)
    first = F.when(~ok, F.lit(NA)).when(n >= 1, F.get(results, 0)["value"]).otherwise(F.lit(""))
    second = F.when(~ok, F.lit(NA)).when(n >= 2, F.get(results, 1)["value"]).otherwise(F.lit(NA))
    return [first.alias("cupom_interno"), second.alias("cupom_carrinho")]


def payment_info_columns() -> list[Column]:
    """Instalments, instalment value, payment id and card brand from the payment-info lookup."""
    ok, d = _lookup("paymentInfo")

    def text(f):
        return F.when(ok, d[f]).otherwise(F.lit(NA))
    return [
        F.when(ok, d["VAInstallment"].try_cast("bigint")).alias("qtd_parcelas"),
        F.when(ok, to_money(d["VAInstallmentValue"])).alias("valor_parcela"),
        text("code").alias("codigo_ident_pgto"), text("VACardType").alias("bandeira_cartao"),
    ]


ADDRESS_STREET = ("streetname", "streetnumber", "complement", "town", "postalcode")


def address_columns(keep_street: bool = False) -> list[Column]:
    """Delivery address id and key (street details with ``keep_street``); ``na`` when the lookup
    failed."""
    ok, d = _lookup("deliveryAddress")

    def text(f):
        return F.when(ok, d[f]).otherwise(F.lit(NA))
    cols = [text("id").alias("region_id"), text("integrationKey").alias("region_key")]
    if keep_street:
        cols += [text(f).alias(f) for f in ADDRESS_STREET]
    return cols


def region_columns() -> list[Column]:
    """Short code of the delivery region; ``na`` when the lookup failed."""
    ok, d = _lookup("deliveryAddress")
    return [F.when(ok, d["region"]["isocodeShort"]).otherwise(F.lit(NA)).alias("regional")]


def lookup_entity(orders: DataFrame, responses: DataFrame, prop: str, columns) -> DataFrame:
    """Order id columns plus ``columns`` computed from one lookup of every listed order."""
    joined = with_lookups(orders, responses, (prop,))
    return joined.select(F.col("code").alias("numero_pedido"), "shop_code", *columns)


def pseudonymized_contacts(orders: DataFrame, responses: DataFrame, salt: str) -> DataFrame:
    """E-mail, phone, tax id and mobile of every listed order as salted SHA-256 digests; nulls
    stay null, failed lookups ``na``."""
    joined = with_lookups(orders, responses, ("user",))
    ok, d = _lookup("user")

    def hashed_or_na(f):
        return F.when(ok, pseudonymize(d[f], salt)).otherwise(F.lit(NA))
    return joined.select(
        F.col("code").alias("numero_pedido"), "shop_code",
        pseudonymize("email", salt).alias("email_ordem"),
        pseudonymize("phone", salt).alias("telefone"),
        hashed_or_na("VACPF").alias("cpf"), hashed_or_na("VAMobile").alias("celular"))


# --- payments --------------------------------------------------------------

def _transaction_defaults(present: Column) -> list[Column]:
    """Transaction columns; an order without a qualifying transaction gets
    ``''`` as its code from the financial institution and ``na`` as text."""
    def text(src):
        return F.when(present, F.col(src)).otherwise(F.lit(NA))
    return [F.col("pos"), text("code").alias("codigo_transacao"),
            F.col("transaction_time").alias("data_transacao_pgto"),
            text("fi_status").alias("fii_status"), F.coalesce("fi_code", F.lit("")).alias("fii_codigo"),
            text("authorization_code").alias("fii_autorizacao"), text("request_id").alias("codigo_requisicao"),
            text("request_token").alias("token_requisicao"), text("payment_provider").alias("provedor_pagamento")]


def latest_transactions_all(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every order's transactions at its latest transaction time, ties kept;
    orders without one get a single default row."""
    top = top_with_ties(transactions, ["order_key"], "transaction_time") \
        .withColumn("_present", F.lit(True))
    joined = order_ids(orders).join(top, "order_key", "left")
    present = F.coalesce(F.col("_present"), F.lit(False))
    return joined.select("numero_pedido", "shop_code", *_transaction_defaults(present))


def payment_per_order(transactions: DataFrame, entries: DataFrame) -> DataFrame:
    """Per order key: its first latest transaction and that transaction's
    latest entry, as the fact table carries them (no defaults applied yet).

    Transactions are joined with their timed entries by code, then one
    aggregate per order takes the greatest ``(transaction time, -pos, ...,
    entry time, -entry pos, ...)``: the lexicographic maximum picks the latest
    transaction (lowest pos on ties) and, within it, the latest entry (lowest
    pos on ties).  A transaction without timed entries keeps null entry fields.
    """
    tx = transactions.where(F.col("transaction_time").isNotNull()).select(
        "order_key", "transaction_time", (-F.col("pos")).alias("neg_pos"), "code", "fi_status",
        "fi_code", "authorization_code", "request_id", "request_token", "payment_provider")
    en = entries.where(F.col("pt_time").isNotNull()).select(
        F.col("transaction_code"), F.col("pt_time"), (-F.col("pos")).alias("neg_entry_pos"),
        F.col("code").alias("entry_code"), "amount", "transaction_status", "transaction_status_details")
    joined = tx.join(en, tx["code"] == en["transaction_code"], "left").drop("transaction_code")
    fields = [c for c in joined.columns if c != "order_key"]
    best = joined.groupBy("order_key").agg(F.max(F.struct(*fields)).alias("p"))
    return best.select(
        "order_key", *[F.col(f"p.{c}").alias(c) for c in
                       ("transaction_time", "code", "fi_status", "fi_code", "authorization_code",
                        "request_id", "request_token", "payment_provider")],
        F.col("p.entry_code").alias("codigo_transacao_pgto"),
        F.col("p.pt_time").alias("data_transacao_final"),
        F.col("p.amount").alias("valor_transacao"),
        F.col("p.transaction_status").alias("status_transacao"),
        F.col("p.transaction_status_details").alias("status_transacao_detalhada"),
        F.lit(True).alias("_has_payment"))


def payment_columns() -> list[Column]:
    """Fact columns from :func:`payment_per_order`, defaults applied."""
    present = F.coalesce(F.col("_has_payment"), F.lit(False))
    has_entry = F.col("codigo_transacao_pgto").isNotNull() | F.col("data_transacao_final").isNotNull()
    return [
        F.col("transaction_time").alias("data_transacao_pgto"),
        F.coalesce(F.col("fi_code"), F.lit("")).alias("fii_codigo"),
        F.when(present, F.col("authorization_code")).otherwise(F.lit(NA)).alias("fii_autorizacao"),
        F.when(present, F.col("fi_status")).otherwise(F.lit(NA)).alias("fii_status"),
        F.when(present, F.col("request_token")).otherwise(F.lit(NA)).alias("token_requisicao"),
        F.when(present, F.col("payment_provider")).otherwise(F.lit(NA)).alias("provedor_pagamento"),
        F.when(has_entry, F.col("status_transacao")).otherwise(F.lit(NA)).alias("status_transacao"),
        F.col("valor_transacao"),
        F.col("data_transacao_final"),
        F.when(has_entry, F.col("status_transacao_detalhada")).otherwise(F.lit(NA))
         .alias("status_transacao_detalhada"),
    ]


def latest_payment_entry(orders: DataFrame, transactions: DataFrame, entries: DataFrame) -> DataFrame:
    """The latest entry of each listed order's first latest transaction; ``na`` text and null
    values without one."""
    pay = payment_per_order(transactions, entries)
    joined = order_ids(orders).join(pay, "order_key", "left")
    has_entry = F.col("codigo_transacao_pgto").isNotNull() | F.col("data_transacao_final").isNotNull()
    return joined.select(
        "numero_pedido", "shop_code",
        F.when(has_entry, F.col("codigo_transacao_pgto")).otherwise(F.lit(NA)).alias("codigo_transacao_pgto"),
        F.col("data_transacao_final"), F.col("valor_transacao"),
        F.when(has_entry, F.col("status_transacao")).otherwise(F.lit(NA)).alias("status_transacao"),
        F.when(has_entry, F.col("status_transacao_detalhada")).otherwise(F.lit(NA))
         .alias("status_transacao_detalhada"))


# --- consignments ----------------------------------------------------------

CONSIGNMENT_TEXT = {
    "code": "codigo_rastreio", "tracking_id": "ov", "sap_code": "codigo_sap",
    "invoice_number": "numero_nf", "invoice_series_number": "numero_serie_nf",
}


def consignments_per_order(consignments: DataFrame) -> DataFrame:
    """Per order key: its distinct consignments summarised into pipe-joined
    text in ``pos`` order, plus the first consignment's dates and statuses."""
    items = sorted_items("pos", "code", "tracking_id", "sap_code", "invoice_number",
                         "invoice_series_number", "creation_time", "shipping_date",
                         "sap_error_message", "status_code", distinct=True)
    grouped = consignments.groupBy("order_key").agg(items.alias("_c"))
    sap_msg = F.array_join(F.transform(F.col("_c"), lambda x: F.when(
        x["tracking_id"].isNull(), F.coalesce(x["sap_error_message"], F.lit(NA))).otherwise(F.lit(NA))), "|")
    cols = [join_field(F.col("_c"), src, null_text=NA).alias(dst) for src, dst in CONSIGNMENT_TEXT.items()]
    return grouped.select(
        "order_key", *cols, sap_msg.alias("sap_msg"),
        F.get(F.col("_c"), 0)["creation_time"].alias("data_criacao_nf"),
        F.get(F.col("_c"), 0)["shipping_date"].alias("data_envio"),
        join_field(F.col("_c"), "status_code", null_text=NA).alias("status_macro"),
        F.lit(True).alias("_has_consignment"))


def consignment_columns(include_status: bool = True) -> list[Column]:
    """Fact columns of :func:`consignments_per_order`, ``na`` for orders without consignments."""
    text = list(CONSIGNMENT_TEXT.values()) + ["sap_msg"] + (["status_macro"] if include_status else [])
    return ([text_or(c).alias(c) for c in text]
            + [F.col("data_criacao_nf"), F.col("data_envio")])


# --- lines -----------------------------------------------------------------

def distinct_lines(entries: DataFrame, columns=None) -> DataFrame:
    """One row per ``(order_key, pos)``: repeated landings count once, the
    latest ``fetched_at`` winning if they differ.  ``columns`` limits the line
    columns read and carried (all when None)."""
    if columns is not None:
        entries = entries.select(*dict.fromkeys(["order_key", "pos", "fetched_at", *columns]))
    return latest_per_key(entries, ["order_key", "pos"], ["fetched_at"])


def with_gift_flags(lines: DataFrame) -> DataFrame:
    """Add ``brinde``: the order's gift flags (``1``/``0``, null as ``0``) in pos
    order, pipe-joined, on every line of the order.

    A window over the order's (already deduplicated) lines, so the lines are
    read once; the flags text of an order is as long as its line count.
    """
    flag = F.when(F.col("give_away"), F.lit("1")).otherwise(F.lit("0"))
    whole_order = Window.partitionBy("order_key")
    items = F.array_sort(F.collect_list(F.struct(F.col("pos"), flag.alias("flag"))).over(whole_order))
    return lines.withColumn("brinde", join_field(items, "flag"))


def typed_lines(lines: DataFrame, *extra: str) -> DataFrame:
    """Typed line columns (plus ``extra`` columns carried through)."""
    return lines.select(
        *extra, "order_key", "pos", line_sku("integration_key").alias("sku_produto"),
        F.col("quantity").cast("bigint").alias("quantidade"),
        F.col("base_price").cast(MONEY).alias("preco_base"),
        F.col("total_price").cast(MONEY).alias("valor_total_sku"),
        F.col("entry_discount").cast(MONEY).alias("desconto_global"),
        parse_discount("discount_values_internal").alias("desconto_interno"),
        F.col("give_away"))


def order_lines(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Typed lines of every listed order with the order's gift flags; a line-less order keeps one
    row."""
    lines = typed_lines(distinct_lines(entries))
    with_flags = with_gift_flags(lines).drop("give_away")
    return (order_ids(orders).join(with_flags, "order_key", "left")
            .select("numero_pedido", "shop_code", "pos", "sku_produto", "quantidade", "preco_base",
                    "valor_total_sku", "desconto_global", "desconto_interno", "brinde"))


# Product fields a line carries, with their names on the line.
PRODUCT_FIELDS = {"ean": "ean", "name": "nome_produto", "commercial_name": "nome_comercial",
                  "manufacturer_aid": "codigo_fabricante", "manufacturer_name": "nome_fabricante"}


def product_by_sku(products: DataFrame, fields=tuple(PRODUCT_FIELDS)) -> DataFrame:
    """One catalog row per SKU: the online product with the smallest pk,
    carrying only the named product ``fields``."""
    online = products.where(F.col("catalog_version") == "Online")
    best = F.min(F.struct("pk", *fields)).alias("p")
    return online.groupBy(F.col("code").alias("sku_produto")).agg(best).select(
        "sku_produto", *[F.col(f"p.{f}").alias(PRODUCT_FIELDS[f]) for f in fields])


def line_product(orders: DataFrame, entries: DataFrame, products: DataFrame) -> DataFrame:
    """Each line of a listed order with its online product's EAN, names and manufacturer (one
    product per SKU)."""
    lines = distinct_lines(entries, ["integration_key"]).select(
        "order_key", "pos", line_sku("integration_key").alias("sku_produto"))
    listed = order_ids(orders)
    with_orders = listed.join(lines, "order_key", "inner")
    return (with_orders.join(product_by_sku(products), "sku_produto", "left")
            .select("numero_pedido", "shop_code", "pos", "sku_produto", "ean", "nome_produto",
                    "nome_comercial", "codigo_fabricante", "nome_fabricante"))


# --- addresses and discounts ------------------------------------------------

def successful_address_regions(responses: DataFrame) -> DataFrame:
    """Region of every successful delivery-address lookup, with its fetch time."""
    ok = responses.where((F.col("status") == 200) & (F.col("property") == "deliveryAddress"))
    latest = latest_per_key(ok.select("key", "fetched_at", "body"), ["key"], ["fetched_at"])
    return latest.select("key", "fetched_at",
                         parse_body(F.col("body"), "deliveryAddress")["region"].alias("region"))


def region_country(responses: DataFrame) -> DataFrame:
    """Each delivery region with its country, from the latest successful address response naming
    it."""
    regions = successful_address_regions(responses).where(F.col("region.isocode").isNotNull())
    best = F.max(F.struct("fetched_at", "region")).alias("r")
    return regions.groupBy(F.col("region.isocode").alias("region_isocode")).agg(best).select(
        "region_isocode", F.col("r.region.isocodeShort").alias("region_short"),
        F.col("r.region.name").alias("region_name"),
        F.col("r.region.country.isocode").alias("country_isocode"),
        F.col("r.region.country.name").alias("country_name"))


def region_localized_names(responses: DataFrame) -> DataFrame:
    """Each delivery region's name per language, from the latest successful address response
    carrying it."""
    regions = successful_address_regions(responses).where(F.col("region.isocode").isNotNull())
    names = regions.select(F.col("region.isocode").alias("region_isocode"), "fetched_at",
                           F.explode("region.localizedAttributes.results").alias("l"))
    best = F.max(F.struct("fetched_at", F.col("l.name").alias("name"))).alias("n")
    return (names.groupBy("region_isocode", F.col("l.language").alias("language")).agg(best)
            .select("region_isocode", "language", F.col("n.name").alias("name")))


def order_discounts(responses: DataFrame) -> DataFrame:
    """The discount rows of every successful discounts lookup, in source order."""
    bodies = successful_bodies(responses, ("discounts",))
    rows = bodies.select("key", F.posexplode(
        parse_body(F.col("discounts"), "discounts")["results"]).alias("pos", "d"))
    shop = token("key", 2)
    return rows.select(
        token("key", 1).alias("numero_pedido"),
        F.when(shop == "null", F.lit(None).cast("string")).otherwise(shop).alias("shop_code"),
        F.col("pos").cast("int").alias("pos"), F.col("d.code").alias("code"),
        to_money(F.col("d.value")).alias("value"), F.col("d.absolute").alias("absolute"),
        F.col("d.currency").alias("currency"), to_money(F.col("d.appliedValue")).alias("applied_value"))
