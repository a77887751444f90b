"""Small landed tables built inside tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

HEADERS = ("code string, shop_code string, pk bigint, guid string, name string, email string, "
           "phone string, asb_id string, creationtime timestamp_ntz, va_creation_time timestamp_ntz, "
           "total_price decimal(18,2), total_discounts decimal(18,2), "
           "global_discount_values_internal string, status_code string, vendor_uid string, "
           "delivery_days int, sales_application string, delivery_status string, order_type string, "
           "page int, listed_at timestamp_ntz")
RESPONSES = "key string, property string, status int, body string, fetched_at timestamp_ntz"
ENTRIES = ("order_key string, pos int, entry_number int, integration_key string, quantity bigint, "
           "base_price decimal(18,2), total_price decimal(18,2), give_away boolean, "
           "entry_discount decimal(18,2), discount_values_internal string, fetched_at timestamp_ntz")
TRANSACTIONS = ("order_key string, pos int, code string, transaction_time timestamp_ntz, "
                "fi_status string, fi_code string, authorization_code string, request_id string, "
                "request_token string, payment_provider string")
PAYMENT_ENTRIES = ("transaction_code string, pos int, code string, pt_time timestamp_ntz, "
                   "amount decimal(18,2), transaction_status string, transaction_status_details string, "
                   "request_id string, request_token string")
CONSIGNMENTS = ("order_key string, pos int, code string, tracking_id string, sap_code string, "
                "invoice_number string, invoice_series_number string, creation_time timestamp_ntz, "
                "shipping_date timestamp_ntz, sap_error_message string, status_code string")
PRODUCTS = ("pk bigint, integration_key string, code string, catalog_version string, catalog_id string, "
            "ean string, name string, commercial_name string, manufacturer_aid string, "
            "manufacturer_name string, average_rating double, approval_status string, "
            "supercategories array<struct<code:string,name:string,"
            "localized:array<struct<language:string,name:string>>>>, "
            "classification_classes array<string>, barcodes array<string>, "
            "videos array<struct<url:string,title:string>>, "
            "features array<struct<qualifier:string,value:string>>")

T0 = dt.datetime(2026, 12, 10, 12, 0, 0)


def header(code, shop="LJ1", created=T0, listed=None, page=1, total="100.00", status="COMPLETED",
           email="buyer@mail.example", discounts="0.00", **extra):
    row = dict(code=code, shop_code=shop, pk=int(code), guid=f"g{code}", name="Made Up",
               email=email, phone="+55 11 0000-0000", asb_id=None, creationtime=created,
               va_creation_time=created - dt.timedelta(hours=3) if created else None,
               total_price=Decimal(total) if total is not None else None,
               total_discounts=Decimal(discounts), global_discount_values_internal="[]",
               status_code=status, vendor_uid=None, delivery_days=5, sales_application="Web",
               delivery_status="SHIPPED", order_type="VENDA", page=page,
               listed_at=listed or (created + dt.timedelta(minutes=5)))
    row.update(extra)
    return tuple(row[c.split()[0]] for c in HEADERS.split(", "))


def response(key, prop, body, status=200, at=T0):
    return (key, prop, status, json.dumps(body) if not isinstance(body, str) else body, at)


def user(key, cpf="123.456.789-00", mobile="11999990000", **kw):
    return response(key, "user", {"d": {"uid": "u", "name": "Made Up", "VACPF": cpf, "VAMobile": mobile}}, **kw)


def coupons(key, values, **kw):
    return response(key, "appliedCouponCodes", {"d": {"results": [{"value": v} for v in values]}}, **kw)


def entry(order_key, pos, sku="SKU1", qty=1, total="10.00", gift=False, shop_in_key=True):
    code, shop = order_key.split("|")
    ik = f"Online|cat|{code}|{shop}|{sku}" if shop_in_key else f"Online|cat|{code}|{sku}"
    return (order_key, pos, pos, ik, qty, Decimal("10.00"), Decimal(total), gift, Decimal("0.00"), "[]", T0)


def transaction(order_key, pos, time, code=None, status="APPROVED"):
    return (order_key, pos, code or f"t{order_key}{pos}", time, status, None, "A1", "r", "tok", "GW")


def consignment(order_key, pos, code, tracking, error=None, status="SHIPPED", shipped=None):
    return (order_key, pos, code, tracking, "S1", "NF1", "1", T0, shipped, error, status)


def product(pk, sku, version="Online", name="Phone", categories=None, features=None):
    cats = categories or []
    return (pk, f"{version}|cat|{sku}", sku, version, "cat", f"ean{sku}", name, f"{name} C", "M1",
            "Maker", 4.5, "approved", cats, ["phoneClassificacao"], [f"ean{sku}"], [], features or [])
