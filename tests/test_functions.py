import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderflow.functions import promotions as P
from orderflow.functions.calendar import batch_ranges, business_day
from orderflow.functions.encoding import encode_lookup_key
from orderflow.functions.keys import line_sku, order_key, token
from orderflow.functions.values import parse_discount


def test_order_key_and_tokens(spark):
    df = spark.createDataFrame([("00042", "LJ7"), ("00042", None)], "code string, shop_code string")
    keys = [r[0] for r in df.select(order_key()).collect()]
    assert keys == ["00042|LJ7", "00042|null"]
    row = spark.range(1).select(token(F.lit("a|b"), 2).alias("b"), token(F.lit("a|b"), 3).alias("c")).first()
    assert row.b == "b" and row.c is None


def test_line_sku_with_and_without_shop(spark):
    df = spark.createDataFrame([("Online|cat|00042|LJ7|SKU7",), ("Online|cat|00042|SKU8",)], "k string")
    assert [r[0] for r in df.select(line_sku("k")).collect()] == ["SKU7", "SKU8"]


def test_parse_discount(spark):
    rows = [("[<DV<promo#12.50#true>VD>]",), ("[]",), ("",), (None,), ("[<DV<x#abc#true>VD>]",)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(parse_discount("d")).collect()]
    assert got == [Decimal("12.50"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), None]


def test_business_day_boundary(spark):
    rows = [(dt.datetime(2026, 12, 10, 2, 59, 59, 500000),), (dt.datetime(2026, 12, 10, 3, 0, 0),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(business_day("t")).collect()]
    assert got == [dt.date(2026, 12, 9), dt.date(2026, 12, 10), None]


def test_batches_cut_window_and_clip_last():
    assert len(batch_ranges(dt.date(2026, 12, 20), 15)) == 5
    thirty = batch_ranges(dt.date(2026, 12, 20), 30)
    assert len(thirty) == 10 and thirty[-1][2] == dt.date(2026, 12, 19)
    four = batch_ranges(dt.date(2026, 12, 20), 4)
    assert [(a, b) for _, a, b in four] == [(dt.date(2026, 12, 16), dt.date(2026, 12, 18)),
                                            (dt.date(2026, 12, 19), dt.date(2026, 12, 19))]


def test_promotion_terms(spark):
    rows = [('{"coupons":{"value":["SAVE10"]}}', '{"value":15}'),
            ('{"coupons":{"value":["BLACK10OFF"]}}', '{"value":{"BRL":200}}'),
            ('{"coupons":{"value":["WELCOME"]}}', '{"target":"cart"}'),
            ('{"coupons":{"value":["FRETE_GRATIS"]},"products":{"value":["SKU7::mainCatalog"]}}', None),
            (None, None)]
    df = spark.createDataFrame(rows, "conditions string, actions string")
    out = df.select(P.coupon_flag().alias("f"), P.coupon_code().alias("c"),
                    P.product_sku(P.product_reference()).alias("s"),
                    P.discount_amount().alias("d"), P.discount_kind().alias("k")).collect()
    assert [r.c for r in out] == ["SAVE10", "BLACK10", None, "FRETE_GRATIS", None]
    assert [r.f for r in out] == ["S", "S", "S", "S", "N"]
    assert [r.d for r in out] == [15, 200, None, None, None]
    assert [r.k for r in out] == ["Percentil", "Real", "na", None, None]
    assert out[3].s == "SKU7"


def test_encode_lookup_key(spark):
    df = spark.createDataFrame([("00042|LJ 7/a+b*_.-",)], "k string")
    assert df.select(encode_lookup_key("k")).first()[0] == "00042%7CLJ%207/a%2Bb*_.-"
