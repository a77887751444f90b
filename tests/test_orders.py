import datetime as dt
from decimal import Decimal

from orderflow.plans import orders as O
from tests import builders as B


def _frames(spark, headers=(), responses=(), entries=(), transactions=(), payment_entries=(),
            consignments=(), products=()):
    return dict(
        headers=spark.createDataFrame(list(headers), B.HEADERS),
        responses=spark.createDataFrame(list(responses), B.RESPONSES),
        entries=spark.createDataFrame(list(entries), B.ENTRIES),
        transactions=spark.createDataFrame(list(transactions), B.TRANSACTIONS),
        payment_entries=spark.createDataFrame(list(payment_entries), B.PAYMENT_ENTRIES),
        consignments=spark.createDataFrame(list(consignments), B.CONSIGNMENTS),
        products=spark.createDataFrame(list(products), B.PRODUCTS))


def test_latest_listing_wins_and_null_shop_is_its_own_order(spark):
    f = _frames(spark, headers=[
        B.header("001", "LJ1", listed=dt.datetime(2026, 12, 10, 13), status="CREATED"),
        B.header("001", "LJ1", listed=dt.datetime(2026, 12, 10, 14), status="COMPLETED", page=2),
        B.header("001", None, status="READY")])
    orders = O.listed_orders(f["headers"])
    got = {(r.code, r.shop_code): r.status_code for r in orders.collect()}
    assert got == {("001", "LJ1"): "COMPLETED", ("001", None): "READY"}


def test_coupons_zero_one_three_and_failed(spark):
    f = _frames(spark, headers=[B.header(c) for c in ("001", "002", "003", "004")], responses=[
        B.coupons("001|LJ1", []), B.coupons("002|LJ1", ["SAVE10"]),
        B.coupons("003|LJ1", ["A", "B", "C"]), B.response("004|LJ1", "appliedCouponCodes", "<html>", 503)])
    out = O.lookup_entity(O.listed_orders(f["headers"]), f["responses"], "appliedCouponCodes",
                          O.coupon_columns())
    got = {r.numero_pedido: (r.cupom_interno, r.cupom_carrinho) for r in out.collect()}
    assert got == {"001": ("", "na"), "002": ("SAVE10", "na"), "003": ("A", "B"), "004": ("na", "na")}


def test_latest_successful_response_counts(spark):
    early, late = B.T0, B.T0 + dt.timedelta(seconds=30)
    f = _frames(spark, headers=[B.header("001")], responses=[
        B.user("001|LJ1", cpf="111", at=early), B.user("001|LJ1", cpf="222", at=late),
        B.response("001|LJ1", "user", '{"error":{}}', 500, at=late + dt.timedelta(seconds=1))])
    out = O.lookup_entity(O.listed_orders(f["headers"]), f["responses"], "user", O.customer_columns())
    assert out.first().cpf == "222"


def test_tied_payments_kept_and_first_drives_entry(spark):
    t = B.T0
    f = _frames(spark, headers=[B.header("001"), B.header("002")],
                transactions=[B.transaction("001|LJ1", 0, t, "tA"), B.transaction("001|LJ1", 1, t, "tB"),
                              B.transaction("001|LJ1", 2, None, "tC")],
                payment_entries=[("tA", 0, "eA0", t, Decimal("5.00"), "OK", "fine", "r", "k"),
                                 ("tB", 0, "eB0", t, Decimal("6.00"), "OK", "fine", "r", "k")])
    orders = O.listed_orders(f["headers"])
    all_rows = O.latest_transactions_all(orders, f["transactions"]).collect()
    by_order = {}
    for r in all_rows:
        by_order.setdefault(r.numero_pedido, []).append(r.codigo_transacao)
    assert sorted(by_order["001"]) == ["tA", "tB"] and by_order["002"] == ["na"]
    entry = {r.numero_pedido: r for r in O.latest_payment_entry(orders, f["transactions"],
                                                                 f["payment_entries"]).collect()}
    assert entry["001"].codigo_transacao_pgto == "eA0"
    assert entry["002"].status_transacao == "na" and entry["002"].valor_transacao is None


def test_consignments_join_in_order_and_keep_only_untracked_errors(spark):
    f = _frames(spark, headers=[B.header("001"), B.header("002")], consignments=[
        B.consignment("001|LJ1", 1, "c1", None, error="ERP down"),
        B.consignment("001|LJ1", 0, "c0", "OV0", error="ignored"),
        B.consignment("001|LJ1", 0, "c0", "OV0", error="ignored")])
    cons = O.consignments_per_order(f["consignments"]).collect()
    assert len(cons) == 1
    r = cons[0]
    assert (r.codigo_rastreio, r.ov, r.sap_msg) == ("c0|c1", "OV0|na", "na|ERP down")


def test_gift_flags_on_every_line_and_lineless_order(spark):
    f = _frames(spark, headers=[B.header("001"), B.header("002")], entries=[
        B.entry("001|LJ1", 0), B.entry("001|LJ1", 1, gift=True), B.entry("001|LJ1", 2),
        B.entry("001|LJ1", 2)])
    lines = O.order_lines(O.listed_orders(f["headers"]), f["entries"]).collect()
    by_order = {}
    for r in lines:
        by_order.setdefault(r.numero_pedido, []).append(r)
    assert [r.brinde for r in by_order["001"]] == ["0|1|0"] * 3
    assert len(by_order["002"]) == 1 and by_order["002"][0].pos is None
