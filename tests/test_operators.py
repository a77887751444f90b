import pytest

from orderflow.operators.columns import rename_by_dictionary, union_by_name
from orderflow.operators.dedup import latest_per_key
from orderflow.operators.ranking import rank_within, top_with_ties


def test_union_by_name_fills_absent_columns(spark):
    a = spark.createDataFrame([("k1", 1)], "key string, pos int")
    b = spark.createDataFrame([(2, "k2", "x")], "pos int, key string, extra string")
    rows = sorted(union_by_name([a, b]).collect(), key=lambda r: r.key)
    assert [(r.key, r.pos, r.extra) for r in rows] == [("k1", 1, None), ("k2", 2, "x")]
    with pytest.raises(ValueError):
        union_by_name([])


def test_rename_ignores_absent_names_and_rejects_clashes(spark):
    df = spark.createDataFrame([("c", "s")], "code string, shop_code string")
    out = rename_by_dictionary(df, {"code": "numero_pedido", "missing": "nothing"})
    assert out.columns == ["numero_pedido", "shop_code"]
    with pytest.raises(ValueError):
        rename_by_dictionary(df, {"code": "shop_code"})


def test_latest_per_key_groups_null_keys_together(spark):
    df = spark.createDataFrame([("a", None, 1, "old"), ("a", None, 2, "new"), ("a", "s", 1, "other")],
                               "code string, shop string, t int, v string")
    got = {(r.code, r.shop): r.v for r in latest_per_key(df, ["code", "shop"], ["t"]).collect()}
    assert got == {("a", None): "new", ("a", "s"): "other"}


def test_top_with_ties_and_rank_within(spark):
    df = spark.createDataFrame([("k", 1, 5), ("k", 2, 5), ("k", 3, 4), ("k", 4, None), ("j", 1, None)],
                               "key string, pos int, v int")
    assert sorted(r.pos for r in top_with_ties(df, ["key"], "v").collect()) == [1, 2]
    ranked = {r.pos: r["rank"] for r in rank_within(df.where("v is not null"), ["key"], "v", 2).collect()}
    assert ranked == {1: 1, 2: 1}
