"""Audits and pair counts on small made-up tables."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations
from orderflow.plans.reports import bought_together
from tests import builders as B


def payment_entry(transaction, pos, time, amount, code="e"):
    return (transaction, pos, code, time, amount and Decimal(amount), "ACCEPT", None, None, None)


def test_pairs_of_large_orders_are_all_counted(spark):
    rng = random.Random(3)
    baskets = {"big|LJ1": [f"S{i}" for i in range(300)]} | {
        f"{i}|LJ1": rng.choices([f"S{i}" for i in range(20)], k=rng.randint(1, 6)) for i in range(50)}
    entries = [B.entry(order, n, sku) for order, skus in baskets.items() for n, sku in enumerate(skus)]
    entries += [B.entry("none|LJ1", 0, ""), B.entry("short|LJ1", 0, "S0", shop_in_key=False)]
    made = bought_together(spark.createDataFrame(entries + entries[:9], B.ENTRIES), skus_per_task=7)
    sets = [set(skus) for skus in baskets.values()] + [{"S0"}]
    single = Counter(sku for skus in sets for sku in skus)
    pairs = Counter(pair for skus in sets for pair in combinations(sorted(skus), 2))
    expected = {(a, b): (n, single[a], single[b], round(n * len(sets) / single[a] / single[b], 9)) for (a, b), n in pairs.items()}
    assert {(r.sku_a, r.sku_b): (r.orders, r.orders_a, r.orders_b, round(r.lift, 9)) for r in made.collect()} == expected
