"""Composite keys of the commerce source.

Keys in the source are pipe-delimited text.  An order is identified by its
code and shop, rendered ``code|shop`` -- or ``code|null`` for an order without a
shop -- and every lookup and child row carries that text.  Catalog keys are
``version|catalog|SKU`` and order-line keys ``version|catalog|code|shop|SKU``
(``version|catalog|code|SKU`` without a shop).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEP = "|"
MISSING_SHOP = "null"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_key(code="code", shop="shop_code") -> Column:
    """``code|shop``, with the text ``null`` standing for a missing shop."""
    return F.concat(_col(code), F.lit(SEP), F.coalesce(_col(shop), F.lit(MISSING_SHOP)))


def token(c, n: int, sep: str = SEP) -> Column:
    """The n-th (1-based) ``sep``-separated token, or null when there is none."""
    return F.get(F.split(_col(c), _regex_literal(sep)), F.lit(n - 1))


def token_count(c, sep: str = SEP) -> Column:
    """Number of ``sep``-separated tokens."""
    return F.size(F.split(_col(c), _regex_literal(sep)))


def line_sku(integration_key="integration_key") -> Column:
    """SKU of an order line: token 5, or token 4 for keys of four tokens (no shop)."""
    ik = _col(integration_key)
    return F.when(token_count(ik) == 4, token(ik, 4)).otherwise(token(ik, 5))


def stored_shop(c="shop_code") -> Column:
    """Shop code as written in the order-line store, where ``None`` means no shop."""
    return F.when(_col(c) == F.lit("None"), F.lit(None).cast("string")).otherwise(_col(c))


def null_safe_join_condition(left, right, columns) -> Column:
    """Equality of ``columns`` between two aliased frames, nulls equal."""
    cond = None
    for name in columns:
        term = left[name].eqNullSafe(right[name])
        cond = term if cond is None else cond & term
    return cond


def _regex_literal(sep: str) -> str:
    return "".join(f"[{ch}]" if not ch.isalnum() else ch for ch in sep)
