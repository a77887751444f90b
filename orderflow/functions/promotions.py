"""Terms of promotion rules, read from their JSON text with regular expressions.

Conditions look like
``{"coupons":{"value":["SAVE10"]},"products":{"value":["SKU7::mainCatalog"]}}`` and
actions like ``{"value":15}`` (a percentage) or ``{"value":{"BRL":200}}`` (an
amount).  The rules are matched on the text, as the source system renders it,
rather than parsed, so that partial or unusual documents still yield terms.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CATALOG = "mainCatalog"

# Leading word of each JSON list value: "value":["WORD...
LIST_HEAD = r'(?U)"value":\["(\w+)'
# A coupon code is a word ending in digits (longest such prefix) ...
CODE_WITH_DIGITS = r"(?U)\w+\d+"
# ... or, failing that, a word with an underscore.
CODE_WITH_UNDERSCORE = r"(?U)\w+_\w+"
# Discount amount: "value":n (percentage) or "value":{"BRL":n (currency amount).
DISCOUNT_VALUE = r'"value":(?:\{"BRL":)?(\d+)'
PERCENT_FORM = r'"value":\d'
AMOUNT_FORM = r'"value":\{"BRL":\d'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coupon_flag(conditions="conditions") -> Column:
    """``S`` when the conditions mention coupons, else ``N``."""
    return F.when(F.coalesce(_col(conditions).contains("coupons"), F.lit(False)),
                  F.lit("S")).otherwise(F.lit("N"))


def coupon_code(conditions="conditions") -> Column:
    """Coupon code among the leading words of the JSON list values: the first word that has a
    prefix ending in digits (the longest one counts) or else an underscore."""
    heads = F.regexp_extract_all(_col(conditions), F.lit(LIST_HEAD), F.lit(1))
    codes = F.transform(heads, lambda w: F.coalesce(F.regexp_substr(w, F.lit(CODE_WITH_DIGITS)),
                                                    F.regexp_substr(w, F.lit(CODE_WITH_UNDERSCORE))))
    return F.get(F.filter(codes, lambda c: c.isNotNull()), F.lit(0))


def product_reference(conditions="conditions", catalog: str = DEFAULT_CATALOG) -> Column:
    """First ``word::catalog`` reference of the given catalog in the conditions."""
    pattern = r"(?U)\w+::" + re.escape(catalog)
    return F.regexp_substr(_col(conditions), F.lit(pattern))


def product_sku(reference: Column) -> Column:
    """SKU part of a product reference."""
    return F.substring_index(reference, ":", 1)


def discount_amount(actions="actions") -> Column:
    """Digits of the first ``"value":n`` or ``"value":{"BRL":n`` in the actions."""
    digits = F.regexp_extract(_col(actions), DISCOUNT_VALUE, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def discount_kind(actions="actions") -> Column:
    """``Percentil`` for a bare number, ``Real`` for a currency amount, else ``na``; null actions
    give null."""
    text = _col(actions)
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(text.rlike(PERCENT_FORM), F.lit("Percentil"))
            .when(text.rlike(AMOUNT_FORM), F.lit("Real"))
            .otherwise(F.lit("na")))
