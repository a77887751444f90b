"""Value parsing, defaults and text rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
NA = "na"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c) -> Column:
    """Text or number to ``decimal(18,2)``; null when it is not a number."""
    return F.col(c).try_cast(MONEY) if isinstance(c, str) else c.try_cast(MONEY)


def parse_discount(c) -> Column:
    """First discount amount of a ``[<DV<id#amount#...>VD>|...]`` string.

    Strings of more than two characters give their second ``#`` token as a
    decimal (null if that is not a number); shorter or missing strings give 0.
    """
    text = _col(c)
    amount = F.split_part(text, F.lit("#"), F.lit(2)).try_cast(MONEY)
    return F.when(F.length(text) > 2, amount).otherwise(F.lit(0).cast(MONEY))


def text_or(c, default: str = NA) -> Column:
    """The text, or ``default`` when null."""
    return F.coalesce(_col(c), F.lit(default))


def render_text(c, data_type: str) -> Column:
    """Render a typed value as text without exponent notation.

    Decimals keep their scale, integers print as digits and timestamps as
    ``yyyy-MM-dd HH:mm:ss`` with a fraction only when it is nonzero.
    """
    col = _col(c)
    if data_type.startswith("decimal") or data_type in ("int", "bigint", "smallint", "tinyint"):
        return col.cast("string")
    if data_type.startswith("timestamp"):
        return col.cast("timestamp_ntz").cast("string")
    if data_type == "double" or data_type == "float":
        return col.cast("decimal(38,10)").cast("string")
    return col.cast("string")


def digits_only(c) -> Column:
    """The text with every non-digit removed."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")
