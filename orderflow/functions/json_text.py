"""JSON that arrives as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.values import MONEY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_whole_json(text: Column) -> Column:
    """Whether the text is one JSON value with nothing after it (parsers stop at the end of a value)."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))


def results_of(body: Column) -> Column:
    """The elements of a body's ``d.results``; null unless the body is whole JSON with such a list."""
    return F.when(is_whole_json(body), F.try_variant_get(F.try_parse_json(body), "$.d.results", "array<variant>"))


def has_entity(body: Column) -> Column:
    """Whether the body is a whole JSON object with a member ``d``."""
    return is_whole_json(body) & F.coalesce(F.array_contains(F.json_object_keys(body), "d"), F.lit(False))


def json_field(element: Column, name: str, kind: str = "string") -> Column:
    """A field of a JSON object, sent as text or not; null if absent or unreadable as ``kind``."""
    text = F.try_variant_get(element, f"$.{name}", "string")
    return text if kind == "string" else text.try_cast(MONEY if kind == "money" else kind)


def epoch_date(text: Column) -> Column:
    """``/Date(ms)/``, milliseconds since 1970, as a time in UTC."""
    millis = F.nullif(F.regexp_extract(text, r"^/Date\((-?\d{1,14})\)/$", 1), F.lit(""))
    seconds = (millis.cast("decimal(20,0)") / 1000).cast("decimal(18,6)")
    return F.expr(_EPOCH) + F.make_dt_interval(secs=seconds)
