"""Percent-encoding of keys for lookup addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_lookup_key(c="order_key") -> Column:
    """HTML-form percent-encoding (UTF-8; letters, digits and ``.-*_`` kept),
    then ``+`` as ``%20`` and ``%2F`` back to ``/`` so it fits in a path."""
    col = F.col(c) if isinstance(c, str) else c
    encoded = F.url_encode(col)
    return F.replace(F.replace(encoded, F.lit("+"), F.lit("%20")), F.lit("%2F"), F.lit("/"))
