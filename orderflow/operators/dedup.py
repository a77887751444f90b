"""Keeping one row per key.

All of these are hash aggregations, so Spark combines rows map-side before
the shuffle: a key that holds a large share of the rows costs one partial
aggregate per input partition, not one oversized task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   descending: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Remaining columns break ties, so the result is deterministic.  Null keys
    form their own group (grouping is null-safe).  With ``descending=False``
    the smallest row is kept instead.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in list(order_by) + rest]).alias("_row")
    pick = F.max(packed) if descending else F.min(packed)
    return (df.groupBy(*keys).agg(pick.alias("_row"))
              .select(*keys, *[F.col("_row")[c].alias(c) for c in list(order_by) + rest])
              .select(*df.columns))
