"""Top rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.keys import null_safe_join_condition


def top_with_ties(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Rows whose ``by`` equals the group's greatest non-null value; ties all kept.

    Computed as a partial aggregate of the maxima joined back to the rows, so a
    group holding a large share of the rows is never gathered into one task
    (adaptive execution splits a skewed join partition).  Rows with a null
    ``by`` never qualify; groups without a qualifying row give no rows.
    """
    eligible = df.where(F.col(by).isNotNull())
    maxima = eligible.groupBy(*keys).agg(F.max(by).alias("_top"))
    m = maxima.alias("_m")
    e = eligible.alias("_e")
    cond = null_safe_join_condition(e, m, keys) & (F.col(f"_e.{by}") == F.col("_m._top"))
    return e.join(m, cond, "inner").select("_e.*")



def rank_within(df: DataFrame, keys: Sequence[str], by: str, k: int,
                rank_name: str = "rank") -> DataFrame:
    """Competition rank (1 + rows with strictly greater ``by``) per group, rank <= k."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(F.col(by).desc())
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)
