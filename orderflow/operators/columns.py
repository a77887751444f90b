"""Renaming and combining tables by column name."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def rename_by_dictionary(df: DataFrame, mapping: Mapping[str, str],
                         keep: Iterable[str] | None = None) -> DataFrame:
    """Rename columns by ``mapping``; entries naming absent columns are ignored.

    A mapping that would give two columns the same name is rejected.  With
    ``keep`` the result holds exactly those (renamed) columns, in that order.
    """
    present = {src: dst for src, dst in mapping.items() if src in df.columns}
    final_names = [present.get(c, c) for c in df.columns]
    clashes = [n for n, k in Counter(final_names).items() if k > 1]
    if clashes:
        raise ValueError(f"renaming gives duplicate column names: {sorted(clashes)}")
    out = df.withColumnsRenamed(present)
    if keep is not None:
        out = out.select(*keep)
    return out


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union-all by column name; columns absent from a frame become null."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
