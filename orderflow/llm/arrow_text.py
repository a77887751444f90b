"""Running a Python text function over one column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

ROWS_PER_CALL = 256


def add_text_columns(df: DataFrame, text_col: str, fields: Sequence[T.StructField],
                     make: Callable[[], Callable[[list], Sequence[Sequence]]],
                     keep_text: bool = False) -> DataFrame:
    """Add columns computed from ``text_col``; every other column passes through.

    ``make`` runs once per task and returns the function that turns a list of
    texts (``None`` for null) into one list of values per new column.  It sees
    at most 256 texts at a time, so memory follows the texts, not the
    partition.  The text itself is dropped unless ``keep_text`` is set.  A new
    column replaces an input column of the same name.
    """
    names = [f.name for f in fields]
    kept = [f for f in df.schema.fields
            if f.name not in names and (keep_text or f.name != text_col)]
    carried = [f.name for f in kept]
    schema = T.StructType([*kept, *fields])
    kinds = [to_arrow_type(f.dataType) for f in fields]
    read = df.select(text_col, *[c for c in carried if c != text_col])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_CALL):
                part = batch.slice(start, ROWS_PER_CALL)
                made = compute(part.column(text_col).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in carried]
                    + [pa.array(v, kind) for v, kind in zip(made, kinds, strict=True)],
                    names=carried + names)

    return read.mapInArrow(run, schema)
