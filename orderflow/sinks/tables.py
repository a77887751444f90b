"""Append-only side tables: quarantine and run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("start_time", T.TimestampNTZType()), T.StructField("report", T.StringType()),
    T.StructField("records", T.LongType()), T.StructField("failed", T.BooleanType()),
    T.StructField("error_message", T.StringType()), T.StructField("execution_time", T.DoubleType()),
])


def append_table(rows: DataFrame, path: str) -> None:
    """Append rows to a Parquet side table."""
    rows.write.mode("append").parquet(path)


def run_log_row(spark: SparkSession, start_time: dt.datetime, label: str, records: int,
                failed_batches: list[str] | None = None, error: str | None = None,
                duration_seconds: float = 0.0) -> DataFrame:
    """The run-log entry of one load run.

    A crashed run (``error`` given) logs 0 records.  ``failed`` is set when the
    run crashed or any batch failed; the error text is the crash text, or
    ``Failed batches: [...]`` listing the failed batches.
    """
    failed_batches = list(failed_batches or [])
    crashed = error is not None
    if crashed:
        message = error
    elif failed_batches:
        message = "Failed batches: [" + ", ".join(f"'{b}'" for b in failed_batches) + "]"
    else:
        message = None
    row = (start_time, label, 0 if crashed else int(records), crashed or bool(failed_batches),
           message, float(duration_seconds))
    return spark.createDataFrame([row], RUN_LOG_SCHEMA)


def report_label(kind: str, start_time: dt.datetime) -> str:
    """``Carga pedidos <kind> - HH:MM``, the label the run log uses."""
    return f"Carga pedidos {kind} - {start_time:%H:%M}"
