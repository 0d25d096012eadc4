"""A ledger of what arrived: rows per refresh and event date.

A refresh recomputes a recent window. Rows for older dates can arrive later than
that; the ledger finds those dates by counting only what was loaded since the last
refresh, instead of comparing whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.exprs import conform, ts_lit
from meterline.operators.incremental import read_table

LEDGER = "source string, loaded_until timestamp_ntz, event_date date, row_count bigint"


def new_arrivals(spark: SparkSession, ledger_path: str, source: str, rows: DataFrame, time_col: str,
                 loaded_col: str = "loaded_at") -> DataFrame:
    """Ledger entries for the ``rows`` loaded after the last entry of ``source``.

    All entries carry the greatest load time, the next call's starting point. A
    row without a load time is counted on the first call only.
    """
    ledger = read_table(spark, ledger_path)
    mark = None if ledger is None else ledger.where(F.col("source") == source).agg(F.max("loaded_until")).first()[0]
    if mark is not None:
        rows = rows.where(F.col(loaded_col) > ts_lit(mark))
    counts = rows.groupBy(F.to_date(time_col).alias("event_date")).agg(
        F.count(F.lit(1)).alias("row_count"), F.max(loaded_col).alias("until"))
    # At most one row per date that the source keeps.
    found = counts.collect()
    until = max((r.until for r in found if r.until is not None), default=mark)
    return conform(spark.createDataFrame([(source, until, r.event_date, r.row_count) for r in found], LEDGER), LEDGER)


def late_dates(arrivals: DataFrame, before: dt.date | None) -> list[dt.date]:
    """Dates before the refreshed window that got new rows."""
    if before is None:
        return []
    return sorted(r.event_date for r in arrivals.where("event_date is not null").select("event_date").collect()
                  if r.event_date < before)


def record_arrivals(arrivals: DataFrame, ledger_path: str) -> None:
    """Append the entries once their rows are stored; a refresh that broke off
    before counts them again."""
    arrivals.coalesce(1).write.mode("append").parquet(ledger_path)
