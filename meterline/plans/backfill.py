"""Repair of stored facts on dates whose rows arrived after the lookback.

A daily refresh recomputes only its lookback window, so rows that arrive later
are missing from the stored facts. The repair counts source rows per date,
compares them with what is stored, and rewrites the dates that lack rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.exprs import conform
from meterline.operators import staging
from meterline.operators.incremental import apply_delete_insert, on_dates, read_table, stored_layout
from meterline.plans import facts
from meterline.sources.bronze import Bronze

REPAIRED_DATES = "table_name string, fact_date date, rows_before bigint, rows_added bigint"


def repair_late_dates(spark: SparkSession, name: str, path: str, date_col: str, counted: Column,
                      source: DataFrame, time_col: str,
                      build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace the rows of the fact at ``path`` on the dates for which it holds
    fewer source rows than ``source``; returns one row per repaired date.

    ``counted`` is how many source rows a fact row stands for, ``time_col``
    dates a source row, and ``build`` turns source rows into fact rows. The
    table keeps its partitions, by date or by a longer period, and only those
    of repaired dates are rewritten. A second run finds nothing to repair.
    """
    due = source.groupBy(F.to_date(time_col).alias("fact_date")).agg(F.count(F.lit(1)).alias("due"))
    stored = read_table(spark, path).groupBy(F.col(date_col).alias("fact_date")).agg(
        F.sum(counted).alias("stored"))
    before = F.coalesce("stored", F.lit(0))
    lacking = conform(due.join(stored, "fact_date", "left").where(F.col("due") > before).select(
        F.lit(name).alias("table_name"), "fact_date", before.alias("rows_before"),
        (F.col("due") - before).alias("rows_added")), REPAIRED_DATES)
    # At most one row per day that the retention period keeps.
    found = lacking.collect()
    if found:
        rows = build(source.where(on_dates(time_col, [r.fact_date for r in found])))
        layout = stored_layout(spark, path) or [date_col]
        rows = rows.withColumns({c: F.expr(facts.PERIODS[c]) for c in layout if c not in rows.columns})
        apply_delete_insert(spark, path, rows, [date_col], layout)
    return spark.createDataFrame(found, lacking.schema)


def repair_facts(spark: SparkSession, bronze: Bronze, as_of, revenue_path: str,
                 minutes_path: str) -> DataFrame:
    """Bring both stored facts to what a full rebuild gives, replacing only the
    dates that lack rows."""
    customers = staging.stg_customer_details(bronze.customer_details)
    models = staging.stg_config_model_dimensions(bronze.config_model_dimensions)
    revenue = repair_late_dates(
        spark, "revenue_daily_fact", revenue_path, "revenue_date", F.lit(1),
        staging.stg_revenue_account_daily(bronze.revenue_account_daily, as_of), "revenue_date",
        lambda rows: facts.revenue_daily_fact(rows, customers, models, bronze.region_mapping))
    minutes = repair_late_dates(
        spark, "token_usage_minute_fact", minutes_path, "event_date", F.col("request_count"),
        facts.staged_requests(bronze, as_of), "event_timestamp",
        lambda rows: facts.build_token_usage_minute_fact(bronze, as_of, rows))
    return revenue.unionByName(minutes)
