"""The two enriched facts every mart reads.

``revenue_daily_fact`` keeps one row per staged revenue row. The per-minute
usage fact rolls both request logs up to account, model, route, scope,
traffic type and minute *before* joining the dimensions: each dimension holds
one row per key, so joining after the roll-up gives the same rows while the
joins see far fewer of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.exprs import conform, date_lit, round_ratio
from meterline.operators import staging
from meterline.operators.joins import (
    current_customers, enrich_dimensions, latest_model_config,
)
from meterline.sources.bronze import Bronze

CUSTOMER_COLS = ("company_name", "segment", "vertical", "account_size")

REVENUE_DAILY_FACT = (
    "account_id string, company_name string, segment string, vertical string, "
    "account_size string, model_variant string, model_family string, "
    "model_publisher string, source_region string, territory string, govcloud boolean, "
    "product_sku string, inference_scope string, billing_type string, "
    "gross_rev_input_tokens decimal(18,4), gross_rev_output_tokens decimal(18,4), "
    "gross_rev_cache_read_tokens decimal(18,4), gross_rev_cache_write_tokens decimal(18,4), "
    "total_gross_revenue decimal(20,4), savings_plan_amount decimal(18,4), "
    "discount_amount decimal(18,4), net_revenue decimal(22,4), revenue_date date, "
    "snapshot_date date, currency_code string, loaded_at timestamp_ntz")

TOKEN_USAGE_MINUTE_FACT = (
    "account_id string, company_name string, segment string, vertical string, "
    "account_size string, model_variant string, model_type string, model_family string, "
    "model_publisher string, source_region string, inference_region string, "
    "inference_scope string, traffic_type string, territory string, govcloud boolean, "
    "minute_timestamp timestamp_ntz, event_date date, request_count bigint, "
    "input_tokens bigint, output_tokens bigint, cache_read_tokens bigint, "
    "cache_write_tokens bigint, total_tokens bigint, error_count bigint, "
    "error_rate_pct decimal(28,2), loaded_at timestamp_ntz")

# Columns that stored facts are partitioned by, beside the dates they have anyway.
PERIODS = {"revenue_month": "trunc(revenue_date, 'MM')"}

# Grain of the per-minute usage fact.
USAGE_MINUTE_KEY = (
    "account_id", "model_variant", "model_type", "source_region", "inference_region",
    "inference_scope", "traffic_type", "minute_timestamp",
)


def _conform_fact(enriched: DataFrame, customers: DataFrame | None, ddl: str) -> DataFrame:
    """The declared fact columns, without customer attributes if none were joined."""
    if customers is not None:
        return conform(enriched, ddl)
    return conform(enriched.withColumns({c: F.lit(None) for c in CUSTOMER_COLS}), ddl).drop(*CUSTOMER_COLS)


def revenue_daily_fact(revenue: DataFrame, customers: DataFrame | None, models: DataFrame,
                       regions: DataFrame) -> DataFrame:
    """Staged revenue with current customer, latest model and region
    attributes, plus ``net_revenue`` = gross - savings - discount (NULL
    deductions count as 0). Without ``customers`` their attributes are left out."""
    enriched = enrich_dimensions(
        revenue, None if customers is None else current_customers(customers),
        latest_model_config(models), regions, customer_cols=CUSTOMER_COLS)
    net = (F.col("total_gross_revenue")
           - F.coalesce(F.col("savings_plan_amount"), F.lit(0))
           - F.coalesce(F.col("discount_amount"), F.lit(0)))
    return _conform_fact(enriched.withColumn("net_revenue", net), customers, REVENUE_DAILY_FACT)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Stack request logs by column name, keeping every row."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def rollup_minutes(requests: DataFrame) -> DataFrame:
    """Roll staged requests up to the per-minute grain (no dimensions)."""
    return (requests.groupBy(*USAGE_MINUTE_KEY).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        F.sum("cache_read_tokens").alias("cache_read_tokens"),
        F.sum("cache_write_tokens").alias("cache_write_tokens"),
        F.sum("total_tokens").alias("total_tokens"),
        F.count_if(F.col("is_error")).alias("error_count"),
        F.max("loaded_at").alias("loaded_at"),
    ).withColumns({
        "event_date": F.to_date("minute_timestamp"),
        "error_rate_pct": round_ratio("error_count", "request_count", 2, factor=100),
    }))


def token_usage_minute_fact(requests: DataFrame, customers: DataFrame | None, models: DataFrame,
                            regions: DataFrame) -> DataFrame:
    """Per-minute usage from staged requests (both logs stacked).

    Missing customer attributes read 'Unknown'; model and region attributes
    stay NULL when the lookup has no row. Without ``customers`` their attributes
    are left out.
    """
    minutes = rollup_minutes(requests)
    enriched = enrich_dimensions(
        minutes, None if customers is None else current_customers(customers),
        latest_model_config(models), regions, customer_cols=CUSTOMER_COLS,
        customer_default="Unknown")
    return _conform_fact(enriched, customers, TOKEN_USAGE_MINUTE_FACT)


def revenue_since(fact: DataFrame, day: dt.date) -> DataFrame:
    """Revenue from ``day`` on; of a stored fact, no earlier month is opened."""
    if "revenue_month" in fact.columns:
        fact = fact.where(F.col("revenue_month") >= date_lit(day.replace(day=1)))
    return fact.where(F.col("revenue_date") >= date_lit(day))


# ---------------------------------------------------------------------------
# Convenience builders over a folder of raw tables

def staged_requests(bronze: Bronze, as_of) -> DataFrame:
    """Both request logs staged and stacked."""
    return union_feeds(
        staging.stg_token_usage_proprietary(bronze.inference_user_token_usage_proprietary, as_of),
        staging.stg_token_usage_open_source(bronze.inference_user_token_usage_open_source, as_of))


def build_revenue_daily_fact(bronze: Bronze, as_of, revenue: DataFrame | None = None,
                             with_customers: bool = True) -> DataFrame:
    raw = bronze.revenue_account_daily if revenue is None else revenue
    return revenue_daily_fact(
        staging.stg_revenue_account_daily(raw, as_of),
        staging.stg_customer_details(bronze.customer_details) if with_customers else None,
        staging.stg_config_model_dimensions(bronze.config_model_dimensions),
        bronze.region_mapping)


def build_token_usage_minute_fact(bronze: Bronze, as_of,
                                  requests: DataFrame | None = None,
                                  with_customers: bool = True) -> DataFrame:
    staged = staged_requests(bronze, as_of) if requests is None else requests
    return token_usage_minute_fact(
        staged,
        staging.stg_customer_details(bronze.customer_details) if with_customers else None,
        staging.stg_config_model_dimensions(bronze.config_model_dimensions),
        bronze.region_mapping)
