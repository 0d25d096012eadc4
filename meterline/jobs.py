"""Runnable jobs: each reads the raw tables below a root folder and returns
its result as a DataFrame.

Every job takes ``(spark, root)``. The reporting date is read from the
session setting ``meterline.as_of`` (ISO date or time) and defaults to
``DEFAULT_AS_OF``. Jobs whose output is a stored table write it below the
session's shared checkpoint folder and return the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.exprs import as_datetime, conform, schema_of
from meterline.operators import history, quality, staging
from meterline.operators.incremental import write_table
from meterline.plans import (
    analyses, checks, churn, facts, pipeline, reports, revenue_marts, usage_marts,
)
from meterline.session import configure, materialize, run_dir
from meterline.sources.bronze import Bronze
from meterline.sources.schemas import BRONZE_DDL, GROWING_TABLES

AS_OF_SETTING = "meterline.as_of"
# Reporting date used when the session names none.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)


def run_as_of(spark: SparkSession) -> dt.datetime:
    value = spark.conf.get(AS_OF_SETTING, None)
    return as_datetime(value) if value else DEFAULT_AS_OF


def _bronze(spark: SparkSession, root: str) -> Bronze:
    configure(spark)
    return Bronze(spark, root)


def _ctx(spark: SparkSession, root: str) -> tuple[Bronze, dt.datetime]:
    return _bronze(spark, root), run_as_of(spark)


def _stored(spark: SparkSession, df: DataFrame, job: str, partition_by=(),
            ddl: str | None = None) -> DataFrame:
    """Write ``df`` as this run's table and return the stored rows."""
    path = run_dir(spark, job)
    write_table(df, path, partition_by)
    out = spark.read.parquet(path)
    return conform(out, ddl) if ddl else out.select(*df.columns)


# ---------------------------------------------------------------------------
# Staging

def stg_customer_details(spark, root):
    return staging.stg_customer_details(_bronze(spark, root).customer_details)


def stg_config_model_dimensions(spark, root):
    return staging.stg_config_model_dimensions(_bronze(spark, root).config_model_dimensions)


def stg_config_model_region_availability(spark, root):
    return staging.stg_config_model_region_availability(
        _bronze(spark, root).config_model_region_availability)


def stg_token_usage_open_source(spark, root):
    b, as_of = _ctx(spark, root)
    return staging.stg_token_usage_open_source(b.inference_user_token_usage_open_source, as_of)


def stg_token_usage_proprietary(spark, root):
    b, as_of = _ctx(spark, root)
    return staging.stg_token_usage_proprietary(b.inference_user_token_usage_proprietary, as_of)


def stg_revenue_account_daily(spark, root):
    b, as_of = _ctx(spark, root)
    return staging.stg_revenue_account_daily(b.revenue_account_daily, as_of)


def stg_accelerator_inventory(spark, root):
    b, as_of = _ctx(spark, root)
    return staging.stg_accelerator_inventory(b.resource_accelerator_inventory, as_of)


def stg_model_utilization(spark, root):
    b, as_of = _ctx(spark, root)
    return staging.stg_model_utilization(b.resource_model_utilization, as_of)


def stg_quota_default_rate_limits(spark, root):
    return staging.stg_quota_default_rate_limits(_bronze(spark, root).quota_default_rate_limits)


def stg_quota_customer_rate_limit_adjustments(spark, root):
    b, as_of = _ctx(spark, root)
    return staging.stg_quota_customer_rate_limit_adjustments(
        b.quota_customer_rate_limit_adjustments, as_of)


def stg_quota_customer_rate_limit_requests(spark, root):
    b, as_of = _ctx(spark, root)
    return staging.stg_quota_customer_rate_limit_requests(
        b.quota_customer_rate_limit_requests, as_of)


# ---------------------------------------------------------------------------
# Facts

def revenue_fact(spark, root) -> DataFrame:
    b, as_of = _ctx(spark, root)
    return facts.build_revenue_daily_fact(b, as_of)


def minute_fact(spark, root) -> DataFrame:
    b, as_of = _ctx(spark, root)
    return facts.build_token_usage_minute_fact(b, as_of)


def model_revenue_fact(spark, root) -> DataFrame:
    """The revenue fact without customer attributes, for reports by model."""
    b, as_of = _ctx(spark, root)
    return facts.build_revenue_daily_fact(b, as_of, with_customers=False)


def model_minute_fact(spark, root) -> DataFrame:
    """The per-minute usage fact without customer attributes."""
    b, as_of = _ctx(spark, root)
    return facts.build_token_usage_minute_fact(b, as_of, with_customers=False)


def revenue_daily_fact(spark, root):
    """The daily revenue fact, stored partitioned by revenue month."""
    fact = revenue_fact(spark, root).withColumn("revenue_month", F.trunc("revenue_date", "month"))
    return _stored(spark, fact, "revenue_daily_fact", ["revenue_month"],
                   facts.REVENUE_DAILY_FACT)


def token_usage_minute_fact(spark, root):
    """The per-minute usage fact, stored partitioned by event date."""
    fact = minute_fact(spark, root)
    return _stored(spark, fact, "token_usage_minute_fact", ["event_date"],
                   facts.TOKEN_USAGE_MINUTE_FACT)


# ---------------------------------------------------------------------------
# Revenue marts

def customer_revenue_weekly(spark, root):
    mart = revenue_marts.customer_revenue_weekly(revenue_fact(spark, root))
    return _stored(spark, mart, "customer_revenue_weekly", ["week_start_date"],
                   revenue_marts.CUSTOMER_REVENUE_WEEKLY)


def _contracted_monthly(spark, mart: DataFrame, ddl: str, job: str) -> DataFrame:
    checked = quality.enforce_contract(mart, schema_of(ddl))
    return _stored(spark, checked, job, (), ddl)


def customer_revenue_monthly_v1(spark, root):
    mart = revenue_marts.customer_revenue_monthly_v1(revenue_fact(spark, root))
    return _contracted_monthly(spark, mart, revenue_marts.CUSTOMER_REVENUE_MONTHLY_V1,
                               "customer_revenue_monthly_v1")


def customer_revenue_monthly(spark, root):
    mart = revenue_marts.customer_revenue_monthly(revenue_fact(spark, root))
    return _contracted_monthly(spark, mart, revenue_marts.CUSTOMER_REVENUE_MONTHLY,
                               "customer_revenue_monthly")


def customer_revenue_ytd(spark, root):
    as_of = run_as_of(spark)
    mart = revenue_marts.customer_revenue_ytd(revenue_fact(spark, root), as_of)
    return _stored(spark, mart, "customer_revenue_ytd", (), revenue_marts.CUSTOMER_REVENUE_YTD)


def model_revenue_weekly(spark, root):
    return revenue_marts.model_revenue_weekly(model_revenue_fact(spark, root))


def model_revenue_monthly(spark, root):
    return revenue_marts.model_revenue_monthly(model_revenue_fact(spark, root))


def model_revenue_ytd(spark, root):
    as_of = run_as_of(spark)
    mart = revenue_marts.model_revenue_ytd(model_revenue_fact(spark, root), as_of)
    return _stored(spark, mart, "model_revenue_ytd", (), revenue_marts.MODEL_REVENUE_YTD)


def revenue_tiers(spark, root):
    return analyses.revenue_tiers(revenue_marts.customer_revenue_monthly_v1(
        revenue_fact(spark, root)))


def revenue_pivot(spark, root):
    b = _bronze(spark, root)
    return analyses.revenue_pivot(revenue_fact(spark, root), b.config_model_dimensions)


def monthly_revenue_gap_filled(spark, root):
    return analyses.monthly_revenue_gap_filled(
        revenue_marts.customer_revenue_monthly_v1(revenue_fact(spark, root)))


def revenue_forecast(spark, root):
    return analyses.revenue_forecast(
        revenue_marts.model_revenue_monthly(model_revenue_fact(spark, root)), run_as_of(spark))


def monthly_revenue_report(spark, root):
    """Revenue per month in total and by segment, model and territory."""
    return reports.monthly_revenue_report(revenue_fact(spark, root))


def quarterly_business_review(spark, root):
    """Revenue, customer growth and usage per calendar quarter."""
    return reports.quarterly_business_review(revenue_fact(spark, root), minute_fact(spark, root))


def revenue_retention_cohorts(spark, root):
    """Customer and revenue retention by the month customers started in."""
    return reports.revenue_retention_cohorts(materialize(
        revenue_marts.customer_revenue_monthly(revenue_fact(spark, root)).select(
            "account_id", "month_start_date", "total_net_revenue")))


def customer_statement_monthly(spark, root):
    """Monthly statement per customer: charges, amounts due and usage."""
    return reports.customer_statement_monthly(model_revenue_fact(spark, root), model_minute_fact(spark, root))


def model_performance_monthly(spark, root):
    """Revenue, usage, errors, peaks and capacity use per model and month."""
    b, as_of = _ctx(spark, root)
    return reports.model_performance_monthly(
        model_revenue_fact(spark, root), model_minute_fact(spark, root), stg_model_utilization(spark, root),
        staging.stg_model_instance_allocation(b.resource_model_instance_allocation, as_of))


def rate_limit_request_review(spark, root):
    """Pending requests for rate limits beside the limits and usage of their routes."""
    b, as_of = _ctx(spark, root)
    return reports.rate_limit_request_review(
        stg_quota_customer_rate_limit_requests(spark, root), staged_requests(spark, root),
        b.quota_default_rate_limits, b.quota_customer_rate_limit_adjustments, as_of)


def surrogate_keys(spark, root):
    return analyses.surrogate_keys(model_revenue_fact(spark, root))


def _customer_history(spark, root) -> DataFrame:
    return history.replay_customer_history(_bronze(spark, root).customer_details)


def customer_history_snapshot(spark, root):
    """The stored customer history after all loads."""
    return _stored(spark, _customer_history(spark, root), "customer_history")


def customer_history_applied_daily(spark, root):
    """The stored customer history after one run of the daily job per day of
    loads, with the days that opened and closed each version."""
    customers = _bronze(spark, root).customer_details
    path = run_dir(spark, "customer_history_daily")
    days = customers.select(F.to_date("loaded_at").alias("day")).distinct().dropna().collect()
    for day in sorted(r.day for r in days):
        pipeline.update_customer_history(spark, customers, path, day)
    stored = pipeline.read_history(spark, path)
    return spark.createDataFrame([], history.CUSTOMER_HISTORY_BY_DAY) if stored is None else stored


def model_config_history(spark, root):
    """History of every setting of the models, stored after each snapshot."""
    models = _bronze(spark, root).config_model_dimensions
    stored = pipeline.update_model_config_history(spark, models, run_dir(spark, "model_config_history"))
    return spark.createDataFrame([], history.MODEL_CONFIG_HISTORY) if stored is None else stored


def availability_history_snapshot(spark, root):
    return history.replay_availability_history(
        _bronze(spark, root).config_model_region_availability)


def segment_as_of(spark, root):
    hist = _customer_history(spark, root)
    return analyses.segment_as_of(revenue_fact(spark, root), hist)


# ---------------------------------------------------------------------------
# Usage marts and analyses

def token_usage_customer_weekly(spark, root):
    return usage_marts.token_usage_customer_weekly(minute_fact(spark, root))


def token_usage_customer_monthly(spark, root):
    return usage_marts.token_usage_customer_monthly(minute_fact(spark, root))


def token_usage_model_weekly(spark, root):
    return usage_marts.token_usage_model_weekly(model_minute_fact(spark, root))


def token_usage_model_monthly(spark, root):
    return usage_marts.token_usage_model_monthly(model_minute_fact(spark, root))


def staged_requests(spark, root) -> DataFrame:
    b, as_of = _ctx(spark, root)
    return facts.staged_requests(b, as_of)


def top_accounts_by_tokens(spark, root):
    return analyses.top_accounts_by_tokens(staged_requests(spark, root))


def approx_usage_percentiles(spark, root):
    return analyses.approx_usage_percentiles(minute_fact(spark, root))


def approx_daily_active_accounts(spark, root):
    return analyses.approx_daily_active_accounts(staged_requests(spark, root))


def error_rate_alerts(spark, root):
    return analyses.error_rate_alerts(model_minute_fact(spark, root))


def govcloud_split(spark, root):
    return analyses.govcloud_split(model_revenue_fact(spark, root), model_minute_fact(spark, root))


def revenue_usage_reconciliation(spark, root):
    monthly = revenue_marts.customer_revenue_monthly_v1(revenue_fact(spark, root))
    return analyses.revenue_usage_reconciliation(monthly, minute_fact(spark, root))


def _proprietary(spark, root) -> DataFrame:
    b, as_of = _ctx(spark, root)
    return staging.stg_token_usage_proprietary(b.inference_user_token_usage_proprietary, as_of)


def heavy_users(spark, root):
    return analyses.heavy_users(_proprietary(spark, root), run_as_of(spark))


def active_customer_usage(spark, root):
    b = _bronze(spark, root)
    return analyses.active_customer_usage(_proprietary(spark, root), b.customer_details,
                                          run_as_of(spark))


def positive_usage(spark, root):
    return analyses.positive_usage(_proprietary(spark, root))


# ---------------------------------------------------------------------------
# Quotas and capacity

def effective_rate_limits(spark, root):
    b, as_of = _ctx(spark, root)
    return analyses.effective_rate_limits(
        staged_requests(spark, root), b.quota_default_rate_limits,
        b.quota_customer_rate_limit_adjustments, as_of)


def _minutes_and_limits(spark, root) -> tuple[DataFrame, DataFrame]:
    """Requests per account route and minute, counted once, and the limits of
    their routes."""
    b, as_of = _ctx(spark, root)
    minutes = materialize(analyses.route_minutes(staged_requests(spark, root)))
    return minutes, analyses.effective_rate_limits(
        minutes, b.quota_default_rate_limits, b.quota_customer_rate_limit_adjustments, as_of)


def quota_headroom(spark, root):
    return analyses.quota_headroom(*_minutes_and_limits(spark, root))


def customer_health_monthly(spark, root):
    """Revenue, usage, errors and use of rate limits per account and month."""
    monthly = revenue_marts.customer_revenue_monthly(revenue_fact(spark, root))
    return reports.customer_health_monthly(monthly, *_minutes_and_limits(spark, root))


def quota_request_backlog(spark, root):
    return analyses.quota_request_backlog(stg_quota_customer_rate_limit_requests(spark, root))


def capacity_utilisation_daily(spark, root):
    return analyses.capacity_utilisation_daily(stg_model_utilization(spark, root))


def accelerator_fleet_daily(spark, root):
    return analyses.accelerator_fleet_daily(stg_accelerator_inventory(spark, root))


def active_model_regions(spark, root):
    b = _bronze(spark, root)
    return analyses.active_model_regions(
        staging.stg_config_model_region_availability(b.config_model_region_availability),
        b.region_mapping)


# ---------------------------------------------------------------------------
# Churn

def _churn_features(spark, root) -> DataFrame:
    b, as_of = _ctx(spark, root)
    monthly = revenue_marts.customer_revenue_monthly_v1(revenue_fact(spark, root))
    # Rate limit change requests stand in for support tickets: both are
    # account-raised requests, and no ticket table is kept.
    return churn.churn_features(b.customer_details, staged_requests(spark, root), monthly,
                                b.quota_customer_rate_limit_requests, as_of)


def churn_scores(spark, root):
    features = materialize(_churn_features(spark, root))
    return conform(churn.churn_scores(features, run_dir(spark, "churn_model")),
                   churn.CHURN_SCORES)


def risk_tiers(spark, root):
    return churn.risk_tiers(churn_scores(spark, root))


# ---------------------------------------------------------------------------
# Quality

def staged_tables(spark, root, allocation: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every staged table by model name."""
    b, as_of = _ctx(spark, root)
    return staging.stage_all(b, as_of, allocation)


def source_freshness(spark, root):
    b, as_of = _ctx(spark, root)
    return quality.source_freshness(
        {name: b.table(name) for name in quality.FRESHNESS_LIMITS}, as_of)


def quarantine_rejected_requests(spark, root):
    """Rejected raw request rows, stored in a quarantine table."""
    b, as_of = _ctx(spark, root)
    rejected = quality.quarantine_rejected_requests({
        "proprietary": b.inference_user_token_usage_proprietary,
        "open_source": b.inference_user_token_usage_open_source}, as_of)
    return _stored(spark, rejected, "quarantine_rejected_requests")


def duplicate_request_ids(spark, root):
    b = _bronze(spark, root)
    return quality.duplicate_request_ids({
        "proprietary": b.inference_user_token_usage_proprietary,
        "open_source": b.inference_user_token_usage_open_source})


def repeated_revenue_grain(spark, root):
    return quality.repeated_revenue_grain(_bronze(spark, root).revenue_account_daily)


def accepted_values_violations(spark, root):
    return checks.accepted_values_violations(staged_tables(spark, root))


def blank_name_violations(spark, root):
    return quality.blank_name_violations(stg_customer_details(spark, root))


def negative_revenue_months(spark, root):
    return quality.negative_revenue_months(
        revenue_marts.customer_revenue_monthly(revenue_fact(spark, root)))


def nonpositive_revenue_rows(spark, root):
    return quality.nonpositive_revenue_rows(model_revenue_fact(spark, root))


def table_row_counts(spark, root):
    b = _bronze(spark, root)
    names = ["region_mapping", "config_model_dimensions", "config_model_region_availability",
             "quota_default_rate_limits", *GROWING_TABLES]
    return analyses.table_row_counts({n: b.table(n) for n in names})


def distinct_model_variants(spark, root):
    return analyses.distinct_values(_bronze(spark, root).config_model_dimensions,
                                    "model_variant")


def run_checks(spark, root):
    """The declared suite over the raw tables, the staged tables, both facts
    and the checked marts: one row per test with its failures and status."""
    b = _bronze(spark, root)
    tables = {name: b.table(name) for name in checks.NOT_NULL if name in BRONZE_DDL}
    tables.update(staged_tables(spark, root, b.table("resource_model_instance_allocation")))
    # Both facts feed several checked tables; compute each once.
    fact = materialize(revenue_fact(spark, root))
    minutes = materialize(minute_fact(spark, root))
    tables.update({
        "revenue_daily_fact": fact,
        "token_usage_minute_fact": minutes,
        "customer_revenue_monthly": revenue_marts.customer_revenue_monthly(fact),
        "token_usage_customer_weekly": usage_marts.token_usage_customer_weekly(minutes),
        "token_usage_customer_monthly": usage_marts.token_usage_customer_monthly(minutes),
        "token_usage_model_weekly": usage_marts.token_usage_model_weekly(minutes),
        "token_usage_model_monthly": usage_marts.token_usage_model_monthly(minutes),
    })
    return checks.declared_suite(tables)


def store_test_failures(spark, root):
    """Failing rows of the audited tests, stored per test; returns one row
    per stored test with its failing-row count."""
    monthly = materialize(revenue_marts.customer_revenue_monthly(revenue_fact(spark, root)))
    audited = checks.audited_failures(monthly, stg_customer_details(spark, root))
    written = quality.store_failures(audited, run_dir(spark, "test_failures"))
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("failing_rows"))
             .select(F.lit(name).alias("test_name"), F.lit(path).alias("stored_at"),
                     "failing_rows") for name, path in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_build(spark, root, out_dir: str):
    """The scheduled daily job, stopped by stale sources; returns the built
    tables with their row counts. A later run refreshes the tables in ``out_dir``."""
    return pipeline.daily_build(spark, root, out_dir, run_as_of(spark), stop_on_stale=True)
