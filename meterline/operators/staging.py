"""Staging: one cleaning transform per raw table.

Each function takes the raw DataFrame (and the run time ``as_of`` where rows
are filtered or aged) and returns the cleaned, renamed relation. They are
pure projections and filters, so they fuse into the scan's code-generated
stage, and the retention cut is a literal comparison Parquet can push down.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.exprs import (
    age_hours, as_datetime, band, blank_to_default, component_total, conform,
    round_ratio, status_flags, truncate_ts, ts_lit, date_lit,
)

RETENTION_DAYS = 999

STG_CUSTOMER_DETAILS = (
    "account_id string, company_id string, company_name string, account_name string, "
    "account_size string, segment string, vertical string, account_owner string, "
    "email string, city string, country string, is_active boolean, cs_score int, "
    "is_fraud boolean, date_created timestamp_ntz, date_updated timestamp_ntz, "
    "data_source string, loaded_at timestamp_ntz")

STG_CONFIG_MODEL_DIMENSIONS = (
    "model_variant string, model_publisher string, model_display_name string, "
    "model_resource_name string, model_family string, model_version string, "
    "model_task string, inference_scope string, is_open_source boolean, "
    "model_replica_count int, model_max_concurrency int, model_ideal_concurrency int, "
    "model_max_requests_per_second int, model_accelerator_type string, "
    "model_accelerators_per_replica int, model_memory_gb_per_replica int, "
    "model_endpoint_url string, model_tokens_per_second int, "
    "model_avg_tokens_per_request int, model_avg_latency_seconds decimal(8,3), "
    "snapshot_date date, source_file string, loaded_at timestamp_ntz")

STG_CONFIG_MODEL_REGION_AVAILABILITY = (
    "model_variant string, source_region string, is_region_active boolean, "
    "region_deployed_at timestamp_ntz, snapshot_date date, source_file string, "
    "loaded_at timestamp_ntz")

STG_TOKEN_USAGE = (
    "request_id string, account_id string, api_endpoint string, model_type string, "
    "model_variant string, input_tokens bigint, output_tokens bigint, "
    "cache_read_tokens bigint, cache_write_tokens bigint, total_tokens bigint, "
    "source_region string, inference_region string, inference_scope string, "
    "traffic_type string, latency_ms int, error_code string, is_error boolean, "
    "event_timestamp timestamp_ntz, local_timestamp timestamp_ntz, "
    "minute_timestamp timestamp_ntz, hour_timestamp timestamp_ntz, event_date date, "
    "loaded_at timestamp_ntz")

STG_REVENUE_ACCOUNT_DAILY = (
    "account_id string, product_sku string, model_variant string, "
    "inference_scope string, source_region string, "
    "gross_rev_input_tokens decimal(18,4), gross_rev_output_tokens decimal(18,4), "
    "gross_rev_cache_read_tokens decimal(18,4), gross_rev_cache_write_tokens decimal(18,4), "
    "total_gross_revenue decimal(20,4), savings_plan_amount decimal(18,4), "
    "discount_amount decimal(18,4), currency_code string, billing_type string, "
    "revenue_date date, snapshot_date date, source_file string, loaded_at timestamp_ntz")

STG_ACCELERATOR_INVENTORY = (
    "capacity_reservation_id string, accelerator_instance_type string, "
    "cloud_platform string, accelerator_region string, total_instances int, "
    "idle_instances int, warmpool_instances int, used_instances int, "
    "allocated_instances int, unaccounted_instances int, used_pct decimal(28,2), "
    "allocated_pct decimal(28,2), service_account_id string, consumer_account_id string, "
    "consumer_account_name string, event_timestamp timestamp_ntz, "
    "event_date timestamp_ntz, loaded_at timestamp_ntz")

STG_MODEL_INSTANCE_ALLOCATION = (
    "model_variant string, region string, accelerator_instance_type string, "
    "used_instances int, warmpool_instances int, total_allocated_instances int, "
    "used_pct decimal(28,2), event_timestamp timestamp_ntz, event_date timestamp_ntz, "
    "loaded_at timestamp_ntz")

STG_MODEL_UTILIZATION = (
    "pod_id string, pod_name string, instance_id string, pod_instance_role string, "
    "model_variant string, pod_max_concurrency int, actual_concurrency int, "
    "utilisation_ratio decimal(5,4), utilisation_pct decimal(28,2), "
    "utilisation_band string, region string, pod_status string, "
    "event_timestamp timestamp_ntz, event_date timestamp_ntz, loaded_at timestamp_ntz")

STG_QUOTA_DEFAULT_RATE_LIMITS = (
    "model_variant string, inference_scope string, source_region string, "
    "default_rpm bigint, default_tpm bigint, default_tpd bigint, "
    "avg_tokens_per_request_limit decimal(28,0), tpd_to_tpm_ratio decimal(28,4), "
    "snapshot_date date, source_file string, loaded_at timestamp_ntz")

STG_QUOTA_ADJUSTMENTS = (
    "account_id string, model_variant string, inference_scope string, "
    "source_region string, adjusted_rpm bigint, adjusted_tpm bigint, "
    "adjusted_tpd bigint, adjustment_reason string, ticket_link string, "
    "approved_by string, adjustment_effective_date date, adjustment_expiry_date date, "
    "is_adjustment_active boolean, snapshot_date date, source_file string, "
    "loaded_at timestamp_ntz")

STG_QUOTA_REQUESTS = (
    "account_id string, request_limit_type string, inference_scope string, "
    "model_variant string, source_region string, requested_rpm bigint, "
    "requested_tpm bigint, requested_tpd bigint, request_status string, "
    "request_created_by string, request_created_at timestamp_ntz, "
    "request_last_updated_at timestamp_ntz, is_pending boolean, is_approved boolean, "
    "is_rejected boolean, is_cancelled boolean, request_age interval day to second, "
    "request_age_hours double, loaded_at timestamp_ntz, source_file string")

# Columns a request must carry to be staged (raw names).
REQUIRED_REQUEST_COLUMNS = (
    "request_id", "account_id", "model_variant", "input_token", "output_token",
    "source_region", "inference_region", "event_timestamp", "loaded_at",
)

REQUEST_STATUSES = ("pending", "approved", "rejected", "cancelled")

# Utilisation bands: first ratio threshold reached, else low.
UTILISATION_BANDS = ((Decimal("0.90"), "critical"), (Decimal("0.75"), "high"),
                     (Decimal("0.50"), "medium"))


def retention_cutoff(as_of: dt.datetime | dt.date | str,
                     days: int = RETENTION_DAYS) -> dt.datetime:
    """The earliest time kept: ``as_of`` minus ``days`` days."""
    return as_datetime(as_of) - dt.timedelta(days=days)


def retention_filter(df: DataFrame, col: str, as_of, days: int = RETENTION_DAYS,
                     as_date: bool = False) -> DataFrame:
    """Keep rows with ``col >= as_of - days``; no upper bound."""
    cutoff = retention_cutoff(as_of, days)
    bound = date_lit(cutoff) if as_date else ts_lit(cutoff)
    return df.where(F.col(col) >= bound)


def stg_customer_details(src: DataFrame) -> DataFrame:
    return conform(
        src.withColumns({
            "account_size": blank_to_default("account_size"),
            "segment": blank_to_default("segment"),
            "vertical": blank_to_default("vertical"),
        }).withColumnRenamed("account_email", "email"),
        STG_CUSTOMER_DETAILS)


def stg_config_model_dimensions(src: DataFrame) -> DataFrame:
    return conform(src.withColumnsRenamed({
        "publisher_name": "model_publisher",
        "replicas": "model_replica_count",
        "max_concurrency": "model_max_concurrency",
        "ideal_concurrency": "model_ideal_concurrency",
        "max_rps": "model_max_requests_per_second",
        "accelerator_type": "model_accelerator_type",
        "accelerators_per_replica": "model_accelerators_per_replica",
        "memory_gb": "model_memory_gb_per_replica",
        "endpoint": "model_endpoint_url",
        "tokens_per_second": "model_tokens_per_second",
        "avg_tokens_per_request": "model_avg_tokens_per_request",
        "avg_latency_seconds": "model_avg_latency_seconds",
    }), STG_CONFIG_MODEL_DIMENSIONS)


def stg_config_model_region_availability(src: DataFrame) -> DataFrame:
    return conform(src.withColumnsRenamed({
        "is_active": "is_region_active", "deployed_at": "region_deployed_at"}),
        STG_CONFIG_MODEL_REGION_AVAILABILITY)


def stg_token_usage(src: DataFrame, as_of, model_type: str | Column) -> DataFrame:
    """Clean one request log; ``model_type`` labels which log it is (a text,
    or a column when one stream carries both logs)."""
    kept = retention_filter(src, "event_timestamp", as_of).dropna(
        how="any", subset=list(REQUIRED_REQUEST_COLUMNS))
    cache_read = F.coalesce(F.col("cache_read_token"), F.lit(0))
    cache_write = F.coalesce(F.col("cache_write_token"), F.lit(0))
    return conform(kept.select(
        "request_id", "account_id",
        F.col("api_name").alias("api_endpoint"),
        (F.lit(model_type) if isinstance(model_type, str) else model_type).alias("model_type"),
        "model_variant",
        F.col("input_token").alias("input_tokens"),
        F.col("output_token").alias("output_tokens"),
        cache_read.alias("cache_read_tokens"),
        cache_write.alias("cache_write_tokens"),
        (F.col("input_token") + F.col("output_token") + cache_read + cache_write)
        .alias("total_tokens"),
        "source_region", "inference_region", "inference_scope", "traffic_type",
        "latency_ms", "error_code",
        F.col("error_code").isNotNull().alias("is_error"),
        "event_timestamp", "local_timestamp",
        truncate_ts("event_timestamp", "minute").alias("minute_timestamp"),
        truncate_ts("event_timestamp", "hour").alias("hour_timestamp"),
        F.to_date("event_timestamp").alias("event_date"),
        "loaded_at",
    ), STG_TOKEN_USAGE)


def stg_token_usage_open_source(src: DataFrame, as_of) -> DataFrame:
    return stg_token_usage(src, as_of, "open_source")


def stg_token_usage_proprietary(src: DataFrame, as_of) -> DataFrame:
    return stg_token_usage(src, as_of, "proprietary")


def stg_revenue_account_daily(src: DataFrame, as_of) -> DataFrame:
    kept = retention_filter(src, "revenue_date", as_of, as_date=True)
    return conform(kept.withColumns({
        "source_region": F.col("region"),
        "total_gross_revenue": component_total([
            "gross_rev_input_tokens", "gross_rev_output_tokens",
            "gross_rev_cache_read_tokens", "gross_rev_cache_write_tokens"]),
        "savings_plan_amount": F.col("savings_plan"),
    }), STG_REVENUE_ACCOUNT_DAILY)


def stg_accelerator_inventory(src: DataFrame, as_of) -> DataFrame:
    kept = retention_filter(src, "event_timestamp", as_of)
    total, idle = F.col("total_instance"), F.col("idle_instance")
    warm, used = F.col("warmpool_instance"), F.col("used_instance")
    allocated = warm + used
    return conform(kept.select(
        F.col("odcr").alias("capacity_reservation_id"),
        F.col("instance_type").alias("accelerator_instance_type"),
        F.col("platform").alias("cloud_platform"),
        F.col("region").alias("accelerator_region"),
        total.alias("total_instances"), idle.alias("idle_instances"),
        warm.alias("warmpool_instances"), used.alias("used_instances"),
        allocated.alias("allocated_instances"),
        (total - idle - warm - used).alias("unaccounted_instances"),
        round_ratio(used, total, 2, factor=100).alias("used_pct"),
        round_ratio(allocated, total, 2, factor=100).alias("allocated_pct"),
        "service_account_id", "consumer_account_id", "consumer_account_name",
        "event_timestamp",
        truncate_ts("event_timestamp", "day").alias("event_date"),
        "loaded_at",
    ), STG_ACCELERATOR_INVENTORY)


def stg_model_instance_allocation(src: DataFrame, as_of) -> DataFrame:
    kept = retention_filter(src, "event_timestamp", as_of)
    allocated = F.col("used_instances") + F.col("warmpool_instances")
    return conform(kept.select(
        "model_variant", "region",
        F.col("instance_type").alias("accelerator_instance_type"),
        "used_instances", "warmpool_instances",
        allocated.alias("total_allocated_instances"),
        round_ratio(F.col("used_instances"), allocated, 2, factor=100).alias("used_pct"),
        "event_timestamp",
        truncate_ts("event_timestamp", "day").alias("event_date"),
        "loaded_at",
    ), STG_MODEL_INSTANCE_ALLOCATION)


def stg_model_utilization(src: DataFrame, as_of) -> DataFrame:
    kept = retention_filter(src, "event_timestamp", as_of)
    ratio = F.col("util_ratio")
    return conform(kept.select(
        "pod_id", "pod_name", "instance_id",
        F.col("instance_role").alias("pod_instance_role"),
        "model_variant", "pod_max_concurrency", "actual_concurrency",
        ratio.alias("utilisation_ratio"),
        F.round(ratio * F.lit(100), 2).alias("utilisation_pct"),
        band(ratio, UTILISATION_BANDS, "low").alias("utilisation_band"),
        "region",
        F.col("status").alias("pod_status"),
        "event_timestamp",
        truncate_ts("event_timestamp", "day").alias("event_date"),
        "loaded_at",
    ), STG_MODEL_UTILIZATION)


def stg_quota_default_rate_limits(src: DataFrame) -> DataFrame:
    rpm, tpm, tpd = (F.col("requests_per_minute"), F.col("tokens_per_minute"),
                     F.col("tokens_per_day"))
    # TPM x 1440 is formed as an exact decimal, so 4,000,000 TPM cannot overflow.
    return conform(src.select(
        "model_variant", "inference_scope", "source_region",
        rpm.alias("default_rpm"), tpm.alias("default_tpm"), tpd.alias("default_tpd"),
        round_ratio(tpm, rpm, 0).alias("avg_tokens_per_request_limit"),
        round_ratio(tpd, tpm.cast("decimal(38,0)") * F.lit(1440), 4)
        .alias("tpd_to_tpm_ratio"),
        "snapshot_date", "source_file", "loaded_at",
    ), STG_QUOTA_DEFAULT_RATE_LIMITS)


def stg_quota_customer_rate_limit_adjustments(src: DataFrame, as_of) -> DataFrame:
    run_date = date_lit(as_datetime(as_of))
    expiry = F.col("expiry_date")
    return conform(src.select(
        "account_id", "model_variant", "inference_scope", "source_region",
        F.col("requests_per_minute").alias("adjusted_rpm"),
        F.col("tokens_per_minute").alias("adjusted_tpm"),
        F.col("tokens_per_day").alias("adjusted_tpd"),
        "adjustment_reason", "ticket_link", "approved_by",
        F.col("effective_date").alias("adjustment_effective_date"),
        expiry.alias("adjustment_expiry_date"),
        (expiry.isNull() | F.coalesce(expiry >= run_date, F.lit(False)))
        .alias("is_adjustment_active"),
        "snapshot_date", "source_file", "loaded_at",
    ), STG_QUOTA_ADJUSTMENTS)


def stg_quota_customer_rate_limit_requests(src: DataFrame, as_of) -> DataFrame:
    run_time = ts_lit(as_datetime(as_of))
    created = F.col("create_datetime")
    return conform(src.select(
        "account_id",
        F.col("limit_type").alias("request_limit_type"),
        "inference_scope", "model_variant", "source_region",
        F.col("requests_per_minute").alias("requested_rpm"),
        F.col("tokens_per_minute").alias("requested_tpm"),
        F.col("tokens_per_day").alias("requested_tpd"),
        F.col("status").alias("request_status"),
        F.col("created_by").alias("request_created_by"),
        created.alias("request_created_at"),
        F.col("last_updated").alias("request_last_updated_at"),
        *status_flags("status", REQUEST_STATUSES),
        (run_time - created).alias("request_age"),
        age_hours(created, run_time).alias("request_age_hours"),
        "loaded_at", "source_file",
    ), STG_QUOTA_REQUESTS)


def stage_all(bronze, as_of, allocation: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every staged table by model name, from a :class:`Bronze` folder.
    Allocation readings are staged when passed in."""
    b = bronze
    out = {
        "stg_customer_details": stg_customer_details(b.customer_details),
        "stg_config_model_dimensions": stg_config_model_dimensions(b.config_model_dimensions),
        "stg_config_model_region_availability": stg_config_model_region_availability(
            b.config_model_region_availability),
        "stg_token_usage_proprietary": stg_token_usage_proprietary(
            b.inference_user_token_usage_proprietary, as_of),
        "stg_token_usage_open_source": stg_token_usage_open_source(
            b.inference_user_token_usage_open_source, as_of),
        "stg_revenue_account_daily": stg_revenue_account_daily(b.revenue_account_daily, as_of),
        "stg_accelerator_inventory": stg_accelerator_inventory(
            b.resource_accelerator_inventory, as_of),
        "stg_model_utilization": stg_model_utilization(b.resource_model_utilization, as_of),
        "stg_quota_default_rate_limits": stg_quota_default_rate_limits(
            b.quota_default_rate_limits),
        "stg_quota_customer_rate_limit_adjustments": stg_quota_customer_rate_limit_adjustments(
            b.quota_customer_rate_limit_adjustments, as_of),
        "stg_quota_customer_rate_limit_requests": stg_quota_customer_rate_limit_requests(
            b.quota_customer_rate_limit_requests, as_of),
    }
    if allocation is not None:
        out["stg_model_instance_allocation"] = stg_model_instance_allocation(allocation, as_of)
    return out
