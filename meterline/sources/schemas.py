"""Declared schemas of the raw (bronze) tables and the region seed.

Schemas are fixed: every scan passes one of these to the reader, so a file
that drifts from the declaration fails instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

BRONZE_DDL: dict[str, str] = {
    "region_mapping": (
        "source_region string, airport_code string, territory string, "
        "govcloud boolean, description string"),
    "config_model_dimensions": (
        "model_variant string, publisher_name string, model_display_name string, "
        "model_resource_name string, model_family string, model_version string, "
        "model_task string, inference_scope string, is_open_source boolean, "
        "replicas int, max_concurrency int, ideal_concurrency int, max_rps int, "
        "accelerator_type string, accelerators_per_replica int, memory_gb int, "
        "endpoint string, tokens_per_second int, avg_tokens_per_request int, "
        "avg_latency_seconds decimal(8,3), snapshot_date date, source_file string, "
        "loaded_at timestamp_ntz"),
    "config_model_region_availability": (
        "model_variant string, source_region string, deployed_at timestamp_ntz, "
        "is_active boolean, snapshot_date date, source_file string, "
        "loaded_at timestamp_ntz"),
    "quota_default_rate_limits": (
        "model_variant string, inference_scope string, source_region string, "
        "requests_per_minute bigint, tokens_per_minute bigint, tokens_per_day bigint, "
        "snapshot_date date, source_file string, loaded_at timestamp_ntz"),
    "customer_details": (
        "account_id string, company_id string, company_name string, "
        "account_name string, account_size string, segment string, vertical string, "
        "account_owner string, account_email string, city string, country string, "
        "is_active boolean, cs_score int, is_fraud boolean, "
        "date_created timestamp_ntz, date_updated timestamp_ntz, data_source string, "
        "loaded_at timestamp_ntz"),
    "inference_user_token_usage_proprietary": (
        "request_id string, account_id string, api_name string, model_variant string, "
        "input_token bigint, output_token bigint, cache_read_token bigint, "
        "cache_write_token bigint, source_region string, inference_region string, "
        "inference_scope string, traffic_type string, latency_ms int, "
        "error_code string, event_timestamp timestamp_ntz, "
        "local_timestamp timestamp_ntz, loaded_at timestamp_ntz"),
    "revenue_account_daily": (
        "account_id string, product_sku string, model_variant string, "
        "inference_scope string, region string, "
        "gross_rev_input_tokens decimal(18,4), gross_rev_output_tokens decimal(18,4), "
        "gross_rev_cache_read_tokens decimal(18,4), "
        "gross_rev_cache_write_tokens decimal(18,4), savings_plan decimal(18,4), "
        "discount_amount decimal(18,4), currency_code string, billing_type string, "
        "revenue_date date, snapshot_date date, source_file string, "
        "loaded_at timestamp_ntz"),
    "resource_accelerator_inventory": (
        "odcr string, instance_type string, platform string, region string, "
        "total_instance int, idle_instance int, warmpool_instance int, "
        "used_instance int, service_account_id string, consumer_account_id string, "
        "consumer_account_name string, event_timestamp timestamp_ntz, "
        "loaded_at timestamp_ntz"),
    "resource_model_utilization": (
        "pod_id string, pod_name string, instance_id string, instance_role string, "
        "model_variant string, pod_max_concurrency int, actual_concurrency int, "
        "util_ratio decimal(5,4), region string, status string, "
        "event_timestamp timestamp_ntz, loaded_at timestamp_ntz"),
    "resource_model_instance_allocation": (
        "model_variant string, region string, instance_type string, "
        "used_instances int, warmpool_instances int, event_timestamp timestamp_ntz, "
        "loaded_at timestamp_ntz"),
    "quota_customer_rate_limit_adjustments": (
        "account_id string, model_variant string, inference_scope string, "
        "source_region string, requests_per_minute bigint, tokens_per_minute bigint, "
        "tokens_per_day bigint, adjustment_reason string, ticket_link string, "
        "approved_by string, effective_date date, expiry_date date, "
        "snapshot_date date, source_file string, loaded_at timestamp_ntz"),
    "quota_customer_rate_limit_requests": (
        "account_id string, limit_type string, inference_scope string, "
        "model_variant string, source_region string, requests_per_minute bigint, "
        "tokens_per_minute bigint, tokens_per_day bigint, status string, "
        "created_by string, create_datetime timestamp_ntz, last_updated timestamp_ntz, "
        "source_file string, loaded_at timestamp_ntz"),
}
# Both request logs share one schema.
BRONZE_DDL["inference_user_token_usage_open_source"] = (
    BRONZE_DDL["inference_user_token_usage_proprietary"])

# Raw tables holding at most a few thousand rows whatever the business size
# (configuration snapshots and lookups).
FIXED_TABLES = (
    "region_mapping",
    "config_model_dimensions",
    "config_model_region_availability",
    "quota_default_rate_limits",
)

# Raw tables that grow with the business.
GROWING_TABLES = (
    "customer_details",
    "inference_user_token_usage_proprietary",
    "inference_user_token_usage_open_source",
    "revenue_account_daily",
    "resource_accelerator_inventory",
    "resource_model_utilization",
    "quota_customer_rate_limit_adjustments",
    "quota_customer_rate_limit_requests",
)


def bronze_schema(name: str) -> StructType:
    """The declared StructType of one raw table."""
    return StructType.fromDDL(BRONZE_DDL[name])
