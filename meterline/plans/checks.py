"""The declared test suite over sources, staging, facts and marts.

Accepted-value lists, parent/child relationships, ranges and row
expressions are declared here once; the contracted reports and the whole
suite (``declared_suite``) are built from these declarations.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.exprs import conform
from meterline.operators import quality as q


@dataclass(frozen=True)
class AcceptedValues:
    model: str
    column: str
    values: tuple[str, ...]
    where: str | None = None  # SQL predicate selecting the rows checked


# Declared accepted-value lists of the staged tables.
ACCEPTED_VALUES = (
    AcceptedValues("stg_customer_details", "segment",
                   ("Strategic", "Commercial", "Unknown"), "is_active = true"),
    AcceptedValues("stg_customer_details", "account_size",
                   ("Enterprise", "Mid-Market", "SMB", "Unknown")),
    AcceptedValues("stg_config_model_dimensions", "inference_scope",
                   ("global", "regional", "multi-region")),
    AcceptedValues("stg_revenue_account_daily", "billing_type",
                   ("pay-as-you-go", "savings-plan", "committed-use")),
    AcceptedValues("stg_quota_customer_rate_limit_requests", "request_status",
                   ("pending", "approved", "rejected", "cancelled")),
    AcceptedValues("stg_model_utilization", "utilisation_band",
                   ("low", "medium", "high", "critical"), "utilisation_ratio is not null"),
)

MODEL_TYPES = ("proprietary", "open_source")
# Accepted values that only the whole suite checks.
SUITE_ACCEPTED_VALUES = (
    AcceptedValues("region_mapping", "territory", (
        "US", "North America", "Europe", "Asia Pacific", "Middle East", "Africa",
        "South America", "China", "US GovCloud")),
    AcceptedValues("stg_token_usage_proprietary", "model_type", ("proprietary",)),
    AcceptedValues("stg_token_usage_open_source", "model_type", ("open_source",)),
) + tuple(
    AcceptedValues(model, "model_type", MODEL_TYPES) for model in (
        "token_usage_minute_fact", "token_usage_customer_weekly", "token_usage_customer_monthly",
        "token_usage_model_weekly", "token_usage_model_monthly"))

# Declared child -> parent references: (child model, column, parent model).
# Missing parents warn.
RELATIONSHIPS = (
    ("stg_token_usage_proprietary", "account_id", "stg_customer_details"),
    ("stg_token_usage_proprietary", "model_variant", "stg_config_model_dimensions"),
    ("stg_token_usage_open_source", "account_id", "stg_customer_details"),
    ("stg_token_usage_open_source", "model_variant", "stg_config_model_dimensions"),
    ("stg_revenue_account_daily", "account_id", "stg_customer_details"),
    ("stg_revenue_account_daily", "model_variant", "stg_config_model_dimensions"),
    ("stg_quota_customer_rate_limit_adjustments", "account_id", "stg_customer_details"),
    ("stg_quota_customer_rate_limit_adjustments", "model_variant", "stg_config_model_dimensions"),
    ("stg_quota_customer_rate_limit_requests", "account_id", "stg_customer_details"),
    ("stg_model_instance_allocation", "model_variant", "stg_config_model_dimensions"),
    ("stg_config_model_region_availability", "model_variant", "stg_config_model_dimensions"),
    ("stg_quota_default_rate_limits", "model_variant", "stg_config_model_dimensions"),
)

# References checked by the whole suite only.
MART_RELATIONSHIPS = (
    ("customer_revenue_monthly", "account_id", "stg_customer_details"),
)


@dataclass(frozen=True)
class RangeCheck:
    model: str
    column: str
    min_value: object = None
    max_value: object = None
    severity: str = "error"


# Declared inclusive ranges.
RANGES = (
    RangeCheck("stg_token_usage_proprietary", "total_tokens", 1, severity="warn"),
    RangeCheck("stg_token_usage_open_source", "total_tokens", 1, severity="warn"),
    RangeCheck("stg_model_utilization", "utilisation_ratio", 0, 1),
    RangeCheck("stg_accelerator_inventory", "used_pct", 0, 100),
    RangeCheck("stg_model_instance_allocation", "used_pct", 0, 100),
    RangeCheck("stg_quota_default_rate_limits", "default_rpm", 1),
    RangeCheck("stg_quota_default_rate_limits", "default_tpm", 1),
    RangeCheck("stg_quota_default_rate_limits", "default_tpd", 1),
    RangeCheck("stg_quota_customer_rate_limit_adjustments", "adjusted_rpm", 1),
    RangeCheck("stg_quota_customer_rate_limit_adjustments", "adjusted_tpm", 1),
    RangeCheck("stg_quota_customer_rate_limit_adjustments", "adjusted_tpd", 1),
    RangeCheck("stg_quota_customer_rate_limit_requests", "requested_rpm", 1),
    RangeCheck("stg_quota_customer_rate_limit_requests", "requested_tpm", 1),
    RangeCheck("stg_quota_customer_rate_limit_requests", "requested_tpd", 1),
    RangeCheck("stg_revenue_account_daily", "total_gross_revenue", 0, severity="warn"),
)

# Declared row expressions that should hold: (model, expression). Failures warn.
EXPRESSIONS = (
    ("stg_token_usage_proprietary", "total_tokens >= input_tokens + output_tokens"),
    ("stg_token_usage_open_source", "total_tokens >= input_tokens + output_tokens"),
    ("stg_quota_default_rate_limits", "default_tpd >= default_tpm"),
    ("stg_revenue_account_daily", "total_gross_revenue >= 0"),
)

# Row expressions of the contracted monthly mart. Failures are errors.
MART_EXPRESSIONS = (
    ("customer_revenue_monthly", "total_gross_revenue > 0"),
    ("customer_revenue_monthly", "total_net_revenue >= 0"),
    ("customer_revenue_monthly", "total_gross_revenue >= 0 and total_net_revenue >= 0"),
)

# Columns that must hold more than blanks; failures warn.
NOT_EMPTY = {"stg_customer_details": ("company_name", "account_name")}

# Columns that should not be NULL; failures warn.
NOT_NULL_WARN = {"stg_customer_details": ("company_name", "account_name", "email")}

_STAGED_REQUESTS = ("request_id", "account_id", "model_variant", "total_tokens", "is_error",
                    "event_date", "loaded_at")
_RAW_REQUESTS = ("request_id", "account_id", "model_variant", "source_region")
_CUSTOMER_USAGE = (
    "active_minutes", "total_possible_minutes", "active_minute_pct", "mean_rpm_active",
    "mean_rpm_all_minutes", "peak_rpm", "mean_tpm_active", "mean_tpm_all_minutes", "peak_tpm",
    "total_requests", "total_tokens")

# Columns that must not be NULL, per raw, staged, fact and mart table.
NOT_NULL = {
    "region_mapping": ("source_region", "airport_code", "territory", "govcloud", "description"),
    "config_model_dimensions": ("model_variant", "snapshot_date"),
    "config_model_region_availability": ("model_variant", "source_region", "is_active"),
    "customer_details": ("account_id", "loaded_at"),
    "inference_user_token_usage_proprietary": _RAW_REQUESTS,
    "inference_user_token_usage_open_source": _RAW_REQUESTS,
    "resource_accelerator_inventory": ("loaded_at",),
    "resource_model_utilization": ("model_variant", "loaded_at"),
    "resource_model_instance_allocation": ("model_variant", "loaded_at"),
    "revenue_account_daily": ("account_id", "model_variant", "loaded_at"),
    "quota_default_rate_limits": ("model_variant", "source_region"),
    "quota_customer_rate_limit_adjustments": ("account_id", "model_variant", "loaded_at"),
    "quota_customer_rate_limit_requests": ("account_id", "model_variant", "loaded_at"),
    "stg_customer_details": ("account_id", "company_id", "segment", "account_size", "vertical",
                             "is_active", "loaded_at"),
    "stg_token_usage_proprietary": _STAGED_REQUESTS,
    "stg_token_usage_open_source": _STAGED_REQUESTS,
    "stg_model_utilization": ("pod_id", "event_timestamp", "utilisation_ratio", "loaded_at"),
    "stg_accelerator_inventory": ("capacity_reservation_id", "event_timestamp", "used_pct",
                                  "loaded_at"),
    "stg_model_instance_allocation": ("model_variant", "region", "event_timestamp", "used_pct",
                                      "loaded_at"),
    "stg_config_model_dimensions": ("model_variant", "model_publisher", "inference_scope",
                                    "is_open_source", "snapshot_date", "loaded_at"),
    "stg_config_model_region_availability": ("model_variant", "source_region", "is_region_active",
                                             "snapshot_date", "loaded_at"),
    "stg_quota_default_rate_limits": ("model_variant", "inference_scope", "source_region",
                                      "default_rpm", "default_tpm", "default_tpd",
                                      "snapshot_date", "loaded_at"),
    "stg_quota_customer_rate_limit_adjustments": (
        "account_id", "model_variant", "inference_scope", "source_region", "adjusted_rpm",
        "adjusted_tpm", "adjusted_tpd", "is_adjustment_active", "snapshot_date", "loaded_at"),
    "stg_revenue_account_daily": ("account_id", "product_sku", "model_variant",
                                  "total_gross_revenue", "currency_code", "billing_type",
                                  "revenue_date", "loaded_at"),
    "stg_quota_customer_rate_limit_requests": (
        "account_id", "request_status", "requested_rpm", "requested_tpm", "requested_tpd",
        "request_created_at", "loaded_at"),
    "token_usage_minute_fact": (
        "account_id", "company_name", "segment", "vertical", "account_size", "model_variant",
        "model_type", "source_region", "inference_region", "inference_scope",
        "minute_timestamp", "event_date", "request_count", "input_tokens", "output_tokens",
        "cache_read_tokens", "cache_write_tokens", "total_tokens", "error_count", "loaded_at"),
    "revenue_daily_fact": (
        "account_id", "company_name", "segment", "vertical", "account_size", "model_variant",
        "product_sku", "inference_scope", "billing_type", "source_region",
        "gross_rev_input_tokens", "gross_rev_output_tokens", "gross_rev_cache_read_tokens",
        "gross_rev_cache_write_tokens", "total_gross_revenue", "net_revenue", "revenue_date",
        "currency_code", "loaded_at"),
    "customer_revenue_monthly": ("account_id", "total_gross_revenue", "total_net_revenue",
                                 "active_days"),
    "token_usage_model_weekly": (
        "model_variant", "model_type", "source_region", "week_start_date", "week_end_date",
        "mean_rpm", "peak_rpm", "peak_to_mean_rpm", "mean_tpm", "peak_tpm", "peak_to_mean_tpm",
        "total_tokens", "total_requests"),
    "token_usage_model_monthly": (
        "model_variant", "model_type", "source_region", "month_start_date", "month_end_date",
        "mean_rpm", "peak_rpm", "total_tokens", "total_requests"),
    "token_usage_customer_weekly": (
        "account_id", "model_variant", "model_type", "source_region", "week_start_date",
        "week_end_date", *_CUSTOMER_USAGE),
    "token_usage_customer_monthly": (
        "account_id", "model_variant", "model_type", "source_region", "month_start_date",
        "month_end_date", *_CUSTOMER_USAGE),
}

# Keys that must not repeat.
UNIQUE = (
    ("region_mapping", ("source_region",)),
    ("customer_details", ("account_id",)),
    ("inference_user_token_usage_proprietary", ("request_id",)),
    ("inference_user_token_usage_open_source", ("request_id",)),
    ("stg_customer_details", ("account_id",)),
    ("stg_token_usage_proprietary", ("request_id",)),
    ("stg_token_usage_open_source", ("request_id",)),
    ("customer_revenue_monthly", ("account_id", "month_start_date")),
)


def accepted_values_violations(staged: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for a in ACCEPTED_VALUES:
        if a.model not in staged:
            continue
        df = staged[a.model]
        if a.where:
            df = df.where(F.expr(a.where))
        parts.append(q.check_accepted_values(df, a.column, a.values)
                     .groupBy(F.col(a.column).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(a.model).alias("model_name"),
                             F.lit(a.column).alias("column_name"), "value", "rows"))
    return _union(parts)


def orphan_keys(staged: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for child, col, parent in RELATIONSHIPS:
        if child not in staged or parent not in staged:
            continue
        # Keys are counted first, so the join meets each key once, not each row.
        keys = staged[child].groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        orphans = q.check_relationships(keys, col, staged[parent], col)
        parts.append(orphans.select(F.lit(child).alias("child_model"), F.lit(col).alias("column_name"),
                                    F.col(col).alias("value"), "rows"))
    return _union(parts)


def range_and_expression_violations(staged: dict[str, DataFrame]) -> DataFrame:
    """Failures per declared range and expression check, zero included."""
    checks = [q.Check(r.model, r.column, q.range_predicate(r.column, r.min_value, r.max_value))
              for r in RANGES if r.model in staged]
    checks += [q.Check(m, e, ~F.expr(e)) for m, e in EXPRESSIONS if m in staged]
    summary = q.run_checks(staged, checks)
    return summary.select("model_name", "check_name", "failures")


def declared_suite(tables: dict[str, DataFrame], models: Collection[str] | None = None) -> DataFrame:
    """The declared tests of ``models`` (by default of every table that has
    any), one row per test with its failures and status.

    ``tables`` holds raw, staged, fact and mart tables by name. A tested table
    or a parent of one that is absent raises ``KeyError``: a test never passes
    because its table was left out.
    """
    def tested(model: str) -> bool:
        return models is None or model in models

    checks = [q.Check(m, f"not_null_{c}", F.col(c).isNull(), severity)
              for severity, declared in (("error", NOT_NULL), ("warn", NOT_NULL_WARN))
              for m, cols in declared.items() for c in cols]
    checks += [q.Check(m, f"not_empty_{c}", F.trim(F.col(c)) == "", "warn")
               for m, cols in NOT_EMPTY.items() for c in cols]
    for a in (*ACCEPTED_VALUES, *SUITE_ACCEPTED_VALUES):
        outside = q.accepted_predicate(a.column, a.values)
        checks.append(q.Check(a.model, f"accepted_values_{a.column}",
                              outside & F.expr(a.where) if a.where else outside))
    checks += [q.Check(r.model, f"between_{r.column}",
                       q.range_predicate(r.column, r.min_value, r.max_value), r.severity)
               for r in RANGES]
    checks += [q.Check(m, f"expression: {e}", ~F.expr(e), severity)
               for severity, declared in (("warn", EXPRESSIONS), ("error", MART_EXPRESSIONS))
               for m, e in declared]
    return q.run_checks(
        tables, [c for c in checks if tested(c.model)],
        [q.AntiJoinCheck(child, f"relationships_{col}_to_{parent}", col, tables[parent], col)
         for child, col, parent in (*RELATIONSHIPS, *MART_RELATIONSHIPS) if tested(child)],
        [q.UniqueCheck(m, cols) for m, cols in UNIQUE if tested(m)])


def audited_failures(monthly: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Failing rows of the tests whose failures are kept: the published
    monthly revenue mart's known accounts and the signs of its totals."""
    return {
        "relationships_account_id": q.check_relationships(monthly, "account_id", customers,
                                                          "account_id"),
        "positive_total_gross_revenue": q.check_expression(
            monthly, F.col("total_gross_revenue") > 0),
        "no_negative_total_net_revenue": q.check_expression(
            monthly, F.col("total_net_revenue") >= 0),
    }


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
