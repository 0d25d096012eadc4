"""Analyses built on the staged tables and the two facts: quotas and
headroom, capacity, reconciliation, tiers, pivots, alerts and reports.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.exprs import (
    as_datetime, band, conform, date_lit, month_start, round_ratio, surrogate_key,
    truncate_ts, ts_lit, usage_week_start,
)
from meterline.operators.joins import (
    active_adjustment_filter, current_customers, latest_per_key,
    segment_history_join,
)
from meterline.plans.usage_marts import CUSTOMER_KEY

RATE_ROUTE = ("account_id", "model_variant", "inference_scope", "source_region")

# ---------------------------------------------------------------------------
# Rate limits


EFFECTIVE_RATE_LIMITS = (
    "account_id string, model_variant string, inference_scope string, "
    "source_region string, rpm_limit bigint, tpm_limit bigint, tpd_limit bigint, "
    "limit_source string")


def effective_rate_limits(requests: DataFrame, defaults: DataFrame, adjustments: DataFrame,
                          as_of) -> DataFrame:
    """Limits in force per account route on ``as_of``.

    ``requests`` are staged requests or their :func:`route_minutes`;
    ``defaults`` and ``adjustments``
    are the raw quota tables. An adjustment of the route's latest adjustment
    snapshot that has started and not expired overrides the default of the
    model, scope and region's latest default snapshot.
    """
    routes = requests.select(*RATE_ROUTE).distinct()
    default_key = ["model_variant", "inference_scope", "source_region"]
    latest_default = latest_per_key(defaults, default_key, [
        F.col("snapshot_date").desc_nulls_last(), F.col("loaded_at").desc_nulls_last()])
    default_dim = (latest_default.select(
        *default_key,
        F.col("requests_per_minute").alias("_d_rpm"),
        F.col("tokens_per_minute").alias("_d_tpm"),
        F.col("tokens_per_day").alias("_d_tpd"),
        F.lit(True).alias("_has_default")))
    key_window = Window.partitionBy(*RATE_ROUTE)
    in_latest = (adjustments
                 .withColumn("_latest", F.max("snapshot_date").over(key_window))
                 .where(F.col("snapshot_date") == F.col("_latest"))
                 .where(active_adjustment_filter(as_of)))
    chosen = latest_per_key(in_latest, list(RATE_ROUTE), [
        F.col("effective_date").desc_nulls_last(),
        F.col("requests_per_minute").desc_nulls_last()])
    adj = chosen.select(
        *RATE_ROUTE,
        F.col("requests_per_minute").alias("_a_rpm"),
        F.col("tokens_per_minute").alias("_a_tpm"),
        F.col("tokens_per_day").alias("_a_tpd"),
        F.lit(True).alias("_has_adj"))
    joined = (routes.join(adj, on=list(RATE_ROUTE), how="left")
              .join(default_dim, on=default_key, how="left"))
    has_adj = F.col("_has_adj").isNotNull()
    has_def = F.col("_has_default").isNotNull()

    def pick(a: str, d: str):
        return F.when(has_adj, F.col(a)).when(has_def, F.col(d))

    return conform(joined.select(
        *RATE_ROUTE,
        pick("_a_rpm", "_d_rpm").alias("rpm_limit"),
        pick("_a_tpm", "_d_tpm").alias("tpm_limit"),
        pick("_a_tpd", "_d_tpd").alias("tpd_limit"),
        F.when(has_adj, F.lit("adjustment")).when(has_def, F.lit("default"))
        .alias("limit_source")), EFFECTIVE_RATE_LIMITS)


def route_minutes(requests: DataFrame) -> DataFrame:
    """Requests and tokens per account route and minute, across inference
    regions, traffic types and model types."""
    return requests.groupBy(*RATE_ROUTE, "minute_timestamp").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("total_tokens").alias("tokens"),
        F.count_if("is_error").alias("errors"))


QUOTA_HEADROOM = (
    "account_id string, model_variant string, inference_scope string, "
    "source_region string, peak_rpm bigint, peak_tpm bigint, rpm_limit bigint, "
    "tpm_limit bigint, rpm_peak_pct decimal(28,2), tpm_peak_pct decimal(28,2), "
    "rpm_breach_minutes bigint, tpm_breach_minutes bigint")


def quota_headroom(minutes: DataFrame, limits: DataFrame) -> DataFrame:
    """Peak per-minute load of each account route against its limits, from
    :func:`route_minutes`."""
    per_route = (minutes
                 .join(limits.select(*RATE_ROUTE, "rpm_limit", "tpm_limit"),
                       on=list(RATE_ROUTE), how="left")
                 .groupBy(*RATE_ROUTE).agg(
                     F.max("requests").alias("peak_rpm"),
                     F.max("tokens").alias("peak_tpm"),
                     F.first("rpm_limit", ignorenulls=True).alias("rpm_limit"),
                     F.first("tpm_limit", ignorenulls=True).alias("tpm_limit"),
                     F.count_if(F.col("requests") > F.col("rpm_limit")).alias("rpm_breach_minutes"),
                     F.count_if(F.col("tokens") > F.col("tpm_limit")).alias("tpm_breach_minutes")))
    return conform(per_route.withColumns({
        "rpm_peak_pct": round_ratio("peak_rpm", "rpm_limit", 2, factor=100),
        "tpm_peak_pct": round_ratio("peak_tpm", "tpm_limit", 2, factor=100),
    }), QUOTA_HEADROOM)


QUOTA_REQUEST_BACKLOG = (
    "model_variant string, requests bigint, pending bigint, approved bigint, "
    "rejected bigint, cancelled bigint, unrecognised bigint, oldest_pending_hours double")


def quota_request_backlog(staged_requests: DataFrame) -> DataFrame:
    flags = ["is_pending", "is_approved", "is_rejected", "is_cancelled"]
    none = ~(F.col(flags[0]) | F.col(flags[1]) | F.col(flags[2]) | F.col(flags[3]))
    return conform(staged_requests.groupBy("model_variant").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col(f)).alias(f[3:]) for f in flags],
        F.count_if(none).alias("unrecognised"),
        F.max(F.when(F.col("is_pending"), F.col("request_age_hours")))
        .alias("oldest_pending_hours")), QUOTA_REQUEST_BACKLOG)


# ---------------------------------------------------------------------------
# Capacity

CAPACITY_UTILISATION_DAILY = (
    "model_variant string, region string, day date, readings bigint, pods bigint, "
    "avg_utilisation_pct decimal(28,2), max_utilisation_ratio decimal(5,4), "
    "critical_readings bigint, low_readings bigint")


def capacity_utilisation_daily(utilisation: DataFrame) -> DataFrame:
    ratio = F.col("utilisation_ratio")
    return conform(
        utilisation.withColumn("day", F.to_date("event_timestamp"))
        .groupBy("model_variant", "region", "day").agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("pod_id").alias("pods"),
            round_ratio(F.sum(ratio), F.count(ratio), 2, factor=100, scale=4)
            .alias("avg_utilisation_pct"),
            F.max(ratio).alias("max_utilisation_ratio"),
            F.count_if(F.col("utilisation_band") == "critical").alias("critical_readings"),
            F.count_if(F.col("utilisation_band") == "low").alias("low_readings")),
        CAPACITY_UTILISATION_DAILY)


ACCELERATOR_FLEET_DAILY = (
    "accelerator_region string, accelerator_instance_type string, day date, "
    "reservations bigint, readings bigint, used_share_pct decimal(28,2), "
    "allocated_share_pct decimal(28,2), inconsistent_readings bigint, empty_readings bigint")


def accelerator_fleet_daily(inventory: DataFrame) -> DataFrame:
    return conform(
        inventory.withColumn("day", F.to_date("event_timestamp"))
        .groupBy("accelerator_region", "accelerator_instance_type", "day").agg(
            F.count_distinct("capacity_reservation_id").alias("reservations"),
            F.count(F.lit(1)).alias("readings"),
            round_ratio(F.sum("used_instances"), F.sum("total_instances"), 2, factor=100)
            .alias("used_share_pct"),
            round_ratio(F.sum("allocated_instances"), F.sum("total_instances"), 2, factor=100)
            .alias("allocated_share_pct"),
            F.count_if(F.col("unaccounted_instances") < 0).alias("inconsistent_readings"),
            F.count_if(F.col("total_instances") == 0).alias("empty_readings")),
        ACCELERATOR_FLEET_DAILY)


ACTIVE_MODEL_REGIONS = (
    "model_variant string, snapshot_date date, active_regions bigint, "
    "inactive_regions bigint, govcloud_active_regions bigint, unmapped_regions bigint")


def active_model_regions(availability: DataFrame, regions: DataFrame) -> DataFrame:
    """Per model, regions active at the model's latest availability snapshot."""
    latest = (availability
              .withColumn("_latest", F.max("snapshot_date").over(
                  Window.partitionBy("model_variant")))
              .where(F.col("snapshot_date") == F.col("_latest")))
    region_dim = regions.select("source_region", "govcloud", F.lit(True).alias("_mapped"))
    joined = latest.join(region_dim, on="source_region", how="left")
    active = F.col("is_region_active").eqNullSafe(True)
    region = F.col("source_region")
    return conform(joined.groupBy("model_variant", "snapshot_date").agg(
        F.count_distinct(F.when(active, region)).alias("active_regions"),
        F.count_distinct(F.when(~active, region)).alias("inactive_regions"),
        F.count_distinct(F.when(active & F.col("govcloud").eqNullSafe(True), region))
        .alias("govcloud_active_regions"),
        F.count_distinct(F.when(F.col("_mapped").isNull(), region)).alias("unmapped_regions")),
        ACTIVE_MODEL_REGIONS)


# ---------------------------------------------------------------------------
# Revenue analyses

REVENUE_USAGE_RECONCILIATION = (
    "account_id string, month_start_date date, total_net_revenue decimal(32,4), "
    "total_tokens bigint, total_requests bigint, net_revenue_per_million_tokens decimal(28,4)")


def revenue_usage_reconciliation(monthly: DataFrame, minutes: DataFrame) -> DataFrame:
    """Net revenue beside tokens per account and month (full outer join)."""
    rev = (monthly.where(F.col("account_id").isNotNull())
           .select("account_id", "month_start_date", "total_net_revenue"))
    use = (minutes.where(F.col("account_id").isNotNull())
           .withColumn("month_start_date", month_start(F.to_date("minute_timestamp")))
           .groupBy("account_id", "month_start_date").agg(
               F.sum("total_tokens").alias("total_tokens"),
               F.sum("request_count").alias("total_requests")))
    joined = rev.join(use, on=["account_id", "month_start_date"], how="full")
    return conform(joined.withColumn(
        "net_revenue_per_million_tokens",
        round_ratio("total_net_revenue", "total_tokens", 4, factor=1_000_000, scale=4)),
        REVENUE_USAGE_RECONCILIATION)


MONTHLY_REVENUE_GAP_FILLED = (
    "account_id string, month_start_date date, total_net_revenue decimal(32,4), "
    "prior_month_net_revenue decimal(32,4), mom_net_revenue_change decimal(33,4), "
    "is_filled boolean")


def monthly_revenue_gap_filled(monthly: DataFrame) -> DataFrame:
    """Monthly net revenue on a complete month spine per account, so the
    prior month is the calendar month before."""
    rows = (monthly.where(F.col("account_id").isNotNull())
            .select("account_id", "month_start_date", "total_net_revenue",
                    F.lit(True).alias("_present")))
    spine = (rows.groupBy("account_id").agg(
        F.min("month_start_date").alias("_first"), F.max("month_start_date").alias("_last"))
        .select("account_id", F.explode(F.sequence(
            "_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month_start_date")))
    filled = spine.join(rows, on=["account_id", "month_start_date"], how="left")
    is_filled = F.col("_present").isNull()
    filled = filled.withColumns({
        "total_net_revenue": F.when(is_filled, F.lit(Decimal(0)))
        .otherwise(F.col("total_net_revenue")).cast("decimal(32,4)"),
        "is_filled": is_filled,
    })
    w = Window.partitionBy("account_id").orderBy("month_start_date")
    filled = filled.withColumn("prior_month_net_revenue", F.lag("total_net_revenue").over(w))
    return conform(filled.withColumn(
        "mom_net_revenue_change", F.col("total_net_revenue") - F.col("prior_month_net_revenue")),
        MONTHLY_REVENUE_GAP_FILLED)


# Monthly net revenue tiers, in the row's own currency: first threshold
# reached, else Bronze.
REVENUE_TIERS = ((Decimal("10000"), "Platinum"), (Decimal("5000"), "Gold"),
                 (Decimal("1000"), "Silver"))


def revenue_tiers(monthly: DataFrame) -> DataFrame:
    return conform(monthly.withColumn(
        "revenue_tier", band("total_net_revenue", REVENUE_TIERS, "Bronze")),
        "account_id string, month_start_date date, total_net_revenue decimal(32,4), "
        "revenue_tier string")


def pivot_column_name(variant: str) -> str:
    """``revenue_<variant>`` with '-' and '.' replaced by '_'."""
    return "revenue_" + re.sub(r"[-.]", "_", variant)


def revenue_pivot(fact: DataFrame, models: DataFrame) -> DataFrame:
    """Net revenue per account, one column per configured model variant.

    The column set is the model configuration's distinct variants, read from
    that fixed-size table (the pivot needs its values up front).
    """
    variants = sorted(r[0] for r in models.select("model_variant")
                      .where(F.col("model_variant").isNotNull()).distinct().collect())
    pivoted = (fact.groupBy("account_id").pivot("model_variant", variants)
               .agg(F.sum("net_revenue")))
    return pivoted.select("account_id", *[
        F.col(f"`{v}`").cast("decimal(32,4)").alias(pivot_column_name(v)) for v in variants])


def revenue_forecast(monthly_model: DataFrame, as_of, horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of monthly net revenue per model variant.

    Each variant's monthly totals up to ``as_of`` are fitted by least squares
    on the month index (closed form from five sums, so one aggregation), and
    the ``horizon`` months after the variant's last month with revenue are
    projected. Variants with one month of history are projected flat.
    """
    upto = month_start(date_lit(as_datetime(as_of)))
    monthly = (monthly_model.where(F.col("month_start_date") < upto)
               .groupBy("model_variant", "month_start_date")
               .agg(F.sum("total_net_revenue").alias("y")))
    x = (F.year("month_start_date") * 12 + F.month("month_start_date")).cast("double")
    y = F.col("y").cast("double")
    stats = monthly.groupBy("model_variant").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
        F.max("month_start_date").alias("last_month"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    fitted = stats.withColumns({
        "slope": slope,
        "intercept": (F.col("sy") - slope * F.col("sx")) / F.col("n")})
    steps = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    month = F.add_months(F.col("last_month"), F.col("step"))
    mx = (F.year(month) * 12 + F.month(month)).cast("double")
    return steps.select(
        "model_variant",
        month.alias("forecast_month"),
        F.round(F.col("intercept") + F.col("slope") * mx, 2).cast("decimal(28,2)")
        .alias("forecast_net_revenue"),
        F.col("n").alias("history_months"),
        F.col("last_month").alias("last_actual_month"))


GOVCLOUD_SPLIT = (
    "govcloud boolean, month_start_date date, total_net_revenue decimal(32,4), "
    "total_requests bigint, total_tokens bigint")


def govcloud_split(fact: DataFrame, minutes: DataFrame) -> DataFrame:
    rev = (fact.withColumn("month_start_date", month_start("revenue_date"))
           .groupBy("govcloud", "month_start_date")
           .agg(F.sum("net_revenue").alias("total_net_revenue")))
    use = (minutes.withColumn("month_start_date", month_start(F.to_date("minute_timestamp")))
           .groupBy("govcloud", "month_start_date").agg(
               F.sum("request_count").alias("total_requests"),
               F.sum("total_tokens").alias("total_tokens")))
    r, u = rev.alias("r"), use.alias("u")
    joined = r.join(u, on=(F.col("r.govcloud").eqNullSafe(F.col("u.govcloud"))
                           & (F.col("r.month_start_date") == F.col("u.month_start_date"))),
                    how="full")
    return conform(joined.select(
        F.coalesce("r.govcloud", "u.govcloud").alias("govcloud"),
        F.coalesce("r.month_start_date", "u.month_start_date").alias("month_start_date"),
        "total_net_revenue", "total_requests", "total_tokens"), GOVCLOUD_SPLIT)


def surrogate_keys(fact: DataFrame) -> DataFrame:
    keys = ["account_id", "model_variant", "source_region", "revenue_date"]
    return fact.select(*keys, surrogate_key(keys).alias("revenue_key"))


def segment_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each revenue row with the current segment and the one in force on
    its revenue date."""
    return conform(segment_history_join(fact, history),
                   "account_id string, model_variant string, source_region string, "
                   "revenue_date date, net_revenue decimal(22,4), segment string, "
                   "segment_at_revenue string")


# ---------------------------------------------------------------------------
# Usage analyses

def top_k(df: DataFrame, order: list, k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps its own
    best ``k``), so only ``k`` rows per task reach the final sort.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(position), *df.columns)


def top_accounts_by_tokens(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most tokens (ties by account id)."""
    order = [F.col("total_tokens").desc_nulls_last(), F.col("account_id").asc_nulls_last()]
    totals = requests.groupBy("account_id").agg(
        F.sum("total_tokens").alias("total_tokens"),
        F.count(F.lit(1)).alias("total_requests"))
    return top_k(totals, order, k)


def recent_requests(requests: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Requests loaded at or after ``as_of`` minus ``days`` days."""
    cutoff = as_datetime(as_of) - dt.timedelta(days=days)
    return requests.where(F.col("loaded_at") >= ts_lit(cutoff))


def heavy_users(requests: DataFrame, as_of, min_tokens: int = 10_000) -> DataFrame:
    return (recent_requests(requests, as_of).groupBy("account_id")
            .agg(F.sum("total_tokens").alias("total_tokens"))
            .where(F.col("total_tokens") > min_tokens))


def active_customer_usage(requests: DataFrame, raw_customers: DataFrame, as_of) -> DataFrame:
    """Recent requests of accounts whose current row is active, with the
    stored (uncleaned) segment."""
    active = (current_customers(raw_customers).where(F.col("is_active").eqNullSafe(True))
              .select("account_id", "segment"))
    return (recent_requests(requests, as_of).join(active, on="account_id", how="inner")
            .select("request_id", "account_id", "segment", "total_tokens"))


def positive_usage(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("total_tokens") > 0).select(
        "request_id", "account_id", "model_variant", "source_region", "input_tokens",
        "output_tokens", "cache_read_tokens", "cache_write_tokens", "total_tokens", "loaded_at")


ERROR_RATE_ALERTS = (
    "model_variant string, alert_start timestamp_ntz, alert_end timestamp_ntz, hours bigint, "
    "total_requests bigint, total_errors bigint, error_rate_pct decimal(28,2)")


def error_rate_alerts(minutes: DataFrame, threshold_pct: int = 5, min_hours: int = 3) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive clock hours in which a
    model's error rate exceeded ``threshold_pct``.

    Only hot hours are kept; consecutive hours share ``hour_index -
    row_number``, so an hour that is not hot or has no requests breaks a run.
    """
    hourly = (minutes.withColumn("hour", truncate_ts("minute_timestamp", "hour"))
              .groupBy("model_variant", "hour").agg(
                  F.sum("request_count").alias("requests"),
                  F.sum("error_count").alias("errors")))
    hot = hourly.where(F.col("errors") * 100 > F.col("requests") * threshold_pct)
    hour_index = F.floor(F.unix_micros(F.col("hour").cast("timestamp")) / F.lit(3_600_000_000))
    run = hour_index - F.row_number().over(Window.partitionBy("model_variant").orderBy("hour"))
    alerts = (hot.withColumn("_run", run).groupBy("model_variant", "_run").agg(
        F.min("hour").alias("alert_start"), F.max("hour").alias("alert_end"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("requests").alias("total_requests"), F.sum("errors").alias("total_errors"))
        .where(F.col("hours") >= min_hours))
    return conform(alerts.withColumn(
        "error_rate_pct", round_ratio("total_errors", "total_requests", 2, factor=100)),
        ERROR_RATE_ALERTS)


APPROX_USAGE_PERCENTILES = (
    "account_id string, model_variant string, model_type string, source_region string, "
    "inference_region string, inference_scope string, traffic_type string, "
    "week_start_date timestamp_ntz, active_minutes bigint, approx_p90_rpm bigint, "
    "approx_p95_rpm bigint, approx_p97_rpm bigint")


def approx_usage_percentiles(minutes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Weekly percentiles of requests per active minute from a bounded-size
    sketch (rank error about 1/accuracy of the group size)."""
    grouped = (minutes.withColumn("week_start_date", usage_week_start("minute_timestamp"))
               .groupBy(*CUSTOMER_KEY, "week_start_date").agg(
                   F.count(F.lit(1)).alias("active_minutes"),
                   F.percentile_approx("request_count", [0.90, 0.95, 0.97], accuracy)
                   .alias("_p")))
    return conform(grouped.withColumns({
        "approx_p90_rpm": F.col("_p")[0], "approx_p95_rpm": F.col("_p")[1],
        "approx_p97_rpm": F.col("_p")[2]}), APPROX_USAGE_PERCENTILES)


def approx_daily_active_accounts(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct accounts per model and day from a HyperLogLog++ sketch."""
    return conform(requests.groupBy("model_variant", "event_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("account_id", rsd).alias("approx_accounts")),
        "model_variant string, event_date date, requests bigint, approx_accounts bigint")


# ---------------------------------------------------------------------------
# Table listings

def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-NULL values with their 1-based position."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return values.select(F.row_number().over(Window.orderBy(col)).alias("position"), col)
