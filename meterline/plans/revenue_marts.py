"""Revenue marts: weekly, monthly and year-to-date revenue by customer and by
model and region.

All of them read the daily revenue fact. A periodic mart is one grouped
aggregate (partial aggregation before the shuffle) followed by ``lag`` over
each series' periods; the year-to-date marts add ranks and a cumulative share
computed in value buckets (see :mod:`meterline.operators.windows`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.exprs import (
    as_datetime, conform, date_lit, month_end, month_start, monday_of, round_ratio,
    schema_of,
)
from meterline.plans.facts import revenue_since
from meterline.operators.windows import (
    bucketed_rank, bucketed_running_share, period_change, period_pct_change,
    prior_period, with_value_bucket,
)

CUSTOMER_DIMS = ("account_id", "company_name", "segment", "vertical", "account_size")
MODEL_DIMS = ("model_variant", "model_family", "model_publisher", "source_region",
              "territory", "govcloud")

MONEY_SCALE = 4  # fractional digits of every amount


@dataclass(frozen=True)
class Period:
    name: str      # week | month
    change: str    # wow | mom

    def start(self, date_col: str):
        return monday_of(date_col) if self.name == "week" else month_start(date_col)

    def end(self, start_col: str):
        return (F.date_add(F.col(start_col), 6) if self.name == "week"
                else month_end(start_col))


WEEK = Period("week", "wow")
MONTH = Period("month", "mom")


def _periodic_ddl(level: str, p: Period) -> str:
    if level == "customer":
        dims = ("account_id string, company_name string, segment string, vertical string, "
                "account_size string, ")
    else:
        dims = ("model_variant string, model_family string, model_publisher string, "
                "source_region string, territory string, govcloud boolean, ")
    n, x = p.name, p.change
    measures = (
        f"{n}_start_date date, {n}_end_date date, total_gross_revenue decimal(30,4), "
        "total_net_revenue decimal(32,4), active_days bigint, "
        "avg_daily_net_revenue decimal(28,2), max_daily_net_revenue decimal(22,4), ")
    if level == "customer":
        measures += (
            "min_daily_net_revenue decimal(22,4), "
            f"prior_{n}_gross_revenue decimal(30,4), prior_{n}_net_revenue decimal(32,4), "
            f"{x}_gross_revenue_change decimal(31,4), {x}_net_revenue_change decimal(33,4), "
            f"{x}_gross_revenue_pct_change decimal(28,2), "
            f"{x}_net_revenue_pct_change decimal(28,2)")
    else:
        measures += (
            "unique_customers bigint, "
            f"prior_{n}_gross_revenue decimal(30,4), prior_{n}_net_revenue decimal(32,4), "
            f"prior_{n}_unique_customers bigint, "
            f"{x}_gross_revenue_change decimal(31,4), {x}_net_revenue_change decimal(33,4), "
            f"{x}_customer_change bigint, "
            f"{x}_gross_revenue_pct_change decimal(28,2), "
            f"{x}_net_revenue_pct_change decimal(28,2)")
    return dims + measures


CUSTOMER_REVENUE_WEEKLY = _periodic_ddl("customer", WEEK)
CUSTOMER_REVENUE_MONTHLY_V1 = _periodic_ddl("customer", MONTH)
MODEL_REVENUE_WEEKLY = _periodic_ddl("model", WEEK)
MODEL_REVENUE_MONTHLY = _periodic_ddl("model", MONTH)

# Version 2 of the monthly customer mart adds two placeholder columns after
# the customer attributes.
CUSTOMER_REVENUE_MONTHLY = CUSTOMER_REVENUE_MONTHLY_V1.replace(
    "account_size string, ",
    "account_size string, revenue_tier string, revenue_rank int, ", 1)


def _daily_stats() -> list:
    net = F.col("net_revenue")
    return [
        F.sum("total_gross_revenue").alias("total_gross_revenue"),
        F.sum(net).alias("total_net_revenue"),
        F.count_distinct("revenue_date").alias("active_days"),
        round_ratio(F.sum(net), F.count(net), 2, scale=MONEY_SCALE)
        .alias("avg_daily_net_revenue"),
        F.max(net).alias("max_daily_net_revenue"),
        F.min(net).alias("min_daily_net_revenue"),
    ]


def aggregate_by_period(fact: DataFrame, level: str, period: Period) -> DataFrame:
    """Period totals and daily statistics per customer or per model and
    region, before any prior-period columns."""
    n = period.name
    start, end = f"{n}_start_date", f"{n}_end_date"
    dims = CUSTOMER_DIMS if level == "customer" else MODEL_DIMS
    aggs = _daily_stats()
    if level == "model":
        aggs.append(F.count_distinct("account_id").alias("unique_customers"))
    return (fact.withColumn(start, period.start("revenue_date"))
            .groupBy(*dims, start).agg(*aggs)
            .withColumn(end, period.end(start)))


def series_key(level: str) -> list[str]:
    return ["account_id"] if level == "customer" else ["model_variant", "source_region"]


def lagged_metrics(level: str, period: Period) -> dict[str, str]:
    n = period.name
    lags = {f"prior_{n}_gross_revenue": "total_gross_revenue",
            f"prior_{n}_net_revenue": "total_net_revenue"}
    if level == "model":
        lags[f"prior_{n}_unique_customers"] = "unique_customers"
    return lags


def with_period_changes(grouped: DataFrame, level: str, period: Period) -> DataFrame:
    """Prior-period values (previous period with data in the series),
    changes and percentage changes."""
    n, x = period.name, period.change
    start = f"{n}_start_date"
    out = prior_period(grouped, lagged_metrics(level, period), series_key(level), [F.col(start)])
    changes = {
        f"{x}_gross_revenue_change": period_change("total_gross_revenue", f"prior_{n}_gross_revenue"),
        f"{x}_net_revenue_change": period_change("total_net_revenue", f"prior_{n}_net_revenue"),
    }
    if level == "model":
        changes[f"{x}_customer_change"] = period_change(
            "unique_customers", f"prior_{n}_unique_customers")
    return out.withColumns(changes).withColumns({
        f"{x}_gross_revenue_pct_change": period_pct_change(
            f"{x}_gross_revenue_change", f"prior_{n}_gross_revenue", MONEY_SCALE),
        f"{x}_net_revenue_pct_change": period_pct_change(
            f"{x}_net_revenue_change", f"prior_{n}_net_revenue", MONEY_SCALE),
    })


def revenue_by_period(fact: DataFrame, level: str, period: Period,
                      totals: Callable[..., DataFrame] | None = None) -> DataFrame:
    """Periodic revenue mart by customer (``level='customer'``) or by model
    and source region (``level='model'``). ``totals`` sums up the
    periods, by default from the fact.

    Averages, maxima and minima are over fact rows, not day totals. Prior
    values come from the series' previous period with data. Columns keep the
    types they were computed with, so that a contract can refuse a changed one.
    """
    grouped = (totals or aggregate_by_period)(fact, level, period)
    return with_period_changes(grouped, level, period).select(
        *schema_of(_periodic_ddl(level, period)).names)


def customer_revenue_weekly(fact: DataFrame) -> DataFrame:
    return revenue_by_period(fact, "customer", WEEK)


def customer_revenue_monthly_v1(fact: DataFrame) -> DataFrame:
    return revenue_by_period(fact, "customer", MONTH)


def customer_revenue_monthly(fact: DataFrame) -> DataFrame:
    """Version 2: version 1 plus the placeholder ``revenue_tier`` ('test')
    and ``revenue_rank`` (1) columns of the published contract."""
    return with_placeholder_tier(customer_revenue_monthly_v1(fact))


def with_placeholder_tier(monthly_v1: DataFrame) -> DataFrame:
    return monthly_v1.withColumns({
        "revenue_tier": F.lit("test"), "revenue_rank": F.lit(1)}).select(
        *schema_of(CUSTOMER_REVENUE_MONTHLY).names)


def model_revenue_weekly(fact: DataFrame) -> DataFrame:
    return revenue_by_period(fact, "model", WEEK)


def model_revenue_monthly(fact: DataFrame) -> DataFrame:
    return revenue_by_period(fact, "model", MONTH)


# ---------------------------------------------------------------------------
# Year to date

CUSTOMER_REVENUE_YTD = (
    "account_id string, company_name string, segment string, vertical string, "
    "account_size string, ytd_start_date date, ytd_end_date date, year int, "
    "ytd_gross_revenue decimal(30,4), ytd_net_revenue decimal(32,4), active_days bigint, "
    "avg_daily_net_revenue decimal(28,2), max_daily_net_revenue decimal(22,4), "
    "min_daily_net_revenue decimal(22,4), active_months bigint, "
    "avg_monthly_net_revenue decimal(28,2), rank_in_segment bigint, "
    "rank_in_vertical bigint, rank_overall bigint, cumulative_revenue_pct decimal(28,2)")

MODEL_REVENUE_YTD = (
    "model_variant string, model_family string, model_publisher string, "
    "source_region string, territory string, govcloud boolean, ytd_start_date date, "
    "ytd_end_date date, year int, ytd_gross_revenue decimal(30,4), "
    "ytd_net_revenue decimal(32,4), active_days bigint, avg_daily_net_revenue decimal(28,2), "
    "max_daily_net_revenue decimal(22,4), min_daily_net_revenue decimal(22,4), "
    "active_months bigint, avg_monthly_net_revenue decimal(28,2), "
    "unique_customers_ytd bigint, revenue_per_customer decimal(28,2), "
    "rank_in_family bigint, rank_in_region bigint, rank_overall bigint, "
    "cumulative_revenue_pct decimal(28,2)")


def current_year_filter(df: DataFrame, col: str, as_of) -> DataFrame:
    """Rows dated in ``as_of``'s calendar year (later dates of the year too);
    a half-open range on the raw column, which reaches the scan."""
    year = as_datetime(as_of).year
    return df.where((F.col(col) >= date_lit(dt.date(year, 1, 1)))
                    & (F.col(col) < date_lit(dt.date(year + 1, 1, 1))))


def revenue_ytd(fact: DataFrame, level: str, as_of) -> DataFrame:
    net = F.col("net_revenue")
    dims = CUSTOMER_DIMS if level == "customer" else MODEL_DIMS
    aggs = [
        F.min("revenue_date").alias("ytd_start_date"),
        F.max("revenue_date").alias("ytd_end_date"),
        F.sum("total_gross_revenue").alias("ytd_gross_revenue"),
        F.sum(net).alias("ytd_net_revenue"),
        F.count_distinct("revenue_date").alias("active_days"),
        round_ratio(F.sum(net), F.count(net), 2, scale=MONEY_SCALE)
        .alias("avg_daily_net_revenue"),
        F.max(net).alias("max_daily_net_revenue"),
        F.min(net).alias("min_daily_net_revenue"),
        F.count_distinct(month_start("revenue_date")).alias("active_months"),
    ]
    if level == "model":
        aggs.append(F.count_distinct("account_id").alias("unique_customers_ytd"))
    this_year = revenue_since(fact, dt.date(as_datetime(as_of).year, 1, 1))
    ytd = (current_year_filter(this_year, "revenue_date", as_of).groupBy(*dims).agg(*aggs)
           .withColumns({
               "year": F.year("ytd_end_date"),
               "avg_monthly_net_revenue": round_ratio(
                   "ytd_net_revenue", "active_months", 2, scale=MONEY_SCALE)}))
    if level == "model":
        ytd = ytd.withColumn("revenue_per_customer", round_ratio(
            "ytd_net_revenue", "unique_customers_ytd", 2, scale=MONEY_SCALE))
        partitions = {"rank_in_family": ["model_family"], "rank_in_region": ["source_region"]}
        tiebreak = ["model_variant", "source_region"]
        ddl = MODEL_REVENUE_YTD
    else:
        partitions = {"rank_in_segment": ["segment"], "rank_in_vertical": ["vertical"]}
        tiebreak = ["account_id"]
        ddl = CUSTOMER_REVENUE_YTD
    # Ranks and the running share make several passes over the per-key rows.
    out = with_value_bucket(ytd, "ytd_net_revenue", tiebreak=tiebreak)
    for name, part in partitions.items():
        out = bucketed_rank(out, "ytd_net_revenue", part, name)
    out = bucketed_rank(out, "ytd_net_revenue", [], "rank_overall")
    out = bucketed_running_share(out, "ytd_net_revenue", tiebreak, "cumulative_revenue_pct",
                                 scale=MONEY_SCALE)
    return conform(out, ddl)


def customer_revenue_ytd(fact: DataFrame, as_of) -> DataFrame:
    return revenue_ytd(fact, "customer", as_of)


def model_revenue_ytd(fact: DataFrame, as_of) -> DataFrame:
    return revenue_ytd(fact, "model", as_of)
