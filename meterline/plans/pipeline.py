"""The scheduled daily build, in dependency order.

1. freshness of every source (optionally stopping the build on an error);
2. the tests of the raw and staged tables;
3. both facts, incrementally: rows from the stored maximum minus a seven-day
   lookback, and those of earlier dates that got rows since the last run, are
   recomputed and replace their keys (delete+insert), touching only the
   partitions they fall in; then their tests;
4. the stored daily partial results of both facts, on the dates whose facts
   changed;
5. the eleven marts: the periodic ones merge the daily results and are
   refreshed from a cutoff on (priors seeded from the stored rows), or from the
   first period that got late rows; the year-to-date ones are rebuilt
   from the revenue fact; then their tests;
6. both histories, merging the customers loaded since the last run and every
   availability snapshot not applied yet, each state stored as a new version.

With ``block_on_failures`` a table with a failed error-level test stops what is
built from it; the stored tables then stay as they were. Every table is written
below ``out_dir``; the result lists them with their row counts.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import arrivals, history, quality, staging
from meterline.operators.incremental import (
    apply_delete_insert, high_water_mark, latest_version, lookback_window, overwrite_partitions,
    read_table, write_table, write_version,
)
from meterline.plans import analyses, checks, day_tables, facts, refresh, revenue_marts, usage_marts
from meterline.session import materialize
from meterline.sources.bronze import Bronze, publish_view
from meterline.sources.schemas import BRONZE_DDL

LOOKBACK = dt.timedelta(days=7)
REVENUE_KEY = ("account_id", "model_variant", "source_region", "revenue_date")
MINUTE_REPLACE_KEY = ("account_id", "model_variant", "model_type", "source_region",
                      "inference_region", "minute_timestamp")


def _first_day(mark) -> dt.date | None:
    """First whole day of the lookback window."""
    if mark is None:
        return None
    day = mark - LOOKBACK
    return day.date() + dt.timedelta(days=1) if isinstance(day, dt.datetime) else day


def refresh_revenue_fact(spark: SparkSession, bronze: Bronze, as_of, path: str, ledger: str) -> list[dt.date]:
    """Recompute revenue rows dated from the stored maximum minus the lookback,
    or on earlier dates that got rows, and replace their (account, model,
    region, date) keys. Returns the earlier dates."""
    mark = high_water_mark(read_table(spark, path), "revenue_date")
    staged = staging.stg_revenue_account_daily(bronze.revenue_account_daily, as_of)
    arrived = arrivals.new_arrivals(spark, ledger, "revenue", staged, "revenue_date")
    late = arrivals.late_dates(arrived, _first_day(mark))
    fact = facts.build_revenue_daily_fact(bronze, as_of)
    batch = lookback_window(fact, mark, "revenue_date", LOOKBACK, late).withColumn(
        "revenue_month", F.expr(facts.PERIODS["revenue_month"]))
    apply_delete_insert(spark, path, batch, REVENUE_KEY, ["revenue_month"])
    arrivals.record_arrivals(arrived, ledger)
    return late


def refresh_minute_fact(spark: SparkSession, bronze: Bronze, as_of, path: str, ledger: str) -> list[dt.date]:
    """Recompute usage minutes from the stored maximum minus the lookback, and
    all minutes of earlier dates that got requests. Returns the earlier dates."""
    mark = high_water_mark(read_table(spark, path), "minute_timestamp")
    requests = facts.staged_requests(bronze, as_of)
    arrived = arrivals.new_arrivals(spark, ledger, "requests", requests, "event_timestamp")
    late = arrivals.late_dates(arrived, _first_day(mark))
    # The mark is a whole minute, so the raw time gives the same cut and reaches the scan.
    recent = lookback_window(requests, mark, "event_timestamp", LOOKBACK, late)
    batch = facts.build_token_usage_minute_fact(bronze, as_of, recent)
    apply_delete_insert(spark, path, batch, MINUTE_REPLACE_KEY, ["event_date"])
    arrivals.record_arrivals(arrived, ledger)
    return late


PERIOD = "period_start"


def months_before(month: dt.date, n: int) -> dt.date:
    y, m = divmod(month.year * 12 + month.month - 1 - n, 12)
    return dt.date(y, m + 1, 1)


def period_before(day: dt.date, start_col: str) -> dt.date:
    """A period start at or before the one that ``day`` falls in. Usage weeks may
    begin on another day than Monday, so weeks go one further back."""
    if start_col.startswith("month"):
        return day.replace(day=1)
    return day - dt.timedelta(days=day.weekday() + 7)


def refresh_periodic_mart(spark: SparkSession, path: str, late: list[dt.date], start_col: str,
                          full: Callable[[], DataFrame],
                          refresh: Callable[[DataFrame, object], DataFrame],
                          cutoff_of: Callable[[object], object],
                          contract: str | None = None) -> None:
    """Build a periodic mart, or refresh its recent periods.

    The table is partitioned by period start. A first run stores ``full()``;
    later runs recompute periods from ``cutoff_of(stored maximum)``, or from the
    first of the ``late`` dates, on with ``refresh(stored, cutoff)`` (priors
    seeded from the stored rows) and overwrite exactly those periods' partitions.
    """
    stored = read_table(spark, path)
    if stored is None:
        rows = full()
    else:
        stored = stored.drop(PERIOD)
        cutoff = cutoff_of(high_water_mark(stored, start_col))
        if late:
            first = period_before(min(late), start_col)
            cutoff = min(cutoff, dt.datetime.combine(first, dt.time()) if isinstance(cutoff, dt.datetime) else first)
        rows = refresh(stored, cutoff)
    if contract:
        rows = quality.enforce_contract(rows, revenue_marts.schema_of(contract))
    rows = rows.withColumn(PERIOD, F.to_date(start_col))
    if stored is None:
        write_table(rows, path, [PERIOD])
    else:
        overwrite_partitions(spark, path, rows, [PERIOD])


def periodic_marts(customer_days: DataFrame, model_days: DataFrame, usage_days: DataFrame) -> dict[str, tuple]:
    """Per mart: period column, full build, refresh and how far back a
    refresh reaches (two weeks or months of revenue, one period of usage).
    All merge stored daily results."""
    rm, um, merged = revenue_marts, usage_marts, day_tables.revenue_of_days

    def two_weeks(top):
        return top - dt.timedelta(days=14)

    specs = {}
    for level, days in (("customer", customer_days), ("model", model_days)):
        for period, back in ((rm.WEEK, two_weeks), (rm.MONTH, lambda top: months_before(top, 2))):
            name = f"{level}_revenue_{'weekly' if period is rm.WEEK else 'monthly'}"
            if level == "customer" and period is rm.MONTH:
                name = "customer_revenue_monthly_v1"
            specs[name] = (
                f"{period.name}_start_date",
                lambda days=days, level=level, period=period:
                    rm.revenue_by_period(days, level, period, merged),
                lambda stored, cutoff, days=days, level=level, period=period:
                    refresh.refresh_revenue_mart(stored, days, cutoff, level, period, merged),
                back,
                rm._periodic_ddl(level, period) if name.endswith("_v1") else None)
    specs["customer_revenue_monthly"] = (
        "month_start_date",
        lambda: rm.with_placeholder_tier(rm.revenue_by_period(customer_days, "customer", rm.MONTH, merged)),
        lambda stored, cutoff: rm.with_placeholder_tier(refresh.refresh_revenue_mart(
            stored, customer_days, cutoff, "customer", rm.MONTH, merged)),
        lambda top: months_before(top, 2),
        rm.CUSTOMER_REVENUE_MONTHLY)
    for kind, stats_refresh, build, stats in (
            ("customer", refresh.refresh_customer_usage, um.customer_usage, day_tables.customer_usage_of_days),
            ("model", refresh.refresh_model_usage, um.model_usage, day_tables.model_usage_of_days)):
        for period, back in ((um.USAGE_WEEK, lambda top: top - dt.timedelta(days=7)),
                             (um.USAGE_MONTH, lambda top: months_before(top, 1))):
            name = f"token_usage_{kind}_{'weekly' if period is um.USAGE_WEEK else 'monthly'}"
            specs[name] = (
                f"{period.name}_start_date",
                lambda build=build, period=period, stats=stats: build(usage_days, period, stats),
                lambda stored, cutoff, f=stats_refresh, period=period, stats=stats:
                    f(stored, usage_days, cutoff, period, stats),
                back, None)
    return specs


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a stored history, if there is one."""
    version = latest_version(spark, path)
    return None if version is None else spark.read.parquet(version)


def update_customer_history(spark: SparkSession, customers: DataFrame, path: str, day: dt.date) -> str:
    """The daily run for customers: store the history with the loads up to the
    end of ``day`` as a new version, and return its folder. Until it is complete,
    readers find the version before."""
    return write_version(history.apply_customer_day(read_history(spark, path), customers, day), path)


def update_customer_history_from_extract(spark: SparkSession, extract: DataFrame, path: str, day: dt.date) -> str:
    """Store the history after the full extract of ``day`` as a new version."""
    return write_version(history.apply_customer_extract(read_history(spark, path), extract, day), path)


def update_model_config_history(spark: SparkSession, models: DataFrame, path: str) -> DataFrame | None:
    """Apply every configuration snapshot not applied yet, oldest first, storing
    the history after each; returns the current one."""
    for date in unapplied_snapshots(read_history(spark, path), models):
        load = models.where(F.col("snapshot_date") == F.lit(date))
        write_version(history.apply_checked_load(
            read_history(spark, path), load, dt.datetime.combine(date, dt.time()), ["model_variant"],
            history.MODEL_CONFIG_HISTORY), path)
    return read_history(spark, path)


def unapplied_snapshots(stored: DataFrame | None, loads: DataFrame) -> list[dt.date]:
    """Dates of the snapshots in ``loads`` from the history's last change on,
    oldest first. Applying the last one again changes nothing."""
    dates = sorted(r[0] for r in loads.select("snapshot_date").distinct().collect() if r[0])
    last = None if stored is None else stored.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    return [d for d in dates if last is None or d >= last.date()]


_DIMENSIONS = ("region_mapping", "config_model_dimensions", "stg_config_model_dimensions",
               "customer_details", "stg_customer_details")
# Tested tables that each built table is derived from; marts add their fact.
FACT_PARENTS = {
    "revenue_daily_fact": ("revenue_account_daily", "stg_revenue_account_daily", *_DIMENSIONS),
    "token_usage_minute_fact": (
        "inference_user_token_usage_proprietary", "inference_user_token_usage_open_source",
        "stg_token_usage_proprietary", "stg_token_usage_open_source", *_DIMENSIONS),
}
HISTORY_PARENTS = {"customer_history": ("customer_details",),
                   "availability_history": ("config_model_region_availability",)}


class Build:
    """What one run has written, skipped and found failing."""

    def __init__(self, spark: SparkSession, out: str, block_on_failures: bool):
        self.spark, self.out, self.blocking = spark, out, block_on_failures
        self.written: dict[str, str] = {}
        self.stopped: set[str] = set()  # failed or skipped tables

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.written[name])

    def may_build(self, name: str, parents) -> bool:
        """Whether no parent failed or was skipped; else skips the table."""
        if self.stopped.intersection(parents):
            self.stopped.add(name)
            return False
        return True

    def test(self, layer: str, tables: dict[str, DataFrame], models) -> None:
        """Store the results of the declared tests of ``models``."""
        models = [m for m in models if m in checks.NOT_NULL]
        if not models:
            return
        path = f"{self.out}/test_results/layer={layer}"
        write_table(checks.declared_suite(tables, models), path)
        self.written["test_results"] = f"{self.out}/test_results"
        if self.blocking:
            # At most one row per tested table.
            failed = self.spark.read.parquet(path).where("status = 'fail'").select("model_name").distinct()
            self.stopped.update(r.model_name for r in failed.collect())


def daily_build(spark: SparkSession, root: str, out_dir: str, as_of,
                stop_on_stale: bool = False, block_on_failures: bool = False) -> DataFrame:
    bronze = Bronze(spark, root)
    out = out_dir.rstrip("/")
    build = Build(spark, out, block_on_failures)
    written = build.written

    freshness = quality.source_freshness(
        {n: bronze.table(n) for n in quality.FRESHNESS_LIMITS}, as_of)
    write_table(freshness, f"{out}/source_freshness")
    written["source_freshness"] = f"{out}/source_freshness"
    if stop_on_stale:
        quality.freshness_gate(build.table("source_freshness"))

    tables = {name: bronze.table(name) for name in checks.NOT_NULL if name in BRONZE_DDL}
    tables |= staging.stage_all(bronze, as_of, tables["resource_model_instance_allocation"])
    build.test("sources", tables, list(tables))

    late: dict[str, list[dt.date]] = {}
    for name, refresh_fact in (("revenue_daily_fact", refresh_revenue_fact),
                               ("token_usage_minute_fact", refresh_minute_fact)):
        if build.may_build(name, FACT_PARENTS[name]):
            late[name] = refresh_fact(spark, bronze, as_of, f"{out}/{name}", f"{out}/arrivals")
            written[name] = f"{out}/{name}"
            tables[name] = build.table(name)
    build.test("facts", tables, [n for n in FACT_PARENTS if n in written])

    if "revenue_daily_fact" in written and build.may_build("revenue_days", ["revenue_daily_fact"]):
        folders = day_tables.refresh_revenue_days(
            spark, tables["revenue_daily_fact"], out, LOOKBACK, late["revenue_daily_fact"])
        written |= {f"revenue_days_{level}": path for level, path in folders.items()}
    if "token_usage_minute_fact" in written and build.may_build("usage_days", ["token_usage_minute_fact"]):
        written["usage_days"] = day_tables.refresh_usage_days(
            spark, tables["token_usage_minute_fact"], out, LOOKBACK, late["token_usage_minute_fact"])

    days = [build.table(name) if name in written else None
            for name in ("revenue_days_customer", "revenue_days_model", "usage_days")]
    marts = []
    for name, spec in periodic_marts(*days).items():
        parent = "revenue_daily_fact" if "revenue" in name else "token_usage_minute_fact"
        if build.may_build(name, [parent]):
            refresh_periodic_mart(spark, f"{out}/{name}", late[parent], *spec)
            written[name] = f"{out}/{name}"
            tables[name] = build.table(name)
            marts.append(name)
    for name, mart in (("customer_revenue_ytd", revenue_marts.customer_revenue_ytd),
                       ("model_revenue_ytd", revenue_marts.model_revenue_ytd)):
        if build.may_build(name, ["revenue_daily_fact"]):
            write_table(mart(tables["revenue_daily_fact"], as_of), f"{out}/{name}")
            written[name] = f"{out}/{name}"
    build.test("marts", tables, marts)

    if build.may_build("customer_history", HISTORY_PARENTS["customer_history"]):
        written["customer_history"] = update_customer_history(
            spark, bronze.customer_details, f"{out}/customer_history", as_of.date())

    if build.may_build("availability_history", HISTORY_PARENTS["availability_history"]):
        avail_path = f"{out}/availability_history"
        avail = bronze.config_model_region_availability
        state = read_history(spark, avail_path)
        for date in unapplied_snapshots(state, avail):
            load = avail.where(F.col("snapshot_date") == F.lit(date))
            state = materialize(history.apply_availability_load(
                state, load, dt.datetime.combine(date, dt.time())))
        if state is not None:
            written["availability_history"] = write_version(state, avail_path)

    return analyses.table_row_counts({name: build.table(name) for name in written})


def publish_views(spark: SparkSession, root: str, out_dir: str, as_of) -> list[str]:
    """Open the cleaned tables and what daily builds stored below ``out_dir`` to
    SQL in this session, each under its name; returns the names. Cleaned tables
    stay unstored: a query reads the raw table through the view."""
    bronze = Bronze(spark, root)
    views = staging.stage_all(bronze, as_of, bronze.table("resource_model_instance_allocation"))
    marts = periodic_marts(None, None, None)  # only their names
    for name in (*FACT_PARENTS, *marts, "customer_revenue_ytd", "model_revenue_ytd"):
        views[name] = read_table(spark, f"{out_dir}/{name}")
    for name in HISTORY_PARENTS:
        views[name] = read_history(spark, f"{out_dir}/{name}")
    views = {name: rows for name, rows in views.items() if rows is not None}
    for name, rows in views.items():
        publish_view(rows, name)
    return list(views)
