"""Analyses on small made-up rows: alert runs, limit resolution, month
spines and build comparisons."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from meterline.operators import compare
from meterline.plans import analyses

AS_OF = dt.datetime(2026, 7, 1)


def _hourly_minutes(spark, hours):
    # made-up per-minute rows: (hour offset, requests, errors)
    base = dt.datetime(2026, 6, 1, 0, 0)
    rows = [("m", base + dt.timedelta(hours=h), n, e) for h, n, e in hours]
    return spark.createDataFrame(rows, "model_variant string, minute_timestamp timestamp_ntz, "
                                       "request_count bigint, error_count bigint")


def test_alerts_need_three_consecutive_hot_hours(spark):
    hours = [(0, 100, 10), (1, 100, 6), (2, 100, 50),          # a run of three hot hours
             (3, 100, 5),                                       # exactly 5%: not hot
             (4, 100, 9), (5, 100, 9), (7, 100, 9), (8, 100, 9)]  # hour 6 missing breaks it
    out = analyses.error_rate_alerts(_hourly_minutes(spark, hours)).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.hours, row.total_requests, row.total_errors) == (3, 300, 66)
    assert row.alert_start == dt.datetime(2026, 6, 1, 0, 0)
    assert row.alert_end == dt.datetime(2026, 6, 1, 2, 0)
    assert row.error_rate_pct == Decimal("22.00")


def test_adjustment_overrides_default_only_when_in_force(spark):
    requests = spark.createDataFrame(
        [("A", "m", "global", "r"), ("B", "m", "global", "r"), ("C", "x", "global", "r")],
        "account_id string, model_variant string, inference_scope string, source_region string")
    defaults = spark.createDataFrame(
        [("m", "global", "r", 5, 100, 1000, dt.date(2026, 3, 1), None),
         ("m", "global", "r", 7, 200, None, dt.date(2026, 6, 1), None)],
        "model_variant string, inference_scope string, source_region string, "
        "requests_per_minute bigint, tokens_per_minute bigint, tokens_per_day bigint, "
        "snapshot_date date, loaded_at timestamp_ntz")
    adjustments = spark.createDataFrame(
        [("A", "m", "global", "r", 50, 500, None, dt.date(2026, 1, 1), None, dt.date(2026, 6, 1)),
         ("B", "m", "global", "r", 60, 600, 6000, dt.date(2026, 9, 1), None, dt.date(2026, 6, 1))],
        "account_id string, model_variant string, inference_scope string, source_region string, "
        "requests_per_minute bigint, tokens_per_minute bigint, tokens_per_day bigint, "
        "effective_date date, expiry_date date, snapshot_date date")
    got = {r.account_id: (r.rpm_limit, r.tpm_limit, r.tpd_limit, r.limit_source) for r in
           analyses.effective_rate_limits(requests, defaults, adjustments, AS_OF).collect()}
    assert got == {"A": (50, 500, None, "adjustment"),   # its NULL daily limit stays NULL
                   "B": (7, 200, None, "default"),       # adjustment not yet effective
                   "C": (None, None, None, None)}        # no default for the model


def test_month_spine_fills_gaps_with_zero(spark):
    monthly = spark.createDataFrame(
        [("A", dt.date(2026, 1, 1), Decimal("10")), ("A", dt.date(2026, 3, 1), None),
         (None, dt.date(2026, 1, 1), Decimal("5"))],
        "account_id string, month_start_date date, total_net_revenue decimal(32,4)")
    out = analyses.monthly_revenue_gap_filled(monthly).orderBy("month_start_date").collect()
    assert [(r.month_start_date.month, r.total_net_revenue, r.is_filled) for r in out] == [
        (1, Decimal("10"), False), (2, Decimal("0"), True), (3, None, False)]
    assert out[1].mom_net_revenue_change == Decimal("-10")


def test_compare_builds(spark):
    ddl = "k string, v int"
    a = spark.createDataFrame([("x", 1), ("y", 2), (None, 3)], ddl)
    b = spark.createDataFrame([("x", 1), ("y", 5), ("z", 4), (None, 3)], ddl)
    sides = sorted((r.side, r.k, r.v) for r in compare.compare_relations(a, b, ["k", "v"]).collect())
    assert sides == [("a_only", "y", 2), ("b_only", "y", 5), ("b_only", "z", 4)]
    cols = compare.compare_columns(a, b, ["k"], ["v"]).first()
    assert (cols.matches, cols.mismatches, cols.a_only, cols.b_only) == (2, 1, 0, 1)


def test_equal_partitions_of_two_builds_are_not_compared(spark, scratch):
    ddl = "month int, k string, v int"
    rows = [(m, k, m) for m in range(1, 7) for k in ("x", "y", None)]
    changed = [r for r in rows if r != (3, "x", 3)] + [(4, "x", 9), (None, "z", 1)]
    for name, build in (("a", rows), ("b", changed[::-1])):
        spark.createDataFrame(build, ddl).write.partitionBy("month").parquet(f"{scratch}/{name}")
    a, b = (spark.read.parquet(f"{scratch}/{name}") for name in "ab")
    cols = ["month", "k", "v"]
    out = compare.compare_stored_builds(a, b, cols, ["month"])
    assert sorted(map(str, out.collect())) == sorted(map(str, compare.compare_relations(a, b, cols).collect()))
    assert out.count() == 3
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[\(?month#\d+ IN \((3,4|4,3)\)", plan)
    assert compare.compare_stored_builds(a, a, cols, ["month"]).count() == 0
