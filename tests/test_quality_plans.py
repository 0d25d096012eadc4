"""Quality checks find planted faults; physical plans keep the work on the
JVM, broadcast only the small lookups and push filters into the scans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline import jobs
from meterline.operators import quality
from meterline.plans import checks, churn, revenue_marts
from meterline.sources.bronze import Bronze
from meterline.sources.schemas import BRONZE_DDL


def test_checks_find_planted_faults(spark):
    # made-up rows with one fault per check
    df = spark.createDataFrame(
        [("a", "x", 5, " "), ("a", "bad", -1, "ok"), (None, "x", 200, "fine")],
        "id string, kind string, n int, name string")
    assert quality.check_not_null(df, "id").count() == 1
    assert quality.check_unique(df, "id").count() == 1
    assert quality.check_accepted_values(df, "kind", ["x"]).count() == 1
    assert quality.check_between(df, "n", 0, 100).count() == 2
    assert quality.check_positive(df, "n").count() == 1
    assert quality.check_not_empty(df, "name").count() == 1
    parent = spark.createDataFrame([("a",)], "id string")
    assert quality.check_relationships(df, "id", parent, "id").count() == 0


def test_contract_refuses_nulls_in_required_columns(spark, scratch):
    schema = spark.createDataFrame([], "a int not null, b string").schema
    rows = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    path = f"{scratch}/t"
    quality.enforce_contract(rows, schema).write.parquet(path)
    bad = quality.enforce_contract(rows.union(spark.createDataFrame([(None, "y")], "a int, b string")), schema)
    with pytest.raises(Exception, match="NULL in column a"):
        bad.write.mode("append").parquet(path)
    assert spark.read.parquet(path).count() == 2


def test_contract_refuses_mismatched_columns(spark):
    schema = StructType.fromDDL("a string, b bigint")
    ok = spark.createDataFrame([("x", 1)], "a string, b bigint")
    assert quality.enforce_contract(ok, schema).columns == ["a", "b"]
    for bad in (ok.drop("b"), ok.withColumn("c", F.lit(1)), ok.withColumn("b", F.col("b").cast("string"))):
        with pytest.raises(quality.ContractError):
            quality.enforce_contract(bad, schema)


def test_freshness_grades(spark):
    as_of = dt.datetime(2026, 7, 1)
    tables = {name: spark.createDataFrame([(as_of - dt.timedelta(days=days),)],
                                          "loaded_at timestamp_ntz")
              for name, days in [("inference_user_token_usage_proprietary", 5),
                                 ("inference_user_token_usage_open_source", 7),
                                 ("revenue_account_daily", 50)]}
    got = {r.source_name: r.status for r in quality.source_freshness(tables, as_of).collect()}
    assert got == {"inference_user_token_usage_proprietary": "pass",
                   "inference_user_token_usage_open_source": "warn",
                   "revenue_account_daily": "error"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_on_the_jvm_and_prune(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    mart = jobs.token_usage_customer_weekly(spark, root)
    plan = _plan(mart)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    staged = jobs.stg_revenue_account_daily(spark, root)
    text = _plan(staged)
    assert "PushedFilters: [IsNotNull(revenue_date), GreaterThanOrEqual(revenue_date" in text


def test_small_lookups_are_broadcast(spark, data_dir):
    plan = _plan(jobs.revenue_fact(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_churn_model_separates_obvious_cases(spark):
    # made-up, separable accounts: inactive for long means churned
    rows = [(f"a{i}", 10 * i, float(100 - i), i % 3, 1 if i >= 10 else 0) for i in range(20)]
    feats = spark.createDataFrame(rows, "account_id string, days_since_last_activity int, "
                                        "monthly_revenue double, support_tickets bigint, "
                                        "is_churned int")
    scored = {r.account_id: r.churn_probability for r in churn.churn_scores(feats).collect()}
    assert scored["a19"] > 0.9 and scored["a0"] < 0.1
    tiers = {r.account_id: r.risk_tier for r in churn.risk_tiers(churn.churn_scores(feats)).collect()}
    assert tiers["a19"] == "high" and tiers["a0"] == "low"


def test_quarantine_and_staging_partition_the_raw_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    b = Bronze(spark, root)
    rejected = quality.quarantine_rejected_requests(
        {"proprietary": b.inference_user_token_usage_proprietary,
         "open_source": b.inference_user_token_usage_open_source}, jobs.DEFAULT_AS_OF)
    counts = {r.source_log: r["count"] for r in rejected.groupBy("source_log").count().collect()}
    for log, table, staged in (
            ("proprietary", b.inference_user_token_usage_proprietary,
             jobs.stg_token_usage_proprietary(spark, root)),
            ("open_source", b.inference_user_token_usage_open_source,
             jobs.stg_token_usage_open_source(spark, root))):
        assert staged.count() + counts.get(log, 0) == table.count()


def test_suite_counts_planted_faults(spark):
    child = spark.createDataFrame([("a", 1), ("x", 2), ("x", -3), (None, None)], "id string, n int")
    parent = spark.createDataFrame([("a",), ("a",), ("b",)], "id string")
    checks = [quality.Check("child", "not_null_id", F.col("id").isNull()),
              quality.Check("child", "positive_n", F.col("n") <= 0)]
    links = [quality.AntiJoinCheck("child", "known_id", "id", parent, "id"),
             quality.AntiJoinCheck("parent", "own_id", "id", parent, "id")]
    found = {r["check_name"]: (r["failures"], r["status"])
             for r in quality.run_checks({"child": child, "parent": parent}, checks, links).collect()}
    assert found == {"not_null_id": (1, "fail"), "positive_n": (1, "fail"),
                     "known_id": (2, "warn"), "own_id": (0, "pass")}


def test_declared_suite_covers_every_table_and_refuses_absent_ones(spark, data_dir):
    staged = jobs.staged_tables(spark, os.path.join(data_dir, "sf0.001"))
    with pytest.raises(KeyError):
        checks.declared_suite(staged)
    # made-up regions: a repeated name, an unknown territory and a missing code
    regions = spark.createDataFrame([("r1", "AAA", "Europe", False, "x"), ("r1", None, "Moon", False, "y")],
                                    BRONZE_DDL["region_mapping"])
    found = {r.check_name: (r.severity, r.failures, r.status)
             for r in checks.declared_suite(staged | {"region_mapping": regions}, ["region_mapping"]).collect()}
    assert found["unique_source_region"] == ("error", 1, "fail")
    assert found["accepted_values_territory"] == ("error", 1, "fail")
    assert found["not_null_airport_code"] == ("error", 1, "fail")
    assert found["not_null_description"] == ("error", 0, "pass")


def test_audited_tests_keep_their_failing_rows(spark):
    # made-up mart rows: a zero total, an unknown account and a clean row
    monthly = spark.createDataFrame([("a", 0, 0), ("x", 5, -1), ("a", 3, 2)],
                                    "account_id string, total_gross_revenue int, total_net_revenue int")
    failing = checks.audited_failures(monthly, spark.createDataFrame([("a",)], "account_id string"))
    assert {name: df.count() for name, df in failing.items()} == {
        "relationships_account_id": 1, "positive_total_gross_revenue": 1, "no_negative_total_net_revenue": 1}


def test_monthly_mart_with_a_changed_type_is_refused(spark, data_dir, monkeypatch):
    build = revenue_marts.aggregate_by_period
    monkeypatch.setattr(revenue_marts, "aggregate_by_period", lambda *args: build(*args).withColumn(
        "active_days", F.col("active_days").cast("string")))
    for job in (jobs.customer_revenue_monthly, jobs.customer_revenue_monthly_v1):
        with pytest.raises(quality.ContractError, match="active_days"):
            job(spark, os.path.join(data_dir, "sf0.001"))


def test_reports_by_model_read_no_customers(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (jobs.model_revenue_monthly, jobs.token_usage_model_weekly, jobs.surrogate_keys):
        assert "customer_details" not in _plan(job(spark, root))
