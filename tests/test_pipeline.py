"""The daily build: a second run over the same tables refreshes the marts
incrementally and leaves them equal to a full rebuild."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from meterline.operators import quality
from meterline.plans import pipeline
from meterline.plans.facts import build_revenue_daily_fact, build_token_usage_minute_fact
from meterline.sources.schemas import BRONZE_DDL

AS_OF = dt.datetime(2026, 7, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_failed_tests_stop_what_is_built_from_the_table(spark, scratch):
    # made-up test results: one failing table
    build = pipeline.Build(spark, scratch, block_on_failures=True)
    regions = spark.createDataFrame([("r1", None, "Europe", False, "x")], BRONZE_DDL["region_mapping"])
    build.test("sources", {"region_mapping": regions, **{
        name: regions for name in ("stg_customer_details", "stg_config_model_dimensions",
                                   "customer_revenue_monthly")}}, ["region_mapping"])
    assert build.stopped == {"region_mapping"}
    assert not build.may_build("revenue_daily_fact", pipeline.FACT_PARENTS["revenue_daily_fact"])
    assert not build.may_build("customer_revenue_weekly", ["revenue_daily_fact"])
    assert build.may_build("customer_history", pipeline.HISTORY_PARENTS["customer_history"])


def test_stale_sources_stop_the_build(spark, data_dir, scratch):
    with pytest.raises(quality.StaleSourceError, match="revenue_account_daily"):
        pipeline.daily_build(spark, os.path.join(data_dir, "sf0.001"), scratch, dt.datetime(2027, 1, 1),
                             stop_on_stale=True)
    assert os.listdir(scratch) == ["source_freshness"]
