"""Hand-computed cases for the rules that are easy to get wrong: exact
rounding, percentiles, week and month bounds, prior periods, ranks and
shares, retention, bands and NULL handling. All rows here are made up for
the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meterline.functions import exprs
from meterline.operators import staging
from meterline.operators.windows import (
    bucketed_rank, bucketed_running_share, with_value_bucket,
)
from meterline.plans import revenue_marts as rm


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1234496, 10000000), (12345, 100000), (-12345, 100000), (1, 0), (None, 3)],
        "n bigint, d bigint")
    got = [r.p for r in df.select(exprs.round_ratio("n", "d", 2, factor=100).alias("p")).collect()]
    assert got == [Decimal("12.34"), Decimal("12.35"), Decimal("-12.35"), None, None]


def test_ratio_of_decimals_keeps_scale(spark):
    df = spark.createDataFrame([(Decimal("10.0000"), Decimal("3.0000"))],
                               "n decimal(32,4), d decimal(32,4)")
    got = df.select(exprs.round_ratio("n", "d", 2, scale=4).alias("r")).first().r
    assert got == Decimal("3.33")


def _minutes(spark, rows):
    schema = ("account_id string, company_name string, segment string, vertical string, "
              "account_size string, model_variant string, model_type string, "
              "model_family string, model_publisher string, source_region string, "
              "inference_region string, inference_scope string, traffic_type string, "
              "territory string, govcloud boolean, minute_timestamp timestamp_ntz, "
              "event_date date, request_count bigint, input_tokens bigint, "
              "output_tokens bigint, cache_read_tokens bigint, cache_write_tokens bigint, "
              "total_tokens bigint, error_count bigint, error_rate_pct decimal(28,2), "
              "loaded_at timestamp_ntz")
    full = [(a, "Co", "S", "V", "SMB", m, "proprietary", "f", "p", "r1", "r1", "global", t,
             "T", False, ts, ts.date(), n, n, 0, 0, 0, n * 10, 0, Decimal("0.00"), ts)
            for a, m, t, ts, n in rows]
    return spark.createDataFrame(full, schema)


def _fact(spark, rows):
    schema = ("account_id string, company_name string, segment string, vertical string, "
              "account_size string, model_variant string, model_family string, "
              "model_publisher string, source_region string, territory string, "
              "govcloud boolean, revenue_date date, total_gross_revenue decimal(20,4), "
              "net_revenue decimal(22,4)")
    full = [(a, "Co", seg, "V", "SMB", "m", "f", "p", "r", "T", False, d,
             None if net is None else Decimal(net), None if net is None else Decimal(net))
            for a, seg, d, net in rows]
    return spark.createDataFrame(full, schema)


def test_revenue_week_runs_monday_to_sunday(spark):
    out = rm.customer_revenue_weekly(_fact(spark, [("A", "S", dt.date(2024, 1, 7), "5")])).first()
    assert (out.week_start_date, out.week_end_date) == (dt.date(2024, 1, 1), dt.date(2024, 1, 7))


def test_daily_stats_are_over_rows(spark):
    rows = [("A", "S", dt.date(2024, 1, 3), "10"), ("A", "S", dt.date(2024, 1, 3), "30")]
    out = rm.customer_revenue_monthly_v1(_fact(spark, rows)).first()
    assert out.active_days == 1
    assert out.avg_daily_net_revenue == Decimal("20.00")
    assert out.max_daily_net_revenue == Decimal("30")


def test_prior_month_is_previous_month_with_data(spark):
    rows = [("A", "S", dt.date(2024, 1, 5), "100"), ("A", "S", dt.date(2024, 3, 5), "150")]
    out = {r.month_start_date: r for r in rm.customer_revenue_monthly_v1(_fact(spark, rows)).collect()}
    march = out[dt.date(2024, 3, 1)]
    assert march.prior_month_net_revenue == Decimal("100")
    assert march.mom_net_revenue_pct_change == Decimal("50.00")


def test_placeholder_tier_and_rank(spark):
    rows = [("A", "S", dt.date(2024, 1, 5), "5000")]
    out = rm.customer_revenue_monthly(_fact(spark, rows)).first()
    assert (out.revenue_tier, out.revenue_rank) == ("test", 1)


def test_ranks_share_ties_and_running_share(spark):
    df = spark.createDataFrame(
        [("a", Decimal("50")), ("b", Decimal("25")), ("c", Decimal("25"))],
        "account_id string, v decimal(32,4)")
    out = with_value_bucket(df, "v", 4)
    out = bucketed_rank(out, "v", [], "rank_overall")
    out = bucketed_running_share(out, "v", ["account_id"], "share", scale=4)
    got = {r.account_id: (r.rank_overall, r.share) for r in out.collect()}
    assert got == {"a": (1, Decimal("50.00")), "b": (2, Decimal("75.00")),
                   "c": (2, Decimal("100.00"))}


def test_bucketed_rank_equals_plain_rank(spark):
    from pyspark.sql import Window
    rows = [(f"a{i}", None if i % 17 == 0 else Decimal(i % 23), f"s{i % 3}") for i in range(300)]
    df = spark.createDataFrame(rows, "account_id string, v decimal(32,4), seg string")
    plain = df.withColumn("r", F.rank().over(
        Window.partitionBy("seg").orderBy(F.col("v").desc_nulls_first())))
    for tiebreak in ([], ["account_id"]):
        bucketed = bucketed_rank(with_value_bucket(df, "v", 8, tiebreak=tiebreak), "v", ["seg"], "r")
        assert sorted(plain.select("account_id", "r").collect()) == \
            sorted(bucketed.select("account_id", "r").collect())


def test_equal_values_spread_over_tasks_and_rank_alike(spark):
    df = spark.range(40_000).select(
        F.col("id"), F.when(F.col("id") > 2, F.when(F.col("id") < 30_000, 7)).otherwise(9).cast("decimal(32,4)").alias("v"))
    rows = with_value_bucket(df, "v", 16, tiebreak=["id"])
    sizes = [r["count"] for r in rows.groupBy("_bucket").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 3 * 40_000 / 16
    out = bucketed_rank(rows, "v", [], "r")
    out = bucketed_running_share(out, "v", ["id"], "share", scale=4)
    ranks = {(r.v, r.r): r["count"] for r in out.groupBy("v", "r").count().collect()}
    # NULLs come first, then the three nines, then all sevens
    assert ranks == {(None, 1): 10_000, (9, 10_001): 3, (7, 10_004): 29_997}
    total, up_to = 3 * 9 + 29_997 * 7, 3 * 9 + 9_998 * 7
    assert out.where("id = 10000").first().share == round(Decimal(100 * up_to) / total, 2)


def test_ytd_keeps_later_dates_of_the_year(spark):
    rows = [("A", "S", dt.date(2026, 1, 1), "1"), ("A", "S", dt.date(2026, 12, 31), "2"),
            ("A", "S", dt.date(2025, 12, 31), "4")]
    out = rm.customer_revenue_ytd(_fact(spark, rows), dt.datetime(2026, 7, 1)).first()
    assert out.ytd_net_revenue == Decimal("3")
    assert out.year == 2026


def test_retention_keeps_999_days(spark):
    as_of = dt.datetime(2026, 7, 1)
    df = spark.createDataFrame([(as_of - dt.timedelta(days=999),),
                                (as_of - dt.timedelta(days=1000),)], "t timestamp_ntz")
    assert staging.retention_filter(df, "t", as_of).count() == 1


def test_utilisation_bands(spark):
    df = spark.createDataFrame([(None,), (Decimal("0.50"),), (Decimal("0.75"),),
                                (Decimal("0.90"),), (Decimal("1.2"),)], "r decimal(5,4)")
    got = [r.b for r in df.select(exprs.band("r", staging.UTILISATION_BANDS, "low")
                                  .alias("b")).collect()]
    assert got == ["low", "medium", "high", "critical", "critical"]


def test_blank_segment_defaults(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("Strategic",), (" Strategic",),
                                ("\t",)], "s string")
    got = [r.s for r in df.select(exprs.blank_to_default("s").alias("s")).collect()]
    assert got == ["Unknown", "Unknown", "Unknown", "Strategic", " Strategic", "\t"]


def test_one_null_component_makes_gross_null(spark):
    raw = spark.createDataFrame(
        [("A", Decimal("1"), None, Decimal("1"), Decimal("1"), dt.date(2026, 6, 1))],
        "account_id string, gross_rev_input_tokens decimal(18,4), "
        "gross_rev_output_tokens decimal(18,4), gross_rev_cache_read_tokens decimal(18,4), "
        "gross_rev_cache_write_tokens decimal(18,4), revenue_date date")
    full = raw.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("product_sku", "string"), ("model_variant", "string"), ("inference_scope", "string"),
        ("region", "string"), ("savings_plan", "decimal(18,4)"),
        ("discount_amount", "decimal(18,4)"), ("currency_code", "string"),
        ("billing_type", "string"), ("snapshot_date", "date"), ("source_file", "string"),
        ("loaded_at", "timestamp_ntz")]])
    row = staging.stg_revenue_account_daily(full, dt.datetime(2026, 7, 1)).first()
    assert row.total_gross_revenue is None


def test_large_tpm_does_not_overflow(spark):
    raw = spark.createDataFrame(
        [("m", "global", "r", 0, 4_000_000, 90_000_000, None, None, None)],
        "model_variant string, inference_scope string, source_region string, "
        "requests_per_minute bigint, tokens_per_minute bigint, tokens_per_day bigint, "
        "snapshot_date date, source_file string, loaded_at timestamp_ntz")
    row = staging.stg_quota_default_rate_limits(raw).first()
    assert row.avg_tokens_per_request_limit is None
    assert row.tpd_to_tpm_ratio == Decimal("0.0156")


def test_round_ratio_matches_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_UP, localcontext
    from hypothesis import given, settings, strategies as st

    pairs = []

    @settings(max_examples=200, deadline=None)
    @given(st.integers(-10**15, 10**15), st.integers(-10**9, 10**9).filter(lambda d: d != 0))
    def collect(n, d):
        pairs.append((n, d))

    collect()
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r.r for r in df.select(exprs.round_ratio("n", "d", 2, factor=100).alias("r")).collect()]
    with localcontext() as ctx:
        ctx.prec = 60
        want = [(Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                for n, d in pairs]
    assert got == want


def test_forecast_extends_a_linear_trend(spark):
    from meterline.plans.analyses import revenue_forecast
    rows = [("m", dt.date(2026, month, 1), Decimal(100 * month)) for month in (1, 2, 3, 4)]
    monthly = spark.createDataFrame(rows, "model_variant string, month_start_date date, "
                                          "total_net_revenue decimal(32,4)")
    out = revenue_forecast(monthly, dt.datetime(2026, 7, 1), horizon=2).orderBy("forecast_month")
    got = [(r.forecast_month, r.forecast_net_revenue) for r in out.collect()]
    assert got == [(dt.date(2026, 5, 1), Decimal("500.00")), (dt.date(2026, 6, 1), Decimal("600.00"))]
