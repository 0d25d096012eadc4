"""Streams over small made-up request files: windows equal the batch roll-up,
a restart resumes without double counting, and re-deliveries pass once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meterline.plans.facts import rollup_minutes
from meterline.operators import staging
from meterline.sources.schemas import BRONZE_DDL
from meterline.streaming import usage_stream as us

AS_OF = dt.datetime(2026, 7, 1)
DDL = BRONZE_DDL["inference_user_token_usage_proprietary"]


def _requests(spark, rows):
    # made-up requests: (id, account, minute offset, load day, error)
    base = dt.datetime(2026, 6, 1, 12, 0)
    full = [(rid, acct, "api", "m1", 10, 5, None, 2, "r1", "r1", "global", "standard", 20,
             "429" if err else None, base + dt.timedelta(minutes=off, seconds=7),
             base + dt.timedelta(minutes=off), base + dt.timedelta(days=day))
            for rid, acct, off, day, err in rows]
    return spark.createDataFrame(full, DDL)


def _land(df, path):
    df.write.mode("append").parquet(path)


def test_minute_stream_equals_batch_across_a_restart(spark, scratch):
    first = _requests(spark, [("R1", "A", 0, 0, False), ("R2", "A", 0, 0, True),
                              ("R3", "B", 1, 0, False)])
    later = _requests(spark, [("R4", "A", 0, 1, False), ("R5", "B", 2, 1, False)])
    src, table, ckpt = f"{scratch}/src/proprietary", f"{scratch}/table", f"{scratch}/ckpt"
    _land(first, f"{src}/day=1")
    us.start_usage_minute_stream(spark, f"{scratch}/src", table, ckpt, AS_OF).awaitTermination()
    _land(later, f"{src}/day=2")
    us.start_usage_minute_stream(spark, f"{scratch}/src", table, ckpt, AS_OF).awaitTermination()
    got = us.read_usage_minutes(spark, table, ckpt)
    staged = staging.stg_token_usage(first.unionByName(later), AS_OF, "proprietary")
    batch = rollup_minutes(staged)
    cols = ["account_id", "minute_timestamp", "request_count", "total_tokens", "error_count"]
    assert sorted(got.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    a_first = got.where((F.col("account_id") == "A")).first()
    assert (a_first.request_count, a_first.error_count) == (3, 1)
    report = us.compare_stream_with_batch(staged, got).collect()
    assert len(report) == 3 and all(r.must_match and r.rule_holds for r in report)


def test_windows_are_written_once_when_they_close(spark, scratch):
    # made-up requests: the second file's event is an hour later and closes the
    # first window; the third file's comes too late for it
    src, table, ckpt = f"{scratch}/src/proprietary", f"{scratch}/table", f"{scratch}/ckpt"
    files = [_requests(spark, [row]) for row in (
        ("R1", "A", 0, 0, False), ("R2", "A", 60, 1, False), ("R3", "A", 0, 2, True))]
    for day, rows in enumerate(files):
        _land(rows, f"{src}/day={day}")
        us.start_usage_minute_stream(spark, f"{scratch}/src", table, ckpt, AS_OF).awaitTermination()
    closed = spark.read.parquet(table).collect()
    assert [(r.request_count, r.error_count) for r in closed] == [(1, 0)]
    got = us.read_usage_minutes(spark, table, ckpt)
    assert got.count() == 2
    staged = staging.stg_token_usage(files[0].union(files[1]).union(files[2]), AS_OF, "proprietary")
    report = sorted((r.fact_requests, r.on_time_requests, r.streamed_requests, r.must_match, r.rule_holds)
                    for r in us.compare_stream_with_batch(staged, got).collect())
    assert report == [(1, 1, 1, True, True), (2, 1, 1, False, True)]


def test_revenue_batches_replace_stored_rows(spark, scratch):
    # made-up revenue: the second file restates one of the first file's two rows
    ddl = BRONZE_DDL["revenue_account_daily"]
    columns = spark.createDataFrame([], ddl).columns
    def rows(name, amounts):
        return spark.createDataFrame([tuple({
            "account_id": account, "model_variant": "m1", "region": "r1", "product_sku": "s",
            "gross_rev_input_tokens": Decimal(amount), "gross_rev_output_tokens": Decimal(0),
            "revenue_date": dt.date(2026, 6, 1), "source_file": name}.get(c) for c in columns)
            for account, amount in amounts], ddl)
    customers = staging.stg_customer_details(spark.createDataFrame([], BRONZE_DDL["customer_details"]))
    models = staging.stg_config_model_dimensions(spark.createDataFrame([], BRONZE_DDL["config_model_dimensions"]))
    regions = spark.createDataFrame([], BRONZE_DDL["region_mapping"])
    for batch in (rows("a", [("A", 1), ("B", 2)]), rows("b", [("A", 5), ("A", 5)])):
        _land(batch, f"{scratch}/src")
        us.start_revenue_refresh_stream(spark, f"{scratch}/src", customers, models, regions,
                                        f"{scratch}/fact", f"{scratch}/ckpt", AS_OF).awaitTermination()
    stored = spark.read.parquet(f"{scratch}/fact").collect()
    assert sorted((r.account_id, int(r.gross_rev_input_tokens)) for r in stored) == [("A", 5), ("A", 5), ("B", 2)]


def test_dedup_stream_keeps_the_first_copy(spark, scratch):
    rows = [("R1", "A", 0, 0, False), ("R1", "A", 0, 2, False), ("R2", "B", 1, 0, False)]
    src = f"{scratch}/src/proprietary"
    table, ckpt = f"{scratch}/dedup", f"{scratch}/ckpt"
    # the re-delivery lands after the first run; the restarted stream drops it
    _land(_requests(spark, rows[:1] + rows[2:]), f"{src}/day=1")
    us.start_dedup_stream(spark, f"{scratch}/src", table, ckpt).awaitTermination()
    _land(_requests(spark, rows[1:2]), f"{src}/day=2")
    us.start_dedup_stream(spark, f"{scratch}/src", table, ckpt).awaitTermination()
    out = spark.read.parquet(table)
    assert out.count() == 2
    assert out.where("request_id = 'R1'").first().loaded_at == dt.datetime(2026, 6, 1, 12, 0)


def test_dedup_state_outlives_restarts_without_its_output(spark, scratch):
    # made-up requests: copies in one batch, in later batches, and rows without an id
    days = [[("R1", "A", 0, 1, False), ("R1", "A", 0, 0, False), (None, "B", 0, 0, False), (None, "B", 0, 0, False)],
            [("R1", "A", 0, 3, False), ("R2", "A", 0, 3, False)], [("R2", "A", 0, 6, False), ("R3", "A", 0, 6, False)]]
    found = []
    for number, rows in enumerate(days):
        _land(_requests(spark, rows), f"{scratch}/src/proprietary/day={number}")
        # each run writes elsewhere, so only the checkpoint can tell what has passed
        us.start_dedup_stream(spark, f"{scratch}/src", f"{scratch}/out{number}", f"{scratch}/ckpt").awaitTermination()
        found.append(sorted((r.request_id or "", r.loaded_at.day) for r in spark.read.parquet(f"{scratch}/out{number}").collect()))
    assert found == [[("", 1), ("", 1), ("R1", 1)], [("R2", 4)], [("R3", 7)]]
