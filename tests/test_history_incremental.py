"""Dimension history and incremental loads on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators import arrivals, history
from meterline.operators import incremental as inc

CUSTOMER_DDL = ("account_id string, company_id string, company_name string, segment string, "
                "vertical string, account_size string, is_active boolean, "
                "date_updated timestamp_ntz, loaded_at timestamp_ntz")


def _customers(spark, rows):
    return spark.createDataFrame(
        [(a, "C", name, seg, "V", "SMB", True, upd, load) for a, name, seg, upd, load in rows],
        CUSTOMER_DDL)


def test_customer_history_opens_on_newer_update_only(spark):
    d = dt.datetime
    rows = [
        ("A", "Acme", "SMB", d(2026, 1, 1), d(2026, 1, 2, 8)),
        ("A", "Acme", "Ent", d(2026, 1, 1), d(2026, 1, 3, 8)),   # same update time: ignored
        ("A", "Acme", "Ent", d(2026, 2, 1), d(2026, 2, 2, 8)),   # newer: new version
        ("A", "Acme", "Old", d(2025, 1, 1), d(2026, 3, 1, 8)),   # older: ignored
        ("B", "Bee", "SMB", d(2026, 1, 5), d(2026, 1, 6, 8)),
    ]
    out = history.replay_customer_history(_customers(spark, rows)).orderBy("account_id",
                                                                          "valid_from")
    got = [(r.account_id, r.segment, r.valid_from, r.valid_to) for r in out.collect()]
    assert got == [("A", "SMB", d(2026, 1, 1), d(2026, 2, 1)),
                   ("A", "Ent", d(2026, 2, 1), None),
                   ("B", "SMB", d(2026, 1, 5), None)]


def test_replaying_loads_equals_applying_them_in_turn(spark):
    d = dt.datetime
    rows = [(f"A{i % 4}", f"n{i}", f"s{i % 3}", d(2026, 1, 1 + i % 5), d(2026, 1, 1 + i, 9))
            for i in range(12)]
    customers = _customers(spark, rows)
    hist = None
    for day in sorted({r[4].date() for r in rows}):
        end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        load = history.current_rows_up_to(customers, end)
        # each load's history is checkpointed, as the daily job stores it
        hist = history.apply_customer_load(hist, load).checkpoint()
    cols = ["account_id", "segment", "valid_from", "valid_to"]
    assert sorted(hist.select(*cols).collect()) == sorted(
        history.replay_customer_history(customers).select(*cols).collect())


def test_availability_history_closes_vanished_keys(spark):
    ddl = ("model_variant string, source_region string, deployed_at timestamp_ntz, "
           "is_active boolean, snapshot_date date, source_file string, loaded_at timestamp_ntz")
    s1, s2, s3 = dt.date(2026, 4, 1), dt.date(2026, 5, 1), dt.date(2026, 6, 1)
    rows = [("m", "r1", None, True, s1, "f", None), ("m", "r1", None, True, s1, "f", None),
            ("m", "r2", None, True, s1, "f", None),
            ("m", "r1", None, False, s2, "f", None),
            ("m", "r1", None, False, s3, "f", None), ("m", "r2", None, True, s3, "f", None)]
    out = history.replay_availability_history(spark.createDataFrame(rows, ddl))
    got = sorted((r.source_region, r.is_active, r.valid_from, r.valid_to) for r in out.collect())

    def t(x):
        return dt.datetime.combine(x, dt.time())
    assert got == [("r1", False, t(s2), None), ("r1", True, t(s1), t(s2)),
                   ("r2", True, t(s1), t(s2)), ("r2", True, t(s3), None)]


def test_delete_insert_replaces_groups_without_dedup(spark):
    ddl = "k string, v int"
    target = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], ddl)
    batch = spark.createDataFrame([("a", 10), ("a", 11), ("a", 12), (None, 5)], ddl)
    got = sorted(inc.delete_insert(target, batch, ["k"]).collect(), key=lambda r: (r.k is None, r.k or "", r.v))
    assert [(r.k, r.v) for r in got] == [("a", 10), ("a", 11), ("a", 12), ("b", 3), (None, 5)]


def test_lookback_keeps_rows_within_seven_days(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 15),), (dt.date(2026, 3, 10),),
                                (dt.date(2026, 3, 6),)], "d date")
    kept = inc.lookback_window(df, dt.date(2026, 3, 14), "d", dt.timedelta(days=7))
    assert sorted(r.d for r in kept.collect()) == [dt.date(2026, 3, 10), dt.date(2026, 3, 15)]
    assert inc.lookback_window(df, None, "d", dt.timedelta(days=7)).count() == 3


def test_after_high_water_mark_drops_late_rows(spark):
    df = spark.createDataFrame([(1,), (5,), (6,)], "m int")
    assert [r.m for r in inc.after_high_water_mark(df, 5, "m").collect()] == [6]


def test_partition_replace_touches_only_batch_partitions(spark, scratch):
    path = f"{scratch}/t"
    ddl = "day date, k string, v int"
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    inc.write_table(spark.createDataFrame([(d1, "a", 1), (d2, "b", 2)], ddl), path, ["day"])
    batch = spark.createDataFrame([(d2, "b", 20), (d2, "c", 30)], ddl)
    for _ in range(2):  # a rerun changes nothing
        inc.apply_delete_insert(spark, path, batch, ["k"], ["day"])
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a", 1), ("b", 20), ("c", 30)]


def test_a_first_batch_without_rows_leaves_the_table_open_to_later_ones(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "month int, k string")
    path = f"{scratch}/t"
    for batch in (rows.limit(0), rows, rows.where("month = 2")):
        inc.apply_delete_insert(spark, path, batch, ["k"], ["month"])
    assert sorted((r.month, r.k) for r in inc.read_table(spark, path).collect()) == [(1, "a"), (2, "b")]


def test_new_columns_are_null_for_old_rows(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1,)], "a int").write.parquet(path)
    spark.createDataFrame([(2, "x")], "a int, b string").write.mode("append").parquet(path)
    got = sorted(spark.read.option("mergeSchema", "true").parquet(path).select("a", "b")
                 .collect())
    assert [(r.a, r.b) for r in got] == [(1, None), (2, "x")]
    assert inc.append_new_columns(spark.createDataFrame([(1,)], "a int"),
                                  spark.createDataFrame([(2, "x")], "a int, b string")) \
        .where(F.col("b").isNull()).count() == 1


def test_history_laws_on_the_tables(spark, data_dir):
    import os
    from pyspark.sql import Window
    from meterline import jobs
    root = os.path.join(data_dir, "odd")
    for hist, key in ((jobs.customer_history_snapshot(spark, root), ["account_id"]),
                      (jobs.availability_history_snapshot(spark, root),
                       ["model_variant", "source_region"])):
        w = Window.partitionBy(*key).orderBy("valid_from")
        nxt = hist.withColumn("_next_from", F.lead("valid_from").over(w))
        # versions of a key never overlap
        assert nxt.where(F.col("valid_to").isNull() & F.col("_next_from").isNotNull()).count() == 0
        assert nxt.where(F.col("_next_from") < F.col("valid_to")).count() == 0
        assert hist.groupBy("scd_id").count().where("count > 1").count() == 0
    cust = jobs.customer_history_snapshot(spark, root)
    opened = cust.where(F.col("valid_to").isNull()).groupBy("account_id").count()
    assert opened.where("count <> 1").count() == 0
    assert opened.count() == cust.select("account_id").distinct().count()


def test_daily_runs_give_the_replayed_history(spark, scratch, data_dir):
    import os
    from meterline.plans import pipeline
    from meterline.sources.bronze import Bronze
    customers = Bronze(spark, os.path.join(data_dir, "odd")).customer_details
    days = sorted(r[0] for r in customers.select(F.to_date("loaded_at")).distinct().collect())
    for day in days:
        pipeline.update_customer_history(spark, customers, scratch, day)
    stored = pipeline.read_history(spark, scratch)
    cols = ["account_id", "segment", "valid_from", "valid_to"]
    replayed = history.replay_customer_history(customers)
    assert sorted(map(str, stored.select(*cols).collect())) == sorted(map(str, replayed.select(*cols).collect()))
    assert stored.where(F.col("valid_to").isNull() != F.col("closed_on").isNull()).count() == 0
    assert stored.where("closed_on <= opened_on").count() == 0
    for day in (days[-1], days[0]):  # repeated runs change nothing
        pipeline.update_customer_history(spark, customers, scratch, day)
    assert sorted(map(str, pipeline.read_history(spark, scratch).collect())) == sorted(map(str, stored.collect()))


def test_an_interrupted_version_is_not_read(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/00000000000000000001")
    os_folder = f"{scratch}/00000000000000000002"  # a write that broke off left no _SUCCESS
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(os_folder)
    assert spark.read.parquet(inc.latest_version(spark, scratch)).count() == 3


def test_any_changed_setting_opens_a_version(spark, scratch):
    from meterline.plans import pipeline
    from meterline.sources.schemas import BRONZE_DDL
    ddl = BRONZE_DDL["config_model_dimensions"]
    columns = spark.createDataFrame([], ddl).columns
    def rows(*settings):  # made-up models: (name, month, endpoint, replicas, file)
        return spark.createDataFrame([tuple(
            {"model_variant": m, "snapshot_date": dt.date(2026, month, 1), "endpoint": e, "replicas": r, "source_file": f,
             "loaded_at": dt.datetime(2026, month, 1)}.get(c) for c in columns) for m, month, e, r, f in settings], ddl)
    models = rows(("a", 1, "x", 1, "f1"), ("a", 1, "x", 1, "f1"), ("b", 1, None, 1, "f1"), ("a", 2, "x", 1, "f2"),
                  ("b", 2, "y", 1, "f2"), ("c", 2, None, None, "f2"), ("a", 3, "x", 2, "f3"), ("b", 3, "y", 1, "f3"),
                  ("a", 4, "x", 2, "f4"), ("c", 4, None, None, "f4"))
    for _ in range(2):  # a repeated run changes nothing
        found = pipeline.update_model_config_history(spark, models, scratch).collect()
        assert sorted((r.model_variant, r.valid_from.month, r.valid_to and r.valid_to.month, r.source_file) for r in found) == [
            ("a", 1, 3, "f1"), ("a", 3, None, "f3"), ("b", 1, 2, "f1"), ("b", 2, 4, "f2"), ("c", 2, 3, "f2"), ("c", 4, None, "f4")]
        assert len({r.scd_id for r in found}) == len(found)


def test_full_extracts_close_and_reopen_accounts(spark, scratch):
    from meterline.plans import pipeline
    d = dt.datetime
    extracts = {1: [("A", d(2026, 1, 1)), ("B", d(2025, 5, 1)), ("C", None)], 2: [("A", d(2026, 1, 1))],
                3: [("A", d(2026, 1, 2, 9)), ("B", d(2025, 5, 1)), ("C", None)], 4: [("B", d(2026, 1, 3))]}
    for day in (1, 2, 3, 4, 4):
        extract = _customers(spark, [(a, a, "SMB", at, d(2026, 1, day)) for a, at in extracts[day]])
        pipeline.update_customer_history_from_extract(spark, extract, scratch, dt.date(2026, 1, day))
    found = sorted((r.account_id, r.opened_on.day, r.valid_from and str(r.valid_from), r.valid_to and str(r.valid_to))
                   for r in pipeline.read_history(spark, scratch).collect())
    assert found == [
        ("A", 1, "2026-01-01 00:00:00", "2026-01-02 09:00:00"), ("A", 3, "2026-01-02 09:00:00", "2026-01-05 00:00:00"),
        # B vanished on the second day and came back with an old update time
        ("B", 1, "2025-05-01 00:00:00", "2026-01-03 00:00:00"), ("B", 3, "2026-01-03 00:00:00", "2026-01-03 00:00:00"),
        ("B", 4, "2026-01-03 00:00:00", None),
        ("C", 1, None, "2026-01-03 00:00:00"), ("C", 3, "2026-01-03 00:00:00", "2026-01-05 00:00:00")]


def test_extracts_are_merged_without_sending_a_side_to_every_task(spark, scratch, capsys):
    rows = _customers(spark, [("A", "Acme", "SMB", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2, 8))])
    day = dt.date(2026, 1, 2)
    history.apply_customer_extract(None, rows, day).write.parquet(f"{scratch}/h")
    history.apply_customer_extract(spark.read.parquet(f"{scratch}/h"), rows, day).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_daily_loads_are_merged_without_sending_a_side_to_every_task(spark, scratch, capsys):
    rows = _customers(spark, [("A", "Acme", "SMB", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2, 8))])
    day = dt.date(2026, 1, 2)
    history.apply_customer_day(None, rows, day).write.parquet(f"{scratch}/h")
    history.apply_customer_day(spark.read.parquet(f"{scratch}/h"), rows, day).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_a_merge_opens_only_touched_partitions(spark, scratch):
    path, ddl = f"{scratch}/t", "day date, part string, v int"
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    inc.write_table(spark.createDataFrame([(d, p, 1) for d in (*days, None) for p in ("x", None)], ddl), path, ["day"])
    stored = spark.read.parquet(path)
    for batch in ([(days[1], "x", 2)], [(None, "x", 2), (days[0], "x", 2)]):
        rows = inc.touched_partition_rows(stored, spark.createDataFrame(batch, ddl), ["day"])
        assert {r.day for r in rows.collect()} == {r[0] for r in batch}
        plan = rows._jdf.queryExecution().executedPlan().toString()
        filters = next(line for line in plan.splitlines() if "PartitionFilters" in line)
        assert str(batch[-1][0].toordinal() - dt.date(1970, 1, 1).toordinal()) in filters or str(batch[-1][0]) in filters
        assert "Join" not in plan
    inc.apply_delete_insert(spark, path, spark.createDataFrame([(None, "x", 5)], ddl), ["part"], ["day"])
    assert sorted(r.v for r in spark.read.parquet(path).where("day is null").collect()) == [1, 5]


def test_another_layout_is_refused(spark, scratch):
    path, ddl = f"{scratch}/t", "month date, day date, v int"
    day = dt.date(2026, 1, 2)
    rows = spark.createDataFrame([(day.replace(day=1), day, 1)], ddl)
    inc.write_table(rows, path, ["month"])
    assert inc.stored_layout(spark, path) == ["month"]
    for write in (lambda: inc.overwrite_partitions(spark, path, rows, ["day"]),
                  lambda: inc.apply_delete_insert(spark, path, rows, ["v"], ["day"])):
        with pytest.raises(inc.LayoutError, match="month"):
            write()
    assert spark.read.parquet(path).count() == 1


def test_ledger_names_the_dates_that_got_late_rows(spark, scratch):
    # made-up arrivals: (event day, load day)
    def loaded(*rows):
        return spark.createDataFrame([(dt.date(2026, 1, e), dt.datetime(2026, 1, l)) for e, l in rows],
                                     "day date, loaded_at timestamp_ntz")
    path, first = f"{scratch}/ledger", [(1, 2), (2, 3), (20, 20)]
    arrived = arrivals.new_arrivals(spark, path, "s", loaded(*first), "day")
    assert arrivals.late_dates(arrived, None) == []
    arrivals.record_arrivals(arrived, path)
    everything = loaded(*first, (1, 21), (1, 22), (19, 21), (21, 21))
    again = arrivals.new_arrivals(spark, path, "s", everything, "day")
    assert {(r.event_date.day, r.row_count) for r in again.collect()} == {(1, 2), (19, 1), (21, 1)}
    assert arrivals.late_dates(again, dt.date(2026, 1, 13)) == [dt.date(2026, 1, 1)]
    arrivals.record_arrivals(again, path)
    assert arrivals.new_arrivals(spark, path, "s", everything, "day").count() == 0
    assert arrivals.new_arrivals(spark, path, "other", everything, "day").count() == 5


@pytest.mark.parametrize("layout", ["day", "month"])
def test_backfill_rewrites_only_the_dates_that_lack_rows(spark, scratch, layout, monkeypatch):
    from meterline.plans import facts
    from meterline.plans.backfill import repair_late_dates
    path = f"{scratch}/fact"
    rows = [("a", 1), ("b", 1), ("c", 2), ("d", 3)]  # made-up rows: (key, day)
    source = spark.createDataFrame([(k, dt.date(2026, 1, d)) for k, d in rows], "k string, day date")
    monkeypatch.setitem(facts.PERIODS, "month", "trunc(day, 'MM')")
    inc.write_table(source.where("k in ('a', 'c')").withColumn("month", F.trunc("day", "month")), path, [layout])
    def repair():
        return repair_late_dates(spark, "fact", path, "day", F.lit(1), source, "day",
                                 lambda late: late)
    found = sorted((r.fact_date.day, r.rows_before, r.rows_added) for r in repair().collect())
    assert found == [(1, 1, 1), (3, 0, 1)]
    assert sorted((r.k, r.day.day) for r in spark.read.parquet(path).collect()) == rows
    assert repair().count() == 0
