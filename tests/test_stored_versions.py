"""Histories are stored as versions, and every snapshot is applied."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators.history import apply_availability_load
from meterline.operators.incremental import latest_version, write_version
from meterline.plans.pipeline import unapplied_snapshots


def test_interrupted_write_leaves_the_last_version(spark, scratch):
    path = f"{scratch}/history"
    assert latest_version(spark, path) is None
    write_version(spark.range(3), path)
    current = spark.read.parquet(latest_version(spark, path))
    failing = current.repartition(2).select(F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        write_version(failing, path)
    assert spark.read.parquet(latest_version(spark, path)).count() == 3
    write_version(current.union(current), path)
    assert spark.read.parquet(latest_version(spark, path)).count() == 6


def test_each_missed_snapshot_is_applied(spark):
    days = [dt.date(2026, month, 1) for month in (4, 5, 6)]
    loads = spark.createDataFrame(
        [("m", "r", None, active, day, "f", dt.datetime.combine(day, dt.time())) for day, active in zip(days, (True, False, True))],
        "model_variant string, source_region string, deployed_at timestamp_ntz, is_active boolean, snapshot_date date, "
        "source_file string, loaded_at timestamp_ntz")
    assert unapplied_snapshots(None, loads) == days
    state = None
    for day in days[:2]:
        state = apply_availability_load(state, loads.where(F.col("snapshot_date") == F.lit(day)),
                                        dt.datetime.combine(day, dt.time()))
    assert unapplied_snapshots(state, loads) == days[1:]
