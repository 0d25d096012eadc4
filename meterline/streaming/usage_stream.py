"""Structured Streaming versions of the daily refresh.

Request logs and revenue files land as files; each stream reads them with the
declared schema, stages them with the batch staging functions, and keeps its
progress in a checkpoint folder, so a stopped query resumes where it left off.

Windowed aggregates use event-time watermarks to bound state. Per-minute usage
is written once, when a window closes; :func:`read_usage_minutes` adds the
windows that are still open from the stream's state. Error rates and breaches
are wanted early: their micro-batches append the windows they changed to a
change log (one partition per micro-batch, overwritten when it is replayed),
and :func:`read_latest` takes the latest rows of every key.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.exprs import conform, round_ratio
from meterline.operators import staging
from meterline.operators.incremental import apply_delete_insert, path_exists
from meterline.plans.facts import USAGE_MINUTE_KEY, revenue_daily_fact
from meterline.sources.schemas import bronze_schema

STREAM_USAGE_MINUTE = (
    "account_id string, model_variant string, model_type string, source_region string, "
    "inference_region string, inference_scope string, traffic_type string, "
    "minute_timestamp timestamp_ntz, request_count bigint, total_tokens bigint, "
    "error_count bigint")


def read_request_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 14,
                        table: str = "inference_user_token_usage_proprietary") -> DataFrame:
    """Raw request files landing below ``path`` (both logs share a schema),
    with a ``source_log`` column taken from each file's folder name."""
    return (spark.readStream.schema(bronze_schema(table))
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(path)
            .withColumn("_file", F.col("_metadata.file_path")))


def staged_request_stream(raw: DataFrame, as_of) -> DataFrame:
    """Stage a raw request stream; the log is named by the file's folder
    (``open_source`` or ``proprietary``)."""
    model_type = F.when(F.col("_file").contains("/open_source/"), F.lit("open_source")) \
        .otherwise(F.lit("proprietary"))
    # Watermarks need a zoned timestamp; the session zone is UTC, so the
    # instant equals the zone-less wall time.
    return staging.stg_token_usage(raw, as_of, model_type).withColumn(
        "event_time", F.col("event_timestamp").cast("timestamp"))


BATCH = "batch_id"


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of the log;
    a replayed batch overwrites its own partition."""
    (rows.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def read_latest(spark: SparkSession, path: str, keys: Sequence[str],
                ddl: str) -> DataFrame | None:
    """The current table of a change log with columns ``ddl``: for every key
    (NULL parts equal), the rows written by the latest batch that wrote it."""
    if not path_exists(spark, path):
        return None
    log = spark.read.schema(f"{ddl}, {BATCH} int").parquet(path)
    latest = F.max(BATCH).over(Window.partitionBy(*keys))
    return log.withColumn("_latest", latest).where(F.col(BATCH) == F.col("_latest")) \
        .drop("_latest", BATCH)


def _log_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, path, batch_id)
    return write


def start_usage_minute_stream(spark: SparkSession, source: str, table_path: str,
                              checkpoint: str, as_of, lateness: str = "10 minutes",
                              available_now: bool = True,
                              max_files_per_trigger: int = 14) -> StreamingQuery:
    """Per-minute usage from arriving request files, one-minute event-time
    windows, ``lateness`` of allowed delay. Each window is written once, when
    it closes; see :func:`read_usage_minutes`."""
    staged = staged_request_stream(read_request_stream(spark, source, max_files_per_trigger),
                                   as_of)
    counts = (staged.withWatermark("event_time", lateness)
              .groupBy(*[c for c in USAGE_MINUTE_KEY if c != "minute_timestamp"],
                       F.window("event_time", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("request_count"),
                   F.sum("total_tokens").alias("total_tokens"),
                   F.count_if(F.col("is_error")).alias("error_count"))
              .withColumn("minute_timestamp", F.col("w.start").cast("timestamp_ntz"))
              .drop("w"))
    writer = (conform(counts, STREAM_USAGE_MINUTE).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_log_to(table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def open_usage_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that the per-minute usage stream has counted but not yet
    closed, read from the state in its checkpoint folder."""
    # The state names its counts alike, so they are told apart by position.
    counts = F.col("value").cast("struct<request_count:bigint,total_tokens:bigint,error_count:bigint>")
    state = spark.read.format("statestore").load(checkpoint).select("key.*", counts.alias("counts"))
    keys = [c for c in USAGE_MINUTE_KEY if c != "minute_timestamp"]
    return conform(state.toDF(*keys, "w", "counts").select("*", "counts.*").withColumn(
        "minute_timestamp", F.col("w.start").cast("timestamp_ntz")), STREAM_USAGE_MINUTE)


def read_usage_minutes(spark: SparkSession, table_path: str, checkpoint: str) -> DataFrame:
    """Per-minute usage of everything the stopped stream has read: the stored,
    closed windows and those still open."""
    still_open = open_usage_windows(spark, checkpoint)
    if not path_exists(spark, table_path):
        return still_open
    closed = spark.read.schema(f"{STREAM_USAGE_MINUTE}, {BATCH} int").parquet(table_path)
    return closed.drop(BATCH).unionByName(still_open)


def newest_before_load(requests: DataFrame) -> DataFrame:
    """Per ``loaded_at``, the greatest event time among requests loaded
    strictly earlier (``newest``), NULL for the first load.

    The running maximum is taken within each hour of loads and over the hours
    before it, so no task sees more than an hour's distinct load times.
    """
    loads = (requests.groupBy("loaded_at").agg(F.max("event_timestamp").alias("of_load"))
             .withColumn("hour", F.date_trunc("hour", "loaded_at")))
    # One row per hour of the retention period.
    hours = loads.groupBy("hour").agg(F.max("of_load").alias("of_hour")).select(
        "hour", F.max("of_hour").over(Window.orderBy("hour").rowsBetween(
            Window.unboundedPreceding, -1)).alias("before_hour"))
    within = Window.partitionBy("hour").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    return (loads.withColumn("in_hour", F.max("of_load").over(within)).join(hours, "hour")
            .select("loaded_at", F.greatest("in_hour", "before_hour").alias("newest")))


STREAM_EXACTNESS = (
    "account_id string, model_variant string, model_type string, source_region string, "
    "inference_region string, inference_scope string, traffic_type string, "
    "minute_timestamp timestamp_ntz, fact_requests bigint, fact_tokens bigint, fact_errors bigint, "
    "on_time_requests bigint, must_match boolean, streamed_requests bigint, streamed_tokens bigint, "
    "streamed_errors bigint, rule_holds boolean")


def compare_stream_with_batch(requests: DataFrame, streamed: DataFrame,
                              lateness: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Streamed per-minute counts beside those of all staged ``requests``.

    A request is on time if its event is at most ``lateness`` behind the newest
    event loaded before it. The stream may leave out late requests and nothing
    else, so each of its counts lies between that of the on-time requests and
    the full one; ``rule_holds`` says so per row.
    """
    on_time = F.col("newest").isNull() | (F.col("event_timestamp") >= F.col("newest") - F.lit(lateness))
    error = F.col("is_error").cast("int")
    counts = (requests.join(newest_before_load(requests), "loaded_at")
              .groupBy(*USAGE_MINUTE_KEY)
              .agg(F.count(F.lit(1)).alias("fact_requests"), F.sum("total_tokens").alias("fact_tokens"),
                   F.sum(error).alias("fact_errors"), F.count_if(on_time).alias("on_time_requests"),
                   F.sum(F.when(on_time, F.col("total_tokens")).otherwise(0)).alias("on_time_tokens"),
                   F.sum(F.when(on_time, error).otherwise(0)).alias("on_time_errors")))
    other = streamed.select(
        *[F.col(c).alias(f"_{c}") for c in USAGE_MINUTE_KEY], F.col("request_count").alias("streamed_requests"),
        F.col("total_tokens").alias("streamed_tokens"), F.col("error_count").alias("streamed_errors"))
    same_key, holds = F.lit(True), F.lit(True)
    for c in USAGE_MINUTE_KEY:
        same_key = same_key & F.col(c).eqNullSafe(F.col(f"_{c}"))
    for c in ("requests", "tokens", "errors"):
        holds = holds & F.col(f"streamed_{c}").between(F.col(f"on_time_{c}"), F.col(f"fact_{c}"))
    return conform(counts.join(other, same_key, "left")
                   .fillna(0, subset=["streamed_requests", "streamed_tokens", "streamed_errors"])
                   .withColumns({"must_match": F.col("on_time_requests") == F.col("fact_requests"),
                                 "rule_holds": holds}), STREAM_EXACTNESS)


STREAM_HOURLY_ERROR_RATES = (
    "model_variant string, window_start timestamp_ntz, requests bigint, errors bigint, "
    "error_rate_pct decimal(28,2), is_hot boolean")


def start_hourly_error_rate_stream(spark: SparkSession, source: str, table_path: str,
                                   checkpoint: str, as_of, threshold_pct: int = 5,
                                   lateness: str = "1 hour", available_now: bool = True,
                                   max_files_per_trigger: int = 14) -> StreamingQuery:
    """Hourly error rates per model, flagging hours above ``threshold_pct``."""
    staged = staged_request_stream(read_request_stream(spark, source, max_files_per_trigger),
                                   as_of)
    hourly = (staged.withWatermark("event_time", lateness)
              .groupBy("model_variant", F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count_if(F.col("is_error")).alias("errors"))
              .withColumn("window_start", F.col("w.start").cast("timestamp_ntz")).drop("w"))
    rate = round_ratio("errors", "requests", 2, factor=100)
    rows = conform(hourly.withColumns({"error_rate_pct": rate, "is_hot": rate > threshold_pct}),
                   STREAM_HOURLY_ERROR_RATES)
    writer = (rows.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_log_to(table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


STREAM_RATE_LIMIT_BREACHES = (
    "account_id string, model_variant string, inference_scope string, source_region string, "
    "minute_timestamp timestamp_ntz, requests bigint, rpm_limit bigint, excess bigint")

RATE_ROUTE = ("account_id", "model_variant", "inference_scope", "source_region")


def start_rate_limit_breach_stream(spark: SparkSession, source: str, limits: DataFrame,
                                   table_path: str, checkpoint: str, as_of,
                                   lateness: str = "10 minutes", available_now: bool = True,
                                   max_files_per_trigger: int = 14) -> StreamingQuery:
    """Route-minutes whose requests exceed the route's effective RPM limit.

    ``limits`` is a stored table with one row per route. Requests are counted
    first, so each micro-batch looks up its changed route-minutes only.
    """
    staged = staged_request_stream(read_request_stream(spark, source, max_files_per_trigger),
                                   as_of)
    lim = limits.where(F.col("rpm_limit").isNotNull()).select(*RATE_ROUTE, "rpm_limit")
    rows = (staged.withWatermark("event_time", lateness)
            .groupBy(*RATE_ROUTE, F.window("event_time", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .withColumn("minute_timestamp", F.col("w.start").cast("timestamp_ntz")).drop("w"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Counts only grow, so a breach stays a breach.
        excess = F.col("requests") - F.col("rpm_limit")
        breaches = batch.join(lim, list(RATE_ROUTE)).withColumn("excess", excess).where("excess > 0")
        append_batch(conform(breaches, STREAM_RATE_LIMIT_BREACHES), table_path, batch_id)
    writer = (rows.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _first_copies(rows: pa.Table) -> pa.Table:
    """The row of every ``_key`` that was loaded first."""
    rows = rows.take(pc.sort_indices(rows, [("_key", "ascending"), ("loaded_at", "ascending")]))
    keys = rows["_key"].combine_chunks()
    first = pa.concat_arrays([pa.array([True]), pc.not_equal(keys[1:], keys[:-1])])
    return rows.filter(first)


def start_dedup_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       delay: dt.timedelta = dt.timedelta(days=7), available_now: bool = True,
                       max_files_per_trigger: int = 14, groups: int = 64) -> StreamingQuery:
    """Pass each request id through once: its first copy (smallest
    ``loaded_at``); rows without a request id pass through unchanged.

    A micro-batch is reduced to its first copy per id, in hash groups. The stream's
    state then holds every id that has passed until ``delay`` after its load time,
    so a later copy is dropped without reading what was written; requests are
    expected in the order of their load times, and one that comes over ``delay``
    behind the newest is dropped. Output partitions are keyed by batch id and
    overwritten, so a replayed batch writes its rows once. For many ids, keep the
    state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    raw = read_request_stream(spark, source, max_files_per_trigger).drop("_file")
    keyed = raw.withColumn("_key", F.coalesce("request_id", F.uuid()))
    first = keyed.groupBy(F.pmod(F.xxhash64("_key"), F.lit(groups)).alias("_group")).applyInArrow(
        _first_copies, keyed.schema)
    once = (first.withColumn("_loaded", F.col("loaded_at").cast("timestamp"))
            .withWatermark("_loaded", f"{int(delay.total_seconds())} seconds")
            .dropDuplicatesWithinWatermark(["_key"]).drop("_key", "_loaded"))
    writer = once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_log_to(table_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


REVENUE_FULL_GRAIN = ("account_id", "product_sku", "model_variant", "inference_scope",
                      "source_region", "billing_type", "currency_code", "revenue_date")
RAW_FULL_GRAIN = tuple("region" if c == "source_region" else c for c in REVENUE_FULL_GRAIN)


def start_revenue_refresh_stream(spark: SparkSession, source: str, customers: DataFrame,
                                 models: DataFrame, regions: DataFrame, table_path: str,
                                 checkpoint: str, as_of, available_now: bool = True,
                                 max_files_per_trigger: int = 100) -> StreamingQuery:
    """Apply arriving revenue files, in arrival order, to the stored daily
    revenue fact, partitioned by month: each batch removes the stored rows whose
    full grain (NULL parts equal) it holds, then adds its own. A replayed batch
    leaves the same rows."""
    raw = (spark.readStream.schema(bronze_schema("revenue_account_daily"))
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .option("recursiveFileLookup", "true").parquet(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Files arrive in ascending source_file order (rows without a file name
        # last); of several files in one batch, the last file holding a grain
        # wins.
        order = F.struct(F.col("source_file").isNull().alias("n"),
                         F.col("source_file").alias("f"))
        latest = F.max(order).over(Window.partitionBy(*RAW_FULL_GRAIN))
        batch = batch.withColumn("_latest", latest).where(
            order.eqNullSafe(F.col("_latest"))).drop("_latest")
        fact = revenue_daily_fact(staging.stg_revenue_account_daily(batch, as_of),
                                  customers, models, regions)
        apply_delete_insert(fact.sparkSession, table_path,
                            fact.withColumn("revenue_month", F.trunc("revenue_date", "month")),
                            REVENUE_FULL_GRAIN, ["revenue_month"])

    writer = (raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
