"""Type-2 dimension history (slowly changing dimensions).

Two strategies, as in the two tracked dimensions:

* by timestamp (customers): a new version opens when a newer update time is
  presented; its validity starts at that update time;
* by checked columns (model-region availability): a new version opens when a
  checked column changes, and keys that vanish from a load are closed; times
  are the load's run time.

Each comes twice: ``apply_*`` merges one load into a stored history (the
daily job), and ``replay_*`` builds the history of a whole sequence of loads
in one set-based pass (windows over the loads instead of one job per load).
Replaying all loads equals applying them one by one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.exprs import conform, ts_lit
from meterline.operators.incremental import latest_per_key_desc
from meterline.sources.schemas import BRONZE_DDL

CUSTOMER_TRACKED = ("account_id", "company_id", "company_name", "segment", "vertical",
                    "account_size", "is_active", "date_updated")
AVAILABILITY_TRACKED = ("model_variant", "source_region", "deployed_at", "is_active",
                        "snapshot_date", "source_file", "loaded_at")
AVAILABILITY_KEY = ("model_variant", "source_region")

CUSTOMER_HISTORY = (
    "account_id string, company_id string, company_name string, segment string, "
    "vertical string, account_size string, is_active boolean, date_updated timestamp_ntz, "
    "scd_id string, updated_at timestamp_ntz, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz")
CUSTOMER_HISTORY_BY_DAY = CUSTOMER_HISTORY + ", opened_on date, closed_on date"
CUSTOMER_HISTORY_OF_EXTRACTS = CUSTOMER_HISTORY + ", opened_on date"
MODEL_CONFIG_HISTORY = BRONZE_DDL["config_model_dimensions"] + (
    ", scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
AVAILABILITY_HISTORY = (
    "model_variant string, source_region string, deployed_at timestamp_ntz, "
    "is_active boolean, snapshot_date date, source_file string, loaded_at timestamp_ntz, "
    "scd_id string, updated_at timestamp_ntz, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz")


def join_shuffled(left: DataFrame, right: DataFrame, on, how: str) -> DataFrame:
    """Join two tables that both grow with the number of keys. A history is merged
    once per load, and sending one side to all tasks each time would add up."""
    return left.join(right.hint("merge"), on, how)


def scd_id(keys: Sequence[str], at: str) -> Column:
    """A version id: hash of the key and the version's start time."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("_null_")) for k in keys]
    return F.md5(F.concat_ws("|", *parts, F.col(at).cast("string")))


def _customer_order() -> list[Column]:
    return [F.col("loaded_at").desc_nulls_last(), F.col("date_updated").desc_nulls_last(),
            F.col("company_name").asc_nulls_last()]


# ---------------------------------------------------------------------------
# By timestamp

def replay_customer_history(customers: DataFrame) -> DataFrame:
    """Customer history from one load per calendar day of ``loaded_at``.

    A load presents each account's current row among rows loaded up to the
    end of its day. Rows loaded on a later day always win (greater
    ``loaded_at``), so the presented row changes only on days the account
    has new rows, and it is the best row of that day. A presented row opens
    a version exactly when its ``date_updated`` beats every earlier
    presented row of the account.
    """
    day_w = Window.partitionBy("account_id", "_day").orderBy(*_customer_order())
    presented = (customers.withColumn("_day", F.to_date("loaded_at"))
                 .withColumn("_rn", F.row_number().over(day_w)).where("_rn = 1"))
    acct = Window.partitionBy("account_id").orderBy("_day")
    earlier_max = F.max("date_updated").over(acct.rowsBetween(Window.unboundedPreceding, -1))
    versions = (presented.withColumn("_prev_max", earlier_max)
                .where(F.col("_prev_max").isNull() | (F.col("date_updated") > F.col("_prev_max"))))
    return _close_by_updated(versions)


def _close_by_updated(versions: DataFrame) -> DataFrame:
    w = Window.partitionBy("account_id").orderBy("date_updated")
    out = versions.withColumns({
        "updated_at": F.col("date_updated"),
        "valid_from": F.col("date_updated"),
        "valid_to": F.lead("date_updated").over(w),
    }).withColumn("scd_id", scd_id(["account_id"], "valid_from"))
    return conform(out, CUSTOMER_HISTORY)


def apply_customer_load(history: DataFrame | None, load: DataFrame) -> DataFrame:
    """Merge one load (current rows, one per account) into the history."""
    presented = load.select(*CUSTOMER_TRACKED)
    if history is None:
        return _close_by_updated(presented)
    open_v = history.where(F.col("valid_to").isNull()).select(
        "account_id", F.col("updated_at").alias("_open_updated"))
    newer = (join_shuffled(presented, open_v, "account_id", "left")
             .where(F.col("_open_updated").isNull()
                    | (F.col("date_updated") > F.col("_open_updated")))
             .select(*CUSTOMER_TRACKED))
    closed = (join_shuffled(history, newer.select("account_id", F.col("date_updated").alias("_new_from")),
                            "account_id", "left")
              .withColumn("valid_to", F.when(F.col("valid_to").isNull() & F.col("_new_from").isNotNull(),
                                             F.col("_new_from")).otherwise(F.col("valid_to")))
              .drop("_new_from"))
    opened = newer.withColumns({
        "updated_at": F.col("date_updated"), "valid_from": F.col("date_updated"),
        "valid_to": F.lit(None).cast("timestamp_ntz")}).withColumn(
        "scd_id", scd_id(["account_id"], "valid_from"))
    return conform(closed, CUSTOMER_HISTORY).unionByName(conform(opened, CUSTOMER_HISTORY))


def current_rows_up_to(customers: DataFrame, end: dt.datetime) -> DataFrame:
    """Each account's current row among rows loaded before ``end``."""
    w = Window.partitionBy("account_id").orderBy(*_customer_order())
    return (customers.where(F.col("loaded_at") < ts_lit(end))
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def apply_customer_day(history: DataFrame | None, customers: DataFrame, day: dt.date) -> DataFrame:
    """The history after the run of ``day``, which sees rows loaded up to its
    end, with the days whose runs opened and closed each version.

    Only rows loaded since the last day that opened a version are read: an
    account without any presents the row it presented then. A repeated run,
    also of an earlier day, changes nothing.
    """
    on_day = {"opened_on": F.lit(day), "closed_on": F.when(F.col("valid_to").isNotNull(), F.lit(day))}
    end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
    if history is None:
        return apply_customer_load(None, current_rows_up_to(customers, end)).withColumns(on_day)
    last = history.agg(F.max("opened_on")).first()[0]
    rows = customers if last is None else customers.where(F.col("loaded_at") >= ts_lit(last))
    known = history.select("scd_id", "opened_on", "closed_on")
    merged = apply_customer_load(history.drop("opened_on", "closed_on"), current_rows_up_to(rows, end))
    return (join_shuffled(merged, known, "scd_id", "left")
            .withColumns({c: F.coalesce(F.col(c), value) for c, value in on_day.items()})
            .select(*history.columns))


def apply_customer_extract(history: DataFrame | None, extract: DataFrame, day: dt.date) -> DataFrame:
    """The history after the full extract of ``day``, one row per existing account.

    Accounts are opened and updated as by :func:`apply_customer_load`; one that is
    missing from the extract is closed at the day's end, and one that returns is
    opened again. A version never begins before an earlier one of its account
    ended. The same extract again changes nothing.
    """
    end = ts_lit(dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1))
    presented = extract.select(*CUSTOMER_TRACKED)
    if history is None:
        history = extract.sparkSession.createDataFrame([], CUSTOMER_HISTORY_OF_EXTRACTS)
    is_open = F.col("valid_to").isNull()
    accounts = history.groupBy(F.col("account_id").alias("_account")).agg(
        F.max(F.greatest("valid_from", "valid_to")).alias("_boundary"),
        *(F.max(F.when(is_open, F.col(c))).alias(f"_open_{c}") for c in ("scd_id", "updated_at", "valid_from")))
    same_account = F.col("account_id").eqNullSafe(F.col("_account"))
    state = join_shuffled(presented.withColumn("_in_extract", F.lit(True)), accounts, same_account, "full").withColumns({
            "valid_from": F.greatest("date_updated", "_boundary"),
            "_opens": F.col("_in_extract").isNotNull() & (
                F.col("_open_scd_id").isNull()
                | F.coalesce(F.col("date_updated") > F.col("_open_updated_at"), F.lit(False)))})
    until = (F.when(F.col("_in_extract").isNull(), F.greatest(end, "_open_valid_from"))
             .when(F.col("_opens"), F.col("valid_from")))
    ended = state.where(F.col("_open_scd_id").isNotNull()).select(F.col("_open_scd_id").alias("scd_id"), until.alias("_until"))
    opened = state.where("_opens").withColumns({
        "updated_at": F.col("date_updated"), "opened_on": F.lit(day), "valid_to": F.lit(None).cast("timestamp_ntz"),
    }).withColumn("scd_id", scd_id(["account_id", "opened_on"], "valid_from"))
    closed = join_shuffled(history, ended, "scd_id", "left").withColumn("valid_to", F.coalesce("valid_to", "_until"))
    return conform(closed, CUSTOMER_HISTORY_OF_EXTRACTS).unionByName(conform(opened, CUSTOMER_HISTORY_OF_EXTRACTS))


# ---------------------------------------------------------------------------
# By checked columns

def replay_availability_history(availability: DataFrame,
                                check_cols: Sequence[str] = ("is_active",)) -> DataFrame:
    """Availability history from one load per ``snapshot_date``.

    A load runs at its snapshot date's midnight and presents that snapshot's
    rows. A key's version continues while the key is present in consecutive
    loads with unchanged checked columns; it closes at the run time of the
    first load where the key is absent or changed.
    """
    rows = (availability.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*AVAILABILITY_KEY, "snapshot_date")
        .orderBy(F.col("loaded_at").desc_nulls_last()))).where("_rn = 1").drop("_rn"))
    loads = (availability.select("snapshot_date").distinct()
             .withColumn("_load", F.dense_rank().over(Window.orderBy("snapshot_date"))))
    keyed = rows.join(loads, on="snapshot_date", how="inner")
    w = Window.partitionBy(*AVAILABILITY_KEY).orderBy("_load")
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = (F.lag("_load").over(w).isNull()
              | (F.lag("_load").over(w) != F.col("_load") - 1) | changed)
    marked = keyed.withColumn("_start", starts.cast("int"))
    marked = marked.withColumn("_version", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = marked.groupBy(*AVAILABILITY_KEY, "_version").agg(
        F.min_by(F.struct(*AVAILABILITY_TRACKED), F.col("_load")).alias("_first"),
        F.min("_load").alias("_from_load"), F.max("_load").alias("_to_load"))
    run_times = loads.select(F.col("_load"), F.col("snapshot_date").cast("timestamp_ntz")
                             .alias("_run_time"))
    out = (versions.select("_first.*", "_from_load", "_to_load")
           .join(run_times.withColumnRenamed("_load", "_from_load")
                 .withColumnRenamed("_run_time", "valid_from"), on="_from_load", how="left")
           .join(run_times.withColumn("_load", F.col("_load") - 1)
                 .withColumnRenamed("_load", "_to_load")
                 .withColumnRenamed("_run_time", "valid_to"), on="_to_load", how="left"))
    out = out.withColumn("updated_at", F.col("valid_from")).withColumn(
        "scd_id", scd_id(AVAILABILITY_KEY, "valid_from"))
    return conform(out, AVAILABILITY_HISTORY)


def apply_checked_load(history: DataFrame | None, load: DataFrame, run_time: dt.datetime, keys: Sequence[str],
                       ddl: str, check_cols: Sequence[str] | str = "all",
                       unwatched: Sequence[str] = ("snapshot_date", "source_file", "loaded_at")) -> DataFrame:
    """Merge one full load, run at ``run_time``, into a history with columns ``ddl``.

    A version closes when its key vanishes or a checked column changes, and a new
    one opens for a new or changed key. ``check_cols`` names the checked columns;
    "all" stands for every column but the keys and those in ``unwatched``. Of
    several rows with one key the one loaded last counts.
    """
    presented = latest_per_key_desc(load, keys, ["loaded_at"])
    if check_cols == "all":
        check_cols = [c for c in load.columns if c not in {*keys, *unwatched}]
    at = ts_lit(run_time)
    opened_cols = {"valid_from": at, "updated_at": at, "valid_to": F.lit(None).cast("timestamp_ntz")}

    def opened(rows: DataFrame) -> DataFrame:
        return conform(rows.withColumns(opened_cols).withColumn("scd_id", scd_id(keys, "valid_from")), ddl)

    if history is None:
        return opened(presented)
    o = history.where(F.col("valid_to").isNull()).alias("o")
    p = presented.withColumn("_in_load", F.lit(True)).alias("p")
    same_key = reduce(and_, (F.col(f"o.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys))
    same = reduce(and_, (F.col(f"o.{c}").eqNullSafe(F.col(f"p.{c}")) for c in check_cols), F.lit(True))
    both = join_shuffled(o, p, same_key, "full")
    known, in_load = F.col("o.scd_id").isNotNull(), F.col("p._in_load").isNotNull()
    to_close = both.where(known & (~in_load | ~same)).select("o.scd_id", F.lit(True).alias("_close"))
    to_open = both.where(in_load & (~known | ~same)).select("p.*")
    closed = join_shuffled(history, to_close, "scd_id", "left").withColumn(
        "valid_to", F.when(F.col("_close"), at).otherwise(F.col("valid_to")))
    return conform(closed, ddl).unionByName(opened(to_open))


def apply_availability_load(history: DataFrame | None, load: DataFrame, run_time: dt.datetime,
                            check_cols: Sequence[str] = ("is_active",)) -> DataFrame:
    """Merge one availability load run at ``run_time``."""
    return apply_checked_load(history, load.select(*AVAILABILITY_TRACKED), run_time, AVAILABILITY_KEY,
                              AVAILABILITY_HISTORY, check_cols)
