"""Dimension lookups and the star join that enriches facts.

Facts (requests, revenue rows) grow without bound; the model configuration
and the region seed are small lookups, and the customer dimension grows with
the business. None of the joins carries a broadcast hint: the optimizer
broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks
the measured size at run time, so a lookup that outgrows the threshold falls
back to a shuffle join (with skew splitting) instead of being shipped to
every executor. Explicit broadcasts are kept for tables whose size is bounded
by construction (one row per value bucket).
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.exprs import as_datetime, date_lit

def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order``.

    ``row_number() == 1`` lets Spark apply a per-partition group limit before
    the shuffle, so only candidate rows cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def current_customers(customers: DataFrame) -> DataFrame:
    """Each account's current customer row: greatest ``loaded_at``, then
    greatest ``date_updated``, then smallest ``company_name``."""
    return latest_per_key(customers, ["account_id"], [
        F.col("loaded_at").desc_nulls_last(),
        F.col("date_updated").desc_nulls_last(),
        F.col("company_name").asc_nulls_last(),
    ])


def latest_model_config(models: DataFrame) -> DataFrame:
    """Each model's row of its latest configuration snapshot.

    Rows of one model and snapshot are copies of one record, so any of them
    stands for the snapshot.
    """
    return latest_per_key(models, ["model_variant"], [
        F.col("snapshot_date").desc_nulls_last(), F.col("loaded_at").desc_nulls_last()])


def enrich_dimensions(fact: DataFrame, customers: DataFrame | None, models: DataFrame,
                      regions: DataFrame, customer_cols: Sequence[str] = (),
                      customer_default: str | None = None) -> DataFrame:
    """Left-join customer, model and region attributes onto a fact.

    ``customers`` must hold one row per account, ``models`` one per model
    variant and ``regions`` one per source region, so no fact row is
    duplicated or lost. Keys match exactly. With ``customer_default`` set, a
    missing customer attribute becomes that text.
    """
    out = fact
    if customers is not None:
        cust = customers.select("account_id", *customer_cols)
        out = out.join(cust, on="account_id", how="left")
        if customer_default is not None:
            out = out.withColumns({
                c: F.coalesce(F.col(c), F.lit(customer_default)) for c in customer_cols})
    model_dim = models.select("model_variant", "model_family", "model_publisher")
    region_dim = regions.select("source_region", "territory", "govcloud")
    return (out.join(model_dim, on="model_variant", how="left")
            .join(region_dim, on="source_region", how="left"))


def segment_history_join(facts: DataFrame, history: DataFrame, date_col: str = "revenue_date",
                         out_col: str = "segment_at_revenue") -> DataFrame:
    """Attach the segment of the history version in force on each fact's date.

    A version covers ``valid_from <= date < valid_to`` (open when
    ``valid_to`` is NULL). The join is an equi-join on the account with the
    interval as a residual filter, so it partitions on the account and never
    compares rows of different accounts.
    """
    at = F.col(date_col).cast("timestamp_ntz")
    hist = history.select(
        F.col("account_id").alias("_h_account"), F.col("segment").alias(out_col),
        F.col("valid_from").alias("_h_from"), F.col("valid_to").alias("_h_to"))
    cond = ((F.col("account_id") == F.col("_h_account"))
            & (F.col("_h_from") <= at)
            & (F.col("_h_to").isNull() | (at < F.col("_h_to"))))
    return facts.join(hist, cond, "left").drop("_h_account", "_h_from", "_h_to")


def active_adjustment_filter(as_of: dt.date | dt.datetime | str) -> Column:
    """Adjustments in force on ``as_of``: started and not yet expired."""
    run_date = date_lit(as_datetime(as_of))
    return ((F.col("effective_date") <= run_date)
            & (F.col("expiry_date").isNull() | (F.col("expiry_date") >= run_date)))
