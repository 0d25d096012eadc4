"""Window operators: prior-period values, changes, ranks and running shares.

Series windows (``lag`` over an account's weeks) are partitioned by the
series key and run over already aggregated rows, one per period.

Ranks and running totals over a whole table, or over a handful of segments,
would put every row in one task if written as a plain window. Here they are
prefix sums over range partitions instead: rows are dealt out in the order of the
metric, each partition is ranked and summed on its own, and a small table with a
row per partition adds the counts and sums of those before it. Equal values may
spread over many partitions and still rank as a single window would rank them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.exprs import round_ratio
from meterline.session import materialize


def prior_period(df: DataFrame, metrics: dict[str, str], keys: Sequence[str],
                 order: Sequence[Column]) -> DataFrame:
    """Add ``lag(metric)`` per series as the given output names.

    ``metrics`` maps output column -> source column. The previous row is the
    previous period that has data, not the previous calendar period.
    """
    if not metrics:
        raise ValueError("prior_period needs at least one metric")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({out: F.lag(src).over(w) for out, src in metrics.items()})


def period_change(current: str, prior: str) -> Column:
    """Current minus prior (NULL when there is no prior)."""
    return F.col(current) - F.col(prior)


def period_pct_change(change: str, prior: str, scale: int) -> Column:
    """Change / prior x 100 rounded to 2 places, only when prior > 0."""
    return F.when(F.col(prior) > 0,
                  round_ratio(F.col(change), F.col(prior), 2, factor=100, scale=scale))


def _null_safe_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` with NULL equal to NULL."""
    other = other.withColumnsRenamed({k: f"_o_{k}" for k in keys})
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys))
    return df.join(other, same, "left").drop(*[f"_o_{k}" for k in keys])


def with_value_bucket(df: DataFrame, metric: str, buckets: int | None = None,
                      name: str = "_bucket", tiebreak: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` in buckets that follow one another by ``metric``, descending
    with NULLs first, then by ``tiebreak``.

    Buckets are range partitions, by default as many as the session's shuffle
    partitions, so they hold about as many rows each even if a million rows have
    the same value. ``df`` is computed once: range partitioning samples it first.
    """
    order = [F.col(metric).desc_nulls_first(), *(F.col(c).asc_nulls_last() for c in tiebreak)]
    rows = materialize(df)
    ranged = rows.repartitionByRange(buckets, *order) if buckets else rows.repartitionByRange(*order)
    return materialize(ranged.withColumn(name, F.spark_partition_id()))


def bucketed_rank(df: DataFrame, metric: str, partition: Sequence[str], out: str,
                  bucket: str = "_bucket") -> DataFrame:
    """``rank()`` by ``metric`` descending, NULLs first, within ``partition``.

    Needs a bucket column from :func:`with_value_bucket`. Each (partition, bucket)
    is ranked alone; prefix sums over the buckets add the rows before it. A value
    that began in an earlier bucket takes its rank from there: the rows that
    earlier buckets end with at this value are taken off again.
    """
    local = Window.partitionBy(*partition, bucket).orderBy(F.col(metric).desc_nulls_first())
    ranked = df.withColumn("_local_rank", F.rank().over(local))
    # One row per partition and bucket from here on.
    values = df.groupBy(*partition, bucket, metric).agg(F.count(F.lit(1)).alias("_n"))
    # NULL comes first, so that it is the largest value.
    key = F.struct(F.col(metric).isNull().alias("_null"), F.col(metric).alias("_value"))
    ends = values.groupBy(*partition, bucket).agg(
        F.sum("_n").alias("_rows"), F.max(key).alias("_first"), F.min(key).alias("_last"),
        F.min_by("_n", key).alias("_at_end"))
    series = Window.partitionBy(*partition).orderBy(bucket)
    tied = Window.partitionBy(*partition, "_last").orderBy(bucket)
    offsets = (ends.withColumn("_tied", F.sum("_at_end").over(tied))
               .withColumns({
                   "_before": F.coalesce(F.sum("_rows").over(series.rowsBetween(Window.unboundedPreceding, -1)),
                                         F.lit(0)),
                   "_carried": F.when(F.lag("_last").over(series) == F.col("_first"), F.lag("_tied").over(series))})
               .select(*partition, bucket, "_before", F.coalesce("_carried", F.lit(0)).alias("_carried")))
    joined = _null_safe_join(ranked, offsets, [*partition, bucket])
    carried = F.when(F.col("_local_rank") == 1, F.col("_carried")).otherwise(0)
    return (joined.withColumn(out, (F.col("_before") + F.col("_local_rank") - carried).cast("bigint"))
            .drop("_local_rank", "_before", "_carried"))


def bucketed_running_share(df: DataFrame, metric: str, tiebreak: Sequence[str], out: str,
                           scale: int, bucket: str = "_bucket") -> DataFrame:
    """Running sum of ``metric`` (descending, NULLs first, ties by
    ``tiebreak``) over the grand total x 100, rounded to 2 places.

    NULL when the total is 0 or NULL. Needs a bucket column from
    :func:`with_value_bucket` with the same ``tiebreak``.
    """
    m = F.col(metric)
    local = (Window.partitionBy(bucket)
             .orderBy(m.desc_nulls_first(), *[F.col(c).asc_nulls_last() for c in tiebreak])
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = df.withColumn("_local_sum", F.sum(m).over(local))
    per_bucket = df.groupBy(bucket).agg(F.sum(m).alias("_s"))
    ordered = Window.orderBy(bucket)  # one row per bucket: a tiny window
    offsets = F.broadcast(per_bucket.select(
        bucket,
        F.coalesce(F.sum("_s").over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_sum_before"),
        F.sum("_s").over(Window.partitionBy()).alias("_total")))
    running = F.col("_sum_before") + F.col("_local_sum")
    return (summed.join(offsets, on=[bucket], how="left")
            .withColumn(out, round_ratio(running, F.col("_total"), 2, factor=100, scale=scale))
            .drop("_local_sum", "_sum_before", "_total"))
