"""Comparing two builds of a table: rows in only one of them, and per-column
agreement of keyed rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.incremental import in_partitions


def compare_relations(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct projected rows found in only one build (set difference,
    NULL equal to NULL), labelled 'a_only' or 'b_only'."""
    pa, pb = a.select(*cols), b.select(*cols)
    return (pa.subtract(pb).select(F.lit("a_only").alias("side"), *cols)
            .unionByName(pb.subtract(pa).select(F.lit("b_only").alias("side"), *cols)))


def _digests(build: DataFrame, cols: Sequence[str], partition_by: Sequence[str]) -> DataFrame:
    """Row count and 128 bits of hash sums per partition, whatever the order of rows."""
    row = F.struct(*cols)
    hashes = build.select(*partition_by, F.xxhash64(row).alias("_h0"), F.xxhash64(F.lit(1), row).alias("_h1"))
    low, high = F.lit(0xFFFFFFFF), 32
    return hashes.groupBy(*partition_by).agg(F.struct(
        F.count(F.lit(1)), *[F.sum(half) for h in ("_h0", "_h1") for half in (
            F.col(h).bitwiseAND(low), F.shiftrightunsigned(h, high))]).alias("digest"))


def compare_stored_builds(a: DataFrame, b: DataFrame, cols: Sequence[str],
                          partition_by: Sequence[str]) -> DataFrame:
    """:func:`compare_relations` for two large stored tables that mostly agree.

    Each partition is first reduced to a digest. Only partitions whose digests
    differ are opened again and compared row by row; their values, one row per
    partition, pass through the driver.
    """
    da, db = _digests(a, cols, partition_by), _digests(b, cols, partition_by)
    # Digests that only one build has belong to partitions that differ.
    differing = (da.unionByName(db).groupBy(*partition_by, "digest").count().where("count = 1")
                 .select(*partition_by).distinct().collect())
    changed = in_partitions(differing, partition_by)
    return compare_relations(a.where(changed), b.where(changed), cols)


def compare_columns(a: DataFrame, b: DataFrame, key: Sequence[str],
                    cols: Sequence[str]) -> DataFrame:
    """Per column: keyed rows that agree, disagree, or exist on one side.

    One full outer join on the key (NULL parts equal) and one aggregate of
    conditional counts, unpivoted to a row per column.
    """
    la = a.select(*[F.col(k).alias(f"a_{k}") for k in key],
                  *[F.col(c).alias(f"a__{c}") for c in cols], F.lit(True).alias("_in_a"))
    lb = b.select(*[F.col(k).alias(f"b_{k}") for k in key],
                  *[F.col(c).alias(f"b__{c}") for c in cols], F.lit(True).alias("_in_b"))
    cond = None
    for k in key:
        c = F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}"))
        cond = c if cond is None else cond & c
    joined = la.join(lb, on=cond, how="full")
    in_a, in_b = F.col("_in_a").isNotNull(), F.col("_in_b").isNotNull()
    both = in_a & in_b
    aggs = []
    for c in cols:
        same = F.col(f"a__{c}").eqNullSafe(F.col(f"b__{c}"))
        aggs += [F.count_if(both & same).alias(f"{c}__matches"),
                 F.count_if(both & ~same).alias(f"{c}__mismatches")]
    aggs += [F.count_if(in_a & ~in_b).alias("_a_only"), F.count_if(in_b & ~in_a).alias("_b_only")]
    counts = joined.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__matches").alias("matches"),
                 F.col(f"{c}__mismatches").alias("mismatches"),
                 F.col("_a_only").alias("a_only"), F.col("_b_only").alias("b_only"))
        for c in cols]))
    return counts.select(rows.alias("r")).select("r.*")
