"""Incremental loads: choose the rows to reprocess, merge them into a stored
table, and rewrite only the partitions they touch.

The merge functions are pure (stored rows, new rows -> next state). Writing
is an ordinary Parquet write: the touched partitions' next state is staged in
a fresh folder first, then swapped in with dynamic partition overwrite, so the
job never overwrites a path it is reading and a rerun writes the same bytes.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce
from operator import and_, or_
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition equating ``keys`` with NULL equal to NULL. ``right``
    must carry the keys renamed by :func:`renamed_keys`."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return cond


def renamed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct keys of ``df`` under private names, safe to join back to
    a frame of the same lineage."""
    return df.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()


def high_water_mark(target: DataFrame | None, col: str):
    """The stored maximum of ``col`` (None for a missing or empty target).
    One value reaches the driver."""
    if target is None:
        return None
    return target.agg(F.max(col).alias("m")).first()["m"]


def after_high_water_mark(src: DataFrame, mark, col: str) -> DataFrame:
    """Rows strictly after the stored maximum; everything when there is none."""
    if mark is None:
        return src
    return src.where(F.col(col) > F.lit(mark))


def on_dates(col: str, dates: Sequence[dt.date]) -> Column:
    """Whether a date or time column falls on one of ``dates``. The outer
    bounds reach the scan; the list picks the dates between them."""
    if not dates:
        return F.lit(False)
    after = max(dates) + dt.timedelta(days=1)
    return ((F.col(col) >= F.lit(min(dates))) & (F.col(col) < F.lit(after))
            & F.to_date(col).isin(list(dates)))


def lookback_window(src: DataFrame, mark, col: str, lookback: dt.timedelta,
                    late: Sequence[dt.date] = ()) -> DataFrame:
    """Rows from the stored maximum minus ``lookback`` on, and those of the
    ``late`` dates before it; an empty target loads everything."""
    if mark is None:
        return src
    return src.where((F.col(col) >= F.lit(mark - lookback)) | on_dates(col, late))


def delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove every stored row whose key occurs in the batch, then add the
    whole batch. Keys compare NULL-safely; rows are never deduplicated."""
    batch_keys = renamed_keys(batch, keys)
    kept = target.join(batch_keys, on=null_safe_keys(target, batch_keys, keys), how="left_anti")
    return kept.unionByName(batch)


def latest_per_key_desc(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (NULL parts equal): the greatest by ``order``."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with the batch winning. The batch must already hold
    one row per key (see :func:`assert_unique_keys`)."""
    return delete_insert(target, batch, keys)


class DuplicateKeyError(ValueError):
    pass


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Refuse a batch that holds a key twice (one count reaches the driver)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise DuplicateKeyError(f"batch holds repeated keys on {list(keys)}")


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows plus a batch that may carry new columns; old rows get
    NULL in them and existing columns keep their names and types."""
    return target.unionByName(batch, allowMissingColumns=True)


# ---------------------------------------------------------------------------
# Writing

def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created in the same run."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """A stored Parquet table, or None when nothing is stored yet. A partitioned
    table without rows has no files, so it counts as not stored."""
    if not path_exists(spark, path):
        return None
    reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of a versioned table."""
    p, fs = _hadoop_path(spark, path)
    found = [f.getPath() for f in fs.listStatus(p)] if fs.exists(p) else []
    done = [f for f in found if fs.exists(_hadoop_path(spark, f"{f.toString()}/_SUCCESS")[0])]
    return max((f.toString() for f in done), default=None)


def write_version(df: DataFrame, path: str) -> str:
    """Store the next state of a table in a folder of its own.

    ``df`` may read the current version, which stays as it is: a write that
    breaks off leaves an incomplete folder that no reader takes. Returns the
    new version's folder.
    """
    spark = df.sparkSession
    target = f"{path.rstrip('/')}/{time.time_ns():020d}"
    df.write.parquet(target)
    if not path_exists(spark, f"{target}/_SUCCESS"):
        raise RuntimeError("versioned tables need Spark's _SUCCESS files")
    return target


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Full rebuild of a table (also the full refresh of an incremental one).

    With ``partition_by``, rows are rebalanced on the partition columns
    first: adaptive execution groups each partition value's rows together but
    splits a large value (a big month) over several tasks and merges small
    ones, so no single task writes a whole period and no period becomes a
    flood of tiny files.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(spark: SparkSession, next_state: DataFrame, path: str,
                       partition_by: Sequence[str]) -> None:
    """Overwrite exactly the partitions present in ``next_state``.

    ``next_state`` may read the table at ``path``; it is staged in a fresh
    sibling folder first and swapped in with dynamic partition overwrite.
    Partitions absent from ``next_state`` are left untouched.
    """
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex}"
    write_table(next_state, staging, partition_by)
    staged = spark.read.schema(next_state.schema).parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    remove_own_folder(spark, staging)


class LayoutError(ValueError):
    pass


def stored_layout(spark: SparkSession, path: str) -> list[str]:
    """Partition columns of the table at ``path``, outermost first, from the
    names of its folders."""
    folder, fs = _hadoop_path(spark, path)
    columns: list[str] = []
    while folder is not None:
        inner = [f.getPath() for f in fs.listStatus(folder) if f.isDirectory()]
        folder = next((f for f in inner if "=" in f.getName() and f.getName()[0] not in "._"), None)
        if folder is not None:
            columns.append(folder.getName().partition("=")[0])
    return columns


def _require_layout(spark: SparkSession, path: str, partition_by: Sequence[str]) -> None:
    """Refuse to mix two layouts in one table, which no reader could open."""
    layout = stored_layout(spark, path)
    if layout and layout != list(partition_by):
        raise LayoutError(f"{path} is partitioned by {layout}, not by {list(partition_by)}")


def in_partitions(values: Sequence[Row], partition_by: Sequence[str]) -> Column:
    """Whether a row lies in one of the partitions with these ``values``."""
    if len(partition_by) == 1:
        column, found = F.col(partition_by[0]), [r[0] for r in values]
        listed = column.isin([v for v in found if v is not None])
        return listed | column.isNull() if None in found else listed
    same = [reduce(and_, (F.col(c).eqNullSafe(F.lit(r[c])) for c in partition_by)) for r in values]
    return reduce(or_, same, F.lit(False))


def touched_partition_rows(stored: DataFrame, batch: DataFrame,
                           partition_by: Sequence[str]) -> DataFrame:
    """Stored rows of the partitions the batch touches. Their values, one row
    per partition, become literals, so that the scan opens no other file."""
    return stored.where(in_partitions(batch.select(*partition_by).distinct().collect(), partition_by))


def apply_delete_insert(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                        partition_by: Sequence[str]) -> None:
    """Delete+insert ``batch`` into the partitioned table at ``path``,
    rewriting only the partitions the batch touches (all keys of one
    partition value live in that partition)."""
    stored = read_table(spark, path)
    if stored is None:
        write_table(batch, path, partition_by)
        return
    _require_layout(spark, path, partition_by)
    # The batch is computed once; its partitions, keys and rows are read back.
    landed = f"{path.rstrip('/')}_batch_{uuid.uuid4().hex}"
    batch.write.parquet(landed)
    batch = spark.read.schema(batch.schema).parquet(landed)
    stored = stored.select(*batch.columns)
    current = touched_partition_rows(stored, batch, partition_by)
    replace_partitions(spark, delete_insert(current, batch, keys), path, partition_by)
    remove_own_folder(spark, landed)


def overwrite_partitions(spark: SparkSession, path: str, batch: DataFrame,
                         partition_by: Sequence[str]) -> None:
    """Replace whole partitions present in the batch with the batch rows."""
    if not path_exists(spark, path):
        write_table(batch, path, partition_by)
        return
    _require_layout(spark, path, partition_by)
    replace_partitions(spark, batch, path, partition_by)
