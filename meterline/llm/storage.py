"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.incremental import remove_own_folder
from meterline.session import run_dir

_watching: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later passes read the files instead of computing the rows again, and a
    lost executor costs only its running tasks.
    """
    path = run_dir(df.sparkSession, name)
    for paths in _watching:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def noted(paths: list[str]) -> Iterator[None]:
    """Add the folder of every table that :func:`stored` writes meanwhile to
    ``paths``, for :func:`discard`."""
    _watching.append(paths)
    try:
        yield
    finally:
        _watching.remove(paths)


def discard(spark: SparkSession, paths: list[str]) -> None:
    """Delete intermediate tables noted before, once nothing reads them."""
    while paths:
        remove_own_folder(spark, paths.pop())
