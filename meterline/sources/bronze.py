"""Scans of the raw tables.

Each raw table is one Parquet dataset named after the table below a root
folder. Scans pass the declared schema, so Catalyst prunes columns and pushes
filters into the Parquet reader (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.schemas import BRONZE_DDL, bronze_schema


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def scan_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    if name not in BRONZE_DDL:
        raise KeyError(f"unknown raw table {name!r}")
    return spark.read.schema(bronze_schema(name)).parquet(table_path(root, name))


class Bronze:
    """The raw tables below one root folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in BRONZE_DDL:
            raise AttributeError(name)
        return scan_source(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return scan_source(self.spark, self.root, name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a transform to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df
