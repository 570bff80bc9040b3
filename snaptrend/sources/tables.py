"""Readers for the loaded snapshot tables and dimensions, with declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from snaptrend.schemas import LOADED


def table_path(tables_dir: str, name: str) -> str:
    """Tables are stored as ``<tables_dir>/<name>.parquet`` (a file or a partitioned folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads a loaded table with its declared schema (no inference scan, stable types)."""
    return spark.read.schema(LOADED[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).player_counts``. ``newer`` frames replace some."""

    def __init__(self, spark: SparkSession, tables_dir: str, newer: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.newer = newer or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in LOADED:
            raise AttributeError(name)
        return self.newer[name] if name in self.newer else read_table(self.spark, self.tables_dir, name)
