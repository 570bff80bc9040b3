"""Audit of the loaded snapshot tables: missing and extra polls, repeated and unstamped rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Clock hours (Seoul) at which the collectors poll.
HOURLY_POLLS = (0, 4, 8, 12, 16, 20)
DAILY_POLLS = (0,)


def snapshot_gaps(table: DataFrame, name: str, polls: tuple[int, ...]) -> DataFrame:
    """One row per date from the table's first to its last, also for dates without rows."""
    whole = table.groupBy(*table.columns).agg(F.count("*").alias("n"))
    daily = whole.groupBy(F.col("collected_at").cast("date").alias("day")).agg(
        F.collect_set(F.hour("collected_at")).alias("hours"), F.sum("n").alias("row_count"),
        (F.sum("n") - F.count("*")).alias("repeated_rows"),
        F.sum(F.when(F.col("ingested_at").isNull(), F.col("n")).otherwise(0)).alias("unstamped_rows"))
    days = table.agg(F.min("collected_at").cast("date").alias("first"), F.max("collected_at").cast("date").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    wanted, hours = F.array(*[F.lit(h) for h in polls]), F.coalesce("hours", F.array().cast("array<int>"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "repeated_rows", "unstamped_rows")]
    return days.join(daily, "day", "left").select(
        F.lit(name).alias("table_name"), "day", F.lit(len(polls)).alias("expected_polls"),
        F.size(F.array_except(wanted, hours)).alias("missing_polls"), F.size(F.array_except(hours, wanted)).alias("extra_polls"), *counts)


def snapshot_gap_report(tables: Mapping[str, tuple[DataFrame, tuple[int, ...]]]) -> DataFrame:
    """``snapshot_gaps`` of every named table with its polls."""
    report = None
    for name, (table, polls) in tables.items():
        gaps = snapshot_gaps(table, name, polls)
        report = gaps if report is None else report.unionByName(gaps)
    return report
