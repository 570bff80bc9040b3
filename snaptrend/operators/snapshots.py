"""Snapshot selection: the newest and the previous snapshot of a table, and hour buckets.

Snapshot anchors are scalar subqueries (``DataFrame.scalar()``), so those plans stay lazy and the
comparison reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrend.functions.timefns import ntz


def newest_time(df: DataFrame, ts: str = "collected_at") -> Column:
    """The table-wide newest ``ts`` (not each entity's newest)."""
    return df.agg(F.max(ts)).scalar()


def previous_time(df: DataFrame, ts: str = "collected_at") -> Column:
    """The largest ``ts`` below the newest, however old."""
    return df.where(F.col(ts) < newest_time(df, ts)).agg(F.max(ts)).scalar()


def latest_snapshot(df: DataFrame, ts: str = "collected_at") -> DataFrame:
    return df.where(F.col(ts) == newest_time(df, ts))


def previous_snapshot(df: DataFrame, ts: str = "collected_at") -> DataFrame:
    return df.where(F.col(ts) == previous_time(df, ts))


def hour_window(df: DataFrame, anchor_source: DataFrame, lag_hours: int = 0, ts: str = "collected_at") -> DataFrame:
    """Rows of ``df`` in the clock hour of (newest ``ts`` of ``anchor_source``) minus ``lag_hours``.

    The newest time is read while the plan is built, so that both bounds are plain values: they reach the
    Parquet scan as pushed filters and older row groups are skipped.
    """
    newest = anchor_source.agg(F.max(ts)).first()[0]
    if newest is None:
        return df.where(F.lit(False))
    start = newest.replace(minute=0, second=0, microsecond=0) - timedelta(hours=lag_hours)
    return df.where((F.col(ts) >= ntz(start)) & (F.col(ts) < ntz(start + timedelta(hours=1))))


def snapshot_sequence(df: DataFrame, ts: str = "collected_at") -> DataFrame:
    """Each distinct snapshot time with the one before it (``previous_at`` NULL for the first).

    The input is one row per snapshot (a poll), so this window runs over the snapshot calendar,
    which grows with elapsed time, not with the number of rows.
    """
    from pyspark.sql import Window

    times = df.select(F.col(ts).alias("snapshot_at")).where(F.col("snapshot_at").isNotNull()).distinct()
    return times.withColumn("previous_at", F.lag("snapshot_at").over(Window.orderBy("snapshot_at")))
