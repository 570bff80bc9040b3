"""Mart refreshes: append each mart to its table, or replace a snapshot rerun-safely."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snaptrend.sinks.writers import append_table, replace_snapshots


# The marts that a refresh stores.
STORED = ("player_overview", "popular_games", "top_rated_games", "stream_game_summary", "stream_overview", "video_view_trend",
          "video_like_trend", "video_overview")


def stored_mart(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All rows that refreshes have appended to a mart under ``root``; None when nothing is stored there yet."""
    if name not in STORED:
        raise ValueError(f"no stored mart is named {name!r}; there are {', '.join(STORED)}")
    try:
        return spark.read.parquet(f"{root}/{name}")
    except AnalysisException:
        return None


def append_marts(spark: SparkSession, marts: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Appends each mart to ``<root>/<name>`` (created when absent; a rerun appends again) and
    returns ``mart, row_count``. Rows are counted with ``observe`` while they are written."""
    counts = []
    for name, df in marts.items():
        obs = Observation(f"mart_{name}")
        append_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{root}/{name}")
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "mart string, row_count bigint")


def write_mart_rerun_safe(df: DataFrame, path: str, ts: str = "collected_at") -> DataFrame:
    """Writes a mart so that rerunning for the same snapshot replaces that snapshot's rows;
    returns the mart table read back."""
    replace_snapshots(df, path, ts)
    return df.sparkSession.read.schema(df.schema).parquet(path)
