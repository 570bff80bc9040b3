"""Broadcast sessions, kept up to date while broadcast rows arrive in any order.

A session is stored as values that can be merged with more rows: its ends, its largest count, its hours and
categories. Each micro-batch takes the sessions of the broadcasts that it touches, merges its rows into them and writes
these broadcasts anew under its own number. The newest number of a broadcast counts, so a batch that runs again after a
failure replaces what it wrote, and a late row may extend a session or join two.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snaptrend.functions.timefns import hour_start
from snaptrend.operators.history import nulls_last

GAP_HOURS = 6
# Every so many batches all sessions are written, so that earlier batches need not be read any more.
FULL_EVERY = 50
SCHEMA = ("id string, session_start timestamp_ntz, session_end timestamp_ntz, user struct<no_user_name: boolean, user_name: string>, "
          "peak_viewers bigint, hours array<timestamp_ntz>, games array<string>")


def row_sessions(rows: DataFrame) -> DataFrame:
    """Each row as a session of its own."""
    at, game = F.col("collected_at"), F.nullif("game_id", F.lit(""))
    return rows.where(F.col("id").isNotNull() & at.isNotNull()).select(
        "id", at.alias("session_start"), at.alias("session_end"), nulls_last(["user_name"]).alias("user"),
        F.col("viewer_count").alias("peak_viewers"), F.array(hour_start(at)).alias("hours"), F.array_compact(F.array(game)).alias("games"))


def merged_sessions(sessions: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Sessions of one id joined wherever less than ``gap_hours`` lie between them. Repeated ones change nothing."""
    in_order = Window.partitionBy("id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") - reached >= F.make_dt_interval(F.lit(0), F.lit(gap_hours)), F.lit(False))
    numbered = sessions.withColumn("apart", apart.cast("int")).withColumn("number", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    latest = numbered.withColumn("last", F.max("session_end").over(Window.partitionBy("id", "number")))
    every = lambda name: F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
    return latest.groupBy("id", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.min(F.when(F.col("session_end") == F.col("last"), F.col("user"))).alias("user"),
        F.max("peak_viewers").alias("peak_viewers"), every("hours"), every("games")).drop("number")


def stored_sessions(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest sessions of every broadcast below ``path``, optionally as they were before a batch."""
    try:
        rows = spark.read.schema(f"{SCHEMA}, batch bigint").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], SCHEMA)
    rows = rows if before is None else rows.where(F.col("batch") < before)
    last = rows.agg(F.max("batch")).first()[0] or 0
    rows = rows.where(F.col("batch") >= last // FULL_EVERY * FULL_EVERY)
    newest = rows.groupBy("id").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["id", "batch"]).drop("batch")


def start_session_stream(streams: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Merges the arriving rows of ``streams`` into the sessions at ``path``, which belongs to ``checkpoint``."""

    def process(rows: DataFrame, batch: int) -> None:
        arrived = merged_sessions(row_sessions(rows)).persist()
        try:
            known = stored_sessions(rows.sparkSession, path, batch)
            if batch % FULL_EVERY:
                known = known.join(arrived.select("id").distinct(), "id", "left_semi")
            merged_sessions(known.unionByName(arrived)).write.mode("overwrite").parquet(f"{path}/batch={batch}")
        finally:
            arrived.unpersist()

    return streams.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def session_report(sessions: DataFrame) -> DataFrame:
    """When each session began, ended and peaked, in how many polls it was seen and how many categories it showed."""
    size = lambda name: F.size(name).cast("long")
    return sessions.select("id", "session_start", "session_end", F.col("user.user_name").alias("user_name"), "peak_viewers",
                           size("hours").alias("polls"), size("games").alias("categories"))
