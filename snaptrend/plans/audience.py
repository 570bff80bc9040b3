"""Audiences over spans of days, and sudden shifts in a game's players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrend.plans.trends import average_players

# Size of the quantile sketches: ranks are off by about half a percent.
QUANTILE_SIZE = 400
SPAN_DAYS = 7


def category_day_summaries(streams: DataFrame) -> DataFrame:
    """One summary per category and day, from which any span of days can be answered.

    ``broadcasts`` is a sketch of the distinct broadcast ids, ``viewers`` one of the viewer counts (repeated whole
    rows once) and ``counts`` their number. Sketches are small and merge, whatever the number of rows.
    """
    rows = streams.distinct().select(
        F.coalesce("game_id", F.lit("")).alias("game_id"), F.col("collected_at").cast("date").alias("day"), "id", "viewer_count")
    return rows.groupBy("game_id", "day").agg(
        F.hll_sketch_agg("id").alias("broadcasts"), F.kll_sketch_agg_bigint("viewer_count", QUANTILE_SIZE).alias("viewers"),
        F.count("viewer_count").alias("counts"))


def category_audience(summaries: DataFrame, days: int = SPAN_DAYS) -> DataFrame:
    """Distinct broadcasts, median and top audience of every category in the ``days`` up to each day that it has rows."""
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")
    spans = summaries.select("*", later).withColumn("own", F.col("later") == 0).withColumn("day", F.date_add("day", F.col("later")))
    merged = spans.groupBy("game_id", "day").agg(
        F.hll_union_agg("broadcasts").alias("broadcasts"), F.kll_merge_agg_bigint("viewers").alias("viewers"),
        F.sum("counts").alias("counts"), F.bool_or("own").alias("own")).where("own")
    quantile = lambda q: F.when(F.col("counts") > 0, F.kll_sketch_get_quantile_bigint("viewers", F.lit(q)))
    return merged.select("game_id", "day", F.hll_sketch_estimate("broadcasts").alias("broadcasts"),
                         quantile(0.5).alias("median_viewers"), quantile(0.95).alias("p95_viewers"))


def player_shift_alerts(players: DataFrame, slack: float = 0.1, threshold: float = 0.5, weight: float = 0.2) -> DataFrame:
    """Days on which a game's players have left their level for good, up or down.

    Each app's days are folded in order. What the logarithm of its average players is above (or below) its level,
    beyond ``slack``, adds up; past ``threshold`` it is an alert, and a new level starts. Else the level follows slowly.
    """
    days = average_players(players).groupBy("app_id").agg(F.array_sort(F.collect_list(F.struct("day", "average_players"))).alias("days"))
    alert = "array<struct<day: date, direction: string, players_before: double, average_players: double>>"
    start = F.struct(F.lit(None).cast("double").alias("level"), F.lit(0.0).alias("up"), F.lit(0.0).alias("down"), F.array().cast(alert).alias("alerts"))

    def follow(state, day):
        x, level = F.log1p(day["average_players"]), state["level"]
        above = F.greatest(F.lit(0.0), state["up"] + x - level - slack)
        below = F.greatest(F.lit(0.0), state["down"] + level - x - slack)
        shifted = (above > threshold) | (below > threshold)
        found = F.struct(day["day"].alias("day"), F.when(above > threshold, "up").otherwise("down").alias("direction"),
                         F.expm1(level).alias("players_before"), day["average_players"].alias("average_players"))
        again = level.isNull() | shifted
        return F.struct(
            F.when(again, x).otherwise(level + weight * (x - level)).alias("level"),
            F.when(again, F.lit(0.0)).otherwise(above).alias("up"), F.when(again, F.lit(0.0)).otherwise(below).alias("down"),
            F.when(level.isNotNull() & shifted, F.concat(state["alerts"], F.array(found))).otherwise(state["alerts"]).alias("alerts"))

    return days.select("app_id", F.inline(F.aggregate("days", start, follow)["alerts"]))
