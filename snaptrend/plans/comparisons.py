"""Players against what may draw them: sales, live broadcasts and catalogue genres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrend.functions.text import name_key
from snaptrend.functions.timefns import hour_start
from snaptrend.plans.trends import daily_prices


def _per_hundred(viewers: str, players: str) -> Column:
    return F.col(viewers) * 100 / F.nullif(F.col(players), F.lit(0.0))


def discount_player_lift(discounts: DataFrame, players: DataFrame) -> DataFrame:
    """Each sale of each app with its mean players during the sale and over as many days before it.

    A sale is a run of successive price days with a discount. One that is running on the app's first price day is
    left out, as its start isn't known. Days are matched one by one, so work grows with the length of the sales.
    """
    by_app = Window.partitionBy("app_id").orderBy("day")
    priced = daily_prices(discounts).where("discount_percent is not null").select(
        "app_id", "day", "discount_percent", F.lag("discount_percent").over(by_app).alias("before"))
    reduced = (
        priced.withColumn("run", F.count_if((F.col("discount_percent") > 0) & (F.coalesce("before", F.lit(0)) <= 0)).over(by_app))
        .where("discount_percent > 0")
    )
    sales = (
        reduced.groupBy("app_id", "run")
        .agg(F.min("day").alias("sale_start"), F.max("day").alias("sale_end"), F.max("discount_percent").alias("discount_percent"),
             F.bool_and(F.col("before").isNotNull()).alias("known"))
        .where("known").drop("run", "known")
    )
    length = F.date_diff("sale_end", "sale_start") + 1
    days = sales.withColumn("day", F.explode(F.sequence(F.date_sub("sale_start", length), F.col("sale_end"))))
    counts = players.where("player_count is not null").distinct().groupBy("app_id", F.col("collected_at").cast("date").alias("day")).agg(
        F.sum("player_count").alias("total"), F.count("*").alias("n"))
    during = F.col("day") >= F.col("sale_start")

    def mean(which: Column) -> Column:
        return F.sum(F.when(which, F.col("total"))) / F.nullif(F.sum(F.when(which, F.col("n")).otherwise(0)), F.lit(0))

    means = days.join(counts, ["app_id", "day"], "left").groupBy("app_id", "sale_start", "sale_end", "discount_percent").agg(
        mean(~during).alias("players_before"), mean(during).alias("players_during"))
    lift = (F.col("players_during") - F.col("players_before")) * 100 / F.nullif(F.col("players_before"), F.lit(0.0))
    return means.withColumn("lift_pct", lift)


def player_viewer_comparison(players: DataFrame, names: DataFrame, streams: DataFrame) -> DataFrame:
    """Players and stream viewers of each game over the clock hours in which both were counted.

    An app and a broadcast count once an hour, with their largest number. ``correlation`` is NULL where either side
    never varies.
    """
    keys = names.select("app_id", name_key(F.col("app_name")).alias("game_key")).where("game_key is not null").distinct()
    played = (
        players.groupBy("app_id", hour_start(F.col("collected_at")).alias("slot")).agg(F.max("player_count").alias("n"))
        .join(keys, "app_id").groupBy("game_key", "slot").agg(F.sum("n").alias("players")).where("players is not null")
    )
    watched = (
        streams.groupBy(name_key(F.col("game_name")).alias("game_key"), hour_start(F.col("collected_at")).alias("slot"), "id")
        .agg(F.max("viewer_count").alias("n")).where("game_key is not null")
        .groupBy("game_key", "slot").agg(F.sum("n").alias("viewers")).where("viewers is not null")
    )
    varies = (F.min("players") < F.max("players")) & (F.min("viewers") < F.max("viewers"))
    # F.corr fails by a division by zero where a side never varies, even within F.when: Spark computes all aggregates first
    correlation = F.try_divide(F.covar_pop("players", "viewers"), F.stddev_pop("players") * F.stddev_pop("viewers"))
    return (
        played.join(watched, ["game_key", "slot"]).groupBy("game_key")
        .agg(F.count("*").alias("shared_slots"), F.avg("players").alias("average_players"), F.avg("viewers").alias("average_viewers"),
             F.when(varies, correlation).alias("correlation"))
        .select("game_key", "shared_slots", "average_players", "average_viewers",
                _per_hundred("average_viewers", "average_players").alias("viewers_per_100_players"), "correlation")
    )


def genre_audience_comparison(players: DataFrame, names: DataFrame, streams: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily players and average stream viewers of every catalogue genre; a game counts in each of its genres."""
    genres = (
        catalog.select(name_key(F.col("name")).alias("game_key"), F.explode(F.split("genres", ", ")).alias("genre"))
        .where("game_key is not null and genre <> ''").distinct()
    )
    of_apps = names.select("app_id", name_key(F.col("app_name")).alias("game_key")).join(genres, "game_key").select("app_id", "genre").distinct()
    played = (
        players.where("player_count is not null").distinct()
        .groupBy("app_id", F.col("collected_at").cast("date").alias("day")).agg(F.avg("player_count").alias("n"))
        .join(of_apps, "app_id").groupBy("genre", "day").agg(F.sum("n").alias("players"))
    )
    polls = streams.select(hour_start(F.col("collected_at")).alias("slot")).distinct().groupBy(
        F.col("slot").cast("date").alias("day")).agg(F.count("*").alias("polls"))
    watched = (
        streams.where("viewer_count is not null")
        .groupBy(name_key(F.col("game_name")).alias("game_key"), hour_start(F.col("collected_at")).alias("slot"), "id")
        .agg(F.max("viewer_count").alias("n")).join(genres, "game_key")
        .groupBy("genre", "slot", "id").agg(F.max("n").alias("n"))
        .groupBy("genre", F.col("slot").cast("date").alias("day")).agg(F.sum("n").alias("total"))
        .join(polls, "day").select("genre", "day", (F.col("total") / F.col("polls")).alias("viewers"))
    )
    return played.join(watched, ["genre", "day"], "full").select(
        "genre", "day", "players", "viewers", _per_hundred("viewers", "players").alias("viewers_per_100_players"))
