"""Trends over the loaded history: prices, category ranks, daily players and audiences, catalogue matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrend.functions import metrics
from snaptrend.functions.text import name_key
from snaptrend.functions.timefns import hour_start


def _newest_two(table: DataFrame, period: Column) -> DataFrame:
    """Rows of the newest and the latest earlier ``period`` that have rows, with ``age`` 0 and 1."""
    dated = table.withColumn("period", period)
    periods = dated.select("period").distinct().orderBy(F.desc("period")).limit(2)
    ages = periods.withColumn("age", F.row_number().over(Window.orderBy(F.desc("period"))) - 1)
    return dated.join(F.broadcast(ages), "period")  # two rows


def daily_prices(discounts: DataFrame) -> DataFrame:
    """The last row of every app and ``day``; among rows of equal time the smallest by price, discount and currency."""
    value = ("final_price", "discount_percent", "currency")
    last = Window.partitionBy("app_id", "day").orderBy(F.desc("collected_at"), *[F.asc_nulls_last(c) for c in value])
    dated = discounts.withColumn("day", F.col("collected_at").cast("date"))
    return dated.withColumn("nth", F.row_number().over(last)).where("nth = 1")


def discount_changes(discounts: DataFrame, names: DataFrame) -> DataFrame:
    """Each app's newest daily price against the day before it.

    Changes are NULL where either side is, and between currencies.
    """
    prices = daily_prices(_newest_two(discounts, F.col("collected_at").cast("date")))
    before = prices.where("age = 1").select(
        "app_id", F.col("final_price").alias("previous_final_price"), F.col("discount_percent").alias("previous_discount_percent"),
        F.col("currency").alias("previous_currency"))
    return (
        prices.where("age = 0").join(before, "app_id", "left").join(names.select("app_id", "app_name"), "app_id", "left")
        .select(
            "app_id", F.col("app_name").alias("game_name"), "currency", "final_price", "previous_final_price",
            F.when(F.col("currency") == F.col("previous_currency"), F.col("final_price") - F.col("previous_final_price")).alias("price_change"),
            "discount_percent", "previous_discount_percent",
            (F.col("discount_percent") - F.col("previous_discount_percent")).alias("discount_change"), "collected_at")
    )


def category_rank_trend(categories: DataFrame) -> DataFrame:
    """Each category's rank in the newest hourly snapshot, over all its pages, against the snapshot before."""
    order = [F.asc_nulls_last(c) for c in ("collected_at", "rank", "id", "name", "igdb_id")]
    first = Window.partitionBy("age", "id").orderBy(*order)
    kept = _newest_two(categories, hour_start(F.col("collected_at"))).withColumn("nth", F.row_number().over(first)).where("nth = 1")
    # a snapshot is one listing of a few pages
    ranked = kept.withColumn("current_rank", F.row_number().over(Window.partitionBy("age").orderBy(*order)))
    before = ranked.where("age = 1").select("id", F.col("current_rank").alias("previous_rank"))
    return ranked.where("age = 0").join(before, "id", "left").select(
        "id", "name", "igdb_id", "current_rank", "previous_rank",
        (F.col("previous_rank") - F.col("current_rank")).alias("rank_change"), "collected_at")


def average_players(players: DataFrame) -> DataFrame:
    """Average players of every app and day; repeated whole rows count once."""
    counts = players.where("player_count is not null").distinct()
    return counts.groupBy("app_id", F.col("collected_at").cast("date").alias("day")).agg(F.avg("player_count").alias("average_players"))


def player_daily_trend(players: DataFrame, names: DataFrame) -> DataFrame:
    """Average and peak players of every app and day, the change from the day before and the seven-day average."""
    counts = players.where("player_count is not null").distinct()
    daily = counts.groupBy("app_id", F.col("collected_at").cast("date").alias("day")).agg(
        F.avg("player_count").alias("average_players"), F.max("player_count").alias("peak_players"),
        F.max(F.struct("player_count", (-F.unix_micros(F.col("collected_at").cast("timestamp"))).alias("early"), "collected_at")).alias("peak"))
    by_app = Window.partitionBy("app_id").orderBy(F.unix_date("day"))
    return daily.join(names.select("app_id", "app_name"), "app_id", "left").select(
        "app_id", "day", F.col("app_name").alias("game_name"), "average_players", "peak_players", F.col("peak.collected_at").alias("peak_at"),
        (F.col("average_players") - F.max("average_players").over(by_app.rangeBetween(-1, -1))).alias("average_change"),
        F.avg("average_players").over(by_app.rangeBetween(-6, 0)).alias("week_average"))


def catalog_enriched_popularity(players: DataFrame, names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Newest player counts with the catalogue records of the same name, if there are any.

    Names match without regard to case, trademark signs and the width of gaps.
    """
    newest = players.where(F.col("collected_at") == players.agg(F.max("collected_at")).scalar()).distinct()
    named = newest.join(names.where("app_name is not null").select("app_id", "app_name"), "app_id").withColumn("key", name_key(F.col("app_name")))
    records = catalog.select(name_key(F.col("name")).alias("key"), F.col("id").alias("catalog_id"), "genres", "rating", "ratings_count")
    return named.join(records, "key", "left").select(
        "app_id", F.col("app_name").alias("game_name"), "player_count", "catalog_id", "genres", "rating", "ratings_count", "collected_at")


def category_daily_viewing(streams: DataFrame) -> DataFrame:
    """Average and peak viewers, broadcasts and share of viewing of every stream category and day.

    A broadcast counts once in a poll, with its largest count; polls without the category count as 0.
    """
    rows = streams.select(
        F.coalesce("game_id", F.lit("")).alias("game_id"), "game_name", "id", "viewer_count", "collected_at",
        hour_start(F.col("collected_at")).alias("poll"), F.col("collected_at").cast("date").alias("day"))
    broadcasts = rows.groupBy("day", "poll", "game_id", "id").agg(F.coalesce(F.max("viewer_count"), F.lit(0)).alias("viewers"))
    polls = broadcasts.groupBy("day", "poll", "game_id").agg(F.sum("viewers").alias("viewers"))
    ids = broadcasts.select("day", "game_id", "id").distinct().groupBy("day", "game_id").agg(F.count("*").alias("broadcasts"))
    named = rows.groupBy("day", "game_id", "collected_at").agg(F.min("game_name").alias("game_name"))
    names = named.groupBy("day", "game_id").agg(F.max_by("game_name", "collected_at").alias("game_name"))
    per_day = polls.select("day", "poll").distinct().groupBy("day").agg(F.count("*").alias("polls"))
    averages = (
        polls.groupBy("day", "game_id").agg(F.sum("viewers").alias("total"), F.max("viewers").alias("peak_viewers"))
        .join(per_day, "day").withColumn("average_viewers", F.col("total") / F.col("polls"))
    )
    every = averages.groupBy("day").agg(F.sum("average_viewers").alias("all_viewers"))
    return averages.join(every, "day").join(ids, ["day", "game_id"]).join(names, ["day", "game_id"]).select(
        "game_id", "day", "game_name", "broadcasts", "average_viewers", "peak_viewers",
        (F.col("average_viewers") * 100 / F.nullif("all_viewers", F.lit(0))).alias("share_pct"))


def channel_view_growth(videos: DataFrame) -> DataFrame:
    """Views that each channel's videos gained per day since they were last seen, with growth rate.

    A video's state on a day is its last row with a view count; a video seen for the first time gains nothing.
    """
    last = Window.partitionBy("video_id", "day").orderBy(
        F.desc("collected_at"), F.desc("view_count"), F.asc_nulls_last("channel_id"), F.asc_nulls_last("channel_title"))
    counted = videos.where("view_count is not null").withColumn("day", F.col("collected_at").cast("date"))
    states = counted.withColumn("nth", F.row_number().over(last)).where("nth = 1")
    gain = F.col("view_count") - F.lag("view_count").over(Window.partitionBy("video_id").orderBy("day"))
    # by exact time first: the last state's title, and few rows for a channel with many videos
    timed = states.withColumn("gain", F.coalesce(gain, F.lit(0))).groupBy("channel_id", "day", "collected_at").agg(
        F.min("channel_title").alias("channel_title"), F.count("*").alias("video_count"),
        F.sum("view_count").alias("total_views"), F.sum("gain").alias("views_gained"))
    return timed.groupBy("channel_id", "day").agg(
        F.max_by("channel_title", "collected_at").alias("channel_title"), F.sum("video_count").alias("video_count"),
        F.sum("total_views").alias("total_views"), F.sum("views_gained").alias("views_gained"),
    ).withColumn("growth_rate", metrics.positive_growth_rate(F.col("views_gained"), F.col("total_views")))
