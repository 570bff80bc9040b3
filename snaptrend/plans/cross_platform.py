"""One view of each game across the three platforms: players, stream viewers and video attention.

Games are matched by a loose name form (lower case, trademark signs and punctuation dropped). A
video counts for a game when its title contains the game's name as a run of whole words: titles
are cut into word n-grams no longer than the longest game name, and the n-grams are equi-joined
with the names, so matching is a distributed hash join rather than a comparison of every title
with every name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrend.functions.text import is_game_category, match_name
from snaptrend.operators.snapshots import hour_window, latest_snapshot

COLUMNS = ["game_key", "game_name", "steam_player_count", "twitch_viewer_count", "twitch_stream_count",
           "youtube_video_count", "youtube_view_count", "platform_count", "steam_collected_at", "twitch_collected_at",
           "youtube_collected_at"]


def _title_ngrams(videos: DataFrame, max_words) -> DataFrame:
    words = F.split(match_name(F.col("title")), " ")
    with_words = videos.withColumn("_words", F.when(F.col("title").isNotNull(), words))
    starts = with_words.select("*", F.posexplode(F.col("_words")).alias("_i", "_w"))
    lengths = starts.select(
        "*", F.explode(F.sequence(F.lit(1), F.least(max_words, F.size("_words") - F.col("_i")))).alias("_n")
    )
    return lengths.select("video_id", "view_count", "collected_at",
                          F.array_join(F.slice("_words", F.col("_i") + 1, F.col("_n")), " ").alias("game_key"))


def cross_platform_popularity(players: DataFrame, names: DataFrame, streams: DataFrame, videos: DataFrame) -> DataFrame:
    steam = (
        latest_snapshot(players).join(names, "app_id")
        .withColumn("game_key", match_name(F.col("app_name")))
        .where(F.col("game_key").isNotNull())
        .groupBy("game_key")
        .agg(F.min("app_name").alias("steam_name"), F.sum("player_count").alias("steam_player_count"),
             F.max("collected_at").alias("steam_collected_at"))
    )
    twitch = (
        hour_window(streams, streams)
        .where(is_game_category(F.col("game_name")))
        .withColumn("game_key", match_name(F.col("game_name")))
        .where(F.col("game_key").isNotNull())
        .groupBy("game_key")
        .agg(F.min("game_name").alias("twitch_name"), F.sum("viewer_count").alias("twitch_viewer_count"),
             F.count("id").alias("twitch_stream_count"), F.max("collected_at").alias("twitch_collected_at"))
    )
    known = steam.select("game_key").unionByName(twitch.select("game_key")).distinct()
    max_words = known.agg(F.max(F.size(F.split("game_key", " ")))).scalar()
    mentions = (
        _title_ngrams(latest_snapshot(videos).distinct(), F.coalesce(max_words, F.lit(0)))
        .join(known, "game_key", "left_semi")
        .dropDuplicates(["video_id", "game_key"])
    )
    youtube = mentions.groupBy("game_key").agg(
        F.count("video_id").alias("youtube_video_count"), F.sum("view_count").alias("youtube_view_count"),
        F.max("collected_at").alias("youtube_collected_at"),
    )
    joined = steam.join(twitch, "game_key", "full").join(youtube, "game_key", "left")
    # a platform's time is known wherever it has a row, even if all its counts are NULL
    present = (F.col("steam_collected_at").isNotNull().cast("int") + F.col("twitch_collected_at").isNotNull().cast("int")
               + F.col("youtube_video_count").isNotNull().cast("int"))
    return joined.select(
        "game_key", F.coalesce("steam_name", "twitch_name").alias("game_name"), "steam_player_count",
        "twitch_viewer_count", "twitch_stream_count",
        F.coalesce("youtube_video_count", F.lit(0)).alias("youtube_video_count"),
        F.coalesce("youtube_view_count", F.lit(0)).alias("youtube_view_count"),
        present.alias("platform_count"), "steam_collected_at", "twitch_collected_at", "youtube_collected_at",
    )
