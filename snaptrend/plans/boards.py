"""Leaderboard tables: the columns a dashboard derives from the marts (positions, tiers,
directions, parsed changes), computed as DataFrame transforms so any client gets the same rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from snaptrend.functions import metrics
from snaptrend.functions.text import natural_key
from snaptrend.operators.positions import top_k_with_position
from snaptrend.plans.reports import _positioned, total_order
from snaptrend.operators.positions import with_position

# Tier cut-offs of the dashboard views, best tier first.
SCORE_TIER_CUTS = (9, 7, 4)  # review score, inclusive
RATIO_TIER_CUTS = (85, 75, 50)  # positive-review percent, inclusive
VIDEO_TIER_CUTS = (100, 90, 70, 50, 30)  # displayed growth percent, exclusive


# Name, value and change columns of each platform's overview.
OVERVIEW_COLUMNS = {
    "steam": ("game_name", "steam_player_count", "steam_player_increase"),
    "youtube": ("title", "current_view_count", "view_count_change"),
    "twitch": ("game_name", "twitch_viewer_count", "twitch_viewer_increase"),
}


def overview_feeds(overviews: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    """The top ``k`` rows of each platform's overview mart in one shape: what the overview pages are served."""
    feeds = None
    for platform, mart in overviews.items():
        shaped = mart.select(
            *[F.col(c).alias(name) for name, c in zip(("name", "value", "change"), OVERVIEW_COLUMNS[platform])], "collected_at")
        top = top_k_with_position(shaped, total_order(shaped.columns, ["value"]), k)
        feed = top.select(F.lit(platform).alias("platform"), "position", *shaped.columns)
        feeds = feed if feeds is None else feeds.unionByName(feed)
    return feeds


def platform_board(player_overview: DataFrame, video_overview: DataFrame, stream_overview: DataFrame,
                   k: int = 10) -> DataFrame:
    """The three platforms' top-``k`` lists in one shape: platform, position, name, value, change, direction."""
    feeds = overview_feeds({"steam": player_overview, "youtube": video_overview, "twitch": stream_overview}, k)
    return feeds.drop("collected_at").withColumn("direction", metrics.direction(F.col("change")))


def most_played_board(popular: DataFrame) -> DataFrame:
    """All popular-games rows by players, with score tiers; a change of 0 counts as falling here."""
    rows = popular.select(
        "game_name", "steam_app_id", "header_image", "player_count", "player_count_increase", "review_score",
        metrics.band(F.col("review_score"), SCORE_TIER_CUTS).alias("score_tier"),
        F.when(F.col("player_count_increase") > 0, F.lit("up")).otherwise(F.lit("down")).alias("change_direction"),
    )
    return _positioned(rows, rows.columns, ["player_count"], None)


def top_rated_board(top_rated: DataFrame) -> DataFrame:
    """All top-rated rows by ratio (two decimals), ratio tiers, app id from the image link, directions."""
    ratio = metrics.round_half_away(F.col("positive_review_ratio"), 2)
    rows = top_rated.select(
        "game_name",
        F.nullif(F.regexp_extract(F.col("header_image"), r"apps/(\d+)", 1), F.lit("")).alias("app_id"),
        "header_image", ratio.alias("positive_ratio"), "positive_review_increase", "negative_review_increase",
        "total_positive", "total_negative",
        metrics.band(ratio, RATIO_TIER_CUTS).alias("ratio_tier"),
        metrics.direction(F.col("positive_review_increase")).alias("positive_direction"),
        metrics.direction(F.col("negative_review_increase")).alias("negative_direction"),
        "collected_at",
    )
    return _positioned(rows, rows.columns, ["positive_ratio"], None)


def _video_board(trend: DataFrame, measure: str, text: str, pct: str, extra: list[str]) -> DataFrame:
    display = metrics.display_percent(F.col(pct))
    rows = trend.select(
        "video_id", "title", "channel_title", *extra,
        metrics.parse_signed_text(F.col(text)).alias("change_value"),
        display.alias("display_pct"),
        metrics.band(display, VIDEO_TIER_CUTS, inclusive=False).alias("ratio_tier"),
    )
    return _positioned(rows, rows.columns, [measure], None)


def most_viewed_board(view_trend: DataFrame) -> DataFrame:
    """All view-trend rows by views: parsed change, display percent and tiers."""
    return _video_board(view_trend, "current_view_count", "view_change_text", "view_growth_pct", ["current_view_count"])


def most_liked_board(like_trend: DataFrame) -> DataFrame:
    """All like-trend rows by likes: parsed change, display percent and tiers."""
    return _video_board(like_trend, "current_like_count", "like_change_text", "like_growth_pct",
                        ["current_like_count", "current_view_count"])


def stream_game_board(summary: DataFrame) -> DataFrame:
    """All stream-summary rows by viewers; an unknown change is shown as 0."""
    shown = F.coalesce(F.col("viewer_increase"), F.lit(0).cast("long"))
    rows = summary.select(
        "game_name", "top_streamer", "total_streams", "total_viewers", shown.alias("shown_change"),
        metrics.direction(shown).alias("direction"), "is_mature_content", "collected_at",
    )
    return _positioned(rows, rows.columns, ["total_viewers"], None)


def natural_name_board(popular: DataFrame) -> DataFrame:
    """Popular-games rows sorted by name in a fixed, locale-free natural order (digit runs as numbers)."""
    cols = ["game_name", "steam_app_id", "player_count", "player_count_increase", "review_score", "collected_at"]
    rows = popular.select(*cols).withColumn("_key", natural_key(F.col("game_name")))
    order = total_order(cols, ["game_name"], [F.col("_key").asc_nulls_last(), F.col("game_name").asc_nulls_last()])
    return with_position(rows, order).select("position", *cols)


def sorted_board(board: DataFrame, column: str, descending: bool = True) -> DataFrame:
    """A leaderboard ordered by any of its columns, with positions counted anew.

    Text sorts naturally (digit runs as numbers), NULLs come last both ways, and equal values keep the board's order.
    """
    if column not in board.columns:
        raise ValueError(f"the board has no column {column!r}, only {', '.join(board.columns)}")
    shown = [c for c in board.columns if c != "position"]
    value = F.col("_before" if column == "position" else column)
    keys = [natural_key(value), value] if board.schema[column].dataType == StringType() else [value]
    order = [key.desc_nulls_last() if descending else key.asc_nulls_last() for key in keys]
    return with_position(board.withColumnRenamed("position", "_before"), [*order, F.col("_before")]).select("position", *shown)
