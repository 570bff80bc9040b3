"""Reports and serving queries over the marts: top-k lists, rankings and feeds.

Every order is total: after the stated keys, ties are broken by the remaining output columns,
ascending with NULLs last, so results do not depend on partitioning. Top-k reports use Spark's
distributed top-k; full listings get positions from the range-partitioned numbering in
:mod:`snaptrend.operators.positions`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrend.functions import metrics
from snaptrend.operators.positions import rank_desc, top_k_with_position, with_position


def total_order(columns: Sequence[str], leading: Sequence[str], leading_keys: Sequence[Column] = ()) -> list[Column]:
    """The ``leading`` columns descending with NULLs last (or explicit ``leading_keys``), then every
    other column of ``columns`` ascending with NULLs last."""
    lead = list(leading_keys) or [F.col(c).desc_nulls_last() for c in leading]
    rest = [F.col(c).asc_nulls_last() for c in columns if c not in leading]
    return [*lead, *rest]


def _positioned(df: DataFrame, columns: Sequence[str], leading: Sequence[str], k: int | None) -> DataFrame:
    shaped = df.select(*columns)
    order = total_order(columns, leading)
    out = with_position(shaped, order) if k is None else top_k_with_position(shaped, order, k)
    return out.select("position", *columns)


def player_growth_report(overview: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` games of the player overview by current players, with growth rate."""
    rows = overview.withColumn(
        "steam_growth_rate", metrics.growth_rate(F.col("steam_player_increase"), F.col("steam_player_count"))
    )
    cols = ["game_name", "steam_player_count", "steam_player_increase", "steam_growth_rate", "collected_at"]
    return _positioned(rows, cols, ["steam_player_count"], k)


def popularity_ranking(popular: DataFrame) -> DataFrame:
    """``RANK()`` by players within each snapshot, then whole-row de-duplication (so repeats leave gaps)."""
    ranked = rank_desc(popular, ["collected_at"], "player_count", "popularity_rank")
    cols = ["game_name", "steam_app_id", "header_image", "player_count", "player_count_increase", "review_score",
            "positive_review_ratio", "collected_at"]
    return ranked.select("popularity_rank", *cols).distinct()


def top_rated_report(top_rated: DataFrame) -> DataFrame:
    """All top-rated rows by positive ratio, then positive-review increase, both descending."""
    cols = ["game_name", "header_image", "positive_review_ratio", "positive_review_increase",
            "negative_review_increase", "total_positive", "total_negative", "collected_at"]
    lead = ["positive_review_ratio", "positive_review_increase"]
    return _positioned(top_rated, cols, lead, None)


SUMMARY_COLUMNS = ["game_name", "top_streamer", "total_streams", "total_viewers", "viewer_increase",
                   "is_mature_content", "collected_at"]


def top_stream_games(summary: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` games of the stream summary with the most viewers."""
    return _positioned(summary, SUMMARY_COLUMNS, ["total_viewers"], k)


def stream_growth_report(overview: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` games of the stream overview by viewers, with four-hour growth rate."""
    rows = overview.withColumn(
        "twitch_growth_rate", metrics.growth_rate(F.col("twitch_viewer_increase"), F.col("twitch_viewer_count"))
    )
    cols = ["game_name", "twitch_viewer_count", "twitch_viewer_increase", "twitch_growth_rate", "collected_at"]
    return _positioned(rows, cols, ["twitch_viewer_count"], k)


def video_growth_report(overview: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` videos by views, with a growth rate counted only for positive changes."""
    rows = overview.where(F.col("current_view_count") > 0).withColumn(
        "view_growth_rate", metrics.positive_growth_rate(F.col("view_count_change"), F.col("current_view_count"))
    )
    cols = ["title", "channel_title", "current_view_count", "view_count_change", "view_growth_rate", "collected_at"]
    return _positioned(rows, cols, ["current_view_count"], k)


def video_view_feed(view_trend: DataFrame) -> DataFrame:
    """The whole view trend: newest collection time first, then most viewed."""
    cols = ["video_id", "title", "channel_id", "channel_title", "current_view_count", "previous_view_count",
            "view_change_text", "view_growth_pct", "current_collected_at"]
    lead = ["current_collected_at", "current_view_count"]
    return _positioned(view_trend, cols, lead, None)


def video_like_feed(like_trend: DataFrame) -> DataFrame:
    """The whole like trend: newest collection time first, then most viewed (likes do not lead)."""
    cols = ["video_id", "title", "channel_title", "current_like_count", "previous_like_count", "like_change_text",
            "like_growth_pct", "current_view_count", "current_collected_at"]
    lead = ["current_collected_at", "current_view_count"]
    return _positioned(like_trend, cols, lead, None)


def stream_game_feed(summary: DataFrame, k: int = 100) -> DataFrame:
    """``k`` summary rows, largest viewer increase first (NULLs last), then most viewers."""
    lead = ["viewer_increase", "total_viewers"]
    return _positioned(summary, SUMMARY_COLUMNS, lead, k)
