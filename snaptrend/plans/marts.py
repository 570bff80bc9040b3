"""Gold marts: the newest snapshot compared with the one before.

"Newest" is always the table-wide newest ``collected_at`` and "previous" the largest one below it
(not each entity's own newest), exactly as the serving layer reads them. Each comparison is an
equi-join of two snapshot slices, so only two snapshots are shuffled, never the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrend.functions import metrics
from snaptrend.functions.text import is_game_category, is_plain_name, NON_GAME_CATEGORIES, PLAIN_NAME_PATTERN
from snaptrend.functions.timefns import hour_start, hours, minute_start
from snaptrend.operators.joins import broadcast_if_small
from snaptrend.operators.snapshots import (
    hour_window, latest_snapshot, previous_snapshot, snapshot_sequence,
)

# ---- players ------------------------------------------------------------------------------------

PLAYER_OVERVIEW_COLUMNS = ["game_name", "steam_player_count", "steam_player_increase", "collected_at"]


def _overview_rows(current: DataFrame, previous: DataFrame, names: DataFrame, on: list[str]) -> DataFrame:
    named = names.where(F.col("app_name").isNotNull()).select("app_id", "app_name")
    prev = previous.select(*[F.col(c).alias(f"_p_{c}") for c in on], F.col("player_count").alias("_prev_count"))
    cond = [current[c] == prev[f"_p_{c}"] for c in on]
    joined = current.join(named, "app_id").join(prev, cond, "left")
    return joined.select(
        F.col("app_name").alias("game_name"),
        F.col("player_count").alias("steam_player_count"),
        (F.col("player_count") - F.coalesce(F.col("_prev_count"), F.lit(0))).alias("steam_player_increase"),
        F.col("collected_at"),
    )


def player_overview(players: DataFrame, names: DataFrame) -> DataFrame:
    """Newest player count per named game and its increase; a missing previous count counts as 0."""
    return _overview_rows(latest_snapshot(players), previous_snapshot(players), names, ["app_id"])


def player_overview_history(players: DataFrame, names: DataFrame) -> DataFrame:
    """The player overview of every snapshot at once, as if each had been the newest.

    Each row is tied to its snapshot's predecessor through the snapshot calendar, then the rows are
    joined with the previous snapshot's rows on ``(app_id, snapshot)``: one distributed equi-join
    instead of one job per snapshot.
    """
    calendar = broadcast_if_small(snapshot_sequence(players))
    current = players.join(calendar, players["collected_at"] == calendar["snapshot_at"]).drop("snapshot_at")
    previous = players.withColumnRenamed("collected_at", "previous_at").where(F.col("previous_at").isNotNull())
    return _overview_rows(current, previous, names, ["app_id", "previous_at"])


# ---- reviews and popularity ---------------------------------------------------------------------

POPULAR_COLUMNS = [
    "game_name", "steam_app_id", "header_image", "player_count", "player_count_increase", "review_score",
    "positive_review_ratio", "collected_at",
]


def popular_games(players: DataFrame, reviews: DataFrame, names: DataFrame, images: DataFrame) -> DataFrame:
    """Newest player count per listed app with its increase (NULL without a previous row), the newest
    review score and positive ratio (each table at its own newest snapshot) and the header image.
    Every match multiplies rows; apps missing from the list are dropped, NULL names are kept."""
    current = latest_snapshot(players).select("app_id", "player_count", "collected_at")
    prev = previous_snapshot(players).select(F.col("app_id").alias("_p_app"), F.col("player_count").alias("_prev"))
    rev = latest_snapshot(reviews).select(
        F.col("app_id").alias("_r_app"), "review_score", "total_positive", "total_reviews", F.lit(True).alias("_has_review")
    )
    img = images.select(F.col("app_id").alias("_i_app"), "header_image")
    joined = (
        names.select("app_id", "app_name")
        .join(current, "app_id")
        .join(prev, F.col("app_id") == F.col("_p_app"), "left")
        .join(rev, F.col("app_id") == F.col("_r_app"), "left")
        .join(img, F.col("app_id") == F.col("_i_app"), "left")
    )
    ratio = F.when(F.col("_has_review"), metrics.percent_of(F.col("total_positive"), F.col("total_reviews")))
    return joined.select(
        F.col("app_name").alias("game_name"), F.col("app_id").alias("steam_app_id"), "header_image",
        "player_count", (F.col("player_count") - F.col("_prev")).alias("player_count_increase"),
        "review_score", ratio.alias("positive_review_ratio"), "collected_at",
    )


TOP_RATED_COLUMNS = [
    "game_name", "header_image", "positive_review_ratio", "positive_review_increase", "negative_review_increase",
    "total_positive", "total_negative", "collected_at",
]


def top_rated_games(reviews: DataFrame, names: DataFrame, images: DataFrame, match_on: str = "game_name") -> DataFrame:
    """Newest review totals per listed app, positive ratio, and increases against the previous day.

    ``match_on="game_name"`` pairs a current row with every previous row whose app has the same name
    (apps sharing a name multiply, NULL names never match); ``match_on="app_id"`` pairs by app id.
    """
    current = names.select("app_id", "app_name").join(
        latest_snapshot(reviews).select("app_id", "total_positive", "total_negative", "total_reviews", "collected_at"),
        "app_id",
    )
    prev = previous_snapshot(reviews).select(
        F.col("app_id").alias("_p_app"), F.col("total_positive").alias("_p_pos"), F.col("total_negative").alias("_p_neg")
    )
    if match_on == "game_name":
        prev = prev.join(names.select(F.col("app_id").alias("_p_app"), F.col("app_name").alias("_p_name")), "_p_app")
        cond = F.col("app_name") == F.col("_p_name")
    elif match_on == "app_id":
        cond = F.col("app_id") == F.col("_p_app")
    else:
        raise ValueError(f"match_on must be 'game_name' or 'app_id', not {match_on!r}")
    img = images.select(F.col("app_id").alias("_i_app"), "header_image")
    joined = current.join(prev, cond, "left").join(img, F.col("app_id") == F.col("_i_app"), "left")
    return joined.select(
        F.col("app_name").alias("game_name"), "header_image",
        metrics.percent_of(F.col("total_positive"), F.col("total_reviews")).alias("positive_review_ratio"),
        (F.col("total_positive") - F.col("_p_pos")).alias("positive_review_increase"),
        (F.col("total_negative") - F.col("_p_neg")).alias("negative_review_increase"),
        "total_positive", "total_negative", "collected_at",
    )


# ---- live streams ---------------------------------------------------------------------------------

STREAM_SUMMARY_COLUMNS = [
    "game_name", "top_streamer", "total_streams", "total_viewers", "viewer_increase", "is_mature_content",
    "collected_at",
]


def _qualifying(rows: DataFrame, min_viewers: int, excluded: tuple[str, ...], pattern: str) -> DataFrame:
    return rows.where(
        (F.col("viewer_count") > min_viewers) & is_plain_name(F.col("game_name"), pattern)
        & is_game_category(F.col("game_name"), excluded)
    )


def _busiest(rows: DataFrame, keys: list[Column | str]) -> DataFrame:
    """The user with the most viewers per key (NULL counts skipped; ties to the smallest name).

    ``min_by`` over ``(-viewers, name is NULL, name)`` is an ordinary aggregate with a partial
    (map-side) phase, so a hot game never gathers its rows in one task.
    """
    order = F.struct((-F.col("viewer_count")).alias("v"), F.col("user_name").isNull().alias("n"), F.col("user_name").alias("u"))
    return rows.where(F.col("viewer_count").isNotNull()).groupBy(*keys).agg(F.min_by("user_name", order).alias("top_streamer"))


def stream_game_summary(streams: DataFrame, min_viewers: int = 100, excluded: tuple[str, ...] = NON_GAME_CATEGORIES,
                        lag_hours: int = 4, symmetric: bool = False, top_scope: str = "minute",
                        pattern: str = PLAIN_NAME_PATTERN) -> DataFrame:
    """Per game in the clock hour of the newest stream row: broadcasts, viewers, change against the
    hour ``lag_hours`` earlier, top streamer and any-mature flag.

    Current rows must have more than ``min_viewers`` viewers, a plain name and a game category. By
    default the earlier hour is unfiltered (``symmetric=True`` filters it the same way) and the top
    streamer is the busiest of the game's rows in the minute of the group's last row
    (``top_scope="snapshot"``: of the whole newest hour, unfiltered).
    """
    summary = _poll_summaries(
        hour_window(streams, streams), hour_window(streams, streams, lag_hours), min_viewers, excluded, lag_hours, symmetric, top_scope, pattern)
    return summary.drop("poll")


def stream_game_summary_history(streams: DataFrame, min_viewers: int = 100, excluded: tuple[str, ...] = NON_GAME_CATEGORIES,
                                lag_hours: int = 4, pattern: str = PLAIN_NAME_PATTERN) -> DataFrame:
    """The stream summary of every clock hour at once, as if each had been the newest; ``poll`` names the hour."""
    return _poll_summaries(streams, streams, min_viewers, excluded, lag_hours, False, "minute", pattern)


def _poll_summaries(rows: DataFrame, earlier: DataFrame, min_viewers: int, excluded: tuple[str, ...], lag_hours: int,
                    symmetric: bool, top_scope: str, pattern: str) -> DataFrame:
    """Summary of each clock hour of ``rows`` against the hour ``lag_hours`` before it in ``earlier``."""
    rows = rows.withColumn("poll", hour_start(F.col("collected_at")))
    groups = _qualifying(rows, min_viewers, excluded, pattern).groupBy("poll", "game_id", "game_name").agg(
        F.count("id").alias("total_streams"),
        F.sum("viewer_count").alias("total_viewers"),
        F.bool_or("is_mature").alias("is_mature_content"),
        F.max("collected_at").alias("collected_at"),
    )
    if top_scope == "minute":
        minute = minute_start(F.col("collected_at"))
        groups = groups.withColumn("_within", minute)
        top = _busiest(rows.withColumn("_within", minute), ["game_id", "_within"])
    elif top_scope == "snapshot":
        groups = groups.withColumn("_within", F.col("poll"))
        top = _busiest(rows.withColumn("_within", F.col("poll")), ["game_id", "_within"])
    else:
        raise ValueError(f"top_scope must be 'minute' or 'snapshot', not {top_scope!r}")
    if symmetric:
        earlier = _qualifying(earlier, min_viewers, excluded, pattern)
    before = earlier.groupBy((hour_start(F.col("collected_at")) + hours(lag_hours)).alias("poll"), "game_id", "game_name").agg(
        F.sum("viewer_count").alias("_before"))
    joined = groups.join(top, ["game_id", "_within"], "left").join(before, ["poll", "game_id", "game_name"], "left")
    return joined.where(F.col("total_viewers") > 0).select(
        "game_name", "top_streamer", "total_streams", "total_viewers",
        (F.col("total_viewers") - F.col("_before")).alias("viewer_increase"), "is_mature_content", "collected_at", "poll",
    )


STREAM_OVERVIEW_COLUMNS = ["game_name", "twitch_viewer_count", "twitch_viewer_increase", "collected_at"]


def stream_overview(summary: DataFrame, latest: str = "exact") -> DataFrame:
    """Summary rows with viewers above 0 at the summary's newest timestamp.

    ``latest="exact"`` keeps rows whose last row has the newest timestamp to the microsecond (games
    last seen on an earlier page drop out); ``latest="hour"`` keeps the whole newest clock hour.
    """
    positive = summary.where(F.col("total_viewers") > 0)
    if latest == "exact":
        kept = latest_snapshot(positive)
    elif latest == "hour":
        kept = hour_window(positive, positive)
    else:
        raise ValueError(f"latest must be 'exact' or 'hour', not {latest!r}")
    return kept.select(*_stream_overview_columns())


def _stream_overview_columns() -> list[Column]:
    return [F.col("game_name"), F.col("total_viewers").alias("twitch_viewer_count"),
            F.col("viewer_increase").alias("twitch_viewer_increase"), F.col("collected_at")]


def stream_overview_history(streams: DataFrame) -> DataFrame:
    """The stream overview of every clock hour at once, as if each had been the newest."""
    summary = stream_game_summary_history(streams)
    newest = summary.groupBy("poll").agg(F.max("collected_at").alias("collected_at"))
    return summary.join(newest, ["poll", "collected_at"]).select(*_stream_overview_columns())


# ---- videos -----------------------------------------------------------------------------------------

VIEW_TREND_COLUMNS = [
    "video_id", "title", "channel_id", "channel_title", "current_view_count", "previous_view_count",
    "view_change_text", "view_growth_pct", "current_collected_at",
]
LIKE_TREND_COLUMNS = [
    "video_id", "title", "channel_title", "current_like_count", "previous_like_count", "like_change_text",
    "like_growth_pct", "current_view_count", "current_collected_at",
]


def _video_pairs(videos: DataFrame, measure: str) -> DataFrame:
    # Whole-row repeats count once. The anchors do not change under de-duplication, so they are taken
    # from the table itself and only the two snapshot slices are de-duplicated (not the whole history).
    return _with_previous(latest_snapshot(videos), previous_snapshot(videos), measure, ["video_id"])


def _with_previous(current: DataFrame, previous: DataFrame, measure: str, on: list[str]) -> DataFrame:
    return current.distinct().join(previous.distinct().select(*on, F.col(measure).alias("_prev")), on, "left")


def _view_trend(pairs: DataFrame) -> DataFrame:
    change = F.col("view_count") - F.col("_prev")
    return pairs.select(
        "video_id", "title", "channel_id", "channel_title",
        F.col("view_count").alias("current_view_count"), F.col("_prev").alias("previous_view_count"),
        metrics.signed_change_text(F.col("view_count"), F.col("_prev")).alias("view_change_text"),
        metrics.change_percent(change, F.col("_prev")).alias("view_growth_pct"),
        F.col("collected_at").alias("current_collected_at"),
    )


def video_view_trend(videos: DataFrame) -> DataFrame:
    """Each video of the newest snapshot (whole-row repeats once) with current and previous views,
    the signed change text and the growth percent against the previous view count."""
    return _view_trend(_video_pairs(videos, "view_count"))


def video_overview_history(videos: DataFrame) -> DataFrame:
    """The video overview of every snapshot at once, as if each had been the newest."""
    calendar = broadcast_if_small(snapshot_sequence(videos))
    current = videos.join(calendar, videos["collected_at"] == calendar["snapshot_at"]).drop("snapshot_at")
    previous = videos.withColumnRenamed("collected_at", "previous_at")
    return video_overview(_view_trend(_with_previous(current, previous, "view_count", ["video_id", "previous_at"])))


def video_like_trend(videos: DataFrame) -> DataFrame:
    """The same for likes, also carrying the current view count."""
    p = _video_pairs(videos, "like_count")
    change = F.col("like_count") - F.col("_prev")
    return p.select(
        "video_id", "title", "channel_title",
        F.col("like_count").alias("current_like_count"), F.col("_prev").alias("previous_like_count"),
        metrics.signed_change_text(F.col("like_count"), F.col("_prev")).alias("like_change_text"),
        metrics.change_percent(change, F.col("_prev")).alias("like_growth_pct"),
        F.col("view_count").alias("current_view_count"),
        F.col("collected_at").alias("current_collected_at"),
    )


VIDEO_OVERVIEW_COLUMNS = ["title", "channel_title", "current_view_count", "view_count_change", "collected_at"]


def video_overview(view_trend: DataFrame) -> DataFrame:
    """Trend rows with views above 0 and their change; a missing previous count gives a change of 0."""
    return view_trend.where(F.col("current_view_count") > 0).select(
        "title", "channel_title", "current_view_count",
        F.when(F.col("previous_view_count").isNull(), F.lit(0).cast("long"))
        .otherwise(F.col("current_view_count") - F.col("previous_view_count")).alias("view_count_change"),
        F.col("current_collected_at").alias("collected_at"),
    )
