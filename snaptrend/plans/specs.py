"""The registry of snapshot tables: raw kind, transform, merge key and cadence of each."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from snaptrend import schemas
from snaptrend.plans import silver


@dataclass(frozen=True)
class TableSpec:
    name: str
    source: str
    kind: str
    transform: Callable[[DataFrame], DataFrame]
    schema: object
    keys: tuple[str, ...]
    hourly: bool

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def slot_columns(self) -> list[str]:
        return ["slot_date", "slot_hour"] if self.hourly else ["slot_date"]


PLAYER_COUNTS = TableSpec("player_counts", "steam", "players", silver.player_counts, schemas.PLAYER_COUNTS,
                          ("app_id", "collected_at"), True)
REVIEW_METAS = TableSpec("review_metas", "steam", "review_metas", silver.review_summaries, schemas.REVIEW_METAS,
                         ("app_id", "collected_at"), False)
LIVE_STREAMS = TableSpec("live_streams", "twitch", "streams", silver.live_streams, schemas.LIVE_STREAMS,
                         ("id", "user_name", "collected_at"), True)
TOP_CATEGORIES = TableSpec("top_categories", "twitch", "top_categories", silver.top_categories,
                           schemas.TOP_CATEGORIES, ("id", "collected_at"), True)
VIDEO_STATS = TableSpec("video_stats", "youtube", "videos", silver.videos, schemas.VIDEOS,
                        ("video_id", "collected_at"), True)
DISCOUNTS = TableSpec("discounts", "steam", "discounts", silver.discounts, schemas.DISCOUNTS,
                      ("app_id", "collected_at"), False)

# Tables loaded into the warehouse by the daily and full-range loads, in load order.
LOADED_SPECS = (PLAYER_COUNTS, REVIEW_METAS, LIVE_STREAMS, TOP_CATEGORIES, VIDEO_STATS)
SPECS = {s.name: s for s in (*LOADED_SPECS, DISCOUNTS)}
