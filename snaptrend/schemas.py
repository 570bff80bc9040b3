"""Declared schemas: raw document entries, silver snapshot tables, loaded tables and marts.

Every reader declares its schema, so no inference scan runs and a field missing from one batch
cannot change a table.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---- raw entry and element schemas -------------------------------------------------------------

PLAYER_ENTRY = struct(("response", struct(("player_count", L), ("result", L))))

REVIEW_ENTRY = struct(
    ("query_summary", struct(
        ("review_score", L), ("review_score_desc", S), ("total_positive", L),
        ("total_negative", L), ("total_reviews", L),
    )),
)

DISCOUNT_ENTRY = struct(
    ("success", B),
    ("data", struct(("price_overview", struct(
        ("currency", S), ("initial", L), ("final", L), ("discount_percent", L),
    )))),
)

DETAIL_ENTRY = struct(
    ("success", B),
    ("data", struct(("header_image", S), ("capsule_image", S), ("capsule_imagev5", S))),
)

LISTING_ENTRY = struct(
    ("success", B),
    ("data", struct(("name", S), *[(f.name, f.dataType) for f in DETAIL_ENTRY["data"].dataType])),
)

STREAM_ELEMENT = struct(
    ("id", S), ("user_id", S), ("user_login", S), ("user_name", S), ("game_id", S), ("game_name", S),
    ("type", S), ("title", S), ("tags", T.ArrayType(S)), ("viewer_count", L), ("started_at", S),
    ("language", S), ("thumbnail_url", S), ("tag_ids", T.ArrayType(S)), ("is_mature", B),
)

CATEGORY_ELEMENT = struct(("id", S), ("name", S), ("box_art_url", S), ("igdb_id", S))

VIDEO_ELEMENT = struct(
    ("id", S),
    ("snippet", struct(
        ("publishedAt", S), ("channelId", S), ("title", S), ("description", S),
        ("channelTitle", S), ("tags", T.ArrayType(S)),
    )),
    ("statistics", struct(("viewCount", S), ("likeCount", S), ("commentCount", S))),
)

_NAMED = T.ArrayType(struct(("name", S)))
CATALOG_ELEMENT = struct(
    ("id", I), ("name", S), ("released", S), ("rating", D), ("ratings_count", I), ("reviews_count", I),
    ("platforms", T.ArrayType(struct(("platform", struct(("name", S)))))),
    ("genres", _NAMED), ("tags", _NAMED),
)

# ---- raw files ----------------------------------------------------------------------------------

RAW_FILES = struct(("file_path", S), ("modified_at", TS), ("content", S))

# ---- silver snapshot tables (as the transforms produce them) --------------------------------------

PLAYER_COUNTS = struct(("app_id", S), ("player_count", L), ("result", L), ("collected_at", TS))
REVIEW_METAS = struct(
    ("app_id", S), ("review_score", L), ("review_score_desc", S), ("total_positive", L),
    ("total_negative", L), ("total_reviews", L), ("collected_at", TS),
)
DISCOUNTS = struct(
    ("app_id", S), ("currency", S), ("initial_price", L), ("final_price", L), ("discount_percent", L),
    ("collected_at", TS),
)
GAME_IMAGES = struct(
    ("app_id", S), ("header_image", S), ("capsule_image", S), ("capsule_imagev5", S),
    ("ingested_at", TS), ("deleted_at", TS),
)
LIVE_STREAMS = struct(
    ("id", S), ("user_name", S), ("game_id", S), ("game_name", S), ("type", S), ("title", S),
    ("viewer_count", L), ("language", S), ("is_mature", B), ("collected_at", TS),
)
TOP_CATEGORIES = struct(("id", S), ("name", S), ("igdb_id", S), ("rank", I), ("collected_at", TS))
VIDEOS = struct(
    ("video_id", S), ("published_at", TS), ("channel_id", S), ("title", S), ("channel_title", S),
    ("tags", S), ("view_count", L), ("like_count", L), ("comment_count", L), ("collected_at", TS),
)
VIDEO_DETAILS = struct(
    ("video_id", S), ("published_at", S), ("channel_id", S), ("title", S), ("description", S),
    ("channel_title", S), ("tags", T.ArrayType(S)), ("view_count", L), ("like_count", L),
    ("comment_count", L), ("collected_at", TS),
)
GAME_CATALOG = struct(
    ("id", I), ("name", S), ("released", S), ("rating", D), ("ratings_count", I), ("reviews_count", I),
    ("platforms", S), ("genres", S), ("tags", S),
)
GAME_CATALOG_LISTS = struct(
    ("id", I), ("name", S), ("released", S), ("rating", D), ("ratings_count", I), ("reviews_count", I),
    ("platforms", T.ArrayType(S)), ("genres", T.ArrayType(S)), ("tags", T.ArrayType(S)),
)


def with_ingested(schema: T.StructType) -> T.StructType:
    """The loaded form of a snapshot table: the silver columns plus ``ingested_at``."""
    return T.StructType(list(schema.fields) + [T.StructField("ingested_at", TS, True)])


# ---- dimensions and loaded tables as stored ---------------------------------------------------

APP_NAMES = struct(("app_id", S), ("app_name", S))
APP_IMAGES = GAME_IMAGES

LOADED = {
    "player_counts": with_ingested(PLAYER_COUNTS),
    "review_metas": with_ingested(REVIEW_METAS),
    "live_streams": with_ingested(LIVE_STREAMS),
    "video_stats": with_ingested(VIDEOS),
    "top_categories": with_ingested(TOP_CATEGORIES),
    "discounts": with_ingested(DISCOUNTS),
    "game_catalog": T.StructType([T.StructField("id", L), *GAME_CATALOG.fields[1:]]),
    "app_names": APP_NAMES,
    "app_images": APP_IMAGES,
    "raw_landings": RAW_FILES,
    "listing_landings": RAW_FILES,
    "game_links": struct(("link_id", L), ("app_id", S), ("game_id", S)),
}
