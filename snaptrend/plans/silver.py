"""Silver transforms: raw documents to typed snapshot rows.

Each transform takes raw files of its kind that already carry slot columns and ``collected_at``
(see :func:`prepare`) and returns the silver columns plus lineage: ``file_path``, ``modified_at``,
``slot_date`` and ``slot_hour``. Transforms are pure and lazy; writing is left to the sinks.

With ``faults`` the transforms of the snapshot tables also return what is no proper record, from the same parse:
``fault`` says why (NULL for good rows) and ``record`` holds the JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrend import schemas
from snaptrend.functions.timefns import iso_instant_to_utc
from snaptrend.operators.parse import NO_DATA, envelope_elements, keyed_entries, record_elements
from snaptrend.sources.raw import page_number, raw_of_kind, with_collected_at

LINEAGE = ["file_path", "modified_at", "slot_date", "slot_hour"]


def prepare(raw: DataFrame, source: str, kind: str, slot_metadata: DataFrame | None = None, json_only: bool = True) -> DataFrame:
    """Raw files of one kind (``*.json`` only by default) with slot columns, name stamp and recovered ``collected_at``.

    Files of any type in a slot's folder count for its newest modification time.
    """
    if slot_metadata is None:
        slot_metadata = raw.where(F.col("file_path").startswith(f"{source}/{kind}/")).select("file_path", "modified_at")
    return with_collected_at(raw_of_kind(raw, source, kind, json_only), slot_metadata)


def _files(files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return files.select(*LINEAGE, "collected_at", *extra, "content")


def _rows(parsed: DataFrame, columns: list, faults: bool, lacking: F.Column | None = None) -> DataFrame:
    """``columns`` and lineage; with ``faults`` also each row's fault, where ``lacking`` tells records without data."""
    if not faults:
        return parsed.select(*columns, *LINEAGE)
    fault = F.col("fault") if lacking is None else F.coalesce("fault", F.when(lacking, NO_DATA))
    return parsed.select(*columns, *LINEAGE, fault.alias("fault"), "record")


def player_counts(files: DataFrame, faults: bool = False) -> DataFrame:
    """Per app and file: ``response.player_count`` and ``response.result`` (no filter on the result)."""
    e = keyed_entries(_files(files), schemas.PLAYER_ENTRY, key="app_id", faults=faults)
    r = F.col("entry.response")
    columns = ["app_id", r["player_count"].alias("player_count"), r["result"].alias("result"), "collected_at"]
    return _rows(e, columns, faults, r["player_count"].isNull())


def review_summaries(files: DataFrame, faults: bool = False) -> DataFrame:
    """Per app and file: score, description and the three running totals of ``query_summary``."""
    e = keyed_entries(_files(files), schemas.REVIEW_ENTRY, key="app_id", faults=faults)
    q = F.col("entry.query_summary")
    values = ("review_score", "review_score_desc", "total_positive", "total_negative", "total_reviews")
    return _rows(e, ["app_id", *[q[c].alias(c) for c in values], "collected_at"], faults, q["total_reviews"].isNull())


def discounts(files: DataFrame, faults: bool = False) -> DataFrame:
    """Per app and file: currency, initial and final price (minor units, unscaled) and discount percent.

    All four are NULL when ``data`` is an empty array (free apps), absent, or ``success`` is false.
    Each chunk file gives rows only for its own keys.
    """
    e = keyed_entries(_files(files), schemas.DISCOUNT_ENTRY, key="app_id", faults=faults)
    ok = F.coalesce(F.col("entry.success"), F.lit(True))
    p = F.col("entry.data.price_overview")

    def pick(field: str, name: str) -> F.Column:
        return F.when(ok, p[field]).alias(name)

    columns = ["app_id", pick("currency", "currency"), pick("initial", "initial_price"), pick("final", "final_price"),
               pick("discount_percent", "discount_percent"), "collected_at"]
    return _rows(e, columns, faults, ~ok)


def game_images(files: DataFrame) -> DataFrame:
    """Per app: the three store image URLs and two NULL audit timestamps; no ``collected_at``."""
    e = keyed_entries(files.select(*LINEAGE, "content"), schemas.DETAIL_ENTRY, key="app_id")
    ok = F.coalesce(F.col("entry.success"), F.lit(True))
    d = F.col("entry.data")
    none_ts = F.lit(None).cast("timestamp_ntz")
    return e.select(
        "app_id",
        *[F.when(ok, d[c]).alias(c) for c in ("header_image", "capsule_image", "capsule_imagev5")],
        none_ts.alias("ingested_at"), none_ts.alias("deleted_at"), *LINEAGE,
    )


def store_listings(files: DataFrame) -> DataFrame:
    """Per app and file: name and store images. Failed look-ups and entries without data give no row."""
    e = keyed_entries(_files(files), schemas.LISTING_ENTRY, key="app_id")
    good = e.where(F.coalesce("entry.success", F.lit(True)) & F.col("entry.data").isNotNull())
    return good.select("app_id", "entry.data.*", "collected_at", *LINEAGE)


STREAM_FIELDS = ("id", "user_name", "game_id", "game_name", "type", "title", "viewer_count", "language", "is_mature")


def live_streams(files: DataFrame, faults: bool = False) -> DataFrame:
    """One row per broadcast element of each page: 9 of its 15 fields; nothing is de-duplicated."""
    e = envelope_elements(_files(files), schemas.STREAM_ELEMENT, faults=faults)
    return _rows(e, [*[F.col("element")[c].alias(c) for c in STREAM_FIELDS], "collected_at"], faults)


def top_categories(files: DataFrame, rank_scope: str = "page", faults: bool = False) -> DataFrame:
    """One row per category element, box art dropped, with ``rank``.

    ``rank_scope="page"``: the element's 1-based position in its own page, restarting in each page file.
    ``rank_scope="snapshot"``: 1, 2, 3, ... across the slot, by page number, then position in the page.
    A slot holds at most a few pages of categories, so the snapshot window is small per slot.
    """
    e = envelope_elements(_files(files, ("file_name",)), schemas.CATEGORY_ELEMENT, faults=faults)
    cols = [F.col("element")[c].alias(c) for c in ("id", "name", "igdb_id")]
    if rank_scope == "page":
        rank = F.col("position").cast("int")
    elif rank_scope == "snapshot":
        w = Window.partitionBy("slot_date", "slot_hour").orderBy(
            page_number(F.col("file_name")).asc_nulls_last(), F.col("file_path"), F.col("position")
        )
        rank = F.row_number().over(w).cast("int")
    else:
        raise ValueError(f"rank_scope must be 'page' or 'snapshot', not {rank_scope!r}")
    return _rows(e, [*cols, rank.alias("rank"), "collected_at"], faults)


def _count(text) -> F.Column:
    return text.try_cast("long")


def videos(files: DataFrame, faults: bool = False) -> DataFrame:
    """Flattened snippet and statistics; counts read from text (bad text gives NULL), tags joined with ``, ``."""
    e = record_elements(_files(files), schemas.VIDEO_ELEMENT, faults=faults)
    s, st = F.col("element.snippet"), F.col("element.statistics")
    columns = [
        F.col("element.id").alias("video_id"),
        iso_instant_to_utc(s["publishedAt"]).alias("published_at"),
        s["channelId"].alias("channel_id"), s["title"].alias("title"), s["channelTitle"].alias("channel_title"),
        F.array_join(s["tags"], ", ").alias("tags"),
        _count(st["viewCount"]).alias("view_count"), _count(st["likeCount"]).alias("like_count"),
        _count(st["commentCount"]).alias("comment_count"),
        "collected_at",
    ]
    return _rows(e, columns, faults, _count(st["viewCount"]).isNull())


def video_details(files: DataFrame) -> DataFrame:
    """The detailed video form: keeps the description, tags as a list and ``published_at`` as text."""
    e = record_elements(_files(files), schemas.VIDEO_ELEMENT)
    s, st = F.col("element.snippet"), F.col("element.statistics")
    return e.select(
        F.col("element.id").alias("video_id"), s["publishedAt"].alias("published_at"),
        s["channelId"].alias("channel_id"), s["title"].alias("title"), s["description"].alias("description"),
        s["channelTitle"].alias("channel_title"), s["tags"].alias("tags"),
        _count(st["viewCount"]).alias("view_count"), _count(st["likeCount"]).alias("like_count"),
        _count(st["commentCount"]).alias("comment_count"),
        "collected_at", *LINEAGE,
    )


def catalog_files(raw: DataFrame) -> DataFrame:
    """Catalogue files: ``*.json`` anywhere below ``rawg/``."""
    return raw.where(F.col("file_path").startswith("rawg/") & F.col("file_path").endswith(".json"))


def game_catalog(files: DataFrame, lists: bool = False, lineage: bool = False) -> DataFrame:
    """Catalogue records: six scalars plus platform, genre and tag names.

    Default: names joined with ``, `` (NULL names skipped, ``""`` for a missing list); records need
    both id and name. ``lists=True``: names kept as arrays (NULL names and NULL lists kept); only the
    id is required. ``lineage`` adds the file, its modification time and the record's position in it.
    """
    e = record_elements(files.select("file_path", "modified_at", "content"), schemas.CATALOG_ELEMENT)
    r = F.col("element")
    names = {
        "platforms": F.transform(r["platforms"], lambda x: x["platform"]["name"]),
        "genres": F.transform(r["genres"], lambda x: x["name"]),
        "tags": F.transform(r["tags"], lambda x: x["name"]),
    }
    scalars = [r[c].alias(c) for c in ("id", "name", "released", "rating", "ratings_count", "reviews_count")]
    source = ["file_path", "modified_at", "position"] if lineage else []
    if lists:
        out = e.select(*scalars, *[v.alias(k) for k, v in names.items()], *source)
        return out.where(F.col("id").isNotNull())
    out = e.select(*scalars, *[F.concat_ws(", ", v).alias(k) for k, v in names.items()], *source)
    return out.where(F.col("id").isNotNull() & F.col("name").isNotNull())
