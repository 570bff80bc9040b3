"""Packing already-fetched API payloads into raw documents, as the collectors land them.

Input rows are single payloads: ``source, kind, collected_at`` (Seoul wall clock of the poll),
``key`` (the app id for keyed documents, else NULL) and ``payload`` (JSON text). Failed (NULL or
unparseable) and empty (``{}``, ``[]``, ``null``) payloads are dropped. Each page becomes one document: an
object keyed by id, a ``{"data": [...]}`` envelope, or a record array. Keyed payloads of one poll are spread
over pages of about ``page_size`` entries by a hash of the key. The others fill pages of exactly
``page_size`` in the order of an optional column ``position``, else of the rows, because the place in a
listing is its rank. So no document is built from an unbounded group.

Spark writers cannot choose file names, so the result is the landing table itself
(``file_path, modified_at, content``) with collector-style paths; every ingest job reads it as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrend.operators.joins import broadcast_if_small
from snaptrend.operators.positions import with_position
from snaptrend.sources.raw import HOURLY_KINDS

# File name prefix per raw kind, as the collectors name their files.
FILE_PREFIX = {
    "players": "combined_players", "review_metas": "combined_review_metas", "discounts": "combined_discounts",
    "details": "combined_details", "streams": "fetch_streams", "top_categories": "fetch_top_categories",
    "videos": "youtube_videos",
}
KEYED_KINDS = ("players", "review_metas", "discounts", "details")
ENVELOPE_KINDS = ("streams", "top_categories")


def _usable(payload: Column) -> Column:
    parsed = F.try_parse_json(payload)
    text = F.to_json(parsed)
    return parsed.isNotNull() & ~text.isin("{}", "[]", "null")


def land_raw(payloads: DataFrame, landed_at: Column, page_size: int = 1000) -> DataFrame:
    order = F.col("position").cast("long") if "position" in payloads.columns else F.monotonically_increasing_id()
    usable = payloads.withColumn("position", order).where(F.coalesce(_usable(F.col("payload")), F.lit(False)))
    poll = ["source", "kind", "collected_at"]
    listed, usable = usable.where(~F.col("kind").isin(*KEYED_KINDS)), usable.where(F.col("kind").isin(*KEYED_KINDS))
    pages = broadcast_if_small(
        usable.groupBy(*poll).agg(F.ceil(F.count(F.lit(1)) / F.lit(page_size)).cast("long").alias("_pages"))
    )
    # a keyed document holds each id once, so repeats of an id in one poll go to further pages
    # (the window covers one id of one poll)
    repeat = F.row_number().over(Window.partitionBy(*poll, "key").orderBy("payload")) - 1
    spread = usable.join(pages, poll).withColumn(
        "page", F.pmod(F.xxhash64(F.coalesce("key", F.lit(""))), F.col("_pages")) + repeat * F.col("_pages"))
    placed = with_position(listed, [*poll, "position", "payload"], "place")
    first = broadcast_if_small(placed.groupBy(*poll).agg(F.min("place").alias("_first")))
    paged = placed.join(first, poll).withColumn("page", F.floor((F.col("place") - F.col("_first")) / page_size))
    item = F.struct("place", F.coalesce("key", F.lit("")).alias("k"), "payload")
    columns = [*poll, "page", item.alias("item")]
    grouped = (
        spread.withColumn("place", F.lit(0)).select(*columns).union(paged.select(*columns))
        .groupBy(*poll, "page").agg(F.array_sort(F.collect_list("item")).alias("_items"))
    )
    values = F.transform("_items", lambda x: F.parse_json(x["payload"]))
    keyed = F.to_json(F.map_from_arrays(F.transform("_items", lambda x: x["k"]), values))
    envelope = F.to_json(F.struct(values.alias("data"), F.struct(F.lit(None).cast("string").alias("cursor")).alias("pagination")))
    records = F.to_json(values)
    content = (F.when(F.col("kind").isin(*KEYED_KINDS), keyed)
               .when(F.col("kind").isin(*ENVELOPE_KINDS), envelope).otherwise(records))
    stamp = F.date_format("collected_at", "yyyy-MM-dd_HH-mm-ss")
    folder = F.concat_ws("/", "source", "kind", F.date_format("collected_at", "yyyy-MM-dd"))
    folder = F.when(F.col("kind").isin(*HOURLY_KINDS), F.concat(folder, F.lit("/"), F.date_format("collected_at", "HH"))).otherwise(folder)
    prefix = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in FILE_PREFIX.items() for x in kv]), F.col("kind")),
                        F.col("kind"))
    page = F.when(F.col("kind").isin(*ENVELOPE_KINDS), (F.col("page") + 1).cast("string")).otherwise(
        F.lpad(F.col("page").cast("string"), 4, "0"))
    name = F.concat(prefix, F.lit("_"), page, F.lit("_"), stamp, F.lit(".json"))
    return grouped.select(F.concat(folder, F.lit("/"), name).alias("file_path"), landed_at.alias("modified_at"),
                          content.alias("content"))
