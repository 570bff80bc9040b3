"""Raw (bronze) files as a DataFrame of ``file_path, modified_at, content``.

``file_path`` is relative to the raw root, ``modified_at`` is the file's modification time as a
UTC wall clock and ``content`` the whole text. The same frame comes from reading a raw folder tree
(:func:`read_raw_files`) or from a table of landed files, so every transform works on both.

Raw folders are ``<source>/<kind>/<yyyy-MM-dd>/[<HH>/]``; hourly kinds have the hour level.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrend.functions.timefns import instant_to_utc, slot_start, stamp_from_name, utc_to_seoul
from snaptrend.operators.joins import broadcast_if_small

# Raw kinds landed once per hour folder; every other kind lands in day folders.
HOURLY_KINDS = ("players", "streams", "top_categories", "videos")

SLOT_PATTERN = r"^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})/(?:(\d{2})/)?([^/]+)$"


def read_raw_files(spark: SparkSession, root: str, globs: Iterable[str] | None = None) -> DataFrame:
    """Reads raw documents under ``root`` as whole texts, one row per file.

    Without ``globs`` the whole tree is read. ``globs`` are relative to ``root``; pass slot-specific
    ones (``steam/players/2025-01-12/0[4-8]/*``) so that only the needed folders are listed and read.
    A multi-line JSON file cannot be split, so parallelism comes from the number of files.
    """
    root = root.rstrip("/")
    if globs is None:
        df = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    else:
        df = spark.read.text([f"{root}/{g}" for g in globs], wholetext=True)
    return df.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        instant_to_utc(F.col("_metadata.file_modification_time")).alias("modified_at"),
        F.col("value").alias("content"),
    )


def relative_path(absolute: Column, root: str) -> Column:
    """A file's path relative to ``root`` (scheme and authority of either side ignored)."""
    root_path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", root.rstrip("/")) + "/"
    start = F.instr(absolute, root_path) + F.lit(len(root_path))
    return absolute.substr(start, F.length(absolute))


def with_slot(files: DataFrame) -> DataFrame:
    """Adds ``source, kind, slot_date, slot_hour, slot_folder, file_name, slot_start`` from the path.

    A file counts only when it sits directly in a slot folder: hourly kinds need the hour level and
    daily kinds must not have it. Other files get a NULL ``slot_folder``.
    """
    path = F.col("file_path")
    source = F.regexp_extract(path, SLOT_PATTERN, 1)
    kind = F.regexp_extract(path, SLOT_PATTERN, 2)
    day = F.try_to_date(F.regexp_extract(path, SLOT_PATTERN, 3), "yyyy-MM-dd")
    hour_text = F.regexp_extract(path, SLOT_PATTERN, 4)
    hour = F.when(hour_text != "", hour_text.cast("int"))
    hourly = kind.isin(*HOURLY_KINDS)
    valid = (
        path.rlike(SLOT_PATTERN)
        & day.isNotNull()
        & F.when(hourly, hour.isNotNull() & (hour < 24)).otherwise(hour.isNull())
    )
    return (
        files.withColumn("_valid", F.coalesce(valid, F.lit(False)))
        .withColumn("source", F.when(F.col("_valid"), source))
        .withColumn("kind", F.when(F.col("_valid"), kind))
        .withColumn("slot_date", F.when(F.col("_valid"), day))
        .withColumn("slot_hour", F.when(F.col("_valid"), hour))
        .withColumn("slot_folder", F.when(F.col("_valid"), F.regexp_extract(path, r"^(.*)/[^/]+$", 1)))
        .withColumn("file_name", F.regexp_extract(path, r"([^/]+)$", 1))
        .withColumn("slot_start", slot_start(F.col("slot_date"), F.col("slot_hour")))
        .drop("_valid")
    )


def raw_of_kind(files: DataFrame, source: str, kind: str, json_only: bool = True) -> DataFrame:
    """Raw files of one kind that sit directly in slot folders (``*.json`` only by default)."""
    # the plain prefix reaches the scan; the slot columns are computed from what is left
    slotted = with_slot(files.where(F.col("file_path").startswith(f"{source}/{kind}/"))).where(F.col("source").isNotNull())
    if json_only:
        slotted = slotted.where(F.col("file_name").endswith(".json"))
    return slotted


def slot_newest_modified(files: DataFrame) -> DataFrame:
    """Newest modification time per slot folder, from metadata only (the content is pruned away)."""
    return (
        files.where(F.col("slot_folder").isNotNull())
        .groupBy("slot_folder")
        .agg(F.max("modified_at").alias("slot_newest_modified"))
    )


def collected_at_expr(stamp: Column, newest_modified: Column, start: Column) -> Column:
    """The stamp in the name; else the slot's newest modification time in Seoul time; else the slot start."""
    return F.coalesce(stamp, utc_to_seoul(newest_modified), start)


def with_collected_at(files: DataFrame, slot_metadata: DataFrame | None = None) -> DataFrame:
    """Adds ``stamp`` and ``collected_at`` to slotted raw files.

    ``slot_metadata`` (``file_path, modified_at`` of every file landed so far) defaults to the files
    themselves; a streaming batch passes the whole landing so that the fallback time does not depend
    on how files were grouped into batches. The per-slot summary is bounded by the number of slot
    folders and is broadcast behind a size check.
    """
    meta = files if slot_metadata is None else with_slot(slot_metadata)
    newest = broadcast_if_small(slot_newest_modified(meta.select("slot_folder", "modified_at")))
    stamped = files.withColumn("stamp", stamp_from_name(F.col("file_name")))
    return stamped.join(newest, "slot_folder", "left").withColumn(
        "collected_at", collected_at_expr(F.col("stamp"), F.col("slot_newest_modified"), F.col("slot_start"))
    ).drop("slot_newest_modified")


def page_number(file_name: Column) -> Column:
    """The page in ``fetch_<kind>_<page>_<stamp>.json`` names."""
    text = F.regexp_extract(file_name, r"^fetch_[a-z_]+?_(\d+)_", 1)
    return F.when(text != "", text.cast("long"))


