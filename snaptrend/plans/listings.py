"""Store listings and the game catalogue over time, from raw crawls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrend.functions.timefns import ntz
from snaptrend.operators.history import periods
from snaptrend.plans.silver import catalog_files, game_catalog, prepare, store_listings

LISTING = ["name", "header_image", "capsule_image", "capsule_imagev5"]
RECORD = ["name", "released", "rating", "ratings_count", "reviews_count", "platforms", "genres", "tags"]


def store_listing_history(raw: DataFrame) -> DataFrame:
    """Every version of each app's name and images, with the time for which it held.

    Failed look-ups and days without the app change nothing; a state that comes back is a new version.
    """
    held = periods(store_listings(prepare(raw, "steam", "details")), "app_id", LISTING)
    version = F.row_number().over(Window.partitionBy("app_id").orderBy("valid_from"))
    return held.select("app_id", version.alias("version"), *LISTING, "valid_from", "valid_to")


def synced_catalog(raw: DataFrame, catalog: DataFrame, run_at: datetime) -> DataFrame:
    """The catalogue after a new crawl: records of the crawl stamped as collected, vanished ones as deleted.

    ``change`` is ``new``, ``changed``, ``same`` or ``gone``. Of a record that the crawl holds several times the one
    of the newest file counts. A crawl without records has failed and changes nothing.
    """
    crawled = game_catalog(catalog_files(raw), lineage=True)
    newest = F.max_by(F.struct(*RECORD), F.struct("modified_at", "file_path", "position"))
    batch = crawled.groupBy(F.col("id").cast("long").alias("id")).agg(newest.alias("new"))
    old = catalog.select("id", F.struct(*RECORD).alias("old"))
    if batch.isEmpty():
        nothing = F.lit(None).cast("timestamp_ntz")
        return catalog.select("id", *RECORD, nothing.alias("collected_at"), nothing.alias("deleted_at"), F.lit("same").alias("change"))
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone")
              .when(F.col("old").eqNullSafe(F.col("new")), "same").otherwise("changed"))
    return batch.join(old, "id", "full").select(
        "id", F.coalesce("new", "old").alias("record"), F.when(F.col("new").isNotNull(), ntz(run_at)).alias("collected_at"),
        F.when(F.col("new").isNull(), ntz(run_at)).alias("deleted_at"), change.alias("change"),
    ).select("id", "record.*", "collected_at", "deleted_at", "change")
