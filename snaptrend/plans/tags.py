"""Tags that stand together on videos more often than chance."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrend.sinks.writers import stored

LEAST_VIDEOS = 3
LEAST_SHARE = 0.02


def video_tag_sets(videos: DataFrame, least_videos: int = LEAST_VIDEOS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Sets of two or more tags that enough videos share, with lift and the average of the videos' largest view counts.

    A video has the tags of its latest row with any; case and repeats don't matter. Sets may have any size.
    """
    tagged = videos.where("tags is not null").groupBy("video_id", "collected_at").agg(F.min("tags").alias("tags"))
    latest = tagged.groupBy("video_id").agg(F.max_by("tags", "collected_at").alias("text"))
    tags = F.array_distinct(F.filter(F.transform(F.split("text", ","), lambda t: F.lower(F.trim(t))), lambda t: t != ""))
    views = videos.groupBy("video_id").agg(F.max("view_count").alias("views"))
    marked = stored(latest.select("video_id", tags.alias("items")).where(F.size("items") > 0).join(views, "video_id"), "tagged-videos")
    n = marked.count()
    least = max(least_videos, math.ceil(round(least_share * n, 6)))
    # half a video less, so that rounding can't leave out a set with just enough
    frequent = stored(FPGrowth(minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(marked.select("items")).freqItemsets.where(F.col("freq") >= least), "tag-sets")
    single = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("tag"), F.col("freq").alias("own"))
    sets = frequent.where(F.size("items") > 1).select(F.array_sort("items").alias("tags"), "freq")
    members = sets.select("tags", "freq", F.explode("tags").alias("tag")).join(single, "tag")
    known = members.groupBy("tags", "freq").agg(
        F.min_by("tag", F.struct("own", "tag")).alias("rarest"), (F.col("freq") / n / F.product(F.col("own") / n)).alias("lift"))
    # a set's videos are among those of its rarest tag
    holders = marked.select("items", "views", F.explode("items").alias("rarest"))
    viewed = known.join(holders, "rarest").where(F.size(F.array_intersect("tags", "items")) == F.size("tags")).groupBy("tags").agg(F.avg("views").alias("average_views"))
    return known.join(viewed, "tags").select(
        F.array_join("tags", ", ").alias("tags"), F.size("tags").alias("tag_count"), F.col("freq").alias("videos"), "lift", "average_views")
