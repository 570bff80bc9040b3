"""Connected parts of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrend.sinks.writers import stored


def connected_parts(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (a, b) with the smallest node that it is connected to: node, part.

    Each node takes the smallest name around it. Names then jump: a node also takes the name that its own name has
    taken, so that long chains need few rounds. Each round is stored, and the next one reads it.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    parts, changed = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("part")), "parts"), 1
    while changed:
        around = both.join(parts, both["b"] == parts["node"]).groupBy(F.col("a").alias("node")).agg(F.min("part").alias("near"))
        named = parts.join(around, "node").select("node", F.col("part").alias("old"), F.least("part", "near").alias("part"))
        jump = named.select(F.col("node").alias("part"), F.col("part").alias("further"))
        following = stored(named.join(jump, "part").select("node", "old", F.least("part", "further").alias("part")), "parts")
        changed = following.where("part <> old").limit(1).count()
        parts = following.drop("old")
    return parts
