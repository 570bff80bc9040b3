"""Join helpers that broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is broadcast; the tables passed here are per-slot or
# per-partition summaries whose row count is bounded by the calendar, not by the data volume.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` for a shuffle join.

    The count runs on the (small, column-pruned) summary itself. Beyond the bound the join stays a
    sort-merge join, which AQE may still turn into a broadcast at runtime and whose skewed partitions
    AQE splits.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
