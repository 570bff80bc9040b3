"""Insert-only merge of a batch into a loaded snapshot table, and load-time stamping.

Plain Parquet has no UPDATE or MERGE, so the merge is an anti join and a union; the stamp is a
``coalesce`` applied before the single write, so merge and stamp land together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def new_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = False,
             dedupe: bool = False, range_key: str | None = "collected_at") -> DataFrame:
    """Batch rows whose key matches no target row.

    By default NULL equals nothing, so NULL-key rows are new on every run, and repeats inside the
    batch are all kept. ``dedupe`` first reduces the batch to distinct rows; ``null_safe`` lets NULL
    match NULL. Together they make a replay insert nothing.

    Only target rows whose ``range_key`` lies within the batch's range can match, so the target is
    filtered to that range first (a pushed-down filter on the target scan), which keeps the join
    proportional to the batch instead of to the whole history.
    """
    if dedupe:
        batch = batch.distinct()
    right = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    if range_key is not None and range_key in keys:
        lo = batch.agg(F.min(range_key)).scalar()
        hi = batch.agg(F.max(range_key)).scalar()
        in_range = (F.col(f"_t_{range_key}") >= lo) & (F.col(f"_t_{range_key}") <= hi)
        if null_safe:
            in_range = in_range | F.col(f"_t_{range_key}").isNull()
        right = right.where(in_range)
    cond: list[Column] = [
        (batch[k].eqNullSafe(right[f"_t_{k}"]) if null_safe else batch[k] == right[f"_t_{k}"]) for k in keys
    ]
    return batch.join(right, cond, "left_anti")


def stamp_ingested(df: DataFrame, run_at: Column, column: str = "ingested_at") -> DataFrame:
    """Sets the load time where it is NULL; existing stamps are kept."""
    return df.withColumn(column, F.coalesce(F.col(column), run_at))


def merge_new(batch: DataFrame, target: DataFrame, keys: Sequence[str], run_at: Column,
              null_safe: bool = False, dedupe: bool = False) -> DataFrame:
    """The target after an insert-only load: every target row unchanged, new batch rows added,
    and ``ingested_at`` stamped with ``run_at`` wherever it is NULL (old rows included)."""
    inserted = new_rows(batch, target, keys, null_safe=null_safe, dedupe=dedupe)
    if "ingested_at" not in inserted.columns:
        inserted = inserted.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    merged = target.unionByName(inserted.select(*target.columns))
    return stamp_ingested(merged, run_at)
