"""Global positions and ranks without moving all rows into one task.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one partition. Instead the
rows are range-partitioned and sorted by the order, the sorted result is checkpointed so that
partition boundaries cannot change between uses, and each row's position is its partition's
offset (a running sum over one row per partition) plus its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Adds a 1-based position in the total ``order`` (strings mean ascending, NULLs last)."""
    spark = df.sparkSession
    cols = _order_columns(order)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tagged = (
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first"))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
    )
    # one row per partition: bounded by the partition count
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.withColumn(name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int")).drop(
        "_part", "_seq", "_rows", "_first", "_offset"
    )


def top_k_with_position(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``order`` with their position; a distributed top-k, then a k-row window."""
    cols = _order_columns(order)
    top = df.orderBy(*cols).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def rank_desc(df: DataFrame, partition: Sequence[str], measure: str, name: str = "rank") -> DataFrame:
    """SQL ``RANK()`` by ``measure`` descending (NULLs last) within ``partition``.

    Rank is 1 + the number of rows with a strictly larger measure; NULL measures share the rank
    after all non-NULL rows. Counting per distinct measure value is a partially aggregated group-by,
    so a hot partition (one snapshot) is never gathered into one task; the running sum then runs over
    the distinct values only.
    """
    counts = df.groupBy(*partition, measure).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_last())
    ranks = counts.withColumn(
        name,
        (F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1).cast("int"),
    ).drop("_n")
    cond = [df[c].eqNullSafe(ranks[c]) for c in (*partition, measure)]
    return df.join(ranks, cond, "left").select(df["*"], ranks[name])
