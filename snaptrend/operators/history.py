"""States over time: which one was in force at a moment, and the periods for which each one held.

Keys with very many rows are read day by day: a window sees one key's rows of one day, and what earlier days left
comes from one row per key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last(columns: Sequence[str]) -> Column:
    """``columns`` as a struct that sorts NULLs after all values."""
    return F.struct(*[part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])


def one_per_time(rows: DataFrame, key: str, values: Sequence[str], time: str = "collected_at") -> DataFrame:
    """One ``state`` (a struct of ``values``) per key and time: of several the smallest, NULLs last."""
    return rows.groupBy(key, time).agg(F.min(nulls_last(values)).alias("state"))


def as_of(rows: DataFrame, states: DataFrame, key: str, name: str, time: str = "collected_at", before: bool = False) -> DataFrame:
    """``rows`` with ``name``: that of the latest of ``states`` (key, time, name) of their key that isn't later.

    ``before`` asks for a state of an earlier time. NULL without one. ``states`` has one row per key and time.
    """
    day = F.col(time).cast("date").alias("_day")
    events = states.select(key, day, F.col(time).alias("_time"), F.lit(before).alias("_after"), name).unionByName(
        rows.select(key, day, F.col(time).alias("_time"), F.lit(not before).alias("_after"), F.struct("*").alias("_row")),
        allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_day").orderBy("_time", "_after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.withColumn(name, F.last(name, ignorenulls=True).over(so_far)).where("_row is not null")
    closing = events.groupBy(key, "_day").agg(F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_time"))).alias("_closing"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = closing.select(key, "_day", F.last("_closing", ignorenulls=True).over(earlier).alias("_opening"))
    return within.join(opening, [key, "_day"], "left").select("_row.*", F.coalesce(name, "_opening").alias(name))


def periods(states: DataFrame, key: str, values: Sequence[str], time: str = "collected_at") -> DataFrame:
    """Longest runs of successive states with equal ``values``: key, values, valid_from and valid_to.

    NULL equals NULL. ``valid_to`` is the start of the key's next period, NULL for the newest.
    """
    one = one_per_time(states, key, values, time)
    changes = as_of(one, one.withColumnRenamed("state", "previous"), key, "previous", time, before=True).where(
        ~F.col("state").eqNullSafe(F.col("previous")))
    following = F.lead(time).over(Window.partitionBy(key).orderBy(time))
    return changes.select(key, *[F.col(f"state.{v}") for v in values], F.col(time).alias("valid_from"), following.alias("valid_to"))
