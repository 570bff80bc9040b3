"""Prices over time, and how many played at each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrend.operators.history import as_of, one_per_time, periods

# In the order that decides between price rows of equal time.
PRICE = ["final_price", "discount_percent", "currency", "initial_price"]


def player_counts_with_price(players: DataFrame, discounts: DataFrame) -> DataFrame:
    """Every player count with the price in force at that moment.

    A price holds until the app's next one. Rows without a price (free apps, failed look-ups) don't end it.
    """
    prices = one_per_time(discounts.where("final_price is not null"), "app_id", PRICE)
    prices = prices.select("app_id", "collected_at", F.struct("state.*", F.col("collected_at").alias("priced_at")).alias("price"))
    priced = as_of(players.select("app_id", "player_count", "collected_at"), prices, "app_id", "price")
    return priced.select("app_id", "player_count", "collected_at",
                         *[F.col(f"price.{c}") for c in ("currency", "initial_price", "final_price", "discount_percent", "priced_at")])


def price_history(discounts: DataFrame, players: DataFrame) -> DataFrame:
    """The periods of every app's prices: whether each was the lowest so far in its currency, and the average players."""
    held = periods(discounts.where("final_price is not null"), "app_id", PRICE)
    earlier = Window.partitionBy("app_id", "currency").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    lowest = F.coalesce(F.min("final_price").over(earlier) >= F.col("final_price"), F.lit(True))
    starts = held.select("app_id", F.col("valid_from").alias("collected_at"), "valid_from")
    counts = players.where("player_count is not null").distinct().select("app_id", "player_count", "collected_at")
    played = as_of(counts, starts, "app_id", "valid_from").groupBy("app_id", "valid_from").agg(F.avg("player_count").alias("average_players"))
    return held.withColumn("is_lowest", lowest).join(played, ["app_id", "valid_from"], "left").select(
        "app_id", "valid_from", "valid_to", "currency", "initial_price", "final_price", "discount_percent", "is_lowest", "average_players")
