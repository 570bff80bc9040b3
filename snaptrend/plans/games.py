"""Whole games made of store apps and stream categories, and how strongly games are tied by shared streamers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrend.functions.text import is_game_category
from snaptrend.functions.timefns import epoch_ntz
from snaptrend.operators.components import connected_parts
from snaptrend.operators.joins import BROADCAST_ROW_LIMIT
from snaptrend.operators.positions import with_position
from snaptrend.plans.trends import average_players, category_daily_viewing
from snaptrend.sinks.writers import stored

APP, CATEGORY = "app:", "category:"  # apps come first, so that a game is named after its smallest app

# Links are ticked in tables of so many games against so many others at most: 128 MB of bits.
LINKED_ROWS, LINKED_COLUMNS = 4096, 2**18
LEAST_PARTS = 32


def unified_game_audience(links: DataFrame, players: DataFrame, streams: DataFrame) -> DataFrame:
    """Players and viewers of every whole game and day.

    All apps and categories that known matches connect, directly or through others, are one game.
    """
    app, category = F.concat(F.lit(APP), "app_id"), F.concat(F.lit(CATEGORY), "game_id")
    parts = connected_parts(links.where("app_id is not null and game_id is not null").select(app.alias("a"), category.alias("b")))
    is_app = F.col("node").startswith(APP)
    member = parts.select(
        F.substring("part", len(APP) + 1, 2**31 - 1).alias("game_key"), is_app.alias("is_app"),
        F.when(is_app, F.substring("node", len(APP) + 1, 2**31 - 1)).otherwise(F.substring("node", len(CATEGORY) + 1, 2**31 - 1)).alias("id"))
    sizes = member.groupBy("game_key").agg(F.count_if("is_app").alias("apps"), F.count_if(~F.col("is_app")).alias("categories"))

    def daily(rows: DataFrame, apps: bool, measure: str, name: str) -> DataFrame:
        own = member.where(F.col("is_app") == apps).select("game_key", "id")
        return rows.join(own, "id").groupBy("game_key", "day").agg(F.sum(measure).alias(name))

    played = daily(average_players(players).withColumnRenamed("app_id", "id"), True, "average_players", "players")
    viewed = daily(category_daily_viewing(streams).withColumnRenamed("game_id", "id"), False, "average_viewers", "viewers")
    return played.join(viewed, ["game_key", "day"], "full").join(sizes, "game_key").select(
        "game_key", "day", "apps", "categories", "players", "viewers",
        (F.col("viewers") * 100 / F.nullif("players", F.lit(0.0))).alias("viewers_per_100_players"))


def linked_games(network: DataFrame, n: int, side: int = LINKED_ROWS, wide: int = LINKED_COLUMNS) -> DataFrame:
    """How many other games each of ``n`` numbered games shares a row of ``network`` (games, distinct numbers from 0) with: game, linked_games.

    Pairs are never listed. A task ticks them in a table of bits, of ``side`` games against ``wide`` ones at most.
    """
    parts = max(LEAST_PARTS, -(-n // side))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, linked = None, None

        def counted() -> pa.RecordBatch:
            found = np.bitwise_count(linked).sum(axis=1, dtype=np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.arange(len(found)) * parts + now[0]), pa.array(found)], ["game", "linked"])

        for batch in batches:
            part, block, lists = batch.columns
            ends, numbers = lists.offsets.to_numpy(), lists.values.to_numpy()
            for key, start, end in zip(zip(part.to_pylist(), block.to_pylist()), ends[:-1], ends[1:]):
                if key != now:
                    if now is not None:
                        yield counted()
                    now, first, width = key, key[1] * wide, min(wide, n - key[1] * wide)
                    linked, ticked = np.zeros((-(-(n - key[0]) // parts), -(-width // 8)), dtype=np.uint8), np.zeros(width, dtype=np.uint8)
                own = numbers[start:end]
                others = own[(own >= first) & (own < first + width)] - first
                ticked[others] = 1
                linked[own[own % parts == key[0]] // parts] |= np.packbits(ticked)
                ticked[others] = 0
        if now is not None:
            yield counted()

    def every(number: Callable[[Column], Column]) -> Column:
        return F.explode(F.array_distinct(F.transform("games", number)))

    dealt = network.select("games", every(lambda game: game % parts).alias("part")).select(
        "part", every(lambda game: F.floor(game / wide).cast("int")).alias("block"), "games")
    counts = dealt.repartition("part", "block").sortWithinPartitions("part", "block").mapInArrow(count, "game long, linked long")
    return counts.where("linked > 0").groupBy("game").agg((F.sum("linked") - 1).alias("linked_games"))  # each is ticked with itself too


def game_network_rank(streams: DataFrame, follow: float = 0.85, rounds: int = 32) -> DataFrame:
    """Rank of every game in the network of games that share streamers: games linked to well-linked ones score high.

    A link weighs as much as the number of streamers that two games share, and a game passes ``follow`` of its score on
    by weight. Streamers pass the scores on, so links between games are never listed. The network is kept as one row of
    game numbers for all streamers of the same games, and each round moves these rows once. The rounds are Chebyshev
    steps, each of which nearly halves what is missing: 32 leave about 1e-7 of it.
    """
    rows = streams.where("user_name is not null and nullif(game_id, '') is not null").where(is_game_category(F.col("game_name")))
    shown = rows.select("user_name", "game_id").distinct().groupBy("user_name").agg(F.array_sort(F.collect_list("game_id")).alias("games"))
    groups = shown.where(F.size("games") > 1).groupBy("games").agg(F.count("*").alias("users"))
    groups = stored(groups.withColumn("group", F.monotonically_increasing_id()), "streamers")
    ties = groups.select("group", "users", (F.size("games") - 1).alias("others"), F.explode("games").alias("game_id"))
    games = ties.groupBy("game_id").agg(F.sum(F.col("users") * F.col("others")).alias("weight"), F.sum("users").alias("own"))
    games = stored(with_position(games, ["game_id"]).withColumn("game", F.col("position") - 1).drop("position"), "games")
    n = games.count()

    def by_game(scores: DataFrame) -> DataFrame:
        return F.broadcast(scores) if n <= BROADCAST_ROW_LIMIT else scores

    numbered = ties.join(by_game(games.select("game_id", "game")), "game_id")
    network = stored(numbered.groupBy("group", "users").agg(F.collect_list("game").alias("games")), "network")
    scores, step = games.select("game", "weight", "own", F.lit(1.0 / max(n, 1)).alias("score"), F.lit(0.0).alias("before")), 1.0
    for done in range(rounds):
        step = 1.0 if done == 0 else 1 / (1 - follow**2 / 2) if done == 1 else 1 / (1 - follow**2 * step / 4)
        passed = scores.select("game", (F.col("score") / F.col("weight")).alias("share"))
        pooled = network.select("group", F.explode("games").alias("game")).join(by_game(passed), "game").groupBy("group").agg(F.sum("share").alias("pool"))
        received = network.join(pooled, "group").select(F.explode("games").alias("game"), (F.col("users") * F.col("pool")).alias("passed")).groupBy(
            "game").agg(F.sum("passed").alias("received"))
        # what a game passed on to itself is taken back
        new = (1 - follow) / n + follow * (F.col("received") - F.col("own") * F.col("score") / F.col("weight")) if n else F.lit(0.0)
        scores = stored(scores.join(received, "game").select(
            "game", "weight", "own", (step * (new - F.col("before")) + F.col("before")).alias("score"), F.col("score").alias("before")), "scores")
    # the least age is the latest
    latest = rows.groupBy("game_id").agg(F.min(F.struct((epoch_ntz() - F.col("collected_at")).alias("age"), "game_name")).alias("latest"))
    return scores.join(linked_games(network, n), "game").join(games.select("game", "game_id"), "game").join(latest, "game_id").select(
        "game_id", F.col("latest.game_name").alias("game_name"), "linked_games", "score")
