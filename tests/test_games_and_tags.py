"""Connected games, network ranks and tag sets against plain versions."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaptrend import schemas
from snaptrend.operators.components import connected_parts
from snaptrend.plans import games, tags
from snaptrend.sinks.writers import stored
from tests.helpers import players, ts

START = datetime(2025, 1, 1)


def test_parts_of_long_chains_and_random_links(spark):
    pick = random.Random(3)
    links = [(f"n{i:03}", f"n{i + 1:03}") for i in range(60)] + [(f"r{pick.randrange(80):02}", f"r{pick.randrange(80):02}") for _ in range(45)]
    part = {node: node for link in links for node in link}
    for _ in part:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    found = connected_parts(spark.createDataFrame(links + links[:5], "a string, b string"))
    assert found.count() == len(part) and {r["node"]: r["part"] for r in found.collect()} == part


def streams(spark, rows):
    """rows: (id, user_name, game_id, game_name, viewer_count, hours after the start)."""
    data = [(i, user, game, name, "live", "t", viewers, "en", False, START + timedelta(hours=h), None) for i, user, game, name, viewers, h in rows]
    return spark.createDataFrame(data, schemas.LOADED["live_streams"])


def test_linked_apps_and_categories_are_one_game(spark):
    links = spark.createDataFrame([(1, "20", "7"), (2, "100", "7"), (3, "100", "8"), (4, "100", "8"), (5, "7", "99")], schemas.LOADED["game_links"])
    played = players(spark, [("20", 10, "2025-01-01 00:00:00"), ("100", 30, "2025-01-01 00:00:00"), ("7", 0, "2025-01-01 00:00:00"), ("5", 9, "2025-01-01 00:00:00")])
    viewed = streams(spark, [("a", "u", "7", "G", 6, 0), ("b", "u", "8", "H", 14, 0), ("c", "u", "8", "H", 5, 24), ("d", "u", "99", "I", 3, 0), ("e", "u", "5", "J", 3, 0)])
    found = {(r["game_key"], r["day"].day): tuple(r)[2:] for r in games.unified_game_audience(links, played, viewed).collect()}
    assert found == {("100", 1): (2, 2, 40.0, 20.0, 50.0), ("100", 2): (2, 2, None, 5.0, None), ("7", 1): (1, 1, 0.0, 3.0, None)}


def test_network_scores_solve_their_equation(spark):
    pick = random.Random(6)
    rows = [(str(i), pick.choice([None, *"abcdefghijkl"]), pick.choice(["", None, *map(str, range(9))]), "Game", 1, i) for i in range(60)]
    rows += [("x", "a", "50", "Music", 1, 0), ("y", "solo", "51", "Game", 1, 0), ("z", "a", "3", "New name", 1, 999)]
    shown, ties = defaultdict(set), Counter()
    for _, user, game, name, _, _ in rows:
        if user and game and name != "Music":
            shown[user].add(game)
    for own in shown.values():
        ties.update(permutations(own, 2))
    names = sorted({a for a, _ in ties})
    weights = np.array([[ties[a, b] for b in names] for a in names], dtype=float)
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * weights / weights.sum(0), np.full(len(names), 0.15 / len(names)))
    found = {r["game_id"]: r for r in games.game_network_rank(streams(spark, rows)).collect()}
    assert sorted(found) == names and found["3"]["game_name"] == "New name"
    for name, score, own in zip(names, scores, weights):
        assert found[name]["score"] == pytest.approx(score, rel=1e-6) and found[name]["linked_games"] == np.count_nonzero(own)


def test_linked_games_in_several_tables(spark):
    pick = random.Random(4)
    shown = [pick.sample(range(100), pick.randrange(2, 9)) for _ in range(60)]
    linked = defaultdict(set)
    for a, b in (pair for games_ in shown for pair in permutations(games_, 2)):
        linked[a].add(b)
    found = games.linked_games(spark.createDataFrame([(g,) for g in shown], "games array<int>"), 100, side=2, wide=30).collect()
    assert {r["game"]: r["linked_games"] for r in found} == {game: len(others) for game, others in linked.items()}


def test_network_keeps_each_streamers_games_once(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(games, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    found = games.game_network_rank(streams(spark, [("a", "u", str(i), "Game", 1, 0) for i in range(40)]), rounds=1).collect()
    assert [r["linked_games"] for r in found] == [39] * 40
    lists = [table.agg(F.sum(F.size("games"))).first()[0] for table in kept if "games" in table.columns]
    assert lists and max(lists) == 40


def test_tag_sets_equal_plain_counts(spark):
    pick = random.Random(9)
    rows, videos = [], {}
    for i in range(120):
        some = pick.sample(["a", "B ", " c", "d", "E", "f", "g", ""], pick.randrange(0, 7))
        views = [pick.choice([None, pick.randrange(1000)]) for _ in range(3)]
        text = ",".join([*some, *some[:1]]) or None
        rows += [(str(i), "old,tags", views[0], 0), (str(i), text, views[1], 1), (str(i), None, views[2], 2)]
        kept = {t.strip().lower() for t in (text or "old,tags").split(",")} - {""}
        if kept:
            videos[i] = kept, max((v for v in views if v is not None), default=None)
    table = spark.createDataFrame([(i, None, None, None, None, text, views, None, None, ts("2025-01-01 00:00:00") + timedelta(hours=h), None) for i, text, views, h in rows],
                                  schemas.LOADED["video_stats"])
    every, want = sorted({t for own, _ in videos.values() for t in own}), {}
    for size in range(2, len(every) + 1):
        for wanted in combinations(every, size):
            held = [views for own, views in videos.values() if own >= set(wanted)]
            if len(held) >= max(3, 0.1 * len(videos)):
                chance = math.prod(sum(t in own for own, _ in videos.values()) / len(videos) for t in wanted)
                known = [v for v in held if v is not None]
                want[", ".join(wanted)] = size, len(held), len(held) / len(videos) / chance, sum(known) / len(known)
    found = {r["tags"]: tuple(r)[1:] for r in tags.video_tag_sets(table, least_share=0.1).collect()}
    assert found.keys() == want.keys() and all(found[t] == pytest.approx(want[t]) for t in want)
    assert tags.video_tag_sets(table.where("false")).count() == 0
