"""Landing packer round trips and the cross-platform view against brute force."""

from snaptrend import schemas
from snaptrend.functions.timefns import ntz
from snaptrend.plans import silver
from snaptrend.plans.cross_platform import cross_platform_popularity
from snaptrend.plans.landing import land_raw
from tests.helpers import frame, names, players, ts

PAYLOADS = "source string, kind string, collected_at timestamp_ntz, key string, payload string"


def test_land_raw_drops_failed_and_empty_and_round_trips(spark):
    t = ts("2025-01-12 04:00:28")
    rows = [("steam", "players", t, str(i), '{"response": {"player_count": %d, "result": 1}}' % i) for i in range(25)]
    rows += [("steam", "players", t, "7", '{"response": {"player_count": 70, "result": 1}}'),  # a repeated id
             ("steam", "players", t, "x", None), ("steam", "players", t, "y", "{}"),
             ("steam", "players", t, "z", '{"response": '),  # made-up truncated payload
             ("twitch", "streams", t, None, '{"id": "s1", "viewer_count": 5}'), ("twitch", "streams", t, None, "[]")]
    landed = land_raw(spark.createDataFrame(rows, PAYLOADS), ntz("2025-01-12 04:05:00"), page_size=10)
    paths = [r.file_path for r in landed.collect()]
    assert all(p.startswith("steam/players/2025-01-12/04/combined_players_") or
               p == "twitch/streams/2025-01-12/04/fetch_streams_1_2025-01-12_04-00-28.json" for p in paths)
    back = silver.player_counts(silver.prepare(landed, "steam", "players"))
    assert sorted((r.app_id, r.player_count) for r in back.collect()) == sorted(
        [(str(i), i) for i in range(25)] + [("7", 70)])
    assert [r.collected_at for r in back.select("collected_at").distinct().collect()] == [t]
    streams = silver.live_streams(silver.prepare(landed, "twitch", "streams"))
    assert [(r.id, r.viewer_count) for r in streams.collect()] == [("s1", 5)]


def test_cross_platform_matches_brute_force(spark):
    p = players(spark, [("1", 10, "2025-01-01 08:00:00"), ("2", 5, "2025-01-01 08:00:00"), ("1", 99, "2025-01-01 04:00:00")])
    n = names(spark, [("1", "Star Forge™"), ("2", "Tiny")])
    s = frame(spark, [(f"s{i}", "u", "g", g, "live", "t", v, "en", False, ts(t), None) for i, (g, v, t) in enumerate(
        [("star forge", 300, "2025-01-01 08:00:10"), ("Other", 7, "2025-01-01 08:00:30"),
         ("Star Forge", 1, "2025-01-01 04:00:10")])], schemas.LOADED["live_streams"])
    v = frame(spark, [(vid, None, "c", title, "ch", None, views, 0, 0, ts("2025-01-01 08:00:00"), None) for vid, title, views in [
        ("a", "STAR FORGE speedrun", 100), ("b", "tiny tiny tiny", 5), ("c", "Starforge", 9), ("d", None, 1)]],
        schemas.LOADED["video_stats"])
    out = {r.game_key: (r.steam_player_count, r.twitch_viewer_count, r.youtube_video_count, r.youtube_view_count,
                        r.platform_count) for r in cross_platform_popularity(p, n, s, v).collect()}
    assert out == {"star forge": (10, 300, 1, 100, 3), "tiny": (5, None, 1, 5, 2), "other": (None, 7, 0, 0, 1)}


def test_listed_payloads_keep_their_ranks_over_pages(spark):
    t = ts("2025-01-12 04:00:28")
    rows = [("twitch", "top_categories", t, None, '{"id": "c%d", "name": "n"}' % i, i) for i in range(1, 5001)]
    payloads = spark.createDataFrame(rows, PAYLOADS + ", position int").repartition(7)
    landed = land_raw(payloads, ntz("2025-01-12 04:05:00"), page_size=100)
    assert landed.count() == 50
    back = silver.top_categories(silver.prepare(landed, "twitch", "top_categories"), rank_scope="snapshot").collect()
    assert {r.id: r.rank for r in back} == {f"c{i}": i for i in range(1, 5001)}


def test_non_games_are_left_out_and_rows_without_counts_are_present(spark):
    streams = frame(spark, [(f"s{i}", "u", "g", g, "live", "t", v, "en", False, ts("2025-01-01 08:00:10"), None)
                            for i, (g, v) in enumerate([("Just Chatting", 900), ("Quiet Game", None)])], schemas.LOADED["live_streams"])
    videos = spark.createDataFrame([], schemas.LOADED["video_stats"])
    out = cross_platform_popularity(players(spark, []), names(spark, []), streams, videos).collect()
    assert [(r.game_key, r.platform_count) for r in out] == [("quiet game", 1)]
