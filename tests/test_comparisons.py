"""Hand-worked cases of the comparisons, the channel growth, the gap report and the scheduled run."""

from datetime import date

import pytest

from snaptrend import jobs, schemas
from snaptrend.plans import audit, boards, comparisons, trends
from tests.helpers import frame, names, players, ts


def streams(spark, rows):
    """rows: (id, game_name, viewer_count, collected_at text)."""
    return frame(spark, [(i, "u", "g", g, "live", "t", v, "en", False, ts(t), None) for i, g, v, t in rows], schemas.LOADED["live_streams"])


def prices(spark, rows):
    """rows: (app_id, discount_percent, day of January)."""
    return frame(spark, [(a, "KRW", 100, 100, d, ts(f"2025-01-{n:02d} 00:00:00"), None) for a, d, n in rows], schemas.LOADED["discounts"])


def test_players_and_viewers_meet_by_name_and_hour(spark):
    played = players(spark, [("1", 10, "2025-01-01 00:00:05"), ("1", 30, "2025-01-01 00:10:00"), ("2", 5, "2025-01-01 00:00:05"),
                             ("1", 50, "2025-01-01 04:00:05"), ("1", None, "2025-01-01 08:00:05"), ("3", 7, "2025-01-01 00:00:05")])
    listed = names(spark, [("1", "River  World™"), ("2", "river world"), ("3", "™"), ("4", None)])
    watched = streams(spark, [("a", "RIVER WORLD", 70, "2025-01-01 00:00:01"), ("a", "River World", 60, "2025-01-01 00:00:02"),
                              ("b", "River World", None, "2025-01-01 00:00:02"), ("c", "River World", 35, "2025-01-01 04:59:59"),
                              ("d", "River World", 9, "2025-01-01 08:00:00"), ("e", None, 9, "2025-01-01 00:00:00")])
    found = comparisons.player_viewer_comparison(played, listed, watched).collect()
    # hours 00 (30 + 5 players, 70 viewers) and 04 (50 players, 35 viewers)
    assert [r[:4] for r in found] == [("river world", 2, 42.5, 52.5)]
    assert found[0][4:] == pytest.approx((100 * 52.5 / 42.5, -1.0))
    one = comparisons.player_viewer_comparison(played, listed, watched.where("id = 'a'")).collect()
    assert [r[1:] for r in one] == [(1, 35.0, 70.0, 200.0, None)]


def test_no_correlation_with_a_side_that_never_varies(spark):
    hours = ["2025-01-01 00:00:00", "2025-01-01 04:00:00"]
    listed = frame(spark, [("1", "River World")], schemas.LOADED["app_names"])
    for played, watched in (((10, 10), (5, 7)), ((10, 20), (5, 5)), ((10, 10), (5, 5))):
        found = comparisons.player_viewer_comparison(
            players(spark, [("1", n, hour) for n, hour in zip(played, hours)]),
            listed, streams(spark, [("a", "River World", n, hour) for n, hour in zip(watched, hours)])).collect()
        assert [(r["shared_slots"], r["correlation"]) for r in found] == [(2, None)]


def test_sales_with_a_known_start(spark):
    sold = prices(spark, [("1", 0, 1), ("1", 20, 3), ("1", None, 4), ("1", 50, 5), ("1", 0, 6), ("1", 10, 9), ("2", 30, 1), ("2", 0, 2)])
    played = players(spark, [("1", 10, "2025-01-01 08:00:00"), ("1", 20, "2025-01-02 08:00:00"), ("1", 60, "2025-01-04 08:00:00"),
                             ("1", 60, "2025-01-04 08:00:00"), ("1", None, "2025-01-05 08:00:00"), ("1", 30, "2025-01-05 12:00:00")])
    found = comparisons.discount_player_lift(sold, played).orderBy("sale_start").collect()
    assert [tuple(r) for r in found] == [
        ("1", date(2025, 1, 3), date(2025, 1, 5), 50, 15.0, 45.0, 200.0),
        ("1", date(2025, 1, 9), date(2025, 1, 9), 10, None, None, None),
    ]


def test_channels_gain_what_their_videos_gained(spark):
    seen = [("v1", "c", 100, "2025-01-01 00:00:00"), ("v1", "c", 90, "2025-01-01 04:00:00"), ("v1", "c", 140, "2025-01-03 00:00:00"),
            ("v2", "c", 60, "2025-01-03 00:00:00"), ("v2", "c", None, "2025-01-03 04:00:00"), ("v2", "c", 60, "2025-01-03 00:00:00")]
    videos = frame(spark, [(v, None, c, "t", f"{v} channel", None, n, 1, 1, ts(t), None) for v, c, n, t in seen], schemas.LOADED["video_stats"])
    found = trends.channel_view_growth(videos).orderBy("day").collect()
    assert [tuple(r) for r in found] == [
        ("c", date(2025, 1, 1), "v1 channel", 1, 90, 0, 0.0), ("c", date(2025, 1, 3), "v1 channel", 2, 200, 50, 33.33)]


def test_gaps_cover_days_without_rows(spark):
    table = players(spark, [("1", 1, "2025-01-01 00:00:05"), ("1", 1, "2025-01-01 00:00:05"), ("1", None, "2025-01-01 15:00:00"), ("1", 2, "2025-01-03 20:00:00")])
    found = audit.snapshot_gaps(table, "player_counts", audit.HOURLY_POLLS).orderBy("day").collect()
    assert [tuple(r)[2:] for r in found] == [(6, 5, 1, 3, 1, 3), (6, 6, 0, 0, 0, 0), (6, 5, 0, 1, 0, 1)]
    assert audit.snapshot_gaps(table.where("false"), "player_counts", audit.HOURLY_POLLS).count() == 0


def test_boards_sort_by_any_column(spark):
    board = spark.createDataFrame([(1, "b", 5), (2, "a", None), (3, "c", 2)], "position int, name string, value int")
    order = lambda *how: [r["name"] for r in boards.sorted_board(board, *how).orderBy("position").collect()]
    assert (order("value"), order("value", False), order("name", False)) == (["b", "c", "a"], ["c", "b", "a"], ["a", "b", "c"])


def test_a_second_scheduled_run_loads_nothing_new(spark, sf0001, scratch):
    folders = {"loaded_dir": f"{scratch}/loaded", "marts_dir": f"{scratch}/marts"}
    count = lambda name: spark.read.parquet(f"{scratch}/{name}").count()
    fresh = sorted(jobs.raw_to_platform_board(spark, sf0001).collect())
    runs, sizes = [], []
    for _ in range(2):
        runs.append(sorted(jobs.raw_to_platform_board(spark, sf0001, **folders).collect()))
        sizes.append((count("loaded/player_counts"), count("loaded/top_categories"), count("marts/video_view_trend")))
    assert runs == [fresh, fresh]
    assert sizes[1] == (*sizes[0][:2], 2 * sizes[0][2])
    assert sizes[0][0] == jobs.load_player_counts(spark, sf0001).count()
