"""Hand-worked snapshot cases for the marts and reports."""

from snaptrend import schemas
from snaptrend.plans import marts, reports

from tests.helpers import frame, images, names, players, sorted_rows, ts

# Apps 1-4 are named A-D, app 5 is listed without a name, app 6 is not listed.
PLAYER_ROWS = [
    ("1", 80, "2025-01-01 00:00:00"), ("1", 100, "2025-01-01 04:00:00"), ("1", 150, "2025-01-01 08:00:00"),
    ("2", 70, "2025-01-01 00:00:00"), ("2", 40, "2025-01-01 08:00:00"),
    ("3", 300, "2025-01-01 04:00:00"), ("3", 200, "2025-01-01 08:00:00"),
    ("4", 90, "2025-01-01 04:00:00"),
    ("5", 10, "2025-01-01 04:00:00"), ("5", 10, "2025-01-01 08:00:00"),
    ("6", 5, "2025-01-01 04:00:00"), ("6", 9, "2025-01-01 08:00:00"),
]
NAME_ROWS = [("1", "A"), ("2", "B"), ("3", "C"), ("4", "D"), ("5", None)]


def test_player_overview_missing_previous_counts_as_zero(spark):
    out = marts.player_overview(players(spark, PLAYER_ROWS), names(spark, NAME_ROWS))
    got = {r.game_name: r.steam_player_increase for r in out.collect()}
    assert got == {"A": 50, "B": 40, "C": -100}


def test_popular_games_keeps_null_names_and_leaves_missing_previous_null(spark):
    reviews = frame(spark, [("1", 8, "x", 3, 1, 4, ts("2025-01-01 00:00:00"), None),
                            ("2", 0, "x", 0, 0, 0, ts("2025-01-01 00:00:00"), None)], schemas.LOADED["review_metas"])
    out = marts.popular_games(players(spark, PLAYER_ROWS), reviews, names(spark, NAME_ROWS), images(spark, []))
    got = {r.steam_app_id: (r.player_count_increase, r.positive_review_ratio) for r in out.collect()}
    assert got == {"1": (50, 75.0), "2": (None, 0.0), "3": (-100, None), "5": (0, None)}


def test_growth_report_rates(spark):
    out = reports.player_growth_report(marts.player_overview(players(spark, PLAYER_ROWS), names(spark, NAME_ROWS)))
    got = [(r.position, r.game_name, r.steam_growth_rate) for r in out.collect()]
    assert sorted(got) == [(1, "C", -33.33), (2, "A", 50.0), (3, "B", None)]


def test_empty_and_single_snapshot_history(spark):
    empty = players(spark, [])
    assert marts.player_overview(empty, names(spark, NAME_ROWS)).count() == 0
    one = players(spark, [("1", 7, "2025-01-01 00:00:00")])
    assert [r.steam_player_increase for r in marts.player_overview(one, names(spark, NAME_ROWS)).collect()] == [7]


def test_overview_history_equals_overview_at_each_snapshot(spark):
    p, n = players(spark, PLAYER_ROWS), names(spark, NAME_ROWS)
    history = sorted_rows(marts.player_overview_history(p, n))
    expected = []
    for t in ("2025-01-01 00:00:00", "2025-01-01 04:00:00", "2025-01-01 08:00:00"):
        upto = p.where(p.collected_at <= ts(t))
        expected += sorted_rows(marts.player_overview(upto, n))
    assert history == sorted(expected)


STREAM_ROWS = [
    ("Alpha", "u1", 400, False, "2025-01-01 04:00:10"), ("Alpha", "u2", 50, False, "2025-01-01 04:01:10"),
    ("Alpha", "u1", 500, False, "2025-01-01 08:00:10"), ("Alpha", "u3", 200, True, "2025-01-01 08:01:05"),
    ("Alpha", "u2", 100, False, "2025-01-01 08:01:20"), ("Beta", "u4", 900, False, "2025-01-01 08:00:10"),
    ("Music", "u5", 800, False, "2025-01-01 08:00:10"), ("Saga: II", "u6", 700, False, "2025-01-01 08:00:10"),
]


def streams(spark, rows=STREAM_ROWS):
    ids = {"Alpha": "1", "Beta": "2", "Music": "3", "Saga: II": "4"}
    data = [(f"s{i}", u, ids[g], g, "live", "t", v, "en", m, ts(t), None) for i, (g, u, v, m, t) in enumerate(rows)]
    return frame(spark, data, schemas.LOADED["live_streams"])


def test_stream_summary_default_semantics(spark):
    out = marts.stream_game_summary(streams(spark))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        ("Alpha", "u3", 2, 700, 250, True, ts("2025-01-01 08:01:05")),
        ("Beta", "u4", 1, 900, None, False, ts("2025-01-01 08:00:10")),
    ]
    assert [r.game_name for r in marts.stream_overview(out).collect()] == ["Alpha"]


def test_stream_summary_corrected_options(spark):
    symmetric = {r.game_name: r.viewer_increase for r in marts.stream_game_summary(streams(spark), symmetric=True).collect()}
    assert symmetric["Alpha"] == 300
    top = {r.game_name: r.top_streamer for r in marts.stream_game_summary(streams(spark), top_scope="snapshot").collect()}
    assert top["Alpha"] == "u1"
    by_hour = marts.stream_overview(marts.stream_game_summary(streams(spark)), latest="hour")
    assert sorted(r.game_name for r in by_hour.collect()) == ["Alpha", "Beta"]


def test_top_streamer_ties_go_to_smallest_name(spark):
    rows = [("Alpha", "zed", 500, False, "2025-01-01 08:00:10"), ("Alpha", "amy", 500, False, "2025-01-01 08:00:20")]
    out = marts.stream_game_summary(streams(spark, rows))
    assert [r.top_streamer for r in out.collect()] == ["amy"]


def test_shared_name_multiplies_rows_unless_matched_by_app(spark):
    reviews = frame(spark, [
        (a, 8, "x", pos, 1, pos + 1, ts(t), None)
        for a, pos, t in [("1", 10, "2025-01-01 00:00:00"), ("2", 20, "2025-01-01 00:00:00"),
                          ("1", 11, "2025-01-02 00:00:00"), ("2", 22, "2025-01-02 00:00:00")]
    ], schemas.LOADED["review_metas"])
    n = names(spark, [("1", "Same"), ("2", "Same")])
    assert marts.top_rated_games(reviews, n, images(spark, [])).count() == 4
    by_app = marts.top_rated_games(reviews, n, images(spark, []), match_on="app_id")
    assert sorted(r.positive_review_increase for r in by_app.collect()) == [1, 2]


def test_doubled_mart_ranks_leave_gaps(spark):
    rows = [(n, "1", None, c, None, None, None, ts("2025-01-01 00:00:00"))
            for n, c in [("a", 30), ("b", 20), ("c", 10)]] * 2
    popular = spark.createDataFrame(rows, "game_name string, steam_app_id string, header_image string, player_count bigint, "
                                          "player_count_increase bigint, review_score bigint, positive_review_ratio double, "
                                          "collected_at timestamp_ntz")
    ranked = reports.popularity_ranking(popular)
    assert sorted(r.popularity_rank for r in ranked.collect()) == [1, 3, 5]


def videos(spark, rows):
    """rows: (video_id, views, likes, collected_at text)."""
    data = [(v, None, "c", "t", "ch", None, views, likes, 0, ts(t), None) for v, views, likes, t in rows]
    return frame(spark, data, schemas.LOADED["video_stats"])


def test_video_trend_falling_views_and_text(spark):
    v = videos(spark, [("a", 100, 5, "2025-01-01 00:00:00"), ("a", 90, 5, "2025-01-01 04:00:00"),
                       ("b", 1000, 1, "2025-01-01 00:00:00"), ("b", 2234, 1, "2025-01-01 04:00:00"),
                       ("c", 7, None, "2025-01-01 04:00:00"), ("c", 7, None, "2025-01-01 04:00:00")])
    trend = {r.video_id: (r.view_change_text, r.view_growth_pct) for r in marts.video_view_trend(v).collect()}
    assert trend == {"a": ("-10", -10.0), "b": ("+1,234", 123.4), "c": ("+0", 0.0)}
    overview = marts.video_overview(marts.video_view_trend(v))
    report = {r.title: r for r in reports.video_growth_report(overview).collect()}
    assert sorted(r.view_growth_rate for r in reports.video_growth_report(overview).collect()) == [0.0, 0.0, 123.4]
    assert report  # one title for all rows in this case
