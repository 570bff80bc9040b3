"""Raw document parsing, collection times, slot handling and per-slot reports."""

from datetime import date, datetime

from pyspark.sql import functions as F

from snaptrend.plans import ingest, silver, specs
from snaptrend.sources.manifest import file_collected_at, slot_manifest
from tests.helpers import raw, ts

P = "steam/players/2025-01-12/04"


def test_mixed_keyed_entries_keep_objects_only(spark):
    doc = '{"1": {"response": {"player_count": 5, "result": 1}}, "2": {"data": []}, "3": {}, "4": null, "5": "x",' \
          ' "6": "{\\"response\\": {\\"player_count\\": 9}}", "7": {"response": []}}'
    files = raw(spark, [(f"{P}/combined_players_0000_2025-01-12_04-00-28.json", "2025-01-11 19:00:00", doc)])
    out = {r.app_id: (r.player_count, r.result) for r in silver.player_counts(silver.prepare(files, "steam", "players")).collect()}
    assert out == {"1": (5, 1), "2": (None, None), "3": (None, None), "7": (None, None)}


def test_chunked_slot_gives_each_files_own_keys(spark):
    a = '{"1": {"response": {"player_count": 1}}, "2": {"response": {"player_count": 2}}}'
    b = '{"3": {"response": {"player_count": 3}}, "4": {"response": {"player_count": 4}}}'
    files = raw(spark, [(f"{P}/combined_players_0000_2025-01-12_04-00-28.json", "2025-01-11 19:00:00", a),
                        (f"{P}/combined_players_0001_2025-01-12_04-00-28.json", "2025-01-11 19:00:00", b)])
    assert silver.player_counts(silver.prepare(files, "steam", "players")).count() == 4


def test_collection_time_fallbacks(spark):
    files = raw(spark, [
        ("steam/players/2025-01-02/04/combined_players_0000.json", "2025-01-01 19:00:07", "{}"),
        ("steam/players/2025-01-02/04/combined_players_0001.json", "2025-01-01 18:00:00", "{}"),
        ("steam/players/2025-01-02/08/combined_players_0000_2025-01-02_08-00-05.json", "2025-01-02 09:00:00", "{}"),
        ("rawg/games_per50_1_40.json", "2025-01-01 00:00:00", "[]"),
        ("steam/players/2025-01-02/combined_players_0000.json", "2025-01-01 00:00:00", "{}"),
    ])
    got = {r.file_path.split("/")[-2] + "/" + r.file_path.split("/")[-1]: r.collected_at for r in file_collected_at(files).collect()}
    assert got == {
        "04/combined_players_0000.json": ts("2025-01-02 04:00:07"),
        "04/combined_players_0001.json": ts("2025-01-02 04:00:07"),
        "08/combined_players_0000_2025-01-02_08-00-05.json": ts("2025-01-02 08:00:05"),
    }
    manifest = {(r.kind, r.slot_hour): r.file_count for r in slot_manifest(files).collect()}
    assert manifest == {("players", 4): 2, ("players", 8): 1}


def test_page_and_snapshot_category_ranks(spark):
    page = '{"data": [{"id": "a", "name": "A"}, {"id": "b", "name": "B"}]}'
    d = "twitch/top_categories/2025-01-12/04"
    files = raw(spark, [(f"{d}/fetch_top_categories_2_2025-01-12_04-00-01.json", "2025-01-11 19:00:00", page),
                        (f"{d}/fetch_top_categories_1_2025-01-12_04-00-00.json", "2025-01-11 19:00:00", page)])
    prepared = silver.prepare(files, "twitch", "top_categories")
    assert sorted(r.rank for r in silver.top_categories(prepared).collect()) == [1, 1, 2, 2]
    snap = silver.top_categories(prepared, rank_scope="snapshot").orderBy("rank").collect()
    assert [r.rank for r in snap] == [1, 2, 3, 4]
    assert [r.collected_at for r in snap][:2] == [ts("2025-01-12 04:00:00")] * 2


def test_envelope_skips_non_objects_and_bad_files(spark):
    d = "twitch/streams/2025-01-12/04"
    good = '{"data": [{"id": "1", "viewer_count": 5, "is_mature": true}, "x", null, {}, {"id": 2, "viewer_count": "7"}]}'
    files = raw(spark, [(f"{d}/fetch_streams_1_2025-01-12_04-00-00.json", "2025-01-11 19:00:00", good),
                        (f"{d}/fetch_streams_2_2025-01-12_04-00-00.json", "2025-01-11 19:00:00", '{"data": [{"id": "3"'),
                        (f"{d}/fetch_streams_3_2025-01-12_04-00-00.json", "2025-01-11 19:00:00", '[{"id": "4"}]')])
    out = silver.live_streams(silver.prepare(files, "twitch", "streams")).collect()
    rows = sorted(((r.id, r.viewer_count, r.is_mature) for r in out), key=str)
    assert rows == sorted([("1", 5, True), (None, None, None), (None, None, None)], key=str)


def test_video_counts_tags_and_times(spark):
    d = "youtube/videos/2025-01-12/04"
    doc = ('[{"id": "v1", "snippet": {"publishedAt": "2025-01-10T09:00:01Z", "tags": ["a", "b"]},'
           ' "statistics": {"viewCount": "12", "likeCount": "x"}},'
           ' {"id": "v2", "snippet": {"tags": []}, "statistics": {}}, {"id": "v3", "snippet": {}}, 5]')
    files = raw(spark, [(f"{d}/youtube_videos_0000_2025-01-12_04-00-28.json", "2025-01-11 19:00:00", doc),
                        (f"{d}/youtube_videos_0001_2025-01-12_04-00-28.json", "2025-01-11 19:00:00", '{"id": "v9"}')])
    rows = {r.video_id: (r.published_at, r.tags, r.view_count, r.like_count)
            for r in silver.videos(silver.prepare(files, "youtube", "videos")).collect()}
    assert rows == {"v1": (ts("2025-01-10 09:00:01"), "a, b", 12, None), "v2": (None, "", None, None),
                    "v3": (None, None, None, None)}


def test_catalog_lists_and_text(spark):
    doc = ('[{"id": 1, "name": "A", "platforms": [{"platform": {"name": "PC"}}, {"platform": {}}],'
           ' "genres": [], "tags": null}, {"id": null, "name": "B"}, {"id": 3, "name": null, "genres": [{"name": "X"}]}]')
    files = raw(spark, [("rawg/deep/games_per50_1_3.json", "2025-01-01 00:00:00", doc)])
    text = {r.id: (r.platforms, r.genres, r.tags) for r in silver.game_catalog(silver.catalog_files(files)).collect()}
    assert text == {1: ("PC", "", "")}
    lists = {r.id: (r.platforms, r.genres, r.tags) for r in silver.game_catalog(silver.catalog_files(files), lists=True).collect()}
    assert lists == {1: (["PC", None], [], None), 3: (None, ["X"], None)}


def test_lookback_and_backfill_bounds(spark, scratch):
    hourly = ingest.lookback_slots(spark, datetime(2025, 1, 12, 20, 30), True).collect()
    assert len(hourly) == 25 and (hourly[0].slot_date, hourly[0].slot_hour) == (date(2025, 1, 11), 20)
    assert len(ingest.lookback_slots(spark, datetime(2025, 1, 12, 20, 30), False).collect()) == 2
    doc = '{"1": {"response": {"player_count": 1, "result": 1}}}'
    rows = [(f"steam/players/2025-01-{d:02d}/{h:02d}/combined_players_0000_2025-01-{d:02d}_{h:02d}-00-00.json",
             "2025-01-01 00:00:00", doc) for d in (12, 13) for h in range(24)]
    result = ingest.backfill(raw(spark, rows), specs.PLAYER_COUNTS, f"{scratch}/silver", "2025-01-12", "2025-01-12")
    assert result.rows.count() == 24
    assert result.rows.select("slot_hour").distinct().count() == 24


def test_status_report_and_late_files(spark, scratch):
    doc = '{"1": {"response": {"player_count": 1, "result": 1}}}'
    files = raw(spark, [
        ("steam/players/2025-01-12/18/combined_players_0000_2025-01-12_18-00-00.json", "2025-01-12 09:00:00", doc),
        ("steam/players/2025-01-12/19/combined_players_0000_2025-01-12_19-00-00.json", "2025-01-12 10:00:00", doc),
        ("steam/players/2025-01-12/19/combined_players_0001_2025-01-12_19-00-00.json", "2025-01-12 10:00:00", '{"1": '),
        ("steam/players/2025-01-12/20/combined_players_0000_2025-01-12_20-00-00.json", "2025-01-12 11:00:00", doc),
    ])
    done = spark.createDataFrame([(date(2025, 1, 12), 20)], "slot_date date, slot_hour int")
    report = ingest.ingest_status_report(files, specs.PLAYER_COUNTS, f"{scratch}/silver", datetime(2025, 1, 12, 20, 30), done)
    got = {r.slot_hour: (r.status, r.file_count, r.bad_file_count, r.row_count) for r in report.collect()
           if r.slot_date == date(2025, 1, 12) and r.slot_hour >= 17}
    assert got == {17: ("missing", 0, 0, 0), 18: ("saved", 1, 0, 1), 19: ("failed", 2, 1, 1), 20: ("skipped", 1, 0, 0)}
    # a rerun reads the written slots as done; forcing processes them again
    again = ingest.incremental_ingest(files, specs.PLAYER_COUNTS, f"{scratch}/silver", datetime(2025, 1, 12, 20, 30))
    assert again.report.count() == 1  # only slot 20, which had no output under this root
    forced = ingest.incremental_ingest(files, specs.PLAYER_COUNTS, f"{scratch}/silver", datetime(2025, 1, 12, 20, 30),
                                       force=True)
    assert forced.report.count() == 3


def test_rows_do_not_depend_on_partitioning(spark, sf0001):
    from snaptrend.sources.tables import read_table

    landings = read_table(spark, sf0001, "raw_landings")
    a = sorted(map(tuple, silver.live_streams(silver.prepare(landings, "twitch", "streams")).collect()), key=str)
    b = sorted(map(tuple, silver.live_streams(silver.prepare(landings.repartition(7, F.rand(3)), "twitch", "streams")).collect()),
               key=str)
    assert a == b


def test_only_whole_valid_documents_count(spark):
    """All documents here are made up to be damaged."""
    entry, element = '{"1": {"response": {"player_count": 5}}}', '{"data": [{"id": "1", "title": 7, "tags": ["a", 2]}]}'
    damage = [lambda d: f"{d} xyz", lambda d: d + d, lambda d: f"{d},{d}", lambda d: d.replace('"', "'"), lambda d: d[:-1], lambda d: ""]
    for folder, good, count in (
        ("steam/players", entry, lambda f: silver.player_counts(silver.prepare(f, "steam", "players")).count()),
        ("twitch/streams", element, lambda f: silver.live_streams(silver.prepare(f, "twitch", "streams")).count()),
        ("youtube/videos", f"[{element}]", lambda f: silver.videos(silver.prepare(f, "youtube", "videos")).count()),
    ):
        rows = [(f"{folder}/2025-01-12/04/x_{i}_2025-01-12_04-00-00.json", "2025-01-11 19:00:00", d(good)) for i, d in enumerate(damage)]
        assert count(raw(spark, rows)) == 0
        assert count(raw(spark, [(p, m, f" \n{good}\n ") for p, m, _ in rows[:1]])) == 1
    report = ingest.slot_file_outcomes(
        silver.prepare(raw(spark, [(f"{P}/a_{i}.json", "2025-01-11 19:00:00", d(entry)) for i, d in enumerate(damage)]), "steam", "players"),
        specs.PLAYER_COUNTS).first()
    assert (report.file_count, report.bad_file_count) == (6, 6)


def test_text_fields_keep_strings_only(spark):
    doc = '{"1": {"query_summary": {"review_score": 8, "review_score_desc": 7}}, "2": {"query_summary": {"review_score_desc": "Good"}},' \
          ' "3": {"query_summary": {"review_score_desc": {"a": 1}}}, "4": {"query_summary": {"review_score_desc": null}}}'
    files = raw(spark, [("steam/review_metas/2025-01-12/combined_review_metas_0000_2025-01-12_00-00-10.json", "2025-01-11 19:00:00", doc)])
    rows = silver.review_summaries(silver.prepare(files, "steam", "review_metas")).collect()
    assert {r.app_id: (r.review_score, r.review_score_desc) for r in rows} == {"1": (8, None), "2": (None, "Good"), "3": (None, None), "4": (None, None)}


def test_collection_time_uses_all_files_of_a_slot_and_valid_seconds(spark):
    doc = '{"1": {"response": {"player_count": 5}}}'
    files = raw(spark, [(f"{P}/combined_players_0000_2025-01-12_04-10-60.json", "2025-01-11 19:00:00", doc), (f"{P}/done.txt", "2025-01-11 23:00:00", "")])
    rows = silver.player_counts(silver.prepare(files, "steam", "players")).collect()
    assert [r.collected_at for r in rows] == [ts("2025-01-12 08:00:00")]


def test_a_second_run_skips_slots_with_output(spark, scratch):
    doc = '{"1": {"response": {"player_count": 1, "result": 1}}}'
    files = raw(spark, [(f"steam/players/2025-01-12/{h:02d}/combined_players_0000.json", "2025-01-12 09:00:00", doc) for h in (1, 2, 3)])
    run = lambda **options: ingest.ingest(files, specs.PLAYER_COUNTS, f"{scratch}/silver", **options).report.count()
    back = lambda force: ingest.backfill(files, specs.PLAYER_COUNTS, f"{scratch}/silver", "2025-01-12", "2025-01-12", force=force).report.count()
    assert [run(), run(), run(force=True), back(False), back(True)] == [3, 0, 3, 0, 3]


def test_prices_and_images_of_keyed_documents(spark):
    price = '{"1": {"success": true, "data": {"price_overview": {"currency": "KRW", "initial": 200, "final": 150, "discount_percent": 25}}},' \
            ' "2": {"success": true, "data": []}, "3": {"success": false, "data": {"price_overview": {"final": 1}}}, "4": null}'
    files = raw(spark, [("steam/discounts/2025-01-12/combined_discounts_0000_2025-01-12_00-00-10.json", "2025-01-11 19:00:00", price)])
    found = silver.discounts(silver.prepare(files, "steam", "discounts")).select(*specs.DISCOUNTS.columns).collect()
    at = ts("2025-01-12 00:00:10")
    assert sorted(map(tuple, found), key=str) == [("1", "KRW", 200, 150, 25, at), ("2", None, None, None, None, at), ("3", None, None, None, None, at)]
    details = '{"1": {"success": true, "data": {"header_image": "h", "capsule_image": "c", "capsule_imagev5": 5}}, "2": {"success": false}}'
    files = raw(spark, [("steam/details/2025-01-12/combined_details_0000.json", "2025-01-11 19:00:00", details)])
    found = silver.game_images(silver.prepare(files, "steam", "details")).collect()
    assert sorted(tuple(r)[:6] for r in found) == [("1", "h", "c", None, None, None), ("2", None, None, None, None, None)]


def test_detailed_videos_keep_lists_and_text(spark):
    doc = '[{"id": "v", "snippet": {"publishedAt": "2025-01-10T09:00:01Z", "description": "d", "channelId": "c", "title": "t",' \
          ' "channelTitle": "n", "tags": ["a", "b"]}, "statistics": {"viewCount": "12", "likeCount": "3", "commentCount": "x"}}]'
    files = raw(spark, [("youtube/videos/2025-01-12/04/youtube_videos_0000_2025-01-12_04-00-28.json", "2025-01-11 19:00:00", doc)])
    found = silver.video_details(silver.prepare(files, "youtube", "videos")).first()
    assert tuple(found)[:11] == ("v", "2025-01-10T09:00:01Z", "c", "t", "d", "n", ["a", "b"], 12, 3, None, ts("2025-01-12 04:00:28"))
