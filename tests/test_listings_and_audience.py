"""Listing histories, catalogue syncs, broadcast sessions and weekly audiences."""

import json
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from snaptrend import jobs, schemas
from snaptrend.plans import audience, listings
from snaptrend.streaming import ingest_stream, sessions
from tests.helpers import raw, ts


def test_listing_versions(spark):
    """Detail files made up for the test: one state comes back, one look-up fails, one file is broken."""
    def file(day, entries):
        return f"steam/details/2025-01-{day:02}/combined_details_0_2025-01-{day:02}_00-00-05.json", "2025-01-20 00:00:00", json.dumps(entries)

    entry = lambda name, image="i": {"success": True, "data": {"name": name, "header_image": image, "capsule_image": 5}}
    files = [file(1, {"1": entry("A"), "2": entry("B")}), file(2, {"1": entry("A"), "2": {"success": False, "data": {"name": "X"}}}),
             file(3, {"1": entry("a"), "2": {"success": True, "data": []}, "3": None}), (file(4, {})[0], "2025-01-20 00:00:00", '{"1": {'),
             file(5, {"1": entry("A"), "2": entry("B", None)})]
    found = listings.store_listing_history(raw(spark, files)).orderBy("app_id", "version").collect()
    assert [(r["app_id"], r["version"], r["name"], r["header_image"], r["capsule_image"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in found] == [
        ("1", 1, "A", "i", None, 1, 3), ("1", 2, "a", "i", None, 3, 5), ("1", 3, "A", "i", None, 5, None),
        ("2", 1, "B", "i", None, 1, 5), ("2", 2, "B", None, None, 5, None)]


def test_catalog_sync(spark):
    """Records made up for the test."""
    record = lambda i, name, **other: {"id": i, "name": name, "rating": 1.5, "ratings_count": 2, "reviews_count": 3, "platforms": [], **other}
    files = [("rawg/a.json", "2025-01-02 00:00:00", json.dumps([record(1, "old"), record(2, "same"), record(3, None)])),
             ("rawg/b.json", "2025-01-03 00:00:00", json.dumps([record(1, "first"), record(1, "last"), record(4, "fresh")])), ("rawg/c.json", "2025-01-04 00:00:00", "[{")]
    row = lambda i, name: (i, name, None, 1.5, 2, 3, "", "", "")
    catalog = spark.createDataFrame([row(1, "first"), row(2, "same"), row(3, "lost"), row(5, "lost too")], schemas.LOADED["game_catalog"])
    run_at = datetime(2025, 1, 5)
    found = {r["id"]: (r["name"], r["change"], r["collected_at"], r["deleted_at"]) for r in listings.synced_catalog(raw(spark, files), catalog, run_at).collect()}
    assert found == {1: ("last", "changed", run_at, None), 2: ("same", "same", run_at, None), 3: ("lost", "gone", None, run_at),
                     4: ("fresh", "new", run_at, None), 5: ("lost too", "gone", None, run_at)}
    failed = listings.synced_catalog(raw(spark, files[2:]), catalog, run_at)
    assert {tuple(r)[-3:] for r in failed.collect()} == {(None, None, "same")} and failed.count() == 4


def test_sessions_do_not_depend_on_how_rows_arrive(spark, sf0001, scratch, monkeypatch):
    """One shuffled table in many small batches, a restart, repeated rows and a replay give what one pass gives."""
    monkeypatch.setattr(sessions, "FULL_EVERY", 3)
    rows = jobs._t(spark, sf0001).live_streams.where("id < '30000000900'")
    for part in range(2):
        rows.sample(0.7, seed=part).repartition(4, "user_name", "collected_at").write.mode("append").parquet(f"{scratch}/in")
        arriving = ingest_stream.read_table_stream(spark, f"{scratch}/in", rows.schema, max_files_per_trigger=1)
        sessions.start_session_stream(arriving, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    found = sessions.session_report(sessions.stored_sessions(spark, f"{scratch}/out"))
    once = sessions.session_report(sessions.merged_sessions(sessions.row_sessions(spark.read.parquet(f"{scratch}/in"))))
    assert found.count() > 50 and sorted(map(str, found.collect())) == sorted(map(str, once.collect()))
    again = sessions.stored_sessions(spark, f"{scratch}/out")
    assert sorted(map(str, sessions.session_report(sessions.merged_sessions(again.union(again))).collect())) == sorted(map(str, once.collect()))


def test_weekly_audience_is_close_to_exact_counts(spark):
    pick = random.Random(2)
    rows = []
    for day in [0, 1, 2, 5, 9, 20]:
        for _ in range(3000):
            rows.append((str(pick.randrange(4000)), pick.choice(["7", "8", None]), int(pick.paretovariate(0.7)), ts("2025-01-01 00:00:00") + timedelta(days=day, hours=pick.randrange(24))))
    rows += [("1", "9", None, ts("2025-01-03 00:00:00"))] + rows[:500]
    streams = spark.createDataFrame(rows, "id string, game_id string, viewer_count long, collected_at timestamp_ntz")
    found = {(r["game_id"], r["day"]): r for r in audience.category_audience(audience.category_day_summaries(streams)).collect()}
    days = defaultdict(set)
    for row in rows:
        days[row[1] or "", row[3].date()].add(row)
    assert found.keys() == days.keys()
    for (game, day), r in found.items():
        span = [x for (g, d), some in days.items() if g == game and timedelta() <= day - d < timedelta(days=7) for x in some]
        exact, counts = len({x[0] for x in span}), sorted(x[2] for x in span if x[2] is not None)
        assert abs(r["broadcasts"] - exact) <= max(1, exact / 10)
        for q, value in ((0.5, r["median_viewers"]), (0.95, r["p95_viewers"])):
            if counts:
                assert value in counts and sum(c < value for c in counts) <= (q + 0.03) * len(counts) and sum(c <= value for c in counts) >= (q - 0.03) * len(counts)
            else:
                assert value is None and (game, day) == ("9", date(2025, 1, 3))
