"""States over time against plain loops, price periods and boards sorted by any column."""

import random
import re
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from snaptrend import jobs
from snaptrend.functions import metrics
from snaptrend.operators.history import as_of, periods
from snaptrend.plans import boards, ingest, loads, quarantine, specs
from tests.helpers import F, players, raw

START = datetime(2025, 1, 1)


@pytest.mark.parametrize("before", [False, True])
def test_latest_state_equals_a_plain_search(spark, before):
    pick = random.Random(4)
    at = lambda: START + timedelta(hours=pick.randrange(200))
    states = sorted({(pick.choice("abc"), at()) for _ in range(60)})
    rows = [(pick.choice("abcd"), at(), i) for i in range(300)] + [(None, START, 300)]
    known = spark.createDataFrame([(*s, i) for i, s in enumerate(states)], "k string, t timestamp_ntz, v long")
    found = as_of(spark.createDataFrame(rows, "k string, t timestamp_ntz, i long"), known, "k", "v", time="t", before=before)
    want = {}
    for k, t, i in rows:
        held = [(time, v) for v, (key, time) in enumerate(states) if key == k and (time < t if before else time <= t)]
        want[i] = max(held)[1] if held else None
    assert found.count() == len(rows) and {r["i"]: r["v"] for r in found.collect()} == want


def test_periods_join_equal_states_only_while_they_last(spark):
    values = [("a", 1, None), ("a", 2, None), ("a", 3, 5), ("a", 3, 7), ("a", 4, 5), ("a", 50, None), ("b", 9, 5), ("b", 9, 5)]
    states = spark.createDataFrame([(k, START + timedelta(hours=h), v) for k, h, v in values], "k string, t timestamp_ntz, v long")
    found = [(r["k"], r["v"], (r["valid_from"] - START).seconds // 3600 + 24 * (r["valid_from"] - START).days,
              r["valid_to"] and (r["valid_to"] - r["valid_from"]).total_seconds() / 3600) for r in periods(states, "k", ["v"], "t").orderBy("k", "valid_from").collect()]
    assert found == [("a", None, 1, 2.0), ("a", 5, 3, 47.0), ("a", None, 50, None), ("b", 5, 9, None)]


def test_text_sorts_naturally_and_ties_keep_the_boards_order(spark):
    names = ["Part 10", "part 2", None, "Part 2", "part 2", "Apart"]
    board = spark.createDataFrame([(i, name, i % 2) for i, name in enumerate(names, 1)], "position int, name string, odd int")
    order = lambda column, descending=False: [r["name"] for r in boards.sorted_board(board, column, descending).orderBy("position").collect()]
    assert order("name") == ["Apart", "Part 2", "part 2", "part 2", "Part 10", None]
    assert order("name", True) == ["Part 10", "part 2", "part 2", "Part 2", "Apart", None]
    assert order("odd") == ["part 2", "Part 2", "Apart", "Part 10", None, "part 2"]
    assert order("position") == names and order("position", True) == names[::-1]
    with pytest.raises(ValueError):
        boards.sorted_board(board, "nothing")


def test_growth_of_very_large_counts_is_exact(spark):
    pick = random.Random(8)
    pairs = [(pick.choice([-1, 1]) * pick.randrange(10**15), pick.randrange(10**9, 10**15)) for _ in range(2000)] + [(1, 200), (-1, 200), (5, 0)]

    def exact(n, d):
        whole = Fraction(abs(n) * 10000, d) + Fraction(1, 2)
        return (1 if n > 0 else -1 if n < 0 else 0) * (whole.numerator // whole.denominator) / 100.0

    rows = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(pairs)], "i int, n long, d long")
    found = {r["i"]: r["x"] for r in rows.select("i", metrics.rounded_percent(F.col("n"), F.col("d")).alias("x")).collect()}
    assert found == {i: exact(n, d) if d else None for i, (n, d) in enumerate(pairs)}


# Raw documents made up for the tests.
PLAYERS = "steam/players/2025-01-12/04/combined_players_0_2025-01-12_04-00-05.json"
FILES = [
    (PLAYERS, '{"1": {"response": {"player_count": 5, "result": 1}}, "2": null, "3": "x", "4": {"response": {"result": 42}}, "5": {"response": []}}'),
    (PLAYERS.replace("_0_", "_1_"), '{"1": {"response"'),
    (PLAYERS.replace("_0_", "_2_"), "{}"),
    ("twitch/streams/2025-01-12/04/fetch_streams_1_2025-01-12_04-00-05.json", '{"data": [{"id": "7"}, 5, null], "pagination": {}}'),
    ("twitch/streams/2025-01-12/04/fetch_streams_2_2025-01-12_04-00-05.json", "[]"),
    ("youtube/videos/2025-01-12/04/youtube_videos_0_2025-01-12_04-00-05.json", '[{"id": "v", "statistics": {"viewCount": "x"}}, {"id": "w", "statistics": {"viewCount": "3"}}, "u"]'),
    ("youtube/videos/2025-01-12/04/youtube_videos_1_2025-01-12_04-00-05.json", "[]"),
    ("steam/discounts/2025-01-12/combined_discounts_0_2025-01-12_00-00-05.json", '{"1": {"success": false}, "2": {"success": true, "data": []}}'),
]


def test_each_fault_is_set_aside_once(spark):
    found = quarantine.faulty_records(raw(spark, [(path, "2025-01-12 00:00:00", text) for path, text in FILES]), specs.SPECS.values())
    assert sorted(tuple(r) for r in found.select(F.col("kind"), F.coalesce("record_id", F.lit("-")), "reason", F.coalesce("record", F.lit("-"))).collect()) == sorted([
        ("players", "2", "not_an_object", "null"), ("players", "3", "not_an_object", '"x"'), ("players", "4", "no_data", '{"response":{"result":42}}'),
        ("players", "5", "no_data", '{"response":[]}'), ("players", "-", "bad_file", "-"),
        ("streams", "-", "not_an_object", "5"), ("streams", "-", "not_an_object", "null"), ("streams", "-", "bad_file", "-"),
        ("videos", "v", "no_data", '{"id":"v","statistics":{"viewCount":"x"}}'), ("videos", "-", "not_an_object", '"u"'),
        ("discounts", "1", "no_data", '{"success":false}')])


def test_one_parse_gives_rows_and_file_outcomes(spark, scratch):
    files = raw(spark, [(path, "2025-01-12 00:00:00", text) for path, text in FILES] + [(PLAYERS[:-4] + "txt", "2025-01-12 00:00:00", '{"9": {"response": {}}}')])
    texts = spark.sparkContext.accumulator(0)
    read = F.udf(lambda text: texts.add(1) or text, "string")
    result = ingest.ingest(files.withColumn("content", read.asNondeterministic()("content")), specs.PLAYER_COUNTS, f"{scratch}/silver")
    assert texts.value == files.count()  # each text is read once
    report = result.report.first().asDict()
    assert (report["file_count"], report["bad_file_count"], report["row_count"], report["status"]) == (4, 1, 3, "failed")
    assert sorted(r["app_id"] for r in result.rows.collect()) == ["1", "4", "5"]


def test_stored_marts_are_served_as_they_are(spark, sf0001, scratch):
    first = jobs.serve_stored_mart(spark, sf0001, marts_dir=scratch).collect()
    assert sorted(map(str, first)) == sorted(map(str, jobs.popular_games(spark, sf0001).collect()))
    jobs.refresh_marts(spark, sf0001, scratch)
    assert jobs.serve_stored_mart(spark, sf0001, marts_dir=scratch).count() == 2 * len(first)
    assert jobs.serve_stored_mart(spark, "no such folder", "video_overview", scratch).count() > 0
    with pytest.raises(ValueError):
        jobs.serve_stored_mart(spark, sf0001, "nothing", scratch)


def test_newest_days_hold_both_newest_snapshots(spark, scratch):
    table = players(spark, [("1", 5, "2025-01-01 00:00:00"), ("1", 6, "2025-01-04 20:00:00"), ("1", 7, "2025-01-09 00:00:00")])
    loads.with_load_partition(table).write.partitionBy(loads.PARTITION).parquet(f"{scratch}/players")
    newest = loads.newest_days(spark, specs.PLAYER_COUNTS, f"{scratch}/players")
    assert sorted(r["player_count"] for r in newest.collect()) == [6, 7]
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # else the filters are cut short in the text
    plan = newest.select("app_id")._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(r"PartitionFilters: \[[^\]]*slot_date", plan)
