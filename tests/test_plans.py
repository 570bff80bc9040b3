"""Plan checks: no Python UDFs, no Cartesian products, pruned scans, snapshot filters pushed down."""

import pytest

from snaptrend import jobs

READ_ONLY = ["player_overview", "popular_games", "top_rated_games", "stream_game_summary", "video_view_trend",
             "player_growth_report", "most_played_board", "natural_name_board", "player_overview_history"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_snapshot_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.player_overview(spark, sf0001))
    assert "PushedFilters: [IsNotNull(collected_at), EqualTo(collected_at,ScalarSubquery" in plan
    assert "ReadSchema: struct<app_id:string,player_count:bigint,collected_at:timestamp_ntz>" in plan


def test_hour_bounds_reach_every_scan_of_the_streams(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # else the filters are cut short in the text
    plan = _plan(jobs.stream_game_summary(spark, sf0001))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("GreaterThanOrEqual(collected_at,2025" in line and "LessThan(collected_at,2025" in line for line in scans)


@pytest.mark.parametrize("source,kind,transform", [
    ("steam", "players", "player_counts"), ("twitch", "streams", "live_streams"), ("youtube", "videos", "videos"),
])
def test_each_raw_document_is_parsed_once(spark, sf0001, source, kind, transform):
    from snaptrend.plans import silver
    from snaptrend.sources.tables import read_table

    files = silver.prepare(read_table(spark, sf0001, "raw_landings"), source, kind)
    plan = _plan(getattr(silver, transform)(files))
    assert plan.count("content#") > 0
    parses = [line for line in plan.split("\n") if "from_json" in line and "content#" in line]
    assert len(parses) == 1, parses
