"""Marts keep their history where the caller names a folder."""

from snaptrend import jobs
from snaptrend.plans.refresh import write_mart_rerun_safe


def test_refreshes_append_and_rerun_safe_writes_replace(spark, sf0001, scratch):
    counts = {r.mart: r.row_count for r in jobs.refresh_marts(spark, sf0001, scratch).collect()}
    jobs.refresh_marts(spark, sf0001, scratch)
    assert all(spark.read.parquet(f"{scratch}/{mart}").count() == 2 * n for mart, n in counts.items())
    once = jobs.popular_games_rerun_safe(spark, sf0001, f"{scratch}/safe").count()
    assert jobs.popular_games_rerun_safe(spark, sf0001, f"{scratch}/safe").count() == once == counts["popular_games"]


def test_an_empty_mart_reads_back_empty(spark, scratch):
    mart = spark.createDataFrame([], "name string, collected_at timestamp_ntz")
    assert write_mart_rerun_safe(mart, f"{scratch}/mart").count() == 0
