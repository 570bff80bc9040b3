"""Streaming ingest: each file once, restarts resume, replays insert nothing, late files land."""

from snaptrend import schemas
from snaptrend.plans import specs
from snaptrend.sinks.writers import replace_table
from snaptrend.sources.tables import read_table
from snaptrend.streaming.ingest_stream import read_table_stream, start_ingest_stream


def test_stream_in_chunks_with_restart_equals_one_pass(spark, sf0001, scratch):
    landings = read_table(spark, sf0001, "raw_landings")
    target = read_table(spark, sf0001, "player_counts")
    chunks = f"{scratch}/landing"
    rows = landings.orderBy("file_path").collect()
    half = len(rows) // 2
    # land the files in two groups; the stream is stopped after the first and restarted
    spark.createDataFrame(rows[:half], schemas.RAW_FILES).coalesce(1).write.parquet(f"{chunks}/part=1")
    out = f"{scratch}/loaded"
    replace_table(target, out)
    def meta():
        return landings.select("file_path", "modified_at")

    src = f"{chunks}/*"
    q = start_ingest_stream(read_table_stream(spark, src), specs.PLAYER_COUNTS, out, f"{scratch}/cp", meta)
    q.awaitTermination()
    spark.createDataFrame(rows[half:], schemas.RAW_FILES).coalesce(1).write.parquet(f"{chunks}/part=2")
    q = start_ingest_stream(read_table_stream(spark, src), specs.PLAYER_COUNTS, out, f"{scratch}/cp", meta)
    q.awaitTermination()
    streamed = spark.read.parquet(out)
    # replay from a fresh checkpoint: every key is already present, nothing is added
    q = start_ingest_stream(read_table_stream(spark, src), specs.PLAYER_COUNTS, out, f"{scratch}/cp2", meta)
    q.awaitTermination()
    assert spark.read.parquet(out).count() == streamed.count()

    from snaptrend.plans.silver import player_counts, prepare
    from snaptrend.operators.merge import new_rows

    expected_new = new_rows(player_counts(prepare(landings, "steam", "players")).select(*specs.PLAYER_COUNTS.columns),
                            target, specs.PLAYER_COUNTS.keys, null_safe=True, dedupe=True)
    assert streamed.count() == target.count() + expected_new.count()
    got = sorted(map(tuple, streamed.drop("ingested_at").exceptAll(target.drop("ingested_at")).collect()), key=str)
    assert got == sorted(map(tuple, expected_new.collect()), key=str)


def test_landing_table_may_be_a_file_or_a_folder(spark, sf0001, scratch):
    from snaptrend import jobs

    tables = f"{scratch}/tables"
    read_table(spark, sf0001, "player_counts").write.parquet(f"{tables}/player_counts.parquet")
    read_table(spark, sf0001, "raw_landings").repartition(5).write.parquet(f"{tables}/raw_landings.parquet")
    one, parts = (sorted(map(tuple, jobs.stream_ingest_player_counts(spark, d).drop("ingested_at").collect()), key=str) for d in (sf0001, tables))
    assert one == parts and len(one) > read_table(spark, sf0001, "player_counts").count()
