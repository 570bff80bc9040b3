"""Distributed positions and ranks against brute force."""

import random

from pyspark.sql import functions as F

from snaptrend.operators.positions import rank_desc, with_position


def test_with_position_matches_sorted_order(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice([None, *range(20)]), rnd.choice(["a", "b", None]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "v int, s string, i int").repartition(5)
    order = [F.col("v").desc_nulls_last(), F.col("s").asc_nulls_last(), F.col("i").asc_nulls_last()]
    got = [(r.position, r.i) for r in with_position(df, order).collect()]
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] is None, r[1] or "", r[2]))
    assert sorted(got) == [(p + 1, r[2]) for p, r in enumerate(expected)]


def test_rank_desc_matches_sql_rank(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["t1", "t2"]), rnd.choice([None, 1, 2, 2, 3, 5])) for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted(map(tuple, rank_desc(df, ["g"], "v", "r").collect()), key=str)
    df.createOrReplaceTempView("rank_input")
    expected = spark.sql("SELECT g, v, CAST(RANK() OVER (PARTITION BY g ORDER BY v DESC NULLS LAST) AS INT) AS r "
                         "FROM rank_input").collect()
    assert got == sorted(map(tuple, expected), key=str)
