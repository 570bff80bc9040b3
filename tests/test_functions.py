"""Column functions: rounding, display values, tiers, natural order, and zone-free time buckets."""

import random

import pytest
from pyspark.sql import functions as F

from snaptrend.functions import metrics, timefns
from snaptrend.functions.text import natural_key
from tests.helpers import ts


def _half_away(n: int, d: int) -> float:
    q = abs(n) * 10000 * 2 + abs(d)
    r = q // (2 * abs(d))
    sign = (1 if n > 0 else -1) * (1 if d > 0 else -1)
    return sign * r / 100.0


def test_rounded_percent_is_exact(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randint(-10**9, 10**9), rnd.choice([-1, 1]) * rnd.randint(1, 10**9)) for _ in range(300)]
    pairs += [(201, 20000), (1, 8), (-1, 8), (5, 3), (-5, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", metrics.rounded_percent(F.col("n"), F.col("d")).alias("r")).collect()
    for r in got:
        assert r.r == _half_away(r.n, r.d), (r.n, r.d)
    assert spark.range(1).select(metrics.rounded_percent(F.lit(1), F.lit(0))).first()[0] is None


def test_display_percent_and_tiers(spark):
    df = spark.createDataFrame([(0.0,), (0.4,), (-0.7,), (12.9,), (None,), (150.2,)], "p double")
    out = df.select(metrics.display_percent(F.col("p")).alias("d")).select(
        "d", metrics.band(F.col("d"), (100, 90, 70, 50, 30), inclusive=False).alias("t")).collect()
    assert [(r.d, r.t) for r in out] == [(100, 2), (100, 2), (100, 2), (12, 6), (None, 6), (150, 1)]


@pytest.mark.parametrize("value,tier", [(9, 1), (8.99, 2), (7, 2), (4, 3), (3.9, 4), (None, 4)])
def test_score_tier_boundaries(spark, value, tier):
    df = spark.createDataFrame([(None if value is None else float(value),)], "v double")
    assert df.select(metrics.band(F.col("v"), (9, 7, 4))).first()[0] == tier


def test_signed_text_round_trip(spark):
    df = spark.createDataFrame([(1234, 0), (0, 10), (None, 1), (1234567, 0)], "c long, p long")
    out = df.select(metrics.signed_change_text(F.col("c"), F.col("p")).alias("t")).select(
        "t", metrics.parse_signed_text(F.col("t")).alias("v")).collect()
    assert [(r.t, r.v) for r in out] == [("+1,234", 1234), ("-10", -10), ("+0", 0), ("+1,234,567", 1234567)]


def _python_natural_key(name):
    import re

    runs = re.findall(r"[0-9]+|[^0-9]+", name.lower())
    return [(0, len(r.lstrip("0")), r.lstrip("0")) if r[0].isdigit() else (1, 0, r) for r in runs]


def test_natural_order_matches_brute_force(spark):
    names = ["Game 10", "Game 2", "game 2", "Game 02", "Alpha", "alpha9", "alpha10", "", "10", "9 lives",
             "Zebra", "éclair", "Éclair", "a1b2", "a1b10", "a01b2"]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "name string")
    got = [r.name for r in df.orderBy(natural_key(F.col("name")).asc_nulls_last(), F.col("name")).collect()]
    expected = sorted(names, key=lambda n: (_python_natural_key(n), n.encode("utf-8"))) + [None]
    assert got == expected
    assert got.index("Game 2") < got.index("Game 10")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_time_buckets_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(ts("2025-03-09 02:59:59.250000"),)], "t timestamp_ntz")
        r = df.select(timefns.hour_start(F.col("t")).alias("h"), timefns.minute_start(F.col("t")).alias("m"),
                      timefns.stamp_from_name(F.lit("x_2025-01-12_04-00-28.json")).alias("s"),
                      timefns.stamp_from_name(F.lit("x_2025-13-12_04-00-28.json")).alias("bad"),
                      timefns.iso_instant_to_utc(F.lit("2025-01-10T09:00:01Z")).alias("p"),
                      F.hour("t").alias("hour"), F.col("t").cast("date").alias("day")).first()
        assert r.hour == 2 and str(r.day) == "2025-03-09"
        assert r.h == ts("2025-03-09 02:00:00") and r.m == ts("2025-03-09 02:59:00")
        assert r.s == ts("2025-01-12 04:00:28") and r.bad is None and r.p == ts("2025-01-10 09:00:01")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
