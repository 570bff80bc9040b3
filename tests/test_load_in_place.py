"""The in-place load rewrites only touched partitions and equals the full-rewrite load."""

import glob
import os
from datetime import datetime

from snaptrend import schemas
from snaptrend.plans import specs
from snaptrend.plans.loads import PARTITION, load_in_place, load_table, with_load_partition
from tests.helpers import frame, ts

RUN_AT = datetime(2025, 1, 13, 0, 10)


def test_in_place_load_matches_full_load_and_keeps_other_partitions(spark, scratch):
    target = frame(spark, [
        ("a", 1, 1, ts("2025-01-01 00:00:00"), ts("2025-01-02 00:00:00")),
        ("b", 2, 1, ts("2025-01-02 00:00:00"), ts("2025-01-03 00:00:00")),
        ("c", 3, 1, ts("2025-01-03 00:00:00"), None),
    ], schemas.LOADED["player_counts"])
    batch = frame(spark, [("a", 9, 1, ts("2025-01-01 00:00:00")), ("d", 4, 1, ts("2025-01-04 00:00:00")),
                          (None, 5, 1, ts("2025-01-04 00:00:00"))], schemas.PLAYER_COUNTS)
    table = f"{scratch}/player_counts"
    with_load_partition(target).write.partitionBy(PARTITION).parquet(table)
    untouched = sorted(glob.glob(f"{table}/{PARTITION}=2025-01-0[12]/*.parquet"))
    before = {p: os.path.getmtime(p) for p in untouched}

    result = load_in_place(batch, specs.PLAYER_COUNTS, table, RUN_AT, f"{scratch}/staging")
    expected = load_table(batch, target, specs.PLAYER_COUNTS, RUN_AT, f"{scratch}/full")
    assert sorted(map(tuple, result.table.collect()), key=str) == sorted(map(tuple, expected.table.collect()), key=str)
    assert (result.inserted_rows, result.stamped_rows, result.total_rows) == (2, 3, 5)
    assert {p: os.path.getmtime(p) for p in untouched} == before
