"""Insert-only merge and load-time stamping."""

from datetime import datetime

from snaptrend import schemas
from snaptrend.functions.timefns import ntz
from snaptrend.operators.merge import merge_new
from tests.helpers import frame, ts

T0 = ts("2025-01-01 00:00:00")
RUN_AT = datetime(2025, 1, 13, 0, 10)


def target(spark):
    return frame(spark, [("a", 1, 1, T0, ts("2025-01-02 00:00:00")), ("z", 1, 1, T0, None)], schemas.LOADED["player_counts"])


def batch(spark):
    return frame(spark, [("a", 2, 1, T0), ("b", 3, 1, T0), ("b", 3, 1, T0), (None, 4, 1, T0)], schemas.PLAYER_COUNTS)


def test_default_merge_reinserts_null_keys_and_batch_repeats(spark):
    first = merge_new(batch(spark), target(spark), ["app_id", "collected_at"], ntz(RUN_AT))
    rows = first.collect()
    assert len(rows) == 2 + 3
    assert {r.app_id: r.player_count for r in rows if r.app_id == "a"} == {"a": 1}
    assert all(r.ingested_at is not None for r in rows)
    assert [r.ingested_at for r in rows if r.app_id == "a"] == [ts("2025-01-02 00:00:00")]
    second = merge_new(batch(spark), first, ["app_id", "collected_at"], ntz(RUN_AT))
    assert second.count() == 5 + 1  # only the NULL-key row is inserted again


def test_replay_safe_merge_inserts_nothing_twice(spark):
    first = merge_new(batch(spark), target(spark), ["app_id", "collected_at"], ntz(RUN_AT), null_safe=True, dedupe=True)
    assert first.count() == 2 + 2
    second = merge_new(batch(spark), first, ["app_id", "collected_at"], ntz(RUN_AT), null_safe=True, dedupe=True)
    assert second.count() == 4
