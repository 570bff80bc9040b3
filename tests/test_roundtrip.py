"""Raw files written to a folder and read back equal the landing table, and ingest the same rows."""

from pyspark.sql import functions as F

from snaptrend.plans import silver
from snaptrend.sources.raw import read_raw_files
from snaptrend.sources.tables import read_table


def test_raw_folder_round_trip(spark, sf0001, scratch):
    import os

    landings = read_table(spark, sf0001, "raw_landings")
    root = f"{scratch}/raw"
    for r in landings.collect():  # a small fixture landed as files, one per row
        path = f"{root}/{r.file_path}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(r.content)
    back = read_raw_files(spark, root)
    assert sorted((r.file_path, r.content) for r in back.collect()) == sorted(
        (r.file_path, r.content) for r in landings.collect())
    a = silver.player_counts(silver.prepare(landings, "steam", "players")).drop("modified_at")
    b = silver.player_counts(silver.prepare(back, "steam", "players")).drop("modified_at")
    stamped = F.col("file_path").rlike(r"\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}")
    assert sorted(map(tuple, a.where(stamped).collect()), key=str) == sorted(map(tuple, b.where(stamped).collect()), key=str)
