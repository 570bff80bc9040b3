from datetime import datetime

from pyspark.sql import functions as F

from snaptrend import schemas


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def players(spark, rows):
    """rows: (app_id, player_count, collected_at text)."""
    data = [(a, c, 1, ts(t), None) for a, c, t in rows]
    return frame(spark, data, schemas.LOADED["player_counts"])


def names(spark, rows):
    return frame(spark, rows, schemas.APP_NAMES)


def images(spark, rows):
    return frame(spark, [(a, h, None, None, ts("2024-12-27 00:00:00"), None) for a, h in rows], schemas.APP_IMAGES)


def raw(spark, rows):
    """rows: (file_path, modified_at text, content)."""
    return frame(spark, [(p, ts(m), c) for p, m, c in rows], schemas.RAW_FILES)


def sorted_rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


__all__ = ["F", "ts", "frame", "players", "names", "images", "raw", "sorted_rows", "as_dicts"]
