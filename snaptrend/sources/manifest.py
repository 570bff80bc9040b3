"""Slot manifests: what raw slot folders exist, and collection times per raw file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrend.functions.timefns import utc_to_seoul
from snaptrend.sources.raw import with_collected_at, with_slot


def slot_manifest(files: DataFrame) -> DataFrame:
    """One row per raw slot folder holding files: counts and newest modification time (UTC and Seoul).

    Only file metadata is read; files outside slot folders (such as the catalogue) are left out.
    """
    slotted = with_slot(files.select("file_path", "modified_at")).where(F.col("slot_folder").isNotNull())
    return (
        slotted.groupBy("source", "kind", "slot_date", "slot_hour")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.count(F.when(F.col("file_name").endswith(".json"), True)).alias("json_file_count"),
            F.max("modified_at").alias("newest_modified_at"),
        )
        .withColumn("newest_modified_seoul", utc_to_seoul(F.col("newest_modified_at")))
    )


def file_collected_at(files: DataFrame) -> DataFrame:
    """Each raw file in a slot folder with its name stamp and recovered collection time."""
    slotted = with_slot(files.select("file_path", "modified_at")).where(F.col("slot_folder").isNotNull())
    return with_collected_at(slotted).select("file_path", "slot_date", "slot_hour", "stamp", "collected_at")
