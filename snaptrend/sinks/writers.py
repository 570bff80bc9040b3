"""Parquet sinks.

Silver tables are partitioned by slot (``slot_date`` and, for hourly kinds, ``slot_hour``) and
written with dynamic partition overwrite, so a run replaces exactly the slots it produced and no
others. A ``rebalance`` hint on the slot columns lets AQE give each slot one compact file while
still splitting an unusually large slot instead of sending it through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaptrend.session import run_folder


def write_slots(df: DataFrame, root: str, slot_columns: Sequence[str]) -> None:
    (
        df.hint("rebalance", *slot_columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*slot_columns)
        .parquet(root)
    )


def read_slots(spark: SparkSession, root: str, schema: StructType, slot_columns: Sequence[str]) -> DataFrame:
    """Reads a slot-partitioned table; an absent table reads as empty."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], _with_slots(schema, slot_columns))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *slot_columns)


def _with_slots(schema: StructType, slot_columns: Sequence[str]) -> StructType:
    from pyspark.sql.types import DateType, IntegerType, StructField

    extra = [StructField("slot_date", DateType()), StructField("slot_hour", IntegerType())]
    return StructType(list(schema.fields) + [f for f in extra if f.name in slot_columns])


def written_slots(spark: SparkSession, root: str, slot_columns: Sequence[str]) -> DataFrame | None:
    """Slots that already hold output under ``root``; None when nothing was written yet."""
    try:
        return spark.read.parquet(root).select(*slot_columns).distinct()
    except AnalysisException:
        return None


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Full refresh of a table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of this run and read back: computed once, and safe from lost executors."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Appends to a table, creating it when absent. Reruns append again (no guard)."""
    df.write.mode("append").parquet(path)


SNAPSHOT_KEY = "snapshot_key"


def replace_snapshots(df: DataFrame, path: str, ts: str = "collected_at") -> None:
    """Rerun-safe mart write: the snapshots present in ``df`` replace the table's rows of the same
    ``ts``; other snapshots stay. The table is partitioned by a text key of ``ts``."""
    keyed = df.withColumn(SNAPSHOT_KEY, F.coalesce(F.date_format(F.col(ts), "yyyyMMdd'T'HHmmss.SSSSSS"), F.lit("none")))
    (
        keyed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_KEY)
        .parquet(path)
    )
