"""Continuous raw-to-loaded-table ingestion with Structured Streaming.

The file source tracks which raw files were processed in its checkpoint, so each file is read once
across stops and restarts, and files landing late in finished slots are still picked up. Each
micro-batch runs the same silver transform as the batch jobs and merges into the loaded table with
an insert-only, replay-safe merge (batch repeats collapse, NULL keys match NULL keys), so a batch
replayed after a failure inserts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from snaptrend.functions.timefns import instant_to_utc, utc_to_seoul
from snaptrend.operators.merge import new_rows
from snaptrend.plans.silver import prepare
from snaptrend.plans.specs import TableSpec
from snaptrend.schemas import RAW_FILES, with_ingested
from snaptrend.sources.raw import relative_path


def read_raw_stream(spark: SparkSession, root: str, glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw files below ``root`` matching ``glob`` as ``file_path, modified_at, content``."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(f"{root.rstrip('/')}/{glob}")
    return df.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        instant_to_utc(F.col("_metadata.file_modification_time")).alias("modified_at"),
        F.col("value").alias("content"),
    )


def read_table_stream(spark: SparkSession, path: str, schema: StructType = RAW_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a Parquet table, by default one of landed files (``file_path, modified_at, content``).

    ``path`` is the table's folder, its single file, or a pattern for either. Each file of the table is read once;
    one that is written anew is read again, which changes nothing where rows are merged.
    """
    if not set(path) & set("*?[{"):
        path = f"{path[:-1]}[{path[-1]}]"  # the source takes a single file only where a pattern names it
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def merge_batch(files: DataFrame, spec: TableSpec, target_path: str,
                slot_metadata: DataFrame | None = None) -> None:
    """Transforms one batch of raw files and appends its new distinct rows to the loaded table.

    The merge needs the batch's rows and their time range, so the parsed rows are kept: documents are parsed once.
    """
    spark = files.sparkSession
    rows = spec.transform(prepare(files, spec.source, spec.kind, slot_metadata)).select(*spec.columns).persist()
    try:
        target = spark.read.schema(with_ingested(spec.schema)).parquet(target_path)
        fresh = new_rows(rows, target, spec.keys, null_safe=True, dedupe=True)
        now_seoul = utc_to_seoul(instant_to_utc(F.current_timestamp()))
        fresh.withColumn("ingested_at", now_seoul).write.mode("append").parquet(target_path)
    finally:
        rows.unpersist()


def start_ingest_stream(raw_stream: DataFrame, spec: TableSpec, target_path: str, checkpoint: str,
                        slot_metadata: Callable[[], DataFrame] | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Starts the ingestion stream into the loaded table at ``target_path`` (which must exist).

    ``slot_metadata`` returns ``file_path, modified_at`` of every file landed so far; collection
    times that fall back to a slot's newest modification time then do not depend on how files were
    grouped into micro-batches.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.where(F.col("file_path").startswith(f"{spec.source}/{spec.kind}/"))
        merge_batch(batch, spec, target_path, slot_metadata() if slot_metadata is not None else None)

    writer = raw_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
