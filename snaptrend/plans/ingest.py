"""Raw-to-silver ingestion: batch, incremental (lookback), backfill, and per-slot outcome reports.

All pending slots are transformed in one job and written with one partitioned write; a bad file
only marks its slot as failed (its valid files are still written) and never stops the run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrend.functions.timefns import date_lit, hour_start, hours, ntz
from snaptrend.operators.parse import BAD_FILE, NOT_AN_OBJECT, is_json_array_document, is_json_object_document
from snaptrend.plans.silver import prepare
from snaptrend.plans.specs import TableSpec
from snaptrend.sinks.writers import read_slots, write_slots, written_slots
from snaptrend.sources.raw import with_slot


@dataclass
class IngestResult:
    rows: DataFrame  # the rows written, read back: silver columns plus slot columns
    report: DataFrame  # one row per processed slot: file, bad-file and row counts and status


def slots_of_times(df: DataFrame, hourly: bool, ts: str = "collected_at") -> DataFrame:
    """The slots that rows of a loaded table fall in, from their collection times."""
    start = hour_start(F.col(ts))
    cols = [start.cast("date").alias("slot_date")]
    if hourly:
        cols.append(F.hour(start).alias("slot_hour"))
    return df.where(F.col(ts).isNotNull()).select(*cols).distinct()


def lookback_slots(spark: SparkSession, now: datetime, hourly: bool, lookback_hours: int = 24) -> DataFrame:
    """Candidate slots from ``now - lookback_hours`` to ``now``, both ends included
    (25 hourly slots or 2 daily slots for a 24-hour lookback)."""
    end, start = ntz(now), ntz(now) - hours(lookback_hours)
    one = spark.range(1)
    if hourly:
        seq = F.sequence(hour_start(start), hour_start(end), F.expr("INTERVAL 1 HOUR"))
        return one.select(F.explode(seq).alias("s")).select(
            F.col("s").cast("date").alias("slot_date"), F.hour("s").alias("slot_hour")
        )
    seq = F.sequence(start.cast("date"), end.cast("date"), F.expr("INTERVAL 1 DAY"))
    return one.select(F.explode(seq).alias("slot_date"))


def date_range_filter(start_date: date | str, end_date: date | str) -> Column:
    """Slots from ``start_date`` 00:00 up to, not including, the day after ``end_date``."""
    return (F.col("slot_date") >= date_lit(start_date)) & (F.col("slot_date") <= date_lit(end_date))


def raw_slot_files(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Per slot of the kind: all files, from metadata only."""
    slotted = with_slot(raw.select("file_path", "modified_at"))
    return (
        slotted.where((F.col("source") == spec.source) & (F.col("kind") == spec.kind))
        .groupBy(*spec.slot_columns)
        .agg(F.count(F.lit(1)).alias("file_count"))
    )


def pending_slots(candidates: DataFrame, raw_slots: DataFrame, done: DataFrame | None, force: bool = False) -> DataFrame:
    """Candidate slots that have raw files and no output yet (all with raw files when forced)."""
    slot_cols = [c for c in candidates.columns]
    pending = raw_slots.join(F.broadcast(candidates), slot_cols, "left_semi")
    if done is not None and not force:
        pending = pending.join(done, slot_cols, "left_anti")
    return pending


def _valid_document(spec: TableSpec) -> Column:
    content = F.col("content")
    return is_json_array_document(content) if spec.kind == "videos" else is_json_object_document(content)


def slot_file_outcomes(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Per slot: file count and the number of files that are not a valid document of the kind."""
    return files.groupBy(*spec.slot_columns).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.count(F.when(~_valid_document(spec), True)).alias("bad_file_count"),
    )


def ingest(raw: DataFrame, spec: TableSpec, out_root: str, slots: DataFrame | None = None,
           slot_filter: Column | None = None, done: DataFrame | None = None, force: bool = False) -> IngestResult:
    """Transforms the raw files of ``spec``'s kind (optionally only ``slots`` or ``slot_filter``),
    writes one compact output per slot, and a report per slot in a folder of this run beside the output.

    Slots with output are skipped unless ``force``: those in ``done``, by default those under ``out_root``.
    """
    spark = raw.sparkSession
    if done is None and not force:
        done = written_slots(spark, out_root, spec.slot_columns)
    if done is not None and not force:
        todo = raw_slot_files(raw, spec).join(done, spec.slot_columns, "left_anti").select(*spec.slot_columns)
        # kept as rows: once this run has written, the same plan would find nothing to do
        todo = todo if slots is None else todo.join(slots, spec.slot_columns, "left_semi")
        slots = _kept(todo, f"{out_root}-runs/{uuid.uuid4().hex[:12]}/slots")
    files = with_slot(raw).where((F.col("source") == spec.source) & (F.col("kind") == spec.kind))
    if slot_filter is not None:
        files = files.where(slot_filter)
    if slots is not None:
        files = files.join(F.broadcast(slots), spec.slot_columns, "left_semi")
    prepared = prepare(files.drop("source", "kind", "slot_folder", "file_name", "slot_start"), spec.source, spec.kind, json_only=False)
    unreadable, named = F.col("fault").eqNullSafe(BAD_FILE), F.col("file_path").endswith(".json")
    parsed = (
        spec.transform(prepared, faults=True).where(unreadable | (named & ~F.col("fault").eqNullSafe(NOT_AN_OBJECT)))
        .select(*spec.columns, *spec.slot_columns, unreadable.alias("unreadable")).persist()
    )  # kept, so that one parse gives the rows and what became of each file
    try:
        write_slots(parsed.where(~F.col("unreadable")).drop("unreadable"), out_root, spec.slot_columns)
        outcomes = parsed.groupBy(*spec.slot_columns).agg(
            F.count_if("unreadable").alias("bad_file_count"), F.count_if(~F.col("unreadable")).alias("row_count"))
        report = (
            files.groupBy(*spec.slot_columns).agg(F.count("*").alias("file_count"))
            .join(outcomes, spec.slot_columns, "left").na.fill(0, ["bad_file_count", "row_count"])
            .withColumn("status", F.when(F.col("bad_file_count") > 0, "failed").otherwise("saved"))
            .select(*spec.slot_columns, "file_count", "bad_file_count", "row_count", "status")
        )
        report = _kept(report, f"{out_root}-runs/{uuid.uuid4().hex[:12]}/report")
    finally:
        parsed.unpersist()
    written = read_slots(spark, out_root, spec.schema, spec.slot_columns)
    if slots is not None:
        written = written.join(F.broadcast(slots), spec.slot_columns, "left_semi")
    if slot_filter is not None:
        written = written.where(slot_filter)
    return IngestResult(written, report)


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def incremental_ingest(raw: DataFrame, spec: TableSpec, out_root: str, now: datetime,
                       done: DataFrame | None = None, force: bool = False, lookback_hours: int = 24) -> IngestResult:
    """The scheduled transform: slots of the last ``lookback_hours`` that have raw files and no output.

    ``done`` lists slots that already hold output; by default they are read from ``out_root``.
    """
    candidates = lookback_slots(raw.sparkSession, now, spec.hourly, lookback_hours)
    return ingest(raw, spec, out_root, slots=candidates, done=done, force=force)


def backfill(raw: DataFrame, spec: TableSpec, out_root: str, start_date: date | str, end_date: date | str,
             done: DataFrame | None = None, force: bool = True) -> IngestResult:
    """Re-runs a transform over every slot of an inclusive date range in one pass.

    The range ends at the end of ``end_date`` (one day is 24 hourly slots). Slots with output are
    skipped unless ``force``.
    """
    return ingest(raw, spec, out_root, slot_filter=date_range_filter(start_date, end_date), done=done, force=force)


def ingest_status_report(raw: DataFrame, spec: TableSpec, out_root: str, now: datetime,
                         done: DataFrame | None = None, force: bool = False, lookback_hours: int = 24) -> DataFrame:
    """Runs the incremental transform and reports every candidate slot: ``missing`` (no files),
    ``skipped`` (already done), ``failed`` (some file unreadable; valid files still saved) or ``saved``."""
    spark = raw.sparkSession
    if done is None:
        done = written_slots(spark, out_root, spec.slot_columns)
    result = incremental_ingest(raw, spec, out_root, now, done, force, lookback_hours)
    candidates = lookback_slots(spark, now, spec.hourly, lookback_hours)
    slot_cols = spec.slot_columns
    files = with_slot(raw).where((F.col("source") == spec.source) & (F.col("kind") == spec.kind))
    # the run has told of the files that it read; only those of skipped slots are still to be looked at
    skipped = files.join(F.broadcast(candidates), slot_cols, "left_semi").join(F.broadcast(result.report), slot_cols, "left_anti")
    outcomes = slot_file_outcomes(skipped, spec).unionByName(result.report.select(*slot_cols, "file_count", "bad_file_count"))
    done_flag = (done.select(*slot_cols).withColumn("_done", F.lit(True)) if done is not None and not force
                 else candidates.limit(0).withColumn("_done", F.lit(True)))
    processed = result.report.select(*slot_cols, F.col("row_count").alias("_rows"))
    report = (
        candidates.join(outcomes, slot_cols, "left")
        .join(F.broadcast(done_flag), slot_cols, "left")
        .join(processed, slot_cols, "left")
        .select(
            *slot_cols,
            F.when(F.coalesce("file_count", F.lit(0)) == 0, "missing")
            .when(F.coalesce("_done", F.lit(False)), "skipped")
            .when(F.col("bad_file_count") > 0, "failed")
            .otherwise("saved").alias("status"),
            F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
            F.coalesce("bad_file_count", F.lit(0)).cast("long").alias("bad_file_count"),
            F.coalesce("_rows", F.lit(0)).cast("long").alias("row_count"),
        )
    )
    return report
