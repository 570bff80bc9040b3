"""Loading silver slots into the loaded snapshot tables: insert-only merge plus load-time stamp.

A load reads the silver slot folders of a date range that hold output (partition pruning on
``slot_date``), keeps batch rows whose key is new, stamps ``ingested_at`` where it is NULL, and
writes the result in one write. Counts are gathered with ``observe`` during that write, so no
extra pass over the data is needed for the report.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snaptrend.functions.timefns import ntz
from snaptrend.operators.joins import broadcast_if_small
from snaptrend.operators.merge import new_rows
from snaptrend.plans.ingest import date_range_filter, ingest
from snaptrend.plans.specs import TableSpec
from snaptrend.schemas import with_ingested
from snaptrend.sinks.writers import read_slots, replace_table


@dataclass
class LoadResult:
    table: DataFrame  # the loaded table after the load, read back
    batch_rows: int
    inserted_rows: int
    stamped_rows: int
    total_rows: int


def load_batch(raw: DataFrame, spec: TableSpec, silver_root: str, from_date: date | str, to_date: date | str) -> DataFrame:
    """Transforms the raw slots of the date range into ``silver_root`` and reads back the slot
    folders of the range that hold output."""
    rng = date_range_filter(from_date, to_date)
    ingest(raw, spec, silver_root, slot_filter=rng)
    return read_slots(raw.sparkSession, silver_root, spec.schema, spec.slot_columns).where(rng).select(*spec.columns)


def load_table(batch: DataFrame, target: DataFrame, spec: TableSpec, run_at: datetime, out_path: str,
               null_safe: bool = False, dedupe: bool = False) -> LoadResult:
    """Insert-only load of ``batch`` into ``target``, written to ``out_path`` as one write.

    Every target row stays unchanged; batch rows whose key (``spec.keys``) matches no target row are
    inserted; then every row whose ``ingested_at`` is NULL gets ``run_at``. By default NULL keys match
    nothing and batch repeats are all inserted; ``null_safe`` and ``dedupe`` make reruns insert nothing.
    """
    spark = target.sparkSession
    columns = [f.name for f in with_ingested(spec.schema).fields]
    inserted = new_rows(batch, target, spec.keys, null_safe=null_safe, dedupe=dedupe)
    if "ingested_at" not in inserted.columns:
        inserted = inserted.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    combined = (
        target.select(*columns).withColumn("_new", F.lit(False))
        .unionByName(inserted.select(*columns).withColumn("_new", F.lit(True)))
    )
    obs = Observation("load")
    observed = combined.observe(
        obs,
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("_new"), True)).alias("inserted"),
        F.count(F.when(F.col("ingested_at").isNull(), True)).alias("stamped"),
    )
    stamped = observed.withColumn("ingested_at", F.coalesce(F.col("ingested_at"), ntz(run_at))).drop("_new")
    replace_table(stamped, out_path)
    metrics = obs.get
    table = spark.read.schema(with_ingested(spec.schema)).parquet(out_path)
    return LoadResult(table, batch.count(), int(metrics["inserted"]), int(metrics["stamped"]), int(metrics["total"]))


def load_from_raw(raw: DataFrame, target: DataFrame, spec: TableSpec, from_date: date | str, to_date: date | str,
                  run_at: datetime, silver_root: str, out_path: str, null_safe: bool = False,
                  dedupe: bool = False) -> LoadResult:
    """The daily load: raw slots of the range to silver, then merged into the loaded table."""
    batch = load_batch(raw, spec, silver_root, from_date, to_date)
    return load_table(batch, target, spec, run_at, out_path, null_safe=null_safe, dedupe=dedupe)


def load_report(results: dict[str, LoadResult]) -> DataFrame:
    """One row per loaded table: rows read, inserted, stamped and the table size after the load."""
    spark = next(iter(results.values())).table.sparkSession
    rows = [(name, r.batch_rows, r.inserted_rows, r.stamped_rows, r.total_rows) for name, r in results.items()]
    return spark.createDataFrame(
        rows, "table_name string, batch_rows bigint, inserted_rows bigint, stamped_rows bigint, total_rows bigint"
    )


PARTITION = "slot_date"


def with_load_partition(df: DataFrame, ts: str = "collected_at") -> DataFrame:
    """The loaded tables' partition column: the (Seoul) date of the collection time."""
    return df.withColumn(PARTITION, F.col(ts).cast("date"))


def loaded_partitions(spark: SparkSession, spec: TableSpec, table_path: str) -> DataFrame | None:
    """The partitioned loaded table at ``table_path``; None when nothing is there yet."""
    schema = with_load_partition(spark.createDataFrame([], with_ingested(spec.schema))).schema
    try:
        return spark.read.schema(schema).parquet(table_path)
    except AnalysisException:
        return None


def newest_days(spark: SparkSession, spec: TableSpec, table_path: str, days: int = 2) -> DataFrame:
    """The newest ``days`` partitions with rows of a lasting table: all that a comparison of its two newest snapshots reads.

    Partitions are told from their folders, so older days aren't scanned for the newest collection time.
    """
    table = loaded_partitions(spark, spec, table_path)
    newest = [r[0] for r in table.where(F.col(PARTITION).isNotNull()).select(PARTITION).distinct().orderBy(F.desc(PARTITION)).limit(days).collect()]
    return table.where(F.col(PARTITION).isin(newest)).select(*[f.name for f in with_ingested(spec.schema).fields])


def load_in_place(batch: DataFrame, spec: TableSpec, table_path: str, run_at: datetime, staging_path: str,
                  null_safe: bool = False, dedupe: bool = False) -> LoadResult:
    """Insert-only load into a ``slot_date``-partitioned loaded table, rewriting only touched partitions.

    Touched partitions are those receiving new rows and those holding rows with a NULL
    ``ingested_at``; all other partitions keep their files. The merged rows of the touched partitions
    are first written to ``staging_path`` (Spark cannot overwrite a path it reads in the same job),
    then swapped in with one dynamic partition overwrite. The result equals :func:`load_table`.
    """
    spark = batch.sparkSession
    columns = [f.name for f in with_ingested(spec.schema).fields]
    target = loaded_partitions(spark, spec, table_path)
    if target is None:
        target = with_load_partition(spark.createDataFrame([], with_ingested(spec.schema)))
    inserted = new_rows(batch, target.select(*columns), spec.keys, null_safe=null_safe, dedupe=dedupe)
    if "ingested_at" not in inserted.columns:
        inserted = inserted.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    fresh = with_load_partition(inserted.select(*columns))
    touched = fresh.select(PARTITION).unionByName(target.where(F.col("ingested_at").isNull()).select(PARTITION)).distinct()
    # one row per touched day: bounded by the calendar
    kept = target.join(broadcast_if_small(touched), target[PARTITION].eqNullSafe(touched[PARTITION]), "left_semi")
    combined = kept.withColumn("_new", F.lit(False)).unionByName(fresh.withColumn("_new", F.lit(True)))
    obs = Observation("load_in_place")
    observed = combined.observe(
        obs, F.count(F.when(F.col("_new"), True)).alias("inserted"),
        F.count(F.when(F.col("ingested_at").isNull(), True)).alias("stamped"),
    )
    stamped = observed.withColumn("ingested_at", F.coalesce(F.col("ingested_at"), ntz(run_at))).drop("_new")
    stamped.write.mode("overwrite").partitionBy(PARTITION).parquet(staging_path)
    metrics = obs.get
    (
        spark.read.schema(stamped.schema).parquet(staging_path).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(table_path)
    )
    table = spark.read.schema(stamped.schema).parquet(table_path).select(*columns)
    return LoadResult(table, batch.count(), int(metrics["inserted"]), int(metrics["stamped"]), table.count())
