"""Shared steps of the corpus operators: stored intermediates, colliding groups, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrend.session import run_folder
from snaptrend.sources.tables import table_path

# Most members of a colliding set that are compared at once; larger sets are compared block by block.
BLOCK_ROWS = 10_000
# Most bytes of rows that go to a Python worker at once. Spark's JVM and the worker each hold such a batch whole.
BATCH_BYTES = 4 << 20


def corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back: computed once, and safe from lost executors."""
    path = run_folder(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile batches for Python hold about ``BATCH_BYTES`` at most, unless the session has a limit of its own."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def bits_of(places: DataFrame, size: int) -> np.ndarray:
    """``size`` bits in 64-bit words, those at ``places`` (place) set; at most ``size`` / 64 rows come back for it."""
    bits = places.groupBy(F.expr("place div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    found, table = np.zeros(size // 64, dtype=np.int64), bits.toArrow()
    found[table.column("at").to_numpy()] = table.column("bits").to_numpy()
    return found


def colliding_groups(entries: DataFrame, block_rows: int = BLOCK_ROWS, also: Sequence[str] = ()) -> DataFrame:
    """Nodes that share a bucket of ``entries`` (bucket, node), in groups of bounded size to be compared.

    Hash tables often put the same nodes together many times: a set's size, ends and combined hash identify
    it, and one of its buckets stays. A set of up to ``block_rows`` nodes is one group. A larger one is split
    into blocks and every two blocks form a group, so that each pair of its nodes still meets in some group.
    Columns: bucket, block, other (which name the group), node; ``also`` names further columns
    of ``entries``, or ``low``, the bucket's smallest node.
    """
    own = Window.partitionBy("bucket")
    shared = stored(
        entries.repartition("bucket").distinct().withColumn("n", F.count("*").over(own)).where("n > 1"), "colliding")
    sets = (
        shared.groupBy("bucket", "n")
        .agg(F.min("node").alias("low"), F.max("node").alias("high"), F.bit_xor(F.xxhash64("node")).alias("mix"))
        .groupBy("n", "low", "high", "mix")
        .agg(F.min("bucket").alias("bucket"))
    )
    return (
        shared.join(sets.select("bucket", "low"), "bucket")
        .withColumn("blocks", F.ceil(F.col("n") / block_rows).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("node", F.lit("block")), "blocks").cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("own", "partner").alias("block"), F.greatest("own", "partner").alias("other"), "node", *also)
    )


def link_groups(groups: DataFrame, link: Callable[..., tuple[Sequence, Sequence]], keys: Sequence[str] = ("bucket", "block", "other"),
                at_once: bool = False) -> DataFrame:
    """Links (a, b) that ``link`` finds within each group of ``groups``, which ``keys`` name.

    ``link`` gets an array per other column. Groups are sorted runs of a partition, so that many small ones cost
    no call of their own to Spark. With ``at_once`` it gets many groups in one call, after an array of their ends.
    """
    keys = list(keys)

    def linked(table: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
        columns = [c.to_numpy() for c in table.slice(0, ends[-1] if len(ends) else 0).columns]
        a, b = link(ends, *columns) if at_once else _links(link, columns, ends)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]) if waiting is not None else table
            ends = _run_ends(table, keys)
            waiting = table.slice(ends[-1]) if len(ends) else table  # the last run may go on
            yield linked(table.drop_columns(keys), ends)
        if waiting is not None and waiting.num_rows:
            yield linked(waiting.drop_columns(keys), np.array([waiting.num_rows]))

    return groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def _run_ends(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where a run of equal keys ends, without the last run."""
    changes = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
    for key in keys:
        values = table.column(key).to_numpy()
        changes |= values[1:] != values[:-1]
    return np.flatnonzero(changes) + 1


def _links(link: Callable, columns: list[np.ndarray], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a, b, start = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for end in ends:
        left, right = link(*(c[start:end] for c in columns))
        a.append(np.asarray(left, dtype=np.int64))
        b.append(np.asarray(right, dtype=np.int64))
        start = end
    return np.concatenate(a), np.concatenate(b)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node, as (node, root); the smallest nodes have no row.

    ``links`` holds pairs (a, b) in any order. Edges are turned towards smaller neighbours, alternately
    over all neighbours and over the smaller ones, until every component is a star around its smallest
    node. Each round is stored, so that plans stay short and a lost executor costs one round at most.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
        around = edges.union(edges.select("root", "node")).groupBy("node").agg(F.min("root").alias("least"))
        near = around.select(F.col("node").alias("root"), F.least("node", "least").alias("least"))
        wide = edges.join(near, "root").select("node", F.col("least").alias("root")).distinct()
        least = wide.groupBy("node").agg(F.min("root").alias("least"))
        turned = wide.join(least, "node")
        edges = stored(
            turned.select("node", F.col("least").alias("root"))
            .union(turned.where("root <> least").select("root", "least"))
            .distinct(),
            "components",
        )
