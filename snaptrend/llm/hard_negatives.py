"""Hard negatives: vectors of another label that are nearly as close to an anchor as vectors of its own label.

Blocks of vectors lie column by column. An anchor reads the columns in the order of its own largest components, and
after each few of them the least and most that the unread columns can still add bound every score. Vectors that can no
longer be among the first ones of a wanted window of scores are dropped, until those that are left have exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrend.llm.common import stored
from snaptrend.llm.vector_search import matrix

POSITIVES = 5
NEGATIVES = 3
# Scores of negatives in percent of the positive's, both ends included.
WINDOW = (50, 95)
# Components become whole numbers of this part of one, so that scores are exact.
SCALE = 256
BLOCK_ROWS = 8192
COLUMNS_READ = 8
_ALL = (-(2**63), 2**63 - 1)


class Block:
    """Vectors as columns, with the least and the largest value of each."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.least, self.most = self.columns.min(1), self.columns.max(1)

    def first(self, query: np.ndarray, rows: np.ndarray, ids: np.ndarray, windows: list[tuple[int, int]], k: int) -> Iterator:
        """For each window (low, high) those of ``rows`` whose products with ``query`` are the ``k`` largest in it.

        Yields places and products, largest first; equal ones by ``ids``.
        """
        order = np.argsort(-np.abs(query), kind="stable")
        ends = np.sort([query * self.least, query * self.most], axis=0)[:, order]
        rest = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0], [0]], axis=1)  # from each column on
        scores = np.zeros(len(rows), dtype=query.dtype)
        for start in range(0, len(order), COLUMNS_READ):
            read = order[start:start + COLUMNS_READ]
            scores = scores + query[read] @ self.columns[np.ix_(read, rows)]
            least, most = scores + rest[0, start + len(read)], scores + rest[1, start + len(read)]
            open_ = np.zeros(len(rows), dtype=bool)
            for low, high in windows:
                inside = (most >= low) & (least <= high)
                sure = least[(least >= low) & (most <= high)]
                if len(sure) >= k:
                    inside &= most >= np.partition(sure, -k)[-k]
                open_ |= inside
            rows, scores = rows[open_], scores[open_]
        for low, high in windows:
            at = np.flatnonzero((scores >= low) & (scores <= high))
            at = at[np.lexsort((ids[rows[at]], -scores[at]))[:k]]
            yield rows[at], scores[at]


def labelled(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    """Vectors that take part, as (id, label, vector of whole numbers), one for each id.

    Left out are null ids, labels and vectors, those with null or non-finite components, and vectors whose length
    isn't the most frequent one. An id with several rows has the smallest label and vector.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite) & (F.size("vector") > 0))
    usual = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    same_size = good.where(F.size("vector") == (usual["size"] if usual else 0))
    return same_size.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("one")).select("id", "one.*")


def _searched(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], search: Callable, schema: str) -> DataFrame:
    """What ``search`` yields for every anchor and block of rows.

    Anchors and rows are dealt into so many parts and blocks that each has about ``BLOCK_ROWS``.
    """
    parts, blocks = (max(1, -(-n // BLOCK_ROWS)) for n in sizes)
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    names = [field.split()[0] for field in schema.split(", ")]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            queries, vectors = matrix(left.column("vector")), matrix(right.column("vector"))
            # doubles hold whole numbers up to 2 ** 53 exactly, and are multiplied faster
            largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
            kind = np.float64 if largest < 2**53 else np.int64
            block, ids = Block(vectors.astype(kind)), right.column("id").to_numpy()
            labels = right.column("label").to_numpy()
            for anchor, query in zip(left.drop_columns("vector").to_pylist(), queries.astype(kind)):
                found += search(anchor, query, block, ids, labels == anchor["label"])
        columns = zip(*found) if found else [[]] * len(names)
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    asking = anchors.withColumn("part", deal(parts)).withColumn("block", each(blocks))
    held = rows.withColumn("block", deal(blocks)).withColumn("part", each(parts))
    return asking.groupBy("part", "block").cogroup(held.groupBy("part", "block")).applyInArrow(compare, schema)


def _first(found: DataFrame, keys: list[str], score: str, id_column: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), id_column)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchor_ids: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
         window: tuple[int, int] = WINDOW, id_column: str = "vec_id", vector_column: str = "embedding",
         label_column: str = "label", scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its ``positives`` closest vectors of the same label, the closest ``negatives``.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Anchors are the ids
    (in ``id_column``) of ``anchor_ids``, once each. A score is the inner product of components times ``scale``,
    rounded down. Negatives have another label and a score within ``window`` percent of the positive's; equal scores
    rank by id. A positive without any gives no row. See ``labelled`` for what takes no part. Scores must fit into 64 bits.
    """
    rows = stored(labelled(vectors, id_column, vector_column, label_column, scale), "labelled-vectors")
    anchors = stored(rows.join(anchor_ids.select(F.col(id_column).cast("long").alias("id")).distinct(), "id"), "anchors")
    sizes = anchors.count(), rows.count()

    def same_label(anchor: dict, query: np.ndarray, block: Block, ids: np.ndarray, same: np.ndarray) -> Iterator[tuple]:
        for at, scores in block.first(query, np.flatnonzero(same & (ids != anchor["id"])), ids, [_ALL], positives):
            yield from ((anchor["id"], int(i), int(s)) for i, s in zip(ids[at], scores))

    def other_label(anchor: dict, query: np.ndarray, block: Block, ids: np.ndarray, same: np.ndarray) -> Iterator[tuple]:
        wanted = [(-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100) for p in anchor["positives"]]
        for p, (at, scores) in zip(anchor["positives"], block.first(query, np.flatnonzero(~same), ids, wanted, negatives)):
            yield from ((anchor["id"], p["id"], int(i), p["score"], int(s)) for i, s in zip(ids[at], scores))

    near = _searched(anchors, rows, sizes, same_label, "anchor_id long, positive_id long, score long")
    near = _first(near, ["anchor_id"], "score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))
    asking = stored(anchors.join(near, "id"), "positives")
    found = _searched(asking, rows, sizes, other_label,
                      "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
