"""Approximate nearest neighbours with a tree of k-means clusters.

The tree is fitted on a bounded sample and then holds every vector. A query walks it best bin first: a
priority queue yields the closest unopened node, until enough leaves are visited. How many are enough is
calibrated: for some queries the true neighbours are found among all vectors, and visits widen until the
wanted share of these neighbours lies in visited leaves.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrend.llm.common import stored

NEIGHBOURS = 5
# Vectors on which the tree is fitted, and the most of them in a leaf.
SAMPLE_ROWS = 20_000
LEAF_ROWS = 100
BRANCHES = 16
# Queries whose true neighbours are found to calibrate the visits, and the share of these to be reached.
CALIBRATION_QUERIES = 200
RECALL = 0.96
# Most vectors and most queries that one task compares at once.
BLOCK_ROWS = 20_000


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class Tree:
    """Inner nodes: cluster centres and, for each, a child (an inner node, or leaf ``i`` as ``-1 - i``)."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_rows: int = LEAF_ROWS, branches: int = BRANCHES) -> Tree:
        tree, random = cls(), np.random.default_rng(11)
        tree._grow(unit(sample), leaf_rows, branches, random)
        return tree

    def _grow(self, rows: np.ndarray, leaf_rows: int, branches: int, random: np.random.Generator) -> int:
        if len(rows) <= leaf_rows and self.centres:
            self.leaves += 1
            return -self.leaves
        centres, near = k_means(rows, min(branches, math.ceil(len(rows) / leaf_rows) + 1, len(rows)), random)
        here, groups = len(self.centres), [rows[near == i] for i in range(len(centres))]
        self.centres.append(centres)
        self.children.append([])
        whole = any(len(g) == len(rows) for g in groups)  # equal vectors can't be split
        self.children[here] = [self._grow(g, len(rows) if whole else leaf_rows, branches, random) for g in groups]
        return here

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each (unit) row: the closest centre at every level."""
        found, open_nodes = np.zeros(len(rows), dtype=np.int32), [(0, np.arange(len(rows)))]
        while open_nodes:
            node, at = open_nodes.pop()
            near = _distances(rows[at], self.centres[node]).argmin(1)
            for i, child in enumerate(self.children[node]):
                some = at[near == i]
                if child < 0:
                    found[some] = -1 - child
                elif some.size:
                    open_nodes.append((child, some))
        return found

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves of a (unit) query, closest bin first."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < leaves:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
            else:
                for distance, child in zip(_distances(query[None], self.centres[node])[0].tolist(), self.children[node]):
                    heapq.heappush(queue, (distance, child))
        return found


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(1) - 2 * rows @ centres.T


def k_means(rows: np.ndarray, k: int, random: np.random.Generator, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centres of up to ``k`` clusters, none of them empty, and each row's cluster."""
    centres = rows[random.choice(len(rows), k, replace=False)]
    for _ in range(rounds):
        near = _distances(rows, centres).argmin(1)
        centres = np.array([rows[near == i].mean(0) for i in np.unique(near)])
    near = _distances(rows, centres).argmin(1)
    held = np.unique(near)
    return centres[held], np.searchsorted(held, near)


def comparable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Vectors that can be compared, as (id, vector of doubles).

    Left out are null ids, null and zero vectors, vectors with null or non-finite components, and vectors whose
    length isn't the most frequent one.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = rows.where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    usual = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size("vector") == (usual["size"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """List column of equal lengths as rows of a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def closest(queries: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` closest rows and more at equal distance, with their cosines in double precision."""
    units = unit(rows)
    for start in range(0, len(queries), 256):
        some = queries[start:start + 256]
        near = unit(some) @ units.T
        least = np.partition(near, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(some), -2.0)
        for i, (query, row) in enumerate(zip(some, near)):
            at = np.flatnonzero(row >= least[i] - 1e-12)
            yield start + i, at, (rows[at] * query).sum(1) / (np.sqrt((rows[at] ** 2).sum(1)) * math.sqrt((query**2).sum()))


def _top(found: DataFrame, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _expanded(queries: pa.Array, ids: list[list[int]], found: Iterator) -> pa.RecordBatch:
    """Rows (query, id, score) from distinct vectors that each stand for several ids."""
    rows = [(q, i, s) for q, at, scores in found for a, s in zip(at.tolist(), scores.tolist()) for i in ids[a]]
    q, i, s = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [queries.take(pa.array(q, pa.int64())), pa.array(i, pa.int64()), pa.array(s, pa.float64())], ["query", "id", "score"])


def visits_needed(index: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours of some queries lie in them."""
    some = queries.orderBy(F.xxhash64("query"), "query").limit(CALIBRATION_QUERIES).collect()
    if not some:
        return 1
    wanted = np.array([r["vector"] for r in some])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [[leaf] for leaf in batch.column("leaf").to_pylist()]
                yield _expanded(pa.array(range(len(wanted)), pa.int64()), leaves, closest(wanted, matrix(batch.column("vector")), k + 1))

    true = _top(index.select("vector", "leaf").mapInArrow(search, "query long, id long, score double"), "query", k + 1).collect()
    order = [{leaf: n for n, leaf in enumerate(tree.visit(q, tree.leaves))} for q in unit(wanted)]
    reached = sorted(order[r["query"]][r["id"]] + 1 for r in true if r["rank"] > 1)  # the first is the query itself
    return reached[min(len(reached) - 1, math.ceil(recall * len(reached)))] if reached else 1


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL,
            id_column: str = "vec_id", vector_column: str = "embedding", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest rows of ``vectors`` by cosine, other than itself.

    Columns: query_id, rank (from 1), the id column and score; equal scores rank by id. Ids are integers. Repeated
    rows count once, and an id with several vectors has its best score. What can't be compared takes no part (see ``comparable``). Equal vectors are searched once
    and stand for their ``k + 1`` smallest ids, which is all that an answer can hold.
    """
    rows = comparable(vectors, id_column, vector_column)
    same = Window.partitionBy("vector").orderBy("id")
    distinct = (
        rows.withColumn("nth", F.dense_rank().over(same)).where(F.col("nth") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    )
    sample = distinct.select("vector", F.xxhash64("vector").alias("at")).orderBy("at").limit(sample_rows).collect()
    if not sample:
        return _answers(rows.sparkSession.createDataFrame([], "query_id long, id long, score double"), k, id_column)
    tree = Tree.fit(np.array([r["vector"] for r in sample]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.leaf_of(unit(matrix(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vector", "ids", "leaf"])

    index = stored(distinct.mapInArrow(place, "vector array<double>, ids array<long>, leaf int"), "vector-index")
    asked = comparable(queries, id_column, vector_column).where(F.size("vector") == len(sample[0]["vector"]))
    once = stored(asked.groupBy("vector").agg(F.min("id").alias("query")), "queries")
    visits = visits_needed(index, once, tree, k, recall)

    sizes = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}  # one row per leaf of the tree
    parts = [math.ceil(sizes.get(leaf, 0) / BLOCK_ROWS) for leaf in range(tree.leaves)]
    query_parts = math.ceil(max(1, once.count() * min(1, 4 * visits / tree.leaves)) / BLOCK_ROWS)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                met = [(i, leaf, part) for i, q in enumerate(unit(matrix(batch.column("vector"))))
                       for leaf in tree.visit(q, visits) for part in range(parts[leaf])]
                at, leaf, part = (np.array(c, dtype=np.int32) for c in zip(*met)) if met else [np.zeros(0, np.int32)] * 3
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(at)) for c in batch.columns), pa.array(leaf), pa.array(part)], ["vector", "query", "leaf", "part"])

    def dealt(frame: DataFrame, by: str) -> DataFrame:
        return frame.withColumn("some", F.pmod(F.xxhash64(by), F.lit(query_parts)).cast("int"))

    asking = dealt(once.repartition("query").mapInArrow(walk, "vector array<double>, query long, leaf int, part int"), "query")
    part = F.pmod(F.xxhash64("vector"), F.get(F.array(*[F.lit(max(1, p)) for p in parts]), F.col("leaf"))).cast("int")
    held = index.withColumn("part", part).withColumn("some", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.Table.from_batches([_expanded(pa.array([], pa.int64()), [], iter(()))])
        found = closest(matrix(left.column("vector")), matrix(right.column("vector")), k + 1)
        return pa.Table.from_batches([_expanded(left.column("query").combine_chunks(), right.column("ids").to_pylist(), found)])

    keys = ["leaf", "part", "some"]
    found = asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, "query long, id long, score double")
    best = stored(_top(found, "query", k + 1).drop("rank"), "neighbours")
    each = asked.join(once, "vector").select(F.col("id").alias("query_id"), "query").distinct()
    pairs = each.join(best, "query").where("query_id <> id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return _answers(pairs, k, id_column)


def _answers(found: DataFrame, k: int, id_column: str) -> DataFrame:
    return _top(found, "query_id", k).select("query_id", "rank", F.col("id").alias(id_column), "score")
