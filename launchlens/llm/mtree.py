"""Exact top-k inner-product search in M-trees.

Inner products become distances when every vector gets one more component that brings it to the common
length L: the squared distance of a query q (with 0 there) to x is then |q|^2 + L^2 - 2 q.x, so the
nearest vectors are those with the greatest products. The vectors are packed into M-trees of bounded
size, one table row each. A page stores its routing vector, the radius that covers its members, and each
member's distance to the routing vector. Search opens pages in the order of their least possible distance
and skips pages and vectors whose stored distances already rule them out by the triangle inequality.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved
from .workers import ship_package

LEAF_SIZE = 128
FAN_OUT = 16
#: Vectors in one tree, which is built and searched within one task.
TREE_SIZE = 8_192
#: Queries that every tree is searched for in one pass; they are broadcast.
QUERIES_AT_ONCE = 4_096


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))), F.lit(False))


class MTree:
    """Pages over the rows of ``vectors`` (integers); ``length2`` is the squared common length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length2: int):
        raised = np.sqrt(np.maximum(length2 - (vectors.astype(np.float64) ** 2).sum(axis=1), 0))
        points = np.column_stack([vectors, raised])
        order, starts = _leaves(points)
        self.ids, self.vectors = ids[order], vectors[order]
        points = points[order]
        # Leaf pages: members are vectors.
        heads = np.array(starts[:-1])
        owner = np.repeat(np.arange(len(heads)), np.diff(starts))
        to_head = _distance(points, points[heads[owner]])
        radius = np.maximum.reduceat(to_head, heads)
        self.levels = [(heads, radius, np.array(starts), to_head)]
        # Pages of pages, up to a single root.
        while len(heads) > 1:
            below, below_radius = heads, radius
            edges = np.append(np.arange(0, len(below), FAN_OUT), len(below))
            heads = below[edges[:-1]]
            owner = np.repeat(np.arange(len(heads)), np.diff(edges))
            to_head = _distance(points[below], points[heads[owner]])
            radius = np.maximum.reduceat(to_head + below_radius, edges[:-1])
            self.levels.append((heads, radius, edges, to_head))
        self.length2 = length2

    def search(self, query: np.ndarray, query_id: int, k: int, best: list[tuple[int, int]]) -> None:
        """Improve ``best``, the k greatest (score, -id) so far in descending order; the query's own id is left out."""
        query2 = int((query.astype(object) ** 2).sum()) + self.length2
        slack = 1e-6 * (query2 + 1) ** 0.5

        def reach() -> float:
            """The greatest distance that can still enter ``best``."""
            return max(query2 - 2 * best[-1][0], 0) ** 0.5 + slack if len(best) == k else np.inf

        def distances(rows: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(query2 - 2.0 * (self.vectors[rows] @ query), 0))

        top = len(self.levels) - 1
        root = float(distances(self.levels[top][0])[0])
        pages = [(max(0.0, root - self.levels[top][1][0]), top, 0, root)]
        while pages:
            least, level, page, to_page = heapq.heappop(pages)
            if least > reach():
                return
            _, _, edges, to_head = self.levels[level]
            members = np.arange(edges[page], edges[page + 1])
            apart = np.abs(to_page - to_head[members])
            if level:
                heads, radius, _, _ = self.levels[level - 1]
                members = members[apart - radius[members] <= reach()]
                found = distances(heads[members])
                for d, m in zip(found.tolist(), members.tolist()):
                    heapq.heappush(pages, (max(least, d - radius[m], 0.0), level - 1, m, d))
                continue
            members = members[apart <= reach()]
            scores = self.vectors[members] @ query
            if len(best) == k:
                enough = scores >= best[-1][0]
                members, scores = members[enough], scores[enough]
            found = [(s, -i) for s, i in zip(scores.tolist(), self.ids[members].tolist()) if i != query_id]
            best[:] = heapq.nlargest(k, best + found)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=1))


def _leaves(points: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """An order of the rows that keeps near ones together, and where each leaf begins.

    A set is halved by which of two far vectors is nearer, until it fits a leaf.
    """
    order, starts, todo = [], [0], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_SIZE:
            order.append(rows)
            starts.append(starts[-1] + len(rows))
            continue
        a = rows[_distance(points[rows], points[rows[0]]).argmax()]
        from_a = _distance(points[rows], points[a])
        b = rows[from_a.argmax()]
        by = np.argsort(from_a - _distance(points[rows], points[b]), kind="stable")
        todo += [rows[by[len(rows) // 2:]], rows[by[: len(rows) // 2]]]
    return np.concatenate(order), starts


def pack_trees(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vectors`` (``vec_id``, ``v`` of integers) in rows of up to TREE_SIZE vectors of one dimension,
    and the squared length of the longest vector."""
    ship_package(vectors.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}
        for batch in batches:
            for i, v in zip(batch["vec_id"].to_pylist(), batch["v"], strict=True):
                rows = held.setdefault(len(v.values), [])
                rows.append((i, v.values.to_numpy()))
                if len(rows) == TREE_SIZE:
                    yield packed(held.pop(len(v.values)))
        yield from map(packed, held.values())

    def packed(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        ids, all_vectors = np.array([i for i, _ in rows], dtype=np.int64), np.stack([v for _, v in rows])
        longest = int((all_vectors.astype(np.float64) ** 2).sum(axis=1).max()) + 1
        return pa.record_batch([pa.array([all_vectors.shape[1]]), pa.array([longest]), pa.array([ids.tobytes()]), pa.array([all_vectors.tobytes()])],
                               names=["dimension", "length2", "ids", "vectors"])

    trees, _ = saved(vectors.mapInArrow(run, "dimension long, length2 long, ids binary, vectors binary"), "vector-trees")
    return trees, trees.agg(F.max("length2")).first()[0] or 0


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: each query's ``k`` greatest inner products.

    Both tables hold ``vec_id`` and ``v``, an array of integers. A query's own ``vec_id`` is no candidate.
    Equal scores rank by the smaller ``vec_id``; fewer than ``k`` candidates are all returned. Only vectors
    of the query's dimension are compared. A query id that occurs several times is searched once, with the least
    of its vectors. Null ids and vectors that are null, empty or hold nulls take no part; see :func:`usable`.
    """
    def whole(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "v").filter(F.col("vec_id").isNotNull() & (F.size("v") > 0) & F.coalesce(F.forall("v", lambda x: x.isNotNull()), F.lit(False)))

    spark = vectors.sparkSession
    trees, length2 = pack_trees(whole(vectors))
    asked, _ = saved(whole(queries).groupBy("vec_id").agg(F.min("v").alias("v")), "vector-queries")
    passes = max(1, -(-asked.count() // QUERIES_AT_ONCE))

    def searched(part: DataFrame) -> DataFrame:
        # About QUERIES_AT_ONCE rows, whatever the number of queries.
        wanted = spark.sparkContext.broadcast([(r.vec_id, np.array(r.v, dtype=np.int64)) for r in part.collect()])

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: list[list[tuple[int, int]]] = [[] for _ in wanted.value]
            for batch in batches:
                for dimension, ids, raw in zip(batch["dimension"].to_pylist(), batch["ids"].to_pylist(), batch["vectors"].to_pylist(), strict=True):
                    tree = MTree(np.frombuffer(ids, dtype=np.int64), np.frombuffer(raw, dtype=np.int64).reshape(-1, dimension), length2)
                    for (i, q), found in zip(wanted.value, best, strict=True):
                        if len(q) == dimension:
                            tree.search(q, i, k, found)
            rows = [(i, -n, s) for (i, _), found in zip(wanted.value, best, strict=True) for s, n in found]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

        found, _ = saved(trees.mapInArrow(run, "query_id long, vec_id long, score long"), "vector-hits")
        wanted.unpersist()
        return found

    found = reduce(DataFrame.unionAll, [searched(asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == n)) for n in range(passes)])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
