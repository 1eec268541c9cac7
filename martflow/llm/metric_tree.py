"""Exact top-k search by inner product in paged metric trees.

Vectors get one more component that gives all of them the same length; the
nearest are then those of largest inner product, and distances obey the
triangle inequality.  A tree's pages hold a pivot, the radius that covers their
vectors and each vector's distance to the pivot.  A search opens the most
promising page first and computes only inner products that these stored
distances can't rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.blocks import blocks, each_with_all, inner_products, integer_rows, numbers_of
from martflow.llm.frames import prepare, stored

TREE, PAGE, BLOCK = 8_192, 256, 512  # vectors in a tree and on a page; queries sent together


class MetricTree:
    """A two-level tree over integer vectors; ids break ties, the smaller first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page: int = PAGE):
        floats = vectors.astype("f8")
        norms = (floats * floats).sum(1)
        self.length = float(norms.max(initial=0))  # squared, of all extended vectors
        self.largest = float(np.abs(floats).max(initial=0))
        points = np.column_stack([floats, np.sqrt(self.length - norms)])
        self.pages: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        pivots, radii = [], []
        for rows in self._split(points, np.arange(len(points)), page):
            pivot = points[rows].mean(0)
            away = np.sqrt(((points[rows] - pivot) ** 2).sum(1))
            order = np.argsort(away, kind="stable")
            self.pages.append((ids[rows[order]], vectors[rows[order]], away[order]))
            pivots.append(pivot)
            radii.append(away.max())
        self.pivots, self.radii = np.array(pivots).reshape(len(pivots), points.shape[1]), np.array(radii)

    @staticmethod
    def _split(points: np.ndarray, rows: np.ndarray, page: int) -> Iterator[np.ndarray]:
        """Halve the rows between two far points until they fit a page; equal points are halved by number."""
        waiting = [rows]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= page:
                if len(rows):
                    yield rows
                continue
            own = points[rows]
            a = own[((own - own[0]) ** 2).sum(1).argmax()]
            b = own[((own - a) ** 2).sum(1).argmax()]
            order = np.argsort(own @ (a - b), kind="stable")
            waiting += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]

    def search(self, query: np.ndarray, k: int, own_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` vectors of largest inner product, without that of ``own_id``."""
        point = query.astype("f8")
        norm = float(point @ point)
        # Sums of floats are exact below 2^53; larger components need integers.
        exact = self.largest * np.abs(point).max(initial=0) * len(query) >= 1 << 53
        to_pivots = np.sqrt(np.maximum(norm + (self.pivots ** 2).sum(1) - 2 * self.pivots[:, :-1] @ point, 0))
        rounding = 1e-6 * (1 + np.sqrt(norm + self.length))
        heap = list(zip(np.maximum(to_pivots - self.radii, 0).tolist(), range(len(self.pages))))
        heapify(heap)
        ids, scores, reach = np.empty(0, "i8"), np.empty(0, "i8"), np.inf
        while heap:
            nearest, number = heappop(heap)
            if nearest > reach:
                break
            page_ids, vectors, away = self.pages[number]
            first, last = np.searchsorted(away, (to_pivots[number] - reach, to_pivots[number] + reach))
            near, vectors = page_ids[first:last], vectors[first:last]
            found = inner_products(vectors, query[None])[:, 0] if exact else (vectors.astype("f8") @ point).astype("i8")
            worth = found >= scores[-1] if len(scores) == k else np.ones(len(found), bool)
            if own_id is not None:
                worth &= near != own_id
            if not worth.any():
                continue
            ids, scores = np.concatenate([ids, near[worth]]), np.concatenate([scores, found[worth]])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            if len(scores) == k:
                reach = np.sqrt(max(norm + self.length - 2 * float(scores[-1]), 0)) + rounding
        return ids, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, vec_id: str = "vec_id",
          embedding: str = "embedding", tree: int = TREE) -> DataFrame:
    """The ``k`` vectors of largest integer inner product for every query, found exactly.

    Components become ``floor(scale * x)``.  Queries are the rows where
    ``is_query`` holds; candidates are all rows but the query's own.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and there are fewer rows where there are fewer candidates.
    Vectors that are null, or hold null or non-finite components, and rows with
    a null id take no part.  Rows that share an id count as one, that with the
    greatest vector.  Components and scores outside the range of a long are
    taken as its ends.  All vectors must have as many components.
    """
    prepare(vectors.sparkSession)
    rows = stored(integer_rows(vectors, scale, vec_id, embedding, is_query=F.coalesce(is_query, F.lit(False))), "vectors")
    trees = max(1, -(-rows.count() // tree))
    queries = rows.where("is_query")
    query_blocks = stored(blocks(queries, max(1, -(-queries.count() // BLOCK)), BLOCK, "vector"), "queries")
    # A tree that drew more rows than fit becomes several; each gets every query block.
    forest = stored(blocks(rows, trees, 2 * tree, "vector").withColumn("tree", F.monotonically_increasing_id()), "trees")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built, index = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                if (number := batch.column("tree")[row].as_py()) != built:
                    ids = numbers_of(batch, row, "vec_id")
                    built, index = number, MetricTree(ids, numbers_of(batch, row, "vector", len(ids)))
                query_ids = numbers_of(batch, row, "query_vec_id")
                found = [index.search(query, k, own) for own, query in
                         zip(query_ids.tolist(), numbers_of(batch, row, "query_vector", len(query_ids)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(ids) for ids, _ in found])),
                     pa.array(np.concatenate([ids for ids, _ in found])),
                     pa.array(np.concatenate([scores for _, scores in found]))], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (each_with_all(query_blocks, forest, trees)
            .mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
