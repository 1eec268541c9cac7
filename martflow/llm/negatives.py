"""Hard negatives: for an anchor and each of its positives, rows of other labels that score almost as high.

Scores are inner products of integer vectors, found for a block of anchors and
a tile of candidates at a time with Strassen's multiplication.  Heaps hold the
best rows of each anchor and of each positive's window of scores; those of
different tiles merge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.blocks import LEAST, blocks, each_with_all, inner_products, integer_rows, numbers_of
from martflow.llm.frames import prepare, stored

TILE, BLOCK, LEAF = 8_192, 512, 32  # candidates in a tile, anchors in a block, side at which recursion ends
HEAPS = 100_000  # heaps that a task keeps before it passes them on


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The product of two integer matrices by seven products of their quarters; odd sides get a row of zeros."""
    if min(*a.shape, b.shape[1]) <= leaf:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, side % 2) for side in a.shape])
    b = np.pad(b, [(0, side % 2) for side in b.shape])
    n, k, m = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:n, :k], a[:n, k:], a[n:, :k], a[n:, k:]
    b11, b12, b21, b22 = b[:k, :m], b[:k, m:], b[k:, :m], b[k:, m:]
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


class Heaps:
    """The ``k`` best (score, id) of each key, the smaller id first among equal scores."""

    def __init__(self, k: int):
        self.k = k
        self.heaps: dict[tuple, list[tuple[int, int]]] = {}

    def offer(self, key: tuple, score: int, row_id: int) -> None:
        heap = self.heaps.setdefault(key, [])
        (heappush if len(heap) < self.k else heappushpop)(heap, (score, -row_id))

    def offer_best(self, keys: list[tuple], scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer the best ``k`` of every row of ``scores`` above ``LEAST - 1``; ``ids`` name the columns and ascend."""
        rows = np.arange(len(scores))
        for _ in range(min(self.k, scores.shape[1])):
            at = scores.argmax(1)  # the first of equal scores
            best = scores[rows, at]
            for i in np.flatnonzero(best >= LEAST).tolist():
                self.offer(keys[i], int(best[i]), int(ids[at[i]]))
            scores[rows, at] = LEAST - 1

    def drain(self, names: list[str]) -> Iterator[pa.RecordBatch]:
        rows = [(*key, -row_id, score) for key, heap in self.heaps.items() for score, row_id in heap]
        self.heaps = {}
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)


def _swept(pairs: DataFrame, k: int, names: list[str], take: Callable) -> DataFrame:
    """Let ``take(heaps, batch, row)`` fill heaps from every pair of blocks, and return the best ``k`` of each key.

    ``names`` are those of the key's columns, the id and the score.
    """
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(k)
        for batch in batches:
            for row in range(batch.num_rows):
                take(heaps, batch, row)
                if len(heaps.heaps) > HEAPS:
                    yield from heaps.drain(names)
        yield from heaps.drain(names)

    best = Window.partitionBy(*names[:-2]).orderBy(F.desc(names[-1]), names[-2])
    return (pairs.mapInArrow(sweep, ", ".join(f"{name} long" for name in names))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def _scores(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, ...]:
    """Anchor ids, candidate ids, whether their labels agree, and their scores."""
    anchors, ids = numbers_of(batch, row, "query_vec_id"), numbers_of(batch, row, "vec_id")
    alike = numbers_of(batch, row, "query_label")[:, None] == numbers_of(batch, row, "label")
    return anchors, ids, alike, inner_products(numbers_of(batch, row, "query_vector", len(anchors)),
                                               numbers_of(batch, row, "vector", len(ids)), strassen)


def _share(scores: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of each score, rounded up or down, without an overflow."""
    hundreds, rest = np.divmod(scores, 100)
    return percent * hundreds + (-(-percent * rest // 100) if up else percent * rest // 100)


def mine(vectors: DataFrame, is_anchor: Column, scale: float = 256.0, positives: int = 5, negatives: int = 3,
         low: int = 50, high: int = 95, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
         tile: int = TILE) -> DataFrame:
    """The best negatives of every anchor and positive.

    Components become ``floor(scale * x)``, and two rows' score is their inner
    product.  Anchors are the rows where ``is_anchor`` holds.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    scores; its negatives for one of them are the ``negatives`` rows of other
    labels with the highest scores from ``low`` to ``high`` percent of the
    positive's.  Ties go to the smaller id; there are fewer rows where fewer exist.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id or label,
    and vectors that are null or hold null or non-finite components, take no
    part.  Rows that share an id count as one, that with the greatest vector.
    Components and scores outside the range of a long are taken as its ends.
    Labels are integers; all vectors must have as many components.
    """
    prepare(vectors.sparkSession)
    rows = stored(integer_rows(vectors.where(F.col(label).isNotNull()), scale, vec_id, embedding,
                               label=F.col(label).cast("long"), is_anchor=F.coalesce(is_anchor, F.lit(False))), "vectors")
    count = max(1, -(-rows.count() // tile))
    tiles = stored(blocks(rows, count, 2 * tile, "label", "vector"), "tiles")
    anchors = rows.where("is_anchor")
    anchor_blocks = max(1, -(-anchors.count() // BLOCK))

    def take_positives(heaps: Heaps, batch: pa.RecordBatch, row: int) -> None:
        own, ids, alike, scores = _scores(batch, row)
        scores[~alike | (own[:, None] == ids)] = LEAST - 1
        heaps.offer_best([(anchor,) for anchor in own.tolist()], scores, ids)

    def take_negatives(heaps: Heaps, batch: pa.RecordBatch, row: int) -> None:
        own, ids, alike, scores = _scores(batch, row)
        scores[alike] = LEAST - 1
        chosen, reached = (numbers_of(batch, row, f"query_{name}", len(own)) for name in ("positive_ids", "positive_scores"))
        for positive, score in zip(chosen.T, reached.T):
            fits = (scores >= _share(score, low, True)[:, None]) & (scores <= _share(score, high, False)[:, None])
            heaps.offer_best(list(zip(own.tolist(), positive.tolist(), score.tolist())),
                             np.where(fits, scores, LEAST - 1), ids)

    first = stored(blocks(anchors, anchor_blocks, BLOCK, "label", "vector"), "anchors")
    best = _swept(each_with_all(first, tiles, count), positives, ["vec_id", "positive_id", "score"], take_positives)
    # Anchors with fewer positives get some of score -1, between whose shares no number lies.
    lists = best.groupBy("vec_id").agg(F.collect_list("positive_id").alias("ids"), F.collect_list("score").alias("scores"))
    missing = F.array_repeat(F.lit(-1).cast("long"), F.lit(positives) - F.size("ids"))
    found = anchors.join(lists, "vec_id").withColumns({
        "positive_ids": F.concat("ids", missing), "positive_scores": F.concat("scores", missing)})
    second = stored(blocks(found, anchor_blocks, BLOCK, "label", "vector", "positive_ids", "positive_scores"), "positives")
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return _swept(each_with_all(second, tiles, count), negatives, names, take_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
