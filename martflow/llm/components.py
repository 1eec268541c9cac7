"""Connected components of links between 64-bit keys, without gathering a component in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import stored


def join_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest vertex of each vertex's component, once links between vertices join those in ``label``."""
    while True:
        a, b = label[left], label[right]
        differ = a != b
        if not differ.any():
            return label
        left, right, a, b = left[differ], right[differ], a[differ], b[differ]
        label = label.copy()
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(flat := label[label], label):
            label = flat


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for every linked node.

    ``links`` has two bigint columns.  Each round hangs every node's larger
    neighbours, then its smaller ones, below the smallest node near it, until
    only stars are left; the rounds grow with the logarithm of the longest
    chain.  The smallest neighbours are summed up before they are joined, and
    both sides of those joins are stored tables, so a node with very many links
    is split over tasks.
    """
    a, b = (F.col(name) for name in links.columns)
    state = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .distinct(), "links")
    size = F.struct(F.count("*"), F.bit_xor(F.xxhash64("node", "root")))
    mark = state.select(size.alias("mark")).first().mark
    while mark[0]:
        both = state.union(state.select("root", "node")).toDF("node", "other")
        least = stored(both.groupBy("node").agg(F.min("other").alias("m"))
                       .select("node", F.least("node", "m").alias("m")), "least")
        large = stored(both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "m")
                       .distinct(), "large")
        least = stored(large.groupBy("node").agg(F.min("m").alias("least")), "least")
        small = large.join(least, "node").select(F.col("m").alias("node"), F.col("least").alias("root"))
        state = stored(small.where("node != root").union(least).distinct(), "links")
        before, mark = mark, state.select(size.alias("mark")).first().mark
        if mark == before:
            break
    return state.union(state.select("root", "root").distinct())
