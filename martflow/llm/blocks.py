"""Blocks of integer vectors, and blocks of queries sent to all of them."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import shuffle_width

LEAST, MOST = -(1 << 63) + 1, (1 << 63) - 1  # scores beyond are taken as these


def integer_rows(vectors: DataFrame, scale: float, vec_id: str, embedding: str, **columns: Column) -> DataFrame:
    """``vec_id``, ``vector`` with the components ``floor(scale * x)``, and further ``columns``.

    Vectors that are null, or hold null or non-finite components, and rows with
    a null id are left out.  Components outside the range of a long become its
    ends.  Rows that share an id count as one, that with the greatest vector.
    """
    parts = F.transform(F.col(embedding).cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))
    whole = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = (vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & whole)
            .select(F.col(vec_id).cast("long").alias("vec_id"),
                    F.struct(parts.alias("vector"), *(value.alias(name) for name, value in columns.items())).alias("row")))
    return rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")


def _pack(batches: Iterator[pa.RecordBatch], size: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of (number, id, ...) as blocks of one number, ``size`` at most, ordered by id."""
    held: dict[int, list[tuple]] = {}

    def packed(number: int) -> pa.RecordBatch:
        columns = zip(*sorted(held.pop(number)))
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), *(pa.array([np.array(column, "<i8").tobytes()]) for column in columns)],
            ["number", *names])

    for batch in batches:
        for number, *row in zip(*(column.to_pylist() for column in batch.columns)):
            rows = held.setdefault(number, [])
            rows.append(tuple(row))
            if len(rows) == size:
                yield packed(number)
    for number in list(held):
        yield packed(number)


def blocks(rows: DataFrame, count: int, size: int, *names: str) -> DataFrame:
    """Deal rows out to ``count`` numbers by ``vec_id``, and pack each number's rows in blocks of ``size`` at most.

    Each of the columns ``vec_id`` and ``names``, long or arrays of as many
    longs in every row, becomes one binary column.
    """
    number = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("long").alias("number")
    columns = ["vec_id", *names]
    schema = ", ".join(["number long", *(f"{name} binary" for name in columns)])
    return (rows.select(number, *columns).repartition(count, "number")
            .mapInArrow(lambda batches: _pack(batches, size, columns), schema))


def each_with_all(queries: DataFrame, data: DataFrame, count: int) -> DataFrame:
    """Every block of ``queries`` beside every block of ``data``, which is dealt out to ``count`` numbers.

    Blocks of data stay where they are dealt, and only the much fewer query
    blocks travel to all of them; their columns are named ``query_*``.
    """
    width = max(shuffle_width(data.sparkSession), count)
    numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("number")
    sent = queries.select(*(F.col(name).alias(f"query_{name}") for name in queries.columns if name != "number"), numbers)
    return sent.repartition(width, "number").join(data.repartition(width, "number"), "number").drop("number")


def numbers_of(batch: pa.RecordBatch, row: int, name: str, rows: int | None = None) -> np.ndarray:
    """The longs of a block's column; with ``rows``, as a table of so many rows."""
    values = np.frombuffer(batch.column(name)[row].as_py(), "<i8")
    return values if rows is None else values.reshape(rows, len(values) // max(rows, 1))


def _magnitude(rows: np.ndarray) -> np.ndarray:
    return np.maximum(np.abs(rows.max(1, initial=0).astype("f8")), np.abs(rows.min(1, initial=0).astype("f8")))


def inner_products(a: np.ndarray, b: np.ndarray, multiply=np.matmul) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``, held within ``LEAST`` and ``MOST``.

    ``multiply`` multiplies two matrices.  Rows with components so large that a
    long might overflow are multiplied once more, with integers of any length.
    """
    scores = multiply(a, b.T)
    safe = isqrt((1 << 62) // max(a.shape[1], 1))
    large_a, large_b = np.flatnonzero(_magnitude(a) >= safe), np.flatnonzero(_magnitude(b) >= safe)
    if len(large_a):
        scores[large_a] = np.clip(multiply(a[large_a].astype(object), b.T.astype(object)), LEAST, MOST)
    if len(large_b):
        scores[:, large_b] = np.clip(multiply(a.astype(object), b[large_b].T.astype(object)), LEAST, MOST)
    return scores
