"""Bloom filters over 64-bit hashes, built by all tasks and small enough to send to each.

A filter has a fixed largest size.  Past the number of hashes it is meant for
it lets more rows through, never fewer, so what follows stays exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import prepare

BLOCK = 8_192          # bytes in which filters travel
LARGEST = 32 << 20     # bytes of a filter


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two bits for each hash, one in either half of the filter."""
    half = np.uint64(bits // 2 - 1)
    hashes = hashes.astype("<i8").view("<u8")
    return np.concatenate([hashes & half, (hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
                           & half | np.uint64(bits // 2)]).astype("i8")


def _filter(hashes: DataFrame, count: int, repeated: bool) -> np.ndarray:
    prepare(hashes.sparkSession)
    bits = BLOCK * 8
    while bits < 16 * count and bits < LARGEST * 8:
        bits *= 2

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, "u1"), np.zeros(bits // 8, "u1")
        for batch in batches:
            places, counts = np.unique(_places(batch.column(0).to_numpy(), bits), return_counts=True)
            at, bit = places >> 3, (1 << (places & 7)).astype("u1")
            np.bitwise_or.at(twice, at, np.where(counts > 1, bit, once[at] & bit))
            np.bitwise_or.at(once, at, bit)
        for block in np.flatnonzero(once.reshape(-1, BLOCK).any(1)).tolist():
            part = slice(block * BLOCK, (block + 1) * BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([once[part].tobytes()]), pa.array([twice[part].tobytes()])],
                ["block", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, once, twice = None, np.zeros(BLOCK, "u1"), np.zeros(BLOCK, "u1")

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([last]), pa.array([(twice if repeated else once).tobytes()])], ["block", "bits"])

        for batch in batches:
            for block, more, more_twice in zip(*(column.to_pylist() for column in batch.columns)):
                if block != last:
                    if last is not None:
                        yield result()
                    last, once, twice = block, np.zeros(BLOCK, "u1"), np.zeros(BLOCK, "u1")
                seen = np.frombuffer(more, "u1")
                twice |= np.frombuffer(more_twice, "u1") | once & seen
                once |= seen
        if last is not None:
            yield result()

    merged = (hashes.mapInArrow(build, "block long, once binary, twice binary")
              .repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block long, bits binary"))
    out = np.zeros(bits // 8, "u1")
    for row in merged.collect():  # at most LARGEST bytes
        out[row.block * BLOCK:(row.block + 1) * BLOCK] = np.frombuffer(row.bits, "u1")
    return out


def _test(hashes: DataFrame, repeated: bool) -> Callable[[Column], Column]:
    shared = hashes.sparkSession.sparkContext.broadcast(_filter(hashes, hashes.count(), repeated))

    @F.pandas_udf("boolean")
    def test(value: pd.Series) -> pd.Series:
        table = shared.value
        places = _places(value.to_numpy(), len(table) * 8)
        hit = (table[places >> 3] >> (places & 7).astype("u1") & 1).astype(bool)
        return pd.Series(hit[:len(value)] & hit[len(value):])

    return test


def maybe_member(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test that is true for every hash in the one bigint column of ``hashes``, and for few others."""
    return _test(hashes, repeated=False)


def maybe_repeated(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test that is true for every hash that occurs more than once, and for few others."""
    return _test(hashes, repeated=True)


def drop_ids(docs: DataFrame, dropped: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in the one column of ``dropped``.

    Only rows that the filter can't clear are shuffled to be compared.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("key"))
    ids = dropped.toDF("dropped")
    test = maybe_member(ids.select(F.xxhash64("dropped")))
    suspect = test(F.xxhash64("key"))
    kept = rows.where(suspect).join(ids, F.col("key") == F.col("dropped"), "left_anti")
    return rows.where(~suspect).union(kept).select("row.*")
