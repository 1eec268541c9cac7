"""Near-duplicate documents by SimHash fingerprints and exact tiled comparison.

Fingerprints are sorted by their number of set bits and packed into tiles.  Two
fingerprints within the radius differ in that number by no more than the
radius, so tile pairs further apart are never formed; inside a pair, groups of
fingerprints are skipped by the same bound on each quarter of their bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.components import connected_components, join_labels
from martflow.llm.frames import prepare, shuffle_width, stored

TILE = 32_768


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of a text: bit i is set when it is set in over half the shingles' hashes.

    ASCII letters are lower-cased; words are split at ASCII white space.  With
    fewer words than a shingle has, all of them are one shingle; without words
    the fingerprint is zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), "i8", len(words)) + 1
    ends = np.cumsum(lengths)
    last = ends[min(shingle, len(words)) - 1:] - 1
    first = (ends - lengths)[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(first.tolist(), last.tolist())], "<u8")
    votes = np.zeros(64, "i8")
    for at in range(0, len(hashes), 65_536):
        portion = hashes[at:at + 65_536].view("u1").reshape(-1, 8)
        votes += np.unpackbits(portion, axis=1, bitorder="little").sum(0, "i8")
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit integer, of every whole text."""
    prepare(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.cast(batch.column(1), pa.binary())
            prints = pa.array([fingerprint(x.as_py(), shingle) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "print"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


def _cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort fingerprints by the set bits of their four quarters: the order, each cell's counts, its start."""
    quarters = np.bitwise_count(prints.view("<u2").reshape(-1, 4)).astype("i8")
    key = quarters @ np.array([17 ** 3, 17 ** 2, 17, 1])
    order = np.argsort(key, kind="stable")
    _, starts = np.unique(key[order], return_index=True)
    return order, quarters[order[starts]], np.append(starts, len(prints))


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of fingerprints that differ in at most ``radius`` bits, in portions."""
    order, counts, starts = _cells(left)
    other, other_counts, other_starts = _cells(right)
    sorted_right = right[other]
    cell_of = np.repeat(np.arange(len(other_counts)), np.diff(other_starts))
    for cell, count in enumerate(counts):
        near = np.abs(other_counts - count).sum(1) <= radius
        candidates = np.flatnonzero(near[cell_of])
        if not len(candidates):
            continue
        members = order[starts[cell]:starts[cell + 1]]
        step = max(1, 4_000_000 // len(candidates))
        for at in range(0, len(members), step):
            own = members[at:at + step]
            i, j = np.nonzero(np.bitwise_count(left[own][:, None] ^ sorted_right[candidates]) <= radius)
            if len(i):
                yield own[i], other[candidates[j]]


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of two tiles which close pairs connect: fewer than there are fingerprints."""
    both = np.concatenate([left, right])
    label = np.arange(len(both))
    for i, j in close_pairs(left, right, radius):
        label = join_labels(label, i, j + len(left))
    roots = both[label]
    moved = roots != both
    return both[moved], roots[moved]


def near_links(prints: DataFrame, radius: int = 4, tile: int = TILE) -> DataFrame:
    """Links between distinct fingerprints (column ``print``) that connect all those within ``radius`` bits.

    Every pair of tiles that can hold a close pair is compared as a whole; of
    the pairs found, only a spanning forest leaves the task.
    """
    spark = prints.sparkSession
    prepare(spark)
    total = prints.count()
    bits = F.bit_count("print")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 32, np.empty(0, "<i8")

        def packed(part: np.ndarray) -> pa.RecordBatch:
            counts = np.bitwise_count(part.view("<u8"))
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([int(counts.min())]), pa.array([int(counts.max())]),
                 pa.array([part.tobytes()])], ["tile", "low", "high", "prints"])

        for batch in batches:
            waiting = np.concatenate([waiting, batch.column(0).to_numpy()])
            while len(waiting) >= tile:
                yield packed(waiting[:tile])
                number, waiting = number + 1, waiting[tile:]
        if len(waiting):
            yield packed(waiting)

    parts = max(1, -(-total // tile))
    tiles = stored(prints.select("print").repartitionByRange(parts, bits, "print").sortWithinPartitions(bits)
                   .mapInArrow(pack, "tile long, low long, high long, prints binary"), "tiles")
    reach = tiles.select(F.col("tile").alias("b"), F.explode(F.sequence(F.col("low") - radius, F.col("high") + radius))
                         .alias("bits"))
    pairs = (tiles.select(F.col("tile").alias("a"), F.explode(F.sequence("low", "high")).alias("bits"))
             .join(reach, "bits").where("a <= b").select("a", "b").distinct())
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("tile"))
    width = max(shuffle_width(spark), min(parts * parts, 20_000))
    dealt = (sides.join(tiles.select("tile", "prints"), "tile").repartition(width, "a", "b")
             .sortWithinPartitions("a", "b", "tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: np.ndarray | None = None
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = batch.column("a")[row].as_py(), batch.column("b")[row].as_py()
                here = np.frombuffer(batch.column("prints")[row].as_py(), "<u8")
                if a != b and first is None:
                    first = here
                    continue
                left, right = tile_links(here if first is None else first, here, radius)
                first = None
                yield pa.RecordBatch.from_arrays([pa.array(left.view("<i8")), pa.array(right.view("<i8"))],
                                                 ["left", "right"])

    return dealt.select("a", "b", "prints").mapInArrow(compare, "left long, right long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                    radius: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``print`` and ``component_id``, the smallest document id
    of the group, for every row.  Fingerprints link when they differ in at most
    ``radius`` bits; equal ones always do.  Null and empty texts have
    fingerprint zero and are linked like any other.  A null id takes part but
    names no group, unless all ids of the group are null.  Repeated rows stay.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle), "prints")
    groups = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "groups")
    roots = connected_components(near_links(groups, radius))
    linked = groups.join(roots, groups["print"] == roots["node"]).select("print", "root", "first_id")
    names = linked.groupBy("root").agg(F.min("first_id").alias("name"))
    named = stored(groups.join(roots, groups["print"] == roots["node"], "left").join(names, "root", "left")
                   .select("print", F.coalesce("name", "first_id").alias("component_id")), "named")
    return prints.join(named, "print").select("doc_id", "print", "component_id")
