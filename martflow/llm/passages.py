"""Removal of passages that occur earlier in the corpus, found by difference-cover anchors.

Comparing every window of words would shuffle a row per word.  Instead, short
anchors are hashed at those word positions whose remainder lies in a difference
cover: for any two copies of a long passage, some anchor falls on the same words
of both.  Only windows around anchors that occur twice are then compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martflow.llm.bloom import maybe_member
from martflow.llm.frames import prepare, stored

# Every remainder modulo 13 is a difference of two of these.
PERIOD, COVER = 13, (0, 1, 3, 9)

_RANDOM = np.random.default_rng(20)
_BYTES = _RANDOM.integers(0, 1 << 64, 256, "u8")
_FACTORS = _RANDOM.integers(0, 1 << 63, (2, 512), "u8") << np.uint64(1) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
BLOCK = 1 << 18  # bytes whose words are hashed at once


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK + 1, base, "u8")
    factors[0] = 1
    return np.cumprod(factors)


# Powers of the base and of its inverse modulo 2^64.
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; words are cut at ASCII white space."""
    inside = np.concatenate([[False], ~_SPACES[np.frombuffer(text, "u1")], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _long_word(word: np.ndarray) -> int:
    """The sum of :func:`word_hashes` for one word of any length."""
    total, factor = 0, 1
    for at in range(0, len(word), BLOCK):
        part = _BYTES[word[at:at + BLOCK]]
        total += int((part * _UP[:len(part)]).sum()) * factor
        factor = factor * int(_UP[BLOCK]) % (1 << 64)
    return total % (1 << 64)


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words anywhere.

    Long texts are hashed a block of words at a time, so that only the result grows with them.
    """
    letters, value, at = np.frombuffer(text, "u1"), np.empty(len(starts), "u8"), 0
    while at < len(starts):
        first = int(starts[at])
        after = int(np.searchsorted(ends, first + BLOCK, "right"))
        if after <= at:
            value[at] = _long_word(letters[first:int(ends[at])])
            at += 1
            continue
        part = _BYTES[letters[first:int(ends[after - 1])]]
        sums = np.zeros(len(part) + 1, "u8")
        np.cumsum(part * _UP[:len(part)], out=sums[1:])
        own = starts[at:after] - first
        value[at:after] = (sums[ends[at:after] - first] - sums[own]) * _DOWN[own]
        at = after
    value = (value ^ value >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (value ^ value >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)


def run_hashes(words: np.ndarray, at: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """A hash of the ``length`` words from each of the positions ``at``."""
    value = np.zeros(len(at), "u8")
    for step in range(length):
        value += words[at + step] * _FACTORS[which, step]
    return value ^ value >> np.uint64(32)


def anchor_positions(words: int, anchor: int) -> np.ndarray:
    positions = np.arange(max(0, words - anchor + 1))
    return positions[np.isin(np.arange(PERIOD), COVER)[positions % PERIOD]]


def windows_near(marks: np.ndarray, words: int, window: int) -> np.ndarray:
    """Starts of the windows in which a repeated anchor lies at one of the first positions."""
    last = words - window
    if last < 0:
        return np.empty(0, "i8")
    change = np.zeros(last + PERIOD + 2, "i8")
    marks = marks[marks < last + PERIOD]
    np.add.at(change, np.maximum(marks - PERIOD + 1, 0), 1)
    np.add.at(change, np.minimum(marks, last) + 1, -1)
    return np.flatnonzero(np.cumsum(change)[:last + 1] > 0)


def cut_words(text: bytes, starts: np.ndarray, ends: np.ndarray, removed: np.ndarray) -> bytes:
    """The text without the removed words and the white space after each removed run."""
    if not removed.any():
        return text
    edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype("i1")))
    out, at = [], 0
    for first, after in zip(edges[::2].tolist(), edges[1::2].tolist()):
        out.append(text[at:starts[first]])
        at = int(starts[after]) if after < len(starts) else len(text)
    out.append(text[at:])
    return b"".join(out).rstrip(b" \t\n\x0b\x0c\r") if removed[-1] else b"".join(out)


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for value in pc.cast(batch.column("text"), pa.binary()):
        yield value.as_py() or b""


def spread_known(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark the anchors that occur twice here, and deal all but the first of each out by negative keys.

    Those are known to be repeated already, so a passage that very many
    documents share sends one row of each batch to the task that compares it.
    """
    _, first, inverse, counts = np.unique(anchors, return_index=True, return_inverse=True, return_counts=True)
    known = counts[inverse] > 1
    others = known.copy()
    others[first] = False
    scattered = (np.arange(len(anchors)) + anchors) * 0x5DEECE66D & (1 << 47) - 1
    return np.where(others, -1 - scattered, anchors), known


def repeated_anchors(docs: DataFrame, anchor: int) -> DataFrame:
    """``doc_id`` and ``marks``, the word positions of its anchors that occur elsewhere in the corpus.

    Anchors have 48-bit hashes; a chance match only has some windows compared in vain.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 128):
                batch, keys, places, counts = whole.slice(at, 128), [], [], []
                for text in _texts(batch):
                    starts, ends = word_bounds(text)
                    positions = anchor_positions(len(starts), anchor)
                    places.append(positions)
                    counts.append(len(positions))
                    if len(positions):
                        keys.append(run_hashes(word_hashes(text, starts, ends), positions, anchor))
                if keys:
                    rows = pa.array(np.repeat(np.arange(len(counts)), counts))
                    anchors, known = spread_known((np.concatenate(keys) >> np.uint64(16)).view("i8"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors), pa.array(known), batch.column("doc_id").take(rows),
                         pa.array(np.concatenate(places).astype("i4"))], ["anchor", "known", "doc_id", "place"])

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows, sorted by anchor, whose neighbour has the same anchor; the last row waits for the next batch."""
        held, was, last = None, False, False
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            key = batch.column("anchor").to_numpy()
            same = np.concatenate([[False], key[1:] == key[:-1], [False]])
            same[0] = was
            repeated = same[1:] | same[:-1] | batch.column("known").to_numpy(zero_copy_only=False)
            was, held = bool(same[-2]), batch.slice(batch.num_rows - 1)
            last = bool(repeated[-1])
            repeated[-1] = False
            yield batch.select(["doc_id", "place"]).filter(pa.array(repeated))
        if last:
            yield held.select(["doc_id", "place"])

    return (docs.where("doc_id is not null").mapInArrow(hashes, f"anchor long, known boolean, doc_id {kind}, place int")
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(again, f"doc_id {kind}, place int")
            .groupBy("doc_id").agg(F.collect_list("place").alias("marks")))


def first_windows(touched: DataFrame, window: int) -> DataFrame:
    """``doc_id`` and ``firsts``: the starts of windows whose words start nowhere earlier, of those near anchors."""
    kind = touched.schema["doc_id"].dataType.simpleString()

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(_texts(batch)):
                starts, ends = word_bounds(text)
                at = windows_near(batch.column("marks")[row].values.to_numpy(), len(starts), window)
                if not len(at):
                    continue
                words = word_hashes(text, starts, ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run_hashes(words, at, window).view("i8")),
                     pa.array((run_hashes(words, at, window, 1) >> np.uint64(32)).astype("u4").view("i4")),
                     batch.column("doc_id").take(pa.array(np.full(len(at), row))), pa.array(at.astype("i4"))],
                    ["a", "b", "doc_id", "place"])

    return (touched.select("doc_id", "text", "marks").mapInArrow(hashes, f"a long, b int, doc_id {kind}, place int")
            .groupBy("a", "b").agg(F.min(F.struct("doc_id", "place")).alias("first")).select("first.*")
            .groupBy("doc_id").agg(F.collect_list("place").alias("firsts")))


def remove_repeats(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same
    one; windows are judged on the input.  Returns ``doc_id``, ``text`` (the
    white space between kept words stays), ``n_words``, ``n_removed`` and, if
    ``docs`` has more columns, ``rest``, a struct of them.  Null texts stay null
    and count as empty.  Ids are taken to be unique; rows with a null id pass
    unchanged and are not compared, and rows that repeat an id and text keep it.
    """
    if not PERIOD <= window - 1 <= 500:
        raise ValueError(f"a window takes {PERIOD + 1} to 501 words")
    prepare(docs.sparkSession)
    others = [F.col(f"`{name}`") for name in docs.columns if name not in (doc_id, text)]
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       *([F.struct(*others).alias("rest")] if others else []))
    marks = stored(repeated_anchors(docs.select("doc_id", "text"), window - PERIOD + 1), "marks")
    key = F.xxhash64("doc_id")
    test = maybe_member(marks.select(key))
    touched = stored(docs.where(test(key)).join(marks, "doc_id", "left"), "touched")
    firsts = first_windows(touched.where("marks is not null"), window)
    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    kept_columns = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words, removed_words = [], [], []
            marked = "marks" in batch.schema.names
            for row, content in enumerate(_texts(batch)):
                starts, ends = word_bounds(content)
                words.append(len(starts))
                removed = np.zeros(len(starts), bool)
                if marked and batch.column("marks")[row].is_valid:
                    at = windows_near(batch.column("marks")[row].values.to_numpy(), len(starts), window)
                    first = batch.column("firsts")[row]
                    later = at[~np.isin(at, first.values.to_numpy())] if first.is_valid else at
                    change = np.zeros(len(starts) + 1, "i8")
                    np.add.at(change, later, 1)
                    np.add.at(change, later + window, -1)
                    removed = np.cumsum(change)[:-1] > 0
                removed_words.append(int(removed.sum()))
                texts.append(cut_words(content, starts, ends, removed) if batch.column("text")[row].is_valid else None)
            columns = {name: batch.column(name) for name in kept_columns}
            columns["text"] = pc.cast(pa.array(texts, pa.binary()), pa.string())
            columns |= {"n_words": pa.array(words, pa.int64()), "n_removed": pa.array(removed_words, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    untouched = docs.where(~F.coalesce(test(key), F.lit(False))).mapInArrow(clean, schema)
    return untouched.union(touched.join(firsts, "doc_id", "left").mapInArrow(clean, schema))
