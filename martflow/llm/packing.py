"""Packing of tokenized documents into training sequences without padding.

Lengths fall into reciprocal classes of the capacity: whole sequences, halves,
quarters and so on down to single tokens.  A sequence of class k takes exactly
k pieces, so every worker fills its own sequences without looking at others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, repeat

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import prepare
from martflow.llm.tokens import WORDS, TextEncoder, Vocabulary

_ENCODINGS: dict[str, tiktoken.Encoding] = {}  # of this worker, by tokenizer


def _encoding(name: str, vocabulary: Vocabulary) -> tiktoken.Encoding:
    if name not in _ENCODINGS:
        _ENCODINGS[name] = tiktoken.Encoding(name, pat_str=WORDS, mergeable_ranks=vocabulary.ranks,
                                             special_tokens=vocabulary.special)
    return _ENCODINGS[name]


def token_ids(text: str, encoding: tiktoken.Encoding, vocabulary: Vocabulary) -> bytes:
    """Ids of a whole text as little-endian unsigned 32-bit integers."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
    except ValueError:  # about a million white-space characters in a row exceed its word pattern's stack
        exact = TextEncoder(lambda words: vocabulary.merge([word.encode() for word in words]), vocabulary.special)
        return exact.by_words(text)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Cut a document into (start, length) pieces: whole sequences, then halves, quarters and so on."""
    pieces = [(start, capacity) for start in range(0, length - capacity + 1, capacity)]
    start, size = len(pieces) * capacity, capacity // 2
    while start < length:
        if length - start >= size:
            pieces.append((start, size))
            start += size
        size //= 2
    return pieces


class Packer:
    """Fills sequences of one worker; ``numbers`` gives each its own.

    At most two capacities' worth of pieces wait for their sequence to fill.
    """

    def __init__(self, capacity: int, numbers: Iterator[int]):
        self.capacity, self.numbers = capacity, numbers
        self.waiting: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset, number = 0, next(self.numbers)
        for piece in pieces:
            yield *piece, number, offset
            offset += piece[2]

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Take a piece (document, start, length, ...); give those of its sequence once that is full."""
        size = piece[2]
        pieces = self.waiting.setdefault(size, [])
        pieces.append(piece)
        if len(pieces) == self.capacity // size:
            yield from self._close(self.waiting.pop(size))

    def finish(self) -> Iterator[tuple]:
        """Pack what waits, longest pieces first: full sequences, then ones whose length is a power of two."""
        rest = [piece for size in sorted(self.waiting, reverse=True) for piece in self.waiting[size]]
        left = sum(piece[2] for piece in rest)
        while rest:
            room, pieces = min(self.capacity, 1 << (left.bit_length() - 1)), []
            left -= room
            while room:
                pieces.append(rest.pop(0))
                room -= pieces[-1][2]
            yield from self._close(pieces)
        self.waiting = {}


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0,
         doc_id: str = "doc_id", text: str = "text", apart: str | None = None) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and pack all into sequences.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Every
    sequence is full, except a few per worker whose length is a smaller power of
    two; ``capacity`` must be a power of two.  Null and empty texts give the end
    id alone.  Repeated rows are packed as often as they occur; other columns of
    ``docs`` are left out.

    Documents that differ in the text column ``apart``, such as their language,
    never share a sequence; the column is returned as well.  Each of its values
    has a few shorter sequences per worker.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    spark = docs.sparkSession
    prepare(spark)
    own = [F.col(apart).cast("string").alias(apart)] if apart else []
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *own)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared, end = spark.sparkContext.broadcast(Vocabulary.load(tokenizer)), end_id.to_bytes(4, "little")
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", *([apart] if apart else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(tokenizer, shared.value)
        numbers = count(TaskContext.get().partitionId() << 40)
        packers: dict[str | None, Packer] = defaultdict(lambda: Packer(capacity, numbers))
        kind = pa.int64()

        def rows(packed: list[tuple]) -> pa.RecordBatch:
            ids, start, length, content, total, group, sequence, offset = zip(*packed)
            columns = [pa.array(ids, kind), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                       pa.array(content, pa.binary()), pa.array(total, pa.int64()), pa.array(sequence, pa.int64()),
                       pa.array(offset, pa.int64())]
            return pa.RecordBatch.from_arrays(columns + ([pa.array(group, pa.string())] if apart else []), names)

        for whole in batches:
            kind = whole.schema.field(0).type
            for at in range(0, whole.num_rows, 256):
                batch, packed = whole.slice(at, 256), []
                groups = batch.column(2).to_pylist() if apart else repeat(None)
                for key, text, group in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), groups):
                    ids = token_ids(text or "", encoding, shared.value) + end
                    total = len(ids) // 4
                    for start, length in cut(total, capacity):
                        packed += packers[group].add((key, start, length, ids[4 * start:4 * (start + length)], total, group))
                if packed:
                    yield rows(packed)
        if packed := [piece for packer in packers.values() for piece in packer.finish()]:
            yield rows(packed)

    return docs.mapInArrow(run, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
                                "sequence_id long, offset long" + (f", `{apart}` string" if apart else ""))
