"""BPE encoding through a minimal acyclic transducer of frequent words, and decoding.

The frequent words of a corpus are compiled, with their token ids, into an
automaton that shares prefixes and suffixes.  Each arc carries the number of
words that sort before those it leads to, so the sum along a word's path is its
place in the list of outputs.  The automaton is one file of flat arrays that
the workers of a machine map into memory together.  Words outside it are merged
exactly.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import prepare
from martflow.llm.tokens import TextEncoder, Vocabulary, chunks, split_words
from martflow.session import run_folder

ARRAYS = ("arcs", "targets", "sums", "finals", "offsets", "ids")


def compile_words(outputs: dict[bytes, list[int]]) -> dict[str, np.ndarray]:
    """Build the automaton of non-empty words.

    Words are added in sorted order; once a branch can grow no more, its states
    are replaced by equal ones met before, so the result is minimal.
    """
    words = sorted(outputs)
    equal: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []  # finished: (final, ((byte, target, words below), ...))
    below: list[int] = []                  # words that each finished state accepts

    def finish(final: bool, arcs: list[tuple[int, int]]) -> int:
        key = (final, tuple(arcs))
        if key not in equal:
            equal[key] = len(states)
            states.append(key)
            below.append(final + sum(below[target] for _, target in arcs))
        return equal[key]

    path: list[list] = [[False, []]]  # open states along the last word
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], finish(final, arcs)))

    for word in words:
        shared = 0
        while shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0)
    root = finish(*path[0])

    arcs, targets, sums = [], [], []
    order = {root: 0}  # the root becomes state 0
    for state in range(len(states)):
        order.setdefault(state, len(order))
    for state, (final, outgoing) in enumerate(states):
        before = int(final)
        for byte, target in outgoing:
            arcs.append(order[state] << 8 | byte)
            targets.append(order[target])
            sums.append(before)
            before += below[target]
    finals = np.zeros(len(states), "u1")
    for state, (final, _) in enumerate(states):
        finals[order[state]] = final
    by_arc = np.argsort(np.array(arcs, "<u8"), kind="stable")
    lengths = [len(outputs[word]) for word in words]
    return {
        "arcs": np.array(arcs, "<u8")[by_arc],
        "targets": np.array(targets, "<u4")[by_arc],
        "sums": np.array(sums, "<u4")[by_arc],
        "finals": finals,
        "offsets": np.concatenate([[0], np.cumsum(lengths)]).astype("<u4"),
        "ids": np.array([i for word in words for i in outputs[word]], "<u4"),
    }


def to_bytes(arrays: dict[str, np.ndarray]) -> bytes:
    """One file: the arrays' lengths, then the arrays, each from a multiple of eight bytes."""
    head = np.array([len(arrays[name]) for name in ARRAYS], "<u8").tobytes()
    return head + b"".join(arrays[name].tobytes() + bytes(-arrays[name].nbytes % 8) for name in ARRAYS)


class Lexicon:
    """The compiled automaton, mapped into memory from its file."""

    TYPES = dict(zip(ARRAYS, ("<u8", "<u4", "<u4", "u1", "<u4", "<u4")))

    def __init__(self, path: str):
        data = np.memmap(path, "u1", "r")
        lengths, at = data[:8 * len(ARRAYS)].view("<u8"), 8 * len(ARRAYS)
        for name, length in zip(ARRAYS, map(int, lengths)):
            size = length * np.dtype(self.TYPES[name]).itemsize
            setattr(self, name, data[at:at + size].view(self.TYPES[name]))
            at += size + -size % 8

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Ids of each word as bytes, or None where the automaton has no such word.

        All words walk together, one byte a step.
        """
        found: list[bytes | None] = [None] * len(words)
        if not words or not len(self.arcs):
            return found
        lengths = np.fromiter(map(len, words), "i8", len(words))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), "u1")
        state, place = np.zeros(len(words), "u8"), np.zeros(len(words), "i8")
        alive = np.flatnonzero(lengths)
        for step in range(int(lengths.max(initial=0))):
            moving = alive[lengths[alive] > step]
            if not len(moving):
                break
            wanted = state[moving] << np.uint64(8) | text[starts[moving] + step].astype("u8")
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            hit = self.arcs[arc] == wanted
            state[moving[hit]] = self.targets[arc[hit]]
            place[moving[hit]] += self.sums[arc[hit]]
            lost = np.zeros(len(words), bool)
            lost[moving[~hit]] = True
            alive = alive[~lost[alive]]
        for i in alive[self.finals[state[alive]] == 1].tolist():
            at = int(place[i])
            found[i] = self.ids[self.offsets[at]:self.offsets[at + 1]].tobytes()
        return found


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of every text, with the space before it and the signs after it, and how often it occurs."""
    prepare(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for value in batch.column(0):
                if content := value.as_py():
                    counts.update(chunks(content))
                if len(counts) > 300_000:
                    yield flush()
        yield flush()

    return (docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def frequent_words(docs: DataFrame, text: str = "text", most: int = 50_000, longest: int = 64) -> list[str]:
    """Words that make up at least one in ``most`` of all words, so there are about ``most`` at most.

    The number of all words is taken to be a sixth of that of all bytes.
    """
    total = (docs.agg(F.sum(F.octet_length(text)).alias("n")).first().n or 0) / 6
    frequent = count_words(docs, text).where((F.col("n") >= max(2, total / most)) & (F.length("word") <= longest))
    return [row.word for row in frequent.collect() if row.word]


def merge_words(vocabulary: Vocabulary, words: Iterable[str], known: dict[str, bytes] | None = None) -> list[bytes]:
    """Ids of words outside the lexicon, by exact merges.

    ``known`` remembers them without the signs around them, up to 100,000 at a time.
    """
    known = {} if known is None else known
    if len(known) > 100_000:
        known.clear()
    pieces = [split_words(word) for word in words]
    new = list(set(chain.from_iterable(pieces)).difference(known))
    known.update(zip(new, vocabulary.merge([piece.encode() for piece in new])))
    return [b"".join(map(known.__getitem__, own)) for own in pieces]


def publish_lexicon(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", most: int = 50_000) -> str:
    """Compile the frequent words of ``docs`` and hand the file to all workers; returns its name."""
    spark = docs.sparkSession
    words = [word for word in frequent_words(docs, text, most) if word not in vocabulary.special]
    outputs = {word.encode(): np.frombuffer(ids, "<u4").tolist()
               for word, ids in zip(words, merge_words(vocabulary, words))}
    content = to_bytes(compile_words(outputs))
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    folder = run_folder(spark, "lexicon")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


_ENCODERS: dict[str, TextEncoder] = {}  # of this worker, by lexicon


def _encoder(name: str, vocabulary: Vocabulary) -> TextEncoder:
    if name not in _ENCODERS:
        lexicon, known = Lexicon(SparkFiles.get(name)), {}

        def encode_new(words: list[str]) -> list[bytes]:
            found = lexicon.find([word.encode() for word in words])
            unseen = iter(merge_words(vocabulary, (word for word, ids in zip(words, found) if ids is None), known))
            return [next(unseen) if ids is None else ids for ids in found]

        _ENCODERS.clear()
        _ENCODERS[name] = TextEncoder(encode_new, vocabulary.special)
    return _ENCODERS[name]


def encode(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
           most: int = 50_000) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` (array of int).

    The ids are those of the tokenizer file's own library, without added special
    tokens; a special token's text within a document gives that token.  Null and
    empty texts give an empty array.  Other columns of ``docs`` are left out;
    rows keep their number, repeated ones too.  ``most`` bounds the lexicon.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    vocabulary = Vocabulary.load(tokenizer)
    name = publish_lexicon(docs, vocabulary, "text", most)
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                ids = encoder.encode(batch.column(1).to_pylist())
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype("i4")
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0), column], ["doc_id", "ids"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``; a null array gives an empty text.

    Bytes that are not UTF-8 become replacement characters.
    """
    prepare(tokens.sparkSession)
    table = tokens.sparkSession.sparkContext.broadcast(Vocabulary.load(tokenizer).tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = table.value.__getitem__
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = [b"".join(map(token, ids or ())).decode("utf-8", "replace")
                         for ids in (x.values.to_numpy().tolist() if x.is_valid else None for x in batch.column("ids"))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{schema}, decoded string")
