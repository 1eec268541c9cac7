"""Passages of test questions and answers in a corpus, found by one Aho-Corasick automaton.

Every distinct word of the test items is one letter of the automaton's
alphabet and any other word is a letter that no pattern has, so a text is
scanned once, word by word, and matches begin and end at words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import prepare, stored

# A-Z become small; of the other ASCII characters only letters and digits belong to words, and so does all else.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
PIECE = 1 << 20  # bytes of a text split into words at a time
SEGMENT = 4_096  # words of an item in one row
WORDS = 200_000  # words in one automaton, which needs about 100 MB for so many


def split_words(plain: bytes) -> Iterator[list[bytes]]:
    """The words of a plain text, about a megabyte at a time."""
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


class Passages:
    """The windows of ``window`` words of some items, or all words of items that have fewer.

    ``items`` are pairs of an item's id and consecutive words of it.  The
    automaton is built where it is first used.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.items, self.window = items, window

    @cached_property
    def _built(self) -> tuple[dict[bytes, str], ahocorasick.Automaton, list[list[int]], np.ndarray]:
        letters: dict[bytes, str] = {}
        windows: dict[str, list[int]] = {}
        for number, (_, words) in enumerate(self.items):
            # Code points from U+D800 to U+DFFF are no letters.
            text = "".join(letters.setdefault(word, chr(i if (i := len(letters) + 1) < 0xD800 else i + 0x800))
                           for word in words.split())
            for start in range(max(len(text) - self.window, 0) + 1):
                windows.setdefault(text[start:start + self.window], []).append(number)
        automaton = ahocorasick.Automaton()
        for place, word in enumerate(windows):
            automaton.add_word(word, place)
        automaton.make_automaton()
        return letters, automaton, list(windows.values()), np.array([len(word) for word in windows])

    def find(self, text: bytes) -> tuple[int, np.ndarray, list[str]]:
        """How many words the text has, whether each is part of a window, and the ids of those windows' items."""
        letters, automaton, owners, lengths = self._built
        scan = "".join("".join([letters.get(word, "\0") for word in words]) for words in split_words(text))
        found = np.fromiter(automaton.iter(scan), [("end", "i8"), ("window", "i8")]) if scan and owners else np.empty(0)
        if not len(found):
            return len(scan), np.zeros(0, bool), []
        # One more at the first word of each match, and one less after its last.
        change = np.bincount(found["end"] + 1 - lengths[found["window"]], minlength=len(scan) + 1)
        change -= np.bincount(found["end"] + 1, minlength=len(scan) + 1)
        items = {self.items[number][0] for window in np.unique(found["window"]).tolist() for number in owners[window]}
        return len(scan), np.cumsum(change[:-1]) > 0, sorted(items - {None})


def spans(text: bytes, plain: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Where runs of hit words start and end in the original text, in characters."""
    word = np.frombuffer(plain, "u1") != 32
    starts, ends = np.flatnonzero(np.diff(word, prepend=False) & word), np.flatnonzero(np.diff(word, append=False) & word) + 1
    first, last = np.flatnonzero(np.diff(hit, prepend=False) & hit), np.flatnonzero(np.diff(hit, append=False) & hit)
    bounds = np.column_stack([starts[first], ends[last]]).ravel().tolist()
    places, at = [], 0
    for before, bound in zip([0, *bounds], bounds):
        at += len(text[before:bound].decode())
        places.append(at)
    return [{"start": start, "end": end} for start, end in zip(places[::2], places[1::2])]


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the marked words of each text and finds their places in it."""
    for batch in batches:
        hits, passages = [], []
        for text, count, hit in zip(*(batch.column(name) for name in ("text", "n_words", "hit"))):
            if hit.is_valid:
                marked = np.unpackbits(np.frombuffer(hit.as_py(), "u1"), count=count.as_py()).astype(bool)
                text = text.as_py()
                hits.append(int(marked.sum()))
                passages.append(spans(text, text.translate(_PLAIN), marked))
            else:
                hits.append(0)
                passages.append([])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array(hits, pa.int64()), batch.column("items"),
             pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["doc_id", "n_words", "n_hit", "items", "passages"])


def _segments(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Items as rows of at most ``SEGMENT`` words; each window lies whole in one of them."""
    for batch in batches:
        for item, text in zip(*(column.to_pylist() for column in batch.columns)):
            held: list[bytes] = []
            rows = []
            for words in split_words((text or b"").translate(_PLAIN)):
                held += words
                while len(held) > SEGMENT:
                    rows.append(held[:SEGMENT])
                    held = held[SEGMENT - window + 1:]
            if held:
                rows.append(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(rows), pa.string()), pa.array([b" ".join(row) for row in rows], pa.binary()),
                 pa.array([len(row) for row in rows], pa.int64())], ["item", "words", "n"])


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", automaton_words: int = WORDS) -> DataFrame:
    """Mark the words of each document that lie in a passage of ``window`` words of an item.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z equal a-z.  An item with fewer words is one passage, one without
    words none.  Returns for every row of ``docs`` its ``doc_id``, ``n_words``,
    ``n_hit``, ``items`` (the ids, as text, of items with a passage in it) and
    ``passages`` (``start`` and ``end`` of the marked runs, in characters of the
    original text).  Null texts have no words; an item without an id marks words
    but is not listed; repeated rows and other columns of ``items`` don't matter.

    More than about ``automaton_words`` words of items are dealt out to several automata,
    which scan the documents one after the other.
    """
    spark = docs.sparkSession
    prepare(spark)
    segments = stored(items.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary"))
                      .mapInArrow(lambda batches: _segments(batches, window), "item string, words binary, n long")
                      .distinct(), "items")
    parts = max(1, -(-(segments.agg(F.sum("n")).first()[0] or 0) // automaton_words))
    kind = docs.schema[doc_id].dataType.simpleString()
    none = F.array().cast("array<string>")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"),
                       F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("binary").alias("hit"), none.alias("items"))
    schema = f"doc_id {kind}, text binary, n_words long, hit binary, items array<string>"

    def scan(part: int) -> Callable:
        """Adds what the automaton of one part finds."""
        chosen = segments.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).select("item", "words")
        shared = spark.sparkContext.broadcast(Passages([(row.item, bytes(row.words)) for row in chosen.collect()], window))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for text, before, items in zip(*(batch.column(name) for name in ("text", "hit", "items"))):
                    count, hit, found = shared.value.find((text.as_py() or b"").translate(_PLAIN))
                    if before.is_valid:
                        earlier = np.unpackbits(np.frombuffer(before.as_py(), "u1"), count=count).astype(bool)
                        hit = hit | earlier if len(hit) else earlier
                    out.append((count, np.packbits(hit).tobytes() if len(hit) else None, sorted({*items.as_py(), *found})))
                forms = pa.int64(), pa.binary(), pa.list_(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), *(pa.array(*column) for column in zip(zip(*out), forms))],
                    ["doc_id", "text", "n_words", "hit", "items"])

        return find

    for part in range(parts - 1):
        rows = stored(rows.mapInArrow(scan(part), f"doc_id {kind}, text binary, n_words long, hit binary, items array<string>"),
                      f"scanned_{part}")
    last = scan(parts - 1)
    return rows.mapInArrow(lambda batches: _placed(last(batches)),
                           f"doc_id {kind}, n_words long, n_hit long, items array<string>, "
                           "passages array<struct<start: long, end: long>>")
