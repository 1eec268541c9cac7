"""Document quality from surface statistics, by ridge regression on random Fourier features.

The features approximate a Gaussian kernel over the statistics.  Tasks sum up
the normal equations of their rows, so the fit needs one pass and a small
system; an isotonic step function turns its scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import prepare

# Shares of bytes: letters, digits, capitals, white space, sentence marks, other marks; then as named.
STATISTICS = ("letters", "digits", "capitals", "spaces", "sentence_marks", "other_marks", "bytes", "words",
              "word_length", "word_length_spread", "distinct_words", "top_word", "lines", "distinct_lines",
              "line_length", "short_lines", "marked_words", "longest_word")

_CODES = np.arange(256)
_LETTER = np.isin(_CODES | 32, np.arange(97, 123)) & (_CODES < 128) | (_CODES >= 128)
_DIGIT = np.isin(_CODES, np.arange(48, 58))
_SPACE = np.isin(_CODES, [32, *range(9, 14)])
_SENTENCE = np.isin(_CODES, [ord(c) for c in ".,;:!?'\"()-"])
_CLASSES = np.array([_LETTER, _DIGIT, np.isin(_CODES, np.arange(65, 91)), _SPACE, _SENTENCE,
                     ~(_LETTER | _DIGIT | _SPACE | _SENTENCE)], "f8")


def statistics(text: bytes) -> np.ndarray:
    """The values named in :data:`STATISTICS` for a whole text; zeros for an empty one."""
    words = text.split()
    if not words:
        return np.zeros(len(STATISTICS))
    codes = np.frombuffer(text, "u1")
    lengths = np.fromiter(map(len, words), "f8", len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    line_lengths = np.fromiter(map(len, lines), "f8", len(lines))
    counts = Counter(words)
    ends = np.fromiter((word[-1] for word in words), "u1", len(words))
    return np.concatenate([_CLASSES @ np.bincount(codes, minlength=256) / len(codes), [
        np.log1p(len(codes)), np.log1p(len(words)), lengths.mean(), lengths.std(), len(counts) / len(words),
        max(counts.values()) / len(words), np.log1p(len(lines)),
        len(set(lines)) / len(lines), np.log1p(line_lengths.mean()), (line_lengths < 30).mean(),
        _CLASSES[5][ends].mean(), np.log1p(lengths.max())]])


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``stats`` of every whole text; null counts as empty."""
    prepare(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(value.as_py() or b"") for value in pc.cast(batch.column(1), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))],
                                             ["doc_id", "stats"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, stats array<double>")


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    coefficients: np.ndarray
    steps: np.ndarray   # raw scores at which the probability rises
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        value = np.clip((stats - self.centre) / self.spread, -6, 6)
        waves = np.cos(value @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, value, np.ones(len(value))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.coefficients

    def probability(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.steps, self.chances)


def isotonic(value: np.ndarray, positive: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising share of positives over sorted values: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for v, p, n in zip(value, positive, total):
        pools.append([v * n, p, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([v / n for v, _, n in pools]), np.array([(p + 0.5) / (n + 1) for _, p, n in pools])


def fit(labelled: DataFrame, size: int = 256, width: float = 4.0, ridge: float = 1e-3, parts: int = 32) -> QualityModel:
    """Train on rows of ``stats`` and ``label`` (1 good, 0 bad); rows where either is null are left out.

    At most ``parts`` matrices reach the driver.  Without rows of both labels
    every document gets the share of good ones, or 0.5 if there are none.
    """
    rng = np.random.default_rng(8)
    rows = labelled.where("stats is not null and label is not null").select("stats", F.col("label").cast("double"))
    rows = rows.toDF("stats", "label")
    moments = rows.select("label", F.posexplode("stats")).groupBy("pos").agg(
        F.avg("col").alias("mean"), F.stddev_pop("col").alias("spread")).orderBy("pos").collect()
    count = len(STATISTICS)
    centre = np.array([row["mean"] for row in moments] or [0.0] * count)
    spread = np.array([row["spread"] for row in moments] or [1.0] * count)
    model = QualityModel(centre, np.maximum(spread, 1e-6), rng.normal(0, 1 / width, (count, size)),
                         rng.uniform(0, 2 * np.pi, size), np.zeros(size + count + 1), np.zeros(1), np.full(1, 0.5))
    if not moments:
        return model

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        square, cross = np.zeros((size + count + 1,) * 2), np.zeros(size + count + 1)
        for batch in batches:
            if batch.num_rows:
                x = model.features(np.array(batch.column(0).to_pylist()))
                square += x.T @ x
                cross += x.T @ batch.column(1).to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array([square.tobytes()]), pa.array([cross.tobytes()])], ["a", "b"])

    square, cross = np.zeros((size + count + 1,) * 2), np.zeros(size + count + 1)
    for row in rows.repartition(parts).mapInArrow(sums, "a binary, b binary").toLocalIterator():
        square += np.frombuffer(row.a).reshape(square.shape)
        cross += np.frombuffer(row.b)
    total = square[-1, -1]
    model.coefficients = np.linalg.solve(square + ridge * total * np.eye(len(cross)) / size, cross)
    levels = (rows.select(F.round(score(F.col("stats"), model, calibrated=False), 3).alias("raw"), "label")
              .groupBy("raw").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("raw").collect())
    model.steps, model.chances = isotonic(*(np.array([row[i] for row in levels], "f8") for i in range(3)))
    return model


def score(stats: Column, model: QualityModel, calibrated: bool = True) -> Column:
    """The probability that a document is good, from its statistics."""

    @F.pandas_udf("double")
    def run(values: pd.Series) -> pd.Series:
        raw = model.raw(np.stack(values.to_numpy())) if len(values) else np.empty(0)
        return pd.Series(np.clip(model.probability(raw), 0, 1) if calibrated else np.clip(raw, -2, 3))

    return run(stats)
