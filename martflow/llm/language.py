"""Language identification from character n-grams.

Sparse multinomial logistic regression on TF-IDF weights of hashed letter pairs
and triples.  Tasks train with follow-the-regularised-leader, whose elastic-net
penalty leaves most weights at zero, on shards of a bounded sample; their
weights are averaged, and a temperature fitted on other rows makes the
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import prepare, stored

BUCKETS = 1 << 14
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """Each code point, or a space for what is no letter."""
    return np.fromiter((i if chr(i).isalpha() else 32 for i in range(0x110000)), "u4", 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket's letter pairs and triples occur in the whole text; None without a letter."""
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")]
    if not (codes != 32).any():
        return None
    codes = np.concatenate([[32], codes, [32]]).astype("u4")
    pairs = codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA77)
    triples = (pairs[:-1] ^ pairs[:-1] >> np.uint32(15)) * np.uint32(0xC2B2AE3D) ^ codes[2:] * np.uint32(0x27D4EB2F)
    counts = np.zeros(BUCKETS, "i8")
    for keys in (pairs, triples):
        keys = (keys ^ keys >> np.uint32(13)) * np.uint32(0x165667B1) >> np.uint32(18)
        counts += np.bincount(keys, minlength=BUCKETS)
    return counts


def weights(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF weights of unit length."""
    value = np.log1p(counts) * rarity
    return value / max(np.sqrt(value @ value), 1e-12)


class LeaderRegression:
    """Multinomial logistic regression, trained row by row with elastic-net penalties."""

    def __init__(self, classes: int, rate: float = 1.0, sparse: float = 0.02, ridge: float = 0.1):
        self.rate, self.sparse, self.ridge = rate, sparse, ridge
        self.z, self.n = np.zeros((classes, BUCKETS)), np.zeros((classes, BUCKETS))

    def coefficients(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[:, at]
        return np.where(np.abs(z) <= self.sparse, 0.0, (np.sign(z) * self.sparse - z)
                        / ((1 + np.sqrt(self.n[:, at])) / self.rate + self.ridge))

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        """Take a row whose buckets ``at`` have the weights ``value``, all others none."""
        current = self.coefficients(at)
        error = softmax(current @ value)
        error[label] -= 1
        slope = error[:, None] * value
        before = self.n[:, at]
        self.n[:, at] = before + slope ** 2
        self.z[:, at] += slope - (np.sqrt(self.n[:, at]) - np.sqrt(before)) / self.rate * current


def softmax(logits: np.ndarray) -> np.ndarray:
    value = np.exp(logits - logits.max(-1, keepdims=True))
    return value / value.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    coefficients: np.ndarray  # language by bucket
    temperature: float = 1.0


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = 12_000, shards: int = 6,
        rounds: int = 3, least: int = 200) -> LanguageModel:
    """Train on rows whose ``lang`` is not null.

    Languages and n-gram frequencies come from all of them, the coefficients
    from a random sample of about ``sample`` rows, a fifth of which sets the
    temperature.  Of rare languages about ``least`` rows are drawn, or all if
    there are fewer, so that they are learned in large tables too.  Without labelled rows the model knows no language.
    """
    spark = labelled.sparkSession
    prepare(spark)
    labelled = labelled.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size")).collect()
    languages = sorted(row.lang for row in sizes)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(BUCKETS, "i8"), 0
        for batch in batches:
            for value in batch.column(0):
                if (counts := gram_counts(value.as_py())) is not None:
                    found += counts > 0
                    total += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(total, found))],
                                         ["bucket", "n"])

    frequency = np.zeros(BUCKETS + 1)
    for row in (labelled.select("text").mapInArrow(spread, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        frequency[row.bucket + 1] = row.n
    total, rarity = frequency[0], np.log((1 + frequency[0]) / (1 + frequency[1:]))
    if not total:
        return LanguageModel([], rarity, np.zeros((0, BUCKETS)))

    part = F.when(F.rand(3) < 0.2, -1).otherwise(F.floor(F.rand(5) * shards)).cast("int")
    rates = spark.createDataFrame([(row.lang, float(max(sample / total, least / row.size))) for row in sizes],
                                  "lang string, rate double")
    chosen = stored(labelled.join(F.broadcast(rates), "lang").where(F.rand(1) < F.col("rate"))
                    .select("text", "lang", part.alias("part")), "sample")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """The buckets of each text with a letter, their weights, and the place of its language."""
        for batch in batches:
            for value, label in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                if (counts := gram_counts(value)) is not None:
                    row = weights(counts, rarity)
                    at = np.flatnonzero(row)
                    yield at, row[at], languages.index(label)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = list(rows(batches))
        if not shard:
            return
        model = LeaderRegression(len(languages))
        for _ in range(rounds):
            for at, value, label in shard:
                model.learn(at, value, label)
        yield pa.RecordBatch.from_arrays([pa.array([len(shard)]), pa.array([model.coefficients().tobytes()])],
                                         ["n", "coefficients"])

    trained = (chosen.where("part >= 0").repartition(shards, "part").select("text", "lang")
               .mapInArrow(train, "n long, coefficients binary").collect())
    if not trained:
        return LanguageModel([], rarity, np.zeros((0, BUCKETS)))
    mean = sum(row.n * np.frombuffer(row.coefficients) for row in trained) / sum(row.n for row in trained)
    model = LanguageModel(languages, rarity, mean.reshape(len(languages), BUCKETS))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, value, label in rows(batches):
            logits = model.coefficients[:, at] @ value
            yield pa.RecordBatch.from_arrays([pa.array([label]), pa.array([logits.tolist()])], ["label", "logits"])

    judged = chosen.where("part < 0").select("text", "lang").mapInArrow(judge, "label long, logits array<double>")
    if seen := judged.collect():
        logits, labels = np.array([row.logits for row in seen]), np.array([row.label for row in seen])
        loss = {t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
                for t in np.geomspace(0.05, 20, 61).tolist()}
        model.temperature = min(loss, key=loss.get)
    return model


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add the struct ``language`` with ``lang`` and ``score``, the probability given to it, to every row.

    A column ``language`` that ``docs`` has already is replaced.

    Null texts, texts without a letter, and all texts if the model knows no
    language, get ``und`` with score 0.
    """
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        out = []
        for value in texts:
            counts = gram_counts(value)
            if counts is None or not model.languages:
                out.append((UNKNOWN, 0.0))
                continue
            chance = softmax(model.coefficients @ weights(counts, model.rarity) / model.temperature)
            out.append((model.languages[chance.argmax()], float(chance.max())))
        return pd.DataFrame(out, columns=["lang", "score"])

    return docs.withColumn("language", classify(F.col(text)))
