"""Benchmark passages and hard negatives over small made-up rows, against plain versions."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from martflow.llm import leaks
from martflow.llm.leaks import find_leaks
from martflow.llm.metric_tree import top_k
from martflow.llm.negatives import mine, strassen

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    """Each word with its place in the text."""
    small = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [(match.group(), match.start(), match.end()) for match in WORD.finditer(small)]


def plain_leaks(docs, items, window):
    """{doc_id: (words, hit words, items, places of hit words)}."""
    patterns = {}
    for item, text in items:
        own = [word for word, _, _ in words(text)]
        for start in range(max(len(own) - window, 0) + 1) if own else ():
            patterns.setdefault(tuple(own[start:start + window]), set()).add(item)
    found = {}
    for doc_id, text in docs:
        own = words(text)
        hit, names = set(), set()
        for length in {len(pattern) for pattern in patterns}:
            for start in range(len(own) - length + 1):
                if owners := patterns.get(tuple(word for word, _, _ in own[start:start + length])):
                    names |= owners
                    hit |= set(range(start, start + length))
        found[doc_id] = len(own), len(hit), sorted(str(name) for name in names if name is not None), hit, own
    return found


def test_leaks_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(leaks, "PIECE", 64)
    monkeypatch.setattr(leaks, "SEGMENT", 7)
    rng = random.Random(2)
    vocabulary = ["The", "été", "x1", "数", "İs", "a"]

    def text(length):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n\n", "-", " ", "\0 "]) for _ in range(length))

    items = [(i, text(rng.choice([2, 4, 9, 30]))) for i in range(12)] + [(90, None), (91, " ,"), (None, "THE the The")]
    items += items[:3] + [(99, items[0][1])]
    docs = [(i, text(rng.choice([0, 1, 40, 200]))) for i in range(60)] + [(70, None), (71, ""), (72, items[3][1].upper())]
    expected = plain_leaks(docs, items, 4)
    frame = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (1000, 40):  # one automaton, and several
        found = find_leaks(frame, bench, window=4, automaton_words=size).collect()
        assert len(found) == len(docs)
        for row in found:
            count, hits, names, hit, own = expected[row.doc_id]
            assert (row.n_words, row.n_hit, row["items"]) == (count, hits, names)
            covered = {i for i, (_, start, end) in enumerate(own) for p in row.passages if p.start <= start and end <= p.end}
            assert covered == hit
    assert any(row.n_hit for row in found) and not all(row.n_hit for row in found)
    assert {row.n_hit for row in find_leaks(frame, bench.limit(0)).collect()} == {0}
    assert find_leaks(frame.limit(0), bench).count() == 0


def test_leaks_in_a_very_long_text(spark):
    long = "word " * 2_000_000 + "Where does the river end? In the sea, of course it does. " + "other " * 1_000_000
    frame = spark.createDataFrame([("a", long)], "doc_id string, text string")
    items = spark.createDataFrame([(1, "Where does the river end?", ), (2, "river word")], "item_id int, text string")
    row = find_leaks(frame, items).first()
    assert (row.n_words, row.n_hit, row["items"]) == (3_000_012, 5, ["1"])
    assert long[row.passages[0].start:row.passages[0].end] == "Where does the river end"


def test_strassen_multiplies_exactly():
    rng = np.random.default_rng(1)
    for shape in ((1, 1, 1), (7, 5, 9), (33, 64, 70), (100, 65, 131)):
        a = rng.integers(-2**28, 2**28, shape[:2])
        b = rng.integers(-2**28, 2**28, shape[1:])
        assert (strassen(a, b, leaf=4) == a @ b).all()


def plain_negatives(rows, positives=5, negatives=3):
    """Rows are {id: (vector, label)}; anchors are the ids divisible by 10."""
    found = set()
    score = {}
    for anchor in (i for i in rows if i % 10 == 0):
        vector, label = rows[anchor]
        score = {i: sum(a * b for a, b in zip(vector, other)) for i, (other, _) in rows.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if rows[i][1] == label][:positives]:
            fits = [i for i in order if rows[i][1] != label and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            found |= {(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(fits[:negatives], 1)}
    return found


def test_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: (rng.normal(0.05, 0.2, 7).astype("f4").tolist(), int(rng.integers(0, 4))) for i in range(300)}
    vectors |= {i: (vectors[i % 3][0], i % 2) for i in range(300, 360)}  # equal vectors tie
    vectors[400] = [1.0] * 7, 77  # no other row of its label
    vectors[410] = [3e7] * 7, 1  # scores far beyond 32 bits
    whole = {i: ([int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, (v, label) in vectors.items()}
    odd = [(500, None, 1), (510, [None] * 7, 1), (520, [float("nan")] * 7, 1), (530, [float("inf")] * 7, 1),
           (None, [0.1] * 7, 1), (540, [0.1] * 7, None)]
    rows = [(i, v, label) for i, (v, label) in vectors.items()]
    frame = spark.createDataFrame([(*row, 0) for row in rows + rows[:50] + odd],
                                  "vec_id long, embedding array<float>, label int, score int")
    found = mine(frame, F.col("vec_id") % 10 == 0, tile=100)
    expected = plain_negatives(whole)
    assert set(map(tuple, found.collect())) == expected and found.count() == len(expected) > 100
    assert mine(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_search_with_huge_components_and_repeated_ids(spark):
    rng = np.random.default_rng(8)
    vectors = {i: rng.normal(0, 1, 4).tolist() for i in range(1, 200)}
    vectors |= {20: [1e12, 1, -1, 0], 33: [-3e12, 5, 1, 1], 40: [2e15, 1e15, 7, 1], 41: [1e15, -1.5, 2, 1], 60: [1e300, 0, 0, 1]}
    vectors = {i: list(map(float, v)) for i, v in vectors.items()}
    frame = spark.createDataFrame([*vectors.items(), *list(vectors.items())[:100]], "vec_id long, embedding array<double>")
    most = (1 << 63) - 1
    whole = {i: [max(-most - 1, min(most, int(np.floor(64 * x)))) for x in v] for i, v in vectors.items()}
    expected = set()
    for query in (i for i in whole if i % 20 == 0):
        score = {i: max(-most, min(most, sum(a * b for a, b in zip(whole[query], v)))) for i, v in whole.items() if i != query}
        expected |= {(query, rank, i, score[i]) for rank, i in enumerate(sorted(score, key=lambda i: (-score[i], i))[:20], 1)}
    found = top_k(frame, F.col("vec_id") % 20 == 0, tree=80).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
