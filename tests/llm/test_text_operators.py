"""Encoding, packing and deduplication of texts against brute-force versions over small made-up rows."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from martflow.llm import components, copies, lexicon, packing, passages, simhash
from martflow.llm.tokens import Vocabulary, default_tokenizer

SCHEMA = "doc_id long, text string, ids string, marks string, `print` int"


def made_up_texts(seed: int = 1) -> list[str | None]:
    """Random words with copies, near copies, shared passages and odd texts, made up for the tests."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 6))) for _ in range(300)] + ["Éclair,", "don't", "中文。"]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=45))
    texts += [f"{rng.choice(texts)}\n{passage}\t{rng.choice(texts)}" for _ in range(15)]
    texts += [texts[3]] * 30 + [texts[70] + " end", "X" + texts[70]]
    return texts + [None, "", "  ", "a b c", " a  b\n\n c ", "word " * 400, "x" * 3000, "<|endoftext|> a<|endoftext|>",
                    "\0 a", "Ⅷ ²　ab\xa0 \x85 c"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "a", None, 1) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts():
    return {i * 3: text or "" for i, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_encoding_equals_the_tokenizer_library(docs, texts, tokenizer):
    rows = lexicon.decode(lexicon.encode(docs, default_tokenizer()), default_tokenizer()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.decoded == texts[row.doc_id]


def test_lexicon_finds_its_words_and_no_others(tmp_path):
    words = {w.encode(): [len(w), i] for i, w in enumerate(["a", "ab", "abc", "xbc", "bc", "tion", "station", "é"])}
    arrays = lexicon.compile_words(words)
    (tmp_path / "lexicon").write_bytes(lexicon.to_bytes(arrays))
    found = lexicon.Lexicon(str(tmp_path / "lexicon")).find([*words, b"", b"x", b"abcd", b"stations"])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found[:8]] == list(words.values())
    assert found[8:] == [None] * 4
    assert len(arrays["arcs"]) < sum(map(len, words))  # equal endings share their states


def test_merging_words_together_equals_merging_each(tokenizer):
    rng, vocabulary = random.Random(2), Vocabulary.load(default_tokenizer())
    words = ["".join(rng.choices("aeinorst", k=k)) for k in [*range(1, 60), 200, 1000, *[8] * 500]] + ["aaaaaaa", "é", ""]
    for word, ids in zip(words, vocabulary.merge([word.encode() for word in words])):
        expected = tokenizer.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected == vocabulary.merge_long(word.encode())


def test_very_long_white_space_is_packed_and_encoded_whole(spark, tokenizer):
    text = "start<|endoftext|>" + " " * 1_100_000 + "end \n" + "\t" * 50
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    pieces = packing.pack(docs, default_tokenizer()).orderBy("start").collect()
    assert b"".join(piece.ids for piece in pieces) == np.array([*expected, 0], "<u4").tobytes()
    assert lexicon.encode(docs, default_tokenizer()).first().ids == expected


def test_packing_keeps_every_id_without_padding(docs, texts, tokenizer):
    pieces = packing.pack(docs, default_tokenizer()).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length
        documents[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append(piece)
    for doc_id, text in texts.items():
        own = sorted(documents[doc_id], key=lambda piece: piece.start)
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(piece.ids for piece in own), "<u4").tolist() == ids
        assert {piece.doc_tokens for piece in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda piece: piece.offset)
        assert [piece.offset for piece in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        length = sum(piece.length for piece in own)
        assert length <= 1024 and length & (length - 1) == 0
    with pytest.raises(ValueError):
        packing.pack(docs, default_tokenizer(), capacity=1000)


def brute_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, texts):
    prints = {i: brute_fingerprint(text) for i, text in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = simhash.near_duplicates(docs).collect()
    assert {row.doc_id: row["print"] % (1 << 64) for row in rows} == prints
    assert {row.doc_id: row.component_id for row in rows} == group


def test_tiles_link_all_close_fingerprints(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(150)}
    for value in list(values)[:40]:
        for _ in range(4):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "`print` long"), tile=50)
    found = {row.node: row.root for row in components.connected_components(links).collect()}
    for a in signed:
        for b in signed:
            if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 4:
                assert found[a] == found[b]
    assert all((v in found) == any(v != w and ((v ^ w) % (1 << 64)).bit_count() <= 4 for w in signed) for v in signed)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 3), (59, 5)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.root for row in rows} == {i: 100 for i in range(100, 141)} | {
        i: 5 for i in [5, 7, *range(20, 60)]}


def test_copies(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    rows = copies.mark_copies(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = groups[texts[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), row.doc_id == max(own))
        assert row.text_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    kept = copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(max(own) for own in groups.values())


def test_repeated_passages_equal_brute_force(docs, texts):
    first, expected = {}, {}
    for doc_id in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id])
        removed = [False] * len(words)
        for i in range(len(words) - 19):
            if first.setdefault(tuple(words[i:i + 20]), (doc_id, i)) != (doc_id, i):
                removed[i:i + 20] = [True] * 20
        expected[doc_id] = (len(words), sum(removed), [w for w, r in zip(words, removed) if not r])
    rows = passages.remove_repeats(docs).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
            for row in rows} == expected
    assert sum(row.n_removed for row in rows) > 1000
    assert all(row.text == (texts[row.doc_id] or row.text) for row in rows if not row.n_removed)


def test_empty_tables_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    nulls = spark.createDataFrame([(None, "a b c d e", None, None, None), (None, None, None, None, None)] * 2, SCHEMA)
    for rows, size in ((empty, 0), (nulls, 4)):
        assert lexicon.encode(rows, default_tokenizer()).count() == size
        assert packing.pack(rows, default_tokenizer()).select("doc_id", "start").count() >= size
        assert simhash.near_duplicates(rows).count() == size
        assert copies.mark_copies(rows).count() == size
        assert copies.drop_copies(rows).count() == size
        assert passages.remove_repeats(rows).count() == size


def test_word_hashes_do_not_depend_on_the_place():
    """Words hash alike in short and long texts, also words longer than a block."""
    short, long = b"one two", b"x" * (2 * passages.BLOCK + 5)
    text = b"pad " * 100_000 + short + b" " + long + b" one " + long
    starts, ends = passages.word_bounds(text)
    hashes = passages.word_hashes(text, starts, ends)
    one, two = passages.word_hashes(short, *passages.word_bounds(short))
    assert len(set(hashes[:100_000].tolist())) == 1
    assert hashes[100_000:].tolist() == [one, two, hashes[-1], one, hashes[-1]] and len({one, two, hashes[0], hashes[-1]}) == 4
