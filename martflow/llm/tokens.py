"""Byte-level BPE vocabularies and the encoding of whole texts chunk by chunk.

A vocabulary is read once by the driver and handed to the tasks, so workers
need no access to the tokenizer's file.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import regex

# How byte-level tokenizers cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORDS = regex.compile(WORDS)
NO_PAIR = (1 << 63) - 1  # ranks after every token


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token bytes by id, ids by token bytes, and the special tokens.

    Ids follow the order of the merges, so the id of a pair's joint token is its rank.
    """

    def __init__(self, tokens: dict[int, bytes], special: dict[str, int]):
        self.ranks = ids = {token: i for i, token in tokens.items()}
        self.special = special
        self.tokens = tokens | {i: text.encode() for text, i in special.items()}
        self._bytes = np.array([ids[bytes([b])] for b in range(256)], "i8")
        # The joint token of each pair of tokens that can merge.
        self._pairs = {(ids[token[:cut]], ids[token[cut:]]): i for token, i in ids.items()
                       for cut in range(1, len(token)) if token[:cut] in ids and token[cut:] in ids}
        pairs = sorted((left << 32 | right, i) for (left, right), i in self._pairs.items())
        self._keys, self._joints = np.array([*pairs, (NO_PAIR, NO_PAIR)], "i8").T.copy()

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a tokenizer file."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        tokens = {i: bytes(map(letters.__getitem__, token))
                  for token, i in content["model"]["vocab"].items() if token not in special}
        return cls(tokens, special)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joint token of each pair of tokens, or :data:`NO_PAIR`."""
        wanted = left << 32 | right
        at = np.searchsorted(self._keys, wanted)
        return np.where(self._keys[at] == wanted, self._joints[at], NO_PAIR)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit bytes.

        The adjacent pair of lowest rank merges first, leftmost on ties.  Words
        of up to 32 bytes take their merges together, one each at a time.
        """
        out = [b"" if len(word) <= 32 else array("I", self.merge_long(word)).tobytes() for word in words]
        number = np.array([i for i, word in enumerate(words) if 0 < len(word) <= 32], "i8")
        sizes = np.array([len(words[i]) for i in number], "i8")
        parts = self._bytes[np.frombuffer(b"".join(words[i] for i in number), "u1")]
        starts = np.cumsum(sizes) - sizes
        ranks = np.append(self._ranks(parts[:-1], parts[1:]), NO_PAIR)[:len(parts)]
        ranks[starts + sizes - 1] = NO_PAIR
        while len(number):
            low = np.minimum.reduceat(ranks, starts)
            done = low == NO_PAIR
            if done.any():
                own = np.repeat(done, sizes)
                ids, ends = parts[own].astype("<u4").tobytes(), np.cumsum(4 * sizes[done])
                for i, start, end in zip(number[done].tolist(), (ends - 4 * sizes[done]).tolist(), ends.tolist()):
                    out[i] = ids[start:end]
                parts, ranks, number, sizes, low = parts[~own], ranks[~own], number[~done], sizes[~done], low[~done]
                starts = np.cumsum(sizes) - sizes
            lowest = np.flatnonzero(ranks == np.repeat(low, sizes))
            at = lowest[np.searchsorted(lowest, starts)]
            parts[at] = low
            kept = np.ones(len(parts), bool)
            kept[at + 1] = False
            parts, ranks, sizes = parts[kept], ranks[kept], sizes - 1
            at, starts = at - np.arange(len(at)), np.cumsum(sizes) - sizes
            ranks[at] = NO_PAIR
            for left in (at[at < starts + sizes - 1], at[at > starts] - 1):
                ranks[left] = self._ranks(parts[left], parts[left + 1])
        return out

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges for one word with a heap, so that very long words take n log n steps."""
        parts: list[int | None] = self._bytes[np.frombuffer(word, "u1")].tolist()
        joint, size = self._pairs.get, len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := joint(pair)) is not None]
        heapify(heap)
        while heap:
            rank, i, pair = heappop(heap)
            j = after[i]
            if j >= size or (parts[i], parts[j]) != pair:
                continue  # one of the two has merged with another neighbour
            parts[i], parts[j], after[i] = rank, None, after[j]
            if after[j] < size:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < size:
                    pair = (parts[left], parts[right])
                    if (rank := joint(pair)) is not None:
                        heappush(heap, (rank, left, pair))
        return [part for part in parts if part is not None]


def chunks(text: str) -> list[str]:
    """Cut a text before each space."""
    return text.replace(" ", "\0 ").split("\0")


def split_words(chunk: str) -> list[str]:
    """The words of a chunk, as :data:`WORDS` cuts them."""
    letters = chunk[1:] if chunk[:1] == " " else chunk
    if letters.isalpha():
        return [chunk]
    if letters[-1:] in (",", ".") and letters[:-1].isalpha():
        return [chunk[:-1], chunk[-1]]
    return _WORDS.findall(chunk)


class TextEncoder:
    """Turns whole texts into token ids, held as little-endian unsigned 32-bit bytes.

    A text is cut before each space; such a chunk (" word,") always gets the
    same ids, so each is encoded once and remembered.  Where a chunk starts with
    two white-space characters, or is a space alone, a run of white space may
    reach over the cut; texts with such chunks are cut by the word pattern.

    ``encode_new`` gives the ids of chunks or words not met before.  At most
    ``remembered`` chunks are kept, beyond those of the texts at hand.
    """

    def __init__(self, encode_new: Callable[[list[str]], Iterable[bytes]], special: dict[str, int],
                 remembered: int = 250_000):
        self._encode_new = encode_new
        self._special = {text: i.to_bytes(4, "little") for text, i in special.items()}
        self._cut_special = re.compile("(" + "|".join(map(re.escape, special)) + ")").split if special else None
        self._remembered = remembered
        self._known: dict[str, bytes | None] = {}
        self._word = lru_cache(100_000)(lambda word: next(iter(encode_new([word]))))

    def by_words(self, text: str) -> bytes:
        """Ids of a text cut by the word pattern, whatever white space it has."""
        parts = self._cut_special(text) if self._special else [text]
        return b"".join(self._special[part] if i % 2 else b"".join(map(self._word, _WORDS.findall(part)))
                        for i, part in enumerate(parts))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        texts = [text or "" for text in texts]
        cut = [chunks(text) for text in texts]
        if len(self._known) > self._remembered:
            self._known.clear()
        new = list(set(chain.from_iterable(cut)).difference(self._known))
        certain = [chunk for chunk in new if chunk[:1] != " " or not chunk[1:2].isspace() and len(chunk) > 1]
        self._known.update(dict.fromkeys(new))
        self._known.update(zip(certain, self._encode_new(certain)))
        known, out = self._known.__getitem__, []
        for text, parts in zip(texts, cut):
            if "\0" in text or any(special in text for special in self._special):
                out.append(self.by_words(text))
                continue
            try:
                out.append(b"".join(map(known, parts)))
            except TypeError:  # an uncertain chunk
                out.append(self.by_words(text))
        return out
