"""Byte-pair encoding and decoding with a trie of words.

The encoding of a word is fixed by the last token of each of its prefixes:
the prefix before that token has an encoding of its own, which ends in its own
last token, and so on to the start.  A token can follow another if merging
their bytes from scratch gives the same two tokens.  So distinct words are put
into a trie, and a depth-first walk gives each node its last token, from the
last tokens of the nodes above.  What words have in common at their start is
computed once.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import small_batches

# How byte-level tokenizers of this kind split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space with the text up to the next: no word crosses from one stretch into another.
_STRETCHES = regex.compile(r"\s*\S+|\s+")
_ODD_SPACING = regex.compile(r"\s\s|\x00")
# A longer word gets no place in the trie; it is walked alone.
LONGEST_IN_TRIE = 256
# Stretches of text that one Python worker remembers, about 200 bytes each, and pairs of tokens.
REMEMBERED = 650_000
REMEMBERED_PAIRS = 250_000
_FOREVER = 1 << 60
_loaded: dict[str, Encoder] = {}


def byte_of_character() -> dict[str, int]:
    """Vocabulary files write a byte as the character of its number if it can be seen, or else as the next one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Encoder:
    """Encodes and decodes with the vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        byte_of = byte_of_character()
        vocabulary = {token: i for token, i in content["model"]["vocab"].items()}
        self.text_of = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.id_of = {text: i for i, text in self.text_of.items()}
        self.length_of = {i: len(text) for i, text in self.text_of.items()}
        self.longest = max(self.length_of.values())
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.texts = np.full(max([*self.text_of, *self.special.values()]) + 1, b"", object)
        for i, text in [*self.text_of.items(), *((i, token.encode()) for token, i in self.special.items())]:
            self.texts[i] = text
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            made = vocabulary[left + right]
            if made in self.parts:
                raise ValueError("two merges make the same token; such a vocabulary isn't supported")
            self.rank[pair] = rank
            self.parts[made] = (*pair, rank)
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.found: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one side of ``token`` while it was built, each with the rank that ended it."""
        known = self.edges.get((token, side))
        if known is None:
            known, at, until = [], token, _FOREVER
            while True:
                known.append((at, until))
                if at not in self.parts:
                    break
                until = self.parts[at][2]
                at = self.parts[at][side]
            self.edges[token, side] = known
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens, merged from scratch, give these two tokens.

        They don't if, at some time, the token at the left one's end and the
        one at the right one's start would rather merge with each other.  Of
        equal merges the leftmost comes first.
        """
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) > REMEMBERED_PAIRS:
                self.fitting.clear()
            known, rank = True, self.rank
            starts = self._edge(right, 0)
            for a, a_until in self._edge(left, 1):
                for b, b_until in starts:
                    if (a, b) in rank and rank[a, b] < a_until and rank[a, b] <= b_until:
                        known = False
            self.fitting[left, right] = known
        return known

    def _last_token(self, tail: bytes, depth: int, last: list[int]) -> int:
        """The last token of a prefix of ``depth`` bytes that ends in ``tail``; ``last`` has those of shorter ones.

        Only one token fits, so the search starts with the likely ones: the
        token before, made longer by a byte, and that byte alone.
        """
        id_of, size = self.id_of, len(tail)
        before = depth - size
        if depth > 1:
            for k in (size - 1 - self.length_of[last[depth - 1]], size - 1):
                token = id_of.get(tail[k:]) if k >= 0 else None
                if token is not None and (before + k == 0 or self.fits(last[before + k], token)):
                    return token
        for k in range(size):
            token = id_of.get(tail[k:])
            if token is not None and (before + k == 0 or self.fits(last[before + k], token)):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def _back(self, last: list[int], depth: int) -> bytes:
        ids = []
        while depth:
            ids.append(last[depth])
            depth -= self.length_of[last[depth]]
        return struct.pack(f"<{len(ids)}I", *ids[::-1])

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The ids of each distinct word, packed as 32-bit integers."""
        encoded, root = {}, {}
        for word in words:
            if len(word) > LONGEST_IN_TRIE:
                encoded[word] = self._encode_long(word)
                continue
            node = root
            for byte in word:
                below = node.get(byte)
                if below is None:
                    below = node[byte] = {}
                node = below
            node[-1] = word
        last = [0] * (LONGEST_IN_TRIE + 1)
        waiting = [(root, 0, b"")]
        while waiting:
            node, depth, tail = waiting.pop()
            if depth:
                last[depth] = self._last_token(tail, depth, last)
            for byte, below in node.items():
                if byte < 0:
                    encoded[below] = self._back(last, depth)
                else:
                    waiting.append((below, depth + 1, (tail + bytes((byte,)))[-self.longest :]))
        return encoded

    def _encode_long(self, word: bytes) -> bytes:
        last = [0] * (len(word) + 1)
        for depth in range(1, len(word) + 1):
            last[depth] = self._last_token(word[max(0, depth - self.longest) : depth], depth, last)
        return self._back(last, len(word))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, packed as 32-bit integers; special tokens in a text become their ids."""
        stretches = [self._stretches(text or "") for text in texts]
        if len(self.found) > REMEMBERED:
            self.found.clear()
        new = {s: WORDS.findall(s) for s in set().union(*stretches).difference(self.found)}
        # A word is a stretch as well, so it is remembered as one.
        words = {w: w.encode("utf-8", "surrogatepass") for w in set().union(*new.values()).difference(self.found)}
        encoded = self.encode_words(words.values())
        self.found |= {w: encoded[b] for w, b in words.items()}
        for stretch, inside in new.items():
            if len(inside) != 1:
                self.found[stretch] = b"".join(map(self.found.__getitem__, inside))
        for token, i in self.special.items():
            self.found[token] = struct.pack("<I", i)
        for inside in stretches:
            yield b"".join(map(self.found.__getitem__, inside))

    def _stretches(self, text: str) -> list[str]:
        if any(token in text for token in self.special):
            parts = self.split.split(text)
            return [s for k, part in enumerate(parts) for s in ([part] if k % 2 else self._plain_stretches(part))]
        return self._plain_stretches(text)

    @staticmethod
    def _plain_stretches(text: str) -> list[str]:
        if _ODD_SPACING.search(text):
            return _STRETCHES.findall(text)
        return text.replace(" ", "\x00 ").split("\x00")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(self.texts[ids].tolist()).decode("utf-8", "replace")


def _encoder(path: str) -> Encoder:
    if path not in _loaded:
        _loaded[path] = Encoder(path)
    return _loaded[path]


def encode(rows: DataFrame, text: Column, path: str) -> DataFrame:
    """``rows`` with ``ids``, the token ids of the whole text, added.

    Null counts as empty, which has no ids.  An existing column called ``ids``
    is replaced.  ``path`` names a byte-level tokenizer file that every
    executor can read.
    """
    names = [c for c in rows.columns if c.lower() not in ("ids", "_text")]
    given = rows.select(text.alias("_text"), *[F.col(f"`{c}`") for c in names])
    schema = given.drop("_text").withColumn("ids", F.array().cast("array<int>")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            packed = list(_encoder(path).encode(batch.column(0).to_pylist()))
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], ids], names=[*batch.schema.names[1:], "ids"])

    return given.mapInArrow(add, schema)


def decode(rows: DataFrame, ids: Column, path: str) -> DataFrame:
    """``rows`` with ``decoded``, the text of the token ids, added; null counts as no ids."""
    names = [c for c in rows.columns if c.lower() not in ("decoded", "_ids")]
    given = rows.select(ids.alias("_ids"), *[F.col(f"`{c}`") for c in names])
    schema = given.drop("_ids").withColumn("decoded", F.lit("")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            none = np.zeros(0, np.int32)
            listed = (i.values.to_numpy() if i.is_valid else none for i in batch.column(0))
            texts = pa.array([_encoder(path).decode(i) for i in listed], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], names=[*batch.schema.names[1:], "decoded"])

    return given.mapInArrow(add, schema)
