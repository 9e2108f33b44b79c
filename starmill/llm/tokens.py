"""Token ids of whole texts, cut into pieces for training sequences.

Ids are packed as little-endian unsigned 32-bit integers, the layout in which
training files store them.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Callable, Iterator
from itertools import compress
from operator import add
from string import punctuation

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import small_batches

ID_BYTES = 4
# Words whose ids one Python worker remembers; about 200 bytes each.
REMEMBERED_WORDS = 1_000_000
# Words tokenized in one call; few, as the results take much more memory than the ids.
WORDS_AT_ONCE = 500
# Python splits words at these control characters, a tokenizer doesn't.
_CONTROLS = "\x1c\x1d\x1e\x1f"
_loaded: dict[str, WordTokenizer] = {}


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_composed(text: str) -> bool:
    """Whether a tokenizer's composing and lower-casing change ``text`` letter by letter, as ``lower`` does."""
    return text.isascii() or (
        "Σ" not in text and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", text.lower())
    )


class WordTokenizer:
    """A tokenizer that drops white space and splits letters from punctuation.

    What it makes of a word doesn't depend on the words around it, so each
    distinct word is tokenized once and its ids are remembered.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.lowers = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("Aa") == "aa"
        self.found: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        split = [text.split(" ") if any(c in text for c in _CONTROLS) else text.split() for text in (t or "" for t in texts)]
        words = set().union(*split)
        if len(self.found) > REMEMBERED_WORDS:
            # Frequent words are in this batch as well, and stay.
            self.found = {word: self.found[word] for word in words if word in self.found}
        self._learn(words.difference(self.found))
        for words in split:
            yield b"".join(map(self.found.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        given, others = list(words), []
        together = " ".join(given)
        if not _is_composed(together):
            others = [word for word in given if not _is_composed(word)]
            given = list(words.difference(others))
            together = " ".join(given)
        # A word of letters with marks at its end is the word and the marks; its case may not matter.
        bases = together.lower().split(" ") if self.lowers else given
        stems = [base.rstrip(punctuation) for base in bases]
        letters = set(filter(str.isalpha, stems))
        others += [word for word, stem in zip(given, stems) if stem not in letters]
        marked = [word != stem and stem in letters for word, stem in zip(given, stems)]
        marks = [base[len(stem) :] for base, stem in compress(zip(bases, stems), marked)]
        self._tokenize(letters, self._encode_letters)
        self._tokenize(set(marks).union(others), self._encode_each)
        find = self.found.__getitem__
        ids = map(add, map(find, compress(stems, marked)), map(find, marks))
        self.found.update(zip(compress(given, marked), list(ids)))

    def _tokenize(self, words: set[str], encode: Callable[[list[str]], list[bytes]]) -> None:
        new = list(words.difference(self.found))
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at : at + WORDS_AT_ONCE]
            self.found.update(zip(some, encode(some)))

    def _encode_each(self, words: list[str]) -> list[bytes]:
        return [packed(encoding.ids) for encoding in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, from one text that holds them all: a call costs more than a word."""
        encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, word_of = packed(encoding.ids), encoding.word_ids
        ends = [k * ID_BYTES for k in range(1, len(word_of)) if word_of[k] != word_of[k - 1]] + [len(ids)]
        if len(ends) != len(words):
            return self._encode_each(words)
        return [ids[start:end] for start, end in zip([0, *ends], ends)]


def pieces(rows: DataFrame, id_column: str, text: Column, path: str, end_id: int, capacity: int) -> DataFrame:
    """(id, piece, start, ids) for every text: its token ids and ``end_id`` after them.

    Only a text of more than ``capacity`` ids is cut, into pieces of that many;
    the last may be shorter.  ``piece`` counts from 0, and ``start`` is the
    number of the text's ids before the piece.  Null counts as empty, which
    leaves ``end_id`` alone.  ``path`` names a tokenizer file that every
    executor can read.
    """
    name = rows.select(F.col(f"`{id_column}`")).schema[0]
    if name.name.lower() in ("piece", "start", "ids"):
        raise ValueError(f"{name.name} names both the id and an added column")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _loaded:
            _loaded[path] = WordTokenizer(path)
        last, step = packed([end_id]), capacity * ID_BYTES
        for batch in small_batches(batches):
            row, piece, start, ids = [], [], [], []
            for k, encoded in enumerate(_loaded[path].encode(batch.column(1).to_pylist())):
                encoded += last
                for n, at in enumerate(range(0, len(encoded), step)):
                    row.append(k)
                    piece.append(n)
                    start.append(at // ID_BYTES)
                    ids.append(encoded[at : at + step])
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[name.name, "piece", "start", "ids"])

    given = rows.select(F.col(f"`{id_column}`"), text.alias("_text"))
    return given.mapInArrow(cut, f"`{name.name}` {name.dataType.simpleString()}, piece int, start long, ids binary")
