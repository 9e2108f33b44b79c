"""Vectorised word and shingle hashes of a batch of texts.

Texts are handled as UTF-8 bytes.  A word is a maximal run of bytes other
than ASCII white space, with A-Z lower-cased; on request, runs of ASCII
punctuation are words of their own.  All words of a batch are hashed at once: with ``H`` the running sum of ``byte * P**position`` modulo
2**64, the difference of ``H`` at a word's ends, divided by ``P**start`` (P is
odd, so it has an inverse), depends on the word alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_P = 0x9E3779B97F4A7C15 | 1
_P_INVERSE = pow(_P, -1, 1 << 64)
# Kinds of bytes: white space, punctuation, the rest.  A word holds one kind.
_WORDS = np.ones(256, np.int8)
_WORDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_MARKS = _WORDS.copy()
_MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2
# Byte values after lower-casing, moved up by one so that no byte counts as nothing.
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[65:91] += np.uint64(32)

# Text bytes hashed at once; the working arrays take about 40 bytes for each.
CHUNK_BYTES = 1 << 20

_powers = {base: np.ones(1, np.uint64) for base in (_P, _P_INVERSE)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * _powers_of(_P, len(data)), out=sums[1:])
    hashed = (sums[ends] - sums[starts]) * _powers_of(_P_INVERSE, len(data) + 1)[starts]
    return mix(hashed + (ends - starts).astype(np.uint64))


def word_hashes(texts: Sequence[str | None], marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's begin.

    The second array has one more entry than there are texts.  Null counts as
    empty.  ``marks`` sets punctuation apart.  Long batches are worked through
    in pieces of about ``CHUNK_BYTES`` that end between words, so memory
    follows the piece and the output.
    """
    joined = "\n".join(t or "" for t in texts).encode("utf-8", "surrogatepass")
    lengths = np.fromiter((len(t.encode("utf-8", "surrogatepass")) if t else 0 for t in texts), np.int64, len(texts))
    firsts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(lengths + 1, out=firsts[1:])
    data = np.frombuffer(joined, np.uint8)
    kind_of = _MARKS if marks else _WORDS
    hashes, begins = [], []
    for low, high in _pieces(data):
        part = data[low:high]
        kinds = np.concatenate(([0], kind_of[part], [0])).astype(np.int8)
        edges = np.flatnonzero(kinds[1:] != kinds[:-1])
        starts, ends = edges[kinds[1:][edges] > 0], edges[kinds[:-1][edges] > 0]
        hashes.append(_hash_words(part, starts, ends))
        begins.append(starts + low)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), firsts)


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    low = 0
    while low < len(data):
        high = min(low + CHUNK_BYTES, len(data))
        while high < len(data):
            spaces = np.flatnonzero(_WORDS[data[high : high + 4096]] == 0)
            if len(spaces):
                high += int(spaces[0])
                break
            high = min(high + 4096, len(data))
        yield low, high
        low = high


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, sorted, of each run of ``size`` words of one text.

    A text with fewer words has its whole sequence as its one shingle; one
    without words has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    joined = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        joined = mix(joined * np.uint64(_P)) + words[k : len(words) - size + 1 + k]
    return np.unique(mix(joined + np.uint64(size)))
