"""Score texts with an n-gram language model kept as a weighted backoff automaton.

A state stands for the last words read.  It has an arc for each word that
followed them in the learned texts, weighted with the word's smoothed
log-probability there, and a failure arc to the state with one word less, weighted
with what the smoothing leaves for other words.  A text is read once from left to
right: where the state has no arc for the next word, the failure arcs are taken
until one has.

The model grows with the corpus and is never in one place.  Texts are dealt into
blocks.  A block asks for the n-grams that occur in it, packed in ranges of their
contexts' hashes; each range adds up the counts of all blocks and answers each
with the totals it asked for, in the same order.  So every block gets the part of
the automaton that its own texts can reach.  Contexts that follow each other very
often would fill a range, so they are split by the word that follows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import small_batches, written
from starmill.llm.words import mix, word_hashes

# Characters in a block, and n-grams in a range, on average.
BLOCK_LETTERS = 12_000_000
RANGE_GRAMS = 3_000_000
# A context with a larger share of all tokens than this is split, by a hash of the next word, into so many.
FREQUENT_SHARE = 1 / 500
SPLITS = 64
# A word is told from others that follow the same context by so many bits; of a million, one in two million is mistaken.
FOLLOWER_BITS = 40
_START, _END = np.uint64(0x51ED270B7F1A3C95), np.uint64(0xA24BAED4963EE407)
_STEP = np.uint64(0x9E3779B97F4A7C15)


# What the lowest two bits of a context's hash say: it is one word, part of a frequent word's followers, or longer.
_LONGER, _WORD, _WORD_PART = map(np.uint64, (0, 1, 2))


class Grams(NamedTuple):
    """All tokens of some texts: their hashes, the contexts of each length before them, and where each text's begin."""

    words: np.ndarray
    contexts: list[np.ndarray]
    begins: np.ndarray


def _marked(hashes: np.ndarray, kind: np.ndarray) -> np.ndarray:
    return (hashes & ~np.uint64(3)) | kind


def read_grams(texts: Sequence[str | None], order: int) -> Grams:
    """Tokens are a text's words and its end; the first word follows a start, which isn't a token."""
    found, begins = word_hashes(texts)
    begins = begins + np.arange(len(begins))
    inside = np.ones(begins[-1], bool)
    inside[begins[1:] - 1] = False
    words = np.full(len(inside), _END)
    words[inside] = found
    contexts = []
    for length in range(1, order):
        earlier = np.full(len(words), _START)
        earlier[1:] = contexts[-1][:-1] if contexts else words[:-1]
        earlier[begins[:-1]] = _START
        contexts.append(_marked(earlier, _WORD) if length == 1 else _marked(mix(earlier * _STEP + contexts[0]), _LONGER))
    return Grams(words, contexts, begins)


def parts_of(frequent: np.ndarray) -> np.ndarray:
    """The contexts into which each frequent one is split, a row for each."""
    parts = mix(frequent[:, None] + np.arange(1, SPLITS + 1, dtype=np.uint64) * _STEP)
    return _marked(parts, np.where(frequent & np.uint64(3) == _WORD, _WORD_PART, _LONGER)[:, None])


def _split(contexts: np.ndarray, words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """``contexts`` with frequent ones (sorted) replaced by the part that holds the word after them."""
    if not len(frequent):
        return contexts
    at = np.minimum(np.searchsorted(frequent, contexts), len(frequent) - 1)
    part = parts_of(frequent)[at, (mix(words) % np.uint64(SPLITS)).astype(int)]
    return np.where(frequent[at] == contexts, part, contexts)


class Asked(NamedTuple):
    """The distinct contexts and n-grams of a block, sorted: each n-gram's context and follower, and each token's n-grams."""

    contexts: np.ndarray
    owners: np.ndarray
    followers: np.ndarray
    gram_of: np.ndarray


def ask(grams: Grams, frequent: np.ndarray) -> Asked:
    """What a block has to know; of frequent contexts it asks for all parts, as their counts belong together."""
    words = np.tile(grams.words, len(grams.contexts))
    before = _split(np.concatenate(grams.contexts), words, frequent)
    contexts, owner = np.unique(np.concatenate([before, parts_of(frequent).ravel()]), return_inverse=True)
    bits = np.uint64(FOLLOWER_BITS)
    distinct, gram_of = np.unique((owner[: len(before)].astype(np.uint64) << bits) | (mix(words) >> (np.uint64(64) - bits)), return_inverse=True)
    return Asked(contexts, (distinct >> bits).astype(np.int64), distinct & ((np.uint64(1) << bits) - np.uint64(1)), gram_of.reshape(len(grams.contexts), -1))


def packed(numbers: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each number, compressed with all lowest bytes first, as most numbers are small."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), 1)


def unpacked(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :width] = planes.T
    return numbers.view("<u8").ravel()


# Bytes of the numbers that travel: contexts (as steps from one to the next), followers, and counts.
CONTEXT_BYTES, FOLLOWER_BYTES, COUNT_BYTES = 8, FOLLOWER_BITS // 8, 5


def _requests(block: int, asked: Asked, learned: np.ndarray, ranges: int) -> pa.Table:
    """One row for each range of contexts; ``learned`` counts a block's own learned occurrences of its n-grams."""
    edges = np.searchsorted(asked.contexts, np.array([(k << 64) // ranges for k in range(ranges)], np.uint64))
    rows = []
    for k, (low, high) in enumerate(zip(edges, [*edges[1:], len(asked.contexts)])):
        if low < high:
            first, last = np.searchsorted(asked.owners, (low, high))
            steps = np.diff(asked.contexts[low:high], prepend=np.uint64(0))
            sizes = np.bincount(asked.owners[first:last] - low, minlength=high - low)
            rows.append((k, packed(steps, CONTEXT_BYTES), packed(sizes, COUNT_BYTES), packed(asked.followers[first:last], FOLLOWER_BYTES), packed(learned[first:last], COUNT_BYTES)))
    names = ["part", "contexts", "sizes", "followers", "learned"]
    columns = dict(zip(names, zip(*rows)))
    return pa.table({"block": pa.array([block] * len(rows), pa.int32()), "part": pa.array(columns["part"], pa.int32()), **{n: pa.array(columns[n], pa.binary()) for n in names[1:]}})


def _answers(requests: pa.Table) -> pa.Table:
    """Totals over all blocks for each request of a range, and in a row without block what the range adds to the corpus."""
    asked = {name: requests.column(name).to_pylist() for name in requests.column_names}
    contexts = [np.cumsum(unpacked(c, CONTEXT_BYTES), dtype=np.uint64) for c in asked["contexts"]]
    distinct, context_of = np.unique(np.concatenate(contexts), return_inverse=True)
    owners = np.repeat(context_of, np.concatenate([unpacked(s, COUNT_BYTES) for s in asked["sizes"]]).astype(np.int64))
    followers = [unpacked(f, FOLLOWER_BYTES) for f in asked["followers"]]
    grams, gram_of = np.unique((owners.astype(np.uint64) << np.uint64(FOLLOWER_BITS)) | np.concatenate(followers), return_inverse=True)
    counts = np.bincount(gram_of, np.concatenate([unpacked(c, COUNT_BYTES) for c in asked["learned"]]), len(grams))
    owner = (grams >> np.uint64(FOLLOWER_BITS)).astype(np.int64)
    totals, novel = np.bincount(owner, counts, len(distinct)), np.bincount(owner, counts > 0, len(distinct))
    kind = distinct & np.uint64(3)
    corpus = [totals[(kind == _WORD) | (kind == _WORD_PART)].sum(), ((kind == _WORD) & (totals > 0)).sum(), (counts == 1).sum(), (counts == 2).sum()]
    rows, at, gram_at = [(None, None, *map(int, corpus), None, None, None)], 0, 0
    for block, part, own, own_grams in zip(asked["block"], asked["part"], contexts, followers):
        which, which_grams = context_of[at : at + len(own)], gram_of[gram_at : gram_at + len(own_grams)]
        rows.append((block, part, *[None] * 4, packed(totals[which], COUNT_BYTES), packed(novel[which], COUNT_BYTES), packed(counts[which_grams], COUNT_BYTES)))
        at, gram_at = at + len(own), gram_at + len(own_grams)
    kinds = [pa.int32()] * 2 + [pa.int64()] * 4 + [pa.binary()] * 3
    names = ["block", "part", "tokens", "words", "ones", "twos", "totals", "novel", "counts"]
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, zip(*rows), kinds)})


class Automaton(NamedTuple):
    """The part of the model that a block's texts can reach.

    For each context length, from the shortest: whether each token has an arc
    from the state before it, that arc's weight, and the weight of the state's
    failure arc.  ``roots`` has the weights of the arcs from the state without
    words, ``known`` whether a token was learned at all.
    """

    arcs: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    roots: np.ndarray
    known: np.ndarray


def build_automaton(grams: Grams, asked: Asked, totals: np.ndarray, novel: np.ndarray, counts: np.ndarray, frequent: np.ndarray, corpus: Sequence[int]) -> Automaton:
    """Smooth by absolute discounting: each n-gram's count gives up a part, which the shorter context's weights share out."""
    tokens, words, ones, twos = corpus
    parts = np.searchsorted(asked.contexts, parts_of(frequent))
    totals[parts], novel[parts] = totals[parts].sum(axis=1, keepdims=True), novel[parts].sum(axis=1, keepdims=True)
    learned_parts = (totals[parts[:, 0]] > 0) & (frequent & np.uint64(3) == _WORD) if len(frequent) else np.zeros(0, bool)
    # The start was counted as a word; the end, which was not, is as frequent.
    words = words + int(learned_parts.sum())
    own = _marked(np.where(grams.words == _END, _START, grams.words), _WORD)
    own = _split(own, np.zeros(len(own), np.uint64), frequent)
    seen = totals[np.searchsorted(asked.contexts, own)]
    chance = (seen + 0.5) / (tokens + 0.5 * (words + 1))
    roots, arcs, discount = np.log10(chance), [], (ones + 1) / (ones + 2 * twos + 2)
    for gram_of in asked.gram_of:
        count, state = counts[gram_of], asked.owners[gram_of]
        total = np.maximum(totals[state], 1)
        rest = np.where(totals[state] > 0, discount * novel[state] / total, 1.0)
        chance = np.maximum(count - discount, 0) / total + rest * chance
        arcs.append((count > 0, np.log10(chance), np.log10(rest)))
    return Automaton(arcs, roots, seen > 0)


def walk(automaton: Automaton) -> np.ndarray:
    """The weight of each token, read after the ones before it.

    The state before a token is the longest context there, so the walk through
    all texts takes its steps together: tokens without an arc fail over to the
    next shorter state.
    """
    weight, waiting = np.zeros(len(automaton.roots)), np.ones(len(automaton.roots), bool)
    for has_arc, arc, failure in reversed(automaton.arcs):
        weight += waiting * np.where(has_arc, arc, failure)
        waiting &= ~has_arc
    return weight + waiting * automaton.roots


def _frequent_contexts(texts: DataFrame, order: int) -> tuple[int, int, np.ndarray]:
    """Characters and tokens of all texts, and every context before more than twice FREQUENT_SHARE of the tokens.

    A context with such a share has at least FREQUENT_SHARE in some batches,
    which report it; at most one for each FREQUENT_SHARE adds up to that much.
    """

    def count(batches):
        for batch in small_batches(batches, 2000):
            texts = batch.column(0).to_pylist()
            grams = read_grams(texts, order)
            contexts, times = np.unique(np.concatenate(grams.contexts), return_counts=True)
            often = times >= FREQUENT_SHARE * len(grams.words)
            found = [None, *contexts[often].view(np.int64).tolist()], [len(grams.words), *times[often].tolist()]
            size = [sum(len(t or "") for t in texts), *[0] * int(often.sum())]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*found, size)], names=["context", "times", "size"])

    counted = texts.select("text").mapInArrow(count, "context long, times long, size long")
    sums = written(counted.groupBy("context").agg(F.sum("times").alias("times"), F.sum("size").alias("size")), "contexts")
    total = sums.where("context is null").first()
    if total is None:
        return 0, 0, np.zeros(0, np.uint64)
    often = sums.where("context is not null").where(F.col("times") >= FREQUENT_SHARE * total["times"]).select("context").collect()
    return total["size"], total["times"], np.sort(np.array([r[0] for r in often], np.int64).view(np.uint64))


def score_texts(rows: DataFrame, id_column: str, text: Column, learn: Column, order: int = 2) -> DataFrame:
    """Log10-probability of every text under an n-gram model of those where ``learn`` is true.

    Columns: ``id``; ``learned``; ``n_tokens``, the words and the end;
    ``n_known``, those that were learned; ``train_tokens``, all learned tokens;
    ``score``; and ``base_score``, what the tokens' own frequencies give
    without context.  Words are runs of characters other than ASCII white space,
    with A-Z lower-cased.  ``order`` is the length of the longest n-grams, 2 or
    more; each further word costs about as much shuffled data again.

    Null texts are empty: just an end.  A null ``learn`` counts as false, ids
    may be null or repeat, and other columns don't matter.  If nothing is
    learned, all words are equally unlikely.
    """
    given = rows.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    size, tokens, frequent = _frequent_contexts(given, order)
    blocks, ranges = size // BLOCK_LETTERS + 1, tokens * (order - 1) // RANGE_GRAMS + 1
    dealt = given.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def request(texts: pa.Table) -> pa.Table:
        grams = read_grams(texts.column("text").to_pylist(), order)
        asked = ask(grams, frequent)
        learned = np.repeat(texts.column("learned").to_numpy(), np.diff(grams.begins))
        counts = np.bincount(asked.gram_of.ravel(), np.tile(learned, order - 1), len(asked.owners))
        return _requests(texts.column("block")[0].as_py(), asked, counts, ranges)

    requests = dealt.groupBy("block").applyInArrow(request, "block int, part int, contexts binary, sizes binary, followers binary, learned binary")
    answers = written(
        requests.groupBy("part").applyInArrow(_answers, "block int, part int, tokens long, words long, ones long, twos long, totals binary, novel binary, counts binary"), "n-grams"
    )
    corpus = [n or 0 for n in answers.agg(*[F.sum(c) for c in ("tokens", "words", "ones", "twos")]).first()]

    def score(texts: pa.Table, answered: pa.Table) -> pa.Table:
        grams = read_grams(texts.column("text").to_pylist(), order)
        asked = ask(grams, frequent)
        answered = answered.sort_by("part")
        totals, novel, counts = (np.concatenate([unpacked(a, COUNT_BYTES) for a in answered.column(c).to_pylist()]).astype(float) for c in ("totals", "novel", "counts"))
        automaton = build_automaton(grams, asked, totals, novel, counts, frequent, corpus)
        sums = [np.add.reduceat(x, grams.begins[:-1]) for x in (walk(automaton), automaton.roots, automaton.known.astype(np.int64))]
        return pa.table({"id": texts.column("id"), "learned": texts.column("learned"), "n_tokens": np.diff(grams.begins), "n_known": sums[2],
                         "train_tokens": np.full(len(texts), corpus[0]), "base_score": sums[1], "score": sums[0]})

    kind = given.schema["id"].dataType.simpleString()
    schema = f"id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(answers.where("block is not null").groupBy("block")).applyInArrow(score, schema)
