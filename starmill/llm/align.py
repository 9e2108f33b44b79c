"""Align two tokenizers' ids over a corpus with inverted bitmaps.

Both tokenizers cut a text's bytes; where a token of each ends at the same
byte, the two are linked.  Documents are numbered in blocks.  Each pair of ids
linked in a block has a posting there: a compressed bitmap of the documents that
hold the pair, and further bitmaps, one for each binary digit of how many more
links a document has of it.  Blocks don't overlap, so the union of a pair's
bitmaps is as large as they are together, and population counts give the number
of its documents and links in the corpus.  The postings then carry each pair's
score back to the documents.

A pair has one row for each block, however frequent it is.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.bpe import byte_of_character
from starmill.llm.tables import small_batches, written

BLOCK_DOCUMENTS = 4096
BITMAP_BYTES = BLOCK_DOCUMENTS // 8
# Links that a block holds at most before it ends early, which bounds a task's memory.
BLOCK_LINKS = 4_000_000
# How byte-level tokenizers of this kind split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters outside these ranges got their classes in later versions of Unicode, on which libraries differ.
_UNSETTLED = re.compile("[^\x00-ɏЀ-ӿ‐-‧‰-⁞ぁ-ゔァ-ヺ一-龥]")
_POSITION = np.uint64(BLOCK_DOCUMENTS - 1)
_loaded: dict[tuple[str, str], Aligner] = {}


class ByteLevel:
    """A byte-level tokenizer file, read by two libraries that agree on settled characters; the faster one goes first."""

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True
        self.exact.no_padding()
        self.exact.no_truncation()
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        special = {t["content"] for t in content["added_tokens"]}
        byte_of = byte_of_character()
        ids = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.texts = np.full(self.exact.get_vocab_size(), b"", object)
        for text, i in ids.items():
            self.texts[i] = text
        made = [text for text, i in sorted(ids.items(), key=lambda item: item[1]) if len(text) > 1]
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in content["model"]["merges"]]
        if made != [bytes(byte_of[c] for c in m) for m in merged]:
            raise ValueError(f"{path}: ids don't follow the order of merges")
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if _UNSETTLED.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class Pieces:
    """A piece tokenizer file, which puts a space before each text."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.texts = np.full(self.model.get_piece_size(), b"", object)
        for i in range(len(self.texts)):
            piece = self.model.id_to_piece(i)
            self.texts[i] = bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()


class Encoded(NamedTuple):
    """Token ids of several texts one after the other, and where each text's begin."""

    ids: np.ndarray
    begins: np.ndarray


class Aligner:
    """Encodes texts with both tokenizers and links their tokens."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.a, self.b = ByteLevel(path_a), Pieces(path_b)
        self.lengths = [np.array([len(t) for t in side.texts]) for side in (self.a, self.b)]
        # An id within its group, and as the last of its side's ids there.
        self.names = np.array(
            [f"{i}{mark}" for side, last in ((self.a, "|"), (self.b, ";")) for i in range(len(side.texts)) for mark in (",", last)], object
        )

    def encode(self, texts: list[str | None]) -> tuple[Encoded, Encoded]:
        """Both sides' ids; a text that either side doesn't give back byte by byte has none."""
        both = [], []
        for text, pieces in zip(texts, self.b.model.encode([t or "" for t in texts], num_threads=1)):
            spaced = f" {text or ''}"
            whole, ids = spaced.encode(), [np.array(i, np.int32) for i in (self.a.encode(spaced) if text else [], pieces)]
            same = all(b"".join(side.texts[i].tolist()) == whole for side, i in zip((self.a, self.b), ids))
            for found, i in zip(both, ids):
                found.append(i if same else i[:0])
        return tuple(Encoded(np.concatenate([*ids, np.zeros(0, np.int32)]), np.cumsum([0, *map(len, ids)])) for ids in both)

    def align(self, a: Encoded, b: Encoded) -> tuple[np.ndarray, np.ndarray]:
        """For each token whether one of the other side ends where it does."""
        ends = [np.cumsum(lengths[side.ids]) for lengths, side in zip(self.lengths, (a, b))]
        total = int(ends[0][-1]) + 1 if len(ends[0]) else 1
        shared = []
        for own, other in (ends, ends[::-1]):
            marks = np.zeros(total, bool)
            marks[other] = True
            shared.append(marks[own])
        return shared[0], shared[1]

    def groups(self, a: Encoded, b: Encoded, shared_a: np.ndarray, shared_b: np.ndarray) -> list[str]:
        """Each text's groups of aligned ids, written ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = (np.cumsum(shared) - shared for shared in (shared_a, shared_b))
        # A group's ids of the second side follow all ids of the first side up to its end, and the other way round.
        before_a = np.concatenate(([0], np.flatnonzero(shared_b) + 1))[group_a]
        before_b = (np.flatnonzero(shared_a) + 1)[group_b]
        codes = np.empty(len(a.ids) + len(b.ids), np.int64)
        codes[np.arange(len(a.ids)) + before_a] = 2 * a.ids + shared_a
        codes[np.arange(len(b.ids)) + before_b] = 2 * (b.ids + len(self.a.texts)) + shared_b
        begins = a.begins + b.begins
        return ["".join(self.names[codes[low:high]].tolist())[:-1] for low, high in zip(begins[:-1], begins[1:])]


def _aligner(path_a: str, path_b: str) -> Aligner:
    if (path_a, path_b) not in _loaded:
        _loaded[path_a, path_b] = Aligner(path_a, path_b)
    return _loaded[path_a, path_b]


def packed_bitmaps(places: np.ndarray, begins: np.ndarray) -> pa.Array:
    """A bitmap of each run of sorted places: the places themselves if they take less space than a bit for every place."""
    counts = np.diff(np.append(begins, len(places)))
    dense = 2 * counts >= BITMAP_BYTES
    sizes = np.where(dense, BITMAP_BYTES, 2 * counts)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    data = np.zeros(int(offsets[-1]), np.uint8)
    listed = np.repeat(~dense, counts)
    data[np.repeat(~dense, sizes)] = places[listed].astype("<u2").view(np.uint8)
    for k in np.flatnonzero(dense):
        bits = np.zeros(BLOCK_DOCUMENTS, bool)
        bits[places[begins[k] : begins[k] + counts[k]]] = True
        data[offsets[k] : offsets[k + 1]] = np.packbits(bits, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def unpacked_bitmaps(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All places of several bitmaps, and which bitmap each belongs to."""
    found = []
    for bitmap in bitmaps.to_pylist():
        if len(bitmap) == BITMAP_BYTES:
            found.append(np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")))
        else:
            found.append(np.frombuffer(bitmap, "<u2"))
    return np.concatenate([*found, np.zeros(0, int)]).astype(np.int64), np.repeat(np.arange(len(found)), [len(f) for f in found])


def _population(bitmap: Column) -> Column:
    """Places in a packed bitmap."""
    size = F.octet_length(bitmap)
    return F.when(size == BITMAP_BYTES, F.bitmap_count(bitmap)).otherwise((size / 2).cast("long"))


def _postings(links: np.ndarray) -> list[pa.Array]:
    """Postings of a block from its links, each a pair of ids times BLOCK_DOCUMENTS plus the document's place.

    Returns columns: the pair, its documents, and a list of the bitmaps of
    each further link's binary digits.
    """
    held, times = np.unique(links, return_counts=True)
    pairs, places, more = held // np.uint64(BLOCK_DOCUMENTS), (held & _POSITION).astype(np.int64), times - 1
    begins = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1]))) if len(pairs) else np.zeros(0, int)
    order = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(pairs))))
    digits = [(order[has], np.full(int(has.sum()), k), places[has]) for k in range(int(more.max(initial=0)).bit_length()) if (has := (more >> k) & 1 == 1).any()]
    owner, digit, place = (np.concatenate([np.zeros(0, int), *part]) for part in zip(*digits)) if digits else (np.zeros(0, int),) * 3
    sort = np.lexsort((place, digit, owner))
    owner, digit, place = owner[sort], digit[sort], place[sort]
    starts = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (digit[1:] != digit[:-1])))) if len(owner) else np.zeros(0, int)
    planes = pa.StructArray.from_arrays([pa.array(digit[starts].astype(np.int32)), packed_bitmaps(place, starts)], names=["digit", "documents"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[starts], np.arange(len(begins) + 1)).astype(np.int32)), planes)
    return [pa.array(pairs[begins].astype(np.int64)), packed_bitmaps(places, begins), lists]


class Alignment(NamedTuple):
    """What :func:`align_tokenizers` finds for each document, and for each pair of ids."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(rows: DataFrame, id_column: str, text: Column, path_a: str, path_b: str, hash_groups: bool = False) -> Alignment:
    """Link the tokens of a byte-level tokenizer (a) and a piece tokenizer (b) in all texts.

    ``documents`` has a row for each of ``rows``: ``id``; ``n_a`` and ``n_b``
    tokens; ``n_groups``, the parts between bytes where tokens of both end;
    ``n_links``; ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``, or with
    ``hash_groups`` their SHA-256, as they take several times the text's
    space; ``count_sum``, the sum over its links of how often the pair is linked
    in the corpus; and ``n_best``, its links whose pair is the most frequent
    of its second id, ties included.

    ``pairs`` has ``a``, ``b``, the ``documents`` and ``links`` that hold the
    pair, and whether it is the ``best`` of ``b``.

    Null and empty texts, and texts that the tokenizers don't give back byte
    by byte with a space before them, have no tokens: zeros, and empty groups.
    Ids may be null or repeat, and other columns don't matter.  Every executor
    must be able to read both tokenizer files.
    """
    given = rows.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"), F.spark_partition_id().alias("part"))
    kind = given.schema["id"].dataType.simpleString()
    counts = ("n_a", "n_b", "n_groups")
    posting_kinds = [pa.int64(), pa.binary(), pa.list_(pa.struct([("digit", pa.int32()), ("documents", pa.binary())]))]
    names = ["block", "place", "id", *counts, "groups", "pair", "documents", "more"]

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, place, waiting, size = None, 0, [], 0

        def closed() -> Iterator[pa.RecordBatch]:
            columns = _postings(np.concatenate([*waiting, np.zeros(0, np.uint64)]))
            n = len(columns[0])
            nothing = [pa.nulls(n, k) for k in (pa.int32(), id_kind, *[pa.int64()] * 3, pa.string())]
            whole = pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), *nothing, *columns], names=names)
            for at in range(0, n, 10_000):
                yield whole.slice(at, 10_000)

        for batch in small_batches(batches, 256):
            aligner, id_kind = _aligner(path_a, path_b), batch.schema.field(0).type
            if block is None:
                block = batch.column(2)[0].as_py() << 32
            if place + batch.num_rows > BLOCK_DOCUMENTS or size > BLOCK_LINKS:
                yield from closed()
                block, place, waiting, size = block + 1, 0, [], 0
            a, b = aligner.encode(batch.column(1).to_pylist())
            shared_a, shared_b = aligner.align(a, b)
            groups = aligner.groups(a, b, shared_a, shared_b)
            if hash_groups:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            linked = np.concatenate(([0], np.cumsum(shared_a)))[a.begins]
            places = np.arange(place, place + batch.num_rows)
            pairs = a.ids[shared_a].astype(np.uint64) * np.uint64(len(aligner.b.texts)) + b.ids[shared_b].astype(np.uint64)
            # A batch's links are added up when the block ends.
            waiting.append(pairs * np.uint64(BLOCK_DOCUMENTS) + np.repeat(places, np.diff(linked)).astype(np.uint64))
            size += len(pairs)
            found = [pa.array(np.diff(x).astype(np.int64)) for x in (a.begins, b.begins, linked)]
            nothing = [pa.nulls(batch.num_rows, k) for k in posting_kinds]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(batch.num_rows, block)), pa.array(places.astype(np.int32)), batch.column(0), *found, pa.array(groups, pa.string()), *nothing], names=names
            )
            place += batch.num_rows
        if waiting:
            yield from closed()

    schema = f"block long, place int, id {kind}, n_a long, n_b long, n_groups long, groups string, pair long, documents binary, more array<struct<digit:int,documents:binary>>"
    inverted = written(given.mapInArrow(invert, schema), "alignments")
    postings = inverted.where("pair is not null")
    further = F.aggregate("more", F.lit(0).cast("long"), lambda total, plane: total + _population(plane["documents"]) * F.pow(F.lit(2), plane["digit"]).cast("long"))
    held = _population(F.col("documents"))
    totals = postings.select("pair", held.alias("held"), (held + further).alias("links")).groupBy("pair").agg(F.sum("held").alias("documents"), F.sum("links").alias("links"))
    size_b = _vocabulary_size(path_b)
    b = F.col("pair") % size_b
    totals = written(totals.withColumn("b", b), "pairs")
    highest = totals.groupBy("b").agg(F.max("links").alias("highest"))
    scored = totals.join(highest, "b").select("pair", "b", "documents", "links", (F.col("links") == F.col("highest")).alias("best"))
    scores = _document_scores(postings.join(scored.select("pair", "links", "best"), "pair"))
    documents = (
        inverted.where("place is not null")
        .join(scores, ["block", "place"], "left")
        .select("id", *counts, F.col("n_groups").alias("n_links"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups")
    )
    pairs = scored.select(((F.col("pair") - F.col("b")) / size_b).cast("int").alias("a"), F.col("b").cast("int").alias("b"), "documents", "links", "best")
    return Alignment(documents, pairs)


def _vocabulary_size(path: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path).get_piece_size()


def _document_scores(postings: DataFrame) -> DataFrame:
    """(block, place, n_best, count_sum): the scores that its postings return to each document."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sums = None, np.zeros((2, BLOCK_DOCUMENTS), np.int64)

        def closed() -> pa.RecordBatch:
            places = np.flatnonzero(sums[1])
            columns = [np.full(len(places), block), places.astype(np.int32), sums[0, places], sums[1, places]]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["block", "place", "n_best", "count_sum"])

        for batch in batches:
            blocks = batch.column("block").to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], blocks[1:] != blocks[:-1]))) if len(blocks) else []
            for low, high in zip(starts, [*starts[1:], len(blocks)]):
                if blocks[low] != block:
                    if block is not None:
                        yield closed()
                    block, sums[:] = int(blocks[low]), 0
                part = batch.slice(low, high - low)
                scores = np.stack([part.column("best").to_numpy(zero_copy_only=False).astype(np.int64), part.column("links").to_numpy()])
                planes = part.column("more")
                digits, owners = planes.flatten(), np.repeat(np.arange(len(planes)), planes.value_lengths().to_numpy())
                weight = np.left_shift(1, digits.field("digit").to_numpy().astype(np.int64))
                for bitmaps, owner, times in ((part.column("documents"), np.arange(len(planes)), np.ones(len(planes), np.int64)), (digits.field("documents"), owners, weight)):
                    places, which = unpacked_bitmaps(bitmaps)
                    for k in (0, 1):
                        np.add.at(sums[k], places, scores[k, owner[which]] * times[which])
        if block is not None:
            yield closed()

    together = postings.select("block", "documents", "more", "links", "best").repartition("block").sortWithinPartitions("block")
    return together.mapInArrow(add, "block long, place int, n_best long, count_sum long")
