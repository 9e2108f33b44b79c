"""Find texts whose sets of word shingles are nearly equal, by chosen paths.

Each distinct set gets a sketch: the smallest hash at each of many positions,
cut to one byte.  Two sets agree at a position about as often as their Jaccard
similarity says.  A tree starts with all sets in one node and branches by what
they have at positions that the node's own hash selects, 1/threshold positions
on average, so that a pair at the threshold stays together in one branch on
average.  Branching ends at nodes with few sets, which are compared
exhaustively.  Independent trees are repeated until a pair at the threshold
meets with the wanted probability.  A node that stays large holds sets that are
alike; it is compared exhaustively as well, in blocks.

The comparison of sketches proposes links, and the full sets confirm them.
Texts that a chain of confirmed links joins form a component, so most links in
a group of copies are redundant.  First only the most similar pairs are
confirmed that would join a node's members.  Members that may still be linked
to another component then meet again in their nodes, with their full sets, and
each node returns no more links than it takes to join them.  So what is written
and shuffled grows with the number of members, not with that of their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.components import connected_components
from starmill.llm.tables import possibly_among, small_batches, written
from starmill.llm.words import mix, shingle_hashes, word_hashes

POSITIONS = 256
# Sets in a node that are compared without further branching, and in a block of a node that stays large.
NODE_SETS = 256
BLOCK_SETS = 1024
# Long texts count as several sets: one for each so many shingles of a node.  This bounds a node's memory.
SET_SHINGLES = 4096
# Shingles that more of a node's members share are counted by a matrix product, the others pair by pair.
RARE = 32
# Levels that a tree may grow beyond those its size calls for.
EXTRA_LEVELS = 4
RECALL = 0.999
# Sketch comparisons allow for this many standard deviations of their estimate.
DEVIATIONS = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One byte for each position, from the smallest hash that falls there.

    In each round all shingles fall to random positions; a position keeps the
    first round's smallest hash.  After POSITIONS such rounds each further one
    fills a single position, so that all get filled.
    """
    smallest = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    done = 0
    while done < 2 * POSITIONS:
        rounds = np.arange(done, min(2 * POSITIONS, done + 1 + POSITIONS * 4 // len(shingles)), dtype=np.uint64)
        hashed = mix(shingles[None, :] + (rounds[:, None] + np.uint64(1)) * _STEP)
        places = np.where(rounds[:, None] < POSITIONS, hashed % np.uint64(POSITIONS), rounds[:, None] % np.uint64(POSITIONS))
        values = (rounds[:, None] << np.uint64(54)) | (hashed >> np.uint64(10))
        np.minimum.at(smallest, places.ravel().astype(np.int64), values.ravel())
        done = int(rounds[-1]) + 1
        if smallest.max() != np.iinfo(np.uint64).max:
            break
    return mix(smallest).astype(np.uint8)


def _profiles(rows: DataFrame, id_column: str, text: Column, shingle_words: int) -> DataFrame:
    """(id, n_shingles, digest of the set, sketch) of each row."""
    given = rows.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, begins = word_hashes(batch.column("text").to_pylist())
            sizes, digests, sketches = [], [], []
            for low, high in zip(begins[:-1], begins[1:]):
                found = shingle_hashes(words[low:high], shingle_words)
                sizes.append(len(found))
                digests.append(np.array([found.sum(), mix(found + _STEP).sum()], np.uint64).tobytes())
                sketches.append(sketch(found).tobytes() if len(found) else None)
            columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "digest", "sketch"])

    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(profile, f"id {kind}, n_shingles long, digest binary, sketch binary")


def _branches(nodes: np.ndarray, sketches: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each node's children, and the row that each child comes from."""
    rows = np.arange(len(nodes))
    twice = (mix(nodes + np.uint64(2)) >> np.uint64(11)).astype(np.float64) / (1 << 53) < 1 / threshold - 1
    rows = np.concatenate((rows, rows[twice]))
    first = mix(nodes + np.uint64(1)) % np.uint64(POSITIONS)
    second = (first + np.uint64(1) + mix(nodes + np.uint64(3)) % np.uint64(POSITIONS - 1)) % np.uint64(POSITIONS)
    positions = np.concatenate((first, second[twice])).astype(np.int64)
    tokens = sketches[rows, positions].astype(np.uint64)
    return mix(nodes[rows] * _STEP + (positions.astype(np.uint64) << np.uint64(8)) + tokens), rows


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _grown(members: DataFrame, threshold: float, levels: int, trees: int | None) -> DataFrame:
    """Members moved ``levels`` down: from the roots of ``trees`` new trees, or from their column ``node``."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 5000):
            sketches = _matrix(batch.column("sketch"), POSITIONS)
            bits = np.packbits(sketches & 1, axis=1)
            if trees is None:
                nodes, rows = batch.column("node").to_numpy().view(np.uint64), np.arange(batch.num_rows)
            else:
                nodes = np.repeat(mix(np.arange(trees, dtype=np.uint64) * _STEP), batch.num_rows)
                rows = np.tile(np.arange(batch.num_rows), trees)
            for _ in range(levels):
                nodes, parents = _branches(nodes, sketches[rows], threshold)
                rows = rows[parents]
            taken = pa.array(rows)
            columns = [pa.array(nodes.view(np.int64)), batch.column("id").take(taken), batch.column("n_shingles").take(taken),
                       pa.array([b.tobytes() for b in bits], pa.binary()).take(taken)]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "id", "n_shingles", "bits"])

    kind = members.schema["id"].dataType.simpleString()
    return members.mapInArrow(grow, f"node long, id {kind}, n_shingles long, bits binary")


def _meeting_chance(threshold: float, levels: int) -> float:
    """The chance that a pair at the threshold is still together so many levels down a tree."""
    chance, twice = 1.0, 1 / threshold - 1
    for _ in range(levels):
        parted = 1 - threshold * chance
        chance = 1 - (1 - twice) * parted - twice * parted**2
    return chance


def possible_links(bits: np.ndarray, sizes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The similarity of all pairs of a node's members by their sketches, and which may reach the threshold."""
    words = bits.view(np.uint64)
    n, width = len(words), bits.shape[1] * 8
    error = DEVIATIONS * 2 * math.sqrt((1 + threshold) * (1 - threshold) / 4 / width)
    similar = np.zeros((n, n), np.float32)
    for k in range(0, n, 128):
        apart = np.bitwise_count(words[k : k + 128, None, :] ^ words[None, :, :]).sum(axis=2, dtype=np.int32)
        similar[k : k + 128] = 1 - 2 * apart / width
    ratio = np.minimum(sizes[:, None], sizes[None, :]) / np.maximum(sizes[:, None], sizes[None, :])
    possible = (similar >= threshold - error) & (ratio >= threshold - 1e-9)
    np.fill_diagonal(possible, False)
    return similar, possible


def most_similar_links(similar: np.ndarray, possible: np.ndarray) -> list[tuple[int, int]]:
    """The fewest links that join all members whom possible links join, the most similar ones first."""
    members = np.flatnonzero(possible.any(axis=1))
    weight = np.where(possible, similar, -np.inf)[np.ix_(members, members)]
    outside, links = np.ones(len(members), bool), []
    best, source = np.full(len(members), -np.inf), np.zeros(len(members), int)
    for _ in members:
        new = int(np.argmax(np.where(outside, best, -np.inf)))
        if outside[new] and best[new] > -np.inf:
            links.append((int(members[source[new]]), int(members[new])))
        else:
            new = int(np.argmax(outside))
        outside[new] = False
        closer = weight[new] > best
        best[closer], source[closer] = weight[new][closer], new
    return links


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the given sets have in common."""
    owners = np.repeat(np.arange(len(sets)), [len(found) for found in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    times = np.diff(np.append(starts, len(values)))
    shared = np.zeros((len(sets), len(sets)))
    rare = np.repeat(times <= RARE, times)
    rare_values, rare_owners = values[rare], owners[rare]
    for apart in range(1, RARE):
        same = np.flatnonzero(rare_values[apart:] == rare_values[:-apart])
        if not len(same):
            break
        pairs = rare_owners[same] * len(sets) + rare_owners[same + apart]
        shared += np.bincount(pairs, minlength=len(sets) ** 2).reshape(shared.shape)
    shared += shared.T
    common = np.flatnonzero(times > RARE)
    for low in range(0, len(common), 1024):
        some = common[low : low + 1024]
        held = np.zeros((len(sets), len(some)), np.float32)
        for column, value in enumerate(some):
            held[owners[starts[value] : starts[value] + times[value]], column] = 1
        shared += held @ held.T
    return shared


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables of whole groups from rows in order of ``group``, and where each group of two or more lies."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        groups = table.column("group").to_numpy()
        starts = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist()]
        yield table, [(low, high) for low, high in zip(starts[:-1], starts[1:]) if high - low > 1]
        rest = table.slice(starts[-1])
    if rest is not None and rest.num_rows > 1:
        yield rest, [(0, rest.num_rows)]


def _links(table: pa.Table, links: list[tuple[int, int]]) -> pa.RecordBatch:
    ids = table.column("id").combine_chunks()
    ends = [ids.take(pa.array([link[k] for link in links], pa.int64())) for k in (0, 1)]
    return pa.RecordBatch.from_arrays(ends, names=["a", "b"])


def _together(members: DataFrame) -> DataFrame:
    return members.repartition("group").sortWithinPartitions("group")


def _candidates(leaves: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) that suffice to join each group's members, if they are confirmed."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in _whole_groups(batches):
            if not groups:
                continue
            bits, sizes = _matrix(table.column("bits"), POSITIONS // 8), table.column("n_shingles").to_numpy()
            links = []
            for low, high in groups:
                similar, possible = possible_links(bits[low:high], sizes[low:high], threshold)
                if possible.any():
                    links += [(low + a, low + b) for a, b in most_similar_links(similar, possible)]
            yield _links(table, links)

    kind = leaves.schema["id"].dataType.simpleString()
    pairs = _together(leaves).mapInArrow(compare, f"a {kind}, b {kind}")
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _undecided(leaves: DataFrame, threshold: float) -> DataFrame:
    """The members that may be linked to one of their group with another ``part``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in _whole_groups(batches):
            parts = table.column("part").to_numpy()
            groups = [(low, high) for low, high in groups if (parts[low:high] != parts[low]).any()]
            if not groups:
                continue
            bits, sizes = _matrix(table.column("bits"), POSITIONS // 8), table.column("n_shingles").to_numpy()
            open_ = np.zeros(table.num_rows, bool)
            for low, high in groups:
                _, possible = possible_links(bits[low:high], sizes[low:high], threshold)
                open_[low:high] = (possible & (parts[low:high, None] != parts[None, low:high])).any(axis=1)
            yield from table.select(["group", "id", "part"]).filter(pa.array(open_)).to_batches()

    kind = leaves.schema["id"].dataType.simpleString()
    return _together(leaves).mapInArrow(compare, f"group long, id {kind}, part long")


def _different_groups(members: DataFrame) -> DataFrame:
    """Members of one group for each set of ids, as trees often bring the same ones together."""
    members = members.distinct()
    ids = [F.count("*").alias("ids"), F.bit_xor(F.xxhash64("id")).alias("first"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("second")]
    kept = members.groupBy("group").agg(*ids).groupBy("ids", "first", "second").agg(F.min("group").alias("group"))
    return members.join(kept.select("group"), "group", "left_semi")


def _joining_links(undecided: DataFrame, rows: DataFrame, id_column: str, text: Column, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between parts, by full sets: as few as join the members that a group's links join."""
    # The few other texts that pass go with the join below.  A semi-join here would be moved ahead of the filter and shuffle all texts.
    texts = possibly_among(rows.select(F.col(f"`{id_column}`").alias("id"), text.alias("text")), undecided)
    kind = texts.schema["id"].dataType.simpleString()

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, begins = word_hashes(batch.column("text").to_pylist())
            sets = [shingle_hashes(words[low:high], shingle_words).tobytes() for low, high in zip(begins[:-1], begins[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in _whole_groups(batches):
            parts, links = table.column("part").to_numpy(), []
            for low, high in groups:
                sets = [np.frombuffer(found, np.uint64) for found in table.column("shingles").slice(low, high - low).to_pylist()]
                sizes = np.array([len(found) for found in sets])
                shared = shared_shingles(sets)
                total = sizes[:, None] + sizes[None, :] - shared
                linked = (100 * shared >= percent * total) & (parts[low:high, None] != parts[None, low:high])
                if linked.any():
                    links += [(low + a, low + b) for a, b in most_similar_links(shared / total, linked)]
            yield _links(table, links)

    shingles = written(texts.mapInArrow(shingle, f"id {kind}, shingles binary"), "shingles")
    return _together(undecided.join(shingles, "id")).mapInArrow(link, f"a {kind}, b {kind}")


def _in_blocks(large: DataFrame, sizes: DataFrame) -> DataFrame:
    """Members of large nodes, once for each pair of blocks in which theirs takes part."""
    blocks = sizes.select("node", F.ceil(F.col("sets") / BLOCK_SETS).cast("int").alias("blocks"))
    own = large.join(blocks, "node").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    both = own.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    group = F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other"))
    return both.select(group.alias("group"), "id", "n_shingles", "bits")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("id"))


def _confirmed(pairs: DataFrame, rows: DataFrame, id_column: str, text: Column, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    texts = possibly_among(rows.select(F.col(f"`{id_column}`").alias("id"), text.alias("text")), _ends(pairs))
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 200):
            sets = []
            for name in ("text_a", "text_b"):
                words, begins = word_hashes(batch.column(name).to_pylist())
                sets.append([shingle_hashes(words[low:high], shingle_words) for low, high in zip(begins[:-1], begins[1:])])
            same = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)])
            total = np.array([len(x) + len(y) for x, y in zip(*sets)]) - same
            yield batch.select(["a", "b"]).filter(pa.array(100 * same >= percent * total))

    kind = texts.schema["id"].dataType.simpleString()
    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, f"a {kind}, b {kind}")


def near_duplicates(rows: DataFrame, id_column: str, text: Column, shingle_words: int = 5, percent: int = 80, recall: float = RECALL) -> DataFrame:
    """(id, n_shingles, component) for every row.

    Rows are linked if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; ``component`` is the
    smallest id that links reach.  ``recall`` is the chance to find a link
    right at the threshold.  A text with fewer words is one shingle; null and
    texts without words have none and stay alone.  Ids are unique and not null.
    """
    threshold = percent / 100
    profiles = written(_profiles(rows, id_column, text, shingle_words), "profiles")
    same = profiles.where("n_shingles > 0").groupBy("n_shingles", "digest")
    sets = written(same.agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")), "sets")
    leaves = _leaves(sets, threshold, recall)
    pairs = written(_candidates(leaves, threshold), "candidates")
    links = written(_confirmed(pairs, rows, id_column, text, shingle_words, percent), "confirmed")
    part = F.xxhash64(F.coalesce("component", "id")).alias("part")
    # The candidates name every member that may be linked to another one of its group.
    open_leaves = possibly_among(leaves, _ends(pairs))
    parted = open_leaves.join(connected_components(links), "id", "left").select(*leaves.columns, part)
    undecided = written(_different_groups(written(_undecided(parted, threshold), "open")), "undecided")
    joining = written(_joining_links(undecided, rows, id_column, text, shingle_words, percent), "joining")
    linked = connected_components(links.unionByName(joining))
    first = sets.select("n_shingles", "digest", F.col("id").alias("first"))
    return (
        profiles.select("id", "n_shingles", "digest")
        .join(first, ["n_shingles", "digest"], "left")
        .join(linked.select(F.col("id").alias("first"), "component"), "first", "left")
        .select("id", "n_shingles", F.coalesce("component", "first", "id").alias("component"))
    )


def _leaves(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Members of the trees' small nodes, and of blocks of those that stay large, each with its ``group``."""
    levels = max(1, math.ceil(math.log(max(2, sets.count() / NODE_SETS), 256)))
    # Enough for pairs in nodes that stay large, which branch the deepest.
    trees = math.ceil(math.log(1 - recall) / math.log(1 - _meeting_chance(threshold, levels + EXTRA_LEVELS)))
    members = written(_grown(sets, threshold, levels, trees), "nodes")
    found = []
    size = F.greatest(F.count("*"), F.sum("n_shingles") / SET_SHINGLES).alias("sets")
    for level in range(EXTRA_LEVELS + 1):
        sizes = written(members.groupBy("node").agg(size).where(F.col("sets") > NODE_SETS), "node-sizes")
        small = members.join(sizes, "node", "left_anti")
        found.append(small.select(F.col("node").alias("group"), "id", "n_shingles", "bits"))
        if sizes.isEmpty():
            break
        large = members.join(sizes, "node", "left_semi")
        if level == EXTRA_LEVELS:
            found.append(_in_blocks(large, sizes))
            break
        deeper = large.select("node", "id").join(sets, "id")
        members = written(_grown(deeper, threshold, 1, None), "nodes")
    return reduce(DataFrame.unionByName, found)
