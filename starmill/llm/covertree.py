"""Link vectors of a group whose cosine similarity reaches a threshold, with cover trees.

A cover tree nests a set of unit vectors in levels: each node is a ball, and
its children are balls of at most half the radius that cover its members.  Two
trees are searched together.  If the centres of two balls are farther apart
than both radii and the threshold's distance, no pair between them can be
linked and the pair of balls is dropped; the other pairs descend to their
children.  So exactly the pairs at the threshold or above are found.

The first level is built on the cluster: a group's vectors go to the nearest
of some centres, balls with many vectors are cut into blocks, and each pair of
blocks that the radii don't rule out is one unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.components import connected_components
from starmill.llm.tables import written

BLOCK_VECTORS = 2048
# Centres of the first level in one group, at most: more vectors make more blocks around each centre.
CENTRES = 1 << 14
# Vectors of a group that one task holds against the group's centres.
CHUNK_VECTORS = 1 << 14
# Allowance for rounding in the bounds that drop pairs of balls.
SLACK = 1e-6


class Ball(NamedTuple):
    """A node: its centre, the largest distance of a member from it, its members and its parts."""

    centre: int
    radius: float
    members: np.ndarray
    parts: list[Ball]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def reach_of(cosine: float) -> float:
    """The distance of unit vectors with this cosine, with the allowance for rounding."""
    return float(np.sqrt(2.0 - 2.0 * cosine)) + SLACK


def cover_tree(vectors: np.ndarray, members: np.ndarray, centre: int, radius: float, reach: float) -> Ball:
    """The tree of ``members``, all within ``radius`` of ``centre``.

    The first member without a part becomes the centre of the next one and
    takes all others within half the radius.  Only members still free are
    measured.  A ball no wider than ``reach`` isn't divided, as its parts would
    be too close to each other to drop a pair of them.
    """
    if radius <= reach or len(members) == 1:
        return Ball(centre, radius, members, [])
    free, own, parts = members, vectors[members], []
    while len(free):
        apart = distances(own[:1], own)[0]
        apart[0] = 0.0
        inside = apart <= radius / 2
        parts.append(cover_tree(vectors, free[inside], int(free[0]), float(apart[inside].max()), reach))
        rest = slice(1, None) if len(parts[-1].members) == 1 else ~inside
        free, own = free[rest], own[rest]
    return Ball(centre, radius, members, parts)


def linked_pairs(vectors: np.ndarray, one: Ball, other: Ball, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each pair from ``one`` and ``other`` with at least this cosine, once; both may be the same tree."""
    left, right, waiting = [np.zeros(0, int)], [np.zeros(0, int)], [(one, other)]
    while waiting:
        a, b = waiting.pop()
        inner, outer = a.parts or [a], b.parts or [b]
        apart = distances(vectors[[x.centre for x in inner]], vectors[[x.centre for x in outer]])
        near = apart <= np.add.outer([x.radius for x in inner], [x.radius for x in outer]) + reach_of(cosine)
        if a is b:
            np.fill_diagonal(near, True)
            near = np.triu(near)
        whole = np.logical_and.outer([not x.parts for x in inner], [not x.parts for x in outer])
        waiting += [(inner[i], outer[j]) for i, j in np.argwhere(near & ~whole)]
        near &= whole
        for k in np.flatnonzero(near.any(axis=1)):
            members, others = inner[k].members, np.concatenate([outer[j].members for j in np.flatnonzero(near[k])])
            links = vectors[members] @ vectors[others].T >= cosine
            # Of a tree with itself, the members come first among the others.
            i, j = np.nonzero(np.triu(links, 1) if a is b else links)
            left.append(members[i])
            right.append(others[j])
    return np.concatenate(left), np.concatenate(right)


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n members the smallest one that pairs reach."""
    roots = np.arange(n)
    while True:
        before = roots.copy()
        np.minimum.at(roots, i, roots[j])
        np.minimum.at(roots, j, roots[i])
        roots = roots[roots]
        if (roots == before).all():
            return roots


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _floats(rows: DataFrame, vector: Column) -> Column:
    """``vector`` as doubles, unless it holds floats, which travel as they are and are widened when compared."""
    kind = rows.select(vector.alias("vector")).schema["vector"].dataType.simpleString()
    return vector if kind == "array<float>" else vector.cast("array<double>")


def similar_vectors(rows: DataFrame, id_column: str, vector: Column, group: Column, cosine: float) -> DataFrame:
    """(id, n_links, component) for every row.

    Rows of one ``group`` are linked if their vectors' cosine is at least
    ``cosine``; ``n_links`` counts the rows linked to a row, and ``component``
    is the smallest id that links reach.  A row stays alone if its group or
    vector is null or its vector is zero, empty or holds null, infinity or
    NaN, and vectors of different lengths aren't linked.  Ids are unique and
    not null.  Equal vectors are compared once.
    """
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    all_rows = rows.select(F.col(f"`{id_column}`").alias("id"), group.alias("group"), _floats(rows, vector).alias("vector"))
    usable = all_rows.where(F.col("group").isNotNull() & F.col("vector").isNotNull() & fine)
    distinct = written(
        usable.groupBy("group", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    found = written(_block_links(_placed(distinct), cosine), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    first = distinct.join(links, "id", "left").join(components, "id", "left").select(
        "group",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    linked = usable.join(first, ["group", "vector"]).select("id", "n_links", "component")
    alone = all_rows.where(~F.coalesce(F.col("group").isNotNull() & F.col("vector").isNotNull() & fine, F.lit(False)))
    return linked.unionByName(alone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component")))


def _placed(distinct: DataFrame) -> DataFrame:
    """Each vector with the nearest of its group's centres and its block there."""
    keyed = distinct.withColumn("length", F.size("vector"))
    key = ["group", "length"]
    sizes = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("vectors")).select(
        *key,
        F.least(F.lit(CENTRES), F.ceil(F.col("vectors") / BLOCK_VECTORS)).cast("int").alias("slots"),
        F.ceil(F.col("vectors") / CHUNK_VECTORS).cast("int").alias("chunks"),
    )
    sized = keyed.join(sizes, key)
    ball = F.pmod(F.xxhash64("id"), F.col("slots")).alias("ball")
    centres = written(sized.groupBy(*key, "chunks", ball).agg(F.min_by("vector", "id").alias("vector")), "centres")
    # Each chunk of a group's vectors meets the group's centres once.
    everywhere = centres.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    chunks = sized.withColumn("chunk", F.pmod(F.xxhash64("id", F.lit("chunk")), F.col("chunks")).cast("int"))

    def nearest(rows: pa.Table, centres: pa.Table) -> pa.Table:
        vectors, options = _unit(rows.column("vector")), _unit(centres.column("vector"))
        ball, radius = np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for at in range(0, len(vectors), 1024):
            apart = distances(vectors[at : at + 1024], options)
            ball[at : at + 1024], radius[at : at + 1024] = apart.argmin(axis=1), apart.min(axis=1)
        numbers = centres.column("ball").to_numpy()
        kept = rows.select(["group", "length", "vector", "id", "copies"])
        return kept.append_column("ball", pa.array(numbers[ball])).append_column("radius", pa.array(radius))

    kind = {f.name: f.dataType.simpleString() for f in distinct.schema}
    schema = f"group {kind['group']}, length int, vector {kind['vector']}, id {kind['id']}, copies long, ball long, radius double"
    met = chunks.groupBy(*key, "chunk").cogroup(everywhere.groupBy(*key, "chunk")).applyInArrow(nearest, schema)
    placed = written(met, "placed-vectors")
    blocks = placed.groupBy(*key, "ball").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    return placed.join(blocks, [*key, "ball"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def _block_links(placed: DataFrame, cosine: float) -> DataFrame:
    """(id, links, root) of the vectors that are linked in a pair of blocks; root is another member of the component."""
    kind = placed.schema["id"].dataType.simpleString()
    reach = reach_of(cosine)
    placed = written(placed, "vector-blocks")
    # The member next to its ball's centre stands for the block; distances from it bound the block.
    units = placed.groupBy("group", "length", "ball", "block").agg(
        F.min_by("vector", F.struct("radius", "id")).alias("middle"), F.min("radius").alias("nearest"), F.max("radius").alias("radius")
    )
    unit = F.struct("ball", "block").alias("unit")
    a = units.select("group", "length", unit, "middle", (F.col("radius") + F.col("nearest")).alias("radius"))
    b = a.select("group", "length", *[F.col(c).alias(f"other_{c}") for c in ("unit", "middle", "radius")])
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, p: s + p)
    similarity = dot("middle", "other_middle") / F.sqrt(dot("middle", "middle") * dot("other_middle", "other_middle"))
    apart = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * similarity))
    pairs = (
        a.join(b, ["group", "length"])
        .where(F.col("unit") <= F.col("other_unit"))
        .where((F.col("unit") == F.col("other_unit")) | (apart <= F.col("radius") + F.col("other_radius") + reach))
        .select("group", "length", F.col("unit").alias("low"), F.col("other_unit").alias("high"))
    )
    ends = pairs.select("*", F.explode(F.array_distinct(F.array("low", "high"))).alias("unit"))
    work = placed.withColumn("unit", F.struct("ball", "block")).join(ends, ["group", "length", "unit"])

    def search(table: pa.Table) -> pa.Table:
        vectors, copies = _unit(table.column("vector")), table.column("copies").to_numpy()
        is_low = np.array([u == low for u, low in zip(table.column("unit").to_pylist(), table.column("low").to_pylist())])
        sides = [np.flatnonzero(is_low), np.flatnonzero(~is_low)]
        trees = [cover_tree(vectors, side, int(side[0]), float(distances(vectors[side[:1]], vectors[side]).max()), reach) for side in sides if len(side)]
        i, j = linked_pairs(vectors, trees[0], trees[-1], cosine)
        i, j = np.concatenate((i, j)), np.concatenate((j, i))
        links = np.bincount(i, weights=copies[j], minlength=len(vectors)).astype(np.int64)
        some, ids = np.flatnonzero(links), table.column("id").combine_chunks()
        roots = ids.take(pa.array(_roots(len(vectors), i, j)[some]))
        return pa.table({"id": ids.take(pa.array(some)), "links": links[some], "root": roots})

    return work.groupBy("group", "length", "low", "high").applyInArrow(search, f"id {kind}, links long, root {kind}")
