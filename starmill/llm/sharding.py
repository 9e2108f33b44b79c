"""Deal rows into shards of near-equal size, keeping groups of rows together.

Longest-processing-time scheduling: groups are taken from the largest to the
smallest, and each goes to the shard that holds the least so far, which a heap
yields.  Groups of equal size are interchangeable, so the scheduler needs the
number of groups of each size, not the groups, and deals many equal ones in
whole rounds.  What it sees stays small at any input size: groups above a fixed
fraction of the total, which are few, and for the others one count per size.
Of these, sizes beyond SIZE_STEPS are grouped with others that differ by less
than one part in SIZE_STEPS, and count with their mean.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.tables import written

# A group above 1/LARGE of the total size is scheduled alone.
LARGE = 1 << 15
# Smaller sizes are told apart exactly, others to this precision.
SIZE_STEPS = 1 << 14
# Rows or groups numbered by one task at a time.
ROWS_PER_BLOCK = 100_000


def longest_first(sizes: list[tuple[int, int]], shards: int) -> list[list[int]]:
    """For each (size, groups), how many of the groups each shard takes.

    The largest go first, each to the least-loaded shard, of equal ones to the
    lowest; sizes are at least 1.
    """
    heap = [(0, shard) for shard in range(shards)]
    taken = [[0] * shards for _ in sizes]
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k][0], k)):
        size, left = sizes[k]
        while left:
            load, shard = heap[0]
            rounds, front = 0, []
            if left >= shards:
                # The least-loaded shards take turns until they reach the next one.
                front = [x for x in heap if x[0] < load + size]
                others = [x[0] for x in heap if x[0] >= load + size]
                rounds = left // len(front)
                if others:
                    rounds = min(rounds, (min(others) - max(front)[0]) // size)
            if rounds:
                turns = {shard for _, shard in front}
                heap = [(load + size * rounds, shard) if shard in turns else (load, shard) for load, shard in heap]
                heapq.heapify(heap)
                for shard in turns:
                    taken[k][shard] += rounds
                left -= rounds * len(front)
            else:
                heapq.heapreplace(heap, (load + size, shard))
                taken[k][shard] += 1
                left -= 1
    return taken


def shard_rows(rows: DataFrame, group: Column, size: Column, order: Column, shards: int) -> DataFrame:
    """``rows`` with columns ``shard`` and ``slot`` added.

    Rows with equal ``group`` (null is a group as well) share a shard; shards
    have near-equal sums of ``size``.  A single group larger than a shard's
    fair share makes its shard the largest.  A null size counts as 0, and a
    group without any size as 1.  ``slot`` numbers a shard's rows
    from 0 without gaps.  ``order`` makes slots reproducible where it is
    unique.  Existing columns called ``shard`` or ``slot`` are replaced.  An
    empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    staged = written(
        rows.select(
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
            F.xxhash64(group).alias("item"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(order).alias("spread"),
        ),
        "shard-rows",
    )
    groups = written(staged.groupBy("item").agg(F.greatest(F.sum("size"), F.lit(1)).alias("size")), "shard-groups")
    whole = groups.agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("groups")).first()
    session = rows.sparkSession
    alone = F.col("size") * F.lit(LARGE) > F.lit(whole["total"] or 0)
    step = F.greatest(F.lit(1), F.pow(F.lit(2), F.ceil(F.log2((F.col("size") + 1) / SIZE_STEPS)))).cast("long")
    sized = groups.where(~alone).withColumn("class", F.floor(F.col("size") / step) * step)
    large = groups.where(alone).orderBy("item").collect()
    classes = sized.groupBy("class").agg(F.count(F.lit(1)).alias("groups"), F.round(F.avg("size")).cast("long").alias("size"))
    classes = classes.collect()
    taken = longest_first([(r["size"], 1) for r in large] + [(r["size"], r["groups"]) for r in classes], shards)
    known = session.createDataFrame([(r["item"], t.index(1)) for r, t in zip(large, taken)], "item long, shard int")
    # The groups of a class are numbered, and each shard takes the next ones in turn, up to its end.
    ends = [(r["class"], list(accumulate(t))) for r, t in zip(classes, taken[len(large) :])]
    plan = session.createDataFrame(ends, "class long, ends array<long>")
    blocks = max(-(-whole["groups"] // ROWS_PER_BLOCK), session.sparkContext.defaultParallelism)
    places = _places(sized.withColumn("block", F.pmod("item", F.lit(blocks))), "class", "item")
    shard = F.size(F.filter("ends", lambda end: end <= F.col("place")))
    small = places.join(F.broadcast(plan), "class").select("item", shard.alias("shard"))
    # Rows of large groups stay where they are; no other group can fill a task.
    near = staged.join(F.broadcast(known), "item")
    far = staged.join(F.broadcast(known), "item", "left_anti").join(small, "item")
    dealt = written(near.unionByName(far), "dealt-rows")
    blocks = max(-(-dealt.count() // (ROWS_PER_BLOCK * shards)), session.sparkContext.defaultParallelism)
    numbered = _places(dealt.withColumn("block", F.pmod("spread", F.lit(blocks))), "shard", "spread")
    return numbered.select(*[F.col("row").getField(c).alias(c) for c in kept], "shard", F.col("place").alias("slot"))


def _places(rows: DataFrame, key: str, order: str) -> DataFrame:
    """``rows`` with ``place``, which numbers those of each key from 0: its blocks in turn, and the rows inside each block."""
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(key, "block").count()
    offsets = counts.select(key, "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy(key, "block").orderBy(order)
    numbered = rows.withColumn("number", F.row_number().over(within) - 1).join(offsets, [key, "block"])
    return numbered.withColumn("place", F.col("before") + F.col("number")).drop("before", "number")
