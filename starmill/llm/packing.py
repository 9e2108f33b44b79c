"""Pack pieces of known length into as few sequences of a fixed capacity as possible.

Best-two-fit: a sequence is filled greedily, each time with the longest piece
that still fits; then its smallest piece makes way for two unpacked pieces
that fill the widened gap more tightly.

Pieces of equal length are interchangeable, so packing needs the number of
pieces of each length, not the pieces.  A sequence is made up once, as a list
of lengths, and repeated for as long as pieces of those lengths last.  The
plan is computed from one count per length and says for each run of pieces of
one length to which sequences they go; the pieces are numbered and find their
place on the cluster.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.tables import written

# Pieces numbered by one task at a time.
ROWS_PER_BLOCK = 100_000


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(repetitions, lengths in a sequence) that pack ``counts`` pieces of each length, 1 to ``capacity``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        if not 1 <= length <= capacity:
            raise ValueError(f"a piece of length {length} doesn't fit a sequence of {capacity}")
        left[length] = n
    plan = []
    while left.any():
        inside, gap = _filled(left, capacity)
        inside = _smallest_replaced(left, inside, gap)
        uses = Counter(inside)
        times = min(int(left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= times * n
        plan.append((times, tuple(inside)))
    return plan


def _filled(left: np.ndarray, capacity: int) -> tuple[list[int], int]:
    """A sequence filled with the longest pieces that fit, and the gap that stays."""
    inside, gap, taken = [], capacity, Counter()
    lengths = np.flatnonzero(left)
    while gap:
        at = int(np.searchsorted(lengths, gap, side="right")) - 1
        while at >= 0 and taken[int(lengths[at])] >= left[lengths[at]]:
            at -= 1
        if at < 0:
            break
        length = int(lengths[at])
        fits = min(gap // length, int(left[length]) - taken[length])
        inside += [length] * fits
        taken[length] += fits
        gap -= fits * length
    return inside, gap


def _smallest_replaced(left: np.ndarray, inside: list[int], gap: int) -> list[int]:
    """The sequence with its smallest piece exchanged for two that fit more tightly, if there are any."""
    if not gap:
        return inside
    smallest, rest = inside[-1], inside[:-1]
    room = smallest + gap
    free = left[: room + 1].copy()
    for length, n in Counter(rest).items():
        if length <= room:
            free[length] -= n
    there = free > 0
    for total in range(room, smallest, -1):
        first = np.flatnonzero(there[1 : total // 2 + 1]) + 1
        first = first[there[total - first]]
        first = first[(first * 2 != total) | (free[first] > 1)]
        if len(first):
            return [*rest, total - int(first[-1]), int(first[-1])]
    return inside


def pack(pieces: DataFrame, length: str, order: str, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added.

    ``length`` names the column with a piece's length, from 1 to ``capacity``;
    any other length, null included, raises.  Offsets in a sequence are
    gapless from 0.  ``order`` names a column that makes the result
    reproducible where it is unique.  Existing columns called ``sequence_id``
    or ``offset`` are replaced.  An empty table gives an empty result.
    """
    names = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    staged = written(
        pieces.select(
            F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
            F.coalesce(F.col(f"`{length}`").cast("long"), F.lit(0)).alias("length"),
            F.xxhash64(F.col(f"`{order}`")).alias("spread"),
        ),
        "pieces",
    )
    counts = {r["length"]: r["count"] for r in staged.groupBy("length").count().collect()}
    runs, sequence, used = [], 0, Counter()
    for times, inside in best_two_fit(counts, capacity):
        offset, seen = 0, Counter()
        for part in inside:
            # Of the next pieces of this length, every uses-th is this part of a sequence.
            runs.append((part, used[part] + seen[part] * times, times, sequence, offset))
            seen[part] += 1
            offset += part
        for part, n in seen.items():
            used[part] += n * times
        sequence += times
    return _placed(staged, runs, max(counts.values(), default=0), names)


def _placed(staged: DataFrame, runs: list[tuple[int, int, int, int, int]], most: int, names: list[str]) -> DataFrame:
    """Number the pieces of each length and look up the run that each belongs to."""
    session = staged.sparkSession
    blocks = max(-(-most // ROWS_PER_BLOCK), session.sparkContext.defaultParallelism)
    dealt = staged.withColumn("block", F.pmod("spread", F.lit(blocks)))
    in_order = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("length", "block").count().select(
        "length", "block", F.coalesce(F.sum("count").over(in_order), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("length", "block").orderBy("spread")
    numbered = dealt.withColumn("place", F.row_number().over(within) - 1).join(before, ["length", "block"])
    plan = session.createDataFrame(runs, "length long, first long, times long, sequence long, start long")
    by_length = plan.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "times", "sequence", "start"))).alias("runs"))
    return (
        numbered.join(F.broadcast(by_length), "length")
        .withColumn("place", F.col("before") + F.col("place"))
        .withColumn("run", F.expr("filter(runs, r -> place >= r.first and place < r.first + r.times)[0]"))
        .select(
            *[F.col("row").getField(c).alias(c) for c in names],
            F.expr("run.sequence + place - run.first").alias("sequence_id"),
            F.expr("run.start").alias("offset"),
        )
    )
