"""Connected components of a link table, labelled by their smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links``; component is the smallest id reachable.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links
    don't matter, and rows with a null are ignored.  Each pass moves every
    member to its smallest neighbour, follows that pointer once more, and
    keeps the links that still join different members.  A component's
    smallest id never moves, so it is what remains.  Minima combine before
    the shuffle and the lookups are plain equi-joins that adaptive execution
    can split, so a component with a large share of all members doesn't fill
    one task.  Every pass is a written table, which survives lost executors.
    """
    whole = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = written(_tidy(whole.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))), "links")
    labels = None
    while not edges.isEmpty():
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = written(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("to")), "pointers")
        step = nearest.select(F.col("id").alias("to"), F.col("to").alias("then"))
        moves = written(
            nearest.join(step, "to", "left").select("id", F.coalesce("then", "to").alias("to")), "moves"
        )
        edges = written(_tidy(_moved(_moved(edges, moves, "a"), moves, "b")), "links")
        if labels is None:
            labels = moves.select("id", F.col("to").alias("component"))
        else:
            labels = written(_moved(labels, moves, "component"), "labels")
    if labels is None:
        return edges.select(F.col("a").alias("id"), F.col("a").alias("component"))
    return labels


def _tidy(edges: DataFrame) -> DataFrame:
    ordered = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return ordered.where("a < b").distinct()


def _moved(df: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` replaced by where ``moves`` sends it."""
    to = moves.select(F.col("id").alias(column), F.col("to").alias("_to"))
    return df.join(to, column, "left").select(
        *[(F.coalesce("_to", column).alias(column) if c == column else F.col(c)) for c in df.columns]
    )
