"""Repair the turn order of conversations with a generalised LR parser.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  The parser reads the turns once, from left to
right, and pursues every way to edit them at the same time: it may keep a turn,
give it another role, delete it, or insert an empty one.  Its stacks share what
they have in common, and of two stacks with the same content only the one with
the smaller (cost, audit) goes on, so there are never more than a handful,
however long the conversation is.  Each stack carries a running digest in place
of the repaired turns, so memory doesn't grow with the texts either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# White space is ASCII white space; any other character counts as text.
BLANK = r"\A[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
BLANK_FAULT, DUPLICATE_FAULT, TRUNCATED_FAULT = 1, 2, 3

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

# Parser tables of the grammar
#   conversation = nothing | pairs;  pairs = pair | s pair | pairs pair;  pair = u a
# SHIFT says which state a role's initial leads to, REDUCE how many states a finished rule takes off the stack and
# which symbol it leaves, and GOTO where that symbol leads.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 4}
REDUCE = {4: (2, "pair"), 5: (1, "pairs"), 6: (2, "pairs")}
GOTO = {(0, "pair"): 5, (1, "pair"): 6, (3, "pair"): 6, (0, "pairs"): 3}
ACCEPTING = {0, 3}


class Stack(NamedTuple):
    """A state on top of the stack below it."""

    state: int
    below: Stack | None


class Path(NamedTuple):
    """The best edits that lead to a stack: their cost, their initials, and the digest of the turns they leave."""

    cost: int
    audit: str
    turns: int
    digest: object


START = Stack(0, None)


def _shifted(stack: Stack, initial: str) -> Stack | None:
    """The stack after one more turn, with all finished rules reduced."""
    state = SHIFT.get((stack.state, initial))
    if state is None:
        return None
    stack = Stack(state, stack)
    while stack.state in REDUCE:
        size, symbol = REDUCE[stack.state]
        for _ in range(size):
            stack = stack.below
        stack = Stack(GOTO[stack.state, symbol], stack)
    return stack


# Few different stacks exist, so each step is worked out once.
_steps: dict[tuple[Stack, str], Stack | None] = {}


def _step(stack: Stack, initial: str) -> Stack | None:
    key = stack, initial
    if key not in _steps:
        if len(_steps) > 10_000:  # initials come from the data
            _steps.clear()
        _steps[key] = _shifted(stack, initial)
    return _steps[key]


def _keep_best(paths: dict[Stack, Path], stack: Stack, path: Path) -> bool:
    """Merge a path into those that lead to the same stack.

    Two audits of equal cost for the same turns differ before either ends, so
    the smaller one stays the smaller whatever follows.
    """
    known = paths.get(stack)
    if known is None or path[:2] < known[:2]:
        paths[stack] = path
        return True
    return False


def _written(path: Path, cost: int, edit: str, role: str, text: str) -> Path:
    digest = path.digest.copy()
    digest.update((("\n" if path.turns else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
    return Path(path.cost + cost, path.audit + edit, path.turns + 1, digest)


def _with_insertions(paths: dict[Stack, Path]) -> dict[Stack, Path]:
    waiting = list(paths)
    while waiting:
        stack = waiting.pop()
        for initial, role in ROLES.items():
            to = _step(stack, initial)
            if to is None:
                continue
            path, known = paths[stack], paths.get(to)
            if known is not None and (path.cost + INSERT_COST, path.audit + "I") >= known[:2]:
                continue
            paths[to] = _written(path, INSERT_COST, "I", role, "")
            waiting.append(to)
    return paths


class Repair:
    """Parses the turns of one conversation as they come."""

    def __init__(self) -> None:
        self.paths = _with_insertions({START: Path(0, "", 0, hashlib.sha256())})
        self.counts = [0, 0, 0, 0]
        self.illegal = 0
        self.last: str | None = None

    def read(self, role: str, text: str, fault: int) -> None:
        initial = role[:1]
        self.counts[fault] += 1
        if self.last is not None and self.last + initial not in LEGAL_NEIGHBOURS:
            self.illegal += 1
        self.last = initial
        after: dict[Stack, Path] = {}
        for stack, path in self.paths.items():
            _keep_best(after, stack, Path(path.cost + DELETE_COST, path.audit + "D", path.turns, path.digest))
        if fault not in (BLANK_FAULT, DUPLICATE_FAULT):
            extra = TRUNCATED_COST if fault == TRUNCATED_FAULT else 0
            for stack, path in self.paths.items():
                choices = [(initial, role, extra, "K"), *((i, r, extra + REROLE_COST, "R") for i, r in ROLES.items())]
                for as_initial, as_role, cost, edit in choices:
                    to = _step(stack, as_initial)
                    if to is not None and (to not in after or (path.cost + cost, path.audit + edit) < after[to][:2]):
                        after[to] = _written(path, cost, edit, as_role, text)
        self.paths = _with_insertions(after)

    def result(self) -> tuple[int, int, int, int, int, str, str]:
        best = min((path for stack, path in self.paths.items() if stack.state in ACCEPTING), key=lambda path: path[:2])
        return (*self.counts[1:], self.illegal, best.cost, best.audit, best.digest.hexdigest())


def turn_faults(rows: DataFrame) -> DataFrame:
    """``rows`` (conversation, turn, role, text) with ``fault``, the first that holds for a turn, or 0.

    A turn is blank if it has no text, a duplicate if an earlier one has its
    role and text, and truncated if its text doesn't end in ``.``, ``!`` or
    ``?``.
    """
    earlier = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(F.col("text").rlike(BLANK), BLANK_FAULT)
        .when(F.row_number().over(earlier) > 1, DUPLICATE_FAULT)
        .when(~F.col("text").rlike(FINISHED), TRUNCATED_FAULT)
        .otherwise(0)
    )
    return rows.withColumn("fault", fault)


def repair_conversations(rows: DataFrame, conversation: Column, turn: Column, role: Column, text: Column) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that put its turns in order.

    ``gaps`` counts the numbers missing between the first and the last turn,
    ``blank``, ``duplicate`` and ``truncated`` the turns with that fault (see
    :func:`turn_faults`), and ``illegal`` the neighbours whose roles can't
    follow each other.  ``audit`` has a letter for each edit in order (Keep,
    Rerole, Delete, Insert), the least one in ASCII order of those with the
    lowest ``cost``; blank and duplicate turns are always deleted.
    ``repaired_sha256`` is the digest of the repaired turns, ``role:text``
    joined by line feeds.

    Turns are read by number, null first, and those with one number by role and
    text.  Null roles and texts count as one space, and rows with a null
    conversation form one of their own.  Rows may repeat, and other columns of
    ``rows`` don't matter.
    """
    given = rows.select(
        conversation.alias("conversation"),
        turn.cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"),
    )
    ordered = (
        turn_faults(given)
        .repartition("conversation")
        .sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "text", "fault")
    )
    kind = given.schema["conversation"].dataType.simpleString()
    names = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, current, found = None, None, []
        low = high = id_kind = None
        different = 0

        def closed() -> tuple:
            gaps = high - low + 1 - different if different else 0
            return (current, gaps, *open_.result())

        def rows_of(found: list[tuple]) -> pa.RecordBatch:
            kinds = [id_kind, *[pa.int64()] * 6, pa.string(), pa.string()]
            columns = zip(*found) if found else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            id_kind = batch.schema.field(0).type
            for conv, number, role_, text_, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if open_ is None or conv != current:
                    if open_ is not None:
                        found.append(closed())
                    open_, current, low, high, different = Repair(), conv, None, None, 0
                if number is not None and number != high:
                    low, high, different = number if low is None else low, number, different + 1
                open_.read(role_, text_, fault)
            yield rows_of(found)
            found = []
        if open_ is not None:
            yield rows_of([closed()])

    counts = ", ".join(f"{name} long" for name in names[1:7])
    return ordered.mapInArrow(repair, f"conversation {kind}, {counts}, audit string, repaired_sha256 string")
