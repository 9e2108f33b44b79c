"""Conversation repair against every possible edit of short conversations (the turns are made up)."""

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from starmill.llm.dialogue import repair_conversations

SPACE = " \t\n\x0b\x0c\r"
LAWFUL = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """Try all edits with at most three insertions between two turns."""
    seen, choices = set(), []
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in rows:
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        extra = 5 if fault == "truncated" else 0
        edits = [(2, "D", None)]
        if fault not in ("blank", "duplicate"):
            edits += [(extra, "K", (role, text)), (1 + extra, "R", ("user", text)), (1 + extra, "R", ("assistant", text))]
        choices.append(edits)
    added = [()] + [tuple((5, "I", (r, "")) for r in roles) for n in (1, 2, 3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    best = None
    for edits in itertools.product(*choices):
        for places in itertools.product(added, repeat=len(rows) + 1) if len(rows) < 3 else _few(added, len(rows) + 1):
            script = [*places[0]]
            for edit, more in zip(edits, places[1:]):
                script += [edit, *more]
            turns = [turn for _, _, turn in script if turn]
            if not LAWFUL.fullmatch("".join(role[:1] or "-" for role, _ in turns)):
                continue
            found = sum(c for c, _, _ in script), "".join(e for _, e, _ in script), "\n".join(f"{r}:{t}" for r, t in turns)
            best = min(best, found) if best else found
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (*counts.values(), illegal, best[0], best[1], hashlib.sha256(best[2].encode()).hexdigest())


def _few(added, places):
    """At most two insertions in all, in any places."""
    single = [a for a in added if len(a) == 1]
    yield ((),) * places
    for at in range(places):
        for a in added[1:7]:
            yield tuple(a if k == at else () for k in range(places))
    for i, j in itertools.combinations(range(places), 2):
        for a, b in itertools.product(single, repeat=2):
            yield tuple(a if k == i else b if k == j else () for k in range(places))


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(11)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!\n", "Cut", "", " \t", "Why? ", "é", "Fine.\u0085"]
    made = {}
    for k in range(150):
        made[k] = [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(1, 5))]
    rows = [(k, 2 * t if t else None, role, text, "x") for k, turns in made.items() for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "c long, t int, r string, x string, fault string")
    found = repair_conversations(df, F.col("c"), F.col("t"), F.col("r"), F.col("x")).collect()
    got = {r["conversation"]: tuple(r)[2:] for r in found}
    assert got == {k: cheapest(turns) for k, turns in made.items()}
    assert {r["conversation"]: r["gaps"] for r in found} == {k: max(0, len(turns) - 2) for k, turns in made.items()}


def test_odd_conversations(spark):
    columns = [F.col(c) for c in ("c", "t", "r", "x")]
    df = spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Hi."), ("a", 3, "user", "Hi."), ("a", 3, "user", "Hi.")], "c string, t long, r string, x string")
    got = {r["conversation"]: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"]) for r in repair_conversations(df, *columns).collect()}
    assert got == {None: (0, 1, 0, 4, "DD"), "a": (0, 0, 1, 4, "DD")}
    assert repair_conversations(df.limit(0), *columns).count() == 0


def test_long_conversations_keep_their_order(spark):
    df = spark.range(3000).select(F.lit(1).alias("c"), "id", F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("r"), F.concat("id", F.lit(".")).alias("x"))
    got = repair_conversations(df, F.col("c"), F.col("id"), F.col("r"), F.col("x")).first()
    assert (got["cost"], got["audit"]) == (0, "K" * 3000)
    expected = "\n".join(f"{'assistant' if k % 2 else 'user'}:{k}." for k in range(3000))
    assert got["repaired_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
