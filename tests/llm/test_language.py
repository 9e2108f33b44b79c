"""The language model against a plain one with dictionaries."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from starmill.llm import language


def plain(texts, learned, order):
    """Each text's tokens, known ones, all learned tokens, score without and with context."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    read = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for t in texts]
    grams, single = collections.defaultdict(collections.Counter), collections.Counter()

    def contexts(words, k):
        before = [0] * order + words[:k]
        return [tuple(before[-n:]) for n in range(1, order)]

    for words, use in zip(read, learned):
        if use:
            single.update(words)
            for k, word in enumerate(words):
                for context in contexts(words, k):
                    grams[context][word] += 1
    n, v = sum(single.values()), len(single)
    times = collections.Counter(c for followers in grams.values() for c in followers.values())
    discount = (times[1] + 1) / (times[1] + 2 * times[2] + 2)
    found = []
    for words in read:
        base = score = 0.0
        for k, word in enumerate(words):
            chance = (single[word] + 0.5) / (n + 0.5 * (v + 1))
            base += math.log10(chance)
            for context in contexts(words, k):
                followers = grams.get(context)
                if followers:
                    total = sum(followers.values())
                    chance = max(followers[word] - discount, 0) / total + discount * len(followers) / total * chance
            score += math.log10(chance)
        found.append((len(words), sum(single[w] > 0 for w in words), n, base, score))
    return found


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(language, "BLOCK_LETTERS", 2000)
    monkeypatch.setattr(language, "RANGE_GRAMS", 500)
    draw = random.Random(order)
    words = [f"w{k}" for k in range(300)] + ["The", "the", "É"] * 60
    texts = [" ".join(draw.choice(words) for _ in range(draw.randrange(30))) for _ in range(300)]
    texts += [None, "", " \t", "one", "ONE", "never\x85seen", "w1 w2 w3 w4 w5"] + ["the same text again"] * 30
    learned = [k % 5 != 1 for k in range(len(texts))]
    df = spark.createDataFrame([(k // 2, t, use or None, "x") for k, (t, use) in enumerate(zip(texts, learned))], "id long, text string, use boolean, block string")
    got = language.score_texts(df, "id", F.col("text"), F.col("use"), order).collect()
    expected = sorted((k // 2, use, *row) for k, (use, row) in enumerate(zip(learned, plain(texts, learned, order))))
    assert len(got) == len(expected)
    for row, want in zip(sorted(map(tuple, got)), expected):
        assert row[:5] == want[:5]
        assert row[5:] == pytest.approx(want[5:])


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (None, None)], "id long, text string")
    got = {r["id"]: r for r in language.score_texts(df, "id", F.col("text"), F.lit(None).cast("boolean")).collect()}
    assert (got[1]["n_tokens"], got[1]["n_known"], got[None]["n_tokens"]) == (3, 0, 1)
    assert all(r["score"] == r["base_score"] == 0 for r in got.values())
    assert language.score_texts(df.limit(0), "id", F.col("text"), F.lit(True)).count() == 0
