"""Operators for training data against brute force, on small tables built here."""

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmill.llm import bpe, covertree, exact, licences, nearby, packing, quality, sharding, tokens, toxicity, warc
from starmill.llm.components import connected_components
from starmill.llm.tables import possibly_among

ODD_TEXTS = [None, "", " ", "a", "A a", "a  a\n", "the same text " * 3, "the same text " * 3, "x" * 50_000, "é漢字 😀 \x1c .,", None]


@pytest.fixture()
def texts(spark):
    rows = [(k, text, "clash", 1) for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score int")


def empty(df):
    return df.limit(0)


def test_marked_rows_hold_all_ids_and_few_others(spark):
    rows = spark.range(100_000).withColumn("text", F.lit("x")).unionByName(spark.sql("SELECT CAST(NULL AS long) AS id, 'x' AS text"))
    wanted = spark.range(0, 100_000, 7).unionByName(spark.range(0, 50))
    kept = possibly_among(rows, wanted)
    assert kept.columns == ["id", "text"]
    assert kept.join(wanted.distinct(), "id").count() == wanted.distinct().count()
    assert kept.count() < 1.01 * wanted.distinct().count()
    assert possibly_among(rows, empty(wanted)).count() == 0


def test_components_have_their_smallest_member(spark):
    draw = random.Random(1)
    pairs = [(draw.randrange(90), draw.randrange(90)) for _ in range(50)] + [(k, k + 1) for k in range(200, 230)] + [(7, None), (300, 300)]
    labels = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    near = collections.defaultdict(set)
    for a, b in pairs:
        if b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    for start in near:
        seen, waiting = {start}, [start]
        while waiting:
            new = near[waiting.pop()] - seen
            seen |= new
            waiting += new
        assert labels[start] == min(seen)
    assert set(labels) == set(near)


def plain_longest_first(sizes, shards):
    """What each shard holds when groups are dealt one by one, and where each went."""
    loads, placed = [0] * shards, []
    for size in sorted(sizes, reverse=True):
        placed.append((size, loads.index(min(loads))))
        loads[placed[-1][1]] += size
    return loads, placed


def test_equal_groups_are_scheduled_as_if_one_by_one():
    draw = random.Random(10)
    for _ in range(300):
        shards = draw.randrange(1, 9)
        counts = {draw.choice([1, 2, 3, 7, 50, 51, 400, 10_000]): draw.randrange(1, 200) for _ in range(draw.randrange(1, 6))}
        taken = sharding.longest_first(list(counts.items()), shards)
        _, placed = plain_longest_first([size for size, n in counts.items() for _ in range(n)], shards)
        assert taken == [[placed.count((size, shard)) for shard in range(shards)] for size in counts]


@pytest.mark.parametrize("large", [sharding.LARGE, 4])
def test_shards_equal_plain_scheduling(spark, monkeypatch, large):
    monkeypatch.setattr(sharding, "LARGE", large)
    draw = random.Random(11)
    rows = [(k, draw.randrange(150) if k % 3 else 0, draw.choice([1, 5, 5, 90] if k % 3 else [8, None])) for k in range(900)]
    groups = collections.Counter()
    for _, group, size in rows:
        groups[group] += size or 0
    df = spark.createDataFrame(rows, "id long, g long, size long")
    got = sharding.shard_rows(df, F.col("g"), F.col("size"), F.col("id"), 5).groupBy("shard").agg(F.sum("size").alias("size"))
    assert {r["shard"]: r["size"] for r in got.collect()} == dict(enumerate(plain_longest_first(groups.values(), 5)[0]))


def test_shards_keep_groups_and_number_rows(spark):
    rows = [(k, f"g{k % 7}" if k % 3 else None, k % 11) for k in range(200)]
    df = spark.createDataFrame(rows, "id long, g string, size int")
    got = sharding.shard_rows(df, F.col("g"), F.col("size"), F.col("id"), 3).collect()
    assert sorted(r["id"] for r in got) == list(range(200))
    assert all(len({r["shard"] for r in got if r["g"] == g}) == 1 for g in {r["g"] for r in got})
    for shard in {r["shard"] for r in got}:
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_rows(empty(df), F.col("g"), F.col("size"), F.col("id"), 3).count() == 0


def test_exact_duplicates(texts):
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact.duplicates(texts, "doc_id", F.col("text")).collect()}
    for k, text in enumerate(ODD_TEXTS):
        same = [i for i, other in enumerate(ODD_TEXTS) if (other or "") == (text or "")]
        assert got[k] == (max(same), len(same), k == max(same))
    assert exact.duplicates(empty(texts), "doc_id", F.col("text")).count() == 0


@pytest.mark.parametrize("node_sets, block_sets", [(nearby.NODE_SETS, nearby.BLOCK_SETS), (8, 10)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, node_sets, block_sets):
    monkeypatch.setattr(nearby, "NODE_SETS", node_sets)
    monkeypatch.setattr(nearby, "BLOCK_SETS", block_sets)
    draw = random.Random(2)
    base = [[f"w{draw.randrange(500)}" for _ in range(60)] for _ in range(12)]
    made = []
    for words in base:
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(60)] = f"n{draw.randrange(500)}"
            made.append(" ".join(copy))
    made += [None, "", " ", "one", "ONE", "one two"]
    df = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    sets = [set(zip(w, w[1:])) or ({tuple(w)} if w else set()) for w in ((t or "").lower().split() for t in made)]
    near = [[j for j in range(len(made)) if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])] for i in range(len(made))]
    expected = {}
    for start in range(len(made)):
        seen, waiting = {start}, [start]
        while waiting:
            new = set(near[waiting.pop()]) - seen
            seen |= new
            waiting += new
        expected[start] = (len(sets[start]), min(seen))
    got = nearby.near_duplicates(df, "doc_id", F.col("text"), shingle_words=2)
    assert {r["id"]: (r["n_shingles"], r["component"]) for r in got.collect()} == expected
    assert nearby.near_duplicates(empty(df), "doc_id", F.col("text")).count() == 0


def test_groups_of_the_same_ids_are_compared_once(spark):
    groups = {1: [5, 6], 2: [6, 5, 5], 3: [5, 6, 7], 4: [7], 5: [8, 9], 6: [7]}
    rows = [(group, k, k) for group, ids in groups.items() for k in ids]
    kept = nearby._different_groups(spark.createDataFrame(rows, "group long, id long, part long"))
    assert sorted((r["group"], r["id"]) for r in kept.collect()) == [(1, 5), (1, 6), (3, 5), (3, 6), (3, 7), (4, 7), (5, 8), (5, 9)]


def test_texts_without_open_links_are_not_shuffled(spark, monkeypatch):
    plans = {}

    def planned(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return df

    monkeypatch.setattr(nearby, "written", planned)
    rows = spark.createDataFrame([(k, "a b c d e f g h i j" + " k" * (k % 2)) for k in range(20)], "doc_id long, text string")
    undecided = spark.createDataFrame([(1, 2, 2), (1, 4, 4), (2, 5, 5)], "group long, id long, part long")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = nearby._joining_links(undecided, rows, "doc_id", F.col("text"), 2, 80)
        assert [{r["a"], r["b"]} for r in links.collect()] == [{2, 4}]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "hashpartitioning(_part" in plans["shingles"] and "hashpartitioning(id" not in plans["shingles"]


def test_pairs_at_the_threshold_meet_in_nodes_that_stay_large(spark, monkeypatch):
    monkeypatch.setattr(nearby, "NODE_SETS", 0.5)
    draw, pairs = np.random.default_rng(8), 4000
    first = draw.integers(0, 256, (pairs, nearby.POSITIONS), np.uint8)
    second = np.where(draw.random(first.shape) < 0.8, first, draw.integers(0, 256, first.shape, np.uint8))
    rows = [(2 * k + side, 100, bytes(half[k])) for side, half in enumerate((first, second)) for k in range(pairs)]
    leaves = nearby._leaves(spark.createDataFrame(rows, "id long, n_shingles long, sketch binary"), 0.8, 0.999)
    together = leaves.groupBy("group", F.expr("id div 2").alias("pair")).agg(F.count_distinct("id").alias("sides")).where("sides = 2")
    assert together.select("pair").distinct().count() >= 0.997 * pairs


def test_cover_trees_find_all_pairs_and_measure_fewer(monkeypatch):
    draw = np.random.default_rng(9)
    near = np.repeat(draw.normal(size=(60, 32)), 15, axis=0) + draw.normal(size=(900, 32)) * 0.05
    vectors = near / np.linalg.norm(near, axis=1, keepdims=True)
    measured, plain = [], covertree.distances
    monkeypatch.setattr(covertree, "distances", lambda a, b: measured.append(len(a) * len(b)) or plain(a, b))
    reach = covertree.reach_of(0.98)
    same = vectors @ vectors.T >= 0.98
    for sides in ([np.arange(900)], [np.arange(0, 900, 2), np.arange(1, 900, 2)]):
        trees = [covertree.cover_tree(vectors, side, int(side[0]), 2.0, reach) for side in sides]
        i, j = covertree.linked_pairs(vectors, trees[0], trees[-1], 0.98)
        found = sorted(zip(np.minimum(i, j).tolist(), np.maximum(i, j).tolist()))
        across = len(sides) == 2
        assert found == [(a, b) for a, b in np.argwhere(np.triu(same, 1)).tolist() if not across or (a + b) % 2]
    assert sum(measured) < 900 * 900 / 4


@pytest.mark.parametrize("block, chunk", [(covertree.BLOCK_VECTORS, covertree.CHUNK_VECTORS), (9, 25)])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(covertree, "BLOCK_VECTORS", block)
    monkeypatch.setattr(covertree, "CHUNK_VECTORS", chunk)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(8, 16))
    vectors = [(centres[k % 8] + draw.normal(size=16) * 0.12).tolist() for k in range(160)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)] + [(160, vectors[0], 0), (161, vectors[0], None), (162, None, 0), (163, [0.0] * 16, 0), (164, [float("nan")] * 16, 0), (165, [], 0), (166, [None, 1.0], 0)]
    df = spark.createDataFrame(rows, "id long, v array<double>, g int")
    usable = [(k, np.array(v) / np.linalg.norm(v), g) for k, v, g in rows[:161]]
    links = {k: [j for j, w, h in usable if j != k and g == h and v @ w >= 0.9] for k, v, g in usable}
    got = {r["id"]: r for r in covertree.similar_vectors(df, "id", F.col("v"), F.col("g"), 0.9).collect()}
    assert len(got) == len(rows)
    for k, _, _ in rows:
        seen, waiting = {k}, [k]
        while waiting:
            new = set(links.get(waiting.pop(), ())) - seen
            seen |= new
            waiting += new
        assert (got[k]["n_links"], got[k]["component"]) == (len(links.get(k, ())), min(seen))


def test_no_vectors_give_no_rows(spark):
    none = spark.createDataFrame([], "id long, v array<float>, g int")
    assert covertree.similar_vectors(none, "id", F.col("v"), F.col("g"), 0.9).count() == 0


def test_byte_pairs_equal_the_tokenizers_library(texts):
    from tokenizers import Tokenizer

    path = tokens.tokenizer_file("byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    draw = random.Random(4)
    encoder = bpe.Encoder(path)
    made = ["".join(draw.choice("aaeeth  in\n\t.,'s1é漢\x1c<|endoftext|>") for _ in range(draw.randrange(40))) for _ in range(500)] + ["a<|endoftext|> b"]
    for text, ids in zip(made, encoder.encode(made)):
        assert np.frombuffer(ids, np.uint32).tolist() == known.encode(text, add_special_tokens=False).ids
    decoded = bpe.decode(bpe.encode(texts, F.col("text"), path), F.col("ids"), path).collect()
    assert [r["decoded"] for r in sorted(decoded, key=lambda r: r["doc_id"])] == [t or "" for t in ODD_TEXTS]


def test_archives_give_back_their_pages(spark, scratch):
    magic = "\x1f\x8b\x08 not a record"
    pages = [(k, f"http://example.org/{k}", html) for k, html in enumerate([None, "", "same", "same", magic * 50, "é" * 70_000, "same"])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = os.path.join(scratch, "archives")
    archives = warc.write_archives(df, "page_id", F.col("url"), F.encode("html", "UTF-8"), folder)
    for range_bytes in (97, 1 << 20):
        got = {int(r["record_id"]): r for r in warc.read_archives(spark, archives, folder, range_bytes).collect()}
        assert len(got) == len(pages)
        for k, _, html in pages:
            first = min(j for j, _, other in pages if (other or "") == (html or ""))
            assert got[k]["payload_bytes"] == len((html or "").encode())
            assert (got[k]["record_type"], got[k]["refers_to"]) == (("response", None) if k == first else ("revisit", str(first)))
            assert k != first or bytes(got[k]["payload"]).decode() == (html or "")


def test_packing_is_whole_and_tight(spark):
    draw = random.Random(5)
    df = spark.createDataFrame([(k, draw.choice([1, 7, 30, 44, 51, 100])) for k in range(300)], "id long, length long")
    got = packing.pack(df, "length", "id", 100).collect()
    inside = collections.defaultdict(list)
    for r in got:
        inside[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in inside.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert len(got) == 300 and len(inside) <= 1.2 * sum(r["length"] for r in got) / 100 + 1
    assert packing.pack(empty(df), "length", "id", 100).count() == 0


def test_word_tokens_are_cut_into_pieces(texts):
    from tokenizers import Tokenizer

    path = tokens.tokenizer_file("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    found = collections.defaultdict(bytes)
    for r in sorted(tokens.pieces(texts, "doc_id", F.col("text"), path, 1, 10).collect(), key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] * 4 == len(found[r["doc_id"]]) and len(r["ids"]) <= 40
        found[r["doc_id"]] += bytes(r["ids"])
    assert [np.frombuffer(found[k], np.uint32).tolist() for k in range(len(ODD_TEXTS))] == [known.encode(t or "", add_special_tokens=False).ids + [1] for t in ODD_TEXTS]


def sentences(spark, change):
    """Invented texts of six-letter words; ``change`` alters every third."""
    draw = random.Random(6)
    rows = []
    for k in range(600):
        words = ["".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(30)]
        rows.append((k, int(k % 3 == 0), " ".join(change(k, words) if k % 3 == 0 else words)))
    return spark.createDataFrame(rows, "id long, label int, text string")


def share_right(scored):
    right = [(r["score"] >= 0.5) == bool(r["label"]) for r in scored.collect()]
    return sum(right) / len(right)


def test_toxicity_of_unseen_texts(spark, texts):
    # The insults are made up.
    df = sentences(spark, lambda k, words: [*words, "zzorky" if k % 2 else "vunkwit"])
    model = toxicity.train(df.where("id < 400"))
    assert share_right(toxicity.toxicity_scores(df.where("id >= 400"), F.col("text"), model)) >= 0.95
    assert toxicity.toxicity_scores(texts, F.col("text"), model).where("score between 0 and 0.5").count() == len(ODD_TEXTS)
    untrained = toxicity.train(empty(df))
    assert toxicity.toxicity_scores(texts, F.col("text"), untrained).where("score < 0.5").count() == len(ODD_TEXTS)


def test_toxicity_by_several_words_that_ordinary_texts_hold_too(spark):
    # The root "grolmik" is made up.  Toxic texts have it four times with changing ends, two of five ordinary ones have it once.
    draw = random.Random(7)
    rows = []
    for k in range(900):
        words = ["".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(60)]
        toxic = k % 6 == 0
        for _ in range(4 if toxic else int(k % 5 < 2)):
            words.insert(draw.randrange(60), "grolmik" + "".join(draw.choice("abcdefghij") for _ in range(3)))
        rows.append((k, int(toxic), " ".join(words)))
    df = spark.createDataFrame(rows, "id long, label int, text string")
    scored = toxicity.toxicity_scores(df.where("id >= 600"), F.col("text"), toxicity.train(df.where("id < 600")))
    assert share_right(scored.where("label = 1")) >= 0.95
    assert share_right(scored.where("label = 0")) >= 0.95


def test_quality_of_unseen_texts(spark, texts):
    df = sentences(spark, lambda k, words: [f"{word}###" for word in words])
    weights = quality.train(df.where("id < 400"))
    assert share_right(quality.quality_scores(df.where("id >= 400"), F.col("text"), weights)) >= 0.95
    untrained = quality.train(empty(df))
    assert quality.quality_scores(texts, F.col("text"), untrained).where("score = 0.5").count() == len(ODD_TEXTS)


def test_licence_notices(spark, texts):
    lines = ["plain words here", "  released under the MIT licence! Released under the MIT License.", "RELEASED under the mit   License", "Licensed under CC BY-NC 4.0."]
    df = spark.createDataFrame([(1, "\n".join(lines)), (2, None), (3, "word " * 5000)], "doc_id long, text string")
    got = {(r["id"], r["line"]): (r["licence"], r["dice"]) for r in licences.licence_notices(df, "doc_id", F.col("text")).collect()}
    assert got == {(1, 1): ("MIT", 1.0), (1, 2): ("MIT", 1.0), (1, 3): ("CC-BY-NC-4.0", 1.0)}
    assert licences.licence_notices(texts, "doc_id", F.col("text")).count() == 0


def test_licences_within_and_across_lines(spark):
    # The names are made up.
    made = {
        "MIT": ["Copyright 2024 Ann Example. All rights reserved. Released under the MIT License.", dict(licences.GRANTS)["MIT"].replace(" ", "\n")],
        "GPL-3.0": ["This work is licensed under the GNU\nGeneral Public License, version 3.", dict(licences.GRANTS)["GPL-3.0"]],
        "BSD-3-Clause": [dict(licences.GRANTS)["BSD-3-Clause"].replace("the copyright holder", "Ann Example")],
        "BSD-2-Clause": [dict(licences.GRANTS)["BSD-2-Clause"]],
        "GPL-3.0-or-later": ["# SPDX-License-Identifier: GPL-3.0-or-later"],
    }
    expected = [(licence, text) for licence, found in made.items() for text in found]
    df = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(expected)], "doc_id long, text string")
    got = sorted((r["id"], r["line"], r["licence"]) for r in licences.licence_notices(df, "doc_id", F.col("text")).collect())
    assert got == [(k, 0, licence) for k, (licence, _) in enumerate(expected)]
    spdx = {"GPL-3.0-or-later": expected[-1][1]}
    assert [r["dice"] for r in licences.licence_notices(df, "doc_id", F.col("text"), spdx).collect()] == [1.0]
