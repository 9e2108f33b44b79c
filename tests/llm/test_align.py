"""Aligned tokenizers against a plain comparison of token ends."""

import collections
import random

from pyspark.sql import functions as F

from starmill.llm import align, tokens

ODD = [None, "", " ", "  two  spaces ", "a▁b", "\n\n line\r\n end \t", "<s> <|endoftext|> </s>", "x" * 20_000, "é漢字 😀 \x1c\x85 .,", " ᚠ ꟻ\U00018ef6"]


def plain(texts, path_a, path_b):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    byte_of = align.byte_of_character()
    sides, counts = [], collections.Counter()
    for text in texts:
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            sides.append(([], [], []))
            continue
        ends = []
        for found in (bytes_a, bytes_b):
            at, own = 0, []
            for token in found:
                at += len(token)
                own.append(at)
            ends.append(own)
        where = dict(zip(ends[1], range(len(ends[1]))))
        links = [(i, where[e]) for i, e in enumerate(ends[0]) if e in where]
        sides.append((ids_a, ids_b, links))
        counts.update((ids_a[i], ids_b[j]) for i, j in links)
    best = collections.defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    rows = []
    for ids_a, ids_b, links in sides:
        groups, i0, j0 = [], 0, 0
        for i, j in links:
            groups.append(",".join(map(str, ids_a[i0 : i + 1])) + "|" + ",".join(map(str, ids_b[j0 : j + 1])))
            i0, j0 = i + 1, j + 1
        own = [counts[ids_a[i], ids_b[j]] for i, j in links]
        n_best = sum(n == best[ids_b[j]] for n, (_, j) in zip(own, links))
        rows.append((len(ids_a), len(ids_b), len(links), len(links), n_best, sum(own), ";".join(groups)))
    return rows, counts


def test_alignment_equals_a_plain_one(spark):
    draw = random.Random(3)
    words = ["the", "The", "and", "unbelievable", "naïve", "3.14", "e\n", "don't", "x=y;", "zzqj", "  ", "\t", "»", "ñandú"]
    texts = ODD + [" ".join(draw.choice(words) for _ in range(draw.randrange(60))) for _ in range(600)] + ["the and"] * 3000
    paths = tokens.tokenizer_file("byte_bpe_50k.json"), tokens.tokenizer_file("piece_bpe_32k.model")
    expected, counts = plain(texts, *paths)
    df = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, pair string").coalesce(2)
    found = align.align_tokenizers(df, "doc_id", F.col("text"), *paths)
    got = {r["id"]: tuple(r)[1:] for r in found.documents.collect()}
    assert [got[k] for k in range(len(texts))] == expected
    assert {(r["a"], r["b"]): r["links"] for r in found.pairs.collect()} == dict(counts)
    hashed = align.align_tokenizers(df.limit(0), "doc_id", F.col("text"), *paths, hash_groups=True)
    assert hashed.documents.count() == hashed.pairs.count() == 0


def test_both_libraries_give_the_same_ids():
    tokenizer = align.ByteLevel(tokens.tokenizer_file("byte_bpe_50k.json"))
    draw = random.Random(5)
    letters = "aeinst  ,.'\n\t\r\x00\x1c\x85\xa0éß×½²ªΩж١“”…—漢かカ0<|endoftext|>"
    for _ in range(3000):
        text = "".join(draw.choice(letters) for _ in range(draw.randrange(40)))
        assert tokenizer.encode(text) == tokenizer.exact.encode(text, add_special_tokens=False).ids, text
    for point in [*range(0x250), *range(0x400, 0x500), *range(0x2010, 0x205F), *range(0x3041, 0x30FB)]:
        text = f"a{chr(point)}1 {chr(point)}{chr(point)} "
        assert tokenizer.encode(text) == tokenizer.exact.encode(text, add_special_tokens=False).ids, text
