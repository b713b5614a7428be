"""Collocations against a brute-force count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lexlink.llm import phrases


def plain_collocations(rows, support, best=2_000):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= support}
        kept = []
        for phrase, a in candidates.items():
            if any(len(q) == 3 and phrase in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items() if len(phrase) == 2):
                continue
            cuts = []
            for k in range(1, len(phrase)):
                left, right = count[phrase[:k]], count[phrase[k:]]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


def invented(count, seed):
    pick = random.Random(seed)
    words = ["New", "york", "city", "of", "the", "É", "x\xa0y", "and", "réd", "Tape"] + [f"w{i}" for i in range(40)]
    ends = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\v"]
    texts = ["".join(pick.choice(words[:pick.choice((4, 10, 50))]) + pick.choice(ends) for _ in range(pick.randrange(40)))
             for _ in range(count)]
    langs = ["en", "en", "en", "fr", None, "und"]
    return [(pick.choice(langs), t) for t in texts] + [("en", None), ("", ""), (None, " . ")]


@pytest.mark.parametrize("partitions, shard", [(1, 2_000_000), (3, 2_000_000), (40, 2_000_000), (2, 100)])
def test_collocations_equal_a_full_count(spark, monkeypatch, partitions, shard):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    rows = invented(400, partitions)
    docs = spark.createDataFrame([(*r, 1, "a") for r in rows], "lang string, text string, n int, phrase string")
    found = phrases.collocations(docs.repartition(partitions), support=5).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 5)


def test_large_counts_are_exact(spark):
    rows = [("en", "alpha beta, " * 60_000)] * 3 + [("en", "alpha. beta")]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert [tuple(r) for r in found] == [("en", 1, "alpha beta", 180_000, 180_001, 180_001, 360_002, 999_988)]


def test_shards_cut_long_texts_without_losing_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 7)
    rows = [("en", " ".join(["one two three four"] * 50))]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 10)


def test_few_are_kept_and_empty_tables_give_none(spark):
    rows = invented(300, 9)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(docs, support=3, best=4).collect())) == plain_collocations(rows, 3, 4)
    assert phrases.collocations(docs.where("false")).count() == 0
