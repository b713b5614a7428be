"""Misspellings and fixed phrases, against brute-force answers."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import duckdb
import pytest

from lexlink.plans import wording as W
from lexlink.plans import titles as T
from tests.conftest import rows


def one_slip(a, b):
    if a == b:
        return False
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def plain_misspellings(counts):
    words = {w: c for w, c in counts.items() if len(w) >= 5 and w.isalpha()}
    found = []
    for word, cnt in words.items():
        better = [(c, w.encode(), w) for w, c in words.items() if c >= 20 * cnt and one_slip(word, w)]
        if better:
            found.append((word, cnt, max(better)[2], max(better)[0]))
    return sorted(found)


def test_misspellings_of_random_words(spark):
    pick = random.Random(4)
    counts = {"".join(pick.choice("aab𐐨é") for _ in range(pick.randrange(4, 7))): pick.choice((1, 2, 20, 40, 800))
              for _ in range(900)} | {"letter1": 1, "letters": 90}
    found = W.misspellings(spark.createDataFrame(list(counts.items()), "token string, cnt long"))
    assert sorted(rows(found)) == plain_misspellings(counts)


def test_title_misspellings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    counts = dict(rows(T.title_count_from_tables(spark, folder)))
    found = sorted(rows(W.title_misspellings_from_tables(spark, folder)))
    frequent = {w: c for w, c in counts.items() if c >= 20}
    expected = plain_misspellings(frequent | {w: c for w, c in counts.items() if any(one_slip(w, f) for f in frequent)})
    assert found == expected


@pytest.mark.parametrize("part", ["sf0.001", "odd", "sf0.01"])
def test_phrases_match_reference_sql(spark, data_dir, part):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW prose_lines AS SELECT * FROM '{data_dir}/{part}/prose_lines.parquet'")
    found = {r[:3]: r[3] for r in rows(W.prose_phrases_from_tables(spark, f"{data_dir}/{part}"))}
    expected = {r[:3]: r[3] for r in con.sql(W.FIXED_PHRASES_SQL).fetchall()}
    assert found == pytest.approx(expected)


def test_phrase_of_a_made_up_text(spark):
    lines = spark.createDataFrame([("red fox, red hen. Blue fox",)] * 3 + [("New York the end",)] * 9 + [(None,), ("",)], "line string")
    assert [r[:3] for r in rows(W.fixed_phrases(lines))] == [("new", "york", 9)]
    assert rows(W.fixed_phrases(lines.limit(0))) == []


def test_rising_words_match_a_plain_count(spark):
    pick, start = random.Random(6), datetime(2026, 3, 2)
    seen = [(start + timedelta(hours=pick.choice((0, 1, 2, 20, 25, 26, 49, 90)), minutes=pick.randrange(60)),
             pick.choice("aabbcdefghijklmnop")) for _ in range(900)]
    counts = Counter((at.replace(minute=0), word) for at, word in seen)
    expected = []
    for hour in {h for h, _ in counts}:
        base = {k: c for k, c in counts.items() if hour - timedelta(hours=24) <= k[0] < hour}
        size = sum(c for (h, _), c in counts.items() if h == hour)
        rises = []
        for (h, word), cnt in counts.items():
            if h == hour and base:
                before = sum(c for (_, w), c in base.items() if w == word)
                rises.append((round(cnt - size * before / sum(base.values()), 6), word, cnt))
        expected += [(hour, word, cnt, rise) for rise, word, cnt in sorted(rises, reverse=True)[:3] if rise > 0]
    found = W.rising_words(spark.createDataFrame(seen, "at timestamp, token string"), n=3)
    assert sorted(rows(found)) == sorted(expected)


def test_rising_title_words(spark, data_dir):
    found = rows(W.rising_title_words_from_tables(spark, f"{data_dir}/odd"))
    assert found and max(Counter(r[0] for r in found).values()) <= 10 and all(r[3] > 0 for r in found)
