"""Global ranks and top-N against brute-force answers computed in Python."""

from __future__ import annotations

import random

import pytest

from lexlink.operators import ranking as R
from tests.conftest import rows


def degree_rows(n: int, seed: int):
    rnd = random.Random(seed)
    # Skewed counts: most pages share a few small values, so tie groups are large.
    return [(page, min(int(rnd.paretovariate(1.2)) - 1, 50)) for page in rnd.sample(range(10**9), n)]


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_ordinal_rank_matches_sorted_position(spark, parts):
    data = degree_rows(3000, parts)
    df = spark.createDataFrame(data, "page long, cnt long")
    ranked = dict((p, r) for p, r in rows(R.ordinal_rank(df, ["cnt", "page"], num_partitions=parts),
                                           "page", "rank"))
    expected = {p: i for i, (p, _) in enumerate(sorted(data, key=lambda r: (r[1], r[0])))}
    assert ranked == expected


def test_ordinal_rank_text_keys_by_bytes(spark):
    data = [("9", 1), ("10", 1), ("é", 0), ("z", 0), ("", 1)]
    df = spark.createDataFrame(data, "page string, cnt long")
    got = sorted(rows(R.ordinal_rank(df, ["cnt", "page"])), key=lambda r: r[2])
    assert [p for p, _, _ in got] == ["z", "é", "", "10", "9"]


def test_ordinal_rank_empty(spark):
    df = spark.createDataFrame([], "page long, cnt long")
    assert R.ordinal_rank(df, ["cnt", "page"]).count() == 0


def test_competition_rank(spark):
    data = degree_rows(500, 7)
    df = spark.createDataFrame(data, "page long, cnt long")
    got = dict(rows(R.competition_rank(df, "cnt"), "page", "rank"))
    counts = [c for _, c in data]
    assert got == {p: sum(1 for c2 in counts if c2 < c) for p, c in data}


def test_top_n_greater_key_wins(spark):
    data = degree_rows(800, 3)
    df = spark.createDataFrame(data, "page long, cnt long")
    got = rows(R.top_n_ascending(df, 25, "page"))
    expected = sorted(sorted(data, key=lambda r: (r[1], r[0]), reverse=True)[:25],
                      key=lambda r: (r[1], r[0]))
    assert got == expected
