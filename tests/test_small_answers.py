"""Jobs on small made-up inputs, with answers worked out by hand."""

from __future__ import annotations

import pytest

from lexlink.operators import graph as G
from lexlink.operators import stats as S
from lexlink.plans import links as L
from lexlink.plans import titles as T
from lexlink.sources.tables import read_stop_words
from tests.conftest import rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))

    def save(name, column, *values):
        spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"line_id long, {column} string") \
            .write.parquet(f"{base}/{name}.parquet")

    save("link_lines", "line", "1: 2 3", "2: 3 3", "4: 2 5", "5: 4", "broken", None)
    save("league_lines", "line", "1", " 2 ", "5", "77")
    save("league_tokens", "line", "1 2", "5 77")
    save("stop_words", "word", "the", "", "the", None, "The")
    save("title_lines", "line", "b a", "a b", "c", "a")
    save("delimiter_lines", "line", " ")
    save("prose_lines", "line", "dog cat dog", "the dog; cat owl")
    return base


def test_linked_pages(spark, folder):
    assert sorted(rows(L.keep_linked_from_tables(spark, folder))) == [(2, 2), (3, 3), (4, 1), (5, 1)]


def test_pages_that_members_link_to(spark, folder):
    assert rows(L.top_league_targets_from_tables(spark, folder), "page", "cnt") == [(2, 1), (4, 1), (3, 3)]


def test_popularity_and_ranks_with_text_ids(spark, folder):
    assert sorted(rows(L.league_popularity_str_from_tables(spark, folder))) == [
        ("1", 0), ("2", 1), ("3", 3), ("4", 1), ("5", 0)]
    assert sorted(rows(L.league_member_rank_str_from_tables(spark, folder))) == [("1", 0), ("2", 2), ("5", 1)]


def test_stop_list_keeps_empty_entries_once(spark, folder):
    assert sorted(rows(read_stop_words(spark, folder))) == [("",), ("The",), ("the",)]


def test_prose_word_statistics(spark, folder):
    # dog 3, cat 2, owl 1
    assert dict(rows(T.top_words_statistics_from_tables(spark, folder), "stat", "value")) == {
        "Mean": 2, "Sum": 6, "Min": 1, "Max": 3, "Var": 2}


def test_tokens_in_order(spark, folder):
    ordered = T.sort_by_key_from_tables(spark, folder).orderBy("pos")
    assert rows(ordered, "token", "cnt") == [("a", 3), ("b", 2), ("c", 1)]


def test_single_figures(spark):
    counts = spark.createDataFrame([(4,), (1,), (10,)], "cnt long")
    assert rows(S.counts_sum(counts)) == [(15,)]
    assert rows(S.counts_min_max(counts)) == [(1, 10)]
    assert rows(S.counts_range(counts)) == [(9,)]


def test_members_listed_in_both_forms(spark):
    lines = spark.createDataFrame([("1 2",), ("5",)], "line string")
    assert sorted(rows(G.league_members_int(lines))) == [(1,), (2,), (5,)]
