"""Title and prose term counts on small hand-made lines with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexlink.operators import ranking as R
from lexlink.operators import stats as S
from lexlink.operators import text as X
from lexlink.plans import titles as T
from lexlink.runtime import broadcast_if_small
from tests.conftest import rows

# Made-up titles and prose for the tests, with known counts.
TITLES = [
    "The_Red_Fox",
    "Red_fox_(animal)",
    "A_Tale_of_the_RED_Sea",
    "Sea,_Sky;_and_Fox",
    "Blue_Sky",
    "red__sea",
]
# Delimiters: space and _ ( ) , ;
DELIMS = " _(),;"
# 'Blue' has a capital, so it never matches a lower-cased token.
STOP = ["the", "a", "of", "and", "Blue"]

PROSE = [
    "The cat and the Cat; THE cat-flap is not a door.",
    "Don't feed cat/dog at 9:30 (dog_food)!",
    "zebra [Zebra] yak",
]


@pytest.fixture
def titles(spark):
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(TITLES)] + [(99, None)],
                                  "line_id long, line string")
    stop = spark.createDataFrame([(w,) for w in STOP], "token string")
    return lines, stop


def test_title_count(titles):
    lines, stop = titles
    got = sorted(rows(T.title_counts(lines, DELIMS, stop)))
    assert got == [("animal", 1), ("blue", 1), ("fox", 3), ("red", 4), ("sea", 3),
                   ("sky", 2), ("tale", 1)]


@pytest.mark.parametrize("n,expected", [
    (2, [("sea", 3), ("red", 4)]),
    (3, [("fox", 3), ("sea", 3), ("red", 4)]),
    (5, [("tale", 1), ("sky", 2), ("fox", 3), ("sea", 3), ("red", 4)]),
    (0, []),
    (-3, []),
    (50, [("animal", 1), ("blue", 1), ("tale", 1), ("sky", 2), ("fox", 3), ("sea", 3),
          ("red", 4)]),
])
def test_top_titles_order_and_ties(titles, n, expected):
    lines, stop = titles
    assert rows(T.top_titles(lines, DELIMS, stop, n)) == expected


@pytest.mark.parametrize("n,expected", [
    (3, {"Mean": 3, "Sum": 10, "Min": 3, "Max": 4, "Var": 1}),
    (5, {"Mean": 2, "Sum": 13, "Min": 1, "Max": 4, "Var": 3}),
    (0, {}),
])
def test_top_title_statistics(titles, n, expected):
    lines, stop = titles
    got = dict(rows(T.top_title_statistics(lines, DELIMS, stop, n)))
    assert got == expected


def test_variance_of_top_five(titles):
    lines, stop = titles
    top = R.top_n(T.title_counts(lines, DELIMS, stop), 5, "token")
    (value,) = rows(S.counts_variance(top))[0]
    assert value == pytest.approx(1.04)


def test_comma_only_delimiter_keeps_blank_tokens(spark):
    lines = spark.createDataFrame([(1, "x, ,X , y z")], "line_id long, line string")
    stop = spark.createDataFrame([], "token string")
    got = sorted(rows(T.title_counts(lines, ",", stop)))
    assert got == [("", 1), ("x", 2), ("y z", 1)]


def test_line_breaks_always_delimit_and_java_trim(spark):
    # Made-up title with CR/LF, a vertical tab and a no-break space.
    lines = spark.createDataFrame([(1, "Ab\r\ncd\x0b_ Ef\x01")], "line_id long, line string")
    toks = rows(X.normalize_tokens(X.tokenize_titles(lines, "_")), "pos", "token")
    assert toks == [(0, "ab"), (1, "cd"), (2, " ef")]


def test_unicode_lower_case(spark):
    lines = spark.createDataFrame([(1, "İlvar ΟΔΟΣ STRASSE")], "line_id long, line string")
    toks = [t for (t,) in rows(X.normalize_tokens(X.tokenize_titles(lines, " ")), "token")]
    assert toks == ["i̇lvar", "οδος", "strasse"]


def test_positions_count_all_tokens_before_dropping(spark):
    lines = spark.createDataFrame([(5, "the_Fox_the_end"), (5, "the_Fox_the_end")],
                                  "line_id long, line string")
    stop = spark.createDataFrame([("the",)], "token string")
    kept = X.drop_stopwords(X.normalize_tokens(X.tokenize_titles(lines, "_")), stop)
    assert kept.columns == ["line_id", "pos", "token"]
    assert sorted(rows(kept)) == [(5, 1, "fox"), (5, 1, "fox"), (5, 3, "end"), (5, 3, "end")]


def test_title_corpus_summary(titles):
    lines, stop = titles
    more = lines.unionByName(lines.sparkSession.createDataFrame(
        [(7, "__,;"), (8, "")], "line_id long, line string"))
    got = T.title_corpus_summary(more, DELIMS, stop).first().asDict()
    assert got == {"rows": 9, "null_rows": 1, "empty_rows": 2, "token_occurrences": 20,
                   "stop_occurrences": 5, "term_occurrences": 15, "distinct_terms": 7}


def test_top_title_lines(titles):
    lines, _ = titles
    more = lines.unionByName(lines.sparkSession.createDataFrame(
        [(7, " red__SEA\t"), (8, "\x0b"), (9, "Blue_Sky")], "line_id long, line string"))
    got = T.top_title_lines(more, 2)
    assert rows(got) == [("blue_sky", 2), ("red__sea", 2)]


def test_top_words(spark):
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(PROSE)],
                                  "line_id long, line string")
    got = rows(T.top_words(lines))
    assert got == [("Don't", 1), ("Zebra", 1), ("door", 1), ("feed", 1), ("flap", 1),
                   ("food", 1), ("yak", 1), ("zebra", 1), ("dog", 2), ("cat", 3)]


def test_common_words_dropped_in_any_case(spark):
    lines = spark.createDataFrame([(1, "\x0bNOT the Am x NOT\x0bthe")], "line_id long, line string")
    assert rows(X.drop_common_words(X.tokenize_prose(lines)), "token") == [("x",), ("NOT\x0bthe",)]


def test_stopword_hits(spark):
    lines = spark.createDataFrame([(1, "the_The_of_x"), (2, "the")], "line_id long, line string")
    raw = X.tokenize_titles(lines, "_", keep=(), with_position=False)
    stop = spark.createDataFrame([("the",), ("The",), (" of",), ("the",)], "token string")
    got = sorted(rows(X.stopword_hits(X.normalize_tokens(raw), stop)))
    assert got == [(" of", 0), ("The", 0), ("the", 3)]


def test_delimiter_chars_from_lines(spark):
    lines = spark.createDataFrame([(" _,",), ("()\U0001F600",), (",",), (None,)], "line string")
    assert X.delimiter_chars(lines) == "".join(sorted(" _,()\U0001F600"))


def test_broadcast_only_within_bounds(spark):
    side = spark.createDataFrame([("abc",), ("de",)], "token string")
    hinted = broadcast_if_small(side)._jdf.queryExecution().logical().toString()
    assert "broadcast" in hinted.lower()
    assert broadcast_if_small(side, max_rows=1) is side
    assert broadcast_if_small(side, max_bytes=4) is side


def test_supplementary_delimiter(spark):
    lines = spark.createDataFrame([(1, "a\U0001F600b")], "line_id long, line string")
    assert rows(X.tokenize_titles(lines, "\U0001F600"), "token") == [("a",), ("b",)]


def test_no_python_in_count_plan(titles):
    lines, stop = titles
    plan = T.title_counts(lines, DELIMS, stop)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_n_plan_is_take_ordered(titles):
    lines, stop = titles
    df = R.top_n(T.title_counts(lines, DELIMS, stop), 10, "token")
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()


def test_empty_summary_has_no_rows(spark):
    empty = spark.createDataFrame([], "token string, cnt long")
    for fn in (S.summarize_counts, S.counts_sum, S.counts_mean, S.counts_min_max,
               S.counts_range, S.counts_variance):
        assert fn(empty).count() == 0


def test_summary_truncates_mean(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 2)], "token string, cnt long")
    assert dict(rows(S.summarize_counts(counts))) == {
        "Mean": 1, "Sum": 3, "Min": 1, "Max": 2, "Var": 1}
    assert rows(S.counts_mean(counts.where(F.lit(True)))) == [(1,)]
