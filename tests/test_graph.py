"""Link parsing, in-degrees, orphans, top links and league ranks on hand-made crawls."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexlink.operators import graph as G
from lexlink.operators import ranking as R
from lexlink.plans import links as L
from tests.conftest import rows

# A made-up crawl: a duplicate link, a self-link and target-only pages.
LINKS = ["1: 2 9 10", "2: 9 10 10", "3: 3", "4: 2 9", "5: 20"]


@pytest.fixture
def crawl(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(LINKS)], "line_id long, line string")


def league(spark, ids, kind="bigint"):
    return spark.createDataFrame([(i,) for i in ids], f"page {kind}")


def test_in_degree_zeros_and_duplicates(crawl):
    got = sorted(rows(G.in_degree(G.parse_adjacency_int(crawl))))
    assert got == [(1, 0), (2, 2), (3, 1), (4, 0), (5, 0), (9, 3), (10, 3), (20, 1)]


def test_out_degree(spark):
    lines = spark.createDataFrame([(1, "1: 2 2"), (2, "1: 3"), (3, "5:")], "line_id long, line string")
    assert sorted(rows(G.out_degree(G.parse_adjacency_int(lines)))) == [(1, 3), (5, 0)]


def test_orphans_exclude_self_linked(crawl):
    assert sorted(rows(L.orphan_pages(G.parse_adjacency_int(crawl)))) == [(1,), (4,), (5,)]


@pytest.mark.parametrize("n,expected", [
    (3, [(2, 2), (9, 3), (10, 3)]),
    (6, [(5, 0), (3, 1), (20, 1), (2, 2), (9, 3), (10, 3)]),
])
def test_top_popular_links(crawl, n, expected):
    assert rows(L.top_popular_links(G.parse_adjacency_int(crawl), n)) == expected


def test_league_rank_str_byte_ties(spark, crawl):
    adj = G.parse_adjacency_str(crawl)
    ranked = L.league_rank(adj, league(spark, ["1", "2", "3", "4", "5"], "string"))
    assert sorted(rows(ranked), key=lambda r: r[1]) == [
        ("20", 0), ("3", 1), ("2", 2), ("10", 3), ("9", 4)]


def test_league_rank_int_numeric_ties(spark, crawl):
    ranked = L.league_rank(G.parse_adjacency_int(crawl), league(spark, [1, 2, 3, 4, 5]))
    assert sorted(rows(ranked), key=lambda r: r[1]) == [(3, 0), (20, 1), (2, 2), (9, 3), (10, 4)]


def test_league_with_unknown_member(spark, crawl):
    ranked_str = L.league_rank(G.parse_adjacency_str(crawl),
                               league(spark, ["1", "2", "4", "77"], "string"))
    assert sorted(rows(ranked_str), key=lambda r: r[1]) == [("2", 0), ("10", 1), ("9", 2)]
    ranked_int = L.league_rank(G.parse_adjacency_int(crawl), league(spark, [1, 2, 4, 77]))
    assert sorted(rows(ranked_int), key=lambda r: r[1]) == [(2, 0), (9, 1), (10, 2)]


def test_league_member_rank_shares_ranks(spark, crawl):
    got = sorted(rows(L.league_member_rank(G.parse_adjacency_int(crawl),
                                           league(spark, [1, 2, 9, 10, 77]))))
    assert got == [(1, 0), (2, 1), (9, 2), (10, 2)]


def test_league_popularity_keeps_member_sources(spark, crawl):
    got = sorted(rows(G.league_popularity(G.parse_adjacency_int(crawl), league(spark, [1, 3]))))
    assert got == [(1, 0), (2, 1), (3, 1), (9, 1), (10, 1)]


# Made-up crawl lines, each exercising one parsing rule.
EDGE_LINES = [
    (1, "007: +8  -9", "accepted", 7, [8, -9]),
    (2, "1: 2: 3", "accepted", 1, [2]),
    (3, "5:", "accepted", 5, []),
    (4, "5 : 1", "accepted", 5, [1]),
    (5, " \t ", "blank", None, None),
    (6, None, "null", None, None),
    (7, "5", "no_colon", None, None),
    (8, "x: 1", "bad_id", None, None),
    (9, "1: y", "bad_id", None, None),
    (10, "1: 12\t13", "bad_id", None, None),
    (11, "1: 99999999999999999999", "bad_id", None, None),
    (12, "1: 5\u00a0", "bad_id", None, None),
    (19, "1: 5 ", "accepted", 1, [5]),
    (20, "1: 2\u0085", "bad_id", None, None),
    (21, "1\u2028: 2", "bad_id", None, None),
    (22, "1: 2 3\u2029", "bad_id", None, None),
    (13, "1: \u0661\u0662", "bad_id", None, None),
    (14, "\t3: 4 \t", "accepted", 3, [4]),
    (15, "1: 2 \t 3", "bad_id", None, None),
    (16, ": 1", "bad_id", None, None),
    (17, "1: -9223372036854775808 0009223372036854775807", "accepted", 1,
     [-9223372036854775808, 9223372036854775807]),
    (18, "1: 2: x", "accepted", 1, [2]),
]


@pytest.fixture
def edge(spark):
    return spark.createDataFrame([(i, t) for i, t, *_ in EDGE_LINES], "line_id long, line string")


def test_classification(edge):
    got = {r.line_id: (r.status, r.src, r.targets if r.status == "accepted" else None)
           for r in G.classify_links(edge).collect()}
    for line_id, _, status, src, targets in EDGE_LINES:
        assert got[line_id][0] == status, line_id
        if status == "accepted":
            assert got[line_id][1:] == (src, targets), line_id


def test_rejected_rows_have_reasons(edge):
    got = sorted(rows(G.reject_link_lines(edge), "line_id", "reason"))
    expected = sorted((i, s) for i, _, s, *_ in EDGE_LINES if s in ("no_colon", "bad_id"))
    assert got == expected


def test_text_ids(spark):
    # Made-up lines: padded, mixed-case and colon-heavy ids.
    lines = spark.createDataFrame([(1, "007: 7 AbC \t"), (2, "x:y: z"), (3, "q"), (4, "1:  \t a")],
                                  "line_id long, line string")
    got = sorted(rows(G.parse_adjacency_str(lines)))
    assert got == [(1, "007", ["7", "abc"]), (2, "x", ["y"]), (4, "1", ["", "a"])]
    assert sorted(rows(G.keep_unlinked(G.in_degree(G.parse_adjacency_str(lines))))) == [
        ("007",), ("1",), ("x",)]


def test_repeated_rows_count_twice(spark):
    lines = spark.createDataFrame([(1, "1: 2"), (1, "1: 2")], "line_id long, line string")
    adj = G.parse_adjacency_int(lines)
    assert sorted(rows(G.in_degree(adj))) == [(1, 0), (2, 2)]
    assert rows(G.link_contributions(adj).groupBy("w").count().orderBy("w")) == [(0, 2), (1, 2)]


def test_invariants_on_odd_crawl(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/link_lines.parquet")
    adj = G.parse_adjacency_int(lines).cache()
    degrees = G.in_degree(adj).cache()
    links = G.explode_links(adj)
    assert degrees.agg(F.sum("cnt")).first()[0] == links.count()
    sources = adj.select(F.col("src").alias("page")).distinct()
    targets = links.select(F.col("dst").alias("page")).distinct()
    assert sorted(rows(L.orphan_pages(adj))) == sorted(rows(sources.subtract(targets)))
    ranked = R.ordinal_rank(degrees, ["cnt", "page"])
    assert sorted(r for (r,) in rows(ranked, "rank")) == list(range(degrees.count()))
    adj.unpersist()
    degrees.unpersist()


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/link_lines.parquet")
    answers = []
    for parts in ("1", "7", "32"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        adj = G.parse_adjacency_int(lines.repartition(int(parts)))
        answers.append((sorted(rows(G.in_degree(adj))),
                        sorted(rows(R.ordinal_rank(G.in_degree(adj), ["cnt", "page"])))))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert answers[0] == answers[1] == answers[2]


def test_summary_of_small_crawl(spark):
    # Made-up crawl with a null, a blank, a colon-less and a bad-id row.
    lines = spark.createDataFrame(
        [(1, "1: 2 2 1"), (2, None), (3, " "), (4, "x"), (5, "3: q"), (6, "4:"), (6, "4:")],
        "line_id long, line string")
    got = G.link_graph_summary(G.classify_links(lines)).first().asDict()
    assert got == {"null_rows": 1, "blank_rows": 1, "rejected_rows": 2, "accepted_rows": 3,
                   "sources": 2, "pages": 3, "links": 3, "self_links": 1,
                   "repeated_links": 1, "orphans": 1}


def test_histogram_sums_to_pages(crawl):
    adj = G.parse_adjacency_int(crawl)
    hist = sorted(rows(L.in_degree_histogram(adj)))
    assert hist == [(0, 3), (1, 2), (2, 1), (3, 2)]


def test_members_from_tokens(spark):
    toks = spark.createDataFrame([("0042 42  7",), ("",), ("x -3 +5",), ("\t9",), ("8\u2028",)],
                                 "line string")
    assert sorted(rows(G.league_members_int(toks))) == [(-3,), (5,), (7,), (9,), (42,)]
    lines = spark.createDataFrame([(" 0042 ",), ("42",), ("",), ("AB",), ("42",)], "line string")
    assert sorted(rows(G.league_members_str(lines))) == [("",), ("0042",), ("42",), ("ab",)]


def test_league_join_is_broadcast(spark, crawl):
    df = G.keep_league_sources(G.parse_adjacency_int(crawl), league(spark, [1]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = L.in_degree_from_tables(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "crawled_at" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
