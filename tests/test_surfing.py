"""Page scores, distances, companions and link history, against brute-force answers."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import duckdb
import numpy as np
import pytest

from lexlink.operators import graph as G
from lexlink.plans import keywords as K
from lexlink.plans import surfing as P
from lexlink.sources.tables import read_league_tokens, table
from tests.conftest import rows

# Sources with their targets: repeated links, a self-link, pages without links, an island.
CRAWL = [(1, [2, 3, 3]), (2, [2, 1]), (3, []), (5, [6]), (6, [5]), (1, [4])]


def adjacency(spark, listed):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(listed)], "line_id long, src long, targets array<long>")


def solved_scores(listed):
    """The scores as the solution of their linear equations."""
    pages = sorted({p for src, targets in listed for p in (src, *targets)})
    at = {p: i for i, p in enumerate(pages)}
    links = np.zeros((len(pages),) * 2)
    for src, targets in listed:
        for dst in targets:
            links[at[dst], at[src]] += 1
    out = links.sum(0)
    moves = np.where(out > 0, links / np.maximum(out, 1), 1 / len(pages))
    return dict(zip(pages, np.linalg.solve(np.eye(len(pages)) - 0.85 * moves, np.full(len(pages), 0.15 / len(pages)))))


def accepted_rows(spark, folder):
    return [(r.src, r.targets) for r in G.parse_adjacency_int(table(spark, folder, "link_lines")).collect()]


def check_scores(found, listed):
    expected = solved_scores(listed)
    assert set(found) == set(expected)
    assert sum(found.values()) == pytest.approx(1, abs=1e-9)
    assert all(found[p] == pytest.approx(expected[p], rel=1e-7) for p in expected)


def test_page_scores_solve_their_equations(spark, data_dir):
    check_scores(dict(rows(P.page_rank(adjacency(spark, CRAWL)))), CRAWL)
    check_scores(dict(rows(P.page_rank(adjacency(spark, [(1, []), (2, [])])))), [(1, []), (2, [])])
    assert rows(P.page_rank(adjacency(spark, CRAWL).limit(0))) == []
    folder = f"{data_dir}/sf0.001"
    check_scores(dict(rows(P.page_rank_from_tables(spark, folder))), accepted_rows(spark, folder))


def test_distances_match_a_breadth_first_search(spark, data_dir):
    league = spark.createDataFrame([(2,), (2,), (99,)], "page long")
    assert dict(rows(P.league_distance(adjacency(spark, CRAWL), league))) == {
        1: 1, 2: 0, 3: 2, 4: 2, 5: None, 6: None}
    chain = [(i, [i + 1]) for i in range(20)]
    start = spark.createDataFrame([(0,)], "page long")
    assert dict(rows(P.league_distance(adjacency(spark, chain), start))) == {i: i for i in range(21)}
    folder = f"{data_dir}/odd"
    listed = accepted_rows(spark, folder)
    expected = dict.fromkeys({p for src, targets in listed for p in (src, *targets)})
    near, step = {r.page for r in read_league_tokens(spark, folder).collect()}, 0
    while near:
        expected |= dict.fromkeys(near & set(expected), step)
        near, step = {d for s, t in listed if s in near for d in t if expected[d] is None}, step + 1
    assert dict(rows(P.league_distance_from_tables(spark, folder))) == expected


def test_companions_count_rows_once(spark):
    adj = adjacency(spark, [(9, [1, 2, 2, 3]), (9, [1, 2]), (8, [1]), (7, [4, 3, 1]), (7, [5, 6]), (6, [])])
    league = spark.createDataFrame([(1,), (5,), (77,)], "page long")
    assert sorted(rows(P.related_pages(adj, league, n=2))) == [(1, 2, 2), (1, 3, 2), (5, 6, 1)]
    assert Counter(r[0] for r in rows(P.related_pages(adj, league))) == {1: 3, 5: 1}


def test_link_history_follows_the_newest_row(spark):
    day = [datetime(2026, 3, d) for d in range(1, 8)]
    lines = spark.createDataFrame([
        (1, "1: 2 3", day[1]), (2, "1: 3 3 1", day[3]), (2, "1: 3 3 1", day[3]), (3, "1: 2", day[0]),
        (4, "1: x", day[5]), (5, "7: 8", day[2]), (6, "7:", day[4]), (7, "5: 6", day[2]), (8, "5: 4", day[2]),
        (9, None, day[6])], "line_id long, line string, crawled_at timestamp")
    assert sorted(rows(P.link_history(lines))) == [
        (1, 1, day[3], day[3], True), (1, 2, day[0], day[1], False), (1, 3, day[1], day[3], True),
        (5, 4, day[2], day[2], True), (5, 6, day[2], day[2], False), (7, 8, day[2], day[4 - 2], False)]


def test_keywords_of_small_documents(spark):
    lines = spark.createDataFrame([(1, "The fox, the FOX; hen"), (1, None), (2, "hen and owl"), (3, "of the")],
                                  "doc_id long, line string")
    assert sorted(rows(K.prose_keywords(lines))) == [
        (1, "fox", 2, 1.386294), (1, "hen", 1, 0.0), (2, "hen", 1, 0.0), (2, "owl", 1, 0.693147)]
    assert rows(K.prose_keywords(lines, n=1).where("doc_id = 1"), "token") == [("fox",)]


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (P.related_pages_from_tables, P.MEMBER_COMPANIONS_SQL), (P.link_history_from_tables, P.LINK_HISTORY_SQL),
    (K.prose_keywords_from_tables, K.DOCUMENT_KEYWORDS_SQL)], ids=["companions", "history", "keywords"])
def test_job_matches_reference_sql(spark, data_dir, part, job, sql):
    con = duckdb.connect()
    for name in ("link_lines", "league_tokens", "prose_lines"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{part}/{name}.parquet'")
    found = sorted(rows(job(spark, f"{data_dir}/{part}")))
    assert found and found == sorted(con.sql(sql).fetchall())


def test_companions_are_counted_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(P, "ROWS_COMPARED_AT_ONCE", 2)
    adj = adjacency(spark, [(9, [1, 2, 2]), (9, [1, 2, 3]), (8, [1]), (7, [2, 3]), (7, [1, 4, 5])])
    found = P.related_pages(adj, spark.createDataFrame([(1,), (6,)], "page long"))
    assert sorted(rows(found)) == [(1, 2, 2), (1, 3, 1), (1, 4, 1), (1, 5, 1)]
    assert ", 3), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
