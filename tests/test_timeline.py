"""Crawl visits, links in force and running totals, against answers worked out by hand and SQL."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import accumulate

import duckdb
import pytest
from pyspark.sql import functions as F

from lexlink.operators.ranking import running_total
from lexlink.plans import timeline as P
from tests.conftest import rows

START = datetime(1969, 12, 31, 23, 30)


def crawl(spark, listed):
    """Rows of id, line and minutes since the start."""
    return spark.createDataFrame([(i, line, START + timedelta(minutes=m)) for i, line, m in listed],
                                 "line_id long, line string, crawled_at timestamp")


def at(minutes):
    return START + timedelta(minutes=minutes)


def test_visits_split_after_more_than_an_hour(spark):
    lines = crawl(spark, [
        (1, "1: 2 3", 0), (2, "1: 3 1", 60), (2, "1: 3 1", 60), (3, "1:", 120), (4, "1: 4", 181), (5, "1: x", 230),
        (6, "1: 4 4", 290), (7, "007:", 5), (8, None, 6), (9, "7:", 5)])
    assert sorted(rows(P.crawl_visits(lines))) == [
        (1, at(0), at(120), 3, 3), (1, at(181), at(181), 1, 1), (1, at(290), at(290), 1, 1), (7, at(5), at(5), 2, 0)]
    assert rows(P.crawl_visits(lines.limit(0))) == []


def test_links_of_visits_are_dealt_out_before_they_are_compared(spark, monkeypatch):
    monkeypatch.setattr(P, "ROWS_COMPARED_AT_ONCE", 2)
    plan = P.crawl_visits(crawl(spark, [(1, "1: 2 3 4", 0)]))._jdf.queryExecution().executedPlan().toString()
    assert ", 3), REPARTITION_BY_NUM" in plan and "Expand" not in plan


def test_live_links_follow_the_newest_rows(spark):
    lines = crawl(spark, [
        (1, "1: 2 3 3", 0), (3, "1: 3 4", 10), (2, "1: 9", 10), (4, "2: 2", 10), (3, "1: 3 4", 10),
        (5, "1: bad", 20), (6, "1: 3 4", 500), (7, "1:", 501), (8, "2: 2 1", 9000), (9, "", 9001)])
    assert sorted(rows(P.live_links(lines))) == [
        (at(0), 2, 0, 2), (at(10), 2, 1, 3), (at(500), 0, 0, 3), (at(501), 0, 2, 1), (at(9000), 1, 0, 2)]
    assert rows(P.live_links(lines.limit(0))) == []


def test_running_total_over_many_ranges(spark):
    amounts = [(i * 7919) % 23 - 11 for i in range(3_000)]
    df = spark.createDataFrame(list(enumerate(amounts)), "at long, n long").orderBy(F.xxhash64("at"))
    assert [r[2] for r in sorted(rows(running_total(df, ["at"], F.col("n"))))] == list(accumulate(amounts))


@pytest.mark.parametrize("part", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [(P.crawl_visits_from_tables, P.CRAWL_VISITS_SQL),
                                      (P.live_links_from_tables, P.LIVE_LINKS_SQL)], ids=["visits", "live links"])
def test_job_matches_reference_sql(spark, data_dir, part, job, sql):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW link_lines AS SELECT * FROM '{data_dir}/{part}/link_lines.parquet'")
    found = sorted(rows(job(spark, f"{data_dir}/{part}")))
    assert found and found == sorted(con.sql(sql).fetchall())
