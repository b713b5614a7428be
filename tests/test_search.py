"""The search index of the prose and the mentions of titles, against small answers and SQL."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from lexlink.plans import search as P
from tests.conftest import exchanged_bytes, rows

LINES = "doc_id long, line_no int, line_id long, line string"


def test_index_numbers_words_across_lines(spark):
    lines = spark.createDataFrame([
        (1, 2, 10, "hen: The FOX"), (1, 1, 12, "A fox, a hen"), (1, 1, 12, "A fox, a hen"), (1, 1, 11, None),
        (2, 1, 13, "of the"), (3, 5, 14, "fox")], LINES)
    assert sorted(rows(P.prose_index(lines))) == [
        ("fox", 1, [1, 6]), ("fox", 3, [0]), ("hen", 1, [3, 4])]
    assert rows(P.prose_index(lines.limit(0))) == []


def test_lookup_reads_few_files(spark, data_dir, scratch):
    path, small_files = f"{scratch}/index", "spark.sql.adaptive.coalescePartitions.enabled"
    index = P.prose_index(spark.read.parquet(f"{data_dir}/sf0.01/prose_lines.parquet")).repartition(8)
    spark.conf.set(small_files, "false")
    P.save_index(index, path)
    spark.conf.unset(small_files)
    saved = spark.read.parquet(path)
    ranges = saved.groupBy(F.input_file_name()).agg(F.min("token").alias("a"), F.max("token").alias("b")).collect()
    word = saved.agg(F.max("token")).first()[0]
    assert len(ranges) > 1 and sum(r.a <= word <= r.b for r in ranges) < len(ranges)
    found = saved.where(F.col("token") == word)
    assert "EqualTo(token," in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == index.where(F.col("token") == word).count() > 0


def test_mentions_overlap_and_ignore_case(spark):
    titles = spark.createDataFrame([("New York",), ("new  YORK",), ("York",), ("York New",), ("a a",), (None,), (" ",), ("Rome",)],
                                   "line string")
    prose = spark.createDataFrame([(1, "new york NEW York"), (1, "york"), (2, "New, York a a a"), (2, "new"), (2, "york"), (3, None)],
                                  "doc_id long, line string")
    assert sorted(rows(P.title_mentions(titles, prose, " ,"))) == [
        ("a a", 2, 1), ("new york", 3, 2), ("york", 5, 2), ("york new", 1, 1)]
    assert rows(P.title_mentions(titles.limit(0), prose, " ")) == []


def test_frequent_words_do_not_meet_all_their_titles(spark, monkeypatch):
    monkeypatch.setattr(P, "broadcast_if_small", lambda df: df)
    titles = spark.createDataFrame([("the " + " ".join(f"word{i}" for i in range(n)),) for n in range(1, 60)], "line string")
    prose = spark.createDataFrame([(1, "the " * 200 + "word0 word1")], "doc_id long, line string")
    assert sorted(rows(P.title_mentions(titles, prose, " "))) == [("the word0", 1, 1), ("the word0 word1", 1, 1)]
    assert exchanged_bytes(spark, lambda: P.title_mentions(titles, prose, " ")) < 200_000


@pytest.mark.parametrize("part", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [(P.prose_index_from_tables, P.PROSE_INDEX_SQL),
                                      (P.title_mentions_from_tables, P.TITLE_MENTIONS_SQL)], ids=["index", "mentions"])
def test_job_matches_reference_sql(spark, data_dir, part, job, sql):
    con = duckdb.connect()
    for name in ("title_lines", "prose_lines", "delimiter_lines"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{part}/{name}.parquet'")
    found = sorted(rows(job(spark, f"{data_dir}/{part}")))
    assert found and found == sorted(con.sql(sql).fetchall())
