"""Round trips through text files in a fresh folder per test."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lexlink.operators import graph as G
from lexlink.plans import links as L
from lexlink.plans import titles as T
from lexlink.sources import text as io
from tests.conftest import rows


def test_read_lines_all_line_ends(spark, scratch):
    # Made-up text with every line end, a tab and an accent.
    path = os.path.join(scratch, "in.txt")
    with open(path, "wb") as fh:
        fh.write("a\r\nb\rc\n\td é \n\n".encode("utf-8"))
    assert rows(io.read_lines(spark, path)) == [("a",), ("b",), ("c",), ("\td é ",), ("",)]


def test_pairs_round_trip_and_refuse_existing(spark, scratch):
    df = spark.createDataFrame([("a,b", 3), ('q"', 1), (" x ", 12)], "token string, cnt long")
    out = os.path.join(scratch, "pairs")
    io.write_pairs(df, out, "token", "cnt")
    assert sorted(rows(io.read_lines(spark, out))) == sorted(
        [(" x \t12",), ("a,b\t3",), ('q"\t1',)])
    back = io.read_counts(spark, out).withColumnRenamed("key", "token")
    assert sorted(rows(back)) == sorted(rows(df))
    with pytest.raises(AnalysisException):
        io.write_pairs(df, out, "token", "cnt")


def test_read_counts_rejects_bad_lines(spark, scratch):
    # Deliberately broken saved-count lines, made up for the test.
    for name, text in (("notab", "abc\n"), ("badcount", "a\t1x\n")):
        path = os.path.join(scratch, name)
        with open(path, "w") as fh:
            fh.write(text)
        with pytest.raises(Exception):
            io.read_counts(spark, path).collect()


def test_keys_sorted_within_files(spark, scratch):
    df = spark.createDataFrame([(i,) for i in (10, -3, 9, 100, 2)], "page long").repartition(2)
    out = os.path.join(scratch, "keys")
    io.write_keys(df, out, "page")
    for name in os.listdir(out):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as fh:
                values = [int(v) for v in fh.read().split()]
            assert values == sorted(values)
    assert sorted(int(v) for (v,) in rows(io.read_lines(spark, out))) == [-3, 2, 9, 10, 100]


def test_single_sorted_file(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "token string, cnt long")
    out = os.path.join(scratch, "top")
    T.write_top(df.repartition(3), out)
    files = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as fh:
        assert fh.read().splitlines() == ["c\t1", "a\t2", "b\t2"]
    assert rows(io.read_numbered_lines(spark, out).orderBy("pos")) == [
        (0, "c\t1"), (1, "a\t2"), (2, "b\t2")]


def test_overwrite_replaces_content(spark, scratch):
    out = os.path.join(scratch, "ranks")
    spark.createDataFrame([("old",)], "line string").write.text(out)
    df = spark.createDataFrame([(5, 0), (7, 1)], "page long, rank long")
    io.write_overwrite(df, out, "page", "rank")
    assert sorted(rows(io.read_lines(spark, out))) == [("5\t0",), ("7\t1",)]


def test_failed_overwrite_raises_and_a_later_one_succeeds(spark, scratch):
    out = os.path.join(scratch, "ranks")
    df = spark.createDataFrame([(5, 0), (7, 1)], "page long, rank long")
    io.write_overwrite(df, out, "page", "rank")
    failing = df.withColumn("rank", F.when(F.col("page") == 7, F.raise_error(F.lit("lost"))).otherwise(F.col("rank")))
    with pytest.raises(Exception, match="lost"):
        io.write_overwrite(failing, out, "page", "rank")
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))
    io.write_overwrite(df, out, "page", "rank")
    assert sorted(rows(io.read_lines(spark, out))) == [("5\t0",), ("7\t1",)]


def test_pairs_are_in_key_order_within_a_file(spark, scratch):
    df = spark.createDataFrame([("pear", 1), ("Zoo", 2), ("apple", 3), ("", 4), ("é", 5)], "token string, cnt long")
    io.write_pairs(df.coalesce(1), f"{scratch}/pairs", "token", "cnt")
    ordered = [line for _, line in rows(io.read_numbered_lines(spark, f"{scratch}/pairs").orderBy("pos"))]
    assert ordered == ["\t4", "Zoo\t2", "apple\t3", "pear\t1", "é\t5"]


def test_summary_file_order(spark, scratch):
    df = spark.createDataFrame([("Var", 1), ("Sum", 10), ("Mean", 3), ("Max", 4), ("Min", 3)],
                               "stat string, value long")
    out = os.path.join(scratch, "summary")
    T.write_summary(df, out)
    lines = [line for (_, line) in rows(io.read_numbered_lines(spark, out).orderBy("pos"))]
    assert lines == ["Mean\t3", "Sum\t10", "Min\t3", "Max\t4", "Var\t1"]


def test_quarantine_and_ranking_files(spark, scratch):
    crawl = spark.createDataFrame([(1, "1: 2"), (2, "oops"), (3, "2: 1 1")],
                                  "line_id long, line string")
    classified = G.classify_links(crawl)
    io.write_quarantine(G.rejected(classified), os.path.join(scratch, "q"))
    assert rows(spark.read.parquet(os.path.join(scratch, "q"))) == [(2, "oops", "no_colon")]
    ranked = L.league_rank(G.accepted(classified),
                           spark.createDataFrame([(1,), (2,)], "page long"))
    L.write_ranking(ranked, os.path.join(scratch, "rank"))
    got = [line for (line,) in rows(io.read_lines(spark, os.path.join(scratch, "rank")))]
    assert got == ["2\t0", "1\t1"]


def test_ranking_in_ordered_range_files(spark, scratch):
    ranked = spark.range(0, 1000).selectExpr("id * 7 AS page", "999 - id AS rank").repartition(5)
    out = os.path.join(scratch, "ranks")
    io.write_range_sorted(ranked, out, ["rank"], F.concat_ws("\t", "page", "rank"), files=8)
    names = sorted(n for n in os.listdir(out) if n.startswith("part-"))
    assert len(names) > 1
    lines = []
    for name in names:
        with open(os.path.join(out, name)) as fh:
            lines.extend(fh.read().splitlines())
    assert [int(line.split("\t")[1]) for line in lines] == list(range(1000))


def test_read_counts_with_integer_keys(spark, scratch):
    df = spark.createDataFrame([(7, 3), (-2, 1), (10**12, 5)], "page long, cnt long")
    out = os.path.join(scratch, "page-counts")
    io.write_pairs(df, out, "page", "cnt")
    back = io.read_counts(spark, out, key_type="bigint")
    assert back.schema.simpleString() == "struct<key:bigint,cnt:bigint>"
    assert sorted(rows(back)) == sorted(rows(df))
