"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from lexlink.operators import approx as A
from lexlink.operators import graph as G
from lexlink.operators import ranking as R
from lexlink.plans import links as L
from lexlink.plans import titles as T


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_never_uses_a_single_partition_window(spark):
    df = spark.range(0, 5000).selectExpr("id AS page", "id % 3 AS cnt")
    plan = executed(R.ordinal_rank(df, ["cnt", "page"]))
    assert "rangepartitioning" in plan.lower() or "Scan ExistingRDD" in plan
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_link_contributions_scan_once(spark, data_dir):
    df = G.link_contributions(L.parse_adjacency_int_from_tables(spark, f"{data_dir}/sf0.001"))
    plan = executed(df)
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan


def test_crawl_profile_scans_once(spark, data_dir):
    plan = executed(L.link_graph_summary_from_tables(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 1


def test_top_titles_bounded_selection(spark, data_dir):
    plan = executed(T.top_titles_from_tables(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan


def test_distinct_estimate_has_no_token_shuffle(spark, data_dir):
    df = T.approx_distinct_tokens_from_tables(spark, f"{data_dir}/sf0.001")
    plan = executed(df)
    assert "hashpartitioning(token" not in plan


def test_heavy_hitters_shuffle_sketches_only(spark, data_dir):
    plan = executed(T.approx_top_titles_from_tables(spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning(token" not in plan
    assert "Python" not in plan and "Pandas" not in plan


def test_title_profile_scans_titles_once(spark, data_dir):
    plan = executed(T.title_corpus_summary_from_tables(spark, f"{data_dir}/sf0.001"))
    assert plan.split("Initial Plan")[0].count("title_lines.parquet") == 1


def test_member_rank_reads_the_crawl_once(spark, scratch):
    crawl = spark.createDataFrame([(1, "1: 2 3"), (2, "2: 3"), (3, "4: 3 2 9")], "line_id long, line string")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    adj = G.parse_adjacency_int(crawl.mapInArrow(counted, crawl.schema))
    league = spark.createDataFrame([(1,), (2,), (3,), (9,), (50,)], "page long")
    ranks = L.league_member_rank(adj, league).collect()
    assert sorted(map(tuple, ranks)) == [(1, 0), (2, 2), (3, 3), (9, 1)]
    assert read.value == 3
