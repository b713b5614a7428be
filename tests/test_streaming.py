"""Streaming jobs: files arrive in two rounds, and the job is restarted in between."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from lexlink.operators import graph as G
from lexlink.plans import links as L
from lexlink.plans import surfing
from lexlink.plans import titles as T
from lexlink.sources.tables import stop_list
from lexlink.streaming import jobs as ST
from tests.conftest import rows


def land(df, folder: str, parts: int, first: int = 0) -> None:
    """Write ``df`` as ``parts`` Parquet files named arrival-<n>.parquet in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    pieces = df.withColumn("_part", F.pmod(F.col("line_id"), F.lit(parts)))
    for i in range(parts):
        target = os.path.join(folder, f"staging-{first + i}")
        pieces.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(target)
        (name,) = [n for n in os.listdir(target) if n.endswith(".parquet")]
        os.rename(os.path.join(target, name), os.path.join(folder, f"arrival-{first + i}.parquet"))


def test_title_counts_resume_after_restart(spark, data_dir, scratch):
    odd = f"{data_dir}/odd"
    lines = spark.read.parquet(f"{odd}/title_lines.parquet")
    early, late = lines.where("line_id % 3 != 0"), lines.where("line_id % 3 = 0")
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    delims = spark.read.parquet(f"{odd}/delimiter_lines.parquet")
    stop = stop_list(spark.read.parquet(f"{odd}/stop_words.parquet"))
    land(early, landing, 3)
    first = ST.title_count_stream(spark, landing, "arrival-*.parquet", delims, stop, root,
                                  files_per_batch=1)
    assert sorted(rows(first)) == sorted(rows(T.title_counts(early, delims, stop)))
    land(late, landing, 2, first=3)
    again = ST.title_count_stream(spark, landing, "arrival-*.parquet", delims, stop, root,
                                  files_per_batch=1)
    assert sorted(rows(again)) == sorted(rows(T.title_counts(lines, delims, stop)))
    assert sorted(rows(ST.title_count_stream(spark, landing, "arrival-*.parquet", delims, stop,
                                             root))) == sorted(rows(again))


def test_in_degree_and_top_links_resume(spark, data_dir, scratch):
    odd = f"{data_dir}/odd"
    crawl = spark.read.parquet(f"{odd}/link_lines.parquet")
    early, late = crawl.where("line_id % 2 = 0"), crawl.where("line_id % 2 = 1")
    landing = os.path.join(scratch, "landing")
    land(early, landing, 2)
    ST.in_degree_stream(spark, landing, "arrival-*.parquet", os.path.join(scratch, "deg"), 1)
    ST.top_links_stream(spark, landing, "arrival-*.parquet", os.path.join(scratch, "top"),
                        files_per_batch=1)
    land(late, landing, 3, first=2)
    degrees = ST.in_degree_stream(spark, landing, "arrival-*.parquet",
                                  os.path.join(scratch, "deg"), 1)
    top = ST.top_links_stream(spark, landing, "arrival-*.parquet", os.path.join(scratch, "top"),
                              files_per_batch=1)
    adj = G.parse_adjacency_int(crawl)
    assert sorted(rows(degrees)) == sorted(rows(G.in_degree(adj)))
    assert rows(top) == rows(L.top_popular_links(adj))
    quarantined = spark.read.parquet(os.path.join(scratch, "deg", "quarantine"))
    assert sorted(rows(quarantined)) == sorted(rows(G.reject_link_lines(crawl)))


def test_reads_cover_two_folders_of_the_table(spark, data_dir, scratch, monkeypatch):
    crawl = spark.read.parquet(f"{data_dir}/odd/link_lines.parquet")
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "deg")
    land(crawl, landing, 7)
    monkeypatch.setattr(ST, "BATCHES", 3)
    degrees = ST.in_degree_stream(spark, landing, "arrival-*.parquet", root, 1)
    assert sorted(os.listdir(os.path.join(root, "degrees"))) == ["part=0", "part=1", "part=2"]
    assert {f.split("/")[-2] for f in degrees.inputFiles()} == {"part=1", "part=2"}
    assert sorted(rows(degrees)) == sorted(rows(G.in_degree(G.parse_adjacency_int(crawl))))


def test_batch_that_runs_twice_changes_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(ST, "BATCHES", 2)
    batches = [[(1, 1), (2, 1)], [(1, 4)], [(2, 3), (3, 1)]]
    for number, changed in enumerate(batches):
        for _ in range(2):
            ST.save_counts(spark.createDataFrame(changed, "page long, cnt long"), f"{scratch}/t", number)
    assert sorted(rows(ST.current_counts(spark, f"{scratch}/t", "page long, cnt long"))) == [(1, 4), (2, 3), (3, 1)]


def test_restart_keeps_the_lists_of_the_first_start(spark, scratch):
    def lines(first, *texts):
        return spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], "line_id long, line string")

    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    stop = spark.createDataFrame([("the",)], "token string")
    land(lines(0, "the red,fox"), landing, 1)
    ST.title_count_stream(spark, landing, "arrival-*.parquet", " ,", stop, root)
    land(lines(1, "The red,hen"), landing, 1, first=1)
    other = spark.createDataFrame([("red",)], "token string")
    again = ST.title_count_stream(spark, landing, "arrival-*.parquet", " ", other, root)
    assert sorted(rows(again)) == [("fox", 1), ("hen", 1), ("red", 2)]


def test_replaced_table_is_read_anew(spark, data_dir, scratch):
    for size in ("odd", "sf0.001"):
        lines = spark.read.parquet(f"{data_dir}/{size}/link_lines.parquet")
        lines.write.mode("overwrite").parquet(os.path.join(scratch, "link_lines.parquet"))
        found = ST.top_popular_links_stream_from_tables(spark, scratch)
        assert rows(found) == rows(L.top_popular_links_from_tables(spark, f"{data_dir}/{size}"))


def test_long_running_stream_picks_up_new_files(spark, data_dir, scratch):
    odd = f"{data_dir}/odd"
    crawl = spark.read.parquet(f"{odd}/link_lines.parquet")
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "live")
    land(crawl.where("line_id % 2 = 0"), landing, 1)
    query, quarantine = ST.start_top_links_stream(spark, landing, "arrival-*.parquet", root,
                                                  every="1 second")
    try:
        query.processAllAvailable()
        land(crawl.where("line_id % 2 = 1"), landing, 1, first=1)
        query.processAllAvailable()
        quarantine.processAllAvailable()
    finally:
        query.stop()
        quarantine.stop()
    assert rows(ST.read_top_links(spark, root)) == rows(
        L.top_popular_links(G.parse_adjacency_int(crawl)))


def test_table_that_is_a_folder_of_files(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/odd/link_lines.parquet")
    lines.repartition(3).write.parquet(os.path.join(scratch, "link_lines.parquet"))
    found = ST.in_degree_stream_from_tables(spark, scratch)
    assert sorted(rows(found)) == sorted(rows(L.in_degree_from_tables(spark, f"{data_dir}/odd")))


def test_files_dated_long_ago_count_too(spark, data_dir, scratch):
    odd = f"{data_dir}/odd"
    delims = spark.read.parquet(f"{odd}/delimiter_lines.parquet")
    stop = stop_list(spark.read.parquet(f"{odd}/stop_words.parquet"))
    titles, crawl = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("title_lines", "link_lines"))
    adj = G.parse_adjacency_int(crawl)
    jobs = {
        "counts": (titles, T.title_counts(titles, delims, stop),
                   lambda folder, root: ST.title_count_stream(spark, folder, "arrival-*.parquet", delims, stop, root)),
        "degrees": (crawl, G.in_degree(adj), lambda folder, root: ST.in_degree_stream(spark, folder, "arrival-*.parquet", root)),
        "top": (crawl, L.top_popular_links(adj), lambda folder, root: ST.top_links_stream(spark, folder, "arrival-*.parquet", root)),
    }
    for name, (lines, expected, job) in jobs.items():
        landing, root = os.path.join(scratch, name), os.path.join(scratch, f"{name}-state")
        land(lines.where("line_id % 2 = 0"), landing, 1)
        job(landing, root)
        land(lines.where("line_id % 2 = 1"), landing, 1, first=1)
        old = time.time() - 10 * 86_400
        os.utime(os.path.join(landing, "arrival-1.parquet"), (old, old))
        assert sorted(rows(job(landing, root))) == sorted(rows(expected)), name


def test_new_links_move_to_the_hour_of_their_earliest_sighting(spark, data_dir, scratch):
    crawl = spark.read.parquet(f"{data_dir}/odd/link_lines.parquet")
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "new")
    half = crawl.approxQuantile("line_id", [0.5], 0)[0]
    land(crawl.where(F.col("line_id") > half), landing, 2)  # the later part of the crawl arrives first
    ST.new_links_stream(spark, landing, "arrival-*.parquet", root, 1)
    land(crawl.where(F.col("line_id") <= half), landing, 2, first=2)
    found = ST.new_links_stream(spark, landing, "arrival-*.parquet", root, 1)
    first = surfing.link_history(crawl).groupBy(F.date_trunc("hour", "first_seen")).count()
    assert sorted(rows(found)) == sorted(rows(first))
