"""Each file-to-file job on small text files written by the test."""

from __future__ import annotations

import os

import pytest

from lexlink.__main__ import main
from lexlink.plans import files
from lexlink.plans import links as L
from lexlink.sources import text as io
from tests.conftest import rows

# Made-up input files; the crawl ends with a blank and a broken line.
TITLES = "The_Red_Fox\nRed_fox_(animal)\nA_Tale_of_the_RED_Sea\nSea,_Sky;_and_Fox\nBlue_Sky\nred__sea\n"
LINKS = "1: 2 9 10\n2: 9 10 10\n3: 3\n4: 2 9\n5: 20\n\nbroken line\n"


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def read_out(spark, path):
    return [line for (_, line) in rows(io.read_numbered_lines(spark, path).orderBy("pos"))]


@pytest.fixture
def inputs(scratch):
    return {
        "titles": write(scratch, "titles.txt", TITLES),
        "stop": write(scratch, "stop.txt", "the\na\nof\nand\nBlue\n"),
        "delims": write(scratch, "delims.txt", " _(),;"),
        "links": write(scratch, "links.txt", LINKS),
        "league": write(scratch, "league.txt", " 1\n2\n4 \n77\n"),
        "league_tokens": write(scratch, "league_tokens.txt", "1 2  004\n77\n"),
        "prose": write(scratch, "prose.txt",
                       "The cat and the Cat; THE cat-flap is not a door.\n"
                       "Don't feed cat/dog at 9:30 (dog_food)!\nzebra [Zebra] yak\n"),
    }


def test_title_jobs(spark, inputs, scratch):
    out = os.path.join(scratch, "counts")
    files.title_count_files(spark, inputs["titles"], inputs["stop"], inputs["delims"], out)
    assert sorted(read_out(spark, out)) == sorted(
        ["animal\t1", "blue\t1", "fox\t3", "red\t4", "sea\t3", "sky\t2", "tale\t1"])
    with pytest.raises(Exception):
        files.title_count_files(spark, inputs["titles"], inputs["stop"], inputs["delims"], out)
    top = os.path.join(scratch, "top")
    files.top_titles_files(spark, inputs["titles"], inputs["stop"], inputs["delims"], top, 3)
    assert read_out(spark, top) == ["fox\t3", "sea\t3", "red\t4"]
    stats = os.path.join(scratch, "stats")
    files.top_title_statistics_files(spark, inputs["titles"], inputs["stop"], inputs["delims"],
                                     stats, 5)
    assert read_out(spark, stats) == ["Mean\t2", "Sum\t13", "Min\t1", "Max\t4", "Var\t3"]


def test_top_words_file(spark, inputs, scratch):
    out = os.path.join(scratch, "words")
    files.top_words_files(spark, inputs["prose"], out, 2)
    assert read_out(spark, out) == ["dog\t2", "cat\t3"]


def test_link_jobs(spark, inputs, scratch):
    orphans, quarantine = os.path.join(scratch, "orphans"), os.path.join(scratch, "q")
    files.orphan_pages_files(spark, inputs["links"], orphans, quarantine)
    assert sorted(read_out(spark, orphans)) == ["1", "4", "5"]
    assert [r.reason for r in spark.read.parquet(quarantine).collect()] == ["no_colon"]
    top = os.path.join(scratch, "top")
    files.top_popular_links_files(spark, inputs["links"], top, 3)
    assert read_out(spark, top) == ["2\t2", "9\t3", "10\t3"]


def test_parsed_crawl_jobs_save_rejected_lines(spark, scratch):
    # Made-up crawl with two broken lines.
    crawl = os.path.join(scratch, "crawl")
    spark.createDataFrame([(1, "1: 2 3"), (2, "no colon"), (3, "x: 1"), (4, "2:"), (5, "1: 3")],
                          "line_id long, line string").write.parquet(crawl)
    adjacency, text, degrees = (os.path.join(scratch, n) for n in ("adjacency", "text", "degrees"))
    files.adjacency_files(spark, crawl, adjacency, fmt="parquet")
    assert sorted(rows(spark.read.parquet(adjacency))) == [(1, 1, [2, 3]), (4, 2, []), (5, 1, [3])]
    files.adjacency_files(spark, crawl, text, text_ids=True, fmt="parquet")
    assert sorted(rows(spark.read.parquet(text))) == [
        (1, "1", ["2", "3"]), (3, "x", ["1"]), (4, "2", []), (5, "1", ["3"])]
    files.in_degree_files(spark, crawl, degrees, fmt="parquet")
    assert sorted(read_out(spark, degrees)) == ["1\t0", "2\t1", "3\t2"]
    broken = [(2, "no colon", "no_colon"), (3, "x: 1", "bad_id")]
    for out, expected in ((adjacency, broken), (text, broken[:1]), (degrees, broken)):
        assert sorted(rows(spark.read.parquet(f"{out}-rejected"))) == expected


def test_league_jobs(spark, inputs, scratch):
    out = os.path.join(scratch, "league")
    files.league_rank_str_files(spark, inputs["links"], inputs["league"], out)
    assert read_out(spark, out) == ["2\t0", "10\t1", "9\t2"]
    out_int = os.path.join(scratch, "league_int")
    write(scratch, "placeholder", "x")
    os.makedirs(out_int)
    write(out_int, "old.txt", "stale\n")
    files.league_rank_int_files(spark, inputs["links"], inputs["league_tokens"], out_int)
    assert read_out(spark, out_int) == ["2\t0", "9\t1", "10\t2"]


def test_parquet_crawl_input(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    out, quarantine = os.path.join(scratch, "top"), os.path.join(scratch, "q")
    files.top_popular_links_files(spark, f"{folder}/link_lines.parquet", out, 10, quarantine,
                                  fmt="parquet")
    expected = [f"{p}\t{c}" for p, c in rows(L.top_popular_links_from_tables(spark, folder))]
    assert read_out(spark, out) == expected
    rejected = L.reject_link_lines_from_tables(spark, folder)
    assert sorted(rows(spark.read.parquet(quarantine))) == sorted(rows(rejected))


def test_command_line(spark, inputs, scratch):
    out = os.path.join(scratch, "cli-top")
    main(["top-popular-links", "-n", "2", inputs["links"], out])
    assert read_out(spark, out) == ["9\t3", "10\t3"]


def test_refused_crawl_job_leaves_nothing_behind(spark, scratch):
    out, crawl = os.path.join(scratch, "orphans"), os.path.join(scratch, "lines")
    with open(crawl, "w") as file:
        file.write("1: 2 3\nno colon\n")
    os.makedirs(out)
    with pytest.raises(FileExistsError):
        files.orphan_pages_files(spark, crawl, out)
    assert not os.path.exists(f"{out}-rejected")
    os.rename(out, f"{out}-earlier")
    files.orphan_pages_files(spark, crawl, out)
    assert read_out(spark, out) == ["1"]
