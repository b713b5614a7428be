"""Command line: ``python -m lexlink <job> [options] <input> <output>`` (or via spark-submit)."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from lexlink.plans import files


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lexlink", description=__doc__)
    jobs = p.add_subparsers(dest="job", required=True)

    def job(name, help_text, title=False, crawl=False, league=False, top=False):
        sp = jobs.add_parser(name, help=help_text)
        if title:
            sp.add_argument("--stopwords", required=True, help="stop-word file, one per line")
            sp.add_argument("--delimiters", required=True, help="file whose characters delimit")
        if league:
            sp.add_argument("--league", required=True, help="league file of page ids")
        if top:
            sp.add_argument("-n", type=int, default=10, help="how many to keep (default 10)")
        if crawl:
            sp.add_argument("--quarantine", help="folder for rejected crawl lines")
        sp.add_argument("--input-format", choices=files.INPUT_FORMATS, default="text",
                        help="text files, or Parquet with a line column (default text)")
        sp.add_argument("input")
        sp.add_argument("output")

    job("title-count", "count normalized non-stop title tokens", title=True)
    job("top-titles", "most frequent title tokens", title=True, top=True)
    job("top-title-statistics", "summary of the top title counts", title=True, top=True)
    job("top-words", "most frequent prose words", top=True)
    job("orphan-pages", "pages nothing links to", crawl=True)
    job("top-popular-links", "most linked pages", crawl=True, top=True)
    job("league-rank", "rank pages linked from a league, ids as text", league=True)
    job("league-rank-int", "rank pages linked from a league, integer ids", league=True,
        crawl=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"lexlink-{args.job}").getOrCreate()
    fmt = args.input_format
    run = {
        "title-count": lambda: files.title_count_files(
            spark, args.input, args.stopwords, args.delimiters, args.output, fmt),
        "top-titles": lambda: files.top_titles_files(
            spark, args.input, args.stopwords, args.delimiters, args.output, args.n, fmt),
        "top-title-statistics": lambda: files.top_title_statistics_files(
            spark, args.input, args.stopwords, args.delimiters, args.output, args.n, fmt),
        "top-words": lambda: files.top_words_files(spark, args.input, args.output, args.n, fmt),
        "orphan-pages": lambda: files.orphan_pages_files(
            spark, args.input, args.output, args.quarantine, fmt),
        "top-popular-links": lambda: files.top_popular_links_files(
            spark, args.input, args.output, args.n, args.quarantine, fmt),
        "league-rank": lambda: files.league_rank_str_files(
            spark, args.input, args.league, args.output, fmt),
        "league-rank-int": lambda: files.league_rank_int_files(
            spark, args.input, args.league, args.output, args.quarantine, fmt),
    }
    run[args.job]()


if __name__ == "__main__":
    main()
