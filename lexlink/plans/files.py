"""The jobs from plain text files to plain text files.

Inputs are plain text: title or prose lines, a stop-word file (one entry
per line, used verbatim), a delimiter file (each of its characters
delimits), a crawl of ``src: dst dst ...`` lines and a league file. Outputs
are ``key<TAB>value`` lines or one key per line. Every job refuses an
existing output path except :func:`league_rank_int_files`, which replaces
it. Crawl jobs save their rejected lines as a table beside the output, named
``<output>-rejected``, or at a given path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.operators import graph as G
from lexlink.operators import text as X
from lexlink.plans import links as L
from lexlink.plans import titles as T
from lexlink.runtime import path_exists, scratch_folder
from lexlink.sources import text as io


# Main inputs are text files, or Parquet tables with a ``line`` column (and ``line_id``).
INPUT_FORMATS = ("text", "parquet")


def read_input(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """``(line_id, line)`` of a text or Parquet input; text lines are numbered by position."""
    if fmt not in INPUT_FORMATS:
        raise ValueError(f"input format must be one of {INPUT_FORMATS}")
    if fmt == "parquet":
        df = spark.read.parquet(path)
        line_id = F.col("line_id") if "line_id" in df.columns else F.monotonically_increasing_id()
        return df.select(line_id.alias("line_id"), "line")
    return io.read_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_id"), "line")


def _title_inputs(spark: SparkSession, lines: str, stopwords: str, delimiters: str,
                  fmt: str = "text"):
    chars = X.delimiter_chars(io.read_lines(spark, delimiters))
    stop = io.stop_words_from_lines(io.read_lines(spark, stopwords))
    return read_input(spark, lines, fmt), chars, stop


def _crawl(spark: SparkSession, crawl: str, out: str, quarantine: str | None = None,
           text_ids: bool = False, fmt: str = "text", mode: str = io.DEFAULT_MODE):
    """The accepted lines; rejected ones are saved, beside the output unless a path is given.

    Nothing is written if either path exists and may not be replaced.
    """
    rejects = quarantine or f"{out.rstrip('/')}-rejected"
    for path in (out, rejects):
        if mode == io.DEFAULT_MODE and path_exists(spark, path):
            raise FileExistsError(f"{path} exists already")
    classify = G.classify_links_str if text_ids else G.classify_links
    classified = classify(read_input(spark, crawl, fmt))
    io.write_quarantine(G.rejected(classified), rejects, mode)
    return G.accepted(classified)


def title_count_files(spark: SparkSession, lines: str, stopwords: str, delimiters: str,
                      out: str, fmt: str = "text") -> None:
    """``token<TAB>count`` for every normalized non-stop title token, key-ordered per file."""
    inputs = _title_inputs(spark, lines, stopwords, delimiters, fmt)
    T.write_title_count(T.title_counts(*inputs), out)


def top_titles_files(spark: SparkSession, lines: str, stopwords: str, delimiters: str,
                     out: str, n: int = T.DEFAULT_N, fmt: str = "text") -> None:
    """The ``n`` most frequent title tokens as one file, smallest first."""
    inputs = _title_inputs(spark, lines, stopwords, delimiters, fmt)
    T.write_top(T.top_titles(*inputs, n), out)


def top_title_statistics_files(spark: SparkSession, lines: str, stopwords: str,
                               delimiters: str, out: str, n: int = T.DEFAULT_N,
                               fmt: str = "text") -> None:
    """``stat<TAB>value`` lines (Mean, Sum, Min, Max, Var) over the top ``n`` title counts."""
    inputs = _title_inputs(spark, lines, stopwords, delimiters, fmt)
    summary = T.top_title_statistics(*inputs, n)
    T.write_summary(summary, out)


def top_words_files(spark: SparkSession, lines: str, out: str, n: int = T.DEFAULT_N,
                    fmt: str = "text") -> None:
    """The ``n`` most frequent prose words as one file, smallest first."""
    T.write_top(T.top_words(read_input(spark, lines, fmt), n), out)


def orphan_pages_files(spark: SparkSession, crawl: str, out: str,
                       quarantine: str | None = None, fmt: str = "text") -> None:
    """One orphan page id per line, ordered by value within each file."""
    L.write_orphans(L.orphan_pages(_crawl(spark, crawl, out, quarantine, fmt=fmt)), out)


def top_popular_links_files(spark: SparkSession, crawl: str, out: str, n: int = T.DEFAULT_N,
                            quarantine: str | None = None, fmt: str = "text") -> None:
    """The ``n`` most linked pages as one ``page<TAB>count`` file, least linked first."""
    top = L.top_popular_links(_crawl(spark, crawl, out, quarantine, fmt=fmt), n)
    T.write_top(top, out, key="page")


def adjacency_files(spark: SparkSession, crawl: str, out: str, quarantine: str | None = None,
                    text_ids: bool = False, fmt: str = "text") -> None:
    """The accepted crawl lines as a Parquet table ``(line_id, src, targets)``."""
    _crawl(spark, crawl, out, quarantine, text_ids, fmt).write.parquet(out)


def in_degree_files(spark: SparkSession, crawl: str, out: str, quarantine: str | None = None,
                    fmt: str = "text") -> None:
    """``page<TAB>count`` for every page of the crawl, with 0 for pages without an in-link."""
    io.write_pairs(G.in_degree(_crawl(spark, crawl, out, quarantine, fmt=fmt)), out, "page", "cnt")


def league_rank_str_files(spark: SparkSession, crawl: str, league: str, out: str,
                          fmt: str = "text") -> None:
    """``page<TAB>rank`` in one file for pages linked from members, ids as text."""
    members = G.league_members_str(io.read_lines(spark, league))
    adj = _crawl(spark, crawl, out, text_ids=True, fmt=fmt)
    L.write_ranking(L.league_rank(adj, members), out)


def league_rank_int_files(spark: SparkSession, crawl: str, league: str, out: str,
                          quarantine: str | None = None, fmt: str = "text") -> None:
    """As :func:`league_rank_str_files` with integer ids; replaces an existing output."""
    members = G.league_members_int(io.read_lines(spark, league))
    ranked = L.league_rank(_crawl(spark, crawl, out, quarantine, fmt=fmt, mode="overwrite"), members)
    L.write_ranking(ranked, out, mode="overwrite")


# ---------------------------------------------------------------- table folders

def adjacency_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The saved adjacency table of the folder's crawl."""
    out = f"{scratch_folder(spark, 'adjacency-files')}/out"
    adjacency_files(spark, f"{folder}/link_lines.parquet", out, fmt="parquet")
    return spark.read.parquet(out)


def adjacency_str_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`adjacency_files_from_tables`, with ids as text."""
    out = f"{scratch_folder(spark, 'adjacency-str-files')}/out"
    adjacency_files(spark, f"{folder}/link_lines.parquet", out, text_ids=True, fmt="parquet")
    return spark.read.parquet(out)


def in_degree_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The saved in-degrees of the folder's crawl."""
    out = f"{scratch_folder(spark, 'in-degree-files')}/out"
    in_degree_files(spark, f"{folder}/link_lines.parquet", out, fmt="parquet")
    return io.read_counts(spark, out, key_type="bigint").withColumnRenamed("key", "page")
