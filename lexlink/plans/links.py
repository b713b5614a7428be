"""In-link jobs over an adjacency-list crawl, and the league rankings.

Each crawl row ``src: dst dst ...`` is parsed once (string functions and
array higher-order functions in the JVM), rejected rows go to a
quarantine, and degrees come from one ``groupBy`` over link
contributions, with partial aggregation folding hub pages map-side.
League membership is a broadcast semi join on the source page, after the
league's size is checked. Global ranks use the range-partitioned
numbering of :func:`lexlink.operators.ranking.ordinal_rank`, so no step
sends every page to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.operators import approx as A
from lexlink.operators import graph as G
from lexlink.operators import ranking as R
from lexlink.plans.sql_text import jtrim_sql
from lexlink.plans.titles import DEFAULT_N, WIDE_N
from lexlink.sources import text as io
from lexlink.runtime import broadcast_if_small, cut_lineage
from lexlink.sources.tables import table

# Quantiles reported for the in-degree distribution.
DEGREE_QUANTILES = (0.5, 0.9, 0.99, 0.999)


# ---------------------------------------------------------------- DataFrame jobs

def orphan_pages(adj: DataFrame) -> DataFrame:
    """Pages that no accepted row links to (a self-link is an in-link)."""
    return G.keep_unlinked(G.in_degree(adj))


def top_popular_links(adj: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` pages with most in-links, least linked first; greater id wins a tie."""
    return R.top_n_ascending(G.in_degree(adj), n, "page")


def league_rank(adj: DataFrame, league: DataFrame) -> DataFrame:
    """``(page, rank)``: pages members link to, by member in-links, ties by page order."""
    return R.ordinal_rank(G.league_targets(adj, league), ["cnt", "page"]).select("page", "rank")


def league_member_rank(adj: DataFrame, league: DataFrame) -> DataFrame:
    """Members present in the graph ranked by whole-graph in-degree; ties share a rank.

    The members' degrees are saved, because ranking reads them more than once.
    """
    members = broadcast_if_small(league.select("page"))
    degrees = cut_lineage(G.in_degree(adj).join(members, "page", "left_semi"))
    return R.competition_rank(degrees, "cnt").select("page", "rank")


def in_degree_histogram(adj: DataFrame) -> DataFrame:
    """``(in_degree, pages)``: how many pages have each in-degree."""
    return (
        G.in_degree(adj).groupBy(F.col("cnt").alias("in_degree"))
        .agg(F.count(F.lit(1)).alias("pages"))
    )


# ---------------------------------------------------------------- table folders

def _crawl(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl lines with their ids."""
    return table(spark, folder, "link_lines").select("line_id", "line")


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return G.classify_links(_crawl(spark, folder))


def _classified_str(spark: SparkSession, folder: str) -> DataFrame:
    return G.classify_links_str(_crawl(spark, folder))


def _adj(spark: SparkSession, folder: str) -> DataFrame:
    return G.accepted(_classified(spark, folder))


def _adj_str(spark: SparkSession, folder: str) -> DataFrame:
    return G.accepted(_classified_str(spark, folder))


def _league_int(spark: SparkSession, folder: str) -> DataFrame:
    return G.league_members_int(table(spark, folder, "league_tokens"))


def _league_str(spark: SparkSession, folder: str) -> DataFrame:
    return G.league_members_str(table(spark, folder, "league_lines"))


def parse_adjacency_int_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _adj(spark, folder)


def parse_adjacency_str_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _adj_str(spark, folder)


def reject_link_lines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return G.rejected(_classified(spark, folder))


def explode_links_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return G.explode_links(_adj(spark, folder))


def link_contributions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return G.link_contributions(_adj(spark, folder))


def in_degree_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return G.in_degree(_adj(spark, folder))


def out_degree_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Out-link count of every source page of the crawl (repeats count)."""
    return G.out_degree(_adj(spark, folder))


def in_degree_str_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return G.in_degree(_adj_str(spark, folder))


def keep_unlinked_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Unlinked pages with ids compared as text."""
    return G.keep_unlinked(G.in_degree(_adj_str(spark, folder)))


def keep_linked_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return G.keep_linked(G.in_degree(_adj(spark, folder)))


def orphan_pages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_pages(_adj(spark, folder))


def top_popular_links_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_popular_links(_adj(spark, folder))


def top_n_pages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred pages with most in-links (any row order)."""
    return R.top_n(G.in_degree(_adj(spark, folder)), WIDE_N, "page")


def ordinal_rank_int_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    degrees = G.in_degree(_adj(spark, folder))
    return R.ordinal_rank(degrees, ["cnt", "page"]).select("page", "rank")


def ordinal_rank_str_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    degrees = G.in_degree(_adj_str(spark, folder))
    return R.ordinal_rank(degrees, ["cnt", "page"]).select("page", "rank")


def in_degree_histogram_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return in_degree_histogram(_adj(spark, folder))


def approx_in_degree_quantiles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_quantiles(G.in_degree(_adj(spark, folder)), "cnt", DEGREE_QUANTILES)


def link_graph_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return G.link_graph_summary(_classified(spark, folder))


def keep_league_sources_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return G.keep_league_sources(_adj(spark, folder), _league_int(spark, folder))


def league_popularity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return G.league_popularity(_adj(spark, folder), _league_int(spark, folder))


def league_popularity_str_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return G.league_popularity(_adj_str(spark, folder), _league_str(spark, folder))


def league_rank_int_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return league_rank(_adj(spark, folder), _league_int(spark, folder))


def league_rank_str_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return league_rank(_adj_str(spark, folder), _league_str(spark, folder))


def top_league_targets_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pages members link to most, least linked first."""
    targets = G.league_targets(_adj(spark, folder), _league_int(spark, folder))
    return R.top_n_ascending(targets, DEFAULT_N, "page")


def league_member_rank_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return league_member_rank(_adj(spark, folder), _league_int(spark, folder))


def league_member_rank_str_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """League members ranked by whole-graph in-degree, ids compared as normalized text."""
    return league_member_rank(_adj_str(spark, folder), _league_str(spark, folder))


def read_league_lines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _league_str(spark, folder)


def read_league_tokens_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _league_int(spark, folder)


# ---------------------------------------------------------------- file outputs

def write_orphans(orphans: DataFrame, out: str) -> None:
    """One decimal id per line, each file ordered by value; refuses an existing path."""
    io.write_keys(orphans, out, "page")


def write_ranking(ranked: DataFrame, out: str, mode: str = io.DEFAULT_MODE) -> None:
    """``page<TAB>rank`` lines in rank order, as one file."""
    io.write_single_sorted(
        ranked, out, ["rank"],
        F.concat(F.col("page").cast("string"), F.lit("\t"), F.col("rank").cast("string")), mode,
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALID_ID = r"(regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS BIGINT) IS NOT NULL)"

# Every row with its outcome; ids still text. Rows with equal values stay separate.
LINK_ROWS_CTE = f"""
trimmed AS (
  SELECT line_id, line, {jtrim_sql('line')} AS tl FROM link_lines
),
split AS (
  SELECT line_id, line, tl,
         {jtrim_sql("split_part(tl, ':', 1)")} AS src_raw,
         list_transform(list_filter(string_split(split_part(tl, ':', 2), ' '), lambda x: x <> ''),
                        lambda x: {jtrim_sql('x')}) AS pieces
  FROM trimmed
),
classified AS (
  SELECT line_id, line, src_raw, pieces,
    CASE WHEN line IS NULL THEN 'null'
         WHEN tl = '' THEN 'blank'
         WHEN strpos(tl, ':') = 0 THEN 'no_colon'
         WHEN NOT {_VALID_ID.format('src_raw')}
              OR len(list_filter(pieces, lambda x: NOT {_VALID_ID.format('x')})) > 0 THEN 'bad_id'
         ELSE 'accepted' END AS status
  FROM split
),
adj AS (
  SELECT line_id, CAST(src_raw AS BIGINT) AS src,
         list_transform(pieces, lambda x: CAST(x AS BIGINT)) AS targets
  FROM classified WHERE status = 'accepted'
),
links AS (SELECT src, unnest(targets) AS dst FROM adj),
contrib AS (
  SELECT src AS page, 0 AS w FROM adj UNION ALL SELECT dst AS page, 1 AS w FROM links
),
deg AS (SELECT page, sum(w)::BIGINT AS cnt FROM contrib GROUP BY page)"""

# The same rows with ids kept as trimmed, lower-cased text.
LINK_ROWS_STR_CTE = f"""
trimmed AS (
  SELECT line_id, line, {jtrim_sql('line')} AS tl FROM link_lines WHERE line IS NOT NULL
),
adj AS (
  SELECT line_id, lower({jtrim_sql("split_part(tl, ':', 1)")}) AS src,
         list_transform(list_filter(string_split(split_part(tl, ':', 2), ' '), lambda x: x <> ''),
                        lambda x: lower({jtrim_sql('x')})) AS targets
  FROM trimmed WHERE tl <> '' AND strpos(tl, ':') > 0
),
links AS (SELECT src, unnest(targets) AS dst FROM adj),
contrib AS (
  SELECT src AS page, 0 AS w FROM adj UNION ALL SELECT dst AS page, 1 AS w FROM links
),
deg AS (SELECT page, sum(w)::BIGINT AS cnt FROM contrib GROUP BY page)"""

LEAGUE_INT_CTE = f"""
league AS (
  SELECT DISTINCT CAST(p AS BIGINT) AS page FROM (
    SELECT {jtrim_sql('piece')} AS p
    FROM (SELECT unnest(string_split(line, ' ')) AS piece FROM league_tokens)
    WHERE piece <> '')
  WHERE {_VALID_ID.format('p')}
)"""

LEAGUE_STR_CTE = f"""
league AS (
  SELECT DISTINCT lower({jtrim_sql('line')}) AS page FROM league_lines WHERE line IS NOT NULL
)"""

ACCEPTED_ADJACENCY_SQL = "WITH " + LINK_ROWS_CTE + "\nSELECT line_id, src, targets FROM adj"
ACCEPTED_ADJACENCY_STR_SQL = (
    "WITH " + LINK_ROWS_STR_CTE + "\nSELECT line_id, src, targets FROM adj")
REJECTED_LINK_ROWS_SQL = "WITH " + LINK_ROWS_CTE + """
SELECT line_id, line, status AS reason FROM classified WHERE status IN ('no_colon', 'bad_id')"""
LINK_PAIRS_SQL = "WITH " + LINK_ROWS_CTE + "\nSELECT src, dst FROM links"
LINK_MARKS_SQL = "WITH " + LINK_ROWS_CTE + "\nSELECT page, w::INT AS w FROM contrib"
PAGE_IN_DEGREES_SQL = "WITH " + LINK_ROWS_CTE + "\nSELECT page, cnt FROM deg"
SOURCE_OUT_DEGREES_SQL = "WITH " + LINK_ROWS_CTE + """
SELECT src AS page, sum(len(targets))::BIGINT AS cnt FROM adj GROUP BY src"""
PAGE_IN_DEGREES_STR_SQL = "WITH " + LINK_ROWS_STR_CTE + "\nSELECT page, cnt FROM deg"
UNLINKED_TEXT_PAGES_SQL = "WITH " + LINK_ROWS_STR_CTE + "\nSELECT page FROM deg WHERE cnt = 0"
LINKED_PAGES_SQL = "WITH " + LINK_ROWS_CTE + "\nSELECT page, cnt FROM deg WHERE cnt > 0"
ORPHAN_PAGES_SQL = "WITH " + LINK_ROWS_CTE + "\nSELECT page FROM deg WHERE cnt = 0"
TOP_TEN_LINKED_PAGES_SQL = "WITH " + LINK_ROWS_CTE + """
SELECT page, cnt FROM deg ORDER BY cnt DESC, page DESC LIMIT 10"""
TOP_HUNDRED_LINKED_PAGES_SQL = "WITH " + LINK_ROWS_CTE + """
SELECT page, cnt FROM deg ORDER BY cnt DESC, page DESC LIMIT 100"""
PAGE_DEGREE_RANKS_SQL = "WITH " + LINK_ROWS_CTE + """
SELECT page, (row_number() OVER (ORDER BY cnt, page) - 1)::BIGINT AS rank FROM deg"""
PAGE_DEGREE_RANKS_STR_SQL = "WITH " + LINK_ROWS_STR_CTE + """
SELECT page, (row_number() OVER (ORDER BY cnt, page) - 1)::BIGINT AS rank FROM deg"""
IN_DEGREE_HISTOGRAM_SQL = "WITH " + LINK_ROWS_CTE + """
SELECT cnt AS in_degree, count(*)::BIGINT AS pages FROM deg GROUP BY cnt"""
LINK_GRAPH_PROFILE_SQL = "WITH " + LINK_ROWS_CTE + """,
page_marks AS (SELECT page, sum(w) AS cnt, min(w) AS min_w FROM contrib GROUP BY page)
SELECT
  (SELECT count(*) FILTER (WHERE status = 'null') FROM classified)::BIGINT AS null_rows,
  (SELECT count(*) FILTER (WHERE status = 'blank') FROM classified)::BIGINT AS blank_rows,
  (SELECT count(*) FILTER (WHERE status IN ('no_colon', 'bad_id')) FROM classified)::BIGINT
    AS rejected_rows,
  (SELECT count(*) FROM adj)::BIGINT AS accepted_rows,
  (SELECT count(*) FILTER (WHERE min_w = 0) FROM page_marks)::BIGINT AS sources,
  (SELECT count(*) FROM page_marks)::BIGINT AS pages,
  (SELECT count(*) FROM links)::BIGINT AS links,
  (SELECT count(*) FILTER (WHERE src = dst) FROM links)::BIGINT AS self_links,
  ((SELECT count(*) FROM links) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM links)))
    ::BIGINT AS repeated_links,
  (SELECT count(*) FILTER (WHERE cnt = 0) FROM page_marks)::BIGINT AS orphans"""

_MEMBER_ADJ = """,
member_adj AS (SELECT * FROM adj WHERE src IN (SELECT page FROM league)),
member_links AS (SELECT src, unnest(targets) AS dst FROM member_adj),
member_deg AS (
  SELECT page, sum(w)::BIGINT AS cnt FROM (
    SELECT src AS page, 0 AS w FROM member_adj UNION ALL SELECT dst, 1 FROM member_links)
  GROUP BY page)"""

MEMBER_ROWS_SQL = "WITH " + LINK_ROWS_CTE + "," + LEAGUE_INT_CTE + _MEMBER_ADJ + """
SELECT line_id, src, targets FROM member_adj"""
MEMBER_IN_DEGREES_SQL = "WITH " + LINK_ROWS_CTE + "," + LEAGUE_INT_CTE + _MEMBER_ADJ + """
SELECT page, cnt FROM member_deg"""
MEMBER_IN_DEGREES_STR_SQL = "WITH " + LINK_ROWS_STR_CTE + "," + LEAGUE_STR_CTE + _MEMBER_ADJ + """
SELECT page, cnt FROM member_deg"""
MEMBER_TARGET_RANKS_SQL = "WITH " + LINK_ROWS_CTE + "," + LEAGUE_INT_CTE + _MEMBER_ADJ + """
SELECT page, (row_number() OVER (ORDER BY cnt, page) - 1)::BIGINT AS rank
FROM member_deg WHERE cnt > 0"""
MEMBER_TARGET_RANKS_STR_SQL = (
    "WITH " + LINK_ROWS_STR_CTE + "," + LEAGUE_STR_CTE + _MEMBER_ADJ + """
SELECT page, (row_number() OVER (ORDER BY cnt, page) - 1)::BIGINT AS rank
FROM member_deg WHERE cnt > 0""")
TOP_TEN_MEMBER_TARGETS_SQL = "WITH " + LINK_ROWS_CTE + "," + LEAGUE_INT_CTE + _MEMBER_ADJ + """
SELECT page, cnt FROM member_deg WHERE cnt > 0 ORDER BY cnt DESC, page DESC LIMIT 10"""
MEMBER_DEGREE_RANKS_SQL = "WITH " + LINK_ROWS_CTE + "," + LEAGUE_INT_CTE + """
SELECT page, (rank() OVER (ORDER BY cnt) - 1)::BIGINT AS rank
FROM deg WHERE page IN (SELECT page FROM league)"""
MEMBER_DEGREE_RANKS_STR_SQL = "WITH " + LINK_ROWS_STR_CTE + "," + LEAGUE_STR_CTE + """
SELECT page, (rank() OVER (ORDER BY cnt) - 1)::BIGINT AS rank
FROM deg WHERE page IN (SELECT page FROM league)"""
LEAGUE_IDS_SQL = "WITH " + LEAGUE_INT_CTE + "\nSELECT page FROM league"
LEAGUE_TEXT_IDS_SQL = "WITH " + LEAGUE_STR_CTE + "\nSELECT page FROM league"
