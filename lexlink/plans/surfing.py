"""What the links of a crawl say about its pages: scores, distances, companions and history.

The crawl is parsed once for each job. Jobs that go round by round keep their
links in the session's checkpoint folder and save each round's result there, so
a lost executor repeats one round at most. Hub pages fold in partial
aggregation; side tables are broadcast only after their size is checked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexlink.operators import graph as G
from lexlink.operators.packed import gather, pack_links, saved
from lexlink.plans.links import LEAGUE_INT_CTE, LINK_ROWS_CTE
from lexlink.runtime import ROWS_COMPARED_AT_ONCE, broadcast_if_small, cut_lineage
from lexlink.sources.tables import read_league_tokens, table

# How likely a reader follows a link of the page instead of opening any page at random.
FOLLOW = 0.85
# Scoring ends when no page's score changes by more than this part of it.
TOLERANCE = 1e-9
COMPANIONS = 10
# Rounds after which the pages reached so far are saved as one table, and links to them are left out.
_ROUNDS_KEPT = 4
_SCORES = "source long, score binary, links binary, loose double, change double"


def page_rank(adj: DataFrame, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """``(page, score)``: how likely a reader who follows random links is on each page.

    Repeated links and self-links count as often as they occur. From a page
    without links the reader goes anywhere. Scores sum to 1; a crawl without
    pages gives no rows.

    The links are packed once. Each round passes on the scores of the one before and saves
    two numbers for each page.
    """
    listed = saved(adj.select("src", F.explode_outer("targets").alias("dst")), "listed-links")
    pages = listed.select("src").union(listed.select("dst")).toDF("page").where("page is not null").distinct()
    packed = pack_links(pages, listed.where("dst is not null").select(F.col("dst").alias("page"), F.col("src").alias("other")))
    count, size = packed.count, packed.size
    out = listed.groupBy(F.col("src").alias("page")).agg(F.count("dst").alias("links"))
    scores = cut_lineage(
        packed.numbers.join(out, "page", "left")
        .select(F.expr(f"number div {size}").alias("source"), "number", F.coalesce("links", F.lit(0)).alias("links"))
        .groupBy("source").applyInArrow(_first_scores(count), _SCORES))
    change = 1.0
    while count and change > tolerance:
        loose = scores.agg(F.sum("loose")).first()[0]
        basic = (1 - follow + follow * loose) / count
        scores = gather(packed, scores, _next_scores(count, size, basic, follow), _SCORES)
        change = scores.agg(F.max("change")).first()[0]
    return packed.unpacked(scores, "score", "score", "float64", "double")


def _first_scores(count: int):
    """The same score for every page of a part, with its number of links."""
    def first(pages: pa.Table) -> pa.Table:
        links = pages.sort_by("number")["links"].to_numpy()
        return pa.Table.from_pylist([{
            "source": pages["source"][0].as_py(), "score": np.full(len(links), 1 / count).tobytes(), "links": links.tobytes(),
            "loose": np.count_nonzero(links == 0) / count, "change": 1.0}])

    return first


def _next_scores(count: int, size: int, basic: float, follow: float):
    """For one part: the basic score and what each page gets from the pages that link to it."""
    def scored(part, rows):
        gained = np.zeros(min(size, count - part * size))
        for row in rows:
            page, first, other = (np.frombuffer(row[c], np.int32) for c in ("page", "first", "other"))
            score, links = np.frombuffer(row["score"]), np.frombuffer(row["links"], np.int64)
            if row["source"] == part:
                before, own = score, links
            if len(page):
                gained[page] += np.add.reduceat((score / np.maximum(links, 1))[other], first)
        score = basic + follow * gained
        return {"source": part, "score": score.tobytes(), "links": own.tobytes(), "loose": float(score[own == 0].sum()),
                "change": float((np.abs(score - before) / score).max())}

    return scored


def league_distance(adj: DataFrame, league: DataFrame) -> DataFrame:
    """``(page, distance)``: the fewest links that lead from any league member to each page.

    Members have distance 0; pages that no member leads to have NULL. Members
    that the crawl does not mention get no row. Each round follows the links of
    the pages found in the round before, so every link is followed once.
    """
    rows = saved(adj.select("src", F.explode_outer("targets").alias("dst")).distinct(), "distinct-links")
    links = rows.where("dst <> src")
    pages = rows.select(F.col("src").alias("page")).union(rows.select("dst")).where("page is not null").distinct()
    newest = cut_lineage(league.select("page", F.lit(0).cast("bigint").alias("distance")).distinct())
    reached, step = newest, 0
    while not newest.isEmpty():
        step += 1
        sources = broadcast_if_small(newest.select(F.col("page").alias("src")))
        found = links.join(sources, "src", "left_semi").select(F.col("dst").alias("page")).distinct()
        newest = cut_lineage(found.join(reached, "page", "left_anti")
                             .select("page", F.lit(step).cast("bigint").alias("distance")))
        reached = reached.union(newest)
        if step % _ROUNDS_KEPT == 0:
            reached = saved(reached, "reached-pages")
            known = reached.select(F.col("page").alias("dst"))
            links = saved(links.join(known, "dst", "left_anti"), "open-links")
    return pages.join(reached, "page", "left").select("page", "distance")


def related_pages(adj: DataFrame, league: DataFrame, n: int = COMPANIONS) -> DataFrame:
    """``(member, page, cnt)``: the ``n`` pages most often listed together with each league member.

    ``cnt`` is the number of crawl rows that list both; a target repeated within
    a row counts once, and the greater page wins a tie. Only pairs with a member
    are formed, and they are dealt out to as many tasks as their number asks for.
    """
    members = broadcast_if_small(league.select(F.col("page").alias("member")).distinct())
    listed = saved(adj.select(F.array_distinct("targets").alias("targets")).where("size(targets) > 1"), "listed-pages")
    pairs = (
        listed.select("targets", F.explode("targets").alias("member"))
        .join(members, "member", "left_semi")
        .select("member", F.explode("targets").alias("page"))
        .where("page <> member")
    )
    dealt = pairs.repartition(1 + pairs.count() // ROWS_COMPARED_AT_ONCE, "member", "page")
    counts = dealt.groupBy("member", "page").agg(F.count(F.lit(1)).alias("cnt"))
    place = F.row_number().over(Window.partitionBy("member").orderBy(F.desc("cnt"), F.desc("page")))
    return counts.withColumn("place", place).where(F.col("place") <= n).select("member", "page", "cnt")


def link_history(lines: DataFrame) -> DataFrame:
    """``(src, dst, first_seen, last_seen, live)`` for every link of ``lines(line_id, line, crawled_at)``.

    A link is live if the newest accepted row of its source, by ``crawled_at``
    and then ``line_id``, still lists it. The targets of the newest rows are
    added to all links as marks of their own, so a source with very many links
    needs no join.
    """
    dated = lines.select(F.struct("crawled_at", "line_id").alias("line_id"), "line")
    adj = G.parse_adjacency_int(dated)
    seen = adj.select("src", F.explode("targets").alias("dst"), F.col("line_id.crawled_at").alias("at"),
                      F.lit(False).alias("live"))
    newest = adj.groupBy("src").agg(F.max(F.struct("line_id", "targets")).alias("row"))
    current = newest.select("src", F.explode("row.targets").alias("dst"), F.col("row.line_id.crawled_at").alias("at"),
                            F.lit(True).alias("live"))
    return seen.union(current).groupBy("src", "dst").agg(
        F.min("at").alias("first_seen"), F.max("at").alias("last_seen"), F.max("live").alias("live"))


# ---------------------------------------------------------------- table folders

def _adj(spark: SparkSession, folder: str) -> DataFrame:
    return G.parse_adjacency_int(table(spark, folder, "link_lines"))


def page_rank_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return page_rank(_adj(spark, folder))


def league_distance_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return league_distance(_adj(spark, folder), read_league_tokens(spark, folder))


def related_pages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return related_pages(_adj(spark, folder), read_league_tokens(spark, folder))


def link_history_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return link_history(table(spark, folder, "link_lines"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MEMBER_COMPANIONS_SQL = "WITH " + LINK_ROWS_CTE + "," + LEAGUE_INT_CTE + """,
listed AS (SELECT row_number() OVER () AS r, list_distinct(targets) AS targets FROM adj),
entries AS (SELECT r, unnest(targets) AS page FROM listed),
pairs AS (
  SELECT m.page AS member, o.page AS page, count(*)::BIGINT AS cnt
  FROM entries m JOIN entries o ON m.r = o.r AND m.page <> o.page
  WHERE m.page IN (SELECT page FROM league) GROUP BY 1, 2)
SELECT member, page, cnt FROM pairs
QUALIFY row_number() OVER (PARTITION BY member ORDER BY cnt DESC, page DESC) <= 10"""

# The crawl rows with their time and id in place of the id.
LINK_HISTORY_SQL = """WITH dated_lines AS (
  SELECT {'at': crawled_at, 'id': line_id} AS line_id, line FROM link_lines
),""" + LINK_ROWS_CTE.replace("FROM link_lines", "FROM dated_lines") + """,
seen AS (SELECT src, line_id, unnest(targets) AS dst FROM adj),
newest AS (SELECT src, max(line_id) AS line_id FROM adj GROUP BY src)
SELECT s.src, s.dst, min(s.line_id.at) AT TIME ZONE 'UTC' AS first_seen,
       max(s.line_id.at) AT TIME ZONE 'UTC' AS last_seen,
       max(s.line_id) = any_value(n.line_id) AS live
FROM seen s JOIN newest n ON s.src = n.src GROUP BY s.src, s.dst"""
