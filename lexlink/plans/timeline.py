"""How a crawl went over time: the visits to each page, and the links in force at every moment.

A page that is crawled again and again may hold a large part of all rows. Its
rows are therefore never put in order in one task: they are gathered by hour
first, and only what an hour hands on to the next one is compared across hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexlink.operators import graph as G
from lexlink.operators.ranking import running_total
from lexlink.plans.links import LINK_ROWS_CTE
from lexlink.runtime import ROWS_COMPARED_AT_ONCE, scratch_folder
from lexlink.sources.tables import table

_HOUR_MICROS = 3_600_000_000


def _dated_rows(lines: DataFrame) -> DataFrame:
    """Accepted rows of ``lines(line_id, line, crawled_at)`` as ``src, at, hour, line_id, targets``."""
    dated = lines.select(F.struct("crawled_at", "line_id").alias("line_id"), "line")
    return G.parse_adjacency_int(dated).select(
        "src", F.col("line_id.crawled_at").alias("at"), _hour("line_id.crawled_at").alias("hour"),
        F.col("line_id.line_id").alias("line_id"), "targets")


def _hour(at: str) -> Column:
    """Number of the hour that holds a moment, also before 1970."""
    return F.floor(F.unix_micros(F.col(at)) / _HOUR_MICROS)


def crawl_visits(lines: DataFrame) -> DataFrame:
    """``(src, started_at, ended_at, lines, links)`` for each visit of the crawler to a page.

    A visit ends when the page's next row comes more than an hour later. ``lines``
    counts its distinct rows, ``links`` the distinct targets of all of them. Rows of
    one hour always belong to one visit, so visits are put together from hours.
    """
    saved = scratch_folder(lines.sparkSession, "dated-rows")
    _dated_rows(lines).withColumn("targets", F.array_distinct("targets")).write.parquet(saved)
    rows = lines.sparkSession.read.parquet(saved)
    count = rows.agg(F.sum(F.size("targets") + 1)).first()[0] or 0
    hours = rows.groupBy("src", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("src").orderBy("hour")
    goes_on = F.col("first") <= F.lag("last").over(in_order) + F.expr("interval 1 hour")
    visits = (
        hours.select("src", "hour", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("first")).alias("start"))
        .select(F.col("src").alias("v_src"), F.col("hour").alias("v_hour"), F.max("start").over(in_order).alias("started_at"))
    )
    placed = rows.join(visits, (F.col("src") == F.col("v_src")) & (F.col("hour") == F.col("v_hour"))).select(
        "src", "started_at", "at", "line_id", "targets")
    # A row's first mark tells its id and time, the others one target each.
    ids = F.struct(F.lit(True).alias("is_line"), F.col("line_id").alias("id"))
    found = F.transform("targets", lambda t: F.struct(F.lit(False).alias("is_line"), t.alias("id")))
    marks = placed.select("src", "started_at", "at", F.inline(F.concat(F.array(ids), found)))
    # Few marks repeat, so they are dealt out before they are compared, to as many tasks as their number asks for.
    key = ["src", "started_at", "is_line", "id"]
    return (
        marks.repartition(1 + count // ROWS_COMPARED_AT_ONCE, *key).groupBy(*key).agg(F.max("at").alias("at"))
        .groupBy("src", "started_at")
        .agg(F.max("at").alias("ended_at"), F.count_if(F.expr("is_line and id is not null")).alias("lines"),
             F.count_if(~F.col("is_line")).alias("links"))
    )


def live_links(lines: DataFrame) -> DataFrame:
    """``(crawled_at, started, ended, live)`` for every moment at which rows were accepted.

    The newest row of each source so far, by ``crawled_at`` and then ``line_id``,
    tells its links. ``live`` is their number after the moment's rows, ``started``
    and ``ended`` tell how many of them are new and how many earlier ones are gone.
    """
    spark = lines.sparkSession
    saved = scratch_folder(spark, "page-states")
    (_dated_rows(lines).groupBy("src", "hour", "at")
     .agg(F.max_by(F.array_distinct("targets"), "line_id").alias("now")).write.parquet(saved))
    states = spark.read.parquet(saved)

    # Each hour of a source starts from the state that its last hour with rows left behind.
    left = states.groupBy("src", "hour").agg(F.max(F.struct("at", "now")).alias("left"))
    handed_on = left.select(
        "src", F.lead("hour").over(Window.partitionBy("src").orderBy("hour")).alias("hour"),
        "left.at", "left.now", F.lit(True).alias("earlier")).where("hour is not null")
    nothing = F.array().cast("array<bigint>")
    before = F.coalesce(F.lag("now").over(Window.partitionBy("src", "hour").orderBy("at")), nothing)
    changes = (
        states.select("src", "hour", "at", "now", F.lit(False).alias("earlier")).union(handed_on)
        .select("at", "now", "earlier", before.alias("before")).where("not earlier")
        .groupBy(F.col("at").alias("crawled_at"))
        .agg(F.sum(F.size(F.array_except("now", "before"))).alias("started"),
             F.sum(F.size(F.array_except("before", "now"))).alias("ended"))
    )
    return running_total(changes, ["crawled_at"], F.col("started") - F.col("ended"), "live")


# ---------------------------------------------------------------- table folders

def crawl_visits_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return crawl_visits(table(spark, folder, "link_lines"))


def live_links_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return live_links(table(spark, folder, "link_lines"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The crawl rows with their time and id in place of the id.
_DATED_ROWS_CTE = """WITH dated_lines AS (
  SELECT {'at': crawled_at, 'id': line_id} AS line_id, line FROM link_lines
),""" + LINK_ROWS_CTE.replace("FROM link_lines", "FROM dated_lines")

CRAWL_VISITS_SQL = _DATED_ROWS_CTE + """,
moments AS (SELECT src, line_id.at AS moment, line_id.id AS id, targets FROM adj),
marked AS (
  SELECT *, CASE WHEN moment <= lag(moment) OVER (PARTITION BY src ORDER BY moment) + INTERVAL 1 HOUR
                 THEN 0 ELSE 1 END AS fresh
  FROM moments),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY src ORDER BY moment) AS run FROM marked),
entries AS (SELECT src, run, unnest(targets) AS dst FROM runs),
found AS (SELECT src, run, count(DISTINCT dst) AS links FROM entries GROUP BY src, run)
SELECT r.src, min(moment) AT TIME ZONE 'UTC' AS started_at, max(moment) AT TIME ZONE 'UTC' AS ended_at,
       count(DISTINCT id) AS lines, coalesce(max(f.links), 0) AS links
FROM runs r LEFT JOIN found f ON r.src = f.src AND r.run = f.run GROUP BY r.src, r.run"""

LIVE_LINKS_SQL = _DATED_ROWS_CTE + """,
states AS (
  SELECT src, line_id.at AS moment, list_distinct(arg_max(targets, line_id.id)) AS held FROM adj GROUP BY src, line_id.at),
steps AS (SELECT moment, held, coalesce(lag(held) OVER (PARTITION BY src ORDER BY moment), []) AS earlier FROM states),
changes AS (
  SELECT moment, sum(len(held) - len(list_intersect(held, earlier)))::BIGINT AS started,
         sum(len(earlier) - len(list_intersect(held, earlier)))::BIGINT AS ended
  FROM steps GROUP BY moment)
SELECT moment AT TIME ZONE 'UTC' AS crawled_at, started, ended,
       (sum(started - ended) OVER (ORDER BY moment))::BIGINT AS live
FROM changes"""
