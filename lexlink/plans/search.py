"""Finds words and titles in the prose: a search index, and the places that mention a title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.functions.text import lower_root, normalize, tokens_of
from lexlink.operators import text as X
from lexlink.operators.ranking import running_total
from lexlink.plans.sql_text import jtrim_sql, lower_sql
from lexlink.plans.titles import TITLE_RAW_TOKENS_CTE
from lexlink.runtime import broadcast_if_small, scratch_folder
from lexlink.sources.tables import table

# Small row groups, so that a lookup reads few rows beside the word's own.
INDEX_GROUP_BYTES = 8 << 20
# First words of a title that a place must share before the whole title is compared.
_START_WORDS = 3


def prose_index(lines: DataFrame) -> DataFrame:
    """``(token, doc_id, positions)``: which documents hold each word, and where.

    ``lines(doc_id, line_no, line_id, line)`` are the documents' lines; rows that repeat a
    ``line_id`` count once, NULL lines do not. All words of a document are numbered from 0
    in line order, then common words are dropped. Words are found in any case. A document
    of any length is numbered in parallel: by running totals of words over all lines.
    """
    words = tokens_of("line", X.PROSE_PATTERN)
    lines = lines.where("line is not null").select("doc_id", "line_no", "line_id", "line")
    sizes = lines.select("doc_id", "line_no", F.col("line_id").alias("l_id"), F.size(words).alias("n")).dropDuplicates(["l_id"])
    totals = running_total(sizes, ["doc_id", "line_no", "l_id"], F.col("n"), "total").withColumn(
        "before", F.col("total") - F.col("n"))
    starts = totals.groupBy(F.col("doc_id").alias("d_id")).agg(F.min("before").alias("start"))
    placed = totals.join(broadcast_if_small(starts), F.col("doc_id") == F.col("d_id")).select(
        "l_id", (F.col("before") - F.col("start")).alias("first"))
    tokens = (
        lines.dropDuplicates(["line_id"]).join(placed, F.col("line_id") == F.col("l_id"))
        .select("doc_id", "first", F.posexplode(words).alias("at", "token"))
    )
    return (
        X.drop_common_words(tokens)
        .groupBy(lower_root("token").alias("token"), "doc_id")
        .agg(F.array_sort(F.collect_list(F.col("first") + F.col("at"))).alias("positions"))
    )


def save_index(index: DataFrame, path: str) -> None:
    """Writes a search index to the new folder ``path``, in the order of its words.

    Each file and each row group holds a short range of words and says which, so a filter
    on ``token`` skips nearly all of them.
    """
    order = ["token", "doc_id"]
    (index.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.option("parquet.block.size", INDEX_GROUP_BYTES).parquet(path))


def title_mentions(titles: DataFrame, prose: DataFrame, delimiters: str | DataFrame) -> DataFrame:
    """``(title, mentions, docs)``: how often, and in how many documents, the prose mentions each title.

    A title is mentioned where all its words stand together, in order and in any case,
    within one line of ``prose(doc_id, line)``. Mentions may overlap. At each word of the
    prose only the lengths of titles that begin with the same few words are tried, and
    only the place of that word is compared with the titles, never the rest of its line.
    """
    spark = prose.sparkSession
    words = F.filter(F.transform(tokens_of("line", X.title_pattern(delimiters)), normalize), lambda w: w != "")
    saved, saved_lines = scratch_folder(spark, "title-words"), scratch_folder(spark, "prose-words")
    # No word holds a line break, so joined by them the words stay apart.
    (titles.select(words.alias("w")).where("size(w) > 0")
     .select(F.array_join("w", "\n").alias("phrase"), _start("w", 1, _START_WORDS).alias("start"), F.size("w").alias("length"))
     .distinct().write.parquet(saved))
    known = spark.read.parquet(saved)
    lengths = known.groupBy("start").agg(F.collect_set("length").alias("lengths"))
    (prose.select("doc_id", words.alias("w")).where("size(w) > 0")
     .select(F.monotonically_increasing_id().alias("row"), "doc_id", "w").write.parquet(saved_lines))
    lines = spark.read.parquet(saved_lines)

    starts = F.array_distinct(F.array(*[_start("w", F.col("at") + 1, n) for n in range(1, _START_WORDS + 1)]))
    places = (
        lines.select("row", "w", F.explode(F.sequence(F.lit(0), F.size("w") - 1)).alias("at"))
        .select("row", "at", F.explode(starts).alias("start"))
        .join(broadcast_if_small(lengths), "start").select("row", "at", F.explode("lengths").alias("length"))
    )
    phrases = (
        places.join(lines, "row").where("at + length <= size(w)")
        .select("doc_id", F.array_join(F.slice("w", F.col("at") + 1, F.col("length")), "\n").alias("phrase"))
    )
    return (
        phrases.groupBy("phrase", "doc_id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("phrase").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("docs"))
        .join(broadcast_if_small(known.select("phrase")), "phrase", "left_semi")
        .select(F.translate("phrase", "\n", " ").alias("title"), "mentions", "docs")
    )


def _start(words: str, at: int | Column, n: int) -> Column:
    """A number for the ``n`` words from place ``at`` (from 1) on, or for those that are left."""
    return F.xxhash64(F.slice(words, at, n))


# ---------------------------------------------------------------- table folders

def prose_index_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The search index of the prose, saved in word order and read back."""
    saved = scratch_folder(spark, "prose-index")
    save_index(prose_index(table(spark, folder, "prose_lines")), saved)
    return spark.read.parquet(saved)


def title_mentions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return title_mentions(table(spark, folder, "title_lines"), table(spark, folder, "prose_lines"),
                          table(spark, folder, "delimiter_lines"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PROSE_INDEX_SQL = rf"""
WITH unique_lines AS (SELECT DISTINCT doc_id, line_no, line_id, line FROM prose_lines WHERE line IS NOT NULL),
words AS (
  SELECT *, regexp_extract_all(line, '[^ \t\n\r,;.?!\-:@\[\](){{}}_*/]+') AS toks FROM unique_lines),
placed AS (
  SELECT doc_id, toks, sum(len(toks)) OVER (PARTITION BY doc_id ORDER BY line_no, line_id) - len(toks) AS before FROM words),
entries AS (SELECT doc_id, before, unnest(toks) AS tok, generate_subscripts(toks, 1) - 1 AS i FROM placed)
SELECT {lower_sql('tok')} AS token, doc_id, list((before + i)::BIGINT ORDER BY before + i) AS positions FROM entries
WHERE {lower_sql(jtrim_sql('tok'))} NOT IN ('the', 'a', 'an', 'and', 'of', 'to', 'in', 'am', 'is', 'are', 'at', 'not')
GROUP BY 1, 2"""


def _words_sql(name: str) -> str:
    return (f"list_filter(list_transform(regexp_extract_all({name}.line, (SELECT p FROM pat)), "
            f"lambda x: {lower_sql(jtrim_sql('x'))}), lambda x: x <> '')")


TITLE_MENTIONS_SQL = "WITH " + TITLE_RAW_TOKENS_CTE + f""",
titles AS (SELECT DISTINCT {_words_sql('t')} AS title FROM title_lines t WHERE line IS NOT NULL),
prose AS (SELECT doc_id, {_words_sql('p')} AS toks FROM prose_lines p WHERE line IS NOT NULL),
places AS (SELECT doc_id, toks, unnest(toks) AS first, generate_subscripts(toks, 1) AS i FROM prose)
SELECT array_to_string(title, ' ') AS title, count(*) AS mentions, count(DISTINCT doc_id) AS docs
FROM places JOIN titles ON first = title[1] AND toks[i:i + len(title) - 1] = title
GROUP BY titles.title"""
