"""The words that set each prose document apart from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexlink.functions.text import lower_root
from lexlink.operators import text as X
from lexlink.plans.sql_text import jtrim_sql, lower_sql
from lexlink.runtime import broadcast_if_small, scratch_folder
from lexlink.sources.tables import table

KEYWORDS = 10


def prose_keywords(lines: DataFrame, n: int = KEYWORDS) -> DataFrame:
    """``(doc_id, token, tf, score)``: the ``n`` most characteristic words of each document.

    ``lines(doc_id, line)`` holds the text; common words are dropped and case is
    ignored. The score is the word's occurrences in the document times
    ``ln(documents / documents with the word)``, rounded to six decimals; the
    greater word wins a tie. The counts for each document are saved, because
    the document frequencies need them all before any can be scored.
    """
    spark = lines.sparkSession
    raw = X.tokenize_prose(lines, keep=("doc_id",), with_position=False)
    words = X.drop_common_words(raw).select("doc_id", lower_root("token").alias("token"))
    saved = scratch_folder(spark, "document-words")
    words.groupBy("doc_id", "token").agg(F.count(F.lit(1)).alias("tf")).write.parquet(saved)
    counts = spark.read.parquet(saved)
    documents = counts.select("doc_id").distinct().count()
    spread = broadcast_if_small(counts.groupBy("token").agg(F.count(F.lit(1)).alias("df")))
    score = F.round(F.col("tf") * F.log(F.lit(float(documents)) / F.col("df")), 6)
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("score"), F.desc("token")))
    return (counts.join(spread, "token").select("doc_id", "token", "tf", score.alias("score"))
            .withColumn("place", place).where(F.col("place") <= n).select("doc_id", "token", "tf", "score"))


def prose_keywords_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return prose_keywords(table(spark, folder, "prose_lines"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DOCUMENT_KEYWORDS_SQL = rf"""
WITH raw AS (
  SELECT doc_id, unnest(regexp_extract_all(line, '[^ \t\n\r,;.?!\-:@\[\](){{}}_*/]+')) AS tok
  FROM prose_lines WHERE line IS NOT NULL
),
counts AS (
  SELECT doc_id, {lower_sql('tok')} AS token, count(*)::BIGINT AS tf FROM raw
  WHERE {lower_sql(jtrim_sql('tok'))} NOT IN
        ('the', 'a', 'an', 'and', 'of', 'to', 'in', 'am', 'is', 'are', 'at', 'not')
  GROUP BY 1, 2
),
spread AS (SELECT token, count(*) AS df FROM counts GROUP BY token),
scored AS (
  SELECT doc_id, token, tf,
         round(tf * ln((SELECT count(DISTINCT doc_id) FROM counts) / df), 6) AS score
  FROM counts JOIN spread USING (token)
)
SELECT doc_id, token, tf, score FROM scored
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, token DESC) <= 10"""
