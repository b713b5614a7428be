"""Likely misspellings of title words, words on the rise, and fixed phrases of the prose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexlink.functions.text import COMMON_WORDS, java_trim, lower_root, tokens_of
from lexlink.operators import text as X
from lexlink.plans.sql_text import jtrim_sql, lower_sql
from lexlink.runtime import broadcast_if_small, scratch_folder
from lexlink.sources.tables import stop_list, table

# A word is likely meant where it occurs so many times as often as the misspelling.
TIMES_AS_OFTEN = 20
SHORTEST_WORD = 5
# Fixed phrases: least occurrences, and a score that chance exceeds once in a thousand pairs.
PHRASE_COUNT = 5
PHRASE_SCORE = 10.83
RISING = 10


def _with_letters_left_out(words: DataFrame, word: str) -> DataFrame:
    """Adds the word with each letter left out as ``form``, with its place and the letter; place 0 is the word itself."""
    w = F.col(word)

    def left_out(i: Column) -> Column:
        return F.struct(F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))).alias("form"),
                        i.alias("place"), F.substring(w, i, F.lit(1)).alias("letter"))

    itself = F.struct(w.alias("form"), F.lit(0).alias("place"), F.lit("").alias("letter"))
    forms = F.concat(F.array(itself), F.transform(F.sequence(F.lit(1), F.length(w)), left_out))
    return words.select("*", F.inline(forms))


def misspellings(counts: DataFrame, times: int = TIMES_AS_OFTEN) -> DataFrame:
    """``(token, cnt, suggestion, suggestion_cnt)`` for words that are likely misspelled.

    ``counts(token, cnt)`` has one row for each word; those of five letters or more take
    part. Two words differ by one slip (a letter inserted, left out or replaced, or two
    neighbours swapped) if they agree once a fitting letter of each is left out, so words
    meet by these forms and never all with all. The most frequent word that occurs
    ``times`` as often is suggested; the greater one wins a tie.
    """
    words = counts.where(F.col("token").rlike(rf"^\p{{L}}{{{SHORTEST_WORD},}}\z"))
    wrong = _with_letters_left_out(words, "token")
    meant = _with_letters_left_out(words.where(F.col("cnt") >= times).toDF("suggestion", "suggestion_cnt"), "suggestion")
    meant = meant.select("form", "suggestion", "suggestion_cnt", F.col("place").alias("m_place"), F.col("letter").alias("m_letter"))
    one_slip = F.expr("""
        (place = 0) <> (m_place = 0)
        or place = m_place and place > 0
        or place > 0 and m_place > 0 and abs(place - m_place) = 1 and letter = m_letter""")
    met = wrong.join(meant, "form").where(one_slip & (F.col("suggestion_cnt") >= times * F.col("cnt")))
    best = F.max(F.struct("suggestion_cnt", "suggestion")).alias("best")
    return met.groupBy("token", "cnt").agg(best).select("token", "cnt", "best.suggestion", "best.suggestion_cnt")


def _plain(word: str) -> Column:
    return ~java_trim(word).isin(*COMMON_WORDS)


def fixed_phrases(lines: DataFrame, least: int = PHRASE_COUNT, score: float = PHRASE_SCORE) -> DataFrame:
    """``(first_word, second_word, cnt, score)``: words that follow each other far more often than by chance.

    All neighbours within a line count, case ignored. ``score`` is the log-likelihood ratio
    of the pair against independent words; a pair is kept if it occurs ``least`` times,
    more often than expected, and reaches ``score``. Pairs with a common word are left out.
    """
    spark = lines.sparkSession
    words = F.transform(tokens_of("line", X.PROSE_PATTERN), lower_root)
    saved = scratch_folder(spark, "word-pairs")
    (lines.where("line is not null").select(words.alias("w")).where("size(w) > 1")
     .select(F.inline(F.arrays_zip(F.expr("slice(w, 1, size(w) - 1)").alias("first_word"),
                                   F.expr("slice(w, 2, size(w) - 1)").alias("second_word"))))
     .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("cnt")).write.parquet(saved))
    pairs = spark.read.parquet(saved)
    total = float(pairs.agg(F.sum("cnt")).first()[0] or 0)
    firsts = pairs.groupBy("first_word").agg(F.sum("cnt").alias("a"))
    seconds = pairs.groupBy("second_word").agg(F.sum("cnt").alias("b"))
    often = pairs.where((F.col("cnt") >= least) & _plain("first_word") & _plain("second_word"))
    sides = often.join(broadcast_if_small(firsts), "first_word").join(broadcast_if_small(seconds), "second_word")
    cnt, a, b, n = F.col("cnt"), F.col("a"), F.col("b"), F.lit(total)

    def part(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * n / (row.cast("double") * column))).otherwise(0.0)

    ratio = 2 * (part(cnt, a, b) + part(a - cnt, a, n - b) + part(b - cnt, n - a, b) + part(n - a - b + cnt, n - a, n - b))
    return sides.where(cnt * n > a.cast("double") * b).select("first_word", "second_word", "cnt", ratio.alias("score")).where(
        F.col("score") >= score)


def rising_words(words: DataFrame, n: int = RISING) -> DataFrame:
    """``(hour, token, cnt, rise)``: for each hour the ``n`` words that rose most against the day before.

    ``words(at, token)`` has one row for each occurrence. ``rise`` is how many more there are
    in the hour than the word's share of the 24 hours before lets expect, rounded to six
    decimals. Hours without a word in the day before have no rows, and words that did not
    rise none either; the greater word wins a tie. Words are counted for each hour first,
    so what follows handles at most one row for each word and hour.
    """
    spark = words.sparkSession
    saved = scratch_folder(spark, "hourly-words")
    (words.groupBy(F.expr("unix_micros(at) div 3600000000").alias("h"), "token")
     .agg(F.count(F.lit(1)).alias("cnt")).write.parquet(saved))
    counts = spark.read.parquet(saved)

    def day_before(amount: str, *key: str) -> Column:
        return F.coalesce(F.sum(amount).over(Window.partitionBy(*key).orderBy("h").rangeBetween(-24, -1)), F.lit(0))

    hours = counts.groupBy("h").agg(F.sum("cnt").alias("n"))  # one short row for each hour
    hours = hours.select("h", "n", day_before("n").alias("all_before")).where("all_before > 0")
    rise = F.round(F.col("cnt") - F.col("n") * F.col("before") / F.col("all_before"), 6)
    place = F.row_number().over(Window.partitionBy("h").orderBy(F.desc("rise"), F.desc("token")))
    return (
        counts.withColumn("before", day_before("cnt", "token")).join(broadcast_if_small(hours), "h")
        .select("h", "token", "cnt", rise.alias("rise")).where("rise > 0")
        .withColumn("place", place).where(F.col("place") <= n)
        .select(F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "token", "cnt", "rise")
    )


# ---------------------------------------------------------------- table folders

def title_misspellings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    terms = X.title_terms(table(spark, folder, "title_lines"), table(spark, folder, "delimiter_lines"),
                          stop_list(table(spark, folder, "stop_words")))
    saved = scratch_folder(spark, "title-words")
    X.count_tokens(terms).write.parquet(saved)
    return misspellings(spark.read.parquet(saved))


def rising_title_words_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    raw = X.tokenize_titles(table(spark, folder, "title_lines"), table(spark, folder, "delimiter_lines"),
                            keep=("loaded_at",), with_position=False)
    terms = X.drop_stopwords(X.normalize_tokens(raw), stop_list(table(spark, folder, "stop_words")))
    return rising_words(terms.withColumnRenamed("loaded_at", "at"))


def prose_phrases_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return fixed_phrases(table(spark, folder, "prose_lines"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FIXED_PHRASES_SQL = rf"""
WITH raw AS (
  SELECT row_number() OVER () AS r, regexp_extract_all(line, '[^ \t\n\r,;.?!\-:@\[\](){{}}_*/]+') AS toks
  FROM prose_lines WHERE line IS NOT NULL
),
words AS (SELECT r, unnest(toks) AS tok, generate_subscripts(toks, 1) AS i FROM raw),
lowered AS (SELECT r, i, {lower_sql('tok')} AS w FROM words),
pairs AS (
  SELECT x.w AS v, y.w AS w, count(*)::DOUBLE AS o
  FROM lowered x JOIN lowered y ON x.r = y.r AND y.i = x.i + 1 GROUP BY 1, 2),
sides AS (
  SELECT v, w, o, sum(o) OVER (PARTITION BY v) AS a, sum(o) OVER (PARTITION BY w) AS b, sum(o) OVER () AS n FROM pairs),
scored AS (
  SELECT *, 2 * (o * ln(o / (a * b / n))
    + CASE WHEN a > o THEN (a - o) * ln((a - o) / (a * (n - b) / n)) ELSE 0 END
    + CASE WHEN b > o THEN (b - o) * ln((b - o) / ((n - a) * b / n)) ELSE 0 END
    + CASE WHEN n - a - b + o > 0 THEN (n - a - b + o) * ln((n - a - b + o) / ((n - a) * (n - b) / n)) ELSE 0 END) AS score
  FROM sides)
SELECT v AS first_word, w AS second_word, o::BIGINT AS cnt, score FROM scored
WHERE o >= 5 AND o > a * b / n AND score >= 10.83
  AND {jtrim_sql('v')} NOT IN ('the', 'a', 'an', 'and', 'of', 'to', 'in', 'am', 'is', 'are', 'at', 'not')
  AND {jtrim_sql('w')} NOT IN ('the', 'a', 'an', 'and', 'of', 'to', 'in', 'am', 'is', 'are', 'at', 'not')"""
