"""Title term-frequency jobs and the prose word jobs.

Title lines are split at the characters of a delimiter file (plus CR and
LF), tokens are Java-trimmed and lower-cased, and stop-list entries are
removed by exact match. Prose lines use a fixed delimiter set, keep the
raw spelling and drop twelve common words in any case.

Plan shape of a count: scan (only ``line`` is read) -> generate tokens ->
broadcast anti join with the stop list -> partial count -> exchange on
token -> final count. A top-N adds ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.operators import approx as A
from lexlink.operators import ranking as R
from lexlink.operators import stats as S
from lexlink.functions.text import normalize
from lexlink.operators import text as X
from lexlink.plans.sql_text import jtrim_sql, lower_sql
from lexlink.runtime import broadcast_if_small
from lexlink.sources import text as io
from lexlink.sources.tables import stop_list, table

DEFAULT_N = 10
WIDE_N = 100


# ---------------------------------------------------------------- DataFrame jobs

def title_counts(lines: DataFrame, delimiters, stopwords: DataFrame) -> DataFrame:
    """``(token, cnt)`` of normalized, non-stop title tokens."""
    return X.count_tokens(X.title_terms(lines, delimiters, stopwords))


def top_titles(lines: DataFrame, delimiters, stopwords: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` most frequent title tokens, smallest first (greater token wins a tie)."""
    return R.top_n_ascending(title_counts(lines, delimiters, stopwords), n, "token")


def top_title_statistics(lines: DataFrame, delimiters, stopwords: DataFrame,
                         n: int = DEFAULT_N) -> DataFrame:
    """Mean, Sum, Min, Max and Var (range) of the top ``n`` title counts."""
    return S.summarize_counts(R.top_n(title_counts(lines, delimiters, stopwords), n, "token"))


def title_corpus_summary(lines: DataFrame, delimiters, stopwords: DataFrame,
                         line_col: str = "line") -> DataFrame:
    """One-row profile of a title corpus.

    ``rows``, ``null_rows``, ``empty_rows`` (lines without a token),
    ``token_occurrences`` (raw tokens), ``stop_occurrences`` (removed by the
    stop list), ``term_occurrences`` (kept) and ``distinct_terms``. Each line is
    tokenized once and gives a mark for itself and one for each token; equal
    marks are counted together before they meet the stop list.
    """
    line = F.col(line_col)
    tokens = X.tokens_of(line, X.title_pattern(delimiters))
    kind = F.when(line.isNull(), "null").when(F.size(tokens) == 0, "empty").otherwise("line")
    marks = lines.select(kind.alias("kind"), F.posexplode_outer(tokens).alias("pos", "token")).select(
        # The first token, or the lack of one, stands for the line as well.
        F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("kind")).alias("kind"), normalize("token").alias("token"))
    counts = marks.groupBy("kind", "token").agg(F.count(F.lit(1)).alias("cnt"))
    stop = broadcast_if_small(stopwords.select(F.col("token").alias("stop")).distinct())
    joined = counts.join(stop, F.col("token") == F.col("stop"), "left")
    is_token, is_term = F.col("token").isNotNull(), F.col("token").isNotNull() & F.col("stop").isNull()
    by_token = joined.groupBy("token").agg(
        F.sum(F.when(F.col("kind").isNotNull(), F.col("cnt"))).alias("rows"),
        F.sum(F.when(F.col("kind") == "null", F.col("cnt"))).alias("null_rows"),
        F.sum(F.when(F.col("kind") == "empty", F.col("cnt"))).alias("empty_rows"),
        F.sum(F.when(is_token, F.col("cnt"))).alias("token_occurrences"),
        F.sum(F.when(is_token & ~is_term, F.col("cnt"))).alias("stop_occurrences"),
        F.sum(F.when(is_term, F.col("cnt"))).alias("term_occurrences"),
        F.max(F.when(is_term, 1)).alias("distinct_terms"),
    )
    return by_token.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in by_token.columns[1:]])


def title_line_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(title, cnt)``: occurrences of each whole title, Java-trimmed and lower-cased.

    NULL lines and lines that are blank after trimming are not titles.
    """
    title = normalize(line_col)
    return (
        lines.where(F.col(line_col).isNotNull())
        .select(title.alias("title"))
        .where(F.col("title") != "")
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def top_title_lines(lines: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` most frequent whole titles, smallest first (greater title wins a tie)."""
    return R.top_n_ascending(title_line_counts(lines), n, "title")


def prose_word_count(lines: DataFrame) -> DataFrame:
    """``(token, cnt)`` of case-preserved prose words minus the common words."""
    return X.count_tokens(X.prose_terms(lines))


def top_words(lines: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` most frequent prose words, smallest first."""
    return R.top_n_ascending(prose_word_count(lines), n, "token")


def top_words_statistics(lines: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Mean, Sum, Min, Max and Var (range) of the top ``n`` prose word counts."""
    return S.summarize_counts(R.top_n(prose_word_count(lines), n, "token"))


# ---------------------------------------------------------------- table folders

def _title_inputs(spark: SparkSession, folder: str):
    lines = table(spark, folder, "title_lines")
    delimiters = X.delimiter_chars(table(spark, folder, "delimiter_lines"))
    stop = stop_list(table(spark, folder, "stop_words"))
    return lines, delimiters, stop


def _prose_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "prose_lines")


def title_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return title_counts(*_title_inputs(spark, folder))


def top_titles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_titles(*_title_inputs(spark, folder))


def top_title_statistics_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_title_statistics(*_title_inputs(spark, folder))


def top_n_tokens_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent title tokens (any row order)."""
    return R.top_n(title_count_from_tables(spark, folder), WIDE_N, "token")


def sort_by_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All title counts with ``pos`` = position in ascending ``(cnt, token)`` order."""
    return R.ordinal_rank(title_count_from_tables(spark, folder), ["cnt", "token"], "pos")


def sort_by_key_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All title counts with ``pos`` = position in ascending token byte order."""
    return R.ordinal_rank(title_count_from_tables(spark, folder), ["token"], "pos")


def counts_sum_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return S.counts_sum(title_count_from_tables(spark, folder))


def counts_min_max_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return S.counts_min_max(title_count_from_tables(spark, folder))


def counts_mean_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return S.counts_mean(title_count_from_tables(spark, folder))


def counts_range_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return S.counts_range(title_count_from_tables(spark, folder))


def summarize_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return S.summarize_counts(title_count_from_tables(spark, folder))


def counts_variance_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Population variance of the ten largest title counts."""
    return S.counts_variance(R.top_n(title_count_from_tables(spark, folder), DEFAULT_N, "token"))


def title_corpus_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the folder's title corpus."""
    return title_corpus_summary(*_title_inputs(spark, folder))


def top_title_lines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent whole titles of the folder's title lines."""
    return top_title_lines(table(spark, folder, "title_lines"))


def tokenize_titles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    lines = table(spark, folder, "title_lines")
    return X.tokenize_titles(lines, table(spark, folder, "delimiter_lines"))


def normalize_tokens_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return X.normalize_tokens(tokenize_titles_from_tables(spark, folder))


def drop_stopwords_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    stop = stop_list(table(spark, folder, "stop_words"))
    return X.drop_stopwords(normalize_tokens_from_tables(spark, folder), stop)


def count_tokens_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of normalized title tokens with no stop list applied."""
    lines = table(spark, folder, "title_lines")
    raw = X.tokenize_titles(lines, table(spark, folder, "delimiter_lines"),
                            keep=(), with_position=False)
    return X.count_tokens(X.normalize_tokens(raw))


def stopword_hit_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    lines = table(spark, folder, "title_lines")
    raw = X.tokenize_titles(lines, table(spark, folder, "delimiter_lines"),
                            keep=(), with_position=False)
    return X.stopword_hits(X.normalize_tokens(raw), stop_list(table(spark, folder, "stop_words")))


def tokenize_prose_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return X.tokenize_prose(_prose_lines(spark, folder))


def drop_common_words_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return X.drop_common_words(tokenize_prose_from_tables(spark, folder))


def prose_word_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return prose_word_count(_prose_lines(spark, folder))


def top_words_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_words(_prose_lines(spark, folder))


def top_words_statistics_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_words_statistics(_prose_lines(spark, folder))


def approx_top_titles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ten heavy title tokens from mergeable frequency summaries (count error <= T/2000)."""
    return A.approx_top_tokens(X.title_terms(*_title_inputs(spark, folder)), DEFAULT_N)


def approx_distinct_tokens_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct title tokens."""
    return A.approx_distinct(X.title_terms(*_title_inputs(spark, folder)), "token")


# ---------------------------------------------------------------- file outputs

def write_title_count(counts: DataFrame, out: str) -> None:
    """``token<TAB>count`` lines, key-ordered within each file; refuses an existing path."""
    io.write_pairs(counts, out, "token", "cnt")


def write_top(top: DataFrame, out: str, key: str = "token", value: str = "cnt",
              mode: str = io.DEFAULT_MODE) -> None:
    """A top-N result as one ``key<TAB>value`` file in ascending ``(value, key)`` order."""
    io.write_single_sorted(
        top, out, [value, key],
        F.concat(F.col(key).cast("string"), F.lit("\t"), F.col(value).cast("string")), mode,
    )


def write_summary(summary: DataFrame, out: str) -> None:
    """``stat<TAB>value`` lines in the order Mean, Sum, Min, Max, Var, as one file."""
    order = F.array_position(F.array(*[F.lit(s) for s in S.SUMMARY_LABELS]), F.col("stat"))
    io.write_single_sorted(summary, out, [order],
                           F.concat(F.col("stat"), F.lit("\t"), F.col("value").cast("string")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TITLE_RAW_TOKENS_CTE = r"""
pat AS (
  SELECT '[^' || coalesce(string_agg(DISTINCT printf('\x{%x}', unicode(ch)), ''), '')
         || '\x{a}\x{d}]+' AS p
  FROM (SELECT unnest(regexp_extract_all(line, '(?s).')) AS ch
        FROM delimiter_lines WHERE line IS NOT NULL)
),
raw AS (
  SELECT line_id, unnest(regexp_extract_all(line, (SELECT p FROM pat))) AS tok
  FROM title_lines WHERE line IS NOT NULL
)"""

TITLE_TERMS_CTE = TITLE_RAW_TOKENS_CTE + f""",
normed AS (SELECT {lower_sql(jtrim_sql('tok'))} AS token FROM raw),
terms AS (
  SELECT token FROM normed
  WHERE token NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
),
counts AS (SELECT token, count(*)::BIGINT AS cnt FROM terms GROUP BY token)"""

TITLE_TERM_COUNTS_SQL = "WITH " + TITLE_TERMS_CTE + "\nSELECT token, cnt FROM counts"

TOP_TEN_TITLE_TOKENS_SQL = "WITH " + TITLE_TERMS_CTE + """
SELECT token, cnt FROM counts ORDER BY cnt DESC, token DESC LIMIT 10"""

TOP_HUNDRED_TITLE_TOKENS_SQL = "WITH " + TITLE_TERMS_CTE + """
SELECT token, cnt FROM counts ORDER BY cnt DESC, token DESC LIMIT 100"""

_SUMMARY_SELECT = """
SELECT stat, value FROM (
  SELECT sum(cnt)::BIGINT AS s, min(cnt)::BIGINT AS mn, max(cnt)::BIGINT AS mx, count(*) AS n
  FROM {src}) t,
LATERAL (VALUES ('Mean', (s // n)::BIGINT), ('Sum', s), ('Min', mn), ('Max', mx),
                ('Var', mx - mn)) v(stat, value)
WHERE n > 0"""

TOP_TEN_TITLE_SUMMARY_SQL = "WITH " + TITLE_TERMS_CTE + """,
top AS (SELECT cnt FROM counts ORDER BY cnt DESC, token DESC LIMIT 10)""" + _SUMMARY_SELECT.format(
    src="top")

TITLE_COUNT_SUMMARY_SQL = "WITH " + TITLE_TERMS_CTE + _SUMMARY_SELECT.format(src="counts")

TITLE_COUNT_TOTAL_SQL = "WITH " + TITLE_TERMS_CTE + """
SELECT sum(cnt)::BIGINT AS value FROM counts HAVING count(*) > 0"""

TITLE_COUNT_MIN_MAX_SQL = "WITH " + TITLE_TERMS_CTE + """
SELECT min(cnt)::BIGINT AS min_cnt, max(cnt)::BIGINT AS max_cnt FROM counts HAVING count(*) > 0"""

TITLE_COUNT_MEAN_SQL = "WITH " + TITLE_TERMS_CTE + """
SELECT (sum(cnt) // count(*))::BIGINT AS value FROM counts HAVING count(*) > 0"""

TITLE_COUNT_RANGE_SQL = "WITH " + TITLE_TERMS_CTE + """
SELECT (max(cnt) - min(cnt))::BIGINT AS value FROM counts HAVING count(*) > 0"""

TOP_TEN_TITLE_VARIANCE_SQL = "WITH " + TITLE_TERMS_CTE + """,
top AS (SELECT cnt FROM counts ORDER BY cnt DESC, token DESC LIMIT 10)
SELECT var_pop(cnt)::DOUBLE AS value FROM top HAVING count(*) > 0"""

TITLE_COUNTS_BY_COUNT_SQL = "WITH " + TITLE_TERMS_CTE + """
SELECT token, cnt, (row_number() OVER (ORDER BY cnt, token) - 1)::BIGINT AS pos FROM counts"""

TITLE_COUNTS_BY_TOKEN_SQL = "WITH " + TITLE_TERMS_CTE + """
SELECT token, cnt, (row_number() OVER (ORDER BY token) - 1)::BIGINT AS pos FROM counts"""

TITLE_TOKEN_COUNTS_NO_STOP_SQL = "WITH " + TITLE_RAW_TOKENS_CTE + f"""
SELECT {lower_sql(jtrim_sql('tok'))} AS token, count(*)::BIGINT AS cnt FROM raw GROUP BY 1"""

STOPWORD_HITS_SQL = "WITH " + TITLE_RAW_TOKENS_CTE + f""",
normed AS (SELECT {lower_sql(jtrim_sql('tok'))} AS token FROM raw),
stop AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL)
SELECT s.word, count(n.token)::BIGINT AS hits
FROM stop s LEFT JOIN normed n ON n.token = s.word GROUP BY s.word"""

# Prose words: runs of characters other than space, tab, LF, CR and , ; . ? ! - : @ [ ] ( ) { } _ * /
PROSE_TERMS_CTE = rf"""
raw AS (
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r,;.?!\-:@\[\](){{}}_*/]+')) AS tok
  FROM prose_lines WHERE line IS NOT NULL
),
terms AS (
  SELECT tok AS token FROM raw
  WHERE {lower_sql(jtrim_sql('tok'))} NOT IN
        ('the', 'a', 'an', 'and', 'of', 'to', 'in', 'am', 'is', 'are', 'at', 'not')
),
counts AS (SELECT token, count(*)::BIGINT AS cnt FROM terms GROUP BY token)"""

PROSE_WORD_COUNTS_SQL = "WITH " + PROSE_TERMS_CTE + "\nSELECT token, cnt FROM counts"

TOP_TEN_PROSE_WORDS_SQL = "WITH " + PROSE_TERMS_CTE + """
SELECT token, cnt FROM counts ORDER BY cnt DESC, token DESC LIMIT 10"""

TOP_TEN_PROSE_SUMMARY_SQL = "WITH " + PROSE_TERMS_CTE + """,
top AS (SELECT cnt FROM counts ORDER BY cnt DESC, token DESC LIMIT 10)""" + _SUMMARY_SELECT.format(
    src="top")

_TITLE_TOKEN_ROWS = """
toks AS (
  SELECT line_id, u.token AS tok, (u.pos - 1)::INT AS pos
  FROM (SELECT line_id, regexp_extract_all(line, (SELECT p FROM pat)) AS arr
        FROM title_lines WHERE line IS NOT NULL) l,
       unnest(l.arr) WITH ORDINALITY AS u(token, pos)
)"""

TITLE_TOKEN_POSITIONS_SQL = "WITH " + TITLE_RAW_TOKENS_CTE + "," + _TITLE_TOKEN_ROWS + """
SELECT line_id, pos, tok AS token FROM toks"""

NORMALIZED_TITLE_TOKEN_POSITIONS_SQL = (
    "WITH " + TITLE_RAW_TOKENS_CTE + "," + _TITLE_TOKEN_ROWS + f"""
SELECT line_id, pos, {lower_sql(jtrim_sql('tok'))} AS token FROM toks""")

NON_STOP_TITLE_TOKEN_POSITIONS_SQL = (
    "WITH " + TITLE_RAW_TOKENS_CTE + "," + _TITLE_TOKEN_ROWS + f"""
SELECT line_id, pos, token FROM (
  SELECT line_id, pos, {lower_sql(jtrim_sql('tok'))} AS token FROM toks)
WHERE token NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)""")

_PROSE_TOKEN_ROWS = r"""
WITH toks AS (
  SELECT line_id, u.token AS token, (u.pos - 1)::INT AS pos
  FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r,;.?!\-:@\[\](){}_*/]+') AS arr
        FROM prose_lines WHERE line IS NOT NULL) l,
       unnest(l.arr) WITH ORDINALITY AS u(token, pos)
)"""

PROSE_TOKEN_POSITIONS_SQL = _PROSE_TOKEN_ROWS + "\nSELECT line_id, pos, token FROM toks"

PROSE_UNCOMMON_TOKEN_POSITIONS_SQL = _PROSE_TOKEN_ROWS + f"""
SELECT line_id, pos, token FROM toks
WHERE {lower_sql(jtrim_sql('token'))} NOT IN
      ('the', 'a', 'an', 'and', 'of', 'to', 'in', 'am', 'is', 'are', 'at', 'not')"""

STOP_LIST_SQL = "SELECT DISTINCT word AS token FROM stop_words WHERE word IS NOT NULL"

TOP_TEN_TITLE_LINES_SQL = f"""
WITH titles AS (
  SELECT {lower_sql(jtrim_sql('line'))} AS title FROM title_lines WHERE line IS NOT NULL
),
counts AS (SELECT title, count(*)::BIGINT AS cnt FROM titles WHERE title <> '' GROUP BY title)
SELECT title, cnt FROM counts ORDER BY cnt DESC, title DESC LIMIT 10"""

TITLE_CORPUS_PROFILE_SQL = "WITH " + TITLE_TERMS_CTE + """
SELECT
  (SELECT count(*) FROM title_lines)::BIGINT AS rows,
  (SELECT count(*) FILTER (WHERE line IS NULL) FROM title_lines)::BIGINT AS null_rows,
  (SELECT count(*) FILTER (WHERE line IS NOT NULL
     AND len(regexp_extract_all(line, (SELECT p FROM pat))) = 0) FROM title_lines)::BIGINT
    AS empty_rows,
  (SELECT count(*) FROM raw)::BIGINT AS token_occurrences,
  ((SELECT count(*) FROM raw) - (SELECT coalesce(sum(cnt), 0) FROM counts))::BIGINT
    AS stop_occurrences,
  (SELECT coalesce(sum(cnt), 0) FROM counts)::BIGINT AS term_occurrences,
  (SELECT count(*) FROM counts)::BIGINT AS distinct_terms"""
