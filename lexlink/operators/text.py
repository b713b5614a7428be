"""Text operators: tokenizing, normalizing, stop-word removal and term counts.

A token is a maximal run of non-delimiter characters. Tokenizing is one
``regexp_extract_all`` per line followed by ``explode``, so it runs inside
whole-stage code; counting is a ``groupBy`` whose partial aggregation folds
hot tokens map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexlink.functions.text import (
    COMMON_WORDS,
    PROSE_DELIMITERS,
    java_trim,
    normalize,
    token_pattern,
    tokens_of,
)
from lexlink.runtime import broadcast_if_small

PROSE_PATTERN = token_pattern(PROSE_DELIMITERS)


def delimiter_chars(delimiter_lines: DataFrame, line_col: str = "line") -> str:
    """Every distinct character of every delimiter line, as one string.

    The distinct set is built by Spark, one partial set per task; only the
    characters (a set bounded by the alphabet) reach the driver, where they become a regex class.
    """
    chars = (
        delimiter_lines.where(F.col(line_col).isNotNull())
        .select(F.explode(F.regexp_extract_all(F.col(line_col), F.lit("(?s)."), 0)).alias("c"))
        .agg(F.collect_set("c").alias("chars"))
        .first()
        .chars
    )
    return "".join(sorted(chars))


def title_pattern(delimiters: str | DataFrame) -> str:
    """Token pattern for a delimiter string or a table of delimiter lines."""
    chars = delimiters if isinstance(delimiters, str) else delimiter_chars(delimiters)
    return token_pattern(chars)


def tokenize(
    lines: DataFrame,
    pattern: str,
    line_col: str = "line",
    keep: tuple[str, ...] = ("line_id",),
    with_position: bool = True,
) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``pos`` (0-based, INT) and ``token``.

    NULL lines yield nothing; every row counts, repeats included.
    """
    arr = tokens_of(line_col, pattern)
    src = lines.where(F.col(line_col).isNotNull())
    if with_position:
        return src.select(*keep, F.posexplode(arr).alias("pos", "token"))
    return src.select(*keep, F.explode(arr).alias("token"))


def tokenize_titles(lines: DataFrame, delimiters: str | DataFrame, **kw) -> DataFrame:
    """Raw title tokens at the characters of the delimiter set plus CR and LF."""
    return tokenize(lines, title_pattern(delimiters), **kw)


def tokenize_prose(lines: DataFrame, **kw) -> DataFrame:
    """Raw prose words at the fixed prose delimiters; quotes and apostrophes stay inside."""
    return tokenize(lines, PROSE_PATTERN, **kw)


def normalize_tokens(tokens: DataFrame, col: str = "token") -> DataFrame:
    """Java-trim and lower-case each token; a whitespace-only token becomes ''."""
    return tokens.withColumn(col, normalize(col))


def drop_stopwords(tokens: DataFrame, stopwords: DataFrame, col: str = "token") -> DataFrame:
    """Anti join of tokens against the stop list (column ``token``), compared exactly.

    The stop list is broadcast after a size check, so the token side is
    never shuffled for this step.
    """
    stop = stopwords.select(F.col("token").alias(col))
    return tokens.join(broadcast_if_small(stop), col, "left_anti").select(*tokens.columns)


def drop_common_words(tokens: DataFrame, col: str = "token") -> DataFrame:
    """Drop the built-in common words in any case; survivors keep their raw spelling."""
    return tokens.where(~normalize(col).isin(*COMMON_WORDS))


def count_tokens(tokens: DataFrame, col: str = "token") -> DataFrame:
    """``(token, cnt)``: occurrences of each distinct token, repeats within a line included."""
    return tokens.groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))


def title_terms(
    lines: DataFrame, delimiters: str | DataFrame, stopwords: DataFrame, line_col: str = "line"
) -> DataFrame:
    """Normalized, non-stop title tokens (single ``token`` column), one row per occurrence."""
    raw = tokenize_titles(lines, delimiters, line_col=line_col, keep=(), with_position=False)
    return drop_stopwords(normalize_tokens(raw), stopwords)


def prose_terms(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Prose words minus common words (single ``token`` column), one row per occurrence."""
    raw = tokenize_prose(lines, line_col=line_col, keep=(), with_position=False)
    return drop_common_words(raw)


def stopword_hits(tokens: DataFrame, stopwords: DataFrame, col: str = "token") -> DataFrame:
    """``(word, hits)``: how many normalized occurrences equal each distinct stop-list entry."""
    stop = stopwords.select(F.col("token").alias("word")).distinct()
    hits = (
        tokens.join(broadcast_if_small(stop), F.col(col) == F.col("word"), "inner")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return (
        stop.join(hits, "word", "left")
        .select("word", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))
    )


__all__ = [
    "count_tokens",
    "delimiter_chars",
    "drop_common_words",
    "drop_stopwords",
    "java_trim",
    "normalize_tokens",
    "prose_terms",
    "stopword_hits",
    "title_pattern",
    "title_terms",
    "tokenize",
    "tokenize_prose",
    "tokenize_titles",
]
