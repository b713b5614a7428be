"""Approximate aggregates with stated error bounds.

* :func:`approx_top_tokens` finds heavy hitters with Spark's frequent-items
  sketch (``approx_top_k``): one sketch per task, merged at the end, so no
  distinct token is shuffled.
* :func:`approx_distinct` is HyperLogLog++ (``approx_count_distinct``).
* :func:`approx_quantiles` is Spark's Greenwald-Khanna ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens a sketch tracks. Its table has the next power of two of 4/3 as many places,
# and a count is off by at most 3.5 / places of all occurrences: here 0.00043.
DEFAULT_CAPACITY = 5_000


def approx_top_tokens(tokens: DataFrame, n: int, col: str = "token",
                      capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """At most ``n`` heavy tokens with their estimated counts ``(token, cnt)``, largest first.

    Every token clearly above the true n-th count is returned and none
    clearly below it. Counts are exact while the distinct tokens number at
    most ``capacity``. NULL tokens are not counted.
    """
    top = tokens.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {max(int(n), 1)}, {int(capacity)})").alias("top"))
    found = top.select(F.inline("top")).select(F.col("item").alias("token"), F.col("count").alias("cnt"))
    return found.orderBy(F.col("cnt").desc(), F.col("token").desc()).limit(max(int(n), 0))


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row ``value``: HyperLogLog++ estimate of the distinct values of ``col``.

    The relative standard deviation is ``rsd``; the sketch is merged
    partially per task, so the column is never shuffled.
    """
    return df.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias("value"))


def approx_quantiles(df: DataFrame, col: str, qs: tuple[float, ...],
                     accuracy: int = 10_000) -> DataFrame:
    """``(q, value)`` rows: a value whose rank is within ``rows / accuracy`` of ``q * rows``."""
    est = df.agg(F.percentile_approx(col, list(qs), accuracy).alias("vals"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("vals"))
    return est.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("vals").cast("bigint").alias("cnt")
    )
