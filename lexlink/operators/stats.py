"""Global statistics over a ``cnt`` column, each a single aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labels of the five-row summary, in the order they are written.
SUMMARY_LABELS = ("Mean", "Sum", "Min", "Max", "Var")


def _totals(counts: DataFrame, cnt: str) -> DataFrame:
    c = F.col(cnt)
    return counts.agg(
        F.sum(c).alias("s"), F.min(c).alias("mn"), F.max(c).alias("mx"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 0)


def counts_sum(counts: DataFrame, cnt: str = "cnt") -> DataFrame:
    """One row ``value`` = sum of the counts; no row for empty input."""
    return _totals(counts, cnt).select(F.col("s").cast("bigint").alias("value"))


def counts_min_max(counts: DataFrame, cnt: str = "cnt") -> DataFrame:
    """One row ``(min_cnt, max_cnt)``; no row for empty input."""
    return _totals(counts, cnt).select(
        F.col("mn").cast("bigint").alias("min_cnt"), F.col("mx").cast("bigint").alias("max_cnt")
    )


def counts_mean(counts: DataFrame, cnt: str = "cnt") -> DataFrame:
    """One row ``value`` = sum div number of rows, truncated toward zero (not ``avg``)."""
    return _totals(counts, cnt).select(F.expr("s div n").cast("bigint").alias("value"))


def counts_range(counts: DataFrame, cnt: str = "cnt") -> DataFrame:
    """One row ``value`` = max - min, the figure labelled ``Var`` in the summary."""
    return _totals(counts, cnt).select((F.col("mx") - F.col("mn")).cast("bigint").alias("value"))


def counts_variance(counts: DataFrame, cnt: str = "cnt") -> DataFrame:
    """One row ``value`` = population variance of the counts (DOUBLE); none if empty."""
    return (
        counts.agg(F.var_pop(F.col(cnt)).alias("value"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(F.col("value").cast("double"))
    )


def summarize_counts(counts: DataFrame, cnt: str = "cnt") -> DataFrame:
    """Five labelled rows ``(stat, value)``: Mean, Sum, Min, Max and Var (the range).

    No rows for empty input.
    """
    return _totals(counts, cnt).select(
        F.expr(
            "stack(5, 'Mean', s div n, 'Sum', s, 'Min', mn, 'Max', mx, 'Var', mx - mn)"
            " AS (stat, value)"
        )
    ).select("stat", F.col("value").cast("bigint"))
