"""Top-N selection, presentation order and global ranks.

* :func:`top_n` keeps the N largest rows by ``(cnt, key)``; Spark plans it as
  ``TakeOrderedAndProject``: a bounded heap per task, then one merge of
  N rows per task.
* :func:`ordinal_rank` numbers every row in a total order without moving
  all rows to one task. Rows are range-partitioned on the order key (the
  sample-based bounds split even a huge tie group, because the key is
  unique), sorted within partitions and checkpointed; each row's rank is
  the number of rows in earlier partitions plus its index in its own. The
  per-partition table has one row per partition, so broadcasting it is safe.
* :func:`running_total` adds up a column in a total order in the same way.
* :func:`competition_rank` gives tied rows the same rank: the number of
  rows with a strictly smaller value, from a histogram of the value whose
  size is the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexlink.runtime import broadcast_if_small, cut_lineage

# Rows per task index: monotonically_increasing_id keeps the task number above bit 33.
_LOCAL_BITS = 33

# A histogram of distinct values is two longs per row, so this many rows stay within
# the byte bound of a broadcast. Distinct in-degrees number at most sqrt(2 * links),
# so this covers any crawl of up to about 10**14 links.
HISTOGRAM_BROADCAST_ROWS = 16_000_000


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n(df: DataFrame, n: int, key: str, cnt: str = "cnt") -> DataFrame:
    """The ``n`` largest rows by ``(cnt, key)``: at equal counts the greater key wins.

    Fewer rows than ``n`` returns them all; ``n <= 0`` returns none.
    """
    return df.orderBy(F.col(cnt).desc(), F.col(key).desc()).limit(max(int(n), 0))


def sort_by_count(df: DataFrame, key: str, cnt: str = "cnt") -> DataFrame:
    """Presentation order of a (small) top-N result: ascending ``(cnt, key)``."""
    return df.orderBy(F.col(cnt).asc(), F.col(key).asc())


def top_n_ascending(df: DataFrame, n: int, key: str, cnt: str = "cnt") -> DataFrame:
    """Top ``n`` by ``(cnt, key)``, presented smallest first."""
    return sort_by_count(top_n(df, n, key, cnt), key, cnt)


def ordinal_rank(
    df: DataFrame,
    order_by: list,
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``rank_col``: the 0-based position of each row in ascending ``order_by`` order.

    ``order_by`` must be unique per row, so ties cannot occur and ranks are
    exactly ``0..rows-1``. The range-partitioned, sorted rows are saved with
    a reliable checkpoint, so both passes over them (partition sizes and
    numbering) see the same partitions even after a lost executor.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _cols(order_by)
    ordered = cut_lineage(df.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    mid = F.monotonically_increasing_id()
    numbered = ordered.select(
        "*",
        F.shiftrightunsigned(mid, _LOCAL_BITS).alias("_part"),
        (mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_local"),
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    # At most one row per range partition: bounded by construction, so no size check.
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.select(
        *[c for c in df.columns], (F.col("_offset") + F.col("_local")).alias(rank_col)
    )


def running_total(df: DataFrame, order_by: list, amount: Column, total_col: str = "total") -> DataFrame:
    """Adds ``total_col``: the sum of ``amount`` over each row and all before it in ``order_by`` order.

    ``order_by`` must be unique per row. As for :func:`ordinal_rank`, rows are
    range-partitioned and saved; a range's total is its own running sum on top
    of what the ranges before it add up to.
    """
    order = _cols(order_by)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = cut_lineage(df.withColumn("_amount", amount).repartitionByRange(parts, *order)).withColumn(
        "_part", F.spark_partition_id())
    sums = ranges.groupBy("_part").agg(F.sum("_amount").alias("_sum"))
    offsets = sums.select("_part", (F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).alias("_offset"))
    within = F.sum("_amount").over(Window.partitionBy("_part").orderBy(*order))
    # At most one row per range partition: bounded by construction, so no size check.
    return ranges.withColumn("_within", within).join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_within")).alias(total_col))


def competition_rank(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Adds ``rank_col``: the number of rows whose ``value`` is strictly smaller.

    Works from the histogram of ``value``; the histogram is broadcast back
    after a size check (up to ``HISTOGRAM_BROADCAST_ROWS`` distinct values)
    and joined on the value.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    below = hist.select(
        value,
        (F.sum("_n").over(Window.orderBy(value)) - F.col("_n")).alias(rank_col),
    )
    below = broadcast_if_small(below, max_rows=HISTOGRAM_BROADCAST_ROWS)
    return df.join(below, value).select(*df.columns, rank_col)
