"""Mixes sources to target weights by repeating documents at random.

A source's weight sets how often one of its documents should appear on
average. Each document draws its own number of copies from the Poisson
distribution with that mean, by inverting the distribution at a number hashed
from the document and a seed. No document waits for another, so the draw needs
no shuffle; the copies are then put in one random order over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.llm.rows import read_table, row_hash, unit_interval
from lexlink.runtime import broadcast_if_small

SEED = 7_919
# Without explicit weights a source's share is its row count to this power, which
# lifts small sources over their plain proportion.
SHARE_EXPONENT = 0.7
# A mean above this is drawn as a sum of several draws, which keeps each table of
# cumulative probabilities short and above the smallest double.
LARGEST_MEAN = 16.0
_TERMS = 96


def repetition_rates(docs: DataFrame, source: str = "source",
                     weights: dict[str | None, float] | None = None,
                     exponent: float = SHARE_EXPONENT, growth: float = 1.0) -> DataFrame:
    """One row for each source: ``source``, ``n`` rows, target ``share`` and mean ``rate``.

    ``weights`` maps a source (None: rows without one) to its weight; sources
    it leaves out get none. The mixture has about ``growth`` times as many rows
    as ``docs``.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight: Column = F.pow(F.col("n"), F.lit(exponent))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            if not value >= 0:
                raise ValueError(f"weight of {name!r} must not be negative")
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    weighted = sizes.withColumn("weight", weight)
    total = weighted.agg(F.sum("n").alias("rows"), F.sum("weight").alias("weights")).first()
    if total.rows and not total.weights:
        raise ValueError("no source of the table has a weight above zero")
    share = F.col("weight") / F.lit(float(total.weights or 1))
    return weighted.select("source", "n", share.alias("share"),
                           (share * float(growth * (total.rows or 0)) / F.col("n")).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... events at ``mean`` events on average."""
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(_TERMS)),
        F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cdf")),
        lambda acc, k: F.struct(
            (acc["p"] * mean / k).alias("p"),
            F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + acc["p"] * mean / k)).alias("cdf"),
        ),
    )
    return steps["cdf"]


def poisson_mixture(docs: DataFrame, rates: DataFrame, source: str = "source",
                    seed: int = SEED) -> DataFrame:
    """``docs`` with each row repeated by its source's rate, in one global random order.

    Returns the columns of ``docs`` and ``copy`` (from 1), which replaces a
    column of that name. Rows that draw zero copies are absent. Equal rows draw
    the same count. Rows without a source follow the rate of the source None.
    An empty table gives an empty result.
    """
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    tables = rates.select(F.col("source").alias("rate_source"), parts.alias("parts"),
                          _cumulative(F.col("rate") / parts).alias("cdf"))
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"),
                       row_hash(docs, seed).alias("h"))
    copies = F.expr(
        "aggregate(sequence(1, parts), 0, (n, part) -> n + size(filter(cdf, c -> c <= "
        f"shiftrightunsigned(xxhash64(h, part), 11) / {float(1 << 53)!r}D)))"
    )
    drawn = (
        rows.join(broadcast_if_small(tables, max_rows=100_000),
                  F.col("source").eqNullSafe(F.col("rate_source")))
        .select("row", "h", copies.alias("copies"))
        .where("copies > 0")
        .select("row", "h", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "h", "copy"))
    )
    shuffled = drawn.repartition("place").sortWithinPartitions("place")
    return shuffled.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "copy"], "copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that smaller sources gain weight, in random order."""
    docs = read_table(spark, folder, "documents")
    return poisson_mixture(docs, repetition_rates(docs))
